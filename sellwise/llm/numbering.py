"""Gapless row numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BLOCK = 100_000


def number_rows(rows: DataFrame, group: str, key: list[str], name: str = "slot") -> DataFrame:
    """Add ``name``: 0, 1, 2, ... within each value of ``group``.

    A group is split into blocks by the hash of ``key``, each block is numbered on
    its own, and the block's first number comes from the row counts of the blocks
    before it. No task sorts a whole group, however large it is. ``rows`` is read
    twice and should be a stored table; ``key`` should tell rows apart: rows equal in it are numbered in any order.
    """
    blocks = max(1, rows.count() // ROWS_PER_BLOCK * 2)
    blocked = rows.withColumn("_block", F.pmod(F.xxhash64(*key), F.lit(blocks)))
    before = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    firsts = (
        blocked.groupBy(group, "_block")
        .count()
        .select(group, "_block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_first"))
    )
    within = Window.partitionBy(group, "_block").orderBy(*key)
    return (
        blocked.join(firsts, [group, "_block"])
        .withColumn(name, F.col("_first") + F.row_number().over(within) - 1)
        .drop("_block", "_first")
    )
