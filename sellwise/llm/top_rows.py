"""The best rows of each group, whatever the group's size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LANES = 64


def top_rows(rows: DataFrame, group: list[str], order: list[Column], count: int, lane: str) -> DataFrame:
    """The first ``count`` rows of each group by ``order``, with their ``rank`` from 1.

    A group is first cut into lanes by the hash of column ``lane``, so that no task sorts a
    large group as a whole.
    """
    within = Window.partitionBy(*group, "_lane").orderBy(*order)
    over = Window.partitionBy(*group).orderBy(*order)
    best = rows.withColumn("_lane", F.pmod(F.xxhash64(lane), F.lit(LANES))).withColumn("rank", F.row_number().over(within))
    best = best.where(F.col("rank") <= count).drop("_lane", "rank")
    return best.withColumn("rank", F.row_number().over(over)).where(F.col("rank") <= count)
