"""Forecasts of three levels that add up."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellwise.config import broadcast_if_small


def reconcile(base: DataFrame, top: str, middle: str, bottom: str, step: str, value: str = "base", out: str = "forecast") -> DataFrame:
    """Add ``out``: of all values that add up, those with the least sum of squared differences from ``value``.

    ``base`` has a row per step and node: ``middle`` and ``bottom`` are null for a top node, ``bottom`` for a
    middle one. All nodes weigh the same. ``base`` is read several times and should be stored.

    Every bottom value moves by the same amount as the others of its middle node: by what that node and the
    top node still miss. Summing this over each level leaves one equation per top node and step, so plain
    sums solve it and no group has to meet in one task.
    """
    tops = base.where(F.col(middle).isNull()).select(top, step, F.col(value).alias("_top"))
    middles = base.where(F.col(middle).isNotNull() & F.col(bottom).isNull()).select(top, middle, step, F.col(value).alias("_middle"))
    bottoms = base.where(F.col(bottom).isNotNull()).groupBy(top, middle, step).agg(F.count("*").alias("_n"), F.sum(value).alias("_sum"))
    nodes = middles.join(bottoms, [top, middle, step])
    n = F.col("_n")
    alone = (F.col("_sum") + n * F.col("_middle")) / (1 + n)
    totals = nodes.groupBy(top, step).agg(F.sum(alone).alias("_alone"), F.sum(n / (1 + n)).alias("_share"))
    total = (F.col("_alone") + F.col("_share") * F.col("_top")) / (1 + F.col("_share"))
    totals = tops.join(totals, [top, step]).select(top, step, total.alias("_total"), (F.col("_top") - total).alias("_missed"))
    level = alone + n / (1 + n) * F.col("_missed")
    solved = nodes.join(totals, [top, step]).withColumn("_level", level)
    moved = solved.select(top, middle, step, "_level", (F.col("_missed") + F.col("_middle") - F.col("_level")).alias("_move"))
    solved = totals.select(top, F.lit(None).cast("string").alias(middle), step, F.col("_total").alias("_level"), F.lit(0.0).alias("_move")).union(moved)
    named = broadcast_if_small(solved.withColumnsRenamed({top: "_a", middle: "_b", step: "_c"}))
    same = (F.col(top) == F.col("_a")) & F.col(middle).eqNullSafe(F.col("_b")) & (F.col(step) == F.col("_c"))
    result = F.when(F.col(bottom).isNull(), F.col("_level")).otherwise(F.col(value) + F.col("_move"))
    return base.join(named, same).select(*base.columns, result.alias(out))
