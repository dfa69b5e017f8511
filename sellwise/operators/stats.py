"""Per-series statistics: size, mean, standard deviation and ratio to the mean.

Two shapes of the same statistics:

* ``series_stats`` - one row per series (a grouped aggregate).
* ``with_series_stats`` - every row annotated with its series' statistics
  (a window over the series).

``ddof`` picks the standard deviation: 1 for the sample form (NULL for a
one-row series), 0 for the population form (0.0 for a one-row series).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sellwise.functions import safe_ratio


def _stddev(value: str, ddof: int) -> Column:
    if ddof == 1:
        return F.stddev_samp(value)
    if ddof == 0:
        return F.stddev_pop(value)
    raise ValueError(f"ddof must be 0 or 1, not {ddof}")


def _require_keys(keys: Sequence[str]) -> list[str]:
    keys = list(keys)
    if not keys:
        # Without keys every row would land in one task.
        raise ValueError("series keys must not be empty")
    return keys


def series_mean(df: DataFrame, keys: Sequence[str], value: str = "volume") -> DataFrame:
    """One row per series: ``average`` = sum of ``value`` divided by its count."""
    keys = _require_keys(keys)
    return df.groupBy(*keys).agg(F.avg(value).alias("average"))


def series_stats(
    df: DataFrame, keys: Sequence[str], value: str = "volume", ddof: int = 1
) -> DataFrame:
    """One row per series: ``size``, ``average`` and ``stddev`` of ``value``."""
    keys = _require_keys(keys)
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("size"),
        F.avg(value).alias("average"),
        _stddev(value, ddof).alias("stddev"),
    )


def with_series_stats(
    df: DataFrame,
    keys: Sequence[str],
    value: str = "volume",
    ddof: int = 0,
    ratio: bool = False,
) -> DataFrame:
    """Annotate every row with ``size``, ``average`` and ``stddev`` of its series.

    With ``ratio=True`` also adds ``ratio = value / average``, NULL when the
    average is 0. All statistics share one window over the series, so the
    plan has one exchange and no self-join.
    """
    keys = _require_keys(keys)
    g = Window.partitionBy(*keys)
    out = (
        df.withColumn("size", F.count(F.lit(1)).over(g))
        .withColumn("average", F.avg(value).over(g))
        .withColumn("stddev", _stddev(value, ddof).over(g))
    )
    if ratio:
        out = out.withColumn("ratio", safe_ratio(F.col(value), F.col("average")))
    return out


def with_series_mean(df: DataFrame, keys: Sequence[str], value: str = "volume") -> DataFrame:
    """Annotate every row with the mean of ``value`` over its series."""
    keys = _require_keys(keys)
    return df.withColumn("average", F.avg(value).over(Window.partitionBy(*keys)))


def with_ratio_to_mean(df: DataFrame, keys: Sequence[str], value: str = "volume") -> DataFrame:
    """Series mean and ``ratio = value / average`` (NULL when the mean is 0)."""
    return with_series_mean(df, keys, value).withColumn(
        "ratio", safe_ratio(F.col(value), F.col("average"))
    )


def collect_series(
    df: DataFrame,
    keys: Sequence[str],
    members: Sequence[str],
    out: str = "members",
) -> DataFrame:
    """One row per series: ``size`` and the member rows as a sorted list of structs.

    Members sort by their fields in order, so put the period first. A series
    holds one row per week, so a list is bounded by the number of weeks, not
    by the size of the table.
    """
    keys = _require_keys(keys)
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("size"),
        F.sort_array(F.collect_list(F.struct(*members))).alias(out),
    )
