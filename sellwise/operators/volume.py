"""Weekly volumes: sell-out rolled up from account and item level to a series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellwise.functions import is_yearweek
from sellwise.operators.filters import drop_extra_weeks

# A series in the seasonality model: one region and product.
SERIES_KEYS = ("regionid", "product")
# The finest reporting grain of weekly volume.
VOLUME_KEYS = ("regionid", "productgroup", "product")


def weekly_totals(
    current: DataFrame,
    keys: Sequence[str] = VOLUME_KEYS,
    period: str = "yearweek",
    value: str = "qty",
) -> DataFrame:
    """Sum ``value`` per ``keys`` and period, values as stored.

    NULL and malformed periods, and NULL key values, form their own groups.
    ``value`` is the sum of non-NULL values (NULL when all are NULL) in the
    input's type widened by Spark's sum rule; ``n_rows`` counts rows.
    """
    return current.groupBy(*keys, period).agg(
        F.sum(value).alias(value),
        F.count(F.lit(1)).alias("n_rows"),
    )


def series_volume(
    current: DataFrame,
    keys: Sequence[str] = SERIES_KEYS,
    period: str = "yearweek",
    value: str = "qty",
    out: str = "volume",
    max_week: int | None = None,
) -> DataFrame:
    """Weekly volume (double) per series and well-formed period.

    Keeps rows whose period is six ASCII digits and whose ``value`` is not
    NULL, optionally only weeks up to ``max_week`` (week 00 stays), then sums
    ``value`` exactly and casts the sum to double. A group with only NULL
    values gives no row.

    Plan: map-side partial sums, then one exchange on ``keys`` + period, so a
    hot series is spread over tasks by week.
    """
    rows = current.where(is_yearweek(period)) if max_week is None else drop_extra_weeks(current, period, max_week)
    rows = rows.where(F.col(value).isNotNull())
    return rows.groupBy(*keys, period).agg(F.sum(value).cast("double").alias(out))
