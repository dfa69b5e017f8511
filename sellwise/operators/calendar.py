"""Calendar columns derived from week-period text for a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellwise.functions import is_yearweek, split_field, week_label, week_of, year_of


def with_year_week(df: DataFrame, period: str = "yearweek", errors: str = "null") -> DataFrame:
    """Add int ``year``, int ``week`` and the two-character ``week_label`` of ``YYYYWW`` text.

    ``errors="null"`` gives NULLs for malformed or NULL periods;
    ``errors="raise"`` fails the job on the first malformed, non-NULL period.
    """
    if errors not in ("null", "raise"):
        raise ValueError(f"errors must be 'null' or 'raise', not {errors!r}")
    out = df
    if errors == "raise":
        bad = F.col(period).isNotNull() & ~is_yearweek(period)
        guard = F.when(bad, F.raise_error(F.concat(F.lit("malformed period: "), F.col(period))))
        out = out.where(guard.isNull())
    return out.withColumns(
        {
            "year": year_of(period),
            "week": week_of(period),
            "week_label": week_label(period),
        }
    )


def with_delimited_year_week(df: DataFrame, period: str = "period", sep: str = ";") -> DataFrame:
    """Add int ``year`` and ``week`` from text such as ``2017;34``; further fields are ignored."""
    return df.withColumns(
        {"year": split_field(period, sep, 1), "week": split_field(period, sep, 2)}
    )
