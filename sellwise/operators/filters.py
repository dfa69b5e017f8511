"""Row filters over week periods and exact values, as Column predicates Catalyst can push down."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellwise.functions import is_yearweek, week_of, year_of


def drop_extra_weeks(df: DataFrame, period: str = "yearweek", max_week: int = 52) -> DataFrame:
    """Keep well-formed periods whose week is at most ``max_week`` (week 00 passes)."""
    return df.where(is_yearweek(period) & (week_of(period) <= max_week))


def exclude_weeks(df: DataFrame, weeks: Iterable[int], period: str = "yearweek") -> DataFrame:
    """Keep well-formed periods whose week is not one of ``weeks`` (others, such as 54, pass)."""
    return df.where(is_yearweek(period) & ~week_of(period).isin(list(weeks)))


def since_year(df: DataFrame, year: int, period: str = "yearweek") -> DataFrame:
    """Keep well-formed periods of ``year`` and later."""
    return df.where(is_yearweek(period) & (year_of(period) >= year))


def between_periods(df: DataFrame, start: str, end: str, period: str = "yearweek") -> DataFrame:
    """Keep periods from ``start`` to ``end`` inclusive, compared as text."""
    return df.where(F.col(period).between(start, end))


def keep_values(df: DataFrame, column: str, values: Iterable[str]) -> DataFrame:
    """Keep rows whose ``column`` is one of ``values`` exactly (case-sensitive; NULL never matches)."""
    return df.where(F.col(column).isin(list(values)))


def select_series(df: DataFrame, **criteria) -> DataFrame:
    """Keep rows matching every criterion: a single value, or a list of allowed values."""
    cond = F.lit(True)
    for column, wanted in criteria.items():
        if isinstance(wanted, (list, tuple, set, frozenset)):
            cond = cond & F.col(column).isin(list(wanted))
        else:
            cond = cond & (F.col(column) == F.lit(wanted))
    return df.where(cond)


def analysis_scope(
    df: DataFrame,
    min_year: int,
    excluded_weeks: Iterable[int],
    products: Iterable[str] | None,
    period: str = "yearweek",
    product: str = "product",
) -> DataFrame:
    """Well-formed periods from ``min_year``, without ``excluded_weeks``, only ``products``."""
    scoped = exclude_weeks(since_year(df, min_year, period), excluded_weeks, period)
    return scoped if products is None else keep_values(scoped, product, products)


def keep_suffix(df: DataFrame, column: str, suffix: str = "0") -> DataFrame:
    """Keep rows whose ``column`` text ends with ``suffix``, ignoring case; NULL never matches."""
    return df.where(F.lower(F.col(column).cast("string")).endswith(suffix.lower()))
