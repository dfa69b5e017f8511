"""Column expressions over ``YYYYWW`` week periods.

A period is a six-character text such as ``201612``: the first four digits
are the ISO year and the last two the ISO week. Periods stay text (sorting
six digits as text equals sorting them as numbers); these helpers derive the
integer parts without ever raising on malformed input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sellwise.functions.columns import as_column

# A well-formed period: exactly six ASCII digits.
YEARWEEK_PATTERN = r"\A[0-9]{6}\z"


def is_yearweek(period) -> Column:
    """True when the period is exactly six ASCII digits; NULL stays NULL."""
    return as_column(period).rlike(YEARWEEK_PATTERN)


def year_of(period) -> Column:
    """Integer year (first four digits) of a well-formed period, else NULL."""
    c = as_column(period)
    return F.when(is_yearweek(c), F.substring(c, 1, 4).cast("int"))


def week_of(period) -> Column:
    """Integer week (last two digits) of a well-formed period, else NULL."""
    c = as_column(period)
    return F.when(is_yearweek(c), F.substring(c, 5, 2).cast("int"))


def week_label(period) -> Column:
    """Two-character week label (``'01'``..``'53'``) of a well-formed period, else NULL."""
    c = as_column(period)
    return F.when(is_yearweek(c), F.substring(c, 5, 2))


def iso_weeks_in_year(year) -> Column:
    """Number of ISO weeks (52 or 53) in an ISO year.

    28 December always falls in the last ISO week of its year.
    """
    y = as_column(year)
    return F.weekofyear(F.make_date(y, F.lit(12), F.lit(28)))


def is_iso_week(period) -> Column:
    """True when a period is well formed and names a week that exists in its ISO year.

    Weeks 00 and 54 and above never exist; week 53 exists only in long years
    such as 2015. NULL and malformed periods give False.
    """
    c = as_column(period)
    year = F.substring(c, 1, 4).cast("int")
    week = F.substring(c, 5, 2).cast("int")
    valid = (
        F.when(~is_yearweek(c), F.lit(False))
        .when(year < 1, F.lit(False))
        .when(week.between(1, 52), F.lit(True))
        .when(week == 53, iso_weeks_in_year(year) == 53)
        .otherwise(F.lit(False))
    )
    return F.coalesce(valid, F.lit(False))


def split_field(text, sep: str, index: int) -> Column:
    """The ``index``-th (1-based) ``sep``-separated field of ``text`` as int, NULL if not a number."""
    field = F.split_part(as_column(text), F.lit(sep), F.lit(index))
    return F.when(field.rlike(r"^\s*[+-]?[0-9]+\s*$"), F.trim(field).cast("int"))


def iso_week_start(period) -> Column:
    """Monday (a date) of a period's ISO week; NULL unless the period names a real ISO week.

    The ISO week 1 always contains 4 January, so its Monday is 4 January
    minus the ISO weekday of that date plus one.
    """
    c = as_column(period)
    year = F.substring(c, 1, 4).cast("int")
    week = F.substring(c, 5, 2).cast("int")
    jan4 = F.make_date(year, F.lit(1), F.lit(4))
    iso_weekday = (F.dayofweek(jan4) + 5) % 7 + 1
    monday = F.date_add(jan4, (week - 1) * 7 - (iso_weekday - 1))
    return F.when(is_iso_week(c), monday)


def period_of(day) -> Column:
    """``YYYYWW`` text of the ISO week that holds a date; the week's Thursday decides its year."""
    c = as_column(day)
    thursday = F.date_add(c, F.lit(3) - (F.dayofweek(c) + 5) % 7)
    return F.format_string("%04d%02d", F.year(thursday), F.weekofyear(c))
