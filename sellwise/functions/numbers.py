"""Numeric column expressions: caps, exact uplifts, flag codes and number parsing."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from sellwise.functions.columns import as_column, strip_space

# Default ceiling on a weekly volume before smoothing.
VOLUME_CAP = 700000

# A decimal number: optional sign, digits with an optional fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def cap(value, upper=VOLUME_CAP) -> Column:
    """Clip values above ``upper``; no lower limit.

    NULL stays NULL and NaN stays NaN (``least`` would turn both into the cap).
    """
    v = as_column(value)
    above = (v > F.lit(upper)) & ~F.isnan(v.cast("double"))
    return F.when(above, F.lit(upper)).otherwise(v)


def scale_exact(value, factor) -> Column:
    """``value * factor`` computed in decimal arithmetic, then cast to double.

    ``3 * 1.2`` gives 3.6 here, where double arithmetic gives 3.5999999999999996.
    """
    return (as_column(value) * F.lit(Decimal(str(factor)))).cast("double")


def flag_code(flag, true_value: str = "Y") -> Column:
    """1 when the flag equals ``true_value`` exactly, else 0 (NULL included)."""
    return F.when(as_column(flag) == F.lit(true_value), F.lit(1)).otherwise(F.lit(0))


def parse_number(text) -> Column:
    """Parse decimal text (white space ignored) to double; anything else gives NULL.

    Accepts ``12``, ``-3.5``, ``123.50`` and ``1.234E+03``; rejects thousands
    separators, ``N/A`` and empty text without raising.
    """
    t = strip_space(text)
    return F.when(t.rlike(NUMBER_PATTERN), t.cast("double"))


def safe_ratio(numerator, denominator) -> Column:
    """``numerator / denominator``, NULL when the denominator is 0 or NULL."""
    return F.try_divide(as_column(numerator), as_column(denominator))
