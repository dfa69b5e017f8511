"""Column expressions used by the operators (all JVM-side, no Python UDFs)."""

from sellwise.functions.columns import as_column, strip_space
from sellwise.functions.numbers import (
    NUMBER_PATTERN,
    VOLUME_CAP,
    cap,
    flag_code,
    parse_number,
    safe_ratio,
    scale_exact,
)
from sellwise.functions.periods import (
    YEARWEEK_PATTERN,
    is_iso_week,
    is_yearweek,
    iso_week_start,
    iso_weeks_in_year,
    period_of,
    split_field,
    week_label,
    week_of,
    year_of,
)

__all__ = [
    "NUMBER_PATTERN",
    "VOLUME_CAP",
    "YEARWEEK_PATTERN",
    "as_column",
    "cap",
    "flag_code",
    "is_iso_week",
    "is_yearweek",
    "iso_week_start",
    "iso_weeks_in_year",
    "parse_number",
    "period_of",
    "safe_ratio",
    "scale_exact",
    "split_field",
    "strip_space",
    "week_label",
    "week_of",
    "year_of",
]
