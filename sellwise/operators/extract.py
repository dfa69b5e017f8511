"""Loading the string-typed product-group extract under a declared schema.

The extract comes from CSV files: every field is text, the header line may
reappear as a data row, fields may be padded, and quantities may be written
with thousands separators or as ``N/A``. ``parse_extract`` types each row and
names what is wrong with it, so a load can pass good rows on and quarantine
the rest with their raw fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellwise.functions import is_yearweek, parse_number, strip_space

EXTRACT_FIELDS = ("regionid", "productgroup", "yearweek", "qty")


def is_header_row(fields=EXTRACT_FIELDS) -> Column:
    """True for a repeated header line: every field equals its own column name."""
    cond = F.lit(True)
    for f in fields:
        cond = cond & F.coalesce(F.col(f) == F.lit(f), F.lit(False))
    return cond


def parse_extract(raw: DataFrame) -> DataFrame:
    """Trimmed, typed fields plus ``is_header`` and ``problems`` (names of failed checks).

    Output columns: ``regionid``, ``productgroup``, ``yearweek``, ``qty``
    (double), the raw fields as ``raw_<name>``, ``is_header`` and ``problems``.
    """
    trimmed = {f: strip_space(f) for f in ("regionid", "productgroup", "yearweek")}
    qty_text = strip_space("qty")
    qty = parse_number("qty")
    problems = F.filter(
        F.array(
            F.when(trimmed["regionid"].isNull(), F.lit("regionid_null")),
            F.when(trimmed["productgroup"].isNull(), F.lit("productgroup_null")),
            F.when(~F.coalesce(is_yearweek(trimmed["yearweek"]), F.lit(False)), F.lit("yearweek")),
            F.when(qty_text.isNull() | qty.isNull(), F.lit("qty")),
        ),
        lambda x: x.isNotNull(),
    )
    return raw.select(
        trimmed["regionid"].alias("regionid"),
        trimmed["productgroup"].alias("productgroup"),
        trimmed["yearweek"].alias("yearweek"),
        qty.alias("qty"),
        *[F.col(f).alias(f"raw_{f}") for f in EXTRACT_FIELDS],
        is_header_row().alias("is_header"),
        problems.alias("problems"),
    )


def load_extract(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(loaded rows, quarantined rows) of a raw extract; repeated header lines are dropped.

    Loaded: ``regionid, productgroup, yearweek, qty`` for rows that pass every
    check. Quarantined: the raw fields and ``problems`` of rows that fail.
    """
    parsed = parse_extract(raw).where(~F.col("is_header"))
    loaded = parsed.where(F.size("problems") == 0).select(
        "regionid", "productgroup", "yearweek", "qty"
    )
    quarantined = parsed.where(F.size("problems") > 0).select(
        *[F.col(f"raw_{f}").alias(f) for f in EXTRACT_FIELDS], "problems"
    )
    return loaded, quarantined
