"""Rule-based validation of sell-out rows, with reasons for quarantine.

A rule is a name and a Column that is True when a row *breaks* the rule.
``with_reasons`` adds an array of the broken rules' names, in rule order; an
empty array means the row is valid. Master lookups are left joins against
the distinct master keys, so a master that lists a key twice never
duplicates a row.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellwise.config import broadcast_if_small
from sellwise.functions import is_iso_week

_REGION_KNOWN = "__region_known"
_PRODUCT_KNOWN = "__product_known"



def sellout_rules() -> tuple[tuple[str, Column], ...]:
    """Sell-out rules in reporting order: period, quantity, region, product."""
    return (
        ("yearweek", ~is_iso_week("yearweek")),
        ("qty_null", F.col("qty").isNull()),
        ("qty_negative", F.coalesce(F.col("qty") < 0, F.lit(False))),
        ("region_unknown", F.col(_REGION_KNOWN).isNull()),
        ("product_unknown", F.col(_PRODUCT_KNOWN).isNull()),
    )


def _flag_known(df: DataFrame, keys: DataFrame, left_on: str, flag: str) -> DataFrame:
    """Left-join a distinct key list, leaving ``flag`` non-NULL where the key is known."""
    key_col = keys.columns[0]
    known = keys.where(F.col(key_col).isNotNull()).distinct().select(
        F.col(key_col).alias("__key"), F.lit(True).alias(flag)
    )
    known = broadcast_if_small(known)
    return df.join(known, df[left_on] == known["__key"], "left").drop("__key")


def with_reasons(
    df: DataFrame,
    regions: DataFrame,
    products: DataFrame,
    rules: Sequence[tuple[str, Column]] | None = None,
    out: str = "reasons",
) -> DataFrame:
    """Add ``out``: names of the rules each row breaks, in rule order.

    ``rules`` defaults to ``sellout_rules()``.
    """
    rules = sellout_rules() if rules is None else rules
    columns = df.columns
    flagged = _flag_known(df, regions, "regionid", _REGION_KNOWN)
    flagged = _flag_known(flagged, products, "product", _PRODUCT_KNOWN)
    names = F.array(*[F.when(broken, F.lit(name)) for name, broken in rules])
    reasons = F.filter(names, lambda x: x.isNotNull())
    return flagged.select(*columns, reasons.alias(out))


def split_valid(validated: DataFrame, reasons: str = "reasons") -> tuple[DataFrame, DataFrame]:
    """Split a validated DataFrame into (valid rows without reasons, quarantined rows)."""
    valid = validated.where(F.size(reasons) == 0).drop(reasons)
    quarantined = validated.where(F.size(reasons) > 0)
    return valid, quarantined


def _loose(code: str) -> Column:
    """A code without outer spaces and with A-Z as a-z."""
    return F.translate(F.trim(code), ascii_uppercase, ascii_lowercase)


def _repair_code(failing: DataFrame, keys: DataFrame, column: str, rule: str) -> DataFrame:
    """Replace codes that break ``rule`` by the one master key that equals them loosely, if just one does."""
    key = keys.columns[0]
    found = keys.groupBy(_loose(key).alias("_loose")).agg(F.min(key).alias("_key"), F.count_distinct(key).alias("_n"))
    joined = failing.join(broadcast_if_small(found.where("_n = 1")), _loose(column) == F.col("_loose"), "left")
    unknown = F.array_contains("raw_reasons", rule)
    repaired = F.when(unknown, F.coalesce("_key", column)).otherwise(F.col(column))
    return joined.withColumn(column, repaired).drop("_loose", "_key", "_n")


def repair_codes(failing: DataFrame, regions: DataFrame, products: DataFrame) -> DataFrame:
    """Repair letter case and outer spaces in the codes of quarantined rows, and judge them again.

    The stored codes and reasons stay in ``raw_regionid``, ``raw_product``, ``raw_yearweek``
    and ``raw_reasons``; ``reasons`` is empty where the repair made a row valid.
    """
    raw = {f"raw_{c}": F.col(c) for c in ("regionid", "product", "yearweek", "reasons")}
    rows = failing.withColumns(raw).drop("reasons").withColumn("yearweek", F.trim("yearweek"))
    rows = _repair_code(rows, regions, "regionid", "region_unknown")
    rows = _repair_code(rows, products, "product", "product_unknown")
    return with_reasons(rows, regions, products)
