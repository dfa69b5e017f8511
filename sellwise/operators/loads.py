"""Current rows of a load-stamped table.

Sell-out data arrives as loads: a load may be re-sent (an exact repeat), and a
later load may correct an earlier one for the same account, item and week.
The *current* table keeps, per key, the row with the latest load stamp.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Key of one weekly figure of one account and item.
LOAD_KEYS = ("accountid", "item", "yearweek")
LOAD_STAMP = "loaded_at"


def latest_loads(
    df: DataFrame,
    keys: Sequence[str] = LOAD_KEYS,
    stamp: str = LOAD_STAMP,
    hash_prefix: bool = True,
) -> DataFrame:
    """One row per ``keys``: the row with the latest ``stamp``, columns unchanged.

    Exact repeats collapse, and a NULL key value counts as one value. Rows
    that tie on the latest stamp are copies of each other, so any of them is
    the answer.

    Plan: one exchange on the keys but the last (the week), then a sort and one aggregate. Nearly
    every row has a key of its own, so collapsing rows before the exchange would only hold all rows
    of a file split in memory. A key has a row per load, and an account and item a few per week,
    so no task gets many more than others. Later steps per account and item need no other exchange.

    Each value is wrapped in a struct: Spark then groups by sorting, once. Grouping by hash, it
    would hold the rows of a partition twice.

    ``hash_prefix`` groups on a 64-bit hash of the keys ahead of the keys
    themselves. The grouping is the same, but the sort-based aggregation then
    compares distinct 8-byte prefixes instead of long shared text prefixes
    (account and item codes), which is markedly faster. Turn it off when the
    next step groups on exactly ``keys`` and should reuse this order.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys and c != stamp]
    group = keys
    if hash_prefix:
        df_h = df.withColumn("__key_hash", F.xxhash64(*keys))
        group = ["__key_hash", *keys]
    else:
        df_h = df
    current = df_h.repartition(*(keys[:-1] or keys)).groupBy(*group).agg(
        F.max(stamp).alias(stamp),
        *[F.max_by(F.struct(c), stamp)[c].alias(c) for c in others],
    )
    return current.select(*df.columns)
