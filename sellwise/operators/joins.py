"""Joining facts to master (dimension) tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellwise.config import BROADCAST_BYTE_LIMIT, broadcast_if_small


def enrich(
    fact: DataFrame,
    dim: DataFrame,
    left_on: str,
    right_on: str,
    columns: Sequence[str],
    how: str = "left",
    broadcast_limit: int | None = BROADCAST_BYTE_LIMIT,
) -> DataFrame:
    """Add ``columns`` of ``dim`` to ``fact`` where ``fact[left_on] == dim[right_on]``.

    Keys match exactly (case and white space count) and NULL never matches.
    ``how`` is ``"left"`` (keep unmatched facts with NULLs) or ``"inner"``
    (drop them). A master listing a key twice yields one row per listing.

    The master is broadcast when it measures at most
    ``broadcast_limit`` bytes (None disables broadcasting); otherwise Spark
    plans a shuffle join on the key.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"how must be 'left' or 'inner', not {how!r}")
    key = "__dim_key"
    side = dim.select(F.col(right_on).alias(key), *[F.col(c) for c in columns if c != right_on])
    if broadcast_limit is not None:
        side = broadcast_if_small(side, broadcast_limit)
    joined = fact.join(side, fact[left_on] == side[key], how)
    return joined.drop(key)
