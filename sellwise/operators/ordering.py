"""Bounded, ordered views of a result: first rows by period, and previews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def earliest(df: DataFrame, period: str = "yearweek", n: int = 20, tiebreak: Sequence[str] = ()) -> DataFrame:
    """The ``n`` rows with the smallest period, ties broken by ``tiebreak`` (a top-k, not a full sort)."""
    return df.orderBy(period, *tiebreak).limit(n)


def preview(df: DataFrame, n: int = 20) -> DataFrame:
    """Any ``n`` rows (all when fewer); which rows is not fixed."""
    return df.limit(n)
