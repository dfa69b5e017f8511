"""Summaries of quantities that merge for any period: quantiles without the raw rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Values kept at the finest level: positions are then within 0.4% of the number of rows, and
# groups of up to this many rows are exact. A summary grows with the logarithm of its rows.
SUMMARY_SIZE = 1000


def summarize(rows: DataFrame, keys: Sequence[str], value: str = "qty", size: int = SUMMARY_SIZE) -> DataFrame:
    """(keys, summary): one mergeable summary of the non-null values of each group."""
    used = rows.where(F.col(value).isNotNull())
    return used.groupBy(*keys).agg(F.kll_sketch_agg_double(F.col(value).cast("double"), size).alias("summary"))


def summary_quantiles(
    summaries: DataFrame, keys: Sequence[str | Column], ranks: Mapping[str, float], size: int = SUMMARY_SIZE
) -> DataFrame:
    """Merge the summaries of each group of ``keys``: keys, ``n``, and a value that occurs for each of ``ranks``."""
    merged = summaries.groupBy(*keys).agg(F.kll_merge_agg_double("summary", size).alias("summary"))
    found = {name: F.kll_sketch_get_quantile_double("summary", F.lit(rank)) for name, rank in ranks.items()}
    return merged.withColumns({"n": F.kll_sketch_get_n_double("summary"), **found}).drop("summary")
