"""From raw documents to packed training sequences, in five stages.

Each stage is a function of (spark, docs, folder) that returns a DataFrame; its result
is stored before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sellwise.llm import exact_dedup, near_dedup, packing, quality_rules, substring_dedup
from sellwise.llm.tables import materialize, read_documents


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.keep_good(docs)


def exact(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def near(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_dedup.drop_near_copies(docs)


def passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that occur earlier in the corpus."""
    return substring_dedup.drop_passages(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents' tokens, each piece with its ids and its place in a sequence of 2048."""
    return packing.pack_documents(docs, with_ids=True)


STAGES = [
    ("quality rules", quality),
    ("exact dedup", exact),
    ("near dedup", near),
    ("substring dedup", passages),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_documents(spark, folder)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
