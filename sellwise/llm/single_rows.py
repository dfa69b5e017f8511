"""Choice of one row from each group of copies, made per row and not per doc_id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellwise.config import broadcast_if_small
from sellwise.llm.tables import materialize


def row_key() -> Column:
    """64-bit hash of a document's doc_id and text."""
    return F.xxhash64("doc_id", "text")


def keep_one_each(documents: DataFrame, judged: DataFrame) -> DataFrame:
    """One row of each group of copies, columns unchanged.

    ``judged`` has one row per document: row_key, doc_id, ``copies`` (the name of its group)
    and ``kept`` (whether it may stay). Of several rows that may stay, one does. Rows are told
    apart by doc_id and row_key together, so missing or shared doc_ids do no harm. Of rows equal in doc_id
    and text, any one stays.
    """
    row = F.struct("doc_id", "row_key").alias("_row")
    judged = materialize(judged.select(row, "copies", "kept"), "judged")
    chosen = judged.where("kept").groupBy("copies").agg(F.min("_row").alias("_row")).select("_row", F.lit(True).alias("_chosen"))
    rows = judged.groupBy("_row").agg(F.count("*").alias("n")).join(chosen, "_row", "left")
    surplus = materialize(rows.where("_chosen is null or n > 1").select("_row", "_chosen"), "surplus")

    same = F.struct("doc_id", row_key().alias("row_key")) == F.col("_row")
    left = documents.join(broadcast_if_small(surplus), same, "left_anti")
    repeated = surplus.where("_chosen")
    if repeated.isEmpty():
        return left
    again = documents.join(broadcast_if_small(repeated), same, "left_semi")
    return left.union(again.dropDuplicates(["doc_id", "text"]))
