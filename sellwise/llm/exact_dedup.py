"""Exact deduplication with counting quotient filters.

Every partition turns its text fingerprints into a counting quotient filter: the
leading bits (the quotient) name a block, and the block holds the sorted remainders
with their counts. Filters of all partitions merge block by block without loss.
Only texts whose fingerprint counts more than one are compared byte by byte.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sellwise.config import broadcast_if_small
from sellwise.llm.single_rows import keep_one_each, row_key
from sellwise.llm.tables import materialize, read_documents

REMAINDERS_PER_BLOCK = 1 << 20
SLOT_BITS, REMAINDER_BITS = 8, 32
MOST_BLOCK_BITS = 64 - SLOT_BITS - REMAINDER_BITS
FILTER = "block long, slots binary, remainders binary, repeats binary"


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = (x.as_buffer().to_pybytes().lower() if x.is_valid else b"" for x in batch["text"])
        pairs = [(xxhash.xxh3_64_intdigest(t), hashlib.sha256(t).hexdigest()) for t in texts]
        prints = np.array([p for p, _ in pairs], dtype=np.uint64).view(np.int64)
        yield pa.record_batch(
            [batch["row_key"], batch["doc_id"], pa.array(prints), pa.array([h for _, h in pairs], pa.string())],
            names=["row_key", "doc_id", "fingerprint", "text_sha256"],
        )


def _merge_counts(values: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(values, kind="stable")
    values, counts = values[order], counts[order]
    heads = np.flatnonzero(np.r_[True, values[1:] != values[:-1]]) if len(values) else np.zeros(0, np.int64)
    return values[heads], np.add.reduceat(counts, heads) if len(heads) else counts


def shorten(fingerprint: Column, block_bits: int) -> Column:
    """The bits of a 64-bit fingerprint that the filters tell apart."""
    return F.shiftrightunsigned(fingerprint, 64 - block_bits - SLOT_BITS - REMAINDER_BITS)


def quotient_filters(fingerprints: DataFrame, block_bits: int) -> DataFrame:
    """Counting quotient filters of each partition of shortened ``fingerprint`` values, one row a block.

    The leading bits of a fingerprint name its block and the next ones, its quotient, a slot. Only
    the remainder is stored: ``slots`` holds the number of remainders in each slot, and ``repeats`` the
    position and count of those that occur more than once. That takes little over 4 bytes a fingerprint.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            new = batch["fingerprint"].to_numpy(zero_copy_only=False).view(np.uint64)
            values, counts = _merge_counts(np.r_[values, new], np.r_[counts, np.ones(len(new), np.int64)])
            if len(values) >= REMAINDERS_PER_BLOCK:
                yield from _blocks(values, counts)
                values, counts = values[:0], counts[:0]
        yield from _blocks(values, counts)

    return fingerprints.select(shorten(F.col("fingerprint"), block_bits).alias("fingerprint")).mapInArrow(build, FILTER)


def _blocks(values: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The filters of sorted fingerprints."""
    blocks = values >> np.uint64(SLOT_BITS + REMAINDER_BITS)
    names, heads = np.unique(blocks, return_index=True)
    rows, ends = [], np.r_[heads, len(values)][1:]
    for name, a, b in zip(names.tolist(), heads, ends, strict=True):
        slots = values[a:b] >> np.uint64(REMAINDER_BITS) & np.uint64((1 << SLOT_BITS) - 1)
        again = np.flatnonzero(counts[a:b] > 1)
        repeats = np.stack([again, counts[a:b][again]]).astype("<u4")
        sizes = np.bincount(slots.astype(np.int64), minlength=1 << SLOT_BITS).astype("<u4")
        rows.append((name, sizes.tobytes(), values[a:b].astype("<u4").tobytes(), repeats.tobytes()))
    columns = list(zip(*rows, strict=True)) or [()] * 4
    yield pa.record_batch(
        [pa.array(columns[0], pa.int64()), *(pa.array(c, pa.binary()) for c in columns[1:])], names=["block", "slots", "remainders", "repeats"]
    )


def _read_filter(row: dict) -> tuple[np.ndarray, np.ndarray]:
    """Sorted fingerprints within the block, and their counts."""
    slots = np.repeat(np.arange(1 << SLOT_BITS, dtype=np.uint64), np.frombuffer(row["slots"], "<u4"))
    values = slots << np.uint64(REMAINDER_BITS) | np.frombuffer(row["remainders"], "<u4").astype(np.uint64)
    counts = np.ones(len(values), np.int64)
    positions, repeats = np.frombuffer(row["repeats"], "<u4").reshape(2, -1)
    counts[positions] = repeats
    return values, counts


def repeated_fingerprints(filters: DataFrame) -> DataFrame:
    """Merge the partitions' filters by their sorted remainders; the fingerprints that count more than one."""

    def merge(key: tuple[pa.Scalar], parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for part in parts:
            found = [_read_filter(row) for row in part.to_pylist()]
            values, counts = _merge_counts(np.concatenate([values, *(v for v, _ in found)]), np.concatenate([counts, *(c for _, c in found)]))
        block = np.uint64(key[0].as_py() << (SLOT_BITS + REMAINDER_BITS))
        yield pa.record_batch([pa.array((values[counts > 1] | block).view(np.int64))], names=["fingerprint"])

    return filters.groupBy("block").applyInArrow(merge, "fingerprint long")


def digest_texts(documents: DataFrame) -> DataFrame:
    """Per row: row_key, doc_id, fingerprint, and the SHA-256 of the text with A-Z lower-cased."""
    return documents.select(row_key().alias("row_key"), "doc_id", "text").mapInArrow(
        _digest, "row_key long, doc_id long, fingerprint long, text_sha256 string"
    )


def _normalized(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [x.as_buffer().to_pybytes().lower() if x.is_valid else b"" for x in batch["text"]]
        prints = np.array([xxhash.xxh3_64_intdigest(t) for t in texts], dtype=np.uint64).view(np.int64)
        yield pa.record_batch(
            [batch["doc_id"], pa.array(prints), pa.array(texts, pa.binary())],
            names=["doc_id", "fingerprint", "body"],
        )


def compare_bytes(documents: DataFrame, repeated: DataFrame, block_bits: int) -> DataFrame:
    """Groups of equal texts (text_sha256, keep_id, group_size) among the repeated fingerprints.

    The grouping key is the whole normalised text. Copies within a partition collapse
    before the shuffle, so a text that fills a third of the table travels once a partition.
    """
    bodies = documents.select("doc_id", "text").mapInArrow(
        _normalized, "doc_id long, fingerprint long, body binary"
    )
    bodies = bodies.withColumn("fingerprint", shorten(F.col("fingerprint"), block_bits))
    return (
        bodies.join(broadcast_if_small(repeated), "fingerprint", "left_semi")
        .groupBy("body")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .select(F.sha2("body", 256).alias("text_sha256"), "keep_id", "group_size")
    )


def find_copies(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when they are identical after lower-casing A-Z; null counts as
    empty. Of equal texts the row with the largest doc_id stays. Rows that repeat a
    doc_id share its decision; a row without doc_id stays only if no copy has one.
    Columns other than doc_id and text are not read.
    """
    return _judge_rows(documents).drop("row_key")


def _judge_rows(documents: DataFrame) -> DataFrame:
    """The columns of find_copies, and row_key."""
    digests = materialize(digest_texts(documents), "digests")
    bits = min(MOST_BLOCK_BITS, (digests.count() // REMAINDERS_PER_BLOCK).bit_length())
    repeated = materialize(repeated_fingerprints(quotient_filters(digests, bits)), "repeated")
    groups = materialize(compare_bytes(documents, repeated, bits), "copies")
    copied = F.col("group_size") > 1
    return digests.join(broadcast_if_small(groups), "text_sha256", "left").select(
        "row_key",
        "doc_id",
        F.when(copied, F.col("keep_id")).otherwise(F.col("doc_id")).alias("keep_id"),
        F.when(copied, F.col("group_size")).otherwise(1).cast("long").alias("group_size"),
        (~F.coalesce(copied, F.lit(False)) | F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        "text_sha256",
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Copies among all documents of a folder, with the row of each group that stays."""
    return find_copies(read_documents(spark, folder))


def drop_copies(documents: DataFrame) -> DataFrame:
    """One document of each group of equal texts, columns unchanged."""
    return keep_one_each(documents, _judge_rows(documents).withColumnRenamed("text_sha256", "copies"))
