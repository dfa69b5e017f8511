"""Tokenized corpora as binary shards with constant-time access by document.

A data set is a Parquet folder with one row per shard. ``payload`` holds the token
ids of the shard's documents, end to end, as little-endian unsigned integers of
``width`` bytes. ``index`` is a minimal perfect hash of the document keys, and
``slots`` gives for each number the key's fingerprint and where its ids lie. Shards,
and documents in them, are in ascending order of doc_id.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sellwise.config import broadcast_if_small, work_path
from sellwise.llm import perfect_hash
from sellwise.llm.chunks import library_encoder
from sellwise.llm.tables import read_documents
from sellwise.llm.words import mix

SHARD_TOKENS = 1 << 22
TEXTS_AT_ONCE = 500
END_ID = 0
NO_ID = -(1 << 63)  # stands for a null doc_id
SLOT = np.dtype([("fingerprint", "<u4"), ("length", "<u4"), ("first", "<u8")])
SHARD_SCHEMA = (
    "shard long, n_docs long, n_tokens long, first_id long, last_id long, width int, "
    "doc_ids binary, index binary, slots binary, payload binary"
)


def document_keys(doc_ids: np.ndarray) -> np.ndarray:
    """64-bit keys of sorted document ids; the n-th repeat of an id gets a key of its own."""
    heads = np.flatnonzero(np.r_[True, doc_ids[1:] != doc_ids[:-1]])
    repeat = np.arange(len(doc_ids)) - np.repeat(heads, np.diff(np.r_[heads, len(doc_ids)]))
    return mix(mix(doc_ids.view(np.uint64).copy()) + repeat.astype(np.uint64))


def _shard(number: int, doc_ids: list[int], ids: list[bytes], width: int) -> pa.RecordBatch:
    lengths = np.array([len(x) // 4 for x in ids], dtype=np.int64)
    keys = document_keys(np.array(doc_ids, dtype=np.int64))
    index = perfect_hash.build(keys)
    slots = np.zeros(len(keys), dtype=SLOT)
    slots["fingerprint"][(at := index.lookup(keys))] = keys & np.uint64(0xFFFFFFFF)
    slots["length"][at] = lengths
    slots["first"][at] = np.cumsum(lengths) - lengths
    wide = np.frombuffer(b"".join(ids), "<u4")
    if len(wide) and int(wide.max()) >> (8 * width):
        raise ValueError(f"token id {wide.max()} does not fit {width} bytes; use width=4")
    payload = wide.astype(f"<u{width}")
    row = {
        "shard": number, "n_docs": len(keys), "n_tokens": len(payload), "first_id": doc_ids[0], "last_id": doc_ids[-1],
        "doc_ids": np.array(doc_ids, dtype="<i8").tobytes(), "index": index.to_bytes(), "slots": slots.tobytes(),
        "payload": payload.tobytes(),
    }
    types = {"doc_ids": pa.binary(), "index": pa.binary(), "slots": pa.binary(), "payload": pa.binary()}
    names = [c.split()[0] for c in SHARD_SCHEMA.split(", ")]
    row["width"] = width
    return pa.record_batch(
        [pa.array([row[n]], pa.int32() if n == "width" else types.get(n, pa.int64())) for n in names], names=names
    )


def write_token_files(documents: DataFrame, tokenizer_file: str, path: str, width: int = 2) -> None:
    """Encode every document, end it with id 0 and write the shards to a new folder ``path``.

    A null text counts as empty and gives the end id alone. Rows without a doc_id come
    first, and rows that repeat an id all stay. ``width`` is 2 bytes for vocabularies
    of up to 65,536 ids and 4 for larger ones. Columns other than doc_id and text are
    not read.
    """
    end = np.array([END_ID], dtype="<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_encoder(tokenizer_file)
        number = TaskContext.get().partitionId() << 32
        doc_ids: list[int] = []
        ids: list[bytes] = []
        held = 0
        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                for doc_id, tokens in zip(
                    part["doc_id"].to_pylist(), encoder.encode([t or "" for t in part["text"].to_pylist()]), strict=True
                ):
                    doc_ids.append(NO_ID if doc_id is None else doc_id)
                    ids.append(tokens + end)
                    held += len(tokens) // 4 + 1
                    if held >= SHARD_TOKENS:
                        yield _shard(number, doc_ids, ids, width)
                        number, doc_ids, ids, held = number + 1, [], [], 0
        if doc_ids:
            yield _shard(number, doc_ids, ids, width)

    (
        documents.select("doc_id", "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(encode, SHARD_SCHEMA)
        .write.option("compression", "zstd")
        .parquet(path)
    )


def find_tokens(shard: dict, keys: np.ndarray) -> list[bytes | None]:
    """Token ids (unsigned 32-bit) of document keys in one shard row; None where a key is absent."""
    slots = np.frombuffer(shard["slots"], SLOT)
    payload = np.frombuffer(shard["payload"], f"<u{shard['width']}")
    numbers = perfect_hash.PerfectHash.from_bytes(shard["index"]).lookup(keys)
    found = (numbers >= 0) & (slots["fingerprint"][numbers] == (keys & np.uint64(0xFFFFFFFF)))
    return [
        payload[int(s["first"]) : int(s["first"]) + int(s["length"])].astype("<u4").tobytes() if ok else None
        for s, ok in zip(slots[numbers], found, strict=True)
    ]


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """All documents of a data set: doc_id, start (ids before it in the data set) and token_ids.

    ``token_ids`` is binary, little-endian unsigned 32-bit. Each document is fetched
    through the shard's index.
    """
    shards = spark.read.parquet(path)

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                shard = batch.slice(i, 1).to_pylist()[0]
                doc_ids = np.frombuffer(shard["doc_ids"], "<i8")
                keys = document_keys(doc_ids)
                at = 0
                for j in range(0, len(keys), TEXTS_AT_ONCE):
                    tokens = find_tokens(shard, keys[j : j + TEXTS_AT_ONCE])
                    sizes = np.array([len(t) // 4 for t in tokens], dtype=np.int64)
                    some = doc_ids[j : j + TEXTS_AT_ONCE]
                    yield pa.record_batch(
                        [
                            pa.array(np.full(len(some), shard["shard"])),
                            pa.array(some, mask=some == NO_ID),
                            pa.array(at + np.cumsum(sizes) - sizes),
                            pa.array(tokens, pa.binary()),
                        ],
                        names=["shard", "doc_id", "at", "token_ids"],
                    )
                    at += int(sizes.sum())

    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    firsts = shards.select("shard", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("first"))
    return (
        shards.mapInArrow(fetch, "shard long, doc_id long, at long, token_ids binary")
        .join(broadcast_if_small(firsts), "shard")
        .select("doc_id", (F.col("first") + F.col("at")).alias("start"), "token_ids")
    )


def tokenized_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents as token files and summarise what reads back from them.

    ``tokenizers`` is the folder of tokenizer files, by default ``$TOKENIZER_DIR``.
    """
    tokenizer_file = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = work_path(spark, "tokens")
    write_token_files(read_documents(spark, folder), tokenizer_file, path)
    return read_token_files(spark, path).select(
        "doc_id",
        "start",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("token_ids").alias("ids_crc32"),
    )
