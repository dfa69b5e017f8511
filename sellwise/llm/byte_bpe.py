"""Byte-level BPE encoding and decoding from a file of token ranks.

Lookup has two tiers. A minimal perfect hash over the vocabulary resolves pre-tokens
that are tokens themselves. Other pre-tokens are merged: their bytes form a linked
list, and a heap gives the pair of neighbours with the lowest rank.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellwise.llm import perfect_hash
from sellwise.llm.chunks import ChunkEncoder
from sellwise.llm.tables import read_documents

TEXTS_AT_ONCE = 500
REMEMBERED_PAIRS = 500_000


class Vocabulary:
    """Tokens by id, found by their bytes through a minimal perfect hash."""

    def __init__(self, rank_file: str):
        with open(rank_file, "rb") as lines:
            pairs = [(base64.b64decode(token), int(rank)) for token, rank in map(bytes.split, lines)]
        self.tokens = [b""] * (1 + max(rank for _, rank in pairs))
        for token, rank in pairs:
            self.tokens[rank] = token
        hashes = np.array([xxhash.xxh3_64_intdigest(token) for token, _ in pairs], dtype=np.uint64)
        self.index = perfect_hash.build(hashes)
        self.ids = [0] * len(pairs)
        for number, (_, rank) in zip(self.index.lookup(hashes).tolist(), pairs, strict=True):
            self.ids[number] = rank
        self.bytes = [self.find(bytes([b])) for b in range(256)]
        self.pairs: dict[tuple[int, int], int] = {}

    def find(self, token: bytes) -> int:
        """Id of a token, or -1."""
        number = self.index.find(xxhash.xxh3_64_intdigest(token))
        if number >= 0 and self.tokens[self.ids[number]] == token:
            return self.ids[number]
        return -1

    def encode(self, token: str) -> list[int]:
        """Ids of one pre-token."""
        data = token.encode()
        whole = self.find(data)
        return [whole] if whole >= 0 else self.merge(data)

    def _joined(self, left: int, right: int) -> int:
        """Id of two neighbours taken together, or -1."""
        key = (left, right)
        if key not in self.pairs:
            if len(self.pairs) >= REMEMBERED_PAIRS:
                self.pairs.clear()
            self.pairs[key] = self.find(self.tokens[left] + self.tokens[right])
        return self.pairs[key]

    def merge(self, data: bytes) -> list[int]:
        """Merge neighbours, lowest id first and leftmost among equals, until no pair is a token."""
        ids = [self.bytes[b] for b in data]
        count = len(ids)
        after, before = list(range(1, count + 1)), list(range(-1, count - 1))
        heap = []
        for i in range(count - 1):
            joined = self._joined(ids[i], ids[i + 1])
            if joined >= 0:
                heap.append((joined, i, ids[i], ids[i + 1]))
        heapq.heapify(heap)
        while heap:
            joined, i, left, right = heapq.heappop(heap)
            j = after[i]
            if ids[i] != left or j >= count or ids[j] != right:
                continue  # one of the two was merged meanwhile
            ids[i], ids[j] = joined, -1
            after[i] = k = after[j]
            if k < count:
                before[k] = i
                if (pair := self._joined(joined, ids[k])) >= 0:
                    heapq.heappush(heap, (pair, i, joined, ids[k]))
            if (h := before[i]) >= 0 and (pair := self._joined(ids[h], joined)) >= 0:
                heapq.heappush(heap, (pair, h, ids[h], joined))
        return [i for i in ids if i >= 0]

    def decode(self, ids: list[int]) -> bytes:
        """The bytes that ids stand for."""
        return b"".join(map(self.tokens.__getitem__, ids))


_loaded: dict[str, tuple[Vocabulary, ChunkEncoder]] = {}


def load(rank_file: str) -> tuple[Vocabulary, ChunkEncoder]:
    """The vocabulary of a rank file and its encoder, once per worker process."""
    if rank_file not in _loaded:
        vocabulary = Vocabulary(rank_file)
        _loaded[rank_file] = vocabulary, ChunkEncoder(vocabulary.encode)
    return _loaded[rank_file]


def encode(documents: DataFrame, rank_file: str) -> DataFrame:
    """One row (doc_id, token_ids array<int>) per document; a null or empty text has no ids.

    Special tokens are neither added nor recognised. Other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, encoder = load(rank_file)
        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                ids = encoder.encode([t or "" for t in part["text"].to_pylist()])
                ends = np.cumsum([0, *(len(i) // 4 for i in ids)]).astype(np.int32)
                values = pa.array(np.frombuffer(b"".join(ids), "<i4"))
                yield pa.record_batch(
                    [part["doc_id"], pa.ListArray.from_arrays(pa.array(ends), values)], names=["doc_id", "token_ids"]
                )

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, token_ids array<int>")


def decode(encoded: DataFrame, rank_file: str) -> DataFrame:
    """Add ``decoded``, the bytes of ``token_ids``, to (doc_id, token_ids); null ids give no bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, _ = load(rank_file)
        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                texts = [vocabulary.decode(ids or []) for ids in part["token_ids"].to_pylist()]
                yield pa.record_batch(
                    [part["doc_id"], part["token_ids"], pa.array(texts, pa.binary())],
                    names=["doc_id", "token_ids", "decoded"],
                )

    return encoded.select("doc_id", "token_ids").mapInArrow(
        run, "doc_id long, token_ids array<int>, decoded binary"
    )


def round_trip(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Encode and decode all documents, with digests of the ids and of the decoded bytes.

    ``tokenizers`` is the folder of tokenizer files, by default ``$TOKENIZER_DIR``.
    """
    rank_file = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    decoded = decode(encode(read_documents(spark, folder), rank_file), rank_file)
    written = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(written, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
