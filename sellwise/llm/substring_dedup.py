"""Removal of passages that occur earlier in the corpus, by level-wise doubling.

A window of ``WINDOW`` words can repeat only if its parts do. So the first level looks
at runs of half that length and drops the windows around runs that occur once; the
windows left are compared at full length, twice the run. Of all runs in a window only
the one with the smallest hash is looked at: equal windows choose the same run.

Hashes travel as packed arrays, one row for each bucket of hashes and slice of the
table, and what is found goes back the same way. What a slice can decide by itself (runs that it holds twice, windows that it
holds earlier) travels once, however often it occurs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellwise.llm.tables import read_documents
from sellwise.llm.words import Words, hash_words, slices, window_hashes

WINDOW = 20
BUCKET_BYTES = 64 << 20
PACKET = "bucket int, slice long, row_keys binary, doc_ids binary, hashes binary, docs binary, starts binary, echoes binary, known_docs binary, known_starts binary"
PLACES = "slice long, row_keys binary, docs binary, starts binary"
SPANS = "row_key long, starts array<int>, counts array<int>"
FIRST = -(1 << 63)  # a null doc_id comes before all others


def _choose_runs(words: Words, runs: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Start of every window that lies in one text, and the start of its run with the smallest hash."""
    length = window - window // 2 + 1  # runs in a window
    least, where = runs, np.arange(len(runs))
    width = 1
    while width < length:
        step = min(width, length - width)
        left, right = least[: len(least) - step], least[step:]
        later = right < left
        where = np.where(later, where[step:], where[: len(where) - step])
        least = np.where(later, right, left)
        width += step
    counts = np.maximum(np.diff(words.offsets) - window + 1, 0)
    starts = np.repeat(words.offsets[:-1] - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
    return starts, where[starts] if len(starts) else starts


def _packets(
    words: Words, keys: np.ndarray, doc_ids: np.ndarray, buckets: int,
    bucket: np.ndarray, hashes: np.ndarray, starts: np.ndarray, echoes: np.ndarray, known: np.ndarray,
) -> Iterator[dict]:
    """Rows for each bucket: hashes with their places, repeated hashes (echoes), and places decided already."""
    order = np.argsort(bucket, kind="stable")
    bucket, hashes, starts = bucket[order], hashes[order], starts[order]
    cuts = np.searchsorted(bucket, np.arange(buckets + 1))
    echo_bucket = echoes % np.uint64(buckets)
    docs = np.searchsorted(words.offsets, starts, side="right") - 1
    known_docs = np.searchsorted(words.offsets, known, side="right") - 1
    for b in range(buckets):
        mine, own = slice(cuts[b], cuts[b + 1]), known_docs % buckets == b
        named, local = np.unique(np.r_[docs[mine], known_docs[own]], return_inverse=True)
        count = cuts[b + 1] - cuts[b]
        told = echoes[echo_bucket == b]
        if len(named) or len(told):
            first = words.offsets[np.r_[docs[mine], known_docs[own]]]
            places = np.r_[starts[mine], known[own]] - first
            yield {
                "bucket": b, "row_keys": keys[named].tobytes(), "doc_ids": doc_ids[named].tobytes(),
                "hashes": hashes[mine].tobytes(), "docs": _pack(local[:count]), "starts": _pack(places[:count]),
                "echoes": told.tobytes(), "known_docs": _pack(local[count:]), "known_starts": _pack(places[count:]),
            }


def _to_batch(rows: list[dict]) -> pa.RecordBatch:
    types = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
    fields = [pa.field(*(n if i == 0 else types[n] for i, n in enumerate(c.split()))) for c in PACKET.split(", ")]
    return pa.RecordBatch.from_pylist(rows, schema=pa.schema(fields))


def _pack(values: np.ndarray) -> bytes:
    """Differences of neighbours, which are mostly 0 or 1 and compress well."""
    return np.diff(values, prepend=0).astype("<i4").tobytes()


def _unpack(data: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(data, "<i4"), dtype=np.int64)


def _spans(keys: np.ndarray, docs: np.ndarray, starts: np.ndarray) -> pa.RecordBatch:
    """Group places by document and join neighbouring starts to (start, count)."""
    order = np.lexsort((starts, docs))
    docs, starts = docs[order], starts[order]
    heads = np.flatnonzero(np.r_[True, (docs[1:] != docs[:-1]) | (starts[1:] != starts[:-1] + 1)][: len(docs)])
    counts = np.diff(np.r_[heads, len(docs)])
    named, begins = np.unique(docs[heads], return_index=True)
    offsets = pa.array(np.r_[begins, len(heads)].astype(np.int32))
    lists = [pa.ListArray.from_arrays(offsets, pa.array(x.astype(np.int32))) for x in (starts[heads], counts)]
    return pa.record_batch([pa.array(keys[named]), *lists], names=["row_key", "starts", "counts"])


def _marked(part: pa.RecordBatch, words: Words, extra: int = 0) -> np.ndarray:
    """True for every word in the spans of its text, each span reaching ``extra`` words further."""
    lists, counts = part["starts"], part["counts"]
    sizes = np.diff(lists.offsets.to_numpy())
    first = np.repeat(words.offsets[:-1], sizes) + lists.flatten().to_numpy()
    change = np.zeros(len(words.hashes) + 1, dtype=np.int64)
    np.add.at(change, first, 1)
    np.add.at(change, first + counts.flatten().to_numpy() + extra, -1)
    return np.cumsum(change[:-1]) > 0


def _seen_twice(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which hashes occur once here, and the distinct ones that occur more often."""
    values, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    return counts[inverse] == 1, values[counts > 1]


def _numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Slices of a partition, each with a number of its own in the whole table."""
    return enumerate(slices(batches, "text"), TaskContext.get().partitionId() << 32)


def _ids(part: pa.RecordBatch) -> np.ndarray:
    return part["doc_id"].fill_null(FIRST).to_numpy()


def repeated_runs(texts: DataFrame, window: int, buckets: int) -> DataFrame:
    """First level: by row_key, the starts of chosen half-length runs that occur at least twice.

    The hashes are cut to 32 bits within a bucket. A chance match only keeps a window for
    the next level, which compares in full.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, part in _numbered(batches):
            words = hash_words(part["text"])
            runs = window_hashes(words.hashes, window // 2)
            chosen = np.unique(_choose_runs(words, runs, window)[1])
            hashes = runs[chosen]
            single, echoes = _seen_twice(hashes)
            rows = _packets(
                words, part["row_key"].to_numpy(), _ids(part), buckets, hashes[single] % np.uint64(buckets),
                (hashes[single] >> np.uint64(32)).astype("<u4"), chosen[single], echoes, chosen[~single],
            )
            yield _to_batch([r | {"slice": number, "doc_ids": b""} for r in rows])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packets = [row for batch in batches for row in batch.to_pylist()]
        sent = [np.frombuffer(p["hashes"], "<u4") for p in packets]
        told = [(np.frombuffer(p["echoes"], "<u8") >> np.uint64(32)).astype("<u4") for p in packets]
        values, counts = np.unique(np.concatenate([*sent, *told, *told]), return_counts=True)
        repeated = values[counts > 1]
        for packet, hashes in zip(packets, sent, strict=True):
            again = np.isin(hashes, repeated)
            docs = np.r_[_unpack(packet["docs"])[again], _unpack(packet["known_docs"])]
            starts = np.r_[_unpack(packet["starts"])[again], _unpack(packet["known_starts"])]
            if len(docs):
                yield _places(packet, docs, starts)

    return _gather(texts.mapInArrow(send, PACKET).groupBy("bucket").applyInArrow(count, PLACES))


def _places(packet: dict, docs: np.ndarray, starts: np.ndarray) -> pa.RecordBatch:
    """One packed row of places found for a slice."""
    columns = [pa.array([packet["slice"]]), *(pa.array([x], pa.binary()) for x in (packet["row_keys"], _pack(docs), _pack(starts)))]
    return pa.record_batch(columns, names=["slice", "row_keys", "docs", "starts"])


def _gather(places: DataFrame) -> DataFrame:
    """One row per text with all its spans, from the places found for each slice."""

    def unite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in batch.to_pylist()]
        keys = np.concatenate([np.frombuffer(r["row_keys"], "<i8")[_unpack(r["docs"])] for r in rows])
        named, docs = np.unique(keys, return_inverse=True)
        yield _spans(named, docs, np.concatenate([_unpack(r["starts"]) for r in rows]))

    # Repeated rows can lie in two slices; their spans are equal, and one set of them is enough.
    spans = places.groupBy("slice").applyInArrow(unite, SPANS)
    return spans.groupBy("row_key").agg(F.max(F.struct("starts", "counts")).alias("spans")).select("row_key", "spans.*")


def later_windows(candidates: DataFrame, window: int, buckets: int) -> DataFrame:
    """Last level: by row_key, the windows whose words also start earlier in the corpus."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, part in _numbered(batches):
            words = hash_words(part["text"])
            runs = window_hashes(words.hashes, window // 2)
            starts, chosen = _choose_runs(words, runs, window)
            left = _marked(part, words)[chosen] if len(chosen) else np.zeros(0, bool)
            starts, chosen = starts[left], chosen[left]
            hashes = window_hashes(words.hashes, window)[starts]
            docs = np.searchsorted(words.offsets, starts, side="right") - 1
            ids, places = _ids(part)[docs], starts - words.offsets[docs]
            later = _later(hashes, ids, places)
            rows = _packets(
                words, part["row_key"].to_numpy(), _ids(part), buckets, runs[chosen[~later]] % np.uint64(buckets),
                hashes[~later], starts[~later], np.zeros(0, np.uint64), starts[later],
            )
            yield _to_batch([r | {"slice": number} for r in rows])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packets = [row for batch in batches for row in batch.to_pylist()]
        places = [(_unpack(p["docs"]), _unpack(p["starts"])) for p in packets]
        ids = [np.frombuffer(p["doc_ids"], "<i8")[docs] for p, (docs, _) in zip(packets, places, strict=True)]
        hashes = np.concatenate([np.frombuffer(p["hashes"], "<u8") for p in packets])
        later = _later(hashes, np.concatenate(ids), np.concatenate([starts for _, starts in places]))
        at = 0
        for packet, (docs, starts) in zip(packets, places, strict=True):
            mine = later[at : at + len(docs)]
            at += len(docs)
            docs = np.r_[docs[mine], _unpack(packet["known_docs"])]
            starts = np.r_[starts[mine], _unpack(packet["known_starts"])]
            if len(docs):
                yield _places(packet, docs, starts)

    return _gather(candidates.mapInArrow(send, PACKET).groupBy("bucket").applyInArrow(compare, PLACES))


def _later(hashes: np.ndarray, ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """True where an equal hash has a smaller (id, start)."""
    order = np.lexsort((starts, ids, hashes))
    h, i, s = hashes[order], ids[order], starts[order]
    heads = np.flatnonzero(np.r_[True, h[1:] != h[:-1]][: len(h)])
    first = np.repeat(heads, np.diff(np.r_[heads, len(h)]))
    out = np.zeros(len(h), dtype=bool)
    out[order] = (i != i[first]) | (s != s[first])
    return out


def count_buckets(documents: DataFrame) -> int:
    """Number of buckets that windows are compared in: each stands for about BUCKET_BYTES of text."""
    return 1 + (documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BUCKET_BYTES


def remove_repeats(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove every word in a window that also starts earlier: in a smaller doc_id, or before in the text.

    Gives one row per document: ``doc_id``, ``text``, ``others`` (a struct of its other
    columns, so their names cannot clash), ``n_words``, ``n_removed`` and ``kept_text``, the
    words left joined by single spaces. Windows are judged on the input, not on what is
    left. A null text has no words; texts shorter than a window stay whole. A null doc_id
    comes first. Rows with the same doc_id count as one place, so repeated rows do not
    remove each other. ``window`` is even.
    """
    buckets = count_buckets(documents)
    others = [c for c in documents.columns if c not in ("doc_id", "text")]
    columns = [F.xxhash64("doc_id", "text").alias("row_key"), F.col("doc_id"), F.col("text")]
    texts = documents.select(*columns)
    runs = repeated_runs(texts, window, buckets)
    removed = later_windows(texts.join(runs, "row_key"), window, buckets)
    # Without other columns, this join reuses the shuffled texts of the one above.
    whole = documents.select(*columns, F.struct(*others).alias("others")) if others else texts
    none = F.array().cast("array<int>")
    joined = whole.join(removed, "row_key", "left").withColumns(
        {"starts": F.coalesce("starts", none), "counts": F.coalesce("counts", none)}
    )
    if not others:
        joined = joined.withColumn("others", F.lit(None).cast("struct<none:int>"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            words = hash_words(part["text"])
            gone = _marked(part, words, window - 1)
            totals = np.r_[0, np.cumsum(gone)]
            texts = []
            for a, b in zip(words.offsets, words.offsets[1:], strict=False):
                left = np.flatnonzero(~gone[a:b]) + a
                texts.append(_join(words, left))
            yield pa.record_batch(
                [
                    part["doc_id"],
                    part["text"],
                    part["others"],
                    pa.array(np.diff(words.offsets)),
                    pa.array(np.diff(totals[words.offsets])),
                    pa.array(texts, pa.binary()).cast(pa.string()),
                ],
                names=["doc_id", "text", "others", "n_words", "n_removed", "kept_text"],
            )

    kind = joined.schema["others"].dataType.simpleString()
    schema = f"doc_id long, text string, others {kind}, n_words long, n_removed long, kept_text string"
    return joined.mapInArrow(keep, schema)


def _join(words: Words, chosen: np.ndarray) -> bytes:
    """The chosen words with one space between them."""
    if not len(chosen):
        return b""
    sizes = words.ends[chosen] - words.starts[chosen] + 1
    ends = np.cumsum(sizes)
    source = np.arange(ends[-1]) + np.repeat(words.starts[chosen] - (ends - sizes), sizes)
    out = words.data[np.minimum(source, len(words.data) - 1)]
    out[ends - 1] = 32
    return out[:-1].tobytes()


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What passage removal takes from each document of a folder."""
    result = remove_repeats(read_documents(spark, folder).select("doc_id", "text"))
    return result.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def drop_passages(documents: DataFrame) -> DataFrame:
    """The documents without repeated passages, with the same columns.

    Texts that lose nothing stay as they are. Documents that lose every word are left out.
    """
    result = remove_repeats(documents)
    changed = F.col("n_removed") > 0
    text = F.when(changed, F.col("kept_text")).otherwise(F.col("text"))
    columns = []
    for name in documents.columns:
        value = text if name == "text" else F.col(name if name == "doc_id" else f"others.`{name}`")
        if name == "n_chars":
            value = F.when(changed, F.length("kept_text")).otherwise(value)
        columns.append(value.cast(documents.schema[name].dataType).alias(name))
    return result.where(~changed | (F.col("n_removed") < F.col("n_words"))).select(*columns)
