"""Near-duplicate documents by MinHash with tensored banding, confirmed on full shingle sets.

A small collection of band hashes is computed for each document. The keys of the hash
tables are all pairs of two bands, so a few dozen minhashes serve hundreds of tables.
Documents that share a table and whose sketches agree roughly form families. Within a
family, links are confirmed on the full sets of shingles.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellwise.config import broadcast_if_small
from sellwise.llm.components import connect
from sellwise.llm.single_rows import keep_one_each, row_key
from sellwise.llm.tables import frugal, materialize, read_documents
from sellwise.llm.words import hash_words, mix, slices, window_hashes

SHINGLE_WORDS = 5
SIMILARITY = 75  # per cent
# A pair with similarity 0.75 shares two or more of 20 bands of 3 with probability 0.9997.
BANDS, BAND_SIZE = 20, 3
SKETCH = 128
# Minhashes of the sketch that must agree before a pair is compared in full: over five
# standard deviations below what similarity 0.75 gives.
SKETCH_MATCHES = 70
SLICE_BYTES = 4 << 20
CELL_DOCUMENTS = 20_000
CELL_SHINGLES = 3_000_000

SEEDS = mix(np.arange(1, SKETCH + 1, dtype=np.uint64))


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all texts, and the offset of each text in them.

    A-Z count as a-z. A text of fewer than SHINGLE_WORDS words is one shingle; one without words has none.
    """
    words = hash_words(texts, fold_case=True)
    counts = np.diff(words.offsets)
    runs = np.maximum(counts - SHINGLE_WORDS + 1, 0)
    starts = np.repeat(words.offsets[:-1] - (np.cumsum(runs) - runs), runs) + np.arange(runs.sum())
    owners, hashes = np.repeat(np.arange(len(texts)), runs), window_hashes(words.hashes, SHINGLE_WORDS)[starts]
    short = np.flatnonzero((counts > 0) & (runs == 0))
    whole = [window_hashes(words.hashes[words.offsets[i] : words.offsets[i + 1]], counts[i])[0] ^ np.uint64(counts[i]) for i in short]
    owners, hashes = np.r_[owners, short], np.r_[hashes, np.array(whole, dtype=np.uint64)]
    order = np.lexsort((hashes, owners))
    owners, hashes = owners[order], hashes[order]
    new = np.r_[True, (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])][: len(hashes)]
    return hashes[new], np.searchsorted(owners[new], np.arange(len(texts) + 1))


def minhashes(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """SKETCH minhashes (unsigned 32-bit) of every non-empty set, one row each."""
    low, high = hashes.astype(np.uint32), (hashes >> np.uint64(32)).astype(np.uint32)
    heads = offsets[:-1][np.diff(offsets) > 0]
    out = np.zeros((len(heads), SKETCH), dtype=np.uint32)
    for k, seed in enumerate(SEEDS.tolist()):
        mixed = (low ^ (high * np.uint32(seed & 0xFFFFFFFF | 1))) * np.uint32(seed >> 32 | 1)
        out[:, k] = np.minimum.reduceat(mixed, heads) if len(heads) else 0
    return out


def describe(texts: DataFrame) -> DataFrame:
    """Per row of (row_key, doc_id, text): number of shingles, digest of their set, bands and sketch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", SLICE_BYTES):
            hashes, offsets = shingle_sets(part["text"])
            sizes = np.diff(offsets)
            full = np.flatnonzero(sizes)
            found = minhashes(hashes, offsets)
            grouped = found[:, : BANDS * BAND_SIZE].reshape(-1, BANDS, BAND_SIZE).astype(np.uint64)
            bands = np.zeros((len(part), BANDS), dtype=np.uint64)
            bands[full] = mix(mix(grouped[:, :, 0] | (grouped[:, :, 1] << np.uint64(32))) ^ grouped[:, :, 2])
            sketches = [None] * len(part)
            for i, row in zip(full.tolist(), found.astype(np.uint8), strict=True):
                sketches[i] = row.tobytes()
            digests = [
                hashlib.blake2b(hashes[a:b].tobytes(), digest_size=16).digest() if b > a else None
                for a, b in zip(offsets, offsets[1:], strict=False)
            ]
            ends = pa.array(np.arange(len(part) + 1, dtype=np.int32) * BANDS)
            yield pa.record_batch(
                [
                    part["row_key"], part["doc_id"], pa.array(sizes.astype(np.int64)), pa.array(digests, pa.binary()),
                    pa.ListArray.from_arrays(ends, pa.array(bands.reshape(-1).view(np.int64))), pa.array(sketches, pa.binary()),
                ],
                names=["row_key", "doc_id", "n_shingles", "node", "bands", "sketch"],
            )

    return texts.mapInArrow(
        frugal(run), "row_key long, doc_id long, n_shingles long, node binary, bands array<long>, sketch binary"
    )


def shared_tables(nodes: DataFrame) -> DataFrame:
    """(table_key, node, bucket_size) for table buckets with two nodes or more, equal buckets once.

    A band that a single document has cannot be part of a shared table key, so such bands
    go first, and keys are formed from the bands that are left.
    """
    bands = nodes.select("node", F.posexplode("bands").alias("band", "value"))
    shared = bands.groupBy("band", "value").count().where("count > 1").drop("count")
    left = bands.join(shared, ["band", "value"]).groupBy("node").agg(
        F.sort_array(F.collect_list(F.struct("band", "value"))).alias("left")
    )
    pairs = F.flatten(
        F.transform(
            "left", lambda a, i: F.transform(F.slice("left", i + 2, BANDS), lambda b: F.xxhash64(a, b))
        )
    )
    tables = materialize(left.select("node", F.explode(pairs).alias("table_key")), "tables")
    members = tables.groupBy("table_key").agg(
        F.count("*").alias("bucket_size"),
        F.bit_xor(F.xxhash64("node")).alias("one"),
        F.bit_xor(F.xxhash64(F.lit(1), "node")).alias("two"),
    )
    distinct = members.where("bucket_size > 1").groupBy("bucket_size", "one", "two").agg(
        F.min("table_key").alias("table_key")
    )
    return tables.join(distinct.select("table_key", "bucket_size"), "table_key")


def _cells(rows: DataFrame, group: str, blocks: F.Column) -> DataFrame:
    """Deal the rows of each group into cells that hold every pair of its ``blocks`` blocks."""
    mine, other = F.pmod(F.xxhash64("node"), F.col("_blocks")), F.col("_other")
    return (
        rows.withColumn("_blocks", blocks.cast("long"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1)))
        .withColumn("cell", F.struct(group, F.least(mine, other).alias("a"), F.greatest(mine, other).alias("b")))
        .drop("_blocks", "_other")
    )


def candidate_links(nodes: DataFrame) -> DataFrame:
    """Links (node, other) that join all nodes with similar sketches in a shared bucket.

    Within a bucket the links form a forest, so their number follows the bucket's size,
    not its square.
    """
    tables = materialize(shared_tables(nodes), "buckets")
    pairs = tables.where("bucket_size = 2").groupBy("table_key").agg(F.min("node").alias("node"), F.max("node").alias("other"))
    larger = tables.where("bucket_size > 2").join(nodes.select("node", "sketch"), "node")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(list(batches))
        names = rows["node"].to_pylist()
        sketches = np.frombuffer(b"".join(rows["sketch"].to_pylist()), np.uint8).reshape(-1, SKETCH)
        links = _spread(len(names), lambda i, rest: (sketches[rest] == sketches[i]).sum(axis=1) >= SKETCH_MATCHES)
        yield _named(names, links)

    cells = _cells(larger, "table_key", F.ceil(F.col("bucket_size") / CELL_DOCUMENTS))
    found = cells.select("cell", "node", "sketch").groupBy("cell").applyInArrow(frugal(link), "node binary, other binary")
    return pairs.select("node", "other").union(found)


def _named(names: list[bytes], links: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array([names[i] for i, _ in links], pa.binary()), pa.array([names[j] for _, j in links], pa.binary())],
        names=["node", "other"],
    )


def _spread(count: int, similar) -> list[tuple[int, int]]:
    """Links from the first item of each component to the others; ``similar(i, rest)`` tests i against items."""
    links, rest = [], np.arange(count)
    while len(rest):
        root, rest = int(rest[0]), rest[1:]
        front = [root]
        while front and len(rest):
            hit = similar(front.pop(), rest)
            near, rest = rest[hit], rest[~hit]
            front += near.tolist()
            links += [(root, i) for i in near.tolist()]
    return links


class SetIndex:
    """Sizes of intersections between one set and many, by an index from shingle to sets."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        _, codes = np.unique(np.concatenate(sets), return_inverse=True)
        self.codes = np.split(codes, np.cumsum(self.sizes)[:-1])
        self.members = np.zeros(0, np.int64)

    def _index(self, members: np.ndarray) -> None:
        codes = np.concatenate([self.codes[i] for i in members])
        order = np.argsort(codes, kind="stable")
        self.owners = np.repeat(members, self.sizes[members])[order]
        self.sorted, self.members = codes[order], members

    def similar(self, i: int, rest: np.ndarray) -> np.ndarray:
        """Which sets of ``rest`` have a Jaccard similarity of SIMILARITY per cent or more with set i."""
        if not len(self.members) or len(rest) * 2 < len(self.members):
            self._index(rest)
        begins = np.searchsorted(self.sorted, self.codes[i], side="left")
        counts = np.searchsorted(self.sorted, self.codes[i], side="right") - begins
        at = np.repeat(begins - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
        common = np.bincount(self.owners[at], minlength=len(self.sizes))[rest]
        return 100 * common >= SIMILARITY * (self.sizes[i] + self.sizes[rest] - common)


def confirmed_links(texts: DataFrame, nodes: DataFrame, families: DataFrame) -> DataFrame:
    """Links that hold on full shingle sets, as stars within each family (node, root)."""
    sizes = families.join(nodes.select("node", "row_key", "n_shingles"), "node")
    totals = sizes.groupBy("root").agg(F.ceil(F.sum("n_shingles") / CELL_SHINGLES).alias("blocks"))
    members = materialize(
        _cells(sizes.join(totals, "root"), "root", F.col("blocks")).select("row_key", "node", "cell"), "members"
    )
    wanted = texts.join(broadcast_if_small(members), "row_key").select("cell", "node", "text")

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", SLICE_BYTES):
            hashes, offsets = shingle_sets(part["text"])
            sets = [hashes[a:b].tobytes() for a, b in zip(offsets, offsets[1:], strict=False)]
            yield pa.record_batch([part["cell"], part["node"], pa.array(sets, pa.binary())], names=["cell", "node", "shingles"])

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows that repeat a doc_id and text give the same node twice.
        sets = {n: s for batch in batches for n, s in zip(batch["node"].to_pylist(), batch["shingles"].to_pylist(), strict=True)}
        names = sorted(sets)
        index = SetIndex([np.frombuffer(sets[n], np.uint64) for n in names])
        yield _named(names, _spread(len(names), index.similar))

    cell = wanted.schema["cell"].dataType.simpleString()
    return (
        wanted.mapInArrow(frugal(full_sets), f"cell {cell}, node binary, shingles binary")
        .groupBy("cell")
        .applyInArrow(frugal(confirm), "node binary, other binary")
    )


def find_near_copies(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    Documents are linked when their sets of distinct 5-word shingles have a Jaccard
    similarity of 0.75 or more, A-Z counting as a-z. ``component_id`` is the smallest
    doc_id that links lead to, and that document is kept. A null or empty text has no
    shingles and no links; shorter texts are one shingle. Rows that repeat a doc_id share
    its decision, and a row without doc_id stays only if no document it is linked with has
    one. Columns other than doc_id and text are not read.
    """
    return _judge_rows(documents).drop("row_key", "root")


def _judge_rows(documents: DataFrame) -> DataFrame:
    """The columns of find_near_copies, row_key, and ``root``, which names the linked group (null without shingles)."""
    texts = documents.select(row_key().alias("row_key"), "doc_id", "text")
    described = materialize(describe(texts), "described")
    # Documents with equal sets are one node, so a large group of copies is compared once.
    nodes = materialize(
        described.where("n_shingles > 0").groupBy("node").agg(
            F.min("doc_id").alias("least_id"), F.min("row_key").alias("row_key"), F.first("n_shingles").alias("n_shingles"),
            F.first("bands").alias("bands"), F.first("sketch").alias("sketch"),
        ),
        "nodes",
    )
    joined = connect(candidate_links(nodes))
    families = joined.union(joined.select(F.col("root").alias("node"), "root").distinct())
    linked = connect(confirmed_links(texts, nodes, families))
    roots = nodes.join(linked, "node", "left").select(
        "node", "least_id", F.coalesce("root", "node").alias("root")
    )
    least = roots.groupBy("root").agg(F.min("least_id").alias("component_id"))
    components = roots.join(least, "root").select("node", "root", "component_id")
    component = F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return described.select("row_key", "doc_id", "n_shingles", "node").join(components, "node", "left").select(
        "row_key", "root", "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies among all documents of a folder."""
    return find_near_copies(read_documents(spark, folder))


def drop_near_copies(documents: DataFrame) -> DataFrame:
    """One document of each group of near copies, columns unchanged.

    Documents without shingles are no copies of each other, unless equal in doc_id and text.
    """
    alone = F.when(F.col("root").isNull(), F.struct("doc_id", "row_key"))
    return keep_one_each(documents, _judge_rows(documents).withColumn("copies", F.struct("root", alone.alias("alone"))))
