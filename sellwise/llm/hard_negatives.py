"""Mining of hard negatives: rows of another label that score just below an anchor's positives.

Anchors are joined by minimum spanning trees. A row's score at one anchor bounds its score at
the next: the two differ by at most the distance of the anchors times the length of the row's
vector. Only rows whose bounds meet the wanted window are scored again. The rows are spread
over tasks; anchors come in blocks of bounded size, each compared with all rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellwise.llm.tables import frugal, materialize
from sellwise.llm.top_rows import top_rows

SCALE = 256  # vector components are compared as whole 256ths
POSITIVES, NEGATIVES = 5, 3
LOW, HIGH = 50, 95  # per cent of the positive's score
TREE_ANCHORS = 2048
BLOCK_TREES = 8
TASK_ROWS = 8192
ROWS_AT_ONCE = 1024
NONE = np.iinfo(np.int64).min


@dataclass
class Tree:
    """Anchors in an order in which each comes after its parent."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    parents: np.ndarray  # position of the parent; the first anchor is its own
    edges: np.ndarray  # distance to the parent


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of whole numbers; shorter ones end in zeros."""
    sizes = column.value_lengths().to_numpy()
    out = np.zeros((len(column), width), np.int64)
    out[np.repeat(np.arange(len(sizes)), sizes), np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = column.flatten()
    return out


def span(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> Tree:
    """The minimum spanning tree of some anchors, grown from the first."""
    exact = vectors.astype(float)
    squares = (exact**2).sum(axis=1)

    def distances(i: int) -> np.ndarray:
        # The margin covers rounding, so the distances stay upper bounds.
        return np.sqrt(np.maximum(squares + squares[i] - 2 * exact @ exact[i], 0) + 1e-12 * (squares + squares[i])) + 1e-6

    order, parents, edges = [0], [0], [0.0]
    nearest, links = distances(0), np.zeros(len(ids), np.int64)
    nearest[0] = np.inf
    for place in range(1, len(ids)):
        new = int(nearest.argmin())
        order.append(new)
        parents.append(links[new])
        edges.append(nearest[new])
        nearest[new] = np.inf
        to = distances(new)
        closer = (to < nearest) & np.isfinite(nearest)
        nearest[closer], links[closer] = to[closer], place
    return Tree(ids[order], labels[order], vectors[order], np.array(parents), np.array(edges))


class Rows:
    """Some rows of the table, scored against the anchors of a tree."""

    def __init__(self, batch: pa.RecordBatch, width: int):
        self.ids, self.labels = batch["vec_id"].to_numpy(), batch["label"].to_numpy()
        self.vectors = matrix(batch["vector"], width)
        exact = self.vectors.astype(float)
        self.lengths = np.sqrt((exact**2).sum(axis=1))
        self.exact = exact

    def score(self, rows: np.ndarray, anchor: np.ndarray) -> np.ndarray:
        """Exact whole scores; doubles serve as long as they hold every partial sum."""
        if self.lengths.max(initial=0) * np.sqrt((anchor.astype(float) ** 2).sum()) < 2**52:
            return (self.exact[rows] @ anchor.astype(float)).astype(np.int64)
        return self.vectors[rows] @ anchor

    def walk(self, tree: Tree, wanted) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(anchor, rows, scores) for every anchor; ``wanted(anchor)`` gives rows and the window of their scores."""
        low, high = np.empty((2, len(tree.ids), len(self.ids)))
        for i, parent in enumerate(tree.parents):
            reach = tree.edges[i] * self.lengths
            low[i], high[i] = low[parent] - reach, high[parent] + reach
            if i == 0:
                low[0], high[0] = -np.inf, np.inf
            mine, least, most = wanted(i)
            rows = np.flatnonzero((mine if i else True) & (high[i] >= least) & (low[i] <= most))
            scores = self.score(rows, tree.vectors[i])
            low[i, rows] = high[i, rows] = scores
            inside = mine[rows] & (scores >= least) & (scores <= most)
            yield i, rows[inside], scores[inside]


def _best(scores: np.ndarray, ids: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    first = np.lexsort((ids, -scores))[:count]
    return scores[first], ids[first]


def _rows_of(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[Rows]:
    for batch in batches:
        for at in range(0, len(batch), ROWS_AT_ONCE):
            yield Rows(batch.slice(at, ROWS_AT_ONCE), width)


def _found(best: dict, names: list[str]) -> pa.RecordBatch:
    """A batch of (key..., id, score) from the best rows of each key."""
    rows = [(*key, i, s) for key, (scores, ids) in best.items() for s, i in zip(scores.tolist(), ids.tolist(), strict=True)]
    columns = zip(*rows, strict=True) if rows else [[]] * len(names)
    return pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=names)


def find_positives(vectors: DataFrame, trees: list[Tree], width: int, count: int) -> DataFrame:
    """(anchor_id, positive_id, positive_score): each task's best rows of the anchor's label."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, np.int64)
        best = {(int(i),): (none, none) for tree in trees for i in tree.ids}
        for rows in _rows_of(batches, width):
            for tree in trees:

                def wanted(i: int, rows: Rows = rows, tree: Tree = tree) -> tuple:
                    known = best[(int(tree.ids[i]),)][0]
                    least = known[-1] if len(known) == count else -np.inf
                    return (rows.labels == tree.labels[i]) & (rows.ids != tree.ids[i]), least, np.inf

                for i, found, scores in rows.walk(tree, wanted):
                    known = best[(int(tree.ids[i]),)]
                    best[(int(tree.ids[i]),)] = _best(np.r_[known[0], scores], np.r_[known[1], rows.ids[found]], count)
        yield _found(best, ["anchor_id", "positive_id", "positive_score"])

    return vectors.mapInArrow(frugal(run), "anchor_id long, positive_id long, positive_score long")


def find_negatives(vectors: DataFrame, trees: list[Tree], width: int, positives: dict, count: int) -> DataFrame:
    """(anchor_id, positive_id, positive_score, negative_id, negative_score): each task's best in the windows.

    ``positives`` holds (positive_id, positive_score) pairs by anchor.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, np.int64)
        windows = {
            a: [(i, s, -(-LOW * s // 100), HIGH * s // 100) for i, s in pairs if LOW * s <= HIGH * s] for a, pairs in positives.items()
        }
        best = {(a, i, s): (none, none) for a, found in windows.items() for i, s, _, _ in found}

        def least_wanted(anchor: int, window: tuple) -> int:
            known = best[(anchor, *window[:2])][0]
            return known[-1] if len(known) == count else window[2]

        for rows in _rows_of(batches, width):
            for tree in trees:

                def wanted(i: int, rows: Rows = rows, tree: Tree = tree) -> tuple:
                    mine = windows.get(int(tree.ids[i]), [])
                    least = min((least_wanted(int(tree.ids[i]), w) for w in mine), default=np.inf)
                    return rows.labels != tree.labels[i], least, max((w[3] for w in mine), default=-np.inf)

                for i, found, scores in rows.walk(tree, wanted):
                    anchor = int(tree.ids[i])
                    for window in windows.get(anchor, []):
                        key = (anchor, *window[:2])
                        inside = (scores >= least_wanted(anchor, window)) & (scores <= window[3])
                        if inside.any():
                            known = best[key]
                            best[key] = _best(np.r_[known[0], scores[inside]], np.r_[known[1], rows.ids[found[inside]]], count)
        yield _found(best, ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    schema = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    return vectors.mapInArrow(frugal(run), schema)


def whole_vectors(embeddings: DataFrame) -> DataFrame:
    """(vec_id, label, vector): the rows that take part, with components as whole 256ths."""
    good = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("long"))
    rows = embeddings.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & good)
    rows = rows.select("vec_id", F.struct(F.col("label").cast("long").alias("label"), vector.alias("vector")).alias("row"))
    return rows.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*")


def plant_trees(anchors: DataFrame, width: int) -> DataFrame:
    """One row (tree, ids, labels, vectors, parents, edges) per spanning tree of up to about TREE_ANCHORS anchors."""
    trees = anchors.count() // TREE_ANCHORS + 1

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(list(batches)).combine_chunks()
        vectors = matrix(rows["vector"].combine_chunks(), width)
        tree = span(rows["vec_id"].to_numpy(), rows["label"].to_numpy(), vectors)
        parts = [tree.ids, tree.labels, tree.vectors, tree.parents, tree.edges]
        columns = [rows["tree"].combine_chunks()[:1], *(pa.array([x.tobytes()], pa.binary()) for x in parts)]
        yield pa.record_batch(columns, names=["tree", "ids", "labels", "vectors", "parents", "edges"])

    named = anchors.withColumn("tree", F.pmod(F.xxhash64("vec_id"), F.lit(trees)))
    schema = "tree long, ids binary, labels binary, vectors binary, parents binary, edges binary"
    return named.groupBy("tree").applyInArrow(frugal(grow), schema)


def _read_tree(row, width: int) -> Tree:
    ids, labels, vectors, parents = (np.frombuffer(row[n], np.int64) for n in ("ids", "labels", "vectors", "parents"))
    return Tree(ids, labels, vectors.reshape(len(ids), width), parents, np.frombuffer(row["edges"]))


def mine_negatives(embeddings: DataFrame, anchor_every: int = 50) -> DataFrame:
    """Hard negatives: anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    Anchors are the rows whose vec_id is divisible by ``anchor_every``. The score of two
    rows is the inner product of their vectors in whole 256ths, and must fit 64 bits. An
    anchor's positives are the 5 best other rows of its label. The negatives of a positive
    are the 3 best rows of other labels with 50 to 95 per cent of its score. Equal scores
    go by vec_id.

    Rows without vec_id, label or vector, or with a null or non-finite component, take no
    part. Rows that share a vec_id count once, the least label and vector. Shorter vectors
    end in zeros. An anchor without positives, and a positive without negatives, give no rows.
    """
    vectors = materialize(whole_vectors(embeddings), "vectors")
    rows, width = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    width = width or 0
    anchors = vectors.where(F.col("vec_id") % anchor_every == 0)
    trees = materialize(plant_trees(anchors, width), "trees")
    dealt = vectors.repartition(rows // TASK_ROWS + 1)
    blocks = trees.count() // BLOCK_TREES + 1
    result = embeddings.sparkSession.createDataFrame(
        [], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    )
    for block in range(blocks):
        block_trees = [_read_tree(row, width) for row in trees.where(F.pmod("tree", F.lit(blocks)) == block).collect()]
        if not block_trees:
            continue
        best = top_rows(
            materialize(find_positives(dealt, block_trees, width, POSITIVES), "positives"),
            ["anchor_id"], [F.desc("positive_score"), F.asc("positive_id")], POSITIVES, "positive_id",
        )
        positives: dict[int, list[tuple[int, int]]] = {}
        for row in best.collect():
            positives.setdefault(row["anchor_id"], []).append((row["positive_id"], row["positive_score"]))
        found = materialize(find_negatives(dealt, block_trees, width, positives, NEGATIVES), "negatives")
        order = [F.desc("negative_score"), F.asc("negative_id")]
        result = result.union(top_rows(found, ["anchor_id", "positive_id"], order, NEGATIVES, "negative_id").select(result.columns))
    return result
