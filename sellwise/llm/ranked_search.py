"""Ranked lexical search of many short queries over all documents.

Each task inverts its documents slice by slice and reads the postings of a query term at a
time, the rarest term first. Every document that holds a term gets an accumulator. Once the
terms that are left cannot lift a new document to the score of the current k-th best, no
accumulators are added; those that exist go on being updated, so their scores are exact.
Spark merges the best documents of all tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellwise.llm.tables import frugal, materialize, read_documents
from sellwise.llm.top_rows import top_rows
from sellwise.llm.words import hash_words, slices

RESULTS = 20
# Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
BETWEEN_TERMS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
QUERY_BYTES = 4 << 20
SEGMENT_BYTES = 16 << 20
LAST_ID = np.iinfo(np.int64).max


@dataclass
class Queries:
    """A block of queries: each is a list of (term number, repeats)."""

    item_ids: list[int | None]
    terms: np.ndarray  # sorted term hashes
    wanted: list[list[tuple[int, int]]]


@dataclass
class Statistics:
    """What scores need to know about the whole corpus."""

    documents: int  # documents with a term
    length: int  # all their terms
    weights: np.ndarray  # by term number
    holders: np.ndarray  # documents holding the term


def read_queries(rows: list[tuple[int | None, str]]) -> Queries:
    """Number the terms of (item_id, text) rows."""
    words = hash_words(pa.array([text for _, text in rows], pa.string()), fold_case=True, between=BETWEEN_TERMS)
    terms, numbers = np.unique(words.hashes, return_inverse=True)
    wanted = []
    for a, b in zip(words.offsets, words.offsets[1:], strict=False):
        found, repeats = np.unique(numbers[a:b], return_counts=True)
        wanted.append(list(zip(found.tolist(), repeats.tolist(), strict=True)))
    return Queries([item_id for item_id, _ in rows], terms, wanted)


def postings(texts: pa.Array, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Term numbers, documents and occurrences, sorted by term; and the number of terms of each document."""
    words = hash_words(texts, fold_case=True, between=BETWEEN_TERMS)
    lengths = np.diff(words.offsets)
    at = np.minimum(np.searchsorted(terms, words.hashes), len(terms) - 1)
    hit = terms[at] == words.hashes
    pairs = at[hit] * len(texts) + np.repeat(np.arange(len(texts)), lengths)[hit]
    pairs, occurrences = np.unique(pairs, return_counts=True)
    return pairs // len(texts), pairs % len(texts), occurrences, lengths


def measure(texts: DataFrame, terms: np.ndarray) -> Statistics:
    """Corpus statistics for ``terms``, summed per task and then by Spark."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(len(terms) + 2, np.int64)
        for part in slices(batches, "text", SEGMENT_BYTES):
            numbers, _, _, lengths = postings(part["text"], terms)
            sums[:-2] += np.bincount(numbers, minlength=len(terms))
            sums[-2:] += np.count_nonzero(lengths), lengths.sum()
        found = np.flatnonzero(sums)
        yield pa.record_batch([pa.array(found), pa.array(sums[found])], names=["number", "total"])

    rows = texts.select("text").mapInArrow(frugal(count), "number long, total long")
    totals = np.zeros(len(terms) + 2, np.int64)
    for number, total in rows.groupBy("number").agg(F.sum("total")).collect():
        totals[number] = total
    holders, documents, length = totals[:-2], int(totals[-2]), int(totals[-1])
    weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holders.tolist()]
    return Statistics(documents, length, np.array(weights, np.int64), holders)


class Segment:
    """The inverted documents of one slice."""

    def __init__(self, part: pa.RecordBatch, terms: np.ndarray, known: Statistics):
        self.ids = part["doc_id"].fill_null(LAST_ID).to_numpy()
        numbers, self.documents, occurrences, lengths = postings(part["text"], terms)
        self.borders = np.searchsorted(numbers, np.arange(len(terms) + 1))
        spread = 75 + 25 * lengths * known.documents // max(known.length, 1)
        gains = 1_000_000_000 * occurrences // (1000 * occurrences + 12 * spread[self.documents])
        self.gains = gains * known.weights[numbers]
        self.most = np.zeros(len(terms), np.int64)
        held = np.flatnonzero(np.diff(self.borders))
        if len(held):
            self.most[held] = np.maximum.reduceat(self.gains, self.borders[held])

    def search(self, wanted: list[tuple[int, int]], count: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """(scores, doc_ids) of documents that may be among the ``count`` best.

        ``wanted`` has the rarest term first; ``least`` is the count-th best score known so far.
        """
        bounds = [self.most[term] * repeats for term, repeats in wanted]
        left = sum(bounds)
        scores = np.zeros(len(self.ids), np.int64)
        adding = True
        for (term, repeats), bound in zip(wanted, bounds, strict=True):
            a, b = self.borders[term], self.borders[term + 1]
            documents, gains = self.documents[a:b], self.gains[a:b] * repeats
            if adding:
                if count <= len(scores):
                    least = max(least, int(np.partition(scores, -count)[-count]))
                adding = left >= least
            if not adding:
                known = scores[documents] > 0
                documents, gains = documents[known], gains[known]
            scores[documents] += gains
            left -= bound
        found = np.flatnonzero(scores >= max(least, 1))
        return scores[found], self.ids[found]


def rank_documents(documents: DataFrame, queries: Queries, known: Statistics, count: int) -> DataFrame:
    """(query, item_id, doc_id, score): each task's ``count`` best documents for every query."""
    wanted = [sorted(terms, key=lambda t: (known.holders[t[0]], t[0])) for terms in queries.wanted]

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, np.int64)
        best = [(none, none)] * len(wanted)
        for part in slices(batches, "text", SEGMENT_BYTES):
            segment = Segment(part, queries.terms, known)
            for i, terms in enumerate(wanted):
                scores, ids = best[i]
                least = int(scores[-1]) if len(scores) == count else 0
                more, more_ids = segment.search(terms, count, least)
                if len(more):
                    scores, ids = np.r_[scores, more], np.r_[ids, more_ids]
                    first = np.lexsort((ids, -scores))[:count]
                    best[i] = scores[first], ids[first]
        sizes = [len(scores) for scores, _ in best]
        numbers = np.repeat(np.arange(len(best)), sizes)
        ids = np.concatenate([none, *(ids for _, ids in best)])
        yield pa.record_batch(
            [
                pa.array(numbers), pa.array([queries.item_ids[i] for i in numbers], pa.int64()),
                pa.array(ids, mask=ids == LAST_ID), pa.array(np.concatenate([none, *(scores for scores, _ in best)])),
            ],
            names=["query", "item_id", "doc_id", "score"],
        )

    schema = "query long, item_id long, doc_id long, score long"
    return documents.select("doc_id", "text").mapInArrow(frugal(rank), schema)


def search_documents(documents: DataFrame, items: DataFrame, count: int = RESULTS) -> DataFrame:
    """The ``count`` best documents for each item: item_id, rank, doc_id, score.

    A document's score sums, over the item's terms with their repeats, the term's weight
    times a share that rises with its occurrences and falls with the document's length; all
    in whole numbers. Equal scores go by doc_id, a missing one last. A-Z count as a-z.

    Null and empty texts have no terms and are never found. Items equal in item_id and text
    count once; items that share only the item_id are ranked each on its own, and items
    without terms give no rows. Rows that repeat a doc_id are documents of their own.
    Other columns are not read. Terms are compared by 64-bit hashes.

    Queries are taken in blocks of about QUERY_BYTES of text, each of which reads the
    documents twice: once for the statistics and once for the ranking.
    """
    items = items.where("text is not null").select(F.col("item_id").cast("long"), "text").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // QUERY_BYTES + 1
    found = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        queries = read_queries([(row["item_id"], row["text"]) for row in rows])
        if not len(queries.terms):
            continue
        ranked = materialize(rank_documents(documents, queries, measure(documents, queries.terms), count), "ranked")
        order = [F.desc("score"), F.asc_nulls_last("doc_id")]
        found.append(top_rows(ranked, ["query"], order, count, "doc_id").select("item_id", "rank", "doc_id", "score"))
    if not found:
        return documents.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    result = found[0]
    for more in found[1:]:
        result = result.union(more)
    return result


def benchmark_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best documents of a folder for each item of its ``benchmark`` table."""
    return search_documents(read_documents(spark, folder), spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet"))
