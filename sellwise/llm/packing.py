"""Packing of token sequences: documents share fixed-length training sequences without padding.

The lengths' histogram defines a configuration linear program: choose how often to use each
pattern (a multiset of lengths that fits a sequence) so that all pieces are covered by the fewest
patterns. Neighbouring lengths are grouped, and multiplicative weights solve the program, with a
knapsack dynamic program that prices the best pattern under the current weights. Rounding puts real
pieces into the patterns. Short pieces, and those that rounding leaves, go by best fit into the gaps.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellwise.llm.chunks import library_encoder
from sellwise.llm.numbering import number_rows
from sellwise.llm.tables import materialize, read_documents

CAPACITY = 2048
GROUPS = 40
SMALL = 1 / 16
STEP = 0.2
COVERS = 20
SHARES = (1.0, 0.9, 0.7, 0.5)
TEXTS_AT_ONCE = 500
END_ID = 0

Patterns = list[tuple[tuple[int, ...], int]]  # lengths in a sequence, and number of such sequences


def group_lengths(counts: np.ndarray, capacity: int, groups: int = GROUPS) -> tuple[np.ndarray, np.ndarray]:
    """(largest length, number of pieces) of each group of neighbouring lengths, about equal in tokens.

    Lengths below SMALL of the capacity are left out: they fill gaps later.
    """
    lengths = np.flatnonzero(counts)
    lengths = lengths[lengths >= capacity * SMALL]
    if not len(lengths):
        return lengths, lengths
    tokens = np.cumsum(counts[lengths] * lengths)
    last = np.flatnonzero(np.diff(tokens * groups // (tokens[-1] + 1), append=groups))
    return lengths[last], np.diff(np.cumsum(counts[lengths])[last], prepend=0)


def best_pattern(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Copies of each size in the most valuable multiset that fits ``capacity``."""
    value = np.zeros(capacity + 1)
    taken = np.zeros((len(sizes), capacity + 1), dtype=np.int64)
    for i, (size, price) in enumerate(zip(sizes.tolist(), prices.tolist(), strict=True)):
        before = value.copy()
        for copies in range(1, capacity // size + 1):
            offered = before[: capacity + 1 - copies * size] + copies * price
            better = offered > value[copies * size :]
            value[copies * size :][better] = offered[better]
            taken[i, copies * size :][better] = copies
    pattern, room = np.zeros(len(sizes), dtype=np.int64), capacity
    for i in range(len(sizes) - 1, -1, -1):
        pattern[i] = taken[i, room]
        room -= int(pattern[i] * sizes[i])
    return pattern


def solve_configurations(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> dict[tuple[int, ...], float]:
    """Fractional number of sequences by pattern (copies of each size) that covers ``demand`` for every size.

    A size loses value as patterns cover it. The rounds go on until the least covered size has been covered
    COVERS times over; the mean of that many covers is close to the smallest one.
    """
    prices = sizes / capacity
    covered = np.zeros(len(sizes))
    used: dict[tuple[int, ...], float] = defaultdict(float)
    while len(sizes) and covered.min() < COVERS:
        pattern = best_pattern(sizes, prices, capacity)
        share = pattern / demand
        times = 1 / share.max()
        used[tuple(pattern.tolist())] += times
        covered += share * times
        prices = prices * np.exp(-STEP * share * times)
    return {pattern: times / covered.min() for pattern, times in used.items()}


def round_patterns(solution: dict[tuple[int, ...], float], sizes: np.ndarray, counts: np.ndarray, capacity: int) -> Patterns:
    """Whole numbers of sequences with pieces of real length in place of the groups' sizes.

    Each group gives its longest piece left. The last place of a sequence goes to the longest piece that fits, and
    the one before it to the piece that leaves the least room then. ``counts`` loses the pieces used. Fractions
    carry over to the next pattern.
    """
    lows = [1, *(sizes[:-1] + 1).tolist()]
    out, carried = [], 0.5
    for pattern, times in sorted(solution.items(), reverse=True, key=lambda p: p[0][::-1]):
        carried += times
        whole = int(carried)
        carried -= whole
        places = [i for i in range(len(sizes) - 1, -1, -1) for _ in range(pattern[i])]
        while whole:
            lengths, room = [], capacity
            for n, group in enumerate(places, 1):
                low, high = (1, room) if n == len(places) else (lows[group], min(room, int(sizes[group])))
                free = low + np.flatnonzero(counts[low : high + 1])
                if not len(free):
                    break
                best = -1
                if n == len(places) - 1:
                    fits = np.maximum.accumulate(np.where(counts[: room + 1] > 0, np.arange(room + 1), 0))
                    best = int((free + fits[room - free]).argmax())
                lengths.append(int(free[best]))
                counts[lengths[-1]] -= 1
                room -= lengths[-1]
            np.add.at(counts, lengths, 1)
            if len(lengths) < len(places):
                break
            items, copies = np.unique(lengths, return_counts=True)
            equal = int(min(whole, (counts[items] // copies).min()))
            counts[items] -= copies * equal
            whole -= equal
            out.append((tuple(lengths), equal))
    return out


def best_fit(counts: np.ndarray, capacity: int, begun: Patterns = ()) -> Patterns:
    """Best fit in decreasing order into the sequences ``begun`` and new ones, moving all equal pieces and sequences at once."""
    room: list[Patterns] = [[] for _ in range(capacity + 1)]
    for pattern, times in begun:
        room[capacity - sum(pattern)].append((pattern, times))
    filled = np.array([bool(groups) for groups in room])
    for length in np.flatnonzero(counts)[::-1].tolist():
        rest = int(counts[length])
        while rest:
            free = length + int(filled[length:].argmax())
            if filled[free]:
                pattern, times = room[free].pop()
                put = min(rest, times)
                if times > put:
                    room[free].append((pattern, times - put))
                filled[free] = bool(room[free])
                rest -= put
                copies = 1
            else:
                pattern, free = (), capacity
                copies = min(rest, capacity // length)
                put = rest // copies
                rest -= put * copies
            left = free - length * copies
            room[left].append((pattern + (length,) * copies, put))
            filled[left] = True
    return [group for groups in room for group in groups]


def plan_sequences(counts: np.ndarray, capacity: int = CAPACITY) -> Patterns:
    """Patterns that hold exactly ``counts[length]`` pieces of each length.

    Fixing less of the solution leaves best fit more pieces to fill gaps with; the share of it that needs the
    fewest sequences is taken.
    """
    sizes, demand = group_lengths(counts, capacity)
    solution = solve_configurations(sizes, demand, capacity)
    plans = []
    for share in SHARES:
        left = counts.copy()
        begun = round_patterns({pattern: times * share for pattern, times in solution.items()}, sizes, left, capacity)
        plans.append(best_fit(left, capacity, begun))
    return min(plans, key=lambda plan: sum(times for _, times in plan))


def _places(patterns: Patterns) -> dict[int, np.ndarray]:
    """By length: rows (first rank, copies, first sequence, offset) of the runs of equal sequences."""
    runs: dict[int, list[tuple[int, int, int, int]]] = defaultdict(list)
    ranks: dict[int, int] = defaultdict(int)
    sequence = 0
    for pattern, times in patterns:
        offset = 0
        for length in sorted(set(pattern), reverse=True):
            copies = pattern.count(length)
            runs[length].append((ranks[length], copies, sequence, offset))
            ranks[length] += copies * times
            offset += copies * length
        sequence += times
    return {length: np.array(rows, dtype=np.int64) for length, rows in runs.items()}


def pack(pieces: DataFrame, key: list[str], capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a stored table of pieces with ``length`` 1 to ``capacity``.

    ``key`` names columns that tell pieces apart. Only the histogram of lengths, which has
    at most ``capacity`` rows, reaches the driver.
    """
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for length, count in pieces.groupBy("length").count().collect():
        counts[length] = count
    places = _places(plan_sequences(counts, capacity))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, ranks = batch["length"].to_numpy(), batch["_rank"].to_numpy()
            sequence, offset = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
            for length in np.unique(lengths).tolist():
                rows = np.flatnonzero(lengths == length)
                runs = places[length]
                first, copies, start, at = runs[np.searchsorted(runs[:, 0], ranks[rows], side="right") - 1].T
                times, copy = np.divmod(ranks[rows] - first, copies)
                sequence[rows], offset[rows] = start + times, at + copy * length
            names = [n for n in batch.schema.names if n != "_rank"]
            yield pa.record_batch(
                [*(batch[n] for n in names), pa.array(sequence), pa.array(offset)],
                names=[*names, "sequence_id", "offset"],
            )

    ranked = number_rows(pieces, "length", key, "_rank")
    ranked = ranked.withColumn("_rank", F.col("_rank").cast("long")).select(*pieces.columns, "_rank")
    schema = ", ".join(f"`{n}` {t}" for n, t in pieces.dtypes)
    return ranked.mapInArrow(place, f"{schema}, sequence_id long, offset long")


def cut_documents(documents: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Pieces of each document's ids (with end id 0): doc_id, piece, start, length, ids_crc32.

    ``with_ids`` adds the piece's ``token_ids``, little-endian unsigned 32-bit.

    Only documents longer than ``capacity`` are cut; their first piece takes what is left
    over by full pieces. A null text counts as empty and gives the end id alone.
    """
    end = np.array([END_ID], dtype="<u4").tobytes()
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "token_ids"][: 5 + with_ids]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()][: 5 + with_ids]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_encoder(tokenizer_file)
        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                rows = []
                ids = encoder.encode([t or "" for t in part["text"].to_pylist()])
                for doc_id, tokens in zip(part["doc_id"].to_pylist(), ids, strict=True):
                    tokens += end
                    total = len(tokens) // 4
                    borders = [0, *range((total - 1) % capacity + 1, total + 1, capacity)]
                    rows += [
                        (doc_id, n, a, b - a, zlib.crc32(own := tokens[4 * a : 4 * b]), own)[: len(names)]
                        for n, (a, b) in enumerate(zip(borders, borders[1:], strict=False))
                    ]
                columns = zip(*rows, strict=True)
                yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", token_ids binary" * with_ids
    return documents.select("doc_id", "text").mapInArrow(run, schema)


def pack_documents(
    documents: DataFrame, tokenizers: str | None = None, capacity: int = CAPACITY, with_ids: bool = False
) -> DataFrame:
    """Tokenize documents, cut the long ones and pack all pieces into sequences.

    With ``with_ids``, the ``token_ids`` of a sequence's pieces, joined in order of ``offset``, are ready to train on.

    ``tokenizers`` is the folder of tokenizer files, by default ``$TOKENIZER_DIR``. Rows
    that repeat a doc_id are packed each on its own; an empty table gives no pieces.
    """
    tokenizer_file = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = materialize(cut_documents(documents, tokenizer_file, capacity, with_ids), "pieces")
    return pack(pieces, ["doc_id", "piece", "ids_crc32"], capacity)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of a folder in as few sequences of 2048 tokens as the packing finds."""
    return pack_documents(read_documents(spark, folder))
