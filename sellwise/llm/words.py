"""Word and window hashes of text columns, computed on whole Arrow batches with NumPy.

A word is a run of characters other than the six ASCII white-space characters
(space, tab, line feed, vertical tab, form feed, carriage return). The hashes
work on UTF-8 bytes, so no text is decoded or split into Python strings.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 21
# Longer words are hashed one by one: the multiplicative hash is weak only on very long inputs.
LONG_WORD_BYTES = 256
MULTIPLIER = 0x9E3779B97F4A7C15
INVERSE = pow(MULTIPLIER, -1, 1 << 64)
SPACES = np.zeros(256, dtype=bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True


@dataclass
class Words:
    """Words of a batch: ``offsets[i]:offsets[i + 1]`` are the words of text ``i``."""

    data: np.ndarray  # bytes of all texts
    starts: np.ndarray  # first byte of each word
    ends: np.ndarray  # byte after each word
    hashes: np.ndarray  # unsigned 64-bit hash of each word
    offsets: np.ndarray


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits; different inputs stay different."""
    x = values ^ (values >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    def table(base: int) -> np.ndarray:
        out = np.full(CHUNK_BYTES, base, dtype=np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)

    return table(MULTIPLIER), table(INVERSE)


@lru_cache(maxsize=4)
def _byte_values(fold_case: bool, between: bytes) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))
    values[np.frombuffer(between, dtype=bool)] = 0
    if fold_case:
        values[65:91] = values[97:123]
    return values


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a string column and the offset of each text in them; null counts as empty."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def hash_words(column: pa.Array, fold_case: bool = False, between: np.ndarray = SPACES) -> Words:
    """Find and hash every word of a string column; ``fold_case`` treats A-Z as a-z.

    ``between`` marks the byte values that separate words.
    """
    data, bounds = text_bytes(column)
    inside = ~between[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    heads = bounds[:-1][np.diff(bounds) > 0]
    first[heads] = inside[heads]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    tails = heads[1:] - 1
    last[tails] = inside[tails]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    hashes = np.zeros(len(starts), dtype=np.uint64)
    powers, inverses = _powers()
    values = _byte_values(fold_case, between.tobytes())
    at = 0
    while at < len(starts):
        base = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, base + CHUNK_BYTES, side="right")))
        stop = ends[to - 1]
        if stop - base <= CHUNK_BYTES:
            weighted = values[data[base:stop]] * powers[: stop - base]
            begins = starts[at:to] - base
            hashes[at:to] = np.add.reduceat(weighted, begins) * inverses[begins]
        at = to
    lengths = ends - starts
    for i in np.flatnonzero(lengths > LONG_WORD_BYTES):
        word = data[starts[i] : ends[i]].tobytes()
        digest = hashlib.blake2b(word.lower() if fold_case else word, digest_size=8).digest()
        hashes[i] = np.frombuffer(digest, dtype=np.uint64)[0]
    hashes = mix(hashes + lengths.astype(np.uint64))
    return Words(data, starts, ends, hashes, np.searchsorted(starts, bounds))


def slices(batches: Iterator[pa.RecordBatch], column: str, size: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Split batches into runs of rows with at most ``size`` bytes of text, or one longer row."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        ends, at = np.cumsum(lengths, dtype=np.int64), 0
        while at < len(batch):
            done = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, done + size, side="right")))
            yield batch.slice(at, to - at)
            at = to


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive word hashes, across text borders too."""
    count = max(0, len(words) - length + 1)
    out = np.zeros(count, dtype=np.uint64)
    factor = 1
    for k in range(length):
        factor = factor * 0xD6E8FEB86659FD93 % (1 << 64)
        out += words[k : k + count] * np.uint64(factor)
    return mix(out)
