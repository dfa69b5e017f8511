"""Minimal perfect hashing: n distinct 64-bit keys map one to one to 0 .. n - 1.

Each level hashes the keys left over into a bit table about twice their number and
sets the bits that exactly one key hits; the others go on to the next level. A key's
number is the count of set bits before its own. About 4 bits a key are stored.
"""

from __future__ import annotations

import numpy as np

from sellwise.llm.words import mix

LOAD = 2
MASK = (1 << 64) - 1


class PerfectHash:
    """Numbers keys that are themselves uniform 64-bit hashes."""

    def __init__(self, tables: list[np.ndarray]):
        # The bit tables are what is stored; the set bits before each position follow from them.
        self.tables = tables
        self.ranks, before = [], 0
        for table in tables:
            counts = np.cumsum(table, dtype=np.int64)
            self.ranks.append(before + counts - table)
            before += int(counts[-1])
        self.levels = [
            (_factor(k), len(t), t.tobytes(), r) for k, (t, r) in enumerate(zip(tables, self.ranks, strict=True))
        ]

    def find(self, key: int) -> int:
        """Number of one key. A key outside the set gives -1 or any number: compare what is stored there."""
        for factor, size, bits, ranks in self.levels:
            at = ((key * factor & MASK) >> 32) * size >> 32
            if bits[at]:
                return int(ranks[at])
        return -1

    def lookup(self, keys: np.ndarray) -> np.ndarray:
        """Number of each key, as ``find`` gives it."""
        out = np.full(len(keys), -1, dtype=np.int64)
        rest = np.arange(len(keys))
        for level, (table, ranks) in enumerate(zip(self.tables, self.ranks, strict=True)):
            at = _place(keys[rest], level, len(table))
            hit = table[at]
            out[rest[hit]] = ranks[at[hit]]
            rest = rest[~hit]
        return out

    def to_bytes(self) -> bytes:
        sizes = np.array([len(self.tables), *map(len, self.tables)], dtype=np.uint64)
        return sizes.tobytes() + b"".join(np.packbits(t).tobytes() for t in self.tables)

    @classmethod
    def from_bytes(cls, data: bytes) -> PerfectHash:
        levels = int(np.frombuffer(data, np.uint64, 1)[0])
        at, tables = 8 * (levels + 1), []
        for size in np.frombuffer(data, np.uint64, levels, 8).tolist():
            width = -(-size // 8)
            bits = np.unpackbits(np.frombuffer(data, np.uint8, width, at), count=size)
            tables.append(bits.astype(bool))
            at += width
        return cls(tables)


def _factor(level: int) -> int:
    """An odd multiplier for each level."""
    return int(mix(np.array([level + 1], dtype=np.uint64))[0]) | 1


def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    high = (keys * np.uint64(_factor(level))) >> np.uint64(32)
    return (high * np.uint64(size) >> np.uint64(32)).astype(np.int64)


def build(keys: np.ndarray) -> PerfectHash:
    """Build the function for distinct unsigned 64-bit hashes; repeated keys are an error."""
    tables: list[np.ndarray] = []
    while len(keys):
        if len(tables) == 64:
            raise ValueError("keys are not distinct")
        size = max(8, LOAD * len(keys))
        at = _place(keys, len(tables), size)
        alone = np.bincount(at, minlength=size) == 1
        tables.append(alone)
        keys = keys[~alone[at]]
    return PerfectHash(tables)
