"""Shards of nearly equal size from groups that must stay together.

Minimax contiguous partition: the groups stand in a fixed order, every shard takes
a contiguous run of them, and the largest shard is as small as possible. The
smallest capacity is found by binary search with a greedy fill as the test. The
cuts are then moved until neighbouring shards are as equal as the groups allow.
Groups larger than an equal share take no part in this: each has a shard alone.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sellwise.llm.numbering import number_rows
from sellwise.llm.tables import materialize, read_documents

# Cells that one pass splits the order into, at most; this bounds what reaches the driver.
CELLS = 1 << 15
KEY_BITS = 62
# Times that every cut is moved, at most; with dozens of shards the cuts come to rest earlier.
LEVELLINGS = 2000


def fill(ends: list[int], capacity: int, parts: int) -> list[int] | None:
    """Greedy cuts (indexes into ``ends``) for shards of at most ``capacity``; None if impossible.

    ``ends`` holds the running totals at which a cut is allowed, in order, the last being the total.
    """
    cuts, done = [], 0
    for _ in range(parts):
        at = bisect_right(ends, done + capacity) - 1
        if at < 0 or ends[at] <= done:
            return None
        cuts.append(at)
        done = ends[at]
        if done == ends[-1]:
            return cuts
    return None


def smallest_capacity(ends: list[int], parts: int) -> int:
    """The least capacity for which the greedy fill needs at most ``parts`` shards."""
    low, high = -(-ends[-1] // parts), ends[-1]
    while low < high:
        middle = (low + high) // 2
        if fill(ends, middle, parts) is None:
            low = middle + 1
        else:
            high = middle
    return low


def level(ends: list[int], cuts: list[int], parts: int) -> list[int]:
    """Move greedy ``cuts`` to make ``parts`` shards of similar size; the largest does not grow.

    Every cut goes to the place nearest to the middle between its neighbours, again and again.
    """
    cuts = cuts + [len(ends) - 1] * (parts - len(cuts))
    for _ in range(LEVELLINGS):
        before = list(cuts)
        for i in range(parts - 1):
            start = ends[cuts[i - 1]] if i else 0
            twice = start + ends[cuts[i + 1]]
            at = bisect_left(ends, -(-twice // 2))
            at = min((j for j in (at - 1, at) if j >= 0), key=lambda j: abs(2 * ends[j] - twice))
            if abs(2 * ends[at] - twice) < abs(2 * ends[cuts[i]] - twice):
                cuts[i] = at
        if cuts == before:
            break
    return cuts


def _reach(ends: list[int], whole: list[bool], low: int, high: int, parts: int) -> set[int]:
    """Cells in which a cut can fall for any capacity from ``low`` to ``high``."""
    inside, first, last = set(), 0, 0
    for _ in range(parts):
        # Earliest: cut at the last known border within the low capacity. Latest: inside the cell that the high one reaches.
        at = bisect_right(ends, first + low)
        first = ends[at - 1] if at and ends[at - 1] > first else first
        last = min(last + high, ends[-1])
        to = min(bisect_right(ends, last), len(ends) - 1)
        inside.update(i for i in range(at, to + 1) if not whole[i])
        if first >= ends[-1]:
            break
    return inside


def cut_keys(groups: DataFrame, parts: int) -> list[int]:
    """Last ``key`` of each shard but the final one, for groups (key long, size long) in key order.

    Keys lie in [0, 2**62). One aggregate per pass sums the sizes in cells of the key
    range; only cells in which a cut can fall are split further, until the capacity
    found cannot improve. At most a fixed number of cells reaches the driver, however
    many groups there are.
    """
    cells = {(0, KEY_BITS): None}  # (first key, bits of the cell's width) -> (size, one group only)
    sizes: dict[tuple[int, int], tuple[int, bool]] = {}
    while True:
        bits = max(1, (CELLS // max(1, len(cells))).bit_length() - 1)
        found = _cell_sizes(groups, list(cells), bits)
        for cell in cells:
            sizes.pop(cell, None)
        sizes.update(found)
        order = sorted(sizes)
        if not order:
            return []
        ends, total = [], 0
        for cell in order:
            total += sizes[cell][0]
            ends.append(total)
        whole = [sizes[cell][1] for cell in order]
        high = smallest_capacity(ends, parts)
        largest = max((sizes[c][0] for c in order if sizes[c][1]), default=0)
        low = max(-(-total // parts), largest)
        open_cells = {order[i] for i in _reach(ends, whole, low, high, parts)} if low < high else set()
        if not open_cells:
            cuts = level(ends, fill(ends, high, parts), parts)
            return [order[i][0] + (1 << order[i][1]) - 1 for i in cuts[:-1]]
        cells = dict.fromkeys(open_cells)


def _cell_sizes(groups: DataFrame, cells: list[tuple[int, int]], bits: int) -> dict[tuple[int, int], tuple[int, bool]]:
    """Sizes of the non-empty parts of ``cells``, each split into 2**bits equal key ranges."""
    out = {}
    for width in {w for _, w in cells}:
        step = max(0, width - bits)
        prefix = F.shiftright("key", width)
        wanted = [start >> width for start, w in cells if w == width]
        rows = (
            groups.where(prefix.isin(wanted))
            .groupBy(F.shiftright("key", step).alias("cell"))
            .agg(F.sum("size").alias("size"), (F.min("key") == F.max("key")).alias("single"))
            .collect()
        )
        out |= {(r["cell"] << step, step): (int(r["size"]), r["single"]) for r in rows}
    return out


def oversized_keys(groups: DataFrame, parts: int) -> list[int]:
    """Keys of the groups larger than an equal share of what the groups before them leave, largest first.

    There are fewer than ``parts`` of them.
    """
    rest = groups.agg(F.sum("size")).first()[0] or 0
    keys = []
    for key, size in groups.select("key", "size").orderBy(F.desc("size"), "key").limit(parts).collect():
        if size * (parts - len(keys)) <= rest:
            break
        keys.append(key)
        rest -= size
    return keys


def assign_shards(rows: DataFrame, parts: int, key: Column, size: Column) -> DataFrame:
    """Add ``shard`` (0 to parts - 1) to every row; rows with an equal ``key`` stay together.

    ``key`` is a non-negative long below 2**62 and also the order of the groups;
    ``size`` is not negative. A group larger than an equal share has one of the last
    shards alone. The other groups share the shards that are left, the largest of which
    is as small as this order allows. An empty table stays empty.
    """
    groups = materialize(rows.groupBy(key.alias("key")).agg(F.sum(size).alias("size")), "shard-groups")
    alone = oversized_keys(groups, parts)
    shard = F.lit(0)
    for last in cut_keys(groups.where(~F.col("key").isin(alone)), parts - len(alone)):
        shard = shard + (key > F.lit(last)).cast("int")
    for i, own in enumerate(alone, start=1):
        shard = F.when(key == F.lit(own), parts - i).otherwise(shard)
    return rows.withColumn("shard", shard)


def shard_documents(spark: SparkSession, folder: str, shards: int = 24) -> DataFrame:
    """Assign every document to a shard, balanced by bytes, equal texts together, with its place there.

    The group key is a hash of the text. A null text counts as an empty one, and
    different texts with the same hash, if any, also travel together.
    """
    text = F.coalesce("text", F.lit(""))
    sized = materialize(
        read_documents(spark, folder).select(
            "doc_id",
            (F.octet_length(text) + 8).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.shiftrightunsigned(F.xxhash64(text), 64 - KEY_BITS).alias("text_key"),
        ),
        "shard-sizes",
    )
    placed = materialize(assign_shards(sized, shards, F.col("text_key"), F.col("size")), "shards")
    return number_rows(placed, "shard", ["doc_id", "text_key"]).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
