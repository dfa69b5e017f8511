"""Nearest neighbours among profiles, exact, without comparing all of them.

K-means deals the profiles into cells. A profile is first compared with its own block of a
cell; the distance of the last neighbour found there rules out all cells that lie farther away.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sellwise.config import stored
from sellwise.operators.profiles import profile_matrix

NEIGHBOURS = 10
BLOCK_ROWS = 10_000
ROWS_AT_ONCE = 200
ROUNDING = 1e-9


def _nearest(own: np.ndarray, others: np.ndarray, count: int, same: bool) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(rows of ``own``, rows of ``others``, distances) of the nearest ``count``, for some rows at a time."""
    count = min(count, len(others) - same)
    lengths = (others**2).sum(axis=1)
    for at in range(0, len(own) if count > 0 else 0, ROWS_AT_ONCE):
        part = own[at : at + ROWS_AT_ONCE]
        apart = lengths - 2 * part @ others.T
        if same:
            apart[np.arange(len(part)), np.arange(at, at + len(part))] = np.inf
        best = np.argpartition(apart, count - 1, axis=1)[:, :count]
        exact = np.sqrt(((part[:, None] - others[best]) ** 2).sum(axis=2))
        yield np.repeat(np.arange(at, at + len(part)), count), best.ravel(), exact.ravel()


def _found(own: pa.Table, others: pa.Table, key: str, count: int, same: bool) -> pa.Table:
    names = [key, "neighbour", "distance"]
    pairs = [
        pa.table([own[key].take(pa.array(a)), others[key].take(pa.array(b)), pa.array(d)], names=names)
        for a, b, d in _nearest(_matrix(own), _matrix(others), count, same)
    ]
    return pa.concat_tables(pairs) if pairs else pa.table([own[key][:0], own[key][:0], pa.array([], pa.float64())], names=names)


def _matrix(table: pa.Table) -> np.ndarray:
    return profile_matrix(table["profile"].combine_chunks())


def _blocks(profiles: DataFrame, block_rows: int) -> tuple[DataFrame, np.ndarray, list]:
    """``profiles`` with a ``cell`` and ``block``, the cells' centres, and (cell, blocks, radius) of each cell."""
    cells = -(-profiles.count() // block_rows)
    centres = np.ones((1, 1))
    if cells > 1:
        vectors = profiles.select(array_to_vector("profile").alias("features"))
        centres = np.array(KMeans(k=cells, seed=42).fit(vectors).clusterCenters())

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = _apart(profile_matrix(batch["profile"]), centres)
            home = apart.argmin(axis=1)
            columns = [*batch.columns, pa.array(home, pa.int32()), pa.array(apart.min(axis=1))]
            yield pa.record_batch(columns, names=[*batch.schema.names, "cell", "_off"])

    schema = ", ".join(f"`{n}` {t}" for n, t in profiles.dtypes)
    dealt = stored(profiles.mapInArrow(assign, f"{schema}, cell int, _off double"), "cells")
    sizes = dealt.groupBy("cell").agg(F.count("*").alias("n"), F.max("_off").alias("radius")).collect()
    found = [(r["cell"], -(-r["n"] // block_rows), r["radius"]) for r in sizes]
    blocks = profiles.sparkSession.createDataFrame(found, "cell int, blocks int, radius double").select("cell", "blocks")
    key = profiles.columns[0]
    block = F.pmod(F.xxhash64(key), F.col("blocks")).cast("int")
    return dealt.join(F.broadcast(blocks), "cell").select(key, "profile", "cell", block.alias("block")), centres, found


def _apart(profiles: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.stack([np.sqrt(((profiles - centre) ** 2).sum(axis=1)) for centre in centres], axis=1)


def nearest_profiles(profiles: DataFrame, key: str, count: int = NEIGHBOURS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """(key, neighbour, distance, rank): the ``count`` nearest other profiles of each, or all if there are fewer.

    ``profiles`` is a stored table of ``key``, unique, and ``profile``. A task holds two blocks of about
    ``block_rows`` profiles, however many lie in one cell. Only the cells' centres reach the driver.
    """
    profiles = profiles.select(key, "profile")
    kind = dict(profiles.dtypes)[key]
    schema = f"`{key}` {kind}, neighbour {kind}, distance double"
    if profiles.isEmpty():
        return profiles.sparkSession.createDataFrame([], f"{schema}, rank int")
    dealt, centres, cells = _blocks(profiles, block_rows)
    home = dealt.groupBy("cell", "block").applyInArrow(lambda t: _found(t, t, key, count, True), schema)
    if sum(blocks for _, blocks, _ in cells) > 1:
        home = stored(home, "home-neighbours")
        home = home.unionByName(_abroad(dealt, home, key, count, centres, cells, schema))
    nearest = Window.partitionBy(key).orderBy("distance", "neighbour")
    return home.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= count)


def _abroad(dealt: DataFrame, home: DataFrame, key: str, count: int, centres: np.ndarray, cells: list, schema: str) -> DataFrame:
    """Neighbours in all other blocks that may hold one nearer than the last one found at home."""
    last = home.groupBy(key).agg(F.count("*").alias("n"), F.max("distance").alias("last"))
    bound = F.when(F.col("n") >= count, F.col("last") + ROUNDING).otherwise(float("inf"))
    asking = dealt.join(last, key, "left").select(key, "profile", "cell", "block", F.coalesce(bound, F.lit(float("inf"))).alias("bound"))
    names = ["cell", "block", "from_cell", "from_block", key, "profile"]

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = _apart(profile_matrix(batch["profile"]), centres)
            own_cell, own_block, bounds = (batch[c].to_numpy() for c in ("cell", "block", "bound"))
            for cell, blocks, radius in cells:
                for block in range(blocks):
                    near = (apart[:, cell] - radius <= bounds) & ((own_cell != cell) | (own_block != block))
                    rows = pa.array(np.flatnonzero(near))
                    target = [pa.array(np.full(len(rows), x, np.int32)) for x in (cell, block)]
                    yield pa.record_batch([*target, *(batch[c].take(rows) for c in ("cell", "block", key, "profile"))], names=names)

    kinds = dict(dealt.dtypes)
    asked = asking.mapInArrow(ask, f"cell int, block int, from_cell int, from_block int, `{key}` {kinds[key]}, profile array<double>")
    asked = stored(asked, "asked-blocks")
    meetings = ["cell", "block", "from_cell", "from_block"]
    renamed = ["cell", "block", "to_cell", "to_block"]
    answering = dealt.join(asked.select(meetings).distinct().toDF(*renamed), ["cell", "block"])
    return asked.groupBy(meetings).cogroup(answering.groupBy(renamed)).applyInArrow(
        lambda own, others: _found(own, others, key, count, False), schema
    )
