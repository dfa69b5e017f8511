"""Courses of the year: profiles of 52 numbers per series, and clusters of similar profiles."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WEEKS = 52
CLUSTERS = 5
# Centres may still move by this share of half the distance between the nearest two.
SETTLED = 0.005
# Profiles nearer to a centre than this are equal to it.
ROUNDING = 1e-9


def yearly_profiles(rows: DataFrame, keys: Sequence[str], value: str = "qty") -> DataFrame:
    """(keys, profile): the mean ``value`` of each week of the year, relative to the mean of all weeks.

    ``rows`` has an integer ``week``; only weeks 1 to 52 with a value count. A week without
    any is 1. Series whose mean of weekly means is 0 or less have no profile. Multiplying a
    series' values by a positive factor changes nothing.
    """
    used = rows.where(F.col("week").between(1, WEEKS) & F.col(value).isNotNull())
    weekly = used.groupBy(*keys, "week").agg(F.avg(value).alias("mean"))
    series = weekly.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct("week", "mean"))).alias("by_week"), F.avg("mean").alias("level")
    )
    profile = F.transform(
        F.sequence(F.lit(1), F.lit(WEEKS)), lambda w: F.coalesce(F.try_element_at("by_week", w) / F.col("level"), F.lit(1.0))
    )
    return series.where("level > 0").select(*keys, profile.alias("profile"))


def profile_matrix(column: pa.Array) -> np.ndarray:
    """Profiles as the rows of a matrix."""
    return column.flatten().to_numpy().reshape(len(column), WEEKS)


def _distances(profiles: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Distance of each profile to each centre; a centre of NaN is infinitely far."""
    apart = [np.sqrt(((profiles - centre) ** 2).sum(axis=1)) for centre in centres]
    return np.nan_to_num(np.stack(apart, axis=1), nan=np.inf)


def _next_centres(profiles: DataFrame, centres: np.ndarray) -> np.ndarray:
    """The mean profile of each centre's cluster.

    A centre without a cluster moves to the profile that is farthest from its own centre, or
    becomes NaN when every profile lies on a centre.
    """

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = profile_matrix(batch["profile"])
            apart = _distances(rows, centres)
            nearest = apart.argmin(axis=1)
            found = np.unique(nearest)
            farthest = [np.where(nearest == c, apart[:, c], -1).argmax() for c in found]
            yield pa.record_batch(
                [
                    pa.array(found), pa.array([np.count_nonzero(nearest == c) for c in found], pa.int64()),
                    pa.array([rows[nearest == c].sum(axis=0) for c in found], pa.list_(pa.float64())),
                    pa.array(apart[farthest, found]), pa.array(list(rows[farthest]), pa.list_(pa.float64())),
                ],
                names=["cluster", "n", "total", "distance", "profile"],
            )

    parts = profiles.select("profile").mapInArrow(
        add_up, "cluster long, n long, total array<double>, distance double, profile array<double>"
    )
    totals = [F.sum(F.get("total", F.lit(w))) for w in range(WEEKS)]
    clusters = parts.groupBy("cluster").agg(
        F.sum("n").alias("n"), F.array(*totals).alias("total"), F.max(F.struct("distance", "profile")).alias("farthest")
    )
    rows = clusters.collect()
    moved = np.full_like(centres, np.nan)
    for row in rows:
        moved[row["cluster"]] = np.array(row["total"]) / row["n"]
    outliers = sorted((tuple(row["farthest"]) for row in rows if row["farthest"]["distance"] > ROUNDING), reverse=True)
    empty = np.flatnonzero(np.isnan(moved[:, 0]))
    for cluster, (_, profile) in zip(empty, outliers, strict=False):
        moved[cluster] = profile
    return moved


def _settled(before: np.ndarray, after: np.ndarray) -> bool:
    """Whether the centres moved so little that every profile still has its nearest centre."""
    used = ~np.isnan(after[:, 0])
    if (used != ~np.isnan(before[:, 0])).any():
        return False
    now = after[used]
    apart = _distances(now, now) + np.diag(np.full(len(now), np.inf))
    return 2 * np.sqrt(((now - before[used]) ** 2).sum(axis=1)).max() <= max(SETTLED * apart.min(), ROUNDING)


def cluster_profiles(profiles: DataFrame, clusters: int = CLUSTERS, seed: int = 42) -> DataFrame:
    """Add ``cluster`` and the ``distance`` to its centre, the mean of the cluster's profiles.

    Starts from the k-means of MLlib and goes on until the centres have settled. A cluster that loses all its
    profiles starts anew at the profile farthest from its centre, so with as many different profiles as clusters
    none is empty. ``profiles`` is read once per pass and should be stored or cached. Only the centres reach
    the driver.
    """
    columns = [c for c in profiles.columns if c != "profile"]
    schema = ", ".join(f"`{n}` {t}" for n, t in profiles.dtypes if n != "profile") + ", cluster int, distance double"
    if profiles.isEmpty():
        return profiles.sparkSession.createDataFrame([], schema)
    vectors = profiles.select(array_to_vector("profile").alias("features"))
    found = KMeans(k=clusters, seed=seed, maxIter=50).fit(vectors).clusterCenters() if clusters > 1 else []
    before = np.full((clusters, WEEKS), np.nan)
    before[0] = 1.0
    for i, centre in enumerate(found):
        before[i] = centre
    after = _next_centres(profiles, before)
    while not _settled(before, after):
        before, after = after, _next_centres(profiles, after)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = profile_matrix(batch["profile"])
            nearest = _distances(rows, before).argmin(axis=1)
            apart = np.sqrt(((rows - after[nearest]) ** 2).sum(axis=1))
            kept = [batch[c] for c in columns]
            yield pa.record_batch([*kept, pa.array(nearest, pa.int32()), pa.array(apart)], names=[*columns, "cluster", "distance"])

    return profiles.mapInArrow(assign, schema)
