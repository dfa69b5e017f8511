"""Clusters, smoothed forecasts and level shifts against plain Python versions and their laws."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from itertools import product

import numpy as np
import pytest

from sellwise.operators.profiles import cluster_profiles, yearly_profiles
from sellwise.sources.tables import read_table


def demand(spark, base) -> dict[tuple, dict[str, float | None]]:
    """qty by week of every demand series."""
    series = defaultdict(dict)
    for r in read_table(spark, base, "demand_weekly").where("week between 1 and 52").collect():
        series[r["regionid"], r["item"]][r["yearweek"]] = r["qty"]
    return series


# --- profiles and clusters ---


def plain_profiles(series: dict[tuple, dict[str, float | None]]) -> dict[tuple, np.ndarray]:
    out = {}
    for key, weeks in series.items():
        by_week = defaultdict(list)
        for yearweek, qty in weeks.items():
            if qty is not None:
                by_week[int(yearweek[4:])].append(qty)
        means = {w: np.mean(v) for w, v in by_week.items()}
        level = np.mean(list(means.values())) if means else 0
        if level > 0:
            out[key] = np.array([means.get(w, level) / level for w in range(1, 53)])
    return out


def check_clusters(profiles: dict, rows: list, clusters: int = 5) -> None:
    """Every series has a cluster with its profile's nearest centre, and no cluster is empty."""
    found = {tuple(r[:-2]): (r["cluster"], r["distance"]) for r in rows}
    assert found.keys() == profiles.keys() and len(rows) == len(found)
    used = sorted({c for c, _ in found.values()})
    different = len({tuple(p.round(9)) for p in profiles.values()})
    assert len(used) == min(clusters, different) and set(used) <= set(range(clusters))
    centres = np.array([np.mean([profiles[k] for k, (c, _) in found.items() if c == cluster], axis=0) for cluster in used])
    for key, (cluster, distance) in found.items():
        apart = np.sqrt(((centres - profiles[key]) ** 2).sum(axis=1))
        assert distance == pytest.approx(apart[used.index(cluster)], abs=1e-9)
        assert distance <= apart.min() * 1.01 + 1e-9


@pytest.mark.parametrize("different", [1, 3, 5, 6])
def test_few_different_profiles_fill_their_clusters(spark, different):
    """One profile has most of the series, so random starting centres tend to miss the others."""
    rows = [(i, w, float(w == 1 + (i if i < different else 0)) * 51 + 1) for i in range(60) for w in range(1, 53)]
    table = spark.createDataFrame(rows, "item int, week int, qty double")
    profiles = yearly_profiles(table, ["item"]).persist()
    check_clusters({(r["item"],): np.array(r["profile"]) for r in profiles.collect()}, cluster_profiles(profiles).collect())


def test_profiles_ignore_scale_and_leave_out_flat_zero(spark):
    rows = [(k, w, s * (w % 7 + 1)) for k, s in (("a", 1.0), ("b", 1000.0), ("c", 0.0), ("d", -1.0)) for w in range(1, 54)]
    found = {r["k"]: r["profile"] for r in yearly_profiles(spark.createDataFrame(rows, "k string, week int, qty double"), ["k"]).collect()}
    assert found.keys() == {"a", "b"} and found["a"] == pytest.approx(found["b"])
    assert cluster_profiles(yearly_profiles(spark.createDataFrame([], "k string, week int, qty double"), ["k"])).count() == 0


# --- exponential smoothing ---


def plain_smoothing(weeks: dict[str, float | None]) -> list[tuple] | None:
    """The recurrence, one step and one set of parameters at a time."""
    first = [weeks.get(f"2014{w:02d}") for w in range(1, 53)]
    known = [y for y in first if y is not None]
    if not known:
        return None
    later = [f"{year}{w:02d}" for year in (2015, 2016) for w in range(1, 53) if (year, w) <= (2016, 30)]
    tried = []
    for alpha, beta, gamma in product([k / 10 for k in range(6)], repeat=3):
        level, trend, error = sum(known) / len(known), 0.0, 0.0
        season = [0.0 if y is None else y - level for y in first]
        for period in later:
            w = int(period[4:]) - 1
            expected = level + trend + season[w]
            y = weeks.get(period)
            y = expected if y is None else y
            error += (y - expected) ** 2
            new = alpha * (y - season[w]) + (1 - alpha) * (level + trend)
            trend = beta * (new - level) + (1 - beta) * trend
            season[w] = gamma * (y - new) + (1 - gamma) * season[w]
            level = new
        ahead = [level + h * trend + season[29 + h] for h in range(1, 23)]
        tried.append((error, alpha, beta, gamma, ahead))
    least = min(t[0] for t in tried)
    _, alpha, beta, gamma, ahead = next(t for t in tried if t[0] <= least * (1 + 1e-9) + 1e-9)
    return [(f"2016{31 + i}", weeks.get(f"2016{31 + i}"), alpha, beta, gamma, y) for i, y in enumerate(ahead)]


# --- forecasts that add up ---


# --- level shifts ---


def cost(values: list[float], cuts: tuple[int, ...], price: float) -> float:
    runs = [values[a:b] for a, b in zip((0, *cuts), (*cuts, len(values)), strict=True)]
    return sum(sum((x - sum(r) / len(r)) ** 2 for x in r) for r in runs) + price * len(runs)
