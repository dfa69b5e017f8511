"""Exponential smoothing with trend and season, tuned to each series.

A series is a short array of weekly values, so Spark spreads the series over tasks; within a
task the recurrence runs over many series and all candidate parameters at once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEASON = 52
# Candidates for the shares of news in level, trend and season; the first of equally good ones is taken.
STEPS = tuple(k / 10 for k in range(6))
TIE = 1e-9
SERIES_AT_ONCE = 256


def week_number(first_year: int) -> Column:
    """Position of a row's ``year`` and ``week`` (1 to 52) in years of 52 weeks from ``first_year`` on."""
    return ((F.col("year") - first_year) * SEASON + F.col("week") - 1).cast("int")


def smooth(values: np.ndarray, horizon: int) -> tuple[np.ndarray, np.ndarray]:
    """Best (alpha, beta, gamma) and the next ``horizon`` values of each row; NaN is a missing value.

    The first 52 columns give the starting level (their mean) and season (what departs from
    it); the trend starts at 0. A missing value counts as the one expected.
    """
    alpha, beta, gamma = np.array(list(product(STEPS, repeat=3))).T
    first = values[:, :SEASON]
    start = np.nanmean(first, axis=1)
    level = np.repeat(start[:, None], len(alpha), axis=1)
    trend, errors = np.zeros_like(level), np.zeros_like(level)
    season = np.repeat(np.nan_to_num(first - start[:, None]).T[:, :, None], len(alpha), axis=2)
    for step in range(SEASON, values.shape[1]):
        now = season[step % SEASON]
        expected = level + trend + now
        value = np.where(np.isnan(values[:, step])[:, None], expected, values[:, step][:, None])
        errors += (value - expected) ** 2
        new = alpha * (value - now) + (1 - alpha) * (level + trend)
        trend = beta * (new - level) + (1 - beta) * trend
        season[step % SEASON] = gamma * (value - new) + (1 - gamma) * now
        level = new
    scale = np.nan_to_num(values**2).sum(axis=1, keepdims=True)
    good = errors <= errors.min(axis=1, keepdims=True) * (1 + TIE) + TIE**2 * scale
    rows, best = np.arange(len(values)), good.argmax(axis=1)
    ahead = [
        level[rows, best] + h * trend[rows, best] + season[(values.shape[1] + h - 1) % SEASON, rows, best] for h in range(1, horizon + 1)
    ]
    return np.stack([alpha[best], beta[best], gamma[best]], axis=1), np.stack(ahead, axis=1)


def smoothed_forecast(rows: DataFrame, keys: Sequence[str], steps: int, horizon: int, value: str = "qty") -> DataFrame:
    """Forecast ``horizon`` values after the first ``steps`` of each series.

    ``rows`` has at most one row per series and ``step`` (0, 1, ...). Gives one row per
    series and later step: keys, step, the actual ``value`` (null if missing), alpha, beta,
    gamma, forecast. Series without a value in their first 52 steps give no rows.
    """
    used = rows.where(F.col("step").between(0, steps + horizon - 1) & F.col(value).isNotNull())
    points = F.map_from_entries(F.collect_list(F.struct("step", F.col(value).cast("double"))))
    whole = F.transform(F.sequence(F.lit(0), F.lit(steps + horizon - 1)), lambda s: F.try_element_at("points", s))
    series = used.groupBy(*keys).agg(points.alias("points"), F.min("step").alias("begin")).where(F.col("begin") < SEASON)
    series = series.select(*keys, whole.alias("points"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), SERIES_AT_ONCE):
                part = batch.slice(at, SERIES_AT_ONCE)
                values = part["points"].flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(part), steps + horizon)
                chosen, ahead = smooth(values[:, :steps], horizon)
                owners = pa.array(np.repeat(np.arange(len(part)), horizon))
                columns = [part[k].take(owners) for k in keys]
                columns.append(pa.array(np.tile(np.arange(steps, steps + horizon, dtype=np.int32), len(part))))
                columns.append(pa.array(values[:, steps:].ravel(), from_pandas=True))
                columns += [pa.array(np.repeat(c, horizon)) for c in chosen.T]
                yield pa.record_batch(
                    [*columns, pa.array(ahead.ravel())], names=[*keys, "step", value, "alpha", "beta", "gamma", "forecast"]
                )

    kinds = ", ".join(f"`{k}` {dict(rows.dtypes)[k]}" for k in keys)
    return series.mapInArrow(run, f"{kinds}, step int, `{value}` double, alpha double, beta double, gamma double, forecast double")
