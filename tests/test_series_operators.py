"""Series statistics, moving averages and seasonal ratios on small built series."""

from __future__ import annotations

import pytest
from sellwise.operators.stats import (
    collect_series,
    series_mean,
    series_stats,
    with_ratio_to_mean,
    with_series_stats,
)

KEYS = ("regionid", "product")


def series(spark, values, region="A01", product="P1", start=201501):
    """One weekly series with consecutive periods."""
    rows = []
    y, w = divmod(start, 100)
    for v in values:
        rows.append((region, product, f"{y}{w:02d}", float(v)))
        w += 1
        if w > 52:
            y, w = y + 1, 1
    return spark.createDataFrame(rows, "regionid string, product string, yearweek string, volume double")


def ma_values(df):
    return [r.ma for r in df.orderBy("yearweek").collect()]


def test_population_and_sample_stats(spark):
    df = series(spark, [2, 4, 4, 4, 5, 5, 7, 9])
    pop = with_series_stats(df, KEYS, ddof=0).first()
    samp = series_stats(df, KEYS, ddof=1).first()
    assert (pop["size"], pop.average, pop.stddev) == (8, 5.0, pytest.approx(2.0))
    assert (samp["size"], samp.average) == (8, 5.0)
    assert samp.stddev == pytest.approx(2.138090, abs=1e-6)


def test_one_week_series_stddev(spark):
    df = series(spark, [3])
    assert with_series_stats(df, KEYS, ddof=0).first().stddev == 0.0
    assert series_stats(df, KEYS, ddof=1).first().stddev is None


def test_ratio_to_zero_mean_is_null(spark):
    rows = with_ratio_to_mean(series(spark, [-1, 1]), KEYS).collect()
    assert [r.ratio for r in rows] == [None, None]


def test_keys_with_separator_stay_apart(spark):
    df = series(spark, [1, 2], region="A_B", product="C").unionByName(series(spark, [5], region="A", product="B_C"))
    assert series_mean(df, KEYS).count() == 2


def test_collect_series_sorted_and_sized(spark):
    df = series(spark, [3, 1, 2])
    row = collect_series(df.orderBy("volume"), KEYS, ["yearweek", "volume"]).first()
    assert row["size"] == len(row.members) == 3
    assert [m.yearweek for m in row.members] == sorted(m.yearweek for m in row.members)


def test_keys_required(spark):
    with pytest.raises(ValueError):
        series_stats(series(spark, [1]), [])
