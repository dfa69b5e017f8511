"""Approximate aggregates against exact brute-force answers."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict

from pyspark.sql import functions as F

from sellwise.plans import outlook, sellout, series
from sellwise.sources.tables import read_sellout


def test_distinct_accounts_within_error(spark, sf01_dir):
    exact = (
        read_sellout(spark, sf01_dir)
        .where(F.col("qty") > 0)
        .groupBy("product", "yearweek")
        .agg(F.countDistinct("accountid").alias("exact"))
    )
    got = sellout.approx_distinct_accounts(spark, sf01_dir).withColumnsRenamed({"product": "p", "yearweek": "w"})
    cond = exact["product"].eqNullSafe(got["p"]) & exact["yearweek"].eqNullSafe(got["w"])
    joined = exact.join(got, cond, "full_outer").collect()
    assert joined
    for r in joined:
        assert r.exact is not None and r.accounts is not None
        assert abs(r.accounts - r.exact) <= max(1, 0.1 * r.exact)


def test_series_quantiles_are_series_values_near_rank(spark, odd_dir):
    volumes = {}
    for r in series._series_volume(spark, odd_dir).collect():
        volumes.setdefault((r.regionid, r.product), []).append(r.volume)
    got = series.approx_series_quantiles(spark, odd_dir).collect()
    assert len(got) == len(volumes)
    for r in got:
        vals = sorted(volumes[(r.regionid, r.product)])
        assert r.weeks == len(vals)
        slack = max(1, math.ceil(0.01 * len(vals)))
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * len(vals))
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= slack


def rank_range(values: list[float], found: float) -> tuple[int, int]:
    """Positions that ``found`` fills in ascending order, from 1."""
    return bisect_left(values, found) + 1, bisect_right(values, found)


def test_quantiles_from_summaries_keep_their_rank(spark, small_dir, sf01_dir):
    for base in (small_dir, sf01_dir):
        summaries = outlook.store_quantity_summaries(spark, base)
        assert summaries.count() == summaries.select("product", "yearweek").distinct().count()
        rows = sellout.current_sellout(spark, base).where("yearweek rlike '^[0-9]{6}$' AND qty IS NOT NULL")
        by_year, span = defaultdict(list), defaultdict(list)
        for r in rows.select("product", "yearweek", "qty").collect():
            by_year[r["product"], int(r["yearweek"][:4])].append(float(r["qty"]))
            if "201540" <= r["yearweek"] <= "201610":
                span[r["product"]].append(float(r["qty"]))
        yearly = {(r["product"], r["year"]): r for r in outlook.weekly_volume_sketches(spark, base).collect()}
        some = {r["product"]: r for r in outlook.quantity_quantiles(summaries, "201540", "201610").collect()}
        assert yearly.keys() == by_year.keys() and some.keys() == span.keys()
        for key, values in [*by_year.items(), *span.items()]:
            row, values = (yearly if isinstance(key, tuple) else some)[key], sorted(values)
            assert row["n"] == len(values) and row["p50"] <= row["p90"] <= row["p99"]
            for name, share in outlook.QUANTILES.items():
                low, high = rank_range(values, row[name])
                wanted, slack = math.ceil(share * len(values)), max(1, 0.01 * len(values))
                assert low <= high and low - slack <= wanted <= high + slack
