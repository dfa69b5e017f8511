"""Laws the jobs promise, checked on the odd table copy and on generated loads."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from compare import assert_same_frames
from sellwise.operators.loads import latest_loads
from sellwise.plans import sellout, series
from sellwise.schemas import SELLOUT
from sellwise.sources.tables import read_sellout


def test_current_merge_laws(spark, odd_dir):
    sales = read_sellout(spark, odd_dir)
    merged = latest_loads(sales)
    # Merging the output again changes nothing.
    assert_same_frames(latest_loads(merged), merged)
    # Merging in any split into batches gives the same table.
    a, b, c = sales.randomSplit([0.3, 0.3, 0.4], seed=17)
    stepwise = latest_loads(latest_loads(latest_loads(a).unionByName(b)).unionByName(c))
    assert_same_frames(stepwise, merged)
    # No two rows share the key.
    assert merged.groupBy("accountid", "item", "yearweek").count().where("count > 1").count() == 0


def test_weekly_volume_counts_every_current_row(spark, odd_dir):
    total = sellout.weekly_volume(spark, odd_dir).agg(F.sum("n_rows")).first()[0]
    keys = read_sellout(spark, odd_dir).select("accountid", "item", "yearweek").distinct().count()
    assert total == keys


def test_trend_detail_averages_to_index(spark, odd_dir):
    detail = series.seasonal_trend_detail(spark, odd_dir)
    index = series.seasonal_index(spark, odd_dir)
    again = detail.groupBy("regionid", "product", "week").agg(F.avg("ratio").alias("avg_ratio"))
    assert_same_frames(again, index.select("regionid", "product", "week", "avg_ratio"))
    weeks = series._series_volume(spark, odd_dir).where(F.substring("yearweek", 5, 2).cast("int") <= 52)
    per_series = weeks.groupBy("regionid", "product").count().where("count >= 17")
    assert_same_frames(detail.groupBy("regionid", "product").count(), per_series)


def test_cap_audit_and_collect_series_laws(spark, odd_dir):
    audit = series.series_cap_audit(spark, odd_dir)
    assert audit.where((F.col("weeks_capped") < 0) | (F.col("weeks_capped") > F.col("weeks"))).count() == 0
    collected = series.collect_series_volumes(spark, odd_dir)
    assert collected.where(F.size("members") != F.col("size")).count() == 0


def test_valid_plus_quarantined_is_the_input(spark, odd_dir):
    total = read_sellout(spark, odd_dir).count()
    assert sellout.sellout_clean_rows(spark, odd_dir).count() + sellout.sellout_validation(spark, odd_dir).count() == total


# Made-up loads: a few accounts, items and weeks, with repeats and corrections.
load = st.tuples(
    st.sampled_from(["AC1", "AC2"]),
    st.sampled_from(["I1", "I2"]),
    st.sampled_from(["201601", "201602", None]),
    st.one_of(st.none(), st.integers(-5, 50)),
    st.integers(0, 3),
)


@settings(max_examples=6, deadline=None)
@given(st.lists(load, min_size=1, max_size=25), st.randoms())
def test_latest_loads_ignores_input_order(spark, loads, rnd):
    base = dt.datetime(2016, 1, 1)
    rows = []
    seen = {}
    for acc, item, week, qty, day in loads:
        key = (acc, item, week, day)
        # Rows with equal account, item and stamp are copies, as loads promise.
        qty = seen.setdefault(key, qty)
        rows.append(("A01", acc, "G1", "P1", item, week, None if qty is None else Decimal(qty), None, base + dt.timedelta(days=day)))
    shuffled = rows[:]
    rnd.shuffle(shuffled)
    a = latest_loads(spark.createDataFrame(rows, SELLOUT))
    b = latest_loads(spark.createDataFrame(shuffled, SELLOUT).repartition(3))
    assert_same_frames(a, b)


def test_preview_rows_come_from_the_table(spark, odd_dir):
    preview = sellout.table_preview(spark, odd_dir)
    assert preview.count() == 20
    assert preview.exceptAll(read_sellout(spark, odd_dir)).count() == 0
