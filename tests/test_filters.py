"""Filters, projections and ordering helpers on small built tables."""

from __future__ import annotations

from decimal import Decimal


from sellwise.operators.filters import (
    analysis_scope,
    between_periods,
    drop_extra_weeks,
    exclude_weeks,
    keep_suffix,
    keep_values,
    select_series,
    since_year,
)
from sellwise.operators.projection import cast_columns
from sellwise.operators.projection import cap_column, encode_flags, project, scale, with_series_key


def periods(spark, values):
    return spark.createDataFrame([(v,) for v in values], "yearweek string")


def weeks_of(df):
    return sorted(r.yearweek for r in df.collect())


def test_week_filters(spark):
    df = periods(spark, ["201600", "201652", "201653", "201654", "2016-1", None])
    assert weeks_of(drop_extra_weeks(df)) == ["201600", "201652"]
    assert weeks_of(exclude_weeks(df, [53])) == ["201600", "201652", "201654"]
    assert weeks_of(exclude_weeks(df, [52])) == ["201600", "201653", "201654"]
    assert weeks_of(since_year(periods(spark, ["201552", "201601", "201701"]), 2016)) == ["201601", "201701"]
    assert weeks_of(between_periods(periods(spark, ["201500", "201501", "201652", "201653"]), "201501", "201652")) == [
        "201501",
        "201652",
    ]


def test_value_filters(spark):
    df = spark.createDataFrame(
        [("A01", "PRODUCT1"), ("a01", "PRODUCT1"), ("A01 ", "PRODUCT2"), ("A01", "product1"), ("A01", None)],
        "regionid string, product string",
    )
    assert keep_values(df, "product", ["PRODUCT1"]).count() == 2
    assert select_series(df, regionid="A01", product=["PRODUCT1", "PRODUCT2"]).count() == 1


def test_analysis_scope(spark):
    df = spark.createDataFrame(
        [("201553", "P1"), ("201601", "P1"), ("201653", "P1"), ("201654", "P1"), ("201601", "P3")],
        "yearweek string, product string",
    )
    assert weeks_of(analysis_scope(df, 2016, [53], ["P1"])) == ["201601", "201654"]


def test_keep_suffix_on_numbers(spark):
    df = spark.createDataFrame([(v,) for v in (22, 33, 44, 55, 60, 70)], "v int")
    assert sorted(r.v for r in keep_suffix(df, "v", "0").collect()) == [60, 70]


def test_projection_helpers(spark):
    df = spark.createDataFrame([("A01", "P1", Decimal("3.00"), "Y")], "regionid string, product string, qty decimal(18,2), holiday string")
    out = encode_flags(cap_column(scale(with_series_key(df, ["regionid", "product"]), "qty"), "qty", 2, "qty_capped"), ["holiday"])
    r = out.first()
    assert (r.keycol, r.qty_new, float(r.qty_capped), r.holidaycode) == ("A01_P1", 3.6, 2.0, 1)
    p = project(df, {"regionid": "accountid"}, {"productname": "test"}).first()
    assert p.asDict() == {"accountid": "A01", "productname": "test"}


def test_casts_keep_names_and_order(spark):
    df = cast_columns(spark.createDataFrame([("1.5", 2, "x")], "a string, b int, c string"), {"b": "string", "a": "double"})
    assert df.dtypes == [("a", "double"), ("b", "string"), ("c", "string")]
    assert tuple(df.first()) == (1.5, "2", "x")
