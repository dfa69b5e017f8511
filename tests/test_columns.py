"""Hand-worked cases for the column functions and single operators."""

from __future__ import annotations

import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sellwise.functions import (
    cap,
    flag_code,
    is_iso_week,
    parse_number,
    scale_exact,
    week_label,
    week_of,
    year_of,
)
from sellwise.operators.calendar import with_delimited_year_week, with_year_week
from sellwise.operators.loads import latest_loads
from sellwise.operators.projection import conform, normalize_names, series_key


def test_year_week_parts(spark):
    df = spark.createDataFrame([("201612",), ("201600",), ("2016-12",), (" 201612",), (None,), ("",)], "p string")
    rows = df.select(year_of("p"), week_of("p"), week_label("p")).collect()
    assert [tuple(r) for r in rows] == [
        (2016, 12, "12"),
        (2016, 0, "00"),
        (None, None, None),
        (None, None, None),
        (None, None, None),
        (None, None, None),
    ]


def test_with_year_week_raise_mode(spark):
    good = spark.createDataFrame([("201612",), (None,)], "yearweek string")
    assert with_year_week(good, errors="raise").count() == 2
    bad = spark.createDataFrame([("2016W12",)], "yearweek string")
    with pytest.raises(Exception):
        with_year_week(bad, errors="raise").collect()


def test_delimited_year_week(spark):
    df = spark.createDataFrame([("2017;34",), ("2017;04;W",), ("x;y",)], "period string")
    rows = with_delimited_year_week(df).select("year", "week").collect()
    assert [tuple(r) for r in rows] == [(2017, 34), (2017, 4), (None, None)]


def test_iso_week_validity(spark):
    periods = ["201453", "201553", "201552", "201600", "201654", "201601", "2016-1", None]
    df = spark.createDataFrame([(p,) for p in periods], "p string")
    got = [r[0] for r in df.select(is_iso_week("p")).collect()]
    assert got == [False, True, True, False, False, True, False, False]


def test_cap_keeps_null_and_nan(spark):
    df = spark.createDataFrame([(-5.0,), (700000.0,), (700001.0,), (None,), (float("nan"),)], "v double")
    got = [r[0] for r in df.select(cap("v")).collect()]
    assert got[:4] == [-5.0, 700000.0, 700000.0, None]
    assert math.isnan(got[4])


def test_cap_is_idempotent(spark):
    df = spark.createDataFrame([(float(v),) for v in (1, 699999, 700000, 800000, -3)], "v double")
    once = df.select(cap("v").alias("v"))
    twice = once.select(cap("v").alias("v"))
    assert once.collect() == twice.collect()


def test_exact_uplift(spark):
    df = spark.createDataFrame([(Decimal("3.00"),), (None,)], "q decimal(18,2)")
    assert [r[0] for r in df.select(scale_exact("q", 1.2)).collect()] == [3.6, None]


def test_flag_code(spark):
    df = spark.createDataFrame([("Y",), ("y",), ("N",), (None,)], "f string")
    assert [r[0] for r in df.select(flag_code("f")).collect()] == [1, 0, 0, 0]


def test_parse_number(spark):
    texts = ["12", " 123.50 ", "1.234E+03", "-46", "11,400", "N/A", "", None, "qty", "+.5"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_number("t")).collect()]
    assert got == [12.0, 123.5, 1234.0, -46.0, None, None, None, None, None, 0.5]


def test_series_key_null_when_part_null(spark):
    df = spark.createDataFrame([("A01", "P1"), ("A01", None)], "r string, p string")
    assert [r[0] for r in df.select(series_key("r", "p")).collect()] == ["A01_P1", None]


def test_name_case_and_conform(spark):
    df = spark.createDataFrame([("a", 1)], "x string, y int")
    assert normalize_names(df, "upper").columns == ["X", "Y"]
    schema = T.StructType([T.StructField("K", T.StringType()), T.StructField("V", T.DoubleType())])
    out = conform(df, schema)
    assert out.schema == schema and out.collect()[0] == ("a", 1.0)


def test_latest_loads_keeps_latest_and_collapses_copies(spark):
    # Made-up loads: a re-sent copy, a later correction, a NULL-week key and a NULL latest qty.
    rows = [
        ("A01", "AC1", "G1", "P1", "I1", "201601", Decimal("5.00"), None, "2016-01-10 00:00:00"),
        ("A01", "AC1", "G1", "P1", "I1", "201601", Decimal("5.00"), None, "2016-01-10 00:00:00"),
        ("A02", "AC1", "G1", "P1", "I1", "201601", Decimal("7.00"), None, "2016-03-01 00:00:00"),
        ("A01", "AC1", "G1", "P1", "I1", None, Decimal("1.00"), None, "2016-01-10 00:00:00"),
        ("A01", "AC1", "G1", "P1", "I1", None, Decimal("2.00"), None, "2016-01-11 00:00:00"),
        ("A01", "AC2", "G1", "P1", "I1", "201601", Decimal("9.00"), None, "2016-01-10 00:00:00"),
        ("A01", "AC2", "G1", "P1", "I1", "201601", None, None, "2016-01-12 00:00:00"),
    ]
    df = spark.createDataFrame(rows, "regionid string, accountid string, productgroup string, product string, "
                               "item string, yearweek string, qty decimal(18,2), target decimal(18,2), loaded_at string")
    df = df.withColumn("loaded_at", F.to_timestamp("loaded_at"))
    got = {(r.accountid, r.yearweek): (r.regionid, r.qty) for r in latest_loads(df).collect()}
    assert got == {
        ("AC1", "201601"): ("A02", Decimal("7.00")),
        ("AC1", None): ("A01", Decimal("2.00")),
        ("AC2", "201601"): ("A01", None),
    }
    assert latest_loads(df).columns == df.columns


def test_iso_week_start(spark):
    import datetime as dt

    from sellwise.functions import iso_week_start

    df = spark.createDataFrame([("201601",), ("201553",), ("200901",), ("201453",), ("2016-1",)], "p string")
    got = [r[0] for r in df.select(iso_week_start("p")).collect()]
    assert got == [dt.date(2016, 1, 4), dt.date(2015, 12, 28), dt.date(2008, 12, 29), None, None]
