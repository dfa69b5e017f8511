"""Values at the edges: line breaks in periods, blank CSV text, and SQL views that already exist."""

from __future__ import annotations

from sellwise.functions import is_yearweek
from sellwise.sources.files import read_csv, write_csv
from sellwise.sources.sql import run_sql


def test_period_with_a_line_break_is_malformed(spark):
    df = spark.createDataFrame([("201612",), ("201612\n",), ("\n201612",), (None,)], "p string")
    assert [r[0] for r in df.select(is_yearweek("p")).collect()] == [True, False, False, None]


def test_blank_and_null_text_stay_apart_in_csv(spark, tmp_path):
    rows = [(1, "a"), (2, ""), (3, "   "), (4, None)]
    write_csv(spark.createDataFrame(rows, "id int, t string"), str(tmp_path / "out"))
    back = {r["id"]: r["t"] for r in read_csv(spark, str(tmp_path / "out")).collect()}
    assert back == {"1": "a", "2": "", "3": "", "4": None}


def test_empty_field_of_other_csv_files_is_null(spark, tmp_path):
    (tmp_path / "in.csv").write_text("a,b\n1,\n")
    assert tuple(read_csv(spark, str(tmp_path / "in.csv")).first()) == ("1", None)


def test_run_sql_puts_back_a_view_of_the_caller(spark):
    spark.range(3).createOrReplaceTempView("own_view")
    assert run_sql(spark, "select count(*) n from own_view", own_view=spark.range(5)).first()["n"] == 5
    assert spark.table("own_view").count() == 3
    spark.catalog.dropTempView("own_view")
