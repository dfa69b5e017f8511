"""Readers and writers: CSV and text round trips, JDBC scans and copies, SQL views."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from sellwise.plans import extract
from sellwise.sources.files import read_csv, read_lines_csv, text_to_csv, write_csv
from sellwise.sources.sql import run_sql
from sellwise.sources.tables import read_table

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def test_text_to_csv_round_trip(spark, tmp_path):
    # Made-up lines with quotes, commas, tabs, Unicode, blanks and padding.
    lines = ['He said "hi", then left', "  padded  ", "", "   ", "a,b,c", "tab\tinside", "東光 Øster", '"', "x" * 5000]
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    out = str(tmp_path / "csv")
    text_to_csv(df, out)
    got = sorted(r.value for r in read_lines_csv(spark, out).collect())
    assert got == sorted(v.strip() for v in lines if v.strip())
    assert not any(p.name.startswith("part") and p.read_text().startswith("value") for p in (tmp_path / "csv").iterdir())


def test_csv_export_round_trip_single_file(spark, odd_dir, tmp_path):
    out = str(tmp_path / "accounts")
    back = extract.csv_export_roundtrip(spark, odd_dir, out, single_file=True)
    src = read_table(spark, odd_dir, "account_master")
    assert back.count() == src.count()
    assert sorted(r[0] for r in back.select("accountid").collect()) == sorted(r[0] for r in src.select("accountid").collect())
    assert len([p for p in (tmp_path / "accounts").iterdir() if p.name.startswith("part")]) == 1
    # Replacing the folder leaves the same content.
    again = extract.csv_export_roundtrip(spark, odd_dir, out)
    assert again.count() == src.count()


def test_csv_header_and_strings(spark, tmp_path):
    df = spark.createDataFrame([("A01", "GROUP1")], "regionid string, productgroup string")
    out = str(tmp_path / "g")
    write_csv(df, out, header=True)
    back = read_csv(spark, out)
    assert back.columns == ["regionid", "productgroup"] and back.collect()[0] == ("A01", "GROUP1")


def test_run_sql_drops_its_views(spark):
    df = spark.createDataFrame([(1,), (2,)], "x int")
    out = run_sql(spark, "SELECT sum(x) AS s FROM numbers_view", numbers_view=df)
    assert not spark.catalog.tableExists("numbers_view")
    assert out.first().s == 3


def test_extract_quarantine_accounts_for_every_row(spark, odd_dir):
    raw = read_table(spark, odd_dir, "group_extract")
    loaded = extract.extract_csv_load(spark, odd_dir).count()
    quarantined = extract.extract_quarantine(spark, odd_dir).count()
    headers = raw.where(
        (F.col("regionid") == "regionid") & (F.col("productgroup") == "productgroup")
        & (F.col("yearweek") == "yearweek") & (F.col("qty") == "qty")
    ).count()
    assert loaded + quarantined + headers == raw.count()
    assert quarantined > 0


@pytest.mark.parametrize("fmt", ["parquet"])
def test_declared_schema_is_applied(spark, small_dir, fmt):
    sales = read_table(spark, small_dir, "weekly_sellout")
    assert dict(sales.dtypes)["qty"] == "decimal(18,2)"


def test_csv_group_join_reads_csv_files(spark, tmp_path):
    # Made-up extract and master files, with a repeated header line and padded, lower-case codes.
    extract_file = tmp_path / "extract.csv"
    extract_file.write_text(
        "regionid,productgroup,yearweek,qty\n"
        "A01,GROUP1,201601,12\n"
        "regionid,productgroup,yearweek,qty\n"
        "A02,group2,2016-07,N/A\n"
        "A03,GROUP6,201602,\"1,200\"\n"
        "A04,,201603,5\n"
    )
    master_file = tmp_path / "master.csv"
    master_file.write_text("productid,productname\nGROUP1,Beverages\nGROUP2,Snacks\n")
    out = extract.csv_group_join_files(spark, str(extract_file), str(master_file))
    assert [f.dataType.simpleString() for f in out.schema] == ["string"] * 5
    got = sorted((r.regionid, r.productgroup, r.qty, r.productname) for r in out.collect())
    assert got == [
        ("A01", "GROUP1", "12", "Beverages"),
        ("A02", "group2", "N/A", None),
        ("A03", "GROUP6", "1,200", None),
        ("A04", None, "5", None),
        ("regionid", "productgroup", "qty", None),
    ]
