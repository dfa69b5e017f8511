"""Publishing jobs write what their consumers read: database tables, CSV folders, clean and quarantine tables."""

from __future__ import annotations

import uuid

import pytest

from compare import assert_same_frames
from sellwise import cli
from sellwise.plans import extract, jobs, sellout
from sellwise.sources.files import read_lines_csv

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def test_validation_writes_clean_and_quarantine(spark, odd_dir, tmp_path):
    clean, quarantine = str(tmp_path / "clean"), str(tmp_path / "quarantine")
    jobs.validate_sellout(spark, odd_dir, clean, quarantine)
    q = spark.read.parquet(quarantine)
    c = spark.read.parquet(clean)
    assert_same_frames(q, sellout.sellout_validation(spark, odd_dir))
    assert c.count() + q.count() == spark.read.parquet(f"{odd_dir}/weekly_sellout.parquet").count()
    assert "reasons" not in c.columns


def test_repaired_rows_move_to_the_clean_table_once(spark, odd_dir, tmp_path):
    clean, quarantine = str(tmp_path / "clean"), str(tmp_path / "quarantine")
    for _ in range(2):
        jobs.repair_sellout(spark, odd_dir, clean, quarantine)
    moved = sellout.sellout_quarantine_repair(spark, odd_dir).count()
    kept, failing = spark.read.parquet(clean), spark.read.parquet(quarantine)
    assert kept.count() == sellout.sellout_clean_rows(spark, odd_dir).count() + moved
    before = sellout.sellout_validation(spark, odd_dir)
    assert failing.count() == before.count() - moved
    assert failing.exceptAll(before).count() == 0


def test_extract_load_with_quarantine(spark, odd_dir, tmp_path):
    loaded, quarantine = str(tmp_path / "loaded"), str(tmp_path / "quarantine")
    jobs.load_group_extract(spark, odd_dir, loaded, quarantine)
    assert_same_frames(spark.read.parquet(loaded), extract.extract_csv_load(spark, odd_dir))
    assert spark.read.parquet(quarantine).columns == ["regionid", "productgroup", "yearweek", "qty", "problems"]


def test_cli_validate(spark, odd_dir, tmp_path):
    args = cli.build_parser().parse_args(
        ["validate", "--input", odd_dir, "--clean", str(tmp_path / "c"), "--quarantine", str(tmp_path / "q")]
    )
    assert cli.run(spark, args)["status"] == "done"
    assert spark.read.parquet(str(tmp_path / "q")).count() > 0


def command(spark, *arguments):
    return cli.run(spark, cli.build_parser().parse_args(list(arguments)))


def to_database(db, prefix="jdbc"):
    return [f"--{prefix}-url", db.url, f"--{prefix}-driver", DERBY["driver"]]


def test_text_command(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("  one, two \n\n   \n\"three\"\n")
    command(spark, "text-to-csv", "--input", str(tmp_path / "notes.txt"), "--csv", str(tmp_path / "csv"))
    assert sorted(r["value"] for r in read_lines_csv(spark, str(tmp_path / "csv")).collect()) == ['"three"', "one, two"]


def test_cli_requires_a_command():
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args([])
