"""Command-line entry points, for ``spark-submit`` (package shipped with ``--py-files``) or ``python -m sellwise.cli``.

Examples::

    spark-submit --py-files sellwise.zip sellwise/cli.py seasonal-index --input /data/sales \\
        --jdbc-url jdbc:postgresql://db/analytics --jdbc-user etl --order 17 --cap 700000
    python -m sellwise.cli stream-seasonal-refresh --input /landing/sellout --work /shared/seasonal

The session comes from the environment (``spark-submit`` settings); the
JDBC password is read from the environment variable named by
``--jdbc-password-env`` so it never appears on a command line.
"""

from __future__ import annotations

import argparse
import json
import os
import sys

from pyspark.sql import SparkSession

from sellwise.sources.jdbc import Connection


# Commands that compute one result and replace one table with it.
PUBLISHED = {
    "refine-sales-week52": "publish_refined_sales_week52",
    "item-seasonal-index": "publish_item_seasonal_index",
    "enriched-sales": "publish_enriched_sales",
}


def _connection(args, prefix: str = "jdbc") -> Connection:
    props = {}
    user = getattr(args, f"{prefix}_user")
    if user:
        props["user"] = user
    env = getattr(args, f"{prefix}_password_env")
    if env:
        props["password"] = os.environ[env]
    driver = getattr(args, f"{prefix}_driver")
    if driver:
        props["driver"] = driver
    return Connection(getattr(args, f"{prefix}_url"), props)


def _add_jdbc(p: argparse.ArgumentParser, prefix: str = "jdbc") -> None:
    flag = prefix.replace("_", "-")
    p.add_argument(f"--{flag}-url", required=True)
    p.add_argument(f"--{flag}-user")
    p.add_argument(f"--{flag}-password-env", help="environment variable holding the password")
    p.add_argument(f"--{flag}-driver")


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="sellwise", description="Weekly sell-out analytics jobs on Spark")
    sub = parser.add_subparsers(dest="command", required=True)

    p = sub.add_parser("seasonal-index", help="replace the seasonal index and trend detail tables")
    p.add_argument("--input", required=True, help="folder holding weekly_sellout.parquet")
    _add_jdbc(p)
    p.add_argument("--table", default="SEASONAL_INDEX")
    p.add_argument("--detail-table", default="SEASONAL_TREND_DETAIL")
    p.add_argument("--order", type=int, default=17)
    p.add_argument("--cap", type=float, default=700000)

    p = sub.add_parser("refine-sales", help="publish uplifted sales to two databases")
    p.add_argument("--input", required=True)
    _add_jdbc(p, "jdbc")
    _add_jdbc(p, "second_jdbc")
    p.add_argument("--table", default="REFINED_SALES")
    p.add_argument("--factor", type=float, default=1.2, help="uplift of the quantities")
    p.add_argument("--min-year", type=int, default=2016)
    p.add_argument("--drop-weeks", type=int, nargs="*", default=[53], help="week numbers to leave out")
    p.add_argument("--products", nargs="*", default=["PRODUCT1", "PRODUCT2"], help="none named: all products")

    for name, text, table in (
        ("refine-sales-week52", "publish uplifted sales without week 52, in lower-case names", "refined_sales"),
        ("item-seasonal-index", "replace the seasonal index of every account and item", "ITEM_SEASONAL_INDEX"),
        ("enriched-sales", "replace the weekly sales with product names", "ENRICHED_SALES"),
    ):
        p = sub.add_parser(name, help=text)
        p.add_argument("--input", required=True)
        _add_jdbc(p)
        p.add_argument("--table", default=table)

    p = sub.add_parser("demand-plan", help="replace the demand plan for the weeks after a cutoff")
    p.add_argument("--input", required=True, help="folder holding demand_weekly.parquet")
    _add_jdbc(p)
    p.add_argument("--table", default="DEMAND_PLAN")
    p.add_argument("--start", default="201501", help="first training week, YYYYWW")
    p.add_argument("--cutoff", default="201652", help="last training week")
    p.add_argument("--end", default="201752", help="last week to plan")

    p = sub.add_parser("copy-table", help="copy a table unchanged to another database")
    _add_jdbc(p, "jdbc")
    _add_jdbc(p, "second_jdbc")
    p.add_argument("--table", required=True)
    p.add_argument("--new-name")
    p.add_argument("--key", help="text column by whose ranges the table is read in parallel")
    p.add_argument("--connections", type=int, default=16)

    p = sub.add_parser("text-to-csv", help="rewrite text files as one-column CSV without blank lines")
    p.add_argument("--input", required=True, help="text file or folder")
    p.add_argument("--csv", required=True, help="folder to replace")

    p = sub.add_parser("forecast", help="fit a demand model and publish holdout forecasts")
    p.add_argument("--input", required=True, help="folder holding demand_weekly.parquet")
    _add_jdbc(p)
    p.add_argument("--algorithm", choices=["tree", "linear", "forest"], default="tree")
    p.add_argument("--table", default="FORECAST_RESULT")
    p.add_argument("--start", default="201501", help="first training week, YYYYWW")
    p.add_argument("--cutoff", default="201630", help="last training week")
    p.add_argument("--end", default="201652", help="last week to forecast")

    p = sub.add_parser("region-export", help="export region-named weekly volume to CSV and a database")
    p.add_argument("--input", required=True)
    p.add_argument("--csv", required=True)
    _add_jdbc(p)
    p.add_argument("--table", default="REGION_VOLUME")
    p.add_argument("--single-file", action="store_true")

    p = sub.add_parser("validate", help="split sell-out rows into clean and quarantine tables")
    p.add_argument("--input", required=True)
    p.add_argument("--clean", required=True)
    p.add_argument("--quarantine", required=True)
    p.add_argument("--repair", action="store_true", help="first repair letter case and stray spaces in codes")

    p = sub.add_parser("load-extract", help="load the product-group extract with quarantine")
    p.add_argument("--input", required=True)
    p.add_argument("--loaded", required=True)
    p.add_argument("--quarantine", required=True)

    for name, text in (
        ("stream-upsert", "keep the current sell-out table from arriving loads"),
        ("stream-weekly-volume", "maintain weekly volume from arriving loads"),
        ("stream-seasonal-refresh", "keep the seasonal index current from arriving loads"),
        ("stream-cap-alerts", "alert on arriving quantities above the cap"),
    ):
        p = sub.add_parser(name, help=text)
        p.add_argument("--input", required=True, help="landing folder of sell-out Parquet files")
        p.add_argument("--work", required=True, help="shared folder for state, output and checkpoint")
        p.add_argument("--max-files-per-trigger", type=int)
        p.add_argument("--every", help="processing-time trigger such as '5 minutes'; omit to process what is available and stop")
    return parser


def run(spark: SparkSession, args) -> dict:
    from sellwise.plans import jobs
    from sellwise.streaming import jobs as streams

    cmd = args.command
    if cmd == "seasonal-index":
        jobs.publish_seasonal_index(
            spark, args.input, _connection(args), args.table, args.detail_table, args.order, args.cap
        )
    elif cmd == "refine-sales":
        jobs.publish_refined_sales(
            spark, args.input, _connection(args), _connection(args, "second_jdbc"), args.table,
            args.factor, args.min_year, args.drop_weeks, args.products or None,
        )
    elif cmd in PUBLISHED:
        getattr(jobs, PUBLISHED[cmd])(spark, args.input, _connection(args), args.table)
    elif cmd == "demand-plan":
        jobs.publish_demand_plan(spark, args.input, _connection(args), args.table, args.start, args.cutoff, args.end)
    elif cmd == "copy-table":
        target = _connection(args, "second_jdbc")
        jobs.copy_between_databases(spark, _connection(args), target, args.table, args.new_name, args.key, args.connections)
    elif cmd == "text-to-csv":
        jobs.convert_text(spark, args.input, args.csv)
    elif cmd == "forecast":
        return jobs.publish_forecast(
            spark, args.input, _connection(args), args.algorithm, args.table, args.start, args.end, args.cutoff
        )
    elif cmd == "region-export":
        jobs.export_region_volume(spark, args.input, args.csv, _connection(args), args.table, args.single_file)
    elif cmd == "validate":
        job = jobs.repair_sellout if args.repair else jobs.validate_sellout
        job(spark, args.input, args.clean, args.quarantine)
    elif cmd == "load-extract":
        jobs.load_group_extract(spark, args.input, args.loaded, args.quarantine)
    else:
        source = streams.sellout_stream(spark, args.input, max_files_per_trigger=args.max_files_per_trigger)
        w = args.work.rstrip("/")
        every = args.every
        if cmd == "stream-upsert":
            query = streams.upsert_current(source, f"{w}/log", f"{w}/checkpoint", processing_time=every)
        elif cmd == "stream-weekly-volume":
            query = streams.maintain_weekly_volume(
                source, f"{w}/log", f"{w}/totals", f"{w}/checkpoint", processing_time=every
            )
        elif cmd == "stream-seasonal-refresh":
            query = streams.refresh_seasonal_index(
                source, f"{w}/log", f"{w}/totals", f"{w}/index", f"{w}/checkpoint", processing_time=every
            )
        else:
            query = streams.raise_cap_alerts(source, f"{w}/alerts", f"{w}/checkpoint", processing_time=every)
        streams.run_to_completion(query)
    return {"command": cmd, "status": "done"}


def main(argv: list[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"sellwise-{args.command}").getOrCreate()
    result = run(spark, args)
    print(json.dumps(result, default=str))
    return 0


if __name__ == "__main__":
    sys.exit(main())
