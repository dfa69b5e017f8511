"""Publishing jobs: compute a result and write it where its consumers read it.

Each job takes the input folder, output locations and parameters, and
performs the writes (replacing tables and folders). Results that are
written twice are persisted once (memory and disk) and released after.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellwise import schemas
from sellwise.functions import VOLUME_CAP
from sellwise.operators.forecast import regression_metrics, stack_measures, tree_rules
from sellwise.operators.projection import normalize_names
from sellwise.operators.validation import split_valid
from sellwise.plans import extract, forecast, sellout, series
from sellwise.sources.files import read_text, text_to_csv, write_csv
from sellwise.sources.jdbc import MAX_CONNECTIONS, Connection, copy_table, key_boundaries, range_predicates, read_jdbc, write_jdbc

log = logging.getLogger(__name__)


def _persisted(df: DataFrame) -> DataFrame:
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def publish_seasonal_index(
    spark: SparkSession,
    base: str,
    target: Connection,
    table: str = "SEASONAL_INDEX",
    detail_table: str | None = "SEASONAL_TREND_DETAIL",
    order: int = series.TREND_ORDER,
    upper: float = VOLUME_CAP,
) -> DataFrame:
    """Replace the seasonal index (and optionally the trend detail) tables in ``target``."""
    detail = _persisted(
        series.sellout_trend_detail(sellout.current_sellout(spark, base), series.SERIES_KEYS, order, upper)
    )
    try:
        index = series.weekly_profile(detail, series.SERIES_KEYS)
        write_jdbc(normalize_names(index, "upper"), target, table)
        if detail_table:
            cols = ["regionid", "product", "yearweek", "week", "volume", "ma", "ratio"]
            write_jdbc(normalize_names(detail.select(*cols), "upper"), target, detail_table)
    finally:
        detail.unpersist()
    return index


def publish_item_seasonal_index(
    spark: SparkSession, base: str, target: Connection, table: str = "ITEM_SEASONAL_INDEX"
) -> None:
    """Replace the item-level seasonal index table."""
    write_jdbc(normalize_names(series.item_seasonal_index(spark, base), "upper"), target, table)


def publish_refined_sales(
    spark: SparkSession,
    base: str,
    first: Connection,
    second: Connection,
    table: str = "REFINED_SALES",
    factor: float = 1.2,
    min_year: int = 2016,
    excluded_weeks: Sequence[int] = (53,),
    products: Sequence[str] | None = ("PRODUCT1", "PRODUCT2"),
) -> None:
    """Replace the refined sales in two databases: upper-case names in the first, lower-case in the second.

    The scope and the uplift are those of ``sellout.refine``; no ``products`` means all.
    """
    current = sellout.current_sellout(spark, base)
    refined = _persisted(sellout.refine(current, factor, min_year, tuple(excluded_weeks), products))
    try:
        write_jdbc(normalize_names(refined, "upper"), first, table.upper())
        write_jdbc(normalize_names(refined, "lower"), second, table.lower())
    finally:
        refined.unpersist()


def publish_refined_sales_week52(
    spark: SparkSession, base: str, target: Connection, table: str = "refined_sales"
) -> None:
    """Replace the week-52 variant with lower-case names."""
    write_jdbc(sellout.refine_sales_week52(spark, base), target, table.lower())


def publish_forecast(
    spark: SparkSession,
    base: str,
    target: Connection,
    algorithm: str = "tree",
    table: str = "FORECAST_RESULT",
    start: str = forecast.START,
    end: str = forecast.END,
    cutoff: str = forecast.CUTOFF,
) -> dict:
    """Fit one global model, replace the long-form result table (upper-case names), report metrics.

    Returns ``{"rmse", "mae"}`` and, for trees and forests, ``"rules"``.
    """
    scored, model = forecast.holdout_forecast(spark, base, algorithm, start, end, cutoff)
    scored = _persisted(scored)
    try:
        write_jdbc(normalize_names(stack_measures(scored), "upper"), target, table)
        metrics = regression_metrics(scored).first().asDict()
    finally:
        scored.unpersist()
    if algorithm in ("tree", "forest"):
        metrics["rules"] = tree_rules(model)
    log.info("forecast %s: rmse=%.4f mae=%.4f", algorithm, metrics["rmse"], metrics["mae"])
    return metrics


def publish_demand_plan(
    spark: SparkSession,
    base: str,
    target: Connection,
    table: str = "DEMAND_PLAN",
    start: str = forecast.START,
    cutoff: str = "201652",
    end: str = "201752",
) -> None:
    """Replace the demand plan table with the forecast of the weeks after ``cutoff``."""
    plan = forecast.next_year_demand_plan(spark, base, start, cutoff, end)
    write_jdbc(normalize_names(plan, "upper"), target, table)


def export_region_volume(
    spark: SparkSession,
    base: str,
    csv_folder: str,
    target: Connection,
    table: str = "REGION_VOLUME",
    single_file: bool = False,
) -> DataFrame:
    """Write the region-named weekly volume as a CSV folder (with header) and a database table."""
    result = _persisted(sellout.region_volume(spark, base))
    try:
        write_csv(result, csv_folder, header=True, single_file=single_file)
        write_jdbc(result, target, table)
    finally:
        result.unpersist()
    return result


def validate_sellout(spark: SparkSession, base: str, clean: str, quarantine: str) -> None:
    """Write valid raw rows to the ``clean`` folder and failing rows with reasons to ``quarantine``.

    The checks are cheap, so the table is read twice rather than kept.
    """
    valid, failing = split_valid(sellout.validated_sellout(spark, base))
    valid.write.mode("overwrite").parquet(clean)
    failing.write.mode("overwrite").parquet(quarantine)


def repair_sellout(spark: SparkSession, base: str, clean: str, quarantine: str) -> None:
    """Like ``validate_sellout``, with repairable rows in ``clean`` too; a rerun replaces both folders."""
    columns = schemas.SELLOUT.names
    judged = _persisted(sellout.repaired_quarantine(spark, base))
    try:
        repaired = judged.where("size(reasons) = 0").select(*columns)
        sellout.sellout_clean_rows(spark, base).unionByName(repaired).write.mode("overwrite").parquet(clean)
        stored = {"regionid", "product", "yearweek", "reasons"}
        raw = [F.col(f"raw_{c}").alias(c) if c in stored else F.col(c) for c in [*columns, "reasons"]]
        judged.where("size(reasons) > 0").select(*raw).write.mode("overwrite").parquet(quarantine)
    finally:
        judged.unpersist()


def load_group_extract(spark: SparkSession, base: str, loaded: str, quarantine: str) -> None:
    """Write the typed extract rows and the quarantined raw rows (with problems)."""
    extract.extract_csv_load(spark, base).write.mode("overwrite").parquet(loaded)
    extract.extract_quarantine(spark, base).write.mode("overwrite").parquet(quarantine)


def publish_enriched_sales(spark: SparkSession, base: str, target: Connection, table: str = "ENRICHED_SALES") -> None:
    """Replace the enriched sales table in its declared upper-case schema."""
    write_jdbc(sellout.enriched_sales_export(spark, base), target, table)


def copy_between_databases(
    spark: SparkSession,
    source: Connection,
    target: Connection,
    table: str,
    new_name: str | None = None,
    key: str | None = None,
    connections: int = MAX_CONNECTIONS,
) -> None:
    """Copy a table unchanged to another database, replacing it there, under its own or a new name.

    With ``key``, a text column of the table, ranges of its values are read in parallel.
    """
    predicates = None
    if key:
        predicates = range_predicates(key, key_boundaries(read_jdbc(spark, source, table), key, connections))
    copy_table(spark, source, target, table, new_name, predicates=predicates)


def convert_text(spark: SparkSession, path: str, folder: str) -> None:
    """Rewrite text files as a headerless one-column CSV folder without blank lines, replacing it."""
    text_to_csv(read_text(spark, path), folder)
