"""Jobs over the raw and current weekly sell-out table.

Every job takes a Spark session and the folder holding the tables, and
returns a lazy DataFrame. Each ``*_SQL`` constant states the same result in
plain SQL over the tables as named views; the tests run it in DuckDB and
compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellwise import schemas
from sellwise.functions import (
    is_iso_week,
    is_yearweek,
    iso_week_start,
    safe_ratio,
    scale_exact,
)
from sellwise.operators import filters
from sellwise.operators.calendar import with_year_week
from sellwise.operators.joins import enrich
from sellwise.operators.loads import latest_loads
from sellwise.operators.ordering import preview
from sellwise.operators.projection import cast_columns, conform, normalize_names, project, with_series_key
from sellwise.operators.validation import repair_codes, with_reasons
from sellwise.operators.volume import series_volume, weekly_totals
from sellwise.sources.tables import read_sellout, read_table

# Current rows: per (accountid, item, yearweek) the latest load; copies collapse.
CURRENT_SELLOUT_CTE = """
cur AS (
  SELECT * FROM weekly_sellout
  QUALIFY row_number() OVER (PARTITION BY accountid, item, yearweek ORDER BY loaded_at DESC) = 1
)"""

SELLOUT_COLUMNS = (
    "regionid, accountid, productgroup, product, item, yearweek, qty, target, loaded_at"
)


def current_sellout(spark: SparkSession, base: str) -> DataFrame:
    """Current rows of ``weekly_sellout`` in folder ``base``."""
    return latest_loads(read_sellout(spark, base))


# --- current table -----------------------------------------------------------

SELLOUT_CURRENT_MERGE_SQL = f"""
WITH {CURRENT_SELLOUT_CTE}
SELECT {SELLOUT_COLUMNS} FROM cur
"""


def sellout_current_merge(spark: SparkSession, base: str) -> DataFrame:
    """The current table: one row per account, item and week, the latest load winning."""
    return current_sellout(spark, base)


WEEKLY_VOLUME_SQL = f"""
WITH {CURRENT_SELLOUT_CTE}
SELECT regionid, productgroup, product, yearweek,
       sum(qty) AS qty, count(*) AS n_rows
FROM cur GROUP BY regionid, productgroup, product, yearweek
"""


def weekly_volume(spark: SparkSession, base: str) -> DataFrame:
    """Weekly volume per region, product group, product and week (values as stored)."""
    return weekly_totals(current_sellout(spark, base))


ACCOUNT_ENRICHED_SELLOUT_SQL = f"""
WITH {CURRENT_SELLOUT_CTE}
SELECT c.accountid, c.item, c.yearweek, c.regionid, c.product, c.qty, c.loaded_at,
       a.accountname, a.channel, a.regionid AS home_regionid
FROM cur c LEFT JOIN account_master a ON c.accountid = a.accountid
"""


def account_enriched_sellout(spark: SparkSession, base: str) -> DataFrame:
    """Current rows with the account's name, channel and home region; unknown accounts kept."""
    current = current_sellout(spark, base).select(
        "accountid", "item", "yearweek", "regionid", "product", "qty", "loaded_at"
    )
    accounts = read_table(spark, base, "account_master").select(
        "accountid", "accountname", "channel", F.col("regionid").alias("home_regionid")
    )
    return enrich(current, accounts, "accountid", "accountid", ["accountname", "channel", "home_regionid"])


# --- raw-row projections and filters -------------------------------------------

REGION_LEFT_JOIN_SQL = f"""
SELECT s.regionid, s.accountid, s.productgroup, s.product, s.item, s.yearweek, s.qty,
       s.target, s.loaded_at, r.regionname
FROM weekly_sellout s LEFT JOIN region_master r ON s.regionid = r.regionid
"""


def region_left_join(spark: SparkSession, base: str) -> DataFrame:
    """Every raw sell-out row with its region name; unknown regions kept with NULL."""
    sales = read_sellout(spark, base)
    regions = read_table(spark, base, "region_master")
    return enrich(sales, regions, "regionid", "regionid", ["regionname"], how="left")


KEYED_PROJECTION_SQL = """
SELECT regionid || '_' || product AS keycol, regionid AS accountid, product, yearweek,
       CAST(qty AS VARCHAR) AS qty, 'test' AS productname
FROM weekly_sellout
"""


def keyed_projection(spark: SparkSession, base: str) -> DataFrame:
    """Raw rows as series key, region under the account alias, text quantity and a constant."""
    sales = cast_columns(with_series_key(read_sellout(spark, base), ["regionid", "product"]), {"qty": "string"})
    columns = {"keycol": "keycol", "regionid": "accountid", "product": "product", "yearweek": "yearweek", "qty": "qty"}
    return project(sales, columns, {"productname": "test"})


SELECT_SERIES_SQL = f"""
SELECT {SELLOUT_COLUMNS} FROM weekly_sellout
WHERE regionid = 'A01' AND product IN ('PRODUCT1', 'PRODUCT2')
"""


def select_series(
    spark: SparkSession,
    base: str,
    region: str = "A01",
    products: tuple[str, ...] = ("PRODUCT1", "PRODUCT2"),
) -> DataFrame:
    """Raw rows of one region and a list of products, matched exactly."""
    return filters.select_series(read_sellout(spark, base), regionid=region, product=list(products))


KEEP_SUFFIX_SQL = f"""
SELECT {SELLOUT_COLUMNS} FROM weekly_sellout WHERE suffix(lower(item), '0')
"""


def keep_suffix(spark: SparkSession, base: str, suffix: str = "0") -> DataFrame:
    """Raw rows whose item code ends in ``suffix``, ignoring case."""
    return filters.keep_suffix(read_sellout(spark, base), "item", suffix)


YEAR_WEEK_COLUMNS_SQL = """
SELECT accountid, item, yearweek, loaded_at,
       CASE WHEN regexp_full_match(yearweek, '[0-9]{6}') THEN CAST(substr(yearweek, 1, 4) AS INT) END AS year,
       CASE WHEN regexp_full_match(yearweek, '[0-9]{6}') THEN CAST(substr(yearweek, 5, 2) AS INT) END AS week,
       CASE WHEN regexp_full_match(yearweek, '[0-9]{6}') THEN substr(yearweek, 5, 2) END AS week_label
FROM weekly_sellout
"""


def year_week_columns(spark: SparkSession, base: str) -> DataFrame:
    """Raw rows with integer year, integer week and week label; NULL for malformed periods."""
    return with_year_week(read_sellout(spark, base).select("accountid", "item", "yearweek", "loaded_at"))


def table_preview(spark: SparkSession, base: str, n: int = 20) -> DataFrame:
    """Any ``n`` rows of the raw table (a bounded preview; which rows is not fixed)."""
    return preview(read_sellout(spark, base), n)


# --- refine and publish -------------------------------------------------------

REFINE_SALES_SQL = f"""
WITH {CURRENT_SELLOUT_CTE}
SELECT regionid AS REGIONID, product AS PRODUCT, yearweek AS YEARWEEK,
       CAST(qty AS DOUBLE) AS QTY, CAST(qty * 1.2 AS DOUBLE) AS NEW_QTY
FROM cur
WHERE regexp_full_match(yearweek, '[0-9]{{6}}')
  AND TRY_CAST(substr(yearweek, 1, 4) AS INT) >= 2016
  AND substr(yearweek, 5, 2) <> '53'
  AND product IN ('PRODUCT1', 'PRODUCT2')
"""

REFINE_SALES_WEEK52_SQL = f"""
WITH {CURRENT_SELLOUT_CTE}
SELECT regionid, product, yearweek,
       CAST(qty AS DOUBLE) AS qty, CAST(qty * 1.2 AS DOUBLE) AS qty_new
FROM cur
WHERE regexp_full_match(yearweek, '[0-9]{{6}}')
  AND TRY_CAST(substr(yearweek, 1, 4) AS INT) >= 2016
  AND substr(yearweek, 5, 2) <> '52'
  AND product IN ('PRODUCT1', 'PRODUCT2')
"""


def refine(
    current: DataFrame,
    factor: float = 1.2,
    min_year: int = 2016,
    excluded_weeks: tuple[int, ...] = (53,),
    products: tuple[str, ...] | None = ("PRODUCT1", "PRODUCT2"),
    out: str = "new_qty",
) -> DataFrame:
    """Uplift quantities by ``factor`` within the analysis scope.

    Scope: well-formed periods from ``min_year`` on, without the excluded
    week numbers (weeks 00 and 54 stay unless named), and only ``products``
    (all when None). The uplift is exact decimal arithmetic, then double.
    """
    scoped = filters.analysis_scope(current, min_year, excluded_weeks, products)
    return scoped.select(
        "regionid",
        "product",
        "yearweek",
        F.col("qty").cast("double").alias("qty"),
        scale_exact("qty", factor).alias(out),
    )


def refine_sales(spark: SparkSession, base: str) -> DataFrame:
    """Uplifted quantities (2016 on, week 53 out, two products) in the upper-case schema."""
    refined = refine(current_sellout(spark, base), excluded_weeks=(53,), out="new_qty")
    return normalize_names(refined, "upper")


def refine_sales_week52(spark: SparkSession, base: str) -> DataFrame:
    """Variant dropping week 52 (week 53 stays), lower-case names with ``qty_new``."""
    refined = refine(current_sellout(spark, base), excluded_weeks=(52,), out="qty_new")
    return normalize_names(refined, "lower")


ENRICHED_SALES_EXPORT_SQL = f"""
WITH {CURRENT_SELLOUT_CTE},
vol AS (
  SELECT regionid, product, yearweek, CAST(sum(qty) AS DOUBLE) AS volume
  FROM cur
  WHERE regexp_full_match(yearweek, '[0-9]{{6}}') AND TRY_CAST(substr(yearweek, 5, 2) AS INT) < 53
    AND product IN ('PRODUCT1', 'PRODUCT2') AND qty IS NOT NULL
  GROUP BY regionid, product, yearweek
)
SELECT v.regionid || '_' || v.product AS KEY, v.regionid AS REGIONID, v.product AS PRODUCT,
       v.yearweek AS YEARWEEK, v.volume AS VOLUME, p.product_name AS PRODUCT_NAME
FROM vol v LEFT JOIN product_master p ON v.product = p.product_id
"""


def enriched_sales_export(
    spark: SparkSession,
    base: str,
    products: tuple[str, ...] = ("PRODUCT1", "PRODUCT2"),
) -> DataFrame:
    """Weekly volume of two products per region with product names, upper-case schema."""
    current = current_sellout(spark, base).where(F.col("product").isin(list(products)))
    volume = series_volume(current, max_week=52)
    names = read_table(spark, base, "product_master")
    joined = enrich(volume, names, "product", "product_id", ["product_name"], how="left")
    keyed = with_series_key(joined, ["regionid", "product"], out="key")
    return conform(project(keyed, ["key", "regionid", "product", "yearweek", "volume", "product_name"]), schemas.ENRICHED_SALES)


REGION_JOIN_EXPORT_SQL = f"""
WITH {CURRENT_SELLOUT_CTE},
vol AS (
  SELECT regionid, productgroup, product, yearweek, CAST(sum(qty) AS DOUBLE) AS qty
  FROM cur WHERE qty IS NOT NULL
  GROUP BY regionid, productgroup, product, yearweek
)
SELECT v.regionid, r.regionname, v.productgroup, v.product, v.yearweek, v.qty
FROM vol v JOIN region_master r ON v.regionid = r.regionid
"""


def region_volume(spark: SparkSession, base: str) -> DataFrame:
    """Weekly volume per region, group, product and week, named by region; known regions only."""
    current = current_sellout(spark, base).where(F.col("qty").isNotNull())
    volume = current.groupBy("regionid", "productgroup", "product", "yearweek").agg(
        F.sum("qty").cast("double").alias("qty")
    )
    regions = read_table(spark, base, "region_master")
    joined = enrich(volume, regions, "regionid", "regionid", ["regionname"], how="inner")
    return joined.select("regionid", "regionname", "productgroup", "product", "yearweek", "qty")


def region_join_export(spark: SparkSession, base: str) -> DataFrame:
    """The region-named weekly volume that ``jobs.export_region_volume`` publishes."""
    return region_volume(spark, base)


# --- validation ------------------------------------------------------------------

SELLOUT_VALIDATION_SQL = f"""
WITH flagged AS (
  SELECT s.*,
    list_filter([
      CASE WHEN s.yearweek IS NULL OR NOT regexp_full_match(s.yearweek, '[0-9]{{6}}')
                OR TRY_CAST(substr(s.yearweek, 5, 2) AS INT) NOT BETWEEN 1 AND 53
                OR (TRY_CAST(substr(s.yearweek, 5, 2) AS INT) = 53
                    AND weekofyear(make_date(TRY_CAST(substr(s.yearweek, 1, 4) AS INT), 12, 28)) <> 53)
           THEN 'yearweek' END,
      CASE WHEN s.qty IS NULL THEN 'qty_null' END,
      CASE WHEN s.qty < 0 THEN 'qty_negative' END,
      CASE WHEN s.regionid NOT IN (SELECT regionid FROM region_master WHERE regionid IS NOT NULL)
                OR s.regionid IS NULL THEN 'region_unknown' END,
      CASE WHEN s.product NOT IN (SELECT product_id FROM product_master WHERE product_id IS NOT NULL)
                OR s.product IS NULL THEN 'product_unknown' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM weekly_sellout s
)
SELECT {SELLOUT_COLUMNS}, reasons FROM flagged WHERE len(reasons) > 0
"""


def validated_sellout(spark: SparkSession, base: str) -> DataFrame:
    """Every raw row with ``reasons``: the names of the rules it breaks (empty when valid)."""
    sales = read_sellout(spark, base)
    regions = read_table(spark, base, "region_master").select("regionid")
    products = read_table(spark, base, "product_master").select("product_id")
    return with_reasons(sales, regions, products)


SELLOUT_CLEAN_ROWS_SQL = (
    SELLOUT_VALIDATION_SQL.replace("WHERE len(reasons) > 0", "WHERE len(reasons) = 0")
    .replace(f"SELECT {SELLOUT_COLUMNS}, reasons FROM flagged", f"SELECT {SELLOUT_COLUMNS} FROM flagged")
)


def sellout_clean_rows(spark: SparkSession, base: str) -> DataFrame:
    """The clean table: raw rows that break no rule, columns unchanged."""
    return validated_sellout(spark, base).where(F.size("reasons") == 0).drop("reasons")


def sellout_validation(spark: SparkSession, base: str) -> DataFrame:
    """The quarantine: raw rows that break at least one rule, with their reasons."""
    return validated_sellout(spark, base).where(F.size("reasons") > 0)


_LOOSE = "translate(trim({}, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

SELLOUT_QUARANTINE_REPAIR_SQL = f"""
WITH quarantined AS ({SELLOUT_VALIDATION_SQL}),
regions AS (
  SELECT {_LOOSE.format("regionid")} AS loose, min(regionid) AS code FROM region_master
  GROUP BY 1 HAVING count(DISTINCT regionid) = 1
),
products AS (
  SELECT {_LOOSE.format("product_id")} AS loose, min(product_id) AS code FROM product_master
  GROUP BY 1 HAVING count(DISTINCT product_id) = 1
),
repaired AS (
  SELECT CASE WHEN list_contains(reasons, 'region_unknown') THEN r.code ELSE q.regionid END AS regionid,
         accountid, productgroup,
         CASE WHEN list_contains(reasons, 'product_unknown') THEN p.code ELSE q.product END AS product,
         item, trim(q.yearweek, ' ') AS yearweek, qty, target, loaded_at,
         q.regionid AS raw_regionid, q.product AS raw_product, q.yearweek AS raw_yearweek
  FROM quarantined q
  LEFT JOIN regions r ON r.loose = {_LOOSE.format("q.regionid")}
  LEFT JOIN products p ON p.loose = {_LOOSE.format("q.product")}
)
SELECT * FROM repaired
WHERE regionid IS NOT NULL AND product IS NOT NULL AND qty >= 0 AND regexp_full_match(yearweek, '[0-9]{{6}}')
  AND (TRY_CAST(substr(yearweek, 5, 2) AS INT) BETWEEN 1 AND 52
       OR (TRY_CAST(substr(yearweek, 5, 2) AS INT) = 53
           AND weekofyear(make_date(TRY_CAST(substr(yearweek, 1, 4) AS INT), 12, 28)) = 53))
"""


def repaired_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Every quarantined row after the repair of its codes, see ``repair_codes``."""
    regions = read_table(spark, base, "region_master").select("regionid")
    products = read_table(spark, base, "product_master").select("product_id")
    return repair_codes(sellout_validation(spark, base), regions, products)


def sellout_quarantine_repair(spark: SparkSession, base: str) -> DataFrame:
    """Quarantined rows that are valid once letter case and outer spaces of their codes are repaired."""
    return repaired_quarantine(spark, base).where(F.size("reasons") == 0).drop("reasons", "raw_reasons")


# --- sketches -----------------------------------------------------------------------

APPROX_DISTINCT_ACCOUNTS_SQL = """
SELECT product, yearweek, count(DISTINCT accountid) AS accounts
FROM weekly_sellout WHERE qty > 0
GROUP BY product, yearweek
"""


def approx_distinct_accounts(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """Approximate number of distinct selling accounts per product and week (HyperLogLog++).

    Repeats and corrections are included; only rows with a positive quantity
    count. The sketch merges map-side, so a hot product costs no more than
    any other.
    """
    sales = read_sellout(spark, base).where(F.col("qty") > 0)
    return sales.groupBy("product", "yearweek").agg(
        F.approx_count_distinct("accountid", rsd).alias("accounts")
    )



# --- load timeliness and account shares ----------------------------------------------

LATE_LOAD_REPORT_SQL = f"""
WITH {CURRENT_SELLOUT_CTE},
valid AS (
  SELECT *, CAST(substr(yearweek, 1, 4) AS INT) AS y, CAST(substr(yearweek, 5, 2) AS INT) AS w
  FROM cur
  WHERE regexp_full_match(yearweek, '[0-9]{{6}}')
    AND TRY_CAST(substr(yearweek, 5, 2) AS INT) BETWEEN 1 AND 53
    AND (TRY_CAST(substr(yearweek, 5, 2) AS INT) < 53
         OR weekofyear(make_date(TRY_CAST(substr(yearweek, 1, 4) AS INT), 12, 28)) = 53)
),
dated AS (
  SELECT *, make_date(y, 1, 4) - CAST(isodow(make_date(y, 1, 4)) - 1 AS INT) + (w - 1) * 7 AS week_start
  FROM valid
),
flagged AS (
  SELECT *, loaded_at >= CAST(week_start + 7 + {{late_days}} AS TIMESTAMP) AS late FROM dated
)
SELECT yearweek, count(*) AS n_rows, count(*) FILTER (WHERE late) AS n_late,
       sum(qty) AS qty, sum(qty) FILTER (WHERE late) AS late_qty,
       CASE WHEN sum(qty) = 0 THEN NULL
            ELSE CAST(coalesce(sum(qty) FILTER (WHERE late), 0) AS DOUBLE) / CAST(sum(qty) AS DOUBLE) END AS late_share
FROM flagged GROUP BY yearweek
""".replace("{late_days}", "28")


def late_load_report(spark: SparkSession, base: str, late_days: int = 28) -> DataFrame:
    """Per ISO week: current rows, rows loaded more than ``late_days`` after the week ended, and their volume.

    ``late_share`` is the late rows' share of the week's volume (NULL when
    the week's volume is 0 or unknown). Only periods naming a real ISO week
    are reported.
    """
    current = current_sellout(spark, base).where(is_iso_week("yearweek"))
    deadline = F.date_add(iso_week_start("yearweek"), 7 + late_days).cast("timestamp")
    flagged = current.withColumn("late", F.col("loaded_at") >= deadline)
    late_qty = F.sum(F.when(F.col("late"), F.col("qty")))
    report = flagged.groupBy("yearweek").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if("late").alias("n_late"),
        F.sum("qty").alias("qty"),
        late_qty.alias("late_qty"),
    )
    share = F.when(
        F.col("qty") != 0, safe_ratio(F.coalesce(F.col("late_qty"), F.lit(0)).cast("double"), F.col("qty").cast("double"))
    )
    return report.withColumn("late_share", share)


ACCOUNT_VOLUME_SHARE_SQL = f"""
WITH {CURRENT_SELLOUT_CTE},
acc AS (
  SELECT regionid, product, yearweek, accountid, CAST(sum(qty) AS DOUBLE) AS qty
  FROM cur WHERE regexp_full_match(yearweek, '[0-9]{{6}}') AND qty IS NOT NULL
  GROUP BY regionid, product, yearweek, accountid
),
tot AS (SELECT regionid, product, yearweek, sum(qty) AS total FROM acc GROUP BY ALL)
SELECT a.regionid, a.product, a.yearweek, a.accountid, a.qty, t.total,
       CASE WHEN t.total = 0 THEN NULL ELSE a.qty / t.total END AS share
FROM acc a JOIN tot t USING (regionid, product, yearweek)
"""


def account_volume_share(spark: SparkSession, base: str) -> DataFrame:
    """Each account's weekly volume and its share of its region and product's weekly volume.

    The per-week totals are a grouped aggregate (bounded by regions x
    products x weeks) joined back, not a window, so a region-product-week
    with very many accounts never has to sit in one task.
    """
    current = current_sellout(spark, base).where(is_yearweek("yearweek") & F.col("qty").isNotNull())
    keys = ["regionid", "product", "yearweek"]
    per_account = current.groupBy(*keys, "accountid").agg(F.sum("qty").cast("double").alias("qty"))
    totals = per_account.groupBy(*keys).agg(F.sum("qty").alias("total"))
    joined = per_account.join(totals, keys, "inner")
    return joined.withColumn("share", safe_ratio(F.col("qty"), F.col("total")))
