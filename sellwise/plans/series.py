"""Jobs over weekly series: seasonal indices, moving averages and series statistics.

A series is the weekly volume of one key (by default region and product),
summed from the current sell-out rows of well-formed weeks. Each ``*_SQL``
constant states the same result in plain SQL over the tables as named views.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellwise.functions import VOLUME_CAP, cap, year_of
from sellwise.operators.joins import enrich
from sellwise.operators.loads import latest_loads
from sellwise.operators.projection import series_key
from sellwise.operators.seasonality import (
    TREND_ORDER,
    seasonally_adjust,
    trend_detail,
    weekly_profile,
)
from sellwise.operators.smoothing import moving_average
from sellwise.operators.stats import (
    collect_series,
    series_mean as mean_per_series,
    series_stats as stats_per_series,
    with_ratio_to_mean,
    with_series_stats,
)
from sellwise.operators.volume import SERIES_KEYS, series_volume
from sellwise.plans.sellout import CURRENT_SELLOUT_CTE, current_sellout
from sellwise.sources.tables import read_sellout, read_table

# Weekly volume per region, product and well-formed week; all-NULL groups give no row.
SERIES_VOLUME_CTE = (
    CURRENT_SELLOUT_CTE
    + """,
vol AS (
  SELECT regionid, product, yearweek, CAST(sum(qty) AS DOUBLE) AS volume
  FROM cur WHERE regexp_full_match(yearweek, '[0-9]{6}') AND qty IS NOT NULL
  GROUP BY regionid, product, yearweek
)"""
)


def _trend_detail_sql(keys: str, where: str = "", source: str = "weekly_sellout") -> str:
    """Capped weekly volume, 17-row shrinking centred mean and ratio, per series of ``keys``.

    ``source`` is the table (or parenthesised query) of loads to resolve.
    """
    cte = CURRENT_SELLOUT_CTE.replace("FROM weekly_sellout", f"FROM {source}")
    return (
        cte
        + f""",
vol AS (
  SELECT {keys}, yearweek,
         CASE WHEN sum(qty) > 700000 THEN 700000 ELSE CAST(sum(qty) AS DOUBLE) END AS volume
  FROM cur
  WHERE regexp_full_match(yearweek, '[0-9]{{6}}') AND qty IS NOT NULL
    AND TRY_CAST(substr(yearweek, 5, 2) AS INT) <= 52 {where}
  GROUP BY {keys}, yearweek
),
smoothed AS (
  SELECT *,
    avg(volume) OVER (PARTITION BY {keys} ORDER BY yearweek ROWS BETWEEN 8 PRECEDING AND 8 FOLLOWING) AS ma,
    count(*) OVER (PARTITION BY {keys}) AS n
  FROM vol
),
detail AS (
  SELECT {keys}, yearweek, substr(yearweek, 5, 2) AS week, volume, ma,
         CASE WHEN ma = 0 THEN 1.0 ELSE volume / ma END AS ratio
  FROM smoothed WHERE n >= 17
)"""
    )


def _index_sql(keys: str, where: str = "", source: str = "weekly_sellout") -> str:
    return (
        "WITH "
        + _trend_detail_sql(keys, where, source)
        + f"""
SELECT {keys}, week, avg(volume) AS avg_volume, avg(ma) AS avg_ma, avg(ratio) AS avg_ratio
FROM detail GROUP BY {keys}, week
"""
    )


def sellout_trend_detail(
    current: DataFrame,
    keys: Sequence[str] = SERIES_KEYS,
    order: int = TREND_ORDER,
    upper: float = VOLUME_CAP,
    max_week: int = 52,
) -> DataFrame:
    """Trend detail of current sell-out rows: weeks above ``max_week`` dropped, volume capped."""
    volume = series_volume(current, keys, max_week=max_week)
    return trend_detail(volume, keys, order=order, upper=upper)


# --- seasonal indices --------------------------------------------------------------

SEASONAL_INDEX_SQL = _index_sql("regionid, product")


def seasonal_index(
    spark: SparkSession, base: str, order: int = TREND_ORDER, upper: float = VOLUME_CAP
) -> DataFrame:
    """Seasonal index per region, product and week of year (ratio to moving average)."""
    detail = sellout_trend_detail(current_sellout(spark, base), SERIES_KEYS, order, upper)
    return weekly_profile(detail, SERIES_KEYS)


SEASONAL_TREND_DETAIL_SQL = (
    "WITH "
    + _trend_detail_sql("regionid, product")
    + """
SELECT regionid, product, yearweek, week, volume, ma, ratio FROM detail
"""
)


def seasonal_trend_detail(
    spark: SparkSession, base: str, order: int = TREND_ORDER, upper: float = VOLUME_CAP
) -> DataFrame:
    """Per region, product and week: capped volume, centred trend and their ratio."""
    detail = sellout_trend_detail(current_sellout(spark, base), SERIES_KEYS, order, upper)
    return detail.select("regionid", "product", "yearweek", "week", "volume", "ma", "ratio")


SEASONALLY_ADJUSTED_VOLUME_SQL = (
    "WITH "
    + _trend_detail_sql("regionid, product")
    + """,
idx AS (SELECT regionid, product, week, avg(ratio) AS avg_ratio FROM detail GROUP BY ALL)
SELECT d.regionid, d.product, d.yearweek, d.volume, i.avg_ratio,
       CASE WHEN i.avg_ratio = 0 THEN NULL ELSE d.volume / i.avg_ratio END AS adjusted
FROM detail d JOIN idx i USING (regionid, product, week)
"""
)


def seasonally_adjusted_volume(
    spark: SparkSession, base: str, order: int = TREND_ORDER, upper: float = VOLUME_CAP
) -> DataFrame:
    """Each capped weekly volume divided by the seasonal index of its series and week."""
    detail = sellout_trend_detail(current_sellout(spark, base), SERIES_KEYS, order, upper)
    adjusted = seasonally_adjust(detail, SERIES_KEYS)
    return adjusted.select("regionid", "product", "yearweek", "volume", "avg_ratio", "adjusted")


ITEM_SEASONAL_INDEX_SQL = _index_sql("accountid, item")


def item_seasonal_index(
    spark: SparkSession, base: str, order: int = TREND_ORDER, upper: float = VOLUME_CAP
) -> DataFrame:
    """Seasonal index per account, item and week of year, over every account-item series."""
    keys = ("accountid", "item")
    # The weekly sum groups on the load key itself, so it reuses the dedup's shuffle.
    current = latest_loads(read_sellout(spark, base), hash_prefix=False)
    detail = sellout_trend_detail(current, keys, order, upper)
    return weekly_profile(detail, keys)


REGIONAL_SEASONAL_INDEX_SQL = (
    "WITH "
    + _trend_detail_sql("regionid, product")
    + """,
idx AS (
  SELECT regionid, product, week, avg(volume) AS avg_volume, avg(ma) AS avg_ma, avg(ratio) AS avg_ratio
  FROM detail GROUP BY regionid, product, week
)
SELECT i.regionid, r.regionname, i.product, i.week, i.avg_volume, i.avg_ma, i.avg_ratio
FROM idx i JOIN region_master r ON i.regionid = r.regionid
"""
)


def regional_seasonal_index(
    spark: SparkSession, base: str, order: int = TREND_ORDER, upper: float = VOLUME_CAP
) -> DataFrame:
    """Seasonal index per region, product and week with region names; known regions only."""
    index = seasonal_index(spark, base, order, upper)
    regions = read_table(spark, base, "region_master")
    named = enrich(index, regions, "regionid", "regionid", ["regionname"], how="inner")
    return named.select(
        "regionid", "regionname", "product", "week", "avg_volume", "avg_ma", "avg_ratio"
    )


GROUP_SEASONAL_INDEX_SQL = _index_sql("regionid, productgroup", "AND productgroup IS NOT NULL")


def group_seasonal_index(
    spark: SparkSession, base: str, order: int = TREND_ORDER, upper: float = VOLUME_CAP
) -> DataFrame:
    """Seasonal index per region, product group and week; rows without a group left out."""
    keys = ("regionid", "productgroup")
    current = current_sellout(spark, base).where(F.col("productgroup").isNotNull())
    detail = sellout_trend_detail(current, keys, order, upper)
    return weekly_profile(detail, keys)


CHANNEL_SEASONAL_INDEX_SQL = _index_sql(
    "channel, product",
    "AND channel IS NOT NULL",
    "(SELECT s.*, a.channel FROM weekly_sellout s JOIN account_master a ON s.accountid = a.accountid) AS s",
)


def channel_seasonal_index(
    spark: SparkSession, base: str, order: int = TREND_ORDER, upper: float = VOLUME_CAP
) -> DataFrame:
    """Seasonal index per sales channel of the selling account, product and week of year.

    Current rows take the channel of their account; rows of unknown accounts
    or accounts without a channel are left out.
    """
    accounts = read_table(spark, base, "account_master").select("accountid", "channel")
    current = enrich(current_sellout(spark, base), accounts, "accountid", "accountid", ["channel"], how="inner")
    current = current.where(F.col("channel").isNotNull())
    keys = ("channel", "product")
    return weekly_profile(sellout_trend_detail(current, keys, order, upper), keys)


# --- moving averages -----------------------------------------------------------------

MOVING_AVERAGE_ODD_SQL = (
    "WITH "
    + SERIES_VOLUME_CTE
    + """,
w AS (
  SELECT *,
    avg(volume) OVER (PARTITION BY regionid, product ORDER BY yearweek ROWS BETWEEN 8 PRECEDING AND 8 FOLLOWING) AS ma,
    row_number() OVER (PARTITION BY regionid, product ORDER BY yearweek) - 1 AS pos,
    count(*) OVER (PARTITION BY regionid, product) AS n
  FROM vol
)
SELECT regionid, product, yearweek, volume, ma FROM w WHERE pos >= 8 AND pos <= n - 9
"""
)


def moving_average_odd(spark: SparkSession, base: str, order: int = 17) -> DataFrame:
    """Centred ``order``-week moving average per series, full windows only."""
    volume = series_volume(current_sellout(spark, base))
    ma = moving_average(volume, SERIES_KEYS, value="volume", order=order, edges="drop")
    return ma.select("regionid", "product", "yearweek", "volume", "ma")


MOVING_AVERAGE_EVEN_SQL = (
    "WITH "
    + SERIES_VOLUME_CTE
    + """,
w AS (
  SELECT *,
    (avg(volume) OVER (PARTITION BY regionid, product ORDER BY yearweek ROWS BETWEEN 26 PRECEDING AND 25 FOLLOWING)
     + avg(volume) OVER (PARTITION BY regionid, product ORDER BY yearweek ROWS BETWEEN 25 PRECEDING AND 26 FOLLOWING)) / 2 AS ma,
    row_number() OVER (PARTITION BY regionid, product ORDER BY yearweek) - 1 AS pos,
    count(*) OVER (PARTITION BY regionid, product) AS n
  FROM vol
)
SELECT regionid, product, yearweek, volume, ma FROM w WHERE pos >= 26 AND pos <= n - 27
"""
)


def moving_average_even(spark: SparkSession, base: str, order: int = 52) -> DataFrame:
    """Centred 2x``order`` moving average per series, full windows only."""
    volume = series_volume(current_sellout(spark, base))
    ma = moving_average(volume, SERIES_KEYS, value="volume", order=order, edges="drop")
    return ma.select("regionid", "product", "yearweek", "volume", "ma")


# --- series statistics -------------------------------------------------------------


def _series_volume(spark: SparkSession, base: str) -> DataFrame:
    return series_volume(current_sellout(spark, base))


SERIES_MEAN_SQL = (
    "WITH "
    + SERIES_VOLUME_CTE
    + """
SELECT regionid, product, avg(volume) AS average FROM vol GROUP BY regionid, product
"""
)


def series_mean(spark: SparkSession, base: str) -> DataFrame:
    """Mean weekly volume per region and product series."""
    return mean_per_series(_series_volume(spark, base), SERIES_KEYS)


SERIES_STATS_SQL = (
    "WITH "
    + SERIES_VOLUME_CTE
    + """
SELECT regionid, product, count(*) AS size, avg(volume) AS average, stddev_samp(volume) AS stddev
FROM vol GROUP BY regionid, product
"""
)


def series_stats(spark: SparkSession, base: str) -> DataFrame:
    """Size, mean and sample standard deviation per region and product series."""
    return stats_per_series(_series_volume(spark, base), SERIES_KEYS, ddof=1)


YEARLY_SERIES_STATS_SQL = (
    "WITH "
    + SERIES_VOLUME_CTE
    + """
SELECT regionid, product, CAST(substr(yearweek, 1, 4) AS INT) AS year,
       count(*) AS size, avg(volume) AS average, stddev_samp(volume) AS stddev
FROM vol GROUP BY regionid, product, year
"""
)


def yearly_series_stats(spark: SparkSession, base: str) -> DataFrame:
    """Size, mean and sample standard deviation per region, product and year."""
    volume = _series_volume(spark, base).withColumn("year", year_of("yearweek"))
    return stats_per_series(volume, ["regionid", "product", "year"], ddof=1)


def _row_stats_sql(stddev: str, ratio: bool) -> str:
    extra = ", CASE WHEN avg(volume) OVER s = 0 THEN NULL ELSE volume / avg(volume) OVER s END AS ratio" if ratio else ""
    return (
        "WITH "
        + SERIES_VOLUME_CTE
        + f"""
SELECT regionid, product, yearweek, volume,
       count(*) OVER s AS size, avg(volume) OVER s AS average, {stddev}(volume) OVER s AS stddev{extra}
FROM vol WINDOW s AS (PARTITION BY regionid, product)
"""
    )


SERIES_POPULATION_STATS_SQL = _row_stats_sql("stddev_pop", ratio=False)
SERIES_SAMPLE_STATS_ROWS_SQL = _row_stats_sql("stddev_samp", ratio=False)
SERIES_STATS_WITH_RATIO_SQL = _row_stats_sql("stddev_pop", ratio=True)


def series_population_stats(spark: SparkSession, base: str) -> DataFrame:
    """Each weekly volume with its series size, mean and population standard deviation."""
    return with_series_stats(_series_volume(spark, base), SERIES_KEYS, ddof=0)


def series_sample_stats_rows(spark: SparkSession, base: str) -> DataFrame:
    """Each weekly volume with its series size, mean and sample standard deviation."""
    return with_series_stats(_series_volume(spark, base), SERIES_KEYS, ddof=1)


def series_stats_with_ratio(spark: SparkSession, base: str) -> DataFrame:
    """Each weekly volume with series size, mean, population stddev and ratio to the mean."""
    return with_series_stats(_series_volume(spark, base), SERIES_KEYS, ddof=0, ratio=True)


COLLECT_SERIES_VOLUMES_SQL = (
    "WITH "
    + SERIES_VOLUME_CTE
    + """
SELECT regionid, product, count(*) AS size,
       list({'yearweek': yearweek, 'volume': volume} ORDER BY yearweek) AS members
FROM vol GROUP BY regionid, product
"""
)


def collect_series_volumes(spark: SparkSession, base: str) -> DataFrame:
    """One row per series with its size and its (yearweek, volume) list in week order."""
    return collect_series(_series_volume(spark, base), SERIES_KEYS, ["yearweek", "volume"])


NESTED_SERIES_STATS_SQL = (
    "WITH "
    + SERIES_VOLUME_CTE
    + """,
annotated AS (
  SELECT regionid, product, yearweek, volume,
         avg(volume) OVER s AS average, stddev_pop(volume) OVER s AS stddev,
         CASE WHEN avg(volume) OVER s = 0 THEN NULL ELSE volume / avg(volume) OVER s END AS ratio
  FROM vol WINDOW s AS (PARTITION BY regionid, product)
)
SELECT regionid, product, count(*) AS size,
       list({'yearweek': yearweek, 'volume': volume, 'average': average, 'stddev': stddev, 'ratio': ratio}
            ORDER BY yearweek) AS members
FROM annotated GROUP BY regionid, product
"""
)


def nested_series_stats(spark: SparkSession, base: str) -> DataFrame:
    """One row per series with a nested, week-ordered list carrying the series statistics."""
    rows = with_series_stats(_series_volume(spark, base), SERIES_KEYS, ddof=0, ratio=True)
    return collect_series(rows, SERIES_KEYS, ["yearweek", "volume", "average", "stddev", "ratio"])


SERIES_CAP_AUDIT_SQL = (
    "WITH "
    + SERIES_VOLUME_CTE
    + """
SELECT regionid, product, count(*) AS weeks, count(*) FILTER (WHERE volume > 700000) AS weeks_capped,
       max(volume) AS max_volume
FROM vol GROUP BY regionid, product
"""
)


def series_cap_audit(spark: SparkSession, base: str, upper: float = VOLUME_CAP) -> DataFrame:
    """Per series: weeks, weeks above the cap and the largest weekly volume."""
    volume = _series_volume(spark, base)
    return volume.groupBy(*SERIES_KEYS).agg(
        F.count(F.lit(1)).alias("weeks"),
        F.count_if(F.col("volume") > F.lit(upper)).alias("weeks_capped"),
        F.max("volume").alias("max_volume"),
    )


def approx_series_quantiles(
    spark: SparkSession, base: str, accuracy: int = 10000
) -> DataFrame:
    """Approximate median and 90th percentile of weekly volume per series.

    ``percentile_approx`` keeps a mergeable sketch per series and returns
    values that occur in the data; its rank error is ``1 / accuracy``.
    """
    volume = _series_volume(spark, base)
    q = F.percentile_approx("volume", [0.5, 0.9], accuracy)
    return (
        volume.groupBy(*SERIES_KEYS)
        .agg(F.count(F.lit(1)).alias("weeks"), q.alias("q"))
        .select(*SERIES_KEYS, "weeks", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


SERIES_PROFILE_SQL = (
    CURRENT_SELLOUT_CTE
    + """,
vol AS (
  SELECT regionid, product, yearweek, CAST(sum(qty) AS DOUBLE) AS qty
  FROM cur
  WHERE regexp_full_match(yearweek, '[0-9]{6}') AND qty IS NOT NULL
    AND TRY_CAST(substr(yearweek, 5, 2) AS INT) <= 52
  GROUP BY regionid, product, yearweek
),
capped AS (SELECT *, CASE WHEN qty > 700000 THEN 700000 ELSE qty END AS qty_capped FROM vol),
stats AS (SELECT *, avg(qty_capped) OVER (PARTITION BY regionid, product) AS average FROM capped)
SELECT s.regionid || '_' || s.product AS keycol, s.regionid, s.product, s.yearweek, s.qty, s.qty_capped,
       s.average, CASE WHEN s.average = 0 THEN NULL ELSE s.qty_capped / s.average END AS ratio,
       p.product_name
FROM stats s LEFT JOIN product_master p ON s.product = p.product_id
"""
)
SERIES_PROFILE_SQL = "WITH " + SERIES_PROFILE_SQL


def series_profile(spark: SparkSession, base: str, upper: float = VOLUME_CAP) -> DataFrame:
    """Weekly series with product name, key, capped volume, series mean and ratio to it."""
    volume = series_volume(current_sellout(spark, base), out="qty", max_week=52)
    capped = volume.withColumn("qty_capped", cap("qty", upper).cast("double"))
    annotated = with_ratio_to_mean(capped, SERIES_KEYS, value="qty_capped")
    names = read_table(spark, base, "product_master")
    joined = enrich(annotated, names, "product", "product_id", ["product_name"], how="left")
    return joined.select(
        series_key("regionid", "product").alias("keycol"),
        "regionid",
        "product",
        "yearweek",
        "qty",
        "qty_capped",
        "average",
        "ratio",
        "product_name",
    )
