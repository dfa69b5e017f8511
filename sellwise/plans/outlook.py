"""Review and planning reports: unusual weeks, gaps, plans, promotions, and summaries of quantities.

Each ``*_SQL`` constant states the same result in plain SQL over the tables as named views.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sellwise.config import stored
from sellwise.functions import VOLUME_CAP, cap, is_iso_week, is_yearweek, iso_week_start, period_of, week_label, year_of
from sellwise.operators.loads import latest_loads
from sellwise.operators.seasonality import TREND_ORDER, ratio_to_trend, seasonally_adjust
from sellwise.operators.sketches import summarize, summary_quantiles
from sellwise.operators.smoothing import moving_average
from sellwise.operators.volume import SERIES_KEYS, series_volume
from sellwise.plans.sellout import CURRENT_SELLOUT_CTE, current_sellout
from sellwise.plans.series import SEASONALLY_ADJUSTED_VOLUME_SQL, SERIES_VOLUME_CTE, sellout_trend_detail
from sellwise.sources.tables import read_sellout, read_table

# Scores beyond this many standard deviations are reported.
ANOMALY_SCORE = 3.0
# A spread below this share of the series' largest volume is rounding, not variation.
ROUNDING = 1e-9
FORECAST_YEAR = 2018
BACKTEST_YEARS = (2016, 2017)

VOLUME_ANOMALY_REPORT_SQL = f"""
WITH {SERIES_VOLUME_CTE},
smoothed AS (
  SELECT regionid, product, yearweek, volume, least(volume, 700000) AS capped,
         avg(least(volume, 700000)) OVER (PARTITION BY regionid, product ORDER BY yearweek
                                          ROWS BETWEEN 8 PRECEDING AND 8 FOLLOWING) AS ma,
         count(*) OVER (PARTITION BY regionid, product) AS n
  FROM vol WHERE CAST(substr(yearweek, 5, 2) AS INT) <= 52
),
rated AS (
  SELECT *, substr(yearweek, 5, 2) AS week, CASE WHEN ma = 0 THEN 1.0 ELSE capped / ma END AS ratio
  FROM smoothed WHERE n >= 17
),
judged AS (
  SELECT *, ma * ((sum(ratio) OVER same_week - ratio) / nullif(count(*) OVER same_week - 1, 0)) AS expected
  FROM rated WINDOW same_week AS (PARTITION BY regionid, product, week)
),
spread AS (
  SELECT *, stddev_samp(volume - expected) OVER series AS deviation, max(abs(volume)) OVER series AS largest
  FROM judged WINDOW series AS (PARTITION BY regionid, product)
)
SELECT regionid, product, yearweek, volume, expected, (volume - expected) / deviation AS score
FROM spread WHERE deviation > 1e-9 * largest AND abs((volume - expected) / deviation) > 3
"""


def volume_anomaly_report(
    spark: SparkSession, base: str, threshold: float = ANOMALY_SCORE, order: int = TREND_ORDER, upper: float = VOLUME_CAP
) -> DataFrame:
    """Weeks whose volume is far from the series' trend times its usual ratio in that week of the year.

    The usual ratio is the mean over the series' other years, so an outlier does not hide
    itself. ``score`` counts standard deviations of the series' differences. All windows use
    the partitioning by series of the moving average.
    """
    volume = series_volume(current_sellout(spark, base), max_week=52).withColumn("capped", cap("volume", upper))
    smoothed = moving_average(
        volume, SERIES_KEYS, "yearweek", "capped", order=order, edges="shrink", out="ma", min_rows=order, on_short="drop"
    )
    series = Window.partitionBy(*SERIES_KEYS)
    same_week = Window.partitionBy(*SERIES_KEYS, "week")
    others = F.count("*").over(same_week) - 1
    usual = F.when(others > 0, (F.sum("ratio").over(same_week) - F.col("ratio")) / others)
    judged = (
        smoothed.withColumn("week", week_label("yearweek"))
        .withColumn("ratio", ratio_to_trend("capped", "ma"))
        .withColumn("expected", F.col("ma") * usual)
        .withColumn("difference", F.col("volume") - F.col("expected"))
        .withColumn("deviation", F.stddev_samp("difference").over(series))
        .withColumn("largest", F.max(F.abs("volume")).over(series))
    )
    varied = F.col("deviation") > ROUNDING * F.col("largest")
    return (
        judged.withColumn("score", F.when(varied, F.col("difference") / F.col("deviation")))
        .where(F.abs("score") > threshold)
        .select(*SERIES_KEYS, "yearweek", "volume", "expected", "score")
    )


SEASONAL_VOLUME_FORECAST_SQL = f"""
WITH adjusted AS ({SEASONALLY_ADJUSTED_VOLUME_SQL}),
real AS (
  SELECT regionid, product, adjusted, make_date(CAST(substr(yearweek, 1, 4) AS INT), 1, 4) AS jan4,
         CAST(substr(yearweek, 5, 2) AS INT) AS w
  FROM adjusted WHERE adjusted IS NOT NULL AND CAST(substr(yearweek, 5, 2) AS INT) BETWEEN 1 AND 52
),
points AS (
  SELECT regionid, product, adjusted,
         date_diff('day', DATE '2018-01-01', jan4 - CAST(isodow(jan4) - 1 AS INT)) / 7 + w - 1 AS x
  FROM real
),
line AS (
  SELECT regionid, product, regr_slope(adjusted, x) AS slope, avg(x) AS mid, avg(adjusted) AS height
  FROM points GROUP BY ALL HAVING count(*) >= 2
),
seasons AS (
  SELECT regionid, product, substr(yearweek, 5, 2) AS week, any_value(avg_ratio) AS avg_ratio
  FROM adjusted WHERE CAST(substr(yearweek, 5, 2) AS INT) BETWEEN 1 AND 52 GROUP BY ALL
)
SELECT regionid, product, '2018' || week AS yearweek, height + slope * (CAST(week AS INT) - 1 - mid) AS trend,
       avg_ratio, (height + slope * (CAST(week AS INT) - 1 - mid)) * avg_ratio AS forecast
FROM seasons JOIN line USING (regionid, product)
"""


def _weeks_since(day: str, period: str) -> Column:
    """Calendar weeks from ``day`` to the start of an ISO week; null where ``period`` names no real week."""
    return F.datediff(iso_week_start(period), F.lit(day).cast("date")) / 7


def forecast_volume(current: DataFrame, year: int) -> DataFrame:
    """Weekly volume per region and product in ``year``, from current sell-out rows: the trend line times the seasonal index.

    The line is fitted to seasonally adjusted volume over calendar weeks, so gaps count.
    Line and index come from windows over the series, which add no exchange.
    """
    origin = f"{year}-01-01"
    detail = seasonally_adjust(sellout_trend_detail(current, SERIES_KEYS), SERIES_KEYS)
    series = Window.partitionBy(*SERIES_KEYS)
    points = detail.withColumn("x", F.when(F.col("adjusted").isNotNull(), _weeks_since(origin, "yearweek"))).withColumn(
        "y", F.when(F.col("x").isNotNull(), F.col("adjusted"))
    )
    fitted = points.select(
        *SERIES_KEYS,
        F.concat(F.lit(f"{year:04d}"), "week").alias("yearweek"),
        "avg_ratio",
        F.count("x").over(series).alias("n_points"),
        F.avg("x").over(series).alias("mid"),
        F.avg("y").over(series).alias("height"),
        F.covar_pop("x", "y").over(series).alias("together"),
        F.var_pop("x").over(series).alias("apart"),
    )
    weeks = fitted.where((F.col("n_points") >= 2) & is_iso_week("yearweek")).dropDuplicates([*SERIES_KEYS, "yearweek"])
    slope = F.col("together") / F.col("apart")
    trend = F.col("height") + slope * (_weeks_since(origin, "yearweek") - F.col("mid"))
    return weeks.withColumn("trend", trend).select(
        *SERIES_KEYS, "yearweek", "trend", "avg_ratio", (F.col("trend") * F.col("avg_ratio")).alias("forecast")
    )


def seasonal_volume_forecast(spark: SparkSession, base: str, year: int = FORECAST_YEAR) -> DataFrame:
    """Weekly volume per region and product in ``year``: the straight trend line times the seasonal index."""
    return forecast_volume(current_sellout(spark, base), year)


def seasonal_forecast_backtest(spark: SparkSession, base: str, years: Sequence[int] = BACKTEST_YEARS) -> DataFrame:
    """Error of the seasonal volume forecast in past years, next to that of repeating the volume of the year before.

    Each year is forecast from what was loaded before its first ISO week began; later corrections stay unseen.
    Only weeks with a forecast, an actual volume and one of the year before count.
    """
    volume = cap("volume", VOLUME_CAP)
    actual = series_volume(current_sellout(spark, base), max_week=52).select(*SERIES_KEYS, "yearweek", volume.alias("actual"))
    replayed = []
    for year in years:
        begin = iso_week_start(F.lit(f"{year:04d}01")).cast("timestamp")
        known = latest_loads(read_sellout(spark, base).where((F.col("loaded_at") < begin) & (year_of("yearweek") < year)))
        before = series_volume(known, max_week=52).where(year_of("yearweek") == year - 1)
        same_week = F.concat(F.lit(f"{year:04d}"), week_label("yearweek"))
        naive = before.select(*SERIES_KEYS, same_week.alias("yearweek"), volume.alias("naive"))
        replayed.append(forecast_volume(known, year).join(naive, [*SERIES_KEYS, "yearweek"]))
    weeks = reduce(DataFrame.unionByName, replayed).where("forecast is not null").join(actual, [*SERIES_KEYS, "yearweek"])
    error, total = F.col("forecast") - F.col("actual"), F.col("total")
    sums = weeks.groupBy(year_of("yearweek").alias("forecast_year"), *SERIES_KEYS).agg(
        F.count("*").alias("weeks"), F.sum(F.abs("actual")).alias("total"), F.sum(F.abs(error)).alias("missed"),
        F.sum(F.abs(F.col("naive") - F.col("actual"))).alias("naive_missed"), F.sum(error).alias("over"),
    )
    shares = {"wape": "missed", "naive_wape": "naive_missed", "bias": "over"}
    return sums.select(
        "forecast_year", *SERIES_KEYS, "weeks", "total", *(F.when(total != 0, F.col(c) / total).alias(name) for name, c in shares.items())
    )


PLAN_ATTAINMENT_REPORT_SQL = f"""
WITH {CURRENT_SELLOUT_CTE}
SELECT CAST(substr(yearweek, 1, 4) AS INT) AS year, regionid, product, count(*) AS n_rows,
       CAST(sum(qty) AS DECIMAL(28, 2)) AS sold, CAST(sum(target) AS DECIMAL(28, 2)) AS planned,
       CAST(sum(qty) AS DOUBLE) / nullif(CAST(sum(target) AS DOUBLE), 0) AS attainment
FROM cur WHERE regexp_full_match(yearweek, '[0-9]{{6}}') AND qty IS NOT NULL AND target IS NOT NULL
GROUP BY GROUPING SETS ((1, regionid, product), (1, regionid), (1))
"""


def plan_attainment_report(spark: SparkSession, base: str) -> DataFrame:
    """Units sold against units planned per year, region and product, with region subtotals and yearly totals.

    ``product`` is null in a region's subtotal, ``regionid`` too in a year's total. The
    subtotals are summed from the products' few rows, so the loads are grouped only once.
    """
    counted = is_yearweek("yearweek") & F.col("qty").isNotNull() & F.col("target").isNotNull()
    products = (
        current_sellout(spark, base)
        .where(counted)
        .groupBy(year_of("yearweek").alias("year"), "regionid", "product")
        .agg(F.count("*").alias("n_rows"), F.sum("qty").alias("sold"), F.sum("target").alias("planned"))
    )
    sums = products.rollup("year", "regionid", "product").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("sold").cast("decimal(28,2)").alias("sold"),
        F.sum("planned").cast("decimal(28,2)").alias("planned"),
        F.grouping("year").alias("_overall"),
    )
    planned = F.col("planned").cast("double")
    attainment = F.when(planned != 0, F.col("sold").cast("double") / planned)
    return sums.where("_overall = 0").drop("_overall").withColumn("attainment", attainment)


_DUCK_MONDAY = """make_date(CAST(substr(yearweek, 1, 4) AS INT), 1, 4)
           - CAST(isodow(make_date(CAST(substr(yearweek, 1, 4) AS INT), 1, 4)) - 1 AS INT)
           + 7 * (CAST(substr(yearweek, 5, 2) AS INT) - 1)"""

SALES_GAP_REPORT_SQL = f"""
WITH {CURRENT_SELLOUT_CTE},
sold AS (
  SELECT accountid, item, CAST(qty AS DOUBLE) AS qty, {_DUCK_MONDAY} AS monday, yearweek
  FROM cur WHERE regexp_full_match(yearweek, '[0-9]{{6}}') AND qty > 0
    AND TRY_CAST(substr(yearweek, 1, 4) AS INT) > 0 AND TRY_CAST(substr(yearweek, 5, 2) AS INT) BETWEEN 1 AND 53
),
real AS (SELECT * FROM sold WHERE strftime(monday, '%G%V') = yearweek),
runs AS (
  SELECT accountid, item, monday + 7 AS first, lead(monday) OVER pair AS next, avg(qty) OVER (PARTITION BY accountid, item) AS usual_qty,
         (SELECT max(monday) FROM real) + 7 AS beyond
  FROM real WINDOW pair AS (PARTITION BY accountid, item ORDER BY monday)
)
SELECT accountid, item, strftime(first, '%G%V') AS first_week, strftime(coalesce(next, beyond) - 7, '%G%V') AS last_week,
       date_diff('day', first, coalesce(next, beyond)) // 7 AS weeks, next IS NULL AS open, usual_qty
FROM runs WHERE coalesce(next, beyond) > first
"""


def sales_gap_report(spark: SparkSession, base: str) -> DataFrame:
    """Runs of weeks without a sale of an item that an account sold before; ``open`` ones last to the latest week of all.

    An account and item have one row a week at most, so their window stays small.
    """
    sold = current_sellout(spark, base).where(is_iso_week("yearweek") & (F.col("qty") > 0))
    weeks = sold.select("accountid", "item", iso_week_start("yearweek").alias("monday"), F.col("qty").cast("double").alias("qty"))
    beyond = F.date_add(weeks.agg(F.max("monday")).scalar(), 7)
    pair = Window.partitionBy("accountid", "item")
    following = F.lead("monday").over(pair.orderBy("monday"))
    runs = weeks.select(
        "accountid", "item", F.date_add("monday", 7).alias("first"), following.alias("next"), F.avg("qty").over(pair).alias("usual_qty")
    )
    runs = runs.withColumn("end", F.coalesce("next", beyond)).where(F.col("end") > F.col("first"))
    return runs.select(
        "accountid", "item", period_of("first").alias("first_week"), period_of(F.date_sub("end", 7)).alias("last_week"),
        (F.datediff("end", "first") / 7).cast("long").alias("weeks"), F.col("next").isNull().alias("open"), "usual_qty",
    )


PROMOTION_AFTEREFFECT_SQL = f"""
WITH demand AS (
  SELECT DISTINCT regionid, item, product, qty, promotion, pro_percent, {_DUCK_MONDAY} AS monday FROM demand_weekly
),
met AS (
  SELECT *, last_value(CASE WHEN promotion = 'Y' THEN {{'monday': monday, 'discount': pro_percent}} END IGNORE NULLS)
    OVER (PARTITION BY regionid, item ORDER BY monday ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
  FROM demand
),
ordinary AS (
  SELECT *, avg(qty) OVER (PARTITION BY regionid, item) AS usual FROM met
  WHERE promotion IS DISTINCT FROM 'Y' AND qty IS NOT NULL
)
SELECT product, CAST(date_diff('day', latest.monday, monday) // 7 AS INT) AS weeks_since, count(*) AS n_rows,
       avg(qty / usual) AS mean_ratio, avg(latest.discount) AS mean_discount
FROM ordinary WHERE usual > 0 GROUP BY ALL
"""


def promotion_aftereffect(spark: SparkSession, base: str) -> DataFrame:
    """Demand in ordinary weeks, relative to the series' mean, by the number of weeks since its latest promotion.

    Each week meets the latest earlier promotion by a running window over its series, which
    has one row a week, so no join compares weeks with promotions.
    """
    columns = ("regionid", "item", "product", "yearweek", "qty", "promotion", "pro_percent")
    demand = read_table(spark, base, "demand_weekly").select(*columns).distinct().withColumn("monday", iso_week_start("yearweek"))
    series = Window.partitionBy("regionid", "item")
    earlier = series.orderBy("monday").rowsBetween(Window.unboundedPreceding, -1)
    promoted = F.coalesce(F.col("promotion") == "Y", F.lit(False))
    latest = F.last(F.when(promoted, F.struct("monday", "pro_percent")), ignorenulls=True).over(earlier)
    ordinary = demand.withColumn("latest", latest).where(~promoted & F.col("qty").isNotNull())
    rated = ordinary.withColumn("usual", F.avg("qty").over(series)).where("usual > 0")
    since = (F.datediff("monday", "latest.monday") / 7).cast("int")
    return rated.groupBy("product", since.alias("weeks_since")).agg(
        F.count("*").alias("n_rows"), F.avg(F.col("qty") / F.col("usual")).alias("mean_ratio"), F.avg("latest.pro_percent").alias("mean_discount")
    )


QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def weekly_quantity_summaries(spark: SparkSession, base: str) -> DataFrame:
    """One small summary of account quantities per product and week."""
    return summarize(current_sellout(spark, base).where(is_yearweek("yearweek")), ["product", "yearweek"])


def store_quantity_summaries(spark: SparkSession, base: str) -> DataFrame:
    """Write the summaries per product and week to a table, and return it."""
    return stored(weekly_quantity_summaries(spark, base), "quantity-summaries")


def quantity_quantiles(summaries: DataFrame, start: str, end: str) -> DataFrame:
    """Quantiles of account quantities per product over the weeks ``start`` to ``end``, from stored summaries."""
    return summary_quantiles(summaries.where(F.col("yearweek").between(start, end)), ["product"], QUANTILES)


def weekly_volume_sketches(spark: SparkSession, base: str) -> DataFrame:
    """Quantiles of account quantities per product and year, read from weekly summaries alone."""
    summaries = store_quantity_summaries(spark, base)
    return summary_quantiles(summaries, ["product", year_of("yearweek").alias("year")], QUANTILES)
