"""Items that accounts sell in the same week."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sellwise.config import broadcast_if_small, stored
from sellwise.functions import is_yearweek

MIN_TOGETHER = 52
# An account's items are dealt into lanes of about this many.
LANE_ITEMS = 256


def pairs_together(current: DataFrame, least: int = MIN_TOGETHER) -> DataFrame:
    """Pairs of items in at least ``least`` common baskets: item_a, item_b, together, accounts, baskets_a, baskets_b, lift.

    A basket is what an account sells (quantity above 0) in one week. ``lift`` compares the
    common baskets with those expected by chance.

    An account's weeks are first gathered per item, so a pair meets once per account and not once per
    basket. Items in fewer baskets than ``least`` are left out before that. A large account is dealt into
    lanes by its first item, so it does not end in a single task. The rows that meet grow with the
    accounts: they are merged, never broadcast, however small their stored files are.
    """
    sold = current.where(is_yearweek("yearweek") & (F.col("qty") > 0))
    weeks = sold.groupBy("accountid", "item").agg(F.collect_set(F.col("yearweek").cast("int")).alias("weeks"))
    lanes = F.ceil(F.count("*").over(Window.partitionBy("accountid")) / LANE_ITEMS).cast("int")
    weeks = stored(weeks.withColumn("lanes", lanes), "item-weeks")
    baskets = weeks.select("accountid", F.explode("weeks").alias("yearweek")).distinct().count()
    single = weeks.groupBy("item").agg(F.sum(F.size("weeks")).alias("baskets")).where(F.col("baskets") >= least)
    single = broadcast_if_small(single)

    often = weeks.join(single, "item")
    first = often.select(
        "accountid", F.pmod(F.xxhash64("item"), "lanes").cast("int").alias("lane"), F.col("item").alias("item_a"),
        F.col("baskets").alias("baskets_a"), F.col("weeks").alias("weeks_a"),
    )
    second = often.select(
        "accountid", F.explode(F.sequence(F.lit(0), F.col("lanes") - 1)).alias("lane"), F.col("item").alias("item_b"),
        F.col("baskets").alias("baskets_b"), F.col("weeks").alias("weeks_b"),
    )
    common = F.size(F.array_intersect("weeks_a", "weeks_b"))
    met = first.join(second.hint("merge"), ["accountid", "lane"]).where("item_a < item_b")
    met = met.withColumn("common", common).where("common > 0")
    pairs = met.groupBy("item_a", "item_b").agg(
        F.sum("common").alias("together"), F.count("*").alias("accounts"),
        F.first("baskets_a").alias("baskets_a"), F.first("baskets_b").alias("baskets_b"),
    )
    lift = F.col("together").cast("double") * baskets / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
    return pairs.where(F.col("together") >= least).withColumn("lift", lift)
