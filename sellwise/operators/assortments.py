"""Suggestions of items to accounts, learnt from what accounts with a similar assortment sell."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sellwise.config import stored

SUGGESTIONS = 10
FACTORS = 10
# Weight of a pair sold over one that is not, and of small factors.
CONFIDENCE, REGULARISATION = 10.0, 0.05


def _numbered(values: DataFrame, column: str, name: str) -> DataFrame:
    """The distinct values of a column, each with an integer ``name`` of its own.

    The row's place in its partition and the partition make up the number, so no task sees all values.
    """
    rows = stored(values.select(column).distinct().withColumn("_at", F.monotonically_increasing_id()), name)
    partition, place = F.shiftright("_at", 33), F.col("_at").bitwiseAND((1 << 33) - 1)
    partitions = rows.agg(F.max(partition)).first()[0] + 1
    return rows.select(column, (place * partitions + partition).cast("int").alias(name))


def suggest_items(sold: DataFrame, count: int = SUGGESTIONS, factors: int = FACTORS, seed: int = 42) -> DataFrame:
    """(accountid, item, rank, score): the ``count`` items with the highest score that an account doesn't sell.

    ``sold`` is a stored table of distinct (accountid, item). Accounts and items get ``factors`` numbers each by
    alternating least squares; the score is the sum of their products. The best items of an account are
    sought among ``count`` more than it sells, so enough are left without those. Accounts are asked in classes
    by the size of their assortment, each twice as large as the one before.
    """
    if sold.isEmpty():
        return sold.sparkSession.createDataFrame([], "accountid string, item string, rank int, score double")
    accounts, items = _numbered(sold, "accountid", "account_number"), _numbered(sold, "item", "item_number")
    pairs = sold.join(accounts, "accountid").join(items, "item").select("account_number", "item_number", F.lit(1.0).alias("sells"))
    pairs = stored(pairs, "assortments")
    model = ALS(
        rank=factors, maxIter=15, regParam=REGULARISATION, alpha=CONFIDENCE, implicitPrefs=True, seed=seed,
        userCol="account_number", itemCol="item_number", ratingCol="sells",
    ).fit(pairs)

    doublings = F.ceil(F.log2(F.count("*"))).cast("int")
    sizes = stored(pairs.groupBy("account_number").agg(doublings.alias("size_class")), "assortment-sizes")
    classes = [r["size_class"] for r in sizes.select("size_class").distinct().collect()]
    best = [model.recommendForUserSubset(sizes.where(F.col("size_class") == c), 2**c + count) for c in sorted(classes)]
    scored = reduce(DataFrame.unionByName, best).select("account_number", F.inline("recommendations"))
    unsold = scored.join(pairs, ["account_number", "item_number"], "left_anti")
    named = unsold.join(accounts, "account_number").join(items, "item_number").withColumn("score", F.col("rating").cast("double"))
    order = Window.partitionBy("accountid").orderBy(F.desc("score"), "item")
    return named.select("accountid", "item", F.row_number().over(order).alias("rank"), "score").where(F.col("rank") <= count)
