"""Declared schemas of the tables the jobs read.

Readers apply these instead of inferring types, so a file with a drifted
column type fails at read time rather than producing wrong numbers later.
"""

from pyspark.sql import types as T

SELLOUT = T.StructType(
    [
        T.StructField("regionid", T.StringType()),
        T.StructField("accountid", T.StringType()),
        T.StructField("productgroup", T.StringType()),
        T.StructField("product", T.StringType()),
        T.StructField("item", T.StringType()),
        T.StructField("yearweek", T.StringType()),
        T.StructField("qty", T.DecimalType(18, 2)),
        T.StructField("target", T.DecimalType(18, 2)),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

ACCOUNT_MASTER = T.StructType(
    [
        T.StructField("accountid", T.StringType()),
        T.StructField("accountname", T.StringType()),
        T.StructField("regionid", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("opened_week", T.StringType()),
    ]
)

REGION_MASTER = T.StructType(
    [
        T.StructField("regionid", T.StringType()),
        T.StructField("regionname", T.StringType()),
    ]
)

PRODUCT_MASTER = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("productgroup", T.StringType()),
    ]
)

GROUP_MASTER = T.StructType(
    [
        T.StructField("productid", T.StringType()),
        T.StructField("productname", T.StringType()),
    ]
)

# The product-group extract arrives as CSV text, so every field is a string.
GROUP_EXTRACT = T.StructType(
    [
        T.StructField("regionid", T.StringType()),
        T.StructField("productgroup", T.StringType()),
        T.StructField("yearweek", T.StringType()),
        T.StructField("qty", T.StringType()),
    ]
)

DEMAND = T.StructType(
    [
        T.StructField("regionid", T.StringType()),
        T.StructField("productgroup", T.StringType()),
        T.StructField("product", T.StringType()),
        T.StructField("item", T.StringType()),
        T.StructField("yearweek", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("week", T.IntegerType()),
        T.StructField("qty", T.DoubleType()),
        T.StructField("holiday", T.StringType()),
        T.StructField("hclus", T.IntegerType()),
        T.StructField("promotion", T.StringType()),
        T.StructField("pro_percent", T.DoubleType()),
    ]
)

TEXT_LINES = T.StructType([T.StructField("value", T.StringType())])

# The published sales table with product names.
ENRICHED_SALES = T.StructType(
    [T.StructField(name, T.StringType()) for name in ("KEY", "REGIONID", "PRODUCT", "YEARWEEK")]
    + [T.StructField("VOLUME", T.DoubleType()), T.StructField("PRODUCT_NAME", T.StringType())]
)

BY_NAME = {
    "weekly_sellout": SELLOUT,
    "account_master": ACCOUNT_MASTER,
    "region_master": REGION_MASTER,
    "product_master": PRODUCT_MASTER,
    "group_master": GROUP_MASTER,
    "group_extract": GROUP_EXTRACT,
    "demand_weekly": DEMAND,
    "note_lines": TEXT_LINES,
}
