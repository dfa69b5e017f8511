"""Querying DataFrames with SQL through named temporary views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def run_sql(spark: SparkSession, query: str, **tables: DataFrame) -> DataFrame:
    """Register each keyword DataFrame as a temp view under its name, run ``query``, drop the views.

    The query is analysed while the views exist, so the returned DataFrame
    stays valid after they are dropped. A temp view that the caller already had
    under one of the names is put back afterwards.
    """
    temporary = {t.name.lower() for t in spark.catalog.listTables() if t.isTemporary}
    earlier = {name: spark.table(name) for name in tables if name.lower() in temporary}
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    try:
        return spark.sql(query)
    finally:
        for name in tables:
            spark.catalog.dropTempView(name)
        for name, df in earlier.items():
            df.createOrReplaceTempView(name)
