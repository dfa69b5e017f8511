"""Reading the named Parquet tables of a data folder under their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sellwise import schemas


def table_path(base: str, name: str) -> str:
    """Path of table ``name`` inside folder ``base`` (one Parquet file or folder per table)."""
    return f"{base.rstrip('/')}/{name}.parquet"


def stream_path(base: str, name: str) -> str:
    """Path by which a file stream reads table ``name``, whether it is one file or a folder of files.

    A stream takes a plain path for a folder; as a pattern that fits this one name, it may be a file too.
    """
    return f"{base.rstrip('/')}/{{{name}.parquet}}"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``base``.

    Known tables are read with their declared schema (no inference, and the
    scan only decodes the columns a query uses); others with the file's own.
    """
    reader = spark.read
    schema = schemas.BY_NAME.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base, name))


def read_sellout(spark: SparkSession, base: str) -> DataFrame:
    """The weekly sell-out loads."""
    return read_table(spark, base, "weekly_sellout")
