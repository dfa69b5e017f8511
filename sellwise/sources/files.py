"""CSV and text files: readers, writers and the text-to-CSV conversion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sellwise.functions import strip_space

# Quote with '"' and escape a quote by doubling it, so any text round-trips.
# Nulls are written as \N and blank text as "", so the two stay apart; an empty field reads as null.
CSV_OPTIONS = {"quote": '"', "escape": '"', "nullValue": "\\N"}


def read_csv(
    spark: SparkSession,
    path: str,
    header: bool = True,
    schema: T.StructType | None = None,
) -> DataFrame:
    """Read CSV; names from the header, every value a string unless ``schema`` is given."""
    reader = spark.read.options(**CSV_OPTIONS).option("header", header)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line, in a ``value`` column."""
    return spark.read.text(path)


def write_csv(
    df: DataFrame,
    path: str,
    header: bool = True,
    mode: str = "overwrite",
    single_file: bool = False,
) -> None:
    """Write ``df`` as a CSV folder, replacing it by default.

    Tasks write their part files in parallel; ``single_file=True`` funnels the
    rows through one task to produce a single part file (small outputs only).
    Leading and trailing white space of values is trimmed by the writer.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode(mode).options(**CSV_OPTIONS).option("header", header).csv(path)


def non_blank_lines(lines: DataFrame, column: str = "value") -> DataFrame:
    """Lines with leading and trailing white space removed; blank lines dropped."""
    trimmed = lines.select(strip_space(column).alias("value"))
    return trimmed.where(F.col("value") != "")


def text_to_csv(lines: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Rewrite text lines as a one-column, headerless CSV folder without blank lines."""
    write_csv(non_blank_lines(lines), path, header=False, mode=mode)


def read_lines_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read back a one-column headerless CSV folder written by ``text_to_csv``."""
    return read_csv(spark, path, header=False, schema=T.StructType([T.StructField("value", T.StringType())]))
