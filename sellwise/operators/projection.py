"""Projections: keys, aliases, casts and published schemas."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sellwise.functions import as_column, cap, flag_code, scale_exact


def series_key(*parts, sep: str = "_") -> Column:
    """Join key parts with ``sep`` (``A01_PRODUCT1``); NULL when any part is NULL.

    The key is an output label only: jobs group on the real columns, because
    identifiers may themselves contain ``sep``.
    """
    cols: list[Column] = []
    for i, p in enumerate(parts):
        if i:
            cols.append(F.lit(sep))
        cols.append(as_column(p))
    return F.concat(*cols)


def project(
    df: DataFrame,
    columns: Mapping[str, str] | Sequence[str],
    constants: Mapping[str, object] | None = None,
) -> DataFrame:
    """Select columns (a list, or a mapping of source name to output name) and add literals."""
    if isinstance(columns, Mapping):
        cols = [F.col(src).alias(dst) for src, dst in columns.items()]
    else:
        cols = [F.col(c) for c in columns]
    for name, value in (constants or {}).items():
        cols.append(F.lit(value).alias(name))
    return df.select(*cols)


def cast_columns(df: DataFrame, types: Mapping[str, str | T.DataType]) -> DataFrame:
    """Cast columns in place, keeping their names."""
    return df.withColumns({c: F.col(c).cast(t) for c, t in types.items()})


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Give a result its published names and types, binding columns by position."""
    if len(df.columns) != len(schema.fields):
        raise ValueError(
            f"result has {len(df.columns)} columns, schema has {len(schema.fields)}"
        )
    renamed = df.toDF(*schema.names)
    return renamed.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def normalize_names(df: DataFrame, case: str = "lower") -> DataFrame:
    """Change the case of every column name, as a target database expects."""
    if case == "lower":
        return df.toDF(*[c.lower() for c in df.columns])
    if case == "upper":
        return df.toDF(*[c.upper() for c in df.columns])
    raise ValueError(f"case must be 'lower' or 'upper', not {case!r}")


def with_series_key(df: DataFrame, keys: Sequence[str], sep: str = "_", out: str = "keycol") -> DataFrame:
    """Add the joined series key (NULL when any part is NULL) as an output label."""
    return df.withColumn(out, series_key(*keys, sep=sep))


def scale(df: DataFrame, column: str, factor: float = 1.2, out: str = "qty_new") -> DataFrame:
    """Add ``column * factor`` computed exactly in decimal, then as double, beside the original."""
    return df.withColumn(out, scale_exact(column, factor))


def cap_column(df: DataFrame, column: str, upper: float = 700000, out: str | None = None) -> DataFrame:
    """Clip ``column`` above ``upper`` (in place, or into ``out`` keeping the original)."""
    return df.withColumn(out or column, cap(column, upper))


def encode_flags(df: DataFrame, columns: Sequence[str], true_value: str = "Y") -> DataFrame:
    """Add ``<column>code``: 1 where the flag equals ``true_value`` exactly, else 0."""
    return df.withColumns({f"{c}code": flag_code(c, true_value) for c in columns})
