"""Grouped ordinary least squares from distributed normal-equation sums.

Fitting one linear model per group (per product, per cutoff week) must not
move a group's rows into one task: a hot product may hold a large share of
the table. Instead Spark aggregates the sufficient statistics ``X'X`` and
``X'y`` per group, with map-side partial sums, and only the small ``k x k``
systems (one row per group) are solved with NumPy. Predictions are then a
plain column expression over the (broadcast, size-checked) coefficient table.

Where the least-squares solution is not unique (a feature constant or
collinear within a group), the solver returns the one of smallest norm.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sellwise.config import broadcast_if_small

INTERCEPT = "intercept"


def _terms(features: Sequence[str]) -> list[Column]:
    return [F.lit(1.0)] + [F.col(f).cast("double") for f in features]


def normal_equation_sums(
    df: DataFrame, features: Sequence[str], label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Per group of ``by``: ``n``, the upper triangle of ``X'X`` and ``X'y``.

    ``X`` is the features with a leading column of ones (the intercept).
    """
    x = _terms(features)
    y = F.col(label).cast("double")
    k = len(x)
    aggs = [F.count(F.lit(1)).alias("n")]
    for i in range(k):
        for j in range(i, k):
            aggs.append(F.sum(x[i] * x[j]).alias(f"xx_{i}_{j}"))
        aggs.append(F.sum(x[i] * y).alias(f"xy_{i}"))
    grouped = df.groupBy(*by) if by else df.groupBy()
    return grouped.agg(*aggs)


def add_sums(sums: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add up normal-equation sums over the rows of each group of ``by``."""
    stat_cols = [c for c in sums.columns if c == "n" or c.startswith(("xx_", "xy_"))]
    return sums.groupBy(*by).agg(*[F.sum(c).alias(c) for c in stat_cols])


def _solver(features: Sequence[str], by: Sequence[str]):
    k = len(features) + 1
    names = [INTERCEPT] + [f"coef_{f}" for f in features]

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for _, r in pdf.iterrows():
            a = np.empty((k, k))
            b = np.empty(k)
            for i in range(k):
                b[i] = r[f"xy_{i}"]
                for j in range(i, k):
                    a[i, j] = a[j, i] = r[f"xx_{i}_{j}"]
            # lstsq gives the minimum-norm solution when a is singular; the cut-off allows
            # for rounding in sums over many rows.
            beta = np.linalg.lstsq(a, b, rcond=1e-11)[0]
            rows.append([r[c] for c in by] + [int(r["n"])] + list(beta))
        return pd.DataFrame(rows, columns=[*by, "n_train", *names])

    return solve


def solve_least_squares(
    sums: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Coefficients per group: ``by``, ``n_train``, ``intercept``, ``coef_<feature>``."""
    by = list(by)
    key_fields = [sums.schema[c] for c in by]
    schema = T.StructType(
        key_fields
        + [T.StructField("n_train", T.LongType())]
        + [T.StructField(INTERCEPT, T.DoubleType())]
        + [T.StructField(f"coef_{f}", T.DoubleType()) for f in features]
    )
    solve = _solver(features, by)
    # Each group is one row of sums, so a batch holds many small systems.
    return sums.mapInPandas(lambda it: (solve(p) for p in it if len(p)), schema)


def fit_least_squares(
    df: DataFrame, features: Sequence[str], label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Unregularised least squares with an intercept, one model per group of ``by``."""
    return solve_least_squares(normal_equation_sums(df, features, label, by), features, by)


def linear_prediction(features: Sequence[str]) -> Column:
    """``intercept + sum(coef_f * f)`` over a row joined to its coefficients."""
    expr = F.col(INTERCEPT)
    for f in features:
        expr = expr + F.col(f"coef_{f}") * F.col(f).cast("double")
    return expr


def predict_least_squares(
    df: DataFrame,
    coefficients: DataFrame,
    features: Sequence[str],
    by: Sequence[str] = (),
    out: str = "prediction",
) -> DataFrame:
    """Add ``out`` to ``df`` from the coefficients of each row's group.

    Rows of groups without a model are dropped; each row keeps its group's
    ``n_train``. The coefficient table has one row per group. It is solved once
    and cached to measure its size: a small one is broadcast, so ``df`` is not
    shuffled on the group; a larger one falls back to a shuffle join.
    """
    keys = list(by)
    if keys:
        coef = broadcast_if_small(coefficients.persist())
    else:
        # A global model: join every row to the single coefficient row by a constant key.
        keys = ["__model"]
        coef = F.broadcast(coefficients.withColumn("__model", F.lit(0)))
        df = df.withColumn("__model", F.lit(0))
    joined = df.join(coef, keys, "inner")
    dropped = [INTERCEPT, *[f"coef_{f}" for f in features]]
    if not by:
        dropped.append("__model")
    return joined.withColumn(out, linear_prediction(features)).drop(*dropped)
