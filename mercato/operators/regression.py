"""Ordinary least squares through one aggregation pass.

The normal equations need only the cross-product sums ``X'X``, ``X'y`` and ``y'y``,
which Spark computes as ordinary (partially aggregated) sums; the small ``p × p``
system is then solved on the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def least_squares(df: DataFrame, y: str, xs: list[str]) -> tuple[list[float] | None, float | None]:
    """Fit ``y = b0 + sum(b_i x_i)``; returns ``([b0, b1, ...], r2)`` or ``(None, None)``
    when the design is rank-deficient."""
    terms = ["_one"] + xs
    data = df.select(F.lit(1.0).alias("_one"), *[F.col(x).cast("double").alias(x) for x in xs],
                     F.col(y).cast("double").alias("_y")).dropna()  # complete rows only
    sums = [F.sum(F.col(a) * F.col(b)).alias(f"xx_{i}_{j}")
            for i, a in enumerate(terms) for j, b in enumerate(terms) if j >= i]
    sums += [F.sum(F.col(a) * F.col("_y")).alias(f"xy_{i}") for i, a in enumerate(terms)]
    sums += [F.sum(F.col("_y") * F.col("_y")).alias("yy"), F.sum("_y").alias("ysum"),
             F.count(F.lit(1)).alias("n")]
    row = data.agg(*sums).first()
    p = len(terms)
    if not row["n"] or not all(np.isfinite(v) for v in row.asDict().values()):
        return None, None
    xtx = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            xtx[i, j] = xtx[j, i] = row[f"xx_{i}_{j}"]
    xty = np.array([row[f"xy_{i}"] for i in range(p)])
    if np.linalg.matrix_rank(xtx) < p:
        return None, None
    beta = np.linalg.solve(xtx, xty)
    sse = row["yy"] - 2 * beta @ xty + beta @ xtx @ beta
    sst = row["yy"] - row["ysum"] ** 2 / row["n"]
    r2 = 1.0 - sse / sst if sst > 0 else None
    return [float(b) for b in beta], (float(r2) if r2 is not None else None)
