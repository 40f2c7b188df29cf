"""Least squares from sufficient statistics.

One aggregation pass computes n, the feature sums, the label sum and the
cross-product (Gram) matrix; the k x k system is then solved on the driver. The
driver only ever holds O(k^2) numbers, whatever the row count. Ridge has a closed
form; the lasso runs coordinate descent on the same centred Gram matrix, which is
exact to the requested tolerance without further passes over the data."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F


def sufficient_statistics(df: DataFrame, features: list[str], label: str):
    """(n, mean vector, mean label, centred X'X, centred X'y) from one pass."""
    cols = features + [label]
    aggs = [F.count("*").alias("n")] + [F.sum(F.col(c).cast("double")).alias(f"s{i}") for i, c in enumerate(cols)]
    for i, a in enumerate(cols):
        for j in range(i, len(cols)):
            aggs.append(F.sum(F.col(a).cast("double") * F.col(cols[j]).cast("double")).alias(f"p{i}_{j}"))
    row = df.agg(*aggs).collect()[0]
    n = row["n"]
    k = len(cols)
    s = np.array([row[f"s{i}"] or 0.0 for i in range(k)])
    p = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            p[i, j] = p[j, i] = row[f"p{i}_{j}"] or 0.0
    mean = s / n
    centred = p - n * np.outer(mean, mean)
    kf = len(features)
    return n, mean[:kf], mean[kf], centred[:kf, :kf], centred[:kf, kf]


def ridge(df: DataFrame, features: list[str], label: str, alpha: float):
    """Minimise sum (y - b0 - b.x)^2 + alpha |b|^2 (intercept unpenalised)."""
    n, mx, my, xx, xy = sufficient_statistics(df, features, label)
    b = np.linalg.solve(xx + alpha * np.eye(len(features)), xy)
    return float(my - mx @ b), b


def lasso(df: DataFrame, features: list[str], label: str, alpha: float, tol: float = 1e-12,
          max_sweeps: int = 100000):
    """Minimise (1 / 2n) sum (y - b0 - b.x)^2 + alpha |b|_1 by coordinate descent."""
    n, mx, my, xx, xy = sufficient_statistics(df, features, label)
    a, c = xx / n, xy / n
    b = np.zeros(len(features))
    for _ in range(max_sweeps):
        biggest = 0.0
        for j in range(len(features)):
            if a[j, j] == 0:
                continue
            rho = c[j] - a[j] @ b + a[j, j] * b[j]
            new = np.sign(rho) * max(abs(rho) - alpha, 0.0) / a[j, j]
            biggest = max(biggest, abs(new - b[j]))
            b[j] = new
        if biggest < tol:
            break
    return float(my - mx @ b), b
