"""Soft-margin classifiers against an exact solver. All rows are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from careflow.operators.margin import fit_margin


def _frame(spark, x, y, parts=3):
    rows = [([float(v) for v in a], int(b)) for a, b in zip(x, y)]
    return spark.createDataFrame(rows, "x array<double>, label int").repartition(parts)


def _least_objective(x, y, c):
    """Best objective found by alternating over pairs of dual values (one step of SMO each)."""
    s, n = np.where(y > 0, 1.0, -1.0), len(x)
    a, k = np.zeros(n), x @ x.T
    for _ in range(200000):
        g = s - k @ (a * s)
        up = np.where((s > 0) & (a < c) | (s < 0) & (a > 0), g, -np.inf)
        low = np.where((s > 0) & (a > 0) | (s < 0) & (a < c), g, np.inf)
        i, j = up.argmax(), low.argmin()
        if up[i] - low[j] < 1e-6:
            return a.sum() - 0.5 * (a * s) @ k @ (a * s)
        t = (up[i] - low[j]) / max(k[i, i] + k[j, j] - 2 * k[i, j], 1e-12)
        t = min(t, c - a[i] if s[i] > 0 else a[i], a[j] if s[j] > 0 else c - a[j])
        a[i], a[j] = a[i] + t * s[i], a[j] - t * s[j]
    raise AssertionError("the plain solver did not finish")


@pytest.mark.parametrize("c", [0.1, 10.0])
def test_objective_is_within_tolerance_of_the_best(spark, c):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(150, 4)) * [1, 1, 2, 0.5] + [0, 3, 0, 0]
    y = (x @ [1, -1, 0.1, 2] + rng.normal(size=150) > -3).astype(int)
    best = _least_objective(x, y, c)
    m = fit_margin(_frame(spark, x, y), F.col("x"), F.col("label"), 4, c)
    s = np.where(y > 0, 1.0, -1.0)
    objective = 0.5 * m.weights[:-1] @ m.weights[:-1] + c * np.maximum(0, 1 - s * (x @ m.weights[:-1] + m.weights[-1])).sum()
    assert m.objective == pytest.approx(objective)
    assert m.bound <= best * (1 + 1e-5) and best * (1 - 1e-5) <= objective <= best * 1.0011


def test_repeated_rows_one_label_and_no_rows(spark):
    same = fit_margin(_frame(spark, [[2.0]] * 6, [1, 0, 1, 1, 0, 1]), F.col("x"), F.col("label"), 1)
    assert same.objective == pytest.approx(4.0, rel=2e-3)  # Two of six equal rows have to be wrong by 2.
    one = fit_margin(_frame(spark, [[1.0], [5.0]], [1, 1]), F.col("x"), F.col("label"), 1)
    scored = _frame(spark, [[1.0], [-9.0]], [1, 1]).select(one.prediction(F.col("x")).alias("p"))
    assert one.objective == pytest.approx(0, abs=1e-12) and {r.p for r in scored.collect()} == {1}
    none = fit_margin(_frame(spark, [], []), F.col("x"), F.col("label"), 1)
    assert not none.weights.any()


def test_large_tables_start_from_the_weights_of_some_rows(spark, monkeypatch):
    from careflow.operators import margin
    monkeypatch.setattr(margin, "FIRST_ROWS", 200)
    passes, sums = [], margin._sums

    def counted(rows, *rest):
        passes.append(rows.count())
        return sums(rows, *rest)

    monkeypatch.setattr(margin, "_sums", counted)
    rng = np.random.default_rng(6)
    x = rng.normal(size=(4000, 3))
    m = fit_margin(_frame(spark, x, (x @ [1, -1, 0.5] + rng.normal(size=4000) > 0).astype(int)), F.col("x"), F.col("label"), 3)
    assert m.objective - m.bound <= 1e-3 * m.objective
    assert 0 < passes.count(4000) < len(passes) / 2
