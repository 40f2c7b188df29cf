import math

import numpy as np
from careflow.plans import rates as RT
from careflow.sources.tables import load
from tests.oracle import assert_same, duck


def test_rate_stats_match_sql(spark, sf001):
    assert_same(RT.run_rate_correlations(spark, sf001), sf001, RT.RATE_CORRELATIONS_SQL, rel=1e-7)
    assert_same(RT.run_rate_correlation_extremes(spark, sf001), sf001, RT.RATE_CORRELATION_EXTREMES_SQL, rel=1e-7)
    assert_same(RT.run_rate_ols_fit(spark, sf001), sf001, RT.RATE_OLS_FIT_SQL, rel=1e-7)
    assert_same(RT.run_rate_holdout_metrics(spark, sf001), sf001, RT.RATE_HOLDOUT_METRICS_SQL, rel=1e-6)
    assert_same(RT.run_standardize_rates(spark, sf001), sf001, RT.STANDARDIZE_RATES_SQL, rel=1e-7)


def _model_matrix(root):
    rows = duck(root).execute(
        "SELECT exports, imports, gold_price, oil_price, interest_rate, noise, rate FROM rates "
        "WHERE exports IS NOT NULL AND imports IS NOT NULL AND gold_price IS NOT NULL AND oil_price IS NOT NULL "
        "AND interest_rate IS NOT NULL AND noise IS NOT NULL AND rate IS NOT NULL ORDER BY period_no").fetchall()
    a = np.array(rows, dtype=float)
    x, y = a[:, :6], a[:, 6]
    x = (x - x.mean(0)) / x.std(0)
    m = len(y)
    train = m - math.ceil(0.2 * m)
    return x[:train], y[:train]


def test_ridge_matches_numpy(spark, sf001):
    x, y = _model_matrix(sf001)
    xc, yc = x - x.mean(0), y - y.mean()
    b = np.linalg.solve(xc.T @ xc + np.eye(6), xc.T @ yc)
    b0 = y.mean() - x.mean(0) @ b
    got = {r.feature: r for r in RT.run_rate_ridge_fit(spark, sf001).collect()}
    for i, f in enumerate(RT.INDICATORS):
        assert abs(got[f].coefficient - b[i]) < 1e-7
    assert abs(got["intercept"].coefficient - b0) < 1e-7
    assert sorted(got[f].rank for f in RT.INDICATORS) == [1, 2, 3, 4, 5, 6]


def test_lasso_optimality(spark, sf001):
    x, y = _model_matrix(sf001)
    got = {r.feature: r.coefficient for r in RT.run_rate_lasso_fit(spark, sf001).collect()}
    b = np.array([got[f] for f in RT.INDICATORS])
    b0 = got["intercept"]
    n = len(y)
    grad = -(x.T @ (y - b0 - x @ b)) / n
    for j in range(6):
        if abs(b[j]) > 1e-9:
            assert abs(grad[j] + 0.01 * np.sign(b[j])) < 1e-6
        else:
            assert abs(grad[j]) <= 0.01 + 1e-6
    assert abs(np.mean(y - b0 - x @ b)) < 1e-9
