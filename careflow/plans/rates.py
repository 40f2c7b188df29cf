"""Exchange-rate series: correlations, least-squares fits, a time-ordered hold-out,
standardisation, ridge and lasso. Fits are computed from one aggregation of
sufficient statistics (operators.linear), so every model costs one pass."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from careflow.operators.linear import lasso, ridge
from careflow.operators.ml import split_ordered
from careflow.operators.stats import correlation_matrix, pearson, zscore
from careflow.sources.tables import load

INDICATORS = ["exports", "imports", "gold_price", "oil_price", "interest_rate", "noise"]
SERIES = INDICATORS + ["rate"]


def run_rate_correlations(spark: SparkSession, root: str) -> DataFrame:
    return correlation_matrix(load(spark, root, "rates"), SERIES, with_n=True)


RATE_CORRELATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{x}' AS x, '{y}' AS y, corr({y}, {x}) AS r, count(*) FILTER (WHERE {x} IS NOT NULL AND {y} IS NOT NULL) AS n "
    f"FROM rates" for x in SERIES for y in SERIES)


def correlation_extremes(rates: DataFrame, target: str = "rate", features: list[str] = INDICATORS) -> DataFrame:
    """The feature with the largest |r| with the target ('strongest') and the one with
    the smallest signed r ('weakest'); ties to the alphabetically first name."""
    rs = rates.agg(*[pearson(target, f).alias(f) for f in features])
    long = rs.select(F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("r"))
                                        for f in features]))).where(F.col("r").isNotNull())
    best = long.agg(F.min_by(F.struct("feature", "r"), F.struct(-F.abs("r"), F.col("feature"))).alias("s"),
                    F.min_by(F.struct("feature", "r"), F.struct(F.col("r"), F.col("feature"))).alias("w"))
    return best.select(F.inline(F.array(
        F.struct(F.lit("strongest").alias("kind"), F.col("s.feature").alias("feature"), F.col("s.r").alias("r")),
        F.struct(F.lit("weakest").alias("kind"), F.col("w.feature").alias("feature"), F.col("w.r").alias("r")))))


RATE_CORRELATION_EXTREMES_SQL = "WITH c AS (" + "\nUNION ALL\n".join(
    f"SELECT '{f}' AS feature, corr(rate, {f}) AS r FROM rates" for f in INDICATORS) + """)
SELECT * FROM (SELECT 'strongest' AS kind, feature, r FROM c WHERE r IS NOT NULL ORDER BY abs(r) DESC, feature LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'weakest' AS kind, feature, r FROM c WHERE r IS NOT NULL ORDER BY r, feature LIMIT 1)
"""


def run_rate_correlation_extremes(spark: SparkSession, root: str) -> DataFrame:
    return correlation_extremes(load(spark, root, "rates"))


def ols_fit(rates: DataFrame, x: str = "exports", y: str = "rate") -> DataFrame:
    """Least-squares intercept and slope of y on x over complete pairs."""
    return rates.agg(F.regr_intercept(F.col(y), F.col(x)).alias("intercept"),
                     F.regr_slope(F.col(y), F.col(x)).alias("slope"),
                     F.regr_count(F.col(y), F.col(x)).cast("bigint").alias("n"))


RATE_OLS_FIT_SQL = """
SELECT regr_intercept(rate, exports) AS intercept, regr_slope(rate, exports) AS slope,
       regr_count(rate, exports) AS n FROM rates
"""


def run_rate_ols_fit(spark: SparkSession, root: str) -> DataFrame:
    return ols_fit(load(spark, root, "rates"))


def holdout_metrics(rates: DataFrame, x: str = "exports", y: str = "rate", test_share: float = 0.2) -> DataFrame:
    """Fit y = a + b x on the earlier periods; MSE and R^2 (about each split's own mean)
    on the training rows and on the last ceil(0.2 m) periods."""
    complete = rates.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select("period_no", x, y)
    split = split_ordered(complete, ["period_no"], test_share)
    fit = split.where(~F.col("is_test")).agg(F.regr_intercept(F.col(y), F.col(x)).alias("_a"),
                                             F.regr_slope(F.col(y), F.col(x)).alias("_b"))
    scored = split.crossJoin(F.broadcast(fit)).withColumn(
        "_res", F.col(y) - (F.col("_a") + F.col("_b") * F.col(x)))
    per = scored.groupBy("is_test").agg(
        F.count("*").alias("rows"), F.avg(F.col("_res") * F.col("_res")).alias("mse"),
        F.sum(F.col("_res") * F.col("_res")).alias("_rss"), (F.var_pop(y) * F.count("*")).alias("_tss"))
    return per.select(F.when(F.col("is_test"), "test").otherwise("train").alias("split"), "rows", "mse",
                      F.when(F.col("_tss") != 0, 1 - F.col("_rss") / F.col("_tss")).alias("r2"))


RATE_HOLDOUT_METRICS_SQL = """
WITH c AS (SELECT period_no, exports, rate FROM rates WHERE exports IS NOT NULL AND rate IS NOT NULL),
o AS (SELECT *, row_number() OVER (ORDER BY period_no) AS pos, count(*) OVER () AS m FROM c),
s AS (SELECT *, pos > m - ceil(0.2 * m) AS is_test FROM o),
f AS (SELECT regr_intercept(rate, exports) AS a, regr_slope(rate, exports) AS b FROM s WHERE NOT is_test),
r AS (SELECT s.is_test, rate, rate - (f.a + f.b * exports) AS res FROM s, f)
SELECT CASE WHEN is_test THEN 'test' ELSE 'train' END AS split, count(*) AS rows, avg(res * res) AS mse,
       CASE WHEN var_pop(rate) * count(*) <> 0 THEN 1 - sum(res * res) / (var_pop(rate) * count(*)) END AS r2
FROM r GROUP BY is_test
"""


def run_rate_holdout_metrics(spark: SparkSession, root: str) -> DataFrame:
    return holdout_metrics(load(spark, root, "rates"))


def standardize_rates(rates: DataFrame) -> DataFrame:
    return zscore(rates.select("period_no", *INDICATORS), INDICATORS, prefix="z_").select(
        "period_no", *[f"z_{c}" for c in INDICATORS])


STANDARDIZE_RATES_SQL = "SELECT period_no, " + ", ".join(
    f"CASE WHEN {c} IS NULL THEN NULL WHEN stddev_pop({c}) OVER () = 0 THEN 0.0 "
    f"ELSE ({c} - avg({c}) OVER ()) / stddev_pop({c}) OVER () END AS z_{c}" for c in INDICATORS) + " FROM rates"


def run_standardize_rates(spark: SparkSession, root: str) -> DataFrame:
    return standardize_rates(load(spark, root, "rates"))


def _model_rows(rates: DataFrame, test_share: float = 0.2) -> DataFrame:
    complete = rates.na.drop(subset=SERIES).select("period_no", *SERIES)
    z = zscore(complete, INDICATORS)
    return split_ordered(z, ["period_no"], test_share).where(~F.col("is_test"))


def ridge_fit(rates: DataFrame, alpha: float = 1.0) -> DataFrame:
    """Ridge on standardised indicators (all complete rows define the scaling; the
    earlier 80% train); coefficients ranked by magnitude."""
    b0, b = ridge(_model_rows(rates), INDICATORS, "rate", alpha)
    order = sorted(range(len(INDICATORS)), key=lambda i: (-abs(b[i]), INDICATORS[i]))
    rank = {i: r + 1 for r, i in enumerate(order)}
    rows = [(f, float(b[i]), rank[i]) for i, f in enumerate(INDICATORS)] + [("intercept", b0, None)]
    return rates.sparkSession.createDataFrame(rows, "feature string, coefficient double, rank int")


def run_rate_ridge_fit(spark: SparkSession, root: str) -> DataFrame:
    return ridge_fit(load(spark, root, "rates"))


EXPORT_VALUES = (100000.0, 103199.17)


def rate_what_if(rates: DataFrame, exports: tuple[float, ...] = EXPORT_VALUES, test_share: float = 0.2) -> DataFrame:
    """The rate that given exports would bring, by the least-squares line through the earlier
    periods; null if those hold fewer than two different exports."""
    complete = rates.select("period_no", "exports", "rate").na.drop(subset=["exports", "rate"])
    earlier = split_ordered(complete, ["period_no"], test_share).where(~F.col("is_test"))
    line = earlier.agg(F.try_divide(F.covar_pop("exports", "rate"), F.var_pop("exports")).alias("b"),
                       F.avg("exports").alias("x"), F.avg("rate").alias("y"))
    values = line.select("b", "x", "y", F.explode(F.array(*[F.lit(float(v)) for v in exports])).alias("exports"))
    return values.select("exports", (F.col("y") + F.col("b") * (F.col("exports") - F.col("x"))).alias("predicted_rate"))


RATE_WHAT_IF_SQL = """
WITH n AS (SELECT *, row_number() OVER (ORDER BY period_no) AS rn, count(*) OVER () AS m FROM rates
           WHERE exports IS NOT NULL AND rate IS NOT NULL),
f AS (SELECT regr_slope(rate, exports) AS b, regr_intercept(rate, exports) AS a FROM n WHERE rn <= m - ceil(0.2 * m))
SELECT CAST(v AS DOUBLE) AS exports, a + b * v AS predicted_rate FROM f, (VALUES (100000.0), (103199.17)) t(v)
"""


def run_rate_what_if(spark: SparkSession, root: str) -> DataFrame:
    return rate_what_if(load(spark, root, "rates"))


def lasso_fit(rates: DataFrame, alpha: float = 0.01) -> DataFrame:
    """Lasso on the same rows and scaling; coefficients below 1e-6 in size are zero."""
    b0, b = lasso(_model_rows(rates), INDICATORS, "rate", alpha)
    rows = [(f, float(b[i]), bool(abs(b[i]) < 1e-6)) for i, f in enumerate(INDICATORS)]
    rows.append(("intercept", b0, bool(abs(b0) < 1e-6)))
    return rates.sparkSession.createDataFrame(rows, "feature string, coefficient double, is_zero boolean")


def run_rate_lasso_fit(spark: SparkSession, root: str) -> DataFrame:
    return lasso_fit(load(spark, root, "rates"))
