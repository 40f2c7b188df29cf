"""Descriptive statistics as single-pass aggregations.

Pearson correlation uses ``regr_sxy / sqrt(regr_sxx * regr_syy)``: the ``regr_*``
aggregates see only rows where both values are present (pairwise-complete), use
numerically stable co-moments, and a constant series gives a zero divisor, which
``try_divide`` turns into null instead of an error under ANSI mode."""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, functions as F


def pearson(y: str, x: str) -> Column:
    sxx, syy, sxy = F.regr_sxx(F.col(y), F.col(x)), F.regr_syy(F.col(y), F.col(x)), F.regr_sxy(F.col(y), F.col(x))
    return F.try_divide(sxy, F.sqrt(sxx * syy))


def pair_count(y: str, x: str) -> Column:
    return F.regr_count(F.col(y), F.col(x))


def correlation_matrix(df: DataFrame, columns: list[str], with_n: bool = False) -> DataFrame:
    """One row per ordered pair (x, y), x = y included. r is null for fewer than two
    complete pairs or a constant series.

    Each row is emitted once per unordered column pair as (pair, a, b) and grouped by
    pair: a handful of aggregates over a narrow schema stays in generated code (one
    aggregate per pair and statistic would exceed the generated-code field limit and
    run interpreted), and partial aggregation folds every task to one row per pair."""
    pairs = list(combinations_with_replacement(columns, 2))
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("pair"), F.col(a).cast("double").alias("a"), F.col(b).cast("double").alias("b"))
        for i, (a, b) in enumerate(pairs)])))
    stats = long.groupBy("pair").agg(pearson("b", "a").alias("r"), pair_count("b", "a").cast("bigint").alias("n"))
    first = F.element_at(F.array(*[F.lit(a) for a, _ in pairs]), F.col("pair") + 1)
    second = F.element_at(F.array(*[F.lit(b) for _, b in pairs]), F.col("pair") + 1)

    def fields(x, y):
        return [x.alias("x"), y.alias("y"), F.col("r")] + ([F.col("n")] if with_n else [])

    both = F.when(first == second, F.array(F.struct(*fields(first, second)))).otherwise(
        F.array(F.struct(*fields(first, second)), F.struct(*fields(second, first))))
    return stats.select(F.inline(both))


def moments(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per column: non-null count, mean, sample variance and deviation (null when n < 2)."""
    aggs = []
    for i, c in enumerate(columns):
        v = F.col(c).cast("double")
        aggs += [F.count(v).alias(f"n{i}"), F.avg(v).alias(f"m{i}"), F.var_samp(v).alias(f"v{i}"),
                 F.stddev_samp(v).alias(f"s{i}")]
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("n"), F.col(f"m{i}").alias("mean"),
                     F.when(F.col(f"n{i}") >= 2, F.col(f"v{i}")).alias("var"),
                     F.when(F.col(f"n{i}") >= 2, F.col(f"s{i}")).alias("sd"))
            for i, c in enumerate(columns)]
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


def zscore(df: DataFrame, columns: list[str], fit_on: DataFrame | None = None, prefix: str = "") -> DataFrame:
    """Z-scores with the population mean and deviation of each column over its non-null
    values (of ``fit_on`` when given); a constant column gives 0, null stays null. The
    one-row statistics are broadcast (their size is fixed)."""
    source = fit_on if fit_on is not None else df
    stats = source.agg(*[F.avg(F.col(c).cast("double")).alias(f"_m_{c}") for c in columns],
                       *[F.stddev_pop(F.col(c).cast("double")).alias(f"_s_{c}") for c in columns])
    joined = df.crossJoin(F.broadcast(stats))
    out = []
    for c in columns:
        z = F.when(F.col(f"_s_{c}") == 0, F.lit(0.0)).otherwise((F.col(c) - F.col(f"_m_{c}")) / F.col(f"_s_{c}"))
        out.append(F.when(F.col(c).isNull(), F.lit(None).cast("double")).otherwise(z).alias(prefix + c))
    keep = [c for c in df.columns if prefix or c not in columns]
    return joined.select(*keep, *out)
