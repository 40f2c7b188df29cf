"""Exact k-nearest-neighbour search without comparing every test row with every
training row.

Points are projected on the training data's principal axes (from one aggregation). For any x and q
and every axis u, |u.x - u.q| <= |x - q|, so a training point can only be among q's k nearest if all
its projections lie within r_q of q's, where r_q is any upper bound on q's k-th neighbour distance:

1. cut each axis into buckets of about equally many training rows, more of them along longer axes;
   together they part the space into cells, whose number grows with the training rows;
2. find r_q from the training rows in q's own cell, or from some rows of the whole table, the guides;
3. look into every cell that the box of r_q around q touches, keep the k nearest there, and the
   nearest of those (ties by smaller training id).

A task holds the rows of one cell, parted further into blocks, and compares a test row only with
blocks that can hold one of its nearest. So cells can be large, a test row is sent to few of them,
and only k rows per test row and cell leave it."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window, functions as F

from careflow.operators.linear import sufficient_statistics

#: Ranges of an axis at most (further buckets are parts of a range), and guides of the whole table.
RANGES = 500
GUIDES = 1000
#: Training rows of a cell, on average, and of a block within it, at most.
CELL_ROWS = 20_000
BLOCK_ROWS = 250
#: Test rows that a task compares at once.
_AT_ONCE = 2000


def _principal_axes(train: DataFrame, features: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Axes as rows, and the spread along each."""
    with_one = train.withColumn("_one", F.lit(0.0))
    _, _, _, cov, _ = sufficient_statistics(with_one, features, "_one")
    values, vectors = np.linalg.eigh(cov)
    return vectors.T[::-1], np.sqrt(np.maximum(values[::-1], 0))


def _buckets_per_axis(spread: np.ndarray, cells: int) -> list[int]:
    """Numbers of buckets that make at least ``cells`` cells, all about equally wide."""
    out = [1] * len(spread)
    while math.prod(out) < cells:
        out[int(np.argmax(spread / out))] += 1
    return out


def _projection(u: np.ndarray, features: list[str]):
    expr = F.lit(0.0)
    for w, c in zip(u, features):
        expr = expr + F.lit(float(w)) * F.col(c).cast("double")
    return expr


def _sq_distances(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    out = np.zeros((len(queries), len(points)))
    for q, t in zip(queries.T, points.T):
        out += (q[:, None] - t) ** 2
    return out


def quantile_edges(df: DataFrame, column: str, ranges: int) -> list[float]:
    """Rising values that part ``column`` into at most ``ranges`` ranges of about equally many rows,
    the least and the greatest value included."""
    shares = [i / ranges for i in range(1, ranges)]
    inner = F.percentile_approx(column, shares, 20 * ranges) if shares else F.array()
    least, inner, most = df.agg(F.min(column), inner, F.max(column)).first()
    return sorted({least, *inner, most})


def _with_range(df: DataFrame, column: str, edges: list[float], name: str = "range") -> DataFrame:
    """Add the number of the range that holds ``column``; values outside count to the ends."""
    if len(edges) < 3:
        return df.withColumn(name, F.lit(0))
    found = Bucketizer(splits=[-math.inf, *edges[1:-1], math.inf], inputCol=column, outputCol=name).transform(df)
    return found.withColumn(name, F.col(name).cast("int"))


def _with_bucket(df: DataFrame, column: str, edges: list[float], parts: int, name: str) -> DataFrame:
    """Add the number of the bucket that holds ``column``, ``parts`` to a range; it never falls as
    the value rises."""
    bounds, at = F.array(*[F.lit(e) for e in edges]), F.col("_range")
    low, high = F.get(bounds, at), F.get(bounds, at + 1)
    part = F.coalesce(F.floor((F.col(column) - low) / F.nullif(high - low, F.lit(0.0)) * parts), F.lit(0))
    bucket = at.cast("bigint") * parts + F.greatest(F.least(part, F.lit(parts - 1)), F.lit(0))
    return _with_range(df, column, edges, "_range").withColumn(name, bucket.cast("bigint")).drop("_range")


def _blocks(x: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
    """``rows`` of ``x`` in blocks, halved along the longest side until they are small."""
    if len(rows) <= BLOCK_ROWS:
        return [rows]
    side = int(np.argmax(np.ptp(x[rows], axis=0)))
    half = len(rows) // 2
    order = np.argpartition(x[rows, side], half)
    return _blocks(x, rows[order[:half]]) + _blocks(x, rows[order[half:]])


def _nearest_in_cell(points: pd.DataFrame, queries: pd.DataFrame, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of queries and of their k nearest points, and squared distances. Where queries have a
    bound ``r``, points farther away may be missing."""
    order = points["t_key"].argsort(kind="stable").to_numpy()
    x, every = np.vstack(points["t_x"].to_numpy())[order], np.vstack(queries["q_x"].to_numpy())
    bounds = (queries["r"].to_numpy() * (1 + 1e-9) + 1e-9) ** 2 if "r" in queries else np.full(len(every), np.inf)
    blocks, found = _blocks(x, np.arange(len(x))), []
    low, high = np.array([x[b].min(axis=0) for b in blocks]), np.array([x[b].max(axis=0) for b in blocks])
    for i in range(0, len(every), _AT_ONCE):
        q, limit, gap = every[i:i + _AT_ONCE], bounds[i:i + _AT_ONCE].copy(), 0.0
        for c, least, most in zip(q.T, low.T, high.T):
            gap = gap + np.maximum(np.maximum(least - c[:, None], c[:, None] - most), 0) ** 2
        # The k-th distance in the closest block bounds the others.
        closest = gap.argmin(axis=1)
        for b in np.unique(closest):
            if len(blocks[b]) >= k:
                here = np.flatnonzero(closest == b)
                d2 = np.partition(_sq_distances(q[here], x[blocks[b]]), k - 1, axis=1)[:, k - 1]
                limit[here] = np.minimum(limit[here], d2)
        near = []
        for b, block in enumerate(blocks):
            here = np.flatnonzero(gap[:, b] <= limit)
            d2 = _sq_distances(q[here], x[block])
            row, at = np.nonzero(d2 <= limit[here, None])
            near.append((here[row], block[at], d2[row, at]))
        row, at, d2 = (np.concatenate(c) for c in zip(*near))
        best = np.lexsort((at, d2, row))
        row, at, d2 = row[best], at[best], d2[best]
        kept = np.arange(len(row)) - np.searchsorted(row, row) < k
        found.append((row[kept] + i, order[at[kept]], d2[kept]))
    return tuple(np.concatenate(c) for c in zip(*found))


def nearest(train: DataFrame, test: DataFrame, features: list[str], k: int, key: str = "id",
            payload: list[str] | None = None, target_per_bucket: int | None = None) -> DataFrame:
    """For each test row: its k nearest training rows as (test key, rank 1..k, train
    key, squared distance, payload columns of the training row)."""
    payload = payload or []
    axes, spread = _principal_axes(train, features)
    x = F.array(*[F.col(c).cast("double") for c in features])
    tr = train.select(F.col(key).alias("t_key"), x.alias("t_x"), *payload, *[_projection(u, features).alias(f"p{i}") for i, u in enumerate(axes)])
    te = (test.where(F.col(key).isNotNull())
          .select(F.col(key).alias("q_key"), x.alias("q_x"), *[_projection(u, features).alias(f"p{i}") for i, u in enumerate(axes)]))
    n = tr.count()
    if n == 0:
        raise ValueError("no training rows")
    counts = _buckets_per_axis(spread, n // (target_per_bucket or CELL_ROWS))
    cuts = {}
    for i, buckets in enumerate(counts):
        if buckets > 1:
            edges = quantile_edges(tr, f"p{i}", min(buckets, RANGES))
            cuts[f"p{i}"] = edges, math.ceil(buckets / max(len(edges) - 1, 1))

    def with_cell(df: DataFrame, names: dict[str, str]) -> DataFrame:
        return df.withColumn("cell", F.concat_ws(",", F.lit(""), *names.values())).drop(*names.values())

    def in_cells(df: DataFrame) -> DataFrame:
        for p, (edges, parts) in cuts.items():
            df = _with_bucket(df, p, edges, parts, f"b_{p}")
        return with_cell(df, {p: f"b_{p}" for p in cuts})

    # Of equal training rows only the k with the smallest keys can be among the nearest.
    copy = F.row_number().over(Window.partitionBy("cell", "t_x").orderBy("t_key"))
    points = in_cells(tr).select("cell", "t_key", "t_x", *payload).withColumn("_copy", copy).where(F.col("_copy") <= k).drop("_copy")
    guides = np.array([r.t_x for r in tr.orderBy(F.xxhash64("t_key"), "t_key").limit(max(GUIDES, k)).select("t_x").collect()])

    # The k-th distance in a test row's own cell, or to the guides, bounds that of its k nearest.
    def bound(_, t: pd.DataFrame, q: pd.DataFrame) -> pd.DataFrame:
        if q.empty:
            return q.drop(columns="cell").assign(r=0.0)
        known = t[["t_x"]] if len(t) >= k else pd.DataFrame({"t_x": list(guides)})
        known = known.assign(t_key=np.arange(len(known)))
        row, _, d2 = _nearest_in_cell(known, q, k)
        return q.drop(columns="cell").assign(r=np.sqrt(pd.Series(d2).groupby(row).max().to_numpy()))

    asked = in_cells(te)
    types = {f.name: f.dataType.simpleString() for f in [*asked.schema, *points.schema]}
    kept = [c for c in asked.columns if c != "cell"]
    bounded = (points.select("cell", "t_x", "t_key").groupBy("cell").cogroup(asked.groupBy("cell"))
               .applyInPandas(bound, ", ".join(f"{c} {types[c]}" for c in kept) + ", r double"))

    # Every cell that the box touches, a little wider for rounding.
    r = F.col("r") * (1 + 1e-9) + 1e-9
    for p, (edges, parts) in cuts.items():
        bounded = bounded.withColumn("_low", F.col(p) - r).withColumn("_high", F.col(p) + r)
        bounded = _with_bucket(_with_bucket(bounded, "_low", edges, parts, "_from"), "_high", edges, parts, "_to")
        bounded = bounded.withColumn(f"b_{p}", F.explode(F.sequence("_from", "_to"))).drop("_low", "_high", "_from", "_to")
    sent = with_cell(bounded, {p: f"b_{p}" for p in cuts}).select("cell", "q_key", "q_x", "r")

    def search(t: pd.DataFrame, q: pd.DataFrame) -> pd.DataFrame:
        if t.empty or q.empty:
            return pd.DataFrame({c: [] for c in ["q_key", "t_key", "_d2", *payload]})
        row, at, d2 = _nearest_in_cell(t, q, k)
        near = d2 <= (q["r"].to_numpy()[row] * (1 + 1e-9) + 1e-9) ** 2
        found = t[["t_key", *payload]].iloc[at[near]].reset_index(drop=True)
        return found.assign(q_key=q["q_key"].to_numpy()[row[near]], _d2=d2[near])[["q_key", "t_key", "_d2", *payload]]

    cand = (points.groupBy("cell").cogroup(sent.groupBy("cell"))
            .applyInPandas(search, ", ".join(["q_key " + types["q_key"], "t_key " + types["t_key"], "_d2 double",
                                              *[f"`{c}` {types[c]}" for c in payload]])))
    w = Window.partitionBy("q_key").orderBy(F.col("_d2"), F.col("t_key"))
    top = cand.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return top.select(F.col("q_key").alias(key), "rank", F.col("t_key").alias(f"neighbor_{key}"),
                      F.col("_d2").alias("sq_distance"), *payload)


def vote(neighbors: DataFrame, label: str, key: str = "id", k_col: str | None = None) -> DataFrame:
    """Majority label among the neighbours of each test row; a tie goes to the label
    whose nearest voter ranks first. With ``k_col``, one vote per (key, k)."""
    group = [key] + ([k_col] if k_col else [])
    tally = neighbors.groupBy(*group, label).agg(F.count("*").alias("_votes"), F.min("rank").alias("_first"))
    return tally.groupBy(*group).agg(
        F.max_by(F.col(label), F.struct(F.col("_votes"), -F.col("_first"))).alias("predicted"))
