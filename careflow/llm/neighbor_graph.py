"""Nearest neighbours by largest inner product, found by walking neighbour graphs.

Vectors are dealt at random into shards of bounded size. In each shard NN-descent builds a
graph: it starts from random neighbours, compares the neighbours of each vector with each other
and keeps the best that each of them has met. Every query walks each shard's graph greedily, and
its best finds are merged. Graphs and walks compare rounded products; those that are returned come
from the vectors as they are."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from careflow.sources.tables import load

NEIGHBOURS = 20
SHARD_VECTORS = 4000
BLOCK_QUERIES = 50_000
DEGREE, ROUNDS = 20, 12
POOL, AT_ONCE = 96, 4
#: Bits of a row number.
_ROW = 20


def _keys(scores: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """One number for a score, rounded to 24 bits, and a row number; greater for greater scores."""
    bits = scores.astype(np.float32, copy=False).view(np.int32)
    rising = np.where(bits < 0, ~bits, bits ^ np.int32(-1 << 31)).view(np.uint32) >> np.uint32(8)
    return (rising.astype(np.int64) << _ROW) | rows


def _rows(keys: np.ndarray) -> np.ndarray:
    return keys & ((1 << _ROW) - 1)


def _best(keys: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` greatest distinct keys of each row, greatest first, then zeros."""
    keys = np.sort(keys, axis=1)
    keys[:, :-1][keys[:, :-1] == keys[:, 1:]] = 0
    return np.sort(keys, axis=1)[:, ::-1][:, :k]


def _products(left: np.ndarray, vectors: np.ndarray, index: np.ndarray) -> np.ndarray:
    return np.matmul(vectors[index], left[:, :, None])[:, :, 0]


def _scaled(vectors: np.ndarray) -> np.ndarray:
    """In single precision, by a common factor that keeps products in its range."""
    return (vectors / np.abs(vectors).max()).astype(np.float32)


def _offer(near: np.ndarray, to: np.ndarray, keys: np.ndarray) -> int:
    """Let each vector of ``to`` keep the better ones of ``keys``; how many of them changed."""
    degree, width = near.shape[1], _ROW + 24
    offers = np.sort((to << width) | keys)[::-1]
    offers = offers[np.concatenate([[True], offers[1:] != offers[:-1]])]
    to, keys = offers >> width, offers & ((1 << width) - 1)
    first = np.flatnonzero(np.concatenate([[True], to[1:] != to[:-1]]))
    row = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(to))))
    place = np.arange(len(to)) - first[row]
    wide = np.zeros((len(first), 2 * degree), np.int64)
    wide[:, :degree] = near[to[first]]
    wide[row[place < degree], degree + place[place < degree]] = keys[place < degree]
    after = _best(wide, degree)
    changed = np.count_nonzero((after != wide[:, :degree]).any(axis=1))
    near[to[first]] = after
    return changed


def descend(vectors: np.ndarray, degree: int = DEGREE, rounds: int = ROUNDS, seed: int = 3) -> np.ndarray:
    """Each vector's neighbours in the graph, as row numbers: its nearest found, and some of
    those that have it as neighbour, so that every vector can be reached."""
    n, rng = len(vectors), np.random.default_rng(seed)
    degree, vectors = min(degree, n), _scaled(vectors)
    start = rng.integers(0, n, (n, degree))
    near = _best(np.where(start == np.arange(n)[:, None], 0, _keys(_products(vectors, vectors, start), start)), degree)
    for left in range(rounds, -1, -1):
        # Those that point here, as many as fit, in random order.
        back = rng.integers(0, n, (n, degree))
        source, slot = np.repeat(np.arange(n), degree), rng.integers(0, degree, n * degree)
        back[_rows(near).ravel(), slot] = source
        around, changed = np.concatenate([_rows(near), back], axis=1), 0
        for i in range(0, n if left else 0, 500):
            met = around[i:i + 500]
            close = vectors[met]
            keys = _keys(close @ close.transpose(0, 2, 1), met[:, None, :])
            at, one, other = np.nonzero((keys > near[met, -1][:, :, None]) & (met[:, :, None] != met[:, None, :]))
            if len(at):
                changed += _offer(near, met[at, one], keys[at, one, other])
        if changed < 0.02 * n:
            return around


def walk(queries: np.ndarray, vectors: np.ndarray, graph: np.ndarray, pool: int = POOL) -> np.ndarray:
    """Row numbers of the best vectors found for each query, -1 where there are no more.

    From evenly spread starts, each query expands the best vectors of its pool that it has not
    expanded yet, until the pool holds none."""
    n, q = len(vectors), len(queries)
    queries, vectors = (queries / np.abs(queries).max(axis=1, keepdims=True)).astype(np.float32), _scaled(vectors)
    start = np.unique(np.linspace(0, n - 1, min(n, 2 * POOL)).astype(int))
    found = _best(_keys(queries @ vectors[start].T, start[None, :]), pool)
    expanded, active = np.zeros((q, n), bool), np.arange(q)
    while len(active):
        here = found[active]
        fresh = ~expanded[active[:, None], _rows(here)] & (here > 0)
        active, here, fresh = active[fresh.any(1)], here[fresh.any(1)], fresh[fresh.any(1)]
        if not len(active):
            break
        first = np.argsort(~fresh, axis=1, kind="stable")[:, :AT_ONCE]
        step = _rows(np.take_along_axis(here, first, 1))
        expanded[active[:, None], step] = True
        ahead = graph[step].reshape(len(active), -1)
        found[active] = _best(np.concatenate([here, _keys(_products(queries[active], vectors, ahead), ahead)], axis=1), found.shape[1])
    return np.where(found > 0, _rows(found), -1)


def _search(points: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
    columns = {"query_id": "int64", "vec_id": "int64", "score": "float64"}
    if points.empty or queries.empty:
        return pd.DataFrame({c: pd.Series(dtype=t) for c, t in columns.items()})
    points = points.sort_values("vec_id")
    vectors, ids, asked = np.stack(points["embedding"]), points["vec_id"].to_numpy(), queries["query_id"].to_numpy()
    graph, parts = descend(vectors), []
    for i in range(0, len(asked), 500):
        block = np.stack(queries["embedding"].iloc[i:i + 500])
        found = walk(block, vectors, graph)
        row, at = np.nonzero(found >= 0)
        near = found[row, at]
        part = pd.DataFrame({"query_id": asked[i:i + 500][row], "vec_id": ids[near], "score": np.einsum("nd,nd->n", block[row], vectors[near])})
        part = part[part["vec_id"] != part["query_id"]].drop_duplicates(["query_id", "vec_id"])
        part = part.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
        parts.append(part.groupby("query_id").head(NEIGHBOURS))
    return pd.concat(parts)


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` in double precision, without rows that have no direction:
    null, empty or zero vectors and those with a null or non-finite component."""
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (embeddings.select("vec_id", vector.alias("embedding"))
            .filter(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)).dropDuplicates(["vec_id"]))


def nearest(embeddings: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """For each of ``queries``, up to ``k`` (at most 20) nearest of ``embeddings`` other than
    itself: ``query_id``, ``rank``, ``vec_id``, ``score``; ties go to the smaller id.

    Both have ``vec_id`` and ``embedding``, all of one dimension. Of equal vectors only the
    k + 1 with the smallest ids can be among the nearest, so the others are not searched."""
    points, asked = usable_vectors(embeddings), usable_vectors(queries)
    copy = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    points = points.withColumn("copy", copy).filter(F.col("copy") <= k + 1).drop("copy")
    shards = max(1, math.ceil(points.count() / SHARD_VECTORS))
    blocks = max(1, math.ceil(asked.count() / BLOCK_QUERIES))
    dealt = (points.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)))
             .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))
    sent = (asked.withColumnRenamed("vec_id", "query_id").withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int"))
            .withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long")))))
    found = (dealt.groupBy("shard", "block").cogroup(sent.groupBy("shard", "block"))
             .applyInPandas(_search, "query_id long, vec_id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def run_nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector."""
    embeddings = load(spark, root, "embeddings")
    return nearest(embeddings, embeddings.filter("vec_id % 20 = 0"))
