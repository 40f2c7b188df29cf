import math

import numpy as np

from careflow.operators.neighbors import nearest
from careflow.sources.tables import load


def test_nearest_is_exact(spark):
    rng = np.random.default_rng(7)
    pts = rng.integers(0, 100, size=(400, 3))
    rows = [(i, *map(int, p)) for i, p in enumerate(pts)]
    df = spark.createDataFrame(rows, "id bigint, a int, b int, c int")
    train, test = df.where("id >= 100"), df.where("id < 100")
    got = nearest(train, test, ["a", "b", "c"], 5, "id").collect()
    mine = {}
    for r in got:
        mine.setdefault(r.id, []).append((r.rank, r.neighbor_id))
    for q in range(100):
        d = sorted((int(((pts[q] - pts[t]) ** 2).sum()), t) for t in range(100, 400))[:5]
        assert [t for _, t in d] == [t for _, t in sorted(mine[q])]


def test_one_extreme_row_leaves_the_others_in_many_buckets(spark):
    from careflow.operators import neighbors as N
    rng = np.random.default_rng(8)
    x = [*map(float, rng.normal(size=3000)), 1e12]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(x)], "id long, v double")
    edges = N.quantile_edges(df, "v", 50)
    sizes = [r["count"] for r in N._with_bucket(df, "v", edges, 4, "b").groupBy("b").count().collect()]
    assert len(sizes) > 150 and max(sizes) < 100
    got = {}
    for r in N.nearest(df, df.where("id >= 2950"), ["v"], 3, "id").collect():
        got.setdefault(r.id, {})[r.rank] = r.neighbor_id
    for q in range(2950, 3001):
        assert [got[q][i] for i in (1, 2, 3)] == sorted(range(3001), key=lambda t: (abs(x[t] - x[q]), t))[:3]


def test_few_rows_per_test_row_are_ranked(spark):
    from careflow.operators import neighbors as N
    rng = np.random.default_rng(9)
    x = rng.normal(size=(6000, 3)) * [9, 8, 7]
    df = spark.createDataFrame([(i, *map(float, v)) for i, v in enumerate(x)], "id long, a double, b double, c double")
    assert N._buckets_per_axis(np.array([9.0, 8.0, 7.0]), 27) == [3, 3, 3]
    got = N.nearest(df.where("id >= 500"), df.where("id < 500"), ["a", "b", "c"], 3, target_per_bucket=100)
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert "FlatMapCoGroupsInPandas" in plan  # Tasks keep the nearest of a cell, so that pairs are not shuffled.
    mine = {}
    for r in got.collect():
        mine.setdefault(r.id, {})[r.rank] = r.neighbor_id
    for q in range(500):
        assert [mine[q][i] for i in (1, 2, 3)] == list(500 + np.argsort(((x[500:] - x[q]) ** 2).sum(axis=1), kind="stable")[:3])


def test_rows_are_sent_to_few_cells(spark):
    """In many dimensions the nearest rows are far, and small cells would each be asked by most test rows."""
    from careflow.operators import neighbors as N
    rng = np.random.default_rng(10)
    x = rng.integers(20, 90, size=(9000, 7))
    names = list("abcdefg")
    df = spark.createDataFrame([(i, *map(int, v)) for i, v in enumerate(x)], "id long, " + ", ".join(f"{c} int" for c in names))
    got = N.nearest(df.where("id >= 300"), df.where("id < 300"), names, 5).cache()
    mine = {}
    for r in got.collect():
        mine.setdefault(r.id, {})[r.rank] = r.neighbor_id
    for q in range(300):
        assert [mine[q][i] for i in range(1, 6)] == list(300 + np.argsort(((x[300:] - x[q]) ** 2).sum(axis=1), kind="stable")[:5])
    spread = np.sqrt(np.linalg.eigvalsh(np.cov(x.T)))
    assert math.prod(N._buckets_per_axis(spread, 8700 // N.CELL_ROWS)) < 5


def test_equal_rows_have_neighbours(spark):
    from careflow.operators.neighbors import nearest
    df = spark.createDataFrame([(i, 1) for i in range(200)], "id long, v int")
    got = nearest(df, df.where("id = 7"), ["v"], 4, "id").orderBy("rank").collect()
    assert [r.neighbor_id for r in got] == [0, 1, 2, 3]
