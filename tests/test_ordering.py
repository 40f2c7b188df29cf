import random

from pyspark.sql import functions as F
from careflow.operators.ordering import first_rows, value_at, with_row_number


def test_positions_follow_the_order_for_many_rows_per_partition(spark):
    rows = spark.range(0, 200_000, 1, 8).withColumn("key", F.xxhash64("id"))
    numbered = with_row_number(rows, ["key", "id"]).select("key", "row_number").toPandas().sort_values("row_number")
    assert numbered["row_number"].tolist() == list(range(1, 200_001))
    assert numbered["key"].is_monotonic_increasing


def test_cut_offs_match_a_sort(spark):
    rng = random.Random(1)
    keys = [(rng.choice([-2**63, 2**63 - 2, -1, 0, 5, None, rng.randrange(-9, 9), rng.randrange(-2**62, 2**62)]), i) for i in range(900)]
    df = spark.createDataFrame(keys, "k long, id long")
    order = sorted(keys, key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    for count in (0, 1, 2, 130, 450, 899, 900, 901):
        got = df.where(first_rows(df, ["k", "id"], count)).collect()
        assert sorted(map(tuple, got), key=str) == sorted(order[:count], key=str), count
    small = df.where("id < 40")
    assert [value_at(small, "id", i) for i in (0, 17, 39, 40)] == [0, 17, 39, None]


def test_cut_off_of_many_rows_writes_and_moves_none(spark):
    df = spark.range(0, 300_000, 1, 8).withColumn("h", F.xxhash64("id"))
    kept = df.where(first_rows(df, ["h", "id"], 123_457))
    assert kept.count() == 123_457
    assert "Exchange" not in kept._jdf.queryExecution().executedPlan().toString()
