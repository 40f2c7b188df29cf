"""Property tests: numbering, splits, merges and rounding on generated inputs."""

import math

from hypothesis import HealthCheck, given, settings, strategies as st

from careflow.functions.columns import percent
from careflow.operators.edits import merge_changes
from careflow.operators.ordering import with_row_number
from careflow.plans import delivery_reports as R
from careflow.sources.tables import load

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(st.integers(-50, 50), min_size=0, max_size=60), st.integers(1, 6))
def test_row_numbers_are_gap_free_in_order(spark, values, parts):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id bigint, v int").repartition(parts)
    got = with_row_number(df, ["v", "id"], "rn", partitions=parts).collect()
    assert sorted(r.rn for r in got) == list(range(1, len(values) + 1))
    assert [(r.v, r.id) for r in sorted(got, key=lambda r: r.rn)] == sorted((v, i) for i, v in enumerate(values))


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 30), st.one_of(st.none(), st.text(max_size=3))), max_size=20))
def test_merge_is_idempotent_and_keeps_rows(spark, edits):
    base = spark.createDataFrame([(i, f"v{i}", i * 10) for i in range(20)], "id bigint, s string, n int")
    latest = dict(edits)
    changes = spark.createDataFrame(list(latest.items()), "id bigint, s string")
    once = merge_changes(base, changes)
    twice = merge_changes(once, changes)
    rows_once = sorted(tuple(r) for r in once.collect())
    assert rows_once == sorted(tuple(r) for r in twice.collect())
    assert len(rows_once) == 20
    for i, s, n in rows_once:
        assert s == (latest[i] if i in latest else f"v{i}") and n == i * 10


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 400), st.integers(0, 400)), min_size=1, max_size=30))
def test_percent_rounds_like_python(spark, pairs):
    df = spark.createDataFrame(pairs, "a bigint, b bigint")
    got = [r.p for r in df.select(percent("a", "b").alias("p")).collect()]
    assert got == [0 if b == 0 else round(100.0 * a / b) for a, b in pairs]


def test_summary_unchanged_by_repartition(spark, sf001):
    d = load(spark, sf001, "deliveries")
    a = sorted(tuple(r) for r in R.centre_summary(d, 1).collect())
    b = sorted(tuple(r) for r in R.centre_summary(d.repartition(13, "id"), 1).collect())
    assert a == b
