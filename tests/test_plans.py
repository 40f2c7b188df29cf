"""Physical plans: filters reach the scan, scans read only needed columns, reports run
without Python evaluation, and no table passes through an unpartitioned window."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings, strategies as st

from careflow.functions.columns import parse_day
from careflow.plans import delivery_reports as R
from careflow.plans import quality as Q
from careflow.plans import tickets as T
from careflow.plans import workflow as W
from careflow.sources.tables import load


def plan(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_cycle_filter_and_pruning_reach_scan(spark, sf001):
    p = plan(R.centre_summary(load(spark, sf001, "deliveries"), 1))
    assert "EqualTo(cycle,1)" in p and "IsNotNull(location)" in p
    schema = re.search(r"ReadSchema: struct<([^>]*)>", p).group(1)
    assert "patient_name" not in schema and "mvc" in schema


def test_reports_have_no_python(spark, sf001):
    d = load(spark, sf001, "deliveries")
    for df in [R.centre_summary(d), R.delivery_funnel(d), R.headline_kpis(d), Q.site_queue_sizes(d),
               W.audit_mvc_codes(d), Q.find_repeated_inserts(d), T.approval_matrix(load(spark, sf001, "tickets"))]:
        assert "EvalPython" not in plan(df)


def test_no_unpartitioned_window(spark, sf001):
    """Ranking and duplicate checks use aggregations and range partitioning, so their
    plans hold no window operator (and none that gathers a table into one partition)."""
    t = load(spark, sf001, "tickets")
    for df in [T.ticket_issue_counts(t), W.audit_mvc_codes(load(spark, sf001, "deliveries"))]:
        p = plan(df)
        assert "Window" not in p and "SinglePartition" not in p


def _python_parse(text):
    if text is None:
        return None
    t = text.strip()
    if re.fullmatch(r"\d{1,2}/\d{1,2}/\d{4}", t):
        d, m, y = map(int, t.split("/"))
    elif re.fullmatch(r"\d{4}-\d{2}-\d{2}", t):
        y, m, d = map(int, t.split("-"))
    else:
        return None
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


dates = st.one_of(
    st.none(), st.text(max_size=12),
    st.builds(lambda d, m, y, pad: (f"{d:02d}/{m:02d}/{y}" if pad else f"{d}/{m}/{y}"),
              st.integers(0, 32), st.integers(0, 13), st.integers(1900, 2100), st.booleans()),
    st.builds(lambda d, m, y: f"{y}-{m:02d}-{d:02d}", st.integers(0, 32), st.integers(0, 13), st.integers(1900, 2100)),
    st.builds(lambda s: f"  {s} ", st.just("05/03/2024")))


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(dates, min_size=1, max_size=25))
def test_parse_day_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.d for r in df.select(parse_day("t").alias("d")).collect()]
    assert got == [_python_parse(t) for t in texts]
