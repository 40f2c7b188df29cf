
from pyspark.sql import functions as F

from careflow.plans import delivery_reports as R
from careflow.plans import prescriptions as P
from careflow.plans import quality as Q
from careflow.sources.snapshots import load_state
from careflow.sources.tables import load
from tests.oracle import assert_same, duck


def test_quality_queries_match_sql(spark, sf001):
    assert_same(Q.run_site_queue_sizes(spark, sf001), sf001, Q.SITE_QUEUE_SIZES_SQL)
    assert_same(Q.run_prescription_lines_for_queue(spark, sf001), sf001, Q.PRESCRIPTION_LINES_FOR_QUEUE_SQL)
    assert_same(Q.run_attach_region(spark, sf001), sf001, Q.ATTACH_REGION_SQL)
    assert_same(Q.run_incomplete_rows(spark, sf001), sf001, Q.INCOMPLETE_ROWS_SQL)
    assert_same(Q.run_find_repeated_inserts(spark, sf001), sf001, Q.FIND_REPEATED_INSERTS_SQL)
    assert_same(Q.run_edit_batch_validation(spark, sf001), sf001, Q.EDIT_BATCH_VALIDATION_SQL)
    assert_same(P.run_prescription_item_counts(spark, sf001), sf001, P.PRESCRIPTION_ITEM_COUNTS_SQL)


def test_ingestion_matches_sql(spark, sf001, scratch_dir):
    assert_same(Q.run_ingest_deliveries(spark, sf001, scratch_dir + "/d"), sf001, Q.INGEST_DELIVERIES_SQL)
    assert_same(Q.run_ingest_stage_edits(spark, sf001, scratch_dir + "/e"), sf001, Q.INGEST_STAGE_EDITS_SQL)
    assert_same(Q.run_register_staff(spark, sf001, scratch_dir + "/s"), sf001, Q.REGISTER_STAFF_SQL)


def test_ingest_rerun_replaces(spark, sf001, scratch_dir):
    root = scratch_dir + "/d"
    n = Q.run_ingest_deliveries(spark, sf001, root).count()
    assert Q.run_ingest_deliveries(spark, sf001, root).count() == n


def test_repeated_inserts_found(spark, sf001):
    got = Q.run_find_repeated_inserts(spark, sf001).collect()
    assert got and all(r.n == len(r.repeat_ids) + 1 and r.keep_id < min(r.repeat_ids) for r in got)


def test_incremental_resume_has_no_gaps_or_repeats(spark, sf001, scratch_dir):
    d = load(spark, sf001, "deliveries")
    cut = d.agg(F.percentile_approx(F.unix_micros("modified_at"), 0.5)).collect()[0][0]
    state = scratch_dir + "/state"
    first = Q.run_incremental_changes_since(spark, sf001, checkpoint=cut, state_root=state,
                                            out_root=scratch_dir + "/out")
    ids1 = {r.id for r in first.collect()}
    stored = load_state(spark, state)["checkpoint_micros"]
    assert stored == d.agg(F.max(F.unix_micros("modified_at"))).collect()[0][0]
    second = Q.run_incremental_changes_since(spark, sf001, state_root=state, out_root=scratch_dir + "/out")
    assert second.count() == 0
    whole = {r.id for r in Q.changes_since(d, cut).collect()}
    assert ids1 == whole
    import datetime as dt
    as_time = dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=cut)
    assert {r.id for r in Q.changes_since(d, as_time).collect()} == whole


def test_title_case(spark):
    from careflow.functions.columns import title_case
    # Made-up names for the test.
    df = spark.createDataFrame([("  rINE totoum ",), ("fusa-dita-ta",), ("beelha o'kiel",), (None,)], "s string")
    got = [r.t for r in df.select(title_case("s").alias("t")).collect()]
    assert got == ["  Rine Totoum ", "Fusa-Dita-Ta", "Beelha O'Kiel", None]


def test_incomplete_rows_edge(spark):
    cols = Q.REQUIRED_AT_COLLECTION
    schema = "id bigint, " + ", ".join(f"{c} string" for c in cols)
    base = {c: "x" for c in cols}
    r1 = dict(base, collection_status="Full", mvc="None", dispensed_by=None)
    r2 = dict(base, collection_status="Partial", mvc="")
    r3 = dict(base, collection_status=None, uhid=None)
    df = spark.createDataFrame([(i, *[r[c] for c in cols]) for i, r in enumerate([r1, r2, r3])], schema)
    got = {r.id: r.failing for r in Q.incomplete_rows(df).collect()}
    assert got == {0: ["mvc", "dispensed_by"]}


def test_patients_estimates_within_bounds(spark, sf001):
    got = {(r.location, r.cycle): r.patients for r in R.run_approx_patients_per_centre(spark, sf001).collect()}
    exact = dict(((l, c), n) for l, c, n in duck(sf001).execute(
        "SELECT location, cycle, count(DISTINCT uhid) FROM deliveries WHERE location IS NOT NULL "
        "GROUP BY ALL").fetchall())
    assert set(got) == set(exact)
    within5 = sum(abs(got[k] - v) <= 0.05 * v for k, v in exact.items())
    assert within5 >= 0.95 * len(exact)
    assert all(abs(got[k] - v) <= 0.10 * v for k, v in exact.items())


def test_heavy_hitters_bounds(spark, sf001):
    got = {r.item_name: r.lines for r in P.run_approx_item_heavy_hitters(spark, sf001).collect()}
    rows = duck(sf001).execute("SELECT item_name, count(*) FROM prescriptions WHERE item_name IS NOT NULL "
                               "GROUP BY 1").fetchall()
    n = sum(c for _, c in rows)
    for item, c in rows:
        if c >= 0.01 * n:
            assert item in got
        if c < 0.005 * n:
            assert item not in got
    for item, est in got.items():
        assert abs(est - dict(rows)[item]) <= 0.001 * n


def test_amend_prescriptions_only_listed_drugs(spark):
    lines = spark.createDataFrame([(1, "Drug A", 2), (2, "drug b", 3)], "line_id bigint, item_name string, quantity int")
    drugs = spark.createDataFrame([("Drug A",), ("Drug B",)], "item_name string")
    edits = spark.createDataFrame([(2, "Drug B", 4), (1, "Drug Z", 9), (9, "Drug A", 1)],
                                  "line_id bigint, item_name string, quantity int")
    accepted, amended = P.amend_prescriptions(lines, edits, drugs)
    assert [tuple(r) for r in accepted.collect()] == [(2, "Drug B", 4)]
    assert sorted(tuple(r) for r in amended.collect()) == [(1, "Drug A", 2), (2, "Drug B", 4)]


def test_added_domain_queries_match_sql(spark, sf001):
    assert_same(R.run_stage_turnaround_days(spark, sf001), sf001, R.STAGE_TURNAROUND_DAYS_SQL)
    assert_same(Q.run_stage_edit_lateness(spark, sf001), sf001, Q.STAGE_EDIT_LATENESS_SQL)
