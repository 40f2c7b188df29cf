from careflow.plans import replay as RP
from careflow.sources.snapshots import snapshot_versions
from careflow.sources.tables import load
from tests.oracle import rows_of_spark


def test_resumed_replay_gives_same_table(spark, sf001, scratch_dir):
    d, e, r = (load(spark, sf001, t) for t in ["deliveries", "stage_edits", "roster"])
    whole = RP.replay(spark, d, e, r, scratch_dir + "/a")
    assert RP.replay(spark, d, e, r, scratch_dir + "/b", stop_after=1) is None
    resumed = RP.replay(spark, d, e, r, scratch_dir + "/b")
    cols = [c for c in whole.columns if c != "modified_at"]
    assert rows_of_spark(whole.select(cols)) == rows_of_spark(resumed.select(cols))
    assert whole.count() >= d.count()


def test_edits_apply_in_entry_order(spark):
    import datetime as dt
    d = spark.createDataFrame([(1, "Booked", None, None, None, None, "Booking", dt.datetime(2025, 1, 1))],
                              "id bigint, booking_status string, consultation_status string, location string, "
                              "received_status string, dispatched_status string, transaction_type string, "
                              "modified_at timestamp")
    for c in [f.split()[0] for f in RP.DELIVERIES_SCHEMA.split(", ")]:
        if c not in d.columns:
            t = [f.split()[1] for f in RP.DELIVERIES_SCHEMA.split(", ") if f.split()[0] == c][0]
            d = d.withColumn(c, __import__("pyspark.sql.functions", fromlist=["lit"]).lit(None).cast(t))
    # Made-up edits for the test: the receipt is entered before the dispatch, so it
    # finds the package outside the receipt queue; the second receipt succeeds.
    rows = [(1, 1, "receipt", 1, "Received", dt.datetime(2025, 1, 2)),
            (2, 1, "dispatch", 1, "Dispatched", dt.datetime(2025, 1, 3)),
            (3, 2, "receipt", 1, "Received", dt.datetime(2025, 1, 4))]
    e = spark.createDataFrame(rows, "edit_id bigint, batch_id bigint, stage string, delivery_id bigint, "
                                    "status string, entered_at timestamp")
    for c, t in [("uhid", "string"), ("entered_date", "string"), ("location", "string"), ("transfer_to", "string"),
                 ("doctor_name", "string"), ("mvc", "string"), ("comments", "string"), ("corrected", "boolean"),
                 ("entered_by", "string")]:
        e = e.withColumn(c, __import__("pyspark.sql.functions", fromlist=["lit"]).lit(None).cast(t))
    r = spark.createDataFrame([], "roster_id bigint, uhid string, patient_name string, mobile string")
    import tempfile
    out = RP.replay(spark, d.select(*[f.split()[0] for f in RP.DELIVERIES_SCHEMA.split(", ")]), e, r,
                    tempfile.mkdtemp()).collect()[0]
    assert (out.dispatched_status, out.received_status, out.transaction_type) == ("Dispatched", "Received", "Receipt")


def test_a_fault_in_one_stage_leaves_the_batch_s_other_stages(spark, sf0001, scratch_dir):
    import datetime as dt
    from pyspark.sql import functions as F
    d, r = load(spark, sf0001, "deliveries"), load(spark, sf0001, "roster")
    ids = [row.id for row in d.orderBy("id").limit(2).collect()]
    at = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    # Made-up edits for the test: one submission with a correction that lacks its code, a good
    # correction that goes with it, and dispatches of a stored and of an unknown delivery.
    rows = [(1, 5, "mvc_correction", ids[0], None, True, at), (2, 5, "mvc_correction", ids[1], "NEW", True, at),
            (3, 5, "dispatch", ids[0], None, None, at), (4, 5, "dispatch", 10**12, None, None, at)]
    e = spark.createDataFrame(rows, "edit_id bigint, batch_id bigint, stage string, delivery_id bigint, mvc string, "
                                    "corrected boolean, entered_at timestamp")
    e = load(spark, sf0001, "stage_edits").limit(0).unionByName(e, allowMissingColumns=True)
    out = RP.replay(spark, d, e, r, scratch_dir + "/state")
    changed = {row.id: row for row in out.where(F.col("modified_at") == F.lit(at)).collect()}
    assert set(changed) == {ids[0], 10**12}
    assert {row.dispatched_by for row in changed.values()} == {"Warehouse"}
    # The wide table is joined with the edits and written once.
    assert snapshot_versions(spark, scratch_dir + "/state/work") == [1]
    new = changed[10**12]
    assert (new.uhid, new.title, new.cycle, new.transaction_type) == ("", "", 0, "Dispatch")
