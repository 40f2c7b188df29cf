import datetime as dt

from pyspark.sql import functions as F

from careflow.plans import workflow as W
from careflow.sources.snapshots import publish_partitions, read_latest
from careflow.sources.tables import load
from tests.oracle import assert_same


def test_stage_changes_match_sql(spark, sf001, scratch_dir):
    root = scratch_dir + "/deliveries"
    cases = [
        (W.run_consult_patients, W.CONSULT_PATIENTS_SQL),
        (W.run_receive_packages, W.RECEIVE_PACKAGES_SQL),
        (W.run_collect_packages, W.COLLECT_PACKAGES_SQL),
        (W.run_transfer_out_packages, W.TRANSFER_OUT_PACKAGES_SQL),
        (W.run_transfer_in_packages, W.TRANSFER_IN_PACKAGES_SQL),
        (W.run_dispatch_upload, W.DISPATCH_UPLOAD_SQL),
        (W.run_correct_mvc_codes, W.CORRECT_MVC_CODES_SQL),
        (W.run_book_patients, W.BOOK_PATIENTS_SQL),
    ]
    for i, (run, sql) in enumerate(cases):
        assert_same(run(spark, sf001, table_root=f"{root}-{i}"), sf001, sql)


def test_audit_and_latest_cycle_match_sql(spark, sf001):
    assert_same(W.run_audit_mvc_codes(spark, sf001), sf001, W.AUDIT_MVC_CODES_SQL)
    assert_same(W.run_latest_cycle_per_patient(spark, sf001), sf001, W.LATEST_CYCLE_PER_PATIENT_SQL)


def test_consultation_snapshot_and_rerun(spark, sf001, scratch_dir):
    root = scratch_dir + "/deliveries"
    changes = W.run_consult_patients(spark, sf001, table_root=root)
    snap = read_latest(spark, root)
    base = load(spark, sf001, "deliveries")
    assert snap.count() == base.count()
    assert W.run_consult_patients(spark, sf001, table_root=root).count() == 0
    ids = [r.id for r in changes.collect()]
    assert ids
    got = snap.where(F.col("id").isin(ids)).select("consultation_status").distinct().collect()
    assert [r.consultation_status for r in got] == ["Consulted"]
    again = W.consult_patients(snap, load(spark, sf001, "stage_edits"))
    assert again.count() == 0


def test_dispatch_replay_adds_no_rows(spark, sf001, scratch_dir):
    root = scratch_dir + "/deliveries"
    first = W.run_dispatch_upload(spark, sf001, table_root=root)
    n1 = read_latest(spark, root).count()
    inserted = first.where("inserted").count()
    assert n1 == load(spark, sf001, "deliveries").count() + inserted
    assert W.run_dispatch_upload(spark, sf001, table_root=root).where("inserted").count() == 0
    assert read_latest(spark, root).count() == n1


def test_dispatch_of_unknown_ids_keeps_what_deliveries_promise(spark, sf001, scratch_dir):
    root = scratch_dir + "/deliveries"
    base = scratch_dir + "/tables"
    known = load(spark, sf001, "deliveries")
    edits = load(spark, sf001, "stage_edits")
    gone = [r.delivery_id for r in edits.where("stage = 'dispatch' AND delivery_id IS NOT NULL").select("delivery_id").distinct().orderBy("delivery_id").limit(9).collect()]
    known.where(~F.col("id").isin(gone)).write.parquet(base + "/deliveries.parquet")
    edits.write.parquet(base + "/stage_edits.parquet")
    assert W.run_dispatch_upload(spark, base, table_root=root).where("inserted").count() >= len(gone)
    entered = {r.delivery_id: r.at for r in edits.where("stage = 'dispatch'").groupBy("delivery_id").agg(F.max("entered_at").alias("at")).collect()}
    new = read_latest(spark, root).where(F.col("id").isin(gone)).collect()
    assert new and all((r.uhid, r.title, r.cycle, r.modified_at) == ("", "", 0, entered[r.id]) for r in new)


def test_receipts_of_one_cycle_write_that_cycle_only(spark, sf001, scratch_dir):
    root = scratch_dir + "/deliveries"
    W.run_consult_patients(spark, sf001, table_root=root)
    before = set(read_latest(spark, root).inputFiles())
    changes = W.run_receive_packages(spark, sf001, cycle=1, table_root=root)
    after = read_latest(spark, root)
    written = set(after.inputFiles()) - before
    assert written and all("/cycle=1/" in f for f in written)
    assert after.count() == after.select("id").distinct().count() == load(spark, sf001, "deliveries").count()
    received = after.where("received_by = 'Duty Officer'").select("id")
    assert sorted(map(tuple, received.collect())) == sorted((r.id,) for r in changes.collect()) != []


def test_skipped_bookings_are_done(spark, scratch_dir):
    ts = dt.datetime(2025, 1, 1)
    # Made-up rows for the test: the patient number was taken over by someone of another name.
    tables = {
        "roster": ([(1, "U1", "Ama Odu", "1")], "roster_id bigint, uhid string, patient_name string, mobile string"),
        "deliveries": ([(1, "U1", "Old Name", 2, ts)], "id bigint, uhid string, patient_name string, cycle int, modified_at timestamp"),
        "stage_edits": ([(7, 1, "booking", "U1", "Booked", "Dr A", ts)],
                        "edit_id bigint, batch_id bigint, stage string, uhid string, status string, doctor_name string, entered_at timestamp")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch_dir}/{name}.parquet")
    root = scratch_dir + "/store"
    assert W.run_book_patients(spark, scratch_dir, table_root=root).count() == 0
    # The name gets a package; the booking would now be of cycle 4, but it is done.
    new = read_latest(spark, root).limit(0).unionByName(
        spark.createDataFrame([(2, "U9", "Ama Odu", 3, ts)], tables["deliveries"][1]), allowMissingColumns=True)
    publish_partitions(new, root, "cycle", [])
    assert W.run_book_patients(spark, scratch_dir, table_root=root).count() == 0
    assert read_latest(spark, root).count() == 2


def test_booking_rerun_appends_nothing(spark, sf001, scratch_dir):
    root = scratch_dir + "/deliveries"
    booked = W.run_book_patients(spark, sf001, table_root=root)
    assert booked.count() > 0
    ids = [r.id for r in booked.collect()]
    assert len(set(ids)) == len(ids)
    assert min(ids) > load(spark, sf001, "deliveries").agg(F.max("id")).collect()[0][0]
    n1 = read_latest(spark, root).count()
    assert n1 == load(spark, sf001, "deliveries").count() + len(ids)
    again = W.run_book_patients(spark, sf001, table_root=root)
    assert again.count() == 0
    assert read_latest(spark, root).count() == n1


def _deliveries(spark, rows):
    schema = "id bigint, cycle int, location string, mvc string"
    return spark.createDataFrame(rows, schema)


def test_duplicate_codes_and_nulls(spark):
    rows = [(1, 1, "A", "ABCDEFGHIJKLM"), (2, 1, "A", "ABCDEFGHIJKLM"), (3, 1, "A", None),
            (4, 1, "A", None), (5, 1, "A", "ZYXWVUTSRQPON"), (6, 1, "A", "X1")]
    got = {r.id: r.mvc_check for r in W.audit_mvc_codes(_deliveries(spark, rows), 1, "A", "Admin").collect()}
    assert got == {1: "Not Valid/Duplicate", 2: "Not Valid/Duplicate", 3: "Not Valid/Duplicate",
                   4: "Not Valid/Duplicate", 5: "Valid", 6: "Not Valid"}


def test_batch_with_missing_location_is_rejected_whole(spark):
    d = spark.createDataFrame([(1, "Booked", None), (2, "Booked", None), (3, "Booked", None)],
                              "id bigint, booking_status string, consultation_status string")
    ts = dt.datetime(2025, 1, 1)
    # Made-up edits for the test: batch 7 has one edit without a site.
    e = spark.createDataFrame(
        [(1, 7, "consultation", 1, "Consulted", "05/03/2025", "Olvaro", ts),
         (2, 7, "consultation", 2, "Consulted", "", None, ts),
         (3, 8, "consultation", 3, "Consulted", "31/02/2025", "Kesimbe", ts)],
        "edit_id bigint, batch_id bigint, stage string, delivery_id bigint, status string, "
        "entered_date string, location string, entered_at timestamp")
    got = {r.id: (r.consultation_date, r.location) for r in W.consult_patients(d, e).collect()}
    assert got == {3: (W.AS_OF, "Kesimbe")}


def test_next_cycle_from_history(spark):
    # Made-up patients for the test.
    roster = spark.createDataFrame([(1, "U1", "Ama Odu"), (2, "N2", "New Patient")],
                                   "roster_id bigint, uhid string, patient_name string")
    deliveries = spark.createDataFrame([("Ama Odu", 1), ("Ama Odu", 3), ("Other", 9)],
                                       "patient_name string, cycle int")
    got = {r.uhid: (r.max_cycle, r.next_cycle) for r in W.booking_candidates(roster, deliveries).collect()}
    assert got == {"U1": (3, 4), "N2": (None, 2)}


def test_site_restricted_queues_match_sql(spark, sf001):
    d, e = load(spark, sf001, "deliveries"), load(spark, sf001, "stage_edits")
    site = "Marendi Hub"
    receipt = f"""
        WITH e AS ({W._latest_sql('receipt')})
        SELECT delivery_id AS id, 'Received', {W._day_sql()}, 'Clerk', comments, 'Receipt' FROM e
        WHERE status = 'Received' AND delivery_id IN (SELECT id FROM deliveries WHERE cycle = 2
              AND received_status IS DISTINCT FROM 'Received' AND location = '{site}')"""
    assert_same(W.receive_packages(d, e, 2, site, "Pharmacy", "Clerk"), sf001, receipt)
    collection = f"""
        WITH e AS ({W._latest_sql('collection')}),
        a AS (SELECT * FROM e WHERE status IN ('Full', 'Partial') AND delivery_id IN
              (SELECT id FROM deliveries WHERE cycle = 1 AND location = '{site}' AND received_status = 'Received'
               AND transaction_type = 'Receipt' AND collection_status IS DISTINCT FROM 'Full'
               AND collection_status IS DISTINCT FROM 'Partial')),
        bad AS (SELECT DISTINCT batch_id FROM a WHERE mvc IS NULL OR mvc = 'None' OR comments IS NULL OR comments = 'None')
        SELECT delivery_id, status, {W._day_sql()}, 'Clerk', mvc, comments FROM a
        WHERE batch_id NOT IN (SELECT batch_id FROM bad)"""
    assert_same(W.collect_packages(d, e, 1, site, "Pharmacy", "Clerk"), sf001, collection)


def test_booking_log_of_an_unfinished_version_is_ignored(spark, sf001, scratch_dir):
    from pyspark.sql import functions as F
    from careflow.sources.snapshots import publish
    d, r, e = (load(spark, sf001, t) for t in ["deliveries", "roster", "stage_edits"])
    none = spark.createDataFrame([], "edit_id bigint")
    booked_edits = W.book_patients(r, d, e, applied=none).select("edit_id")
    n = booked_edits.count()
    root = scratch_dir + "/b"
    # A stop after the log was written but before its deliveries version completed:
    # the log names version 1 of a table that has no version yet.
    publish(booked_edits.withColumn("deliveries_version", F.lit(1)), root + "_booking_log")
    assert W.run_book_patients(spark, sf001, table_root=root).count() == n > 0
    # Once version 1 exists, the same log entries do count.
    assert W.run_book_patients(spark, sf001, table_root=root).count() == 0
