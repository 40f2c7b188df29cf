"""Delivery workflow stages: book, consult, dispatch, receive, transfer out, transfer
in, collect, and visit-code audit and correction.

Every stage follows one shape:

1. select the stage's **queue** from ``deliveries`` (a filter, pruned by cycle);
2. take the latest edit per delivery from ``stage_edits`` and keep the **accepted**
   ones (the entered status and membership of the queue: a semi-join);
3. **validate** per batch: one failing accepted edit rejects its whole batch;
4. build the **changes** (key plus written columns) and **merge** them into a new
   deliveries snapshot, which rewrites the changed cycles only. The batch applies wholly
   or not at all.

Stage functions return the changes. ``staff_name`` and ``as_of`` may be literals or
column expressions over the edit row (used when replaying edits)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from careflow.functions.columns import blank_missing, differs, has_length, month_name, not_in, parse_day
from careflow.operators.edits import as_column, drop_rejected_batches, latest_edits, merge_changes
from careflow.operators.ordering import with_row_number
from careflow.operators.relational import where_key_in
from careflow.operators.scope import scope_queue
from careflow.session import fresh_folder
from careflow.sources.snapshots import (has_value_in, latest_path, next_version, publish, publish_partitions, read_latest,
                                        snapshot_versions)
from careflow.sources.tables import DELIVERIES_SCHEMA, load, table_path

AS_OF = dt.date(2025, 12, 31)
STAFF = "Duty Officer"
SITE = "Marendi Hub"
COLLECTED = ["Full", "Partial"]


def _entered_or(as_of) -> Column:
    return F.coalesce(parse_day("entered_date"), as_column(as_of).cast("date"))


def _accepted(edits: DataFrame, stage: str, status_ok: Column, queue: DataFrame,
              queue_cols: list[str] | None = None) -> DataFrame:
    """Latest edit per delivery whose status is accepted and whose id is in the queue."""
    latest = latest_edits(edits, stage).where(status_ok)
    q = queue.select(F.col("id").alias("delivery_id"), *(queue_cols or []))
    if queue_cols:
        return latest.join(q, "delivery_id", "inner")
    return where_key_in(latest, q, ["delivery_id"])


# ---------------------------------------------------------------- consultation

def consult_patients(deliveries: DataFrame, edits: DataFrame, as_of=AS_OF) -> DataFrame:
    """Booked, unconsulted deliveries (any cycle or site) take accepted consultations.
    A batch with an accepted edit lacking a location is rejected whole."""
    queue = deliveries.where((F.col("booking_status") == "Booked") & F.col("consultation_status").isNull())
    accepted = _accepted(edits, "consultation", F.col("status") == "Consulted", queue)
    accepted = drop_rejected_batches(accepted, ["location"])
    return accepted.select(F.col("delivery_id").alias("id"), F.lit("Consulted").alias("consultation_status"),
                           _entered_or(as_of).alias("consultation_date"), F.col("location"))


# ---------------------------------------------------------------- receipt

def receive_packages(deliveries: DataFrame, edits: DataFrame, cycle: int | None = 1,
                     site: str | None = SITE, department: str | None = "Pharmacy",
                     staff_name=STAFF, as_of=AS_OF) -> DataFrame:
    """Packages not yet received: at my site, or for Admin any site with transaction
    type 'Dispatch'."""
    queue = deliveries.where(differs("received_status", "Received"))
    if cycle is not None:
        queue = queue.where(F.col("cycle") == F.lit(cycle))
    if department == "Admin":
        queue = queue.where(F.col("transaction_type") == "Dispatch")
    else:
        queue = queue.where(F.col("location") == F.lit(site))
    accepted = _accepted(edits, "receipt", F.col("status") == "Received", queue)
    return accepted.select(
        F.col("delivery_id").alias("id"), F.lit("Received").alias("received_status"),
        _entered_or(as_of).alias("received_date"), as_column(staff_name).cast("string").alias("received_by"),
        F.col("comments").alias("received_comments"), F.lit("Receipt").alias("transaction_type"))


# ---------------------------------------------------------------- collection

def collection_queue(deliveries: DataFrame, cycle: int | None, site: str | None,
                     department: str | None) -> DataFrame:
    q = scope_queue(deliveries, cycle, department, site)
    return q.where((F.col("received_status") == "Received") & (F.col("transaction_type") == "Receipt")
                   & not_in("collection_status", COLLECTED))


def collect_packages(deliveries: DataFrame, edits: DataFrame, cycle: int | None = 1,
                     site: str | None = SITE, department: str | None = "Pharmacy",
                     staff_name=STAFF, as_of=AS_OF) -> DataFrame:
    """Received packages record a Full or Partial collection with code and comments;
    a batch with an accepted edit missing either is rejected whole."""
    queue = collection_queue(deliveries, cycle, site, department)
    accepted = _accepted(edits, "collection", F.col("status").isin(COLLECTED), queue)
    accepted = drop_rejected_batches(accepted, ["mvc", "comments"])
    return accepted.select(
        F.col("delivery_id").alias("id"), F.col("status").alias("collection_status"),
        _entered_or(as_of).alias("collection_date"), as_column(staff_name).cast("string").alias("dispensed_by"),
        F.col("mvc"), F.col("comments").alias("collection_comments"))


# ---------------------------------------------------------------- transfers

def transfer_out_packages(deliveries: DataFrame, edits: DataFrame, cycle: int | None = 1,
                          site: str | None = SITE, staff_name=STAFF, as_of=AS_OF) -> DataFrame:
    """Dispatched packages at my site are sent to another site; no department sees
    other sites. The transfer date is the package's received date, else as_of."""
    queue = deliveries.where((F.col("dispatched_status") == "Dispatched") & (F.col("location") == F.lit(site)))
    if cycle is not None:
        queue = queue.where(F.col("cycle") == F.lit(cycle))
    accepted = _accepted(edits, "transfer_out", F.col("status") == "Transferred", queue,
                         queue_cols=[F.col("received_date").alias("_received_date")])
    return accepted.select(
        F.col("delivery_id").alias("id"), F.lit("Transferred").alias("transfer_status"),
        F.lit(site).cast("string").alias("transfer_from"), F.col("transfer_to"),
        as_column(staff_name).cast("string").alias("transferred_by"),
        F.coalesce(F.col("_received_date"), as_column(as_of).cast("date")).alias("transfer_date"),
        F.col("comments").alias("transfer_comments"), F.lit("Transfer Out").alias("transaction_type"))


def transfer_in_packages(deliveries: DataFrame, edits: DataFrame, cycle: int | None = 1,
                         site: str | None = SITE, staff_name=STAFF, as_of=AS_OF) -> DataFrame:
    """Dispatched packages addressed to my site but held elsewhere are received here
    and move to my site."""
    queue = deliveries.where((F.col("dispatched_status") == "Dispatched") & (F.col("transfer_to") == F.lit(site))
                             & differs("location", site))
    if cycle is not None:
        queue = queue.where(F.col("cycle") == F.lit(cycle))
    accepted = _accepted(edits, "transfer_in", F.col("status") == "Received", queue)
    return accepted.select(
        F.col("delivery_id").alias("id"), F.lit(site).cast("string").alias("location"),
        F.lit("Received").alias("received_status"), _entered_or(as_of).alias("received_date"),
        as_column(staff_name).cast("string").alias("received_by"), F.col("comments").alias("transfer_comments"),
        F.lit("Transfer In").alias("transaction_type"))


# ---------------------------------------------------------------- dispatch upload

def dispatch_upload(deliveries: DataFrame, edits: DataFrame, department: str = "Warehouse",
                    as_of=AS_OF) -> DataFrame:
    """Uploaded dispatch lines (latest per delivery id): blanks cleaned, date defaulted,
    department stamped. ``inserted`` marks ids the store does not hold yet."""
    return _dispatch_lines(deliveries, edits, department, as_of).drop("entered_at")


def _dispatch_lines(deliveries: DataFrame, edits: DataFrame, department: str, as_of) -> DataFrame:
    upload = latest_edits(edits, "dispatch")
    known = where_key_in(upload.select("delivery_id"), deliveries, ["delivery_id"], ["id"]) \
        .withColumn("_known", F.lit(False))
    joined = upload.join(known, "delivery_id", "left")
    return joined.select(
        F.col("delivery_id").alias("id"), blank_missing("status").alias("dispatched_status"),
        _entered_or(as_of).alias("dispatched_date"), F.lit(department).cast("string").alias("dispatched_by"),
        F.lit("Dispatch").alias("transaction_type"), F.col("_known").isNull().alias("inserted"), "entered_at")


def uploaded_deliveries(lines: DataFrame) -> DataFrame:
    """New delivery rows for dispatched ids that the store lacks. An upload names no patient and no
    cycle: patient number and title are blank, the cycle is 0; the row dates from its entry."""
    return (lines.withColumn("uhid", F.lit("")).withColumn("title", F.lit("")).withColumn("cycle", F.lit(0))
            .withColumnRenamed("entered_at", "modified_at"))


# ---------------------------------------------------------------- booking

def booking_candidates(roster: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Each roster row with the latest delivery cycle of patients of the same name
    (exact text) and the cycle the next booking gets (a patient without history: 2)."""
    history = (deliveries.where(F.col("patient_name").isNotNull()).groupBy("patient_name")
               .agg(F.max("cycle").alias("max_cycle")))
    return (roster.join(history, "patient_name", "left")
            .withColumn("next_cycle", (F.coalesce(F.col("max_cycle"), F.lit(1)) + 1).cast("int")))


def booking_rows(roster: DataFrame, deliveries: DataFrame, edits: DataFrame, as_of=AS_OF,
                 staff_name=STAFF, applied: DataFrame | None = None) -> DataFrame:
    """The deliveries that accepted booking edits ask for, with their ``edit_id`` and whether the
    store already holds a package of that patient and cycle (``stored``).

    One edit per uhid (the latest); the roster row with the smallest roster_id; a
    batch with an accepted edit lacking a doctor is rejected whole. ``applied`` lists
    edit_ids that earlier runs dealt with; they are skipped."""
    latest = latest_edits(edits, "booking", key="uhid").where(F.col("status") == "Booked")
    if applied is not None:
        latest = latest.join(applied.select("edit_id"), "edit_id", "left_anti")
    first_roster = (roster.groupBy("uhid")
                    .agg(F.min_by(F.struct("roster_id", "patient_name", "mobile"), F.col("roster_id")).alias("_r"))
                    .select("uhid", "_r.patient_name", "_r.mobile", "_r.roster_id"))
    accepted = latest.drop("patient_name", "mobile").join(first_roster, "uhid", "inner")
    accepted = drop_rejected_batches(accepted, ["doctor_name"])
    with_cycle = booking_candidates(accepted, deliveries)
    as_of_col = as_column(as_of).cast("date")
    rows = with_cycle.select(
        "uhid", F.col("next_cycle").alias("cycle"), "patient_name", "mobile", "doctor_name",
        F.lit("Booked").alias("booking_status"), _entered_or(as_of).alias("booking_date"),
        month_name(as_of_col).alias("month_name"), F.year(as_of_col).alias("booking_year"),
        F.concat(F.col("patient_name"), month_name(as_of_col), F.col("next_cycle").cast("string")).alias("title"),
        as_column(staff_name).cast("string").alias("booked_by"), F.lit("Booking").alias("transaction_type"),
        "edit_id")
    stored = where_key_in(rows.select("uhid", "cycle").distinct(), deliveries, ["uhid", "cycle"]).withColumn("stored", F.lit(True))
    return rows.join(stored, ["uhid", "cycle"], "left").withColumn("stored", F.col("stored").isNotNull())


def _with_new_ids(rows: DataFrame, deliveries: DataFrame) -> DataFrame:
    """The rows that are not stored yet, with ids above the largest one, in (uhid, cycle) order."""
    max_id = deliveries.agg(F.coalesce(F.max("id"), F.lit(0)).alias("m")).collect()[0]["m"]
    return with_row_number(rows.where(~F.col("stored")).drop("stored"), ["uhid", "cycle"], "id", start=max_id + 1)


def book_patients(roster: DataFrame, deliveries: DataFrame, edits: DataFrame, as_of=AS_OF,
                  staff_name=STAFF, applied: DataFrame | None = None) -> DataFrame:
    """Accepted booking edits on the roster become new delivery rows with the next cycle (see
    ``booking_rows``); a (uhid, cycle) already stored is not appended again. With ``applied``,
    the rows keep the ``edit_id`` they come from."""
    new = _with_new_ids(booking_rows(roster, deliveries, edits, as_of, staff_name, applied), deliveries)
    return new.drop("edit_id") if applied is None else new


# ---------------------------------------------------------------- visit codes

def audit_mvc_codes(deliveries: DataFrame, cycle: int | None = 1, site: str | None = SITE,
                    department: str | None = "Admin") -> DataFrame:
    """Label each scoped record's visit code: repeated values (nulls equal to each
    other) are 'Not Valid/Duplicate', else 13 characters is 'Valid', else 'Not Valid'.

    Counts per code are aggregated (partial aggregation absorbs the hot null and ''
    groups) and joined back null-safely; adaptive execution splits a skewed join
    partition instead of sending every null-coded row to one task."""
    scoped = scope_queue(deliveries, cycle, department, site).select("id", "location", "mvc")
    repeated = (scoped.groupBy("mvc").agg(F.count("*").alias("_n")).where(F.col("_n") > 1)
                .select(F.col("mvc").alias("_code"), F.lit(True).alias("_dup")))
    joined = scoped.join(repeated, scoped["mvc"].eqNullSafe(repeated["_code"]), "left")
    check = (F.when(F.col("_dup"), F.lit("Not Valid/Duplicate"))
             .when(has_length("mvc", 13), F.lit("Valid")).otherwise(F.lit("Not Valid")))
    return joined.select("id", "location", "mvc", check.alias("mvc_check"))


def correct_mvc_codes(deliveries: DataFrame, edits: DataFrame, cycle: int | None = 1,
                      site: str | None = SITE, department: str | None = "Admin", as_of=AS_OF) -> DataFrame:
    """Corrected codes and collection dates for scoped records; a batch with an
    accepted edit lacking a code is rejected whole."""
    scoped = scope_queue(deliveries, cycle, department, site)
    accepted = _accepted(edits, "mvc_correction", F.coalesce(F.col("corrected"), F.lit(False)), scoped)
    accepted = drop_rejected_batches(accepted, ["mvc"])
    return accepted.select(F.col("delivery_id").alias("id"), F.col("mvc"),
                           _entered_or(as_of).alias("collection_date"))


# ---------------------------------------------------------------- publishing

def publish_deliveries(base: DataFrame, changes: DataFrame, table_root: str, source: str | None = None,
                       added: DataFrame | None = None) -> None:
    """Publish a deliveries snapshot with the changes merged in, their rows' modified_at stamped,
    and the rows of ``added`` appended. Only the cycles of changed rows are written anew."""
    cycles = [r["cycle"] for r in base.join(changes.select("id"), "id", "left_semi").select("cycle").distinct().collect()]
    rows = merge_changes(base.where(has_value_in("cycle", cycles)), changes.withColumn("modified_at", F.current_timestamp()), "id")
    if added is not None:
        rows = rows.unionByName(added, allowMissingColumns=True)
    publish_partitions(rows, table_root, "cycle", cycles, source)


def _materialize(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """Write a (small) result once and read it back, so that publishing and returning
    it do not recompute the stage from the source tables."""
    path = fresh_folder(spark, purpose)
    df.write.parquet(path)
    return spark.read.parquet(path)


def current_deliveries(spark: SparkSession, root: str, table_root: str) -> DataFrame:
    """The latest published deliveries snapshot under ``table_root``, else the source table."""
    if latest_path(spark, table_root) is not None:
        return read_latest(spark, table_root, DELIVERIES_SCHEMA)
    return load(spark, root, "deliveries")


def _inputs(spark: SparkSession, root: str, table_root: str | None):
    table_root = table_root or fresh_folder(spark, "deliveries")
    return table_root, current_deliveries(spark, root, table_root), load(spark, root, "stage_edits")


def _run_stage(spark: SparkSession, name: str, changes: DataFrame, deliveries: DataFrame,
               table_root: str, root: str) -> DataFrame:
    """Materialise the changes, publish the merged snapshot, return the changes."""
    done = _materialize(spark, changes, f"{name}-changes")
    publish_deliveries(deliveries, done, table_root, table_path(root, "deliveries"))
    return done


def run_consult_patients(spark: SparkSession, root: str, as_of=AS_OF, table_root: str | None = None) -> DataFrame:
    table_root, d, e = _inputs(spark, root, table_root)
    return _run_stage(spark, "consultation", consult_patients(d, e, as_of), d, table_root, root)


def run_receive_packages(spark: SparkSession, root: str, cycle: int = 1, site: str = SITE,
                         department: str = "Admin", staff_name: str = STAFF, as_of=AS_OF,
                         table_root: str | None = None) -> DataFrame:
    table_root, d, e = _inputs(spark, root, table_root)
    ch = receive_packages(d, e, cycle, site, department, staff_name, as_of)
    return _run_stage(spark, "receipt", ch, d, table_root, root)


def run_collect_packages(spark: SparkSession, root: str, cycle: int = 1, site: str = SITE,
                         department: str = "Admin", staff_name: str = STAFF, as_of=AS_OF,
                         table_root: str | None = None) -> DataFrame:
    table_root, d, e = _inputs(spark, root, table_root)
    ch = collect_packages(d, e, cycle, site, department, staff_name, as_of)
    return _run_stage(spark, "collection", ch, d, table_root, root)


def run_transfer_out_packages(spark: SparkSession, root: str, cycle: int = 1, site: str = SITE,
                              staff_name: str = STAFF, as_of=AS_OF, table_root: str | None = None) -> DataFrame:
    table_root, d, e = _inputs(spark, root, table_root)
    ch = transfer_out_packages(d, e, cycle, site, staff_name, as_of)
    return _run_stage(spark, "transfer-out", ch, d, table_root, root)


def run_transfer_in_packages(spark: SparkSession, root: str, cycle: int = 1, site: str = SITE,
                             staff_name: str = STAFF, as_of=AS_OF, table_root: str | None = None) -> DataFrame:
    table_root, d, e = _inputs(spark, root, table_root)
    ch = transfer_in_packages(d, e, cycle, site, staff_name, as_of)
    return _run_stage(spark, "transfer-in", ch, d, table_root, root)


def run_dispatch_upload(spark: SparkSession, root: str, department: str = "Warehouse", as_of=AS_OF,
                        table_root: str | None = None) -> DataFrame:
    table_root, d, e = _inputs(spark, root, table_root)
    lines = _materialize(spark, _dispatch_lines(d, e, department, as_of), "dispatch-changes")
    known, new = (lines.where(F.col("inserted") == new).drop("inserted") for new in (False, True))
    publish_deliveries(d, known.drop("entered_at"), table_root, table_path(root, "deliveries"), uploaded_deliveries(new))
    return lines.drop("entered_at")


def run_correct_mvc_codes(spark: SparkSession, root: str, cycle: int = 1, site: str = SITE,
                          department: str = "Admin", as_of=AS_OF, table_root: str | None = None) -> DataFrame:
    table_root, d, e = _inputs(spark, root, table_root)
    ch = correct_mvc_codes(d, e, cycle, site, department, as_of)
    return _run_stage(spark, "mvc-correction", ch, d, table_root, root)


def run_audit_mvc_codes(spark: SparkSession, root: str, cycle: int = 1, site: str = SITE,
                        department: str = "Admin") -> DataFrame:
    return audit_mvc_codes(load(spark, root, "deliveries"), cycle, site, department)


def run_book_patients(spark: SparkSession, root: str, as_of=AS_OF, staff_name: str = STAFF,
                      table_root: str | None = None) -> DataFrame:
    """Append accepted bookings to a new deliveries snapshot. A log keeps every edit that was
    appended or found stored already, so no later run takes it again, though a booking's next
    cycle would by then be another."""
    table_root, d, e = _inputs(spark, root, table_root)
    log_root = f"{table_root}_booking_log"
    # Each log entry names the deliveries version it was appended in; entries of a
    # version that never completed (a stop between the two writes) do not count, so a
    # rerun books those edits again exactly once.
    complete = set(snapshot_versions(spark, table_root))
    logged = read_latest(spark, log_root) if latest_path(spark, log_root) else \
        spark.createDataFrame([], "edit_id bigint, deliveries_version int")
    applied = logged.where(F.col("deliveries_version").isin(sorted(complete) or [-1]))
    rows = _materialize(spark, booking_rows(load(spark, root, "roster"), d, e, as_of, staff_name, applied), "booking-edits")
    booked = _materialize(spark, _with_new_ids(rows, d).drop("edit_id"), "booking-changes")
    version = next_version(spark, table_root)
    publish(applied.unionByName(rows.select("edit_id", F.lit(version).alias("deliveries_version"))), log_root)
    appended = booked.withColumn("modified_at", F.current_timestamp())
    publish_partitions(d.limit(0).unionByName(appended, allowMissingColumns=True), table_root, "cycle", [], table_path(root, "deliveries"))
    return booked


def run_latest_cycle_per_patient(spark: SparkSession, root: str) -> DataFrame:
    c = booking_candidates(load(spark, root, "roster"), load(spark, root, "deliveries"))
    return c.select("roster_id", "uhid", "patient_name", F.col("max_cycle").cast("int"), "next_cycle")


LATEST_CYCLE_PER_PATIENT_SQL = """
SELECT r.roster_id, r.uhid, r.patient_name, h.max_cycle,
       CAST(coalesce(h.max_cycle, 1) + 1 AS INTEGER) AS next_cycle
FROM roster r LEFT JOIN (SELECT patient_name, max(cycle) AS max_cycle FROM deliveries
                         WHERE patient_name IS NOT NULL GROUP BY patient_name) h
  ON r.patient_name = h.patient_name
"""


# ---------------------------------------------------------------- results stated in SQL

def _day_sql(default: str = "DATE '2025-12-31'", column: str = "entered_date") -> str:
    t = f"trim({column})"
    return (f"coalesce(CASE WHEN regexp_full_match({t}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
            f"THEN CAST(try_strptime({t}, '%d/%m/%Y') AS DATE) END, "
            f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN CAST(try_strptime({t}, '%Y-%m-%d') AS DATE) END, {default})")


def _latest_sql(stage: str, key: str = "delivery_id") -> str:
    return (f"SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY {key} "
            f"ORDER BY entered_at DESC, edit_id DESC) AS rn FROM stage_edits "
            f"WHERE stage = '{stage}' AND {key} IS NOT NULL) WHERE rn = 1")


CONSULT_PATIENTS_SQL = f"""
WITH e AS ({_latest_sql('consultation')}),
a AS (SELECT * FROM e WHERE status = 'Consulted' AND delivery_id IN
      (SELECT id FROM deliveries WHERE booking_status = 'Booked' AND consultation_status IS NULL)),
bad AS (SELECT DISTINCT batch_id FROM a WHERE location IS NULL OR location = 'None')
SELECT delivery_id AS id, 'Consulted' AS consultation_status, {_day_sql()} AS consultation_date, location
FROM a WHERE batch_id NOT IN (SELECT batch_id FROM bad)
"""

RECEIVE_PACKAGES_SQL = f"""
WITH e AS ({_latest_sql('receipt')}),
a AS (SELECT * FROM e WHERE status = 'Received' AND delivery_id IN
      (SELECT id FROM deliveries WHERE cycle = 1 AND received_status IS DISTINCT FROM 'Received'
       AND transaction_type = 'Dispatch'))
SELECT delivery_id AS id, 'Received' AS received_status, {_day_sql()} AS received_date,
       '{STAFF}' AS received_by, comments AS received_comments, 'Receipt' AS transaction_type
FROM a
"""

COLLECT_PACKAGES_SQL = f"""
WITH e AS ({_latest_sql('collection')}),
a AS (SELECT * FROM e WHERE status IN ('Full', 'Partial') AND delivery_id IN
      (SELECT id FROM deliveries WHERE cycle = 1 AND received_status = 'Received'
       AND transaction_type = 'Receipt' AND collection_status IS DISTINCT FROM 'Full'
       AND collection_status IS DISTINCT FROM 'Partial')),
bad AS (SELECT DISTINCT batch_id FROM a WHERE mvc IS NULL OR mvc = 'None' OR comments IS NULL OR comments = 'None')
SELECT delivery_id AS id, status AS collection_status, {_day_sql()} AS collection_date,
       '{STAFF}' AS dispensed_by, mvc, comments AS collection_comments
FROM a WHERE batch_id NOT IN (SELECT batch_id FROM bad)
"""

TRANSFER_OUT_PACKAGES_SQL = f"""
WITH e AS ({_latest_sql('transfer_out')})
SELECT e.delivery_id AS id, 'Transferred' AS transfer_status, '{SITE}' AS transfer_from, e.transfer_to,
       '{STAFF}' AS transferred_by, coalesce(d.received_date, DATE '2025-12-31') AS transfer_date,
       e.comments AS transfer_comments, 'Transfer Out' AS transaction_type
FROM e JOIN deliveries d ON d.id = e.delivery_id
WHERE e.status = 'Transferred' AND d.cycle = 1 AND d.dispatched_status = 'Dispatched' AND d.location = '{SITE}'
"""

TRANSFER_IN_PACKAGES_SQL = f"""
WITH e AS ({_latest_sql('transfer_in')})
SELECT delivery_id AS id, '{SITE}' AS location, 'Received' AS received_status, {_day_sql()} AS received_date,
       '{STAFF}' AS received_by, comments AS transfer_comments, 'Transfer In' AS transaction_type
FROM e WHERE status = 'Received' AND delivery_id IN
  (SELECT id FROM deliveries WHERE cycle = 1 AND dispatched_status = 'Dispatched'
   AND transfer_to = '{SITE}' AND location IS DISTINCT FROM '{SITE}')
"""

DISPATCH_UPLOAD_SQL = f"""
WITH e AS ({_latest_sql('dispatch')})
SELECT delivery_id AS id, CASE WHEN status IS NULL OR status = 'None' THEN '' ELSE status END AS dispatched_status,
       {_day_sql()} AS dispatched_date, 'Warehouse' AS dispatched_by, 'Dispatch' AS transaction_type,
       delivery_id NOT IN (SELECT id FROM deliveries) AS inserted
FROM e
"""

CORRECT_MVC_CODES_SQL = f"""
WITH e AS ({_latest_sql('mvc_correction')}),
a AS (SELECT * FROM e WHERE coalesce(corrected, false) AND delivery_id IN (SELECT id FROM deliveries WHERE cycle = 1)),
bad AS (SELECT DISTINCT batch_id FROM a WHERE mvc IS NULL OR mvc = 'None')
SELECT delivery_id AS id, mvc, {_day_sql()} AS collection_date
FROM a WHERE batch_id NOT IN (SELECT batch_id FROM bad)
"""

AUDIT_MVC_CODES_SQL = """
WITH s AS (SELECT id, location, mvc FROM deliveries WHERE cycle = 1),
c AS (SELECT mvc, count(*) AS n FROM s GROUP BY mvc)
SELECT s.id, s.location, s.mvc,
       CASE WHEN c.n > 1 THEN 'Not Valid/Duplicate' WHEN length(s.mvc) = 13 THEN 'Valid' ELSE 'Not Valid' END AS mvc_check
FROM s JOIN c ON s.mvc IS NOT DISTINCT FROM c.mvc
"""

BOOK_PATIENTS_SQL = f"""
WITH e AS ({_latest_sql('booking', 'uhid')}),
r AS (SELECT uhid, arg_min(patient_name, roster_id) AS patient_name, arg_min(mobile, roster_id) AS mobile
      FROM roster GROUP BY uhid),
a AS (SELECT e.*, r.patient_name AS p_name, r.mobile AS p_mobile FROM e JOIN r ON e.uhid = r.uhid
      WHERE e.status = 'Booked'),
bad AS (SELECT DISTINCT batch_id FROM a WHERE doctor_name IS NULL OR doctor_name = 'None'),
h AS (SELECT patient_name, max(cycle) AS m FROM deliveries WHERE patient_name IS NOT NULL GROUP BY patient_name),
b AS (SELECT a.uhid, CAST(coalesce(h.m, 1) + 1 AS INTEGER) AS cycle, a.p_name AS patient_name,
             a.p_mobile AS mobile, a.doctor_name, 'Booked' AS booking_status, {_day_sql()} AS booking_date,
             'December' AS month_name, 2025 AS booking_year,
             a.p_name || 'December' || CAST(coalesce(h.m, 1) + 1 AS VARCHAR) AS title,
             '{STAFF}' AS booked_by, 'Booking' AS transaction_type
      FROM a LEFT JOIN h ON a.p_name = h.patient_name
      WHERE a.batch_id NOT IN (SELECT batch_id FROM bad)),
n AS (SELECT * FROM b WHERE NOT EXISTS (SELECT 1 FROM deliveries d WHERE d.uhid = b.uhid AND d.cycle = b.cycle))
SELECT n.*, (SELECT max(id) FROM deliveries) + row_number() OVER (ORDER BY uhid, cycle) AS id FROM n
"""
