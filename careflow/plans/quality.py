"""Data quality, lookups and ingestion over the delivery store.

* queue sizes per site, prescription lines for the consultation queue, region and
  booker lookups;
* required-field audits, retried-insert detection and per-batch edit validation;
* incremental extraction with a stored checkpoint, and the ingestion of raw
  deliveries, stage edits and staff sign-ups into published tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from careflow.functions.columns import count_when, differs, is_missing, not_in, parse_day, title_case
from careflow.session import fresh_folder
from careflow.sources.snapshots import load_state, publish, read_latest, store_state
from careflow.sources.tables import DELIVERIES_SCHEMA, STAGE_EDITS_SCHEMA, load, table_path

COLLECTED = ["Full", "Partial"]


# ---------------------------------------------------------------- queues and lookups

def site_queue_sizes(deliveries: DataFrame, cycle: int = 1) -> DataFrame:
    """Rows waiting in the receipt, collection, transfer-out and transfer-in queues of
    each site in one cycle. Each row is seen once as held at its location and once as
    addressed to its transfer_to site (one explode, one aggregation)."""
    d = deliveries.where(F.col("cycle") == F.lit(cycle))
    roles = F.explode(F.array(F.struct(F.col("location").alias("site"), F.lit(True).alias("held")),
                              F.struct(F.col("transfer_to").alias("site"), F.lit(False).alias("held"))))
    x = d.select(roles.alias("r"), "location", "received_status", "transaction_type", "collection_status",
                 "dispatched_status").select("r.site", "r.held", "*").where(F.col("site").isNotNull())
    held, dispatched = F.col("held"), F.col("dispatched_status") == "Dispatched"
    sizes = x.groupBy("site").agg(
        count_when(held & differs("received_status", "Received")).alias("receipt"),
        count_when(held & (F.col("received_status") == "Received") & (F.col("transaction_type") == "Receipt")
                   & not_in("collection_status", COLLECTED)).alias("collection"),
        count_when(held & dispatched).alias("transfer_out"),
        count_when(~held & dispatched & differs("location", F.col("site"))).alias("transfer_in"))
    return sizes.where(F.col("receipt") + F.col("collection") + F.col("transfer_out") + F.col("transfer_in") > 0)


SITE_QUEUE_SIZES_SQL = """
WITH d AS (SELECT * FROM deliveries WHERE cycle = 1),
s AS (SELECT location AS site, TRUE AS held, location, received_status, transaction_type, collection_status,
             dispatched_status FROM d WHERE location IS NOT NULL
      UNION ALL
      SELECT transfer_to AS site, FALSE AS held, location, received_status, transaction_type, collection_status,
             dispatched_status FROM d WHERE transfer_to IS NOT NULL),
g AS (SELECT site,
        count(*) FILTER (WHERE held AND received_status IS DISTINCT FROM 'Received') AS receipt,
        count(*) FILTER (WHERE held AND received_status = 'Received' AND transaction_type = 'Receipt'
                         AND collection_status IS DISTINCT FROM 'Full' AND collection_status IS DISTINCT FROM 'Partial') AS collection,
        count(*) FILTER (WHERE held AND dispatched_status = 'Dispatched') AS transfer_out,
        count(*) FILTER (WHERE NOT held AND dispatched_status = 'Dispatched' AND location IS DISTINCT FROM site) AS transfer_in
      FROM s GROUP BY site)
SELECT * FROM g WHERE receipt + collection + transfer_out + transfer_in > 0
"""


def run_site_queue_sizes(spark: SparkSession, root: str, cycle: int = 1) -> DataFrame:
    return site_queue_sizes(load(spark, root, "deliveries"), cycle)


def prescription_lines_for_queue(prescriptions: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Prescription lines of patients (matched by exact name) waiting for consultation;
    a semi-join, so a line appears once however many queued deliveries match."""
    queued = (deliveries.where((F.col("booking_status") == "Booked") & F.col("consultation_status").isNull())
              .select("patient_name").distinct())
    return (prescriptions.join(queued, "patient_name", "left_semi")
            .select("line_id", "uhid", "patient_name", "item_name", "quantity"))


PRESCRIPTION_LINES_FOR_QUEUE_SQL = """
SELECT line_id, uhid, patient_name, item_name, quantity FROM prescriptions
WHERE patient_name IN (SELECT patient_name FROM deliveries
                       WHERE booking_status = 'Booked' AND consultation_status IS NULL)
"""


def run_prescription_lines_for_queue(spark: SparkSession, root: str) -> DataFrame:
    return prescription_lines_for_queue(load(spark, root, "prescriptions"), load(spark, root, "deliveries"))


def attach_region(deliveries: DataFrame, facilities: DataFrame, staff: DataFrame) -> DataFrame:
    """Each delivery with its site's region and the department of the staff sign-up
    named like its booker (earliest sign-up when several match)."""
    regions = facilities.select("location", "region_name")
    bookers = (staff.groupBy("staff_name")
               .agg(F.min_by("department", F.struct("signed_up_at", "staff_number")).alias("booker_department"))
               .withColumnRenamed("staff_name", "booked_by"))
    return (deliveries.select("id", "location", "booked_by")
            .join(regions, "location", "left").join(bookers, "booked_by", "left")
            .select("id", "location", "region_name", "booked_by", "booker_department"))


ATTACH_REGION_SQL = """
WITH b AS (SELECT staff_name, department FROM (
             SELECT *, row_number() OVER (PARTITION BY staff_name ORDER BY signed_up_at, staff_number) AS rn
             FROM staff) WHERE rn = 1)
SELECT d.id, d.location, f.region_name, d.booked_by, b.department AS booker_department
FROM deliveries d LEFT JOIN facilities f ON d.location = f.location
LEFT JOIN b ON d.booked_by = b.staff_name
"""


def run_attach_region(spark: SparkSession, root: str) -> DataFrame:
    return attach_region(load(spark, root, "deliveries"), load(spark, root, "facilities"), load(spark, root, "staff"))


# ---------------------------------------------------------------- audits

REQUIRED_AT_COLLECTION = ["uhid", "patient_name", "doctor_name", "location", "booking_date",
                          "collection_status", "mvc", "dispensed_by", "collection_comments"]


def incomplete_rows(deliveries: DataFrame, required: list[str] = REQUIRED_AT_COLLECTION) -> DataFrame:
    """Collected records whose required columns are null or the text 'None', with the
    failing column names in checking order ('' passes)."""
    checked = deliveries.where(F.col("collection_status").isin(COLLECTED))
    names = F.array_compact(F.array(*[F.when(is_missing(F.col(c).cast("string")), F.lit(c)) for c in required]))
    return checked.select("id", names.alias("failing")).where(F.size("failing") > 0)


def _incomplete_sql() -> str:
    cases = ", ".join(f"CASE WHEN {c} IS NULL OR CAST({c} AS VARCHAR) = 'None' THEN '{c}' END"
                      for c in REQUIRED_AT_COLLECTION)
    return (f"SELECT id, failing FROM (SELECT id, list_filter([{cases}], lambda x: x IS NOT NULL) AS failing "
            f"FROM deliveries WHERE collection_status IN ('Full', 'Partial')) WHERE len(failing) > 0")


INCOMPLETE_ROWS_SQL = _incomplete_sql()


def run_incomplete_rows(spark: SparkSession, root: str) -> DataFrame:
    return incomplete_rows(load(spark, root, "deliveries"))


def find_repeated_inserts(deliveries: DataFrame) -> DataFrame:
    """Groups of records equal in every column but id (nulls equal), as written by
    retried inserts: keep the smallest id, list the others.

    A 64-bit hash of the non-id columns is counted first, so only (hash, count)
    pairs cross the network for the whole table; the full rows of the few hashes
    seen twice are then grouped exactly, which also resolves hash collisions."""
    cols = [c for c in deliveries.columns if c != "id"]
    row_hash = F.xxhash64(F.array(*[F.col(c).isNull() for c in cols]), *[F.col(c) for c in cols])
    hashed = deliveries.withColumn("_h", row_hash)
    repeated_hashes = hashed.groupBy("_h").count().where(F.col("count") > 1).select("_h")
    candidates = hashed.join(repeated_hashes, "_h", "left_semi")
    groups = (candidates.groupBy(*cols)
              .agg(F.min("id").alias("keep_id"), F.sort_array(F.collect_list("id")).alias("_ids"),
                   F.count("*").alias("n"))
              .where(F.col("n") > 1))
    return groups.select("keep_id", F.slice("_ids", 2, F.size("_ids")).alias("repeat_ids"), "n")


def _repeated_sql() -> str:
    cols = [c.split()[0] for c in DELIVERIES_SCHEMA.split(", ") if not c.startswith("id ")]
    keys = ", ".join(cols)
    return (f"SELECT min(id) AS keep_id, list_sort(list(id))[2:] AS repeat_ids, count(*) AS n "
            f"FROM deliveries GROUP BY {keys} HAVING count(*) > 1")


FIND_REPEATED_INSERTS_SQL = _repeated_sql()


def run_find_repeated_inserts(spark: SparkSession, root: str) -> DataFrame:
    return find_repeated_inserts(load(spark, root, "deliveries"))


def batch_rules() -> dict:
    """Accepted status and required fields of the stages whose batches are validated."""
    return {
        "booking": (F.col("status") == "Booked", ["doctor_name"]),
        "consultation": (F.col("status") == "Consulted", ["location"]),
        "collection": (F.col("status").isin(COLLECTED), ["mvc", "comments"]),
        "mvc_correction": (F.coalesce(F.col("corrected"), F.lit(False)), ["mvc"]),
    }


def edit_batch_validation(edits: DataFrame) -> DataFrame:
    """Per (batch, stage): accepted edits, how many fail a required field, and whether
    the batch is rejected. One row per edit_id; one aggregation."""
    rules = batch_rules()
    u = edits.where(F.col("stage").isin(list(rules))).dropDuplicates(["edit_id"])
    accepted = F.lit(False)
    failing = F.lit(False)
    for stage, (ok, fields) in rules.items():
        is_stage = F.col("stage") == stage
        miss = is_missing(fields[0])
        for f in fields[1:]:
            miss = miss | is_missing(f)
        accepted = accepted | (is_stage & F.coalesce(ok, F.lit(False)))
        failing = failing | (is_stage & F.coalesce(ok, F.lit(False)) & miss)
    return (u.groupBy("batch_id", "stage")
            .agg(count_when(accepted).alias("accepted"), count_when(failing).alias("failing"))
            .where(F.col("accepted") > 0)
            .withColumn("rejected", F.col("failing") > 0))


EDIT_BATCH_VALIDATION_SQL = """
WITH u AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY edit_id) AS rn FROM stage_edits
                          WHERE stage IN ('booking', 'consultation', 'collection', 'mvc_correction')) WHERE rn = 1),
f AS (SELECT batch_id, stage,
        CASE stage WHEN 'booking' THEN status = 'Booked' WHEN 'consultation' THEN status = 'Consulted'
                   WHEN 'collection' THEN status IN ('Full', 'Partial') ELSE coalesce(corrected, false) END AS ok,
        CASE stage WHEN 'booking' THEN doctor_name IS NULL OR doctor_name = 'None'
                   WHEN 'consultation' THEN location IS NULL OR location = 'None'
                   WHEN 'collection' THEN mvc IS NULL OR mvc = 'None' OR comments IS NULL OR comments = 'None'
                   ELSE mvc IS NULL OR mvc = 'None' END AS miss
      FROM u)
SELECT batch_id, stage, count(*) FILTER (WHERE ok) AS accepted, count(*) FILTER (WHERE ok AND miss) AS failing,
       count(*) FILTER (WHERE ok AND miss) > 0 AS rejected
FROM f GROUP BY batch_id, stage HAVING count(*) FILTER (WHERE ok) > 0
"""


def run_edit_batch_validation(spark: SparkSession, root: str) -> DataFrame:
    return edit_batch_validation(load(spark, root, "stage_edits"))


# ---------------------------------------------------------------- incremental extract

def _as_micros(checkpoint) -> int | None:
    """A checkpoint given as an aware datetime (naive means UTC) or as microseconds."""
    import datetime as dt
    if checkpoint is None or isinstance(checkpoint, int):
        return checkpoint
    if checkpoint.tzinfo is None:
        checkpoint = checkpoint.replace(tzinfo=dt.timezone.utc)
    delta = checkpoint - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86400 + delta.seconds) * 1_000_000 + delta.microseconds


def changes_since(deliveries: DataFrame, checkpoint) -> DataFrame:
    """Records modified strictly after the checkpoint (a datetime, naive meaning UTC,
    or microseconds since the epoch; None means from the beginning). The comparison
    is with a constant, so the filter reaches the parquet scan."""
    micros = _as_micros(checkpoint)
    if micros is None:
        return deliveries
    return deliveries.where(F.col("modified_at") > F.timestamp_micros(F.lit(micros)))


def run_incremental_changes_since(spark: SparkSession, root: str, checkpoint=None,
                                  state_root: str | None = None, out_root: str | None = None) -> DataFrame:
    """Extract records changed after the stored checkpoint (or the given one when none
    is stored), publish them, and only then store the new checkpoint (the largest
    modified_at written). A run that stops before storing is repeated in full by the
    restart, so nothing is lost or returned twice across completed runs."""
    state_root = state_root or fresh_folder(spark, "changes-state")
    out_root = out_root or fresh_folder(spark, "changes")
    stored = load_state(spark, state_root)
    since = stored["checkpoint_micros"] if stored else _as_micros(checkpoint)
    extract = changes_since(load(spark, root, "deliveries"), since)
    path = publish(extract, out_root)
    written = spark.read.schema(DELIVERIES_SCHEMA).parquet(path)
    newest = written.agg(F.max(F.unix_micros("modified_at")).alias("m")).collect()[0]["m"]
    store_state(spark, state_root, {"checkpoint_micros": newest if newest is not None else since})
    return written.select("id", "uhid", "cycle", "transaction_type", "modified_at")


INCREMENTAL_CHANGES_SINCE_SQL = "SELECT id, uhid, cycle, transaction_type, modified_at FROM deliveries"


# ---------------------------------------------------------------- ingestion

def ingest_deliveries(spark: SparkSession, source_path: str, table_root: str, quarantine_root: str) -> DataFrame:
    """Read raw deliveries under the declared schema (no inference), quarantine rows
    without an id, and publish the rest as a new version partitioned by cycle. Values
    are kept exactly as delivered; a rerun publishes a replacing version."""
    raw = spark.read.schema(DELIVERIES_SCHEMA).parquet(source_path)
    publish(raw.where(F.col("id").isNull()), quarantine_root)
    publish(raw.where(F.col("id").isNotNull()), table_root, partition_by=["cycle"])
    return read_latest(spark, table_root, DELIVERIES_SCHEMA)


def run_ingest_deliveries(spark: SparkSession, root: str, table_root: str | None = None) -> DataFrame:
    table_root = table_root or fresh_folder(spark, "ingested-deliveries")
    out = ingest_deliveries(spark, table_path(root, "deliveries"), table_root, table_root + "_quarantine")
    return out.select("id", "title", "uhid", "patient_name", "location", "cycle", "collection_status", "mvc",
                      "modified_at")


INGEST_DELIVERIES_SQL = """
SELECT id, title, uhid, patient_name, location, cycle, collection_status, mvc, modified_at
FROM deliveries WHERE id IS NOT NULL
"""


def clean_stage_edits(edits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine): one row per edit_id; entry_date parsed from the typed text.
    Absent text (null, '', blanks, 'None') gives a null date; present text that is no
    valid date is quarantined with its raw text."""
    u = edits.dropDuplicates(["edit_id"])
    text = F.regexp_replace("entered_date", r"^\s+|\s+$", "")
    absent = F.col("entered_date").isNull() | (text == "") | (text == "None")
    parsed = parse_day("entered_date")
    staged = u.withColumn("entry_date", F.when(~absent, parsed)).withColumn("_bad", ~absent & parsed.isNull())
    clean = staged.where(~F.col("_bad")).select("edit_id", "stage", "delivery_id", "uhid", "status",
                                                "entry_date", "entered_at")
    quarantine = staged.where(F.col("_bad")).drop("_bad", "entry_date")
    return clean, quarantine


def run_ingest_stage_edits(spark: SparkSession, root: str, table_root: str | None = None) -> DataFrame:
    table_root = table_root or fresh_folder(spark, "stage-edits")
    raw = spark.read.schema(STAGE_EDITS_SCHEMA).parquet(table_path(root, "stage_edits"))
    clean, quarantine = clean_stage_edits(raw)
    publish(quarantine, table_root + "_quarantine")
    publish(clean, table_root, partition_by=["stage"])
    return read_latest(spark, table_root).select("edit_id", "stage", "delivery_id", "uhid", "status",
                                                 "entry_date", "entered_at")


def _ingest_edits_sql() -> str:
    from careflow.plans.workflow import _day_sql
    parsed = _day_sql("NULL")
    text = r"regexp_replace(entered_date, '^\s+|\s+$', '', 'g')"
    absent = f"(entered_date IS NULL OR {text} = '' OR {text} = 'None')"
    return f"""
WITH u AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY edit_id) AS rn FROM stage_edits) WHERE rn = 1)
SELECT edit_id, stage, delivery_id, uhid, status, CASE WHEN {absent} THEN NULL ELSE {parsed} END AS entry_date,
       entered_at
FROM u WHERE {absent} OR {parsed} IS NOT NULL
"""


INGEST_STAGE_EDITS_SQL = _ingest_edits_sql()


def register_staff(staff: DataFrame, facilities: DataFrame) -> DataFrame:
    """One row per staff number from its latest sign-up: name title-cased, location and
    department copied, region looked up from the facilities directory by exact site."""
    latest = (staff.groupBy("staff_number")
              .agg(F.max_by(F.struct("staff_name", "location", "department"),
                            F.struct("signed_up_at", "staff_name", "location")).alias("_s"))
              .select("staff_number", "_s.*"))
    regions = facilities.select("location", "region_name")
    return (latest.join(regions, "location", "left")
            .select("staff_number", title_case("staff_name").alias("staff_name"), "location", "department",
                    "region_name"))


REGISTER_STAFF_SQL = r"""
WITH l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY staff_number
             ORDER BY signed_up_at DESC, staff_name DESC, location DESC) AS rn FROM staff) WHERE rn = 1)
SELECT l.staff_number,
       array_to_string(list_transform(range(1, length(l.staff_name) + 1), lambda i:
         CASE WHEN regexp_matches(substr(l.staff_name, i, 1), '\p{L}')
                   AND (i = 1 OR NOT regexp_matches(substr(l.staff_name, i - 1, 1), '\p{L}'))
              THEN upper(substr(l.staff_name, i, 1)) ELSE lower(substr(l.staff_name, i, 1)) END), '') AS staff_name,
       l.location, l.department, f.region_name
FROM l LEFT JOIN facilities f ON l.location = f.location
"""


def run_register_staff(spark: SparkSession, root: str, table_root: str | None = None) -> DataFrame:
    """Build the staff directory and publish it as a table."""
    table_root = table_root or fresh_folder(spark, "staff-directory")
    publish(register_staff(load(spark, root, "staff"), load(spark, root, "facilities")), table_root)
    return read_latest(spark, table_root)


def stage_edit_lateness(edits: DataFrame, late_days: int = 7) -> DataFrame:
    """Per stage, over unique edits whose typed date parses: how many were entered at
    least ``late_days`` days after the date typed into them, their percent (whole,
    halves to even) and the longest delay in days."""
    from careflow.functions.columns import percent, utc_day
    u = edits.dropDuplicates(["edit_id"]).withColumn("_typed", parse_day("entered_date")).where(
        F.col("_typed").isNotNull())
    delay = F.datediff(utc_day("entered_at"), F.col("_typed"))
    return (u.groupBy("stage").agg(F.count("*").alias("dated_edits"),
                                   count_when(delay >= late_days).alias("late_edits"),
                                   F.max(delay).alias("max_delay_days"))
            .withColumn("late_pct", percent("late_edits", "dated_edits")))


def _lateness_sql() -> str:
    from careflow.plans.workflow import _day_sql
    typed = _day_sql("NULL")
    return f"""
WITH u AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY edit_id) AS rn FROM stage_edits) WHERE rn = 1),
d AS (SELECT stage, CAST(timezone('UTC', entered_at) AS DATE) - {typed} AS delay FROM u WHERE {typed} IS NOT NULL)
SELECT stage, count(*) AS dated_edits, count(*) FILTER (WHERE delay >= 7) AS late_edits, max(delay) AS max_delay_days,
       CAST(round_even(CAST(100 AS DOUBLE) * count(*) FILTER (WHERE delay >= 7) / count(*), 0) AS INTEGER) AS late_pct
FROM d GROUP BY stage
"""


STAGE_EDIT_LATENESS_SQL = _lateness_sql()


def run_stage_edit_lateness(spark: SparkSession, root: str) -> DataFrame:
    return stage_edit_lateness(load(spark, root, "stage_edits"))
