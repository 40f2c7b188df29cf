"""Replay every stage edit, in entry order, against the deliveries it touches.

Edits of one delivery must apply in order (a receipt only counts once the package is
dispatched), but edits of different deliveries are independent. The replay
therefore gathers each delivery's edits, ordered by (entered_at, edit_id), and folds
them into its row in one pass.

A dispatch of a delivery id that is not stored yet inserts it, as an uploaded dispatch
line does; edits of that id before its first accepted dispatch have no row to change.

All deliveries, with the edits folded in, are written as a version of a state table together with
the number of edits per delivery it includes, so a stopped replay resumes from there and ends with
the same table. Wide rows are thus joined with the edits once, and what follows reads only the
columns it needs. The final deliveries table is the last version plus the rows appended by
accepted bookings.

Replay applies each edit as an Admin user: the staff name is the edit's
entered_by, the day is its entered date (else the day of entered_at), the site of
a transfer-in is the edit's location and of a transfer-out the package's own site.
If one of a batch's accepted-status edits of a stage lacks a required field, the batch's edits
of that stage are rejected together, as in the interactive stages; its other stages count."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from careflow.functions.columns import blank_missing, differs, is_missing, month_name, not_in, parse_day, utc_day
from careflow.operators.ordering import with_row_number
from careflow.operators.relational import where_key_in
from careflow.plans.workflow import booking_candidates, uploaded_deliveries
from careflow.session import fresh_folder
from careflow.sources.snapshots import load_state, publish, read_latest, store_state
from careflow.sources.tables import DELIVERIES_SCHEMA, load

COLLECTED = ["Full", "Partial"]
#: What the stages read of an edit.
EDIT_FIELDS = ["stage", "status", "entered_at", "entered_date", "entered_by", "location", "transfer_to", "mvc", "comments", "corrected"]


def stage_rules(delivery: Column, edit: Column) -> dict[str, tuple[Column, Column, dict[str, Column]]]:
    """Per stage: (queue predicate, accepted predicate, {column: new value})."""
    site_in = edit["location"]
    day = F.coalesce(parse_day(edit["entered_date"]), utc_day(edit["entered_at"]))
    return {
        "consultation": (
            (delivery["booking_status"] == "Booked") & delivery["consultation_status"].isNull(),
            edit["status"] == "Consulted",
            {"consultation_status": F.lit("Consulted"), "consultation_date": day, "location": edit["location"]}),
        "dispatch": (
            F.lit(True), F.lit(True),
            {"dispatched_status": blank_missing(edit["status"]), "dispatched_date": day,
             "dispatched_by": F.lit("Warehouse"), "transaction_type": F.lit("Dispatch")}),
        "receipt": (
            differs(delivery["received_status"], "Received") & (delivery["transaction_type"] == "Dispatch"),
            edit["status"] == "Received",
            {"received_status": F.lit("Received"), "received_date": day, "received_by": edit["entered_by"],
             "received_comments": edit["comments"], "transaction_type": F.lit("Receipt")}),
        "collection": (
            (delivery["received_status"] == "Received") & (delivery["transaction_type"] == "Receipt")
            & not_in(delivery["collection_status"], COLLECTED),
            edit["status"].isin(COLLECTED),
            {"collection_status": edit["status"], "collection_date": day, "dispensed_by": edit["entered_by"],
             "mvc": edit["mvc"], "collection_comments": edit["comments"]}),
        "transfer_out": (
            (delivery["dispatched_status"] == "Dispatched") & delivery["location"].isNotNull(),
            edit["status"] == "Transferred",
            {"transfer_status": F.lit("Transferred"), "transfer_from": delivery["location"],
             "transfer_to": edit["transfer_to"], "transferred_by": edit["entered_by"],
             "transfer_date": F.coalesce(delivery["received_date"], day), "transfer_comments": edit["comments"],
             "transaction_type": F.lit("Transfer Out")}),
        "transfer_in": (
            (delivery["dispatched_status"] == "Dispatched") & (delivery["transfer_to"] == site_in)
            & differs(delivery["location"], site_in),
            edit["status"] == "Received",
            {"location": site_in, "received_status": F.lit("Received"), "received_date": day,
             "received_by": edit["entered_by"], "transfer_comments": edit["comments"],
             "transaction_type": F.lit("Transfer In")}),
        "mvc_correction": (
            F.lit(True), F.coalesce(edit["corrected"], F.lit(False)),
            {"mvc": edit["mvc"], "collection_date": day}),
    }


REQUIRED = {"booking": ["doctor_name"], "consultation": ["location"], "collection": ["mvc", "comments"],
            "mvc_correction": ["mvc"]}


def rejected_batches(edits: DataFrame) -> DataFrame:
    """Batches and stages with an accepted-status edit lacking a required field."""
    accepted = {"booking": F.col("status") == "Booked", "consultation": F.col("status") == "Consulted",
                "collection": F.col("status").isin(COLLECTED),
                "mvc_correction": F.coalesce(F.col("corrected"), F.lit(False))}
    bad = F.lit(False)
    for stage, fields in REQUIRED.items():
        ok = accepted[stage]
        miss = is_missing(fields[0])
        for f in fields[1:]:
            miss = miss | is_missing(f)
        bad = bad | ((F.col("stage") == stage) & F.coalesce(ok, F.lit(False)) & miss)
    return edits.where(bad).select("batch_id", "stage").distinct()


def fold_edits(state: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply each delivery's ``edits`` to its row of ``state``, in the order of ``round``."""
    fields = state.schema.fields
    ordered = (edits.groupBy(F.col("delivery_id").alias("_id"))
               .agg(F.array_sort(F.collect_list(F.struct("round", *EDIT_FIELDS))).alias("_edits")))

    def apply(delivery: Column, edit: Column) -> Column:
        after = delivery
        for stage, (queued, accepted, sets) in stage_rules(delivery, edit).items():
            new = sets | {"modified_at": edit["entered_at"]}
            changed = F.struct(*[new.get(f.name, delivery[f.name]).cast(f.dataType).alias(f.name) for f in fields])
            after = F.when((edit["stage"] == stage) & queued & accepted, changed).otherwise(after)
        return after

    row = F.struct(*[F.col(f.name) for f in fields])
    return (state.join(ordered, state["id"] == ordered["_id"], "left")
            .select(F.when(F.col("_edits").isNull(), row).otherwise(F.aggregate("_edits", row, apply)).alias("_row"))
            .select("_row.*"))


def _ranked(edits: DataFrame, key: str) -> DataFrame:
    w = Window.partitionBy(key).orderBy("entered_at", "edit_id")
    return edits.withColumn("round", F.row_number().over(w))


def replay(spark: SparkSession, deliveries: DataFrame, edits: DataFrame, roster: DataFrame, state_root: str,
           stop_after: int | None = None) -> DataFrame | None:
    """Run (or resume) the replay. Returns the final deliveries, or None when stopped
    early after ``stop_after`` edits per delivery (used to exercise resumption)."""
    unique = edits.dropDuplicates(["edit_id"])
    bad = rejected_batches(unique).withColumn("rejected", F.lit(True))
    flagged = unique.join(bad, ["batch_id", "stage"], "left").withColumn("rejected", F.coalesce("rejected", F.lit(False)))
    staged = flagged.where((F.col("stage") != "booking") & F.col("delivery_id").isNotNull() & ~F.col("rejected"))
    place = F.struct("entered_at", "edit_id")
    dispatched = staged.where(F.col("stage") == "dispatch").groupBy("delivery_id").agg(F.min(place).alias("_first"))
    inserted = where_key_in(dispatched, deliveries, ["delivery_id"], ["id"], present=False)
    staged = staged.join(inserted, "delivery_id", "left").where(F.col("_first").isNull() | (place >= F.col("_first")))
    keyed = _ranked(staged.drop("_first"), "delivery_id").cache()
    rounds = keyed.agg(F.max("round")).collect()[0][0] or 0

    # The state names the last round included and the exact version written for it, so a stop
    # between writing a version and storing the state resumes from the version before.
    stored = load_state(spark, state_root)
    if stored:
        done, table = stored["round"], spark.read.schema(DELIVERIES_SCHEMA).parquet(stored["work_path"])
    else:
        new = uploaded_deliveries(inserted.select(F.col("delivery_id").alias("id"), F.col("_first.entered_at").alias("entered_at")))
        done, table = 0, deliveries.unionByName(new, allowMissingColumns=True)
    last = rounds if stop_after is None else min(stop_after, rounds)
    if last > done:
        work_path = publish(fold_edits(table, keyed.where(F.col("round").between(done + 1, last))), state_root + "/work")
        store_state(spark, state_root, {"round": last, "work_path": work_path})
        table = spark.read.schema(DELIVERIES_SCHEMA).parquet(work_path)
    if last < rounds:
        return None

    booked = replay_bookings(table, flagged.where(F.col("stage") == "booking"), roster)
    return table.unionByName(booked, allowMissingColumns=True)


def replay_bookings(deliveries: DataFrame, bookings: DataFrame, roster: DataFrame) -> DataFrame:
    """Every accepted booking edit appends a row; a patient's k-th accepted booking in
    entry order takes the k-th cycle after the history of its name."""
    first_roster = (roster.groupBy("uhid")
                    .agg(F.min_by(F.struct("patient_name", "mobile"), F.col("roster_id")).alias("_r"))
                    .select("uhid", "_r.patient_name", "_r.mobile"))
    ok = (bookings.where((F.col("status") == "Booked") & ~F.col("rejected") & F.col("uhid").isNotNull())
          .join(first_roster, "uhid"))
    history = booking_candidates(ok.select("uhid", "patient_name").distinct(), deliveries)
    nth = Window.partitionBy("patient_name").orderBy("entered_at", "edit_id")
    rows = (ok.join(history.select("uhid", "max_cycle"), "uhid")
            .withColumn("cycle", (F.coalesce("max_cycle", F.lit(1)) + F.row_number().over(nth)).cast("int")))
    day = F.coalesce(parse_day("entered_date"), utc_day("entered_at"))
    out = rows.select(
        "uhid", "cycle", "patient_name", "mobile", "doctor_name", F.lit("Booked").alias("booking_status"),
        day.alias("booking_date"), month_name(day).alias("month_name"), F.year(day).alias("booking_year"),
        F.concat("patient_name", month_name(day), F.col("cycle").cast("string")).alias("title"),
        F.col("entered_by").alias("booked_by"), F.lit("Booking").alias("transaction_type"),
        F.col("entered_at").alias("modified_at"))
    max_id = deliveries.agg(F.coalesce(F.max("id"), F.lit(0))).collect()[0][0]
    return with_row_number(out, ["uhid", "cycle"], "id", start=max_id + 1)


def run_replay_stage_edits(spark: SparkSession, root: str, state_root: str | None = None,
                           table_root: str | None = None) -> DataFrame:
    state_root = state_root or fresh_folder(spark, "replay-state")
    table_root = table_root or fresh_folder(spark, "replayed-deliveries")
    final = replay(spark, load(spark, root, "deliveries"), load(spark, root, "stage_edits"),
                   load(spark, root, "roster"), state_root)
    publish(final, table_root, partition_by=["cycle"])
    return read_latest(spark, table_root, DELIVERIES_SCHEMA)
