"""Structured Streaming over submitted stage edits.

Edits arrive as files in a folder (grid submissions and uploads). Every job drops
resubmitted copies with ``dropDuplicates("edit_id")`` -- a keyed state that sees a
copy wherever and however late it arrives -- and keeps no watermark, because no edit
may be dropped for lateness. On a cluster, set the RocksDB state store provider so
this state lives on local disk and is checkpointed incrementally.

Sinks go through ``foreachBatch`` and ``publish_batch``: each micro-batch writes the
version named by its batch id once, and the checkpoint location records offsets and
state, so a restarted query neither loses nor double-counts edits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from careflow.functions.columns import parse_day, utc_day
from careflow.operators.edits import merge_changes
from careflow.session import fresh_folder
from careflow.sources.snapshots import latest_path, publish_batch, read_latest
from careflow.sources.tables import STAGE_EDITS_SCHEMA, load, table_path

COLLECTED = ["Full", "Partial"]


def edit_stream(spark: SparkSession, folder: str, glob: str = "*.parquet",
                files_per_trigger: int | None = None) -> DataFrame:
    """Stage edits read as a stream of parquet files under the declared schema."""
    reader = spark.readStream.schema(STAGE_EDITS_SCHEMA).option("pathGlobFilter", glob)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def stored_edits(spark: SparkSession, root: str) -> DataFrame:
    """The stage edit table as a stream, whether it is one file or a folder of part files.

    Spark takes a plain path for a folder; as a pattern (with its last letter in brackets) the
    same path may also name a file."""
    path = table_path(root, "stage_edits")
    return edit_stream(spark, f"{path[:-1]}[{path[-1]}]")


def stage_status_counts(edits: DataFrame) -> DataFrame:
    """Running distinct edits and latest entry time per (stage, status)."""
    unique = edits.dropDuplicates(["edit_id"])
    return unique.groupBy("stage", "status").agg(F.count("*").alias("edits"),
                                                 F.max("entered_at").alias("last_entered_at"))


def daily_edit_counts(edits: DataFrame) -> DataFrame:
    """Running distinct edits per (UTC day of entry, stage); late rows count in their day."""
    unique = edits.dropDuplicates(["edit_id"])
    return unique.groupBy(utc_day("entered_at").alias("day"), "stage").agg(F.count("*").alias("edits"))


def run_to_table(result: DataFrame, out_root: str, checkpoint: str, mode: str = "complete",
                 available_now: bool = True):
    """Drive a streaming result into versioned snapshots of ``out_root``."""
    writer = (result.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, batch_id: publish_batch(df, out_root, batch_id)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _run_counts(spark: SparkSession, root: str, build, out_root: str | None, checkpoint: str | None) -> DataFrame:
    out_root = out_root or fresh_folder(spark, "edit-counts")
    checkpoint = checkpoint or fresh_folder(spark, "edit-counts-checkpoint")
    query = run_to_table(build(stored_edits(spark, root)), out_root, checkpoint)
    query.awaitTermination()
    return read_latest(spark, out_root)


def run_stream_stage_status_counts(spark: SparkSession, root: str, out_root: str | None = None,
                                   checkpoint: str | None = None) -> DataFrame:
    return _run_counts(spark, root, stage_status_counts, out_root, checkpoint)


def run_stream_daily_edit_counts(spark: SparkSession, root: str, out_root: str | None = None,
                                 checkpoint: str | None = None) -> DataFrame:
    return _run_counts(spark, root, daily_edit_counts, out_root, checkpoint)


STREAM_STAGE_STATUS_COUNTS_SQL = """
SELECT stage, status, count(DISTINCT edit_id) AS edits, max(entered_at) AS last_entered_at
FROM stage_edits GROUP BY stage, status
"""

STREAM_DAILY_EDIT_COUNTS_SQL = """
SELECT CAST(timezone('UTC', entered_at) AS DATE) AS day, stage, count(DISTINCT edit_id) AS edits
FROM stage_edits GROUP BY ALL
"""


# ---------------------------------------------------------------- collection upserts

OVERLAY_SCHEMA = ("delivery_id bigint, edit_id bigint, entered_at timestamp, collection_status string, "
                  "collection_date date, dispensed_by string, mvc string, collection_comments string")


def _collection_rows(edits: DataFrame) -> DataFrame:
    c = edits.where((F.col("stage") == "collection") & F.col("delivery_id").isNotNull()
                    & F.col("status").isin(COLLECTED))
    return c.select("delivery_id", "edit_id", "entered_at", F.col("status").alias("collection_status"),
                    F.coalesce(parse_day("entered_date"), utc_day("entered_at")).alias("collection_date"),
                    F.col("entered_by").alias("dispensed_by"), "mvc",
                    F.col("comments").alias("collection_comments"))


def latest_per_delivery(rows: DataFrame) -> DataFrame:
    cols = [c for c in rows.columns if c != "delivery_id"]
    return (rows.groupBy("delivery_id").agg(F.max_by(F.struct(*cols), F.struct("entered_at", "edit_id")).alias("_r"))
            .select("delivery_id", *[F.col(f"_r.{c}").alias(c) for c in cols]))


def apply_collection_batch(batch: DataFrame, overlay_root: str, batch_id: int) -> None:
    """Upsert one micro-batch into the collection overlay: the latest accepted
    collection edit per delivery over everything seen so far. The overlay holds one
    row per collected delivery, so each batch rewrites only that, not the deliveries."""
    spark = batch.sparkSession
    fresh = _collection_rows(batch)
    if latest_path(spark, overlay_root) is not None:
        fresh = read_latest(spark, overlay_root, OVERLAY_SCHEMA).unionByName(fresh)
    publish_batch(latest_per_delivery(fresh), overlay_root, batch_id)


def deliveries_with_collections(deliveries: DataFrame, overlay: DataFrame) -> DataFrame:
    """Deliveries with the overlay merged in (unknown ids inserted): merge on read."""
    changes = overlay.select(F.col("delivery_id").alias("id"), "collection_status", "collection_date",
                             "dispensed_by", "mvc", "collection_comments")
    return merge_changes(deliveries, changes, "id", insert=True)


def run_stream_apply_collections(spark: SparkSession, root: str, overlay_root: str | None = None,
                                 checkpoint: str | None = None) -> DataFrame:
    """Apply every collection edit in the stream to deliveries; returns the upserted
    delivery rows (id and collection columns) as the merged table shows them."""
    overlay_root = overlay_root or fresh_folder(spark, "collection-overlay")
    checkpoint = checkpoint or fresh_folder(spark, "collection-checkpoint")
    edits = stored_edits(spark, root).dropDuplicates(["edit_id"])
    query = (edits.writeStream.option("checkpointLocation", checkpoint)
             .foreachBatch(lambda df, batch_id: apply_collection_batch(df, overlay_root, batch_id))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    overlay = read_latest(spark, overlay_root, OVERLAY_SCHEMA)
    merged = deliveries_with_collections(load(spark, root, "deliveries"), overlay)
    return merged.join(overlay.select(F.col("delivery_id").alias("id")), "id", "left_semi").select(
        "id", "collection_status", "collection_date", "dispensed_by", "mvc", "collection_comments")
