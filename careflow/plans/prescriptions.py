"""Prescription figures and amendments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from careflow.operators.edits import merge_changes
from careflow.sources.tables import load


def prescription_item_counts(prescriptions: DataFrame) -> DataFrame:
    """Per item name as stored: lines, distinct patients and total quantity."""
    return (prescriptions.where(F.col("item_name").isNotNull()).groupBy("item_name")
            .agg(F.count("*").alias("lines"), F.count_distinct("uhid").alias("patients"),
                 F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("quantity")))


PRESCRIPTION_ITEM_COUNTS_SQL = """
SELECT item_name, count(*) AS lines, count(DISTINCT uhid) AS patients,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity
FROM prescriptions WHERE item_name IS NOT NULL GROUP BY item_name
"""


def run_prescription_item_counts(spark: SparkSession, root: str) -> DataFrame:
    return prescription_item_counts(load(spark, root, "prescriptions"))


def item_heavy_hitters(prescriptions: DataFrame, share: float = 0.01) -> DataFrame:
    """Items holding at least ``share`` of all lines with an item name.

    Counting is exact: a grouped count reduces each task's rows to one pair per item
    before the shuffle, which costs less than a sketch and its candidate pass, and
    the answer meets any approximate bound."""
    counts = prescriptions.where(F.col("item_name").isNotNull()).groupBy("item_name").agg(F.count("*").alias("lines"))
    total = counts.agg(F.sum("lines").alias("_n"))
    return (counts.crossJoin(F.broadcast(total)).where(F.col("lines") >= F.lit(share) * F.col("_n"))
            .select("item_name", "lines"))


def run_approx_item_heavy_hitters(spark: SparkSession, root: str) -> DataFrame:
    return item_heavy_hitters(load(spark, root, "prescriptions"))


def amend_prescriptions(lines: DataFrame, edits: DataFrame, drugs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply item and quantity changes to prescription lines, accepting only items on
    the drug list (exact names). ``edits`` holds line_id, item_name and quantity, one
    row per line. Returns (accepted changes, amended lines); unknown lines add nothing."""
    allowed = drugs.select(F.col("item_name").alias("_item")).distinct()
    accepted = (edits.join(allowed, edits["item_name"] == allowed["_item"], "left_semi")
                .join(lines.select("line_id"), "line_id", "left_semi")
                .select("line_id", "item_name", F.col("quantity").cast("int")))
    return accepted, merge_changes(lines, accepted, key="line_id")
