"""The audit checklist: one row per question with one answer column per centre."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from careflow.session import fresh_folder
from careflow.sources.files import EXACT_CSV, READ_EXACT_CSV
from careflow.sources.tables import load


def centre_columns(audit: DataFrame, id_col: str = "question") -> list[str]:
    return [c for c in audit.columns if c != id_col]


def unpivot_audit(audit: DataFrame, id_col: str = "question") -> DataFrame:
    """One row per (question, centre column); nulls kept, answers unchanged."""
    return audit.unpivot([id_col], centre_columns(audit, id_col), "location", "answer")


# The twelve centre columns of the checklist table, in table order.
CENTRES = ["marendi_hub", "olvaro", "kesimbe", "tarunga", "velmora", "insaka", "pirelo", "nadunde", "soraveni",
           "kiloma_west", "kiloma_east", "bantuvo"]
UNPIVOT_AUDIT_SQL = ("SELECT question, location, answer FROM audit UNPIVOT INCLUDE NULLS (answer FOR location IN ("
                     + ", ".join(CENTRES) + "))")


def run_unpivot_audit(spark: SparkSession, root: str) -> DataFrame:
    return unpivot_audit(load(spark, root, "audit"))


def answer_counts(audit: DataFrame) -> DataFrame:
    """Per centre: yes, no and n/a answers (trimmed, any case) and everything else."""
    long = unpivot_audit(audit)
    a = F.lower(F.trim(F.col("answer")))
    return (long.groupBy("location")
            .agg(F.count_if(a == "yes").alias("yes"), F.count_if(a == "no").alias("no"),
                 F.count_if(a == "n/a").alias("na"), F.count("*").alias("_all"))
            .select("location", "yes", "no", "na", (F.col("_all") - F.col("yes") - F.col("no") - F.col("na"))
                    .alias("missing")))


AUDIT_ANSWER_COUNTS_SQL = f"""
WITH l AS ({UNPIVOT_AUDIT_SQL})
SELECT location, count(*) FILTER (WHERE lower(trim(answer)) = 'yes') AS yes,
       count(*) FILTER (WHERE lower(trim(answer)) = 'no') AS no,
       count(*) FILTER (WHERE lower(trim(answer)) = 'n/a') AS na,
       count(*) - count(*) FILTER (WHERE lower(trim(answer)) IN ('yes', 'no', 'n/a')) AS missing
FROM l GROUP BY location
"""


def run_audit_answer_counts(spark: SparkSession, root: str) -> DataFrame:
    return answer_counts(load(spark, root, "audit"))


def split_by_centre(audit: DataFrame, out_path: str) -> DataFrame:
    """Write one headered CSV partition per centre (``location=<name>``) and return the
    written rows read back. Rows are rebalanced by centre before writing: each task
    writes few centre folders, and adaptive execution splits a centre holding most
    answers across several tasks instead of funnelling it into one."""
    spark = audit.sparkSession
    long = unpivot_audit(audit).hint("rebalance", "location")
    long.write.options(**EXACT_CSV).partitionBy("location").mode("errorifexists").csv(out_path)
    back = spark.read.options(**READ_EXACT_CSV).schema("question string, answer string, location string").csv(out_path)
    return back.select("question", "location", "answer")


def run_split_audit_by_centre(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    return split_by_centre(load(spark, root, "audit"), out_path or fresh_folder(spark, "audit-by-centre"))
