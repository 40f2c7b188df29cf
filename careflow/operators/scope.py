"""Row scoping by cycle and by the user's department and site.

Two policies exist. Reports restrict only the Pharmacy department to its own site;
work queues restrict everyone except Admin. The cycle filter is an equality on the
partition column of the published deliveries table, so it prunes partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def scope_report(df: DataFrame, cycle: int | None, department: str | None,
                 site: str | None) -> DataFrame:
    """Report scope: one cycle (all when None); Pharmacy sees only its site."""
    if cycle is not None:
        df = df.where(F.col("cycle") == F.lit(cycle))
    if department == "Pharmacy":
        df = df.where(F.col("location") == F.lit(site))
    return df


def scope_queue(df: DataFrame, cycle: int | None, department: str | None,
                site: str | None) -> DataFrame:
    """Queue scope: one cycle; every department except Admin sees only its site."""
    if cycle is not None:
        df = df.where(F.col("cycle") == F.lit(cycle))
    if department != "Admin":
        df = df.where(F.col("location") == F.lit(site))
    return df
