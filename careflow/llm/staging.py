"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from careflow.session import fresh_folder


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet under the cluster's shared folder and read it back.

    This cuts the lineage: a lost executor costs the tasks it was running, not the steps
    before, and a step that several later ones use is computed once."""
    path = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
