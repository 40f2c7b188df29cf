"""Table loading. Every table lives as ``<root>/<name>.parquet``; the two tables
that arrive from outside (deliveries from the store, stage edits from the grid)
also have declared schemas so that ingestion and streaming never infer types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DELIVERIES_SCHEMA = ", ".join([
    "id bigint", "title string", "uhid string", "patient_name string", "mobile string",
    "location string", "booking_status string", "booking_date date", "booked_on date",
    "booked_by string", "doctor_name string", "consultation_status string",
    "consultation_date date", "dispatched_status string", "dispatched_date date",
    "dispatched_by string", "transfer_status string", "transfer_from string",
    "transfer_to string", "transfer_date date", "transferred_by string",
    "transfer_comments string", "received_status string", "received_date date",
    "received_by string", "received_comments string", "collection_status string",
    "collection_date date", "collection_comments string", "dispensed_by string",
    "mvc string", "transaction_type string", "cycle int", "month_name string",
    "booking_year int", "modified_at timestamp",
])

STAGE_EDITS_SCHEMA = ", ".join([
    "edit_id bigint", "batch_id bigint", "stage string", "delivery_id bigint",
    "uhid string", "status string", "entered_date string", "location string",
    "transfer_to string", "doctor_name string", "mvc string", "comments string",
    "corrected boolean", "entered_by string", "entered_at timestamp",
])

SCHEMAS = {"deliveries": DELIVERIES_SCHEMA, "stage_edits": STAGE_EDITS_SCHEMA}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table; declared schemas are applied where the table has one."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def read_records(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Ragged JSON records kept to the declared fields; fields a record lacks are null."""
    return spark.read.schema(schema).json(path)


def read_jdbc_table(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
                    lower: int | None = None, upper: int | None = None, partitions: int = 8,
                    properties: dict | None = None) -> DataFrame:
    """A whole table of a database, read in parallel ranges of a numeric column when
    one is given (each range is one task's query). Filters on the result are pushed to
    the database as WHERE clauses."""
    props = dict(properties or {})
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=props)
