"""Immutable, versioned table snapshots and small stored checkpoints.

A table is a folder of versions ``v-00000001``, ``v-00000002``, ... Publishing writes
the next version with Spark's commit protocol (``_SUCCESS`` marks a complete
version); readers take the highest complete version. A rerun therefore replaces the
visible table without appending to it, and nothing is ever deleted: old versions
stay readable until an operator prunes them.

A version written by ``publish_partitions`` is only a list: it names, for every value of the
partition column, the folders that hold its rows. Values that a change does not touch keep
their folders, so the work of a change grows with the partitions it touches, not with the
table."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p, jvm


def _version_of(name: str) -> int | None:
    """Version number of a folder named ``v-<n>`` or ``v-<n>-<attempt>``."""
    if not name.startswith("v-"):
        return None
    digits = name[2:].split("-", 1)[0]
    return int(digits) if digits.isdigit() else None


def _complete(spark: SparkSession, table_root: str) -> list[tuple[int, str]]:
    """(version, folder name) of every complete version, oldest first."""
    fs, root, jvm = _fs(spark, table_root)
    if not fs.exists(root):
        return []
    found = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        v = _version_of(name)
        if v is not None and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found.append((v, name))
    return sorted(found)


def _versions(spark: SparkSession, table_root: str) -> list[int]:
    return [v for v, _ in _complete(spark, table_root)]


def _all_versions(spark: SparkSession, table_root: str) -> list[int]:
    fs, root, _ = _fs(spark, table_root)
    if not fs.exists(root):
        return []
    return sorted(v for v in (_version_of(s.getPath().getName()) for s in fs.listStatus(root)) if v is not None)


def snapshot_versions(spark: SparkSession, table_root: str) -> list[int]:
    """Numbers of the complete versions of a table, oldest first."""
    return _versions(spark, table_root)


def next_version(spark: SparkSession, table_root: str) -> int:
    """The number the next ``publish`` to this table will use."""
    existing = _all_versions(spark, table_root)
    return (existing[-1] if existing else 0) + 1


def publish(df: DataFrame, table_root: str, partition_by: list[str] | None = None,
            fmt: str = "parquet", options: dict | None = None) -> str:
    """Write ``df`` as the next version of the table and return its folder."""
    spark = df.sparkSession
    version = next_version(spark, table_root)
    path = f"{table_root.rstrip('/')}/v-{version:08d}"
    if partition_by:
        # Group rows by the partition columns before writing, so each task writes few
        # partition folders (not every task into every folder); adaptive execution splits
        # a hot partition value across tasks and merges small ones.
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("errorifexists").format(fmt)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def publish_batch(df: DataFrame, table_root: str, batch_id: int, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as version ``batch_id + 1`` unless that version is already complete.

    Streaming sinks call this from ``foreachBatch``: a micro-batch replayed after a
    failure finds its version complete and writes nothing, so each batch lands exactly
    once. An attempt that died half-way left an incomplete folder; the retry writes a
    new attempt folder beside it, and readers only see complete ones."""
    spark = df.sparkSession
    version = batch_id + 1
    for v, name in _complete(spark, table_root):
        if v == version:
            return f"{table_root.rstrip('/')}/{name}"
    path = f"{table_root.rstrip('/')}/v-{version:08d}-{uuid.uuid4().hex[:8]}"
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def latest_path(spark: SparkSession, table_root: str) -> str | None:
    complete = _complete(spark, table_root)
    return f"{table_root.rstrip('/')}/{complete[-1][1]}" if complete else None


def read_latest(spark: SparkSession, table_root: str, schema: str | None = None) -> DataFrame:
    path = latest_path(spark, table_root)
    if path is None:
        raise FileNotFoundError(f"no published version under {table_root}")
    parts = _parts(spark, path)
    if parts:
        return _read_parts(spark, table_root, parts)
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    return reader.parquet(path)


_NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


def has_value_in(column: str, values: list) -> Column:
    """Whether ``column`` holds one of ``values``, which may include null."""
    known = [v for v in values if v is not None]
    found = F.col(column).isin(known) if known else F.lit(False)
    return F.coalesce(found, F.lit(None in values))


def _parts(spark: SparkSession, version_path: str) -> dict | None:
    """The list of folders of a version written by ``publish_partitions``, else None."""
    fs, path, jvm = _fs(spark, version_path)
    return _read_json(spark, version_path) if fs.exists(jvm.org.apache.hadoop.fs.Path(path, "state.json")) else None


def _read_parts(spark: SparkSession, table_root: str, parts: dict) -> DataFrame:
    schema = StructType.fromJson(parts["schema"])
    names, column, data = schema.fieldNames(), parts["column"], f"{table_root.rstrip('/')}/data"
    folders = [f"{data}/{value}/write={w}" for value, writes in parts["folders"].items() for w in writes]
    frames = []
    if parts["source"]:
        frames.append(spark.read.schema(schema).parquet(parts["source"]).where(~has_value_in(column, parts["replaced"])).select(*names))
    if folders:
        frames.append(spark.read.schema(StructType(schema.fields).add("write", "string")).option("basePath", data)
                      .parquet(*folders).select(*names))
    if not frames:
        return spark.createDataFrame([], schema)
    return frames[0] if len(frames) == 1 else frames[0].unionByName(frames[1])


def publish_partitions(rows: DataFrame, table_root: str, column: str, replaced: list, source: str | None = None) -> None:
    """Publish a version in which ``rows`` take the place of all rows whose ``column`` (of whole
    numbers) has one of the values ``replaced``; rows of other values are added to what is there.

    Only ``rows`` are written. Before the table's first version, everything else stays in the
    Parquet table ``source``, which must then be kept like the table's own files. Readers see the
    version once its list is complete; the files of a write that was stopped are in no list."""
    spark = rows.sparkSession
    before = latest_path(spark, table_root)
    parts = (_parts(spark, before) if before else None) or {
        "column": column, "schema": rows.schema.jsonValue(), "source": before or source, "replaced": [], "folders": {}}
    write, data = uuid.uuid4().hex[:12], f"{table_root.rstrip('/')}/data"
    (rows.withColumn("write", F.lit(write)).hint("rebalance", column)
     .write.mode("append").partitionBy(column, "write").parquet(data))
    folders = {value: writes for value, writes in parts["folders"].items()
               if value not in {f"{column}={_NO_VALUE if v is None else v}" for v in replaced}}
    fs, found, _ = _fs(spark, f"{data}/{column}=*/write={write}")
    for status in fs.globStatus(found) or []:
        folders.setdefault(status.getPath().getParent().getName(), []).append(write)
    taken = parts["replaced"] + [v for v in replaced if v not in parts["replaced"]]
    store_state(spark, table_root, parts | {"folders": folders, "replaced": taken})


def store_state(spark: SparkSession, state_root: str, state: dict) -> None:
    """Store a small job state (a checkpoint value) as the next version; the write is
    one tiny JSON file, committed like any other version."""
    fs, root, jvm = _fs(spark, state_root)
    existing = _all_versions(spark, state_root)
    version = (existing[-1] if existing else 0) + 1
    folder = jvm.org.apache.hadoop.fs.Path(root, f"v-{version:08d}")
    fs.mkdirs(folder)
    out = fs.create(jvm.org.apache.hadoop.fs.Path(folder, "state.json"), False)
    out.write(bytearray(json.dumps(state).encode("utf-8")))
    out.close()
    fs.create(jvm.org.apache.hadoop.fs.Path(folder, "_SUCCESS"), False).close()


def load_state(spark: SparkSession, state_root: str) -> dict | None:
    path = latest_path(spark, state_root)
    return _read_json(spark, path) if path else None


def _read_json(spark: SparkSession, version_path: str) -> dict:
    fs, path, jvm = _fs(spark, version_path)
    stream = fs.open(jvm.org.apache.hadoop.fs.Path(path, "state.json"))
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    text = reader.readLine()
    reader.close()
    return json.loads(text)


def append_new(df: DataFrame, table_root: str, key: list[str], partition_by: list[str] | None = None) -> int:
    """Publish the table with the rows of ``df`` whose key is not stored yet; returns how
    many were added. Replaying the same rows adds none (a retried insert cannot
    duplicate them)."""
    spark = df.sparkSession
    if latest_path(spark, table_root) is None:
        fresh = df.dropDuplicates(key)
        current = None
    else:
        current = read_latest(spark, table_root)
        fresh = df.dropDuplicates(key).join(current.select(*key), key, "left_anti")
    fresh = fresh.cache()
    added = fresh.count()
    if added or current is None:
        publish(fresh if current is None else current.unionByName(fresh), table_root, partition_by)
    return added
