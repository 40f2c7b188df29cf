import datetime as dt
import json
import os

from pyspark.sql import functions as F

from careflow.functions import columns as C
from careflow.operators.relational import attach_total, drop_repeated_columns
from careflow.sources.snapshots import append_new, read_latest
from careflow.sources.tables import read_jdbc_table, read_records


def test_month_helpers(spark):
    df = spark.createDataFrame([(dt.date(2024, 3, 31), "March"), (dt.date(2024, 1, 15), "Smarch")],
                               "d date, m string")
    got = df.select(C.previous_month("d").alias("p"), C.month_number("m").alias("n")).collect()
    assert [(r.p, r.n) for r in got] == [(dt.date(2024, 2, 29), 3), (dt.date(2023, 12, 15), None)]


def test_formats_and_numbers(spark):
    df = spark.createDataFrame([(12.5, 1234567.0, " 7 "), (13.5, 12.0, "unknown")], "p double, v double, t string")
    got = df.select(C.format_percent("p").alias("p"), C.format_thousands("v").alias("v"),
                    C.to_number("t").alias("t")).collect()
    assert [tuple(r) for r in got] == [("12%", "1,234,567", 7.0), ("14%", "12", None)]


def test_drop_repeated_columns(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int").toDF("a", "b", "a")
    out = drop_repeated_columns(df)
    assert out.columns == ["a", "b"] and tuple(out.collect()[0]) == (1, 2)


def test_attach_total(spark):
    df = spark.createDataFrame([(1, "x"), (2, "x"), (3, None)], "id int, t string")
    got = attach_total(df, F.count_distinct("t"), "distinct_t").collect()
    assert {r.distinct_t for r in got} == {1} and len(got) == 3


def test_ragged_records(spark, scratch_dir):
    path = os.path.join(scratch_dir, "records.json")
    with open(path, "w") as fh:
        for rec in [{"ID": 1, "Title": "a", "extra": 5}, {"ID": 2}]:
            fh.write(json.dumps(rec) + "\n")
    got = read_records(spark, path, "ID bigint, Title string, Status string").orderBy("ID").collect()
    assert [tuple(r) for r in got] == [(1, "a", None), (2, None, None)]


def test_append_is_idempotent(spark, scratch_dir):
    root = os.path.join(scratch_dir, "t")
    rows = spark.createDataFrame([("U1", 1, "a"), ("U2", 1, "b")], "uhid string, cycle int, v string")
    assert append_new(rows, root, ["uhid", "cycle"]) == 2
    more = spark.createDataFrame([("U1", 1, "a"), ("U1", 2, "c")], "uhid string, cycle int, v string")
    assert append_new(more, root, ["uhid", "cycle"]) == 1
    assert append_new(more, root, ["uhid", "cycle"]) == 0
    assert read_latest(spark, root).count() == 3


def test_jdbc_table_in_ranges(spark):
    url = "jdbc:derby:memory:careflow_test;create=true"
    src = spark.createDataFrame([(i, f"site {i % 3}") for i in range(1, 101)], "id int, location string")
    src.write.option("createTableColumnTypes", "location VARCHAR(32)").jdbc(
        url, "FACILITY_ROWS", mode="overwrite", properties={"driver": "org.apache.derby.jdbc.EmbeddedDriver"})
    df = read_jdbc_table(spark, url, "FACILITY_ROWS", "ID", 1, 100, 4,
                         {"driver": "org.apache.derby.jdbc.EmbeddedDriver"})
    assert df.rdd.getNumPartitions() == 4
    assert df.count() == 100
    assert df.where(F.col("LOCATION") == "site 1").count() == 34


def test_csv_folder_aligns_by_header_and_reads_gzip(spark, scratch_dir):
    import gzip
    from careflow.sources.files import consolidate_csv_folder, read_csv_folder
    folder = os.path.join(scratch_dir, "in")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.csv"), "w") as fh:
        fh.write("question,yes_site,no_site\nq1,Yes,No\n")
    with gzip.open(os.path.join(folder, "b.csv.gz"), "wt") as fh:
        fh.write("no_site,question\nNo ,q2\n")
    got = sorted(tuple(r[c] for c in ["question", "yes_site", "no_site"]) for r in read_csv_folder(spark, folder).collect())
    assert got == [("q1", "Yes", "No"), ("q2", None, "No ")]
    try:
        consolidate_csv_folder(spark, folder, os.path.join(folder, "out"))
        raise AssertionError("writing inside the input folder must be refused")
    except ValueError:
        pass


def test_only_changed_partitions_are_written(spark, scratch_dir):
    from careflow.sources.snapshots import publish, publish_partitions, read_latest
    rows = [(i, i % 3 if i % 10 else None, "old") for i in range(1, 60)]
    df = spark.createDataFrame(rows, "id bigint, cycle int, note string")
    source, root = os.path.join(scratch_dir, "flat"), os.path.join(scratch_dir, "t")
    df.write.parquet(source)

    def stored():
        return sorted(map(tuple, read_latest(spark, root).collect()), key=str)

    def change(where, note, replaced, source=None):
        new = spark.createDataFrame([(i, c, note) for i, c, _ in rows if where(c)] + [(100, 7, note)], df.schema)
        publish_partitions(new, root, "cycle", replaced, source)

    change(lambda c: c == 1, "one", [1], source)
    want = [(i, c, "one" if c == 1 else n) for i, c, n in rows] + [(100, 7, "one")]
    assert stored() == sorted(want, key=str)
    written = set(read_latest(spark, root).where("cycle = 1").inputFiles())
    first = read_latest(spark, root)

    change(lambda c: c is None, "none", [None])
    want = [(i, c, "none" if c is None else n) for i, c, n in want] + [(100, 7, "none")]
    assert stored() == sorted(want, key=str)
    # The files of cycle 1 are still the same ones, and the version before can still be read.
    assert {f for f in written if "cycle=1/" in f} == {f for f in read_latest(spark, root).inputFiles() if "cycle=1/" in f} != set()
    assert first.where("note = 'none'").count() == 0 and first.count() == 60

    # A table that was published whole goes on as a list of its parts.
    whole = os.path.join(scratch_dir, "whole")
    publish(df, whole, partition_by=["cycle"])
    publish_partitions(spark.createDataFrame([(1, 2, "new")], df.schema), whole, "cycle", [2])
    assert read_latest(spark, whole).where("cycle = 2").collect() == [(1, 2, "new")]
    assert read_latest(spark, whole).count() == 1 + sum(c != 2 for _, c, _ in rows)
