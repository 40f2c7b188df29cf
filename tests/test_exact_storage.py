"""Text survives CSV files unchanged, and edit streams read tables of several files."""

from careflow.plans.audit import split_by_centre
from careflow.plans.delivery_reports import export_csv
from careflow.sources.files import read_csv_folder
from careflow.sources.tables import load
from careflow.streaming import edit_streams as S
from tests.oracle import rows_of_spark

# Made up for the test: texts that CSV files easily damage.
ODD = [" outer blanks ", 'say "hi"', "back\\slash", 'ends with \\', "two\nlines", "a,b", "", None, "'", '""']


def test_odd_text_survives_export(spark, tmp_path):
    rows = spark.createDataFrame([(str(i), t) for i, t in enumerate(ODD)], "id string, note string")
    back = read_csv_folder(spark, export_csv(rows, str(tmp_path / "out")))
    assert rows_of_spark(back) == rows_of_spark(rows)


def test_odd_text_survives_split_by_centre(spark, tmp_path):
    audit = spark.createDataFrame([(f"question {i}\nmore", t) for i, t in enumerate(ODD)], "question string, hub string")
    back = split_by_centre(audit, str(tmp_path / "split"))
    assert {(r.question, r.answer) for r in back.collect()} == {(r.question, r.hub) for r in audit.collect()}


def test_stream_reads_a_table_of_several_files(spark, sf001, tmp_path):
    load(spark, sf001, "stage_edits").repartition(3).write.parquet(str(tmp_path / "stage_edits.parquet"))
    one, several = (rows_of_spark(S.run_stream_stage_status_counts(spark, r)) for r in (sf001, str(tmp_path)))
    assert one == several and one
