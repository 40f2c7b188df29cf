"""Equal texts by chunk recipes, compared with a plain dictionary of texts."""

from __future__ import annotations

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from careflow.llm.chunk_recipes import chunks_of, find_equal_texts

# Made-up texts: long ones that differ in one character, empty ones, one without any sentence end.
LONG = "Wind turns the old mill. " * 900
TEXTS = [LONG, LONG, LONG[:-3] + "k. ", "x" + LONG, "", None, "", "a" * 9000, "a" * 9000, "a" * 8999, "Ü\U0001F600.\n" * 700,
         "Ü\U0001F600.\n" * 700, " ", "short.", "Short.", "short."]


def rows(spark, data):
    return spark.createDataFrame(data, "doc_id long, text string, keep_id string")


def test_equal_texts_match_a_dictionary(spark):
    data = [(i * 7 % 100, t, "clash") for i, t in enumerate(TEXTS)]
    groups = defaultdict(list)
    for i, t, _ in data:
        groups[t or ""].append(i)
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in find_equal_texts(rows(spark, data)).collect()}
    assert got == {i: (max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}


def test_chunks_restore_the_text(spark):
    docs = rows(spark, [(i, t, None) for i, t in enumerate(TEXTS)])
    for r in docs.select("text", chunks_of(F.col("text")).alias("chunks")).filter("text is not null").collect():
        assert "".join(r.chunks) == r.text
        assert all(len(c) <= 4096 for c in r.chunks)


def test_one_of_repeated_rows_stays(spark):
    got = find_equal_texts(rows(spark, [(5, "a", None)] * 3 + [(None, "a", None), (None, "b", None)])).collect()
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.kept) for r in got) == [
        ("5", "5", 4, False), ("5", "5", 4, False), ("5", "5", 4, True), ("None", "5", 4, False), ("None", "None", 1, True)]


def test_bytes_that_are_no_text_differ(spark):
    docs = spark.sql("SELECT * FROM VALUES (1, X'C3'), (2, X'C4'), (3, X'C3'), (4, CAST('C3' AS BINARY)) AS t(doc_id, b)")
    got = find_equal_texts(docs.select("doc_id", F.col("b").cast("string").alias("text")))
    assert sorted((r.doc_id, r.keep_id) for r in got.collect()) == [(1, 3), (2, 2), (3, 3), (4, 4)]


def test_no_rows(spark):
    assert find_equal_texts(rows(spark, [])).collect() == []
