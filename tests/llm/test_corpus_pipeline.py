"""Every stage of the pipeline on odd rows: nulls, repeated rows, and columns named like results."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

corpus_pipeline = pytest.importorskip("corpus_pipeline")
STAGES = dict(corpus_pipeline.STAGES)
SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, secrets string, quality_score string, "
          "contaminated string, component_id string, words string, length string, sequence_id string")


def made_up(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("aeioubcdrst", k=rng.randint(2, 8))) for _ in range(words))


BENCHMARK = made_up(1, 40)
# The password is made up for the test.
TEXTS = [made_up(2, 80), made_up(2, 80) + " more", made_up(3, 50), BENCHMARK, "password = hunter2hunter2 and so on", None, "", " \n"]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([("b1", BENCHMARK)], "item_id string, text string").write.parquet(folder + "/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(folder + "/labels.parquet")
    return folder


def documents(spark, texts):
    rows = [(i, t, "en", None, len(t) if t else None, *["clash"] * 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[:1] + rows[5:6], SCHEMA)


def kept(spark, root, name, docs):
    out = STAGES[name](spark, docs, root)
    assert out.schema.simpleString() == docs.schema.simpleString()
    assert {tuple(r)[5:] for r in out.collect()} <= {("clash",) * 7}
    return sorted(r.doc_id for r in out.collect())


def test_filtering_stages(spark, root):
    docs = documents(spark, TEXTS)
    assert kept(spark, root, "keep one of similar documents", docs) == [0, 0, 2, 3, 4, 5, 5, 6, 7]
    assert kept(spark, root, "drop benchmark passages", docs) == [0, 0, 1, 2, 4, 5, 5, 6, 7]
    assert kept(spark, root, "redact secrets", docs) == [0, 0, 1, 2, 3, 4, 5, 5, 6, 7]
    # Without labels every score is one half, so the stage keeps all rows or none.
    assert len(kept(spark, root, "keep good documents", docs)) in (0, 10)


def test_redacted_rows(spark, root):
    rows = {r.doc_id: r for r in STAGES["redact secrets"](spark, documents(spark, TEXTS), root).collect()}
    assert "hunter2" not in rows[4].text and rows[4].text.endswith(" and so on") and rows[4].n_chars == len(rows[4].text)
    assert rows[5].text is None and rows[2].text == TEXTS[2]


def test_packed_rows(spark, root):
    packed = STAGES["pack sequences"](spark, documents(spark, TEXTS), root)
    per_doc = {r.doc_id: r.n for r in packed.groupBy("doc_id").agg(F.count("*").alias("n")).collect()}
    assert per_doc == {i: 2 if i in (0, 5) else 1 for i in range(len(TEXTS))}


def test_quality_stage_drops_what_it_learned_to_reject(spark, tmp_path):
    good = [made_up(i, 60).capitalize() + "." for i in range(10, 70)]
    bad = ["!!! $$$ 0101 " * 20 + str(i) for i in range(60)]
    docs = documents(spark, good + bad)
    labels = [(i, int(i < 60), 0) for i in range(120)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    assert set(kept(spark, str(tmp_path), "keep good documents", docs)) == set(range(60))


def test_no_documents(spark, root):
    docs = documents(spark, TEXTS).limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, root).collect() == [], name
