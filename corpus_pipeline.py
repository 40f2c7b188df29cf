"""Turn raw documents into packed training sequences.

Each stage takes what the one before it kept, written as Parquet, so a failed run loses one
stage at most."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from careflow.llm.decontamination import find_contamination
from careflow.llm.packing import default_tokenizer, pack_documents
from careflow.llm.quality_rules import KEEP_FROM, fit_rules, held_out, score_documents
from careflow.llm.secret_scan import find_secrets, redacted
from careflow.llm.similar_sets import link_similar
from careflow.llm.staging import staged
from careflow.sources.tables import load


def _with_whole_row(docs: DataFrame) -> DataFrame:
    """Id and text, and the whole row in one column, so that results clash with no column of it."""
    return docs.select("doc_id", "text", F.struct("*").alias("whole_row"))


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality rules reject. Each row is judged by its own text; a null
    text counts as an empty one."""
    model = fit_rules(docs, load(spark, root, "labels").filter(~held_out()))
    return score_documents(_with_whole_row(docs), model).filter(F.col("quality_score") >= KEEP_FROM).select("whole_row.*")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of similar texts. Texts without words
    are similar to nothing. Rows that repeat an id stay or go together."""
    others = link_similar(docs).filter("doc_id <> component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents of which benchmark passages are a twentieth or more. Texts without words
    stay. Rows that repeat an id stay or go together."""
    found = find_contamination(docs, load(spark, root, "benchmark")).filter("contaminated").select("doc_id")
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace every secret in the texts by a mark and count their characters anew. All rows stay,
    null texts as they are."""
    clean = find_secrets(_with_whole_row(docs)).withColumn("text", redacted(F.col("text"), F.col("secrets")))
    size = F.length("text").cast(docs.schema["n_chars"].dataType)
    return clean.select(F.col("whole_row").withField("text", F.col("text")).withField("n_chars", size).alias("row")).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences. A null or empty text is one
    end mark; rows that repeat an id are documents of their own."""
    return pack_documents(docs, default_tokenizer())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("keep good documents", keep_good),
    ("keep one of similar documents", keep_one_of_similar),
    ("drop benchmark passages", drop_contaminated),
    ("redact secrets", redact_secrets),
    ("pack sequences", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents in ``root``."""
    docs = load(spark, root, "documents")
    for _, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, root), "pipeline-documents")
    return STAGES[-1][1](spark, docs, root)
