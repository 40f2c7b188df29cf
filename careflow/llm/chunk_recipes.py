"""Find documents with equal texts by comparing lists of chunk identifiers.

Texts are cut where their content says so, at sentence ends, so equal passages give equal
chunks wherever they stand. Every distinct chunk gets one identifier, and it is verified that no
two chunks share one. Two texts are then equal exactly if their ordered lists of identifiers
(their recipes) are. A long text moves at most once, in chunks and without those that its task
has already seen; all later steps handle recipes, about a fiftieth of its size."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from careflow.llm.staging import staged
from careflow.sources.tables import load

#: A chunk ends with the first sentence or line end after 512 characters, or after 4,096.
CHUNK = r"(?s).{512,4095}?[.!?\n]|.{1,4096}"


def chunks_of(text: Column) -> Column:
    """The chunks of ``text`` in order; put together they are the text."""
    return F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))


def _identifier(chunk: Column, seed: int) -> Column:
    return F.struct(F.xxhash64(F.lit(2 * seed), chunk).alias("a"), F.xxhash64(F.lit(2 * seed + 1), chunk).alias("b"))


def verified_seed(texts: DataFrame) -> int:
    """A seed that gives every distinct chunk of ``texts`` an identifier of its own."""
    distinct = texts.select(F.explode(chunks_of(F.col("text"))).alias("chunk")).distinct()
    return next(seed for seed in count() if distinct.groupBy(_identifier(F.col("chunk"), seed).alias("id")).count()
                .filter("count > 1").isEmpty())


def find_equal_texts(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): ``keep_id`` (the largest id with the same text),
    ``group_size`` (rows with that text), ``kept`` (whether this row stays), ``text_sha256`` and
    ``n_chunks``.

    Texts are compared byte by byte as they are; a null text equals an empty one. Of rows that
    repeat the largest id, one stays. A null id is less than any other. Further columns are
    ignored; no rows in, no rows out."""
    # Bytes that are no UTF-8 would all be read as the same character, so such texts are compared in hex.
    text = F.coalesce("text", F.lit(""))
    plain = F.is_valid_utf8(text)
    texts = docs.select("doc_id", F.sha2(text.cast("binary"), 256).alias("text_sha256"), plain.alias("plain"),
                        F.when(plain, text).otherwise(F.hex(text.cast("binary"))).alias("text"))
    seed = verified_seed(texts)
    recipes = staged(texts.select("doc_id", F.monotonically_increasing_id().alias("row"), "text_sha256", "plain",
                                  F.transform(chunks_of(F.col("text")), lambda c: _identifier(c, seed)).alias("recipe")),
                     "text-recipes")
    # Written first, so that the join can split the rows of a text with very many copies.
    groups = staged(recipes.groupBy("plain", "recipe").agg(F.max(F.struct("doc_id", "row")).alias("last"), F.count("*").alias("group_size")),
                    "equal-texts")
    return (recipes.join(groups, ["plain", "recipe"])
            .select("doc_id", F.col("last.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("last.row")).alias("kept"),
                    "text_sha256", F.size("recipe").alias("n_chunks")))


def run_find_equal_texts(spark: SparkSession, root: str) -> DataFrame:
    """Which documents repeat another one's text."""
    return find_equal_texts(load(spark, root, "documents"))
