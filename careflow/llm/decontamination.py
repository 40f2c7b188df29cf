"""Find passages of benchmark items in training documents by winnowing.

Every window of 13 item words is looked up by one fingerprint, the smallest 3-word hash in it.
Documents keep the smallest hash of each such window too, so a shared window always shares its
fingerprint. Items of fewer words are one shorter window, looked up by their longest word. A
hit is then compared word by word. The benchmark's windows are broadcast in blocks of bounded
size, and each document is compared where it is read; only counts are shuffled."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from careflow.llm.staging import staged
from careflow.sources.tables import load

WINDOW_WORDS = 13
GRAM_WORDS = 3
WINDOWS_PER_BLOCK = 200_000
NOT_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

_POSITION_BITS = 28


def words_of(text: Column) -> Column:
    """Runs of letters, digits and non-ASCII characters, as they are spelled."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), NOT_WORD), "")


def folded(word: Column) -> Column:
    """``word`` with A to Z in lower case, other letters as they are."""
    return F.translate(word, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _packed(hashed: Column, position: Column) -> Column:
    """A hash and a position in one number; the smaller hash and then the earlier position is
    the smaller number."""
    return F.shiftleft(F.shiftrightunsigned(hashed, _POSITION_BITS + 1), _POSITION_BITS).bitwiseOR(position.cast("long"))


def _smallest(column: str, *ahead: int) -> Column:
    return F.transform(column, lambda x, i: F.least(x, *[F.get(column, i + a) for a in ahead]))


def fingerprints(df: DataFrame) -> DataFrame:
    """Add to ``df`` (with ``words``) ``hashes`` of the words and ``smallest``, the packed
    fingerprint of the window that begins at each word."""
    def gram(x: Column, i: Column) -> Column:
        return _packed(F.xxhash64(x, *[F.get("hashes", i + a) for a in range(1, GRAM_WORDS)]), i)

    return (df.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(F.lower(w))))
            .withColumn("grams", F.transform("hashes", gram))
            # Of four and then of three such runs that overlap: the eleven grams of a window.
            .withColumn("smallest", _smallest("grams", 1, 2, 3))
            .withColumn("smallest", _smallest("smallest", 4, 7)).drop("grams"))


def item_windows(items: DataFrame) -> DataFrame:
    """The windows of ``items`` (item_id, text): ``key`` and ``at`` (fingerprint and its place in
    the window), ``window`` (its words) and ``item_id``. Items without words have none."""
    known = fingerprints(items.select("item_id", words_of(F.col("text")).alias("words"))).filter("size(words) > 0")
    mask = F.lit((1 << _POSITION_BITS) - 1)
    long = (known.filter(F.size("words") >= WINDOW_WORDS)
            .select("item_id", "words", F.posexplode(F.slice("smallest", F.lit(1), F.size("words") - WINDOW_WORDS + 1)))
            .select("item_id", F.shiftright("col", _POSITION_BITS).alias("key"),
                    (F.col("col").bitwiseAND(mask) - F.col("pos")).alias("at"),
                    F.slice("words", F.col("pos") + 1, F.lit(WINDOW_WORDS)).alias("window")))
    longest = F.array_max(F.transform("words", lambda w, i: F.struct(F.length(w), (-i).alias("i"))))["i"]
    short = (known.filter(F.size("words") < WINDOW_WORDS).withColumn("at", -longest)
             .select("item_id", F.shiftright(_packed(F.get("hashes", F.col("at")), F.lit(0)), _POSITION_BITS).alias("key"),
                     F.col("at").cast("long"), F.col("words").alias("window")))
    return long.union(short).withColumn("window", F.transform("window", folded))


def _hits(docs: DataFrame, windows: DataFrame, any_short: bool) -> DataFrame:
    """``row``, ``n_words``, and ``start``/``length``/``item_id`` of each window found; a document
    always finds the empty window, which keeps those without any other."""
    empty = windows.sparkSession.range(1).select(
        F.lit(None).cast(windows.schema["item_id"].dataType).alias("item_id"), F.lit(-1).cast("long").alias("key"),
        F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("window"))
    wanted = F.broadcast(windows.unionByName(empty).select("key", "at", "window", "item_id"))
    known = fingerprints(docs.select("doc_id", "row", words_of(F.col("text")).alias("words")))
    changes = F.filter("smallest", lambda x, i: ~x.eqNullSafe(F.get("smallest", i - 1)))
    places = F.concat(F.array(F.lit(-1).cast("long")), changes,
                      *([F.transform("hashes", lambda x, i: _packed(x, i))] if any_short else []))
    seen = known.select("doc_id", "row", "words", F.explode(places).alias("place"))
    start = F.shiftleft(F.col("place"), 64 - _POSITION_BITS)
    start = F.when(F.col("place") < 0, 0).otherwise(F.shiftrightunsigned(start, 64 - _POSITION_BITS) - F.col("at"))
    length = F.size("window")
    same = F.transform(F.slice("words", F.greatest(start, F.lit(0)).cast("int") + 1, length), folded) == F.col("window")
    return (seen.join(wanted, (F.shiftright("place", _POSITION_BITS) == F.col("key")) & (start >= 0) & same)
            .select("doc_id", "row", F.size("words").cast("long").alias("n_words"), start.alias("start"),
                    length.alias("length"), "item_id"))


def _covered(spans: Column) -> Column:
    """Number of words under ``spans``, sorted (start, length) pairs."""
    first = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n"))

    def add(so_far: Column, span: Column) -> Column:
        end = F.greatest(so_far["end"], span["start"] + span["length"])
        return F.struct(end.alias("end"), (so_far["n"] + end - F.greatest(so_far["end"], span["start"])).alias("n"))

    return F.aggregate(spans, first, add)["n"]


def find_contamination(docs: DataFrame, items: DataFrame, windows_per_block: int = WINDOWS_PER_BLOCK) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): ``n_words``, ``n_hit`` (words inside windows of
    ``items``), ``item_ids`` (items with such windows, sorted as strings) and ``contaminated``
    (a twentieth of the words or more are hit). Rows that repeat an id are judged apart; null
    and empty texts have no words; items without id count as none but their words are hit."""
    windows = staged(item_windows(items.select("item_id", "text")).distinct(), "benchmark-windows")
    count, shortest = windows.agg(F.count("*"), F.min(F.size("window"))).first()
    blocks = max(1, math.ceil(count / windows_per_block))
    any_short = shortest is not None and shortest < WINDOW_WORDS
    rows = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    in_block = F.pmod(F.xxhash64("window", "item_id"), F.lit(blocks))
    found = reduce(DataFrame.union, [_hits(rows, windows.filter(in_block == b), any_short) for b in range(blocks)])
    return (found.groupBy("doc_id", "row").agg(
                F.max("n_words").alias("n_words"), F.array_sort(F.collect_set(F.struct("start", "length"))).alias("spans"),
                F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
            .select("doc_id", "n_words", _covered(F.col("spans")).alias("n_hit"), "item_ids")
            .withColumn("contaminated", F.expr("n_hit > 0 AND 20 * n_hit >= n_words")))


def run_find_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in all documents."""
    found = find_contamination(load(spark, root, "documents"), load(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"), "contaminated")
