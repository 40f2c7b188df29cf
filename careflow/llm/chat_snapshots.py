"""Collapse cumulative chat logs and render what is left as training text.

A chat service that logs the whole history after every reply stores one conversation many
times, each log a prefix of the next. Every turn gets a hash of itself and all turns before
it (its prefix hash). A log whose last prefix hash also appears *inside* another log is a
prefix of that log and goes; of logs with equal content the smallest id stays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from careflow.sources.tables import load

TURNS_PER_PART = 1000
_AFTER_ALL = (1 << 62)
_PREFIX = ["n", "p1", "p2"]


def _turn_hash(seed: int) -> Column:
    """64 bits of one turn; a null and an empty value differ."""
    parts = []
    for c in ("turn", "role", "text"):
        parts += [F.col(c).isNull(), F.col(c)]
    return F.xxhash64(F.lit(seed), *parts)


def prefix_hashes(turns: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """The distinct turns with ``part``, ``n`` (turns so far), ``p1``/``p2`` (128-bit hash of
    the turns so far) and ``n_turns`` (of the whole conversation).

    A prefix hash is the exclusive or of its turns' hashes, each of which covers the turn
    number. So a long conversation can be hashed in parts of ``turns_per_part`` turn numbers,
    to which the totals of the earlier parts are added; no task has to hold all of it."""
    part = F.coalesce(F.floor(F.col("turn") / turns_per_part).cast("bigint"), F.lit(_AFTER_ALL))
    rows = (turns.select("conv_id", F.col("turn").cast("bigint").alias("turn"), "role", "text").distinct()
            .withColumn("part", part).withColumn("h1", _turn_hash(1)).withColumn("h2", _turn_hash(2)))
    so_far = (Window.partitionBy("conv_id", "part").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = rows.select("conv_id", "part", "turn", "role", "text", F.count("*").over(so_far).alias("n"),
                        F.bit_xor("h1").over(so_far).alias("p1"), F.bit_xor("h2").over(so_far).alias("p2"))
    parts = Window.partitionBy("conv_id").orderBy("part")
    before = parts.rowsBetween(Window.unboundedPreceding, -1)
    totals = (rows.groupBy("conv_id", "part")
              .agg(F.count("*").alias("tn"), F.bit_xor("h1").alias("t1"), F.bit_xor("h2").alias("t2"))
              .select("conv_id", "part", *[F.coalesce(f(c).over(before), F.lit(0)).alias(a) for f, c, a in (
                  (F.sum, "tn", "bn"), (F.bit_xor, "t1", "b1"), (F.bit_xor, "t2", "b2"))],
                      F.sum("tn").over(Window.partitionBy("conv_id")).alias("n_turns")))
    return local.join(totals, local.conv_id.eqNullSafe(totals.conv_id) & (local.part == totals.part)).select(
        local.conv_id, local.part, "turn", "role", "text", (F.col("n") + F.col("bn")).alias("n"),
        F.col("p1").bitwiseXOR(F.col("b1")).alias("p1"), F.col("p2").bitwiseXOR(F.col("b2")).alias("p2"), "n_turns")


def maximal_conversations(prefixes: DataFrame) -> DataFrame:
    """One row (``conv_id``, ``n_copies``) per conversation that no longer one continues;
    ``n_copies`` counts the logs with exactly its content."""
    whole = (prefixes.filter("n = n_turns").groupBy(*_PREFIX)
             .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies")))
    inside = prefixes.filter("n < n_turns").select(*_PREFIX).distinct()
    return whole.join(inside, _PREFIX, "left_anti").select("conv_id", "n_copies")


def rendered_turn() -> Column:
    """One turn between start and end markers. A marker inside the text gets a space, so that
    no text can open or close a turn."""
    text = F.replace(F.coalesce("text", F.lit("")), F.lit("<|"), F.lit("< |"))
    return F.concat(F.lit("<|im_start|>"), F.coalesce("role", F.lit("unknown")), F.lit("\n"), text, F.lit("<|im_end|>\n"))


def format_chats(turns: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """Render every maximal conversation of ``turns`` (conv_id, turn, role, text; more columns
    are ignored).

    Returns ``conv_id``, ``part`` (0, except for conversations with turn numbers of
    ``turns_per_part`` and more, which continue in further rows), ``n_turns`` of the
    conversation, ``n_copies`` and ``text``. Equal rows count once. Turns without a number
    come last, in a part of their own; turns that share a number follow role and text. A
    missing role reads "unknown", a missing text is empty, rows without ``conv_id`` form one
    conversation. No rows in, no rows out."""
    prefixes = prefix_hashes(turns, turns_per_part)
    keep = maximal_conversations(prefixes).withColumnRenamed("conv_id", "kept_id")
    line = F.struct("n", rendered_turn().alias("line"))
    return (prefixes.join(keep, F.col("conv_id").eqNullSafe(F.col("kept_id")))
            .groupBy("conv_id", "part", "n_turns", "n_copies")
            .agg(F.array_join(F.transform(F.array_sort(F.collect_list(line)), lambda x: x["line"]), "").alias("text"))
            .select("conv_id", "part", "n_turns", "n_copies", "text"))


def run_format_chats(spark: SparkSession, root: str) -> DataFrame:
    """Training text of the logged conversations, cumulative logs collapsed."""
    return format_chats(load(spark, root, "conversations"))
