"""Text analytics over the essays: cleaning, vocabulary, bags of words, term
frequencies, repeated-term share, top term per personality segment, bigrams and
the ratio of introverts to extraverts. Every job runs over the whole corpus; counts
are exploded to a long (id, term) form and aggregated, never made dense."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from careflow.functions.text import STOP_WORDS, bigrams, strip_punctuation, terms, tokens, without
from careflow.operators.ordering import value_at
from careflow.sources.tables import load


def _sql_list(words: list[str]) -> str:
    return "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in words) + "]"


STOP_SQL = _sql_list(STOP_WORDS)
PUNCT_SQL = r"'[!-/:-@\[-`{-~]'"
TOKENS_SQL = (r"regexp_extract_all(lower(regexp_replace({c}, '[^\p{{L}}\p{{Nd}}_\t\n\x0B\f\r \p{{Z}}\x{{85}}]', '', 'g')), "
              r"'[^\t\n\x0B\f\r \p{{Z}}\x{{85}}]+')")
TERMS_SQL = r"regexp_extract_all(lower({c}), '[\p{{L}}\p{{Nd}}_]{{2,}}')"


def essay_clean_text(essays: DataFrame) -> DataFrame:
    return essays.select("id", strip_punctuation("essay").alias("clean"))


ESSAY_CLEAN_TEXT_SQL = f"SELECT id, lower(regexp_replace(essay, {PUNCT_SQL}, '', 'g')) AS clean FROM essays"


def run_essay_clean_text(spark: SparkSession, root: str) -> DataFrame:
    return essay_clean_text(load(spark, root, "essays"))


def vocabulary_size(essays: DataFrame, stop_words: list[str] = STOP_WORDS) -> DataFrame:
    """Distinct tokens over all essays after cleaning and stop-word removal, and the
    total number of tokens kept."""
    words = essays.where(F.col("essay").isNotNull()).select(F.explode(without(tokens("essay"), stop_words)).alias("w"))
    return words.agg(F.count_distinct("w").alias("vocabulary"), F.count("*").alias("tokens"))


ESSAY_VOCABULARY_SIZE_SQL = f"""
WITH w AS (SELECT unnest(list_filter({TOKENS_SQL.format(c='essay')}, lambda x: NOT list_contains({STOP_SQL}, x))) AS w
           FROM essays WHERE essay IS NOT NULL)
SELECT count(DISTINCT w) AS vocabulary, count(w) AS tokens FROM w
"""


def run_essay_vocabulary_size(spark: SparkSession, root: str) -> DataFrame:
    return vocabulary_size(load(spark, root, "essays"))


def term_counts(essays: DataFrame) -> DataFrame:
    """Bag of words: (id, term, n); stop words stay, single characters are not terms."""
    exploded = essays.select("id", F.explode(terms("essay")).alias("term"))
    return exploded.groupBy("id", "term").agg(F.count("*").alias("n"))


ESSAY_TERM_COUNTS_SQL = f"""
SELECT id, term, count(*) AS n FROM (SELECT id, unnest({TERMS_SQL.format(c='essay')}) AS term FROM essays)
GROUP BY id, term
"""


def run_essay_term_counts(spark: SparkSession, root: str) -> DataFrame:
    return term_counts(load(spark, root, "essays"))


def term_frequency(essays: DataFrame, term: str = "saelki") -> DataFrame:
    """Occurrences of one term in each essay with text (0 when absent)."""
    t = F.lit(term.lower())
    return (essays.where(F.col("essay").isNotNull())
            .select("id", F.size(F.filter(terms("essay"), lambda x: x == t)).cast("bigint").alias("n")))


ESSAY_TERM_FREQUENCY_SQL = f"""
SELECT id, CAST(len(list_filter({TERMS_SQL.format(c='essay')}, lambda x: x = 'saelki')) AS BIGINT) AS n
FROM essays WHERE essay IS NOT NULL
"""


def run_essay_term_frequency(spark: SparkSession, root: str, term: str = "saelki") -> DataFrame:
    return term_frequency(load(spark, root, "essays"), term)


def repeated_term_share(essays: DataFrame, min_count: int = 2) -> DataFrame:
    """Share (percent, two decimals) of all term occurrences that belong to terms
    occurring at least ``min_count`` times in the corpus. Two-level aggregation."""
    per_term = essays.select(F.explode(terms("essay")).alias("term")).groupBy("term").agg(F.count("*").alias("c"))
    totals = per_term.agg(F.coalesce(F.sum("c"), F.lit(0)).cast("bigint").alias("occurrences"),
                          F.coalesce(F.sum(F.when(F.col("c") >= min_count, F.col("c"))), F.lit(0))
                          .cast("bigint").alias("repeated"))
    pct = F.when(F.col("occurrences") == 0, F.lit(0.0)).otherwise(
        F.round(F.lit(100.0) * F.col("repeated") / F.col("occurrences"), 2))
    return totals.select("occurrences", "repeated", pct.alias("pct"))


REPEATED_TERM_SHARE_SQL = f"""
WITH t AS (SELECT term, count(*) AS c FROM (SELECT unnest({TERMS_SQL.format(c='essay')}) AS term FROM essays) GROUP BY term),
s AS (SELECT CAST(coalesce(sum(c), 0) AS BIGINT) AS occurrences,
             CAST(coalesce(sum(c) FILTER (WHERE c >= 2), 0) AS BIGINT) AS repeated FROM t)
SELECT occurrences, repeated,
       CASE WHEN occurrences = 0 THEN 0.0 ELSE round(100.0 * repeated / occurrences, 2) END AS pct FROM s
"""


def run_repeated_term_share(spark: SparkSession, root: str) -> DataFrame:
    return repeated_term_share(load(spark, root, "essays"))


def top_term_by_segment(essays: DataFrame, stop_words: list[str] = STOP_WORDS) -> DataFrame:
    """Most frequent token (stop words dropped) per four-letter segment; ties to the
    alphabetically first. ``min_by`` over (-count, token) picks it in one aggregation."""
    letters = ["ie", "ns", "tf", "jp"]
    valid = essays.where(F.col("essay").isNotNull())
    for c in letters:
        valid = valid.where(F.col(c).isNotNull())
    seg = valid.select(F.concat(*letters).alias("segment"), "essay")
    sizes = seg.groupBy("segment").agg(F.count("*").alias("essays"))
    counts = (seg.select("segment", F.explode(without(tokens("essay"), stop_words)).alias("token"))
              .groupBy("segment", "token").agg(F.count("*").alias("n")))
    top = counts.groupBy("segment").agg(F.min_by(F.struct("token", "n"), F.struct(-F.col("n"), F.col("token"))).alias("t"))
    return top.join(sizes, "segment").select("segment", F.col("t.token").alias("top_term"), F.col("t.n").alias("n"),
                                             "essays")


TOP_TERM_BY_SEGMENT_SQL = f"""
WITH s AS (SELECT ie || ns || tf || jp AS segment, essay FROM essays
           WHERE essay IS NOT NULL AND ie IS NOT NULL AND ns IS NOT NULL AND tf IS NOT NULL AND jp IS NOT NULL),
z AS (SELECT segment, count(*) AS essays FROM s GROUP BY segment),
c AS (SELECT segment, token, count(*) AS n FROM (
        SELECT segment, unnest(list_filter({TOKENS_SQL.format(c='essay')}, lambda x: NOT list_contains({STOP_SQL}, x))) AS token
        FROM s) GROUP BY segment, token),
r AS (SELECT *, row_number() OVER (PARTITION BY segment ORDER BY n DESC, token) AS rn FROM c)
SELECT r.segment, r.token AS top_term, r.n, z.essays FROM r JOIN z USING (segment) WHERE rn = 1
"""


def run_top_term_by_segment(spark: SparkSession, root: str) -> DataFrame:
    return top_term_by_segment(load(spark, root, "essays"))


def _essay_bigrams(stop_words: list[str]):
    return bigrams(without(terms(F.regexp_replace(F.col("essay"), r"[\x21-\x2F\x3A-\x40\x5B-\x60\x7B-\x7E]", "")),
                           stop_words))


def bigram_counts(essays: DataFrame, stop_words: list[str] = STOP_WORDS) -> DataFrame:
    """Adjacent term pairs per essay (ASCII punctuation deleted first, stop words
    removed, pairs bridging removed terms): all pairs and distinct pairs."""
    pairs = essays.where(F.col("essay").isNotNull()).select("id", _essay_bigrams(stop_words).alias("b"))
    return pairs.select("id", F.size("b").cast("bigint").alias("bigrams"),
                        F.size(F.array_distinct("b")).cast("bigint").alias("distinct_bigrams"))


_KEPT_TERMS_SQL = (f"list_filter({TERMS_SQL.format(c=f'regexp_replace(essay, {PUNCT_SQL}, {chr(39)}{chr(39)}, {chr(39)}g{chr(39)})')}, "
                   f"lambda x: NOT list_contains({STOP_SQL}, x))")
_PAIRS_SQL = ("list_transform(range(1, len(t)), lambda i: t[i] || ' ' || t[i + 1])")

ESSAY_BIGRAM_COUNTS_SQL = f"""
WITH k AS (SELECT id, {_KEPT_TERMS_SQL} AS t FROM essays WHERE essay IS NOT NULL),
p AS (SELECT id, {_PAIRS_SQL} AS b FROM k)
SELECT id, CAST(len(b) AS BIGINT) AS bigrams, CAST(len(list_distinct(b)) AS BIGINT) AS distinct_bigrams FROM p
"""


def run_essay_bigram_counts(spark: SparkSession, root: str) -> DataFrame:
    return bigram_counts(load(spark, root, "essays"))


def nth_bigram(essays: DataFrame, n: int = 2, stop_words: list[str] = STOP_WORDS) -> DataFrame:
    """The n-th (0-based) distinct bigram of each essay in code-point order; null when
    the essay has n or fewer."""
    pairs = essays.where(F.col("essay").isNotNull()).select("id", _essay_bigrams(stop_words).alias("b"))
    return pairs.select("id", F.get(F.array_sort(F.array_distinct("b")), n).alias("bigram"))


NTH_BIGRAM_SQL = f"""
WITH k AS (SELECT id, {_KEPT_TERMS_SQL} AS t FROM essays WHERE essay IS NOT NULL),
p AS (SELECT id, {_PAIRS_SQL} AS b FROM k)
SELECT id, list_sort(list_distinct(b))[3] AS bigram FROM p
"""


def run_nth_bigram(spark: SparkSession, root: str, n: int = 2) -> DataFrame:
    return nth_bigram(load(spark, root, "essays"), n)


def token_at(essays: DataFrame, p: int = 5, i: int = 3) -> DataFrame:
    """Token count and the i-th token of the essay at position p (both 0-based) among
    essays with text in id order. Its id is found from counts of ids, without sorting them;
    the one chosen essay is fetched after."""
    with_text = essays.where(F.col("essay").isNotNull())
    picked = with_text.where(F.col("id") == F.lit(value_at(with_text, "id", p))).select("id", tokens("essay").alias("t"))
    tok = F.get(F.col("t"), i)
    return picked.select("id", F.size("t").cast("int").alias("n_tokens"), tok.alias("token"),
                         F.substring(tok, 1, 1).alias("first_char"))


ESSAY_TOKEN_AT_SQL = f"""
WITH e AS (SELECT id, essay, row_number() OVER (ORDER BY id) - 1 AS pos FROM essays WHERE essay IS NOT NULL),
t AS (SELECT id, {TOKENS_SQL.format(c='essay')} AS t FROM e WHERE pos = 5)
SELECT id, CAST(len(t) AS INTEGER) AS n_tokens, t[4] AS token, substr(t[4], 1, 1) AS first_char FROM t
"""


def run_essay_token_at(spark: SparkSession, root: str, p: int = 5, i: int = 3) -> DataFrame:
    return token_at(load(spark, root, "essays"), p, i)


def class_ratio(essays: DataFrame, column: str = "ie", a_value: str = "I", b_value: str = "E") -> DataFrame:
    """a/b as a number (infinity when b is 0 and a is not; null when both are 0) and in
    lowest terms 'a:b'. The greatest common divisor is a bounded Euclid loop over an
    array, evaluated on the one aggregated row."""
    counts = essays.agg(F.count_if(F.col(column) == a_value).alias("a"),
                        F.count_if(F.col(column) == b_value).alias("b"))
    a, b = F.col("a"), F.col("b")
    steps = F.array_repeat(F.lit(0), 93)  # Euclid needs at most 92 steps for 64-bit values
    g = F.aggregate(steps, F.struct(a.alias("x"), b.alias("y")),
                    lambda acc, _: F.when(acc["y"] == 0, acc).otherwise(
                        F.struct(acc["y"].alias("x"), (acc["x"] % acc["y"]).alias("y"))))["x"]
    both_zero = (a == 0) & (b == 0)
    ratio = (F.when(both_zero, F.lit(None).cast("double"))
             .when(b == 0, F.lit(float("inf"))).otherwise(a / b))
    lowest = F.when(both_zero, F.lit(None).cast("string")).otherwise(
        F.concat((a / g).cast("bigint").cast("string"), F.lit(":"), (b / g).cast("bigint").cast("string")))
    return counts.select("a", "b", ratio.alias("ratio"), lowest.alias("lowest"))


ESSAY_CLASS_RATIO_SQL = """
WITH c AS (SELECT count(*) FILTER (WHERE ie = 'I') AS a, count(*) FILTER (WHERE ie = 'E') AS b FROM essays)
SELECT a, b, CASE WHEN a = 0 AND b = 0 THEN NULL WHEN b = 0 THEN 'Infinity'::DOUBLE ELSE a / b END AS ratio,
       CASE WHEN a = 0 AND b = 0 THEN NULL ELSE CAST(a // gcd(a, b) AS VARCHAR) || ':' || CAST(b // gcd(a, b) AS VARCHAR) END AS lowest
FROM c
"""


def run_essay_class_ratio(spark: SparkSession, root: str) -> DataFrame:
    return class_ratio(load(spark, root, "essays"))
