"""A quality classifier made of readable rules that run as Spark column expressions.

A small random forest is grown on text statistics of labelled documents. Every path from a
root to a node is a rule, a conjunction of thresholds. A logistic regression with an L1
penalty weights the rules and drops most of them; the rest become one column expression, so
scoring is a plain projection over the documents."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from careflow.sources.tables import load

TRAINING_ROWS = 20_000
TREES, DEPTH = 12, 3
PENALTY = 0.002
KEEP_FROM = 0.7

Condition = tuple[str, bool, float]


@dataclass(frozen=True)
class Rule:
    """Holds where every (statistic, above, threshold) does; adds ``weight`` to the log odds."""
    conditions: frozenset[Condition]
    weight: float = 0.0

    def column(self) -> Column:
        tests = [F.col(name) > t if above else F.col(name) <= t for name, above, t in sorted(self.conditions)]
        every = tests[0]
        for test in tests[1:]:
            every = every & test
        return F.when(every, 1.0).otherwise(0.0)


@dataclass(frozen=True)
class RuleModel:
    intercept: float
    rules: tuple[Rule, ...]

    def score(self) -> Column:
        odds = F.lit(self.intercept)
        for rule in self.rules:
            odds = odds + rule.column() * F.lit(rule.weight)
        return 1.0 / (1.0 + F.exp(-odds))


def statistics() -> dict[str, Column]:
    """Statistics of the whole text; a null text counts as an empty one. Words are what single
    spaces separate, which is exact enough here and much cheaper than a pattern."""
    text = F.coalesce("text", F.lit(""))
    words, lines = F.split(text, " "), F.split(text, "\n")
    chars = F.greatest(F.length(text), F.lit(1))

    def share(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern)) / chars

    return {
        "log_words": F.log10(F.size(words).cast("double")),
        "word_length": F.length(text) / F.size(words),
        # The logarithms' ratio hardly falls with length, unlike the plain share of distinct words.
        "variety": F.log(1.0 + F.size(F.array_distinct(words))) / F.log(1.0 + F.size(words)),
        "repeated_lines": 1.0 - F.size(F.array_distinct(lines)) / F.size(lines),
        "capitals": share(r"\p{Lu}"),
        "digits": share(r"[0-9]"),
        "symbols": share(r"[^\p{L}\p{M}\p{N}\s.,;:'\"()?!-]"),
        "exclamations": share("!"),
    }


def training_ids(labels: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """At most ``rows`` labelled ids, chosen by a hash of the id, with their label."""
    return (labels.filter(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
            .groupBy("doc_id").agg(F.max("quality").cast("double").alias("label"))
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))


def _paths(node, names: list[str], above: frozenset[Condition] = frozenset()) -> set[frozenset[Condition]]:
    """The conjunctions that lead to ``node`` and to every node below it."""
    found = {above} if above else set()
    if node.subtreeDepth() > 0:
        split = node.split()
        name, threshold = names[split.featureIndex()], split.threshold()
        found |= _paths(node.leftChild(), names, above | {(name, False, threshold)})
        found |= _paths(node.rightChild(), names, above | {(name, True, threshold)})
    return found


def fit_rules(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS, seed: int = 7) -> RuleModel:
    """Fit on ``docs`` (doc_id, text) that ``labels`` (doc_id, quality) marks 0 or 1.

    At most ``rows`` labelled documents are used, which bounds the broadcast of their ids and
    the table of their statistics, one partition whose order does not depend on the cluster. Without documents of both classes there are no rules, and every score
    is the share of good documents (one half without any)."""
    names = list(statistics())
    sample = (docs.select("doc_id", "text").join(F.broadcast(training_ids(labels, rows)), "doc_id")
              .select("doc_id", "label", *[c.alias(n) for n, c in statistics().items()])
              .repartition(1).sortWithinPartitions("doc_id", *names).persist())
    try:
        n, good = sample.agg(F.count("*"), F.sum("label")).first()
        if not n or good in (0, n):
            share = min(max((good or 0) / n if n else 0.5, 0.001), 0.999)
            return RuleModel(math.log(share / (1 - share)), ())
        forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=seed, featureSubsetStrategy="onethird").fit(
            VectorAssembler(inputCols=names, outputCol="features").transform(sample))
        paths = set().union(*[_paths(tree._java_obj.rootNode() if hasattr(tree, "_java_obj") and tree._java_obj
                                     else tree._call_java("rootNode"), names) for tree in forest.trees])
        rules = [Rule(p) for p in sorted(paths, key=sorted)]
        held = sample.select("label", *[r.column().alias(f"r{i}") for i, r in enumerate(rules)])
        vectors = VectorAssembler(inputCols=held.columns[1:], outputCol="features").transform(held)
        lasso = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, standardization=False, maxIter=200).fit(vectors)
        return RuleModel(float(lasso.intercept), tuple(
            Rule(r.conditions, float(w)) for r, w in zip(rules, lasso.coefficients.toArray()) if w))
    finally:
        sample.unpersist()


def score_documents(docs: DataFrame, model: RuleModel) -> DataFrame:
    """``docs`` with ``quality_score`` from 0 to 1, from the whole text alone."""
    measured = docs.select(F.struct("*").alias("document"), *[c.alias(n) for n, c in statistics().items()])
    return measured.select("document.*", model.score().alias("quality_score"))


def held_out() -> Column:
    """Every fourth document by a checksum of its id; never used for training."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2


def run_score_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality scores of all documents from a model fitted without the held-out ones."""
    docs = load(spark, root, "documents").select("doc_id", "text")
    model = fit_rules(docs, load(spark, root, "labels").filter(~held_out()))
    return (score_documents(docs, model)
            .select("doc_id", held_out().alias("held_out"), F.col("quality_score").alias("score"),
                    (F.col("quality_score") >= KEEP_FROM).cast("int").alias("predicted")))
