"""Cricket matches: headline shares, and a decision tree that predicts close finishes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from careflow.operators.ml import assemble, confusion, fit_tree, split_random
from careflow.sources.tables import load

TREE_FEATURES = ["in_april", "field_first", "rain_rule"]


def _holds(condition: Column) -> Column:
    """The condition as 0 or 1; a comparison with null does not hold."""
    return F.coalesce(condition, F.lit(False)).cast("int")


def _in_april() -> Column:
    return F.month("match_date") == 4


def match_summary(matches: DataFrame) -> DataFrame:
    """Shares of matches won by the side batting first and decided under the rain rule, and how
    many were played in April or began with the choice to field. Percentages are of all rows."""
    return matches.agg(
        F.count("*").alias("matches"),
        (100.0 * F.avg(_holds(F.col("winner") == F.col("team1")))).alias("first_batting_win_pct"),
        (100.0 * F.avg(_holds(F.col("dl_applied") == 1))).alias("rain_rule_pct"),
        F.count_if(_in_april()).alias("april_games"),
        F.count_if(F.col("toss_decision") == "field").alias("field_first"))


MATCH_SUMMARY_SQL = """
SELECT count(*) AS matches, 100.0 * avg(CAST(coalesce(winner = team1, false) AS INTEGER)) AS first_batting_win_pct,
       100.0 * avg(CAST(coalesce(dl_applied = 1, false) AS INTEGER)) AS rain_rule_pct,
       count(*) FILTER (WHERE month(match_date) = 4) AS april_games,
       count(*) FILTER (WHERE toss_decision = 'field') AS field_first
FROM matches
"""


def run_match_summary(spark: SparkSession, root: str) -> DataFrame:
    return match_summary(load(spark, root, "matches"))


def closeness_rows(matches: DataFrame) -> DataFrame:
    """One row per match: the three yes/no features, and label 1 for a win by at most 20 runs or
    at most 4 wickets."""
    close = F.greatest(_holds(F.col("win_by_runs") <= 20), _holds(F.col("win_by_wickets") <= 4))
    return matches.select("id", _holds(_in_april()).alias("in_april"),
                          _holds(F.col("toss_decision") == "field").alias("field_first"),
                          _holds(F.col("dl_applied") == 1).alias("rain_rule"), close.alias("label"))


def closeness_tree(matches: DataFrame, test_share: float = 0.25, seed: int = 42) -> DataFrame:
    """Test accuracy and confusion counts of a Gini tree for close finishes."""
    rows = split_random(closeness_rows(matches), "id", test_share, seed)
    model = fit_tree(rows.where(~F.col("is_test")), TREE_FEATURES, seed=seed)
    return confusion(model.transform(assemble(rows.where(F.col("is_test")), TREE_FEATURES)))


def run_match_closeness_tree(spark: SparkSession, root: str) -> DataFrame:
    return closeness_tree(load(spark, root, "matches"))
