from careflow.plans import essays as E
from tests.oracle import assert_same


def test_essay_queries_match_sql(spark, sf001):
    cases = [
        (E.run_essay_clean_text, E.ESSAY_CLEAN_TEXT_SQL),
        (E.run_essay_vocabulary_size, E.ESSAY_VOCABULARY_SIZE_SQL),
        (E.run_essay_term_counts, E.ESSAY_TERM_COUNTS_SQL),
        (E.run_essay_term_frequency, E.ESSAY_TERM_FREQUENCY_SQL),
        (E.run_repeated_term_share, E.REPEATED_TERM_SHARE_SQL),
        (E.run_top_term_by_segment, E.TOP_TERM_BY_SEGMENT_SQL),
        (E.run_essay_bigram_counts, E.ESSAY_BIGRAM_COUNTS_SQL),
        (E.run_nth_bigram, E.NTH_BIGRAM_SQL),
        (E.run_essay_token_at, E.ESSAY_TOKEN_AT_SQL),
        (E.run_essay_class_ratio, E.ESSAY_CLASS_RATIO_SQL),
    ]
    for run, sql in cases:
        assert_same(run(spark, sf001), sf001, sql)


def _one(spark, text):
    return spark.createDataFrame([(1, text)], "id bigint, essay string")


def test_hand_cases(spark):
    # Made-up sentence for the test.
    df = _one(spark, "I’m a full-time nurse @night-shift.")
    row = E.bigram_counts(df, ["a"]).collect()[0]
    assert (row.bigrams, row.distinct_bigrams) == (2, 2)
    assert E.nth_bigram(df, 0, ["a"]).collect()[0].bigram == "fulltime nurse"
    assert E.nth_bigram(df, 2, ["a"]).collect()[0].bigram is None
    clean = E.essay_clean_text(df).collect()[0].clean
    assert clean == "i’m a fulltime nurse nightshift"
    share = E.repeated_term_share(_one(spark, "aa aa bb c")).collect()[0]
    assert (share.occurrences, share.repeated, share.pct) == (3, 2, 66.67)


def test_class_ratio_edges(spark):
    df = spark.createDataFrame([(1, "I"), (2, "I"), (3, "I"), (4, None)], "id bigint, ie string")
    r = E.class_ratio(df).collect()[0]
    assert (r.a, r.b, r.ratio, r.lowest) == (3, 0, float("inf"), "1:0")
    df = spark.createDataFrame([(i, "I" if i < 6 else "E") for i in range(20)], "id bigint, ie string")
    r = E.class_ratio(df).collect()[0]
    assert (r.a, r.b, r.lowest) == (6, 14, "3:7")
    empty = spark.createDataFrame([(1, None)], "id bigint, ie string")
    r = E.class_ratio(empty).collect()[0]
    assert r.ratio is None and r.lowest is None
