from careflow.plans import audit as A
from tests.oracle import assert_same


def test_audit_queries_match_sql(spark, sf001, scratch_dir):
    assert_same(A.run_unpivot_audit(spark, sf001), sf001, A.UNPIVOT_AUDIT_SQL)
    assert_same(A.run_audit_answer_counts(spark, sf001), sf001, A.AUDIT_ANSWER_COUNTS_SQL)
    out = scratch_dir + "/by-centre"
    assert_same(A.run_split_audit_by_centre(spark, sf001, out), sf001, A.UNPIVOT_AUDIT_SQL)


def test_one_partition_reads_one_centre(spark, sf001, scratch_dir):
    out = scratch_dir + "/by-centre"
    A.run_split_audit_by_centre(spark, sf001, out)
    part = spark.read.options(**A.EXACT_CSV).csv(out + "/location=kiloma_west")
    assert part.columns == ["question", "answer"]
    assert part.count() == spark.read.parquet(sf001 + "/audit.parquet").count()
