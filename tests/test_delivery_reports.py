from careflow.plans import delivery_reports as R
from careflow.sources.tables import load
from tests.oracle import assert_same


def test_centre_summary_matches_sql(spark, sf001):
    assert_same(R.run_centre_summary(spark, sf001), sf001, R.CENTRE_SUMMARY_SQL)


def test_centre_summary_schema(spark, sf001):
    df = R.run_centre_summary(spark, sf001)
    assert [f.name for f in df.schema] == [
        "location", "cycle", "booked", "consulted", "dispatched", "received", "collected",
        "trans_in", "trans_out", "valid_mvc", "received_pct", "collected_pct"]
    assert df.schema["received_pct"].dataType.simpleString() == "int"


def test_pharmacy_sees_only_its_site(spark, sf001):
    df = R.run_centre_summary(spark, sf001, department="Pharmacy", site="Marendi Hub")
    assert {r.location for r in df.collect()} == {"Marendi Hub"}


def test_blank_dispatch_counts_in_summary_not_in_funnel(spark):
    rows = [(1, "A", 1, "Dispatched"), (2, "A", 1, ""), (3, "A", 1, None)]
    df = spark.createDataFrame(rows, "id bigint, location string, cycle int, dispatched_status string")
    for c in ["booking_status", "consultation_status", "received_status", "collection_status",
              "transfer_to", "transfer_from", "mvc"]:
        df = df.withColumn(c, __import__("pyspark.sql.functions", fromlist=["lit"]).lit(None).cast("string"))
    assert R.centre_summary(df, 1).collect()[0].dispatched == 2
    funnel = {r.stage: r.n for r in R.delivery_funnel(df, 1).collect()}
    assert funnel["Dispatched"] == 1


def test_percent_rounds_half_to_even(spark):
    from careflow.functions.columns import percent
    df = spark.createDataFrame([(1, 8), (3, 8), (5, 0)], "a bigint, b bigint")
    assert [r.p for r in df.select(percent("a", "b").alias("p")).collect()] == [12, 38, 0]


def test_region_summary_matches_sql(spark, sf001):
    assert_same(R.run_region_summary(spark, sf001), sf001, R.REGION_SUMMARY_SQL)


def test_funnel_matches_sql(spark, sf001):
    assert_same(R.run_delivery_funnel(spark, sf001), sf001, R.DELIVERY_FUNNEL_SQL)


def test_achievements_match_sql(spark, sf001):
    assert_same(R.run_doctor_achievement(spark, sf001), sf001, R.DOCTOR_ACHIEVEMENT_SQL)
    assert_same(R.run_dispatch_achievement(spark, sf001), sf001, R.DISPATCH_ACHIEVEMENT_SQL)
    assert_same(R.run_coordinator_achievement(spark, sf001), sf001, R.COORDINATOR_ACHIEVEMENT_SQL)
    assert_same(R.run_centre_stage_counts(spark, sf001), sf001, R.CENTRE_STAGE_COUNTS_SQL)


def test_revenue_and_kpis_match_sql(spark, sf001):
    assert_same(R.run_cycle_revenue(spark, sf001), sf001, R.CYCLE_REVENUE_SQL)
    assert_same(R.run_headline_kpis(spark, sf001), sf001, R.HEADLINE_KPIS_SQL)


def test_status_listing_exports_csv(spark, sf001, scratch_dir):
    out = scratch_dir + "/listing"
    df = R.run_status_listing(spark, sf001, out_path=out)
    assert_same(df, sf001, R.STATUS_LISTING_SQL)
    back = spark.read.option("header", True).csv(out)
    assert back.count() == df.count()
    assert back.columns == df.columns


def test_status_listing_search_modes(spark, sf001):
    d = load(spark, sf001, "deliveries")
    total = R.status_listing(d).count()
    hit = R.status_listing(d, mode="contains", term="MARENDI").count()
    miss = R.status_listing(d, mode="not_contains", term="marendi").count()
    assert hit > 0 and hit + miss == total
    starts = R.status_listing(d, mode="starts_with", term="u").collect()
    assert starts and all(any((str(v) or "").lower().startswith("u") for v in r[1:] if v is not None) for r in starts)
