import datetime as dt

from careflow.plans import matches as M, planning as P, rates as R
from careflow.sources.tables import load
from tests.oracle import assert_same


def test_planning_reports_match_sql(spark, sf001):
    assert_same(P.run_site_stock_at_risk(spark, sf001), sf001, P.SITE_STOCK_AT_RISK_SQL)
    assert_same(P.run_dispatch_packing_list(spark, sf001), sf001, P.DISPATCH_PACKING_LIST_SQL)
    assert_same(P.run_patient_retention(spark, sf001), sf001, P.PATIENT_RETENTION_SQL)


def test_rate_what_if_matches_sql(spark, sf001):
    assert_same(R.run_rate_what_if(spark, sf001), sf001, R.RATE_WHAT_IF_SQL)


def test_rate_what_if_needs_two_different_exports(spark):
    rates = spark.createDataFrame([(i, 5.0, float(i)) for i in range(5)], "period_no long, exports double, rate double")
    assert [r.predicted_rate for r in R.rate_what_if(rates).collect()] == [None, None]


def test_package_collected_anywhere_is_not_at_risk(spark):
    old = dt.date(2025, 1, 5)
    rows = [("a", 1, " Hub", "Received", old, "Receipt", None), ("a", 1, "hub", "Received", old, "Receipt", "Full"),
            ("b", 1, "HUB ", "Received", old, None, None), ("b", 1, "hub", "Received", old, None, None),
            ("c", 1, "hub", "Received", old, "Transfer Out", None)]
    deliveries = spark.createDataFrame(rows, "uhid string, cycle int, location string, received_status string, "
                                             "received_date date, transaction_type string, collection_status string")
    assert [tuple(r) for r in P.site_stock_at_risk(deliveries).collect()] == [("hub", 1, 1, old)]


def test_match_summary_and_tree(spark, sf001):
    assert_same(M.run_match_summary(spark, sf001), sf001, M.MATCH_SUMMARY_SQL)
    rows = M.closeness_rows(load(spark, sf001, "matches"))
    total = rows.count()
    best = sum(max(r) for r in rows.groupBy(*M.TREE_FEATURES).agg({"label": "sum", "id": "count"})
               .selectExpr("`sum(label)`", "`count(id)` - `sum(label)`").collect()) / total
    got = M.run_match_closeness_tree(spark, sf001).first()
    assert got.test_rows == -(-total // 4) == got.tn + got.fp + got.fn + got.tp
    assert abs(got.accuracy - best) <= 2 / got.test_rows ** 0.5
