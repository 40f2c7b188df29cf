from careflow.plans import tickets as T
from careflow.sources.tables import load
from tests.oracle import assert_same, duck


def test_ticket_queries_match_sql(spark, sf001):
    assert_same(T.run_ticket_kpis(spark, sf001), sf001, T.TICKET_KPIS_SQL)
    assert_same(T.run_clinic_summary(spark, sf001), sf001, T.CLINIC_SUMMARY_SQL)
    assert_same(T.run_approval_matrix(spark, sf001), sf001, T.APPROVAL_MATRIX_SQL)
    assert_same(T.run_category_spend(spark, sf001), sf001, T.CATEGORY_SPEND_SQL)
    assert_same(T.run_item_cost(spark, sf001), sf001, T.ITEM_COST_SQL)
    assert_same(T.run_ticket_listing(spark, sf001), sf001, T.TICKET_LISTING_SQL)
    assert_same(T.run_ticket_issue_counts(spark, sf001), sf001, T.TICKET_ISSUE_COUNTS_SQL)


def test_month_filters(spark, sf001):
    t = load(spark, sf001, "tickets")
    for m in (3, 12):
        k = T.ticket_kpis(t, m).collect()[0]
        assert k.total_requests == t.where(f"month_no = {m}").count()
        spend = T.category_spend(t, m).collect()
        assert all(r.month_no == m for r in spend)


def test_pending_waits_for_previous_approval(spark):
    rows = [(1, 1, "Approved", None, None, None, None, 10.0)]
    df = spark.createDataFrame(rows, "id bigint, month_no int, operations_approval string, "
                                     "coordinator_approval string, projects_approval string, "
                                     "director_approval string, finance_approval string, approved_amount double")
    m = {r.stage: r.pending for r in T.approval_matrix(df).collect()}
    assert m == {"Operations": 0, "Coordinator": 1, "Projects": 0, "Director": 0, "Finance": 0}


def test_quote_quantiles_are_observed_and_close(spark, sf001):
    got = {r.category: r for r in T.run_approx_quote_quantiles(spark, sf001).collect()}
    con = duck(sf001)
    values = {}
    for cat, amt in con.execute("SELECT category, quoted_amount FROM tickets "
                                "WHERE category IS NOT NULL AND quoted_amount IS NOT NULL").fetchall():
        values.setdefault(cat, []).append(amt)
    assert set(got) == set(values)
    for cat, vals in values.items():
        vals.sort()
        n = len(vals)
        for p, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            v = getattr(got[cat], name)
            assert v in vals
            ranks = [i for i, x in enumerate(vals) if x == v]
            tol = max(1, 0.01 * n)
            assert any(abs(r - p * n) <= tol + 1 for r in ranks), (cat, name)


def test_row_number_is_gap_free(spark):
    from careflow.operators.ordering import with_row_number
    df = spark.range(0, 1000).selectExpr("id", "id % 7 AS g")
    got = with_row_number(df, ["g", "id"], "rn").orderBy("rn").collect()
    assert [r.rn for r in got] == list(range(1, 1001))
    assert [(r.g, r.id) for r in got] == sorted((i % 7, i) for i in range(1000))


def test_month_report(spark, sf001):
    import datetime as dt
    from decimal import Decimal
    from careflow.plans import tickets as T
    from tests.oracle import assert_same
    assert_same(T.run_month_report(spark, sf001, "jaNuary"), sf001, T.MONTH_REPORT_SQL)
    # Made-up tickets for the test: halves round to even, in amounts and in shares.
    rows = [("a", dt.date(2025, 1, 1), "Approved", "1234567.50"), ("a", dt.date(2024, 12, 31), "Approved", "2.50"),
            ("b", dt.date(2025, 1, 31), "Approved", "8641972.50"), ("b", dt.date(2025, 1, 9), "approved", "7"),
            (None, dt.date(2024, 12, 1), "Approved", None), ("c", dt.date(2025, 2, 1), "Approved", "9")]
    df = spark.createDataFrame([(c, d, s, Decimal(a) if a else None) for c, d, s, a in rows],
                               "category string, reported_on date, director_approval string, approved_amount decimal(18,2)")
    got = {r.category: tuple(r)[1:] for r in T.month_report(df).collect()}
    assert got == {"a": ("1,234,568", "2", "12%", 3), "b": ("8,641,972", "0", "88%", 3), None: ("0", "0", "0%", 3)}
    assert {r.share for r in T.month_report(df, "March").collect()} == {"0%"}
