"""Maintenance ticket figures: headline KPIs, per-clinic and per-issue tables, the
approval matrix of the five-stage chain, spend by category, the listing and
approximate quote quantiles. Each job is a single scan of ``tickets`` with one
conditional aggregation, instead of one filter-and-count per figure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from careflow.functions.columns import count_when, format_percent, format_thousands, month_number, previous_month
from careflow.operators.ordering import with_row_number
from careflow.operators.relational import attach_total
from careflow.sources.tables import load

MONEY = "decimal(28,2)"

# Approval stages in chain order, with the column holding each stage's decision and
# the stage whose approval it waits for (Finance follows Projects).
APPROVAL_STAGES = [
    ("Operations", "operations_approval", None),
    ("Coordinator", "coordinator_approval", "operations_approval"),
    ("Projects", "projects_approval", "coordinator_approval"),
    ("Director", "director_approval", "projects_approval"),
    ("Finance", "finance_approval", "projects_approval"),
]


def _money_sum(c) -> F.Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY)


def _in_month(df: DataFrame, month: int | None) -> DataFrame:
    return df if month is None else df.where(F.col("month_no") == F.lit(month))


def ticket_kpis(tickets: DataFrame, month: int | None = None) -> DataFrame:
    """Requests, values, pending and closed counts, and director-approved figures over
    rows whose days_open reads as a number. Rows are first reduced per ticket id, so
    the distinct counts are plain counts of the second level (no row expansion)."""
    t = _in_month(tickets, month)
    numeric_days = F.trim(F.col("days_open")).try_cast("double").isNotNull()
    approved = numeric_days & (F.col("director_approval") == "Approved")
    pending = F.col("main_status") == "Pending"
    per_ticket = t.groupBy("id").agg(
        F.sum("quoted_amount").alias("_quoted"),
        count_when(pending).alias("_pending"),
        F.sum(F.when(pending, F.col("quoted_amount"))).alias("_pending_value"),
        count_when(F.col("main_status") == "Closed").alias("_closed"),
        F.sum(F.when(approved, F.col("approved_amount"))).alias("_approved_value"),
        F.max(F.coalesce(approved, F.lit(False))).alias("_approved"))
    known = F.col("id").isNotNull()
    return per_ticket.agg(
        count_when(known).alias("total_requests"),
        _money_sum("_quoted").alias("total_value"),
        F.coalesce(F.sum("_pending"), F.lit(0)).cast("bigint").alias("pending_requests"),
        _money_sum("_pending_value").alias("pending_value"),
        F.coalesce(F.sum("_closed"), F.lit(0)).cast("bigint").alias("closed_requests"),
        _money_sum("_approved_value").alias("approved_value"),
        count_when(known & F.col("_approved")).alias("approved_requests"))


TICKET_KPIS_SQL = """
SELECT count(DISTINCT id) AS total_requests,
       CAST(coalesce(sum(quoted_amount), 0) AS DECIMAL(28,2)) AS total_value,
       count(*) FILTER (WHERE main_status = 'Pending') AS pending_requests,
       CAST(coalesce(sum(quoted_amount) FILTER (WHERE main_status = 'Pending'), 0) AS DECIMAL(28,2)) AS pending_value,
       count(*) FILTER (WHERE main_status = 'Closed') AS closed_requests,
       CAST(coalesce(sum(approved_amount) FILTER (WHERE TRY_CAST(trim(days_open) AS DOUBLE) IS NOT NULL
            AND director_approval = 'Approved'), 0) AS DECIMAL(28,2)) AS approved_value,
       count(DISTINCT id) FILTER (WHERE TRY_CAST(trim(days_open) AS DOUBLE) IS NOT NULL
            AND director_approval = 'Approved') AS approved_requests
FROM tickets
"""


def run_ticket_kpis(spark: SparkSession, root: str, month: int | None = None) -> DataFrame:
    return ticket_kpis(load(spark, root, "tickets"), month)


def clinic_summary(tickets: DataFrame) -> DataFrame:
    """Per clinic, all months: requests, director-approved, and everything else pending."""
    approved = F.col("director_approval") == "Approved"
    return (tickets.where(F.col("clinic").isNotNull()).groupBy("clinic")
            .agg(F.count("*").alias("requests"), count_when(approved).alias("approved"))
            .withColumn("pending", F.col("requests") - F.col("approved")))


CLINIC_SUMMARY_SQL = """
SELECT clinic, count(*) AS requests, count(*) FILTER (WHERE director_approval = 'Approved') AS approved,
       count(*) - count(*) FILTER (WHERE director_approval = 'Approved') AS pending
FROM tickets WHERE clinic IS NOT NULL GROUP BY clinic
"""


def run_clinic_summary(spark: SparkSession, root: str) -> DataFrame:
    return clinic_summary(load(spark, root, "tickets"))


def approval_matrix(tickets: DataFrame, month: int | None = None) -> DataFrame:
    """Per approval stage: distinct tickets approved, rejected and pending, and approved
    value. Without a month, rows with month_no below 13 (null months left out).

    Two levels instead of fifteen distinct counts (which Spark would evaluate by
    repeating every row once per distinct expression): rows are first reduced per
    ticket id to a flag per (stage, outcome) and the stage value sums, then summed."""
    t = tickets.where(F.col("month_no") < 13) if month is None else _in_month(tickets, month)
    per_ticket, totals, stages = [], [], []
    for i, (stage, column, previous) in enumerate(APPROVAL_STAGES):
        decision = F.col(column)
        waiting = decision.isNull()
        if previous is not None:
            waiting = waiting & (F.col(previous) == "Approved")
        per_ticket += [
            F.max(F.coalesce(decision == "Approved", F.lit(False))).alias(f"a{i}"),
            F.max(F.coalesce(decision == "Rejected", F.lit(False))).alias(f"r{i}"),
            F.max(F.coalesce(waiting, F.lit(False))).alias(f"p{i}"),
            F.sum(F.when(decision == "Approved", F.col("approved_amount"))).alias(f"v{i}"),
        ]
        counted = F.col("id").isNotNull()
        totals += [count_when(counted & F.col(f"a{i}")).alias(f"a{i}"),
                   count_when(counted & F.col(f"r{i}")).alias(f"r{i}"),
                   count_when(counted & F.col(f"p{i}")).alias(f"p{i}"),
                   _money_sum(f"v{i}").alias(f"v{i}")]
        stages.append(F.struct(F.lit(stage).alias("stage"), F.col(f"a{i}").alias("approved"),
                               F.col(f"r{i}").alias("rejected"), F.col(f"p{i}").alias("pending"),
                               F.col(f"v{i}").alias("approved_value")))
    return t.groupBy("id").agg(*per_ticket).agg(*totals).select(F.inline(F.array(*stages)))


def _approval_sql() -> str:
    parts = []
    for stage, column, previous in APPROVAL_STAGES:
        wait = f"{column} IS NULL" + (f" AND {previous} = 'Approved'" if previous else "")
        parts.append(
            f"SELECT '{stage}' AS stage, count(DISTINCT id) FILTER (WHERE {column} = 'Approved') AS approved, "
            f"count(DISTINCT id) FILTER (WHERE {column} = 'Rejected') AS rejected, "
            f"count(DISTINCT id) FILTER (WHERE {wait}) AS pending, "
            f"CAST(coalesce(sum(approved_amount) FILTER (WHERE {column} = 'Approved'), 0) AS DECIMAL(28,2)) "
            f"AS approved_value FROM tickets WHERE month_no < 13")
    return "\nUNION ALL\n".join(parts)


APPROVAL_MATRIX_SQL = _approval_sql()


def run_approval_matrix(spark: SparkSession, root: str, month: int | None = None) -> DataFrame:
    return approval_matrix(load(spark, root, "tickets"), month)


def category_spend(tickets: DataFrame, month: int | None = None) -> DataFrame:
    """Director-approved amount by (category, month)."""
    t = _in_month(tickets, month).where(
        (F.col("director_approval") == "Approved") & F.col("category").isNotNull() & F.col("month_no").isNotNull())
    return t.groupBy("category", "month_no").agg(_money_sum("approved_amount").alias("approved_value"))


CATEGORY_SPEND_SQL = """
SELECT category, month_no, CAST(coalesce(sum(approved_amount), 0) AS DECIMAL(28,2)) AS approved_value
FROM tickets WHERE director_approval = 'Approved' AND category IS NOT NULL AND month_no IS NOT NULL
GROUP BY category, month_no
"""


def run_category_spend(spark: SparkSession, root: str, month: int | None = None) -> DataFrame:
    return category_spend(load(spark, root, "tickets"), month)


def item_cost(tickets: DataFrame, month: int | None = None) -> DataFrame:
    """Approved amount per issue. With a month: director-approved rows of that month.
    Without: every row whose title is not exactly '' (null titles count), as the
    dashboard has always reported it."""
    if month is None:
        t = tickets.where(F.col("title").isNull() | (F.col("title") != ""))
    else:
        t = tickets.where((F.col("director_approval") == "Approved") & (F.col("month_no") == F.lit(month)))
    return t.where(F.col("issue").isNotNull()).groupBy("issue").agg(_money_sum("approved_amount").alias("cost"))


ITEM_COST_SQL = """
SELECT issue, CAST(coalesce(sum(approved_amount), 0) AS DECIMAL(28,2)) AS cost
FROM tickets WHERE (title IS NULL OR title <> '') AND issue IS NOT NULL GROUP BY issue
"""


def run_item_cost(spark: SparkSession, root: str, month: int | None = None) -> DataFrame:
    return item_cost(load(spark, root, "tickets"), month)


def ticket_listing(tickets: DataFrame) -> DataFrame:
    """Every ticket with facility, details, current approver and status; null text is ''."""
    def blank(c: str):
        return F.coalesce(F.col(c), F.lit(""))
    return tickets.select(F.col("id").alias("ticket"), blank("clinic").alias("facility"),
                          blank("details").alias("details"), blank("approver").alias("pending_with"),
                          blank("main_status").alias("status"))


TICKET_LISTING_SQL = """
SELECT id AS ticket, coalesce(clinic, '') AS facility, coalesce(details, '') AS details,
       coalesce(approver, '') AS pending_with, coalesce(main_status, '') AS status
FROM tickets
"""


def run_ticket_listing(spark: SparkSession, root: str) -> DataFrame:
    return ticket_listing(load(spark, root, "tickets"))


def ticket_issue_counts(tickets: DataFrame) -> DataFrame:
    """Tickets per issue, ranked largest first (ties by issue text), gap-free from 1."""
    counts = tickets.where(F.col("issue").isNotNull()).groupBy("issue").agg(F.count("*").alias("tickets"))
    ranked = with_row_number(counts, [F.col("tickets").desc(), F.col("issue").asc()], "rank")
    return ranked.select("issue", "tickets", F.col("rank").cast("int").alias("rank"))


TICKET_ISSUE_COUNTS_SQL = """
SELECT issue, count(*) AS tickets, CAST(row_number() OVER (ORDER BY count(*) DESC, issue) AS INTEGER) AS rank
FROM tickets WHERE issue IS NOT NULL GROUP BY issue
"""


def run_ticket_issue_counts(spark: SparkSession, root: str) -> DataFrame:
    return ticket_issue_counts(load(spark, root, "tickets"))


def approx_quote_quantiles(tickets: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of quoted amounts per category.

    ``percentile_approx`` keeps a mergeable quantile sketch per group (partial
    aggregation before the shuffle) and always returns observed values; its rank
    error is at most n / accuracy."""
    q = F.percentile_approx("quoted_amount", [0.5, 0.9, 0.99], accuracy)
    return (tickets.where(F.col("category").isNotNull() & F.col("quoted_amount").isNotNull())
            .groupBy("category").agg(q.alias("q"))
            .select("category", *[F.col("q")[i].cast("decimal(18,2)").alias(n)
                                  for i, n in enumerate(["p50", "p90", "p99"])]))


def run_approx_quote_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx_quote_quantiles(load(spark, root, "tickets"))


def month_report(tickets: DataFrame, month: str = "January", year: int = 2025) -> DataFrame:
    """Print-ready approved spend per category in one month, beside the month before.

    ``spend`` and ``previous_spend`` are whole amounts with commas between thousands, ``share`` the
    category's percentage of the month's spend, and ``all_requests`` counts the month's tickets over
    all categories. Only director-approved amounts are spent; a missing amount is 0. Categories
    without a ticket in both months are left out."""
    start = F.make_date(F.lit(year), month_number(F.lit(month)), F.lit(1))
    day = F.col("reported_on")
    now = day >= start
    spent = F.when(F.col("director_approval") == "Approved", F.coalesce("approved_amount", F.lit(0))).otherwise(0)
    rows = (tickets.where((day >= previous_month(start)) & (day < previous_month(start, 1))).groupBy("category")
            .agg(_money_sum(F.when(now, spent)).alias("spend"), _money_sum(F.when(~now, spent)).alias("before"),
                 count_when(now).alias("requests")))
    whole = attach_total(rows, F.struct(F.sum("spend").alias("spend"), F.sum("requests").alias("requests")), "whole")
    share = 100 * F.col("spend").cast("double") / F.nullif(F.col("whole.spend").cast("double"), F.lit(0.0))
    return whole.select("category", format_thousands("spend").alias("spend"), format_thousands("before").alias("previous_spend"),
                        format_percent(F.coalesce(share, F.lit(0.0))).alias("share"), F.col("whole.requests").alias("all_requests"))


MONTH_REPORT_SQL = """
WITH t AS (SELECT category, reported_on >= DATE '2025-01-01' AS now,
                  CASE WHEN director_approval = 'Approved' THEN coalesce(approved_amount, 0) ELSE 0 END AS spent
           FROM tickets WHERE reported_on >= DATE '2024-12-01' AND reported_on < DATE '2025-02-01'),
c AS (SELECT category, coalesce(sum(spent) FILTER (WHERE now), 0) AS spend,
             coalesce(sum(spent) FILTER (WHERE NOT now), 0) AS before, count(*) FILTER (WHERE now) AS requests
      FROM t GROUP BY category),
w AS (SELECT sum(spend) AS spend, CAST(sum(requests) AS BIGINT) AS requests FROM c)
SELECT category, format('{:,}', CAST(round_even(c.spend, 0) AS BIGINT)) AS spend,
       format('{:,}', CAST(round_even(c.before, 0) AS BIGINT)) AS previous_spend,
       CASE WHEN w.spend = 0 THEN '0%'
            ELSE CAST(CAST(round_even(100 * CAST(c.spend AS DOUBLE) / CAST(w.spend AS DOUBLE), 0) AS BIGINT) AS VARCHAR) || '%' END AS share,
       w.requests AS all_requests
FROM c, w
"""


def run_month_report(spark: SparkSession, root: str, month: str = "January", year: int = 2025) -> DataFrame:
    return month_report(load(spark, root, "tickets"), month, year)
