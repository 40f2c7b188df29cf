"""Reports that plan the next steps of the delivery programme: which uncollected packages to
recall, what to pack for the next dispatch, and how long patients stay.

A package is all delivery records that share patient number and cycle, since a retried insert
can store one twice."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from careflow.sources.tables import load

AS_OF = dt.date(2025, 12, 31)
RECALL_DAYS = 30
COLLECTED = ["Full", "Partial"]


def _plain(name: str) -> Column:
    """Lower case without outer white space, so that spellings of one name agree."""
    return F.regexp_replace(F.lower(F.col(name)), r"^\s+|\s+$", "")


def _plain_sql(name: str) -> str:
    return f"regexp_replace(lower({name}), '^\\s+|\\s+$', '', 'g')"


def site_stock_at_risk(deliveries: DataFrame, as_of: dt.date = AS_OF, days: int = RECALL_DAYS) -> DataFrame:
    """Per site, packages received more than ``days`` days before ``as_of`` and not collected.

    Records are reduced to one row per package and site first, so the window that spreads a
    collection over its package only sees the few sites of each package."""
    at_site = (F.col("received_status") == "Received") & F.coalesce(F.col("transaction_type") != "Transfer Out", F.lit(True))
    places = deliveries.groupBy("uhid", "cycle", _plain("location").alias("site")).agg(
        F.max(F.when(at_site, F.col("received_date"))).alias("received"),
        F.max(F.coalesce(F.col("collection_status").isin(COLLECTED), F.lit(False))).alias("collected"))
    waiting = (places.withColumn("collected", F.max("collected").over(Window.partitionBy("uhid", "cycle")))
               .where(~F.col("collected") & F.col("site").isNotNull() & (F.datediff(F.lit(as_of), "received") > days)))
    return waiting.groupBy("site").agg(F.count("*").alias("packages"), F.count_distinct("uhid").alias("patients"),
                                       F.min("received").alias("oldest_received_date"))


SITE_STOCK_AT_RISK_SQL = f"""
WITH done AS (SELECT DISTINCT uhid, cycle FROM deliveries WHERE collection_status IN ('Full', 'Partial')),
p AS (SELECT uhid, cycle, {_plain_sql('location')} AS site, max(received_date) AS received FROM deliveries d
      WHERE received_status = 'Received' AND transaction_type IS DISTINCT FROM 'Transfer Out' AND location IS NOT NULL
        AND NOT EXISTS (SELECT 1 FROM done WHERE done.uhid IS NOT DISTINCT FROM d.uhid
                                             AND done.cycle IS NOT DISTINCT FROM d.cycle)
      GROUP BY ALL)
SELECT site, count(*) AS packages, count(DISTINCT uhid) AS patients, min(received) AS oldest_received_date
FROM p WHERE DATE '2025-12-31' - received > 30 GROUP BY site
"""


def run_site_stock_at_risk(spark: SparkSession, root: str, as_of: dt.date = AS_OF, days: int = RECALL_DAYS) -> DataFrame:
    return site_stock_at_risk(load(spark, root, "deliveries"), as_of, days)


def dispatch_packing_list(deliveries: DataFrame, prescriptions: DataFrame) -> DataFrame:
    """Per site and medicine, packages and quantity to pack for consulted packages that are not
    dispatched. Packages whose patient has no usable prescription line count under a null item.

    The record with the smallest id speaks for its package. Lines are summed per patient and
    medicine before they meet the packages."""
    packages = deliveries.groupBy("uhid", "cycle").agg(
        F.max(F.coalesce(F.col("dispatched_status") == "Dispatched", F.lit(False))).alias("dispatched"),
        F.min_by(F.struct("consultation_status", _plain("location").alias("site")), F.col("id")).alias("first"))
    waiting = (packages.where(~F.col("dispatched") & (F.col("first.consultation_status") == "Consulted"))
               .select("uhid", F.col("first.site").alias("site")))
    needs = (prescriptions.where((F.col("quantity") > 0) & (_plain("item_name") != ""))
             .groupBy("uhid", _plain("item_name").alias("item")).agg(F.sum("quantity").alias("needed")))
    return waiting.join(needs, "uhid", "left").groupBy("site", "item").agg(
        F.count("*").alias("packages"), F.coalesce(F.sum("needed"), F.lit(0)).cast("bigint").alias("quantity"))


DISPATCH_PACKING_LIST_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY uhid, cycle ORDER BY id) AS rn,
                  count(*) FILTER (WHERE dispatched_status = 'Dispatched') OVER (PARTITION BY uhid, cycle) AS sent
           FROM deliveries),
w AS (SELECT uhid, cycle, {_plain_sql('location')} AS site FROM r
      WHERE rn = 1 AND sent = 0 AND consultation_status = 'Consulted'),
l AS (SELECT uhid, {_plain_sql('item_name')} AS item, quantity FROM prescriptions
      WHERE quantity > 0 AND {_plain_sql('item_name')} <> '')
SELECT site, item, count(DISTINCT (w.uhid, cycle)) AS packages, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity
FROM w LEFT JOIN l ON w.uhid = l.uhid GROUP BY site, item
"""


def run_dispatch_packing_list(spark: SparkSession, root: str) -> DataFrame:
    return dispatch_packing_list(load(spark, root, "deliveries"), load(spark, root, "prescriptions"))


def patient_retention(deliveries: DataFrame) -> DataFrame:
    """Per month of first collection, how many of its patients collect in each later month."""
    active = (deliveries.where(F.col("collection_status").isin(COLLECTED) & F.col("collection_date").isNotNull()
                               & F.col("uhid").isNotNull())
              .select("uhid", F.trunc("collection_date", "month").alias("month")).distinct())
    cohorts = active.withColumn("cohort_month", F.min("month").over(Window.partitionBy("uhid")))
    since = ((F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")).cast("int")
    counts = cohorts.groupBy("cohort_month", since.alias("months_since")).agg(F.count("*").alias("patients"))
    # Everyone collects in the first month of their own cohort, so that count is its size.
    size = F.max(F.when(F.col("months_since") == 0, F.col("patients"))).over(Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_size", size).withColumn("pct", 100.0 * F.col("patients") / F.col("cohort_size"))


PATIENT_RETENTION_SQL = """
WITH c AS (SELECT DISTINCT uhid, CAST(date_trunc('month', collection_date) AS DATE) AS month FROM deliveries
           WHERE collection_status IN ('Full', 'Partial') AND collection_date IS NOT NULL AND uhid IS NOT NULL),
f AS (SELECT uhid, min(month) AS cohort_month FROM c GROUP BY uhid),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM f GROUP BY cohort_month)
SELECT f.cohort_month, CAST(date_diff('month', f.cohort_month, c.month) AS INTEGER) AS months_since,
       count(*) AS patients, s.cohort_size, 100.0 * count(*) / s.cohort_size AS pct
FROM c JOIN f USING (uhid) JOIN s ON s.cohort_month = f.cohort_month GROUP BY f.cohort_month, c.month, s.cohort_size
"""


def run_patient_retention(spark: SparkSession, root: str) -> DataFrame:
    return patient_retention(load(spark, root, "deliveries"))
