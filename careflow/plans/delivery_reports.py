"""Delivery reports: stage counts per site and cycle, the funnel, achievement tables,
revenue, headline figures and the searchable status listing.

Each report is one scan of ``deliveries`` and one aggregation (partial aggregation
before the shuffle, so a hot site or a hot cycle never concentrates raw rows)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from careflow.functions.columns import count_when, format_day, has_length, percent
from careflow.operators.scope import scope_report
from careflow.session import fresh_folder
from careflow.sources.files import EXACT_CSV
from careflow.sources.tables import load

TARGET = 3827          # bookings expected in one cycle
PRICE = 3000           # revenue per collected package
TEAM = 10              # booking coordinators sharing the target
COLLECTED = ["Full", "Partial"]


def _stage_aggs():
    return [
        F.count("booking_status").alias("booked"),
        F.count("consultation_status").alias("consulted"),
        F.count("dispatched_status").alias("dispatched"),
        count_when(F.col("received_status") == "Received").alias("received"),
        count_when(F.col("collection_status").isin(COLLECTED)).alias("collected"),
        count_when(F.col("location") == F.col("transfer_to")).alias("trans_in"),
        count_when(F.col("location") == F.col("transfer_from")).alias("trans_out"),
        count_when(has_length("mvc", 13)).alias("valid_mvc"),
    ]


def centre_summary(deliveries: DataFrame, cycle: int | None = 1, department: str | None = None,
                   site: str | None = None) -> DataFrame:
    """Per (location, cycle): stage counts, transfers, valid visit codes and rates.

    booked/consulted/dispatched count non-null statuses ('' included); received and
    collected need the exact status. Rows with a null location are left out."""
    scoped = scope_report(deliveries, cycle, department, site).where(F.col("location").isNotNull())
    return (scoped.groupBy("location", "cycle").agg(*_stage_aggs())
            .withColumn("received_pct", percent("received", "dispatched"))
            .withColumn("collected_pct", percent("collected", "received")))


CENTRE_SUMMARY_SQL = """
SELECT location, cycle,
       count(booking_status) AS booked, count(consultation_status) AS consulted,
       count(dispatched_status) AS dispatched,
       count(*) FILTER (WHERE received_status = 'Received') AS received,
       count(*) FILTER (WHERE collection_status IN ('Full', 'Partial')) AS collected,
       count(*) FILTER (WHERE location = transfer_to) AS trans_in,
       count(*) FILTER (WHERE location = transfer_from) AS trans_out,
       count(*) FILTER (WHERE length(mvc) = 13) AS valid_mvc,
       CAST(CASE WHEN count(dispatched_status) = 0 THEN 0 ELSE round_even(CAST(100 AS DOUBLE)
            * count(*) FILTER (WHERE received_status = 'Received') / count(dispatched_status), 0) END AS INTEGER) AS received_pct,
       CAST(CASE WHEN count(*) FILTER (WHERE received_status = 'Received') = 0 THEN 0 ELSE round_even(CAST(100 AS DOUBLE)
            * count(*) FILTER (WHERE collection_status IN ('Full', 'Partial')) / count(*) FILTER (WHERE received_status = 'Received'), 0) END
            AS INTEGER) AS collected_pct
FROM deliveries WHERE cycle = 1 AND location IS NOT NULL
GROUP BY location, cycle
"""


def run_centre_summary(spark: SparkSession, root: str, cycle: int = 1, department: str = "Admin",
                       site: str | None = None) -> DataFrame:
    return centre_summary(load(spark, root, "deliveries"), cycle, department, site)


def region_summary(deliveries: DataFrame, facilities: DataFrame, cycle: int = 1) -> DataFrame:
    """centre_summary of one cycle (no site restriction) rolled up to regions.

    Sites without a facilities entry form the null region."""
    sites = centre_summary(deliveries, cycle, None, None)
    regions = facilities.select("location", "region_name")
    return (sites.join(regions, "location", "left")
            .groupBy("region_name")
            .agg(F.count("*").alias("sites"), F.sum("dispatched").alias("dispatched"),
                 F.sum("received").alias("received"), F.sum("collected").alias("collected"),
                 F.sum("valid_mvc").alias("valid_mvc"))
            .withColumn("received_pct", percent("received", "dispatched"))
            .withColumn("collected_pct", percent("collected", "received")))


REGION_SUMMARY_SQL = """
WITH s AS (
  SELECT location, count(dispatched_status) AS dispatched,
         count(*) FILTER (WHERE received_status = 'Received') AS received,
         count(*) FILTER (WHERE collection_status IN ('Full', 'Partial')) AS collected,
         count(*) FILTER (WHERE length(mvc) = 13) AS valid_mvc
  FROM deliveries WHERE cycle = 1 AND location IS NOT NULL GROUP BY location
), r AS (
  SELECT f.region_name, count(*) AS sites, sum(dispatched) AS dispatched, sum(received) AS received,
         sum(collected) AS collected, sum(valid_mvc) AS valid_mvc
  FROM s LEFT JOIN facilities f ON s.location = f.location GROUP BY f.region_name
)
SELECT region_name, sites, dispatched, received, collected, valid_mvc,
       CAST(CASE WHEN dispatched = 0 THEN 0 ELSE round_even(CAST(100 AS DOUBLE) * received / dispatched, 0) END AS INTEGER) AS received_pct,
       CAST(CASE WHEN received = 0 THEN 0 ELSE round_even(CAST(100 AS DOUBLE) * collected / received, 0) END AS INTEGER) AS collected_pct
FROM r
"""


def run_region_summary(spark: SparkSession, root: str, cycle: int = 1) -> DataFrame:
    return region_summary(load(spark, root, "deliveries"), load(spark, root, "facilities"), cycle)


FUNNEL_STAGES = ["Booked", "Consulted", "Dispatched", "Received", "Full", "Partial", "Collected"]


def delivery_funnel(deliveries: DataFrame, cycle: int = 1, department: str | None = None,
                    site: str | None = None, target: int = TARGET) -> DataFrame:
    """Seven funnel rows with exact-status counts; each rate is over the previous stage,
    the first over the target. One aggregation, then a stack to rows."""
    scoped = scope_report(deliveries, cycle, department, site)
    counts = scoped.agg(
        count_when(F.col("booking_status") == "Booked").alias("Booked"),
        count_when(F.col("consultation_status") == "Consulted").alias("Consulted"),
        count_when(F.col("dispatched_status") == "Dispatched").alias("Dispatched"),
        count_when(F.col("received_status") == "Received").alias("Received"),
        count_when(F.col("collection_status") == "Full").alias("Full"),
        count_when(F.col("collection_status") == "Partial").alias("Partial"),
    ).withColumn("Collected", F.col("Full") + F.col("Partial"))
    rates = {
        "Booked": percent("Booked", F.lit(target)),
        "Consulted": percent("Consulted", "Booked"),
        "Dispatched": percent("Dispatched", "Consulted"),
        "Received": percent("Received", "Dispatched"),
        "Full": F.lit(None).cast("int"),
        "Partial": F.lit(None).cast("int"),
        "Collected": percent("Collected", "Received"),
    }
    rows = F.array(*[F.struct(F.lit(s).alias("stage"), F.col(s).alias("n"), rates[s].alias("rate_pct"))
                     for s in FUNNEL_STAGES])
    return counts.select(F.inline(rows))


DELIVERY_FUNNEL_SQL = """
WITH c AS (
  SELECT count(*) FILTER (WHERE booking_status = 'Booked') AS b, count(*) FILTER (WHERE consultation_status = 'Consulted') AS c,
         count(*) FILTER (WHERE dispatched_status = 'Dispatched') AS d, count(*) FILTER (WHERE received_status = 'Received') AS r,
         count(*) FILTER (WHERE collection_status = 'Full') AS f, count(*) FILTER (WHERE collection_status = 'Partial') AS p
  FROM deliveries WHERE cycle = 1
)
SELECT * FROM (
  SELECT 'Booked' AS stage, b AS n, CAST(round_even(CAST(100 AS DOUBLE) * b / 3827, 0) AS INTEGER) AS rate_pct FROM c
  UNION ALL SELECT 'Consulted', c, CAST(CASE WHEN b = 0 THEN 0 ELSE round_even(CAST(100 AS DOUBLE) * c / b, 0) END AS INTEGER) FROM c
  UNION ALL SELECT 'Dispatched', d, CAST(CASE WHEN c = 0 THEN 0 ELSE round_even(CAST(100 AS DOUBLE) * d / c, 0) END AS INTEGER) FROM c
  UNION ALL SELECT 'Received', r, CAST(CASE WHEN d = 0 THEN 0 ELSE round_even(CAST(100 AS DOUBLE) * r / d, 0) END AS INTEGER) FROM c
  UNION ALL SELECT 'Full', f, NULL FROM c
  UNION ALL SELECT 'Partial', p, NULL FROM c
  UNION ALL SELECT 'Collected', f + p, CAST(CASE WHEN r = 0 THEN 0 ELSE round_even(CAST(100 AS DOUBLE) * (f + p) / r, 0) END AS INTEGER) FROM c
)
"""


def run_delivery_funnel(spark: SparkSession, root: str, cycle: int = 1, department: str = "Admin",
                        site: str | None = None) -> DataFrame:
    return delivery_funnel(load(spark, root, "deliveries"), cycle, department, site)


def doctor_achievement(deliveries: DataFrame, cycle: int = 1, department: str | None = None,
                       site: str | None = None) -> DataFrame:
    """Per doctor: non-null consultations over non-null bookings ('None' is a doctor)."""
    scoped = scope_report(deliveries, cycle, department, site).where(F.col("doctor_name").isNotNull())
    return (scoped.groupBy("doctor_name")
            .agg(F.count("booking_status").alias("booked"), F.count("consultation_status").alias("consulted"))
            .withColumn("achieved_pct", percent("consulted", "booked")))


DOCTOR_ACHIEVEMENT_SQL = """
SELECT doctor_name, count(booking_status) AS booked, count(consultation_status) AS consulted,
       CAST(CASE WHEN count(booking_status) = 0 THEN 0 ELSE round_even(CAST(100 AS DOUBLE)
            * count(consultation_status) / count(booking_status), 0) END AS INTEGER) AS achieved_pct
FROM deliveries WHERE cycle = 1 AND doctor_name IS NOT NULL GROUP BY doctor_name
"""


def run_doctor_achievement(spark: SparkSession, root: str, cycle: int = 1, department: str = "Admin",
                           site: str | None = None) -> DataFrame:
    return doctor_achievement(load(spark, root, "deliveries"), cycle, department, site)


def dispatch_achievement(deliveries: DataFrame, cycle: int = 1, department: str | None = None,
                         site: str | None = None) -> DataFrame:
    """Per site: consulted packages over dispatched ones. The direction of the ratio
    is the one the dashboard has always shown, so the column name says it."""
    scoped = scope_report(deliveries, cycle, department, site).where(F.col("location").isNotNull())
    return (scoped.groupBy("location")
            .agg(F.count("consultation_status").alias("consulted"), F.count("dispatched_status").alias("dispatched"))
            .withColumn("consulted_per_dispatched_pct", percent("consulted", "dispatched")))


DISPATCH_ACHIEVEMENT_SQL = """
SELECT location, count(consultation_status) AS consulted, count(dispatched_status) AS dispatched,
       CAST(CASE WHEN count(dispatched_status) = 0 THEN 0 ELSE round_even(CAST(100 AS DOUBLE)
            * count(consultation_status) / count(dispatched_status), 0) END AS INTEGER) AS consulted_per_dispatched_pct
FROM deliveries WHERE cycle = 1 AND location IS NOT NULL GROUP BY location
"""


def run_dispatch_achievement(spark: SparkSession, root: str, cycle: int = 1, department: str = "Admin",
                             site: str | None = None) -> DataFrame:
    return dispatch_achievement(load(spark, root, "deliveries"), cycle, department, site)


def coordinator_achievement(deliveries: DataFrame, cycle: int = 1, department: str | None = None,
                            site: str | None = None, target: int = TARGET, team: int = TEAM) -> DataFrame:
    """Per booking coordinator: bookings against round(target / team)."""
    share = int(round(target / team))
    scoped = scope_report(deliveries, cycle, department, site).where(F.col("booked_by").isNotNull())
    return (scoped.groupBy("booked_by").agg(F.count("booking_status").alias("bookings"))
            .withColumn("target", F.lit(share).cast("int"))
            .withColumn("achieved_pct", percent("bookings", "target")))


COORDINATOR_ACHIEVEMENT_SQL = """
SELECT booked_by, count(booking_status) AS bookings, 383 AS target,
       CAST(round_even(CAST(100 AS DOUBLE) * count(booking_status) / 383, 0) AS INTEGER) AS achieved_pct
FROM deliveries WHERE cycle = 1 AND booked_by IS NOT NULL GROUP BY booked_by
"""


def run_coordinator_achievement(spark: SparkSession, root: str, cycle: int = 1, department: str = "Admin",
                                site: str | None = None) -> DataFrame:
    return coordinator_achievement(load(spark, root, "deliveries"), cycle, department, site)


def centre_stage_counts(deliveries: DataFrame, cycle: int = 1, department: str | None = None,
                        site: str | None = None) -> DataFrame:
    """Per site: rows, dispatches and the receipt and collection flag totals."""
    scoped = scope_report(deliveries, cycle, department, site).where(F.col("location").isNotNull())
    return scoped.groupBy("location").agg(
        F.count("*").alias("n_rows"), F.count("dispatched_status").alias("dispatched"),
        count_when(F.col("received_status") == "Received").alias("received_flags"),
        count_when(F.col("collection_status").isin(COLLECTED)).alias("collected_flags"))


CENTRE_STAGE_COUNTS_SQL = """
SELECT location, count(*) AS n_rows, count(dispatched_status) AS dispatched,
       count(*) FILTER (WHERE received_status = 'Received') AS received_flags,
       count(*) FILTER (WHERE collection_status IN ('Full', 'Partial')) AS collected_flags
FROM deliveries WHERE cycle = 1 AND location IS NOT NULL GROUP BY location
"""


def run_centre_stage_counts(spark: SparkSession, root: str, cycle: int = 1, department: str = "Admin",
                            site: str | None = None) -> DataFrame:
    return centre_stage_counts(load(spark, root, "deliveries"), cycle, department, site)


def cycle_revenue(deliveries: DataFrame, department: str | None = None, site: str | None = None,
                  price: int = PRICE) -> DataFrame:
    """Per cycle: non-null collection statuses ('' counts) and their revenue."""
    scoped = scope_report(deliveries, None, department, site)
    return (scoped.groupBy("cycle").agg(F.count("collection_status").alias("footfalls"))
            .withColumn("revenue", F.col("footfalls") * F.lit(price).cast("bigint")))


CYCLE_REVENUE_SQL = """
SELECT cycle, count(collection_status) AS footfalls, count(collection_status) * 3000 AS revenue
FROM deliveries GROUP BY cycle
"""


def run_cycle_revenue(spark: SparkSession, root: str, department: str = "Admin",
                      site: str | None = None) -> DataFrame:
    return cycle_revenue(load(spark, root, "deliveries"), department, site)


def headline_kpis(deliveries: DataFrame, cycle: int = 1, department: str | None = None,
                  site: str | None = None, target: int = TARGET, price: int = PRICE) -> DataFrame:
    """One row of headline figures; code and transfer totals skip null locations, as the
    per-site summary does."""
    scoped = scope_report(deliveries, cycle, department, site)
    located = F.col("location").isNotNull()
    k = scoped.agg(
        count_when(F.col("collection_status").isin(COLLECTED)).alias("footfalls"),
        count_when(located & has_length("mvc", 13)).alias("valid_mvc"),
        count_when(located & (F.col("location") == F.col("transfer_to"))).alias("trans_in"),
        count_when(located & (F.col("location") == F.col("transfer_from"))).alias("trans_out"))
    return k.select(
        "footfalls",
        (F.col("footfalls") * F.lit(price).cast("bigint")).alias("revenue"),
        percent("footfalls", F.lit(target)).alias("footfall_pct"),
        percent(F.col("footfalls") * F.lit(price).cast("bigint"), F.lit(target * price)).alias("revenue_pct"),
        "valid_mvc",
        percent("valid_mvc", "footfalls").alias("valid_mvc_pct"),
        "trans_in", "trans_out")


HEADLINE_KPIS_SQL = """
WITH k AS (
  SELECT count(*) FILTER (WHERE collection_status IN ('Full', 'Partial')) AS footfalls,
         count(*) FILTER (WHERE location IS NOT NULL AND length(mvc) = 13) AS valid_mvc,
         count(*) FILTER (WHERE location IS NOT NULL AND location = transfer_to) AS trans_in,
         count(*) FILTER (WHERE location IS NOT NULL AND location = transfer_from) AS trans_out
  FROM deliveries WHERE cycle = 1
)
SELECT footfalls, footfalls * 3000 AS revenue,
       CAST(round_even(CAST(100 AS DOUBLE) * footfalls / 3827, 0) AS INTEGER) AS footfall_pct,
       CAST(round_even(CAST(100 AS DOUBLE) * (footfalls * 3000) / (3827 * 3000), 0) AS INTEGER) AS revenue_pct,
       valid_mvc,
       CAST(CASE WHEN footfalls = 0 THEN 0 ELSE round_even(CAST(100 AS DOUBLE) * valid_mvc / footfalls, 0) END AS INTEGER) AS valid_mvc_pct,
       trans_in, trans_out
FROM k
"""


def run_headline_kpis(spark: SparkSession, root: str, cycle: int = 1, department: str = "Admin",
                      site: str | None = None) -> DataFrame:
    return headline_kpis(load(spark, root, "deliveries"), cycle, department, site)


LISTING_COLUMNS = ["patient_name", "uhid", "mobile", "location", "cycle", "dispatched_status",
                   "dispatched_date", "received_status", "collection_status", "collection_date",
                   "transfer_from", "transfer_to", "mvc"]
SEARCH_MODES = ("contains", "not_contains", "starts_with", "ends_with")


def status_listing(deliveries: DataFrame, cycle: int = 1, department: str | None = None,
                   site: str | None = None, mode: str | None = None, term: str | None = None) -> DataFrame:
    """Per-package status listing with dates as day-first text, optionally searched.

    A record matches when any listed column, lower-cased, satisfies the mode with the
    lower-cased term; for not_contains, when no column contains it. Null columns never
    match. The search is one predicate over the row, evaluated in the scan."""
    scoped = scope_report(deliveries, cycle, department, site)
    listing = scoped.select(
        "id", "patient_name", "uhid", "mobile", "location", "cycle", "dispatched_status",
        format_day("dispatched_date").alias("dispatched_date"), "received_status", "collection_status",
        format_day("collection_date").alias("collection_date"), "transfer_from", "transfer_to", "mvc")
    if mode is None or term is None:
        return listing
    if mode not in SEARCH_MODES:
        raise ValueError(f"unknown search mode {mode!r}")
    needle = F.lit(term.lower())
    tests = []
    for name in LISTING_COLUMNS:
        text = F.lower(F.col(name).cast("string"))
        if mode in ("contains", "not_contains"):
            tests.append(F.coalesce(F.contains(text, needle), F.lit(False)))
        elif mode == "starts_with":
            tests.append(F.coalesce(F.startswith(text, needle), F.lit(False)))
        else:
            tests.append(F.coalesce(F.endswith(text, needle), F.lit(False)))
    hit = tests[0]
    for t in tests[1:]:
        hit = hit | t
    return listing.where(~hit if mode == "not_contains" else hit)


STATUS_LISTING_SQL = """
SELECT id, patient_name, uhid, mobile, location, cycle, dispatched_status,
       strftime(dispatched_date, '%d/%m/%Y') AS dispatched_date, received_status, collection_status,
       strftime(collection_date, '%d/%m/%Y') AS collection_date, transfer_from, transfer_to, mvc
FROM deliveries WHERE cycle = 1
"""


def export_csv(df: DataFrame, path: str) -> str:
    """Write a headered CSV folder (no index column); each task writes its own part."""
    df.write.options(**EXACT_CSV).mode("errorifexists").csv(path)
    return path


def run_status_listing(spark: SparkSession, root: str, cycle: int = 1, department: str = "Admin",
                       site: str | None = None, mode: str | None = None, term: str | None = None,
                       out_path: str | None = None) -> DataFrame:
    """Build the listing, export it as CSV, and return it."""
    listing = status_listing(load(spark, root, "deliveries"), cycle, department, site, mode, term)
    export_csv(listing, out_path or fresh_folder(spark, "status-listing"))
    return listing


def approx_patients_per_centre(deliveries: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct patients per (site, cycle) over the whole history.

    HyperLogLog++ sketches merge across tasks, so a hot site costs one sketch per
    task rather than a shuffle of its patient ids; small groups are counted exactly
    by the sketch's sparse mode."""
    return (deliveries.where(F.col("location").isNotNull()).groupBy("location", "cycle")
            .agg(F.approx_count_distinct("uhid", rsd).alias("patients")))


def run_approx_patients_per_centre(spark: SparkSession, root: str) -> DataFrame:
    return approx_patients_per_centre(load(spark, root, "deliveries"))


def stage_turnaround_days(deliveries: DataFrame) -> DataFrame:
    """Per (site, cycle): packages, and the median days from booking to dispatch, to
    receipt and to collection over packages with both dates (null when none).

    ``median`` is exact; its per-group state counts distinct day differences, which
    stay few however many packages a site holds."""
    d = deliveries.where(F.col("location").isNotNull())

    def days(c: str):
        return F.datediff(F.col(c), F.col("booking_date")).cast("double")
    return d.groupBy("location", "cycle").agg(
        F.count("*").alias("packages"),
        F.median(days("dispatched_date")).alias("median_days_to_dispatch"),
        F.median(days("received_date")).alias("median_days_to_receipt"),
        F.median(days("collection_date")).alias("median_days_to_collection"))


STAGE_TURNAROUND_DAYS_SQL = """
SELECT location, cycle, count(*) AS packages,
       median(CAST(dispatched_date - booking_date AS DOUBLE)) AS median_days_to_dispatch,
       median(CAST(received_date - booking_date AS DOUBLE)) AS median_days_to_receipt,
       median(CAST(collection_date - booking_date AS DOUBLE)) AS median_days_to_collection
FROM deliveries WHERE location IS NOT NULL GROUP BY location, cycle
"""


def run_stage_turnaround_days(spark: SparkSession, root: str) -> DataFrame:
    return stage_turnaround_days(load(spark, root, "deliveries"))
