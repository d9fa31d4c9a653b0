"""Case report log: validation, quarantine and the current case table.

A (date, country) may be reported many times; the *current* row is the valid report with the
latest ``reported_at`` (ties to the larger ``confirmed``).  Choosing it is an aggregate, not a
window, so Spark combines repeats map-side before the shuffle: a key that is re-sent thousands
of times costs one row per map task, not thousands of shuffled rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CASE_COLUMNS = ["date", "country", "confirmed", "reported_at"]

# Reasons a report is rejected, in the order they are tested.
REJECT_REASONS = ("null_date", "null_country", "null_confirmed", "date_after_report")


def reject_reason():
    """The first failed check of a case report, or NULL for a valid one."""
    return (F.when(F.col("date").isNull(), F.lit("null_date"))
            .when(F.col("country").isNull(), F.lit("null_country"))
            .when(F.col("confirmed").isNull(), F.lit("null_confirmed"))
            .when(F.col("date") > F.to_date(F.col("reported_at")), F.lit("date_after_report")))


def valid_reports(reports: DataFrame) -> DataFrame:
    """Reports with date, country and confirmed set, dated no later than their arrival day."""
    return reports.where(
        F.col("date").isNotNull() & F.col("country").isNotNull() & F.col("confirmed").isNotNull()
        & (F.col("date") <= F.to_date(F.col("reported_at"))))


def rejected_reports(reports: DataFrame) -> DataFrame:
    """Every report that fails validation, with its reason; repeated rows stay repeated."""
    return (reports.select(*CASE_COLUMNS, reject_reason().alias("reason"))
            .where(F.col("reason").isNotNull()))


def latest_per_key(reports: DataFrame) -> DataFrame:
    """One row per (date, country): the latest report, ties to the larger confirmed."""
    latest = F.max(F.struct("reported_at", "confirmed")).alias("latest")
    return (reports.groupBy("date", "country").agg(latest)
            .select("date", "country", F.col("latest.confirmed").alias("confirmed"),
                    F.col("latest.reported_at").alias("reported_at")))


def current_cases(reports: DataFrame) -> DataFrame:
    """The current case table: latest valid report per (date, country).

    Country names are taken exactly as stored.  Exact repeats cannot change the latest row, so
    no separate de-duplication pass is needed.
    """
    return latest_per_key(valid_reports(reports))


def revision_history(reports: DataFrame) -> DataFrame:
    """How often each valid (date, country) was reported and whether its value changed."""
    rows = valid_reports(reports).select(*CASE_COLUMNS)
    first = F.min(F.struct(F.col("reported_at"), (-F.col("confirmed")).alias("neg")))
    last = F.max(F.struct("reported_at", "confirmed"))
    per_key = (rows.repartition("date", "country").dropDuplicates()
               .groupBy("date", "country")
               .agg(F.count(F.lit(1)).alias("reports"), first.alias("first"), last.alias("last"),
                    F.min("confirmed").alias("lo"), F.max("confirmed").alias("hi")))
    return per_key.select(
        "date", "country", "reports",
        (-F.col("first.neg")).alias("first_confirmed"),
        F.col("last.confirmed").alias("last_confirmed"),
        (F.col("lo") != F.col("hi")).alias("changed"))


def late_reports(reports: DataFrame, max_days: int = 7) -> DataFrame:
    """Valid reports (exact repeats once) that arrived more than ``max_days`` after their date."""
    days_late = F.datediff(F.to_date("reported_at"), F.col("date"))
    return (valid_reports(reports).select(*CASE_COLUMNS).dropDuplicates()
            .withColumn("days_late", days_late.cast("int"))
            .where(F.col("days_late") > F.lit(max_days)))


def merge_reports(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert a batch of raw reports into a current case table.

    Only valid reports take part.  Keeping the latest of the stored row and the batch rows per
    key is the same aggregate as building the table from scratch, so merging is order-free and
    merging a batch twice changes nothing.
    """
    return latest_per_key(current.select(*CASE_COLUMNS).unionByName(
        valid_reports(batch).select(*CASE_COLUMNS)))
