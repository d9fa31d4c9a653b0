"""Time-series measures over the current case table.

Per-country windows are partitioned by country and ordered by date.  A country's series has at
most one row per calendar day, so one window partition is bounded by the length of the calendar,
not by the size of the data.  Range frames over the day number implement calendar windows
("the last 7 days") without filling gaps first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casepanel.functions import integer_ratio, month_start, season, week_start, weekend_flag

def _day():
    return F.unix_date(F.col("date"))


def _by_country_days(lower: int, upper: int = 0):
    return (Window.partitionBy("country").orderBy(_day().cast("bigint"))
            .rangeBetween(lower, upper))


def calendar_features(current: DataFrame) -> DataFrame:
    return current.select("date", "country", "confirmed", weekend_flag("date").alias("weekend"),
                          season("date").alias("season"))


def rolling_sum(current: DataFrame, days: int = 7) -> DataFrame:
    """Sum, mean over ``days`` calendar days and number of reported days, ending at each row."""
    w = _by_country_days(-(days - 1))
    return current.select(
        "date", "country", "confirmed",
        F.sum("confirmed").over(w).alias("sum_7d"),
        (F.sum("confirmed").over(w) / F.lit(float(days))).alias("avg_7d"),
        F.count(F.lit(1)).over(w).alias("days_7d"))


def cumulative(current: DataFrame) -> DataFrame:
    w = (Window.partitionBy("country").orderBy("date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return current.select("date", "country", "confirmed",
                          F.sum("confirmed").over(w).alias("cumulative"))


def weekly(current: DataFrame) -> DataFrame:
    return (current.groupBy("country", week_start("date").alias("week_start"))
            .agg(F.sum("confirmed").alias("confirmed"), F.count(F.lit(1)).alias("days")))


def incidence(current: DataFrame, lookup: DataFrame, days: int = 14,
              per: int = 100_000) -> DataFrame:
    """Cases over the last ``days`` calendar days per ``per`` people of the lookup population."""
    pop = (lookup.where(F.col("province").isNull()).groupBy("country")
           .agg(F.max("population").alias("population")))
    w = _by_country_days(-(days - 1))
    sums = current.select("date", "country", F.sum("confirmed").over(w).alias("cases_14d"))
    return (sums.join(pop, "country", "left")
            .select("date", "country", "cases_14d", "population",
                    integer_ratio("cases_14d", "population", per).alias("rate_14d")))


def world_daily(current: DataFrame) -> DataFrame:
    return (current.groupBy("date")
            .agg(F.sum("confirmed").alias("world_confirmed"), F.count(F.lit(1)).alias("countries")))


def peak_day(current: DataFrame) -> DataFrame:
    """Largest daily count per country and the earliest day it occurred."""
    best = F.max(F.struct(F.col("confirmed"), (-_day()).alias("neg_day")))
    return (current.groupBy("country").agg(best.alias("b"))
            .select("country", F.date_from_unix_date(-F.col("b.neg_day")).alias("peak_date"),
                    F.col("b.confirmed").alias("peak_confirmed")))


def first_case_day(current: DataFrame) -> DataFrame:
    agg = current.groupBy("country").agg(
        F.min(F.when(F.col("confirmed") > 0, F.col("date"))).alias("first_case_date"),
        F.max("date").alias("last_date"))
    return (agg.where(F.col("first_case_date").isNotNull())
            .select("country", "first_case_date", "last_date",
                    F.datediff("last_date", "first_case_date").cast("int").alias("days_since_first")))


def coverage_gaps(current: DataFrame) -> DataFrame:
    """Span, reported days, missing days and the longest run of missing days per country."""
    w = Window.partitionBy("country").orderBy("date")
    gaps = current.select("country", "date",
                          (F.datediff("date", F.lag("date").over(w)) - 1).alias("gap"))
    return (gaps.groupBy("country")
            .agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"),
                 F.count(F.lit(1)).alias("days_reported"),
                 F.coalesce(F.max("gap"), F.lit(0)).cast("bigint").alias("longest_gap"))
            .select("country", "first_date", "last_date", "days_reported",
                    (F.datediff("last_date", "first_date") + 1 - F.col("days_reported"))
                    .cast("bigint").alias("missing_days"), "longest_gap"))


def filled_series(current: DataFrame) -> DataFrame:
    """Every calendar day from each country's first to last row; missing days are 0, marked.

    The day list is generated per country from its own span (``sequence`` + ``explode``), so no
    global calendar is joined and no country's series passes through one task.
    """
    spans = current.groupBy("country").agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    days = spans.select("country", F.explode(F.sequence("lo", "hi")).alias("date"))
    joined = days.join(current.select("country", "date", "confirmed"), ["country", "date"], "left")
    return joined.select("country", "date",
                         F.coalesce(F.col("confirmed"), F.lit(0)).cast("bigint").alias("confirmed"),
                         F.col("confirmed").isNull().alias("filled"))


def monthly_top(current: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` countries with most cases in each month.

    Spark plans the ``row_number() <= k`` filter as a group limit that also runs before the
    shuffle, so a month sends at most ``k`` rows per map task.
    """
    totals = (current.groupBy(month_start("date").alias("month"), "country")
              .agg(F.sum("confirmed").alias("confirmed")))
    w = Window.partitionBy("month").orderBy(F.col("confirmed").desc(), F.col("country").asc())
    return (totals.withColumn("month_rank", F.row_number().over(w))
            .where(F.col("month_rank") <= k)
            .select("month", F.col("month_rank").cast("int"), "country", "confirmed"))


def season_totals(current: DataFrame) -> DataFrame:
    feats = calendar_features(current)
    return (feats.groupBy("country", F.year("date").alias("year"), "season")
            .agg(F.sum("confirmed").alias("confirmed"),
                 F.sum(F.when(F.col("weekend") == 1, F.col("confirmed")).otherwise(F.lit(0)))
                 .alias("weekend_confirmed"),
                 F.count(F.lit(1)).alias("days")))


def weekend_effect(current: DataFrame) -> DataFrame:
    feats = calendar_features(current)
    agg = feats.groupBy("country").agg(
        F.avg(F.when(F.col("weekend") == 0, F.col("confirmed"))).alias("weekday_mean"),
        F.avg(F.when(F.col("weekend") == 1, F.col("confirmed"))).alias("weekend_mean"),
        F.count(F.when(F.col("weekend") == 0, F.lit(1))).alias("n0"),
        F.count(F.when(F.col("weekend") == 1, F.lit(1))).alias("n1"))
    return (agg.where((F.col("n0") > 0) & (F.col("n1") > 0))
            .select("country", "weekday_mean", "weekend_mean",
                    F.when(F.col("weekday_mean") != 0,
                           F.col("weekend_mean") / F.col("weekday_mean")).alias("ratio")))


def tests_asof(current: DataFrame, tests: DataFrame, entity: str = "tests performed") -> DataFrame:
    """For each case day, the latest test count of one kind dated on or before it.

    As-of join without a range join: case and test days are stacked per country, ordered by
    date (tests before cases on the same day), and the last test seen is carried forward.
    """
    counts = (tests.where((F.col("entity") == F.lit(entity)) & F.col("tests_performed").isNotNull())
              .groupBy("country", "date").agg(F.max("tests_performed").alias("tests_performed")))
    stacked = (current.select("country", "date", "confirmed", F.lit(1).alias("kind"),
                              F.lit(None).cast("bigint").alias("t_count"),
                              F.lit(None).cast("date").alias("t_date"))
               .unionByName(counts.select("country", "date", F.lit(None).cast("bigint").alias("confirmed"),
                                          F.lit(0).alias("kind"),
                                          F.col("tests_performed").alias("t_count"),
                                          F.col("date").alias("t_date"))))
    w = (Window.partitionBy("country").orderBy("date", "kind")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carried = stacked.select(
        "country", "date", "confirmed", "kind",
        F.last("t_date", ignorenulls=True).over(w).alias("tests_date"),
        F.last("t_count", ignorenulls=True).over(w).alias("tests_performed"))
    return (carried.where(F.col("kind") == 1)
            .select("date", "country", "confirmed", "tests_date", "tests_performed"))


def test_positivity(current: DataFrame, tests: DataFrame,
                    entity: str = "tests performed") -> DataFrame:
    counts = (tests.where((F.col("entity") == F.lit(entity)) & F.col("tests_performed").isNotNull())
              .groupBy("country", "date").agg(F.max("tests_performed").alias("tests")))
    return (current.join(counts, ["country", "date"], "inner")
            .select("date", "country", "confirmed", "tests",
                    integer_ratio("confirmed", "tests", 100).alias("positivity_pct")))


def positivity_window(daily: DataFrame, days: int = 7) -> DataFrame:
    """Positivity over the ``days`` calendar days ending at each row of ``daily``.

    ``daily`` holds one row per (country, date) with ``confirmed`` and ``tests`` (the output of
    :func:`test_positivity`).  Summing both counts over the window before dividing smooths the
    day-to-day noise of the daily ratio and bridges days without a test report.  The window is
    partitioned by country; each partition holds at most one row per day.
    """
    w = _by_country_days(-(days - 1))
    sums = daily.select("date", "country",
                        F.sum("confirmed").over(w).alias("cases_7d"),
                        F.sum("tests").over(w).alias("tests_7d"),
                        F.count(F.lit(1)).over(w).alias("days_7d"))
    return sums.withColumn("positivity_7d_pct", integer_ratio("cases_7d", "tests_7d", 100))


def outlier_days(current: DataFrame, k: float = 5.0) -> DataFrame:
    """Rows whose count is more than ``k`` median absolute deviations from the country median.

    Medians are exact (``median`` averages the two middle values of an even count).
    """
    med = current.groupBy("country").agg(F.median("confirmed").alias("median"))
    dev = current.join(med, "country").withColumn(
        "absdev", F.abs(F.col("confirmed") - F.col("median")))
    mad = dev.groupBy("country").agg(F.median("absdev").alias("mad"))
    return (dev.join(mad, "country")
            .where((F.col("mad") > 0) & (F.col("absdev") > F.lit(k) * F.col("mad")))
            .select("date", "country", "confirmed", F.col("median").cast("double"),
                    F.col("mad").cast("double")))
