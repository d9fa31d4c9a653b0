"""What was known when: case totals as published over time, and how far recent days still have to grow.

Both follow the changes that reports make to a day's count.  A change is counted in the period in which it
arrived, so what was known at any moment is a sum of changes, and no past state is rebuilt.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casepanel.operators.cases import valid_reports


def count_changes(reports: DataFrame, arrival: Column) -> DataFrame:
    """(country, date, arrival, confirmed, before): each day's count after and before the reports of a period.

    ``arrival`` is the period in which a report came in; it must grow with ``reported_at``.  ``before`` is
    NULL in the first period that knows the day.  Reports of a period are reduced to the last one first, map-side.
    """
    last = (valid_reports(reports).groupBy("country", "date", arrival.alias("arrival"))
            .agg(F.max(F.struct("reported_at", "confirmed")).alias("last")))
    in_order = Window.partitionBy("country", "date").orderBy("arrival")
    return last.select("country", "date", "arrival", F.col("last.confirmed").alias("confirmed"),
                       F.lag("last.confirmed").over(in_order).alias("before"))


def release_history(reports: DataFrame) -> DataFrame:
    """Each country's total at the end of each month with reports, split into added and revised days."""
    changes = count_changes(reports, F.trunc(F.to_date("reported_at"), "month"))
    new, change = F.col("before").isNull(), F.col("confirmed") - F.col("before")
    months = changes.groupBy("country", F.col("arrival").alias("month")).agg(
        F.sum(F.when(new, F.col("confirmed")).otherwise(0)).alias("added_confirmed"),
        F.sum(F.when(new, 0).otherwise(change)).cast("bigint").alias("revised_confirmed"),
        F.count_if(change != 0).alias("revised_days"))
    so_far = Window.partitionBy("country").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    total = F.sum(F.col("added_confirmed") + F.col("revised_confirmed")).over(so_far)
    return months.select("country", "month", total.alias("total_confirmed"), "added_confirmed",
                         "revised_confirmed", "revised_days")


def nowcast(reports: DataFrame, as_of: dt.date, window: int = 28) -> DataFrame:
    """World counts of the latest ``window`` days as known on ``as_of``, scaled up to what they will become.

    The factor for a day that is n days old is how much the counts of all older days grew from n to
    ``window`` days after the day.  ``final_confirmed`` is what the whole log says, for comparison.
    """
    delay = F.datediff(F.to_date("reported_at"), F.col("date"))
    # one row per date and delay, so its size is bounded by the calendar
    world = (count_changes(reports, delay)
             .groupBy("date", F.col("arrival").alias("delay"))
             .agg(F.sum(F.col("confirmed") - F.coalesce("before", F.lit(0))).alias("change")))
    today = F.lit(as_of)
    grown = world.where((F.col("date") <= F.date_sub(today, window)) & (F.col("delay") <= window))
    known_after = (grown.groupBy("delay").agg(F.sum("change").alias("change"))
                   .select(F.explode(F.sequence("delay", F.lit(window))).alias("delay_days"), "change")
                   .groupBy("delay_days").agg(F.sum("change").alias("known")))
    complete = F.max(F.when(F.col("delay_days") == window, F.col("known"))).over(Window.partitionBy())  # a row per delay
    growth = known_after.select("delay_days", F.when(F.col("known") != 0, complete / F.col("known")).alias("growth"))

    age = F.datediff(today, F.col("date"))
    days = (world.where((F.col("date") > F.date_sub(today, window)) & (F.col("date") <= today))
            .groupBy("date", age.alias("delay_days"))
            .agg(F.sum(F.when(F.col("delay") <= age, F.col("change"))).alias("known_confirmed"),
                 F.sum("change").alias("final_confirmed"))
            .where("known_confirmed IS NOT NULL"))  # a NULL sum: no report had arrived
    return days.join(growth, "delay_days", "left").select(
        "date", "delay_days", "known_confirmed", (F.col("known_confirmed") * F.col("growth")).alias("estimated_confirmed"),
        "final_confirmed")


def value_history(reports: DataFrame) -> DataFrame:
    """One row per period in which a date and country kept one current value.

    ``valid_to`` is the start of the next period, NULL for the last.  Of reports that arrived at the same
    moment the largest counts; one that repeats the current value begins no period.
    """
    arrived = valid_reports(reports).groupBy("date", "country", "reported_at").agg(F.max("confirmed").alias("confirmed"))
    in_order = Window.partitionBy("date", "country").orderBy("reported_at")
    begun = arrived.withColumn("before", F.lag("confirmed").over(in_order)).where("before IS NULL OR before <> confirmed")
    return begun.select("date", "country", "confirmed", F.col("reported_at").alias("valid_from"),
                        F.lead("reported_at").over(in_order).alias("valid_to"))


def cases_known_at(history: DataFrame, moment: dt.datetime) -> DataFrame:
    """The case table (date, country, confirmed) as it was at ``moment``."""
    then = F.lit(moment).cast("timestamp_ntz")
    return (history.where((F.col("valid_from") <= then) & (F.col("valid_to").isNull() | (F.col("valid_to") > then)))
            .select("date", "country", "confirmed"))
