"""How well the case forecast would have done: forecasts from the end of each past month, in one pass."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casepanel.operators.analytics import smoothed_series

HORIZON = 14


def past_forecasts(filled: DataFrame, history: int = 28, min_days: int = 35) -> DataFrame:
    """(country, origin, horizon, confirmed, forecast, naive) for each month end with enough days around it.

    The forecast continues the line through the 7-day means of the last ``history`` days, as
    :func:`casepanel.operators.analytics.forecast` does from the end of a series.  Every window ends at its
    row, so a forecast sees nothing later than its origin.  ``naive`` repeats the last week.
    """
    by_day = Window.partitionBy("country").orderBy("date")
    day = F.unix_date("date").cast("double")
    recent = by_day.rowsBetween(-(history - 1), 0)
    rows = smoothed_series(filled).withColumn("day", day).select(
        "country", F.col("date").alias("origin"),
        F.row_number().over(by_day).alias("days"), F.avg("day").over(recent).alias("day_mean"),
        F.avg("smoothed").over(recent).alias("mean"),
        (F.covar_pop("day", "smoothed").over(recent) / F.var_pop("day").over(recent)).alias("slope"),
        F.collect_list("confirmed").over(by_day.rowsBetween(-6, 0)).alias("week"),
        F.collect_list("confirmed").over(by_day.rowsBetween(1, HORIZON)).alias("next"))
    origins = rows.where((F.col("origin") == F.last_day("origin")) & (F.col("days") >= min_days)
                         & (F.size("next") == HORIZON))
    steps = origins.select("*", F.posexplode("next").alias("step", "confirmed"))
    target = F.unix_date("origin") + F.col("step") + 1
    line = F.col("mean") + F.col("slope") * (target - F.col("day_mean"))
    return steps.select("country", "origin", (F.col("step") + 1).alias("horizon"), "confirmed",
                        F.greatest(line, F.lit(0.0)).alias("forecast"), F.col("week")[F.col("step") % 7].alias("naive"))


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Mean absolute errors of the forecast and of the naive guess per country and horizon."""
    return forecasts.groupBy("country", "horizon").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(F.col("confirmed") - F.col("forecast"))).alias("forecast_mae"),
        F.avg(F.abs(F.col("confirmed") - F.col("naive"))).alias("naive_mae"))
