"""Three-hourly text weather readings: parsing and the four daily measures per city.

Readings carry unit suffixes and are parsed with column expressions; unparsable text becomes
NULL and aggregates skip it.  Exact repeated rows count once.  The daily measures are computed
in one pass: the rows are hash-partitioned on (date, city) once, then de-duplicated and
aggregated within that partitioning, so the fused table costs a single shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casepanel.functions import parse_decimal, parse_whole_number, ratio
from casepanel.functions.units import GUST_UNIT, HUMIDITY_UNIT, RAIN_UNIT, TEMP_UNIT

WEATHER_COLUMNS = ["date", "time", "city", "temp", "gust", "rain", "humidity"]

# The text of a dry reading; any other rain text, NULL and '0 mm' included, counts as rain.
DRY_READING = "0.0 mm"


def city_readings(weather: DataFrame, only: DataFrame | None = None) -> DataFrame:
    """Rows with a city, exact repeats once, partitioned on (date, city) for daily measures.

    ``only`` keeps the readings of the dates and cities that it lists.  Many of them are matched in the same
    partitioning, few where the readings are scanned.
    """
    rows = weather.select(*WEATHER_COLUMNS).where(F.col("city").isNotNull())
    if only is None:
        return rows.repartition("date", "city").dropDuplicates()
    return rows.join(only, ["date", "city"], "left_semi").dropDuplicates()


def parse_readings(weather: DataFrame) -> DataFrame:
    """Typed readings: temp_c, gust_kmh and rain_mm as numbers, humidity_pct as a whole number."""
    return city_readings(weather).select(
        "date", "time", "city",
        parse_decimal("temp", TEMP_UNIT).cast("double").alias("temp_c"),
        parse_decimal("gust", GUST_UNIT).cast("double").alias("gust_kmh"),
        parse_decimal("rain", RAIN_UNIT).cast("double").alias("rain_mm"),
        parse_whole_number("humidity", HUMIDITY_UNIT).alias("humidity_pct"))


def unparsable_counts(weather: DataFrame) -> DataFrame:
    """Per reading column, how many rows hold text that does not parse (NULL text not counted)."""
    rows = city_readings(weather)
    checks = {
        "temp": parse_decimal("temp", TEMP_UNIT),
        "gust": parse_decimal("gust", GUST_UNIT),
        "rain": parse_decimal("rain", RAIN_UNIT),
        "humidity": parse_whole_number("humidity", HUMIDITY_UNIT),
    }
    aggs = [F.count(F.when(F.col(c).isNotNull() & e.isNull(), F.lit(1))).alias(c)
            for c, e in checks.items()]
    totals = rows.agg(*aggs)
    return totals.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).alias("unparsable")) for c in checks
    ])).alias("x")).select("x.*")


def _daytime(start: str, end: str):
    return F.col("time").between(F.lit(start), F.lit(end))


def _mean_temp(rows_filter=None):
    temp = parse_decimal("temp", TEMP_UNIT)
    if rows_filter is not None:
        temp = F.when(rows_filter, temp)
    return ratio(F.sum(temp), F.count(temp), 1)


def daytime_avg_temp(weather: DataFrame, start: str = "06:00", end: str = "18:00") -> DataFrame:
    """Mean temperature of readings from ``start`` to ``end`` (text comparison), 2 places."""
    rows = (weather.select(*WEATHER_COLUMNS)
            .where(F.col("city").isNotNull() & _daytime(start, end))
            .repartition("date", "city").dropDuplicates())
    return rows.groupBy("date", "city").agg(_mean_temp().alias("avg_temp"))


def rain_hours(weather: DataFrame, slot_hours: int = 3, null_is_rain: bool = True) -> DataFrame:
    """``slot_hours`` for each reading of the day that is not exactly the dry text."""
    return city_readings(weather).groupBy("date", "city").agg(
        _rain_hours(slot_hours, null_is_rain).alias("hours_rain"))


def _rain_hours(slot_hours: int, null_is_rain: bool):
    dry = F.col("rain") == F.lit(DRY_READING)
    if not null_is_rain:
        dry = dry | F.col("rain").isNull()
    return F.sum(F.when(dry, F.lit(0)).otherwise(F.lit(slot_hours))).cast("bigint")


def max_gust(weather: DataFrame) -> DataFrame:
    return city_readings(weather).groupBy("date", "city").agg(
        F.max(parse_decimal("gust", GUST_UNIT)).cast("double").alias("max_gust"))


def avg_humidity(weather: DataFrame) -> DataFrame:
    """Mean of the whole-number humidities of the day, not rounded."""
    return city_readings(weather).groupBy("date", "city").agg(
        F.avg(parse_whole_number("humidity", HUMIDITY_UNIT)).alias("humidity"))


def city_day_weather(weather: DataFrame, start: str = "06:00", end: str = "18:00",
                     slot_hours: int = 3, null_is_rain: bool = True, only: DataFrame | None = None) -> DataFrame:
    """All four daily measures per (date, city) in one aggregate over one shuffle.

    ``only`` lists the dates and cities to measure; without it all are.
    """
    return city_readings(weather, only).groupBy("date", "city").agg(
        _mean_temp(_daytime(start, end)).alias("avg_temp"),
        F.max(parse_decimal("gust", GUST_UNIT)).cast("double").alias("max_gust"),
        _rain_hours(slot_hours, null_is_rain).alias("hours_rain"),
        F.avg(parse_whole_number("humidity", HUMIDITY_UNIT)).alias("humidity"))


def duplicate_readings(weather: DataFrame) -> DataFrame:
    """City time slots held by two or more rows, and how many distinct readings they carry."""
    reading = F.struct("temp", "gust", "rain", "humidity")
    return (weather.where(F.col("city").isNotNull())
            .groupBy("date", "time", "city")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct(reading).alias("distinct_readings"))
            .where(F.col("rows") >= 2)
            .select("date", "time", "city", "rows", F.col("distinct_readings").cast("bigint")))


def monthly_climate(weather: DataFrame) -> DataFrame:
    """Monthly summary per city over the parsed readings."""
    return (parse_readings(weather)
            .groupBy("city", F.trunc("date", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("readings"), F.avg("temp_c").alias("mean_temp"),
                 F.max("gust_kmh").alias("max_gust"), F.sum("rain_mm").alias("rain_total"),
                 F.avg("humidity_pct").alias("mean_humidity")))


def anomaly_days(daily: DataFrame, k: float = 3.0) -> DataFrame:
    """City days whose mean temperature lies more than ``k`` sample standard deviations from the
    city's mean for the same calendar month (pooled over all years).

    ``daily`` has one row per (date, city) with ``avg_temp`` (as from :func:`daytime_avg_temp`),
    so each city contributes at most one row per day and the monthly statistics table has one
    row per city and month.  Months with a single day or no spread flag nothing.
    """
    days = daily.where(F.col("avg_temp").isNotNull()).withColumn("month", F.month("date"))
    climate = days.groupBy("city", "month").agg(
        F.avg("avg_temp").alias("month_mean"),
        F.stddev_samp("avg_temp").alias("month_sd"),
        F.count(F.lit(1)).alias("month_days"))
    gap = F.col("avg_temp") - F.col("month_mean")
    return (days.join(climate, ["city", "month"])
            .where((F.col("month_sd") > 0) & (F.abs(gap) > F.lit(k) * F.col("month_sd")))
            .select("date", "city", "avg_temp", "month_mean", "month_sd",
                    (gap / F.col("month_sd")).alias("z_score"), "month_days"))


def capital_weather_coverage(profile: DataFrame, weather: DataFrame) -> DataFrame:
    """Days of weather each country's (recoded) capital has."""
    days = (weather.where(F.col("city").isNotNull()).select("city", "date").dropDuplicates()
            .groupBy("city").agg(F.count(F.lit(1)).alias("weather_days"),
                                 F.min("date").alias("first_date"), F.max("date").alias("last_date")))
    joined = profile.select("country", "capital_city").join(
        days, profile["capital_city"] == days["city"], "left")
    return joined.select("country", "capital_city",
                         F.coalesce(F.col("weather_days"), F.lit(0)).cast("bigint").alias("weather_days"),
                         "first_date", "last_date")
