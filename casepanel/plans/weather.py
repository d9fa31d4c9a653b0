"""Jobs on the three-hourly weather readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casepanel.operators import dimensions as dims
from casepanel.operators import weather as wx
from casepanel.session import new_location
from casepanel.sources import read_source


def _weather(spark, data_dir):
    return read_source(spark, data_dir, "weather")


def parse_and_report(weather: DataFrame, report_path: str) -> DataFrame:
    """Typed readings; the count of unparsable readings per column is written beside them."""
    wx.unparsable_counts(weather).write.mode("errorifexists").parquet(report_path)
    return wx.parse_readings(weather)


def ingest_weather_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_location(spark, "weather_readings")
    return parse_and_report(_weather(spark, data_dir), f"{out}/unparsable")


def daytime_avg_temp(spark: SparkSession, data_dir: str) -> DataFrame:
    return wx.daytime_avg_temp(_weather(spark, data_dir), "06:00", "18:00")


def weather_anomaly_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daytime means far from the city's usual value for the month, for checking the source."""
    return wx.anomaly_days(wx.daytime_avg_temp(_weather(spark, data_dir), "06:00", "18:00"))


def rain_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return wx.rain_hours(_weather(spark, data_dir), 3)


def max_gust(spark: SparkSession, data_dir: str) -> DataFrame:
    return wx.max_gust(_weather(spark, data_dir))


def avg_humidity(spark: SparkSession, data_dir: str) -> DataFrame:
    return wx.avg_humidity(_weather(spark, data_dir))


def city_day_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return wx.city_day_weather(_weather(spark, data_dir))


def weather_monthly_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    return wx.monthly_climate(_weather(spark, data_dir))


def duplicate_weather_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return wx.duplicate_readings(_weather(spark, data_dir))


def capital_weather_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    profile = dims.country_profile(read_source(spark, data_dir, "countries"))
    return wx.capital_weather_coverage(profile, _weather(spark, data_dir))
