"""Jobs on the current case series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casepanel.operators import cases as case_ops
from casepanel.operators import series
from casepanel.sources import read_source


def _current(spark, data_dir):
    return case_ops.current_cases(read_source(spark, data_dir, "daily_cases"))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.calendar_features(_current(spark, data_dir))


def rolling_7day_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.rolling_sum(_current(spark, data_dir), 7)


def cumulative_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.cumulative(_current(spark, data_dir))


def weekly_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.weekly(_current(spark, data_dir))


def incidence_14day(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.incidence(_current(spark, data_dir),
                            read_source(spark, data_dir, "country_lookup"), 14, 100_000)


def world_daily_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.world_daily(_current(spark, data_dir))


def peak_case_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.peak_day(_current(spark, data_dir))


def first_case_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.first_case_day(_current(spark, data_dir))


def filled_daily_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.filled_series(_current(spark, data_dir))


def case_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.coverage_gaps(_current(spark, data_dir))


def case_outlier_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.outlier_days(_current(spark, data_dir), 5.0)


def monthly_top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.monthly_top(_current(spark, data_dir), 10)


def season_case_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.season_totals(_current(spark, data_dir))


def weekend_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.weekend_effect(_current(spark, data_dir))


def test_positivity(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.test_positivity(_current(spark, data_dir),
                                  read_source(spark, data_dir, "daily_tests"))


def tests_7day_positivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive share of tests over the 7 days ending at each day with cases and tests."""
    daily = series.test_positivity(_current(spark, data_dir), read_source(spark, data_dir, "daily_tests"))
    return series.positivity_window(daily)


def tests_asof_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.tests_asof(_current(spark, data_dir), read_source(spark, data_dir, "daily_tests"))
