"""Jobs that summarise, relate and model the case series and country attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casepanel.operators import analytics, backtest
from casepanel.operators import cases as case_ops
from casepanel.operators import dimensions as dims
from casepanel.operators import panel as panel_ops
from casepanel.operators import reports, series
from casepanel.operators.fixed_effects import two_way_regression
from casepanel.sources import read_source, read_sources


def _current(spark, data_dir):
    return case_ops.current_cases(read_source(spark, data_dir, "daily_cases"))


def _report_panel(spark, data_dir):
    """The panel without the joins that only repeat rows for these jobs."""
    return panel_ops.build_panel(read_sources(spark, data_dir), with_religion=False, with_tests=False)


def approx_case_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_quantiles(_current(spark, data_dir))


def approx_reporting_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_reporting_countries(_current(spark, data_dir))


def approx_top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.top_countries_by_total(_current(spark, data_dir), 10)


def cases_weather_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.cases_weather_correlation(reports.cases_vs_weather(_report_panel(spark, data_dir)))


def weather_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the daily case rate varies with the capital's weather, beside effects of country and day."""
    terms = ["avg_temp", "max_gust", "hours_rain", "humidity"]
    rows = reports.cases_vs_weather(_report_panel(spark, data_dir)).dropna()
    values = ["conf_per_mil", *terms]
    daily = (rows.groupBy("country", "date").agg(F.max(F.struct(*values)).alias("last"))
             .select("country", "date", *[F.col(f"last.{c}").alias(c) for c in values]))
    return two_way_regression(daily, "country", "date", "conf_per_mil", terms)


def development_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.development_regression(reports.cases_vs_development(_report_panel(spark, data_dir)))


def country_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.country_clusters(reports.cases_vs_development(_report_panel(spark, data_dir)))


def case_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.forecast(series.filled_series(_current(spark, data_dir)))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of forecasts from the end of each past month, beside those of repeating the last week."""
    return backtest.forecast_errors(backtest.past_forecasts(series.filled_series(_current(spark, data_dir))))


def reproduction_number(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.reproduction_number(series.filled_series(_current(spark, data_dir)))


def epidemic_wave_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.wave_segments(series.filled_series(_current(spark, data_dir)))


def gini_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.gini_gap_fill(read_source(spark, data_dir, "economies"))


def life_expectancy_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.life_expectancy_trend(read_source(spark, data_dir, "life_expectancy"))


def dominant_religion(spark: SparkSession, data_dir: str) -> DataFrame:
    s = read_sources(spark, data_dir, ["religions", "country_lookup", "countries"])
    xwalk = dims.country_crosswalk(s["country_lookup"], s["countries"])
    shares = dims.religion_share(s["religions"], xwalk, dims.country_population(s["country_lookup"]), 2020)
    return analytics.dominant_religion(shares)


def religion_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.religion_diversity(read_source(spark, data_dir, "religions"))
