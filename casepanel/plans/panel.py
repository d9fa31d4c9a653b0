"""Jobs that build, store and report on the daily panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casepanel.functions import integer_ratio
from casepanel.operators import cases as case_ops
from casepanel.operators import dimensions as dims
from casepanel.operators import panel as panel_ops
from casepanel.operators import reports
from casepanel.operators import testing
from casepanel.session import new_location
from casepanel.sources import read_source, read_sources
from casepanel.sources.sinks import write_new_table


def build_panel(spark: SparkSession, data_dir: str, in_order: bool = False) -> DataFrame:
    """The 24-column daily panel built from the eight raw sources, sorted by date and country if asked."""
    return panel_ops.build_panel(read_sources(spark, data_dir), in_order=in_order)


def _report_panel(spark: SparkSession, data_dir: str, with_tests: bool = True) -> DataFrame:
    """The panel as the reports read it: every report de-duplicates first, so the rows repeated
    once per religion add nothing to them and the religion join is left out.  Reports that read
    no test column also leave out the test join, which only repeats rows for them."""
    return panel_ops.build_panel(read_sources(spark, data_dir), with_religion=False,
                                 with_tests=with_tests)


def _country_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The panel for reports that read nothing daily but totals: one row per country and match, no date.

    Cases are summed per country before attributes are joined, so the joins meet as many rows as there
    are countries, not days.
    """
    s = read_sources(spark, data_dir)
    totals = (case_ops.current_cases(s["daily_cases"]).groupBy("country").agg(F.sum("confirmed").alias("confirmed"))
              .withColumn("date", F.lit(None).cast("date")))
    return panel_ops.assemble_panel(totals, s["daily_tests"], s["country_lookup"], s["countries"], s["economies"],
                                    s["life_expectancy"], s["religions"], s["weather"], with_religion=False, with_tests=False)


def store_built_panel(panel: DataFrame, path: str) -> DataFrame:
    """Write the panel as a new table (never over an existing one) and read it back.

    Rows are written as they come: build the panel ``in_order`` for files ordered by date and country.
    Its rows repeat much of each other, so they are compressed more tightly than other tables.
    """
    write_new_table(panel, path, compression="zstd")
    return panel.sparkSession.read.schema(panel.schema).parquet(path)


def store_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_built_panel(build_panel(spark, data_dir, in_order=True), f"{new_location(spark, 'panel')}/table")


def report_all_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of the stored panel."""
    return store_panel(spark, data_dir)


def report_cases_vs_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cases_vs_weather(_report_panel(spark, data_dir, with_tests=False))


def report_totals_per_million(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.totals_per_million(_report_panel(spark, data_dir))


def report_total_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.total_cases(_country_panel(spark, data_dir))


def report_affected_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.affected_rank(_country_panel(spark, data_dir))


def report_top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_countries(_country_panel(spark, data_dir), 10)


def report_daily_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_change(_report_panel(spark, data_dir), "cze%")


def report_world_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.world_share(_country_panel(spark, data_dir))


def report_cases_vs_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cases_vs_density(_country_panel(spark, data_dir))


def report_cases_vs_development(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cases_vs_development(_country_panel(spark, data_dir))


def country_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.country_summary(_report_panel(spark, data_dir))


def per_million_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily cases and tests per million people, by exact country name (no crosswalk)."""
    s = read_sources(spark, data_dir, ["daily_cases", "daily_tests", "country_lookup"])
    current = case_ops.current_cases(s["daily_cases"])
    pop = dims.country_population(s["country_lookup"]).select(
        F.col("country").alias("p_country"), "population")
    series = testing.testing_series(s["daily_tests"]).select(
        F.col("date").alias("t_date"), F.col("country").alias("t_country"), "entity",
        "tests_performed")
    joined = (current.join(series, (current["date"] == series["t_date"])
                           & (current["country"] == series["t_country"]), "left")
              .join(pop, current["country"] == pop["p_country"], "left"))
    return joined.select("date", "country", "confirmed", "entity", "tests_performed", "population",
                         integer_ratio("confirmed", "population", 1_000_000).alias("conf_per_mil"),
                         integer_ratio("tests_performed", "population", 1_000_000).alias("test_per_mil"))
