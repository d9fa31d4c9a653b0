"""Jobs on the country-level sources and the test counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casepanel.operators import dimensions as dims
from casepanel.operators import testing
from casepanel.session import new_location
from casepanel.sources import read_source, read_sources


def country_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case name, iso3 and formal name of every country-level lookup row."""
    s = read_sources(spark, data_dir, ["country_lookup", "countries"])
    return dims.country_crosswalk(s["country_lookup"], s["countries"])


def country_population(spark: SparkSession, data_dir: str) -> DataFrame:
    return dims.country_population(read_source(spark, data_dir, "country_lookup"))


def country_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return dims.country_profile(read_source(spark, data_dir, "countries"))


def latest_gini(spark: SparkSession, data_dir: str) -> DataFrame:
    return dims.latest_gini(read_source(spark, data_dir, "economies"))


def latest_child_mortality(spark: SparkSession, data_dir: str) -> DataFrame:
    return dims.latest_child_mortality(read_source(spark, data_dir, "economies"))


def latest_economy_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    return dims.latest_indicators(read_source(spark, data_dir, "economies"))


def gdp_per_capita(spark: SparkSession, data_dir: str) -> DataFrame:
    return dims.gdp_per_capita(read_source(spark, data_dir, "economies"), 2020)


def gdp_per_capita_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return dims.gdp_per_capita_series(read_source(spark, data_dir, "economies"))


def life_expectancy_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return dims.life_expectancy_change(read_source(spark, data_dir, "life_expectancy"), 1965, 2015)


def religion_share(spark: SparkSession, data_dir: str) -> DataFrame:
    s = read_sources(spark, data_dir, ["religions", "country_lookup", "countries"])
    xwalk = dims.country_crosswalk(s["country_lookup"], s["countries"])
    return dims.religion_share(s["religions"], xwalk, dims.country_population(s["country_lookup"]), 2020)


def testing_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return testing.testing_series(read_source(spark, data_dir, "daily_tests"))


def store_tests(tests: DataFrame, table_path: str, flags_path: str) -> DataFrame:
    """Store the distinct test rows and a side report of flagged rows; return the table."""
    series = testing.testing_series(tests)
    flagged = testing.test_row_flags(series).where(
        F.col("null_entity") | F.col("null_count") | F.col("conflicting_key"))
    flagged.write.mode("errorifexists").parquet(flags_path)
    series.write.mode("errorifexists").parquet(table_path)
    return tests.sparkSession.read.schema(tests.schema).parquet(table_path)


def ingest_daily_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored tests source: distinct rows, suspect rows reported beside it."""
    out = new_location(spark, "tests")
    return store_tests(read_source(spark, data_dir, "daily_tests"), f"{out}/table", f"{out}/flags")


def conflicting_test_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return testing.conflicting_reports(read_source(spark, data_dir, "daily_tests"))


def test_entity_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return testing.entity_variants(read_source(spark, data_dir, "daily_tests"))
