"""Jobs that check the reference sources and how well their names and codes connect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casepanel.operators import cases as case_ops
from casepanel.operators import identity, quality
from casepanel.sources import read_sources


def reference_key_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    s = read_sources(spark, data_dir, ["country_lookup", "countries", "economies",
                                       "life_expectancy", "religions"])
    return quality.reference_key_issues(s["country_lookup"], s["countries"], s["economies"],
                                        s["life_expectancy"], s["religions"])


def unmatched_case_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    s = read_sources(spark, data_dir, ["daily_cases", "daily_tests", "country_lookup", "countries"])
    return quality.unmatched_case_countries(case_ops.current_cases(s["daily_cases"]),
                                            s["daily_tests"], s["country_lookup"], s["countries"])


def unresolved_country_names(spark: SparkSession, data_dir: str) -> DataFrame:
    s = read_sources(spark, data_dir, ["economies", "religions", "life_expectancy", "countries",
                                       "country_lookup"])
    return quality.unresolved_country_names(s["economies"], s["religions"], s["life_expectancy"],
                                            s["countries"], s["country_lookup"])


def province_population_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.province_population_check(read_sources(spark, data_dir, ["country_lookup"])["country_lookup"])


def name_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    s = read_sources(spark, data_dir, ["country_lookup", "countries", "life_expectancy",
                                       "economies", "religions"])
    return identity.name_identity_groups(s["country_lookup"], s["countries"], s["life_expectancy"],
                                         s["economies"], s["religions"])
