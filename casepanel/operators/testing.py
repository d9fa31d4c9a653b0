"""Daily test counts: the series the panel joins, and checks on suspect rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casepanel.functions import squeeze_spaces

TEST_COLUMNS = ["date", "country", "entity", "tests_performed"]


def testing_series(tests: DataFrame) -> DataFrame:
    """Distinct test rows, every kind kept, country and entity exactly as stored.

    The rows are hash-partitioned on (date, country) before de-duplicating, so the distinct step
    and the panel's join on (date, country) share one shuffle.
    """
    return tests.select(*TEST_COLUMNS).repartition("date", "country").dropDuplicates()


def test_row_flags(series: DataFrame) -> DataFrame:
    """Flag rows with a NULL kind or count and keys whose rows hold more than one count."""
    key = Window.partitionBy("date", "country", "entity")
    differ = F.min("tests_performed").over(key) != F.max("tests_performed").over(key)
    return series.select(*TEST_COLUMNS,
                         F.col("entity").isNull().alias("null_entity"),
                         F.col("tests_performed").isNull().alias("null_count"),
                         F.coalesce(differ, F.lit(False)).alias("conflicting_key"))


def conflicting_reports(tests: DataFrame) -> DataFrame:
    """Keys (date, country, entity) with two or more distinct non-null counts."""
    return (tests.where(F.col("tests_performed").isNotNull())
            .groupBy("date", "country", "entity")
            .agg(F.count_distinct("tests_performed").alias("values"),
                 F.min("tests_performed").alias("min_tests"),
                 F.max("tests_performed").alias("max_tests"))
            .where(F.col("values") >= 2)
            .select("date", "country", "entity", F.col("values").cast("bigint"), "min_tests",
                    "max_tests"))


def entity_variants(tests: DataFrame) -> DataFrame:
    """Each exact spelling of a test kind, its normalised form and how widely it is used."""
    return (tests.where(F.col("entity").isNotNull())
            .groupBy("entity")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("country").alias("countries"))
            .select("entity", squeeze_spaces("entity").alias("normalized"), "rows",
                    F.col("countries").cast("bigint")))
