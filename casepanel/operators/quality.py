"""Data-quality checks over the reference sources: duplicate keys, unmatched names, coverage."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casepanel.functions import integer_ratio


def _key_issues(df: DataFrame, source: str, keys: list[str]) -> DataFrame:
    key_text = F.concat_ws("|", *[F.col(k).cast("string") for k in keys])
    return (df.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct(F.struct(*df.columns)).alias("distinct_rows"))
            .where(F.col("rows") >= 2)
            .select(F.lit(source).alias("source"), key_text.alias("key_value"), "rows",
                    F.col("distinct_rows").cast("bigint")))


def reference_key_issues(lookup: DataFrame, countries: DataFrame, economies: DataFrame,
                         life: DataFrame, religions: DataFrame) -> DataFrame:
    """Every key held by two or more rows where the panel expects one row per key."""
    checks = [
        _key_issues(lookup.where(F.col("province").isNull()), "country_lookup", ["country"]),
        _key_issues(countries.where(F.col("iso3").isNotNull()), "countries", ["iso3"]),
        _key_issues(economies, "economies", ["country", "year"]),
        _key_issues(life, "life_expectancy", ["country", "year"]),
        _key_issues(religions, "religions", ["year", "country", "religion"]),
    ]
    return reduce(DataFrame.unionByName, checks)


def unmatched_case_countries(current: DataFrame, tests: DataFrame, lookup: DataFrame,
                             countries: DataFrame) -> DataFrame:
    """Which enrichments each case country can reach through exact names and codes."""
    per_country = current.groupBy("country").agg(F.count(F.lit(1)).alias("case_days"))
    level = lookup.where(F.col("province").isNull())
    formal = countries.where(F.col("iso3").isNotNull()).select("iso3").distinct()
    lookup_flags = (level.join(formal.withColumn("has_formal", F.lit(True)), "iso3", "left")
                    .groupBy("country")
                    .agg(F.lit(True).alias("in_lookup"),
                         F.max(F.coalesce(F.col("has_formal"), F.lit(False))).alias("has_formal_name"),
                         F.max(F.coalesce(F.col("population") != 0, F.lit(False))).alias("has_population")))
    tested = tests.where(F.col("country").isNotNull()).select("country").distinct() \
        .withColumn("has_tests", F.lit(True))
    joined = per_country.join(lookup_flags, "country", "left").join(tested, "country", "left")
    return joined.select(
        "country", "case_days",
        F.coalesce(F.col("in_lookup"), F.lit(False)).alias("in_lookup"),
        F.coalesce(F.col("has_formal_name"), F.lit(False)).alias("has_formal_name"),
        F.coalesce(F.col("has_tests"), F.lit(False)).alias("has_tests"),
        F.coalesce(F.col("has_population"), F.lit(False)).alias("has_population"))


def unresolved_country_names(economies: DataFrame, religions: DataFrame, life: DataFrame,
                             countries: DataFrame, lookup: DataFrame) -> DataFrame:
    """Names in the yearly sources that cannot reach the panel."""
    formal = countries.select(F.col("country").alias("name")).distinct()

    def by_formal(df, source):
        counts = df.groupBy(F.col("country").alias("name")).agg(F.count(F.lit(1)).alias("rows"))
        return (counts.join(formal, "name", "left_anti")
                .select(F.lit(source).alias("source"), "name", "rows"))

    codes = (lookup.where(F.col("province").isNull() & F.col("iso3").isNotNull())
             .select("iso3").distinct().withColumn("known", F.lit(1)))
    life_names = (life.join(codes, "iso3", "left")
                  .groupBy(F.col("country").alias("name"))
                  .agg(F.count(F.lit(1)).alias("rows"), F.max("known").alias("known"))
                  .where(F.col("known").isNull())
                  .select(F.lit("life_expectancy").alias("source"), "name", "rows"))
    return (by_formal(economies, "economies").unionByName(by_formal(religions, "religions"))
            .unionByName(life_names))


def province_population_check(lookup: DataFrame) -> DataFrame:
    """Stated country population against the sum of its provinces."""
    agg = lookup.groupBy("country").agg(
        F.count(F.col("province")).alias("provinces"),
        F.sum(F.when(F.col("province").isNotNull(), F.col("population"))).alias("province_sum"),
        F.max(F.when(F.col("province").isNull(), F.col("population"))).alias("country_population"))
    return (agg.where(F.col("provinces") > 0)
            .select("country", "provinces", "province_sum", "country_population",
                    integer_ratio("province_sum", "country_population", 100).alias("coverage_pct")))
