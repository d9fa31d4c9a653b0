"""Yearly development of each country: economy, life expectancy and cases under one name."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casepanel.functions import ratio
from casepanel.operators.dimensions import country_crosswalk

MEASURES = {"GDP_per_cap": "double", "gini": "double", "mortality_under5": "double", "life_expectancy": "double",
            "confirmed": "bigint"}


def country_years(current: DataFrame, lookup: DataFrame, countries: DataFrame, economies: DataFrame,
                  life: DataFrame) -> DataFrame:
    """One row per country of ``countries`` and year that any source covers, with that year's values only.

    Economies match by formal name, life expectancy by code, and cases by the names that the lookup links
    with the country.  Each source is reduced to one row per country and year before they are put together.
    """
    economy = economies.groupBy("country", "year").agg(
        F.max(ratio("gdp", "population", 1)).alias("GDP_per_cap"), F.max("gini").alias("gini"),
        F.max("mortaliy_under5").alias("mortality_under5"))
    expected = (life.where("iso3 IS NOT NULL").groupBy("iso3", "year").agg(F.max("life_expectancy").alias("life_expectancy"))
                .join(countries.select("iso3", "country"), "iso3").drop("iso3"))
    names = (country_crosswalk(lookup, countries).where("formal_name IS NOT NULL")
             .select("case_name", "formal_name").distinct())
    yearly = current.groupBy(F.col("country").alias("case_name"), F.year("date").alias("year")).agg(F.sum("confirmed").alias("confirmed"))
    cases = (yearly.join(names, "case_name").groupBy(F.col("formal_name").alias("country"), "year")
             .agg(F.sum("confirmed").alias("confirmed")))

    def widened(part: DataFrame) -> DataFrame:
        return part.select("country", "year", *[F.col(c) if c in part.columns else F.lit(None).cast(kind).alias(c)
                                                for c, kind in MEASURES.items()])

    together = (reduce(DataFrame.unionByName, map(widened, (economy, expected, cases)))
                .groupBy("country", "year").agg(*[F.max(c).alias(c) for c in MEASURES]))
    return together.join(countries.select("country", "iso3"), "country").select("country", "iso3", "year", *MEASURES)
