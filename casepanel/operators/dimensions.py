"""Country-level dimensions: name crosswalk, population, profile and yearly indicators.

A country has a short *case name* (cases, tests, the lookup) and a *formal name* (countries,
economies, religions), bridged by ``iso3`` through the lookup's country-level rows.  All joins
are left joins on exact text; a missing match gives NULLs, never an error.  No join is hinted:
these tables grow with the number of countries, so Spark broadcasts them only when its size
estimate (or, under adaptive execution, the measured shuffle size) is below the threshold.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casepanel.functions import integer_ratio, ratio, round_half_away

# Capital cities whose spelling in the country profile differs from the weather source:
# profile spelling -> weather spelling.  The entry for Luxembourg is truncated at the source.
CAPITAL_ALIASES = {
    "Athenai": "Athens",
    "Bruxelles [Brussel]": "Brussels",
    "Bucuresti": "Bucharest",
    "Helsinki [Helsingfors]": "Helsinki",
    "Kyiv": "Kiev",
    "Lisboa": "Lisbon",
    "Luxembourg [Luxemburg/L": "Luxembourg",
    "Praha": "Prague",
    "Roma": "Rome",
    "Wien": "Vienna",
    "Warszawa": "Warsaw",
}


def country_level(lookup: DataFrame) -> DataFrame:
    """Lookup rows that describe a whole country (NULL province)."""
    return lookup.where(F.col("province").isNull())


def country_crosswalk(lookup: DataFrame, countries: DataFrame) -> DataFrame:
    """case_name, iso3 and formal_name for each country-level lookup row."""
    names = country_level(lookup).select(F.col("country").alias("case_name"), "iso3")
    formal = countries.select(F.col("iso3").alias("c_iso3"), F.col("country").alias("formal_name"))
    return (names.join(formal, names["iso3"] == formal["c_iso3"], "left")
            .select("case_name", "iso3", "formal_name"))


def country_population(lookup: DataFrame) -> DataFrame:
    """Population of each country-level lookup row; provinces are not summed."""
    return country_level(lookup).select("country", "iso3", "population")


def recode_capital(capital, aliases: dict | None = None):
    """Replace whole-value capital spellings by the weather source's spelling."""
    c = F.col(capital) if isinstance(capital, str) else capital
    pairs = list((aliases or CAPITAL_ALIASES).items())
    if not pairs:
        return c
    first, rest = pairs[0], pairs[1:]
    chain = reduce(lambda acc, kv: acc.when(c == F.lit(kv[0]), F.lit(kv[1])),
                   rest, F.when(c == F.lit(first[0]), F.lit(first[1])))
    return chain.otherwise(c)


def country_profile(countries: DataFrame, aliases: dict | None = None) -> DataFrame:
    """Country attributes with the capital in the weather source's spelling."""
    return countries.select("country", recode_capital("capital_city", aliases).alias("capital_city"),
                            "life_expectancy", "population_density", "median_age_2018", "iso3")


def latest_known(economies: DataFrame, value: str, out_value: str, out_year: str) -> DataFrame:
    """Per country, the greatest year with a non-null ``value`` and that year's value.

    When rows of that year disagree the larger value wins.  One aggregate over
    ``struct(year, value)`` picks both at once.
    """
    best = F.max(F.struct(F.col("year"), F.col(value))).alias("best")
    return (economies.where(F.col(value).isNotNull())
            .groupBy("country").agg(best)
            .select("country", F.col(f"best.{value}").alias(out_value),
                    F.col("best.year").alias(out_year)))


def latest_gini(economies: DataFrame) -> DataFrame:
    return latest_known(economies, "gini", "gini", "last_gini")


def latest_child_mortality(economies: DataFrame) -> DataFrame:
    return latest_known(economies, "mortaliy_under5", "mortality_under5", "last_mortality_u5")


def latest_indicators(economies: DataFrame) -> DataFrame:
    """Latest known value and year of gdp, population, gini and under-5 mortality per country."""
    measures = [("gdp", "gdp", "gdp_year"), ("population", "population", "population_year"),
                ("gini", "gini", "gini_year"),
                ("mortaliy_under5", "mortality_under5", "mortality_year")]
    aggs = [F.max(F.when(F.col(src).isNotNull(), F.struct(F.col("year"), F.col(src))))
            .alias(f"best_{src}") for src, _, _ in measures]
    out = [F.col("country")]
    for src, name, year in measures:
        out += [F.col(f"best_{src}.{src}").alias(name), F.col(f"best_{src}.year").alias(year)]
    return economies.groupBy("country").agg(*aggs).select(*out)


def gdp_per_capita(economies: DataFrame, year: int = 2020) -> DataFrame:
    """GDP over the economies table's own population for one year, distinct rows."""
    return (economies.where(F.col("year") == F.lit(year)).dropDuplicates()
            .select("country", ratio("gdp", "population", 1).alias("GDP_per_cap")))


def gdp_per_capita_series(economies: DataFrame) -> DataFrame:
    return (economies.dropDuplicates()
            .select("country", "year", ratio("gdp", "population", 1).alias("GDP_per_cap")))


def life_expectancy_change(life: DataFrame, start: int = 1965, end: int = 2015) -> DataFrame:
    """Life expectancy in two years, matched on the exact country name, and the change."""
    rows = life.dropDuplicates()
    first = rows.where(F.col("year") == F.lit(start)).select(
        "country", "iso3", F.col("life_expectancy").alias("life_expectancy_1965"))
    last = rows.where(F.col("year") == F.lit(end)).select(
        F.col("country").alias("end_country"), F.col("life_expectancy").alias("life_expectancy_2015"))
    change = (F.col("life_expectancy_2015").cast("decimal(18,6)")
              - F.col("life_expectancy_1965").cast("decimal(18,6)"))
    return (first.join(last, first["country"] == last["end_country"], "left")
            .select("country", "iso3", "life_expectancy_1965", "life_expectancy_2015",
                    round_half_away(change, 2).alias("life_expectancy_difference")))


def religion_share(religions: DataFrame, crosswalk: DataFrame, population: DataFrame,
                   year: int = 2020) -> DataFrame:
    """Believers per religion as a percentage of the lookup population of the case country.

    The formal name resolves through the crosswalk to a case name, which then finds the lookup
    population; both steps keep every match, and an unresolved name gives a NULL country.
    """
    rel = religions.where(F.col("year") == F.lit(year)).dropDuplicates()
    names = crosswalk.select(F.col("formal_name"), F.col("case_name"))
    pop = population.select(F.col("country").alias("pop_country"), F.col("population").alias("total_pop"))
    joined = (rel.join(names, rel["country"] == names["formal_name"], "left")
              .join(pop, F.col("case_name") == pop["pop_country"], "left"))
    return joined.select(F.col("case_name").alias("country"), "religion",
                         integer_ratio(rel["population"], "total_pop", 100).alias("believer_percentage"),
                         rel["population"].alias("rel_pop"), "total_pop")
