"""Reports on the panel.

The panel repeats a case row once per test kind and religion, so every report first takes the
distinct combinations of exactly the columns it needs (which list is chosen changes the answer)
and aggregates after that.  Rankings order country totals, never panel rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casepanel.functions import integer_ratio, integer_ratio_hundredths, like_ignore_case
from casepanel.operators.ranking import number_rows


def cases_vs_weather(panel: DataFrame) -> DataFrame:
    """Daily case rate beside the capital's weather, where the mean temperature is known."""
    return (panel.where(F.col("avg_temp").isNotNull())
            .select("date", "country", "conf_per_mil", "avg_temp", "max_gust", "hours_rain",
                    "humidity").distinct())


def total_cases(panel: DataFrame) -> DataFrame:
    """Total confirmed per country over distinct (date, country, confirmed)."""
    return (panel.select("date", "country", "confirmed").distinct()
            .groupBy("country").agg(F.sum("confirmed").alias("confirmed")))


def totals_per_million(panel: DataFrame, count_cases_once: bool = False) -> DataFrame:
    """Total cases and tests per million for each distinct (country, population).

    Totals run over distinct (date, country, confirmed, tests_performed): a day with two
    different test counts adds its cases twice.  ``count_cases_once`` takes the case total from
    :func:`total_cases` instead.
    """
    sums = (panel.select("date", "country", "confirmed", "tests_performed").distinct()
            .groupBy("country")
            .agg(F.sum("confirmed").alias("case_total"), F.sum("tests_performed").alias("test_total")))
    if count_cases_once:
        sums = sums.drop("case_total").join(
            total_cases(panel).withColumnRenamed("confirmed", "case_total"), "country", "left")
    pops = panel.select("country", "population").distinct()
    joined = pops.join(sums, "country", "left")
    return joined.select("country",
                         integer_ratio("case_total", "population", 1_000_000).alias("conf_per_mil"),
                         integer_ratio("test_total", "population", 1_000_000).alias("tests_per_mil"))


def affected_rank(panel: DataFrame) -> DataFrame:
    """Countries ranked by the percentage of their population infected."""
    per_country = (panel.select("date", "country", "confirmed", "population").distinct()
                   .groupBy("country")
                   .agg(F.sum("confirmed").alias("confirmed"), F.max("population").alias("population"))
                   .withColumn("affected_population_perc", integer_ratio("confirmed", "population", 100)))
    ranked = number_rows(per_country, [F.col("affected_population_perc").desc_nulls_last(),
                                       F.col("country").asc()], "affected_rank")
    return ranked.select("affected_rank", "country", "confirmed", "population",
                         "affected_population_perc")


def top_countries(panel: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` countries with the most confirmed cases, numbered 1 to k.

    Sorting and limiting first lets Spark keep only the top ``k`` per partition; only those
    rows are numbered.
    """
    order = [F.col("confirmed").desc(), F.col("country").asc()]
    top = total_cases(panel).orderBy(*order).limit(k)
    numbered = top.withColumn("conf_rank", F.row_number().over(Window.orderBy(*order)))
    return numbered.select(F.col("conf_rank").cast("int"), "country", "confirmed")


def daily_change(panel: DataFrame, pattern: str = "cze%") -> DataFrame:
    """Daily cases and tests of matching countries and their change from the previous row.

    The previous row is the country's previous reported date; gaps are not filled.
    """
    per_day = (panel.where(like_ignore_case("country", pattern))
               .groupBy("country", "date")
               .agg(F.max("confirmed").alias("confirmed"),
                    F.max("tests_performed").alias("tests_performed")))
    w = Window.partitionBy("country").orderBy("date")
    return per_day.select(
        "country", "date", "confirmed",
        (F.col("confirmed") - F.lag("confirmed").over(w)).alias("conf_diff"),
        "tests_performed",
        (F.col("tests_performed") - F.lag("tests_performed").over(w)).alias("tests_diff"))


def world_share(panel: DataFrame) -> DataFrame:
    """World cases against world population, over the countries present in the panel.

    The two totals have different grains; they are stacked into one relation and summed in
    a single global aggregate instead of pairing two one-row results.
    """
    cases = panel.select("date", "country", "confirmed").distinct().select(
        F.col("confirmed").alias("c"), F.lit(None).cast("bigint").alias("p"))
    people = panel.select("country", "population").distinct().select(
        F.lit(None).cast("bigint").alias("c"), F.col("population").alias("p"))
    totals = cases.unionByName(people).agg(F.sum("c").alias("world_confirmed"),
                                           F.sum("p").alias("world_population"))
    return totals.select("world_confirmed", "world_population",
                         integer_ratio("world_confirmed", "world_population", 100).alias("affected_perc"))


def cases_vs_density(panel: DataFrame, round_first: bool = True) -> DataFrame:
    """Total cases and a whole-number infected percentage beside population density.

    With ``round_first`` the fraction is rounded to 2 places before multiplying by 100, so
    1.5% reads 2.0; without it the percentage keeps 2 places.
    """
    base = panel.select("date", "country", "confirmed", "population", "population_density").distinct()
    totals = base.groupBy("country").agg(F.sum("confirmed").alias("confirmed"))
    attrs = base.select(F.col("country").alias("b_country"), "population",
                        "population_density").distinct()
    joined = totals.join(attrs, totals["country"] == attrs["b_country"], "left")
    if round_first:
        perc = integer_ratio_hundredths("confirmed", "population", 1).cast("double")
    else:
        perc = integer_ratio("confirmed", "population", 100)
    return joined.select("country", "confirmed", "population",
                         perc.alias("affected_population_perc"), "population_density")


DEVELOPMENT_COLUMNS = ["population", "GDP_per_cap", "median_age_2018", "gini", "last_gini",
                       "mortality_under5", "last_mortality_u5", "life_expectancy_2015",
                       "life_expectancy_difference"]


def cases_vs_development(panel: DataFrame) -> DataFrame:
    """Total cases per million beside each country's development indicators."""
    base = panel.select("date", "country", "confirmed", *DEVELOPMENT_COLUMNS).distinct()
    totals = base.groupBy("country").agg(F.sum("confirmed").alias("confirmed"))
    attrs = base.select(F.col("country").alias("b_country"), *DEVELOPMENT_COLUMNS).distinct()
    joined = totals.join(attrs, totals["country"] == attrs["b_country"], "left")
    return joined.select("country", integer_ratio("confirmed", "population", 1_000_000).alias("conf_per_mil"),
                         *DEVELOPMENT_COLUMNS[1:])


def country_summary(panel: DataFrame) -> DataFrame:
    """One wide row per panel country: totals and the largest attribute values it holds."""
    totals = total_cases(panel).withColumnRenamed("confirmed", "total_confirmed")
    tests = (panel.select("country", "date", "entity", "tests_performed").distinct()
             .groupBy("country").agg(F.sum("tests_performed").alias("total_tests")))
    attrs = panel.groupBy("country").agg(
        F.count_distinct("date").alias("days"),
        F.max("population").alias("population"),
        F.max("population_density").alias("population_density"),
        F.max("median_age_2018").alias("median_age_2018"),
        F.max("GDP_per_cap").alias("GDP_per_cap"),
        F.max("gini").alias("gini"),
        F.max("mortality_under5").alias("mortality_under5"),
        F.max("life_expectancy_2015").alias("life_expectancy_2015"),
        F.count_distinct(F.when(F.col("avg_temp").isNotNull(), F.col("date"))).alias("weather_days"))
    return (totals.join(tests, "country", "left").join(attrs, "country", "left")
            .select("country", "total_confirmed", "total_tests", F.col("days").cast("bigint"),
                    "population", "population_density", "median_age_2018", "GDP_per_cap", "gini",
                    "mortality_under5", "life_expectancy_2015",
                    F.col("weather_days").cast("bigint")))
