"""The daily panel: current cases joined with every enrichment, 24 columns.

Grain: one row per current case row × matching crosswalk row × matching test row × matching
religion row (a missing match contributes one row of NULLs).  Everything hangs off the
crosswalk: a case country with no country-level lookup row keeps only date, country and
confirmed.

Plan shape, chosen for large inputs:

* tests and weather are gathered to one row per day and country and meet the cases while all are
  partitioned by (date, country), so only a few narrow columns of each case row ever move;
* everything that depends on the country alone, religions included, is combined first into one
  table keyed by case name, which the case rows meet in a single join;
* rows are repeated per test kind and religion last, after all shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casepanel.functions import integer_ratio, season, weekend_flag
from casepanel.operators import cases as case_ops
from casepanel.operators import dimensions as dims
from casepanel.operators import testing, weather

PANEL_COLUMNS = [
    "date", "country", "confirmed", "conf_per_mil", "entity", "tests_performed", "test_per_mil",
    "population", "population_density", "median_age_2018", "GDP_per_cap", "gini", "last_gini",
    "mortality_under5", "last_mortality_u5", "life_expectancy_1965", "life_expectancy_2015",
    "life_expectancy_difference", "religion", "believer_percentage", "avg_temp", "max_gust",
    "hours_rain", "humidity",
]
WEATHER_COLUMNS = ["avg_temp", "max_gust", "hours_rain", "humidity"]


def country_attributes(lookup: DataFrame, countries: DataFrame, economies: DataFrame,
                       life: DataFrame, gdp_year: int = 2020, start_year: int = 1965,
                       end_year: int = 2015, aliases: dict | None = None) -> DataFrame:
    """Every country-level attribute of the panel, one row per crosswalk match combination.

    Keys: population by case name, profile and life expectancy by iso3, economics by formal
    name; each left join keeps all matches, as the panel does.
    """
    xwalk = dims.country_crosswalk(lookup, countries)
    pop = dims.country_population(lookup).select(
        F.col("country").alias("p_country"), "population")
    profile = dims.country_profile(countries, aliases).select(
        F.col("iso3").alias("pr_iso3"), "capital_city", "population_density", "median_age_2018")
    gdp = dims.gdp_per_capita(economies, gdp_year).withColumnRenamed("country", "g_country")
    gini = dims.latest_gini(economies).withColumnRenamed("country", "gi_country")
    mort = dims.latest_child_mortality(economies).withColumnRenamed("country", "m_country")
    life_change = dims.life_expectancy_change(life, start_year, end_year).select(
        F.col("iso3").alias("l_iso3"), "life_expectancy_1965", "life_expectancy_2015",
        "life_expectancy_difference")
    return (xwalk
            .join(pop, xwalk["case_name"] == pop["p_country"], "left")
            .join(profile, xwalk["iso3"] == profile["pr_iso3"], "left")
            .join(gdp, xwalk["formal_name"] == gdp["g_country"], "left")
            .join(gini, xwalk["formal_name"] == gini["gi_country"], "left")
            .join(mort, xwalk["formal_name"] == mort["m_country"], "left")
            .join(life_change, xwalk["iso3"] == life_change["l_iso3"], "left")
            .select("case_name", "population", "capital_city", "population_density",
                    "median_age_2018", "GDP_per_cap", "gini", "last_gini", "mortality_under5",
                    "last_mortality_u5", "life_expectancy_1965", "life_expectancy_2015",
                    "life_expectancy_difference"))


def _tests_by_day(tests: DataFrame, names: DataFrame) -> DataFrame:
    """The distinct test rows of each day and country as one list, for countries in ``names`` only."""
    return (testing.testing_series(tests).join(names, F.col("country") == names["case_name"], "left_semi")
            .groupBy("date", "country").agg(F.collect_list(F.struct("entity", "tests_performed")).alias("tests"))
            .select(F.col("date").alias("t_date"), F.col("country").alias("t_country"), "tests"))


def _weather_by_day(weather_rows: DataFrame, capitals: DataFrame) -> DataFrame:
    """The weather of each day and country by capital, since a country may be listed with several."""
    days = weather.city_day_weather(weather_rows)
    return (days.join(capitals, days["city"] == capitals["capital_city"])
            .groupBy("date", "case_name")
            .agg(F.map_from_entries(F.collect_list(F.struct("city", F.struct(*WEATHER_COLUMNS)))).alias("weather"))
            .select(F.col("date").alias("w_date"), F.col("case_name").alias("w_country"), "weather"))


def _spread(rows: DataFrame) -> DataFrame:
    """Fill the columns of each row's ``test``, and repeat the row for each religion in ``shares``, if it has them."""
    rows = rows.withColumns({"entity": F.col("test.entity"), "tests_performed": F.col("test.tests_performed"),
                             "test_per_mil": integer_ratio("test.tests_performed", "population", 1_000_000)})
    if "shares" not in rows.columns:
        return rows.withColumns({"religion": F.lit(None).cast("string"), "believer_percentage": F.lit(None).cast("double")})
    return (rows.withColumn("share", F.explode_outer("shares"))
            .withColumns({c: F.col("share")[c] for c in ("religion", "believer_percentage")}))


def unfold_panel(folded: DataFrame) -> DataFrame:
    """The 24-column panel from one built ``folded``."""
    return _spread(folded.withColumn("test", F.explode_outer("tests"))).select(*PANEL_COLUMNS)


def assemble_panel(current: DataFrame, tests: DataFrame, lookup: DataFrame, countries: DataFrame,
                   economies: DataFrame, life: DataFrame, religions: DataFrame,
                   weather_rows: DataFrame, gdp_year: int = 2020, religion_year: int = 2020,
                   start_year: int = 1965, end_year: int = 2015, aliases: dict | None = None,
                   include_calendar: bool = False, with_religion: bool = True,
                   with_tests: bool = True, in_order: bool = False, folded: bool = False) -> DataFrame:
    """Join an already built current case table with the seven other sources.

    Rates are computed as soon as their inputs are present, before the steps that repeat rows,
    so each is evaluated once per distinct input rather than once per output row.

    ``with_religion=False`` leaves out the religions: ``religion`` and ``believer_percentage`` are
    NULL and each row appears once instead of once per religion.  Every report de-duplicates or
    takes maxima before it aggregates, so for them the result is the same from fewer rows.

    ``with_tests=False`` likewise leaves out the tests (``entity``, ``tests_performed`` and
    ``test_per_mil`` are NULL).  They only repeat rows, so reports that read no test column and
    de-duplicate first give the same result without them.

    ``in_order=True`` returns the rows sorted by date and country, each partition with a range of its
    own, ready to be written.  The sort takes place while there is one narrow row per day and country;
    the country table, of one row per country, is then broadcast so that the order stays.

    ``folded=True`` returns the panel before its rows are repeated per test kind and religion, which are
    lists then; :func:`unfold_panel` repeats them.  A panel kept this way is several times smaller.
    """
    capitals = (dims.country_crosswalk(lookup, countries)
                .join(dims.country_profile(countries, aliases).select(F.col("iso3").alias("pr_iso3"), "capital_city"),
                      F.col("iso3") == F.col("pr_iso3"), "left")
                .select("case_name", "capital_city").distinct())
    days = current.select("date", "country", "confirmed")
    if with_tests:
        # Tests attach through the crosswalk: a case country without a crosswalk row gets none.
        series = _tests_by_day(tests, capitals)
        days = days.join(series, (days["date"] == series["t_date"]) & (days["country"] == series["t_country"]), "left")
    else:
        days = days.withColumn("tests", F.lit(None).cast("array<struct<entity:string,tests_performed:bigint>>"))
    measured = _weather_by_day(weather_rows, capitals)
    days = (days.join(measured, (days["date"] == measured["w_date"]) & (days["country"] == measured["w_country"]), "left")
            .select("date", "country", "confirmed", "tests", "weather"))
    if in_order:
        days = days.repartitionByRange("date", "country").sortWithinPartitions("date", "country")
    if not folded:
        # A sort directly below a join would be optimized away; one below this step stays.
        days = days.select("date", "country", "confirmed", "weather", F.explode_outer("tests").alias("test"))

    attrs = country_attributes(lookup, countries, economies, life, gdp_year, start_year, end_year, aliases)
    if with_religion:
        shares = (dims.religion_share(religions, dims.country_crosswalk(lookup, countries),
                                      dims.country_population(lookup), religion_year)
                  .groupBy(F.col("country").alias("r_country"))
                  .agg(F.collect_list(F.struct("religion", "believer_percentage")).alias("shares")))
        attrs = attrs.join(shares, attrs["case_name"] == shares["r_country"], "left").drop("r_country")
    full = (days.join(F.broadcast(attrs) if in_order else attrs, days["country"] == attrs["case_name"], "left")
            .withColumns({"conf_per_mil": integer_ratio("confirmed", "population", 1_000_000),
                          "of_capital": F.col("weather")[F.col("capital_city")]})
            .withColumns({c: F.col("of_capital")[c] for c in WEATHER_COLUMNS}))
    if folded:
        return full.drop("case_name", "capital_city", "weather", "of_capital")
    full = _spread(full)

    columns = list(PANEL_COLUMNS)
    if include_calendar:
        columns += [weekend_flag("date").alias("weekend"), season("date").alias("season")]
    return full.select(*columns)


def build_panel(sources: dict[str, DataFrame], **options) -> DataFrame:
    """Build the panel from the eight raw sources (a dict of DataFrames keyed by source name)."""
    current = case_ops.current_cases(sources["daily_cases"])
    return assemble_panel(current, sources["daily_tests"], sources["country_lookup"],
                          sources["countries"], sources["economies"], sources["life_expectancy"],
                          sources["religions"], sources["weather"], **options)
