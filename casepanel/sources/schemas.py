"""Schemas of the raw sources, as the jobs receive them.

Every field is nullable: the sources are dirty and the jobs decide what to keep.
"""

from pyspark.sql.types import (DateType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampNTZType)


def _schema(*fields):
    return StructType([StructField(name, kind, True) for name, kind in fields])


# Case report log: one row per report of a (date, country); later reports revise earlier ones.
DAILY_CASES = _schema(("date", DateType()), ("country", StringType()),
                      ("confirmed", LongType()), ("reported_at", TimestampNTZType()))

# Tests per day and kind of count.
DAILY_TESTS = _schema(("date", DateType()), ("country", StringType()),
                      ("entity", StringType()), ("tests_performed", LongType()))

# Population lookup: a NULL province marks the country-level row.
COUNTRY_LOOKUP = _schema(("uid", LongType()), ("country", StringType()), ("province", StringType()),
                         ("iso3", StringType()), ("population", LongType()))

# Country profile, keyed by the formal name and bridged to the case name through iso3.
COUNTRIES = _schema(("country", StringType()), ("iso3", StringType()),
                    ("capital_city", StringType()), ("life_expectancy", DoubleType()),
                    ("population_density", DoubleType()), ("median_age_2018", DoubleType()))

# Yearly indicators; the under-5 mortality column is misspelt at the source and kept as it is.
ECONOMIES = _schema(("country", StringType()), ("year", IntegerType()), ("gdp", DoubleType()),
                    ("population", LongType()), ("gini", DoubleType()),
                    ("mortaliy_under5", DoubleType()))

LIFE_EXPECTANCY = _schema(("country", StringType()), ("iso3", StringType()),
                          ("year", IntegerType()), ("life_expectancy", DoubleType()))

RELIGIONS = _schema(("year", IntegerType()), ("country", StringType()),
                    ("religion", StringType()), ("population", LongType()))

# Three-hourly readings as text with unit suffixes, e.g. '-3 °c', '25 km/h', '0.0 mm', '81%'.
WEATHER = _schema(("date", DateType()), ("time", StringType()), ("city", StringType()),
                  ("temp", StringType()), ("gust", StringType()), ("rain", StringType()),
                  ("humidity", StringType()))

SOURCE_SCHEMAS = {
    "daily_cases": DAILY_CASES,
    "daily_tests": DAILY_TESTS,
    "country_lookup": COUNTRY_LOOKUP,
    "countries": COUNTRIES,
    "economies": ECONOMIES,
    "life_expectancy": LIFE_EXPECTANCY,
    "religions": RELIGIONS,
    "weather": WEATHER,
}

SOURCE_NAMES = tuple(SOURCE_SCHEMAS)
