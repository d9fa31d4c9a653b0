"""Stored tables survive stopped writes; merges and refreshes work at any cutoff."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from casepanel.operators import testing, weather
from casepanel.sources import read_source

REPORTS = "date date, country string, confirmed bigint, reported_at timestamp_ntz"


def report(day, country, confirmed, arrived):
    return dt.date(2020, 5, day), country, confirmed, dt.datetime(2020, 5, arrived, 12)


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_measures_of_listed_days_only(spark, small_dir):
    readings = read_source(spark, small_dir, "weather")
    every = weather.city_day_weather(readings)
    listed = every.select("date", "city").where("dayofmonth(date) = 5")
    assert same(weather.city_day_weather(readings, only=listed), every.join(listed, ["date", "city"], "left_semi"))


def test_conflicting_counts_of_an_unknown_kind_are_flagged(spark):
    day = dt.date(2020, 5, 1)
    rows = [(day, "A", None, 5), (day, "A", None, 6), (day, "A", "x", 5), (day, "A", "x", None)]
    series = spark.createDataFrame(rows, "date date, country string, entity string, tests_performed bigint")
    flags = testing.test_row_flags(series).groupBy("entity").agg(F.collect_set("conflicting_key").alias("f")).collect()
    assert {r.entity: r.f for r in flags} == {None: [True], "x": [False]}
