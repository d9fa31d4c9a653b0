"""Hand-worked cases and invariants of the panel, its parts and the stored tables."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from casepanel.functions import integer_ratio, ratio
from casepanel.operators import cases, dimensions, panel, reports, weather
from casepanel.plans import panel as panel_jobs
from casepanel.sources import read_sources
from casepanel.sources.schemas import SOURCE_SCHEMAS

D1, D2 = dt.date(2020, 5, 4), dt.date(2020, 5, 5)
ARRIVED = dt.datetime(2020, 6, 1, 12, 0)


def _df(spark, name, rows):
    return spark.createDataFrame(rows, SOURCE_SCHEMAS[name])


def test_ratio_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(201, 200), (-1, 8), (1, 0), (None, 3), (3, 2), (-3, 2), (1, 3)],
                               "n bigint, d bigint")
    got = [tuple(r) for r in df.select(ratio("n", "d"), integer_ratio("n", "d")).collect()]
    assert [g[0] for g in got] == [1.01, -0.13, None, None, 1.5, -1.5, 0.33]
    assert [g[0] for g in got] == [g[1] for g in got]


def test_one_city_day_of_weather(spark):
    # Made-up readings of one city and day, with unparsable and missing values.
    rows = [(D1, "03:00", "Town", "-5 °c", "40 km/h", "0.0 mm", "90%"),
            (D1, "06:00", "Town", "-1 °c", "10 km/h", "0.3 mm", "80%"),
            (D1, "09:00", "Town", "n/a", "n/a", "0.0 mm", "n/a"),
            (D1, "12:00", "Town", "4 °c", "9 km/h", None, "70%"),
            (D1, "18:00", "Town", "2 °c", "12 km/h", "0.0 mm", "61%"),
            (D1, "21:00", "Town", "0 °c", "8 km/h", "0 mm", "60%"),
            (D1, "21:00", "Town", "0 °c", "8 km/h", "0 mm", "60%"),
            (D1, "12:00", None, "40 °c", "99 km/h", "9.0 mm", "1%")]
    w = _df(spark, "weather", rows)
    day = weather.city_day_weather(w).collect()
    assert len(day) == 1
    r = day[0]
    assert (r["avg_temp"], r["max_gust"], r["hours_rain"]) == (1.67, 40.0, 9)
    assert r["humidity"] == pytest.approx(72.2)
    dry_null = weather.city_day_weather(w, null_is_rain=False).first()
    assert dry_null["hours_rain"] == 6
    separate = (weather.daytime_avg_temp(w).join(weather.max_gust(w), ["date", "city"])
                .join(weather.rain_hours(w), ["date", "city"]).join(weather.avg_humidity(w), ["date", "city"]))
    assert sorted(map(tuple, separate.select(*day[0].asDict()).collect())) == [tuple(r)]


def _fan_out_sources(spark):
    # A made-up country of 1,000 people with three religions and two test kinds per day.
    return {
        "daily_cases": _df(spark, "daily_cases", [(D1, "Xland", 10, ARRIVED), (D2, "Xland", 5, ARRIVED),
                                                  (D2, "Xland", 4, ARRIVED - dt.timedelta(days=1))]),
        "daily_tests": _df(spark, "daily_tests", [(D1, "Xland", "tests performed", 100),
                                                  (D1, "Xland", "people tested", 80),
                                                  (D2, "Xland", "tests performed", 50),
                                                  (D2, "Xland", "people tested", 50)]),
        "country_lookup": _df(spark, "country_lookup", [(1, "Xland", None, "XLD", 1000),
                                                        (2, "Xland", "North", "XLD", 400)]),
        "countries": _df(spark, "countries", [("Republic of Xland", "XLD", "Praha", 70.0, 10.0, 30.0)]),
        "economies": _df(spark, "economies", [("Republic of Xland", 2020, 5000.0, 1000, 30.0, 5.0)]),
        "life_expectancy": _df(spark, "life_expectancy", [("Xland", "XLD", 1965, 60.0),
                                                          ("Xland", "XLD", 2015, 70.125)]),
        "religions": _df(spark, "religions", [(2020, "Republic of Xland", r, 300) for r in ("A", "B", "C")]),
        "weather": _df(spark, "weather", [(D1, "12:00", "Prague", "20 °c", "5 km/h", "0.0 mm", "50%")]),
    }


def test_fan_out_example(spark):
    sources = _fan_out_sources(spark)
    p = panel.build_panel(sources)
    assert p.count() == 12
    tpm = reports.totals_per_million(p).first()
    assert (tpm["conf_per_mil"], tpm["tests_per_mil"]) == (25000.0, 230000.0)
    assert reports.totals_per_million(p, count_cases_once=True).first()["conf_per_mil"] == 15000.0
    assert [tuple(r) for r in reports.total_cases(p).collect()] == [("Xland", 15)]
    assert reports.affected_rank(p).first()["affected_population_perc"] == 1.5
    assert reports.world_share(p).first()["affected_perc"] == 1.5
    assert reports.cases_vs_density(p).first()["affected_population_perc"] == 2.0
    assert reports.cases_vs_density(p, round_first=False).first()["affected_population_perc"] == 1.5
    change = {r["date"]: r for r in reports.daily_change(p, "xla%").collect()}
    assert (change[D1]["conf_diff"], change[D1]["tests_diff"]) == (None, None)
    assert (change[D2]["conf_diff"], change[D2]["tests_diff"]) == (-5, -50)
    row = p.where(F.col("date") == D1).first()
    assert (row["avg_temp"], row["life_expectancy_difference"], row["GDP_per_cap"]) == (20.0, 10.13, 5.0)


def test_reports_ignore_the_religion_join(spark, small_dir):
    sources = read_sources(spark, small_dir)
    full = panel.build_panel(sources)
    lean = panel.build_panel(sources, with_religion=False)
    for report in (reports.total_cases, reports.totals_per_million, reports.country_summary,
                   reports.cases_vs_development, reports.cases_vs_weather):
        a = sorted(map(tuple, report(full).collect()), key=repr)
        b = sorted(map(tuple, report(lean).collect()), key=repr)
        assert a == b


def test_reports_without_test_columns_ignore_the_test_join(spark, small_dir):
    sources = read_sources(spark, small_dir)
    full = panel.build_panel(sources)
    lean = panel.build_panel(sources, with_religion=False, with_tests=False)
    for report in (reports.total_cases, reports.cases_vs_weather, reports.affected_rank,
                   reports.top_countries, reports.world_share, reports.cases_vs_density,
                   reports.cases_vs_development):
        a = sorted(map(tuple, report(full).collect()), key=repr)
        b = sorted(map(tuple, report(lean).collect()), key=repr)
        assert a == b, report.__name__


def test_latest_known_value(spark):
    rows = [("X", 2016, None, None, 30.0, None), ("X", 2018, None, None, 28.5, None),
            ("X", 2019, None, None, None, None), ("Y", 2019, None, None, None, None)]
    got = [tuple(r) for r in dimensions.latest_gini(_df(spark, "economies", rows)).collect()]
    assert got == [("X", 28.5, 2018)]


def test_calendar_features(spark):
    days = [dt.date(2020, 3, 31), dt.date(2021, 5, 21), dt.date(2021, 5, 22), dt.date(2021, 5, 23),
            dt.date(2020, 7, 1), dt.date(2020, 12, 31)]
    current = spark.createDataFrame([(d, "X", 1) for d in days], "date date, country string, confirmed bigint")
    from casepanel.operators.series import calendar_features
    got = {r["date"]: (r["weekend"], r["season"]) for r in calendar_features(current).collect()}
    assert [got[d] for d in days] == [(0, 0), (0, 1), (1, 1), (1, 1), (0, 2), (0, 3)]
