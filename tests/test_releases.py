"""Repaired names, near matches, publication history, published reports, backtests and fixed effects."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from casepanel.operators import releases
from casepanel.operators.cases import current_cases
from casepanel.operators.fixed_effects import two_way_regression
from casepanel.plans import analytics as analytics_jobs
from casepanel.plans import panel as panel_jobs
from casepanel.plans import releases as jobs
from casepanel.plans.panel import build_panel, store_built_panel
from casepanel.sources.schemas import SOURCE_SCHEMAS

DAY = dt.date(2021, 3, 1)


def at(day, hour=12):
    return dt.datetime(day.year, day.month, day.day, hour)


def report_log(spark, rows):
    """Reports from (day of March, country, confirmed, days until it arrived)."""
    return spark.createDataFrame(
        [(DAY + dt.timedelta(d - 1), c, n, at(DAY + dt.timedelta(d - 1 + late))) for d, c, n, late in rows],
        SOURCE_SCHEMAS["daily_cases"])


@pytest.fixture(scope="module")
def lookup(spark):
    rows = [(1, "Norland", None, "NOR", 10), (2, "Norland", "South", "NOR", 4), (3, "NORLAND ", None, "NO2", 9)]
    return spark.createDataFrame(rows, SOURCE_SCHEMAS["country_lookup"])


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_release_history_by_hand(spark):
    log = report_log(spark, [(1, "A", 10, 0), (2, "A", 5, 0), (2, "A", 5, 0), (1, "A", 12, 40), (20, "A", 3, 20),
                             (2, "A", 4, 70), (2, "A", 6, 71), (1, "B", 1, 65)])
    got = sorted((r.country, r.month.month, *r[2:]) for r in releases.release_history(log).collect())
    assert got == [("A", 3, 15, 15, 0, 0), ("A", 4, 20, 3, 2, 1), ("A", 5, 21, 0, 1, 1), ("B", 5, 1, 1, 0, 0)]


def test_nowcast_by_hand(spark):
    # day 1 grew from 10 to 20 within four days, so day 9, one day old, is expected to double as well
    log = report_log(spark, [(1, "A", 10, 0), (1, "A", 20, 2), (1, "A", 99, 8), (9, "A", 6, 1), (9, "A", 7, 3), (10, "B", 2, 5)])
    known = releases.nowcast(log, DAY + dt.timedelta(9), window=4)
    assert [(r.date.day, *r[1:]) for r in known.collect()] == [(9, 1, 6, 12.0, 7)]


def test_later_reports_change_only_what_became_known(spark, small_dir):
    log = spark.read.parquet(f"{small_dir}/daily_cases.parquet")
    as_of = dt.date(2021, 5, 23)
    whole = releases.nowcast(log, as_of).drop("final_confirmed")
    then = releases.nowcast(log.where(F.to_date("reported_at") <= as_of), as_of)
    assert sorted(map(tuple, whole.collect())) == sorted(map(tuple, then.drop("final_confirmed").collect()))
    assert then.where("known_confirmed <> final_confirmed").count() == 0


def test_past_case_tables_come_back_from_the_history(spark, small_dir):
    log = spark.read.parquet(f"{small_dir}/daily_cases.parquet")
    history = releases.value_history(log.unionByName(log)).cache()
    for moment in (dt.datetime(2020, 7, 1, 9), dt.datetime(2021, 1, 15), dt.datetime(2030, 1, 1)):
        known = current_cases(log.where(F.col("reported_at") <= F.lit(moment).cast("timestamp_ntz")))
        want = known.select("date", "country", "confirmed").collect()
        assert want and sorted(want) == sorted(releases.cases_known_at(history, moment).collect())


def test_country_reports_sum_before_they_join(spark, small_dir):
    """The daily rows are aggregated below every join with attributes."""
    plan = panel_jobs.report_cases_vs_development(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    lines = plan.splitlines()
    daily = next(i for i, line in enumerate(lines) if "reported_at" in line and "Relation" in line)
    depth = lambda line: len(line) - len(line.lstrip(" :+-"))
    above, level = [], depth(lines[daily])
    for line in reversed(lines[:daily]):
        if depth(line) < level:
            above, level = [*above, line.strip(" :+-").split(" ")[0]], depth(line)
    assert above.index("Join") > [i for i, x in enumerate(above) if x == "Aggregate"][1]


def test_reports_come_from_the_stored_panel(spark, small_dir, tmp_path):
    panel = store_built_panel(build_panel(spark, small_dir), f"{tmp_path}/panel")
    listed = {r.report: (r.rows, r.countries) for r in jobs.publish_from(panel, str(tmp_path)).collect()}
    assert len(listed) == 10 and listed["report_world_share"] == (1, None)
    for name in ("report_total_cases", "report_cases_vs_density", "report_affected_rank"):
        direct = getattr(panel_jobs, name)(spark, small_dir)
        assert sorted(map(str, spark.read.parquet(f"{tmp_path}/{name}").collect())) == sorted(map(str, direct.collect()))
        assert listed[name] == (direct.count(), direct.select("country").distinct().count())


def test_backtest_job(spark, small_dir):
    rows = analytics_jobs.forecast_backtest(spark, small_dir).collect()
    assert rows and all(r.forecast_mae >= 0 and r.naive_mae >= 0 for r in rows)


def dense_regression(rows):
    units, days = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
    x = np.array([r[3:] for r in rows], float)
    markers = np.array([[r[0] == u for u in units] + [r[1] == d for d in days] for r in rows], float)
    y = np.array([r[2] for r in rows], float)
    clean = lambda v: v - markers @ np.linalg.lstsq(markers, v, rcond=None)[0]
    x, y = clean(x), clean(y)
    slopes = np.linalg.lstsq(x, y, rcond=None)[0]
    left = y - x @ slopes
    scores = [x[k].T @ left[k] for k in (np.array([r[0] == u for r in rows]) for u in units)]
    inverse = np.linalg.inv(x.T @ x)
    return slopes, np.sqrt(np.diag(inverse @ sum(np.outer(s, s) for s in scores) @ inverse))


def test_effects_match_a_dense_solution(spark):
    rng = np.random.default_rng(3)
    rows = [(f"u{u}", DAY + dt.timedelta(d), float(5 * u + d % 7 + 2 * x - 3 * z + rng.normal()), float(x), int(z))
            for u in range(12) for d in range(40) if rng.random() < 0.6
            for x, z in [(rng.normal() + u, rng.integers(9))]]
    rows.append(("alone", DAY, 1e6, 3.0, 4))
    schema = "country string, date date, y double, x double, z bigint"
    slopes, errors = dense_regression(rows)
    for shift in (0, 1000):  # lasting differences between countries don't matter
        moved = [(u, d, y + shift * (u == "u3"), x, z) for u, d, y, x, z in rows]
        got = two_way_regression(spark.createDataFrame(moved, schema), "country", "date", "y", ["x", "z"]).collect()
        assert [r.term for r in got] == ["x", "z"] and {r.n for r in got} == {len(rows)}
        assert [r.coefficient for r in got] == pytest.approx(slopes) and [r.std_error for r in got] == pytest.approx(errors)
    constant = [(*r[:4], 5) for r in rows]
    dependent = [(*r[:3], 2.0 * r[4] + 1, r[4]) for r in rows]
    same_everywhere = [(*r[:4], r[1].day) for r in rows]
    for twin in (constant, dependent, same_everywhere):
        assert two_way_regression(spark.createDataFrame(twin, schema), "country", "date", "y", ["x", "z"]).count() == 0
    assert two_way_regression(spark.createDataFrame([], schema), "country", "date", "y", ["x", "z"]).count() == 0


def test_weather_effects_job(spark, small_dir):
    rows = analytics_jobs.weather_effects(spark, small_dir).collect()
    assert [r.term for r in rows] == ["avg_temp", "max_gust", "hours_rain", "humidity"]
    assert all(np.isfinite(r.coefficient) and r.std_error > 0 for r in rows)
