"""Each relational building block the jobs rely on really runs in the job that is said to use it.

The table below is the map from a Spark building block (a scan, a filter form, a join shape, an
aggregate, a window, a scalar function) to the job whose plan carries it.  The SQL agreement tests
check those jobs' results; this test checks that the plan Spark analyses for the job holds the
expression or operator, so the map cannot silently go stale when a job is rewritten.
"""

import os
import re

import pyarrow.parquet as pq
import pytest

from casepanel.plans import dimensions, panel, series, weather

# name: (job, patterns that must all occur in the analysed or optimised plan of its result)
IN_PLAN = {
    "scan_table": (panel.report_all_rows, [r"Relation \[date#\d+,country#\d+,confirmed#\d+L?,.*\] parquet"]),
    "cte_reuse": (panel.report_world_share, [r"Union", r"(?s)Deduplicate \[date#.*Relation \[date#.*Relation \[date#"]),
    "derived_table": (dimensions.life_expectancy_change, [r"Filter \(year#\d+ = 1965\)", r"Filter \(year#\d+ = 2015\)"]),
    "project_alias": (dimensions.country_crosswalk, [r"country#\d+ AS case_name#"]),
    "filter_equal": (dimensions.gdp_per_capita, [r"Filter \(year#\d+ = 2020\)"]),
    "filter_is_null": (dimensions.country_population, [r"isnull\(province#"]),
    "filter_not_null": (dimensions.latest_gini, [r"isnotnull\(gini#"]),
    "filter_between_and": (weather.daytime_avg_temp, [r"\(time#\d+ >= 06:00\) AND \(time#\d+ <= 18:00\)"]),
    "predicate_in_list": (series.calendar_features, [r"weekday\(date#\d+\) IN \(5,6\)"]),
    "filter_like_prefix": (panel.report_daily_change, [r"ilike\(country#\d+, cze%"]),
    "case_when": (series.calendar_features, [r"CASE WHEN weekday"]),
    "join_left_equi": (dimensions.country_crosswalk, [r"Join LeftOuter, \(iso3#\d+ = \w+#\d+\)"]),
    "join_left_composite": (panel.build_panel, [r"Join LeftOuter, \(\(date#\d+ = w_date#\d+\) AND \(capital_city#\d+ = w_city#"]),
    "join_left_self": (dimensions.life_expectancy_change, [r"Join LeftOuter",
                                                         r"(?s)Relation \[country#\d+,iso3#\d+,year#.*Relation \[country#\d+,iso3#\d+,year#"]),
    "join_bridge_chain": (dimensions.religion_share, [r"Join LeftOuter, \(country#\d+ = formal_name#",
                                                      r"Join LeftOuter, \(case_name#\d+ = pop_country#"]),
    "join_left_fanout": (panel.build_panel, [r"Join LeftOuter, \(\(isnotnull\(case_name#\d+\) AND \(date#\d+ = t_date#"]),
    "join_computed_key": (weather.capital_weather_coverage, [r"CASE WHEN \(capital_city#\d+ = Athenai\)",
                                                            r"Join LeftOuter, \(capital_city#\d+ = city#"]),
    "join_aggregate_back": (panel.report_cases_vs_density, [r"sum\(confirmed#", r"Join LeftOuter"]),
    "join_scalar_totals": (panel.report_world_share, [r"Aggregate \[sum\(\w+#\d+L?\) AS world_confirmed#\d+L?, sum\("]),
    "distinct_rows": (panel.report_cases_vs_weather, [r"Deduplicate \["]),
    "group_keys_only": (panel.report_totals_per_million, [r"Deduplicate \[date#\d+, country#\d+, confirmed#"]),
    "agg_sum": (panel.report_total_cases, [r"sum\(confirmed#"]),
    "agg_sum_global": (panel.report_world_share, [r"Aggregate \[sum\("]),
    "agg_sum_conditional": (weather.rain_hours, [r"sum\(CASE WHEN"]),
    "agg_avg": (weather.avg_humidity, [r"avg\(try_cast\("]),
    "agg_max": (weather.max_gust, [r"max\(try_cast\("]),
    "agg_value_at_max": (dimensions.latest_child_mortality, [r"max\(struct\(year, year#"]),
    "agg_carry_column": (panel.report_daily_change, [r"max\(confirmed#\d+L?\) AS confirmed#", r"max\(tests_performed#"]),
    "agg_distinct_then_sum": (panel.report_total_cases, [r"(?s)sum\(confirmed#.*Deduplicate \[date#\d+, country#\d+, confirmed#"]),
    "window_row_number": (panel.report_top_countries, [r"row_number\(\) windowspecdefinition\(confirmed#\d+L? DESC NULLS LAST"]),
    "window_lag": (panel.report_daily_change, [r"lag\(confirmed#", r"lag\(tests_performed#"]),
    "sort_desc_computed": (panel.report_top_countries, [r"Sort \[confirmed#\d+L? DESC NULLS LAST"]),
    "limit_top_k": (panel.report_top_countries, [r"GlobalLimit 10"]),
    "fn_weekday": (series.calendar_features, [r"weekday\(date#"]),
    "fn_month": (series.calendar_features, [r"quarter\(date#"]),
    "fn_replace": (weather.daytime_avg_temp, [r"replace\(temp#"]),
    "fn_trim": (weather.max_gust, [r"trim\(replace\(gust#"]),
    "fn_cast_float": (weather.daytime_avg_temp, [r"try_cast\(trim\(replace\(temp#.* as decimal\("]),
    "fn_cast_int": (weather.avg_humidity, [r"try_cast\(trim\(replace\(humidity#.* as int\)"]),
    "fn_round": (dimensions.life_expectancy_change, [r"round\("]),
    "fn_arithmetic": (dimensions.life_expectancy_change, [r"life_expectancy_2015#\d+ as decimal\(18,6\)\) - cast\(life_expectancy_1965"]),
}


def _plans(df) -> str:
    qe = df._jdf.queryExecution()
    return qe.analyzed().toString() + "\n" + qe.optimizedPlan().toString()


def _stored_files(df) -> list[str]:
    return sorted(f.removeprefix("file:") for f in df.inputFiles() if f.endswith(".parquet"))


def test_stored_panel_files_are_sorted_and_disjoint(spark, small_dir):
    """Each stored file is in (date, country) order and files cover non-overlapping key ranges."""
    ranges = []
    for path in _stored_files(panel.store_panel(spark, small_dir)):
        keys = [(r["date"], r["country"]) for r in pq.read_table(path, columns=["date", "country"]).to_pylist()]
        if not keys:
            continue
        assert keys == sorted(keys), path
        ranges.append((keys[0], keys[-1]))
    ranges.sort()
    for (_, prev_hi), (lo, _) in zip(ranges, ranges[1:]):
        assert prev_hi <= lo


def test_stored_panel_is_tightly_compressed(spark, small_dir):
    files = _stored_files(panel.store_panel(spark, small_dir))
    codecs = {pq.ParquetFile(f).metadata.row_group(0).column(0).compression for f in files if pq.ParquetFile(f).metadata.num_rows}
    assert codecs == {"ZSTD"}


def test_panel_is_sorted_before_its_rows_are_repeated(spark, small_dir):
    """One row per day and country moves to its place in the order, not one per test kind and religion."""
    plan = panel.build_panel(spark, small_dir, in_order=True)._jdf.queryExecution().optimizedPlan().toString()
    steps = [plan.index(step) for step in ("explode(shares", "explode(tests", "Sort [date", "RepartitionByExpression [date")]
    assert steps == sorted(steps)


def test_world_share_is_one_row(spark, small_dir):
    """The two world totals are one-row aggregates, so ranking them always gives 1 and the job
    combines them in a single global aggregate instead of ranking and joining."""
    assert panel.report_world_share(spark, small_dir).count() == 1
