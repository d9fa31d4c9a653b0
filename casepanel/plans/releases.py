"""Jobs on repaired names, on what was published when, and on the reports published from one stored panel."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casepanel.operators import case_store, naming, rate_model, releases, reports
from casepanel.operators import cases as case_ops
from casepanel.operators.analysis_panel import analysis_panel as join_analysis_panel
from casepanel.operators.country_years import country_years
from casepanel.plans.panel import build_panel, store_built_panel
from casepanel.session import new_location
from casepanel.sources import read_source, read_sources
from casepanel.sources.sinks import write_new_table


def repaired_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current case table with every report under its country's name.

    Beside the table, rejected reports and the list of changed spellings are stored.
    """
    log, lookup = (read_source(spark, data_dir, name) for name in ("daily_cases", "country_lookup"))
    out = new_location(spark, "repaired_cases")
    case_store.quarantine_reports(log, f"{out}/quarantine", "initial")
    write_new_table(naming.country_names(log, lookup), f"{out}/names")
    names = spark.read.parquet(f"{out}/names")
    write_new_table(naming.changed_spellings(names), f"{out}/changed_spellings")
    case_store.write_case_table(naming.repaired_cases(log, names), f"{out}/table")
    return case_store.read_case_table(spark, f"{out}/table")


def analysis_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per country and day with repaired names; tests and religions are columns."""
    sources = read_sources(spark, data_dir)
    names = naming.country_names(sources["daily_cases"], sources["country_lookup"])
    return join_analysis_panel(naming.repaired_cases(sources["daily_cases"], names), sources)


def name_match_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each name without a partner in the source it is joined with, the three closest names there."""
    s = read_sources(spark, data_dir, ["daily_cases", "country_lookup", "countries", "economies", "religions", "weather"])
    names, partners = naming.unmatched_names(case_ops.current_cases(s["daily_cases"]), s["country_lookup"], s["countries"],
                                             s["economies"], s["religions"], s["weather"])
    return naming.near_names(names, partners, 3)


def case_release_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each country's published total changed from month to month, and why."""
    return releases.release_history(read_source(spark, data_dir, "daily_cases"))


def case_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """World counts of the four weeks up to 23 May 2021 as known then, as estimated, and as they became."""
    return releases.nowcast(read_source(spark, data_dir, "daily_cases"), dt.date(2021, 5, 23), 28)


#: Each report as a function of the stored panel.
PUBLISHED = {
    "report_all_rows": lambda panel: panel,
    "report_cases_vs_weather": reports.cases_vs_weather,
    "report_totals_per_million": reports.totals_per_million,
    "report_total_cases": reports.total_cases,
    "report_affected_rank": reports.affected_rank,
    "report_top_countries": reports.top_countries,
    "report_daily_change": reports.daily_change,
    "report_world_share": reports.world_share,
    "report_cases_vs_density": reports.cases_vs_density,
    "report_cases_vs_development": reports.cases_vs_development,
}


def publish_from(panel: DataFrame, folder: str) -> DataFrame:
    """Write every report of ``panel`` as a table in ``folder``; returns each table's rows and countries."""
    listed = []
    for name, report in PUBLISHED.items():
        write_new_table(report(panel), f"{folder}/{name}")
        table = panel.sparkSession.read.parquet(f"{folder}/{name}")
        countries = F.count_distinct("country") if "country" in table.columns else F.lit(None)
        listed.append(table.agg(F.count(F.lit(1)).alias("rows"), countries.cast("bigint").alias("countries"))
                      .select(F.lit(name).alias("report"), "rows", "countries"))
    return reduce(DataFrame.unionByName, listed)


def publish_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the panel, then make all ten reports from the stored table alone."""
    folder = new_location(spark, "published")
    panel = store_built_panel(build_panel(spark, data_dir, in_order=True), f"{folder}/panel")
    return publish_from(panel, folder)


def case_value_history(spark: SparkSession, data_dir: str, moment: dt.datetime = dt.datetime(2021, 1, 1)) -> DataFrame:
    """Every value that a day's count has had, with the period in which it was current.

    The case table of ``moment`` is read back from the stored history and stored beside it.
    """
    log, out = read_source(spark, data_dir, "daily_cases"), new_location(spark, "value_history")
    case_store.quarantine_reports(log, f"{out}/quarantine", "initial")
    write_new_table(releases.value_history(log), f"{out}/history", sort_by=["date", "country"])
    history = spark.read.parquet(f"{out}/history")
    write_new_table(releases.cases_known_at(history, moment), f"{out}/known_at_{moment:%Y%m%dT%H%M%S}")
    return history


def country_year_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Economy, life expectancy and case totals of each country and year."""
    s = read_sources(spark, data_dir, ["daily_cases", "country_lookup", "countries", "economies", "life_expectancy"])
    return country_years(case_ops.current_cases(s["daily_cases"]), s["country_lookup"], s["countries"], s["economies"],
                         s["life_expectancy"])


def case_rate_model(spark: SparkSession, data_dir: str, cutoff: dt.date = dt.date(2021, 3, 31)) -> DataFrame:
    """Next week's case rates as predicted, as last week's repeat, and as they became, from ``cutoff`` on.

    The model is learned from the panel up to ``cutoff``, stored, and read back to predict.  The predictions
    and the mean absolute errors of both guesses are stored beside it.
    """
    out = new_location(spark, "rate_model")
    write_new_table(analysis_panel(spark, data_dir), f"{out}/panel")
    panel = spark.read.parquet(f"{out}/panel")
    past = rate_model.weekly_rates(panel.where(F.col("date") <= cutoff))
    model = None
    if not past.isEmpty():
        rate_model.fit_rate_model(past).save(f"{out}/model")
        model = PipelineModel.load(f"{out}/model")
    later = rate_model.weekly_rates(panel).where(F.col("date") >= cutoff)
    write_new_table(rate_model.predicted_rates(model, later), f"{out}/predictions")
    predictions = spark.read.parquet(f"{out}/predictions")
    write_new_table(rate_model.mean_errors(predictions), f"{out}/errors")
    return predictions
