"""Streaming maintenance of the current case table and of tables derived from it.

Each micro-batch is merged with ``foreachBatch`` into tables that only grow:

* the current case table is upserted exactly as a batch merge does, so a micro-batch replayed
  after a failure changes nothing (the merge keeps the latest report per key);
* world daily totals and city-day weather are recomputed only for the days a micro-batch
  touched, from the stored rows, and added as new versions of these days, so revisions and late
  readings update days already emitted.

No watermark is used: a report is never dropped for arriving late, and no unbounded
aggregation state is kept in the stream; the stored tables are the state.  Progress is tracked
in the query's checkpoint folder, so a stopped query restarts where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from casepanel.operators import case_store, weather
from casepanel.operators.cases import valid_reports
from casepanel.sources import read_source_stream
from casepanel.sources.schemas import WEATHER
from casepanel.sources.versions import compact, latest_version, read_versions, write_version

WORLD_TOTALS = "date date, world_confirmed bigint, countries bigint"
CITY_DAYS = "date date, city string, avg_temp double, max_gust double, hours_rain bigint, humidity double"


def world_totals_of(current: DataFrame) -> DataFrame:
    return (current.groupBy("date")
            .agg(F.sum("confirmed").alias("world_confirmed"), F.count(F.lit(1)).alias("countries")))


def start_case_stream(spark: SparkSession, source_path: str, table_path: str,
                      quarantine_path: str, checkpoint_path: str,
                      totals_path: str | None = None, max_files_per_trigger: int | None = 1,
                      available_now: bool = True) -> StreamingQuery:
    """Start the stream that keeps the current case table (and optionally world totals).

    ``available_now`` processes what is in ``source_path`` and stops; otherwise the query runs
    until stopped.  Restarting with the same ``checkpoint_path`` resumes after the last batch.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        case_store.quarantine_reports(batch, quarantine_path, f"stream-{batch_id}")
        case_store.upsert_case_table(spark, table_path, batch)
        if totals_path:
            days = valid_reports(batch).select("date").distinct()
            current = case_store.read_case_table(spark, table_path).join(days, "date", "left_semi")
            write_version(world_totals_of(current), totals_path)
            compact(spark, totals_path, lambda: read_world_totals(spark, totals_path))

    stream = read_source_stream(spark, source_path, "daily_cases", max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_world_totals(spark: SparkSession, path: str) -> DataFrame:
    return latest_version(read_versions(spark, path, WORLD_TOTALS), ["date"])


def start_weather_stream(spark: SparkSession, source_path: str, readings_path: str,
                         output_path: str, checkpoint_path: str,
                         max_files_per_trigger: int | None = 1,
                         available_now: bool = True) -> StreamingQuery:
    """Keep city-day weather current while readings arrive.

    Readings are added to a table (exact repeats count once in the measures, so replaying a
    micro-batch is harmless); the measures of every city and day the micro-batch touched are
    recomputed from all its stored readings and replace the previous ones.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col("city").isNotNull())
        write_version(rows, readings_path)
        compact(spark, readings_path, lambda: read_versions(spark, readings_path, WEATHER).drop("version").distinct())
        touched = rows.select("date", "city").distinct()
        stored = read_versions(spark, readings_path, WEATHER).drop("version")
        write_version(weather.city_day_weather(stored, only=touched), output_path)
        compact(spark, output_path, lambda: read_city_day_weather(spark, output_path))

    stream = read_source_stream(spark, source_path, "weather", max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_city_day_weather(spark: SparkSession, path: str) -> DataFrame:
    return latest_version(read_versions(spark, path, CITY_DAYS), ["date", "city"])
