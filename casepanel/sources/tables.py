"""Reading the raw sources with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casepanel.sources.schemas import SOURCE_SCHEMAS


def source_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one source from ``<data_dir>/<name>.parquet`` with its declared schema.

    A declared schema means no inference pass over the files, and a file whose columns drift
    from the contract surfaces as NULLs or a read error rather than a silently different type.
    """
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(source_path(data_dir, name))


def read_sources(spark: SparkSession, data_dir: str, names=None) -> dict[str, DataFrame]:
    """Read several sources at once; all eight by default."""
    return {name: read_source(spark, data_dir, name) for name in (names or SOURCE_SCHEMAS)}


def read_source_stream(spark: SparkSession, path: str, name: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder of parquet files of one source as a stream, in file order."""
    reader = spark.readStream.schema(SOURCE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
