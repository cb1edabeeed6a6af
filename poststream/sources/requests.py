"""Bodies posted to the validating endpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from poststream.schema import API_REQUEST
from poststream.sources.tables import read_table, table_path


def read_requests(spark: SparkSession, root: str, name: str = "api_requests") -> DataFrame:
    """The request log with its declared schema."""
    return read_table(spark, root, name, API_REQUEST)


def read_requests_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The request log as a stream of Parquet files, each read once."""
    reader = spark.readStream.format("parquet").schema(API_REQUEST)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def requests_table_path(root: str, name: str = "api_requests") -> str:
    """Path of the request log under ``root``."""
    return table_path(root, name)
