"""The raw archive: object versions holding one JSON post each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from poststream.schema import ARCHIVE_OBJECT, RAW_POST
from poststream.sources.tables import read_table


def read_archive_objects(spark: SparkSession, root: str, name: str = "archive_objects") -> DataFrame:
    """Every version of every archive object, with its body text."""
    return read_table(spark, root, name, ARCHIVE_OBJECT)


def read_archive_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Archive versions as they land, each listed file read once (tracked by the checkpoint)."""
    reader = spark.readStream.format("parquet").schema(ARCHIVE_OBJECT)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def read_post_json_files(spark: SparkSession, glob: str) -> DataFrame:
    """Flat post files (one JSON object each), read with the declared schema, no inference.

    The file path and modification time come along for ordering versions of a post.
    """
    df = (spark.read.schema(RAW_POST)
          .option("mode", "PERMISSIVE")
          .option("allowSingleQuotes", "false")
          .json(glob))
    return df.select("*", "_metadata.file_path", "_metadata.file_modification_time")


def read_post_file_versions(spark: SparkSession, glob: str) -> DataFrame:
    """Flat post files as archive versions: a file's path names it and its modification time orders it."""
    files = spark.read.text(glob, wholetext=True)
    path = F.col("_metadata.file_path")
    return files.select(path.alias("version_id"), path.alias("object_key"),
                        F.col("_metadata.file_modification_time").alias("last_modified"), F.col("value").alias("body"))
