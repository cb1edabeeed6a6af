"""The message log: batch and streaming readers with the topic record columns.

A live deployment reads the broker (``format="kafka"`` with ``subscribe`` and
``startingOffsets=earliest``).  Offline, the same records come from Parquet
files with the identical column set, which the file source streams in
modification-time order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from poststream.schema import TOPIC_RECORD
from poststream.sources.tables import read_table, table_path

TOPIC_COLUMNS = [f.name for f in TOPIC_RECORD.fields]


def read_topic(spark: SparkSession, root: str, name: str = "topic_messages") -> DataFrame:
    """The retained message log as a static table."""
    return read_table(spark, root, name, TOPIC_RECORD)


def read_topic_stream(spark: SparkSession, path: str | None = None, *, fmt: str = "parquet",
                      options: dict[str, str] | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """The message log as a stream, from the earliest retained record.

    ``fmt="kafka"`` with broker options reads a live topic; the default reads
    Parquet files (a file or a folder) holding the same columns.
    """
    reader = spark.readStream.format(fmt)
    opts = dict(options or {})
    if fmt == "kafka":
        opts.setdefault("startingOffsets", "earliest")
        return reader.options(**opts).load().select(*TOPIC_COLUMNS)
    if max_files_per_trigger:
        opts["maxFilesPerTrigger"] = str(max_files_per_trigger)
    return reader.schema(TOPIC_RECORD).options(**opts).load(path)


def topic_table_path(root: str, name: str = "topic_messages") -> str:
    """Path of the stored topic under ``root``."""
    return table_path(root, name)
