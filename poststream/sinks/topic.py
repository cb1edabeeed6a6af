"""Publish messages to the topic: keyless records whose value is the message text."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def as_records(messages: DataFrame, message_col: str = "message") -> DataFrame:
    """Keyless topic records (``key`` NULL, ``value`` the UTF-8 bytes of the message)."""
    return messages.select(F.lit(None).cast("binary").alias("key"),
                           F.col(message_col).cast("binary").alias("value"))


def publish(messages: DataFrame, *, topic: str | None = None, path: str | None = None,
            options: dict[str, str] | None = None, message_col: str = "message") -> None:
    """Publish each row as one message, in bulk from the executors.

    With ``topic`` (and broker options) this writes to the broker; with
    ``path`` it appends the records as Parquet files that the file-backed topic
    reader streams.
    """
    records = as_records(messages, message_col)
    if topic is not None:
        records.write.format("kafka").options(**(options or {})).option("topic", topic).save()
    elif path is not None:
        records.write.mode("append").parquet(path)
    else:
        raise ValueError("give a topic or a path")


def publish_keyed(copies: DataFrame, partitions: int, *, topic: str | None = None, path: str | None = None,
                  options: dict[str, str] | None = None) -> None:
    """Publish messages under their post id, each partition in the order of ``new_offset``.

    A broker numbers records as they arrive, so one task sends each partition there.  A topic table
    stores the offsets, and is written by ranges of them.
    """
    record = [F.col("new_partition").alias("partition"), F.col("unique_id").cast("binary").alias("key"),
              F.col("payload").cast("binary").alias("value"), "timestamp"]
    if topic is not None:
        (copies.repartition(partitions, "new_partition").sortWithinPartitions("new_partition", "new_offset").select(*record)
         .write.format("kafka").options(**(options or {})).option("topic", topic).save())
    elif path is not None:
        (copies.repartitionByRange("new_partition", "new_offset").sortWithinPartitions("new_partition", "new_offset")
         .select(F.lit("keyed").alias("topic"), *record, F.col("new_offset").alias("offset"), F.lit(0).alias("timestampType"))
         .write.mode("errorifexists").parquet(path))
    else:
        raise ValueError("give a topic or a path")
