"""Loads into the keyed serving table from the raw archive or from the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from poststream.operators import clean, keyed
from poststream.schema import CLEAN_COLUMNS, SERVING_COLUMNS

ARCHIVE_KEEP = ["version_id", "object_key", "last_modified"]


def parse_archive(archive: DataFrame) -> DataFrame:
    """Every archive version with its body parsed into the raw fields (nothing cleaned)."""
    return clean.parse_text(archive, F.col("body"), ARCHIVE_KEEP)


def archive_updates(archive: DataFrame) -> DataFrame:
    """Newest cleaned version per post id, as serving rows ordered by (last_modified, version_id)."""
    cleaned = clean.clean_posts(parse_archive(archive))
    ordered = cleaned.select(*CLEAN_COLUMNS, F.col("last_modified").alias("written_at"),
                             F.struct(F.col("last_modified").alias("t"), F.lit(None).cast("int").alias("p"),
                                      F.col("version_id").cast("string").alias("v")).alias("_order"))
    return keyed.latest_per_key(ordered, order=["_order"])


def message_updates(topic_or_cleaned: DataFrame, already_clean: bool = False) -> DataFrame:
    """Newest cleaned message per post id, as serving rows ordered by (timestamp, partition, offset)."""
    cleaned = topic_or_cleaned if already_clean else clean.cleaned_messages(topic_or_cleaned)
    return keyed.messages_as_updates(keyed.current_posts(cleaned))


def serving_view(merged: DataFrame) -> DataFrame:
    """The serving table's public columns (bookkeeping order column hidden)."""
    return merged.select(*SERVING_COLUMNS)
