"""Readers for the message log, the raw archive, the request log and the post tables."""

from poststream.sources.tables import table_path, read_table
from poststream.sources.topic import read_topic, read_topic_stream

__all__ = ["table_path", "read_table", "read_topic", "read_topic_stream"]
