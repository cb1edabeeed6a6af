"""Decode, parse and clean messages: the transforms shared by batch and streaming jobs."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Mapping

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, functions as F

from poststream.functions.counts import parse_abbreviated_count
from poststream.functions.payload import decode_utf8, is_corrupt, parse_post, post_columns
from poststream.functions.text import null_sentinel, split_tags, strip_save_prefix
from poststream.schema import SAVE_PREFIXES, SENTINELS

RECORD_COLUMNS = ["partition", "offset", "timestamp"]


def decode_messages(topic: DataFrame) -> DataFrame:
    """Payload text and record time per topic record, keeping partition and offset."""
    return topic.select("partition", "offset", "timestamp", decode_utf8(F.col("value")).alias("payload"))


def parse_text(df: DataFrame, text: Column, keep: Iterable[str]) -> DataFrame:
    """Parse a JSON text column into the eleven raw fields plus ``is_corrupt``."""
    parsed = df.select(*keep, parse_post(text).alias("_post"))
    return parsed.select(*keep, *post_columns(F.col("_post")), is_corrupt(F.col("_post")).alias("is_corrupt"))


def parse_messages(topic: DataFrame, keep: Iterable[str] = RECORD_COLUMNS) -> DataFrame:
    """Parse each payload permissively against the raw post schema."""
    return parse_text(topic, decode_utf8(F.col("value")), list(keep))


def clean_posts(parsed: DataFrame, sentinels: Mapping[str, str] = SENTINELS,
                save_prefixes: Iterable[str] = SAVE_PREFIXES) -> DataFrame:
    """Apply the cleaning rules to parsed posts, keeping every other column in place.

    Placeholders become NULL (each in its own column), abbreviated counts become
    BIGINT, tag text becomes an array, storage notes lose a known prefix, and
    ``index`` is renamed ``index_no``.  All of it is one projection.
    """
    changes = {c: null_sentinel(F.col(c), s) for c, s in sentinels.items()}
    changes["follower_count"] = parse_abbreviated_count(changes.get("follower_count", F.col("follower_count")))
    changes["tag_list"] = split_tags(F.col("tag_list"))
    changes["save_location"] = strip_save_prefix(F.col("save_location"), save_prefixes)
    changes["downloaded"] = F.col("downloaded").cast("int")
    changes["index"] = F.col("index").cast("int")
    return parsed.withColumns(changes).withColumnRenamed("index", "index_no")


def flag_errors(cleaned: DataFrame, columns: Iterable[str] = ("follower_count",)) -> DataFrame:
    """Add ``is_error``: true when any of ``columns`` is NULL after cleaning; no row is dropped."""
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNull()
    return cleaned.withColumn("is_error", cond)


def cleaned_messages(topic: DataFrame) -> DataFrame:
    """Topic records parsed and cleaned, one row per message."""
    return clean_posts(parse_messages(topic)).drop("is_corrupt")


def flagged_messages(topic: DataFrame) -> DataFrame:
    """Topic records parsed, cleaned and flagged with ``is_error``."""
    return flag_errors(cleaned_messages(topic))


def apply_rule(df: DataFrame, column: str, fn, return_type: str = "string") -> DataFrame:
    """Apply a user function to one column as an extra cleaning rule.

    ``fn`` maps a pandas Series to a Series and runs as an Arrow-batched pandas
    UDF, so only this rule leaves the JVM; the built-in rules stay native.
    """
    module = sys.modules.get(getattr(fn, "__module__", ""), None)
    if module is not None and module.__name__.split(".")[0] == __name__.split(".")[0]:
        # Rules shipped with this package travel with the task, so executors need not install it.
        cloudpickle.register_pickle_by_value(module)
    udf = F.pandas_udf(fn, return_type)
    return df.withColumn(column, udf(F.col(column)))
