"""Per-post history: content versions as a slowly changing dimension, and follower growth."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from poststream.functions.timecols import time_bucket
from poststream.operators.keyed import MESSAGE_ORDER, has_key, rows_where, rows_with_key
from poststream.operators.sequence import with_sequence
from poststream.schema import CONTENT_COLUMNS


def follower_growth(cleaned: DataFrame) -> DataFrame:
    """First and last readable follower count per post, in record order.

    ``min_by``/``max_by`` aggregate partially, so a hot post is reduced per task.
    Unreadable rows are skipped inside the aggregates (NULL ordering), not by a
    filter that would be pushed into the payload parse.
    """
    reading = has_key() & F.col("follower_count").isNotNull()
    order = F.when(reading, F.struct(*MESSAGE_ORDER))
    g = cleaned.groupBy("unique_id").agg(F.min_by("follower_count", order).alias("first_count"),
                                         F.max_by("follower_count", order).alias("last_count"),
                                         F.count_if(reading).alias("readings"))
    return g.where(F.col("readings") > 0).select("unique_id", "first_count", "last_count",
                    (F.col("last_count") - F.col("first_count")).alias("change"), "readings")


def post_version_history(cleaned: DataFrame, bucket_minutes: int = 5) -> DataFrame:
    """One row per run of unchanged content per post, with validity interval and message count.

    A version starts at a post's first message and wherever the compared
    columns differ from the previous message.  Previous-message values,
    positions and version numbers come from the bucketed sequence helpers: a
    task sorts at most ``bucket_minutes`` of one post's messages.
    """
    msgs = rows_with_key(cleaned.select("unique_id", *MESSAGE_ORDER, F.struct(*CONTENT_COLUMNS).alias("content")))
    bucket = time_bucket(F.col("timestamp"), bucket_minutes)
    order = list(MESSAGE_ORDER)
    seq = with_sequence(msgs, ["unique_id"], order, bucket, prev=("_prev", F.col("content")),
                        position="pos", total="total")
    is_start = F.col("_prev").isNull() | ~F.col("content").eqNullSafe(F.col("_prev"))
    starts = seq.where(is_start).drop("_prev")
    numbered = with_sequence(starts, ["unique_id"], order, bucket, position="v",
                             next=("_next", F.struct(F.col("timestamp").alias("t"), F.col("pos").alias("pos"))))
    return numbered.select(
        "unique_id",
        (F.col("v") + 1).cast("int").alias("version"),
        F.col("timestamp").alias("valid_from"),
        F.col("_next.t").alias("valid_to"),
        F.col("_next").isNull().alias("is_current"),
        (F.coalesce(F.col("_next.pos"), F.col("total")) - F.col("pos")).cast("bigint").alias("messages"),
        F.col("content.title").alias("title"),
        F.col("content.follower_count").alias("follower_count"),
        F.col("content.tag_list").alias("tag_list"))


def follower_count_jumps(cleaned: DataFrame, factor: float = 100.0, bucket_minutes: int = 5) -> DataFrame:
    """Consecutive readings of a post whose follower count changes by ``factor`` or more.

    Readings are messages with a post id and a readable count, in (timestamp,
    partition, offset) order; a jump is a reading whose count and the previous
    reading's count are both positive and differ by at least ``factor`` either
    way, the mark of a count scraped in the wrong unit.  The previous reading
    comes from the bucketed sequence helper: a task sorts at most
    ``bucket_minutes`` of one post's readings.
    """
    readings = rows_where(cleaned.select("unique_id", *MESSAGE_ORDER, "follower_count"),
                          has_key() & F.col("follower_count").isNotNull())
    seq = with_sequence(readings, ["unique_id"], list(MESSAGE_ORDER),
                        time_bucket(F.col("timestamp"), bucket_minutes),
                        prev=("previous_count", F.col("follower_count")))
    ratio = F.col("follower_count") / F.col("previous_count")
    jump = ((F.col("previous_count") > 0) & (F.col("follower_count") > 0)
            & ((ratio >= F.lit(factor)) | (ratio <= F.lit(1.0 / factor))))
    return seq.where(jump).select("unique_id", "partition", "offset", "timestamp", "previous_count",
                                  "follower_count", ratio.alias("factor"))
