"""Data-quality monitoring: error windows, running totals, daily and hourly reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from poststream.functions.timecols import utc_date, utc_hour
from poststream.operators.keyed import MESSAGE_ORDER, rows_with_key

WINDOW_SIZE = "2 minutes"
WINDOW_SLIDE = "1 minute"


def error_window_counts(flagged: DataFrame, size: str = WINDOW_SIZE, slide: str = WINDOW_SLIDE,
                        time_col: str = "timestamp") -> DataFrame:
    """Good and error counts in sliding windows; empty groups give no row.

    Windows are [start, end) and aligned to the epoch, so to whole UTC minutes.
    Planned as Expand, a partial hash aggregate, one exchange and a final one.
    """
    g = flagged.groupBy(F.window(time_col, size, slide).alias("w"), "is_error").agg(F.count(F.lit(1)).alias("n"))
    return g.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "is_error", "n")


def running_error_total(flagged: DataFrame, time_col: str = "timestamp") -> DataFrame:
    """Errors per UTC day and the cumulative total up to and including each day.

    Each error row counts once.  The running sum runs over one row per day,
    so its single-partition window is tiny whatever the input size.
    """
    daily = flagged.groupBy(utc_date(F.col(time_col)).alias("period")).agg(
        F.count_if("is_error").cast("bigint").alias("errors"))
    w = Window.orderBy("period").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("errors_so_far", F.sum("errors").over(w).cast("bigint"))


def category_daily_counts(flagged: DataFrame) -> DataFrame:
    """Messages, distinct post ids and errors per UTC day and category (NULL is a category)."""
    return (flagged.groupBy(utc_date(F.col("timestamp")).alias("day"), "category")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count_distinct("unique_id").alias("distinct_posts"),
                 F.count_if("is_error").cast("bigint").alias("errors")))


def error_rate_by_category(flagged: DataFrame) -> DataFrame:
    """Messages, errors and their ratio per category."""
    return (flagged.groupBy("category")
            .agg(F.count(F.lit(1)).alias("messages"), F.count_if("is_error").cast("bigint").alias("errors"))
            .withColumn("error_rate", F.col("errors") / F.col("messages")))


def media_type_daily_mix(parsed: DataFrame) -> DataFrame:
    """Messages per UTC day and media type, with each type's share of the day."""
    g = parsed.groupBy(utc_date(F.col("timestamp")).alias("day"),
                       F.col("is_image_or_video").alias("media_type")).agg(F.count(F.lit(1)).alias("messages"))
    return g.withColumn("share", F.col("messages") / F.sum("messages").over(Window.partitionBy("day")))


def hourly_throughput(parsed_with_bytes: DataFrame) -> DataFrame:
    """Messages, payload bytes, distinct posts and active partitions per UTC hour."""
    return (parsed_with_bytes.groupBy(utc_hour(F.col("timestamp")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.coalesce(F.sum("payload_bytes"), F.lit(0)).cast("bigint").alias("payload_bytes"),
                 F.count_distinct("unique_id").alias("distinct_posts"),
                 F.count_distinct("partition").alias("partitions")))


def daily_quality_report(cleaned_with_corrupt: DataFrame) -> DataFrame:
    """Messages, corrupt or empty payloads, and cleaned nulls per UTC day."""
    nulls = {c: F.count_if(F.col(c).isNull()).cast("bigint").alias(f"null_{c}")
             for c in ("title", "description", "image_src", "follower_count")}
    any_null = (F.col("title").isNull() | F.col("description").isNull()
                | F.col("image_src").isNull() | F.col("follower_count").isNull())
    return (cleaned_with_corrupt.groupBy(utc_date(F.col("timestamp")).alias("day"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count_if(F.col("is_corrupt") | F.col("payload_empty")).cast("bigint").alias("corrupt"),
                 *nulls.values(),
                 F.count_if(any_null).cast("bigint").alias("any_null")))


def error_rate_anomalies(flagged: DataFrame, baseline_hours: int = 24, threshold: float = 3.0) -> DataFrame:
    """Hours whose error count departs from the mean of the previous ``baseline_hours``.

    Hourly counts are aggregated first; the hour grid between the first and last
    busy hour (zeros included) has one row per clock hour, so the sliding
    baseline window works on a small table.
    """
    hourly = flagged.groupBy(utc_hour(F.col("timestamp")).alias("hour")).agg(
        F.count(F.lit(1)).alias("messages"), F.count_if("is_error").cast("bigint").alias("errors"))
    span = hourly.agg(F.min("hour").alias("lo"), F.max("hour").alias("hi"))
    grid = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    filled = grid.join(hourly, "hour", "left").select(
        "hour", "messages", F.coalesce("errors", F.lit(0)).alias("e"))
    w = Window.orderBy("hour").rowsBetween(-baseline_hours, -1)
    enough = F.count(F.lit(1)).over(w) == baseline_hours
    out = filled.select(
        "hour", "messages", "e",
        F.when(enough, F.avg(F.col("e").cast("double")).over(w)).alias("baseline_mean"),
        F.when(enough, F.stddev_pop(F.col("e").cast("double")).over(w)).alias("baseline_sd"))
    z = F.when(F.col("baseline_sd") != 0, (F.col("e") - F.col("baseline_mean")) / F.col("baseline_sd"))
    return (out.where(F.col("messages").isNotNull())
            .select("hour", "messages", F.col("e").cast("bigint").alias("errors"), "baseline_mean", "baseline_sd",
                    z.alias("z"))
            .withColumn("is_anomaly", F.coalesce(F.abs(F.col("z")) > F.lit(threshold), F.lit(False))))


def error_readings(flagged: DataFrame) -> DataFrame:
    """(unique_id, is_error, at, follower_count) of messages with a post id; ``at`` orders a post's messages."""
    return rows_with_key(flagged.select("unique_id", "is_error", F.struct(*MESSAGE_ORDER).alias("at"), "follower_count"))


def open_errors(readings: DataFrame) -> DataFrame:
    """Each post's last good reading and the errors after it; earlier readings can't matter any more."""
    keys = [c for c in ("bucket", "unique_id") if c in readings.columns]
    last = readings.groupBy(*keys).agg(F.max(F.when(~F.col("is_error"), F.col("at"))).alias("good"))
    still_open = F.col("good").isNull() | (F.col("at") > F.col("good"))
    return (readings.join(last, keys).where(F.when(F.col("is_error"), still_open).otherwise(F.col("at") == F.col("good")))
            .select(*readings.columns))


def error_list(readings: DataFrame) -> DataFrame:
    """Posts with open errors: since when, how many, and the last good count with its time."""
    good = F.max(F.when(~F.col("is_error"), F.struct("at", "follower_count")))
    posts = readings.groupBy("unique_id").agg(
        F.min(F.when(F.col("is_error"), F.col("at"))).alias("first"), F.count_if("is_error").alias("errors"), good.alias("good"))
    return posts.where("errors > 0").select(
        "unique_id", F.col("first.timestamp").alias("error_since"), "errors",
        F.col("good.follower_count").alias("last_good_count"), F.col("good.at.timestamp").alias("last_good_at"))
