"""Streaming jobs run to completion over the stored topic, archive and request log.

Each function starts its job with ``availableNow`` on a fresh folder under the
checkpoint root, waits for it, and returns the job's output read back.  Run
again with the same folders, a job resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from poststream.session import new_work_dir
from poststream.sources.archive import read_archive_stream
from poststream.sources.posts import read_served_posts
from poststream.sources.requests import read_requests_stream, requests_table_path
from poststream.sources.tables import table_path
from poststream.sources.topic import read_topic_stream
from poststream.streaming import jobs


def _topic_stream(spark: SparkSession, root: str) -> DataFrame:
    return read_topic_stream(spark, jobs.file_glob(table_path(root, "topic_messages")))


def _wait(*queries) -> None:
    for q in queries:
        q.awaitTermination()


def archive_raw_messages(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Archive every topic record uncleaned by ingest date; returns the archive."""
    wd = work_dir or new_work_dir(spark, "archive_raw_messages")
    _wait(jobs.archive_raw_messages(_topic_stream(spark, root), f"{wd}/archive", f"{wd}/checkpoint"))
    return jobs.read_raw_archive(spark, f"{wd}/archive")


def stream_clean_and_monitor(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Clean the topic as a stream into the stream table; returns that table."""
    wd = work_dir or new_work_dir(spark, "stream_clean_and_monitor")
    _wait(*jobs.stream_clean_and_monitor(_topic_stream(spark, root), f"{wd}/out", f"{wd}/checkpoint"))
    return jobs.read_stream_table(spark, f"{wd}/out/stream_table")


def stream_error_windows(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Sliding-window good/error counts kept as streaming state; returns the final counts."""
    wd = work_dir or new_work_dir(spark, "stream_error_windows")
    _wait(jobs.stream_error_windows(_topic_stream(spark, root), f"{wd}/out", f"{wd}/checkpoint"))
    return spark.read.parquet(f"{wd}/out")


def stream_error_total(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Running error total kept as streaming state; returns the final total."""
    wd = work_dir or new_work_dir(spark, "stream_error_total")
    _wait(jobs.stream_error_total(_topic_stream(spark, root), f"{wd}/out", f"{wd}/checkpoint"))
    return spark.read.parquet(f"{wd}/out")


def per_batch_error_counts(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Window counts computed inside each micro-batch, with its batch id."""
    wd = work_dir or new_work_dir(spark, "per_batch_error_counts")
    _wait(jobs.per_batch_error_counts(_topic_stream(spark, root), f"{wd}/out", f"{wd}/checkpoint"))
    out = spark.read.parquet(f"{wd}/out")
    return out.select(F.col("epoch").cast("bigint").alias("batch_id"), "window_start", "window_end", "is_error", "n")


def stream_late_rows_dropped(spark: SparkSession, root: str, work_dir: str | None = None,
                             files_per_batch: int | None = None) -> DataFrame:
    """Messages whose windows the one-minute watermark drops, per micro-batch."""
    wd = work_dir or new_work_dir(spark, "stream_late_rows_dropped")
    stream = read_topic_stream(spark, jobs.file_glob(table_path(root, "topic_messages")),
                               max_files_per_trigger=files_per_batch)
    _wait(jobs.stream_late_rows_dropped(stream, f"{wd}/out", f"{wd}/checkpoint"))
    return spark.read.parquet(f"{wd}/out/dropped").drop("epoch")


def stream_upsert_serving(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Merge the topic stream into the served posts; returns the final serving table."""
    wd = work_dir or new_work_dir(spark, "stream_upsert_serving")
    table_dir = f"{wd}/serving"
    _wait(jobs.stream_upsert_serving(_topic_stream(spark, root), read_served_posts(spark, root), table_dir,
                                     f"{wd}/checkpoint"))
    return jobs.read_serving_state(spark, table_dir)


def incremental_serving_refresh(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Load new archive versions into the served posts; returns the serving table."""
    wd = work_dir or new_work_dir(spark, "incremental_serving_refresh")
    table_dir = f"{wd}/serving"
    stream = read_archive_stream(spark, jobs.file_glob(table_path(root, "archive_objects")))
    _wait(jobs.incremental_serving_refresh(stream, read_served_posts(spark, root), table_dir, f"{wd}/checkpoint"))
    return jobs.read_serving_state(spark, table_dir)


def client_sessions(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Activity sessions per client over the request stream (30 idle minutes apart)."""
    wd = work_dir or new_work_dir(spark, "client_sessions")
    stream = read_requests_stream(spark, jobs.file_glob(requests_table_path(root)))
    _wait(jobs.client_sessions(stream, f"{wd}/out", f"{wd}/checkpoint"))
    return spark.read.parquet(f"{wd}/out")


def live_error_posts(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Posts whose follower count can't be read at the end of the topic stream, to be scraped again."""
    wd = work_dir or new_work_dir(spark, "live_error_posts")
    _wait(jobs.live_error_posts(_topic_stream(spark, root), f"{wd}/state", f"{wd}/checkpoint"))
    return jobs.read_live_errors(spark, f"{wd}/state")
