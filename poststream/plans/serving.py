"""Queries over the raw archive and the keyed serving table."""

from __future__ import annotations

import contextlib
import io

from pyspark.sql import DataFrame, SparkSession, functions as F

from poststream.operators import audit, clean, gaps, keyed, serving
from poststream.operators.requests import validate_requests
from poststream.plans.topic import current_posts
from poststream.schema import CLEAN_COLUMNS, CONTENT_COLUMNS
from poststream.session import new_work_dir
from poststream.functions.timecols import utc_date
from poststream.sinks.tables import write_keyed_table, write_sized_files, write_snapshot
from poststream.sources.archive import read_archive_objects, read_post_file_versions
from poststream.sources.posts import read_keyed_table, read_seed_posts, read_served_posts
from poststream.sources.requests import read_requests
from poststream.sources.tables import table_path
from poststream.sources.topic import read_topic, read_topic_stream
from poststream.streaming import jobs
from poststream.streaming.jobs import read_raw_archive


def read_archive_json(spark: SparkSession, root: str) -> DataFrame:
    """Every archive version with its body parsed into the raw fields."""
    return serving.parse_archive(read_archive_objects(spark, root))


def archive_live_objects(spark: SparkSession, root: str) -> DataFrame:
    """The newest version of every archive object name."""
    return audit.archive_live_objects(read_archive_objects(spark, root))


def archive_overwrite_losses(spark: SparkSession, root: str) -> DataFrame:
    """Archive object names written more than once, with overwritten versions."""
    return audit.archive_overwrite_losses(read_archive_objects(spark, root))


def archive_topic_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per post id, messages missing from the archive and extra archive copies."""
    return audit.archive_topic_reconciliation(read_topic(spark, root), read_archive_objects(spark, root))


def archive_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day of first sending: objects, how many reached the archive, and the archive delay."""
    return audit.archive_lag(read_topic(spark, root), read_archive_objects(spark, root))


def merge_and_snapshot(spark: SparkSession, served: DataFrame, updates: DataFrame, out_path: str) -> DataFrame:
    """Upsert, write the result as a new snapshot, and return the snapshot's public columns."""
    merged = keyed.merge_into_serving(served, updates)
    write_snapshot(merged, out_path)
    return serving.serving_view(spark.read.parquet(out_path))


def batch_clean_to_serving(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Load every archive version into the serving table; the newest version per post wins."""
    out_path = out_path or new_work_dir(spark, "batch_clean_to_serving") + "/serving"
    updates = serving.archive_updates(read_archive_objects(spark, root))
    return merge_and_snapshot(spark, read_served_posts(spark, root), updates, out_path)


def load_raw_archive(spark: SparkSession, archive_dir: str, served: DataFrame, out_path: str) -> DataFrame:
    """Load the messages that the raw-archive stream stored; equals a load of the same messages from the topic."""
    messages = read_raw_archive(spark, archive_dir).withColumn("value", F.col("payload").cast("binary"))
    return merge_and_snapshot(spark, served, serving.message_updates(messages), out_path)


def load_post_files(spark: SparkSession, glob: str, served: DataFrame, out_path: str) -> DataFrame:
    """Load flat files of one JSON post each; the file written last wins for each post."""
    return merge_and_snapshot(spark, served, serving.archive_updates(read_post_file_versions(spark, glob)), out_path)


def upsert_messages_into_serving(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Merge the newest cleaned message per post id from the topic into the served posts."""
    out_path = out_path or new_work_dir(spark, "upsert_messages_into_serving") + "/serving"
    updates = serving.message_updates(read_topic(spark, root))
    return merge_and_snapshot(spark, read_served_posts(spark, root), updates, out_path)


def serving_sql_select(spark: SparkSession, root: str, view: str = "served_posts_view") -> DataFrame:
    """Register the serving table as a view without bookkeeping columns and select everything."""
    read_served_posts(spark, root).select(*CLEAN_COLUMNS).createOrReplaceTempView(view)
    return spark.sql(f"SELECT * FROM {view}")


def preview_rows(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The first ``n`` served rows in key order (a bounded top-n, never truncated)."""
    return read_served_posts(spark, root).orderBy("unique_id").limit(n)


def preview_text(df: DataFrame, n: int = 20) -> str:
    """The first ``n`` rows as the table text ``show`` prints, with every value in full."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.show(n, truncate=False)
    return out.getvalue()


def served_stale_posts(spark: SparkSession, root: str) -> DataFrame:
    """Served posts that no message mentions.

    Message ids are reduced to distinct values (a partial aggregate absorbs the
    hot post) before the anti join, so the join sees one row per id.
    """
    from poststream.operators.clean import parse_messages
    ids = parse_messages(read_topic(spark, root)).select("unique_id").distinct()
    served = read_served_posts(spark, root)
    return served.join(ids, "unique_id", "left_anti").select("unique_id", "category", "written_at")


def _differences(spark: SparkSession, root: str) -> DataFrame:
    return keyed.content_differences(read_served_posts(spark, root), current_posts(spark, root), CONTENT_COLUMNS)


def serving_drift(spark: SparkSession, root: str) -> DataFrame:
    """For posts served and messaged, the columns where the served row differs."""
    d = _differences(spark, root)
    return (d.where(F.col("in_served") & F.col("in_messages") & (F.size("changed_columns") > 0))
            .select("unique_id", "changed_columns", F.size("changed_columns").cast("int").alias("n_changed")))


def serving_change_set(spark: SparkSession, root: str) -> DataFrame:
    """Whether merging the newest messages inserts, updates, keeps or leaves each post."""
    d = _differences(spark, root)
    change = (F.when(~F.col("in_served"), F.lit("insert"))
              .when(~F.col("in_messages"), F.lit("keep"))
              .when(F.size("changed_columns") > 0, F.lit("update"))
              .otherwise(F.lit("unchanged")))
    return d.select("unique_id", change.alias("change"))


def load_archive(spark: SparkSession, archive_dir: str, files: DataFrame, served: DataFrame, out_path: str) -> DataFrame:
    """Load the stored messages and flat post files of an archive together; the latest entry wins for each post.

    ``archive_dir`` is what the raw-archive stream wrote, and ``files`` has the versions of flat post files
    (see ``read_post_file_versions``).  At equal times a message beats a file.
    """
    messages = read_raw_archive(spark, archive_dir).withColumn("value", F.col("payload").cast("binary"))
    entries = serving.message_updates(messages).unionByName(serving.archive_updates(files))
    return merge_and_snapshot(spark, served, keyed.newest_serving_rows(entries), out_path)


def archive_files_to_serving(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Archive the topic's messages, then load them and the archive's post objects into the serving table."""
    wd = work_dir or new_work_dir(spark, "archive_files_to_serving")
    messages = read_topic_stream(spark, jobs.file_glob(table_path(root, "topic_messages")))
    jobs.archive_raw_messages(messages, f"{wd}/archive", f"{wd}/checkpoint").awaitTermination()
    return load_archive(spark, f"{wd}/archive", read_archive_objects(spark, root), read_served_posts(spark, root), f"{wd}/serving")


def load_keyed_store(rows: DataFrame, fmt: str, options: dict[str, str] | None = None, path: str | None = None,
                     rejected_path: str | None = None) -> DataFrame:
    """Write serving rows to a store keyed by UUID and read the table back.

    A store with a primary key replaces rows with equal keys on append.  A table of files (given by
    ``path``) has none, so it is written as a whole.  Rows whose id is no UUID go to ``rejected_path``.
    """
    accepted, rejected = keyed.split_by_store_key(rows)
    if rejected_path:
        write_snapshot(rejected, rejected_path)
    write_keyed_table(accepted, fmt, options, path, mode="overwrite" if path else "append")
    return read_keyed_table(rows.sparkSession, fmt, options, path).select(*CLEAN_COLUMNS)


def keyed_store_load(spark: SparkSession, root: str, fmt: str = "parquet", options: dict[str, str] | None = None,
                     work_dir: str | None = None) -> DataFrame:
    """Load the raw archive and write the cleaned posts to the keyed store; returns the store's table."""
    wd = work_dir or new_work_dir(spark, "keyed_store_load")
    rows = batch_clean_to_serving(spark, root, out_path=f"{wd}/serving")
    path = None if options else f"{wd}/store"
    return load_keyed_store(rows, fmt, options, path, rejected_path=f"{wd}/rejected")


def archive_compaction(spark: SparkSession, root: str, work_dir: str | None = None, file_bytes: int = 256 << 20) -> DataFrame:
    """Rewrite the archive as few large files by ingest date, each different body once; returns the new archive.

    Files are sized by what the archive's versions of a date hold.  Copies make that too much at most, so
    files are never larger than asked for.
    """
    out = (work_dir or new_work_dir(spark, "archive_compaction")) + "/archive"
    archive = read_archive_objects(spark, root)
    sizes = archive.groupBy(utc_date(F.col("last_modified")).alias("ingest_date")).agg(F.sum("size_bytes").alias("n_bytes"))
    bodies = audit.distinct_bodies(archive)
    write_sized_files(bodies, out, "ingest_date", sizes, file_bytes)
    return spark.read.schema(bodies.schema).parquet(out).select(*bodies.columns)


def repair_archive(topic: DataFrame, archive: DataFrame, out_dir: str, bucket: str) -> DataFrame:
    """Add the messages that the archive lacks to it, as new objects under ``out_dir``; returns these messages.

    Objects are named after partition and offset, and ``out_dir`` must be new, so nothing is overwritten.
    With them in the archive, a second run finds nothing.
    """
    missing = audit.messages_without_copy(topic, archive)
    write_snapshot(audit.as_archive_objects(missing, bucket), out_dir)
    return missing


def archive_repair(spark: SparkSession, root: str, work_dir: str | None = None, bucket: str = "raw-posts") -> DataFrame:
    """Restore the messages that have no copy in the raw archive; returns them."""
    out = (work_dir or new_work_dir(spark, "archive_repair")) + "/objects"
    return repair_archive(read_topic(spark, root), read_archive_objects(spark, root), out, bucket)


def post_journey_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every post's rows in source table, requests, topic, archive and serving table, and the stages it skipped."""
    requests = validate_requests(read_requests(spark, root)).select(F.when(F.col("is_valid"), F.col("post.unique_id")).alias("unique_id"))
    return audit.post_journeys({
        "source": read_seed_posts(spark, root), "request": requests, "topic": clean.parse_messages(read_topic(spark, root)),
        "archive": serving.parse_archive(read_archive_objects(spark, root)), "served": read_served_posts(spark, root)})


def serving_gap_fill(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Fill the serving table's gaps with each field's last good value; returns one row per gap with its origin.

    The filled table is the new snapshot ``<work_dir>/filled``, which keeps the gaps of each row beside it.
    """
    wd = work_dir or new_work_dir(spark, "serving_gap_fill")
    merged = upsert_messages_into_serving(spark, root, f"{wd}/serving")
    source = clean.clean_posts(read_seed_posts(spark, root).withColumn("row", F.col("index"))).withColumnRenamed("row", "index")
    good = gaps.last_good_values(clean.cleaned_messages(read_topic(spark, root)), read_served_posts(spark, root), source)
    write_snapshot(gaps.fill_gaps(merged, good), f"{wd}/filled")
    return spark.read.parquet(f"{wd}/filled").select("unique_id", F.inline("gaps"))
