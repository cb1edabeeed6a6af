"""Streaming jobs over the message log, the raw archive and the request log."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from poststream.functions.timecols import utc_date
from poststream.schema import SERVING_COLUMNS
from poststream.operators import audit, clean, keyed, monitor, serving
from poststream.sinks.tables import write_epoch

# Buckets of keyed state: so many at least, and one more for each so many rows of the table it starts from.
BUCKETS, BUCKET_ROWS = 16, 1_000_000
MICROS_TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

RAW_ARCHIVE = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("payload", T.StringType()),
    T.StructField("ingest_date", T.DateType()),
])


def file_glob(path: str) -> str:
    """A glob matching exactly one file, as the file stream source needs a folder or a pattern."""
    return path[:-1] + f"[{path[-1]}]"


def _start(writer, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


# --- raw archive ------------------------------------------------------------------------------

def archive_raw_messages(topic_stream: DataFrame, archive_dir: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Copy every topic record uncleaned into JSON files partitioned by UTC ingest date.

    The file sink commits each micro-batch in its metadata log together with
    the checkpointed offsets, so a restart neither repeats nor loses a record.
    """
    out = topic_stream.select("partition", "offset", "timestamp",
                              utc_date(F.col("timestamp")).alias("ingest_date"),
                              F.col("value").cast("string").alias("payload"))
    writer = (out.writeStream.format("json").option("timestampFormat", MICROS_TS_FORMAT)
              .partitionBy("ingest_date").outputMode("append"))
    return _start(writer.option("path", archive_dir), checkpoint, trigger)


def read_raw_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """The archive's committed rows, read with the declared schema (no inference)."""
    df = spark.read.schema(RAW_ARCHIVE).option("timestampFormat", MICROS_TS_FORMAT).json(archive_dir)
    return df.select("partition", "offset", "timestamp", "ingest_date", "payload")


# --- clean, monitor and store ---------------------------------------------------------------

def flagged_stream(topic_stream: DataFrame) -> DataFrame:
    """Parsed, cleaned and error-flagged messages with their record identity."""
    return clean.flag_errors(clean.clean_posts(clean.parse_messages(topic_stream)).drop("is_corrupt"))


BatchWriter = Callable[[DataFrame, int], None]


def fold_into_state(part: DataFrame, state_dir: str, epoch: int,
                    combine: Callable[[DataFrame], DataFrame]) -> None:
    """Fold one micro-batch's partial result into the state left by the previous batch.

    State lives in two slots, ``slot=<batch id mod 2>``, each tagged with its
    batch id: batch N reads slot (N-1) mod 2 and overwrites slot N mod 2.  It
    never overwrites what it reads, a replay of batch N recomputes the same
    slot from the same predecessor, and storage stays at two copies.
    """
    spark = part.sparkSession
    if epoch > 0:
        prev = spark.read.parquet(f"{state_dir}/slot={(epoch - 1) % 2}").drop("batch_id")
        part = prev.unionByName(part)
    combine(part).withColumn("batch_id", F.lit(epoch).cast("bigint")).write.mode("overwrite").parquet(
        f"{state_dir}/slot={epoch % 2}")


def read_state(spark: SparkSession, state_dir: str) -> DataFrame:
    """The newest folded state (the slot with the greatest batch id)."""
    df = spark.read.parquet(state_dir)
    newest = df.select(F.max("batch_id")).scalar()
    return df.where(F.col("batch_id") == newest).drop("batch_id", "slot")


def _sum_windows(df: DataFrame) -> DataFrame:
    return df.groupBy("window_start", "window_end", "is_error").agg(F.sum("n").cast("bigint").alias("n"))


def _sum_total(df: DataFrame) -> DataFrame:
    return df.agg(F.coalesce(F.sum("errors_so_far"), F.lit(0)).cast("bigint").alias("errors_so_far"))


def _store_batch(out_dir: str, table_writer: BatchWriter | None = None):
    def handle(batch: DataFrame, epoch: int) -> None:
        batch.persist()
        try:
            rows = batch.drop("value", "is_corrupt")
            if table_writer is None:
                write_epoch(rows, f"{out_dir}/stream_table", epoch)
            else:
                table_writer(rows, epoch)
            counts = monitor.error_window_counts(batch)
            write_epoch(counts, f"{out_dir}/batch_windows", epoch)
            write_epoch(audit.corrupt_reasons(batch, F.col("is_corrupt")), f"{out_dir}/quarantine", epoch)
            fold_into_state(counts, f"{out_dir}/error_windows", epoch, _sum_windows)
            errors = batch.agg(F.count_if("is_error").cast("bigint").alias("errors_so_far"))
            fold_into_state(errors, f"{out_dir}/error_total", epoch, _sum_total)
        finally:
            batch.unpersist()
    return handle


def stream_clean_and_monitor(topic_stream: DataFrame, out_dir: str, checkpoint_dir: str,
                             trigger: dict | None = None,
                             table_writer: BatchWriter | None = None) -> list[StreamingQuery]:
    """Clean every message into the stream table and maintain the monitoring outputs.

    One streaming query parses each payload once and, per micro-batch, writes
    the stream table, that batch's window counts, the quarantined payloads,
    and folds the running sliding-window counts and error total into their
    state (see :func:`fold_into_state`); the running outputs equal those of
    :func:`stream_error_windows` in complete mode and :func:`stream_error_total`.
    ``table_writer(rows, batch_id)`` replaces the default Parquet
    ``epoch=<n>`` table, e.g. with :func:`jdbc_batch_writer`; it must make a
    replayed batch id replace, not repeat, that batch's rows.
    """
    flagged = clean.flag_errors(clean.clean_posts(
        clean.parse_messages(topic_stream, keep=["partition", "offset", "timestamp", "value"])))
    main = flagged.writeStream.foreachBatch(_store_batch(out_dir, table_writer))
    return [_start(main, f"{checkpoint_dir}/stream_table", trigger)]


def jdbc_batch_writer(url: str, table: str, properties: dict[str, str],
                      execute: Callable[[str], None], append: BatchWriter | None = None) -> BatchWriter:
    """Store each micro-batch in an existing JDBC table, tagged with its ``batch_id``.

    ``execute`` runs one SQL statement in the database.  It first deletes the rows that an earlier
    attempt at the same batch left, so a replayed batch replaces its rows and never repeats them.
    ``append`` stores the rows; by default Spark's JDBC writer does, from the executors.
    """
    def store(rows: DataFrame, epoch: int) -> None:
        rows.write.mode("append").jdbc(url, table, properties=properties)

    def write(rows: DataFrame, epoch: int) -> None:
        execute(f"DELETE FROM {table} WHERE batch_id = {int(epoch)}")
        tagged = rows.withColumns({"batch_id": F.lit(epoch).cast("bigint"), "tag_list": F.to_json("tag_list")})
        (append or store)(tagged, epoch)
    return write


def read_stream_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The stream table written per batch, without the batch column."""
    return spark.read.parquet(table_dir).drop("epoch")


def _overwrite(out_dir: str):
    def handle(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(out_dir)
    return handle


def stream_error_windows(topic_stream: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None,
                         watermark: str = "1 minute", output_mode: str = "complete") -> StreamingQuery:
    """Sliding two-minute good/error counts as a stateful aggregate over the stream itself.

    ``complete`` output rewrites the full table each trigger and drops no late
    message; ``update`` or ``append`` let the watermark expire old windows.
    """
    flagged = flagged_stream(topic_stream).withWatermark("timestamp", watermark)
    counts = monitor.error_window_counts(flagged)
    if output_mode == "complete":
        writer = counts.writeStream.outputMode("complete").foreachBatch(_overwrite(out_dir))
    else:
        writer = counts.writeStream.outputMode(output_mode).foreachBatch(
            lambda b, e: write_epoch(b, out_dir, e))
    return _start(writer, checkpoint, trigger)


def stream_error_total(topic_stream: DataFrame, out_dir: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Running count of error messages, kept in the checkpointed state store."""
    total = flagged_stream(topic_stream).agg(F.count_if("is_error").cast("bigint").alias("errors_so_far"))
    writer = total.writeStream.outputMode("complete").foreachBatch(_overwrite(out_dir))
    return _start(writer, checkpoint, trigger)


def per_batch_error_counts(topic_stream: DataFrame, out_dir: str, checkpoint: str,
                           trigger: dict | None = None) -> StreamingQuery:
    """Window counts computed inside each micro-batch alone, stored per batch."""
    def handle(batch: DataFrame, epoch: int) -> None:
        write_epoch(monitor.error_window_counts(batch), out_dir, epoch)
    return _start(flagged_stream(topic_stream).writeStream.foreachBatch(handle), checkpoint, trigger)


def stream_late_rows_dropped(topic_stream: DataFrame, out_dir: str, checkpoint: str,
                             delay_us: int = 60_000_000, trigger: dict | None = None) -> StreamingQuery:
    """Record, per micro-batch, the messages whose sliding windows the watermark drops.

    The watermark after batch N is the greatest record time seen through batch
    N minus the delay.  Like Spark's windowed aggregate, a batch judges late
    rows by the watermark the previous batch ran with (one batch behind the
    watermark used for eviction): rows of batch N are dropped from a window
    that ends at or before (max record time through batch N - 2) - delay.
    The running maximum is stored per batch under ``<out_dir>/_max`` so a
    restart continues from it.
    """
    spark = topic_stream.sparkSession
    minute = 60_000_000

    def stored_max(epoch: int):
        if epoch < 0:
            return None
        row = spark.read.parquet(f"{out_dir}/_max/epoch={epoch}").first()
        return None if row is None else row[0]

    def handle(batch: DataFrame, epoch: int) -> None:
        rows = batch.select("partition", "offset", "timestamp").persist()
        try:
            batch_max = rows.agg(F.max(F.unix_micros("timestamp"))).first()[0]
            new_max = max([v for v in (stored_max(epoch - 1), batch_max) if v is not None], default=None)
            spark.createDataFrame([(new_max,)], "max_us bigint").write.mode("overwrite").parquet(
                f"{out_dir}/_max/epoch={epoch}")
            judged_by = stored_max(epoch - 2)
            wm = F.lit(None if judged_by is None else judged_by - delay_us).cast("bigint")
            start = F.unix_micros("timestamp") - F.pmod(F.unix_micros("timestamp"), F.lit(minute))
            n_dropped = (start + F.lit(minute) <= wm).cast("int") + (start + F.lit(2 * minute) <= wm).cast("int")
            out = (rows.withColumn("windows_dropped", n_dropped).where(F.col("windows_dropped") > 0)
                   .select("partition", "offset", "timestamp", F.timestamp_micros(wm).alias("watermark"),
                           "windows_dropped", F.lit(epoch).cast("bigint").alias("batch_id")))
            write_epoch(out, f"{out_dir}/dropped", epoch)
        finally:
            rows.unpersist()

    return _start(topic_stream.writeStream.foreachBatch(handle), checkpoint, trigger)


# --- serving table upserts ---------------------------------------------------------------------

def _current_slots(state: DataFrame, before: int | None = None) -> dict[int, int]:
    """The slot with the newest rows of each bucket, as left by the batches before ``before``; at most one entry a bucket."""
    if before is not None:
        state = state.where(F.col("batch_id") < before)
    rows = state.groupBy("bucket").agg(F.max_by("slot", "batch_id").alias("slot")).collect()
    return {r["bucket"]: r["slot"] for r in rows}


def _in_slots(state: DataFrame, slots: dict[int, int]) -> DataFrame:
    """Rows of the given buckets' slots; both are folders, so no other file is read."""
    chosen = [(F.col("slot") == slot) & F.col("bucket").isin([b for b, s in slots.items() if s == slot])
              for slot in sorted(set(slots.values()))]
    return state.where(reduce(or_, chosen, F.lit(False)))


def _fold_batches(table_dir: str, rows_of: Callable[[DataFrame], DataFrame], combine: Callable[[DataFrame], DataFrame],
                  start: DataFrame | None = None, buckets: int | None = None):
    """foreachBatch handler: fold each batch's rows into the buckets of keyed state that they belong to.

    Rows lie in ``bucket=<hash of unique_id>/slot=<0 or 1>``.  A batch reads only the buckets that its
    keys fall into and writes each to the slot that doesn't hold its current rows, so it never
    overwrites what it reads, other buckets keep their files, and a replayed batch starts from the
    same rows again.  ``combine`` reduces the old and new rows of a key.  The number of buckets follows
    the size of ``start``, the table before the first batch, unless it is given; it is stored with the rows.
    """
    def handle(batch: DataFrame, epoch: int) -> None:
        spark, new = batch.sparkSession, rows_of(batch)
        schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in new.schema), "buckets int, batch_id bigint, bucket int, slot int"])
        state = None if epoch == 0 else spark.read.schema(schema).parquet(table_dir)
        stored = state and state.select("buckets").first()
        count = stored[0] if stored else buckets or max(BUCKETS, (start.count() if start is not None else 0) // BUCKET_ROWS)
        bucket = F.pmod(F.xxhash64("unique_id"), F.lit(count)).cast("int")
        updates = new.withColumn("bucket", bucket).persist()
        try:
            if epoch == 0:
                slots, rows = {}, updates if start is None else start.select(*new.columns).withColumn("bucket", bucket).unionByName(updates)
            else:
                touched = {r["bucket"] for r in updates.select("bucket").distinct().collect()}
                if not touched:
                    return
                slots = {b: s for b, s in _current_slots(state, before=epoch).items() if b in touched}
                rows = _in_slots(state, slots).select(*updates.columns).unionByName(updates)
            other = F.when(F.col("bucket").isin([b for b, s in slots.items() if s == 0]), 1).otherwise(0)
            (combine(rows.repartition("bucket"))
             .withColumns({"buckets": F.lit(count), "batch_id": F.lit(epoch).cast("bigint"), "slot": other})
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket", "slot").parquet(table_dir))
        finally:
            updates.unpersist()
    return handle


def _merge_batches(initial: DataFrame, table_dir: str, updates_of: Callable[[DataFrame], DataFrame], buckets: int | None):
    """Merge each batch's newest rows per key into the serving state, whose rows keep their order column,
    so a late row never replaces a newer one."""
    rows_of = lambda batch: updates_of(batch).select(*SERVING_COLUMNS, "_order")
    return _fold_batches(table_dir, rows_of, lambda rows: keyed.newest_serving_rows(rows, within=["bucket"]),
                         keyed.with_write_order(initial), buckets)


def stream_upsert_serving(topic_stream: DataFrame, served: DataFrame, table_dir: str, checkpoint: str,
                          trigger: dict | None = None, buckets: int | None = None) -> StreamingQuery:
    """Merge each micro-batch's newest cleaned message per post id into the serving table.

    Only the buckets that a batch has keys for are rewritten.  Their number follows the size of
    ``served`` unless ``buckets`` is given, and stays for the life of the table.
    """
    return _start(topic_stream.writeStream.foreachBatch(
        _merge_batches(served, table_dir, serving.message_updates, buckets)), checkpoint, trigger)


def incremental_serving_refresh(archive_stream: DataFrame, served: DataFrame, table_dir: str, checkpoint: str,
                                trigger: dict | None = None, buckets: int | None = None) -> StreamingQuery:
    """Load only archive versions not loaded before; the checkpoint remembers which were."""
    return _start(archive_stream.writeStream.foreachBatch(
        _merge_batches(served, table_dir, serving.archive_updates, buckets)), checkpoint, trigger)


def read_serving_state(spark: SparkSession, table_dir: str) -> DataFrame:
    """The serving table after the newest merged batch, public columns only."""
    state = spark.read.parquet(table_dir)
    return serving.serving_view(_in_slots(state, _current_slots(state)))


# --- posts to scrape again -----------------------------------------------------------------------


def live_error_posts(topic_stream: DataFrame, table_dir: str, checkpoint: str, trigger: dict | None = None,
                     buckets: int | None = None) -> StreamingQuery:
    """Keep the state behind :func:`read_live_errors` current: each post's last good message and the errors after it.

    Messages take their place by record time, whenever they arrive: a late good message closes the
    errors before it and leaves those after it open.
    """
    rows_of = lambda batch: monitor.open_errors(monitor.error_readings(flagged_stream(batch)))
    return _start(topic_stream.writeStream.foreachBatch(_fold_batches(table_dir, rows_of, monitor.open_errors, buckets=buckets)),
                  checkpoint, trigger)


def read_live_errors(spark: SparkSession, table_dir: str) -> DataFrame:
    """Posts whose follower count can't be read now, since when, and the last good count."""
    state = spark.read.parquet(table_dir)
    return monitor.error_list(_in_slots(state, _current_slots(state)))


# --- request sessions ---------------------------------------------------------------------------

def client_sessions(requests_stream: DataFrame, out_dir: str, checkpoint: str, gap: str = "30 minutes",
                    trigger: dict | None = None, watermark: str | None = None) -> StreamingQuery:
    """Activity sessions per client (NULL is a client), maintained in the state store.

    A request belongs to the session before it if it comes less than ``gap`` after the last one.

    Without ``watermark`` the complete session set is rewritten each trigger
    and no late request is dropped; with one, finished sessions are appended
    and expire from state.
    """
    src = requests_stream if watermark is None else requests_stream.withWatermark("received_at", watermark)
    s = (src.groupBy("client_id", F.session_window("received_at", f"{gap} -1 microseconds").alias("s"))
         .agg(F.count(F.lit(1)).alias("requests"), F.max("received_at").alias("last"))
         .select("client_id", F.col("s.start").alias("session_start"),
                 (F.col("last") + F.expr(f"INTERVAL {gap}")).alias("session_end"),
                 "requests"))
    if watermark is None:
        writer = s.writeStream.outputMode("complete").foreachBatch(_overwrite(out_dir))
    else:
        writer = s.writeStream.outputMode("append").foreachBatch(lambda b, e: write_epoch(b, out_dir, e))
    return _start(writer, checkpoint, trigger)
