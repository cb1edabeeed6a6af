"""Streaming jobs over many micro-batches, with stops, restarts and a replayed batch."""

import glob
import os
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from poststream.operators import audit, monitor
from poststream.plans import serving as QV, topic as QT
from poststream.sources.archive import read_archive_stream
from poststream.sources.posts import read_served_posts
from poststream.sources.requests import read_requests_stream
from poststream.sources.topic import read_topic_stream
from poststream.streaming import jobs
from tests.compare import assert_same, duck, spark_rows
from tests.conftest import data_root
from tests.test_streams_oracle import S as SS, ST

ROOT = data_root("sf0.01")


def _split(table: str, out_dir: str, pieces: int, first: int = 0, last: int | None = None) -> None:
    """Write rows of a table as numbered files with increasing modification times."""
    t = pq.read_table(os.path.join(ROOT, f"{table}.parquet"))
    size = -(-t.num_rows // pieces)
    os.makedirs(out_dir, exist_ok=True)
    base = time.time() - 10_000
    for i in range(first, pieces if last is None else last):
        path = os.path.join(out_dir, f"part-{i:04d}.parquet")
        pq.write_table(t.slice(i * size, size), path)
        os.utime(path, (base + i, base + i))


def _topic(spark, src):
    return read_topic_stream(spark, src, max_files_per_trigger=1)


def test_archive_restart_neither_repeats_nor_loses(spark, tmp_path):
    src, out, ckpt = str(tmp_path / "src"), str(tmp_path / "archive"), str(tmp_path / "ckpt")
    _split("topic_messages", src, 6, 0, 3)
    jobs.archive_raw_messages(_topic(spark, src), out, ckpt).awaitTermination()
    _split("topic_messages", src, 6, 3, 6)
    jobs.archive_raw_messages(_topic(spark, src), out, ckpt).awaitTermination()
    files_before = sorted(glob.glob(f"{out}/**/*.json", recursive=True))
    q = jobs.archive_raw_messages(_topic(spark, src), out, ckpt)
    q.awaitTermination()
    assert sorted(glob.glob(f"{out}/**/*.json", recursive=True)) == files_before
    assert_same(jobs.read_raw_archive(spark, out), duck(ROOT), SS.ARCHIVE_RAW_MESSAGES_SQL)


def test_clean_and_monitor_with_replayed_batch(spark, tmp_path):
    src, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    _split("topic_messages", src, 5, 0, 3)
    for q in jobs.stream_clean_and_monitor(_topic(spark, src), out, ckpt):
        q.awaitTermination()
    # Forget the last committed batch of the stream table: the restart replays it.
    commits = sorted(glob.glob(f"{ckpt}/stream_table/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    for path in (last, os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")):
        if os.path.exists(path):
            os.remove(path)
    _split("topic_messages", src, 5, 3, 5)
    for q in jobs.stream_clean_and_monitor(_topic(spark, src), out, ckpt):
        q.awaitTermination()
    con = duck(ROOT)
    assert_same(jobs.read_stream_table(spark, f"{out}/stream_table"), con, SS.STREAM_CLEAN_AND_MONITOR_SQL)
    assert_same(jobs.read_state(spark, f"{out}/error_total"), con, SS.STREAM_ERROR_TOTAL_SQL)
    assert_same(jobs.read_state(spark, f"{out}/error_windows"), con, ST.ERROR_WINDOW_COUNTS_SQL)
    assert len(os.listdir(f"{out}/error_windows")) <= 3
    per_batch = spark.read.parquet(f"{out}/batch_windows")
    assert per_batch.agg(F.sum("n")).first()[0] == 2 * QT.read_topic(spark, ROOT).count()
    quarantine = spark.read.parquet(f"{out}/quarantine").drop("epoch")
    assert sorted(quarantine.collect()) == sorted(audit.corrupt_reasons(QT.read_topic(spark, ROOT)).collect())


def test_error_total_survives_restarts_and_idle_runs(spark, tmp_path):
    src, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    flagged = QT.flag_error_posts(spark, ROOT)
    _split("topic_messages", src, 4, 0, 2)
    jobs.stream_error_total(_topic(spark, src), out, ckpt).awaitTermination()
    _split("topic_messages", src, 4, 2, 4)
    jobs.stream_error_total(_topic(spark, src), out, ckpt).awaitTermination()
    q = jobs.stream_error_total(_topic(spark, src), out, ckpt)
    q.awaitTermination()
    assert q.lastProgress is None or q.lastProgress["numInputRows"] == 0
    assert spark.read.parquet(out).first()[0] == flagged.where("is_error").count()


def test_upsert_serving_over_batches(spark, tmp_path):
    src, table, ckpt = str(tmp_path / "src"), str(tmp_path / "serving"), str(tmp_path / "ckpt")
    served = read_served_posts(spark, ROOT)
    _split("topic_messages", src, 7, 0, 4)
    jobs.stream_upsert_serving(_topic(spark, src), served, table, ckpt).awaitTermination()
    _split("topic_messages", src, 7, 4, 7)
    jobs.stream_upsert_serving(_topic(spark, src), served, table, ckpt).awaitTermination()
    final = jobs.read_serving_state(spark, table)
    want = QV.upsert_messages_into_serving(spark, ROOT, out_path=str(tmp_path / "batch"))
    assert spark_rows(final) == spark_rows(want)


def test_incremental_refresh_over_runs(spark, tmp_path):
    src, table, ckpt = str(tmp_path / "src"), str(tmp_path / "serving"), str(tmp_path / "ckpt")
    served = read_served_posts(spark, ROOT)

    def run():
        jobs.incremental_serving_refresh(read_archive_stream(spark, src, max_files_per_trigger=2), served,
                                         table, ckpt).awaitTermination()
    _split("archive_objects", src, 6, 0, 2)
    run()
    _split("archive_objects", src, 6, 2, 6)
    run()
    newest = spark.read.parquet(table).select(F.max("batch_id")).first()[0]
    run()
    assert spark.read.parquet(table).select(F.max("batch_id")).first()[0] == newest
    final = jobs.read_serving_state(spark, table)
    want = QV.batch_clean_to_serving(spark, ROOT, out_path=str(tmp_path / "batch"))
    assert spark_rows(final) == spark_rows(want)


def test_client_sessions_over_batches(spark, tmp_path):
    src, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    _split("api_requests", src, 5, 0, 2)
    jobs.client_sessions(read_requests_stream(spark, src, 1), out, ckpt).awaitTermination()
    _split("api_requests", src, 5, 2, 5)
    jobs.client_sessions(read_requests_stream(spark, src, 1), out, ckpt).awaitTermination()
    assert_same(spark.read.parquet(out), duck(ROOT), SS.CLIENT_SESSIONS_SQL)


def _made_up_topic(spark, src):
    """Four files of invented records: a jump in time, a gap file, then one too-late row."""
    import datetime as dt
    day = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    files = [["00:00:30", "00:10:00"], ["00:10:30"], ["00:00:40", "00:09:45"], ["00:11:00"]]
    base = time.time() - 1000
    os.makedirs(src, exist_ok=True)
    offset = 0
    for i, times in enumerate(files):
        rows = []
        for t in times:
            h, m, sec = map(int, t.split(":"))
            rows.append(("posts-raw", 0, offset, day + dt.timedelta(hours=h, minutes=m, seconds=sec), 0, None, None))
            offset += 1
        path = f"{src}/file-{i}"
        from poststream.schema import TOPIC_RECORD
        spark.createDataFrame(rows, TOPIC_RECORD).coalesce(1).write.parquet(path)
        for f in glob.glob(f"{path}/*.parquet"):
            dest = f"{src}/part-{i:04d}.parquet"
            os.rename(f, dest)
            os.utime(dest, (base + i, base + i))


@pytest.mark.parametrize("source", ["made_up", "split"])
def test_late_rows_match_spark_watermark_drops(spark, tmp_path, source):
    src = str(tmp_path / "src")
    if source == "made_up":
        _made_up_topic(spark, src)
    else:
        _split("topic_messages", src, 40)
    out, ckpt = str(tmp_path / "late"), str(tmp_path / "ckpt-late")
    jobs.stream_late_rows_dropped(_topic(spark, src), out, ckpt).awaitTermination()
    mine = spark.read.parquet(f"{out}/dropped").agg(F.coalesce(F.sum("windows_dropped"), F.lit(0))).first()[0]
    flagged = jobs.flagged_stream(_topic(spark, src)).withWatermark("timestamp", "1 minute")
    q = (monitor.error_window_counts(flagged).writeStream.outputMode("update").format("noop")
         .option("checkpointLocation", str(tmp_path / "ckpt-agg")).trigger(availableNow=True).start())
    q.awaitTermination()
    spark_drops = sum(p["stateOperators"][0].get("numRowsDroppedByWatermark", 0) for p in q.recentProgress
                      if p["stateOperators"])
    assert mine == spark_drops
    if source == "made_up":
        assert mine == 2
