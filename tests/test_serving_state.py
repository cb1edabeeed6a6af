"""The bucketed serving state, loads from both forms of the archive, and writers for other stores."""

import datetime as dt
import glob
import json

from pyspark.sql import functions as F

from poststream.__main__ import broker_options
from poststream.operators.serving import message_updates
from poststream.plans import serving
from poststream.schema import SERVING, TOPIC_RECORD
from poststream.sinks.tables import write_keyed_table
from poststream.sources.posts import quote_of, range_predicates, read_served_posts
from poststream.sources.topic import read_topic_stream
from poststream.streaming import jobs
from tests.compare import spark_rows
from tests.conftest import data_root

DAY = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def _messages(spark, rows):
    """Topic records of made-up posts: (minutes after the day's start, id, title)."""
    records = [("posts-raw", 0, i, DAY + dt.timedelta(minutes=m), 0, None,
                bytearray(json.dumps({"unique_id": key, "title": title}).encode()))
               for i, (m, key, title) in enumerate(rows)]
    return spark.createDataFrame(records, TOPIC_RECORD)


def _served(spark, ids):
    row = {name: None for name in SERVING.fieldNames()} | {"written_at": DAY - dt.timedelta(days=1), "title": "served"}
    return spark.createDataFrame([tuple((row | {"unique_id": i}).values()) for i in ids], SERVING)


def _titles(df):
    return {r["unique_id"]: r["title"] for r in df.collect()}


def test_batches_rewrite_only_the_buckets_they_touch(spark, tmp_path):
    table = str(tmp_path / "serving")
    merge = jobs._merge_batches(_served(spark, ["", *"abcdefgh"]), table, message_updates, 8)
    merge(_messages(spark, [(5, "a", "first"), (6, "new", "n")]), 0)
    before = set(glob.glob(f"{table}/bucket=*/slot=*/*.parquet"))
    second = _messages(spark, [(9, "a", "second"), (1, "a", "late")])
    merge(second, 1)
    added = set(glob.glob(f"{table}/bucket=*/slot=*/*.parquet")) - before
    assert before <= set(glob.glob(f"{table}/bucket=*/slot=*/*.parquet"))
    assert len({f.split("/slot=")[0] for f in added}) == 1
    want = {k: "served" for k in ["", *"bcdefgh"]} | {"a": "second", "new": "n"}
    assert _titles(jobs.read_serving_state(spark, table)) == want
    merge(second, 1)  # a replay
    assert _titles(jobs.read_serving_state(spark, table)) == want
    merge(_messages(spark, [(7, "a", "older")]), 2)
    merge(_messages(spark, []), 3)
    assert _titles(jobs.read_serving_state(spark, table)) == want


def test_stored_archive_loads_like_the_topic(spark, tmp_path):
    root = data_root("sf0.01")
    stream = read_topic_stream(spark, jobs.file_glob(f"{root}/topic_messages.parquet"))
    jobs.archive_raw_messages(stream, str(tmp_path / "archive"), str(tmp_path / "ckpt")).awaitTermination()
    got = serving.load_raw_archive(spark, str(tmp_path / "archive"), read_served_posts(spark, root), str(tmp_path / "a"))
    want = serving.upsert_messages_into_serving(spark, root, out_path=str(tmp_path / "b"))
    assert spark_rows(got) == spark_rows(want)


def test_flat_post_files_load(spark, tmp_path):
    for name, post in {"1": {"unique_id": "a", "title": "file"}, "2": {"unique_id": "c", "follower_count": "2k"}}.items():
        (tmp_path / f"{name}.json").write_text(json.dumps(post, indent=1))
    (tmp_path / "3.json").write_text("{broken")
    got = serving.load_post_files(spark, str(tmp_path / "*.json"), _served(spark, ["a", "b"]), str(tmp_path / "out"))
    assert _titles(got) == {"a": "file", "b": "served", "c": None}
    assert got.where("unique_id = 'c'").first()["follower_count"] == 2000


def test_jdbc_batches_replace_themselves(spark):
    calls = []
    writer = jobs.jdbc_batch_writer("jdbc:postgresql:posts", "stream_table", {}, execute=calls.append,
                                    append=lambda rows, epoch: calls.append((epoch, rows.first().asDict())))
    rows = spark.range(1).select(F.col("id").alias("offset"), F.array(F.lit("x"), F.lit("y")).alias("tag_list"))
    writer(rows, 7)
    assert calls == ["DELETE FROM stream_table WHERE batch_id = 7", (7, {"offset": 0, "tag_list": '["x","y"]', "batch_id": 7})]


def test_names_are_quoted_for_the_database():
    assert range_predicates("index", 0, 9, 2, quote_of("jdbc:postgresql:posts")) == ['"index" < 5 OR "index" IS NULL', '"index" >= 5']
    assert range_predicates("index", 0, 9, 2, quote_of("jdbc:mysql://db/posts"))[1] == "`index` >= 5"


def test_broker_options_from_the_command_line():
    import argparse
    args = argparse.Namespace(broker="b:9092", subscribe="posts", option=["maxOffsetsPerTrigger=10"])
    assert broker_options(args) == {"kafka.bootstrap.servers": "b:9092", "subscribe": "posts", "maxOffsetsPerTrigger": "10"}


def test_keyed_table_writer_appends(spark, tmp_path):
    for ids in ("ab", "c"):
        write_keyed_table(_served(spark, ids), "parquet", {"compression": "zstd"}, path=str(tmp_path / "t"))
    assert set(_titles(spark.read.parquet(str(tmp_path / "t")))) == set("abc")
