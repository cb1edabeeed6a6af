"""The live list of posts to scrape again: late messages, restarts and a replayed batch."""

import datetime as dt
import glob
import json
import os
import time

import pyarrow as pa
import pyarrow.parquet as pq

from poststream.plans import streams, topic as QT
from poststream.sources.topic import read_topic_stream
from poststream.streaming import jobs
from tests.conftest import data_root

ROOT = data_root("sf0.01")
DAY = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def add_file(src, number, messages):
    """One file of made-up messages (post, minute, follower count); its number is their offset."""
    os.makedirs(src, exist_ok=True)
    rows = [{"topic": "posts-raw", "partition": i, "offset": number, "timestamp": DAY + dt.timedelta(minutes=minute), "timestampType": 0,
             "key": None, "value": json.dumps({"unique_id": post, "follower_count": count}).encode()} for i, (post, minute, count) in enumerate(messages)]
    schema = pa.schema([("topic", pa.string()), ("partition", pa.int32()), ("offset", pa.int64()), ("timestamp", pa.timestamp("us", "UTC")),
                        ("timestampType", pa.int32()), ("key", pa.binary()), ("value", pa.binary())])
    path = f"{src}/part-{number:04d}.parquet"
    pq.write_table(pa.Table.from_pylist(rows, schema), path)
    os.utime(path, (time.time() - 1000 + number,) * 2)


def test_late_good_message_closes_only_earlier_errors(spark, tmp_path):
    src, state, checkpoint = (str(tmp_path / n) for n in ("src", "state", "checkpoint"))

    def run():
        jobs.live_error_posts(read_topic_stream(spark, src, max_files_per_trigger=1), state, checkpoint, buckets=3).awaitTermination()
        return {r["unique_id"]: ((r["error_since"].replace(tzinfo=dt.timezone.utc) - DAY).seconds // 60, r["errors"], r["last_good_count"])
                for r in jobs.read_live_errors(spark, state).collect()}

    add_file(src, 0, [("a", 10, "bad"), ("a", 20, "bad"), ("a", 30, "bad"), ("b", 10, "5k"), ("", 10, "bad"), (None, 10, "bad")])
    assert run() == {"a": (10, 3, None)}
    add_file(src, 1, [("a", 15, "7"), ("b", 5, "bad"), ("c", 1, "bad")])  # late: between two open errors, and before a good one
    assert run() == {"a": (20, 2, 7), "c": (1, 1, None)}
    add_file(src, 2, [("a", 12, "9"), ("a", 40, None), ("c", 2, "1M")])  # an older good message changes nothing
    want = {"a": (20, 3, 7)}
    assert run() == want
    newest = max(glob.glob(f"{checkpoint}/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))
    for path in (newest, f"{checkpoint}/commits/.{os.path.basename(newest)}.crc"):  # the last batch runs again
        if os.path.exists(path):
            os.remove(path)
    assert run() == want
    add_file(src, 3, [("a", 50, "8")])
    assert run() == {}


def test_list_matches_all_messages(spark, tmp_path):
    posts = {}
    for r in sorted(QT.clean_posts(spark, ROOT).collect(), key=lambda r: (r["timestamp"], r["partition"], r["offset"])):
        if r["unique_id"]:
            posts.setdefault(r["unique_id"], []).append(r)
    want = set()
    for post, rows in posts.items():
        good = max((i for i, r in enumerate(rows) if r["follower_count"] is not None), default=-1)
        if good < len(rows) - 1:
            last = (rows[good]["follower_count"], rows[good]["timestamp"]) if good >= 0 else (None, None)
            want.add((post, rows[good + 1]["timestamp"], len(rows) - good - 1, *last))
    assert {tuple(r) for r in streams.live_error_posts(spark, ROOT, str(tmp_path)).collect()} == want and want
