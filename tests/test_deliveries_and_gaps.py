"""Deliveries, keyed topics, filled gaps and tag audiences against plain Python over the same small tables."""

import datetime as dt
import json
import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from poststream.operators import delivery, gaps, tags
from poststream.plans import requests as QR, serving as QV, topic as QT
from tests.conftest import data_root

ROOT = data_root("sf0.01")
DAY = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)


def minute(n):
    return DAY + dt.timedelta(minutes=n)


def deliveries(requests, topic):
    return delivery.request_deliveries(delivery.delivery_events(requests, topic).checkpoint())


def first_in_first_out(requests, records):
    """{request_id: (partition, offset)} where each record takes the oldest waiting request with its text."""
    waiting, found = sorted(requests, key=lambda r: (r[1], r[0])), {}
    for partition, offset, at, text in sorted(records, key=lambda r: (r[2], r[0], r[1])):
        fits = next((r for r in waiting if r[2] == text and r[1] <= at), None)
        if fits:
            waiting.remove(fits)
            found[fits[0]] = partition, offset
    return {r[0]: found.get(r[0]) for r in requests}


def test_deliveries_match_a_queue(spark):
    rng = random.Random(5)
    texts = ['{"unique_id": "a"}', '{"unique_id": "b", "index": 1}', "no object"]
    requests = [(i, minute(rng.randrange(90)), rng.choice(texts[:2])) for i in range(150)]
    records = [(rng.randrange(3), i, minute(rng.randrange(100)), rng.choice(texts)) for i in range(200)]
    asked = spark.createDataFrame(requests, "request_id long, received_at timestamp, message string")
    topic = spark.createDataFrame([(*r[:3], r[3].replace(": ", ":").encode()) for r in records] + [(0, 999, minute(1), None)],
                                  "partition int, offset long, timestamp timestamp, value binary")
    got = {r["request_id"]: (r["partition"], r["offset"]) if r["delivered_at"] else None
           for r in deliveries(asked, topic).collect()}
    want = first_in_first_out(requests, records)
    assert got == want and None in want.values()
    assert deliveries(asked.limit(0), topic).count() == 0


def test_lost_posts_are_published_once(spark, tmp_path):
    got = QR.request_delivery_recovery(spark, ROOT, str(tmp_path))
    lost = got.where("delivered_at is null").count()
    accepted = spark.read.parquet(str(tmp_path / "accepted"))
    published = spark.read.parquet(str(tmp_path / "topic"))
    assert got.count() == accepted.count() and published.count() == lost > 0
    used = got.where("delivered_at is not null")
    assert used.select("partition", "offset").distinct().count() == used.count() > 0
    topic = QR.read_topic(spark, ROOT)
    later = topic.agg(F.greatest(F.max("timestamp"), F.lit(accepted.agg(F.max("received_at")).first()[0]))).first()[0] + dt.timedelta(hours=1)
    again = published.select(F.lit(99).alias("partition"), F.monotonically_increasing_id().alias("offset"), F.lit(later).alias("timestamp"), "value")
    both = topic.select(*again.columns).unionByName(again)
    assert deliveries(accepted, both).where("delivered_at is null").count() == 0


def test_rekeyed_topic(spark, tmp_path):
    rows = QT.topic_rekey(spark, ROOT, str(tmp_path)).collect()
    parsed = {(r["partition"], r["offset"]): r for r in QT.parse_message_payloads(spark, ROOT).collect()}
    assert {(r["partition"], r["offset"]): r["unique_id"] for r in rows} == {k: r["unique_id"] for k, r in parsed.items() if r["unique_id"]}
    posts, parts = Counter(), Counter()
    for r in sorted(rows, key=lambda r: (r["timestamp"], r["partition"], r["offset"])):
        posts[r["unique_id"]] += 1
        assert (r["post_seq"], r["new_offset"]) == (posts[r["unique_id"]], parts[r["new_partition"]])
        parts[r["new_partition"]] += 1
    assert set(parts) == set(range(len({k[0] for k in parsed})))
    assert len({(r["unique_id"], r["new_partition"]) for r in rows}) == len(posts)
    assert spark.read.parquet(str(tmp_path / "messages")).where("not keyed").count() == len(parsed) - len(rows) > 0
    table = {(r["partition"], r["offset"]): (r["key"].decode(), r["value"].decode()) for r in spark.read.parquet(str(tmp_path / "topic")).collect()}
    assert table == {(r["new_partition"], r["new_offset"]): (r["unique_id"], r["payload"]) for r in rows}


def test_gaps_take_the_last_good_value(spark, tmp_path):
    got = {(r["unique_id"], r["field"]): tuple(r)[2:] for r in QV.serving_gap_fill(spark, ROOT, str(tmp_path)).collect()}
    good = defaultdict(list)
    source = QV.clean.clean_posts(QV.read_seed_posts(spark, ROOT)).collect()
    found = [(r, "source", None, (0, -r["index_no"])) for r in source]
    found += [(r, "served", r["written_at"], (1, r["written_at"], 0)) for r in QV.read_served_posts(spark, ROOT).collect()]
    found += [(r, "topic", r["timestamp"], (1, r["timestamp"], 1, r["partition"], r["offset"]))
              for r in QT.clean_posts(spark, ROOT).collect() if r["unique_id"]]
    for row, origin, at, order in found:
        for field in gaps.GAP_FIELDS:
            if row[field] is not None:
                good[row["unique_id"], field].append((order, (str(row[field]), origin, at)))
    before = {r["unique_id"]: r for r in spark.read.parquet(str(tmp_path / "serving")).collect()}
    want = {(i, f): max(good[i, f], default=(0, (None,) * 3))[1] for i, r in before.items() for f in gaps.GAP_FIELDS if r[f] is None}
    assert got == want and {"topic", None} <= {v[1] for v in want.values()}
    for r in spark.read.parquet(str(tmp_path / "filled")).collect():
        for f in QV.CLEAN_COLUMNS:
            old = before[r["unique_id"]][f]
            assert r[f] == old or old is None and str(r[f]) == want[r["unique_id"], f][0]


def test_tag_audiences(spark):
    big = 1 << 62
    rows = [("a", 10, ["X", "x", "y"]), ("a", 20, ["y"]), ("a", 30, None), ("a", 31, ["x"]), ("b", big, ["y"]), ("b", big + 1, ["z"]),
            (None, 5, ["x"]), (None, 7, []), (None, None, ["gone"])]
    some = spark.createDataFrame(rows, "category string, follower_count long, tag_list array<string>")
    assert {tuple(r) for r in tags.tag_audience_lift(some).collect()} == {("x", 3, 1, 1 / 3), ("y", 3, 0, 0.0), ("z", 1, 1, 1.0)}
    posts = [r for r in QT.current_posts(spark, ROOT).collect() if r["follower_count"] is not None]
    groups, tidy = defaultdict(list), {r["unique_id"]: r["tags"] for r in QT.tag_list_normalization(spark, ROOT).collect()}
    for r in posts:
        groups[r["category"]].append(r["follower_count"])
    want = defaultdict(lambda: [0, 0])
    for r in posts:
        for tag in tidy[r["unique_id"]] or ():
            want[tag][0] += 1
            want[tag][1] += r["follower_count"] > statistics.median(groups[r["category"]])
    assert {r["tag"]: [r["posts"], r["above"]] for r in QT.tag_audience_lift(spark, ROOT).collect()} == want
