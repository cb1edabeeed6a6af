"""Archive, request and audience jobs against plain Python over the same small tables."""

import datetime as dt
import json
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from poststream.operators import audit, keyed
from poststream.plans import requests as QR, serving as QV, topic as QT
from poststream.schema import CLEAN_COLUMNS, CONTENT_COLUMNS, INT_FIELDS, RAW_FIELDS
from poststream.sources.archive import read_archive_objects
from poststream.sources.topic import read_topic
from tests.compare import spark_rows
from tests.conftest import data_root

ROOT = data_root("sf0.01")


def table(name):
    return pq.read_table(os.path.join(ROOT, f"{name}.parquet")).to_pylist()


def utc(t):
    return t if t.tzinfo else t.replace(tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def cleaned(spark):
    """Cleaned messages in time order."""
    rows = [r.asDict() for r in QT.clean_posts(spark, ROOT).collect()]
    return sorted(rows, key=lambda r: (r["timestamp"], r["partition"], r["offset"]))


def test_request_changes(spark, cleaned):
    got = {r["request_id"]: r for r in QR.request_change_detection(spark, ROOT).collect()}
    posts = {r["request_id"]: r for r in QR.R.accepted_posts(QR.R.validate_requests(QR.read_requests(spark, ROOT))).collect()}
    assert set(got) == set(posts)
    for i, post in posts.items():
        held = [m for m in cleaned if m["unique_id"] == post["unique_id"] and m["timestamp"] < post["received_at"]]
        want = None, None, None
        if held:
            want = [c for c in CONTENT_COLUMNS if post[c] != held[-1][c]], held[-1]["partition"], held[-1]["offset"]
        assert (got[i]["changed_columns"], got[i]["known_partition"], got[i]["known_offset"]) == want
        assert got[i]["status"] == ("new" if not held else "changed" if want[0] else "repeat")
    assert {"new", "changed", "repeat"} == {r["status"] for r in got.values()}


def test_category_audience(spark, cleaned):
    want, latest, followers = {}, {}, {}
    messages = [m for m in cleaned if m["unique_id"]]
    day, last = (messages[i]["timestamp"].date() for i in (0, -1))
    while day <= last:
        new = set()
        for m in (m for m in messages if m["timestamp"].date() == day):
            new |= {m["unique_id"]} - set(latest)
            latest[m["unique_id"]] = m["category"]
            if m["follower_count"] is not None:
                followers[m["unique_id"]] = m["follower_count"]
        for category in set(latest.values()):
            ids = {u for u, c in latest.items() if c == category}
            want[day, category] = len(ids), len(ids & new), sum(followers.get(u, 0) for u in ids)
        day += dt.timedelta(days=1)
    rows = QT.category_audience_daily(spark, ROOT).collect()
    assert {(r["day"], r["category"]): (r["posts"], r["new_posts"], int(r["followers"])) for r in rows} == want
    assert len(rows) == len(want)


def one_object(text):
    """Fields of a JSON object in order, repeats included, or None."""
    try:
        pairs = json.loads(text or "", object_pairs_hook=list)
    except ValueError:
        return None
    return pairs if (text or "").lstrip().startswith("{") else None


def test_payload_fields(spark):
    counts = Counter()
    for m in table("topic_messages"):
        fields = one_object((m["value"] or b"").decode())
        if fields is not None:
            found = dict(fields)
            kinds = {bool: "boolean", str: "string", int: "number", float: "number", type(None): "null", list: "array"}
            counts.update((k, kinds[type(v)]) for k, v in found.items())
            counts.update((k, "absent") for k in RAW_FIELDS if k not in found)
    rows = QT.payload_field_profile(spark, ROOT).collect()
    assert {(r["field"], r["kind"]): r["messages"] for r in rows} == counts
    assert all(r["is_expected"] == (r["field"] in RAW_FIELDS and r["kind"] == ("number" if r["field"] in INT_FIELDS else "string")) for r in rows)


def test_fields_of_odd_objects(spark):
    # Payloads made up for this test: a repeated field, a field that no schema names, and text that is no object.
    texts = ['{"index":"7","index":7,"Extra":{"a":[1]}}', '[{"index":1}]', '{"index":1},0] x', None]
    topic = spark.createDataFrame([(bytearray(t, "utf-8") if t else None, dt.datetime(2024, 1, 1)) for t in texts], "value binary, timestamp timestamp")
    rows = {(r["field"], r["kind"]): r["messages"] for r in audit.payload_field_profile(topic).collect()}
    assert rows == {("index", "number"): 1, ("Extra", "object"): 1, **{(f, "absent"): 1 for f in RAW_FIELDS if f != "index"}}


def test_archive_compaction(spark, tmp_path):
    copies = defaultdict(list)
    for v in table("archive_objects"):
        copies[v["body"]].append((utc(v["last_modified"]), v["version_id"], v["object_key"]))
    got = QV.archive_compaction(spark, ROOT, str(tmp_path / "big"))
    rows = got.collect()
    assert len(rows) == len(copies)
    for r in rows:
        first, version, key = min(copies[r["body"]])
        assert (r["version_id"], r["object_key"], r["copies"]) == (version, key, len(copies[r["body"]]))
        assert (utc(r["first_written"]), utc(r["last_written"]), r["ingest_date"]) == (first, max(copies[r["body"]])[0], first.date())
    dates = len({r["ingest_date"] for r in rows})
    assert len(got.inputFiles()) == dates  # small data: one file a date
    small = QV.archive_compaction(spark, ROOT, str(tmp_path / "small"), file_bytes=5_000)
    assert len(small.inputFiles()) > 3 * dates and small.count() == len(rows)


def test_archive_repair_leaves_nothing_missing(spark, tmp_path):
    topic, archive = read_topic(spark, ROOT), read_archive_objects(spark, ROOT)
    groups, stored = defaultdict(list), Counter(json.dumps(json.loads(v["body"]), sort_keys=True) for v in table("archive_objects"))
    for m in table("topic_messages"):
        if one_object((m["value"] or b"").decode()) is not None:
            groups[json.dumps(json.loads(m["value"]), sort_keys=True)].append((m["timestamp"], m["partition"], m["offset"]))
    want = {(p, o) for k, sent in groups.items() for _, p, o in sorted(sent)[stored[k]:]}
    found = QV.repair_archive(topic, archive, str(tmp_path / "objects"), "raw-posts")
    assert {(r["partition"], r["offset"]) for r in found.collect()} == want and want
    repaired = archive.unionByName(spark.read.parquet(str(tmp_path / "objects")))
    assert audit.messages_without_copy(topic, repaired).count() == 0
    before = {r["unique_id"]: r["extra"] for r in audit.archive_topic_reconciliation(topic, archive).collect() if r["extra"]}
    after = audit.archive_topic_reconciliation(topic, repaired).collect()
    assert {r["unique_id"]: r["extra"] for r in after} == before and not any(r["missing"] for r in after)


def test_equal_objects_match_by_value(spark):
    # Objects made up for this test: order, escapes and the form of numbers don't matter, kinds do.
    groups = [['{"a":100,"b":"é"}', '{"b":"\\u00e9","a":1e2}', ' {"a":7, "a":100.0,"b":"é"}'], ['{"a":"100","b":"é"}'], ['{"a":100,"b":"é","c":null}']]
    rows = [(i, t) for i, texts in enumerate(groups) for t in texts]
    digests = audit.object_digests(spark.createDataFrame(rows, "i int, t string"), F.col("t"), ["i"]).groupBy("i").agg(F.collect_set("k").alias("k"))
    found = [r["k"] for r in digests.collect()]
    assert all(len(k) == 1 for k in found) and len({k[0] for k in found}) == len(groups)


def test_keyed_store_keeps_one_row_a_key(spark, tmp_path):
    ids = ["0A000000-0000-4000-8000-000000000001", "0a000000-0000-4000-8000-000000000001", "0A000000-0000-4000-8000-00000000000b",
           "0a000000-0000-4000-8000-00000000000B", " 0a000000-0000-4000-8000-000000000002", "n/a", None, "0a000000-0000-4000-8000-000000000003\n"]
    times = [2, 1, 1, 1, 1, 1, 1, 1]
    rows = QV.batch_clean_to_serving(spark, ROOT, str(tmp_path / "serving")).limit(1).drop("unique_id", "index_no", "written_at")
    made = spark.createDataFrame([(u, i, dt.datetime(2024, 1, t)) for i, (u, t) in enumerate(zip(ids, times))],
                                 "unique_id string, index_no int, written_at timestamp").crossJoin(rows)
    for attempt in (made, made.orderBy(F.desc("index_no"))):
        stored = QV.load_keyed_store(attempt, "parquet", path=str(tmp_path / "store"))
        assert stored.columns == CLEAN_COLUMNS
        assert {(r["unique_id"], r["index_no"]) for r in stored.collect()} == {(ids[1], 0), (ids[2].lower(), 3)}
    assert keyed.split_by_store_key(made)[1].count() == 4


def test_keyed_store_load(spark, tmp_path):
    stored = QV.keyed_store_load(spark, ROOT, work_dir=str(tmp_path))
    accepted, rejected = keyed.split_by_store_key(spark.read.parquet(str(tmp_path / "serving")))
    assert spark_rows(stored) == spark_rows(accepted) and spark.read.parquet(str(tmp_path / "rejected")).count() == rejected.count()


def test_archive_files_load_in_one_order(spark, tmp_path):
    both = QV.archive_files_to_serving(spark, ROOT, str(tmp_path / "both"))
    served, none = QV.read_served_posts(spark, ROOT), read_archive_objects(spark, ROOT).where("false")
    without_files = QV.load_archive(spark, str(tmp_path / "both/archive"), none, served, str(tmp_path / "messages"))
    messages = QV.upsert_messages_into_serving(spark, ROOT, str(tmp_path / "upsert"))
    assert spark_rows(without_files) == spark_rows(messages)
    files = {r["unique_id"]: r for r in QV.batch_clean_to_serving(spark, ROOT, str(tmp_path / "files")).collect()}
    messages = {r["unique_id"]: r for r in messages.collect()}
    for r in both.collect():  # the later of the two loads, and the message if both are equally old
        sides = [s[r["unique_id"]] for s in (messages, files) if r["unique_id"] in s]
        assert r == max(sides, key=lambda s: s["written_at"])


def test_post_journeys(spark):
    stages = {"source": ["a", "a", "b"], "request": ["c", None, ""], "topic": ["a", "c", "c"], "archive": ["d"], "served": ["a", "A"]}
    ids = {k: spark.createDataFrame([(x,) for x in v], "unique_id string") for k, v in stages.items()}
    got = {r["unique_id"]: tuple(r)[1:] for r in audit.post_journeys(ids).collect()}
    assert got == {"a": (2, 0, 1, 0, 1, "served", ["request", "archive"]), "b": (1, 0, 0, 0, 0, "source", []),
                   "c": (0, 1, 2, 0, 0, "topic", ["source"]), "d": (0, 0, 0, 1, 0, "archive", ["source", "request", "topic"]),
                   "A": (0, 0, 0, 0, 1, "served", ["source", "request", "topic", "archive"])}
    whole = QV.post_journey_audit(spark, ROOT).agg(*(F.sum(c) for c in audit.STAGES.values())).first()
    assert whole[0] == len(table("seed_posts")) and whole[4] == len(table("served_posts"))


def test_rejected_requests_are_repaired(spark, tmp_path):
    repaired = QR.rejected_request_repair(spark, ROOT, str(tmp_path)).collect()
    validated = {r["request_id"]: r for r in QR.R.validate_requests(QR.read_requests(spark, ROOT)).collect()}
    source = {}
    for row in sorted(table("seed_posts"), key=lambda r: -r["index"]):
        source[row["unique_id"]] = row
    want = {}
    for i, r in validated.items():
        row = source.get(r["post"]["unique_id"])
        if not r["is_valid"] and row and "unique_id" not in r["bad_fields"] and all(row[f] is not None for f in r["bad_fields"]):
            want[i] = {f: row[f] if f in r["bad_fields"] else r["post"][f] for f in RAW_FIELDS}
    assert {r["request_id"]: json.loads(r["message"]) for r in repaired} == want and want
    assert all(r["filled"] == validated[r["request_id"]]["bad_fields"] and r["message"].isascii() for r in repaired)
    again = QR.R.validate_requests(spark.createDataFrame([(r["message"],) for r in repaired], "body string"))
    assert again.where("is_valid").count() == len(repaired) == spark.read.parquet(str(tmp_path / "topic")).count()
    rejected = sum(not r["is_valid"] for r in validated.values())
    assert spark.read.parquet(str(tmp_path / "quarantine")).count() == rejected - len(repaired)


def test_tag_suggestions(spark):
    rules = {(r["antecedent"], r["consequent"]): r["confidence"] for r in QT.tag_association_rules(spark, ROOT).collect()}
    want = set()
    for r in QT.tag_list_normalization(spark, ROOT).collect():
        scores = defaultdict(float)
        for (a, b), confidence in rules.items():
            if a in (r["tags"] or []) and b not in r["tags"]:
                scores[b] = max(scores[b], confidence)
        best = sorted(scores.items(), key=lambda x: (-x[1], x[0]))[:5]
        want |= {(r["unique_id"], i + 1, tag, score) for i, (tag, score) in enumerate(best)}
    assert {tuple(r) for r in QT.tag_suggestions(spark, ROOT).collect()} == want and want
