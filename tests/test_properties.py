"""Queries without reference SQL, checked against brute force, round trips or stated error bounds."""

import json
import math
import random

import pytest
from pyspark.sql import functions as F

from poststream.functions.payload import is_corrupt, parse_post
from poststream.plans import models, requests, seed, serving, topic
from poststream.schema import RAW_FIELDS
from tests.compare import duck
from tests.conftest import data_root
from tests.test_topic_oracle import S as ST

SCALES = ["sf0.01", "odd"]


def _current_tags(root):
    return {r[0]: r[2] for r in duck(root).execute(ST.CURRENT_TAGS_SQL).fetchall()}


@pytest.mark.parametrize("scale", SCALES)
def test_approx_distinct_posts_hourly(spark, scale):
    root = data_root(scale)
    got = {r["hour"]: (r["messages"], r["approx_posts"]) for r in topic.approx_distinct_posts_hourly(spark, root).collect()}
    exact = {r["hour"]: (r["m"], r["d"]) for r in topic.parse_message_payloads(spark, root).groupBy(
        F.date_trunc("hour", "timestamp").alias("hour")).agg(F.count("*").alias("m"),
                                                             F.count_distinct("unique_id").alias("d")).collect()}
    assert got.keys() == exact.keys()
    for h, (m, d) in exact.items():
        assert got[h][0] == m and abs(got[h][1] - d) <= 0.05 * d and got[h][1] >= 0


@pytest.mark.parametrize("scale", SCALES)
def test_approx_follower_percentiles(spark, scale):
    root = data_root(scale)
    cur = topic.current_posts(spark, root).where("follower_count is not null")
    values = {}
    for r in cur.select("category", "follower_count").collect():
        values.setdefault(r[0], []).append(r[1])
    got = topic.approx_follower_percentiles(spark, root).collect()
    assert {r["category"] for r in got} == set(values)
    for r in got:
        v = sorted(values[r["category"]])
        n = len(v)
        assert r["n"] == n
        for q, p in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            target = math.ceil(q * n)
            lo = v.index(p) + 1
            hi = n - v[::-1].index(p)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


@pytest.mark.parametrize("scale", SCALES)
def test_approx_heavy_hitters(spark, scale):
    root = data_root(scale)
    parsed = topic.parse_message_payloads(spark, root)
    m = parsed.count()
    exact = {r[0]: r[1] for r in parsed.where("unique_id is not null").groupBy("unique_id").count().collect()}
    got = {r[0]: r[1] for r in topic.approx_heavy_hitter_posts(spark, root).collect()}
    assert {k for k, c in exact.items() if c >= 0.01 * m} <= set(got)
    assert all(exact[k] >= 0.005 * m and abs(c - exact[k]) <= 0.001 * m for k, c in got.items())


@pytest.mark.parametrize("scale", SCALES)
def test_approx_distinct_tags_per_category(spark, scale):
    root = data_root(scale)
    rows = duck(root).execute(f"""SELECT category, count(*) AS posts,
        (SELECT count(DISTINCT t) FROM (SELECT unnest(tags) AS t FROM ({ST.CURRENT_TAGS_SQL}) x
                                        WHERE x.category IS NOT DISTINCT FROM c.category)) AS tags
        FROM ({ST.CURRENT_TAGS_SQL}) c GROUP BY category""").fetchall()
    want = {r[0]: (r[1], r[2]) for r in rows}
    got = {r[0]: (r[1], r[2]) for r in topic.approx_distinct_tags_per_category(spark, root).collect()}
    assert got.keys() == want.keys()
    for k, (posts, tags) in want.items():
        assert got[k][0] == posts and abs(got[k][1] - tags) <= 0.05 * tags


@pytest.mark.parametrize("scale", SCALES)
def test_bernoulli_sample(spark, scale):
    root = data_root(scale)
    n = topic.read_topic(spark, root).count()
    a = topic.bernoulli_message_sample(spark, root)
    rows = sorted(a.collect())
    assert len(rows) == len(set(rows))
    assert abs(len(rows) - 0.01 * n) <= 4 * math.sqrt(n * 0.01 * 0.99) + 1
    again = sorted(topic.bernoulli_message_sample(spark, root).repartition(3).collect())
    assert rows == again


def _jaccard_clusters(posts, threshold=0.9, min_words=5):
    sets = {u: s for u, s in posts.items() if len(s) >= min_words}
    ids = sorted(sets)
    parent = {u: u for u in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            sa, sb = sets[a], sets[b]
            if len(sa & sb) / len(sa | sb) >= threshold:
                ra, rb = find(a), find(b)
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for u in ids:
        groups.setdefault(find(u), []).append(u)
    return {u: (min(g), len(g)) for g in groups.values() if len(g) >= 2 for u in g}


@pytest.mark.parametrize("scale", SCALES)
def test_near_duplicate_clusters(spark, scale):
    root = data_root(scale)
    posts = {r["unique_id"]: set(" ".join(x for x in (r["title"], r["description"]) if x).lower().split())
             for r in topic.current_posts(spark, root).collect()}
    want = _jaccard_clusters(posts)
    got = {r[0]: (r[1], r[2]) for r in topic.near_duplicate_clusters(spark, root).collect()}
    assert got == want


def test_near_duplicates_on_made_up_posts(spark):
    # Invented posts: two reposts with one changed word, exact copies, and an unrelated post.
    base = "one two three four five six seven eight nine ten"
    rows = [("a", "T", base), ("b", "T", base.replace("ten", "eleven")), ("c", "t", base),
            ("d", None, "completely different words in this post here"), ("e", "x", "too short"),
            ("f", "T", base + " twelve"), ("g", None, None)]
    cur = spark.createDataFrame(rows, "unique_id string, title string, description string")
    from poststream.operators.similarity import near_duplicate_clusters
    got = {r[0]: (r[1], r[2]) for r in near_duplicate_clusters(cur).collect()}
    posts = {u: set(" ".join(x for x in (t, d) if x).lower().split()) for u, t, d in rows}
    assert got == _jaccard_clusters(posts)
    assert got["c"] == ("a", 3)


def test_word_sets_share_parts_only_when_they_are_alike(spark):
    # Made-up sets from 60 words that all texts use; every tenth set repeats the one before but for a few words.
    rng, words = random.Random(1), [f"w{i}" for i in range(60)]
    sets = []
    for i in range(600):
        sets.append(set(rng.sample(words, rng.randint(5, 45))) if i % 10 else set(rng.sample(sorted(sets[-1]), len(sets[-1]) - i % 3)) if i else {"w1"})
    from poststream.operators.similarity import set_parts
    parts = {}
    for rep, _, part in set_parts(spark.createDataFrame([(i, sorted(s)) for i, s in enumerate(sets)], "rep int, words array<string>"), 0.9).collect():
        parts.setdefault(part, set()).add(rep)
    together = {(i, j) for reps in parts.values() for i in reps for j in reps if i < j}
    alike = {(i, j) for i in range(600) for j in range(i + 1, 600) if len(sets[i] & sets[j]) >= 0.9 * len(sets[i] | sets[j])}
    assert alike <= together and len(together) < 3000


@pytest.mark.parametrize("scale", SCALES)
def test_tag_cooccurrence_components(spark, scale):
    root = data_root(scale)
    tags = [t for t in _current_tags(root).values() if t]
    pair = {}
    for ts in tags:
        for i, a in enumerate(sorted(ts)):
            for b in sorted(ts)[i + 1:]:
                pair[(a, b)] = pair.get((a, b), 0) + 1
    nodes = sorted({t for ts in tags for t in ts})
    parent = {t: t for t in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for (a, b), c in pair.items():
        if c >= 3:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    comp = {t: find(t) for t in nodes}
    size = {}
    for c in comp.values():
        size[c] = size.get(c, 0) + 1
    want = {t: (c, size[c]) for t, c in comp.items()}
    got = {r[0]: (r[1], r[2]) for r in topic.tag_cooccurrence_components(spark, root).collect()}
    assert got == want


def _canon(text):
    try:
        v = json.loads(text)
    except (ValueError, TypeError):
        return None
    return json.dumps(v, sort_keys=True) if isinstance(v, dict) else None


@pytest.mark.parametrize("scale", SCALES)
def test_archive_topic_reconciliation(spark, scale):
    root = data_root(scale)
    con = duck(root)
    counts = {}
    for (v,) in con.execute("SELECT decode(value) FROM topic_messages WHERE value IS NOT NULL").fetchall():
        c = _canon(v)
        if c is not None:
            counts.setdefault(c, [0, 0])[0] += 1
    for (b,) in con.execute("SELECT body FROM archive_objects").fetchall():
        c = _canon(b)
        if c is not None:
            counts.setdefault(c, [0, 0])[1] += 1
    per_id = {}
    for c, (t, a) in counts.items():
        uid = json.loads(c).get("unique_id")
        uid = None if uid is None else (uid if isinstance(uid, str) else json.dumps(uid))
        acc = per_id.setdefault(uid, [0, 0, 0, 0])
        acc[0] += t
        acc[1] += a
        acc[2] += max(0, t - a)
        acc[3] += max(0, a - t)
    want = {k: tuple(v) for k, v in per_id.items() if v[2] > 0 or v[3] > 0}
    got = {r[0]: tuple(r[1:]) for r in serving.archive_topic_reconciliation(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_archive_lag(spark, scale):
    import datetime as dt
    root = data_root(scale)
    con = duck(root)
    sent, stored = {}, {}
    for v, t in con.execute('SELECT decode(value), "timestamp" FROM topic_messages WHERE value IS NOT NULL').fetchall():
        c = _canon(v)
        if c is not None:
            sent[c] = min(sent.get(c, t), t)
    for b, t in con.execute("SELECT body, last_modified FROM archive_objects").fetchall():
        c = _canon(b)
        if c is not None:
            stored[c] = min(stored.get(c, t), t)
    days = {}
    for c, t in sent.items():
        d = days.setdefault(t.astimezone(dt.timezone.utc).date(), [0, 0, []])
        d[0] += 1
        if c in stored:
            d[1] += 1
            d[2].append((stored[c] - t).total_seconds())
    want = {day: (o, a, o - a, sum(l) / len(l) if l else None, max(l) if l else None)
            for day, (o, a, l) in days.items()}
    got = {r["day"]: (r["objects"], r["archived"], r["not_archived"], r["avg_lag_s"], r["max_lag_s"])
           for r in serving.archive_lag(spark, root).collect()}
    assert got.keys() == want.keys()
    for day, w in want.items():
        g = got[day]
        assert g[:3] == w[:3]
        for x, y in zip(g[3:], w[3:]):
            assert (x is None and y is None) or math.isclose(x, y, abs_tol=1e-6)


@pytest.mark.parametrize("scale", SCALES)
def test_encode_posts_json_round_trip(spark, scale):
    root = data_root(scale)
    enc = seed.encode_posts_json(spark, root)
    src = seed.read_seed_posts(spark, root)
    back = enc.select("index", F.col("message"), parse_post(F.col("message")).alias("p"))
    joined = back.join(src, "index")
    bad = joined.where(
        is_corrupt(F.col("p")) | ~F.expr("message rlike '^[\\\\x00-\\\\x7F]*$'")
        | F.greatest(*[~F.col(f"p.{f}").eqNullSafe(F.col(f).cast("int" if f in ("index", "downloaded") else "string"))
                       for f in RAW_FIELDS]))
    assert bad.count() == 0 and enc.count() == src.count()


@pytest.mark.parametrize("scale", SCALES)
def test_ingest_validate_publish(spark, scale, tmp_path):
    root = data_root(scale)
    work = str(tmp_path / "ingest")
    published = requests.ingest_validate_publish(spark, root, work_dir=work)
    validated = requests.validate_post_requests(spark, root)
    quarantined = requests.quarantine(spark, work)
    n = requests.read_requests(spark, root).count()
    assert published.count() + quarantined.count() == validated.count() == n
    assert quarantined.where(F.size("bad_fields") == 0).count() == 0
    records = spark.read.parquet(f"{work}/topic")
    assert records.count() == published.count() and records.where("key is not null").count() == 0
    msgs = published.select("message").collect()
    assert all(m[0].isascii() for m in msgs)
    bodies = {r[0]: r[1] for r in requests.read_requests(spark, root).select("request_id", "body").collect()}
    for r in published.collect()[:200]:
        got = json.loads(r["message"])
        body = json.loads(bodies[r["request_id"]])
        assert set(got) == set(RAW_FIELDS)
        assert got["unique_id"] == body["unique_id"]
        assert isinstance(got["index"], int) and isinstance(got["downloaded"], int)


@pytest.mark.parametrize("scale", SCALES)
def test_seed_table_scan_independent_of_ranges(spark, scale):
    root = data_root(scale)
    base = sorted(seed.seed_table_scan(spark, root, num_ranges=1).collect())
    for n in (2, 7, 64):
        assert sorted(seed.seed_table_scan(spark, root, num_ranges=n).collect()) == base
    assert len(base) == seed.read_seed_posts(spark, root).count()


def test_category_classifier_meets_bar(spark):
    for scale in ("sf0.01", "sf0.1"):
        root = data_root(scale)
        pred = models.category_classifier(spark, root)
        cur = topic.current_posts(spark, root).where("category is not null").select("unique_id", "category")
        r = pred.join(cur, "unique_id").agg(F.count("*").alias("n"),
                                            F.avg((F.col("predicted") == F.col("category")).cast("double")).alias("acc")).first()
        test_ids = cur.where(~F.lower(F.substring("unique_id", -1, 1)).rlike("^[0-9ab]$")).count()
        assert r["n"] == test_ids and pred.count() == test_ids
        assert r["acc"] >= 0.6, (scale, r["acc"])


def test_post_topic_clusters_cover_every_post(spark):
    root = data_root("sf0.01")
    got = models.post_topic_clusters(spark, root)
    cur = topic.current_posts(spark, root)
    assert got.count() == cur.count() == got.select("unique_id").distinct().count()
    assert got.where("topic < 0 or topic >= 8").count() == 0


def test_custom_clean_rule(spark):
    root = data_root("sf0.01")
    out = models.custom_clean_rule(spark, root).select("partition", "offset", "description").collect()
    base = {(r[0], r[1]): r[2] for r in topic.clean_posts(spark, root).select("partition", "offset", "description").collect()}
    assert len(out) == len(base)
    for r in out:
        d = base[(r[0], r[1])]
        assert r[2] == (None if d is None else " ".join(d.split()))
