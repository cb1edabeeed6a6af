"""Lexical search, sharding and phrase mining against brute-force versions, on small made-up rows."""

import math
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

from pyspark.sql import functions as F

from poststream.llm import lexical_search, phrases
from poststream.llm.lexical_search import search
from poststream.llm.phrases import mine_phrases
from poststream.llm.shard_tree import Shard, assign_shards, even_tree, grown, shard_of, write_shards

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
SCHEMA = "doc_id long, text string, lang string, shard string, slot string, score string, n string, id string"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def texts():
    rng = random.Random(3)
    words = ["the", "of", "red", "Fox", "ÉTÉ", "été", "don't", "x1", "river", "bank", "old"]
    made = [" ".join(rng.choice(words[:rng.randint(2, 11)]) for _ in range(rng.randint(1, 60))) for _ in range(150)]
    return [None, "", " ", "!!! ???", "the the the", "red fox. red fox, red fox\tred fox", "of " * 5000, *made, *made[:5] * 20,
            "red fox\x0bred  fox;red fox\rred fox", "a\x00b red"]


@pytest.fixture(scope="module")
def docs(spark):
    langs = ["en", None, "de", "und"]
    return spark.createDataFrame([(i, t, langs[i % 4], "clash", "clash", "clash", "clash", "clash") for i, t in enumerate(texts())], SCHEMA).repartition(5)


def ranked(docs, items, k=10):
    """{item: [(doc, score), ...]} by the scoring rule, over all documents."""
    terms = [Counter(re.findall(TERM, lower(t))) for t in docs]
    n_docs, n_terms = sum(map(bool, terms)), sum(sum(c.values()) for c in terms)
    held = Counter(t for c in terms for t in c)
    best = {}
    for item, text in items:
        scores = []
        for i, c in enumerate(terms):
            m = 10 + 90 * sum(c.values()) * n_docs // n_terms
            scores.append((-sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                                for t in set(re.findall(TERM, lower(text))) if c[t]), i))
        best[item] = [(i, -s) for s, i in sorted(scores)[:k] if s < 0]
    return best


@pytest.mark.parametrize("bucket, block", [(2048, 8 << 20), (7, 60)])
def test_search_matches_brute_force(docs, spark, monkeypatch, bucket, block):
    monkeypatch.setattr(lexical_search, "BUCKET", bucket)
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", block)
    items = [(1, "Red fox, red FOX"), (2, "the été of an old river bank near x1 and don't fox red b"), (3, None), (4, "unheard"), (5, "ÉTÉ!")]
    found = defaultdict(list)
    for r in search(docs, spark.createDataFrame(items, "item_id long, text string")).orderBy("item_id", "rank").collect():
        found[r["item_id"]].append((r["doc_id"], r["score"]))
        assert r["rank"] == len(found[r["item_id"]])
    assert found == {i: best for i, best in ranked(texts(), items).items() if best}


def test_search_ranks_rows_without_an_id_last(spark):
    docs = spark.createDataFrame([(None, "red fox"), (7, "red fox"), (7, "red fox"), (8, "hen")], "doc_id long, text string")
    items = spark.createDataFrame([("a", "fox")], "item_id string, text string")
    assert [r["doc_id"] for r in search(docs, items).orderBy("rank").collect()] == [7, 7, None]


def test_shards_fill_evenly_and_slots_have_no_gaps(docs):
    tree = even_tree(2, 2, 3)
    rows = assign_shards(docs.unionByName(docs.where("doc_id < 3")), tree).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    assert len(rows) == len(texts()) + 3 and set(slots) == set(range(12))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_growth_moves_rows_only_into_changed_subtrees(spark):
    tree, ids = even_tree(4, 2, 5), spark.range(40_000)
    inside = [*tree, Shard("region 1", "rack 0")]
    heavy = [s._replace(weight=3.0) if i == 12 else s for i, s in enumerate(tree)]
    rows = ids.select(*(shard_of(F.col("id"), t).alias(name) for name, t in
                        [("old", tree), ("new", grown(tree)), ("inside", inside), ("heavy", heavy)])).toPandas()
    assert rows["old"].value_counts().between(850, 1150).all() and rows["old"].nunique() == 40
    assert set(rows["new"][rows["new"] != rows["old"]]) == {40} and 850 < (rows["new"] == 40).sum() < 1100
    for changed in ("inside", "heavy"):  # region 1 holds shards 10 to 19
        moved = rows[rows[changed] != rows["old"]]
        assert moved[changed].isin([*range(10, 20), 40]).all()
    assert 2600 < (rows["heavy"] == 12).sum() < 3100


def test_written_shards_hold_every_row(docs, spark, tmp_path):
    write_shards(assign_shards(docs, even_tree(1, 1, 3)), str(tmp_path / "shards"), rows_per_file=50)
    back = spark.read.parquet(str(tmp_path / "shards"))
    crc = lambda df: sorted(df.select(F.crc32(F.coalesce(F.encode("text", "UTF-8"), F.lit(b"")))).toPandas().iloc[:, 0])
    assert crc(back) == sorted(zlib.crc32((t or "").encode()) for t in texts())
    assert len(back.inputFiles()) >= len(texts()) // 50


def mined(docs, least, share, longest, top):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in docs:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                for i in range(len(words) - size + 1):
                    counts[lang or "und"][tuple(words[i:i + size])] += 1
    out = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if a >= least and len(p) > 1}
        rows = []
        for p, a in found.items():
            inside = lambda q: any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))
            if any(len(q) > len(p) and 100 * b >= share * a and inside(q) for q, b in found.items()):
                continue
            score, k = min((1000 * a * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, totals[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(rows)[:top])]
    return sorted(out)


@pytest.mark.parametrize("suffixes, share", [(1_000_000, 100), (40, 90)])
def test_phrases_match_brute_force(docs, monkeypatch, suffixes, share):
    monkeypatch.setattr(phrases, "SUFFIXES", suffixes)  # the smaller one deals each common prefix over several groups
    monkeypatch.setattr(phrases, "SLICE_BYTES", 3000)
    rows = [(r["text"], r["lang"]) for r in docs.collect()]
    got = mine_phrases(docs, least=8, share=share, top=50).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    assert sorted(tuple(r) for r in got.collect()) == mined(rows, 8, share, 5, 50)


def test_scores_stay_exact_beyond_64_bits(spark):
    big = spark.createDataFrame([(3_000_000_000, 9_000_000_000_000, 3_000_000_001, 7)], "a long, n long, l long, r long")
    ratio = phrases._ratio(F.lit(1000), F.col("a"), F.col("n"), below=[F.col("l"), F.col("r")])
    assert big.select(ratio).first()[0] == 1000 * 3_000_000_000 * 9_000_000_000_000 // (3_000_000_001 * 7)


def test_empty_tables_give_empty_results(docs, spark):
    none, items = docs.limit(0), spark.createDataFrame([(1, "red")], "item_id long, text string")
    assert [df.count() for df in (search(none, items), search(docs, items.limit(0)), assign_shards(none, even_tree(1, 1, 2)), mine_phrases(none))] == [0] * 4
