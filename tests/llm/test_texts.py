"""Corpus operators against the libraries they follow and brute-force versions, on small made-up rows."""

import os
import random
import re

import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from poststream.llm.decontaminate import contained_items, without_contaminated
from poststream.llm.html_template import extract_main_text
from poststream.llm.license_scan import scan_licenses
from poststream.llm.line_dedup import dedup_lines
from poststream.llm.quality import score_quality
from poststream.llm.sentencepiece_codec import decode_ids, encode_texts
from poststream.llm.simhash import near_duplicates, one_of_each
from poststream.llm.spotsigs import compare_edited
from poststream.llm.substring_dedup import remove_repeats
from poststream.llm.token_counts import Counter, count_tokens

SCHEMA = "doc_id long, text string, fingerprint string, ids string, kept string, __text string"
PIECES, WORDS = (os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("piece_bpe_32k.model", "word_bpe_49k.json"))


def sentence(rng, n):
    return " ".join("".join(rng.choice("aeioulnrst") for _ in range(rng.randint(2, 8))) for _ in range(n))


def texts():
    rng = random.Random(5)
    long = "\n".join(sentence(rng, 30) for _ in range(60))
    near = long.replace(" ", " new ", 1)
    return [None, "", " ", "a  b ", "▁ x", "<s> a</s>", "<|endoftext|>hi", "a\x00b é́　z", "of " * 5000, "the " + "b" * 3000,
            long, long, near, sentence(rng, 40) + "\n" + long[:400], "don't I'LL 123", "!!! ???"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash", "clash", None, "clash") for i, t in enumerate(texts())]
    return spark.createDataFrame([*rows, rows[10], (None, "no id", None, None, None, None)], SCHEMA)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_sentencepiece_ids_and_decoding_match_the_library(docs):
    library = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    got = by_id(decode_ids(encode_texts(docs, PIECES), PIECES))
    for i, text in enumerate(texts()):
        assert got[i]["ids"] == library.encode(text or "")
        assert got[i]["decoded"] == library.decode(library.encode(text or ""))


def test_token_counts_match_the_library(docs):
    library = Tokenizer.from_file(WORDS)
    count = lambda t: len(library.encode(t or "", add_special_tokens=False).ids)
    got = by_id(count_tokens(docs, WORDS))
    assert [got[i]["n_tokens"] for i in range(len(texts()))] == [count(t) for t in texts()]
    small = Counter(open(WORDS, encoding="utf-8").read(), window=40, overlap=4)  # most texts are huge to it
    some = [t or "" for t in texts() if len(t or "") < 20_000]
    assert small.count(some) == [count(t) for t in some]


def simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    runs = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_components_match_brute_force(docs):
    prints = [simhash(t or "") for t in texts()]
    component = list(range(len(prints)))
    for _ in prints:
        for i, a in enumerate(prints):
            component[i] = min(component[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 2)
    got = by_id(near_duplicates(docs))
    assert [got[i]["component_id"] for i in range(len(prints))] == component
    assert [got[i]["fingerprint"] % (1 << 64) for i in range(len(prints))] == prints
    kept = [r["doc_id"] for r in one_of_each(docs).collect() if r["doc_id"] is not None]
    assert sorted(kept) == sorted(set(component))


def test_repeated_strings_go_as_in_brute_force(docs):
    got, seen = by_id(remove_repeats(docs)), set()
    assert got[None]["kept"] == b"no id"
    for i, text in enumerate(texts()):
        data = (text or "").encode()
        strings = [data[j:j + 50] for j in range(len(data) - 49)]
        gone = {k for j, s in enumerate(strings) if s in seen for k in range(j, j + 50)}
        assert got[i]["kept"] == bytes(b for k, b in enumerate(data) if k not in gone)
        assert got[i]["n_spans"] == sum(k + 1 not in gone for k in gone)
        seen.update(strings)


def test_near_equal_lines_keep_the_first(spark):
    line = "the quick brown fox jumps over the lazy dog near the old river bank today"
    rows = [(2, f"{line}!\nother words stand here\n\n--"), (1, f"{line}\nown line of the first"), (3, None), (4, line), (4, line)]
    got = dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["text"] for r in got} == {
        1: f"{line}\nown line of the first", 2: "other words stand here\n\n--", 3: "", 4: ""}
    assert len(got) == len(rows)


def test_benchmark_items_are_found_in_long_documents(docs, spark):
    words = texts()[10].replace("\n", " ").split()
    items = spark.createDataFrame([(1, " ".join(words[50:80]).upper()), (2, "too short"), (3, None), (4, sentence(random.Random(9), 30)),
                                   (5, " ".join([*words[100:127], "x", "y", "z"]))], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in contained_items(docs, items).collect()}
    assert found == {(d, i) for d in (10, 11, 12) for i in (1, 5)}
    left = [r["doc_id"] for r in without_contaminated(docs, items).collect()]
    assert len(left) == docs.count() - 4 and None in left


def test_edited_texts_stay_alike(docs):
    plain = texts()
    got = by_id(compare_edited(docs))
    for i, text in enumerate(t or "" for t in plain):
        k, after = len(text) // 4, plain[(i + 1) % len(plain)] or ""
        assert got[i]["edited"] == text[:len(text) - k] + after[:k]
    assert got[10]["prints"] == got[11]["prints"] and got[10]["near_next"] == 1
    assert got[12]["near_edited"] > 0.4 and got[9]["near_next"] < 0.1


def test_license_notices_are_placed(spark):
    text = "Some code.\nReleased under the MIT Licence, or License\nLicensed under the Apache License, Version 2.0.\nEnd"
    found = scan_licenses(spark.createDataFrame([(1, text), (2, None), (3, "license to thrill")], "doc_id long, text string"))
    got = {r["doc_id"]: [(m["license"], text[m["start"]:m["end"]]) for m in r["licenses"]] for r in found.collect()}
    assert got[1][-1] == ("Apache-2.0", "Licensed under the Apache License, Version 2.0")
    assert got[1][0][0] == "MIT" and got[2] == got[3] == []


def test_pages_give_the_article_only(spark):
    def page(i):
        return (f"<html><head><title>t</title><script>var x='<p>';</script></head><body><nav><ul><li>Menu</li></ul></nav><div class='cookie-notice'>OK?</div>"
                f"<div id='content'><h1>Head {i}</h1><p>Text  {i} &amp; <b>more</b><br>here<p>Last {i}</div>"
                f"<div class='comments'><p>Reader {i}</p></div><footer>&copy;</footer>")

    rows = [(i, f"https://a.example/{i}", page(i), "clash") for i in range(6)] + [(9, None, None, None)]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string"))
    found = {r["page_id"]: r["text"] for r in got.collect()}
    assert found == {**{i: f"Head {i}\n\nText {i} & more here\n\nLast {i}" for i in range(6)}, 9: ""}


def test_quality_scores_agree_with_held_out_labels(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    scored = score_quality(spark.read.parquet(f"{root}/documents.parquet"))
    rows = scored.join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id").select("quality_score", "quality").collect()
    good, bad = ([r[0] >= 0.5 for r in rows if r[1] == q] for q in (1, 0))
    assert sum(good) >= 0.98 * len(good) and sum(bad) <= 0.3 * len(bad)


def test_empty_tables(docs, spark):
    none = docs.limit(0)
    pages = none.select("doc_id", F.col("text").alias("url"), F.col("text").alias("html"))
    made = [encode_texts(none, PIECES), count_tokens(none, WORDS), near_duplicates(none), remove_repeats(none), dedup_lines(none),
            compare_edited(none), scan_licenses(none), score_quality(none), extract_main_text(pages),
            contained_items(none, none.withColumnRenamed("doc_id", "item_id"))]
    assert [df.count() for df in made] == [0] * len(made)
