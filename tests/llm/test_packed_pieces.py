"""Pieces of texts travel in few bytes and are sorted in little memory; the texts are made up."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa

from poststream.llm.substring_dedup import PLACE, Dealer, packed, repeated_spans, unpacked


def dealt(texts, buckets):
    dealer = Dealer(buckets)
    dealer.add(np.arange(len(texts)) * 3, np.zeros(len(texts), np.int32), texts)
    return pa.Table.from_batches([dealer.rows()])


def prose(rng, n, words):
    return " ".join(rng.choices(words, k=n)).encode()


def test_places_take_few_bytes_and_come_back():
    rng = random.Random(6)
    words = ["".join(rng.choices("aeioulnrst", k=rng.randint(2, 9))) for _ in range(3000)]
    rows = dealt([prose(rng, 400, words) for _ in range(500)], 20)
    sizes, n = [len(x) for x in rows["places"].to_pylist()], sum(rows["n"].to_pylist())
    assert n > 20_000 and sum(sizes) < 5 * n
    places = np.zeros(4, PLACE)
    places["doc"], places["key"], places["at"], places["strings"] = [5, -(1 << 63), (1 << 63) - 1, 0], [-7, 0, 1, 1 << 30], [9, 0, 300, 70_000], 1
    assert (unpacked(packed(places), 4) == places).all()


def test_sorting_pieces_takes_little_memory():
    rng = random.Random(7)
    words = ["".join(rng.choices("aeioulnrst", k=6)) for _ in range(300)]
    texts = [prose(rng, 600, words) for _ in range(400)]
    texts += [t.replace(rng.choice(words).encode(), b"edited", 1) for t in texts[:40]]
    rows = dealt(texts, 1)
    tracemalloc.start()
    spans = repeated_spans(rows)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(spans) > 40 and peak < 150e6


def test_repeats_are_found_where_a_run_of_bytes_comes_again():
    rng = random.Random(8)
    parts = [prose(rng, 3, ["ab", "abc", "la", "=====", "na na"]) * rng.randint(1, 6) for _ in range(12)]
    texts = [b" ".join(rng.choices(parts, k=6)) for _ in range(150)]
    gone = {(r["doc"], at) for r in repeated_spans(dealt(texts, 1)).to_pylist() for at in range(r["start"], r["end"])}
    want, seen = set(), set()
    for i, text in enumerate(texts):
        strings = [text[at:at + 50] for at in range(len(text) - 49)]
        want |= {(3 * i, k) for at, string in enumerate(strings) if string in seen for k in range(at, at + 50)}
        seen.update(strings)
    assert want and gone == want
