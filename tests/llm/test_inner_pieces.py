"""Pieces of a text that lie inside, beside or behind each other."""

import numpy as np

from poststream.llm.substring_dedup import LENGTH, PLACE, merged


def test_a_piece_inside_an_earlier_one_does_not_shorten_it():
    spans = [(1, 0, 1000), (1, 100, 179), (1, 990, 1100), (1, 1101, 1200), (2, 50, 120)]
    places = np.array([(doc, 7, start, end - start - LENGTH + 1, 0) for doc, start, end in spans], PLACE)
    got = merged(places)
    assert [(p["doc"], p["at"], p["at"] + p["strings"] + LENGTH - 1) for p in got] == [(1, 0, 1100), (1, 1101, 1200), (2, 50, 120)]
    assert len(merged(places[:0])) == 0
