"""License notices in documents: winnowed fingerprints find candidates, banded alignment measures them.

The notices are few and short, so their index goes to every task.  Each notice is cut into runs of
three words, and of each window of runs the one with the smallest hash is kept; of a short notice,
where one changed word can spoil all kept runs, every run of two words is.  The kept runs
form an inverted index.  A document's runs are looked up in it, and each hit says where in the
document the notice would begin.  There the notice is aligned with the document's words in a
narrow band, which allows for inserted, missing and changed words.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from poststream.llm.batches import text_of, with_arrow_columns

RUN, WINDOW, BAND, COVERED = 3, 3, 6, 0.8
# Notices of fewer than SHORT words are indexed by all runs of SHORT_RUN words; the words of their license's name must all match.
SHORT, SHORT_RUN = 16, 2
WORD = re.compile(r"[^\W_]+(?:\.[0-9]+)*")

# What the BSD licenses have in common; a text with the first sentence alone counts as the usual one, of three clauses.
BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided "
       "that the following conditions are met")
BSD_CLAUSES = ("1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
               "disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
               "the following disclaimer in the documentation and/or other materials provided with the distribution.")
# Public license notices by SPDX name; a name may have several.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
            "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"),
    ("BSD-3-Clause", BSD),
    ("BSD-2-Clause", f"{BSD}: {BSD_CLAUSES} THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\""),
    ("BSD-3-Clause", f"{BSD}: {BSD_CLAUSES} 3. Neither the name of the copyright holder nor the names of its contributors may be used "
                     "to endorse or promote products derived from this software without specific prior written permission."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
            "provided that the above copyright notice and this permission notice appear in all copies"),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License as published by the Free Software Foundation; either version 2 of the License"),
    *((name, f"This {work} is free software{a} you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
             f"License as published by the Free Software Foundation{b} either version {version} of the License")
      for name, a, b, version in (("LGPL-3.0", ":", ",", "3"), ("LGPL-2.1", ";", ";", "2.1")) for work in ("library", "program")),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General "
                 "Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3"),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1"),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3"),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("LGPL-2.1", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"),
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("LicenseRef-all-rights-reserved", "All rights reserved"),
]

MATCH = StructType([StructField("license", StringType()), StructField("coverage", DoubleType()),
                    StructField("start", LongType()), StructField("end", LongType())])


class Scanner:
    """Finds notices in texts; built once in each task from (name, notice) pairs."""

    def __init__(self, notices: list[tuple[str, str]], covered: float = COVERED):
        self.covered = covered
        self.notices = [(name, [w.lower() for w in WORD.findall(text)]) for name, text in notices]
        self.named = [set(words).intersection(WORD.findall(name.lower())) if len(words) < SHORT else set() for name, words in self.notices]
        self.index: dict[tuple[str, ...], list[tuple[int, int]]] = {}
        for n, (_, words) in enumerate(self.notices):
            if len(words) < SHORT:
                for at, run in enumerate(zip(*(words[i:] for i in range(SHORT_RUN)))):
                    self.index.setdefault(run, []).append((n, at))
                continue
            runs = list(zip(*(words[i:] for i in range(RUN))))
            hashed = [(zlib.crc32(" ".join(r).encode()), at) for at, r in enumerate(runs)]
            kept = {min(hashed[i:i + WINDOW])[1] for i in range(max(1, len(hashed) - WINDOW + 1))} if runs else ()
            for at in kept:
                self.index.setdefault(runs[at], []).append((n, at))

    def scan(self, text: str) -> list[dict]:
        """The notices in ``text`` by position; where several share words, the best covered and longest."""
        found = list(WORD.finditer(text))
        words = [m[0].lower() for m in found]
        starts = {(n, i - at) for size in (SHORT_RUN, RUN) for i, run in enumerate(zip(*(words[k:] for k in range(size))))
                  if run in self.index for n, at in self.index[run]}
        matches = []
        for n, start in starts:
            name, notice = self.notices[n]
            same = align(notice, words, start)
            if same and len(same) >= self.covered * len(notice) and self.named[n].issubset(words[i] for i in same):
                matches.append((len(same) / len(notice), len(same), name, same[0], same[-1]))
        taken, best = [], []
        for coverage, _, name, first, last in sorted(matches, key=lambda m: (-m[0] * m[1], m[2:])):
            if all(last < a or first > b for a, b in taken):
                taken.append((first, last))
                best.append({"license": name, "coverage": coverage, "start": found[first].start(), "end": found[last].end()})
        return sorted(best, key=lambda m: m["start"])


def align(notice: list[str], words: list[str], start: int, band: int = BAND) -> list[int]:
    """Positions in ``words`` of the most words of ``notice`` that match in order within ``band`` of a shift by ``start``."""
    best: dict[int, tuple[int, tuple | None]] = {}  # last used position -> (matches, linked positions)
    reach = {start - band - 1: (0, None)}
    for i, word in enumerate(notice):
        lead = (0, None)
        earlier = sorted(reach.items())
        k = 0
        for j in range(max(0, start + i - band), min(len(words), start + i + band + 1)):
            while k < len(earlier) and earlier[k][0] < j:
                if earlier[k][1][0] > lead[0]:
                    lead = earlier[k][1]
                k += 1
            if words[j] == word and lead[0] + 1 > reach.get(j, (0, None))[0]:
                best[j] = (lead[0] + 1, (j, lead[1]))
        reach.update(best)
        best = {}
    _, chain = max(reach.values(), key=lambda x: x[0])
    positions = []
    while chain:
        positions.append(chain[0])
        chain = chain[1]
    return positions[::-1]


def scan_licenses(docs: DataFrame, notices: list[tuple[str, str]] | None = None, text: str = "text",
                  out: str = "licenses", covered: float = COVERED) -> DataFrame:
    """``docs`` with the array column ``out`` in place of ``text``: license, coverage, start and end of each notice.

    ``start`` and ``end`` are character positions in the text; coverage is the share of the
    notice's words that match in order.  Null, empty and other texts without a notice have none.
    """
    known = list(NOTICES if notices is None else notices)
    made: list[Scanner] = []

    def compute(column: pa.Array) -> dict[str, pa.Array]:
        if not made:
            made.append(Scanner(known, covered))
        kind = pa.list_(pa.struct([("license", pa.string()), ("coverage", pa.float64()), ("start", pa.int64()), ("end", pa.int64())]))
        return {out: pa.array([made[0].scan(t) for t in column.to_pylist()], kind)}

    return with_arrow_columns(docs, text_of(docs, text), {out: ArrayType(MATCH)}, compute, drop=text)
