"""Document quality from weak labels: labellers, their estimated accuracies, and a hashed linear scorer.

Several rough labellers vote on each document (good, bad or no opinion).  No true labels are
needed: expectation-maximisation over the counts of vote patterns estimates how often each
labeller is right, and with that the chance that a document with a given pattern is good.
Those chances train a logistic model over hashed word shapes and steps of the labellers'
measures, which scores every document.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType

from poststream.llm.batches import text_of, with_arrow_columns

FEATURES = 1 << 14
TRAIN_ROWS = 20_000
LEAST_WORDS = 10
WRONGED = 0.002
KNOWN_WORDS = 500_000
# Frequent function words of English, French, German and Spanish.
COMMON_WORDS = frozenset((
    "the and of to in is that it for was with as on be at by this are from or an not "
    "le la les des et un une est que dans du en pour qui sur au par "
    "der die das und ist von den mit zu ein eine auf im nicht sich dem "
    "el los las y del se por con para una lo como").encode().split())

# Labellers: a measure, the value up to which it speaks for a document, and from which against it.
LABELLERS = {
    "symbols": (0.01, 0.03),        # signs other than letters, digits and punctuation, of all bytes
    "shouting": (0.15, 0.35),       # capitals, and exclamation marks, of all letters
    "punctuation": (0.06, 0.10),    # punctuation, of all bytes
    "stutter": (0.02, 0.10),        # words equal to the one before, of all words
    "repeated": (0.55, 0.75),       # words that came before, of all words, for texts of one length
    "copied_lines": (0.10, 0.30),   # lines that came before, of all lines
    "rare": (0.85, 0.95),           # frequent function words that a text lacks, of those it could have
}

# The class of each byte: 0 letters (with all of non-ASCII), 1 capitals, 2 digits and white space, 3 punctuation, 4 symbols, 5 !
BYTE_CLASS = np.zeros(256, np.uint8)
BYTE_CLASS[:128] = 4
BYTE_CLASS[[*range(9, 14), 32, *range(48, 58)]] = 2
BYTE_CLASS[list(b".,;:'\"?()-/_")] = 3
BYTE_CLASS[ord("!")] = 5
BYTE_CLASS[65:91], BYTE_CLASS[97:123] = 1, 0


def measures(text: bytes, words: list[bytes]) -> list[float | None]:
    """The value of each labeller's measure; None where a text is too short to tell."""
    if len(words) < LEAST_WORDS:
        return [None] * len(LABELLERS)
    small, capitals, _, points, symbols, calls = np.bincount(BYTE_CLASS[np.frombuffer(text, np.uint8)], minlength=6)
    distinct = {w.lower() for w in words}
    lines = [x for x in text.split(b"\n") if x.strip()]
    n = len(words)
    return [
        symbols / len(text),
        (capitals + calls) / max(1, small + capitals),
        points / len(text),
        sum(map(eq, words, words[1:])) / n,
        (1 - len(distinct) / n) / min(1.0, np.log10(n) / 3) if n > 50 else None,
        1 - len(set(lines)) / len(lines) if len(lines) > 5 else None,
        1 - len(distinct & COMMON_WORDS) / min(len(distinct), 15),
    ]


def votes(values: list[float | None]) -> list[int]:
    """Each labeller's vote: 1 good, -1 bad, 0 no opinion."""
    return [0 if x is None else 1 if x <= good else -1 if x >= bad else 0
            for x, (good, bad) in zip(values, LABELLERS.values())]


def pattern_code(cast: list[int]) -> int:
    return sum((v + 1) * 3 ** i for i, v in enumerate(cast))


def posteriors(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """The chance that a document of each pattern is good, and each labeller's accuracy on (bad, good).

    ``patterns`` has a row of votes for each pattern.  Labellers are taken as independent given the
    class, and one without an opinion says nothing.  They are built to be precise: the estimates
    hold a labeller to speak against at most ``WRONGED`` of the good documents, so that "good"
    can't come to mean a large kind of junk that only one labeller knows.
    """
    good = np.where((patterns == -1).any(axis=1), 0.2, 0.95)
    right = np.full((patterns.shape[1], 2), 0.8)
    for _ in range(rounds):
        weight = np.stack([(1 - good) * counts, good * counts])
        for k, sign in enumerate((-1, 1)):
            right[:, k] = (weight[k] @ (patterns == sign) + 1) / (weight[k] @ (patterns != 0) + 2)
        right[:, 1] = np.maximum(right[:, 1], 1 - WRONGED)
        prior = (weight.sum(axis=1) + 1) / (counts.sum() + 2)
        odds = (np.log(prior[1] / prior[0]) + (patterns == 1) @ np.log(right[:, 1] / (1 - right[:, 0]))
                - (patterns == -1) @ np.log(right[:, 0] / (1 - right[:, 1])))
        new = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        if np.abs(new - good).max(initial=0) < 1e-6:
            break
        good = new
    return good, right


class Terms:
    """Hashed terms of a text; a word's term is its shape, kept for words seen before."""

    def __init__(self):
        self.shapes: dict[bytes, int] = {}

    def shape(self, word: bytes) -> int:
        # Runs of capitals, small letters and digits become one sign each.
        short = re.sub(rb"[0-9]+", b"9", re.sub(rb"[a-z\x80-\xff]+", b"a", re.sub(rb"[A-Z]+", b"A", word)))
        return zlib.crc32(short) % FEATURES

    def of(self, text: bytes) -> tuple[list[int], list[int]]:
        """The text's distinct terms, and the labellers' votes on it."""
        words = text.split()
        values = measures(text, words)
        cast = votes(values)
        if len(self.shapes) > KNOWN_WORDS:
            self.shapes = {}
        distinct = set(words)
        self.shapes.update((w, self.shape(w)) for w in distinct if w not in self.shapes)
        terms = set(map(self.shapes.__getitem__, distinct))
        for name, value, vote in zip(LABELLERS, values, cast):
            step = "none" if value is None else int(40 * value)
            terms.update(zlib.crc32(f" {name} {x}".encode()) % FEATURES for x in (step, f"vote {vote}"))
        return sorted(terms), cast


def fit_scorer(terms: list[list[int]], good: np.ndarray, steps: int = 300) -> np.ndarray:
    """Weights (the last is the constant) of a logistic model of the chances ``good``."""
    rows = np.repeat(np.arange(len(terms)), [len(t) for t in terms])
    cols = np.fromiter((c for t in terms for c in t), np.int64, len(rows))
    weights, speed = np.zeros(FEATURES + 1), np.full(FEATURES + 1, 1e-6)
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-weights[-1] - np.bincount(rows, weights[cols], len(terms))))
        error = (chance - good) / len(terms)
        slope = np.append(np.bincount(cols, error[rows], FEATURES), error.sum()) + 1e-6 * weights
        speed += slope ** 2
        weights -= 0.3 * slope / np.sqrt(speed)
    return weights


def score_quality(docs: DataFrame, text: str = "text", train_rows: int = TRAIN_ROWS,
                  score: str = "quality_score") -> DataFrame:
    """``docs`` with the double column ``score``, the chance from 0 to 1 that a document is good.

    Labeller accuracies come from the votes on all of ``docs``; only the counts of vote patterns
    reach the driver.  The scorer's weights are fitted to at most ``train_rows`` distinct texts, those
    with the smallest hashes.  Null, empty and blank texts score 0; texts of fewer
    than ten words get no votes and score by the rest of the corpus.  Equal texts score alike.
    """
    source, known = text_of(docs, text), Terms()  # each task gets its own copy, whose words go with the task

    def voted(column: pa.Array) -> dict[str, pa.Array]:
        made = (known.of(t) for t in column.cast(pa.binary()).to_pylist())
        return {"pattern": pa.array([pattern_code(cast) for _, cast in made], pa.int32())}

    def termed(column: pa.Array) -> dict[str, pa.Array]:
        made = [known.of(t) for t in column.cast(pa.binary()).to_pylist()]
        return {"terms": pa.array([t for t, _ in made], pa.list_(pa.int32())),
                "pattern": pa.array([pattern_code(cast) for _, cast in made], pa.int32())}

    texts = docs.select(source.alias("text")).where(F.trim("text") != "")
    counted = with_arrow_columns(texts, texts["text"], {"pattern": IntegerType()}, voted, drop="text")
    rows = counted.groupBy("pattern").count().collect()
    if not rows:
        return docs.withColumn(score, F.lit(0.0))
    codes = np.array([r["pattern"] for r in rows])
    good, _ = posteriors(codes[:, None] // 3 ** np.arange(len(LABELLERS)) % 3 - 1, np.array([float(r["count"]) for r in rows]))
    chances = dict(zip(codes.tolist(), good.tolist()))

    # Hashes of different texts are even, so this share of their range holds about train_rows of them (a tenth
    # more, as their number is an estimate); no task sorts the whole corpus.
    total = texts.agg(F.approx_count_distinct(F.xxhash64("text"), 0.02)).first()[0]
    last = (min(train_rows * 11 // 10, total) << 64) // total - (1 << 63) - 1
    sample = texts.select(F.xxhash64("text").alias("hash"), "text").where(F.col("hash") <= last)
    sample = sample.groupBy("hash").agg(F.min("text").alias("text"))
    trained = with_arrow_columns(sample, sample["text"], {"terms": ArrayType(IntegerType()), "pattern": IntegerType()},
                                 termed, drop="text").orderBy("hash").limit(train_rows).toLocalIterator()
    terms, labels = zip(*((r["terms"], chances[r["pattern"]]) for r in trained))
    weights = docs.sparkSession.sparkContext.broadcast(fit_scorer(list(terms), np.array(labels)))

    def scored(column: pa.Array) -> dict[str, pa.Array]:
        return {score: pa.array(list(chance(column.cast(pa.binary()).to_pylist(), weights.value, known)), pa.float64())}

    return with_arrow_columns(docs, source, {score: DoubleType()}, scored)


def chance(texts: list[bytes], weights: np.ndarray, known: Terms) -> Iterator[float]:
    for text in texts:
        yield 1 / (1 + float(np.exp(-weights[-1] - weights[known.of(text)[0]].sum()))) if text.strip() else 0.0
