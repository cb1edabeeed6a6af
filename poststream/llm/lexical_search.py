"""Exact ranked lexical search: the best documents for every item of a query set.

Each document is an impact vector: for every query term it holds, the term's weight times its
saturated frequency.  A document's score for an item is the sum of the impacts of the item's terms.
Vectors are ordered by length and cut into buckets.  By Cauchy-Schwarz no score in a bucket exceeds
the bucket's greatest length times the item's, so buckets that can't reach an item's tenth best score
are skipped.  In the other buckets the item's heaviest coordinates are read first; they and the length
of what is left bound each document's score.  Only documents whose bound reaches the tenth best are
scored, in 64-bit integers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from poststream.llm.batches import slices, text_of, written
from poststream.operators.topk import top_k_per_group

#: Letters, digits and all that is not ASCII make up terms; A-Z are lower-cased.
TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))
BLOCK_BYTES = 8 << 20
BUCKET = 2048
HEAVIEST = 8
NO_ID = np.iinfo(np.int64).max


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in order, repeats included."""
    return (text or "").encode().translate(TERM_BYTES).split()


def _vectors(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """(id, n, terms, tfs) of every document with at least one term; ``terms`` are those of the vocabulary."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for part in slices(batch, 1):
                tokens, n = [], []
                for text in part.column(1).cast(pa.binary()).to_pylist():
                    found = text.translate(TERM_BYTES).split()
                    n.append(len(found))
                    tokens += found
                term = np.fromiter(map(known.get, tokens, repeat(-1)), np.int64, len(tokens))
                place = np.repeat(np.arange(len(n)), n)[term >= 0] * len(known) + term[term >= 0]
                place, tf = np.unique(place, return_counts=True)
                row, term = np.divmod(place, len(known) or 1)
                ends = np.searchsorted(row, np.arange(len(n) + 1)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(pa.array(ends), pa.array(v, pa.int32())) for v in (term, tf)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(n, pa.int64()), *lists], names=["id", "n", "terms", "tfs"])

    return docs.mapInArrow(run, "id long, n long, terms array<int>, tfs array<int>").where("n > 0")


class Ranking:
    """The ``k`` best documents of each item so far: highest score first, then smallest id."""

    def __init__(self, items: list[np.ndarray], weights: np.ndarray, k: int):
        self.items = [terms[np.argsort(-weights[terms], kind="stable")] for terms in items]
        self.k = k
        self.best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in items]
        self.least = np.ones(len(items))  # a score that a new document must reach; 0 is no match
        self.lengths = np.sqrt([len(terms) for terms in items])

    def add(self, ids: np.ndarray, row: np.ndarray, term: np.ndarray, impact: np.ndarray) -> None:
        """Rank documents given as postings (row of ``ids``, term, impact)."""
        squares = np.bincount(row, impact.astype(float) ** 2, len(ids))
        order = np.argsort(-squares, kind="stable")
        place = np.empty(len(ids), np.int64)
        place[order] = np.arange(len(ids))
        by_bucket = np.lexsort((term, place[row] // BUCKET))
        row, term, impact = place[row][by_bucket], term[by_bucket], impact[by_bucket]
        for start in range(0, len(ids), BUCKET):
            members = order[start:start + BUCKET]
            a, b = np.searchsorted(row // BUCKET, [start // BUCKET, start // BUCKET + 1])
            reachable = self.lengths * math.sqrt(squares[members[0]]) * (1 + 1e-9) >= self.least
            if not reachable.any():
                break  # later buckets hold shorter vectors only
            postings = row[a:b] - start, term[a:b], impact[a:b]
            for item in np.flatnonzero(reachable):
                self.search(item, ids[members], squares[members], *postings)

    def search(self, item: int, ids: np.ndarray, squares: np.ndarray, row: np.ndarray, term: np.ndarray, impact: np.ndarray) -> None:
        """Rank a bucket's documents for one item; postings are in the order of their terms."""
        terms = self.items[item]
        spans = list(zip(np.searchsorted(term, terms), np.searchsorted(term, terms, "right")))
        score, rest = np.zeros(len(ids), np.int64), squares.copy()
        for a, b in spans[:HEAVIEST]:  # a document stands once at most among a term's postings
            score[row[a:b]] += impact[a:b]
            rest[row[a:b]] -= impact[a:b].astype(float) ** 2
        others = math.sqrt(max(0, len(terms) - HEAVIEST))
        bound = (score + others * np.sqrt(np.maximum(rest, 0) + 1e-9 * squares)) * (1 + 1e-9)
        near = bound >= self.least[item]
        if not near.any():
            return
        for a, b in spans[HEAVIEST:]:
            score[row[a:b]] += impact[a:b]
        near &= score >= self.least[item]
        scores, found = (np.concatenate(pair) for pair in zip(self.best[item], (score[near], ids[near])))
        first = np.lexsort((found, -scores))[:self.k]
        self.best[item] = scores[first], found[first]
        if len(first) == self.k:
            self.least[item] = scores[first[-1]]


def _rank(vectors: DataFrame, items: list[np.ndarray], weights: np.ndarray, n_docs: int, n_terms: int, k: int) -> DataFrame:
    """(item, id, score) of the ``k`` best documents of each task for each item."""
    shared = vectors.sparkSession.sparkContext.broadcast((items, weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranking = Ranking(*shared.value, k)
        weights = shared.value[1]
        for batch in batches:
            ids = batch.column(0).fill_null(NO_ID).to_numpy()
            lists = batch.column(2)
            row = np.repeat(np.arange(len(ids)), np.diff(lists.offsets.to_numpy()))
            term, tf = lists.flatten().to_numpy(), batch.column(3).flatten().to_numpy().astype(np.int64)
            m = 100 - 90 + 90 * batch.column(1).to_numpy() * n_docs // n_terms
            ranking.add(ids, row, term, weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * m[row])))
        for item, (scores, found) in enumerate(ranking.best):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(found), item), pa.int32()), pa.array(found, pa.int64(), mask=found == NO_ID), pa.array(scores, pa.int64())],
                names=["item", "id", "score"])

    return vectors.mapInArrow(run, "item int, id long, score long")


def search(docs: DataFrame, items: DataFrame, k: int = 10, doc_id: str = "doc_id", text: str = "text",
           item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """(``item_id``, rank, ``doc_id``, score): for each row of ``items`` the ``k`` documents with the highest scores above 0.

    Equal scores rank by ascending id (a long), null ids last.  Each repeated row of documents ranks on
    its own; each row of ``items`` is searched, and rows that share an id give its ranks once each.  Null
    and empty texts hold no terms and match nothing.  The query set is searched in blocks of
    ``BLOCK_BYTES`` of text, each against all documents, so what is sent to the tasks has a bound.
    """
    spark = docs.sparkSession
    texts = docs.select(docs[f"`{doc_id}`"].cast("long").alias("id"), text_of(docs, text).alias("text"))
    queries = items.select(items[f"`{item_id}`"].alias("item_id"), text_of(items, item_text).alias("text"))
    size = queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, found = max(1, -(-size // BLOCK_BYTES)), None
    for block in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        vocabulary: dict[bytes, int] = {}
        wanted = [np.array([vocabulary.setdefault(t, len(vocabulary)) for t in dict.fromkeys(terms_of(r["text"]))], np.int64) for r in rows]
        vectors = written(_vectors(texts, vocabulary), "impact-vectors")
        n_docs, n_terms = vectors.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
        holding = np.zeros(len(vocabulary), np.int64)
        for term, n in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            holding[term] = n
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
        names = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(rows)], f"item int, item_id {queries.schema['item_id'].dataType.simpleString()}")
        best = top_k_per_group(_rank(vectors, wanted, weights, n_docs, n_terms, k), ["item"],
                               [F.col("score").desc(), F.col("id").asc_nulls_last()], k, F.col("id"))
        ranked = best.join(F.broadcast(names), "item").select(
            F.col("item_id").alias(item_id), "rank", F.col("id").alias(doc_id), "score")
        found = ranked if found is None else found.unionByName(ranked)
    return found
