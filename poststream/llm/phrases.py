"""Phrases whose words stand together more often than their frequencies explain.

Phrases are counted from suffix subtrees, cut at the longest phrase, which separate tasks build.  The
first two words of each suffix are its prefix.  Prefixes are counted first; rare ones hold no frequent
phrase and go, and suffixes of equal prefixes go to one group, of about as many as fit a task's memory.
Suffixes travel as numbers of words: the most common words have fixed ones, others are numbered in each
row that is sent.  A task sorts the suffixes of its group, which lays out the subtree's leaves in order,
and adds up the leaves below every node.  A prefix with more suffixes than a task may hold is dealt over
several groups, whose partial totals are added.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, functions as F

from poststream.llm.batches import slices, text_of, written
from poststream.operators.topk import top_k_per_group

#: Ends of pieces become full stops, tabs become spaces and A-Z are lower-cased.
PIECES = bytes(46 if c in b".,;:!?\n\x0b\x0c\r" else c + 32 if 65 <= c <= 90 else c for c in range(256))
COUNTED = ["lang", "ids", "words", "hashes"]
SLICE_BYTES = 4 << 20
CELLS = 1 << 22
SUFFIXES = 1_000_000
COMMON = 1 << 15  # words that every task knows by number
ROW = pa.schema([("lang", pa.string()), ("total", pa.int64()), ("ids", pa.binary()), ("words", pa.binary()), ("hashes", pa.binary())])
#: Arrays travel as bytes, which take no more memory in a task than they hold; words are joined by spaces.
CODED = "lang string, total long, ids binary, words binary, hashes binary"
SENT = "group long, whole boolean, lang string, size long, words array<string>, codes binary, n binary"


def _encoded(docs: DataFrame) -> DataFrame:
    """Slices of the texts: their different words, the hashes of these, and the place among them of each word in turn, -1 between pieces."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1, SLICE_BYTES):
                langs = part.column(0).dictionary_encode()
                for i, lang in enumerate(langs.dictionary.to_pylist()):
                    texts = part.column(1).filter(pa.compute.equal(langs.indices, i)).cast(pa.binary()).to_pylist()
                    tokens = b"\n".join([*texts, b""]).translate(PIECES).replace(b".", b" . ").split()
                    coded = pa.array([b".", *tokens], pa.binary()).dictionary_encode()
                    ids, words = coded.indices.to_numpy()[1:] - 1, coded.dictionary.to_pylist()[1:]
                    seed = xxhash.xxh64_intdigest(lang, 42)
                    hashes = np.array([xxhash.xxh64_intdigest(w, seed) for w in words], np.uint64)
                    values = lang, int((ids >= 0).sum()), ids.astype(np.int32).tobytes(), b" ".join(words), hashes.tobytes()
                    yield pa.RecordBatch.from_pylist([dict(zip(ROW.names, values))], ROW)

    return docs.mapInArrow(run, CODED)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    """The columns of each encoded slice in turn; the hashes get one more, for places between pieces."""
    read = {"lang": lambda v: v.as_py(), "ids": lambda v: np.frombuffer(v.as_buffer(), np.int32),
            "words": lambda v: pa.array(v.as_py().split(), pa.binary()).cast(pa.string()),
            "hashes": lambda v: np.append(np.frombuffer(v.as_buffer(), np.int64), 0)}
    for batch in batches:
        for i in range(batch.num_rows):
            yield [read[name](column[i]) for name, column in zip(batch.schema.names, batch.columns)]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for lang, ids, words in _slices(batches):
        counts = np.bincount(ids[ids >= 0], minlength=len(words))
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(words), pa.string()), words, pa.array(counts, pa.int64())], names=["lang", "word", "n"])


def _prefixes(ids: np.ndarray, hashes: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places where two frequent words of a piece stand together, and the hashes of these pairs."""
    known = frequent[hashes % CELLS]
    known[-1] = False
    known = known[ids]
    at = np.flatnonzero(known[:-1] & known[1:])
    return at, (hashes[ids[at]] * 0x9E3779B97F4A7C1 + hashes[ids[at + 1]]) >> 32 & 0xFFFFFFFF


def _cells(hashed: DataFrame, column: str) -> tuple[np.ndarray, np.ndarray]:
    """The cells (of ``CELLS``) that the hashes fall into, with the sums of n; no more than ``CELLS`` rows come back."""
    cell = F.pmod(column, F.lit(CELLS)).cast("int").alias("cell")
    found = hashed.groupBy(cell).agg(F.sum("n").alias("n")).toArrow()
    return found["cell"].to_numpy(), found["n"].to_numpy()


def _packed(values: np.ndarray) -> bytes:
    """Compressed numbers below 2^32; bytes of equal weight lie together, as these are most alike."""
    return pa.compress(values.ravel().astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True)


def _unpacked(value: pa.Scalar, size: int) -> np.ndarray:
    """The ``size`` numbers that ``_packed`` made into bytes."""
    weights = np.frombuffer(pa.decompress(value.as_buffer(), 4 * int(size), "zstd"), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(weights.T).view("<u4").ravel().astype(np.int64)


def _prefix_counts(coded: DataFrame, filters: Broadcast, parts: int, least: int) -> DataFrame:
    """(prefix, n) of the hashes of word pairs that stand ``least`` times at least; each of ``parts`` ranges of hashes is added up by one task."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, hashes in _slices(batches):
            prefix, n = np.unique(_prefixes(ids, hashes, filters.value)[1], return_counts=True)
            part, starts = np.unique(prefix * parts >> 32, return_index=True)
            runs = [slice(*run) for run in zip(starts, np.append(starts[1:], len(prefix)))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(part, pa.int64()), pa.array([run.stop - run.start for run in runs], pa.int64()),
                 pa.array([_packed(np.diff(prefix[run], prepend=0)) for run in runs], pa.binary()),
                 pa.array([_packed(n[run]) for run in runs], pa.binary())], names=["part", "size", "steps", "n"])

    def add(table: pa.Table) -> pa.Table:
        steps, n = ([_unpacked(v, size) for v, size in zip(table[name], table["size"].to_pylist())] for name in ("steps", "n"))
        prefix, place = np.unique(np.concatenate([np.cumsum(x) for x in steps]), return_inverse=True)
        total = np.bincount(place, np.concatenate(n)).astype(np.int64)
        return pa.table({"prefix": prefix[total >= least], "n": total[total >= least]})

    counts = coded.select("ids", "hashes").mapInArrow(count, "part long, size long, steps binary, n binary")
    return counts.groupBy("part").applyInArrow(add, "prefix long, n long")


def _suffix_counts(coded: DataFrame, words: DataFrame, frequent: np.ndarray, places: int, least: int, longest: int) -> DataFrame:
    """(lang, phrase, n) of every phrase of 2 to ``longest`` words that stands ``least`` times at least."""
    context = coded.sparkSession.sparkContext
    filters = context.broadcast(frequent)
    top = words.orderBy(F.desc("n")).limit(COMMON).select("word").toArrow()["word"]
    common = context.broadcast(top.combine_chunks().cast(pa.string()).unique())
    prefixes = written(_prefix_counts(coded, filters, 1 + places // (2 * SUFFIXES), least), "frequent-prefixes")
    cells, sizes = _cells(prefixes, "prefix")
    known, groups = np.zeros(CELLS, bool), 1 + int(sizes.sum()) // SUFFIXES
    known[cells] = True
    large = prefixes.where(F.col("n") > SUFFIXES).orderBy("prefix").toArrow()
    dealt = context.broadcast((known, np.append(large["prefix"].to_numpy(), np.iinfo(np.int64).max),
                               np.append(-(-large["n"].to_numpy() // SUFFIXES), 1)))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, large, numbers = dealt.value
        for lang, ids, words, hashes in _slices(batches):
            at, prefix = _prefixes(ids, hashes, filters.value)
            at, prefix = at[known[prefix % CELLS]], prefix[known[prefix % CELLS]]
            starts = np.zeros(len(ids) + longest, bool)
            starts[at] = True
            suffix = np.full((len(at), longest + 1), -1, np.int32)
            suffix[:, 1], suffix[:, 2] = ids[at], ids[at + 1]
            on = np.ones(len(at), bool)
            for depth in range(2, longest):
                on &= starts[at + depth - 1]  # a phrase is frequent only if each two words in it are
                suffix[on, depth + 1] = ids[at[on] + depth]
            place = np.searchsorted(large, prefix)
            parts = np.where(large[place] == prefix, numbers[place], 1)
            many = parts > 1
            spread = (hashes[suffix[many, 3:]] * np.arange(3, 2 * longest - 2, 2)).sum(axis=1)
            prefix[many] += spread % parts[many]
            suffix[:, 0] = prefix % groups * 2 + ~many
            yield _sent(lang, words, common.value, *_distinct(suffix, np.ones(len(at), np.int64)))

    def subtree(table: pa.Table) -> pa.Table:
        leaves, n, langs, words = _leaves(table.combine_chunks(), common.value, longest)
        leaves, n = _distinct(leaves, n)
        made = []
        for depth in range(2, longest + 1):
            nodes, total = _runs(leaves[:, :depth + 2], n)
            kept = (nodes[:, -1] >= 0) & ((total >= least) | (nodes[:, 0] == 0))
            nodes, total = nodes[kept], total[kept]
            phrase = pa.ListArray.from_arrays(pa.array(np.arange(len(nodes) + 1, dtype=np.int32) * depth),
                                              words.take(pa.array(nodes[:, 2:].ravel())))
            made.append(pa.table({"lang": langs.take(pa.array(nodes[:, 1])), "phrase": phrase, "n": total}))
        return pa.concat_tables(made)

    nodes = coded.select(*COUNTED).mapInArrow(send, SENT).groupBy("group").applyInArrow(subtree, "lang string, phrase array<string>, n long")
    return nodes.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _sent(lang: str, words: pa.Array, common: pa.Array, suffixes: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    """One row for each value in the first column of ``suffixes``: its suffixes as codes, column by column, and their numbers.

    Code 0 is no word, the next ones are the ``common`` words, and those above are the row's own ``words``.
    """
    code = pa.compute.index_in(words, common).fill_null(-1).to_numpy().astype(np.int32) + 1
    starts = np.flatnonzero(np.append(True, suffixes[1:, 0] != suffixes[:-1, 0])[:len(suffixes)])
    rows = []
    for start, end in zip(starts, np.append(starts[1:], len(suffixes))):
        ids = suffixes[start:end, 1:].T
        codes = np.where(ids >= 0, code[ids], 0)
        rare = (ids >= 0) & (codes == 0)
        own, place = np.unique(ids[rare], return_inverse=True)
        codes[rare] = len(common) + 1 + place
        group = int(suffixes[start, 0])
        rows.append((group // 2, group % 2 == 1, lang, int(end - start), words.take(pa.array(own)), _packed(codes), _packed(n[start:end])))
    columns = zip(*rows) if rows else [[]] * 7
    types = [pa.int64(), pa.bool_(), pa.string(), pa.int64(), pa.list_(pa.string()), pa.binary(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types)],
                                      names=["group", "whole", "lang", "size", "words", "codes", "n"])


def _leaves(table: pa.Table, common: pa.Array, longest: int) -> tuple[np.ndarray, np.ndarray, pa.Array, pa.Array]:
    """The suffixes of all rows that ``_sent`` made, one per line after whole and lang, their numbers, and the languages and words they refer to."""
    langs, lists = table["lang"].combine_chunks().dictionary_encode(), table["words"].combine_chunks()
    own, starts = lists.flatten().dictionary_encode(), lists.offsets.to_numpy()
    place = own.indices.to_numpy() + len(common)
    sizes = table["size"].to_numpy()
    leaves, n = np.empty((sizes.sum(), longest + 2), np.int32), np.empty(sizes.sum(), np.int64)
    leaves[:, 0], leaves[:, 1] = np.repeat(table["whole"].to_numpy(), sizes), np.repeat(langs.indices.to_numpy(), sizes)
    for i, end in enumerate(np.cumsum(sizes)):
        ids = _unpacked(table["codes"][i], sizes[i] * longest) - 1
        rare = ids >= len(common)
        ids[rare] = place[starts[i] - starts[0] + ids[rare] - len(common)]
        leaves[end - sizes[i]:end, 2:] = ids.reshape(longest, -1).T
        n[end - sizes[i]:end] = _unpacked(table["n"][i], sizes[i])
    return leaves, n, langs.dictionary, pa.concat_arrays([common, own.dictionary])


def _runs(rows: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different rows of a table whose equal rows lie together, with the sums of ``n``."""
    if not len(rows):
        return rows, n
    starts = np.flatnonzero(np.append(True, (rows[1:] != rows[:-1]).any(axis=1)))
    return rows[starts], np.add.reduceat(n, starts)


def _distinct(rows: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different rows in order, with the sums of ``n``."""
    order = np.lexsort(rows.T[::-1])
    return _runs(rows[order], n[order])


def phrase_counts(docs: DataFrame, longest: int = 5, least: int = 100, text: str = "text", group: str = "lang") -> tuple[DataFrame, DataFrame]:
    """(lang, phrase, n) of all words and phrases of up to ``longest`` words found ``least`` times, and (lang, n) of all words."""
    coded = written(_encoded(docs.select(F.coalesce(docs[f"`{group}`"].cast("string"), F.lit("und")).alias("lang"), text_of(docs, text).alias("text"))),
                    "encoded-words")
    words = coded.select("lang", "ids", "words").mapInArrow(_count_words, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    words = written(words.where(F.col("n") >= least), "frequent-words")
    totals = coded.groupBy("lang").agg(F.sum("total").alias("n"))
    frequent, (cells, sizes) = np.zeros(CELLS, bool), _cells(words.withColumn("hash", F.xxhash64("lang", "word")), "hash")
    frequent[cells] = True
    phrases = _suffix_counts(coded, words, frequent, int(sizes.sum()), least, longest)
    return written(words.select("lang", F.array("word").alias("phrase"), "n").unionByName(phrases), "phrase-counts"), totals


def mine_phrases(docs: DataFrame, longest: int = 5, least: int = 100, share: int = 100, top: int = 2000,
                 text: str = "text", group: str = "lang") -> DataFrame:
    """(``group``, rank, phrase, a, l, r, n, score): the ``top`` phrases of each language, best first.

    A-Z are lower-cased; pieces end at ``. , ; : ! ?`` and line ends, and words are parted by spaces and
    tabs.  Phrases of 2 to ``longest`` words that stand ``a >= least`` times within pieces are scored
    1000 a n / (l r), rounded down, where l and r count the two parts of the phrase at its worst cut (of
    equal ones the first) and n counts all words.  A phrase goes if a longer one of these holds it in
    ``share`` percent of its places.  Null texts are empty, and a null language is ``und``.
    """
    counts, totals = phrase_counts(docs, longest, least, text, group)
    phrases = counts.where(F.size("phrase") > 1)
    size = F.size("phrase")
    ends = phrases.where(size > 2).select("lang", F.explode(F.array(F.slice("phrase", 1, size - 1), F.slice("phrase", F.lit(2), size - 1))).alias("phrase"), "n")
    held = ends.groupBy("lang", "phrase").agg(F.max("n").alias("within"))
    left = phrases.join(held, ["lang", "phrase"], "left").where(F.coalesce(F.col("within") * 100 < F.col("n") * share, F.lit(True)))
    cuts = left.select("lang", "phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.select("*", F.slice("phrase", F.lit(1), F.col("k")).alias("first"), F.slice("phrase", F.col("k") + 1, size).alias("rest"))
    part = lambda name, n: counts.select("lang", F.col("phrase").alias(name), F.col("n").alias(n))
    scored = (cuts.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"]).join(totals, "lang")
              .withColumn("score", _ratio(F.lit(1000), F.col("a"), F.col("n"), below=[F.col("l"), F.col("r")])))
    worst = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    rows = worst.select("lang", F.array_join("phrase", " ").alias("phrase"), "a", "cut.l", "cut.r", "n", "cut.score")
    best = top_k_per_group(rows, ["lang"], [F.col("score").desc(), F.col("a").desc(), F.col("phrase")], top, F.col("phrase"))
    return best.select(F.col("lang").alias(group), "rank", "phrase", "a", "l", "r", "n", "score")


def _ratio(*above: Column, below: list[Column]) -> Column:
    """The product of ``above`` by that of ``below``, rounded down; exact for products of up to 38 digits."""
    product = lambda factors: reduce(lambda x, y: (x * y).cast("decimal(38,0)"), [f.cast("decimal(20,0)") for f in factors])
    return F.call_function("div", product(above), product(below))
