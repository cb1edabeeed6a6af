"""Fuzzy line deduplication: one line stays of each group of equal or nearly equal lines.

Equal lines are collapsed by hash.  For each distinct line, MinHash values over its character
shingles are cut into bands, and lines that agree on a band are candidates, verified by the Jaccard
similarity of their character shingles.  Links are joined into groups by a distributed union-find,
and of each group the first line in document order stays.

The few lines of a band are all held against each other.  Many are first held against the smallest and
largest, then against members of the band's largest group, so near copies cost about as many comparisons
as there are lines.  Those still in different groups are joined on their rarest shingles, which finds
every link left.

Before two lines are compared, marks of their shingle sets are: the bits in which these differ can't
outnumber the shingles that only one of the lines has, so most unlike pairs go without their texts, and
no link is lost.
"""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType

from poststream.llm.batches import free_name, text_of, with_arrow_columns, written
from poststream.operators.graph import connected_components

SIMILAR = 0.8
SHINGLE = 5
BANDS, ROWS = 18, 6
CACHED = 1 << 18  # bytes of text whose hashes stay in a processor's cache
FEW = 16  # lines of a band that are all held against each other
MARKS = 512  # bits that mark a line's set of shingles
SEEDS = np.random.default_rng(42).integers(1, 1 << 32, (BANDS * ROWS, 2), np.uint32) | np.uint32(1)
MIX = np.uint64(0x9E3779B97F4A7C15)


def char_shingles(line: Column, length: int = SHINGLE) -> Column:
    """The distinct character shingles of a line; a shorter line is its own only shingle."""
    found = F.regexp_extract_all(line, F.lit(f"(?s)(?=(.{{{length}}}))"), F.lit(1))
    return F.when(F.length(line) < length, F.array(line)).otherwise(F.array_distinct(found))


def shingle_hashes(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the character shingles of all lines, one after the other, and how many each line has.

    Shorter lines are filled up with a code that no text holds.
    """
    padded = [line.ljust(SHINGLE, "\udfff") for line in lines.to_pylist()]
    sizes = np.fromiter(map(len, padded), np.int64, len(padded))
    codes = np.frombuffer("".join(padded).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    hashes = np.zeros(len(codes) - SHINGLE + 1, np.uint64)
    for i in range(SHINGLE):
        hashes ^= codes[i:len(hashes) + i]
        hashes *= MIX
        hashes ^= hashes >> np.uint64(32)
    inside = np.ones(len(codes), bool)
    for i in range(1, SHINGLE):
        inside[np.cumsum(sizes) - i] = False
    return hashes[inside[:len(hashes)]], sizes - SHINGLE + 1


def band_hashes(lines: pa.Array) -> dict[str, pa.Array]:
    """A key for each band of every line's MinHash signature."""
    hashes, sizes = shingle_hashes(lines)
    short, starts = (hashes >> np.uint64(16)).astype(np.uint32), np.cumsum(sizes) - sizes
    keys, mixed = np.empty((len(sizes), BANDS), np.int32), np.empty_like(short)
    for band in range(BANDS):
        key = np.full(len(sizes), band + 1, np.uint64)
        for flip, factor in SEEDS[band * ROWS:(band + 1) * ROWS]:
            np.bitwise_xor(short, flip, out=mixed)
            np.multiply(mixed, factor, out=mixed)
            key = (key ^ np.minimum.reduceat(mixed, starts)) * MIX
            key ^= key >> np.uint64(32)
        keys[:, band] = key.astype(np.uint32).view(np.int32)
    offsets = pa.array(np.arange(len(sizes) + 1, dtype=np.int32) * BANDS)
    return {"bands": pa.ListArray.from_arrays(offsets, pa.array(keys.ravel()))}


def shingle_sets(lines: pa.Array) -> np.ndarray:
    """The distinct shingles of each line in order: the line's place in the upper 20 bits, a hash in the lower 44."""
    hashes, sizes = shingle_hashes(lines)
    found = np.sort(np.repeat(np.arange(len(sizes), dtype=np.uint64) << np.uint64(44), sizes) | hashes >> np.uint64(20))
    return found[np.append(True, found[1:] != found[:-1])]


def set_marks(lines: pa.Array) -> dict[str, pa.Array]:
    """The size of each line's set of shingles, and ``MARKS`` bits of which each shingle flips one."""
    found = shingle_sets(lines)
    line = (found >> np.uint64(44)).astype(np.int64)
    flips = np.bincount(line * MARKS + (found % np.uint64(MARKS)).astype(np.int64), minlength=len(lines) * MARKS)
    words = np.packbits((flips & 1).astype(np.uint8)).view(np.int64)
    offsets = pa.array(np.arange(len(lines) + 1, dtype=np.int32) * (MARKS // 64))
    return {"size": pa.array(np.bincount(line, minlength=len(lines)).astype(np.int32)),
            "marks": pa.ListArray.from_arrays(offsets, pa.array(words))}


def likeness(pairs: pa.Array) -> dict[str, pa.Array]:
    """Jaccard similarity of the character shingles of each pair's two lines."""
    both = np.sort(np.concatenate([shingle_sets(pairs.field(0)), shingle_sets(pairs.field(1))]))
    total, shared = (np.bincount((x >> np.uint64(44)).astype(np.int64), minlength=len(pairs))
                     for x in (both, both[1:][both[1:] == both[:-1]]))
    return {"likeness": pa.array(shared / (total - shared))}


def text_lines(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """(doc_id, pos, line, id) of each line with a letter or digit; id is a hash of the line."""
    lines = docs.select(docs[f"`{doc_id}`"].alias("doc_id"), F.posexplode(F.split(text_of(docs, text), "\n")).alias("pos", "line"))
    return lines.where(F.col("line").rlike(r"[\p{L}\p{N}]")).withColumn("id", F.xxhash64("line"))


def band_keys(lines: DataFrame) -> DataFrame:
    """(id, bands): a key for each band of a line's MinHash signature."""
    return with_arrow_columns(lines.select("id", "line"), F.col("line"), {"bands": ArrayType(IntegerType())}, band_hashes,
                              drop="line", most=CACHED).dropDuplicates(["id"])


def marked_lines(lines: DataFrame, ids: DataFrame) -> DataFrame:
    """(id, line, size, marks) of the distinct lines that ``ids`` names."""
    texts = lines.select("id", "line").join(ids.select("id").distinct(), "id", "left_semi").dropDuplicates(["id"])
    return written(with_arrow_columns(texts, F.col("line"), {"size": IntegerType(), "marks": ArrayType(LongType())}, set_marks,
                                      most=CACHED), "line-marks")


def can_be_similar(pairs: DataFrame, marked: DataFrame, similar: float) -> DataFrame:
    """The ``pairs`` (src, dst) whose marks differ in no more bits than sets of Jaccard ``similar`` have shingles apart."""
    marks = marked.select("id", "size", "marks")
    both = pairs.join(marks.toDF("src", "size", "marks"), "src").join(marks.toDF("dst", "other_size", "other_marks"), "dst")
    apart = F.aggregate(F.zip_with("marks", "other_marks", lambda a, b: F.bit_count(a.bitwiseXOR(b))), F.lit(0), lambda a, b: a + b)
    return both.where(apart <= (F.col("size") + F.col("other_size")) * ((1 - similar) / (1 + similar)) + 1e-6).select("src", "dst")


def links(marked: DataFrame, pairs: DataFrame, similar: float) -> DataFrame:
    """The (src, dst) among ``pairs`` of line ids whose shingle sets have Jaccard ``similar`` or more."""
    pairs = pairs.select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct()
    pairs = written(can_be_similar(pairs, marked, similar), "line-candidates")
    texts = marked.select("id", "line")
    both = pairs.join(texts.toDF("src", "left"), "src").join(texts.toDF("dst", "right"), "dst")
    compared = with_arrow_columns(both.select("src", "dst", F.struct("left", "right").alias("lines")), F.col("lines"),
                                  {"likeness": DoubleType()}, likeness, drop="lines", most=CACHED)
    return written(compared.where(F.col("likeness") >= similar).select("src", "dst"), "line-links")


def crossed(rows: DataFrame) -> DataFrame:
    """The rows (id, key, component) of keys that several components share, with each key's largest one as ``main``."""
    sizes = rows.groupBy("key", "component").count()
    main = sizes.groupBy("key").agg(F.max(F.struct("count", "component"))["component"].alias("main"), F.count("*").alias("n"))
    return rows.join(main.where("n > 1").drop("n"), "key")


def rare_pairs(lines: DataFrame, members: DataFrame, similar: float) -> DataFrame:
    """(src, dst): pairs of ``members`` (id, component) in different components that can be ``similar``.

    Sets that are share one of their rarest shingles, as many as may be missing from the other set and one more.
    """
    texts = lines.join(members, "id").groupBy("id", "component").agg(F.first("line").alias("line"))
    sets = texts.select("id", "component", char_shingles(F.col("line")).alias("shingles"))
    shingles = sets.select("id", "component", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    shingles = shingles.withColumn("key", F.xxhash64("shingle")).drop("shingle")
    ranked = shingles.join(shingles.groupBy("key").agg(F.count("*").alias("lines")), "key").withColumn(
        "rank", F.row_number().over(Window.partitionBy("id").orderBy("lines", "key")))
    rare = ranked.where(F.col("rank") <= F.col("size") - F.ceil(F.col("size") * similar - 1e-9) + 1)
    rows = written(crossed(rare.select("id", "component", "size", "key")), "line-shingles")
    a, b = rows.where("component <> main").alias("a"), rows.alias("b")
    return a.join(b, F.expr("a.key = b.key and a.component <> b.component and (b.component = b.main or a.id < b.id)")
                  & (F.least("a.size", "b.size") >= F.greatest("a.size", "b.size") * similar - 1e-9)).select(
        F.col("a.id").alias("src"), F.col("b.id").alias("dst"))


def similar_lines(lines: DataFrame, similar: float = SIMILAR) -> DataFrame:
    """(id, component) of the distinct lines that a chain of links joins to another line."""
    keys = band_keys(lines).select("id", F.posexplode("bands").alias("band", "hash")).select(
        "id", (F.shiftleft(F.col("band").cast("long"), 32) + F.col("hash")).alias("key"))
    band = Window.partitionBy("key")
    shared = written(keys.select("id", "key", F.min("id").over(band).alias("low"), F.max("id").over(band).alias("high"),
                                 F.count("*").over(band).alias("n")).where("n > 1"), "line-bands")
    few = shared.where(F.col("n") <= FEW).select("id", "key")
    pairs = few.toDF("src", "key").join(few.toDF("dst", "key"), "key").where("src < dst").select("src", "dst").unionByName(
        shared.where(F.col("n") > FEW).select(F.col("id").alias("src"), F.explode(F.array("low", "high")).alias("dst")).where("src <> dst"))
    marked = marked_lines(lines, shared)
    found = links(marked, pairs, similar)
    groups, rest, before = connected_components(None, found), shared.where(F.col("n") > FEW).select("id", "key"), None
    for turn in count():
        labelled = rest.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
        mixed = written(crossed(labelled), "line-rest")
        apart = mixed.where("component <> main").count()
        if not apart:
            return groups
        last = before is not None and apart > before / 2
        if last:
            pairs = rare_pairs(marked, mixed.select("id", "component").distinct(), similar)
        else:
            order = F.xxhash64("id", F.lit(turn))
            hubs = mixed.where("component = main").groupBy("key").agg(
                F.array(F.min_by("id", order), F.max_by("id", order)).alias("hubs"))
            pairs = mixed.where("component <> main").join(hubs, "key").select(F.col("id").alias("src"), F.explode("hubs").alias("dst"))
        found = found.unionByName(links(marked, pairs, similar))
        groups = connected_components(None, found)
        if last:
            return groups
        rest, before = mixed.select("id", "key"), apart


def removed_lines(docs: DataFrame, similar: float = SIMILAR, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, removed): the positions, from 0, of lines that repeat an earlier line or nearly do."""
    lines = text_lines(docs, doc_id, text)
    places = lines.select("id", "doc_id", "pos")
    first = F.min(F.struct("doc_id", "pos"))
    groups = places.groupBy("id").agg(first.alias("first"), F.count("*").alias("n"))
    linked = written(similar_lines(lines, similar), "line-components")
    joined = linked.join(groups, "id")
    kept = joined.groupBy("component").agg(F.min("first").alias("kept"))
    near = linked.join(kept, "component").select("id", "kept")
    keep = groups.join(near, "id", "left").where("n > 1 or kept is not null").select(
        "id", F.coalesce("kept", "first").alias("kept"))
    return (places.join(keep, "id").where(~F.struct("doc_id", "pos").eqNullSafe(F.col("kept")))
                  .groupBy("doc_id").agg(F.collect_set("pos").alias("removed")))


def dedup_lines(docs: DataFrame, similar: float = SIMILAR, doc_id: str = "doc_id", text: str = "text",
                removed: str = "n_removed") -> DataFrame:
    """``docs`` with ``text`` reduced to the lines that stay, and the number of removed lines.

    Lines without a letter or digit stay.  Every row stays too: a document made of copied lines
    keeps an empty text, and a null text becomes empty.  "First" is the smallest doc_id (null before
    any other), then the smallest position; rows that share a doc_id share their places, so a
    repeated row keeps the same lines as the row it repeats.
    """
    key, places = free_name(docs, "line_doc"), free_name(docs, "line_places")
    gone = removed_lines(docs, similar, doc_id, text).toDF(key, places)
    joined = docs.join(gone, docs[f"`{doc_id}`"].eqNullSafe(gone[key]), "left")
    left = F.filter(F.split(text_of(docs, text), "\n"), lambda x, i: ~F.array_contains(places, i))
    columns = {text: F.when(F.col(places).isNull(), text_of(docs, text)).otherwise(F.array_join(left, "\n")),
               removed: F.coalesce(F.size(places), F.lit(0))}
    return joined.withColumns(columns).drop(key, places)
