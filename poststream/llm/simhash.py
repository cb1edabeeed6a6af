"""Near-duplicate documents by 64-bit SimHash, linked through BK-trees.

Distinct fingerprints are dealt into shards: for a radius of r bits, the bits are cut into r + 1
blocks, and two fingerprints within the radius agree on one block at least.  A shard holds the
fingerprints that agree on a block; where it has more than ``SHARD`` of them, its remaining bits
are cut again, until every shard is small (so many fingerprints share at most 64 - log2(SHARD)
bits).  Each shard becomes one BK-tree, in which children are keyed by their Hamming distance to
the parent and a search follows only the edges within the radius.  The trees go with their shards
to the tasks, not through the driver, since together they grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import LongType, StructField, StructType

from poststream.llm.batches import text_of, with_arrow_columns, written
from poststream.operators.graph import connected_components

SHARD = 1024


def fingerprint(text: bytes, shingle: int, seed: int) -> int:
    """The SimHash of UTF-8 ``text`` as a signed 64-bit integer; 0 if it has no words."""
    words = text.lower().split()  # bytes: only A-Z change, only ASCII white space parts words
    if not words:
        return 0
    grams = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.array([xxhash.xxh64_intdigest(g, seed) for g in grams], ">u8")
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start:start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def simhash(docs: DataFrame, shingle: int = 3, seed: int = 42, text: str = "text",
            out: str = "fingerprint") -> DataFrame:
    """``docs`` with the long column ``out``: the SimHash of the whole text.

    A-Z are lower-cased; words are parted by ASCII white space; shingles of ``shingle`` words,
    repeats included, are hashed with XXH64.  A bit is 1 if it is set in over half of the hashes.
    A text with fewer words is one shingle; null, empty and blank texts have fingerprint 0.
    """
    def compute(column: pa.Array) -> dict[str, pa.Array]:
        texts = column.cast(pa.binary()).to_pylist()
        return {out: pa.array([fingerprint(t, shingle, seed) for t in texts], pa.int64())}

    return with_arrow_columns(docs, text_of(docs, text), {out: LongType()}, compute)


class Tree:
    """A BK-tree over integers; ``add`` returns the earlier members within the radius."""

    def __init__(self, radius: int):
        self.radius = radius
        self.root: tuple[int, dict] | None = None

    def add(self, value: int) -> list[int]:
        if self.root is None:
            self.root = (value, {})
            return []
        near, stack = [], [self.root]
        while stack:
            member, children = stack.pop()
            d = (member ^ value).bit_count()
            if d <= self.radius:
                near.append(member)
            for edge in range(max(1, d - self.radius), d + self.radius + 1):
                if edge in children:
                    stack.append(children[edge])
        member, children = self.root
        while (d := (member ^ value).bit_count()) in children:
            member, children = children[d]
        children[d] = (value, {})
        return near


def links(values: list[int], radius: int) -> Iterator[tuple[int, int]]:
    """Links that join all of ``values`` reachable from each other in steps within ``radius``."""
    mask = (1 << 64) - 1
    tree, parent = Tree(radius), {}

    def find(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    for signed in values:
        parent[signed & mask] = signed & mask
        for other in tree.add(signed & mask):
            a, b = find(signed & mask), find(other)
            parent[max(a, b)] = min(a, b)
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    return ((signed(x), signed(find(x))) for x in parent if parent[x] != x)


def mask_of(bits: tuple[int, ...]) -> int:
    """The signed 64-bit integer with these bits set."""
    return sum(1 << b for b in bits) - ((1 << 64) if 63 in bits else 0)


def finer(bits: tuple[int, ...], parts: int) -> list[tuple[int, ...]]:
    """``bits`` with each of ``parts`` blocks of the other bits added in turn."""
    free = [b for b in range(64) if b not in bits]
    return [(*bits, *free[len(free) * i // parts:len(free) * (i + 1) // parts]) for i in range(parts)]


def near_links(fingerprints: DataFrame, radius: int = 2) -> DataFrame:
    """(src, dst) links between distinct fingerprints that join all within ``radius`` bits, directly or in steps.

    ``fingerprints`` has the distinct values in the long column ``fingerprint``.
    """
    shard, found, kinds = ["mask", "value"], None, [()]
    rows = fingerprints.select("fingerprint", F.lit(0).cast("long").alias("mask"))
    while True:
        split = {kind: finer(kind, radius + 1) for kind in kinds}
        masks = F.create_map(*(x for kind, new in split.items() for x in (
            F.lit(mask_of(kind)).cast("long"), F.array(*(F.lit(mask_of(m)).cast("long") for m in new)))))
        rows = rows.select("fingerprint", F.explode(masks[F.col("mask")]).alias("mask"))
        rows = rows.withColumn("value", F.col("fingerprint").bitwiseAND(F.col("mask")))
        sizes = written(rows.groupBy(shard).count().where("count > 1"), "simhash-shards")
        small = rows.join(sizes.where(F.col("count") <= SHARD), shard, "left_semi")
        trees = small.groupBy(shard).agg(F.collect_set("fingerprint").alias("members")).select("members")
        made = trees.mapInArrow(lambda batches: _tree_links(batches, radius), LINK)
        found = made if found is None else found.unionByName(made)
        large = sizes.where(F.col("count") > SHARD)
        if large.isEmpty():
            return found
        rows = rows.join(large, shard, "left_semi").select("fingerprint", "mask")
        kinds = [kind for new in split.values() for kind in new]


LINK = StructType([StructField("src", LongType()), StructField("dst", LongType())])


def _tree_links(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = [pair for members in batch.column(0).to_pylist() for pair in links(members, radius)]
        src, dst = zip(*pairs) if pairs else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(src, pa.int64()), pa.array(dst, pa.int64())], names=["src", "dst"])


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2, seed: int = 42,
                    doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(``doc_id``, fingerprint, component_id) of every row of ``docs``.

    Documents whose fingerprints differ in ``radius`` bits or fewer are linked, and component_id is
    the smallest id reachable over links, a document's own included.  Equal fingerprints are one
    vertex, so copies are never paired with each other.  Repeated rows stay; null ids count as
    larger than any id, so a component has id null only if all of its ids are null.
    """
    prints = written(simhash(docs.select(F.col(f"`{doc_id}`").alias("doc_id"), text_of(docs, text).alias("text")),
                             shingle, seed).select("doc_id", "fingerprint"), "simhash-fingerprints")
    firsts = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    labels = connected_components(None, near_links(firsts.select("fingerprint"), radius), "fingerprint")
    linked = labels.join(firsts, "fingerprint")
    smallest = linked.groupBy("component").agg(F.min("first").alias("component_id"))
    linked = labels.join(smallest, "component").select("fingerprint", "component_id")
    alone = firsts.join(linked, "fingerprint", "left").select(
        "fingerprint", F.coalesce("component_id", "first").alias("component_id"))
    return prints.join(alone, "fingerprint").select(F.col("doc_id").alias(doc_id), "fingerprint", "component_id")


def one_of_each(docs: DataFrame, shingle: int = 3, radius: int = 2, seed: int = 42,
                doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each component of near duplicates: that with the smallest id.

    Of rows that share this id, and of rows with null ids, one stays for each distinct text.
    """
    found = near_duplicates(docs, shingle, radius, seed, doc_id, text)
    gone = found.where(~F.col(doc_id).eqNullSafe(F.col("component_id"))).select(F.col(doc_id).alias("gone")).distinct()
    kept = docs.join(gone, docs[f"`{doc_id}`"].eqNullSafe(gone["gone"]), "left_anti")
    repeated = written(found.groupBy(doc_id).count().where("count > 1").select(F.col(doc_id).alias("again")), "repeated-ids")
    if repeated.isEmpty():
        return kept
    again = kept[f"`{doc_id}`"].eqNullSafe(repeated["again"])
    once = kept.join(repeated, again, "left_semi").dropDuplicates([doc_id, text])
    return kept.join(repeated, again, "left_anti").unionByName(once)
