"""Benchmark items that stand inside documents: MinHash containment search, then an exact check.

Both sides are sets of hashed five-word shingles.  An item is much shorter than the documents, so
the search looks for containment: the share of the item's shingles that a document has.  Items
are partitioned by size, and each size has its own length of sketch: the item's k smallest
hashes, with k one more than the shingles that may be missing at the threshold.  A document
that contains an item therefore has at least one hash of the item's sketch, and candidates are
found by one equality join.  Candidates are then held against the item's whole shingle set.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from poststream.llm.batches import text_of, written

WORDS, CONTAINED = 5, 0.8


def shingles(text: Column, words: int = WORDS) -> Column:
    """Hashes of the distinct shingles of ``words`` words; empty for texts with fewer.

    Words are runs of letters, marks and digits in lower case, so punctuation, case and line
    breaks make no difference.
    """
    found = F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), F.lit(0))

    def hashed(all_words: Column) -> Column:
        starts = F.slice(all_words, 1, F.greatest(F.size(all_words) - (words - 1), F.lit(0)))
        return F.transform(starts, lambda w, i: F.xxhash64(w, *(F.get(all_words, i + k) for k in range(1, words))))

    # The words are bound to a lambda's name, so that they are found once and not for each shingle.
    return F.array_distinct(F.flatten(F.transform(F.array(found), hashed)))


def contained_items(docs: DataFrame, items: DataFrame, contained: float = CONTAINED, words: int = WORDS,
                    doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id",
                    item_text: str = "text") -> DataFrame:
    """(doc_id, item_id, containment): items of which a document has ``contained`` or more of the shingles.

    Rows that share a doc_id, or null, are one document, and the same holds for items.  Null and
    empty texts, and those with fewer than ``words`` words, contain nothing and are in nothing.
    """
    sought = (items.select(F.col(f"`{item_id}`").alias("item_id"), F.explode(shingles(text_of(items, item_text), words)).alias("hash"))
                   .groupBy("item_id").agg(F.sort_array(F.collect_set("hash")).alias("hashes"))
                   .withColumn("n", F.size("hashes")))
    # The largest item of a size class (a power of two) may lack this many of its shingles.
    missing = F.floor((1 - contained) * F.pow(2, F.floor(F.log2("n")) + 1) + 1e-9).cast("int")
    sketches = sought.select("item_id", F.explode(F.slice("hashes", 1, missing + 1)).alias("hash"))

    texts = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), text_of(docs, text).alias("text"))
    hashed = texts.select("doc_id", F.explode(shingles(F.col("text"), words)).alias("hash"))
    candidates = written(hashed.join(sketches, "hash").select("doc_id", "item_id").distinct(), "containment-candidates")

    named = candidates.select(F.col("doc_id").alias("candidate")).distinct()
    near = texts.join(named, texts["doc_id"].eqNullSafe(named["candidate"]), "left_semi")
    wanted = candidates.select(F.col("doc_id").alias("candidate"), F.col("item_id").alias("candidate_item"))
    wanted = wanted.join(sought, wanted["candidate_item"].eqNullSafe(sought["item_id"])).select(
        "candidate", "item_id", "n", F.explode("hashes").alias("hash"))
    found = near.select("doc_id", F.explode(shingles(F.col("text"), words)).alias("hash")).distinct()
    shared = found.join(wanted, (found["hash"] == wanted["hash"]) & found["doc_id"].eqNullSafe(wanted["candidate"]))
    return (shared.groupBy("doc_id", "item_id", "n").count()
                  .select("doc_id", "item_id", (F.col("count") / F.col("n")).alias("containment"))
                  .where(F.col("containment") >= contained))


def without_contaminated(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", **options) -> DataFrame:
    """``docs`` without the documents that contain an item; other rows and all columns stay as they are."""
    found = contained_items(docs, items, doc_id=doc_id, **options).select(F.col("doc_id").alias("__found")).distinct()
    return docs.join(found, docs[f"`{doc_id}`"].eqNullSafe(found["__found"]), "left_anti")
