"""Near-duplicate posts: exact Jaccard similarity join on parts of word sets.

Two word sets of similar size with Jaccard similarity at least t differ in few words.
Dealt by hash into one part more than that, they have a part in common, whole.
So candidate pairs come from joining posts on their parts, which hold several words
each and are therefore rarely equal by chance, and every candidate is then verified
exactly: no qualifying pair is missed and none is invented.  Posts with identical word
sets are collapsed to one representative first, linked to it by star edges,
so reposted copies never produce pairs among themselves.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, functions as F

from poststream.functions.text import word_set
from poststream.operators.graph import connected_components


def set_parts(sets: DataFrame, threshold: float) -> DataFrame:
    """(rep, len, part): hashes of parts of the word sets (rep, words); sets with Jaccard ``threshold`` or more share one.

    Sizes are cut into levels a little wider than 1 / threshold, so similar sets are in the same or neighbouring
    levels.  Each set is dealt for its own level and the one below, into as many parts as sets there need.
    """
    width = math.log(1.001 / threshold)
    own = F.floor(F.log(F.size("words")) / width)
    levels = sets.select("rep", F.size("words").alias("len"), F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
                         F.explode(F.array(own - 1, own)).alias("level"))
    most = F.exp((F.col("level") + 1) * width) * ((1 - threshold) / threshold)
    dealt = levels.withColumn("parts", F.floor(most + 1e-6) + 1).select("rep", "len", "level", F.explode(F.concat(
        F.transform("hashes", lambda h: F.struct(F.pmod(h, "parts").alias("n"), h.alias("hash"))),
        F.transform(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), lambda n: F.struct(n.alias("n"), F.lit(0).cast("long").alias("hash"))),
    )).alias("word"))
    parts = dealt.groupBy("rep", "len", "level", "word.n").agg(F.bit_xor("word.hash").alias("hash"))
    return parts.select("rep", "len", F.xxhash64("level", "n", "hash").alias("part"))


def near_duplicate_clusters(current: DataFrame, threshold: float = 0.9, min_words: int = 5) -> DataFrame:
    """(unique_id, cluster, size) for posts in near-duplicate clusters of two or more."""
    words = word_set(F.col("title"), F.col("description"))
    posts = (current.select("unique_id", words.alias("words"))
             .where(F.size("words") >= min_words)
             .withColumn("set_key", F.sha2(F.array_join(F.array_sort("words"), " "), 256)))
    # One representative (smallest id) per identical word set.
    reps = posts.groupBy("set_key").agg(F.min("unique_id").alias("rep"), F.first("words").alias("words"))
    star = (posts.join(reps.select("set_key", "rep"), "set_key")
            .where(F.col("unique_id") != F.col("rep"))
            .select(F.col("unique_id").alias("src"), F.col("rep").alias("dst")))

    parts = set_parts(reps, threshold)
    a = parts.alias("a")
    b = parts.alias("b")
    cand = (a.join(b, (F.col("a.part") == F.col("b.part")) & (F.col("a.rep") < F.col("b.rep"))
                   & (F.col("b.len") >= F.col("a.len") * F.lit(threshold) - F.lit(1e-9))
                   & (F.col("a.len") >= F.col("b.len") * F.lit(threshold) - F.lit(1e-9)))
            .select(F.col("a.rep").alias("src"), F.col("b.rep").alias("dst")).distinct())
    ws = reps.select("rep", "words")
    verified = (cand.join(ws.withColumnRenamed("rep", "src").withColumnRenamed("words", "ws"), "src")
                .join(ws.withColumnRenamed("rep", "dst").withColumnRenamed("words", "wd"), "dst")
                .where(F.size(F.array_intersect("ws", "wd")) / F.size(F.array_union("ws", "wd"))
                       >= F.lit(threshold))
                .select("src", "dst"))
    comp = connected_components(None, verified.unionByName(star))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return (comp.join(sizes, "component").where(F.col("size") >= 2)
            .select(F.col("id").alias("unique_id"), F.col("component").alias("cluster"), "size"))
