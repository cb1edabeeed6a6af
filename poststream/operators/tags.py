"""Tag reports over current posts: frequencies, top tags, pairs, rules and communities."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from poststream.functions.text import normalize_tags
from poststream.functions.timecols import utc_date
from poststream.operators.graph import connected_components
from poststream.operators.topk import top_k_per_group


def post_tags(current: DataFrame) -> DataFrame:
    """(unique_id, category, tags, n_tags): the tidy tag set of each current post."""
    tags = normalize_tags(F.col("tag_list"))
    return current.select("unique_id", "category", tags.alias("tags")).withColumn(
        "n_tags", F.when(F.col("tags").isNotNull(), F.size("tags")))


def tag_frequency(tagged: DataFrame) -> DataFrame:
    """Posts carrying each tag (tags are distinct within a post)."""
    return tagged.select(F.explode("tags").alias("tag")).groupBy("tag").agg(F.count(F.lit(1)).alias("posts"))


def top_tags_per_category(tagged: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` tags carried by most posts of each category; ties by tag."""
    counts = (tagged.select("category", F.explode("tags").alias("tag"))
              .groupBy("category", "tag").agg(F.count(F.lit(1)).alias("posts")))
    top = top_k_per_group(counts, ["category"], [F.col("posts").desc(), F.col("tag")], k, F.col("tag"))
    return top.select("category", "rank", "tag", "posts")


def tag_pair_counts(tagged: DataFrame) -> DataFrame:
    """Posts carrying both tags, per unordered pair of co-occurring tags.

    A post's pairs are made one by one, by its first tag and then the later ones,
    so a post with very many tags needs no more memory than its tag list.
    """
    first = tagged.select(F.array_sort("tags").alias("tags")).select("tags", F.posexplode("tags").alias("pos", "tag_a"))
    later = F.slice("tags", F.col("pos") + 2, F.size("tags"))
    return (first.select("tag_a", F.explode(later).alias("tag_b"))
            .groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("posts")))


def tag_association_rules(tagged: DataFrame, min_support: float = 0.01,
                          min_confidence: float = 0.2) -> DataFrame:
    """Rules a -> b with support, confidence and lift over current posts.

    A pair can only reach ``min_support`` if both tags do, so each post's tags
    are first cut to the frequent ones (Apriori pruning).  The frequent-tag set
    is broadcast: each frequent tag covers at least ``min_support`` of the posts,
    so the set has at most (tag occurrences) / (min_support * posts) entries.
    """
    n_posts = tagged.select(F.count(F.lit(1))).scalar()
    frequent = tag_frequency(tagged).where(F.col("posts") >= F.lit(min_support) * n_posts)
    exploded = tagged.select("unique_id", F.explode("tags").alias("tag"))
    kept = (exploded.join(F.broadcast(frequent.select("tag")), "tag")
            .groupBy("unique_id").agg(F.collect_set("tag").alias("tags")))
    pairs = tag_pair_counts(kept).withColumnRenamed("posts", "both")
    directed = pairs.select(F.col("tag_a").alias("antecedent"), F.col("tag_b").alias("consequent"), "both") \
        .unionByName(pairs.select(F.col("tag_b").alias("antecedent"), F.col("tag_a").alias("consequent"), "both"))
    fa = F.broadcast(frequent.select(F.col("tag").alias("antecedent"), F.col("posts").alias("n_a")))
    fb = F.broadcast(frequent.select(F.col("tag").alias("consequent"), F.col("posts").alias("n_b")))
    r = directed.join(fa, "antecedent").join(fb, "consequent")
    support = F.col("both") / n_posts
    confidence = F.col("both") / F.col("n_a")
    lift = confidence / (F.col("n_b") / n_posts)
    return (r.select("antecedent", "consequent", support.alias("support"), confidence.alias("confidence"),
                     lift.alias("lift"))
            .where((F.col("support") >= min_support) & (F.col("confidence") >= min_confidence)))


def tag_cooccurrence_components(tagged: DataFrame, min_posts: int = 3) -> DataFrame:
    """Communities of tags linked when at least ``min_posts`` posts carry both."""
    vertices = tagged.select(F.explode("tags").alias("id")).distinct()
    edges = (tag_pair_counts(tagged).where(F.col("posts") >= min_posts)
             .select(F.col("tag_a").alias("src"), F.col("tag_b").alias("dst")))
    comp = connected_components(vertices, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select(F.col("id").alias("tag"), "component", "size")


def tag_trend_daily(cleaned: DataFrame) -> DataFrame:
    """Messages per UTC day carrying each normalized tag, against the same day a week before.

    Counts come from one partial aggregate over (day, tag); the week-earlier
    value is a join of that small aggregate with itself shifted by seven days.
    """
    daily = (cleaned.select(utc_date(F.col("timestamp")).alias("day"),
                            F.explode(normalize_tags(F.col("tag_list"))).alias("tag"))
             .groupBy("day", "tag").agg(F.count(F.lit(1)).alias("messages")))
    before = daily.select(F.date_add("day", 7).alias("day"), "tag", F.col("messages").alias("week_before"))
    return (daily.join(before, ["day", "tag"], "left")
            .select("day", "tag", "messages", F.coalesce("week_before", F.lit(0)).alias("week_before"),
                    (F.col("messages") - F.coalesce("week_before", F.lit(0))).alias("change")))


def tag_suggestions(tagged: DataFrame, rules: DataFrame, k: int = 5) -> DataFrame:
    """Up to ``k`` further tags for each post, by the most confident rule from a tag it has.

    Rules are looked up by antecedent.  There are at most as many as pairs of frequent tags, so a post
    has a bounded number of candidates.  Equal scores rank by tag.
    """
    has = tagged.select("unique_id", "tags", F.explode("tags").alias("antecedent"))
    candidates = (has.join(rules.select("antecedent", "consequent", "confidence"), "antecedent")
                  .where(~F.array_contains("tags", F.col("consequent")))
                  .groupBy("unique_id", F.col("consequent").alias("tag")).agg(F.max("confidence").alias("score")))
    best = Window.partitionBy("unique_id").orderBy(F.col("score").desc(), "tag")
    return (candidates.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("unique_id", "rank", "tag", "score"))


def tag_audience_lift(current: DataFrame) -> DataFrame:
    """Per tag, the posts with a follower count that carry it, and how many are above their category's median.

    The exact median comes from the counts of different values, so a large category is reduced
    before it meets in one task.  Posts without a category are one group.
    """
    posts = current.where(F.col("follower_count").isNotNull()).select(
        F.struct("category").alias("group"), F.col("follower_count").alias("followers"), normalize_tags(F.col("tag_list")).alias("tags"))
    values = posts.groupBy("group", "followers").agg(F.count(F.lit(1)).alias("n"))
    within = Window.partitionBy("group")
    ranked = values.withColumns({"upto": F.sum("n").over(within.orderBy("followers")), "of": F.sum("n").over(within)})
    middle = lambda place: F.min(F.when(F.col("upto") >= place, F.col("followers"))).cast("decimal(20,0)")
    medians = ranked.groupBy("group").agg((middle(F.floor((F.col("of") + 1) / 2)) + middle(F.floor(F.col("of") / 2) + 1)).alias("twice"))
    above = F.col("followers").cast("decimal(20,0)") * 2 > F.col("twice")
    return (posts.join(medians, "group").select(F.explode("tags").alias("tag"), above.alias("is_above"))
            .groupBy("tag").agg(F.count(F.lit(1)).alias("posts"), F.count_if("is_above").alias("above"))
            .withColumn("share_above", F.col("above") / F.col("posts")))
