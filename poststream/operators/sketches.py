"""Approximate reports with stated error bounds, computed in one pass with bounded state."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from poststream.functions.timecols import utc_hour


def _distinct(column: str) -> Column:
    """Distinct values by an HLL sketch with 2^14 registers: exact for small groups, within 5% for large ones.

    A character goes before each text, since the sketch ignores empty ones.
    """
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("."), column), F.lit(14))), F.lit(0)).cast("bigint")


def approx_distinct_posts_hourly(parsed: DataFrame) -> DataFrame:
    """Exact messages and an estimate of distinct post ids per UTC hour."""
    return (parsed.groupBy(utc_hour(F.col("timestamp")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 _distinct("unique_id").alias("approx_posts")))


def approx_follower_percentiles(current: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate 50/90/99th percentile follower counts per category.

    ``percentile_approx`` keeps a mergeable quantile summary whose rank error is
    at most n / ``accuracy`` and always returns a value of the group.
    """
    p = F.percentile_approx("follower_count", [0.5, 0.9, 0.99], accuracy)
    return (current.where(F.col("follower_count").isNotNull())
            .groupBy("category").agg(F.count(F.lit(1)).alias("n"), p.alias("_p"))
            .select("category", "n", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p90"),
                    F.col("_p")[2].alias("p99")))


def approx_heavy_hitters(parsed: DataFrame, share: float = 0.01, tracked: int = 10_000) -> DataFrame:
    """Post ids carrying at least ``share`` of all messages, with estimated counts, in one pass.

    A mergeable frequent-items sketch tracks up to ``tracked`` ids per task; its counts are off by
    at most 3.5 / ``tracked`` of all messages.  Ids are reported from three quarters of ``share`` on, so
    no id above it is missed and none below half of it appears.
    """
    top = F.expr(f"approx_top_k(unique_id, {int(2 / share)}, {tracked})")
    seen = parsed.agg(F.count(F.lit(1)).alias("total"), top.alias("top"))
    found = seen.select("total", F.inline("top"))
    return found.where(F.col("item").isNotNull() & (F.col("count") >= F.lit(0.75 * share) * F.col("total"))).select(
        F.col("item").alias("unique_id"), F.col("count").alias("est_messages"))


def approx_distinct_tags_per_category(tagged: DataFrame) -> DataFrame:
    """Exact current posts and an estimate of distinct tags per category, in one aggregate."""
    e = tagged.select("category", F.posexplode_outer("tags").alias("pos", "tag"))
    return (e.groupBy("category")
            .agg(F.count_if(F.col("pos").isNull() | (F.col("pos") == 0)).cast("bigint").alias("posts"),
                 _distinct("tag").alias("approx_tags")))
