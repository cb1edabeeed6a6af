"""Audience of each category over time, from the follower counts that messages carry."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from poststream.functions.timecols import utc_date
from poststream.operators.keyed import MESSAGE_ORDER, has_key


def category_audience_daily(cleaned: DataFrame) -> DataFrame:
    """Posts, new posts and total followers per category at the end of each UTC day.

    A post counts every day from its first message on, under its latest category and with its latest
    readable follower count.  It is not repeated for every day: a day on which it has messages gives
    what leaves its old category and what joins its new one, and these changes are summed over days.
    So the work follows the messages, and only days and categories are filled in.
    """
    order = F.struct(*MESSAGE_ORDER)
    # Messages without a post id are left out after the aggregate, so that payloads are parsed once.
    last = (cleaned.groupBy("unique_id", utc_date(F.col("timestamp")).alias("day"))
            .agg(F.max_by("category", order).alias("category"),
                 F.max_by("follower_count", F.when(F.col("follower_count").isNotNull(), order)).alias("followers"))
            .where(has_key()))
    days = Window.partitionBy("unique_id").orderBy("day")
    known = F.last("followers", ignorenulls=True).over(days)
    state = last.select("unique_id", "day", "category", F.coalesce(known, F.lit(0)).cast("decimal(38,0)").alias("followers"))
    before = state.withColumn("before", F.lag(F.struct("category", "followers")).over(days))
    is_new = F.col("before").isNull()
    joins = F.struct("category", F.lit(1).alias("posts"), is_new.cast("int").alias("new_posts"), "followers")
    leaves = F.struct(F.col("before.category").alias("category"), F.lit(-1).alias("posts"), F.lit(0).alias("new_posts"),
                      (-F.col("before.followers")).cast("decimal(38,0)").alias("followers"))
    changes = (before.select("day", F.inline(F.when(is_new, F.array(joins)).otherwise(F.array(joins, leaves))))
               .groupBy("category", "day").agg(*(F.sum(c).alias(c) for c in ("posts", "new_posts", "followers"))))
    so_far = Window.partitionBy("category").orderBy("day")
    totals = changes.select("category", "day", "new_posts", F.sum("posts").over(so_far).alias("posts"),
                            F.sum("followers").over(so_far).cast("decimal(38,0)").alias("followers"),
                            F.lead("day").over(so_far).alias("next_day"))
    until = F.coalesce(F.date_sub("next_day", 1), changes.select(F.max("day")).scalar())
    filled = totals.select("*", F.explode(F.sequence("day", until)).alias("on"))
    return filled.where("posts > 0").select(
        F.col("on").alias("day"), "category", F.col("posts").cast("bigint").alias("posts"),
        F.when(F.col("on") == F.col("day"), F.col("new_posts")).otherwise(0).cast("bigint").alias("new_posts"), "followers")
