"""Reproducible samples: Bernoulli by record identity, and seeded draws with replacement."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from poststream.operators.sequence import bucket_starts

_SCALE = 1_000_000
# Positions are matched with buckets by stretches of this many.
_STRETCH = 1 << 16


def bernoulli_sample(df: DataFrame, identity: Sequence[str], fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    The decision hashes the seed with the row's identity columns, so it does not
    depend on content, file splits or task order: the same seed and input keep
    the same rows on any cluster.
    """
    h = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in identity]), F.lit(_SCALE))
    return df.where(h < F.lit(int(round(fraction * _SCALE))))


def md5_draws(spark: SparkSession, n: int, seed: int) -> DataFrame:
    """(draw, h): h is the first 8 hex digits of md5('<seed>:<draw>') as an unsigned integer."""
    d = spark.range(n).withColumnRenamed("id", "draw")
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col("draw").cast("string")))
    return d.withColumn("h", F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint"))


def rows_at_positions(df: DataFrame, draws: DataFrame, order: Sequence[str],
                      order_bucket: Sequence[Column]) -> DataFrame:
    """Join each draw's ``pos`` (0-based position in ``order``) to the row at that position.

    Positions come from per-bucket counts (``order_bucket`` follows ``order``),
    so only buckets that hold a drawn position are sorted.  A draw meets only the
    buckets that reach into its own stretch of positions; the draws are a
    parameter-sized table and are broadcast.
    """
    names = [f"_b{i}" for i in range(len(order_bucket))]
    tagged = df.select("*", *[c.alias(n) for c, n in zip(order_bucket, names)])
    starts = bucket_starts(tagged, [F.col(n) for n in names])
    stretch = lambda pos: F.floor(pos / F.lit(_STRETCH))
    end = F.col("start") + F.col("n")
    spans = starts.withColumn("_stretch", F.explode(F.sequence(stretch(F.col("start")), stretch(end - 1))))
    located = (spans.join(F.broadcast(draws.withColumn("_stretch", stretch(F.col("pos")))), "_stretch")
               .where((F.col("pos") >= F.col("start")) & (F.col("pos") < end))
               .select("draw", "pos", "start", *names))
    wanted = located.select(*names).distinct()
    w = Window.partitionBy(*names).orderBy(*order)
    ranked = (tagged.join(F.broadcast(wanted), names, "left_semi")
              .withColumn("_rank", F.row_number().over(w) - 1))
    out = ranked.join(F.broadcast(located), names).where(F.col("_rank") == F.col("pos") - F.col("start"))
    return out.drop(*names, "_rank", "start")


def sample_with_replacement(spark: SparkSession, df: DataFrame, order: Sequence[str],
                            order_bucket: Sequence[Column], n: int = 1000, seed: int = 100) -> DataFrame:
    """``n`` seeded draws with replacement: draw d takes the row at position md5-hash(d) mod count."""
    total = df.select(F.count(F.lit(1))).scalar()
    pos = F.when(total > 0, F.pmod(F.col("h"), F.when(total > 0, total)))
    draws = md5_draws(spark, n, seed).withColumn("pos", pos).drop("h")
    return rows_at_positions(df, draws, order, order_bucket)
