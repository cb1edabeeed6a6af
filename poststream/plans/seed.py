"""Queries over the source table of raw posts: scans, paging, sampling and replay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from poststream.functions.payload import encode_post
from poststream.operators.sampling import sample_with_replacement
from poststream.schema import RAW_FIELDS, SEED_POST
from poststream.session import new_work_dir
from poststream.sinks.topic import publish
from poststream.sources.posts import range_predicates, read_seed_posts, scan_in_ranges

SEED_BLOCK = 1 << 16


def seed_table_scan(spark: SparkSession, root: str, num_ranges: int = 8) -> DataFrame:
    """The whole source table, read as one scan per range of ``index`` with a declared schema.

    The bounds only shape the ranges; open first and last ranges make the row
    set independent of them.  Spark splits the files of each range further, so
    the number of ranges needn't grow with the cluster.
    """
    df = read_seed_posts(spark, root)
    bounds = df.select(F.min("index"), F.max("index")).first()
    lo, hi = (bounds[0] or 0), (bounds[1] or 0)
    return scan_in_ranges(df, range_predicates("index", int(lo), int(hi), num_ranges)).select(*SEED_POST.fieldNames())


def offset_limit_page(spark: SparkSession, root: str, page_offset: int = 10, page_size: int = 10) -> DataFrame:
    """Rows ``page_offset`` .. ``page_offset + page_size - 1`` in ``index`` order, with their position.

    Planned as a bounded top-(offset + size) per task, then one small sort.
    """
    page = read_seed_posts(spark, root).orderBy("index").offset(page_offset).limit(page_size)
    w = Window.orderBy("index")
    return page.select((F.row_number().over(w) - 1 + page_offset).cast("bigint").alias("position"),
                       *SEED_POST.fieldNames())


def seed_duplicate_ids(spark: SparkSession, root: str) -> DataFrame:
    """Post ids on two or more source rows, their indexes, and whether the rows disagree."""
    df = read_seed_posts(spark, root)
    others = F.struct(*[c for c in SEED_POST.fieldNames() if c not in ("index",)])
    g = df.groupBy("unique_id").agg(F.count(F.lit(1)).alias("rows"),
                                   F.sort_array(F.collect_list("index")).alias("indexes"),
                                   F.count_distinct(others).alias("_variants"))
    return g.where(F.col("rows") >= 2).select("unique_id", "rows", "indexes",
                                              (F.col("_variants") > 1).alias("differing"))


def _message(df: DataFrame) -> F.Column:
    return encode_post(*[F.col(f) for f in RAW_FIELDS])


def encode_posts_json(spark: SparkSession, root: str) -> DataFrame:
    """Each source row as the ASCII JSON message the topic carries."""
    df = read_seed_posts(spark, root)
    return df.select("index", _message(df).alias("message"))


def seed_replay_to_topic(spark: SparkSession, root: str, n: int = 1000, seed: int = 100,
                         topic_path: str | None = None, topic: str | None = None,
                         options: dict[str, str] | None = None) -> DataFrame:
    """Seeded draws with replacement from the source table, each published as one keyless message."""
    df = read_seed_posts(spark, root)
    block = F.floor(F.col("index") / F.lit(SEED_BLOCK))
    drawn = sample_with_replacement(spark, df, ["index"], [block], n, seed)
    out = drawn.select("draw", "index", _message(drawn).alias("message"))
    if topic is None:
        topic_path = topic_path or new_work_dir(spark, "seed_replay_to_topic") + "/topic"
    publish(out, topic=topic, path=topic_path, options=options)
    return out
