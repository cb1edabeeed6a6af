"""Queries over the message log (batch): parsing, cleaning, monitoring and post reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from poststream.functions.counts import parse_abbreviated_count
from poststream.functions.text import image_host, null_sentinel, split_tags, strip_save_prefix
from poststream.operators import audience, audit, clean, delivery, history, keyed, monitor, sketches, tags
from poststream.operators.sampling import bernoulli_sample, sample_with_replacement as draw_with_replacement
from poststream.operators.topk import top_k_per_group
from poststream.schema import SENTINELS
from poststream.session import new_work_dir
from poststream.sinks.tables import write_snapshot
from poststream.sinks.topic import publish_keyed
from poststream.sources.topic import read_topic

def _parsed(spark: SparkSession, root: str) -> DataFrame:
    return clean.parse_messages(read_topic(spark, root))


def _cleaned(spark: SparkSession, root: str) -> DataFrame:
    return clean.clean_posts(_parsed(spark, root)).drop("is_corrupt")


def _flagged(spark: SparkSession, root: str) -> DataFrame:
    return clean.flag_errors(_cleaned(spark, root))


def current_posts(spark: SparkSession, root: str) -> DataFrame:
    """Newest cleaned message per post id."""
    return keyed.current_posts(_cleaned(spark, root))


def _tagged(spark: SparkSession, root: str) -> DataFrame:
    return tags.post_tags(current_posts(spark, root))


def decode_messages(spark: SparkSession, root: str) -> DataFrame:
    """Payload text (UTF-8, untrimmed; NULL stays NULL) and record time of every topic record."""
    return clean.decode_messages(read_topic(spark, root))


def parse_message_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Every message parsed against the raw post schema, with a corruption flag."""
    return _parsed(spark, root)


def clean_posts(spark: SparkSession, root: str) -> DataFrame:
    """Every parsed message with the cleaning rules applied; no row dropped."""
    return _cleaned(spark, root)


def null_sentinel_values(spark: SparkSession, root: str) -> DataFrame:
    """The four placeholder texts turned into NULL, each in its own column only."""
    p = _parsed(spark, root)
    return p.select("partition", "offset",
                    *[null_sentinel(F.col(c), SENTINELS[c]).alias(c)
                      for c in ("title", "description", "image_src", "follower_count")])


def parse_follower_counts(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct follower-count text, its number, and how many messages carry it.

    The rule runs once per distinct text, after the aggregate.
    """
    g = _parsed(spark, root).groupBy(F.col("follower_count").alias("raw")).agg(F.count(F.lit(1)).alias("messages"))
    value = parse_abbreviated_count(null_sentinel(F.col("raw"), SENTINELS["follower_count"]))
    return g.select("raw", value.alias("follower_count"), "messages")


def split_tag_lists(spark: SparkSession, root: str) -> DataFrame:
    """Each message's tag text split at every comma, with the item count."""
    t = split_tags(F.col("tag_list"))
    return _parsed(spark, root).select("partition", "offset", t.alias("tags"),
                                       F.when(t.isNotNull(), F.size(t)).alias("n_tags"))


def strip_save_location(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct storage note, its plain path, and how many messages carry it."""
    g = _parsed(spark, root).groupBy(F.col("save_location").alias("raw")).agg(F.count(F.lit(1)).alias("messages"))
    return g.select("raw", strip_save_prefix(F.col("raw")).alias("path"), "messages")


def flag_error_posts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each message's cleaned follower count is missing or unreadable."""
    return _flagged(spark, root).select("partition", "offset", "is_error")


def error_window_counts(spark: SparkSession, root: str) -> DataFrame:
    """Good and error messages per two-minute window sliding by one minute."""
    return monitor.error_window_counts(_flagged(spark, root))


def running_error_total(spark: SparkSession, root: str) -> DataFrame:
    """Error messages per UTC day and the cumulative total up to each day."""
    return monitor.running_error_total(_flagged(spark, root))


def latest_per_key(spark: SparkSession, root: str) -> DataFrame:
    """The newest cleaned message per post id, by (timestamp, partition, offset)."""
    return current_posts(spark, root)


def category_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """Messages, distinct posts and errors per UTC day and category."""
    return monitor.category_daily_counts(_flagged(spark, root))


def error_rate_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Follower-count error rate per category over all messages."""
    return monitor.error_rate_by_category(_flagged(spark, root))


def media_type_daily_mix(spark: SparkSession, root: str) -> DataFrame:
    """Each day's share of messages per media type."""
    return monitor.media_type_daily_mix(_parsed(spark, root))


def hourly_throughput(spark: SparkSession, root: str) -> DataFrame:
    """Messages, payload bytes, distinct posts and active partitions per UTC hour."""
    topic = read_topic(spark, root)
    p = clean.parse_messages(topic.withColumn("payload_bytes", F.octet_length("value")),
                             keep=["partition", "offset", "timestamp", "payload_bytes"])
    return monitor.hourly_throughput(p)


def daily_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Corrupt payloads and cleaned nulls per UTC day."""
    topic = read_topic(spark, root)
    empty = F.col("value").isNull() | (F.octet_length("value") == 0)
    p = clean.parse_messages(topic.withColumn("payload_empty", empty),
                             keep=["partition", "offset", "timestamp", "payload_empty"])
    return monitor.daily_quality_report(clean.clean_posts(p))


def corrupt_payload_quarantine(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Write the messages that cannot become a post, with a reason, apart from the clean data."""
    out_path = out_path or new_work_dir(spark, "corrupt_payload_quarantine") + "/quarantine"
    write_snapshot(audit.corrupt_reasons(read_topic(spark, root)), out_path)
    return spark.read.parquet(out_path)


def hot_key_report(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` post ids with most messages and their share of all traffic.

    Counting is a partial aggregate (a hot id is pre-counted per task); the
    top-k is a bounded TakeOrderedAndProject; the total is a scalar subquery.
    """
    p = _parsed(spark, root)
    total = p.select(F.count(F.lit(1))).scalar()
    counts = p.groupBy("unique_id").agg(F.count(F.lit(1)).alias("messages"))
    # The NULL id is dropped after the bounded top-(k+1), where no filter reaches the parse.
    top = (counts.orderBy(F.col("messages").desc(), F.col("unique_id")).limit(k + 1)
           .where(F.col("unique_id").isNotNull()).orderBy(F.col("messages").desc(), F.col("unique_id")).limit(k))
    w = Window.orderBy(F.col("messages").desc(), F.col("unique_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "unique_id", "messages",
                      (F.col("messages") / total).alias("share"))


def exact_duplicate_messages(spark: SparkSession, root: str) -> DataFrame:
    """Payloads sent two or more times byte for byte, with copies and first/last times."""
    return audit.exact_duplicate_messages(read_topic(spark, root))


def late_messages(spark: SparkSession, root: str) -> DataFrame:
    """Messages more than a minute behind the latest record time at lower offsets of their partition."""
    return audit.late_messages(read_topic(spark, root))


def partition_offset_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Runs of missing offsets inside each topic partition."""
    return audit.partition_offset_gaps(read_topic(spark, root))


def bernoulli_message_sample(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """A reproducible 1% sample of messages, decided by record identity and seed."""
    t = read_topic(spark, root).select("partition", "offset", "timestamp")
    return bernoulli_sample(t, ["partition", "offset"], fraction, seed)


def sample_with_replacement(spark: SparkSession, root: str, n: int = 1000, seed: int = 100) -> DataFrame:
    """Seeded draws with replacement over messages in (partition, offset) order."""
    t = read_topic(spark, root).select("partition", "offset")
    block = F.floor(F.col("offset") / F.lit(audit.OFFSET_BLOCK))
    out = draw_with_replacement(spark, t, ["partition", "offset"], [F.col("partition"), block], n, seed)
    return out.select("draw", "partition", "offset")


def follower_growth(spark: SparkSession, root: str) -> DataFrame:
    """First and last readable follower count per post, and the change."""
    return history.follower_growth(_cleaned(spark, root))


def follower_count_jumps(spark: SparkSession, root: str) -> DataFrame:
    """Consecutive readings of a post whose follower count changes by 100x or more."""
    return history.follower_count_jumps(_cleaned(spark, root))


def post_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Each post's distinct content versions with validity intervals."""
    return history.post_version_history(_cleaned(spark, root))


def error_rate_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Hours whose error count departs from the previous 24 hours by more than 3 sigma."""
    return monitor.error_rate_anomalies(_flagged(spark, root))


def tag_list_normalization(spark: SparkSession, root: str) -> DataFrame:
    """The tidy tag set of each current post."""
    return _tagged(spark, root).select("unique_id", "tags", "n_tags")


def tag_frequency(spark: SparkSession, root: str) -> DataFrame:
    """How many current posts carry each normalized tag."""
    return tags.tag_frequency(_tagged(spark, root))


def top_tags_per_category(spark: SparkSession, root: str) -> DataFrame:
    """The ten most used tags in each category of current posts."""
    return tags.top_tags_per_category(_tagged(spark, root))


def tag_pair_counts(spark: SparkSession, root: str) -> DataFrame:
    """Current posts carrying both tags, per co-occurring tag pair."""
    return tags.tag_pair_counts(_tagged(spark, root))


def tag_association_rules(spark: SparkSession, root: str) -> DataFrame:
    """Tag rules a -> b among current posts with support, confidence and lift."""
    return tags.tag_association_rules(_tagged(spark, root))


def tag_cooccurrence_components(spark: SparkSession, root: str) -> DataFrame:
    """Tag communities: components of tags linked by at least three shared posts."""
    return tags.tag_cooccurrence_components(_tagged(spark, root))


def tag_trend_daily(spark: SparkSession, root: str) -> DataFrame:
    """Messages per UTC day carrying each normalized tag, against a week before."""
    return tags.tag_trend_daily(_cleaned(spark, root))


def image_host_counts(spark: SparkSession, root: str) -> DataFrame:
    """Current posts per image host."""
    c = current_posts(spark, root)
    return c.groupBy(image_host(F.col("image_src")).alias("host")).agg(F.count(F.lit(1)).alias("posts"))


def follower_count_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Current posts per number of digits of their follower count."""
    c = current_posts(spark, root)
    digits = F.length(F.regexp_replace(F.col("follower_count").cast("string"), "-", ""))
    return c.groupBy(digits.cast("int").alias("digits")).agg(F.count(F.lit(1)).alias("posts"))


def top_posts_by_followers(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ten current posts with most followers in each category."""
    c = current_posts(spark, root).where(F.col("follower_count").isNotNull())
    top = top_k_per_group(c, ["category"], [F.col("follower_count").desc(), F.col("unique_id")], k,
                          F.col("unique_id"))
    return top.select("category", "rank", "unique_id", "follower_count", "title")


def approx_distinct_posts_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Messages and an estimate of distinct posts per UTC hour."""
    return sketches.approx_distinct_posts_hourly(_parsed(spark, root))


def approx_follower_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile follower counts per category."""
    return sketches.approx_follower_percentiles(current_posts(spark, root))


def approx_heavy_hitter_posts(spark: SparkSession, root: str) -> DataFrame:
    """Post ids carrying at least 1% of all messages, with their counts."""
    return sketches.approx_heavy_hitters(_parsed(spark, root))


def approx_distinct_tags_per_category(spark: SparkSession, root: str) -> DataFrame:
    """Current posts and an estimate of distinct tags per category."""
    return sketches.approx_distinct_tags_per_category(_tagged(spark, root))


def near_duplicate_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Clusters of current posts whose title and description words are 90% alike."""
    from poststream.operators.similarity import near_duplicate_clusters as clusters
    return clusters(current_posts(spark, root))


def category_audience_daily(spark: SparkSession, root: str) -> DataFrame:
    """Each category's posts and total followers at the end of every day."""
    return audience.category_audience_daily(_cleaned(spark, root))


def payload_field_profile(spark: SparkSession, root: str) -> DataFrame:
    """The fields that message payloads carry, by kind of value, with counts and first and last times."""
    return audit.payload_field_profile(read_topic(spark, root))


def tag_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """Up to five further tags for each current post, from the tags that usually go with its own."""
    tagged = _tagged(spark, root)
    return tags.tag_suggestions(tagged, tags.tag_association_rules(tagged))


def tag_audience_lift(spark: SparkSession, root: str) -> DataFrame:
    """Which tags go with more followers than the median post of their category has."""
    return tags.tag_audience_lift(current_posts(spark, root))


def topic_rekey(spark: SparkSession, root: str, work_dir: str | None = None, topic: str | None = None,
                options: dict[str, str] | None = None) -> DataFrame:
    """Copy the topic to one keyed by post id, with each post's messages together and in order.

    Messages without a post id are set apart under ``<work_dir>/messages/keyed=false``.  The new topic has as many
    partitions as the old one; it is a broker's ``topic``, or a topic table under ``<work_dir>/topic``.
    """
    wd = work_dir or new_work_dir(spark, "topic_rekey")
    records = read_topic(spark, root)
    payload = clean.decode_utf8(F.col("value"))
    parsed = clean.parse_text(records.select("*", payload.alias("payload")), F.col("payload"), [*clean.RECORD_COLUMNS, "payload"])
    has_id = F.coalesce(keyed.has_key(), F.lit(False))
    write_snapshot(parsed.select(*clean.RECORD_COLUMNS, "unique_id", "payload", has_id.alias("keyed")), f"{wd}/messages", ["keyed"])
    stored = spark.read.schema("partition int, offset long, timestamp timestamp, unique_id string, payload string, keyed boolean").parquet(f"{wd}/messages")
    copied = stored.where("keyed").drop("keyed")
    partitions = max(1, records.agg(F.count_distinct("partition")).first()[0])
    places = delivery.keyed_positions(copied.drop("payload"), partitions)
    placed = places.join(copied.select("partition", "offset", "payload"), ["partition", "offset"])
    write_snapshot(placed.select("partition", "offset", "unique_id", "post_seq", "new_partition", "new_offset", "timestamp", "payload"), f"{wd}/copies")
    copies = spark.read.parquet(f"{wd}/copies")
    publish_keyed(copies, partitions, topic=topic, path=None if topic else f"{wd}/topic", options=options)
    return copies
