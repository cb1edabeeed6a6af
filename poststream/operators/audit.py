"""Audits of the message log and the raw archive."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql import types as T

from poststream.functions.payload import canonical_json, decode_utf8, last_values, one_value, parse_fields, parse_post
from poststream.functions.timecols import time_bucket, utc_date
from poststream.schema import INT_FIELDS, RAW_FIELDS
from poststream.operators.sequence import with_position, with_previous, with_running_max_before

# Why a message cannot become a post, in the order the checks apply.
QUARANTINE_REASONS = ("null_value", "empty_value", "not_json_object", "bad_field_type")

# Offsets are grouped in blocks of this size for the bucketed sequence helpers.
OFFSET_BLOCK = 1 << 16


def _offset_block(offset_col: str = "offset"):
    return F.floor(F.col(offset_col) / F.lit(OFFSET_BLOCK))


def partition_offset_gaps(topic: DataFrame) -> DataFrame:
    """Runs of absent offsets between each partition's smallest and largest offset."""
    offs = topic.select("partition", "offset")
    nxt = with_previous(offs, ["partition"], ["offset"], _offset_block(), F.col("offset"), "next_offset",
                        descending=True)
    return (nxt.where(F.col("next_offset") > F.col("offset") + 1)
            .select("partition", (F.col("offset") + 1).alias("gap_start"),
                    (F.col("next_offset") - 1).alias("gap_end"),
                    (F.col("next_offset") - F.col("offset") - 1).alias("missing")))


def late_messages(topic: DataFrame, allowed_us: int = 60_000_000) -> DataFrame:
    """Messages more than ``allowed_us`` behind the latest record time at lower offsets of their partition."""
    d = topic.select("partition", "offset", "timestamp")
    seen = with_running_max_before(d, ["partition"], ["offset"], _offset_block(), F.col("timestamp"), "seen_max")
    lateness = F.unix_micros("seen_max") - F.unix_micros("timestamp")
    return (seen.where(lateness > F.lit(allowed_us))
            .select("partition", "offset", "timestamp", "seen_max", lateness.alias("lateness_us")))


def exact_duplicate_messages(topic: DataFrame) -> DataFrame:
    """Payloads sent two or more times, byte for byte, with copies and first/last record times.

    Grouping is on the payload bytes themselves, so equality is exact; only one
    payload per repeated group is parsed for its post id.
    """
    g = (topic.where(F.col("value").isNotNull() & (F.octet_length("value") > 0))
         .groupBy("value")
         .agg(F.count(F.lit(1)).alias("copies"), F.min("timestamp").alias("first_seen"),
              F.max("timestamp").alias("last_seen"))
         .where(F.col("copies") >= 2))
    return g.select(F.sha2(F.col("value"), 256).alias("payload_sha256"),
                    parse_post(F.col("value").cast("string")).getField("unique_id").alias("unique_id"),
                    "copies", "first_seen", "last_seen")


def archive_live_objects(archive: DataFrame) -> DataFrame:
    """Newest version of every object name (greatest last_modified, then version_id)."""
    best = F.max_by(F.struct("version_id", "last_modified", "size_bytes", "body"),
                    F.struct("last_modified", "version_id"))
    return (archive.groupBy("object_key").agg(best.alias("_v"))
            .select("object_key", "_v.version_id", "_v.last_modified", "_v.size_bytes", "_v.body"))


def archive_overwrite_losses(archive: DataFrame) -> DataFrame:
    """Object names written more than once, with overwritten versions and distinct bodies."""
    g = archive.groupBy("object_key").agg(
        F.count(F.lit(1)).alias("versions"),
        F.max_by("version_id", F.struct("last_modified", "version_id")).alias("latest_version_id"),
        F.count_distinct("body").alias("distinct_bodies"))
    return (g.where(F.col("versions") >= 2)
            .select("object_key", "versions", (F.col("versions") - 1).alias("overwritten"),
                    "latest_version_id", "distinct_bodies"))


def object_digests(df: DataFrame, text: Column, keep: Sequence[str]) -> DataFrame:
    """``keep``, with the digest ``k`` that equal JSON objects share and the object's ``unique_id`` as text.

    Both are NULL for a text that is not one JSON object.
    """
    fields = df.select(*keep, parse_fields(text).alias("_fields"))
    ids = F.filter(F.map_entries("_fields"), lambda e: e["key"] == "unique_id")
    return fields.select(*keep, F.sha2(canonical_json(F.col("_fields")), 256).alias("k"),
                         F.try_element_at(ids, F.lit(-1))["value"].cast("string").alias("unique_id"))


def archive_topic_reconciliation(topic: DataFrame, archive: DataFrame) -> DataFrame:
    """Per post id, messages missing from the archive and archive copies with no message.

    Payloads and bodies are matched by their canonical JSON; the counts of each
    canonical object on both sides give the missing and extra copies, then sum
    per post id.  Grouping keys are digests of the canonical text.
    """
    def side(df: DataFrame, text, flag: str) -> DataFrame:
        return object_digests(df, text, []).withColumn("is_topic", F.lit(flag == "t"))

    # Texts that are not one JSON object fall into the NULL digest and count nowhere; they are
    # not filtered out first, since that filter would be pushed into the scan and parse twice.
    both = side(topic, F.col("value").cast("string"), "t").unionByName(side(archive, F.col("body"), "a"))
    is_object = F.col("k").isNotNull()
    # Equal canonical objects have equal ids, so grouping by both keeps a hash aggregate.
    per_object = both.groupBy("k", "unique_id").agg(
        F.count_if(is_object & F.col("is_topic")).cast("bigint").alias("t"),
        F.count_if(is_object & ~F.col("is_topic")).cast("bigint").alias("a"))
    per_id = per_object.groupBy("unique_id").agg(
        F.sum("t").cast("bigint").alias("topic_copies"), F.sum("a").cast("bigint").alias("archive_copies"),
        F.sum(F.greatest(F.col("t") - F.col("a"), F.lit(0))).cast("bigint").alias("missing"),
        F.sum(F.greatest(F.col("a") - F.col("t"), F.lit(0))).cast("bigint").alias("extra"))
    return per_id.where((F.col("missing") > 0) | (F.col("extra") > 0))


def corrupt_reasons(topic: DataFrame, is_corrupt: Column | None = None) -> DataFrame:
    """(partition, offset, timestamp, reason, payload) for messages that cannot become a post.

    ``is_corrupt`` is the mark of an earlier parse, if there was one; without it the payloads are parsed
    here.  A second, all-text parse runs only for records the typed parse marked
    corrupt: if that one succeeds the record was an object with a mistyped
    integer field, otherwise it was not one JSON object.
    """
    text_schema = T.StructType([T.StructField(f, T.StringType()) for f in RAW_FIELDS]
                               + [T.StructField("_corrupt_record", T.StringType())])
    payload = decode_utf8(F.col("value"))
    marked = parse_post(payload).getField("_corrupt_record").isNotNull() if is_corrupt is None else is_corrupt
    as_text = F.from_json(one_value(payload), text_schema, {"columnNameOfCorruptRecord": "_corrupt_record",
                                                 "allowSingleQuotes": "false"})
    reason = (F.when(F.col("value").isNull(), F.lit(QUARANTINE_REASONS[0]))
              .when(F.octet_length("value") == 0, F.lit(QUARANTINE_REASONS[1]))
              .when(marked,
                    F.when(as_text.getField("_corrupt_record").isNotNull(), F.lit(QUARANTINE_REASONS[2]))
                    .otherwise(F.lit(QUARANTINE_REASONS[3]))))
    return (topic.select("partition", "offset", "timestamp", reason.alias("reason"), payload.alias("payload"))
            .where(F.col("reason").isNotNull()))


def archive_lag(topic: DataFrame, archive: DataFrame) -> DataFrame:
    """How soon sent posts reach the raw archive, per UTC day of first sending.

    Each distinct JSON object (canonical text, as in the reconciliation) has a
    first record time on the topic and, if archived, a first ``last_modified``
    in the archive.  Per day of first sending: objects, archived objects, the
    rest, and the mean and largest delay in seconds.  Texts that are not one
    object fall into the NULL digest and are counted nowhere.
    """
    def first_seen(df: DataFrame, text, when_col: str, name: str) -> DataFrame:
        return object_digests(df, text, [when_col]).groupBy("k").agg(F.min(when_col).alias(name))

    sent = first_seen(topic, F.col("value").cast("string"), "timestamp", "first_sent")
    stored = first_seen(archive, F.col("body"), "last_modified", "first_archived")
    lag = (F.unix_micros("first_archived") - F.unix_micros("first_sent")) / F.lit(1_000_000.0)
    is_object = F.col("k").isNotNull()
    per_day = (sent.join(stored, "k", "left")
               .groupBy(utc_date(F.col("first_sent")).alias("day"))
               .agg(F.count_if(is_object).cast("bigint").alias("objects"),
                    F.count_if(is_object & F.col("first_archived").isNotNull()).cast("bigint").alias("archived"),
                    F.avg(F.when(is_object, lag)).alias("avg_lag_s"),
                    F.max(F.when(is_object, lag)).alias("max_lag_s")))
    return per_day.where(F.col("objects") > 0).select(
        "day", "objects", "archived", (F.col("objects") - F.col("archived")).alias("not_archived"),
        "avg_lag_s", "max_lag_s")


def distinct_bodies(archive: DataFrame) -> DataFrame:
    """Each different archive body once, under its earliest version, with its copies and when they were written."""
    first = F.min(F.struct("last_modified", "version_id", "object_key")).alias("first")
    bodies = archive.groupBy("body").agg(first, F.max("last_modified").alias("last_written"), F.count(F.lit(1)).alias("copies"))
    return bodies.select("first.version_id", "first.object_key", utc_date(F.col("first.last_modified")).alias("ingest_date"),
                         F.col("first.last_modified").alias("first_written"), "last_written", "copies", "body")


def messages_without_copy(topic: DataFrame, archive: DataFrame, bucket_minutes: int = 5) -> DataFrame:
    """Messages that the archive lacks: of t equal JSON objects with a archived versions, the last t - a.

    Equal messages are numbered in time order by stretches of ``bucket_minutes``, so a payload that is
    sent very often is not one task's work.
    """
    sent = object_digests(topic, decode_utf8(F.col("value")), ["partition", "offset", "timestamp"]).drop("unique_id")
    stored = object_digests(archive, F.col("body"), []).groupBy("k").agg(F.count(F.lit(1)).alias("archived"))
    placed = with_position(sent, ["k"], ["timestamp", "partition", "offset"],
                           time_bucket(F.col("timestamp"), bucket_minutes), "place")
    lacking = (placed.join(stored, "k", "left")
               .where(F.col("k").isNotNull() & (F.col("place") >= F.coalesce("archived", F.lit(0))))
               .select("partition", "offset"))
    return (topic.join(lacking, ["partition", "offset"], "left_semi")
            .select("partition", "offset", "timestamp", decode_utf8(F.col("value")).alias("body")))


def as_archive_objects(messages: DataFrame, bucket: str) -> DataFrame:
    """Messages as archive versions: partition and offset name the object, so no two messages share a name.

    They are dated by their record time, so a late copy never counts as newer than what was sent after it.
    """
    name = F.format_string("repaired/%d/%020d", "partition", "offset")
    return messages.select(name.alias("version_id"), F.lit(bucket).alias("bucket"), F.concat(name, F.lit(".json")).alias("object_key"),
                           F.col("timestamp").alias("last_modified"), F.octet_length("body").cast("bigint").alias("size_bytes"),
                           F.md5("body").alias("etag"), "body")


def payload_field_profile(topic: DataFrame) -> DataFrame:
    """The fields that payloads carry, by the kind of their values, with how many objects do and since when.

    Fields that the post schema lacks are reported too, and an object without one of the schema's fields
    counts there as 'absent'.  A repeated field's last value counts.
    """
    kinds = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null", "ARRAY": "array", "OBJECT": "object"}

    def kind(value: Column) -> Column:
        name = F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)
        return F.coalesce(F.create_map(*(F.lit(x) for pair in kinds.items() for x in pair))[name], F.lit("number"))

    objects = topic.select("timestamp", parse_fields(decode_utf8(F.col("value"))).alias("fields"))
    there = F.transform(last_values(F.col("fields")), lambda f: F.struct(f["name"].alias("field"), kind(f["value"]).alias("kind")))
    absent = F.transform(F.array_except(F.array(*map(F.lit, RAW_FIELDS)), F.map_keys("fields")),
                         lambda name: F.struct(name.alias("field"), F.lit("absent").alias("kind")))
    counted = (objects.select("timestamp", F.inline(F.concat(there, absent))).groupBy("field", "kind")
               .agg(F.count(F.lit(1)).alias("messages"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen")))
    expected = F.when(F.col("field").isin(*INT_FIELDS), F.col("kind") == "number").otherwise(
        F.col("field").isin(*RAW_FIELDS) & (F.col("kind") == "string"))
    return counted.withColumn("is_expected", expected)


STAGES = {"source": "source_rows", "request": "requests", "topic": "messages", "archive": "archive_versions", "served": "served_rows"}


def post_journeys(ids: dict[str, DataFrame]) -> DataFrame:
    """Rows of each post id in every stage, the last stage it reached and those before it that it skipped.

    ``ids`` has the column ``unique_id`` of each of :data:`STAGES`.  All stages are counted in one
    aggregate over their union, which reduces a hot post in every task; null and empty ids are left out.
    """
    tagged = [ids[stage].select("unique_id", F.lit(i).alias("stage")) for i, stage in enumerate(STAGES)]
    union = reduce(DataFrame.unionByName, tagged)
    counts = union.groupBy("unique_id").agg(F.max("stage").alias("last"), *(
        F.count_if(F.col("stage") == i).alias(name) for i, name in enumerate(STAGES.values())))
    names = F.array(*map(F.lit, STAGES))
    skipped = F.filter(F.array(*(F.when((F.col(name) == 0) & (F.col("last") > i), F.lit(stage)) for i, (stage, name) in enumerate(STAGES.items()))),
                       lambda s: s.isNotNull())
    return (counts.where(F.col("unique_id") != "")
            .select("unique_id", *STAGES.values(), names[F.col("last")].alias("furthest"), skipped.alias("skipped")))
