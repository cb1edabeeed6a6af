"""Posted requests: validation, reject reasons, id problems and per-client activity."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, functions as F

from poststream.functions.payload import encode_post
from poststream.functions.timecols import time_bucket
from poststream.functions.validation import is_object, parse_body, unique_id_problem, validate_bodies
from poststream.operators.clean import clean_posts
from poststream.operators.keyed import rows_where
from poststream.operators.sequence import with_previous, with_running_max_before
from poststream.schema import CONTENT_COLUMNS, INT_FIELDS, RAW_FIELDS


def validate_requests(requests: DataFrame) -> DataFrame:
    """Every request with ``is_valid``, ``bad_fields`` and the cast post (for publishing)."""
    v = validate_bodies(requests, "body")
    return v.select(*requests.columns, (F.size("bad_fields") == 0).alias("is_valid"), "bad_fields", "post")


def reject_reasons(validated: DataFrame) -> DataFrame:
    """Rejected requests counted once under each failing field.

    The filter sits on the generated column: a filter on ``bad_fields`` itself
    (including the one Spark infers for a plain ``explode``) would be pushed
    below the staged projections and re-evaluate the parse per reference.
    """
    return (validated.select(F.explode_outer("bad_fields").alias("field")).where(F.col("field").isNotNull())
            .groupBy("field").agg(F.count(F.lit(1)).alias("requests")))


def publishable(validated: DataFrame) -> DataFrame:
    """Accepted requests as ASCII JSON messages holding the cast values."""
    fields = [F.col("post").getField(f).alias(f) for f in RAW_FIELDS]
    return (validated.where(F.col("is_valid"))
            .select("request_id", "received_at", encode_post(*fields).alias("message")))


def invalid_unique_ids(requests: DataFrame) -> DataFrame:
    """Requests whose body is one JSON object with a missing or non-canonical ``unique_id``."""
    v = requests.select("request_id", parse_body(F.col("body")).alias("_v"))
    p = v.select("request_id", F.when(is_object(F.col("_v")), unique_id_problem(F.col("_v"))).alias("_p"))
    # Filter after a generator, so no predicate is pushed into the staged parse.
    flagged = F.when(F.col("_p.problem").isNotNull(), F.array(F.col("_p")))
    return (p.select("request_id", F.explode_outer(flagged).alias("_q")).where(F.col("_q").isNotNull())
            .select("request_id", F.col("_q.raw").alias("raw"), F.col("_q.problem").alias("problem")))


def client_request_summary(validated: DataFrame, bucket_minutes: int = 5) -> DataFrame:
    """Requests, invalid bodies, immediate retries and activity span per client (NULL is a client).

    A retry repeats the previous body of the same client in (received_at,
    request_id) order.  The previous body's digest comes from the bucketed
    sequence helper: a task sorts at most ``bucket_minutes`` of one client's requests.
    """
    digest = F.when(F.col("body").isNotNull(), F.sha2(F.col("body"), 256))
    with_prev = with_previous(validated.withColumn("_digest", digest), ["client_id"],
                              ["received_at", "request_id"], time_bucket(F.col("received_at"), bucket_minutes),
                              F.struct(F.col("_digest").alias("d")), "_prev")
    is_retry = F.col("_digest").isNotNull() & (F.col("_digest") == F.col("_prev.d"))
    return (with_prev.groupBy("client_id")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count_if(~F.col("is_valid")).cast("bigint").alias("invalid"),
                 F.count_if(F.coalesce(is_retry, F.lit(False))).cast("bigint").alias("retries"),
                 F.min("received_at").alias("first_seen"),
                 F.max("received_at").alias("last_seen")))


def accepted_posts(validated: DataFrame) -> DataFrame:
    """Accepted requests with their posts cleaned as messages are."""
    accepted = rows_where(validated.select("request_id", "received_at", "is_valid", "post"), F.col("is_valid"))
    return clean_posts(accepted.select("request_id", "received_at", "post.*"))


def request_changes(accepted: DataFrame, cleaned: DataFrame, bucket_minutes: int = 5) -> DataFrame:
    """Whether each accepted request brings a new post, changes one or repeats what the topic held then.

    The newest message before a request is the greatest (timestamp, partition, offset) among the earlier
    events of its post.  It is found over ids and times alone, in stretches of ``bucket_minutes`` of a
    post, so a hot post is spread over many tasks; its content is then joined by its place in the topic.
    """
    requests = accepted.select("unique_id", F.col("received_at").alias("at"), "request_id",
                               F.lit(None).cast("struct<timestamp: timestamp, partition: int, offset: bigint>").alias("message"))
    messages = cleaned.select(
        "unique_id", F.col("timestamp").alias("at"), F.lit(None).cast("bigint").alias("request_id"),
        F.struct("timestamp", "partition", "offset").alias("message"))
    # At equal times the requests come first: a message must be earlier than the request.
    events = with_running_max_before(requests.unionByName(messages), ["unique_id"], ["at", F.col("message").isNotNull()],
                                     time_bucket(F.col("at"), bucket_minutes), F.col("message"), "known")
    known = events.where("request_id IS NOT NULL").select(
        "request_id", F.col("known.partition").alias("known_partition"), F.col("known.offset").alias("known_offset"))
    posts = accepted.select("request_id", F.struct(*CONTENT_COLUMNS).alias("post"))
    held = cleaned.select(F.col("partition").alias("known_partition"), F.col("offset").alias("known_offset"),
                          F.struct(*CONTENT_COLUMNS).alias("held"))
    both = known.join(held, ["known_partition", "known_offset"], "left").join(posts, "request_id")
    differing = F.filter(F.array(*(F.when(~F.col(f"post.{c}").eqNullSafe(F.col(f"held.{c}")), F.lit(c)) for c in CONTENT_COLUMNS)),
                         lambda c: c.isNotNull())
    changed = F.when(F.col("known_offset").isNotNull(), differing)
    status = F.when(changed.isNull(), F.lit("new")).when(F.size(changed) > 0, F.lit("changed")).otherwise(F.lit("repeat"))
    return both.select("request_id", status.alias("status"), changed.alias("changed_columns"), "known_partition", "known_offset")


def repaired_requests(validated: DataFrame, source: DataFrame) -> DataFrame:
    """Rejected requests whose failing fields the source table can fill, as messages.

    The post id must be valid and stand in the source table; of several rows with that id the one with
    the smallest index counts.  It must have a value for every failing field.
    """
    columns = [F.col(name).try_cast("int" if name in INT_FIELDS else "string").alias(name) for name in RAW_FIELDS]
    rows = source.groupBy("unique_id").agg(F.min_by(F.struct(*columns), "index").alias("row"))
    rejected = validated.where(~F.col("is_valid") & ~F.array_contains("bad_fields", "body") & ~F.array_contains("bad_fields", "unique_id"))
    joined = rejected.select("request_id", "bad_fields", "post", F.col("post.unique_id").alias("unique_id")).join(rows, "unique_id")
    values = {name: F.coalesce(F.col(f"post.{name}"), F.col(f"row.{name}")) for name in RAW_FIELDS}
    complete = reduce(and_, (value.isNotNull() for value in values.values()))
    return joined.where(complete).select("request_id", F.col("bad_fields").alias("filled"),
                                         encode_post(*(value.alias(name) for name, value in values.items())).alias("message"))
