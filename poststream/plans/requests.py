"""Queries over the request log of the validating endpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from poststream.operators import requests as R
from poststream.session import new_work_dir
from poststream.sinks.topic import publish
from poststream.operators.clean import cleaned_messages
from poststream.operators.delivery import delivery_events, request_deliveries
from poststream.sinks.tables import write_snapshot
from poststream.sources.posts import read_seed_posts
from poststream.sources.requests import read_requests
from poststream.sources.topic import read_topic


def split_requests(validated: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Store valid and rejected requests apart, in one write partitioned by ``status``.

    Returns (accepted, rejected) read back from the stored table (each read
    prunes to its own folder); together they hold every input request once.
    """
    status = F.when(F.col("is_valid"), F.lit("accepted")).otherwise(F.lit("rejected"))
    validated.withColumn("status", status).write.mode("errorifexists").partitionBy("status").parquet(out_dir)
    stored = validated.sparkSession.read.parquet(out_dir)
    return (stored.where(F.col("status") == "accepted").drop("status"),
            stored.where(F.col("status") == "rejected").drop("status"))


def validate_post_requests(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Every request judged valid or not, with failing fields; stored split by outcome."""
    out_dir = out_dir or new_work_dir(spark, "validate_post_requests") + "/requests"
    accepted, rejected = split_requests(R.validate_requests(read_requests(spark, root)), out_dir)
    return accepted.unionByName(rejected).select("request_id", "is_valid", "bad_fields")


def request_reject_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Rejected requests counted under each failing field."""
    return R.reject_reasons(R.validate_requests(read_requests(spark, root)))


def ingest_validate_publish(spark: SparkSession, root: str, work_dir: str | None = None,
                            topic: str | None = None, options: dict[str, str] | None = None) -> DataFrame:
    """Validate bodies, quarantine the rejected ones with their reasons, publish the rest.

    With ``topic`` the messages go to the broker; otherwise they are appended
    as topic records under ``<work_dir>/topic``.  Returns the published
    messages (request_id, received_at, message).
    """
    work_dir = work_dir or new_work_dir(spark, "ingest_validate_publish")
    validated = R.validate_requests(read_requests(spark, root))
    accepted, _rejected = split_requests(validated, f"{work_dir}/requests")
    messages = R.publishable(accepted)
    publish(messages, topic=topic, path=None if topic else f"{work_dir}/topic", options=options)
    return messages


def quarantine(spark: SparkSession, work_dir: str) -> DataFrame:
    """Rejected requests of an ingest run, with the failing field names."""
    stored = spark.read.parquet(f"{work_dir}/requests")
    return stored.where(F.col("status") == "rejected").select("request_id", "received_at", "client_id", "body", "bad_fields")


def invalid_unique_ids(spark: SparkSession, root: str) -> DataFrame:
    """Requests whose post id is missing or not a canonical lower-case UUID."""
    return R.invalid_unique_ids(read_requests(spark, root))


def client_request_summary(spark: SparkSession, root: str) -> DataFrame:
    """Requests, invalid bodies, immediate retries and activity span per client."""
    return R.client_request_summary(R.validate_requests(read_requests(spark, root)))


def request_change_detection(spark: SparkSession, root: str) -> DataFrame:
    """Whether each accepted request brings a new post, changes one or repeats what the topic held at that time."""
    accepted = R.accepted_posts(R.validate_requests(read_requests(spark, root)))
    return R.request_changes(accepted, cleaned_messages(read_topic(spark, root)))


def rejected_request_repair(spark: SparkSession, root: str, work_dir: str | None = None, topic: str | None = None,
                            options: dict[str, str] | None = None) -> DataFrame:
    """Fill the failing fields of rejected requests from the source table and publish the repaired posts.

    The other rejected requests stay in quarantine under ``<work_dir>/quarantine``.  Returns the messages.
    """
    wd = work_dir or new_work_dir(spark, "rejected_request_repair")
    _accepted, rejected = split_requests(R.validate_requests(read_requests(spark, root)), f"{wd}/requests")
    write_snapshot(R.repaired_requests(rejected, read_seed_posts(spark, root)), f"{wd}/repaired")
    repaired = spark.read.parquet(f"{wd}/repaired")
    publish(repaired, topic=topic, path=None if topic else f"{wd}/topic", options=options)
    write_snapshot(rejected.join(repaired.select("request_id"), "request_id", "left_anti"), f"{wd}/quarantine")
    return repaired


def request_delivery_recovery(spark: SparkSession, root: str, work_dir: str | None = None, topic: str | None = None,
                              options: dict[str, str] | None = None) -> DataFrame:
    """Which message delivered each accepted request to the topic; posts that none delivered are published again."""
    wd = work_dir or new_work_dir(spark, "request_delivery_recovery")
    write_snapshot(R.publishable(R.validate_requests(read_requests(spark, root))), f"{wd}/accepted")
    accepted = spark.read.parquet(f"{wd}/accepted")
    write_snapshot(delivery_events(accepted, read_topic(spark, root)), f"{wd}/events")
    write_snapshot(request_deliveries(spark.read.parquet(f"{wd}/events")), f"{wd}/deliveries")
    deliveries = spark.read.parquet(f"{wd}/deliveries")
    lost = accepted.join(deliveries.where("delivered_at is null"), "request_id", "left_semi")
    publish(lost, topic=topic, path=None if topic else f"{wd}/topic", options=options)
    return deliveries
