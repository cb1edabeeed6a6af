"""Delivery from the endpoint to the topic, and topics keyed by post."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from poststream.functions.payload import decode_utf8
from poststream.functions.timecols import time_bucket
from poststream.operators.audit import object_digests
from poststream.operators.sequence import with_position


def delivery_events(messages: DataFrame, topic: DataFrame) -> DataFrame:
    """(k, event): requests and records of the topic by the digest of their JSON object; event has at, step (1 for a record), partition and id.

    ``messages`` are accepted requests with the columns request_id, received_at and message.  At equal
    times requests sort first.
    """
    asked = object_digests(messages, F.col("message"), ["request_id", "received_at"]).select(
        "k", F.struct(F.col("received_at").alias("at"), F.lit(0).alias("step"), F.lit(0).alias("partition"), F.col("request_id").alias("id")).alias("event"))
    sent = object_digests(topic, decode_utf8(F.col("value")), ["partition", "offset", "timestamp"]).select(
        "k", F.struct(F.col("timestamp").alias("at"), F.lit(1).alias("step"), "partition", F.col("offset").alias("id")).alias("event"))
    return asked.unionByName(sent)


def request_deliveries(events: DataFrame, bucket_minutes: int = 5) -> DataFrame:
    """(request_id, partition, offset, delivered_at) for each request of ``events``; null where no record delivered it.

    Equal JSON objects form a queue: a request joins it when received, and each record of the topic takes
    the oldest request out, or none if the queue is empty.  So the n-th record that finds a request delivers
    the n-th request.  With d as records minus requests so far, the records that found none are the greatest
    d so far.  That and the counts are taken by stretches of ``bucket_minutes`` and carried over, so a post
    that is sent very often is not one task's work.  Store ``events`` first, as they are read twice.
    """
    events = events.withColumn("stretch", time_bucket(F.col("event.at"), bucket_minutes))
    here = Window.partitionBy("k", "stretch").orderBy("event")
    surplus = F.when(F.col("event.step") == 1, 1).otherwise(-1)
    counted = (events.withColumns({"records": F.sum("event.step").over(here), "d": F.sum(surplus).over(here)})
               .withColumns({"peak": F.max("d").over(here), "peak_before": F.max("d").over(here.rowsBetween(Window.unboundedPreceding, -1))}))
    stretches = counted.groupBy("k", "stretch").agg(
        F.sum("event.step").alias("n_records"), F.sum(surplus).alias("n_d"), F.max("d").alias("top"))
    earlier = Window.partitionBy("k").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    start = lambda c: F.coalesce(F.sum(c).over(earlier), F.lit(0))
    carried = (stretches.withColumns({"records0": start("n_records"), "d0": start("n_d")})
               .withColumn("peak0", F.greatest(F.lit(0), F.max(F.col("d0") + F.col("top")).over(earlier)))
               .select("k", "stretch", "records0", "d0", "peak0"))

    placed = counted.join(carried, ["k", "stretch"])  # objects only: null digests meet nothing
    idle = F.greatest("peak0", F.col("d0") + F.col("peak"))
    idle_before = F.greatest("peak0", F.col("d0") + F.col("peak_before"))
    records = F.col("records0") + F.col("records")
    is_request = F.col("event.step") == 0
    place = F.when(is_request, records - F.col("d0") - F.col("d")).when(idle == idle_before, records - idle)
    pairs = placed.select("k", place.alias("place"), "event").groupBy("k", "place").agg(
        F.max(F.when(is_request, F.col("event.id"))).alias("request_id"), F.max(F.when(~is_request, F.col("event"))).alias("record"))
    return pairs.where(F.col("place").isNotNull() & F.col("request_id").isNotNull()).select(
        "request_id", "record.partition", F.col("record.id").alias("offset"), F.col("record.at").alias("delivered_at"))


def keyed_positions(messages: DataFrame, partitions: int, bucket_minutes: int = 5) -> DataFrame:
    """Places of ``messages`` (partition, offset, timestamp, unique_id) in a topic keyed by post id.

    A hash of the id picks one of ``partitions``.  ``post_seq`` numbers a post's messages from 1 and
    ``new_offset`` those of a new partition from 0, both by time, then old partition and offset.
    """
    order, stretch = ["timestamp", "partition", "offset"], time_bucket(F.col("timestamp"), bucket_minutes)
    placed = messages.withColumn("new_partition", F.pmod(F.xxhash64("unique_id"), F.lit(partitions)).cast("int"))
    numbered = with_position(placed, ["unique_id"], order, stretch, "post_seq")
    return with_position(numbered, ["new_partition"], order, stretch, "new_offset").withColumn("post_seq", F.col("post_seq") + 1)
