"""Last good values for fields that scraping errors left empty."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from poststream.operators.keyed import has_key

GAP_FIELDS = ("title", "description", "image_src", "follower_count")


def last_good_values(messages: DataFrame, served: DataFrame, source: DataFrame) -> DataFrame:
    """(unique_id, title, ...): per post and field of :data:`GAP_FIELDS` its last non-null value with origin and time.

    All inputs are cleaned.  The latest of a post's messages and its served row counts, a message first at equal
    times; posts without a value there take that of the source row with the smallest ``index``.  One partial
    aggregate over all three reduces a hot post in every task.
    """
    def tagged(df: DataFrame, origin: str, at: Column, *order: Column) -> DataFrame:
        rank = F.struct(*(x.cast(t).alias(f"o{i}") for i, (x, t) in enumerate(zip(order, ("timestamp", "int", "int", "long")))))
        return df.select("unique_id", *GAP_FIELDS, F.lit(origin).alias("origin"), at.cast("timestamp").alias("found_at"), rank.alias("rank"))

    none, zero = F.lit(None), F.lit(0)
    rows = (tagged(messages, "topic", F.col("timestamp"), F.col("timestamp"), F.lit(1), F.col("partition"), F.col("offset"))
            .unionByName(tagged(served, "served", F.col("written_at"), F.col("written_at"), zero, zero, zero))
            .unionByName(tagged(source, "source", none, none, zero, zero, -F.col("index"))))
    usable = (F.col("origin") != "topic") | has_key()

    def last(field: str) -> Column:
        found = F.struct(F.col(field).cast("string").alias("value"), "origin", "found_at")
        return F.max_by(found, F.when(usable & F.col(field).isNotNull(), F.col("rank"))).alias(field)

    return rows.groupBy("unique_id").agg(*map(last, GAP_FIELDS))


def fill_gaps(serving: DataFrame, good: DataFrame) -> DataFrame:
    """``serving`` with null fields filled from ``good``, and the array ``gaps`` (field, value, origin, found_at) of what was null."""
    values = good.select(F.col("unique_id").alias("_id"), *(F.col(f).alias(f"_{f}") for f in GAP_FIELDS))
    joined = serving.join(values, F.col("unique_id") == F.col("_id"), "left")
    gaps = F.array(*(F.when(F.col(f).isNull(), F.struct(F.lit(f).alias("field"), *(F.col(f"_{f}")[x].alias(x) for x in ("value", "origin", "found_at"))))
                     for f in GAP_FIELDS))
    filled = {f: F.coalesce(f, F.col(f"_{f}.value").cast(serving.schema[f].dataType)) for f in GAP_FIELDS}
    return (joined.withColumn("gaps", F.filter(gaps, lambda g: g.isNotNull())).withColumns(filled)
            .select(*serving.columns, "gaps"))
