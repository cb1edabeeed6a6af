"""Keyed tables: newest row per key, merges into the serving table, and diffs against it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from poststream.schema import CLEAN_COLUMNS, CONTENT_COLUMNS, SERVING_COLUMNS

MESSAGE_ORDER = ("timestamp", "partition", "offset")


def has_key(key: str = "unique_id") -> Column:
    """True when the key is neither NULL nor empty."""
    return F.col(key).isNotNull() & (F.col(key) != F.lit(""))


def rows_where(df: DataFrame, condition: Column) -> DataFrame:
    """Rows meeting ``condition``, checked after the columns are computed.

    Each row passes through a zero-or-one-element generator and the check is on
    the generated column, which Catalyst cannot push below the generator; a
    plain filter on a parsed column would be pushed into the scan and parse
    every payload a second time.
    """
    kept = F.when(condition, F.array(F.struct(*df.columns)))
    return df.select(F.explode_outer(kept).alias("_row")).where(F.col("_row").isNotNull()).select("_row.*")


def rows_with_key(df: DataFrame, key: str = "unique_id") -> DataFrame:
    """Rows whose key is neither NULL nor empty (see :func:`rows_where`)."""
    return rows_where(df, has_key(key))


def latest_per_key(df: DataFrame, key: str = "unique_id",
                   order: Sequence[str] = MESSAGE_ORDER) -> DataFrame:
    """One row per non-empty key: the row with the greatest ``order``.

    ``max_by`` is a partial aggregate, so each task first reduces its own rows
    of a hot key to one before the shuffle: the exchange carries at most one
    row per key per task, however skewed the keys are.

    Rows without a key are left out inside the aggregate (their ordering is
    NULL, which ``max_by`` skips) rather than by a filter before it: a filter
    on a parsed column would be pushed into the scan and parse each payload a
    second time.
    """
    others = [c for c in df.columns if c != key]
    best = F.max_by(F.struct(*others), F.when(has_key(key), F.struct(*order)))
    return (df.groupBy(key).agg(best.alias("_row"))
              .where(F.col("_row").isNotNull())
              .select(key, *[F.col("_row").getField(c).alias(c) for c in others]))


def current_posts(cleaned: DataFrame) -> DataFrame:
    """Newest cleaned message per post id, in the latest_per_key column order."""
    cols = ["unique_id", "partition", "offset", "timestamp", "category", "index_no", "title",
            "description", "follower_count", "tag_list", "is_image_or_video", "image_src",
            "downloaded", "save_location"]
    return latest_per_key(cleaned.select(*cols))


def merge_into_serving(served: DataFrame, updates: DataFrame, order_col: str = "_order") -> DataFrame:
    """Upsert ``updates`` (one row per key, with ``written_at``) over ``served``.

    An update replaces the served row when its ``written_at`` is later or equal.
    When both sides carry ``order_col`` (a struct whose first field is the write
    time), the full order decides, so replays and late rows never win over a
    newer row.  Keys on only one side pass through.  One full outer join,
    shuffled on the key; both sides hold one row per key, so no key is hot.
    """
    def ordered(df: DataFrame) -> DataFrame:
        return with_write_order(df, order_col)

    s = ordered(served).select(*SERVING_COLUMNS, order_col).alias("s")
    u = ordered(updates).select(*SERVING_COLUMNS, order_col).alias("u")
    j = s.join(u, F.col("s.unique_id") == F.col("u.unique_id"), "full_outer")
    take_update = F.col("s.unique_id").isNull() | (
        F.col("u.unique_id").isNotNull() & (F.col(f"u.{order_col}") >= F.col(f"s.{order_col}")))
    cols = [F.when(take_update, F.col(f"u.{c}")).otherwise(F.col(f"s.{c}")).alias(c)
            for c in SERVING_COLUMNS + [order_col]]
    return j.select(*cols)


STORE_KEY = r"(?i)^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"


def split_by_store_key(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) serving rows for a store whose primary key is a UUID.

    Accepted rows have a UUID of any case as their id; it becomes lower-case.  Ids that differ only in
    case are one key, which has one row: the one written last, and of those the greatest id text.  The
    choice doesn't depend on the order of the rows, so a repeated load changes nothing.
    """
    valid = F.coalesce(F.col("unique_id").rlike(STORE_KEY), F.lit(False))
    others = [c for c in CLEAN_COLUMNS if c != "unique_id"]
    newest = F.max_by(F.struct(*others), F.struct("written_at", "unique_id")).alias("row")
    accepted = rows.where(valid).groupBy(F.lower("unique_id").alias("key")).agg(newest)
    return accepted.select(F.col("key").alias("unique_id"), "row.*"), rows.where(~valid)


def with_write_order(served: DataFrame, order_col: str = "_order") -> DataFrame:
    """Serving rows with their order column; rows from the served table order by write time only."""
    if order_col in served.columns:
        return served
    return served.withColumn(order_col, F.struct(F.col("written_at").alias("t"), F.lit(None).cast("int").alias("p"),
                                                 F.lit(None).cast("string").alias("v")))


def newest_serving_rows(rows: DataFrame, order_col: str = "_order", within: Sequence[str] = ()) -> DataFrame:
    """One serving row per key: the greatest order wins, so an update beats an equally old served row.

    ``within`` names columns that follow from the key and by which ``rows`` may be partitioned already.
    """
    row = F.struct(*SERVING_COLUMNS, order_col)  # any served id stays, an empty one too
    return rows.groupBy(*within, "unique_id").agg(F.max_by(row, F.col(order_col)).alias("_row")).select(*within, "_row.*")


def messages_as_updates(latest: DataFrame) -> DataFrame:
    """Newest messages as serving rows: written_at is the record time."""
    return latest.select(*CLEAN_COLUMNS, F.col("timestamp").alias("written_at"),
                         F.struct(F.col("timestamp").alias("t"), F.col("partition").cast("int").alias("p"),
                                  F.format_string("%020d", F.col("offset")).alias("v")).alias("_order"))


def content_differences(served: DataFrame, latest: DataFrame,
                        columns: Sequence[str] = CONTENT_COLUMNS) -> DataFrame:
    """Full outer join of served rows and newest messages with per-column difference flags.

    Columns compare null-safely; arrays compare item by item in order.
    """
    s = served.select("unique_id", *columns).alias("s")
    m = latest.select("unique_id", *columns).alias("m")
    j = s.join(m, F.col("s.unique_id") == F.col("m.unique_id"), "full_outer")
    diffs = F.filter(
        F.array(*[F.when(~F.col(f"s.{c}").eqNullSafe(F.col(f"m.{c}")), F.lit(c)) for c in sorted(columns)]),
        lambda x: x.isNotNull())
    return j.select(F.coalesce(F.col("s.unique_id"), F.col("m.unique_id")).alias("unique_id"),
                    F.col("s.unique_id").isNotNull().alias("in_served"),
                    F.col("m.unique_id").isNotNull().alias("in_messages"),
                    diffs.alias("changed_columns"))
