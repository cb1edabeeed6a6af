"""Ordered per-key sequence features that stay balanced when one key is hot.

A plain ``Window.partitionBy(key)`` sends every row of a key to one task, so
a key holding a third of the rows becomes a third of the job in one task.
These helpers split each key's sequence into buckets (a coarse, monotone
function of the order, such as the hour of a timestamp or an offset block):

1. a window partitioned by (key, bucket) does the local work;
2. an aggregate with one row per (key, bucket) carries what crosses bucket
   edges (last row, count, maximum), and a small window over buckets turns it
   into a carry-in per bucket;
3. a join on (key, bucket) adds the carry-in back.

Step 1 and 3 shuffle on (key, bucket), so a hot key spreads over many tasks;
step 2 works on far fewer rows than the input.  Keys compare null-safely, so a
NULL key is a group of its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec, functions as F

_B = "_seq_bucket"


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def _prepare(df: DataFrame, bucket: Column) -> DataFrame:
    return df.withColumn(_B, bucket)


def _join_back(df: DataFrame, carry: DataFrame, keys: Sequence[str]) -> DataFrame:
    cond = [df[k].eqNullSafe(carry[k]) for k in keys] + [df[_B] == carry[_B]]
    carry_cols = [c for c in carry.columns if c not in (*keys, _B)]
    return df.join(carry, cond, "left").select(df["*"], *[carry[c] for c in carry_cols])


def with_sequence(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], bucket: Column, *,
                  prev: tuple[str, Column] | None = None, next: tuple[str, Column] | None = None,
                  position: str | None = None, total: str | None = None) -> DataFrame:
    """Add per-key sequence columns in one bucketed pass.

    ``prev=(name, value)``: ``value`` of the previous row of the key in
    ``order`` (NULL for the first); ``next=(name, value)``: of the next row
    (NULL for the last); ``position``: 0-based place of the row within its key;
    ``total``: rows of the key.  ``bucket`` must not decrease along ``order``.
    """
    d = _prepare(df, bucket)
    if prev:
        d = d.withColumn("_seq_pv", prev[1])
    if next:
        d = d.withColumn("_seq_nv", next[1])
    ordc = _cols(order)
    sort_key = F.struct(*ordc)
    w1 = Window.partitionBy(*keys, _B).orderBy(*ordc)
    d = d.withColumn("_seq_rn", F.row_number().over(w1))
    if prev:
        d = d.withColumn("_seq_lag", F.lag("_seq_pv").over(w1))
    if next:
        d = (d.withColumn("_seq_lead", F.lead("_seq_nv").over(w1))
              .withColumn("_seq_last", F.lead(F.lit(1)).over(w1).isNull()))
    aggs = [F.count(F.lit(1)).alias("_seq_n")]
    if prev:
        aggs.append(F.max_by("_seq_pv", sort_key).alias("_seq_bl"))
    if next:
        aggs.append(F.min_by("_seq_nv", sort_key).alias("_seq_bf"))
    per_bucket = d.groupBy(*keys, _B).agg(*aggs)
    w2 = Window.partitionBy(*keys).orderBy(_B)
    carry = [F.coalesce(F.sum("_seq_n").over(w2.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
             .alias("_seq_before")]
    if prev:
        carry.append(F.lag("_seq_bl").over(w2).alias("_seq_cp"))
    if next:
        carry.append(F.lead("_seq_bf").over(w2).alias("_seq_cn"))
    if total:
        carry.append(F.sum("_seq_n").over(Window.partitionBy(*keys)).alias(total))
    out = _join_back(d, per_bucket.select(*keys, _B, *carry), keys)
    if prev:
        out = out.withColumn(prev[0], F.when(F.col("_seq_rn") == 1, F.col("_seq_cp")).otherwise(F.col("_seq_lag")))
    if next:
        out = out.withColumn(next[0], F.when(F.col("_seq_last"), F.col("_seq_cn")).otherwise(F.col("_seq_lead")))
    if position:
        out = out.withColumn(position, F.col("_seq_before") + F.col("_seq_rn") - 1)
    helpers = [c for c in out.columns if c.startswith("_seq_")] + [_B]
    return out.drop(*helpers)


def with_previous(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                  bucket: Column, value: Column, name: str, *,
                  descending: bool = False) -> DataFrame:
    """Add ``name``: ``value`` of the previous row of the same key in ``order`` (NULL for the first).

    With ``descending=True`` it is the next row instead (NULL for the last).
    """
    if descending:
        return with_sequence(df, keys, order, bucket, next=(name, value))
    return with_sequence(df, keys, order, bucket, prev=(name, value))


def with_running_max_before(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                            bucket: Column, value: Column, name: str) -> DataFrame:
    """Add ``name``: the greatest ``value`` over earlier rows of the same key (NULL for the first)."""
    d = _prepare(df, bucket).withColumn("_seq_v", value)
    w1 = Window.partitionBy(*keys, _B).orderBy(*_cols(order)).rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("_seq_local", F.max("_seq_v").over(w1))
    per_bucket = d.groupBy(*keys, _B).agg(F.max("_seq_v").alias("_seq_bmax"))
    w2 = Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(*keys, _B, F.max("_seq_bmax").over(w2).alias("_seq_carry"))
    out = _join_back(d, carry, keys)
    out = out.withColumn(name, F.greatest("_seq_local", "_seq_carry"))
    return out.drop(_B, "_seq_v", "_seq_local", "_seq_carry")


def with_position(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                  bucket: Column, name: str, total_name: str | None = None) -> DataFrame:
    """Add ``name``: 0-based position of the row within its key in ``order`` (and the key's row count)."""
    return with_sequence(df, keys, order, bucket, position=name, total=total_name)


def bucket_starts(df: DataFrame, order_bucket: Sequence[Column], group: int = 4096) -> DataFrame:
    """Row counts per bucket of a global order, with each bucket's first global position.

    ``order_bucket`` are columns without nulls whose lexicographic order follows the global
    order; the last one is a number.  The result has one row per non-empty bucket
    (``_b0``, ``_b1``, ..., ``start``, ``n``).  Buckets are numbered within groups of ``group``
    in parallel, and only the groups' totals meet in one task.
    """
    names = [f"_b{i}" for i in range(len(order_bucket))]
    groups = [*names[:-1], "_group"]
    counts = (df.groupBy(*[c.alias(n) for c, n in zip(order_bucket, names)]).agg(F.count(F.lit(1)).alias("n"))
              .withColumn("_group", F.floor(F.col(names[-1]) / F.lit(group))))

    def before(window: WindowSpec) -> Column:
        return F.coalesce(F.sum("n").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    totals = counts.groupBy(*groups).agg(F.sum("n").alias("n"))
    firsts = totals.select(*groups, before(Window.orderBy(*groups)).alias("_first"))
    placed = counts.withColumn("_within", before(Window.partitionBy(*groups).orderBy(names[-1]))).join(firsts, groups)
    return placed.select(*names, "n", (F.col("_first") + F.col("_within")).alias("start"))
