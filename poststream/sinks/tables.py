"""Write tables as new snapshots, never over a table that is being read."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def write_snapshot(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` to a new folder; fails if ``path`` already holds a table."""
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def write_epoch(df: DataFrame, table_dir: str, epoch: int) -> str:
    """Write one micro-batch's output under ``epoch=<n>``; a replay of that batch replaces it."""
    path = f"{table_dir}/epoch={epoch}"
    df.write.mode("overwrite").parquet(path)
    return path


def write_keyed_table(df: DataFrame, fmt: str, options: dict[str, str] | None = None, path: str | None = None,
                      mode: str = "append") -> None:
    """Write serving rows to any store Spark has a connector for.

    A keyed store replaces rows with equal keys on ``append``, for example
    ``fmt="org.apache.spark.sql.cassandra"`` with keyspace and table options.
    """
    writer = df.write.format(fmt).mode(mode).options(**(options or {}))
    writer.save(path) if path else writer.save()


def write_sized_files(df: DataFrame, path: str, partition_by: str, bytes_per_partition: DataFrame, file_bytes: int = 256 << 20) -> str:
    """Write ``df`` partitioned by one column, in about as many files a partition as its size asks for.

    ``bytes_per_partition`` has one row (``partition_by``, n_bytes) for each partition; a partition's rows
    are dealt over ``n_bytes / file_bytes`` parts, rounded up, by a hash of the row.  Each part is one
    task's, and parts of a partition that meet in a task share a file.
    """
    parts = bytes_per_partition.select(partition_by, F.ceil(F.col("n_bytes") / F.lit(file_bytes)).alias("_parts"))
    dealt = df.join(parts, partition_by, "left").withColumn(
        "_part", F.pmod(F.xxhash64(*df.columns), F.greatest(F.col("_parts"), F.lit(1))))
    tasks = parts.agg(F.sum("_parts")).first()[0] or 1
    spread = dealt.repartition(tasks, partition_by, "_part").drop("_parts", "_part")
    return write_snapshot(spread, path, [partition_by])
