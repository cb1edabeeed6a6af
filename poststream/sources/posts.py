"""The source table of raw posts and the keyed serving table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from poststream.schema import SEED_POST, SERVING
from poststream.sources.tables import read_table, table_path


def read_seed_posts(spark: SparkSession, root: str, name: str = "seed_posts") -> DataFrame:
    """The source table of raw posts with its declared schema."""
    return read_table(spark, root, name, SEED_POST)


def read_served_posts(spark: SparkSession, root: str, name: str = "served_posts") -> DataFrame:
    """The keyed serving table with its declared schema."""
    return read_table(spark, root, name, SERVING)


def range_predicates(column: str, lower: int, upper: int, num_ranges: int, quote: str = "`") -> list[str]:
    """SQL predicates that split ``column`` into ranges covering every value exactly once.

    As in Spark's JDBC partitioning, the first range is open below (and takes
    NULLs) and the last is open above, so rows outside [lower, upper] and rows on
    range edges are each read exactly once whatever the bounds.  ``quote`` encloses the column's name.
    """
    name = f"{quote}{column}{quote}"
    num_ranges = max(1, min(num_ranges, upper - lower + 1 if upper >= lower else 1))
    if num_ranges == 1:
        return ["1 = 1"]
    stride = (upper - lower) // num_ranges + 1
    edges = [lower + i * stride for i in range(1, num_ranges)]
    preds = [f"{name} < {edges[0]} OR {name} IS NULL"]
    preds += [f"{name} >= {lo} AND {name} < {hi}" for lo, hi in zip(edges, edges[1:])]
    preds.append(f"{name} >= {edges[-1]}")
    return preds


def scan_in_ranges(df: DataFrame, predicates: list[str]) -> DataFrame:
    """One parallel read per range predicate; each predicate is pushed to the scan."""
    parts = [df.where(p) for p in predicates]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionAll(p)
    return out


def quote_of(url: str) -> str:
    """The sign that encloses names in the database of a JDBC URL: a backtick in MySQL and MariaDB, else the standard's."""
    return "`" if url.startswith(("jdbc:mysql:", "jdbc:mariadb:")) else '"'


def read_seed_posts_jdbc(spark: SparkSession, url: str, table: str, column: str,
                         lower: int, upper: int, num_ranges: int,
                         properties: dict[str, str] | None = None) -> DataFrame:
    """The source table over JDBC, one connection per index range."""
    preds = range_predicates(column, lower, upper, num_ranges, quote_of(url))
    return spark.read.jdbc(url, table, predicates=preds, properties=properties or {})


def seed_table_path(root: str, name: str = "seed_posts") -> str:
    """Path of the source table under ``root``."""
    return table_path(root, name)


def read_keyed_table(spark: SparkSession, fmt: str, options: dict[str, str] | None = None,
                     path: str | None = None) -> DataFrame:
    """Read the serving table back from any store Spark has a connector for.

    For example ``fmt="org.apache.spark.sql.cassandra"`` with keyspace and table
    options, or ``fmt="parquet"`` with a snapshot path.
    """
    reader = spark.read.format(fmt).options(**(options or {}))
    return reader.load(path) if path else reader.load()
