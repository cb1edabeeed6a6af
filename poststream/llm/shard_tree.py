"""Placement of rows in shards by a hierarchical weighted hash tree.

Shards stand in racks, and racks in regions; a node weighs as much as the shards below it.  A row
descends from the top: at each level every child draws ``-ln(u) / weight`` from a hash of the row's
id and the child's name, and the smallest draw wins, so each child wins in proportion to its weight.
A draw depends on nothing but the id, the name and the weight.  So when a weight changes, rows move
only between the subtrees above that shard and their siblings; a shard added as a region of its own
(:func:`grown`) takes rows only into itself.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, functions as F

from poststream.operators.sequence import with_position

BUCKETS = 256


class Shard(NamedTuple):
    region: str
    rack: str
    weight: float = 1.0


def even_tree(regions: int, racks: int, shards: int) -> list[Shard]:
    """``regions`` of ``racks`` racks with ``shards`` equal shards each; a shard's number is its place in the list."""
    return [Shard(f"region {i}", f"rack {j}") for i in range(regions) for j in range(racks) for _ in range(shards)]


def grown(tree: list[Shard], weight: float = 1.0) -> list[Shard]:
    """``tree`` with one more shard, in a region of its own."""
    return [*tree, Shard(f"region of shard {len(tree)}", "rack 0", weight)]


def shard_of(key: Column, tree: list[Shard]) -> Column:
    """Number of the shard that rows with this ``key`` (of any type that Spark can hash) belong to."""
    children: dict[tuple, dict[tuple, float]] = {(): {}}
    for number, (region, rack, weight) in enumerate(tree):
        if weight <= 0:
            raise ValueError("the weight of a shard must be above 0")
        path = (region, rack, str(number))
        for depth in range(3):
            siblings = children.setdefault(path[:depth], {})
            siblings[path[:depth + 1]] = siblings.get(path[:depth + 1], 0.0) + weight
    inner = {path: i for i, path in enumerate(children)}
    number_of = lambda path: inner[path] if path in inner else int(path[-1])
    options = F.array(*(F.array(*(
        F.struct(F.lit("/".join(path)).alias("name"), F.lit(weight).alias("weight"), F.lit(number_of(path)).alias("number"))
        for path, weight in below.items())) for below in children.values()))

    def draw(child: Column) -> Column:
        u = (F.shiftrightunsigned(F.xxhash64(key, child["name"]), 11) + 1) / F.lit(float(1 << 53))
        return F.struct((-F.log(u) / child["weight"]).alias("draw"), child["number"].alias("number"))

    node = F.lit(0)
    for _ in range(3):
        node = F.array_min(F.transform(options[node], draw))["number"]
    return node


def assign_shards(docs: DataFrame, tree: list[Shard], doc_id: str = "doc_id") -> DataFrame:
    """``docs`` with the int column ``shard`` and the long column ``slot``, the row's place in its shard from 0.

    Slots have no gaps.  They are counted in ``BUCKETS`` parts of each shard, so no task numbers a
    whole shard.  Rows with equal ids, and all rows whose id is null, share a shard and have slots of
    their own.  Input columns named shard or slot (in any case) are replaced.
    """
    kept = [docs[f"`{c}`"] for c in docs.columns if c.lower() not in ("shard", "slot")]
    key = docs[f"`{doc_id}`"]
    rows = docs.select(F.struct(*kept).alias("row"), key.alias("key"), shard_of(key, tree).alias("shard"),
                       F.pmod(F.xxhash64(key), F.lit(BUCKETS)).alias("bucket"))
    placed = with_position(rows, ["shard"], ["bucket", "key"], F.col("bucket"), "slot")
    return placed.select("row.*", "shard", F.col("slot").cast("long").alias("slot"))


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write each shard to its own folder of Parquet files, in slot order, ``rows_per_file`` rows to a file."""
    part = F.floor(F.col("slot") / F.lit(rows_per_file))
    (sharded.repartition("shard", part).sortWithinPartitions("shard", "slot")
     .write.option("maxRecordsPerFile", rows_per_file).partitionBy("shard").parquet(path))
