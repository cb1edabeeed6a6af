"""Connected components of an edge table, by iterative minimum-label propagation.

Each round joins labels onto edges and keeps each vertex's smallest label seen,
then jumps each label to the previous round's label of that label (every label
is a vertex of the same component), which shortens long chains quickly; it stops when a round
changes nothing.  Labels are checkpointed each round (to
the session's checkpoint folder) so the lineage stays one round deep.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def connected_components(vertices: DataFrame | None, edges: DataFrame, vid: str = "id") -> DataFrame:
    """(``vid``, ``component``): component is the smallest vertex id in it.

    ``vertices`` has column ``vid``, or is None for the endpoints of the edges;
    ``edges`` has ``src`` and ``dst`` of the same type (direction does not
    matter).  Isolated vertices are their own component.  The edge table is
    checkpointed once, so the plan that produced it runs once.
    """
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = both.where(F.col("src") != F.col("dst")).distinct().checkpoint()
    ids = both.select(F.col("src").alias(vid)) if vertices is None else vertices.select(vid)
    labels = ids.select(F.col(vid).alias("v"), F.col(vid).alias("label")).distinct().checkpoint()
    while True:
        offers = both.join(labels, both["src"] == labels["v"]).select(F.col("dst").alias("v"), "label")
        spread = labels.unionByName(offers).groupBy("v").agg(F.min("label").alias("label"))
        old = labels.select(F.col("v").alias("via"), F.col("label").alias("via_label"))
        hop = spread.join(old, spread["label"] == old["via"], "left").select(
            "v", F.least("label", F.coalesce("via_label", "label")).alias("label"))
        new = hop.checkpoint()
        changed = (new.join(labels.withColumnRenamed("label", "old"), "v")
                      .where(F.col("label") != F.col("old")).limit(1).count())
        labels = new
        if changed == 0:
            break
    return labels.select(F.col("v").alias(vid), F.col("label").alias("component"))
