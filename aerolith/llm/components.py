"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolith.session import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for each node of the undirected edges (a, b), where
    a component is named by its smallest node.

    Every round a node takes the smallest name among its neighbours and then
    the name which that node has, so names travel twice as far each time.
    Each round is written down; no node's neighbours are ever gathered. Joins
    by merging keep every table out of the driver, which has to hold what is
    broadcast: a small file can have millions of nodes.
    """
    both = stored(edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
                  .where("a <> b").distinct(), "graph-edges")
    names = stored(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")), "graph-names")
    while True:
        near = both.join(names.hint("merge"), F.col("b") == F.col("node")).groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        closer = stored(names.join(near.hint("merge"), "node").select("node", F.col("component").alias("old"), F.least("component", "near").alias("near")),
                        "graph-names")
        hop = closer.select(F.col("node").alias("_node"), F.col("near").alias("_next"))
        moved = stored(closer.join(hop.hint("merge"), F.col("near") == F.col("_node"), "left").select(
            "node", "old", F.least("near", F.coalesce("_next", "near")).alias("component")), "graph-names")
        names = moved.select("node", "component")
        if not moved.where("component < old").head(1):
            return names
