"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadcast.sources.workspace import written


def components(edges: DataFrame) -> DataFrame:
    """node and component (the smallest node reachable) for every node of the edges (a, b).

    Nodes may be of any type that has an order, a struct included.

    Each round takes the smallest label among a node and its neighbours, then
    the label of that label, so long chains shrink by more than half. Minima
    combine before the shuffle, so a hub with many neighbours is no hot key.
    """
    both = written(edges.where("a <> b").select("a", "b").unionByName(edges.where("a <> b").select(
        F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "edges")
    labels = written(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near"))
                     .select("node", F.least("node", "near").alias("component")), "labels")
    while True:
        spread = (both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("component").alias("near"))
                  .join(labels, F.col("a") == F.col("node"))
                  .select("node", F.col("component").alias("old"), F.least("component", "near").alias("component")))
        spread = written(spread, "labels")
        jump = spread.select(F.col("node").alias("component"), F.col("component").alias("further"))
        following = written(spread.join(jump, "component", "left").select(
            "node", "old", F.coalesce(F.least("component", "further"), "component").alias("component")), "labels")
        changed = following.where("old <> component").limit(1).count()
        labels = following.select("node", "component")
        if not changed:
            return labels
