"""Connected components of a large graph, by rounds of joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changepulse.sources.workspace import drop_staged, stage


def _to_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Tie the neighbours of every node, and the node itself, to the smallest of them all.

    ``links`` holds ``node, other``. The smallest neighbour is found by an
    aggregation that combines in each task, and joined back to the links, so
    a node with very many neighbours is never gathered in one place.
    """
    smallest = links.groupBy("node").agg(F.min("other").alias("least"))
    smallest = smallest.select("node", F.least("node", "least").alias("least"))
    tied = links.join(smallest, "node")
    if larger_only:
        tied = tied.where("other > node")
    tied = tied.select(F.col("other").alias("node"), F.col("least").alias("other"))
    return tied if larger_only else tied.unionByName(smallest.withColumnRenamed("least", "other"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the undirected links ``a, b`` (LONG).

    The component is its smallest node. Each round first ties the larger
    neighbours of every node to its smallest neighbour, then does so for the
    smaller ones; the paths shrink until every node hangs on its component.
    Rounds grow with the logarithm of the graph. Each writes its links to the
    shared folder, which cuts the lineage and survives lost executors, and
    removes those of the round before. Nodes without a link to another node
    are absent.
    """
    now = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
    now = stage(now.where("node > other").distinct())
    before = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before:
            return now.select("node", F.col("other").alias("component"))
        before = state
        both = now.unionByName(now.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = _to_smallest(both, larger_only=True).distinct()
        shorter = stage(_to_smallest(large, larger_only=False).where("node > other").distinct())
        drop_staged(now)
        now = shorter
