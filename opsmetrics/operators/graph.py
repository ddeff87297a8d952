"""Connected components, by alternating large-star and small-star steps.

Each step rewires edges towards the smallest neighbour, so the number of rounds grows with the
logarithm of the longest chain. Every round is a minimum per node and a join, and is written to the
shared checkpoint folder, which cuts the lineage and lets a lost executor resume from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsmetrics.sources.sinks import stored


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours to the smallest node that it sees."""
    if larger:
        seen = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    else:
        seen = edges
    low = seen.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
    linked = seen.join(low, "u")
    if larger:
        moved = linked.filter(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("low").alias("v"))
    else:
        moved = linked.select(F.col("v").alias("u"), F.col("low").alias("v")).union(
            low.select("u", F.col("low").alias("v")))
    return moved.filter(F.col("u") > F.col("v")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node.

    ``edges`` has two columns of one orderable type; direction and repeats don't matter, and edges
    with a NULL end are ignored. Returns (``node``, ``label``) for every node that is linked with a
    smaller one; a node without a row is the smallest of its component, or linked with nothing.
    """
    a, b = (F.col(f"`{c}`") for c in edges.columns)
    edges = stored(edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                   .filter(a.isNotNull() & b.isNotNull() & (a != b)).distinct())
    state = None
    while True:
        edges = stored(_star(_star(edges, larger=True), larger=False))
        # Stars are a fixed point; the edge set's count and checksum tell when nothing moves.
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("label"))
        state = now


def shared_value_components(nodes: DataFrame, edges: DataFrame, node: str, via: str) -> DataFrame:
    """Component label of every node: the smallest node id connected to it.

    ``nodes`` has one column ``node`` (ids, no NULLs); ``edges`` has columns ``node`` and ``via``:
    two nodes sharing a ``via`` value are connected. Returns (``node``, ``label``).
    """
    hubs = edges.groupBy(via).agg(F.min(node).alias("_hub"))
    labels = connected_components(edges.join(hubs, via).select(node, "_hub"))
    return (
        nodes.select(node).distinct().join(labels.withColumnRenamed("node", node), node, "left")
        .select(node, F.coalesce("label", node).alias("label"))
    )
