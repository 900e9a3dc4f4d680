"""Compute connected components without collecting the graph to the driver."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from shelfmark.llm.joins import Lookup
from shelfmark.sources.scratch import materialize


def connected_components(edges: DataFrame) -> Lookup:
    """Map each node to its component's smallest node, given materialized ``(node, root)`` edges.

    The smallest node itself has no row. Each iteration applies pointer jumping to a node's smallest
    edge and reconnects its other edges to their endpoints' smallest neighbours. Path lengths halve,
    so few iterations are needed. Each iteration is materialized, and high-degree nodes are only
    ever aggregated or salted.
    """
    edges = _orient_edges(edges, col("node"), col("root"))
    while True:
        parents = Lookup(edges.groupBy("node").agg(F.min("root").alias("root")), "node")
        joined_edges = parents.join(
            parents.join(edges, root="next"), "left", root="beyond", node="root"
        )
        is_parent_edge = col("root") == col("next")
        if joined_edges.filter(~is_parent_edge | col("beyond").isNotNull()).isEmpty():
            return parents
        src = when(is_parent_edge, col("node")).otherwise(col("next"))
        edges = materialize(
            _orient_edges(joined_edges, src, coalesce("beyond", "root"))
        )


def _orient_edges(edges: DataFrame, src: Column, dst: Column) -> DataFrame:
    endpoints = greatest(src, dst).alias("node"), least(src, dst).alias("root")
    return edges.filter(src != dst).select(*endpoints)
