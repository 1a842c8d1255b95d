"""Distributed connected components using hooking and pointer jumping."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, greatest, least, when

from slotcast.sources.storage import Materializer


def connected_components(edges: DataFrame, materialize: Materializer) -> DataFrame:
    """Return each ``node`` in a two-column edge list with its ``label``, the smallest node in its component.

    In each iteration, every node hooks onto its smallest neighbour and then jumps to that node's smallest neighbour.
    The remaining edges are relabelled to the hook targets. Path lengths at least halve, and the edge count never
    grows. Each iteration is materialized, which truncates lineage and lets Spark split joins skewed by a hub node.
    """
    edges = _orient_edges(edges, *edges.columns)
    while True:
        endpoints = edges.select(
            explode(array("child", "parent")).alias("node"), "parent"
        )
        nodes = materialize(
            endpoints.groupBy("node").agg(
                F.min("parent").alias("label"), F.max("parent").alias("farthest")
            )
        )
        # Converged once the graph is a star forest: each node is the parent in all its edges or has a single parent.
        if nodes.filter("label < farthest").isEmpty():
            return nodes.select("node", "label")

        for endpoint in ("child", "parent"):
            edges = edges.join(
                nodes.select(
                    col("node").alias(endpoint), col("label").alias(f"{endpoint}_label")
                ),
                endpoint,
            )
        new_child = when(col("parent") == col("child_label"), col("child")).otherwise(
            col("child_label")
        )
        edges = materialize(
            _orient_edges(edges, new_child, "parent_label").filter("child > parent")
        )


def _orient_edges(edges: DataFrame, src: Column | str, dst: Column | str) -> DataFrame:
    return edges.select(
        greatest(src, dst).alias("child"), least(src, dst).alias("parent")
    )
