"""Distributed connected components for graphs that are too large for one machine.

Implements the alternating large-star/small-star algorithm of Kiveris et al., "Connected Components
in MapReduce and Beyond" (2014). The edge count never grows, even long chains converge in a few
iterations, and no step materialises a node's adjacency list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.frames import stored


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``pairs`` is a two-column edge list. Duplicate edges are allowed; self-loops and edges with a
    null endpoint are ignored.
    """
    pairs = pairs.toDF("a", "b").filter(F.col("a") != F.col("b"))
    edges = pairs.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    )
    edges = stored(edges.distinct(), "edges")
    while True:
        nodes = stored(_min_neighbours(edges), "nodes")
        if nodes.filter(F.col("degree") > 1).isEmpty():
            return edges
        edges = stored(_small_star(stored(_large_star(edges, nodes), "edges")), "edges")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    """Return the minimum neighbour and degree of each node that has a smaller neighbour."""
    endpoints = edges.union(edges.select("root", F.lit(None)))
    nodes = endpoints.groupBy("node").agg(
        F.min("root").alias("least"), F.count("*").alias("degree")
    )
    return nodes.filter(F.col("least").isNotNull())


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    joined = edges.join(nodes.withColumnRenamed("node", "root"), "root", "left")
    return joined.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    min_roots = stored(edges.groupBy("node").agg(F.min("root").alias("least")), "nodes")
    new_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = edges.join(min_roots, "node")
    return joined.select(
        new_node.alias("node"), F.col("least").alias("root")
    ).distinct()
