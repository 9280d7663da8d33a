"""Distributed connected components for graphs too large for a single machine.

Alternates large-star and small-star steps (Kiveris et al., 2014). Neither increases the edge count,
and even long chains converge in a logarithmic number of steps. Neighbours are only ever aggregated
and joined, so even a highly skewed node with a third of all edges is spread across many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from clippulse.llm.frames import Workspace
from clippulse.operators.joins import join_many_to_one


def connected_components(input_edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Return ``node, root`` for each non-root node, where the root is its component's minimum node.

    ``input_edges`` has two node columns. Duplicate edges, self-loops and nulls are ignored.
    """
    node_columns = input_edges.columns
    oriented = input_edges.select(
        greatest(*node_columns).alias("node"), least(*node_columns).alias("root")
    )
    edges = workspace.store(oriented.filter("node != root").distinct())
    while not _has_converged(edges):
        edges = workspace.store(_small_star(_large_star(edges)))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its smaller endpoint's minimum neighbour, if that is smaller still."""
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF("root", "least")
    joined = join_many_to_one(edges, min_neighbours, ["root"], "left")
    return joined.select("node", coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    source_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    joined = join_many_to_one(edges, min_neighbours, ["node"])
    return joined.select(
        source_node.alias("node"), col("least").alias("root")
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (node, points)")
    degrees = endpoints.groupBy("node").agg(
        F.max("points").alias("points"), count("*").alias("edges")
    )
    return degrees.filter("points AND edges > 1").count() == 0
