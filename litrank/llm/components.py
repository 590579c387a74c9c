"""Connected components of a graph given as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from litrank.sources.scratch import materialize


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Given edges (high, low) with high > low, return one edge from each id to the smallest id in its component.

    Component roots have no row of their own. Large-star and small-star steps alternate (Kiveris et
    al., 2014), so a chain converges in a logarithmic number of iterations. Each step is an aggregation and
    a join, and never collects an adjacency list.
    """
    edges = materialize(edges)
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _with_parent(edges: DataFrame, endpoint_col: str) -> DataFrame:
    """Add `parent`, the minimum lower-id neighbour of the vertex in `endpoint_col`, or null if there is none.

    The join key is wrapped in an array so that it differs from the grouping key. Otherwise Spark cannot split
    the skewed partition of a high-degree vertex.
    """
    parents = (
        edges.groupBy("high")
        .agg(F.min("low").alias("parent"))
        .select(array("high").alias("id"), "parent")
    )
    return edges.withColumn("id", array(endpoint_col)).join(parents, "id", "left")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace the lower endpoint of each edge with its parent, if it has one."""
    return _with_parent(edges, "low").select(
        "high", coalesce("parent", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each vertex and all its lower-id neighbours to the smallest of them."""
    high = when(col("low") == col("parent"), col("high")).otherwise(col("low"))
    return (
        _with_parent(edges, "high")
        .select(high.alias("high"), col("parent").alias("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every vertex with a lower-id neighbour has exactly one edge."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "id"))
    degrees = endpoints.groupBy("id").agg(
        F.max("is_high").alias("is_high"), count("*").alias("n_links")
    )
    return degrees.filter((col("is_high") == 1) & (col("n_links") > 1)).count() == 0
