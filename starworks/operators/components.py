"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Long paths shrink
geometrically, the number of edges never grows, and every step is an aggregation and a join, so no
task ever holds a node's full adjacency list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from starworks.operators.joins import lookup_join
from starworks.sources.scratch import materialize_to_parquet, passes


def find_component_roots(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``input_edges`` has two non-null node columns. Root nodes are excluded from the result.
    """
    node_cols = input_edges.columns
    edges = input_edges.select(
        greatest(*node_cols).alias("node"), least(*node_cols).alias("root")
    )
    with passes() as stage:
        edges = stage(edges.filter(col("node") != col("root")).distinct())
        while not _is_star_forest(edges):
            edges = stage(_small_star(_large_star(edges)))
        return materialize_to_parquet(edges)


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    joined = lookup_join(
        edges, _min_neighbours(edges).withColumnRenamed("node", "root"), ["root"]
    )
    return joined.select("node", coalesce("smallest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    is_smallest = col("root") == col("smallest")
    source_node = when(is_smallest, col("node")).otherwise(col("root"))
    edges = lookup_join(edges, _min_neighbours(edges), ["node"], "inner")
    return edges.select(
        source_node.alias("node"), col("smallest").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (node, is_larger)"
    )
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("edges"), F.max("is_larger").alias("leaf")
    )
    return degrees.filter(col("leaf") & (col("edges") > 1)).isEmpty()
