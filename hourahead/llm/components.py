"""Connected components by alternating large-star and small-star (Kiveris and others, 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourahead.llm.frames import join_aggregates, stage


def connected_components(links: DataFrame) -> DataFrame:
    """Given a two-column edge list, map each ``id`` to its ``component``, the smallest reachable id.

    The smallest id of each component is omitted. The number of iterations is logarithmic in the
    component size. Each step is a pre-aggregated minimum and a join, so no task has to hold a
    node's full adjacency list.
    """
    pairs = links.toDF("a", "b").filter("a != b")
    edges = stage(
        pairs.selectExpr("greatest(a, b) as high", "least(a, b) as low").distinct()
    )
    while not _is_star_forest(edges):
        edges = stage(_small_star(stage(_large_star(edges))))
    return edges.toDF("id", "component")


def _with_min_neighbour(edges: DataFrame, node_col: str) -> DataFrame:
    """Add ``lowest``, the minimum smaller neighbour of ``node_col``, or null if it has none."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF(node_col, "lowest")
    return join_aggregates(edges, min_neighbours, [node_col], "left")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood."""
    return _with_min_neighbour(edges, "low").selectExpr(
        "high", "coalesce(lowest, low) as low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    relinked = _with_min_neighbour(edges, "high").selectExpr(
        "if(low = lowest, high, low)", "lowest"
    )
    return relinked.toDF("high", "low").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node with a smaller neighbour has no other neighbours."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) as (node, is_high)")
    nodes = endpoints.groupBy("node").agg(
        F.expr("bool_or(is_high) and count(*) > 1 as is_inner")
    )
    return nodes.filter("is_inner").count() == 0
