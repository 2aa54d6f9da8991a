"""Core and truss decompositions for finding the dense subgraphs of a graph."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from trisketch.operators.graph.clustering import edge_support
from trisketch.operators.graph.edges import canonical_edges
from trisketch.operators.graph.levels import compute_member_levels
from trisketch.operators.graph.seating import EDGE_ENDPOINTS, TRIANGLE_EDGES
from trisketch.operators.graph.triangles import OrientedGraph, list_triangles
from trisketch.plans.combine import stack


def core_numbers(edges: DataFrame) -> DataFrame:
    """Return ``(vertex, core)``: the largest k for which each vertex belongs to the k-core."""
    levels = compute_member_levels(canonical_edges(edges), EDGE_ENDPOINTS)
    return levels.selectExpr("vertex", "int(level) AS core")


def truss_numbers(edges: DataFrame) -> DataFrame:
    """Return ``(src, dst, truss)``: the largest k for which each edge is in the ``k_truss``."""
    graph = OrientedGraph(edges)
    levels = compute_member_levels(graph.triangles(), TRIANGLE_EDGES)
    return (
        stack(graph.edges(), levels)
        .groupBy("src", "dst")
        .agg(expr("int(coalesce(max(level), 0) + 2) AS truss"))
    )


def k_truss(edges: DataFrame, k: int) -> DataFrame:
    """Return ``(src, dst, support)`` for the edges of the k-truss.

    The k-truss is the largest subgraph in which every edge belongs to at least k - 2 triangles.
    """
    if k < 2:
        raise ValueError(f"k must be 2 or more, not {k}")
    if k == 2:
        return edge_support(edges)
    levels = compute_member_levels(list_triangles(edges), TRIANGLE_EDGES, needed=k - 2)
    return levels.selectExpr("src", "dst", "groups AS support")
