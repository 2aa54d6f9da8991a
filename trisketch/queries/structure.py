"""Queries for dense subgraphs and connected components. Most iterate to a fixed point."""

from pyspark.sql import DataFrame, SparkSession

from trisketch.operators.graph import cliques, cohesion, components
from trisketch.queries import inputs


def k_truss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 5-truss, the maximal subgraph in which every edge is in at least three triangles."""
    return cohesion.k_truss(inputs.edges(spark, data_dir), k=5)


def truss_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each edge's truss number, the largest k for which it belongs to the k-truss."""
    return cohesion.truss_numbers(inputs.edges(spark, data_dir))


def core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vertex's core number, which must be at least k - 1 for it to be in a k-clique."""
    return cohesion.core_numbers(inputs.edges(spark, data_dir))


def component_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the vertices, edges and triangles in each connected component."""
    return components.component_triangles(inputs.edges(spark, data_dir))


def triangle_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlapping communities, defined as groups of triangles connected by shared edges."""
    return components.triangle_communities(inputs.edges(spark, data_dir))


def maximal_cliques(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all maximal cliques with at least three vertices."""
    return cliques.maximal_cliques(inputs.edges(spark, data_dir))
