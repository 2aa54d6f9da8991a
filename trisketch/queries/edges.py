"""Queries that clean, color, partition and replicate the rows of the edge table."""

from pyspark.sql import DataFrame, SparkSession

from trisketch.operators.graph import colors, edges
from trisketch.queries import inputs, sql
from trisketch.queries.inputs import COLORING


def edge_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct edges, duplicates, self-loops and rows with a null endpoint."""
    return edges.edge_count(inputs.edges(spark, data_dir))


EDGE_COUNT_SQL = f"""
WITH {sql.GRAPH}
SELECT count(*) AS n_edges, count(*) FILTER (src IS NULL OR dst IS NULL) AS null_rows,
    count(*) FILTER (src = dst) AS self_loops, (SELECT count(*) FROM edges) AS distinct_edges,
    count(*) FILTER (src <> dst) - (SELECT count(*) FROM edges) AS copies,
    (SELECT count(*) FROM degrees) AS vertices
FROM graph_edges"""


def canonical_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges of the simple undirected graph used for triangle counting."""
    return edges.canonical_edges(inputs.edges(spark, data_dir))


CANONICAL_EDGES_SQL = f"WITH {sql.EDGES} SELECT * FROM edges"


def adjacency_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vertex's sorted neighbors, in blocks of 1000 to bound the row size for hubs."""
    return edges.adjacency_lists(inputs.edges(spark, data_dir), block_size=1000)


ADJACENCY_LISTS_SQL = f"""
WITH {sql.GRAPH},
placed AS (
    SELECT *, ((row_number() OVER (PARTITION BY vertex ORDER BY neighbor) - 1) // 1000) AS block
    FROM arcs)
SELECT vertex, block::INTEGER AS block, degree, list(neighbor ORDER BY neighbor) AS neighbors
FROM placed JOIN degrees USING (vertex) GROUP BY ALL"""


def split_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the edges into four reproducible random partitions."""
    return edges.split_edges(inputs.edges(spark, data_dir), parts=4)


def color_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the colors of both endpoints to each edge row."""
    return colors.color_edges(inputs.edges(spark, data_dir), COLORING)


COLOR_EDGES_SQL = f"""
SELECT src, dst, {sql.color("src")} AS src_color, {sql.color("dst")} AS dst_color
FROM graph_edges WHERE src IS NOT NULL AND dst IS NOT NULL"""


def monochromatic_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the graph by keeping the edge rows whose endpoints have the same color."""
    return colors.monochromatic_edges(inputs.edges(spark, data_dir), COLORING)


MONOCHROMATIC_EDGES_SQL = f"""
SELECT src_color AS color, src, dst FROM ({COLOR_EDGES_SQL}) WHERE src_color = dst_color"""


def replicate_by_color_triple(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate each edge row to every color triple that contains its endpoint colors."""
    return colors.replicate_by_color_triple(inputs.edges(spark, data_dir), COLORING)


REPLICATE_BY_COLOR_TRIPLE_SQL = f"""
SELECT triple[1] AS c1, triple[2] AS c2, triple[3] AS c3, src, dst
FROM (SELECT *, list_sort([src_color, dst_color, i::INTEGER]) AS triple
      FROM ({COLOR_EDGES_SQL}), range(4) r(i))"""


def color_triple_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the edge rows and vertices per color triple for 2, 4, 8 and 16 colors."""
    return colors.color_triple_load(
        inputs.edges(spark, data_dir), [2, 4, 8, 16], COLORING.hash
    )


COLOR_TRIPLE_LOAD_SQL = f"""
WITH ends AS (
    SELECT colors, unnest([src, dst]) AS vertex,
        list_sort([{sql.color("src", "colors")}, {sql.color("dst", "colors")}, i::INT]) AS triple
    FROM graph_edges, (VALUES (2), (4), (8), (16)) c(colors), range(16) r(i)
    WHERE src IS NOT NULL AND dst IS NOT NULL AND i < colors)
SELECT colors, triple[1] AS c1, triple[2] AS c2, triple[3] AS c3,
    count(*) // 2 AS edge_rows, count(DISTINCT vertex) AS vertices
FROM ends GROUP BY ALL"""
