"""Queries for exact triangle counting and enumeration over the edge table."""

from pyspark.sql import DataFrame, SparkSession

from trisketch.operators.graph import baskets, colors, estimators, reports, triangles
from trisketch.plans.scratch import scratch_path
from trisketch.queries import inputs, sql
from trisketch.queries.inputs import COLORING
from trisketch.sources.tables import read_table, write_table


def triangle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the graph's triangles."""
    return triangles.triangle_count(inputs.edges(spark, data_dir))


TRIANGLE_COUNT_SQL = f"WITH {sql.GRAPH} SELECT count(*) AS triangles FROM triangles"


def triangle_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the exact triangle count with the input size and run parameters."""
    edges_df = inputs.edges(spark, data_dir)
    hashes = inputs.hashes(spark, data_dir)
    return reports.triangle_report(edges_df, COLORING.colors, hashes, exact=True)


TRIANGLE_REPORT_SQL = f"""
WITH {sql.GRAPH}
SELECT (SELECT count(*) FROM graph_edges) AS n_edges, 4 AS colors,
    (SELECT count(*)::INTEGER FROM color_hashes) AS runs, 'exact' AS method,
    count(*)::DOUBLE AS triangles
FROM triangles"""


def list_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a table with one row per triangle for downstream jobs."""
    triangles_df = triangles.list_triangles(inputs.edges(spark, data_dir))
    return write_table(triangles_df, scratch_path(spark, "triangle-table"))


LIST_TRIANGLES_SQL = f"WITH {sql.GRAPH} SELECT * FROM triangles"


def triangle_count_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count edges and triangles per batch, treating each batch as a separate graph."""
    return triangles.triangle_count_by(inputs.edges(spark, data_dir), ["batch_id"])


TRIANGLE_COUNT_BY_BATCH_SQL = f"""
WITH edges AS (
    SELECT DISTINCT batch_id, least(src, dst) AS src, greatest(src, dst) AS dst
    FROM graph_edges WHERE src <> dst),
{sql.triangles("batch_id")}
SELECT batch_id, (SELECT count(*) FROM edges e WHERE e.batch_id = b.batch_id) AS edges,
    (SELECT count(*) FROM triangles t WHERE t.batch_id = b.batch_id) AS triangles
FROM (SELECT DISTINCT batch_id FROM graph_edges) b"""


def triangle_count_by_part(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count edges and triangles within each of four random edge partitions."""
    return estimators.triangle_count_by_part(inputs.edges(spark, data_dir), parts=4)


def triangle_count_by_color(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count edges and triangles within each colour class."""
    return colors.triangle_count_by_color(inputs.edges(spark, data_dir), COLORING)


TRIANGLE_COUNT_BY_COLOR_SQL = f"""
WITH {sql.GRAPH}
SELECT c::INTEGER AS color,
    (SELECT count(*) FROM edges WHERE {sql.color("src")} = c AND {sql.color("dst")} = c) AS edges,
    (SELECT count(*) FROM triangles
     WHERE {sql.color("u")} = c AND {sql.color("v")} = c AND {sql.color("w")} = c) AS triangles
FROM range(4) r(c)"""


def triangles_by_color_triple(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count triangles grouped by the sorted colours of their vertices."""
    return colors.triangles_by_color_triple(inputs.edges(spark, data_dir), COLORING)


TRIANGLES_BY_COLOR_TRIPLE_SQL = f"""
WITH {sql.GRAPH},
colored AS (
    SELECT list_sort([{sql.color("u")}, {sql.color("v")}, {sql.color("w")}]) AS triple
    FROM triangles)
SELECT c1::INTEGER AS c1, c2::INTEGER AS c2, c3::INTEGER AS c3,
    (SELECT count(*) FROM colored WHERE triple = [c1, c2, c3]) AS triangles
FROM range(4) x(c1), range(4) y(c2), range(4) z(c3) WHERE c1 <= c2 AND c2 <= c3"""


def exact_triangles_colored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact triangle count by summing over all colour triples."""
    return colors.exact_triangles_colored(inputs.edges(spark, data_dir), COLORING)


EXACT_TRIANGLES_COLORED_SQL = TRIANGLE_COUNT_SQL


def copurchase_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and estimate the triangles among parts that were ordered together."""
    line_items_df = read_table(spark, data_dir, "lineitem")
    return baskets.copurchase_triangles(
        line_items_df.selectExpr("l_orderkey AS basket", "l_partkey AS item"), COLORING
    )


COPURCHASE_TRIANGLES_SQL = f"""
WITH edges AS (
    SELECT DISTINCT x.l_partkey AS src, y.l_partkey AS dst
    FROM lineitem x JOIN lineitem y ON x.l_orderkey = y.l_orderkey AND x.l_partkey < y.l_partkey),
{sql.DEGREES},
{sql.triangles()}
SELECT (SELECT count(*) FROM degrees) AS vertices, (SELECT count(*) FROM edges) AS edges,
    count(*) AS triangles,
    16 * count(*) FILTER ({sql.is_monochromatic("u v w", 4, 1234, 567)}) AS estimate
FROM triangles"""
