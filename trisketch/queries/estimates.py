"""Queries that estimate the edge table's triangle count by sampling."""

from pyspark.sql import DataFrame, SparkSession

from trisketch.operators.graph import estimators, reports
from trisketch.queries import inputs, sql


def _estimate_summary_sql(color_counts: str) -> str:
    return f"""{sql.GRAPH},
estimates AS (
    SELECT colors, colors * colors * (
        SELECT count(*) FROM triangles WHERE {sql.is_monochromatic("u v w", "colors")}) AS estimate
    FROM color_hashes, unnest([{color_counts}]) c(colors)),
spreads AS (
    SELECT colors, min(estimate) AS min_estimate, median(estimate::DOUBLE) AS median_estimate,
        max(estimate) AS max_estimate
    FROM estimates GROUP BY colors)"""


def approx_triangles_colors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one 4-color estimate per run, with its sampled edge and triangle counts."""
    edges_df = inputs.edges(spark, data_dir)
    hashes = inputs.hashes(spark, data_dir)
    return estimators.approx_triangles_colors(edges_df, 4, hashes)


APPROX_TRIANGLES_COLORS_SQL = f"""
WITH {sql.GRAPH}
SELECT *, 16 * sampled_triangles AS estimate FROM (
    SELECT run,
        (SELECT count(*) FROM edges WHERE {sql.is_monochromatic("src dst", 4)}) AS sampled_edges,
        (SELECT count(*) FROM triangles WHERE {sql.is_monochromatic("u v w", 4)}) AS sampled_triangles
    FROM color_hashes)"""


def median_triangle_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running median of the 4-color estimates to show convergence across runs."""
    edges_df = inputs.edges(spark, data_dir)
    hashes = inputs.hashes(spark, data_dir)
    return estimators.median_triangle_estimate(edges_df, 4, hashes)


MEDIAN_TRIANGLE_ESTIMATE_SQL = f"""
SELECT count(*)::INTEGER AS runs, median(estimate::DOUBLE) AS median_estimate
FROM color_hashes last JOIN ({APPROX_TRIANGLES_COLORS_SQL}) e ON e.run <= last.run
GROUP BY last.run"""


def color_count_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the estimates for 2, 4, 8 and 16 colors with the exact triangle count."""
    edges_df = inputs.edges(spark, data_dir)
    hashes = inputs.hashes(spark, data_dir)
    return estimators.color_count_accuracy(edges_df, [2, 4, 8, 16], hashes)


COLOR_COUNT_ACCURACY_SQL = f"""
WITH {_estimate_summary_sql("2, 4, 8, 16")}
SELECT colors, n AS triangles, min_estimate, median_estimate, max_estimate,
    abs(median_estimate - n) / nullif(n, 0) AS rel_err
FROM spreads, (SELECT count(*) AS n FROM triangles)"""


def adaptive_color_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Halve the color count, starting from 256, until the per-run estimates agree within 5%."""
    edges_df = inputs.edges(spark, data_dir)
    hashes = inputs.hashes(spark, data_dir)
    return estimators.adaptive_color_estimate(
        edges_df, hashes, start_colors=256, median_to_spread=20
    )


ADAPTIVE_COLOR_ESTIMATE_SQL = f"""
WITH {_estimate_summary_sql("256, 128, 64, 32, 16, 8, 4, 2, 1")},
judged AS (
    SELECT *,
        median_estimate > 0 AND median_estimate >= 20 * (max_estimate - min_estimate) AS agreed
    FROM spreads)
SELECT * FROM judged WHERE colors >= (SELECT coalesce(max(colors), 1) FROM judged WHERE agreed)"""


def approx_triangles_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the triangle count by randomly splitting the edges into 2, 4 and 8 partitions."""
    return estimators.approx_triangles_partitions(
        inputs.edges(spark, data_dir), [2, 4, 8]
    )


def approx_triangles_as_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a fast estimate from the triangles within each existing Spark partition."""
    return estimators.approx_triangles_as_partitioned(inputs.edges(spark, data_dir))


def compare_estimators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the median 4-color estimate with the 4-partition estimate."""
    edges_df = inputs.edges(spark, data_dir)
    hashes = inputs.hashes(spark, data_dir)
    return reports.compare_estimators(edges_df, 4, hashes)
