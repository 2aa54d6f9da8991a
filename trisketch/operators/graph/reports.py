"""One-row-per-graph reports of triangle estimates and counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from trisketch.arguments import require_positive
from trisketch.functions.coloring import ColorHash
from trisketch.operators.graph.estimators import (
    approx_triangles_partitions,
    median_color_estimate,
)
from trisketch.operators.graph.triangles import triangle_count_by
from trisketch.plans.combine import outer_join_all
from trisketch.plans.concurrency import run_concurrently


def compare_estimators(
    edges: DataFrame,
    colors: int,
    hashes: Sequence[ColorHash],
    seed: int = 0,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Compare the median colouring estimate with the partition estimate using ``colors`` parts."""
    metadata = _report_metadata(edges, colors, hashes, keys)
    estimates = run_concurrently(
        edges.sparkSession,
        lambda: median_color_estimate(edges, colors, hashes, keys),
        lambda: approx_triangles_partitions(edges, [colors], seed, keys),
    )
    return outer_join_all(keys, metadata, *estimates).selectExpr(
        *keys,
        "n_edges",
        "colors",
        "runs",
        "median_estimate AS color_estimate",
        "estimate AS partition_estimate",
    )


def triangle_report(
    edges: DataFrame,
    colors: int,
    hashes: Sequence[ColorHash],
    exact: bool,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return ``(*keys, n_edges, colors, runs, method, triangles)`` for each graph.

    ``triangles`` is the exact count if ``exact`` is true, otherwise the median estimate.
    """
    metadata = _report_metadata(edges, colors, hashes, keys)
    if exact:
        counts = triangle_count_by(edges, keys).selectExpr(
            *keys, "'exact' AS method", "double(triangles) AS triangles"
        )
    else:
        counts = median_color_estimate(edges, colors, hashes, keys).selectExpr(
            *keys, "'coloring' AS method", "median_estimate AS triangles"
        )
    return outer_join_all(keys, metadata, counts)


def _report_metadata(
    edges: DataFrame, colors: int, hashes: Sequence[ColorHash], keys: Sequence[str]
) -> DataFrame:
    require_positive(colors=colors, runs=len(hashes))
    return edges.groupBy(*keys).agg(
        expr("count(*) AS n_edges"),
        lit(colors).alias("colors"),
        lit(len(hashes)).alias("runs"),
    )
