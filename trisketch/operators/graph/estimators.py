"""Sampling-based triangle count estimators.

Node colouring (Pagh and Tsourakakis, 2012) keeps the edges whose endpoints share one of C colours;
edge partitioning keeps the triangles that fall within one of C random parts. Both sample a triangle
with probability about ``1/C^2``, so the count is scaled by ``C^2``.

All samples in one call share a single adjacency list intersection. Each list entry is tagged with
the samples that contain it, and triangles are aggregated into one counter per sample.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, inline, spark_partition_id

from trisketch.arguments import require_positive
from trisketch.functions.coloring import (
    MAX_COMPILED_PREDICATES,
    ONE_COLOR,
    ColorHash,
    Coloring,
    coloring_array,
    build_colorings,
    monochromatic_mask_sql,
    is_monochromatic,
    is_monochromatic_in_any,
)
from trisketch.functions.numeric import relative_error
from trisketch.operators.graph.edges import (
    edge_hash_sql,
    normalize_endpoints,
    with_parts,
)
from trisketch.operators.graph.triangles import OrientedGraph, triangle_count_by
from trisketch.plans.combine import sum_by_key, distinct_keys, stack
from trisketch.plans.scratch import materialize
from trisketch.sources.tables import create_single_row_df


def sample_edges_by_color(edges: DataFrame, colorings: Sequence[Coloring]) -> DataFrame:
    """Return the edges that are monochromatic under at least one colouring.

    All runs share this sample, so repeating an estimate never shuffles an edge twice.
    """
    if any(coloring.colors == 1 for coloring in colorings):
        return edges
    return edges.filter(is_monochromatic_in_any(colorings, "src", "dst"))


def explode_monochromatic(
    df: DataFrame, colorings: Sequence[Coloring], *vertex_cols: str
) -> DataFrame:
    """Emit each row, with ``colors`` and ``run``, per colouring that makes it monochromatic."""
    exploded = df.select("*", inline(coloring_array(colorings)))
    return exploded.filter(is_monochromatic(*vertex_cols)).drop("a", "b")


def color_estimates(
    edges: DataFrame, colorings: Sequence[Coloring], keys: Sequence[str] = ()
) -> DataFrame:
    """Return ``(*keys, colors, run, sampled_triangles, estimate)`` per graph and colouring."""
    sample = OrientedGraph(sample_edges_by_color(edges, colorings), keys)
    return _estimate_from_sample(sample, colorings, distinct_keys(edges, keys))


def approx_triangles_colors(
    edges: DataFrame, colors: int, hashes: Sequence[ColorHash]
) -> DataFrame:
    """Return ``(run, sampled_edges, sampled_triangles, estimate)`` for each colouring hash."""
    colorings = build_colorings([colors], hashes)
    sample = OrientedGraph(sample_edges_by_color(edges, colorings))
    estimates = _estimate_from_sample(
        sample, colorings, create_single_row_df(edges.sparkSession), with_edges=True
    )
    return estimates.select("run", "sampled_edges", "sampled_triangles", "estimate")


def median_color_estimate(
    edges: DataFrame, colors: int, hashes: Sequence[ColorHash], keys: Sequence[str] = ()
) -> DataFrame:
    """Return ``(*keys, median_estimate)`` over all hashes; runs with no triangles count as 0."""
    estimates = color_estimates(edges, build_colorings([colors], hashes), keys)
    return estimates.groupBy(*keys).agg(expr("median(estimate) AS median_estimate"))


def median_triangle_estimate(
    edges: DataFrame, colors: int, hashes: Sequence[ColorHash]
) -> DataFrame:
    """Return ``(runs, median_estimate)``: the running median of the estimates, ordered by run."""
    return color_estimates(edges, build_colorings([colors], hashes)).selectExpr(
        "row_number() OVER (PARTITION BY colors ORDER BY run) AS runs",
        "percentile(estimate, 0.5) OVER (PARTITION BY colors ORDER BY run) AS median_estimate",
    )


def color_count_accuracy(
    edges: DataFrame, color_counts: Sequence[int], hashes: Sequence[ColorHash]
) -> DataFrame:
    """Return the range of the estimates and the median's relative error for each colour count."""
    colorings = build_colorings(color_counts, hashes)
    exact_baseline = [] if 1 in color_counts else [ONE_COLOR]
    return (
        _summarize_estimates(color_estimates(edges, exact_baseline + colorings))
        .withColumn(
            "triangles", expr("max(if(colors = 1, max_estimate, NULL)) OVER ()")
        )
        .filter(col("colors").isin(*color_counts))
        .select(
            "colors",
            "triangles",
            "min_estimate",
            "median_estimate",
            "max_estimate",
            relative_error("median_estimate", "triangles").alias("rel_err"),
        )
    )


def adaptive_color_estimate(
    edges: DataFrame,
    hashes: Sequence[ColorHash],
    start_colors: int = 256,
    median_to_spread: int = 20,
    halvings_per_pass: int = 3,
) -> DataFrame:
    """Halve the colour count until the estimates converge, returning one row per count tried.

    Estimates converge when their median is positive and at least ``median_to_spread`` times their
    range. Halving only merges colours, so one pass over the densest sample covers several halvings.
    """
    require_positive(start_colors=start_colors, halvings_per_pass=halvings_per_pass)
    color_counts = [start_colors >> step for step in range(start_colors.bit_length())]
    threshold = f"{median_to_spread} * (max_estimate - min_estimate)"
    converged = expr(
        f"median_estimate > 0 AND median_estimate >= {threshold} AS agreed"
    )
    summaries = []
    for start in range(0, len(color_counts), halvings_per_pass):
        colorings = build_colorings(
            color_counts[start : start + halvings_per_pass], hashes
        )
        summary = materialize(
            _summarize_estimates(color_estimates(edges, colorings)).select(
                "*", converged
            ),
            "estimates",
            agreed_at="max(if(agreed, colors, 0))",
        )
        summaries.append(summary.frame)
        if summary.metrics["agreed_at"]:
            break
    return stack(*summaries).filter(f"colors >= {summary.metrics['agreed_at']}")


def triangle_count_by_part(edges: DataFrame, parts: int, seed: int = 0) -> DataFrame:
    """Return ``(part, edges, triangles)`` per part of ``split_edges``, including empty parts."""
    require_positive(parts=parts)
    all_parts = edges.sparkSession.range(parts).selectExpr("int(id) AS part")
    return triangle_count_by(
        with_parts(normalize_endpoints(edges), parts, seed), ["part"], all_parts
    )


def approx_triangles_partitions(
    edges: DataFrame,
    part_counts: Sequence[int],
    seed: int = 0,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return ``(*keys, parts, sampled_triangles, estimate)`` for each part count.

    Edges are partitioned as in ``split_edges``. Each partitioning refines the one given by the
    greatest common divisor of the counts, so triangles are searched for only once, within those
    coarser parts.
    """
    require_positive(parts=min(part_counts, default=0))
    gcd_parts = math.gcd(*part_counts)
    graph = OrientedGraph(
        with_parts(normalize_endpoints(edges, keys), gcd_parts, seed), [*keys, "part"]
    )

    def same_part_sql(parts: int) -> str:
        hashes = (
            edge_hash_sql(endpoint, "w", seed) for endpoint in "uv" if parts > gcd_parts
        )
        return (
            " AND ".join(f"pmod({h}, {parts}) = pmod(mark, {parts})" for h in hashes)
            or "true"
        )

    predicates = {f"{parts} AS parts": same_part_sql(parts) for parts in part_counts}
    counts = _count_samples(
        graph, distinct_keys(edges, keys), edge_hash_sql("u", "v", seed), predicates
    )
    return counts.withColumn("estimate", expr("sampled_triangles * parts * parts"))


def approx_triangles_as_partitioned(edges: DataFrame) -> DataFrame:
    """Return one ``(pieces, edges, sampled_triangles, estimate)`` row using the input partitioning.

    Each Spark partition (piece) is treated as a separate graph; ``edges`` sums their edge counts.
    The within-partition triangle count is divided by the probability that three edges share a
    partition, given the partition sizes. This assumes random row order: the estimate is biased
    upward if related rows are clustered, or if an edge is duplicated across partitions.
    ``approx_triangles_partitions`` has neither bias and does not depend on cluster configuration.
    """
    partition_counts = triangle_count_by(
        edges.withColumn("piece", spark_partition_id()), ["piece"]
    )
    triples_sql = "(double({0}) * ({0} - 1) * ({0} - 2))".format
    scale = f"try_divide({triples_sql('sum(edges)')}, sum({triples_sql('edges')}))"
    return partition_counts.selectExpr(
        "count(*) AS pieces",
        "coalesce(sum(edges), 0) AS edges",
        "coalesce(sum(triangles), 0) AS sampled_triangles",
        f"coalesce(sum(triangles) * {scale}, 0) AS estimate",
    )


def _estimate_from_sample(
    sample: OrientedGraph,
    colorings: Sequence[Coloring],
    graph_keys: DataFrame,
    with_edges: bool = False,
) -> DataFrame:
    if len(colorings) <= MAX_COMPILED_PREDICATES:
        id_exprs = (f"{c.colors} AS colors, {c.hash.run}L AS run" for c in colorings)
        predicates = (
            f"mark & {1 << i} > 0 AND {c.unites('u', 'w')}"
            for i, c in enumerate(colorings)
        )
        edge_predicates = (
            [c.unites("src", "dst") for c in colorings] if with_edges else []
        )
        mask = monochromatic_mask_sql(colorings, "u", "v")
        counts = _count_samples(
            sample, graph_keys, mask, dict(zip(id_exprs, predicates)), edge_predicates
        )
    else:
        run_keys = [*sample.keys, "colors", "run"]
        all_runs = graph_keys.select("*", inline(coloring_array(colorings))).select(
            *run_keys
        )
        sampled_triangles = explode_monochromatic(
            sample.triangles(), colorings, "u", "v", "w"
        )
        increments = [
            sampled_triangles.selectExpr(*run_keys, "1L AS sampled_triangles")
        ]
        if with_edges:
            sampled_edges = explode_monochromatic(
                sample.edges(), colorings, "src", "dst"
            )
            increments.append(
                sampled_edges.selectExpr(*run_keys, "1L AS sampled_edges")
            )
        counts = sum_by_key(run_keys, all_runs, *increments)
    return counts.withColumn("estimate", expr("sampled_triangles * colors * colors"))


def _count_samples(
    graph: OrientedGraph,
    groups: DataFrame,
    mark_sql: str,
    predicates: Mapping[str, str],
    edge_predicates: Sequence[str] = (),
) -> DataFrame:
    """Count ``sampled_triangles`` per group and sample.

    ``predicates`` maps the SQL for a sample's identifying columns to its triangle predicate. If
    ``edge_predicates`` has one entry per sample, the same aggregation counts ``sampled_edges``.
    """
    keys = groups.columns
    counters = {f"n{i}": pred for i, pred in enumerate(predicates.values())}
    partial_counts = [graph.tally(mark_sql, counters).select(*keys, *counters)]
    samples = [
        f"{id_expr}, {n} AS sampled_triangles"
        for id_expr, n in zip(predicates, counters)
    ]
    if edge_predicates:
        edge_flags = (f"int({pred}) AS m{i}" for i, pred in enumerate(edge_predicates))
        partial_counts.append(graph.edges().selectExpr(*keys, *edge_flags))
        samples = [
            f"{sample}, m{i} AS sampled_edges" for i, sample in enumerate(samples)
        ]
    structs = ", ".join(f"struct({sample})" for sample in samples)
    return sum_by_key(keys, groups, *partial_counts).selectExpr(
        *keys, f"inline(array({structs}))"
    )


def _summarize_estimates(estimates: DataFrame) -> DataFrame:
    return estimates.groupBy("colors").agg(
        expr("min(estimate) AS min_estimate"),
        expr("median(estimate) AS median_estimate"),
        expr("max(estimate) AS max_estimate"),
    )
