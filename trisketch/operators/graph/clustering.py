"""Per-vertex and per-edge triangle counts, and the clustering metrics derived from them."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from trisketch.arguments import require_positive
from trisketch.functions.coloring import ONE_COLOR, ColorHash, build_colorings
from trisketch.operators.graph.edges import arcs, canonical_edges, degrees
from trisketch.operators.graph.estimators import explode_monochromatic
from trisketch.operators.graph.seating import TRIANGLE_EDGES
from trisketch.operators.graph.triangles import OrientedGraph, list_triangles
from trisketch.plans.combine import sum_by_key
from trisketch.plans.joins import Sized, lookup_join
from trisketch.plans.ranking import top_rows
from trisketch.plans.scratch import materialize


def edge_support(edges: DataFrame) -> DataFrame:
    """Return ``(src, dst, support)``: the number of triangles containing each edge."""
    graph = OrientedGraph(edges)
    triangle_edges = TRIANGLE_EDGES.rows(graph.triangles(), keep=["1L AS support"])
    return sum_by_key(["src", "dst"], graph.edges(), triangle_edges)


def vertex_clustering(edges: DataFrame) -> DataFrame:
    """Return ``(vertex, degree, triangles, clustering)``; the coefficient is null at degree 1."""
    graph = OrientedGraph(edges)
    endpoints = graph.edges().selectExpr(
        "explode(array(src, dst)) AS vertex", "1L AS degree"
    )
    triangle_vertices = graph.triangles().selectExpr(
        "explode(array(u, v, w)) AS vertex", "1L AS triangles"
    )
    return sum_by_key(["vertex"], endpoints, triangle_vertices).withColumn(
        "clustering", expr("try_divide(2D * triangles, double(degree) * (degree - 1))")
    )


def clustering_by_degree(edges: DataFrame) -> DataFrame:
    """Return the degree distribution with triangle counts and mean clustering per degree."""
    return (
        vertex_clustering(edges)
        .groupBy("degree")
        .agg(
            expr("count(*) AS vertices"),
            expr("count_if(triangles = 0) AS triangle_free"),
            expr("sum(triangles) AS triangle_corners"),
            expr("avg(clustering) AS avg_clustering"),
        )
    )


def top_triangle_vertices(
    edges: DataFrame, k: int, colors: int, hashes: Sequence[ColorHash]
) -> DataFrame:
    """Return the top ``k`` vertices by triangle count, with their mean estimate across colourings.

    Ties are broken in favour of the larger vertex ID.
    """
    require_positive(k=k)
    colorings = build_colorings([colors], hashes) if colors > 1 else []
    monochromatic = explode_monochromatic(
        list_triangles(edges), [ONE_COLOR, *colorings], "u", "v", "w"
    )
    scale = f"{colors**2}D / {max(len(colorings), 1)}"
    counts = (
        monochromatic.selectExpr("explode(array(u, v, w)) AS vertex", "colors")
        .groupBy("vertex")
        .agg(
            expr("count_if(colors = 1) AS triangles"),
            expr(f"count_if(colors = {colors}) * {scale} AS est_triangles"),
        )
    )
    return top_rows(counts, k, ["triangles", "vertex"])


def triangle_outliers(edges: DataFrame) -> DataFrame:
    """Score each vertex of degree 2 or more by its ratio of observed to expected triangles.

    The expected count comes from a least-squares fit of ``ln(triangles + 1)`` on ``ln(degree)``. A
    ``ratio`` far above 1 indicates a near-clique; one far below 1 indicates the centre of a star.
    """
    counts = vertex_clustering(edges).filter("degree >= 2").drop("clustering")
    vertices = materialize(counts, "vertices").frame
    slope = (
        "if(min(degree) = max(degree), 0D, regr_slope(log1p(triangles), ln(degree)))"
    )
    regression = vertices.selectExpr(
        f"struct({slope} AS slope, avg(ln(degree)) AS x, avg(log1p(triangles)) AS y)"
    )
    return vertices.withColumn("line", regression.scalar()).selectExpr(
        *counts.columns,
        "(triangles + 1) / exp(line.y + line.slope * (ln(degree) - line.x)) AS ratio",
    )


def approx_average_clustering(
    edges: DataFrame, wedges: int = 30_000, seed: int = 0
) -> DataFrame:
    """Estimate the average clustering coefficient over vertices of degree 2 or more.

    Returns a single ``(vertices, avg_clustering)`` row. Samples about ``wedges`` neighbour pairs,
    split evenly across a uniform sample of vertices, and checks which pairs are adjacent (Schank
    and Wagner, 2005). The standard error is about ``0.5 / sqrt(wedges)`` regardless of graph size,
    and no triangles are enumerated.
    """
    require_positive(wedges=wedges)
    graph = materialize(canonical_edges(edges), "edges").frame
    eligible = materialize(
        degrees(graph).filter("degree >= 2").select("vertex"), "eligible"
    )
    n_centers = min(eligible.rows, wedges)
    wedges_per_vertex = math.ceil(wedges / max(n_centers, 1))
    centers = _sample_vertices(eligible, n_centers, seed)
    neighbors = lookup_join(arcs(graph), centers, ["vertex"], how="left_semi")
    sampled_wedges = Sized(
        _sample_wedges(neighbors, wedges_per_vertex, seed),
        n_centers * wedges_per_vertex,
    )
    return graph.join(sampled_wedges.join_side(), ["src", "dst"]).selectExpr(
        f"{eligible.rows}L AS vertices",
        f"try_divide(count(*), {sampled_wedges.rows}) AS avg_clustering",
    )


def _sample_vertices(vertices: Sized, n: int, seed: int) -> Sized:
    """Return the ``n`` vertices with the smallest hash values."""
    normalized_hash = expr(f"xxhash64({seed}L, vertex) / {2**64}D + 0.5")
    # Prefilter to about 2n rows; otherwise every partition would contribute n rows to the limit.
    candidates = vertices.frame.filter(normalized_hash * vertices.rows <= 2 * n + 100)
    return Sized(candidates.orderBy(normalized_hash, "vertex").limit(n), n)


def _sample_wedges(
    neighbors: DataFrame, wedges_per_vertex: int, seed: int
) -> DataFrame:
    """Sample wedges uniformly at each vertex and return their endpoints ``(src, dst)``.

    Up to ``2 * wedges_per_vertex`` neighbours are sampled first, then pairs are drawn from them.
    """
    hashed = neighbors.withColumn("lot", expr(f"xxhash64({seed}L, vertex, neighbor)"))
    neighbor_pools = (
        top_rows(hashed, 2 * wedges_per_vertex, ["lot"], ["vertex"])
        .groupBy("vertex")
        .agg(expr("sort_array(collect_list(neighbor)) AS pool"))
    )
    return (
        neighbor_pools.selectExpr(
            "*", f"explode(sequence(1, {wedges_per_vertex})) AS draw"
        )
        .selectExpr(
            "pool",
            f"int(pmod(xxhash64({seed}L, vertex, draw), size(pool))) AS i",
            f"int(pmod(xxhash64({seed}L, vertex, -draw), size(pool) - 1)) + 1 AS step",
        )
        .selectExpr("pool[i] AS x", "pool[(i + step) % size(pool)] AS y")
        .selectExpr("least(x, y) AS src", "greatest(x, y) AS dst")
    )
