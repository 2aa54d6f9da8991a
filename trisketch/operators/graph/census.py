"""Count connected four-vertex induced subgraphs without enumerating them.

Non-induced counts of each shape are derived from degrees, triangles and wedges (Pinar, Seshadhri
and Vishal, 2017). Subtracting the occurrences contained in denser shapes gives the induced counts,
in which each set of four vertices is counted once.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from trisketch.operators.graph.edges import degrees
from trisketch.operators.graph.seating import TRIANGLE_EDGES
from trisketch.operators.graph.triangles import OrientedGraph
from trisketch.plans.combine import sum_by_key, distinct_keys
from trisketch.plans.joins import HotKeys, Sized, lookup_join
from trisketch.plans.scratch import materialize

SHAPES = ("stars", "paths", "squares", "tailed_triangles", "diamonds", "cliques")


def four_vertex_census(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return the induced subgraph count of each of the ``SHAPES`` per graph, as exact decimals."""
    graph = OrientedGraph(edges, keys)
    vertex_degrees = materialize(degrees(graph.edges(), keys), "degrees")
    hubs = HotKeys(vertex_degrees.frame, ["vertex", *keys], load="degree")
    triangle_edges = TRIANGLE_EDGES.rows(
        graph.triangles(), keep=[*keys, "1L AS support"]
    )
    edge_stats = sum_by_key([*keys, "src", "dst"], graph.edges(), triangle_edges)
    for endpoint in ("src", "dst"):
        endpoint_degrees = vertex_degrees.select(
            f"vertex AS {endpoint}", *keys, f"degree AS {endpoint}_degree"
        )
        edge_stats = lookup_join(edge_stats, endpoint_degrees, [endpoint, *keys], hubs)
    edge_stats = materialize(edge_stats, "edges")
    non_induced_counts = sum_by_key(
        keys,
        distinct_keys(edges, keys),
        vertex_degrees.frame.selectExpr(
            *keys,
            f"{_cast_decimal_sql(_pairs('degree'))} * (degree - 2) AS thrice_stars",
        ),
        edge_stats.frame.selectExpr(
            *keys,
            f"{_cast_decimal_sql('src_degree - 1')} * (dst_degree - 1) - support AS any_paths",
            f"{_cast_decimal_sql('support')} * (src_degree + dst_degree - 4) AS twice_tailed",
            f"{_cast_decimal_sql(_pairs('support'))} AS any_diamonds",
        ),
        _four_cycles(edge_stats, hubs, keys),
        graph.clique_counts(),
    )
    induced_counts = non_induced_counts.selectExpr(
        *keys,
        "cliques",
        "any_diamonds - 6 * cliques AS diamonds",
        "any_squares - diamonds - 3 * cliques AS squares",
        f"{_cast_decimal_sql('twice_tailed / 2')} - 4 * diamonds - 12 * cliques AS tailed_triangles",
        "any_paths - 4 * squares - 2 * tailed_triangles - 6 * diamonds - 12 * cliques AS paths",
        f"{_cast_decimal_sql('thrice_stars / 3')} - tailed_triangles - 2 * diamonds - 4 * cliques AS stars",
    )
    return induced_counts.selectExpr(
        *keys, *(f"{_cast_decimal_sql(shape)} AS {shape}" for shape in SHAPES)
    )


def _four_cycles(edges: Sized, hubs: HotKeys, keys: Sequence[str]) -> DataFrame:
    """Count each four-cycle once, as two wedges from its highest-degree vertex to the opposite one.

    Each wedge needs an endpoint ranked above its centre, so a hub is rarely the centre.
    """
    endpoints = [
        f"struct({endpoint}_degree AS degree, {endpoint} AS id)"
        for endpoint in ("src", "dst")
    ]
    symmetric_edges = edges.frame.selectExpr(
        *keys,
        f"stack(2, {', '.join([*endpoints, *endpoints[::-1]])}) AS (middle, opposite)",
    ).withColumn("vertex", col("middle.id"))
    higher_neighbors = symmetric_edges.filter("opposite > middle").groupBy(
        "vertex", *keys
    )
    adjacency = Sized(
        higher_neighbors.agg(F.expr("collect_list(opposite) AS above")), edges.rows
    )
    return (
        lookup_join(
            symmetric_edges.drop("middle"), adjacency, ["vertex", *keys], hubs, "inner"
        )
        .selectExpr(*keys, "opposite", "explode(above) AS top")
        .filter("opposite < top")
        .groupBy(F.expr("opposite.id AS low"), F.expr("top.id AS high"), *keys)
        .count()
        .selectExpr(*keys, f"{_cast_decimal_sql(_pairs('count'))} AS any_squares")
    )


def _pairs(n: str) -> str:
    return f"({n} DIV 2) * ({n} - 1 + {n} % 2)"


def _cast_decimal_sql(expr: str) -> str:
    return f"cast({expr} AS DECIMAL(38,0))"
