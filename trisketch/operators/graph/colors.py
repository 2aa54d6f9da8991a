"""Edges and triangles grouped by vertex colour."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, expr, inline, lit, struct

from trisketch.functions.coloring import ColorHash, Coloring
from trisketch.functions.numeric import sorted_triple
from trisketch.operators.graph.edges import arcs
from trisketch.operators.graph.triangles import list_triangles, triangle_count_by
from trisketch.plans.combine import sum_by_key, stack
from trisketch.plans.scratch import materialize

TRIPLE_COLUMNS = ("c1", "c2", "c3")

_ENDPOINTS_NOT_NULL = "src IS NOT NULL AND dst IS NOT NULL"


def color_edges(edges: DataFrame, coloring: Coloring) -> DataFrame:
    """Return ``(src, dst, src_color, dst_color)`` for each edge with non-null endpoints.

    Duplicates and self-loops are preserved.
    """
    return edges.filter(_ENDPOINTS_NOT_NULL).select(
        "src",
        "dst",
        coloring.of("src").alias("src_color"),
        coloring.of("dst").alias("dst_color"),
    )


def monochromatic_edges(edges: DataFrame, coloring: Coloring) -> DataFrame:
    """Return ``(color, src, dst)`` for edges with same-colour endpoints, about 1 in ``colors``."""
    monochromatic = color_edges(edges, coloring).filter("src_color = dst_color")
    return monochromatic.selectExpr("src_color AS color", "src", "dst")


def replicate_by_color_triple(edges: DataFrame, coloring: Coloring) -> DataFrame:
    """Replicate each edge to every sorted colour triple containing its two endpoint colours.

    Returns ``(c1, c2, c3, src, dst)``. A triple's edges contain all triangles with those colours,
    so an external system can process each triple independently. The counting operators in this
    package do not need this replication.
    """
    third_color = expr(f"explode(sequence(0, {coloring.colors - 1})) AS third")
    replicated = color_edges(edges, coloring).select("*", third_color)
    return replicated.select(
        *sorted_triple(("src_color", "dst_color", "third"), TRIPLE_COLUMNS),
        "src",
        "dst",
    )


def color_triple_load(
    edges: DataFrame, color_counts: Sequence[int], color_hash: ColorHash
) -> DataFrame:
    """Return ``(colors, c1, c2, c3, edge_rows, vertices)``: each triple's size after replication.

    No edges are actually replicated. Rows are counted per colour pair, and a vertex's triples are
    derived from its own colour and the set of its neighbours' colours.
    """
    colorings = [Coloring(colors, color_hash) for colors in dict.fromkeys(color_counts)]
    valid_edges = edges.filter(_ENDPOINTS_NOT_NULL)
    return sum_by_key(
        ("colors", *TRIPLE_COLUMNS),
        _rows_per_triple(valid_edges, colorings),
        _vertices_per_triple(valid_edges, colorings),
    )


def triangle_count_by_color(edges: DataFrame, coloring: Coloring) -> DataFrame:
    """Return ``(color, edges, triangles)`` for each colour class, including empty ones."""
    all_colors = edges.sparkSession.range(coloring.colors).selectExpr(
        "int(id) AS color"
    )
    return triangle_count_by(
        monochromatic_edges(edges, coloring), ["color"], all_colors
    )


def triangles_by_color_triple(edges: DataFrame, coloring: Coloring) -> DataFrame:
    """Return ``(c1, c2, c3, triangles)`` for all sorted colour triples; counts sum to the total."""
    all_triples = _all_color_triples(edges.sparkSession, coloring.colors)
    return sum_by_key(TRIPLE_COLUMNS, all_triples, _triangle_triples(edges, coloring))


def exact_triangles_colored(edges: DataFrame, coloring: Coloring) -> DataFrame:
    """Sum the counts per colour triple into ``triangles``, which is exact for any colouring."""
    return sum_by_key(
        (),
        sum_by_key(TRIPLE_COLUMNS, _triangle_triples(edges, coloring)).select(
            "triangles"
        ),
    )


def _triangle_triples(edges: DataFrame, coloring: Coloring) -> DataFrame:
    colored = list_triangles(edges).select(
        [coloring.of(vertex).alias(vertex) for vertex in "uvw"]
    )
    return colored.select(
        *sorted_triple("uvw", TRIPLE_COLUMNS), expr("1L AS triangles")
    )


def _all_color_triples(spark: SparkSession, num_colors: int) -> DataFrame:
    return (
        spark.range(num_colors)
        .selectExpr(
            "int(id) AS c1", f"explode(sequence(int(id), {num_colors - 1})) AS c2"
        )
        .selectExpr("*", f"explode(sequence(c2, {num_colors - 1})) AS c3")
    )


def _rows_per_triple(edges: DataFrame, colorings: Sequence[Coloring]) -> DataFrame:
    color_pairs = [
        struct(
            lit(c.colors).alias("colors"),
            c.of("src").alias("x"),
            c.of("dst").alias("y"),
        )
        for c in colorings
    ]
    return (
        edges.select(inline(array(*color_pairs)))
        .groupBy("colors", "x", "y")
        .agg(expr("count(*) AS edge_rows"))
        .selectExpr("*", "explode(sequence(0, colors - 1)) AS z")
        .select("colors", *sorted_triple("xyz", TRIPLE_COLUMNS), "edge_rows")
    )


def _vertices_per_triple(edges: DataFrame, colorings: Sequence[Coloring]) -> DataFrame:
    """Return partial vertex counts per colour triple.

    A vertex of colour x belongs to the triple {x, y, z} if it has a neighbour of colour y or z.
    """
    neighbor_colors = arcs(edges).select(
        "vertex", *(c.of("neighbor").alias(f"color_{c.colors}") for c in colorings)
    )
    bitsets = (
        expr(f"{_color_bitset_sql(c.colors)} AS next_to_{c.colors}") for c in colorings
    )
    vertices = materialize(
        neighbor_colors.groupBy("vertex").agg(*bitsets), "colors-next-to"
    ).frame
    color_signatures = stack(
        *(
            vertices.select(
                lit(c.colors).alias("colors"),
                c.of("vertex").alias("x"),
                expr(f"next_to_{c.colors} AS next_to"),
            )
            for c in colorings
        )
    )
    has_neighbor_color = "getbit(next_to[int({0} DIV 64)], {0} % 64) = 1".format
    return (
        color_signatures.groupBy("colors", "x", "next_to")
        .agg(expr("count(*) AS vertices"))
        .selectExpr("*", "explode(sequence(0, colors - 1)) AS y")
        .filter(has_neighbor_color("y"))
        .selectExpr("*", "explode(sequence(0, colors - 1)) AS z")
        .filter(f"z >= y OR NOT {has_neighbor_color('z')}")
        .select("colors", *sorted_triple("xyz", TRIPLE_COLUMNS), "vertices")
    )


def _color_bitset_sql(num_colors: int) -> str:
    """Build SQL that aggregates the ``color_<num_colors>`` column into a bitset of 64-bit words."""
    column = f"color_{num_colors}"
    words = (
        f"bit_or(if({column} DIV 64 = {word}, shiftleft(1L, {column} % 64), 0L))"
        for word in range((num_colors + 63) // 64)
    )
    return f"array({', '.join(words)})"
