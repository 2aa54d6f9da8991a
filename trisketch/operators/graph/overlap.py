"""Pairwise overlap of graphs over the same vertex ids, and the new triangles in their union.

Graph pairs are never materialized. Edges are grouped into classes by the set of graphs that contain
them (``holders``). Triangles in the union of all graphs are counted once by their edge classes, and
only those counts are exploded to graph pairs.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id

from trisketch.functions.numeric import sorted_triple
from trisketch.operators.graph.edges import normalize_endpoints
from trisketch.operators.graph.triangles import OrientedGraph
from trisketch.plans.combine import sum_by_key
from trisketch.plans.joins import HotKeys, lookup_join
from trisketch.plans.scratch import MaterializedTable, materialize

_SIDE_COLUMNS = ("x", "y", "z")


def graph_overlap(edges: DataFrame, key: str) -> DataFrame:
    """Return one row per pair of graphs with ``<key>_a < <key>_b``, including graphs with no edges.

    Counts the ``shared``, ``a_only`` and ``b_only`` edges and triangles, and the ``new_triangles``
    that exist only in the union of the two graphs. Rows with a null key are ignored.
    """
    keyed = edges.selectExpr(f"{key} AS name", "src", "dst").filter("name IS NOT NULL")
    graph_names = expr("sort_array(collect_set(name)) AS holders")
    union = materialize(
        normalize_endpoints(keyed, ["name"]).groupBy("src", "dst").agg(graph_names),
        "union",
    )
    edge_counts = union.frame.groupBy("holders").agg(expr("count(*) AS edges"))
    classes = materialize(
        edge_counts.withColumn("label", monotonically_increasing_id()), "classes"
    )
    type_counts = _count_triangles_by_type(union.frame, classes)
    class_counts = sum_by_key(
        ["holders"],
        classes.frame.drop("label"),
        type_counts.selectExpr("whole AS holders", "triangles"),
    )
    graph_counts = class_counts.selectExpr(
        "explode(holders) AS name", "edges", "triangles"
    )
    graph_totals = sum_by_key(["name"], keyed.select("name"), graph_counts)
    all_pairs = _pairs(
        graph_totals.selectExpr("sort_array(collect_list(struct(*))) AS holders")
    )
    pair_counts = sum_by_key(
        ["a", "b"],
        all_pairs.selectExpr(
            *(f"{graph}.name AS {graph}" for graph in "ab"),
            *(
                f"{graph}.{metric} AS {graph}_{metric}"
                for graph in "ab"
                for metric in ("edges", "triangles")
            ),
        ),
        _pairs(class_counts).select("a", "b", "edges", "triangles"),
        _count_new_triangles_by_pair(type_counts),
    )
    overlap_exprs = (
        column
        for metric in ("edges", "triangles")
        for column in (
            f"{metric} AS shared_{metric}",
            f"a_{metric} - {metric} AS a_only_{metric}",
            f"b_{metric} - {metric} AS b_only_{metric}",
        )
    )
    return pair_counts.selectExpr(
        f"a AS {key}_a", f"b AS {key}_b", *overlap_exprs, "new_triangles"
    )


def _count_triangles_by_type(union: DataFrame, classes: MaterializedTable) -> DataFrame:
    """Return ``(x, y, z, whole, triangles)``: counts by the graphs with each edge and all three."""
    hot_classes = HotKeys(classes.frame, ["holders"], load="edges")
    labeled = lookup_join(
        union, classes.select("holders", "label"), ["holders"], hot_classes
    )
    graph = OrientedGraph(labeled, labeled=True)
    sides = graph.side_labels().select(sorted_triple(["uv", "uw", "vw"], _SIDE_COLUMNS))
    type_counts = sides.groupBy(*_SIDE_COLUMNS).agg(expr("count(*) AS triangles"))
    for side in _SIDE_COLUMNS:
        lookup = classes.select(f"label AS {side}", "holders").join_side()
        type_counts = (
            type_counts.join(lookup, side).drop(side).withColumnRenamed("holders", side)
        )
    intersection_sql = "array_intersect(x, array_intersect(y, z)) AS whole"
    return materialize(
        type_counts.selectExpr("*", intersection_sql), "triangle-kinds"
    ).frame


def _pairs(df: DataFrame) -> DataFrame:
    """Emit each row once per pair ``(a, b)`` in its ``holders`` array, with ``a`` before ``b``."""
    exploded = df.selectExpr("*", "posexplode(holders) AS (i, a)")
    return exploded.selectExpr(
        "*", "explode(slice(holders, i + 2, size(holders))) AS b"
    )


def _count_new_triangles_by_pair(type_counts: DataFrame) -> DataFrame:
    """Return ``(a, b, new_triangles)``: one graph has exactly two edges, the other the third."""
    rotations = ", ".join(
        f"struct(array_except(array_intersect({x}, {y}), {z}) AS lacking, {z} AS third, "
        f"array_union({x}, {y}) AS either)"
        for x, y, z in ("xyz", "yzx", "zxy")
    )
    return (
        type_counts.selectExpr("whole", "triangles", f"inline(array({rotations}))")
        .selectExpr("*", "explode(lacking) AS one")
        .selectExpr("*", "explode(array_except(third, whole)) AS other")
        # Deduplicate: if both graphs have two of the edges, the pair appears in both orders.
        .filter("one < other OR NOT array_contains(either, other)")
        .selectExpr(
            "least(one, other) AS a",
            "greatest(one, other) AS b",
            "triangles AS new_triangles",
        )
    )
