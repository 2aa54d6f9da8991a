"""The co-purchase graph of items that share a basket, such as parts that were ordered together.

A basket of n items is a clique of about n^2/2 edges, so as few edges as possible are materialised.
Items are grouped by their largest basket (the ``home`` column). Each group is a clique, which is
counted in closed form, and only cross-group edges are materialised. Items with the same colour and
exactly the same baskets are equivalent, and are first merged into one vertex with a ``weight``.

This optimisation only benefits items in large baskets. Other items have no group and a weight of
1, and the pairs of a small basket are generated by exploding its item array.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, monotonically_increasing_id, when

from trisketch.functions.coloring import Coloring, is_monochromatic_in_any
from trisketch.operators.graph.triangles import OrientedGraph
from trisketch.plans.combine import sum_by_key, stack
from trisketch.plans.joins import HotKeys, Sized, lookup_join, salted_join
from trisketch.plans.scratch import materialize

# Maximum number of line items in a small basket.
SMALL_BASKET = 32


def copurchase_triangles(lines: DataFrame, coloring: Coloring) -> DataFrame:
    """Return one ``(vertices, edges, triangles, estimate)`` row for ``(basket, item)`` input.

    The three counts are exact; ``estimate`` is the triangle count estimated from the colouring.
    """
    rows = lines.selectExpr("basket AS name", "bigint(item) AS item").dropna()
    hot_items = HotKeys(rows, ["item"])
    large_baskets = materialize(
        rows.groupBy("name").count().filter(f"count > {SMALL_BASKET}"), "large"
    )
    hot_names = HotKeys(large_baskets.frame, ["name"], "count")
    rows = lookup_join(
        rows, large_baskets.select("name", "true AS large"), ["name"], hot_names
    )
    grouped_items = materialize(
        rows.filter("large").select("item").distinct(), "housed"
    )
    members, hot_baskets = _rank_baskets_by_size(
        lookup_join(rows, grouped_items, ["item"], hot_items, "inner")
    )
    vertices = materialize(
        _merge_equivalent_items(members, coloring),
        "vertices",
        merged="count_if(weight > 1)",
    )
    basket_vertices = lookup_join(
        members.filter("large"), vertices, ["item"], hot_items, "inner"
    )
    large_basket_edges = materialize(
        _cross_group_edges(basket_vertices, hot_baskets), "edges"
    ).frame
    small_baskets = _small_baskets(
        rows.filter("large IS NULL"), grouped_items, vertices, hot_items
    )
    graph = OrientedGraph(
        stack(large_basket_edges, _edges_in_small_baskets(small_baskets))
    )
    weights = Sized(vertices.frame.filter("weight > 1"), vertices.metrics["merged"])
    ungrouped_items = small_baskets.selectExpr("inline(items)").filter("home IS NULL")
    counts = sum_by_key(
        (),
        ungrouped_items.selectExpr("count(DISTINCT item) AS vertices"),
        _count_within_groups(vertices.frame, coloring),
        _count_across_two_groups(graph.edges(), vertices, hot_items, coloring),
        _count_across_three_groups(graph, weights, hot_items, coloring),
    )
    estimate_sql = f"sampled * {coloring.colors**2} AS estimate"
    return counts.selectExpr("vertices", "edges", "triangles", estimate_sql)


def _rank_baskets_by_size(rows: DataFrame) -> tuple[DataFrame, HotKeys]:
    """Return ``(basket, count, large, item)`` with baskets renumbered by size, and the hot keys."""
    members = materialize(rows.distinct(), "members").frame
    by_size = members.groupBy("name").count().orderBy("count", "name")
    baskets = materialize(
        by_size.withColumn("basket", monotonically_increasing_id()), "baskets"
    )
    ranked = lookup_join(
        members, baskets, ["name"], HotKeys(baskets.frame, ["name"], "count"), "inner"
    )
    hot_baskets = HotKeys(baskets.frame, ["basket"], load="pow(count, 2)")
    return materialize(ranked.drop("name"), "ranked").frame, hot_baskets


def _merge_equivalent_items(members: DataFrame, coloring: Coloring) -> DataFrame:
    """Merge items with the same colour and baskets into ``(item, weight, baskets, home, linked)``.

    Basket sets are compared by size and a 128-bit fingerprint.
    """
    agg_exprs = {
        "baskets": "count(*)",
        "home": "max(basket)",
        "linked": "max(count) > 1",
        **{f"mark_{seed}": f"bit_xor(xxhash64({seed}, basket))" for seed in (0, 1)},
    }
    items = members.groupBy("item").agg(
        *(expr(sql).alias(name) for name, sql in agg_exprs.items())
    )
    equivalent_items = items.groupBy(*agg_exprs, coloring.of("item"))
    merged = equivalent_items.agg(expr("min(item) AS item"), expr("count(*) AS weight"))
    return merged.select("item", "weight", "baskets", "home", "linked")


def _small_baskets(
    rows: DataFrame, grouped_items: Sized, vertices: Sized, hot_items: HotKeys
) -> DataFrame:
    """Return an ``items`` array of ``(item, home)`` for each basket with at least two vertices."""
    item_groups = Sized(
        grouped_items.frame.join(vertices.join_side(), "item", "left"),
        grouped_items.rows,
    ).select("item", "if(linked, home, NULL) AS home", "weight IS NULL AS merged")
    vertex_rows = lookup_join(rows, item_groups, ["item"], hot_items).filter(
        "merged IS NOT TRUE"
    )
    items = expr("collect_set(struct(item, home)) AS items")
    baskets = (
        vertex_rows.select("name", "item", "home")
        .repartition("name")
        .groupBy("name")
        .agg(items)
    )
    return materialize(baskets.select("items").filter("size(items) > 1"), "small").frame


def _edges_in_small_baskets(small_baskets: DataFrame) -> DataFrame:
    """Return the edges not internal to a group, once per small basket that contains them."""
    return (
        small_baskets.selectExpr("items", "inline(items) AS (src, src_home)")
        .selectExpr("src", "src_home", "inline(items) AS (dst, dst_home)")
        .filter("src < dst AND (src_home = dst_home) IS NOT TRUE")
        .select("src", "dst")
    )


def _cross_group_edges(basket_vertices: DataFrame, crowded: HotKeys) -> DataFrame:
    """Return distinct edges from a lower to a higher group, without joining same-group items."""

    def as_endpoint(rows: DataFrame, endpoint: str) -> DataFrame:
        return rows.selectExpr(
            "basket", f"item AS {endpoint}", f"home AS {endpoint}_home"
        )

    dst_vertices = as_endpoint(basket_vertices.filter("basket < home"), "dst")
    is_hot = crowded.test("basket")
    dst_groups = dst_vertices.select("basket", "dst_home").distinct()
    candidates = salted_join(
        as_endpoint(basket_vertices, "src"), dst_groups, ["basket"], hot_left=is_hot
    )
    oriented = candidates.filter("src_home < dst_home")
    pairs = salted_join(oriented, dst_vertices, ["basket", "dst_home"], hot_left=is_hot)
    return pairs.select("src", "dst").distinct()


def _count_within_groups(vertices: DataFrame, coloring: Coloring) -> DataFrame:
    """Count vertices, edges and triangles per group; ``sampled`` counts monochromatic triangles."""

    def sum_weights(*keys) -> DataFrame:
        return vertices.filter("linked").groupBy(*keys).agg(expr("sum(weight) AS n"))

    triples_sql = f"cast({_pairs('n')} AS DECIMAL(19,0)) * (n - 2) DIV 3"
    count_exprs = (
        "n AS vertices",
        f"{_pairs('n')} AS edges",
        f"{triples_sql} AS triangles",
    )
    by_color = sum_weights("home", coloring.of("item")).selectExpr(
        f"{triples_sql} AS sampled"
    )
    return stack(sum_weights("home").selectExpr(*count_exprs), by_color)


def _count_across_two_groups(
    edges: DataFrame, vertices: Sized, hot_items: HotKeys, coloring: Coloring
) -> DataFrame:
    """Count cross-group edges, and triangles of a vertex with two neighbours in one other group."""
    for endpoint in ("src", "dst"):
        aliases = (f"{column} AS {endpoint}_{column}" for column in ("weight", "home"))
        edges = lookup_join(
            edges,
            vertices.select(f"item AS {endpoint}", *aliases),
            [endpoint],
            hot_items,
        )
    edges = edges.fillna(1, ["src_weight", "dst_weight"])
    unpivot_sql = """stack(2, src, src_weight, dst_home, dst_weight,
        dst, dst_weight, src_home, src_weight) AS (vertex, weight, home, reached)"""
    same_color_weight = expr(f"if({coloring.unites('src', 'dst')}, reached, 0)")
    triangle_counts = (
        edges.selectExpr("src", "dst", unpivot_sql)
        .filter("home IS NOT NULL")
        .groupBy("vertex", "weight", "home")
        .agg(F.sum("reached").alias("n"), F.sum(same_color_weight).alias("alike"))
        .selectExpr(
            f"weight * {_pairs('n')} AS triangles",
            f"weight * {_pairs('alike')} AS sampled",
        )
    )
    return stack(edges.selectExpr("src_weight * dst_weight AS edges"), triangle_counts)


def _count_across_three_groups(
    graph: OrientedGraph, weights: Sized, hot_items: HotKeys, coloring: Coloring
) -> DataFrame:
    if not weights.rows:
        # All weights are 1, so count common neighbours without enumerating triangles.
        predicates = {
            "triangles": "true",
            "sampled": f"mark AND {coloring.unites('u', 'w')}",
        }
        return graph.tally(coloring.unites("u", "v"), predicates)
    triangles = graph.triangles().withColumn("triangles", lit(1).cast("long"))
    for vertex in "uvw":
        weighted = lookup_join(
            triangles,
            weights.select(f"item AS {vertex}", "weight"),
            [vertex],
            hot_items,
        )
        triangles = weighted.withColumn(
            "triangles", expr("triangles * nvl(weight, 1)")
        ).drop("weight")
    sampled = when(is_monochromatic_in_any([coloring], "u", "v", "w"), col("triangles"))
    return triangles.select("triangles", sampled.alias("sampled"))


def _pairs(n: str) -> str:
    return f"({n} * ({n} - 1) DIV 2)"
