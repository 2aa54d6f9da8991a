"""Exact triangle counting and listing by intersecting degree-ordered adjacency lists.

Each edge is stored only at its lower-degree endpoint (Suri and Vassilvitskii, 2011). A hub thus
stores almost none of its edges, and with m input rows no list is much longer than ``sqrt(2m)`` or
``MODERATE_DEGREE``. Each triangle is found exactly once, from its two lowest-ranked vertices.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, expr, sort_array, struct

from trisketch.functions.numeric import sorted_triple
from trisketch.operators.graph.edges import degrees, normalize_endpoints
from trisketch.plans.combine import sum_by_key, distinct_keys
from trisketch.plans.joins import HotKeys, Sized, lookup_join, shuffle_partitions
from trisketch.plans.scratch import materialize

# Vertices with about this many rows or fewer are ordered by id alone. They are the vast majority,
# so the degree table joined to the edges stays small.
LIGHT_DEGREE = 32
# The cutoff is raised to this degree when that is needed to broadcast the table.
MODERATE_DEGREE = 256
# Estimate degrees from a 1-in-N edge sample, which keeps most vertices out of the shuffle.
_DEGREE_SAMPLE = 4
# Target maximum number of list entry pairs compared per task on a dense graph.
PAIRS_PER_TASK = 50_000_000
_MAX_TASKS = 2**17
# Target maximum number of list entries that a tile's task holds in memory.
ENTRIES_PER_TILE = 12_000_000

# The vertices that complete a triangle with an edge. Inlined because a separate column would be
# evaluated three times, due to the filters that Spark infers from exploding it.
_APEXES = "array_intersect(above, rest)"


class OrientedGraph:
    """A simple graph, stored as one adjacency list of higher-ranked neighbours per vertex.

    Construction scans ``edges`` twice and shuffles them once. Methods read the materialized lists.
    In a ``labeled`` graph each entry stores its edge's ``label``; duplicate edges must agree on it.
    """

    def __init__(
        self, edges: DataFrame, keys: Sequence[str] = (), labeled: bool = False
    ) -> None:
        self.keys = tuple(keys)
        label_cols = ["label"] * labeled
        edge_rows = normalize_endpoints(edges, [*keys, *label_cols])
        # Any total order gives the exact answer, so ranks can be approximate and ignore the keys.
        sampled_degrees = degrees(
            edge_rows.filter(f"hash(src, dst) % {_DEGREE_SAMPLE} = 0")
        )
        is_heavy = f"degree > {MODERATE_DEGREE // _DEGREE_SAMPLE}"
        ranks = materialize(
            sampled_degrees.filter(f"degree > {LIGHT_DEGREE // _DEGREE_SAMPLE}"),
            "ranks",
            heavy=f"count_if({is_heavy})",
        )
        self._hubs = HotKeys(ranks.frame, ["vertex"], load="degree")
        heavy_ranks = Sized(ranks.frame.filter(is_heavy), ranks.metrics["heavy"])
        if heavy_ranks.small and not ranks.small:
            ranks = heavy_ranks
        if not ranks.small:
            # Identical rows get the same salt, so deduplicate before the first shuffle join.
            edge_rows = edge_rows.distinct()
        for endpoint in ("src", "dst"):
            endpoint_ranks = ranks.select(
                f"vertex AS {endpoint}", f"degree AS {endpoint}_rank"
            )
            edge_rows = lookup_join(edge_rows, endpoint_ranks, [endpoint], self._hubs)
        src_is_lower = "coalesce(src_rank, 0) <= coalesce(dst_rank, 0)"
        lists = (
            edge_rows.selectExpr(
                *keys,
                *label_cols,
                f"if({src_is_lower}, src, dst) AS u",
                f"if({src_is_lower}, dst, src) AS v",
                "greatest(src_rank, dst_rank, 0) AS v_rank",
            )
            # The vertex comes first because Spark sorts fastest on a selective leading key.
            .groupBy("u", *keys)
            .agg(
                sort_array(collect_set(struct("v_rank", "v", *label_cols))).alias(
                    "entries"
                )
            )
            .selectExpr(
                "u", *keys, "entries.v AS above", *["entries.label AS labels"] * labeled
            )
        )
        self._lists = materialize(
            lists,
            "lists",
            edges="coalesce(sum(size(above)), 0)",
            pairs="coalesce(sum(size(above) * (size(above) - 1D) / 2), 0)",
        )

    def edges(self) -> DataFrame:
        """Return each edge once, as ``(*keys, src, dst)`` with ``src < dst``."""
        pairs = self._lists.frame.selectExpr(*self.keys, "u", "explode(above) AS v")
        return pairs.selectExpr(
            *self.keys, "least(u, v) AS src", "greatest(u, v) AS dst"
        )

    def triangles(self) -> DataFrame:
        """Return each triangle once, as ``(*keys, u, v, w)`` with ``u < v < w``."""
        triples = self._met_parts().selectExpr(
            *self.keys, "u", "v", f"explode({_APEXES}) AS w"
        )
        return triples.select(*self.keys, *sorted_triple("uvw", "uvw"))

    def counts(self, *vertex_exprs: str) -> DataFrame:
        """Return partial counts ``(*keys, edges, triangles)`` that sum to each graph's totals.

        ``vertex_exprs`` adds SQL expressions over ``u``, the vertex at which a row was counted.
        """
        columns = (*self.keys, *vertex_exprs)
        edge_counts = self._lists.frame.selectExpr(
            *columns, "size(above) AS edges", "0 AS triangles"
        )
        return edge_counts.union(
            self._met_parts().selectExpr(*columns, "0", f"size({_APEXES})")
        )

    def tally(self, mark: str, predicates: Mapping[str, str]) -> DataFrame:
        """Return partial counts ``(*keys, *predicates)`` of the triangles matching each predicate.

        ``mark`` is a SQL expression over an edge ``(u, v)``, evaluated before its triangles are
        exploded. The SQL predicates can reference the edge, its ``mark`` and the third vertex ``w``.
        """
        marked_edges = self._met_parts().selectExpr("*", f"{mark} AS mark")
        indicator_exprs = (
            f"int({predicate}) AS {name}" for name, predicate in predicates.items()
        )
        return marked_edges.selectExpr("*", f"explode({_APEXES}) AS w").selectExpr(
            *self.keys, *indicator_exprs
        )

    def side_labels(self, *vertex_exprs: str) -> DataFrame:
        """Return one row of edge labels ``(*keys, uv, uw, vw)`` per triangle of a labeled graph.

        ``vertex_exprs`` adds SQL expressions over the vertices ``u``, ``v`` and ``w``.
        """
        return (
            self._met_lists()
            .selectExpr("*", f"explode({_APEXES}) AS w")
            .selectExpr(
                *self.keys,
                "own_labels[0] AS uv",
                "own_labels[int(array_position(rest, w))] AS uw",
                "labels[int(array_position(above, w)) - 1] AS vw",
                *vertex_exprs,
            )
        )

    def neighborhoods(self) -> DataFrame:
        """Return the edges among each vertex's higher-ranked neighbours as ``(u, *keys, links)``.

        ``links`` is an array of ``(v, apexes)`` structs.
        """
        intersections = self._met_lists().selectExpr(
            "*", f"explode(array({_APEXES})) AS apexes"
        )
        links = expr("collect_list(struct(v, apexes)) AS links")
        return (
            intersections.filter("size(apexes) > 0").groupBy("u", *self.keys).agg(links)
        )

    def clique_counts(self) -> DataFrame:
        """Return partial counts ``(*keys, cliques)`` that sum to each graph's 4-clique count."""
        intersections = self._met_lists().selectExpr(
            *self.keys, f"explode(array({_APEXES})) AS rest"
        )
        probes = intersections.filter("size(rest) > 1").selectExpr(
            "*", "explode(rest) AS v"
        )
        return self._meet(probes).selectExpr(*self.keys, f"size({_APEXES}) AS cliques")

    def _met_lists(self) -> DataFrame:
        """Return edges ``(u, v)`` with u's list after v (``rest``) and v's list (``above``)."""
        # Only the entries of u's list that rank above v can occur in v's list, so shuffle only those.
        suffix_exprs = ["slice(above, i + 2, size(above)) AS rest"]
        if "labels" in self._lists.frame.columns:
            suffix_exprs.append("slice(labels, i + 1, size(labels)) AS own_labels")
        explode_expr = "posexplode(slice(above, 1, size(above) - 1)) AS (i, v)"
        probes = self._lists_by_work().selectExpr("*", explode_expr)
        return self._meet(probes.selectExpr(*self.keys, "u", "v", *suffix_exprs))

    def _met_parts(self) -> DataFrame:
        """Like ``_met_lists``, but an edge's triangles may be split across several rows."""
        n_edges = self._lists.metrics["edges"]
        spark = self._lists.frame.sparkSession
        parallelism_floor = 3 * spark.sparkContext.defaultParallelism
        colors = math.ceil(
            math.sqrt(max(parallelism_floor, 2 * n_edges / ENTRIES_PER_TILE))
        )
        tiling_is_cheaper = self._lists.metrics["pairs"] > 2 * colors * n_edges
        if tiling_is_cheaper and not Sized(self._lists.frame, n_edges).small:
            return self._met_in_tiles(colors)
        return self._met_lists()

    def _met_in_tiles(self, colors: int) -> DataFrame:
        """Join adjacency lists in one partition (tile) per pair of vertex hash buckets (colours).

        Each tile holds the edges between its two colours. An entry is shuffled once per colour,
        whereas without tiling a long list would be shuffled once per entry.
        """

        def tile_expr(color_a: str, color_b: str) -> str:
            high = f"greatest({color_a}, {color_b})"
            low = f"least({color_a}, {color_b})"
            return f"int({high} * ({high} + 1) DIV 2 + {low}) AS tile"

        color_expr = f"pmod(hash({{}}), {colors})".format
        n_tiles = colors * (colors + 1) // 2
        parts_expr = f"transform(sequence(0, {colors - 1}), c -> filter(above, x -> {color_expr('x')} = c))"
        lists_by_color = (
            self._lists.frame.selectExpr(
                *self.keys, "u", f"explode(array({parts_expr})) AS parts"
            )
            .selectExpr("*", "posexplode(parts) AS (i, one)")
            .filter("size(one) > 0")
        )
        targets = lists_by_color.selectExpr(
            *self.keys, "u AS v", "one AS above", tile_expr(color_expr("u"), "i")
        )
        both_directions_expr = (
            "stack(2, one, nvl(other, one), other, one) AS (own, rest)"
        )
        probes = (
            lists_by_color.selectExpr("*", f"explode(sequence(i, {colors - 1})) AS j")
            .filter("size(parts[j]) > int(i = j)")
            .selectExpr("*", "if(i < j, parts[j], NULL) AS other")
            .selectExpr(*self.keys, "u", "one", "other", tile_expr("i", "j"))
            .repartitionById(n_tiles, "tile")
            .selectExpr(*self.keys, "u", "tile", both_directions_expr)
            .selectExpr(*self.keys, "u", "tile", "rest", "explode(own) AS v")
        )
        build_side = targets.repartitionById(n_tiles, "tile").hint("shuffle_hash")
        return probes.join(build_side, ["v", "tile", *self.keys]).drop("tile")

    def _lists_by_work(self) -> DataFrame:
        """Return the adjacency lists, repartitioned if long, since cost is quadratic in length."""
        n_pairs = self._lists.metrics["pairs"]
        lists = self._lists.frame
        if 2 * n_pairs <= LIGHT_DEGREE * self._lists.metrics["edges"]:
            return lists
        n_tasks = max(
            shuffle_partitions(lists.sparkSession), math.ceil(n_pairs / PAIRS_PER_TASK)
        )
        return lists.repartition(min(n_tasks, _MAX_TASKS), "u", *self.keys)

    def _meet(self, probes: DataFrame) -> DataFrame:
        lists = self._lists.frame.withColumnRenamed("u", "v")
        targets = Sized(lists, self._lists.metrics["edges"])
        return lookup_join(probes, targets, ["v", *self.keys], self._hubs, how="inner")


def triangle_count(edges: DataFrame) -> DataFrame:
    """Return a single row with the exact number of ``triangles``."""
    return sum_by_key((), OrientedGraph(edges).counts().select("triangles"))


def triangle_count_by(
    edges: DataFrame, keys: Sequence[str], groups: DataFrame | None = None
) -> DataFrame:
    """Return ``(*keys, edges, triangles)``, treating each group of rows as a separate graph.

    ``groups`` lists keys to report even if they have no rows. It defaults to the keys in ``edges``.
    """
    groups = distinct_keys(edges, keys) if groups is None else groups
    return sum_by_key(keys, groups, OrientedGraph(edges, keys).counts())


def list_triangles(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return each triangle once, as ``(*keys, u, v, w)`` with ``u < v < w``."""
    return OrientedGraph(edges, keys).triangles()


def graph_profile(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute size, max degree, two-edge paths (``wedges``), triangles and transitivity per graph."""
    graph = OrientedGraph(edges, keys)
    degree_stats = (
        degrees(graph.edges(), keys)
        .groupBy(*keys)
        .agg(
            expr("count(*) AS vertices"),
            expr("max(degree) AS max_degree"),
            expr("sum(degree * (degree - 1) DIV 2) AS wedges"),
        )
    )
    return sum_by_key(
        keys, distinct_keys(edges, keys), degree_stats, graph.counts()
    ).selectExpr(
        *keys,
        "vertices",
        "edges",
        "max_degree",
        "wedges",
        "triangles",
        "try_divide(3D * triangles, wedges) AS transitivity",
    )
