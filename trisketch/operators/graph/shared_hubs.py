"""Find each vertex's top matches by common hubs without enumerating all pairs of hub neighbours.

Vertices are split into narrow and wide by hub count (following Deng, Tao and Li, 2018). The result
is exact for any threshold, so each vertex uses whichever strategy is cheaper for it.

*Narrow* vertices are joined on subsets of their hubs. Each subset ranks its vertices by id, which
is the correct order among those that share exactly that subset with a given vertex. The cost per
vertex is independent of graph size.

A pair with a *wide* vertex is joined on its lowest-ranked common hub. That hub's neighbours are
grouped into equivalence classes by their higher-ranked hubs, and each class shares one ranking.
The cost is proportional to the number of wide classes times the total number of classes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from trisketch.plans.combine import stack
from trisketch.plans.joins import Sized, lookup_join
from trisketch.plans.ranking import top_rows
from trisketch.plans.scratch import materialize
from trisketch.sources.tables import create_empty_df

# A single task enumerates all subsets for a vertex, so a vertex with more hubs is always wide.
MAX_NARROW_HUBS = 16

_CLASS = ["hub", "greater", "wide"]


def top_pairs_by_common_hubs(vertices: Sized) -> DataFrame:
    """Return ``(src, dst, common_hubs)`` given one ``(vertex, hubs, needs)`` row per vertex.

    All hub lists must use the same sort order. For each ``src``, the result contains the top
    ``needs`` vertices by common hubs, including ``src`` itself, with ties going to the larger id.
    It may also contain extra pairs and duplicates with lower counts, but it never overcounts.
    """
    cost_threshold = _class_pairs(vertices.frame) / max(vertices.rows, 1)
    is_wide = f"size(hubs) > {MAX_NARROW_HUBS} OR pow(2, size(hubs)) * needs > {cost_threshold}D"
    classified = materialize(
        vertices.frame.selectExpr("*", f"{is_wide} AS wide"),
        "hub-lists",
        seats="sum(size(hubs))",
        subsets="sum(if(wide, 0, shiftleft(1, size(hubs)) - 1))",
        any_wide="any(wide)",
    )
    pair_dfs = [
        create_empty_df(
            classified.frame.sparkSession, "src BIGINT, dst BIGINT, common_hubs INT"
        )
    ]
    if classified.metrics["subsets"]:
        pair_dfs.append(
            _pairs_by_subsets(
                classified.frame.filter("NOT wide"), classified.metrics["subsets"]
            )
        )
    if classified.metrics["any_wide"]:
        pair_dfs.append(
            _pairs_by_classes(
                _explode_hubs(classified.frame), classified.metrics["seats"]
            )
        )
    return stack(*(pairs.select("src", "dst", "common_hubs") for pairs in pair_dfs))


def _explode_hubs(vertices: DataFrame) -> DataFrame:
    """Return one row per vertex and ``hub``, with the preceding hubs of its list in ``greater``."""
    exploded = vertices.selectExpr("*", "posexplode(hubs) AS (i, hub)")
    return exploded.selectExpr("*", "slice(hubs, 1, i) AS greater").drop("hubs", "i")


def _class_pairs(vertices: DataFrame) -> float:
    """Estimate how many class pairs would be joined if all vertices were wide."""
    class_counts = (
        _explode_hubs(vertices)
        .groupBy("hub")
        .agg(expr("approx_count_distinct(greater) AS n"))
    )
    return class_counts.selectExpr("coalesce(sum(pow(n, 2)), 0)").first()[0]


def _pairs_by_subsets(narrow_vertices: DataFrame, n_subsets: int) -> DataFrame:
    """Generate pairs of narrow vertices by joining on hub subsets."""
    subset_masks = narrow_vertices.selectExpr(
        "*", "explode(sequence(1, shiftleft(1, size(hubs)) - 1)) AS pick"
    )
    subset_expr = "filter(hubs, (hub, i) -> getbit(pick, i) = 1) AS subset"
    subsets = subset_masks.selectExpr(subset_expr, "vertex", "needs")
    ranked = materialize(
        top_rows(subsets, n_subsets, ["vertex"], ["subset"]), "subsets"
    ).frame
    # Once a subset has enough candidates for a vertex, smaller subsets cannot improve its result.
    min_size_expr = (
        "max(if(rank >= needs, size(subset), 0)) OVER (PARTITION BY vertex) AS enough"
    )
    pruned = ranked.selectExpr("*", min_size_expr).filter("size(subset) >= enough")
    probes = materialize(
        pruned.selectExpr("subset", "vertex AS src", "needs"), "takers"
    ).frame
    pairs = _join_top_ranked(
        ranked.selectExpr("subset", "rank", "vertex AS dst"), probes, ["subset"]
    )
    return pairs.selectExpr("src", "dst", "size(subset) AS common_hubs")


def _pairs_by_classes(seats: DataFrame, n_rows: int) -> DataFrame:
    """Generate pairs with at least one wide vertex from the vertex-hub rows in ``seats``."""
    classes = materialize(
        seats.groupBy(_CLASS).agg(F.max("needs").alias("needs")), "classes"
    )
    side_expr = "explode(if(wide, array(true, false), array(true))) AS side"
    members = top_rows(seats.drop("needs"), n_rows, ["vertex"], _CLASS).selectExpr(
        "rank", "hub", "vertex AS dst", "greater AS theirs", "wide AS side"
    )
    scored = _join_top_ranked(
        members, classes.frame.selectExpr("*", side_expr), ["hub", "side"]
    ).selectExpr(
        *_CLASS,
        "needs",
        "dst",
        "size(array_intersect(greater, theirs)) + 1 AS common_hubs",
    )
    candidates = materialize(scored, "offered").frame
    rankings = top_rows(candidates, "needs", ["common_hubs", "dst"], _CLASS).drop(
        "needs"
    )
    return _join_top_ranked(rankings, seats, _CLASS).withColumnRenamed("vertex", "src")


def _join_top_ranked(
    ranked: DataFrame, probes: DataFrame, keys: list[str]
) -> DataFrame:
    """Join each probe row to its top ``needs`` ranked rows, bucketing by the rank's bit length."""
    bucketed_probes = probes.selectExpr(
        "*", "explode(sequence(1, length(bin(needs)))) AS bits"
    )
    bucketed_ranks = ranked.selectExpr("*", "length(bin(rank)) AS bits")
    join_keys = [*keys, "bits"]
    matched = bucketed_ranks.join(
        bucketed_probes.select(join_keys).distinct(), join_keys, "left_semi"
    )
    return lookup_join(
        bucketed_probes, materialize(matched, "ranked"), join_keys, how="inner"
    ).filter("rank <= needs")
