"""Edge list operations: deduplication, counting, partitioning and adjacency lists."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, percentile_approx

from trisketch.arguments import require_positive
from trisketch.functions.numeric import interval_index
from trisketch.plans.combine import sum_by_key
from trisketch.plans.joins import HotKeys, Sized, salt_count
from trisketch.plans.scratch import materialize


def normalize_endpoints(edges: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Drop self-loops and null endpoints, and ensure ``src < dst``. Duplicates are kept."""
    return edges.filter("src <> dst").selectExpr(
        *keep, "bigint(least(src, dst)) AS src", "bigint(greatest(src, dst)) AS dst"
    )


def canonical_edges(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return the simple undirected graph as deduplicated edges with ``src < dst``."""
    return normalize_endpoints(edges, keys).distinct()


def arcs(edges: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Explode each edge into two ``(vertex, neighbor)`` rows, one per direction."""
    arcs_sql = "array(struct(src AS vertex, dst AS neighbor), struct(dst AS vertex, src AS neighbor))"
    return edges.selectExpr(*keep, f"inline({arcs_sql})")


def degrees(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return ``(vertex, degree)``, counting incident rows (neighbours, in a simple graph)."""
    endpoints = edges.selectExpr(*keys, "explode(array(src, dst)) AS vertex")
    return endpoints.groupBy(*keys, "vertex").agg(expr("count(*) AS degree"))


def edge_count(edges: DataFrame) -> DataFrame:
    """Return a one-row breakdown into null rows, self-loops, distinct edges and duplicates."""
    row_counts = edges.selectExpr(
        "count(*) AS n_edges",
        "count_if(src IS NULL OR dst IS NULL) AS null_rows",
        "count_if(src = dst) AS self_loops",
    )
    vertices = degrees(canonical_edges(edges)).selectExpr(
        "degree AS ends", "1L AS vertices"
    )
    return sum_by_key((), row_counts, vertices).selectExpr(
        "n_edges",
        "null_rows",
        "self_loops",
        "ends DIV 2 AS distinct_edges",
        "n_edges - null_rows - self_loops - ends DIV 2 AS copies",
        "vertices",
    )


def edge_hash_sql(src_col: str, dst_col: str, seed: int) -> str:
    """Return SQL for a seeded edge hash. The hash modulo the part count gives the edge's part."""
    return f"xxhash64({seed}L, least({src_col}, {dst_col}), greatest({src_col}, {dst_col}))"


def with_parts(edges: DataFrame, parts: int, seed: int) -> DataFrame:
    """Prepend a hash-based ``part`` column to edges that have ``src < dst``."""
    return edges.selectExpr(
        f"int(pmod({edge_hash_sql('src', 'dst', seed)}, {parts})) AS part", "*"
    )


def split_edges(edges: DataFrame, parts: int, seed: int = 0) -> DataFrame:
    """Return ``(part, src, dst)``, hash-partitioning edges by their endpoints and the seed only."""
    require_positive(parts=parts)
    return with_parts(canonical_edges(edges), parts, seed)


def adjacency_lists(edges: DataFrame, block_size: int = 1000) -> DataFrame:
    """Return ``(vertex, block, degree, neighbors)``: sorted neighbours in fixed-size blocks."""
    require_positive(block_size=block_size)
    all_arcs = arcs(materialize(canonical_edges(edges), "edges").frame)
    is_hub = HotKeys(all_arcs, ["vertex"]).test("vertex")
    non_hub_arcs = all_arcs.filter(f"NOT ({is_hub})").selectExpr(
        "*",
        "row_number() OVER (PARTITION BY vertex ORDER BY neighbor) - 1 AS position",
    )
    blocks = _blocks(non_hub_arcs, block_size).withColumn(
        "degree", expr("sum(size(neighbors)) OVER (PARTITION BY vertex)")
    )
    hub_blocks = _blocks(
        _number_hub_arcs(all_arcs.filter(is_hub)), block_size, "degree"
    )
    return blocks.unionByName(hub_blocks).select(
        "vertex", "block", "degree", "neighbors"
    )


def _number_hub_arcs(hub_arcs: DataFrame) -> DataFrame:
    """Add ``position`` and ``degree`` without shuffling a hub's neighbours into one partition.

    Neighbour ids are split into range buckets of roughly equal row count. Rows are numbered within
    each bucket, then offset by the total size of the hub's preceding buckets.
    """
    num_buckets = salt_count(hub_arcs.sparkSession)
    quantiles = [i / num_buckets for i in range(1, num_buckets)]
    bounds = (
        hub_arcs.select(
            percentile_approx("neighbor", quantiles, 10 * num_buckets)
        ).first()[0]
        or []
    )
    bucketed = hub_arcs.withColumn(
        "stretch", interval_index("neighbor", sorted(set(bounds)))
    )
    offsets = (
        bucketed.groupBy("vertex", "stretch")
        .agg(expr("count(*) AS n"))
        .selectExpr(
            "vertex",
            "stretch",
            "sum(n) OVER (PARTITION BY vertex ORDER BY stretch) - n AS below",
            "sum(n) OVER (PARTITION BY vertex) AS degree",
        )
    )
    numbered = bucketed.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY vertex, stretch ORDER BY neighbor) AS number",
    )
    max_offset_rows = 2 * num_buckets * num_buckets
    return numbered.join(
        Sized(offsets, max_offset_rows).join_side(), ["vertex", "stretch"]
    ).withColumn("position", expr("below + number - 1"))


def _blocks(numbered: DataFrame, block_size: int, *keep: str) -> DataFrame:
    block = expr(f"int(position DIV {block_size}) AS block")
    neighbors = expr("sort_array(collect_list(neighbor)) AS neighbors")
    return numbered.groupBy("vertex", block, *keep).agg(neighbors)
