"""Exact top-k inner-product search of many queries against all vectors.

Vectors are partitioned into shards of similar norm and direction. Each shard's ball tree is built
once and stored with it. A query searches its own shard first, then the others in rounds that double
in size. Its current k-th best score is the pruning threshold for each round: the query is routed
only to shards whose root node's upper bound meets the threshold, and nodes below the threshold are
skipped. Each round reads only the one or two partition directories containing its shards and
processes queries in bounded blocks.
"""

import logging
import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Accumulator
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    transform,
    when,
    xxhash64,
)

from trisketch.arguments import require_positive
from trisketch.llm.ball_tree import NO_SCORE, SCORE_LIMIT, BallTree, TreeLayout
from trisketch.llm.prefix_sums import with_prefix_sum
from trisketch.plans.joins import Sized
from trisketch.plans.scratch import MaterializedTable, materialize

# A query may be routed to every shard in a round, so this bounds the shuffle size per round.
_MAX_SHARDS_PER_ROUND = 64
_MATCH_SCHEMA = "query long, query_id long, row long, vec_id long, score long"
_COGROUP_KEYS = ["shard", "block"]
_NORM_SQL = "sqrt(aggregate(vector, 0D, (total, x) -> total + double(x) * x))"

_log = logging.getLogger(__name__)


def quantize(embedding: Column | str, scale: int = 256) -> Column:
    """Return ``floor(scale * x)`` per component as a double, or null if null or non-finite."""

    def quantize_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        # Doubles with a magnitude of at least 2^52 are already integers.
        rounded = when(F.abs(scaled) < 2.0**52, floor(scaled).cast("double"))
        return rounded.when(F.abs(scaled) < math.inf, scaled)

    return transform(embedding, quantize_component)


def top_inner_products(
    vectors: DataFrame,
    is_query: Column,
    k: int,
    shard_rows: int = 8192,
    block_rows: int = 8192,
) -> DataFrame:
    """Return the top ``k`` matches per query row as ``(query_id, rank, vec_id, score)``.

    ``vectors`` must have ``vec_id`` and ``vector``, an array of integer values of any magnitude.
    Self-matches are excluded, ties are broken by smaller id, and shorter vectors are zero-padded.
    Rows that share an id are treated as separate queries and candidates. Rows with a null id,
    vector or component are ignored. Scores are exact, and ``OverflowError`` is raised if a top-k
    score does not fit in a long. Logs how many of the possible pairs were scored.
    """
    require_positive(k=k, shard_rows=shard_rows, block_rows=block_rows)
    valid_vectors = vectors.select(
        col("vec_id").cast("long"), "vector", is_query.alias("asks")
    ).where("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
    keyed_vectors = valid_vectors.withColumn("row", monotonically_increasing_id())
    vector_table = materialize(keyed_vectors, "vectors", asking="count_if(asks)")
    trees = _materialize_trees(vector_table.frame, shard_rows)
    vector_table.discard()
    num_blocks = max(1, math.ceil(vector_table.metrics["asking"] / block_rows))
    query_rows = trees.frame.where("asks").withColumn("norm", expr(_NORM_SQL))
    query_rows = query_rows.select("row", "vec_id", "vector", "norm", "shard")
    queries = materialize(
        query_rows.toDF("query", "query_id", "wanted", "norm", "home"), "queries"
    )
    roots = materialize(
        trees.frame.where("slot = 0").select("shard", "center", "radius"), "roots"
    )
    scored_pairs = vectors.sparkSession.sparkContext.accumulator(0)
    search = _make_search_fn(k, scored_pairs)
    local_queries = queries.frame.selectExpr("*", "bigint(NULL) AS floor").groupBy(
        "home"
    )
    top_k = _materialize_top_k(
        trees.frame.groupBy("shard")
        .cogroup(local_queries)
        .applyInArrow(search, _MATCH_SCHEMA),
        k,
    )
    for shard_ids in _iter_search_rounds(roots.rows):
        thresholds = top_k.frame.where(col("rank") == k).selectExpr(
            "query", "score AS floor"
        )
        routed = _route_queries(
            queries.frame.join(thresholds, "query", "left"),
            roots.frame,
            shard_ids,
            num_blocks,
        )
        matches = _search_shards(trees.frame, routed, shard_ids, search)
        prev_top_k = top_k
        top_k = _materialize_top_k(matches.unionByName(top_k.frame.drop("rank")), k)
        prev_top_k.discard()
    for table in (trees, roots, queries):
        table.discard()
    _log.info(
        "scored %d of %d pairs",
        scored_pairs.value,
        vector_table.rows * vector_table.metrics["asking"],
    )
    if top_k.metrics["too_large"]:
        raise OverflowError(
            f"{top_k.metrics['too_large']} of the best scores exceed 64 bits"
        )
    return top_k.frame.select("query_id", "rank", "vec_id", "score")


def _materialize_trees(vectors: DataFrame, shard_rows: int) -> MaterializedTable:
    """Shard vectors by descending norm and sign pattern, and materialize each shard's tree."""
    sort_keys = vectors.selectExpr(
        "row",
        f"-rint(log2({_NORM_SQL})) AS shortness",
        "aggregate(slice(vector, 1, 62), 0L, (bits, x) -> 2 * bits + int(x > 0)) AS signs",
    )
    ranked = with_prefix_sum(sort_keys, ["shortness", "signs", "row"], lit(1), "place")
    sharded = vectors.join(
        ranked.selectExpr("row", f"place DIV {shard_rows} AS shard"), "row"
    )
    input_fields = (f"{name} {dtype}" for name, dtype in sharded.dtypes)
    schema = ", ".join(
        [*input_fields, "slot long, member long, center array<double>, radius double"]
    )
    trees = sharded.groupBy("shard").applyInArrow(_with_tree_shape, schema)
    with_folder = trees.withColumn("folder", expr(f"shard DIV {_MAX_SHARDS_PER_ROUND}"))
    return materialize(with_folder.hint("rebalance", "folder"), "trees", ["folder"])


def _with_tree_shape(shard: pa.Table) -> pa.Table:
    """Append the shard's ``TreeLayout`` as extra columns, with the root node at ``slot`` 0."""
    shard = shard.sort_by([("vec_id", "ascending"), ("row", "ascending")])
    layout = BallTree(_to_matrix(shard["vector"])).shape
    null_padding = [None] * (len(shard) - len(layout.radii))
    return pa.table(
        dict(zip(shard.column_names, shard.columns))
        | {
            "slot": np.arange(len(shard)),
            "member": layout.rows,
            "center": pa.array(
                [*layout.centers, *null_padding], pa.list_(pa.float64())
            ),
            "radius": pa.array([*layout.radii, *null_padding], pa.float64()),
        }
    )


def _load_tree(shard: pa.Table) -> BallTree:
    centers = _to_matrix(shard["center"].drop_null())
    radii = shard["radius"].drop_null().to_numpy()
    layout = TreeLayout(shard["member"].to_numpy(), centers, radii)
    return BallTree(_to_matrix(shard["vector"]), shape=layout)


def _iter_search_rounds(num_shards: int) -> Iterator[range]:
    next_shard = 0
    while num_shards > 1 and next_shard < num_shards:
        shard_ids = range(
            next_shard,
            min(num_shards, next_shard + min(next_shard + 4, _MAX_SHARDS_PER_ROUND)),
        )
        yield shard_ids
        next_shard = shard_ids.stop


def _materialize_top_k(matches: DataFrame, k: int) -> MaterializedTable:
    rank_window = Window.partitionBy("query").orderBy(desc("score"), "vec_id", "row")
    ranked = matches.withColumn("rank", row_number().over(rank_window)).where(
        col("rank") <= k
    )
    return materialize(
        ranked, "best", too_large=f"count_if(abs(score) = {SCORE_LIMIT})"
    )


def _route_queries(
    queries: DataFrame, roots: DataFrame, shard_ids: range, num_blocks: int
) -> DataFrame:
    """Assign each query a ``block`` and route it to the shards that may meet its score threshold.

    Only ``shard_ids`` are considered, excluding the query's own shard.
    """
    round_roots = Sized(
        roots.where(col("shard").between(shard_ids[0], shard_ids[-1])), len(shard_ids)
    )
    products = "zip_with(wanted, center, (x, y) -> coalesce(x * y, 0D))"
    may_meet_threshold = (
        f"isnan(bound - bound) OR greatest(bound, -{SCORE_LIMIT}D) >= floor"
    )
    return (
        queries.selectExpr(
            "*", f"explode(sequence({shard_ids[0]}L, {shard_ids[-1]}L)) AS shard"
        )
        .where("shard <> home")
        .join(round_roots.join_side(), "shard")
        .selectExpr(
            "*", f"aggregate({products}, norm * radius, (sum, x) -> sum + x) AS sum"
        )
        # A generator runs once per row; a projection would be inlined and recomputed in the filter.
        .selectExpr("*", "explode(array(sum)) AS bound")
        .where(f"floor IS NULL OR {may_meet_threshold}")
        .withColumn("block", pmod(xxhash64("query"), lit(num_blocks)))
        .select(*_COGROUP_KEYS, "query", "query_id", "wanted", "floor")
    )


def _search_shards(
    trees: DataFrame, queries: DataFrame, shard_ids: range, search: Callable
) -> DataFrame:
    round_trees = trees.where(
        col("folder").between(
            shard_ids[0] // _MAX_SHARDS_PER_ROUND,
            shard_ids[-1] // _MAX_SHARDS_PER_ROUND,
        )
    )
    group_keys = materialize(queries.select(_COGROUP_KEYS).distinct(), "meetings")
    replicas = round_trees.join(group_keys.join_side(), "shard")
    return (
        replicas.groupBy(_COGROUP_KEYS)
        .cogroup(queries.groupBy(_COGROUP_KEYS))
        .applyInArrow(search, _MATCH_SCHEMA)
    )


def _make_search_fn(
    k: int, scored_pairs: Accumulator
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        query_idx = match_idx = scores = np.zeros(0, np.int64)
        shard = shard.sort_by("slot")
        if len(shard) and len(block):
            tree = _load_tree(shard)
            query_vectors = _to_matrix(block["wanted"], width=tree.vectors.shape[1])
            self_idx = pd.Index(shard["row"].to_numpy()).get_indexer(
                block["query"].to_numpy()
            )
            matches = tree.search(
                query_vectors,
                k,
                block["floor"].fill_null(NO_SCORE).to_numpy(),
                self_idx,
            )
            scored_pairs.add(matches.scored)
            query_idx, rank = np.nonzero(matches.scores != NO_SCORE)
            match_idx, scores = (
                matches.rows[query_idx, rank],
                matches.scores[query_idx, rank],
            )
        return pa.table(
            {name: block[name].take(query_idx) for name in ("query", "query_id")}
            | {name: shard[name].take(match_idx) for name in ("row", "vec_id")}
            | {"score": scores}
        )

    return search


def _to_matrix(vectors: pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """Stack vectors as rows, zero-padded or truncated to ``width`` (default: the longest)."""
    lengths = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=width or 0)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :width]
