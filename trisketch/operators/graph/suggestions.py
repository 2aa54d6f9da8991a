"""For every vertex, the missing edges that would close the most triangles.

The neighbours of an ordinary vertex are paired and counted. Those of a hub are not: of the vertices
with which it shares only hubs, a vertex takes just the few best, which ``shared_hubs`` finds.

The pairs far outnumber the edges, so they are never rows. They travel once, as packets of *offers*
``(vertex, candidate, mark)``, to the block of the vertex, which keeps only the best. A mark is
twice the common hubs, plus 1 for a path through an ordinary vertex.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from trisketch.arguments import require_positive
from trisketch.operators.graph.edges import arcs, canonical_edges, degrees
from trisketch.operators.graph.shared_hubs import top_pairs_by_common_hubs
from trisketch.plans.combine import stack
from trisketch.plans.joins import HotKeys, Sized, lookup_join, shuffle_partitions
from trisketch.plans.packets import (
    PACKET_SCHEMA,
    iter_column_chunks,
    pack,
    runs,
    spans,
    unpack,
)
from trisketch.plans.ranking import top_rows
from trisketch.plans.scratch import MaterializedTable, materialize

# Lists are paired in blocks of so many neighbours, as many blocks at a time as fill a load.
BLOCK_SIZE = 64
# About how many offers a task holds at a time, when it makes them and when it ranks them.
OFFERS_PER_LOAD = 2_500_000

_ADJACENT = -1


def suggest_closing_edges(edges: DataFrame, k: int) -> DataFrame:
    """``(vertex, rank, candidate, closes)``: the ``k`` non-neighbours that share most neighbours.

    The larger candidate wins a tie.
    """
    require_positive(k=k)
    graph = materialize(canonical_edges(edges), "edges")
    degree = materialize(degrees(graph.frame), "degrees")
    hot = HotKeys(degree.frame, ["vertex"], load="degree")
    # With m edges, neither a list of neighbours nor a list of hubs is then longer than 4 sqrt(m).
    hub_degree = math.isqrt(graph.rows) // 2 + 1
    hubs = Sized(
        degree.frame.where(f"degree >= {hub_degree}"), 2 * graph.rows // hub_degree
    )
    around = lookup_join(arcs(graph.frame), hubs, ["vertex"], hot)
    at_hubs = around.where("degree IS NOT NULL")
    elsewhere = around.where("degree IS NULL")
    touched = _collect_adjacent_hubs(at_hubs)
    beyond = lookup_join(
        elsewhere, Sized(touched.frame, touched.metrics["entries"]), ["neighbor"], hot
    )
    lists = _non_hub_adjacency_lists(beyond)
    paths = degree.frame.selectExpr(
        f"sum(if(degree < {hub_degree}, pow(degree, 2), degree))"
    )
    expected = (
        (paths.first()[0] or 0) + 2 * graph.rows + (k + 1) * touched.metrics["entries"]
    )
    blocks = max(
        shuffle_partitions(edges.sparkSession), math.ceil(expected / OFFERS_PER_LOAD)
    )
    post = _CandidatePartitioner(
        blocks, np.array([row.vertex for row in hubs.frame.collect()], np.int64)
    )
    by_hubs = top_pairs_by_common_hubs(
        _with_candidate_limits(touched, lists, hubs.frame, k)
    ).where("src <> dst")
    adjacent = stack(
        lists.selectExpr("vertex", "explode(ends.neighbor) AS neighbor"), at_hubs
    )
    listed = stack(
        by_hubs.selectExpr(
            "src AS vertex", "dst AS neighbor", "2L * common_hubs AS mark"
        ),
        adjacent.selectExpr("vertex", "neighbor", f"{_ADJACENT}L AS mark"),
    )
    offers = stack(
        lists.select("ends")
        .where("size(ends) > 1")
        .mapInArrow(post.send_paths, PACKET_SCHEMA),
        listed.mapInArrow(post.send_rows, PACKET_SCHEMA),
    )
    leading = (
        offers.repartition(blocks, "block")
        .groupBy("block")
        .applyInArrow(
            lambda block: _select_top_candidates(block, k),
            "vertex long, neighbor long, closes long",
        )
    )
    best = top_rows(leading, k, ["closes", "neighbor"], ["vertex"])
    return best.selectExpr("vertex", "rank", "neighbor AS candidate", "closes")


def _collect_adjacent_hubs(around_hubs: DataFrame) -> MaterializedTable:
    """``(neighbor, hubs)``: the hubs next to each vertex, greatest first."""
    in_order = expr(
        "sort_array(collect_list(struct(degree, vertex)), false).vertex AS hubs"
    )
    lists = around_hubs.groupBy("neighbor").agg(in_order)
    return materialize(lists, "hubs", entries="coalesce(sum(size(hubs)), 0)")


def _with_candidate_limits(
    touched: Sized, lists: DataFrame, hubs: DataFrame, k: int
) -> Sized:
    """``(vertex, hubs, needs)``: how many vertices that share its hubs yield ``k`` candidates.

    The vertex itself is none, and nor is any of its neighbours that touch a hub.
    """
    adjacent = stack(
        lists.selectExpr(
            "vertex", "size(filter(ends, e -> size(e.hubs) > 0)) AS count"
        ),
        hubs.selectExpr("vertex", "degree AS count"),
    ).where("count > 0")
    vertices = touched.frame.toDF("vertex", "hubs").join(adjacent, "vertex", "left")
    needs = f"coalesce(count, 0) + {k + 1} AS needs"
    return Sized(vertices.selectExpr("vertex", "hubs", needs), touched.rows)


def _non_hub_adjacency_lists(around: DataFrame) -> DataFrame:
    """``(vertex, ends)`` for the vertices that are no hubs; an end is ``(neighbor, hubs)``."""
    entry = "struct(neighbor, coalesce(hubs, array()) AS hubs)"
    dealt = around.repartition(shuffle_partitions(around.sparkSession), "vertex")
    lists = dealt.groupBy("vertex").agg(expr(f"collect_list({entry}) AS ends"))
    return materialize(lists, "lists").frame


@dataclass(frozen=True)
class _CandidatePartitioner:
    """Sends offers to their vertex's block. Those for a hub are spread by their candidates."""

    blocks: int
    hubs: np.ndarray

    def send_rows(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Packets of offers that come as rows."""
        for offers in iter_column_chunks(batches, OFFERS_PER_LOAD):
            yield self._send(*offers)

    def send_paths(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Packets that offer each end of a list to each other one."""
        for batch in batches:
            sizes = batch["ends"].value_lengths().to_numpy()
            neighbors, hubs = batch["ends"].flatten().flatten()
            neighbors = neighbors.to_numpy()
            hubs = _HubSets(hubs)
            starts = np.repeat(np.cumsum(sizes) - sizes, sizes)
            sizes = np.repeat(sizes, sizes)
            cuts, _ = runs(np.cumsum(sizes)[::BLOCK_SIZE] // OFFERS_PER_LOAD)
            for ends in np.split(np.arange(len(sizes)), cuts[1:] * BLOCK_SIZE):
                one = np.repeat(ends, sizes[ends] - 1)
                other = spans(starts[ends], sizes[ends] - 1)
                other += other >= one
                yield self._send(
                    neighbors[one], neighbors[other], 2 * hubs.common(one, other) + 1
                )

    def _send(
        self, vertex: np.ndarray, candidate: np.ndarray, mark: np.ndarray
    ) -> pa.RecordBatch:
        starts, lengths = runs(vertex)
        lots = np.repeat(pd.util.hash_array(vertex[starts]), lengths)
        spread = np.repeat(np.isin(vertex[starts], self.hubs), lengths)
        lots[spread] += pd.util.hash_array(candidate[spread])
        return pack(lots % self.blocks, vertex, candidate, mark)


class _HubSets:
    """Lists of hubs, to be intersected by their positions."""

    def __init__(self, lists: pa.ListArray) -> None:
        self._sizes = lists.value_lengths().to_numpy()
        self._starts = np.cumsum(self._sizes) - self._sizes
        self._hubs, _ = pd.factorize(lists.flatten().to_numpy())
        self._held = np.sort(
            np.repeat(np.arange(len(lists)), self._sizes) << 32 | self._hubs
        )

    def common(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """For each pair of lists, how many hubs of the shorter one the longer has too."""
        counts = np.zeros_like(one)
        left = np.minimum(self._sizes[one], self._sizes[other])
        pairs = np.flatnonzero(left)
        while len(pairs):
            a, b = one[pairs], other[pairs]
            shorter = np.where(self._sizes[a] <= self._sizes[b], a, b)
            left[pairs] -= 1
            sought = (a + b - shorter) << 32 | self._hubs[
                self._starts[shorter] + left[pairs]
            ]
            places = np.searchsorted(self._held, sought)
            counts[pairs] += self._held.take(places, mode="clip") == sought
            pairs = pairs[left[pairs] > 0]
        return counts


def _select_top_candidates(packets: pa.Table, k: int) -> pa.Table:
    """``(vertex, neighbor, closes)``: each vertex's ``k`` best candidates within one block."""
    vertex, candidate, mark = unpack(packets["data"].to_pylist())
    vertex, vertices = pd.factorize(vertex)
    candidate, candidates = pd.factorize(candidate, sort=True)
    pair = vertex << 32 | candidate
    order = np.argsort(pair)
    pair, mark = pair[order], mark[order]
    starts, _ = runs(pair)
    missing = np.minimum.reduceat(mark, starts) != _ADJACENT
    closes = (
        np.add.reduceat(mark & 1, starts) + np.maximum.reduceat(mark >> 1, starts)
    )[missing]
    pair = pair[starts[missing]]
    # The sort is stable, so of two equal candidates the larger stays behind the smaller.
    rising = np.argsort(pair >> 32 << 32 | closes, kind="stable")
    starts, lengths = runs(pair >> 32)
    kept = np.minimum(lengths, k)
    best = rising[spans(starts + lengths - kept, kept)]
    found = [
        vertices[pair[best] >> 32],
        candidates[pair[best] & 0xFFFFFFFF],
        closes[best],
    ]
    return pa.table(found, ["vertex", "neighbor", "closes"])
