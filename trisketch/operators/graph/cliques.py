"""Enumerate maximal cliques: sets of mutually adjacent vertices that cannot be extended.

Each vertex is the root of a local search over its higher-ranked neighbours, which are few even for
a hub. A clique found this way can only be extended by a lower-ranked vertex. The search rooted at
the highest such vertex finds the same clique plus that vertex, so a single anti-join removes all
non-maximal cliques, and no task needs a vertex's lower-ranked neighbours.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import batched, pairwise
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from trisketch.operators.graph.triangles import OrientedGraph
from trisketch.plans.scratch import materialize

_CLIQUE_BATCH_SIZE = 4096


def maximal_cliques(edges: DataFrame, min_size: int = 3) -> DataFrame:
    """Return ``(members, size)`` per maximal clique of ``min_size`` or more, members ascending."""
    if min_size < 3:
        raise ValueError(
            f"cliques are grown from triangles, so min_size cannot be {min_size}"
        )
    neighborhoods = (
        OrientedGraph(edges).neighborhoods().filter(f"size(links) >= {min_size - 2}")
    )
    local_cliques = neighborhoods.mapInArrow(
        lambda batches: _search_cliques(batches, min_size), "clique array<long>"
    )
    candidates = materialize(local_cliques, "cliques").frame
    non_maximal = candidates.filter(f"size(clique) > {min_size}").selectExpr(
        "sort_array(slice(clique, 2, size(clique))) AS members"
    )
    cliques = candidates.selectExpr(
        "sort_array(clique) AS members", "size(clique) AS size"
    )
    return cliques.join(non_maximal.distinct(), "members", "left_anti")


def _search_cliques(
    batches: Iterator[pa.RecordBatch], min_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield the cliques that are maximal among each root's higher-ranked neighbours, root first."""
    cliques = (
        [root, *members]
        for batch in batches
        for root, endpoints in _neighborhoods(batch)
        for members in _bron_kerbosch(
            *_build_adjacency_bitsets(endpoints), min_size - 1
        )
    )
    for chunk in batched(cliques, _CLIQUE_BATCH_SIZE):
        yield pa.record_batch({"clique": pa.array(chunk, pa.list_(pa.int64()))})


def _neighborhoods(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each root with the edges among its higher-ranked neighbours.

    The edges form one array: all lower endpoints, followed by all upper endpoints.
    """
    adjacency = batch["links"].flatten()
    lower = adjacency.field("v").to_numpy()
    upper = adjacency.field("apexes").flatten().to_numpy()
    sizes = adjacency.field("apexes").value_lengths().to_numpy()
    edge_offsets = np.append(0, sizes.cumsum())
    adjacency_offsets = np.append(0, batch["links"].value_lengths().to_numpy().cumsum())
    for root, (i, j) in zip(
        batch["u"].to_pylist(), pairwise(adjacency_offsets.tolist())
    ):
        endpoints = (
            lower[i:j].repeat(sizes[i:j]),
            upper[edge_offsets[i] : edge_offsets[j]],
        )
        yield root, np.concatenate(endpoints)


def _build_adjacency_bitsets(endpoints: np.ndarray) -> tuple[list[int], list[int]]:
    """Return the vertices and, for each one, a bitset of its neighbours' indices."""
    vertices = np.unique(endpoints)
    src = vertices.searchsorted(endpoints)
    dst = src.reshape(2, -1)[::-1].ravel()
    row_bytes = (len(vertices) + 7) // 8
    bitsets = np.zeros((len(vertices), row_bytes), np.uint8)
    # Edges are unique, so addition is equivalent to bitwise OR.
    np.add.at(
        bitsets.ravel(), src * row_bytes + (dst >> 3), (1 << (dst & 7)).astype(np.uint8)
    )
    return vertices.tolist(), [int.from_bytes(row, "little") for row in bitsets]


def _bron_kerbosch(
    vertices: list[int], adjacency: list[int], min_size: int
) -> Iterator[list[int]]:
    """Yield maximal cliques using bitset Bron-Kerbosch with pivoting (Tomita et al., 2006).

    Candidates adjacent to all other candidates belong to every maximal clique in their branch.
    They are added together, so a large clique takes one step instead of one per member.
    """
    branches = [(0, (1 << len(vertices)) - 1, 0)]
    while branches:
        clique, candidates, excluded = branches.pop()
        if (clique | candidates).bit_count() < min_size:
            continue
        if not candidates | excluded:
            yield [vertices[i] for i in _iter_set_bits(clique)]
            continue
        candidate_neighbors = {
            i: adjacency[i] & candidates for i in _iter_set_bits(candidates | excluded)
        }
        if universal := [
            i
            for i, neighbors in candidate_neighbors.items()
            if neighbors | 1 << i == candidates
        ]:
            universal_mask = sum(1 << i for i in universal)
            excluded = reduce(and_, (adjacency[i] for i in universal), excluded)
            branches.append(
                (clique | universal_mask, candidates ^ universal_mask, excluded)
            )
            continue
        for i in _iter_set_bits(
            candidates & ~max(candidate_neighbors.values(), key=int.bit_count)
        ):
            bit = 1 << i
            branches.append(
                (clique | bit, candidates & adjacency[i], excluded & adjacency[i])
            )
            candidates, excluded = candidates ^ bit, excluded | bit


def _iter_set_bits(bitset: int) -> Iterator[int]:
    while bitset:
        index = bitset.bit_length() - 1
        yield index
        bitset ^= 1 << index
