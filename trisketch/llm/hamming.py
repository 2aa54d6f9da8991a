"""Link 64-bit fingerprints within a small Hamming distance, using multi-index hashing.

Two fingerprints within distance d differ by at most d // 2 bits in one of their two halves. Each
half is therefore indexed in a hash table, each fingerprint probes the buckets (cells) in the Hamming
ball around its own half, and candidates are verified on all 64 bits. Oversized cells are recursively
re-indexed on the remaining bits, which bounds cell size without skipping any cell.
"""

import math
from collections.abc import Callable
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    pmod,
    when,
)

from trisketch.llm.arrays import bounded_slices, lengths_to_offsets, concat_ranges
from trisketch.plans.combine import stack
from trisketch.plans.joins import HotKeys, Sized, lookup_join
from trisketch.plans.scratch import materialize

# Hamming balls grow quickly with radius: at this distance a fingerprint has about 5,500 probes.
MAX_DISTANCE = 7

_PROBES_PER_GROUP = 1 << 17
_PAIR_BATCH_SIZE = 1 << 20


def hamming_links(
    fingerprints: Sized, max_distance: int, cell_limit: int = 1024
) -> DataFrame:
    """Return edges ``(src, dst)`` with the same components as all pairs within ``max_distance``.

    ``fingerprints`` must have a ``fingerprint`` column with distinct values. Each task reduces its
    matches to a spanning forest, so a dense cluster yields few edges rather than every pair.
    """
    if not 0 <= max_distance <= MAX_DISTANCE or cell_limit < 2:
        raise ValueError(
            f"max_distance must be 0 to {MAX_DISTANCE}, and cell_limit 2 or more"
        )
    probes_per_fingerprint = len(_hamming_ball(range(32), max_distance // 2))
    num_groups = max(
        math.ceil(fingerprints.rows * probes_per_fingerprint / _PROBES_PER_GROUP),
        4
        * int(fingerprints.frame.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    # Each row is a probe: a fingerprint with bits flipped. Unflipped probes are also index entries.
    probes = fingerprints.frame.selectExpr("fingerprint", "0L AS mask", "0L AS flips")
    masks, finalized = [0], []
    while True:
        probes = _expand_probes(probes, masks, max_distance)
        masks = sorted(
            {
                mask | _to_bitmask(half)
                for mask in masks
                for half in _split_free_bits(mask)
            }
        )
        cell_sizes = probes.filter("flips = 0").groupBy("cell").count()
        oversized = materialize(cell_sizes.filter(col("count") > cell_limit), "crowded")
        if not oversized.rows:
            break
        joined = lookup_join(
            probes, oversized, ["cell"], HotKeys(oversized.frame, ["cell"], "count")
        )
        finalized.append(joined.filter("count IS NULL"))
        probes = materialize(joined.filter("count IS NOT NULL"), "probes").frame
    rows = stack(*finalized, probes).selectExpr(
        "cell", "fingerprint", "flips = 0 AS entry"
    )
    if finalized:
        rows = _salt_skewed_cells(rows, 8 * cell_limit)
    grouped = rows.groupBy(pmod("cell", lit(num_groups)))
    return grouped.applyInArrow(_matcher(max_distance), "src long, dst long")


def _salt_skewed_cells(rows: DataFrame, limit: int) -> DataFrame:
    """Salt cells skewed by an oversized cell's probes, replicating their few entries per salt."""
    salt_counts = rows.groupBy("cell").agg(ceil(count("*") / limit).alias("parts"))
    skewed = materialize(salt_counts.filter("parts > 1"), "busy")
    joined = lookup_join(
        rows, skewed, ["cell"], HotKeys(skewed.frame, ["cell"], "parts")
    ).fillna(1, "parts")
    salts = (
        "if(entry, sequence(0, parts - 1), array(pmod(xxhash64(fingerprint), parts)))"
    )
    salted = joined.withColumn("part", explode(expr(salts)))
    return salted.selectExpr("xxhash64(cell, part) AS cell", "fingerprint", "entry")


def _expand_probes(probes: DataFrame, masks: list[int], max_distance: int) -> DataFrame:
    """Expand each probe over both halves of its unmasked bits, within its remaining flip budget."""
    expansions = coalesce(
        *(
            when(
                (col("mask") == _to_signed_int64(mask))
                & (expr(f"({max_distance} - bit_count(flips)) DIV 2") == radius),
                _steps(mask, radius),
            )
            for mask in masks
            for radius in range(max_distance // 2 + 1)
        )
    )
    expanded = probes.select("fingerprint", "flips", inline(expansions)).selectExpr(
        "fingerprint", "mask", "flips | more AS flips"
    )
    if masks == [0]:
        # Matching is symmetric, so only the fingerprint with the larger half needs to probe.
        expanded = expanded.filter("(fingerprint ^ flips) <= fingerprint")
    return expanded.withColumn(
        "cell", expr("xxhash64(mask, (fingerprint ^ flips) & mask)")
    )


def _steps(mask: int, radius: int) -> Column:
    expansions = (
        f"struct({_to_signed_int64(mask | _to_bitmask(half))}L AS mask, {_to_signed_int64(flips)}L AS more)"
        for half in _split_free_bits(mask)
        for flips in _hamming_ball(half, radius)
    )
    return expr(f"array({', '.join(expansions)})")


def _split_free_bits(mask: int) -> list[list[int]]:
    free_bits = [bit for bit in range(64) if not mask >> bit & 1]
    return [free_bits[: len(free_bits) // 2], free_bits[len(free_bits) // 2 :]]


def _hamming_ball(bits: list[int] | range, radius: int) -> list[int]:
    return [
        _to_bitmask(subset)
        for size in range(radius + 1)
        for subset in combinations(bits, size)
    ]


def _to_bitmask(positions: list[int] | tuple[int, ...]) -> int:
    return sum(1 << position for position in positions)


def _to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def _matcher(max_distance: int) -> Callable[[pa.Table], pa.Table]:
    def match(rows: pa.Table) -> pa.Table:
        cells = rows["cell"].to_numpy()
        fingerprints = rows["fingerprint"].to_numpy()
        entries = np.flatnonzero(rows["entry"].to_numpy())
        entries = entries[np.argsort(cells[entries])]
        starts = np.searchsorted(cells[entries], cells)
        counts = np.searchsorted(cells[entries], cells, "right") - starts
        src = dst = np.zeros(0, np.int64)
        for batch in bounded_slices(lengths_to_offsets(counts), _PAIR_BATCH_SIZE):
            queries = np.repeat(fingerprints[batch], counts[batch])
            candidates = fingerprints[
                entries[concat_ranges(starts[batch], counts[batch])]
            ]
            is_match = (
                np.bitwise_count((queries ^ candidates).view(np.uint64)) <= max_distance
            )
            src, dst = _link_to_component_roots(
                np.append(src, queries[is_match]), np.append(dst, candidates[is_match])
            )
        return pa.table({"src": src, "dst": dst})

    return match


def _link_to_component_roots(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return edges linking the smallest vertex of each connected component to all the others."""
    vertices, edges = np.unique(np.stack([src, dst]), return_inverse=True)
    root = np.arange(len(vertices))
    while (edges := root[edges[:, root[edges[0]] != root[edges[1]]]]).size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
    non_root = root != np.arange(len(vertices))
    return vertices[root[non_root]], vertices[non_root]
