"""Tests for co-purchase graphs where many small baskets produce long adjacency lists."""

import random
from math import comb

from tests import brute
from tests.costs import shuffled
from tests.frames import HIGHEST, LOWEST, clique_edges, frame, rows
from trisketch import ColorHash, Coloring
from trisketch.operators.graph import baskets, triangles

COLORING = Coloring(2, ColorHash(1234, 567))


def expected_triangle_counts(line_items):
    edges = brute.basket_edges(line_items)
    counts = len(brute.build_adjacency(edges)), len(edges), len(brute.triangles(edges))
    return [(*counts, brute.color_estimate(edges, COLORING))]


def actual_triangle_counts(spark, line_items):
    return rows(
        baskets.copurchase_triangles(frame(spark, line_items, "basket, item"), COLORING)
    )


def test_long_adjacency_lists_are_not_shuffled_once_per_neighbor(shuffling):
    rng = random.Random(0)
    line_items = [
        (basket, item) for basket in range(5000) for item in rng.sample(range(700), 6)
    ]
    with shuffled(shuffling) as shuffle_metrics:
        actual = actual_triangle_counts(shuffling, line_items)
    assert actual == expected_triangle_counts(line_items)
    assert shuffle_metrics.bytes < 120 * actual[0][1]


def test_mixed_basket_sizes_with_shared_and_always_copurchased_items(
    either, monkeypatch
):
    monkeypatch.setattr(baskets, "SMALL_BASKET", 8)
    rng = random.Random(0)
    sizes = [rng.randrange(9, 16) for _ in range(8)] + [1, 2, 3, 4] * 40
    line_items = [
        (i, item)
        for i, size in enumerate(sizes)
        for item in rng.sample(range(-50, 70), size)
    ]
    line_items += [
        (basket, item + 1000 * n)
        for basket, item in line_items
        if item < -40
        for n in (1, 2)
    ]
    # Duplicate line items push a single-item basket over the SMALL_BASKET threshold.
    line_items += [(-1, 500), (-2, 501)] * 9 + [
        (-3, 500),
        (-3, 0),
        (-3, 502),
        (None, 1),
        (0, None),
    ]
    assert actual_triangle_counts(either, line_items) == expected_triangle_counts(
        line_items
    )


def test_tiled_enumeration_lists_each_triangle_once_per_graph(shuffling):
    cliques = {0: [LOWEST, HIGHEST, *range(78)], 1: range(40, 130)}
    raw_edges = [
        (key, *edge) for key, clique in cliques.items() for edge in clique_edges(clique)
    ]
    triangles_df = triangles.list_triangles(
        frame(shuffling, raw_edges, "key, src, dst"), ["key"]
    )
    occurrences_df = (
        triangles_df.groupBy("key", "u", "v", "w")
        .count()
        .groupBy("key", "count")
        .count()
    )
    assert rows(occurrences_df) == [(0, 1, comb(80, 3)), (1, 1, comb(90, 3))]
