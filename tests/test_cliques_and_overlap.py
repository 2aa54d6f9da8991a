"""Tests for maximal cliques and graph overlap against pure-Python reference implementations."""

import random
from itertools import combinations, product

import pytest

from tests import brute
from tests.frames import (
    clique_edges,
    frame,
    create_edges_df,
    make_messy_graph,
    path,
    rows,
    wheel_edges,
)
from trisketch.operators.graph.cliques import maximal_cliques
from trisketch.operators.graph.overlap import graph_overlap


@pytest.mark.parametrize("min_size", [3, 6])
def test_cliques_of_dense_random_graphs(spark, min_size):
    rng = random.Random(0)
    subgraphs = [
        (clique_edges(range(50 * i, 50 * i + 24)), 0.3 + i / 10) for i in range(7)
    ]
    raw_edges = make_messy_graph() + [
        edge for edges, density in subgraphs for edge in edges if rng.random() < density
    ]
    expected = [
        (c, len(c))
        for c in brute.maximal_cliques(brute.canonical_edges(raw_edges))
        if len(c) >= min_size
    ]
    assert (
        rows(maximal_cliques(create_edges_df(spark, raw_edges), min_size)) == expected
    )


def test_large_clique_is_returned_as_single_row(spark):
    raw_edges = clique_edges(range(-60, 60)) + path([0, 100, 101, 0, 200])
    actual = rows(maximal_cliques(create_edges_df(spark, raw_edges)))
    assert actual == [([*range(-60, 60)], 120), ([0, 100, 101], 3)]


def test_complete_graph_minus_three_edges_has_eight_maximal_cliques(spark):
    missing_edges = [(0, 299), (7, 8), (150, 151)]
    raw_edges = [edge for edge in clique_edges(range(300)) if edge not in missing_edges]
    expected = [
        (sorted({*range(300)} - {*excluded}), 297)
        for excluded in product(*missing_edges)
    ]
    assert rows(maximal_cliques(create_edges_df(spark, raw_edges))) == sorted(expected)


def test_finds_all_maximal_cliques_of_moon_moser_graph(spark):
    raw_edges = [(u, v) for u, v in clique_edges(range(30)) if u // 3 != v // 3]
    assert rows(
        maximal_cliques(create_edges_df(spark, raw_edges)).groupBy("size").count()
    ) == [(10, 3**10)]


def test_handles_high_degree_hub_shared_by_all_cliques(shuffling):
    cliques_df = maximal_cliques(create_edges_df(shuffling, wheel_edges(40_000)))
    assert rows(cliques_df.groupBy("size").count()) == [(3, 40_000)]


def test_overlap_of_randomly_sampled_subgraphs(either):
    rng = random.Random(1)
    raw_edges = make_messy_graph() + clique_edges(range(100, 145))
    sample_rates = {"": 0.2, "B": 0.5, "a": 0.5, "b": 0.8, "～": 1, "😀": 0}
    graphs = {
        name: [(5, 5), *(edge for edge in raw_edges if rng.random() < rate)]
        for name, rate in sample_rates.items()
    }
    edge_rows = [(name, *edge) for name, edges in graphs.items() for edge in edges] + [
        (None, 1, 2)
    ]
    overlap_df = graph_overlap(
        frame(either, edge_rows, "file string, src, dst"), "file"
    )
    assert overlap_df.columns[:3] == ["file_a", "file_b", "shared_edges"]
    assert rows(overlap_df) == [
        (
            a,
            b,
            *brute.overlap(
                brute.canonical_edges(graphs[a]), brute.canonical_edges(graphs[b])
            ),
        )
        for a, b in combinations(sample_rates, 2)
    ]
