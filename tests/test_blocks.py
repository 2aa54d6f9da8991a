"""Tests for core and truss decomposition on the block-based code path used for large graphs."""

import random

import numpy as np
import pytest

from tests import brute
from tests.costs import shuffled
from tests.frames import (
    HIGHEST,
    LOWEST,
    clique_edges,
    create_edges_df,
    make_messy_graph,
    path,
    rows,
)
from trisketch.operators.graph import blocks, cohesion, levels
from trisketch.plans import packets


@pytest.fixture(autouse=True)
def in_blocks(monkeypatch):
    monkeypatch.setattr(levels, "FEW_SEATS", 0)
    monkeypatch.setattr(blocks, "HOT_SAMPLE", 1)


def make_clustered_graph():
    """Combine dense clusters, a messy graph, and two hubs whose shared edge is in many triangles."""
    rng = random.Random(0)
    clusters = [rng.sample(range(10**9), 12) for _ in range(150)]
    raw_edges = [
        edge
        for cluster in clusters
        for edge in clique_edges(cluster)
        if rng.random() < 0.75
    ]
    hub_neighbors = [vertex for cluster in clusters for vertex in cluster[:8]]
    return (
        raw_edges
        + make_messy_graph()
        + [(-2, -1)]
        + [(hub, v) for hub in (-2, -1) for v in hub_neighbors]
    )


def test_packet_encoding_round_trips_integers():
    columns = [[], [LOWEST, HIGHEST, 0], [-129, 127], [128], [2**31] * 500 + [-1] * 40]
    decoded = packets.decode(packets.encode(*(np.array(c, np.int64) for c in columns)))
    assert [column.tolist() for column in decoded] == columns


def test_k_truss_does_not_shuffle_triangles_every_iteration(spark):
    raw_edges = make_clustered_graph()
    edges = brute.canonical_edges(raw_edges)
    with shuffled(spark) as shuffle_metrics:
        actual = rows(cohesion.k_truss(create_edges_df(spark, raw_edges), 7))
    assert actual == sorted((*edge, n) for edge, n in brute.k_truss(edges, 7).items())
    assert shuffle_metrics.bytes < 200 * len(brute.triangles(edges))


def test_truss_numbers_do_not_shuffle_triangles_every_iteration(spark):
    raw_edges = make_clustered_graph()
    edges = brute.canonical_edges(raw_edges)
    with shuffled(spark) as shuffle_metrics:
        actual = rows(cohesion.truss_numbers(create_edges_df(spark, raw_edges)))
    assert {(u, v): k for u, v, k in actual} == brute.truss_numbers(edges)
    assert shuffle_metrics.bytes < 200 * len(brute.triangles(edges))


def test_core_numbers_do_not_shuffle_edges_every_iteration(spark):
    raw_edges = make_clustered_graph()
    edges = brute.canonical_edges(raw_edges)
    with shuffled(spark) as shuffle_metrics:
        actual = rows(cohesion.core_numbers(create_edges_df(spark, raw_edges)))
    assert dict(actual) == brute.core_numbers(edges)
    assert shuffle_metrics.bytes < 100 * len(edges)


def test_long_chain_falls_back_to_row_processing_after_block_iteration_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(levels, "BLOCK_SWEEPS", 2)
    monkeypatch.setattr(levels, "SWEEPS_PER_CHAIN_SEARCH", 1)
    raw_edges = clique_edges(range(-3, 1)) + path(range(60))
    cores = dict(rows(cohesion.core_numbers(create_edges_df(spark, raw_edges))))
    assert cores == brute.core_numbers(brute.canonical_edges(raw_edges))
