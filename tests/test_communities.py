"""Tests that community detection first merges connected triangles locally within each task."""

import random

from tests import brute
from tests.costs import shuffled
from tests.frames import clique_edges, create_edges_df, make_messy_graph, rows
from trisketch.operators.graph import components


def test_merges_triangles_locally_to_limit_shuffle_size(spark):
    rng = random.Random(0)
    cliques = [sorted(rng.sample(range(10**6, 10**9), 20)) for _ in range(60)]
    raw_edges = [
        edge for clique in cliques for edge in clique_edges(clique)
    ] + make_messy_graph()
    with shuffled(spark) as shuffle_metrics:
        actual = rows(
            components.triangle_communities(create_edges_df(spark, raw_edges))
        )
    messy_communities = brute.triangle_communities(
        brute.canonical_edges(make_messy_graph())
    )
    assert actual == sorted(
        [*((*clique[:2], 20, 190, 1140) for clique in cliques), *messy_communities]
    )
    assert shuffle_metrics.bytes < 20 * 1140 * len(cliques)
