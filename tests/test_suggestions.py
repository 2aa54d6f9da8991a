"""Validate edge suggestions against brute force on graphs with overlapping hub neighborhoods."""

import random

import pytest

from tests import brute
from tests.costs import shuffled
from tests.frames import HIGHEST, LOWEST, clique_edges, create_edges_df, rows
from trisketch.operators.graph import shared_hubs, suggestions
from trisketch.plans.joins import Sized


def expected_top_candidates(raw_edges, k):
    adjacency = brute.build_adjacency(brute.canonical_edges(raw_edges))
    expected = []
    for vertex, neighbors in adjacency.items():
        scores = (
            (len(neighbors & adjacency[v]), v)
            for v in adjacency.keys() - neighbors - {vertex}
        )
        top_k = enumerate(sorted(scores, reverse=True)[:k], 1)
        expected += [
            (vertex, rank, candidate, n) for rank, (n, candidate) in top_k if n
        ]
    return sorted(expected)


def make_overlapping_hubs():
    """Build a graph with eight hubs, some of them adjacent.

    Some non-hub vertices have identical neighborhoods, and some are connected to each other.
    """
    rng, hubs = random.Random(1), range(1000, 1008)
    non_hubs = [LOWEST, HIGHEST, *range(-60, 60)]
    edges = [
        (vertex, hub)
        for vertex in non_hubs
        for hub in rng.sample(hubs, rng.randrange(1, 7))
    ]
    edges += [(vertex, hub) for vertex in range(2000, 2012) for hub in hubs[:2]]
    edges += [tuple(rng.sample(non_hubs, 2)) for _ in range(50)]
    return edges + clique_edges(hubs[:3]) + clique_edges(range(2007, 2012))


def test_suggestions_cover_all_adjacency_block_pairs(spark, monkeypatch):
    monkeypatch.setattr(suggestions, "BLOCK_SIZE", 2)
    rng = random.Random(0)
    edges = [(rng.randrange(150), rng.randrange(150)) for _ in range(600)]
    result_df = suggestions.suggest_closing_edges(create_edges_df(spark, edges), k=3)
    assert rows(result_df) == expected_top_candidates(edges, 3)


@pytest.mark.parametrize(
    ("session", "narrow_hubs"),
    [("spark", 0), ("spark", 16), ("spark", 2), ("shuffling", 4)],
)
def test_suggestions_are_exact_for_any_hub_count_threshold(
    request, monkeypatch, session, narrow_hubs
):
    monkeypatch.setattr(shared_hubs, "MAX_NARROW_HUBS", narrow_hubs)
    monkeypatch.setattr(shared_hubs, "_class_pairs", lambda vertices: 1e12)
    edges = make_overlapping_hubs()
    result_df = suggestions.suggest_closing_edges(
        create_edges_df(request.getfixturevalue(session), edges), k=3
    )
    assert rows(result_df) == expected_top_candidates(edges, 3)


def test_vertices_with_few_hubs_avoid_all_pairs_comparison(spark, caplog):
    def count_rows_written(n):
        rng = random.Random(n)
        records = [(vertex, sorted(rng.sample(range(40), 4)), 3) for vertex in range(n)]
        vertices_df = spark.createDataFrame(
            records, "vertex long, hubs array<long>, needs long"
        )
        caplog.clear()
        with caplog.at_level("INFO", "trisketch.plans.scratch"):
            num_pairs = shared_hubs.top_pairs_by_common_hubs(
                Sized(vertices_df, n)
            ).count()
        return num_pairs + sum(
            log_record.args[1]["rows"] for log_record in caplog.records
        )

    assert count_rows_written(4000) < 5 * count_rows_written(1000)


def test_shuffle_bytes_per_wedge_stay_bounded_with_many_batches(spark, monkeypatch):
    monkeypatch.setattr(suggestions, "OFFERS_PER_LOAD", 50_000)
    rng = random.Random(0)
    vertex_ids = rng.sample(range(2**33), 1200)
    edges = [tuple(rng.sample(vertex_ids, 2)) for _ in range(20_000)]
    num_wedges = sum(
        len(neighbors) ** 2
        for neighbors in brute.build_adjacency(brute.canonical_edges(edges)).values()
    )
    with shuffled(spark) as shuffle_metrics:
        actual = rows(
            suggestions.suggest_closing_edges(create_edges_df(spark, edges), k=3)
        )
    assert actual == expected_top_candidates(edges, 3)
    assert shuffle_metrics.bytes < 6 * num_wedges
