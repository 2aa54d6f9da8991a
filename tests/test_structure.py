"""Tests for k-core, k-truss, connected component and basket operators on worst-case inputs."""

import random
import re
from math import comb

import pytest

from tests import brute
from tests.frames import (
    clique_edges,
    frame,
    create_edges_df,
    make_messy_graph,
    path,
    rows,
)
from trisketch import ColorHash, Coloring
from trisketch.operators.graph import baskets, cohesion, components, levels


def strip(n):
    """Return the edges of a triangle strip, where consecutive triangles share an edge."""
    return path(range(n)) + [(vertex, vertex + 2) for vertex in range(n - 2)]


def tube_edges(num_rings):
    """Return a triangulated open cylinder; each non-boundary edge is in exactly two triangles."""
    vertices = range(5 * num_rings)
    return [
        (u, u + step) for u in vertices for step in (1, 4, 5) if u + step in vertices
    ]


@pytest.fixture
def early_chain_search(monkeypatch):
    monkeypatch.setattr(levels, "SWEEPS_PER_CHAIN_SEARCH", 2)


def test_long_path_is_one_component(spark):
    edges = path(range(-5, 20_000)) + clique_edges([50_000, 50_001, 50_002])
    counts_df = (
        components.connected_components(create_edges_df(spark, edges))
        .groupBy("component")
        .count()
    )
    assert rows(counts_df) == [(-5, 20_005), (50_000, 3)]


def test_triangle_communities_require_shared_edge(spark):
    edges = strip(2000) + clique_edges([-2, -1, 0])
    result_df = components.triangle_communities(create_edges_df(spark, edges))
    assert rows(result_df) == [(-2, -1, 3, 3, 1), (0, 1, 2000, 3997, 1998)]


@pytest.mark.parametrize("id_gap", [1, 10**6])
def test_long_path_converges_without_one_sweep_per_vertex(
    spark, early_chain_search, id_gap
):
    base_edges = (
        clique_edges(range(-3, 1))
        + path(range(5000))
        + path([*range(6000, 7000), 6000])
    )
    edges = [(u * id_gap, v * id_gap) for u, v in base_edges]
    counts_df = (
        cohesion.core_numbers(create_edges_df(spark, edges)).groupBy("core").count()
    )
    assert rows(counts_df) == [(1, 4999), (2, 1000), (3, 4)]


@pytest.mark.parametrize("id_gap", [1, 10**6])
def test_late_grid_sweeps_scan_only_frontier_partitions(spark, monkeypatch, id_gap):
    n = 12
    scanned_partitions = []
    frontier_partitions = []
    original_materialize = levels.materialize
    edges = [(x, x + 1) for x in range(n * n) if (x + 1) % n] + [
        (x, x + n) for x in range(n * n - n)
    ]
    edges = [(u * id_gap, v * id_gap) for u, v in edges + clique_edges(range(-5, 1))]

    def record_partitions(df, label, **options):
        materialized = original_materialize(df, label, **options)
        if label == "changes":
            plan = df._jdf.queryExecution().optimizedPlan().toString()
            filter_values = re.findall(r"folder#\d+ (?:INSET|IN|=) \(?([\d, ]+)", plan)
            scanned_partitions.append(
                {int(x) for x in re.findall(r"\d+", " ".join(filter_values))}
            )
            endpoints_df = materialized.frame.filter("fresh").selectExpr(
                "explode(array(src, dst)) AS vertex"
            )
            partitions_df = endpoints_df.selectExpr("pmod(xxhash64(vertex), 56)")
            frontier_partitions.append(
                {partition for (partition,) in rows(partitions_df)}
            )
        return materialized

    monkeypatch.setattr(levels, "SEATS_PER_FOLDER", 10)
    monkeypatch.setattr(levels, "OPENING_STEPS", 1)
    monkeypatch.setattr(levels, "NARROW_PER_CORE", 0)
    monkeypatch.setattr(levels, "materialize", record_partitions)
    cores = dict(rows(cohesion.core_numbers(create_edges_df(spark, edges))))
    assert cores == brute.core_numbers(brute.canonical_edges(edges))
    assert (
        scanned_partitions[1:] == frontier_partitions[:-1]
        and len(scanned_partitions[-1]) < 56
    )


def test_small_frontier_advances_multiple_steps_per_sweep(spark, monkeypatch):
    edges = clique_edges(range(-3, 1)) + path(range(19))
    sweep_results = []
    original_sweep = levels._LevelState.sweep

    def record_sweep(state, iteration):
        sweep_results.append(original_sweep(state, iteration))
        return sweep_results[-1]

    monkeypatch.setattr(levels._LevelState, "sweep", record_sweep)
    # Add a disconnected cycle so that every vertex is light relative to the graph size.
    edges += path([*range(100, 300), 100])
    cores = dict(rows(cohesion.core_numbers(create_edges_df(spark, edges))))
    assert cores == brute.core_numbers(brute.canonical_edges(edges))
    assert sweep_results == [1, 3, 1, 3, 1, 3, 0]


def test_long_tube_converges_without_one_sweep_per_ring(spark, early_chain_search):
    df = create_edges_df(spark, tube_edges(500) + clique_edges(range(-4, 0)))
    assert rows(cohesion.k_truss(df, 4)) == [
        (*edge, 2) for edge in clique_edges(range(-4, 0))
    ]
    assert rows(cohesion.truss_numbers(df).groupBy("truss").count()) == [
        (3, 7490),
        (4, 6),
    ]


def test_chain_search_preserves_core_and_truss_numbers(spark, early_chain_search):
    raw_edges = make_messy_graph(seed=1)
    edges = brute.canonical_edges(raw_edges)
    trusses = cohesion.truss_numbers(create_edges_df(spark, raw_edges)).collect()
    assert {(u, v): k for u, v, k in trusses} == brute.truss_numbers(edges)
    assert dict(
        rows(cohesion.core_numbers(create_edges_df(spark, raw_edges)))
    ) == brute.core_numbers(edges)


def test_truss_numbers_for_adjacent_hubs_sharing_all_neighbors(spark):
    neighbors = range(30_000)
    edges_df = create_edges_df(
        spark, [(-2, -1), (0, 1), *((hub, v) for hub in (-2, -1) for v in neighbors)]
    )
    counts_df = cohesion.truss_numbers(edges_df).groupBy("truss").count()
    assert rows(counts_df) == [(3, 2 * len(neighbors) - 4), (4, 6)]


def test_clique_core_and_truss_numbers_are_not_capped(spark):
    clique_df = create_edges_df(spark, clique_edges(range(40)))
    assert rows(cohesion.truss_numbers(clique_df).select("truss").distinct()) == [(40,)]
    assert rows(cohesion.core_numbers(clique_df).select("core").distinct()) == [(39,)]


@pytest.mark.parametrize("k", [2, 3, 6, 9])
def test_k_truss_matches_brute_force(spark, k):
    edges = make_messy_graph(seed=k)
    expected = [
        (*edge, n) for edge, n in brute.k_truss(brute.canonical_edges(edges), k).items()
    ]
    assert rows(cohesion.k_truss(create_edges_df(spark, edges), k)) == sorted(expected)


@pytest.mark.parametrize("n_large", [4, 80])
def test_overlapping_large_baskets_are_counted_exactly(either, n_large):
    rng = random.Random(n_large)
    coloring = Coloring(2, ColorHash(1234, 567))
    sizes = [rng.randrange(6, 16) for _ in range(n_large)] + [1, 2, 3, 4] * 40
    lines = [
        (i, item)
        for i, size in enumerate(sizes)
        for item in rng.sample(range(-50, 70), size)
    ]
    cloned_lines = [
        (basket, item + 1000 * n)
        for basket, item in lines
        if item < -40
        for n in (1, 2, 3)
    ]
    lines += [*cloned_lines, *lines[:20], (None, 1), (0, None)]
    edges = brute.basket_edges(lines)
    expected_counts = (
        len(brute.build_adjacency(edges)),
        len(edges),
        len(brute.triangles(edges)),
    )
    result_df = baskets.copurchase_triangles(
        frame(either, lines, "basket, item"), coloring
    )
    assert rows(result_df) == [
        (*expected_counts, brute.color_estimate(edges, coloring))
    ]


def test_large_basket_is_not_expanded(spark):
    n = 200_000
    lines_df = spark.range(n).selectExpr("0L AS basket", "id AS item")
    lines_df = lines_df.union(frame(spark, [(1, -1), (1, 0), (1, 1)], "basket, item"))
    result_df = baskets.copurchase_triangles(lines_df, Coloring(1, ColorHash(1, 0)))
    assert rows(result_df) == [(n + 1, comb(n, 2) + 2, comb(n, 3) + 1, comb(n, 3) + 1)]


def test_two_overlapping_large_baskets_are_not_expanded(spark):
    n, num_shared = 100_000, 40_000
    lines_df = spark.range(2 * n).selectExpr(
        f"id DIV {n} AS basket", f"id - basket * {num_shared} AS item"
    )
    num_edges, num_triangles = (2 * comb(n, k) - comb(num_shared, k) for k in (2, 3))
    result_df = baskets.copurchase_triangles(lines_df, Coloring(1, ColorHash(1, 0)))
    assert rows(result_df) == [
        (2 * n - num_shared, num_edges, num_triangles, num_triangles)
    ]


def test_large_basket_is_not_expanded_when_items_have_distinct_basket_sets(spark):
    n = 100_000
    lines_df = spark.range(n).selectExpr(
        "stack(3, -1L, id, id, id, id, ~id) AS (basket, item)"
    )
    result_df = baskets.copurchase_triangles(lines_df, Coloring(1, ColorHash(1, 0)))
    assert rows(result_df) == [(2 * n, comb(n, 2) + n, comb(n, 3), comb(n, 3))]


@pytest.mark.parametrize("shared", [0, 1])
def test_two_large_baskets_are_not_expanded_when_items_have_distinct_basket_sets(
    spark, shared
):
    n = 200_000
    df = spark.range(2 * n).selectExpr(
        f"id DIV {n} AS giant", f"id - giant * {shared} AS item"
    )
    lines_df = df.selectExpr("explode(array(~giant, item)) AS basket", "item")
    result_df = baskets.copurchase_triangles(lines_df, Coloring(1, ColorHash(1, 0)))
    assert rows(result_df) == [
        (2 * n - shared, 2 * comb(n, 2), 2 * comb(n, 3), 2 * comb(n, 3))
    ]
