"""Tests for exact triangle counts, colorings and estimators on graphs with known results."""

import random
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute
from tests.frames import (
    HIGHEST,
    LOWEST,
    clique_edges,
    frame,
    create_edges_df,
    make_messy_graph,
    path,
    rows,
    wheel_edges,
)
from trisketch import ColorHash, Coloring, draw_hashes
from trisketch.operators.graph import colors, edges, estimators, reports, triangles
from trisketch.plans.combine import stack
from trisketch.sources.tables import load_hashes

PARITY_COLORING = Coloring(2, ColorHash(a=1, b=0))
FOUR_COLORS = Coloring(4, ColorHash(a=1234, b=567))
K5 = clique_edges(range(1, 6))

vertices = st.sampled_from([None, LOWEST, HIGHEST, -8191, 8191, *range(-2, 5)])
colorings = st.builds(
    Coloring,
    st.integers(1, 5),
    st.builds(ColorHash, st.integers(1, 8190), st.integers(0, 8190)),
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(vertices, vertices), min_size=20, max_size=60), colorings)
def test_exact_count_matches_brute_force_for_any_coloring(spark, raw_edges, coloring):
    expected = len(brute.triangles(brute.canonical_edges(raw_edges)))
    assert rows(
        colors.exact_triangles_colored(create_edges_df(spark, raw_edges), coloring)
    ) == [(expected,)]


def test_triangle_count_on_high_degree_clique(either):
    n = 2 * triangles.LIGHT_DEGREE
    assert rows(
        triangles.triangle_count(create_edges_df(either, clique_edges(range(n))))
    ) == [(41664,)]


def test_triangle_count_does_not_expand_hub(either):
    # Ordering vertices by id would generate ten billion two-edge paths through this hub.
    assert rows(
        triangles.triangle_count(create_edges_df(either, wheel_edges(200_000)))
    ) == [(200_000,)]


def test_task_count_scales_with_pairs_when_dense_and_size_when_sparse(
    spark, monkeypatch
):
    monkeypatch.setattr(triangles, "PAIRS_PER_TASK", 10_000)

    def count_tasks_and_triangles(raw_edges):
        partition_ids_df = triangles.list_triangles(
            create_edges_df(spark, raw_edges)
        ).selectExpr("spark_partition_id() AS id")
        return tuple(
            partition_ids_df.selectExpr("count(DISTINCT id)", "count(*)").first()
        )

    dense = count_tasks_and_triangles(clique_edges(range(120)))
    sparse = count_tasks_and_triangles(wheel_edges(3570))
    assert (dense[1], sparse[1]) == (280_840, 3570)
    assert sparse[0] <= 8 and dense[0] >= 24


def test_k5_counts_with_parity_coloring(spark):
    k5_df = create_edges_df(spark, K5)
    assert colors.monochromatic_edges(k5_df, PARITY_COLORING).count() == 4
    assert colors.replicate_by_color_triple(k5_df, PARITY_COLORING).count() == 20
    assert rows(colors.triangle_count_by_color(k5_df, PARITY_COLORING)) == [
        (0, 1, 0),
        (1, 3, 1),
    ]
    assert rows(
        estimators.approx_triangles_colors(k5_df, 2, [PARITY_COLORING.hash])
    ) == [(0, 4, 1, 4)]
    assert rows(colors.triangles_by_color_triple(k5_df, PARITY_COLORING)) == [
        (0, 0, 0, 0),
        (0, 0, 1, 3),
        (0, 1, 1, 6),
        (1, 1, 1, 1),
    ]


def test_coloring_handles_extreme_ids(spark):
    ids_df = frame(spark, [(x,) for x in (-7, 0, 1, 2, 8191, HIGHEST)], "x")
    assert [color for _, color in rows(ids_df.select("x", FOUR_COLORS.of("x")))] == [
        0,
        3,
        1,
        3,
        3,
        1,
    ]


def test_ids_equal_modulo_the_prime_always_share_a_color(spark):
    congruent_df = create_edges_df(spark, clique_edges([0, 8191, 16382]))
    estimates_df = estimators.approx_triangles_colors(
        congruent_df, 4, draw_hashes(300, seed=1)
    )
    assert rows(estimates_df.groupBy("estimate").count()) == [(16, 300)]


@pytest.mark.parametrize("runs", [16, 17])
def test_per_run_estimates_match_brute_force(either, runs):
    raw_edges = make_messy_graph()
    hashes = draw_hashes(runs, seed=2)
    expected = [
        (h.run, brute.color_estimate(brute.canonical_edges(raw_edges), Coloring(3, h)))
        for h in hashes
    ]
    estimates_df = estimators.approx_triangles_colors(
        create_edges_df(either, raw_edges), 3, hashes
    )
    assert rows(estimates_df.select("run", "estimate")) == expected


def test_run_without_triangles_counts_as_zero_in_the_median(spark):
    hashes = [ColorHash(1, 0, run=0), ColorHash(2, 0, run=1)]
    medians_df = estimators.median_triangle_estimate(
        create_edges_df(spark, clique_edges([1, 2, 3])), 2, hashes
    )
    assert rows(medians_df) == [(1, 0.0), (2, 2.0)]


def test_estimate_is_zero_without_monochromatic_edges(spark):
    report_df = reports.triangle_report(
        create_edges_df(spark, path([1, 2, 3])), 2, [PARITY_COLORING.hash], exact=False
    )
    assert rows(report_df) == [(2, 2, 1, "coloring", 0.0)]


def test_estimators_are_exact_without_sampling(spark):
    raw_edges = make_messy_graph()
    canonical_edges = brute.canonical_edges(raw_edges)
    count = len(brute.triangles(canonical_edges))
    comparison_df = reports.compare_estimators(
        create_edges_df(spark, raw_edges), 1, draw_hashes(2, seed=0)
    )
    assert rows(comparison_df) == [(len(raw_edges), 1, 2, count, count)]
    single_partition_df = estimators.approx_triangles_as_partitioned(
        create_edges_df(spark, raw_edges).coalesce(1)
    )
    assert rows(single_partition_df) == [(1, len(canonical_edges), count, count)]


def create_partitioned_edges_df(spark, partitions):
    session = spark.newSession()
    session.conf.set("spark.sql.unionOutputPartitioning", "false")
    return stack(
        *(create_edges_df(session, partition).coalesce(1) for partition in partitions)
    )


@pytest.mark.parametrize(
    "cuts", [(0, 5000, 10_000, 15_000, None), (0, 9000, 18_000, None)]
)
def test_estimate_with_balanced_and_skewed_partitions(spark, cuts):
    k200 = random.Random(0).sample(clique_edges(range(200)), 19_900)
    partitions = [k200[start:end] for start, end in pairwise(cuts)]
    result = estimators.approx_triangles_as_partitioned(
        create_partitioned_edges_df(spark, partitions)
    ).first()
    assert (result.pieces, result.edges) == (len(partitions), 19_900)
    assert result.estimate == pytest.approx(1_313_400, rel=0.03)


def test_each_input_partition_is_treated_as_a_separate_graph(spark):
    raw_edges = make_messy_graph()
    partitions = [raw_edges[:200], raw_edges[100:], raw_edges[::2] * 2]
    subgraphs = [brute.canonical_edges(partition) for partition in partitions]
    expected = (
        3,
        sum(map(len, subgraphs)),
        sum(len(brute.triangles(subgraph)) for subgraph in subgraphs),
    )
    result = estimators.approx_triangles_as_partitioned(
        create_partitioned_edges_df(spark, partitions)
    ).first()
    assert result[:3] == expected


def test_adaptive_estimate_stops_on_convergence(spark):
    congruent_df = create_edges_df(spark, clique_edges([0, 8191, 16382]))
    iterations_df = estimators.adaptive_color_estimate(
        congruent_df, draw_hashes(3, seed=0), start_colors=64
    )
    assert rows(iterations_df) == [(64, 4096, 4096.0, 4096, True)]


def test_split_ignores_order_direction_and_duplicates(spark):
    raw_edges = make_messy_graph()
    shuffled_edges = random.Random(0).sample(
        [(v, u) for u, v in raw_edges] * 2, 2 * len(raw_edges)
    )
    split = rows(edges.split_edges(create_edges_df(spark, raw_edges), 4))
    assert split == rows(
        edges.split_edges(create_edges_df(spark, shuffled_edges).repartition(3), 4)
    )
    assert split != rows(
        edges.split_edges(create_edges_df(spark, raw_edges), 4, seed=1)
    )


@pytest.mark.parametrize("part_counts", [(2, 4, 8), (2, 3)])
def test_partition_estimate_counts_triangles_within_each_partition(spark, part_counts):
    clique_df = create_edges_df(spark, clique_edges(range(25)))
    expected = []
    for num_parts in part_counts:
        split = rows(edges.split_edges(clique_df, num_parts, seed=5))
        subgraphs = [
            {(u, v) for part, u, v in split if part == part_id}
            for part_id in range(num_parts)
        ]
        num_triangles = sum(len(brute.triangles(subgraph)) for subgraph in subgraphs)
        expected.append((num_parts, num_triangles, num_triangles * num_parts**2))
    assert (
        rows(estimators.approx_triangles_partitions(clique_df, part_counts, seed=5))
        == expected
    )


def test_group_sizes_match_actual_replication_above_64_colors(spark):
    edges_df = create_edges_df(spark, make_messy_graph())
    coloring = Coloring(70, FOUR_COLORS.hash)
    groups = {}
    for *triple, u, v in colors.replicate_by_color_triple(edges_df, coloring).collect():
        groups.setdefault(tuple(triple), []).extend((u, v))
    expected = [
        (70, *triple, len(endpoints) // 2, len(set(endpoints)))
        for triple, endpoints in groups.items()
    ]
    assert rows(colors.color_triple_load(edges_df, [70], coloring.hash)) == sorted(
        expected
    )


def test_hub_neighbors_are_split_into_consecutive_blocks(spark):
    # These ids are indistinguishable at double precision.
    raw_edges = (
        wheel_edges(400) + [(200, HIGHEST - i) for i in range(150)] + [(LOWEST, 200)]
    )
    expected = [
        (vertex, start // 7, len(neighbors), sorted(neighbors)[start : start + 7])
        for vertex, neighbors in brute.build_adjacency(
            brute.canonical_edges(raw_edges)
        ).items()
        for start in range(0, len(neighbors), 7)
    ]
    assert rows(
        edges.adjacency_lists(create_edges_df(spark, raw_edges), block_size=7)
    ) == sorted(expected)


def test_load_hashes_sorts_by_run(spark):
    hashes_df = frame(spark, [(7, 1, 2), (-1, 3, 4), (2, 5, 6)], "run, a, b")
    assert [h.run for h in load_hashes(hashes_df)] == [-1, 2, 7]
    assert load_hashes(hashes_df, runs=2) == [ColorHash(3, 4, -1), ColorHash(5, 6, 2)]


def test_seeded_hashes_are_deterministic():
    assert draw_hashes(5, seed=3) == draw_hashes(5, seed=3) != draw_hashes(5, seed=4)


@pytest.mark.parametrize(
    "make",
    [
        lambda: ColorHash(0, 0),
        lambda: ColorHash(1, 8191),
        lambda: Coloring(0, PARITY_COLORING.hash),
        lambda: draw_hashes(0),
        lambda: edges.split_edges(None, 0),
        lambda: estimators.approx_triangles_colors(None, 2, []),
        lambda: estimators.approx_triangles_colors(
            None, 2, [PARITY_COLORING.hash, FOUR_COLORS.hash]
        ),
        lambda: estimators.approx_triangles_partitions(None, [2, -1]),
    ],
)
def test_invalid_arguments_raise_value_error(make):
    with pytest.raises(ValueError):
        make()
