"""Validate queries with no SQL equivalent using brute force, error bounds and held-out accuracy."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from fractions import Fraction
from functools import cached_property
from statistics import fmean, median

import pytest

from tests import brute
from tests.compare import connect
from trisketch import ColorHash, Coloring
from trisketch.queries import edge_files, neighborhoods, sql, text_streams

CHECKS = {}


def check(function):
    """Register a check under the name of its query."""
    CHECKS[function.__name__] = function
    return function


class GroundTruth:
    """Reference values computed from the tables in a data directory."""

    def __init__(self, data_dir):
        self.data_dir = data_dir
        self._connection = connect(data_dir)

    def fetch(self, query):
        return self._connection.sql(query).fetchall()

    @cached_property
    def rows(self):
        return self.fetch("SELECT src, dst FROM graph_edges")

    @cached_property
    def edges(self):
        return brute.canonical_edges(self.rows)

    @cached_property
    def triangles(self):
        return len(brute.triangles(self.edges))

    @cached_property
    def kept(self):
        return self.fetch(f"SELECT port, item FROM item_arrivals WHERE {sql.IN_RANGE}")

    def median_estimate(self, edges, runs=None):
        hashes = self.fetch("SELECT a, b FROM color_hashes ORDER BY run")[:runs]
        colorings = [Coloring(4, ColorHash(a, b)) for a, b in hashes]
        return len(hashes), median(
            brute.color_estimate(edges, coloring) for coloring in colorings
        )


def to_tuples(result, columns):
    assert result.column_names == columns.split()
    return [tuple(row.values()) for row in result.to_pylist()]


def assert_near_count(estimate, triangles, num_partitions):
    assert abs(estimate - triangles) <= (
        6 * num_partitions * (triangles**0.5 + num_partitions) if triangles else 0
    )


@check
def k_truss(result, truth):
    expected = [(*edge, n) for edge, n in brute.k_truss(truth.edges, 5).items()]
    assert sorted(to_tuples(result, "src dst support")) == sorted(expected)


@check
def truss_numbers(result, truth):
    expected = [(*edge, k) for edge, k in brute.truss_numbers(truth.edges).items()]
    assert sorted(to_tuples(result, "src dst truss")) == sorted(expected)


@check
def core_numbers(result, truth):
    assert sorted(to_tuples(result, "vertex core")) == sorted(
        brute.core_numbers(truth.edges).items()
    )


@check
def component_triangles(result, truth):
    actual = to_tuples(result, "component vertices edges triangles")
    assert sorted(actual) == sorted(brute.component_triangles(truth.edges))


@check
def triangle_communities(result, truth):
    actual = to_tuples(result, "src dst vertices edges triangles")
    assert sorted(actual) == sorted(brute.triangle_communities(truth.edges))


@check
def split_edges(result, truth):
    actual = to_tuples(result, "part src dst")
    assert sorted(row[1:] for row in actual) == sorted(truth.edges)
    edge_counts = Counter(
        (partition, scope) for partition, u, v in actual for scope in ("all", u, v)
    )
    for scope, total in Counter(
        scope for _, u, v in actual for scope in ("all", u, v)
    ).items():
        assert sum(edge_counts[partition, scope] for partition in range(4)) == total
        assert all(
            abs(edge_counts[partition, scope] - total / 4) <= 4 * total**0.5
            for partition in range(4)
        )


@check
def triangle_count_by_part(result, truth):
    partitions, edge_counts, triangle_counts = zip(
        *sorted(to_tuples(result, "part edges triangles"))
    )
    assert (partitions, sum(edge_counts)) == ((0, 1, 2, 3), len(truth.edges))
    assert_near_count(16 * sum(triangle_counts), truth.triangles, 4)


@check
def approx_triangles_partitions(result, truth):
    actual = sorted(to_tuples(result, "parts sampled_triangles estimate"))
    assert [num_partitions for num_partitions, _, _ in actual] == [2, 4, 8]
    for num_partitions, sampled, estimate in actual:
        assert estimate == sampled * num_partitions**2
        assert_near_count(estimate, truth.triangles, num_partitions)


@check
def approx_triangles_as_partitioned(result, truth):
    [(num_partitions, num_edges, sampled, estimate)] = to_tuples(
        result, "pieces edges sampled_triangles estimate"
    )
    assert num_edges == len(truth.edges) and sampled <= truth.triangles
    assert num_partitions > 1 or estimate == sampled == truth.triangles
    assert_near_count(estimate, truth.triangles, num_partitions)


@check
def compare_estimators(result, truth):
    [(*exact_fields, partition_estimate)] = to_tuples(
        result, "n_edges colors runs color_estimate partition_estimate"
    )
    assert exact_fields == [len(truth.rows), 4, *truth.median_estimate(truth.edges)]
    assert_near_count(partition_estimate, truth.triangles, 4)


@check
def compare_estimators_job(result, truth):
    columns = "dataset n_edges bad_lines colors runs color_estimate partition_estimate"
    actual = to_tuples(result, columns)
    parsed_edges = truth.fetch(edge_files.READ_EDGES_SQL)
    counts = sorted(truth.fetch(edge_files.EXACT_TRIANGLE_JOB_SQL))
    for row, (dataset, num_valid, num_malformed, triangles) in zip(
        sorted(actual), counts, strict=True
    ):
        edges = brute.canonical_edges(
            edge[1:] for edge in parsed_edges if edge[0] == dataset
        )
        runs, color_estimate = truth.median_estimate(edges, 5)
        assert row[:6] == (
            dataset,
            num_valid,
            num_malformed,
            4,
            runs,
            None if num_malformed else color_estimate,
        )
        if num_malformed:
            assert row[6] is None
        else:
            assert_near_count(row[6], triangles, 4)


@check
def sampled_stream_triangles(result, truth):
    [(budget, estimate)] = to_tuples(result, "budget estimate")
    assert budget == math.ceil(len(truth.rows) / 5)
    if len(truth.edges) <= budget:
        assert estimate == truth.triangles
    else:
        sample_rate = budget / len(truth.edges)
        overlap = sum(n * n for n in brute.edge_support(truth.edges).values())
        stddev = (truth.triangles / sample_rate**3 + overlap / sample_rate) ** 0.5
        assert abs(estimate - truth.triangles) <= 4 * stddev


@check
def approx_average_clustering(result, truth):
    coefficients = brute.clustering(truth.edges)
    expected_mean = (
        pytest.approx(fmean(coefficients.values()), abs=0.01) if coefficients else None
    )
    assert to_tuples(result, "vertices avg_clustering") == [
        (len(coefficients), expected_mean)
    ]


@check
def predict_pair_links(result, truth):
    predictions = {
        pair_id: (role, score)
        for pair_id, role, score in to_tuples(result, "pair_id role score")
    }
    pairs = truth.fetch("SELECT pair_id, u, v, linked FROM vertex_pairs WHERE u <> v")
    assert result.num_rows == len(predictions) == len(pairs)
    score_by_endpoints = {}
    labels = {"train": {}, "test": {}, "unlabeled": {}}
    for pair_id, u, v, linked in pairs:
        role, score = predictions[pair_id]
        assert role == (
            "unlabeled" if linked not in (0, 1) else "train" if pair_id % 5 else "test"
        )
        assert (
            0 <= score <= 1
            and score_by_endpoints.setdefault(frozenset((u, v)), score) == score
        )
        labels[role][pair_id] = linked
    test_labels = labels["test"]
    if (
        min(sum(test_labels.values()), len(test_labels) - sum(test_labels.values()))
        >= 20
    ):
        common_neighbors = {
            row[0]: row[2]
            for row in truth.fetch(neighborhoods.PAIR_COMMON_NEIGHBORS_SQL)
        }
        scores = {pair_id: predictions[pair_id][1] for pair_id in test_labels}
        assert (
            _roc_auc(scores, test_labels)
            >= _roc_auc(common_neighbors, test_labels) - 0.02
        )
        base_rate = fmean(labels["train"].values())
        brier_score = fmean(
            (scores[pair_id] - label) ** 2 for pair_id, label in test_labels.items()
        )
        assert brier_score <= fmean(
            (base_rate - label) ** 2 for label in test_labels.values()
        )


def _roc_auc(scores, labels):
    negatives, positives = (
        sorted(scores[p] for p in labels if labels[p] == label) for label in (0, 1)
    )
    return fmean(
        bisect_left(negatives, x) + bisect_right(negatives, x) for x in positives
    ) / (2 * len(negatives))


@check
def approx_distinct_items(result, truth):
    distinct_by_port = Counter(port for port, _ in set(truth.kept))
    total_distinct = len({item for _, item in truth.kept})
    actual = to_tuples(result, "port port_distinct all_distinct")
    assert sorted(port for port, _, _ in actual) == sorted(distinct_by_port)
    for port, port_estimate, total_estimate in actual:
        assert port_estimate == pytest.approx(distinct_by_port[port], rel=0.03)
        assert total_estimate == pytest.approx(total_distinct, rel=0.03)


@check
def approx_item_quantiles(result, truth):
    values = sorted(
        x for (x,) in truth.fetch("SELECT item FROM item_arrivals") if x is not None
    )
    actual = sorted(to_tuples(result, "percent item"))
    n = len(values)
    assert [percent for percent, _ in actual] == (list(range(1, 100)) if values else [])
    assert [item for _, item in actual] == sorted(item for _, item in actual)
    for percent, item in actual:
        lower_rank = bisect_left(values, item)
        upper_rank = bisect_right(values, item)
        assert lower_rank < upper_rank
        assert (
            lower_rank <= (percent / 100 + 0.001) * n + 1
            and upper_rank >= (percent / 100 - 0.001) * n - 1
        )


@check
def approx_heavy_hitters(result, truth):
    freqs = Counter(item for _, item in truth.kept)
    n = len(truth.kept)
    actual = to_tuples(result, "item est_freq f1")
    assert {item for item, _, _ in actual} >= {
        item for item in freqs if freqs[item] >= 0.002 * n
    }
    for item, estimate, f1 in actual:
        assert f1 == n and freqs[item] >= 0.001 * n
        assert 0 <= freqs[item] - estimate <= 0.001 * n


@check
def independent_sketch_frequencies(result, truth):
    freqs = Counter(item for _, item in truth.kept)
    estimates = dict(to_tuples(result, "item est_freq"))
    probes = truth.fetch("SELECT DISTINCT item FROM item_probes WHERE item IS NOT NULL")
    assert result.num_rows == len(probes) and set(estimates) == {
        item for (item,) in probes
    }
    error_bound = 4 * (sum(n * n for _, n in freqs.most_common()[100:]) / 6000) ** 0.5
    ranked_items = sorted(estimates, key=lambda item: (freqs[item], item), reverse=True)
    within_bound = [
        abs(estimates[item] - freqs[item]) <= error_bound for item in ranked_items
    ]
    assert sum(within_bound) >= 0.97 * len(within_bound) and sum(
        within_bound[:100]
    ) >= 0.9 * len(within_bound[:100])


@check
def independent_sketch_second_moment(result, truth):
    f1 = Counter(port for port, _ in truth.kept)
    f2 = Counter()
    for (port, _), n in Counter(truth.kept).items():
        f2[port] += n * n
    assert sorted(to_tuples(result, "port f1 f2_est f2_est_norm")) == [
        (
            port,
            n,
            pytest.approx(f2[port], rel=0.1),
            pytest.approx(f2[port] / n**2, rel=0.1),
        )
        for port, n in sorted(f1.items())
    ]


@check
def compare_sketch_hashing(result, truth):
    expected_modular = truth.fetch(
        f"""WITH {sql.IN_RANGE_ITEMS}, {sql.build_frequency_ctes("port")}
        SELECT g, 'modular', avg(rel_err), max(f2_est / f2)
        FROM estimates JOIN moments USING (g) WHERE rank <= 20 GROUP BY g ORDER BY g"""
    )
    actual = sorted(to_tuples(result, "port sketch avg_rel_err f2_ratio"))
    assert actual[1::2] == [pytest.approx(row) for row in expected_modular]
    for (port, name, error, f2_ratio), modular_row in zip(
        actual[::2], expected_modular, strict=True
    ):
        assert (port, name, f2_ratio) == (
            modular_row[0],
            "independent",
            pytest.approx(1, rel=0.1),
        )
        assert error <= modular_row[2]


@check
def four_vertex_census_job(result, truth):
    parsed_edges = truth.fetch(edge_files.READ_EDGES_SQL)
    expected = []
    for dataset, num_lines in truth.fetch(
        "SELECT dataset, count(*) FROM edge_lines GROUP BY ALL"
    ):
        rows = [row[1:] for row in parsed_edges if row[0] == dataset]
        expected.append(
            (
                dataset,
                num_lines - len(rows),
                *brute.four_vertex_census(brute.canonical_edges(rows)),
            )
        )
    columns = "dataset bad_lines stars paths squares tailed_triangles diamonds cliques"
    assert sorted(to_tuples(result, columns)) == sorted(expected)


@check
def heavy_item_ranges(result, truth):
    values = [
        item
        for (item,) in truth.fetch("SELECT item FROM item_arrivals WHERE item NOTNULL")
    ]
    actual = to_tuples(result, "bits range_left range_right own_rows f1")
    assert sorted(actual) == brute.heavy_ranges(values, Fraction(1, 200))


@check
def plain_feed_histograms_job(result, truth):
    query = f"SELECT item, freq, freq, total_items FROM ({text_streams.STREAM_JOB_RESTART_SQL})"
    actual = to_tuples(result, "item freq batch_sum batches total_items")
    assert sorted(row[:3] + row[4:] for row in actual) == sorted(truth.fetch(query))
    assert all(1 <= batches <= freq for _, freq, _, batches, _ in actual)
    assert not actual or max(row[3] for row in actual) > 1


@check
def maximal_cliques(result, truth):
    expected = [
        (clique, len(clique))
        for clique in brute.maximal_cliques(truth.edges)
        if len(clique) > 2
    ]
    assert sorted(to_tuples(result, "members size")) == expected
