"""Tests for histograms, sketches and reports on streams small enough to verify by hand."""

import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pytest import approx

from tests import brute
from tests.frames import HIGHEST, LOWEST, frame, items, rows
from trisketch import ItemRange, SketchShape
from trisketch.operators.frequency import accuracy, histogram, ranges, sketch, summaries
from trisketch.sources import sketch_store

STREAM = [1, 2, 2, 9, 5, 5, 3, 0, 2, 5, 1, 6]
ITEM_RANGE = ItemRange(1, 6)


@pytest.fixture
def freqs(spark):
    return histogram.item_frequencies(
        histogram.filter_range(items(spark, STREAM), ITEM_RANGE)
    )


def test_histogram_and_totals(spark, freqs):
    assert rows(freqs) == [(1, 2), (2, 3), (3, 1), (5, 3), (6, 1)]
    assert rows(histogram.item_totals(items(spark, STREAM), ITEM_RANGE)) == [
        (12, 10, 5, 6)
    ]
    assert rows(histogram.distinct_items(freqs)) == [(5,)]
    assert rows(histogram.largest_item(freqs)) == [(6,)]
    assert rows(histogram.second_moment(items(spark, STREAM), ITEM_RANGE)) == [
        (10, 24, 0.24)
    ]


def test_top_k_breaks_ties_by_item_descending(freqs):
    assert rows(histogram.top_k(freqs, 4)) == [
        (1, 5, 3),
        (2, 2, 3),
        (3, 1, 2),
        (4, 6, 1),
    ]


def test_sketch_counters(freqs):
    counter_matrix = [[0] * 4 for _ in range(3)]
    for row, bucket, counter in rows(
        sketch.sketch_from_frequencies(freqs, SketchShape(3, 4))
    ):
        counter_matrix[row][bucket] = counter
    assert counter_matrix == [[0, 5, -4, 1], [-4, 0, -6, 0], [0, 1, -4, 5]]


@pytest.mark.parametrize(
    ("depth", "estimates", "error", "f2_est"),
    [(3, [5, 4, 5], 5 / 6, 0.42), (2, [5.5, 4, 5.5], 35 / 36, 0.47)],
)
def test_report_with_odd_and_even_depth(spark, freqs, depth, estimates, error, f2_est):
    shape = SketchShape(depth, 4)
    top_k_df = accuracy.top_k_estimates(
        freqs, sketch.sketch_from_frequencies(freqs, shape), shape, 3
    )
    assert [row[-1] for row in rows(top_k_df)] == estimates
    report_df = accuracy.frequency_report(items(spark, STREAM), shape, ITEM_RANGE, 3)
    assert rows(report_df) == [(12, 10, 5, approx(error), 0.24, f2_est)]


def test_report_with_no_items_in_range(spark):
    unmatched_range = ItemRange(100, 200)
    report_df = accuracy.frequency_report(
        items(spark, STREAM), SketchShape(3, 4), unmatched_range, 3
    )
    assert rows(report_df) == [(12, 0, 0, None, None, None)]


def test_second_moment_beyond_64_bits(spark):
    large_freqs_df = frame(spark, [(1, 10**15 + 1), (2, 10**15)], "item, freq")
    f2 = (10**15 + 1) ** 2 + 10**30
    assert rows(histogram.moments(large_freqs_df)) == [(2 * 10**15 + 1, 2, f2)]
    counters_df = sketch.sketch_from_frequencies(large_freqs_df, SketchShape(1, 5))
    assert rows(sketch.sketch_second_moment(counters_df)) == [(float(f2),)]


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.integers(-20, 20) | st.integers(LOWEST, HIGHEST), min_size=10, max_size=40
    ),
    st.integers(1, 6),
    st.integers(1, 24) | st.just(2**31 - 1),
)
def test_modular_estimates_equal_totals_of_colliding_items(spark, values, depth, width):
    shape = SketchShape(depth, width)
    counts = Counter(values)
    probes = [*values, 77]
    counters_df = sketch.count_sketch(items(spark, values), shape)
    assert rows(sketch.with_estimates(counters_df, items(spark, probes), shape)) == [
        (item, brute.sketch_estimate(counts, item, depth, width))
        for item in sorted(probes)
    ]


def test_independent_hashes_distinguish_congruent_items(spark):
    congruent_df = spark.range(20_000).selectExpr("id * 6000 AS item")
    modular_f2, independent_f2 = (
        sketch.estimate_second_moment(congruent_df, SketchShape(5, 6000, seed))
        .first()
        .f2_est
        for seed in (None, 0)
    )
    assert (modular_f2, independent_f2) == (20_000**2, approx(20_000, rel=0.05))


@pytest.mark.parametrize("shape", [SketchShape(3, 4), SketchShape(3, 64, seed=1)])
def test_merged_stored_sketches_equal_sketch_of_union(spark, tmp_path, shape):
    paths = [f"{tmp_path}/first", f"{tmp_path}/second"]
    for path, batch in zip(paths, (STREAM[:5], STREAM[5:])):
        sketch_store.write_sketches(
            sketch.count_sketch(items(spark, batch), shape), shape, path
        )
    merged_df = sketch_store.merge_stored_sketches(spark, paths).drop("sketches")
    assert rows(merged_df) == rows(sketch.count_sketch(items(spark, STREAM), shape))
    estimates = rows(
        sketch.with_estimates(merged_df, items(spark, [None, 2, 2]), shape)
    )
    assert estimates == [(None, None)] + 2 * [(2, 4.0 if shape.modular else 3.0)]


@pytest.mark.parametrize(
    "other", [SketchShape(2, 4), SketchShape(3, 5), SketchShape(3, 4, seed=0)]
)
def test_merge_rejects_mismatched_sketch_shapes(spark, tmp_path, other):
    paths = [f"{tmp_path}/first", f"{tmp_path}/second"]
    for path, shape in zip(paths, (SketchShape(3, 4), other)):
        sketch_store.write_sketches(
            sketch.count_sketch(items(spark, STREAM), shape), shape, path
        )
    with pytest.raises(ValueError, match="one shape"):
        sketch_store.merge_stored_sketches(spark, paths)


def test_range_statistics_at_and_near_block_boundaries(either):
    rng = random.Random(0)
    boundaries = [sign * 256**level for level in range(8) for sign in (-1, 0, 1)]
    points = [
        LOWEST,
        HIGHEST,
        *(boundary + offset for boundary in boundaries for offset in (-1, 0, 1)),
    ]
    counts = {point: rng.randrange(1, 5) for point in points}
    query_ranges = {tuple(sorted(rng.choices(points, k=2))) for _ in range(300)} | {
        (LOWEST, HIGHEST)
    }
    expected = [(5, 9, 0, 0, 0, None)]
    for left, right in query_ranges:
        in_range = [(n, item) for item, n in counts.items() if left <= item <= right]
        f1, f2 = (sum(n**power for n, _ in in_range) for power in (1, 2))
        expected.append((left, right, f1, len(in_range), f2, max(in_range)[1]))
    stats_df = ranges.range_statistics(
        frame(either, counts.items(), "item, freq"),
        frame(
            either,
            [*query_ranges, (5, 9), (5, 9), (9, 5), (None, 1)],
            "range_left, range_right",
        ),
    )
    assert rows(stats_df) == sorted(expected)


def test_quantiles_preserve_int64_precision(spark):
    n = 300_000
    items_df = spark.range(n).selectExpr(f"{HIGHEST - n} + id AS item")
    for percent, item in rows(summaries.approx_item_quantiles(items_df)):
        assert abs(item - (HIGHEST - n) - percent * n // 100) <= 0.0005 * n


@pytest.mark.parametrize(
    "make",
    [
        lambda: SketchShape(0, 4),
        lambda: SketchShape(3, -1),
        lambda: SketchShape(None, 4),
        lambda: ItemRange(2, 1),
        lambda: histogram.top_k(None, 0),
        lambda: accuracy.frequency_report(None, SketchShape(3, 4), ITEM_RANGE, 7),
    ],
)
def test_rejects_invalid_arguments(make):
    with pytest.raises(ValueError):
        make()
