"""Tests against expected results computed by hand, independently of the SQL statements."""

from fractions import Fraction
from itertools import combinations
from math import comb

from pytest import approx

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
from tests.odd_tables import SCHEMAS
from trisketch import ColorHash, SketchShape
from trisketch.jobs.requests import sketch_requests_job
from trisketch.jobs.triangles import triangle_requests_job, triangle_run_log_job
from trisketch.operators.frequency import accuracy, applications, histogram, ranges
from trisketch.operators.frequency.sketch import sketch_from_frequencies
from trisketch.operators.graph import census, clustering, pairs, suggestions
from trisketch.sources.edge_files import write_edge_archive
from trisketch.streaming.graphs import RunningTriangleCount
from trisketch.streaming.replay import Replay

# In a sketch of one row and two buckets, all odd items collide, and so do all even ones.
PARITY_SKETCH_SHAPE = SketchShape(depth=1, width=2)


def test_triangle_requests_report_and_run_log(spark, tmp_path):
    lines = [("k5", f"{u},{v}") for u, v in clique_edges(range(1, 6))] + [
        ("torn", "1,")
    ]
    archive_path = f"{tmp_path}/archive"
    write_edge_archive(frame(spark, lines, SCHEMAS["edge_lines"]), archive_path)
    request_rows = [
        (1, 2, 2, 0, "k5"),
        (2, 3, 7, 1, "k5"),
        (3, 2, 3, 0, "k5"),
        (4, 2, 1, 1, "torn"),
    ]
    requests_df = frame(
        spark, [*request_rows, (5, 2, 1, 1, "K5")], SCHEMAS["triangle_requests"]
    )
    # Under parity coloring only (1, 3, 5) is monochromatic. Doubled ids are all even, so the
    # second run counts all ten triangles.
    hashes = [ColorHash(1, 0, run=0), ColorHash(2, 0, run=1)]
    assert rows(
        triangle_requests_job(requests_df, archive_path, f"{tmp_path}/report", hashes)
    ) == [
        (1, "ok", 10, 22.0),
        (2, "ok", 10, 10.0),
        (3, "invalid", None, None),
        (4, "bad_input", None, None),
        (5, "not_found", None, None),
    ]
    assert rows(
        triangle_run_log_job(requests_df, archive_path, f"{tmp_path}/log", hashes)
    ) == [
        (1, "k5", 2, 2, 0, 10, 1, 4, 22.0),
        (1, "k5", 2, 2, 0, 10, 2, 40, 22.0),
        (2, "k5", 3, 7, 1, 10, 7, 10, 10.0),
    ]


def test_sketch_requests(spark, tmp_path):
    arrivals_df = frame(
        spark, [(1, item) for item in (1, 1, 1, 2, 3, None, 99)], "port, item"
    )
    request_rows = [
        (1, 1, 2, 1, 9, 2, 1),
        (2, 3, 1, -5000, 9, 5000, 1),
        (3, 1, 2, 1, 9, 10, 1),
    ]
    requests_df = frame(spark, request_rows, SCHEMAS["sketch_requests"])
    assert rows(
        sketch_requests_job(requests_df, arrivals_df, f"{tmp_path}/report")
    ) == [
        (1, True, 7, 5, 3, approx((1 / 3 + 3) / 2), 11 / 25, 17 / 25),
        (2, True, 7, 5, 3, approx((2 / 3 + 4 + 4) / 3), 11 / 25, 1.0),
        (3, False, *[None] * 6),
    ]


def test_large_top_k_partitions_ranking_window_by_range(spark):
    freqs_df = spark.range(30_000).selectExpr(
        "20000 AS k", "id AS item", "1 + id % 3 AS freq"
    )
    shape, keys = SketchShape(depth=2, width=1), ["k"]
    totals_df = freqs_df.groupBy(keys).count()
    sketch_df = sketch_from_frequencies(freqs_df, shape, keys)
    totals_df = totals_df.withColumnRenamed("count", "total_items")
    report_df = accuracy.histogram_report(
        totals_df, freqs_df, sketch_df, shape, "k", keys
    )
    assert report_df.first().avg_rel_err == approx((60_000 / 3 + 60_000 / 2) / 2 - 1)
    plan = report_df._jdf.queryExecution().optimizedPlan().toString().splitlines()
    window_nodes = [node for node in plan if "row_number()" in node]
    assert window_nodes and all("_range" in node for node in window_nodes)


def test_sketch_size_sweep(spark):
    freqs_df = frame(spark, [(1, 3), (2, 1), (3, 1)], "item, freq")
    # Row 1 doubles the item: at width 2 everything collides, and at width 4 the odd items do.
    assert rows(accuracy.sketch_size_sweep(freqs_df, [1, 2], [2, 4], k=1)) == [
        (1, 2, approx(1 / 3), approx(17 / 11)),
        (1, 4, 0, 1),
        (2, 2, approx(1.5 / 3), approx(21 / 11)),
        (2, 4, approx(0.5 / 3), approx(14 / 11)),
    ]


def test_zipf_fit(spark):
    counts = [(1, rank, 36 // rank**2) for rank in (1, 2, 3)] + [
        (2, 1, 5),
        (2, 2, 5),
        (3, 1, 9),
    ]
    fits_df = histogram.zipf_fit(frame(spark, counts, "port, item, freq"), ["port"])
    assert rows(fits_df) == [
        (1, 3, approx(2), approx(36), approx(1)),
        (2, 2, 0, 5, None),
    ]


def test_sketch_join_size(spark):
    counts = [(1, 1, 2), (1, 2, 3), (2, 1, 5), (2, 3, 1), (3, 4, 7)]
    join_sizes_df = applications.sketch_join_size(
        frame(spark, counts, "port, item, freq"), PARITY_SKETCH_SHAPE, "port"
    )
    assert rows(join_sizes_df) == [(1, 2, 10, 12.0), (1, 3, 0, 21.0), (2, 3, 0, 0.0)]


def test_heavy_changers_and_learned_heavy_items(spark, tmp_path):
    counts = [(1, 9, 2), (3, 1, 4), (2, 0, 5), (4, 1, 1)]
    period_freqs_df = frame(spark, counts, "item, early_freq, late_freq")
    changers_df = applications.sketch_heavy_changers(
        period_freqs_df, PARITY_SKETCH_SHAPE, k=2
    )
    assert rows(changers_df) == [(1, 1, 9, 2, -4.0), (2, 2, 0, 5, 5.0)]
    learned_df = applications.learned_heavy_item_sketch(
        period_freqs_df, PARITY_SKETCH_SHAPE, 1, f"{tmp_path}/heavy"
    )
    assert rows(learned_df) == [
        (1, True, 2, 6.0, 2.0),
        (2, False, 5, 6.0, 6.0),
        (3, False, 4, 6.0, 4.0),
        (4, False, 1, 6.0, 6.0),
    ]


def test_heavy_ranges_handle_nesting_and_int64_bounds(spark):
    freqs_df = frame(
        spark,
        [(5, 4), (4, 1), (7, 1), (LOWEST, 1), (-1, 1), (HIGHEST, 2)],
        "item, freq",
    )
    assert rows(ranges.heavy_item_ranges(freqs_df, Fraction(1, 5))) == [
        (0, 5, 5, 4, 4),
        (0, HIGHEST, HIGHEST, 2, 2),
        (2, 4, 7, 2, 6),
        (63, LOWEST, -1, 2, 2),
    ]


def test_triangle_outliers(spark):
    # With only two distinct degrees, the fitted line passes through the geometric mean at each.
    edges = (
        clique_edges([1, 2, 3, 4]) + [(10, 11), (10, 12), (10, 13)] + path([20, 21, 22])
    )
    ratios = {
        row[0]: row[-1]
        for row in rows(clustering.triangle_outliers(create_edges_df(spark, edges)))
    }
    assert ratios == approx({**dict.fromkeys([1, 2, 3, 4], 4**0.2), 10: 4**-0.8, 21: 1})


def test_pair_common_neighbors(spark):
    diamond_df = create_edges_df(spark, [(1, 2), (1, 3), (2, 3), (2, 4), (3, 4)])
    pairs_df = frame(spark, [(1, 4), (3, 2), (1, 9), (2, 2)], "u, v")
    assert rows(pairs.pair_common_neighbors(pairs_df, diamond_df)) == [
        (1, 4, False, 2, 1.0),
        (1, 9, False, 0, 0.0),
        (2, 2, None, None, None),
        (3, 2, True, 2, 0.5),
    ]


def test_running_triangle_count(spark, tmp_path):
    job = RunningTriangleCount(spark, str(tmp_path))
    micro_batches = [
        [(1, 2, 0), (2, 3, 0), (3, 1, 1), (2, 1, 1)],
        [(4, 1, 5), (4, 2, 5), (4, 3, 5)],
    ]
    Replay(frame(spark, sum(micro_batches, []), "src, dst, batch_id")).feed(job)
    assert job.epoch == len(micro_batches) - 1
    assert rows(job.result()) == [(0, 2, 0, 0), (1, 1, 1, 1), (5, 3, 3, 4)]


def test_four_vertex_census_matches_brute_force(spark):
    edges = brute.canonical_edges(make_messy_graph()[:90])
    motif_degrees = [
        [1, 1, 1, 3],
        [1, 1, 2, 2],
        [2, 2, 2, 2],
        [1, 2, 2, 3],
        [2, 2, 3, 3],
        [3, 3, 3, 3],
    ]
    adjacency = brute.build_adjacency(edges)
    degree_sequences = [
        sorted(len(adjacency[x] & set(subset)) for x in subset)
        for subset in combinations(adjacency, 4)
    ]
    expected = tuple(map(degree_sequences.count, motif_degrees))
    assert all(expected) and brute.four_vertex_census(edges) == expected
    assert rows(census.four_vertex_census(create_edges_df(spark, edges))) == [expected]


def test_census_and_suggestions_do_not_expand_hub(spark):
    n = 100_000
    edges_df = create_edges_df(spark, wheel_edges(n))
    num_stars = comb(n, 3) - n * (n - 4) - n
    assert rows(census.four_vertex_census(edges_df)) == [
        (num_stars, n, 0, n * (n - 4), n, 0)
    ]
    suggestions_df = suggestions.suggest_closing_edges(edges_df, k=3).filter(
        "vertex = 10"
    )
    assert rows(suggestions_df) == [(10, 1, 12, 2), (10, 2, 8, 2), (10, 3, n, 1)]
