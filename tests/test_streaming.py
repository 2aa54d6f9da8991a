"""Streaming jobs under different cuts, restarts, crashes and replays."""

import random
import re
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import brute
from tests.frames import clique_edges, frame, make_messy_graph, rows, table
from tests.odd_tables import SCHEMAS
from trisketch import ItemRange, SketchShape, draw_hashes
from trisketch.jobs.frequencies import FrequencyJob
from trisketch.jobs.requests import StreamRequestsJob
from trisketch.operators.frequency.histogram import filter_range, item_frequencies
from trisketch.sources.item_streams import open_feed, parse_item_lines
from trisketch.streaming import frequencies, graphs, trends, windows
from trisketch.streaming.ingest import ItemIngest, ItemLoader
from trisketch.streaming.replay import Replay
from trisketch.streaming.state import ROCKSDB_STATE_CONFIG

WANTED, SHAPE = ItemRange(1, 6), SketchShape(2, 4)
BATCHES = [[1, 2, 2, 9], [5, 5, 3, 0], [2, 5, 1, 6]]
STREAM_ROWS = [(batch, item) for batch, values in enumerate(BATCHES) for item in values]


def serve_requests(spark, folder, threshold):
    requests = [(1, 2, 4, 1, 6, 2, 0), (2, 1, 1, 0, 99, 21, 1), (3, 0, 1, 0, 9, 1, 7)]
    return StreamRequestsJob(
        frame(spark, requests, SCHEMAS["sketch_requests"]), folder, threshold
    )


JOBS = {
    frequencies.RunningCount: (),
    frequencies.BatchFrequencies: (WANTED,),
    frequencies.RunningFrequencies: (WANTED,),
    frequencies.RunningSketch: (WANTED, SHAPE),
    frequencies.DeduplicatedFrequencies: (WANTED,),
    frequencies.HeavyHitters: (WANTED, 0.05),
    ItemIngest: (WANTED, 170),
    ItemLoader: (),
    FrequencyJob: (SHAPE, WANTED, 3, 170),
    serve_requests: (30,),
    trends.RunningTopK: (WANTED, 3),
    trends.RunningMoments: (WANTED, SHAPE),
    windows.WindowedTopItems: (WANTED, 2, 30, 20),
    windows.WindowedMoments: (WANTED, 10, 5),
    graphs.RunningTriangleCount: (),
    graphs.RunningTriangleEstimate: (2, draw_hashes(4, seed=0)),
    graphs.SampledTriangles: (150,),
}
VIEWS = ("result", "histogram", "sketch", "quarantine")


def make_mixed_stream_rows():
    """Rows that serve as edges, as items and as lines, in batches of 50."""
    rng = random.Random(0)
    start = datetime(2024, 1, 1, tzinfo=UTC)
    edges = make_messy_graph()
    rng.shuffle(edges)
    log = [
        (
            i // 50,
            *edge,
            rng.randrange(9),
            i % 70,
            start + timedelta(0, i / 5 - rng.randrange(25)),
        )
        for i, edge in enumerate(edges)
    ]
    log = [(*row, row[4] % 3, str(row[3] or "not a number")) for row in log]
    return table(
        log, "batch_id, src, dst, item, msg_id, sent_at timestamp, port, line string"
    )


class MicroBatchSource:
    """A watched folder that gets one file, and so one micro-batch, at a time."""

    def __init__(self, spark, folder, like):
        folder.mkdir(parents=True)
        self._folder = folder
        schema = spark.createDataFrame(like).schema
        self.stream = spark.readStream.schema(schema).parquet(str(folder))

    def deliver(self, part):
        pq.write_table(
            part, self._folder / f"{len(list(self._folder.iterdir()))}.parquet"
        )


def crash_after_commit(job):
    """Let the job die after it stored a micro-batch but before Spark noted that."""
    commit = job.commit

    def commit_and_crash(batch, epoch):
        commit(batch, epoch)
        raise RuntimeError("simulated crash")

    job.commit = commit_and_crash
    return job


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    """Per selected job, its result from one micro-batch and from a cut and crashing stream."""
    log = make_mixed_stream_rows()
    root = tmp_path_factory.mktemp("jobs")

    def run(kind):
        folder = root / kind.__name__
        reads_text = kind in (ItemLoader, FrequencyJob)
        columns = log.select(["batch_id", "line"]) if reads_text else log
        inbox = MicroBatchSource(spark, folder / "inbox", columns)

        def reopen(name="broken"):
            return kind(spark, str(folder / name), *JOBS[kind])

        # Both cuts fall inside a batch, and one micro-batch is empty.
        inbox.deliver(log[:75])
        reopen().run(inbox.stream)
        inbox.deliver(log[75:180])
        with pytest.raises(StreamingQueryException, match="simulated crash"):
            crash_after_commit(reopen()).run(inbox.stream)
        inbox.deliver(log[:0])
        reopen().run(inbox.stream)
        inbox.deliver(log[180:])
        reopen().run(inbox.stream)
        reopen("unbroken").run(inbox.stream)
        return [
            [rows(getattr(job, view)()) for view in VIEWS if hasattr(job, view)]
            for job in (reopen(), reopen("unbroken"))
        ]

    selected = [
        item for item in request.session.items if "outcomes" in item.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=5) as pool:
        kinds = (item.callspec.params["kind"] for item in selected)
        yield {kind: pool.submit(run, kind) for kind in kinds}


@pytest.mark.parametrize("kind", JOBS)
def test_cuts_restarts_and_a_crash_change_nothing(outcomes, kind):
    broken, unbroken = outcomes[kind].result()
    assert broken == unbroken and unbroken[0]


@pytest.mark.parametrize(("threshold", "batches"), [(4, 1), (5, 2), (100, 3)])
def test_whole_batches_are_accepted_until_the_threshold(
    spark, tmp_path, threshold, batches
):
    log = Replay(frame(spark, STREAM_ROWS, "batch_id, item"), min_deliveries=3)
    job = log.feed(ItemIngest(spark, str(tmp_path), WANTED, threshold))
    assert rows(job.result())[0][:4] == (threshold, batches, batches - 1, 4 * batches)
    assert job.finished == (threshold < 100)
    assert log.rows_copied == (8 if threshold == 4 else 12)
    assert spark.streams.active == []


def test_batch_that_comes_too_late_fails_an_ordered_job(spark, tmp_path):
    job = trends.RunningTopK(spark, str(tmp_path), WANTED, 3)
    job.commit(job.prepare(frame(spark, [(5, 99)], "batch_id, item")), epoch=0)
    job = trends.RunningTopK(spark, str(tmp_path), WANTED, 3)
    with pytest.raises(ValueError, match="batch 4 arrived after batch 5"):
        job.commit(job.prepare(frame(spark, [(4, 1)], "batch_id, item")), epoch=1)


def test_top_lists_for_very_many_batches_at_once(spark, tmp_path):
    n = 2**15 - 1
    job = trends.RunningTopK(spark, str(tmp_path), ItemRange(-n, 0), 2)
    job.commit(
        job.prepare(spark.range(n).selectExpr("id AS batch_id", "-id AS item")), epoch=0
    )
    assert rows(job.result().groupBy("rank", "item").count()) == [
        (1, 0, n),
        (2, -1, n - 1),
    ]


def test_resuming_with_other_arguments_is_refused(spark, tmp_path):
    ItemIngest(spark, str(tmp_path), WANTED).commit(
        frame(spark, STREAM_ROWS, "batch_id, item"), 0
    )
    with pytest.raises(ValueError, match="was started with"):
        ItemIngest(spark, str(tmp_path), ItemRange(0, 9))


def test_bad_lines_are_quarantined_unchanged(spark, tmp_path):
    # The corrupt lines are made up for the test.
    bad = [(0, ""), (0, "\tx\t"), (1, "1 2"), (1, "9223372036854775808")]
    lines = frame(
        spark, [*bad, (0, " +07\t"), (1, "7"), (1, "7")], "batch_id, line string"
    )
    job = Replay(lines, as_text=True).feed_in_stages(
        lambda: ItemLoader(spark, str(tmp_path))
    )
    assert rows(job.result()) == [(0, 7), (1, 7), (1, 7)]
    assert rows(job.quarantine()) == bad


def test_table_operators_run_on_a_text_stream_as_they_are(spark, tmp_path):
    (tmp_path / "feed").mkdir()
    (tmp_path / "feed" / "items.txt").write_text(
        "".join(f"{item}\n" for _, item in STREAM_ROWS)
    )
    items = parse_item_lines(open_feed(spark, f"{tmp_path}/feed"))
    item_frequencies(filter_range(items, WANTED)).writeStream.trigger(
        availableNow=True
    ).start(
        format="memory",
        outputMode="complete",
        queryName="histogram",
        checkpointLocation=f"{tmp_path}/checkpoint",
    ).awaitTermination()
    assert rows(spark.table("histogram")) == [(1, 2), (2, 3), (3, 1), (5, 3), (6, 1)]


def test_heavy_hitters_keep_their_bounds_in_fixed_space(spark, tmp_path):
    # Every micro-batch brings more new items than the summary has room for.
    parts = [[0] * 30 + list(range(1 + 100 * i, 26 + 100 * i)) * 4 for i in range(3)]
    job = frequencies.HeavyHitters(spark, str(tmp_path), ItemRange(0, 999), error=0.1)
    for epoch, part in enumerate(parts):
        job.commit(frame(spark, [(item,) for item in part], "item"), epoch)
        assert job.previous("counters").count() <= 20
    [(item, estimate, f1)] = rows(job.result())
    assert (item, f1) == (0, 390) and 90 - 0.05 * f1 <= estimate <= 90


@pytest.mark.parametrize("budget", [100, 435])
def test_edge_sample_never_outgrows_its_budget(spark, tmp_path, budget):
    edges = table(clique_edges(range(30)), "src, dst")
    inbox = MicroBatchSource(spark, tmp_path / "inbox", edges)
    job = graphs.SampledTriangles(spark, f"{tmp_path}/job", budget)
    for part in (edges[:200], edges):
        inbox.deliver(part)
        job.run(inbox.stream)
        assert 0.95 * min(budget, len(part)) <= job.sample().count() <= budget
    sampled = len(brute.triangles(brute.canonical_edges(job.sample().collect())))
    assert job.rate == pytest.approx(
        budget / 435, rel=0 if budget == 435 else 3 / budget**0.5
    )
    assert job.result().first().estimate == pytest.approx(sampled / job.rate**3)


def test_deliveries_merge_in_any_order_and_only_once(spark, tmp_path):
    raw = [(*edge, i % 3) for i, edge in enumerate(make_messy_graph())]
    log = frame(spark, raw, "src, dst, batch_id")
    for batches in ("2", "0, 2", "2", "0, 1"):
        graphs.StoredGraph(spark, str(tmp_path)).merge(
            log.filter(f"batch_id IN ({batches})")
        )
    copies = Counter(edge for row in raw for edge in brute.canonical_edges([row]))
    stored = graphs.StoredGraph(spark, str(tmp_path)).edges()
    assert {(u, v): n for u, v, n, _, _ in stored.collect()} == copies


def test_replay_limits_the_size_of_a_delivery(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("trisketch.streaming.job.ROWS_AT_ONCE", 4)
    log = Replay(spark.range(10).toDF("batch_id"), min_deliveries=1)
    job = log.feed(frequencies.RunningCount(spark, str(tmp_path)))
    assert (job.epoch, rows(job.result())[-1]) == (2, (9, 1, 10))


def test_an_epoch_that_only_some_tables_got_is_hidden_and_then_completed(
    spark, tmp_path
):
    def fail(*_):
        raise RuntimeError("simulated failure")

    edges = table(clique_edges(range(4)), "src, dst")
    inbox = MicroBatchSource(spark, tmp_path / "inbox", edges)
    folder = f"{tmp_path}/job"
    inbox.deliver(edges[:4])
    graphs.RunningTriangleCount(spark, folder).run(inbox.stream)
    inbox.deliver(edges)
    job = graphs.RunningTriangleCount(spark, folder)
    job.tables["counts"].write = fail
    with pytest.raises(StreamingQueryException, match="simulated failure"):
        job.run(inbox.stream)
    job = graphs.RunningTriangleCount(spark, folder)
    assert (job.epoch, job.tables["edges"].last_epoch(), job.read("edges").count()) == (
        0,
        1,
        4,
    )
    job.run(inbox.stream)
    assert rows(job.result()) == [(0, 4, 1, 1), (1, 2, 3, 4)]
    assert rows(job.read("edges")) == clique_edges(range(4))


def test_the_histogram_is_state_and_only_changed_items_are_written(spark, tmp_path):
    log = table(
        [(0, item) for item in range(1000)] + [(1, 7), (1, 1000)], "batch_id, item"
    )
    inbox = MicroBatchSource(spark, tmp_path / "inbox", log)
    for part in (log[:1000], log[1000:]):
        inbox.deliver(part)
        job = frequencies.RunningFrequencies(
            spark, f"{tmp_path}/job", ItemRange(0, 9999)
        )
        job.run(inbox.stream)
    plain_table = spark.read.parquet(f"{tmp_path}/job/histogram")
    assert rows(plain_table.filter("epoch = 1")) == [(7, 2, 1, 1), (1000, 1, 1, 1)]
    assert spark.read.format("statestore").load(job.checkpoint_path()).count() == 1001
    assert list(tmp_path.glob("job/checkpoint/state/**/*.changelog"))
    assert ROCKSDB_STATE_CONFIG.keys().isdisjoint(spark.conf.getAll)


def test_total_and_histogram_are_one_write_that_a_replay_leaves_alone(spark, tmp_path):
    def files():
        return {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")}

    # The corrupt line is made up for the test.
    lines = frame(spark, [("2",), ("2",), ("9",), ("oops",)], "line string")
    ItemIngest(spark, str(tmp_path), WANTED).commit(lines, 0)
    written = spark.read.parquet(f"{tmp_path}/counts/epoch=0").select(
        "item", "line", "freq"
    )
    assert rows(written) == [(None, None, 1), (None, "oops", 1), (2, None, 2)]
    assert sorted(path.name for path in tmp_path.glob("[!.]*")) == [
        "counts",
        "settings.txt",
    ]
    before = files()
    resumed = ItemIngest(spark, str(tmp_path), WANTED)
    resumed.commit(lines, 0)
    assert (files(), resumed.tally) == (before, (1, 0, 4, False))


def test_deliveries_that_are_never_due_are_never_written(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "trisketch.sources.filesystem.OwnFolder.remove", lambda *_: None
    )
    log = Replay(
        spark.range(100_000).selectExpr("id DIV 70 AS batch_id", "id % 9 AS item")
    )
    job = log.feed(ItemIngest(spark, str(tmp_path), WANTED, threshold=1000))
    assert job.finished and 1000 <= job.total_items < 1070
    copied = spark.read.option("recursiveFileLookup", True).parquet(log._folder.path)
    assert copied.count() == log.rows_copied == 2 * job.total_items


def test_closed_windows_keep_no_items(spark, tmp_path):
    start = datetime(2024, 1, 1, tzinfo=UTC)
    job = windows.WindowedMoments(
        spark, str(tmp_path), WANTED, seconds=10, grace_seconds=5
    )
    batches = [[(1, 1), (2, 1), (3, 2)], [(15, 3)], [(9, 4), (16, 3)], [(0, 5)]]
    for batch, sent in enumerate(batches):
        log = [(batch, start + timedelta(0, second), item) for second, item in sent]
        job.commit(frame(spark, log, "batch_id, sent_at timestamp, item"), batch)
    assert rows(job.previous("open").select("item", "freq")) == [(3, 2)]
    assert [row[1:] for row in rows(job.result())] == [(2, 3, 2, 5 / 9), (0, 2, 1, 1.0)]


def test_edge_sample_is_appended_to_and_its_passed_bands_are_not_read(
    spark, tmp_path, capsys
):
    job = graphs.SampledTriangles(spark, str(tmp_path), budget=20_000)

    def commit(epoch, first, end):
        edges = spark.range(first, end).selectExpr("id AS src", "-id AS dst")
        job.commit(job.prepare(edges), epoch)

    def stored(epoch):
        files = tmp_path.glob(f"sample/epoch={epoch}/**/*.parquet")
        return sum(pq.read_metadata(file).num_rows for file in files)

    commit(0, 0, 100_000)
    assert 19_000 < stored(0) <= 20_000
    commit(1, 90_000, 150_000)
    commit(2, 150_000, 150_100)
    assert stored(1) < 7000 and stored(2) < 100
    job.sample().explain("formatted")
    assert re.search(r"PartitionFilters: .*\(band#\d+ >= 11\)", capsys.readouterr().out)
    assert 19_000 < job.sample().distinct().count() == job.sample().count() <= 20_000


def test_each_port_stops_at_its_own_threshold(spark, tmp_path):
    log = [(0, batch, item) for batch, item in STREAM_ROWS] + [
        (1, batch, 7) for batch in range(30)
    ]
    job = serve_requests(spark, str(tmp_path), threshold=5)
    replayed = Replay(frame(spark, log, "port, batch_id, item"))
    reports = replayed.feed(job).result()
    assert job.finished and replayed.rows_copied < len(log)
    assert rows(
        reports.select("request_id", "total_items", "f1", "rank", "item", "freq")
    ) == [
        (1, 8, 6, 1, 5, 2),
        (1, 8, 6, 2, 2, 2),
        (2, 5, 5, 0, None, None),
    ]
