"""Streaming jobs on raw text feeds with processing-time triggers. Malformed lines are synthetic."""

import os
import shutil
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from tests.frames import rows
from tests.test_streaming import crash_after_commit
from trisketch import ItemRange
from trisketch.sources.item_streams import open_feed
from trisketch.streaming import frequencies, trends
from trisketch.streaming.ingest import ItemIngest
from trisketch.streaming.spool import Spool

ITEM_RANGE = ItemRange(1, 6)
LINE_BATCHES = [["1", " +02", "2", "9", ""], ["oops", "0"], ["2", "5\t"]]


class FileFeed:
    """A streaming source backed by a directory of atomically written text files."""

    def __init__(self, spark, source_dir, *initial_batches):
        source_dir.mkdir()
        self._folder = source_dir
        self.lines = open_feed(spark, str(source_dir))
        for lines in initial_batches:
            self.send(lines)

    def send(self, lines):
        temp_file = self._folder / ".next"
        temp_file.write_text("".join(f"{line}\n" for line in lines))
        temp_file.rename(self._folder / f"{len(list(self._folder.iterdir()))}.txt")


def wait_until(condition, timeout_seconds=120):
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.05)


def test_processing_time_batch_ids_continue_after_restart(spark, tmp_path):
    feed = FileFeed(spark, tmp_path / "feed")
    for epochs in ([0, 1], [2]):
        jobs = [
            frequencies.BatchFrequencies(spark, f"{tmp_path}/batches", ITEM_RANGE),
            frequencies.RunningCount(spark, f"{tmp_path}/count"),
            frequencies.RunningFrequencies(spark, f"{tmp_path}/histogram", ITEM_RANGE),
            trends.RunningTopK(spark, f"{tmp_path}/top", ITEM_RANGE, k=1),
        ]
        queries = [job.start(feed.lines, every="1 second") for job in jobs]
        try:
            for epoch in epochs:
                feed.send(LINE_BATCHES[epoch])
                wait_until(lambda: all(job.epoch == epoch for job in jobs))
        finally:
            for query in queries:
                query.stop()
    assert [rows(job.result()) for job in jobs] == [
        [(0, 1, 1), (0, 2, 2), (2, 2, 1), (2, 5, 1)],
        [(0, 5, 5), (1, 2, 7), (2, 2, 9)],
        [(1, 1, 0), (2, 3, 2), (5, 1, 2)],
        [(0, 1, 2, 2), (1, 1, 2, 2), (2, 1, 2, 3)],
    ]
    assert rows(jobs[1].carried()) == [(2, 2, 9)]


def test_feed_histogram_outputs_are_consistent_after_crash(spark, tmp_path):
    def create_job():
        return frequencies.FeedHistograms(spark, f"{tmp_path}/job", ITEM_RANGE)

    def collect_outputs(job):
        return [
            rows(view())
            for view in (job.batch_histograms, job.running_count, job.histogram)
        ]

    feed = FileFeed(spark, tmp_path / "feed", LINE_BATCHES[0])
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        crash_after_commit(create_job()).run(feed.lines, every="1 second")
    assert collect_outputs(create_job()) == [
        [(0, 1, 1), (0, 2, 2)],
        [(0, 5, 5)],
        [(1, 1), (2, 2)],
    ]
    feed.send(LINE_BATCHES[1] + LINE_BATCHES[2])
    create_job().run(feed.lines)
    assert collect_outputs(create_job()) == [
        [(0, 1, 1), (0, 2, 2), (1, 2, 1), (1, 5, 1)],
        [(0, 5, 5), (1, 4, 9)],
        [(1, 1), (2, 3), (5, 1)],
    ]


def test_file_backlog_ingestion_stops_at_threshold(spark, tmp_path):
    FileFeed(spark, tmp_path / "feed", *[[item] * 5 for item in range(1, 7)])
    for file_index in range(1, 7):
        os.utime(tmp_path / "feed" / f"{file_index}.txt", (file_index, file_index))
    job = ItemIngest(spark, f"{tmp_path}/job", ITEM_RANGE, threshold=11)
    job.run(open_feed(spark, f"{tmp_path}/feed", batch_bytes=20))
    assert job.tally == (2, 1, 20, True)
    assert rows(job.histogram()) == [(item, 5) for item in range(1, 5)]


def test_job_without_checkpoint_is_readable_but_cannot_resume(spark, tmp_path):
    feed = FileFeed(spark, tmp_path / "feed", LINE_BATCHES[0])
    frequencies.RunningCount(spark, f"{tmp_path}/job").run(feed.lines)
    shutil.copytree(
        tmp_path / "job", tmp_path / "copy", ignore=lambda *_: ["checkpoint"]
    )
    copied_job = frequencies.RunningCount(spark, f"{tmp_path}/copy")
    assert rows(copied_job.result()) == [(0, 5, 5)]
    with pytest.raises(ValueError, match="lacks epoch 0"):
        copied_job.run(feed.lines)


def test_spooled_lines_are_processed_exactly_once_across_restarts(spark, tmp_path):
    def connect(batch_id):
        """Simulate a new socket connection, which does not replay previously sent lines."""
        return FileFeed(
            spark, tmp_path / f"connection-{batch_id}", LINE_BATCHES[batch_id]
        ).lines

    def open_spool():
        return Spool(spark, f"{tmp_path}/spool")

    def open_job():
        return ItemIngest(spark, f"{tmp_path}/job", ITEM_RANGE)

    with pytest.raises(StreamingQueryException, match="simulated crash"):
        crash_after_commit(open_spool()).serve(connect(0), open_job())
    assert (open_spool().result().count(), open_job().total_items) == (5, 0)
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        open_spool().serve(connect(1), crash_after_commit(open_job()))
    open_spool().serve(connect(2), open_job())
    assert rows(open_spool().result()) == sorted(
        (x,) for lines in LINE_BATCHES for x in lines
    )
    assert (open_job().total_items, rows(open_job().histogram())) == (
        9,
        [(1, 1), (2, 3), (5, 1)],
    )


def test_reaching_threshold_stops_both_job_and_spool(spark, tmp_path):
    feed = FileFeed(spark, tmp_path / "feed", LINE_BATCHES[0])
    job = ItemIngest(spark, f"{tmp_path}/job", ITEM_RANGE, threshold=6)
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            Spool(spark, f"{tmp_path}/spool").serve, feed.lines, job, "1 second"
        )
        wait_until(lambda: job.epoch == 0 or future.done())
        feed.send(LINE_BATCHES[2])
        future.result()
    assert (job.tally, spark.streams.active) == ((2, 1, 7, True), [])


def create_recorded_spool(spark, base_dir, batches):
    """Return a spool after recording the given batches with no downstream job running."""
    spool = Spool(spark, f"{base_dir}/spool")
    for lines in batches:
        spool.run(
            FileFeed(spark, base_dir / f"connection-{spool.epoch + 1}", lines).lines
        )
    return spool


def test_lagging_job_stops_after_batch_that_reaches_threshold(spark, tmp_path):
    spool = create_recorded_spool(spark, tmp_path, LINE_BATCHES)
    expected_by_threshold = {
        5: ((1, 0, 5, True), [(1, 1), (2, 2)]),
        6: ((2, 1, 7, True), [(1, 1), (2, 2)]),
        9: ((3, 2, 9, True), [(1, 1), (2, 3), (5, 1)]),
        10: ((3, 2, 9, False), [(1, 1), (2, 3), (5, 1)]),
    }
    for threshold, expected in expected_by_threshold.items():
        job = ItemIngest(spark, f"{tmp_path}/job-{threshold}", ITEM_RANGE, threshold)
        job.run(spool.stream())
        assert (job.epoch, job.tally, rows(job.histogram())) == (0, *expected)


def test_lagging_jobs_report_every_spooled_batch(spark, tmp_path):
    def process_backlog(spool):
        jobs = [
            frequencies.FeedHistograms(spark, f"{tmp_path}/all", ITEM_RANGE),
            frequencies.BatchFrequencies(spark, f"{tmp_path}/batches", ITEM_RANGE),
            frequencies.RunningCount(spark, f"{tmp_path}/count"),
            frequencies.RunningFrequencies(spark, f"{tmp_path}/histogram", ITEM_RANGE),
        ]
        for job in jobs:
            job.run(spool.stream())
        return jobs

    process_backlog(create_recorded_spool(spark, tmp_path, LINE_BATCHES))
    combined, *separate = process_backlog(
        create_recorded_spool(spark, tmp_path, [["2"], ["2", "5"]])
    )
    batches, counts, histogram = (rows(job.result()) for job in separate)
    assert batches == [
        (0, 1, 1),
        (0, 2, 2),
        (2, 2, 1),
        (2, 5, 1),
        (3, 2, 1),
        (4, 2, 1),
        (4, 5, 1),
    ]
    assert counts == [(0, 5, 5), (1, 2, 7), (2, 2, 9), (3, 1, 10), (4, 2, 12)]
    assert histogram == [(1, 1, 0), (2, 5, 4), (5, 2, 4)]
    assert (rows(combined.batch_histograms()), rows(combined.running_count())) == (
        batches,
        counts,
    )
    assert (
        rows(combined.histogram())
        == [(1, 1), (2, 5), (5, 2)]
        == rows(combined.snapshot())
    )
    assert combined.epoch == 1


def test_feed_failure_stops_job_downstream_of_spool(spark, tmp_path):
    lines_df = FileFeed(spark, tmp_path / "feed", LINE_BATCHES[0]).lines
    failing_df = lines_df.filter("raise_error('simulated hang-up') IS NULL")
    job = ItemIngest(spark, f"{tmp_path}/job", ITEM_RANGE)
    with pytest.raises(StreamingQueryException, match="simulated hang-up"):
        Spool(spark, f"{tmp_path}/spool").serve(failing_df, job, every="1 second")
    assert spark.streams.active == []


@pytest.mark.parametrize(
    "kind", [frequencies.RunningFrequencies, frequencies.FeedHistograms]
)
def test_snapshot_reads_single_epoch_and_is_complete_after_crash(spark, tmp_path, kind):
    def create_job():
        return kind(spark, f"{tmp_path}/job", ITEM_RANGE)

    feed = FileFeed(spark, tmp_path / "feed", LINE_BATCHES[0])
    assert rows(create_job().snapshot()) == []
    create_job().run(feed.lines)
    assert rows(create_job().snapshot()) == [(1, 1), (2, 2)]
    feed.send(LINE_BATCHES[2])
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        crash_after_commit(create_job()).run(feed.lines)
    job = create_job()
    assert (
        rows(job.snapshot())
        == [(1, 1), (2, 3), (5, 1)]
        == rows(job.result()["item", "freq"])
    )
    assert {path.split("/")[-2] for path in job.snapshot().inputFiles()} == {"epoch=1"}
    feed.send(LINE_BATCHES[1])
    job.run(feed.lines)
    assert (job.epoch, rows(job.snapshot())) == (2, [(1, 1), (2, 3), (5, 1)])
