"""Queries that read the item log as a stream.

Jobs run through ``feed_in_stages`` stop after each replay stage and resume from persisted state.
"""

import math

from pyspark.sql import DataFrame, SparkSession

from trisketch.jobs.requests import StreamRequestsJob
from trisketch.plans.scratch import scratch_path
from trisketch.queries import inputs, sql
from trisketch.queries.inputs import SHAPE, ITEM_RANGE
from trisketch.queries.sketches import COUNT_SKETCH_SQL
from trisketch.sources.tables import read_table, stream_table
from trisketch.streaming.frequencies import (
    BatchFrequencies,
    DeduplicatedFrequencies,
    HeavyHitters,
    RunningCount,
    RunningFrequencies,
    RunningSketch,
)
from trisketch.streaming.ingest import ItemIngest
from trisketch.streaming.replay import Replay
from trisketch.streaming.trends import RunningMoments, RunningTopK
from trisketch.streaming.windows import WindowedMoments, WindowedTopItems

_BATCHES = "(SELECT DISTINCT batch_id FROM item_arrivals)"

_SO_FAR = f"""{sql.IN_RANGE_ITEMS},
so_far AS (
    SELECT b.batch_id, item, count(*) AS freq
    FROM {_BATCHES} b JOIN kept k ON k.batch_id <= b.batch_id GROUP BY ALL)"""

_PANE = "time_bucket(INTERVAL 10 SECOND, sent_at)"


def running_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track per-batch and cumulative item counts before any filtering."""
    job_dir = scratch_path(spark, "running-count")
    return (
        _replay_arrivals(spark, data_dir)
        .feed_in_stages(lambda: RunningCount(spark, job_dir))
        .result()
    )


RUNNING_COUNT_SQL = """
SELECT batch_id, count(*) AS batch_items,
    (sum(count(*)) OVER (ORDER BY batch_id))::BIGINT AS total_items
FROM item_arrivals GROUP BY batch_id"""


def batch_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the item frequencies of each batch as the stream runs."""
    job = BatchFrequencies(spark, scratch_path(spark, "batch-frequencies"), ITEM_RANGE)
    return _replay_arrivals(spark, data_dir, "item").feed(job).result()


BATCH_FREQUENCIES_SQL = f"""
WITH {sql.IN_RANGE_ITEMS} SELECT batch_id, item, count(*) AS freq FROM kept GROUP BY ALL"""


def running_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update a stored table of exact item frequencies."""
    replay = _replay_arrivals(spark, data_dir, "item")
    job_dir = scratch_path(spark, "running-frequencies")
    return replay.feed_in_stages(
        lambda: RunningFrequencies(spark, job_dir, ITEM_RANGE)
    ).result()


RUNNING_FREQUENCIES_SQL = f"""
WITH {sql.IN_RANGE_ITEMS}
SELECT item, count(*) AS freq, max(batch_id) AS last_batch FROM kept GROUP BY item"""


def running_sketch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a fixed-size count sketch of the stream."""
    replay = _replay_arrivals(spark, data_dir, "item")
    job_dir = scratch_path(spark, "running-sketch")
    return replay.feed_in_stages(
        lambda: RunningSketch(spark, job_dir, ITEM_RANGE, SHAPE)
    ).result()


RUNNING_SKETCH_SQL = COUNT_SKETCH_SQL


def deduplicated_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute item frequencies after deduplicating redelivered messages."""
    replay = _replay_arrivals(spark, data_dir, "msg_id", "item")
    job_dir = scratch_path(spark, "messages")
    return replay.feed_in_stages(
        lambda: DeduplicatedFrequencies(spark, job_dir, ITEM_RANGE)
    ).result()


DEDUPLICATED_FREQUENCIES_SQL = f"""
WITH {sql.IN_RANGE_ITEMS}
SELECT item, count(DISTINCT msg_id) AS freq, count(*) - count(DISTINCT msg_id) AS redelivered
FROM kept GROUP BY item"""


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all items with at least 0.2% of the stream and none below 0.1%, using bounded state."""
    replay = _replay_arrivals(spark, data_dir, "item")
    job_dir = scratch_path(spark, "heavy-hitters")
    return replay.feed_in_stages(
        lambda: HeavyHitters(spark, job_dir, ITEM_RANGE, error=0.001)
    ).result()


def ingest_until(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest whole batches until at least half of the log is consumed, then report statistics."""
    replay = _replay_arrivals(spark, data_dir, "item", min_deliveries=3)
    job_dir = scratch_path(spark, "ingest")
    threshold = math.ceil(replay.rows / 2)
    return replay.feed_in_stages(
        lambda: ItemIngest(spark, job_dir, ITEM_RANGE, threshold)
    ).result()


INGEST_UNTIL_SQL = f"""
WITH goal AS (SELECT (count(*) + 1) // 2 AS threshold FROM item_arrivals),
accepted AS (
    FROM item_arrivals WHERE batch_id IN (
        SELECT batch_id FROM ({RUNNING_COUNT_SQL}), goal
        WHERE total_items - batch_items < threshold)),
freqs AS (SELECT count(*) AS freq FROM accepted WHERE {sql.IN_RANGE} GROUP BY item)
SELECT * FROM goal,
    (SELECT count(DISTINCT batch_id) AS batches, max(batch_id) AS last_batch,
         count(*) AS total_items
     FROM accepted),
    (SELECT coalesce(sum(freq), 0)::BIGINT AS f1, count(*) AS distinct_items,
         sum(freq::HUGEINT * freq) / sum(freq) ** 2 AS f2_norm
     FROM freqs)"""


def running_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit the top 10 items by cumulative frequency after each batch."""
    replay = _replay_arrivals(spark, data_dir, "item")
    job_dir = scratch_path(spark, "running-top-k")
    return replay.feed_in_stages(
        lambda: RunningTopK(spark, job_dir, ITEM_RANGE, k=10)
    ).result()


RUNNING_TOP_K_SQL = f"""
WITH {_SO_FAR}
SELECT batch_id,
    (row_number() OVER (PARTITION BY batch_id ORDER BY freq DESC, item DESC))::INTEGER AS rank,
    item, freq
FROM so_far QUALIFY rank <= 10"""


def running_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the distinct count and the exact and estimated second moments after each batch."""
    replay = _replay_arrivals(spark, data_dir, "item")
    job_dir = scratch_path(spark, "running-moments")
    return replay.feed_in_stages(
        lambda: RunningMoments(spark, job_dir, ITEM_RANGE, SHAPE)
    ).result()


RUNNING_MOMENTS_SQL = f"""
WITH {_SO_FAR},
exact AS (
    SELECT batch_id, sum(freq) AS f1, count(*) AS items, sum(freq::HUGEINT * freq) AS f2
    FROM so_far GROUP BY batch_id),
counters AS (
    SELECT batch_id, row_id, bucket, sum(sign * freq) AS counter
    FROM {sql.cells("so_far")} GROUP BY ALL),
sketched AS (
    SELECT batch_id, median(squares::DOUBLE) AS f2_est
    FROM (SELECT batch_id, row_id, sum(counter * counter) AS squares FROM counters GROUP BY ALL)
    GROUP BY batch_id)
SELECT batch_id, coalesce(f1, 0)::BIGINT AS f1, coalesce(items, 0) AS distinct_items,
    coalesce(f2, 0)::DECIMAL(38, 0) AS f2, coalesce(f2_est, 0) AS f2_est
FROM {_BATCHES} LEFT JOIN exact USING (batch_id) LEFT JOIN sketched USING (batch_id)"""


def windowed_top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 items per 30-second event-time window, sliding every 10 seconds."""
    job_dir = scratch_path(spark, "windowed-top-items")
    job = WindowedTopItems(
        spark, job_dir, ITEM_RANGE, k=5, seconds=30, slide_seconds=10
    )
    job.run(stream_table(spark, data_dir, "item_arrivals"))
    return job.result()


WINDOWED_TOP_ITEMS_SQL = f"""
WITH {sql.IN_RANGE_ITEMS},
counts AS (
    SELECT {_PANE} - to_seconds(10 * i) AS window_start, item, count(*) AS freq
    FROM kept, range(3) r(i) WHERE sent_at IS NOT NULL GROUP BY ALL)
SELECT window_start,
    (row_number() OVER (PARTITION BY window_start ORDER BY freq DESC, item DESC))::INTEGER AS rank,
    item, freq
FROM counts QUALIFY rank <= 5"""


def windowed_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute frequency moments per 10-second tumbling event-time window.

    Windows close after a 5-second grace period, and late rows are counted separately.
    """
    job_dir = scratch_path(spark, "windowed-moments")
    job = WindowedMoments(spark, job_dir, ITEM_RANGE, seconds=10, grace_seconds=5)
    return _replay_arrivals(spark, data_dir, "sent_at", "item").feed(job).result()


WINDOWED_MOMENTS_SQL = f"""
WITH {sql.IN_RANGE_ITEMS},
clocks AS (
    SELECT batch_id, (SELECT max(sent_at) FROM kept k WHERE k.batch_id < b.batch_id) AS clock
    FROM {_BATCHES} b),
counts AS (
    SELECT {_PANE} AS window_start, item, count(*) AS n,
        coalesce({_PANE} + INTERVAL 15 SECOND <= clock, false) AS late
    FROM kept JOIN clocks USING (batch_id) WHERE sent_at IS NOT NULL GROUP BY ALL)
SELECT window_start, coalesce(sum(n) FILTER (late), 0)::BIGINT AS late_items,
    coalesce(sum(n) FILTER (NOT late), 0)::BIGINT AS f1,
    count(*) FILTER (NOT late) AS distinct_items,
    sum(n::HUGEINT * n) FILTER (NOT late) / (sum(n) FILTER (NOT late)) ** 2 AS f2_norm
FROM counts GROUP BY window_start"""


def stream_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each stored request against the item streams and report its parameters and top items."""
    requests_df = read_table(spark, data_dir, "sketch_requests")
    job = StreamRequestsJob(requests_df, scratch_path(spark, "stream-reports"))
    _replay_arrivals(spark, data_dir, "port", "item").feed(job)
    reports_df = job.write_reports(f"{job.folder}/reports")
    return reports_df.drop(
        "f1", "distinct_items", "avg_rel_err", "f2_norm", "f2_est_norm"
    )


STREAM_REPORTS_JOB_SQL = f"""
WITH sound AS (
    FROM sketch_requests
    WHERE port IS NOT NULL AND depth >= 1 AND width >= 1
        AND top_k BETWEEN 1 AND range_right::HUGEINT - range_left + 1),
batches AS (
    SELECT port, batch_id FROM item_arrivals GROUP BY port, batch_id
    QUALIFY sum(count(*)) OVER (PARTITION BY port ORDER BY batch_id) - count(*) < 10000000),
accepted AS (FROM item_arrivals JOIN batches USING (port, batch_id)),
kept AS (FROM sound JOIN accepted USING (port) WHERE item BETWEEN range_left AND range_right),
{sql.build_frequency_ctes("request_id", "depth", "width")}
SELECT request_id, depth, width, range_left, range_right, top_k, port,
    (SELECT count(*) FROM accepted a WHERE a.port = r.port) AS total_items,
    coalesce(rank, 0) AS rank, item, freq, est_freq
FROM sound r LEFT JOIN estimates ON g = request_id AND rank <= top_k AND top_k <= 20"""


def _replay_arrivals(
    spark: SparkSession, data_dir: str, *columns: str, min_deliveries: int = 2
) -> Replay:
    return Replay(
        inputs.read_arrivals(spark, data_dir).select("batch_id", *columns),
        min_deliveries,
    )
