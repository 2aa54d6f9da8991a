"""Queries that replay the stored lines as a text stream in ascending batch order."""

from pyspark.sql import DataFrame, SparkSession

from trisketch.jobs.frequencies import FrequencyJob
from trisketch.plans.scratch import scratch_path
from trisketch.queries import sql
from trisketch.queries.inputs import SHAPE, ITEM_RANGE
from trisketch.sources.tables import read_table
from trisketch.streaming.frequencies import FeedHistograms
from trisketch.streaming.ingest import ItemLoader
from trisketch.streaming.replay import Replay
from trisketch.streaming.spool import Spool

TOP_ITEMS = 20

_PARSED = f"parsed AS (SELECT batch_id, {sql.try_cast_bigint('line')} AS item FROM item_lines)"

_ACCEPTED = f"""{_PARSED},
batches AS (
    SELECT batch_id FROM item_lines GROUP BY batch_id
    QUALIFY sum(count(*)) OVER (ORDER BY batch_id) - count(*) < 10000000),
accepted AS (FROM parsed JOIN batches USING (batch_id)),
kept AS (FROM accepted WHERE {sql.IN_RANGE}),
{sql.build_frequency_ctes()}"""


def read_item_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the stream's integers to a typed table and quarantine malformed lines."""
    job_dir = scratch_path(spark, "item-loader")
    return (
        _create_replay(spark, data_dir)
        .feed_in_stages(lambda: ItemLoader(spark, job_dir))
        .result()
    )


READ_ITEM_STREAM_SQL = f"WITH {_PARSED} SELECT * FROM parsed WHERE item IS NOT NULL"


def stream_frequency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact and estimated statistics after 10 million items or at the end of the input."""
    job = _create_frequency_job(spark)
    _create_replay(spark, data_dir).feed(job)
    return job.write_report(f"{job.folder}/report")


STREAM_FREQUENCY_JOB_SQL = f"""
WITH {_ACCEPTED}
SELECT total_items, {sql.build_report_columns(TOP_ITEMS)}
FROM (SELECT count(*) AS total_items FROM accepted) LEFT JOIN moments m ON true"""


def stream_top_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top items and their estimates after 10 million items or at the end of the input."""
    job = _create_frequency_job(spark)
    _create_replay(spark, data_dir).feed(job)
    return job.write_top_items(f"{job.folder}/top-items")


STREAM_TOP_ITEMS_JOB_SQL = f"""
WITH {_ACCEPTED} SELECT rank, item, freq, est_freq FROM estimates WHERE rank <= {TOP_ITEMS}"""


def stream_job_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the frequency job midway and resume from saved state without data loss or duplicates."""
    job_dir = scratch_path(spark, "frequency-job")
    job = _create_replay(spark, data_dir).feed_in_stages(
        lambda: FrequencyJob(
            spark, job_dir, SHAPE, ITEM_RANGE, TOP_ITEMS, threshold=None
        )
    )
    return job.item_estimates()


STREAM_JOB_RESTART_SQL = f"""
WITH {_PARSED}, kept AS (FROM parsed WHERE {sql.IN_RANGE}), {sql.build_frequency_ctes()}
SELECT item, freq, est_freq, (SELECT count(*) FROM item_lines) AS total_items FROM estimates"""


def plain_feed_histograms_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process lines without batch IDs every second across a restart, and reconcile the three outputs."""
    replay = _create_replay(spark, data_dir, min_deliveries=3, numbered=False)
    job_dir = scratch_path(spark, "feed-histograms")
    job = replay.feed_with_restart(
        lambda: FeedHistograms(spark, job_dir, ITEM_RANGE), after=2, every="1 second"
    )
    return job.result()


def spooled_frequency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report on all lines of a non-replayable feed, restarting the spool and job per connection."""
    base_dir = scratch_path(spark, "spooled")

    def open_job() -> FrequencyJob:
        return FrequencyJob(
            spark, f"{base_dir}/job", SHAPE, ITEM_RANGE, TOP_ITEMS, threshold=None
        )

    for connection in _create_replay(spark, data_dir, numbered=False).connections(
        open_job()
    ):
        Spool(spark, f"{base_dir}/spool").serve(connection, open_job())
    return open_job().write_report(f"{base_dir}/report")


SPOOLED_FREQUENCY_JOB_SQL = f"""
WITH {_PARSED}, kept AS (FROM parsed WHERE {sql.IN_RANGE}), {sql.build_frequency_ctes()}
SELECT total_items, {sql.build_report_columns(TOP_ITEMS)}
FROM (SELECT count(*) AS total_items FROM item_lines) LEFT JOIN moments m ON true"""


def _create_replay(spark: SparkSession, data_dir: str, **options: int) -> Replay:
    return Replay(read_table(spark, data_dir, "item_lines"), as_text=True, **options)


def _create_frequency_job(spark: SparkSession) -> FrequencyJob:
    return FrequencyJob(
        spark, scratch_path(spark, "frequency-job"), SHAPE, ITEM_RANGE, TOP_ITEMS
    )
