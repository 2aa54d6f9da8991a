"""Replay a stored log through a streaming job in ascending ``batch_id`` order, like a backfill."""

import math
from collections.abc import Callable, Iterator
from itertools import islice
from typing import TypeVar

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from trisketch.arguments import require_positive
from trisketch.functions.numeric import interval_index
from trisketch.plans.scratch import materialize, scratch_folder
from trisketch.sources import filesystem
from trisketch.sources.item_streams import (
    format_line_with_batch_id,
    open_feed,
    open_numbered_feed,
)
from trisketch.streaming.job import StreamJob

Job = TypeVar("Job", bound=StreamJob)


class Replay:
    """Splits a log into deliveries and publishes them one at a time to a file source directory.

    A delivery is a group of complete batches that becomes one micro-batch. It ends at the first
    batch boundary past the job's ``rows_at_once``. Deliveries are staged lazily: one at first, then
    as many rows each round as have been replayed so far. A job that stops early therefore costs at
    most about twice its input, and a long replay scans the log a logarithmic number of times.

    Rows are delivered as Parquet. With ``as_text``, ``(batch_id, line)`` rows are delivered as text
    files, which include the batch IDs only if ``numbered`` is true.
    """

    def __init__(
        self,
        log_df: DataFrame,
        min_deliveries: int = 2,
        as_text: bool = False,
        numbered: bool = True,
    ) -> None:
        require_positive(min_deliveries=min_deliveries)
        self._log = log_df
        self._min_deliveries = min_deliveries
        self._as_text, self._numbered = as_text, numbered
        self._spark = spark = log_df.sparkSession
        rows_before_expr = "sum(count) OVER (ORDER BY batch_id) - count AS rows_before"
        batch_sizes_df = (
            log_df.groupBy("batch_id").count().selectExpr("*", rows_before_expr)
        )
        self._batches = materialize(
            batch_sizes_df, "batches", total="coalesce(sum(count), 0)"
        )
        self.rows = self._batches.metrics["total"]
        self.rows_copied = 0
        self._folder = scratch_folder(spark, "replay")
        self._inbox = f"{self._folder.path}/inbox"
        filesystem.make_folder(spark, self._inbox)

    def feed(self, job: Job) -> Job:
        """Replay the log in a single run, until the job finishes or the log ends."""
        self._play(job, self._deliveries(job), every="0 seconds")
        self._folder.remove()
        return job

    def feed_with_restart(
        self, job_factory: Callable[[], Job], after: int, every: str
    ) -> Job:
        """Replay on a processing-time trigger, restarting the job after ``after`` deliveries."""
        job = job_factory()
        deliveries = self._deliveries(job)
        self._play(job, islice(deliveries, after), every)
        job = job_factory()
        self._play(job, deliveries, every)
        self._folder.remove()
        return job

    def feed_in_stages(self, job_factory: Callable[[], Job]) -> Job:
        """Replay the log as scheduled runs, using a new job instance for each delivery."""
        job = job_factory()
        deliveries = self._deliveries(job)
        while not job.finished and next(deliveries, None):
            job.run(self._open(self._inbox))
            job = job_factory()
        self._folder.remove()
        return job

    def connections(self, job: StreamJob) -> Iterator[DataFrame]:
        """Yield each delivery as a separate stream, simulating a source that never resends rows."""
        yield from map(self._open, self._deliveries(job))
        self._folder.remove()

    def _play(self, job: StreamJob, deliveries: Iterator[str], every: str) -> None:
        query = job.start(self._open(self._inbox), every)
        try:
            last_epoch = job.epoch
            while not job.finished and next(deliveries, None):
                # Wait for the epoch to advance: a trigger that listed the directory just before
                # the delivery was published also reports "no data".
                while job.epoch == last_epoch:
                    query.processAllAvailable()
                    if not query.isActive:
                        raise RuntimeError(
                            "the query was stopped before the end of the log"
                        )
                last_epoch = job.epoch
        finally:
            query.stop()

    def _open(self, source_dir: str) -> DataFrame:
        if self._as_text:
            return (open_numbered_feed if self._numbered else open_feed)(
                self._spark, source_dir
            )
        reader = self._spark.readStream.schema(self._log.schema)
        return reader.option("recursiveFileLookup", True).parquet(source_dir)

    def _deliveries(self, job: StreamJob) -> Iterator[str]:
        """Publish one delivery to the source directory per iteration and yield its path."""
        delivery_size = min(
            math.ceil(self.rows / self._min_deliveries), job.rows_at_once
        )
        while self.rows_copied < self.rows:
            pending, staging_dir = (
                self._plan(delivery_size),
                f"{self._folder.path}/from-row-{self.rows_copied}",
            )
            self._copy(pending, staging_dir)
            self.rows_copied += sum(delivery.rows for delivery in pending)
            for index, delivery in enumerate(pending):
                target_dir = f"{self._inbox}/from-batch-{delivery.start}"
                filesystem.publish(
                    self._spark, f"{staging_dir}/delivery={index}", target_dir
                )
                yield target_dir

    def _plan(self, delivery_size: int) -> list[Row]:
        offset = f"(rows_before - {self.rows_copied}L)"
        limit = max(self.rows_copied, delivery_size)
        batches_df = self._batches.frame.filter(f"{offset} >= 0 AND {offset} < {limit}")
        deliveries_df = batches_df.groupBy(expr(f"{offset} DIV {delivery_size}")).agg(
            F.min("batch_id").alias("start"),
            F.max("batch_id").alias("end"),
            F.sum("count").alias("rows"),
        )
        return sorted(deliveries_df.select("start", "end", "rows").collect())

    def _copy(self, deliveries: list[Row], path: str) -> None:
        df = self._log.filter(
            col("batch_id").between(deliveries[0].start, deliveries[-1].end)
        )
        delivery_index = interval_index(
            "batch_id", [delivery.start for delivery in deliveries[1:]]
        )
        line_column = format_line_with_batch_id() if self._numbered else "line"
        columns, file_format = (
            (line_column, "text") if self._as_text else ("*", "parquet")
        )
        output_df = df.select(columns, delivery_index.alias("delivery"))
        output_df.write.save(path, file_format, partitionBy="delivery")
