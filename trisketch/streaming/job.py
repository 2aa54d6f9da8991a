"""Base classes for exactly-once streaming jobs, each with a single query and job directory."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import partial
from typing import ClassVar

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, expr, max_by
from pyspark.sql.streaming import StreamingQuery

from trisketch.arguments import ItemRange
from trisketch.plans.concurrency import run_concurrently
from trisketch.plans.scratch import MaterializedTable, materialize, scratch_scope
from trisketch.sources import filesystem
from trisketch.sources.item_streams import ensure_item_column
from trisketch.sources.tables import create_empty_df
from trisketch.streaming.sink import EpochTable, TableLayout
from trisketch.streaming.state import ROCKSDB_STATE_CONFIG, query_defaults

ROWS_AT_ONCE = 5_000_000_000

# Marker column for streams with batch IDs, guaranteeing that no batch spans micro-batches.
WHOLE_BATCH = "whole_batch"

# The output of one micro-batch: the rows to write, keyed by table name.
Output = Mapping[str, DataFrame]

_POLL_SECONDS = 0.1

_log = logging.getLogger(__name__)


class StreamJob(ABC):
    """Base class for jobs that process a stream into Parquet at ``<job_dir>/<name>/epoch=N``.

    A batch is the set of rows sharing a ``batch_id``. Without that column, each micro-batch is a
    batch, identified by its Spark epoch. A new instance on the same directory resumes where the
    last one stopped, and replayed micro-batches have no effect. ``settings`` are the arguments
    that determine the table contents; resuming with different settings raises ``ValueError``.
    """

    TABLES: ClassVar[Mapping[str, TableLayout]]
    # Jobs that use Spark's state store set "update", or "complete" if the state is small.
    OUTPUT_MODE: ClassVar[str] = "append"

    def __init__(self, spark: SparkSession, job_dir: str, *settings: object) -> None:
        _save_or_validate_settings(spark, job_dir, repr(settings))
        self.spark, self.folder = spark, job_dir
        self.tables = {
            name: EpochTable(spark, f"{job_dir}/{name}", layout)
            for name, layout in self.TABLES.items()
        }
        # An epoch is committed once it is written to every table. Until then Spark will replay it.
        self.epoch = min(table.last_epoch() for table in self.tables.values())
        self._top_rows: dict[tuple, Row | None] = {}

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream

    @abstractmethod
    def absorb(self, df: DataFrame) -> Output:
        """Compute the output of a prepared micro-batch. Read stateful input exactly once."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result for all input processed so far."""

    @property
    def finished(self) -> bool:
        """Whether the job has stopped accepting input."""
        return False

    @property
    def rows_at_once(self) -> int:
        """The target number of rows per micro-batch when processing a backlog."""
        return ROWS_AT_ONCE

    def checkpoint_path(self) -> str:
        """Return the checkpoint location after validating that it is not behind the tables.

        With a stale checkpoint, new rows would reuse old epochs and be skipped as replays.
        """
        path = f"{self.folder}/checkpoint"
        logged_epochs = filter(
            str.isdigit, filesystem.list_names(self.spark, f"{path}/offsets")
        )
        if max(map(int, logged_epochs), default=-1) < self.epoch:
            raise ValueError(
                f"{path} lacks epoch {self.epoch}, which the job's tables have"
            )
        return path

    def read(self, table_name: str) -> DataFrame:
        """Read all committed rows of a table."""
        return self.tables[table_name].through(self.epoch).drop("epoch")

    def current(self, table_name: str, keys: Sequence[str]) -> DataFrame:
        """Return the latest row for each key in a table."""
        df = self.tables[table_name].through(self.epoch)
        value_columns = df.drop(*keys, "epoch").columns
        return df.groupBy(*keys).agg(
            *(max_by(name, "epoch").alias(name) for name in value_columns)
        )

    def previous(self, table_name: str) -> DataFrame:
        """Return the rows that the last micro-batch wrote to a table."""
        return self.tables[table_name].at(self.epoch)

    def state_before(self, **columns: str) -> DataFrame:
        """Read state store ``key`` and ``value`` fields as BIGINT, from before the last epoch.

        The last epoch's state cannot be read until Spark has logged that epoch, which a crash may
        prevent. Spark retains 100 versions by default, so use the DataFrame before its version
        expires.
        """
        if self.epoch < 1:
            return create_empty_df(
                self.spark, ", ".join(f"{name} BIGINT" for name in columns)
            )
        reader = self.spark.read.format("statestore").option("batchId", self.epoch - 1)
        select_exprs = (f"bigint({sql}) AS {name}" for name, sql in columns.items())
        return reader.load(self.checkpoint_path()).selectExpr(*select_exprs)

    def top_row(self, table_name: str, *order_by: str) -> Row | None:
        """Return and cache the first ``previous`` row, sorted descending by SQL expressions."""
        epoch, cache = self.epoch, self._top_rows
        if epoch < 0:
            return None
        if (epoch, table_name, order_by) not in cache:
            df = self.tables[table_name].at(epoch)
            sorted_df = (
                df.orderBy(*(expr(sql).desc() for sql in order_by)) if order_by else df
            )
            cache[epoch, table_name, order_by] = sorted_df.first()
        return cache[epoch, table_name, order_by]

    def commit(self, df: DataFrame, epoch: int) -> None:
        """Process and write a micro-batch, unless already committed or the job is finished."""
        if epoch <= self.epoch or self.finished:
            if self.OUTPUT_MODE != "append":
                # Spark saves an operator's state only when its output is consumed.
                df.write.format("noop").mode("append").save()
            return
        if "batch_id" not in df.columns:
            df = df.selectExpr(f"{epoch}L AS batch_id", "*")
        with scratch_scope():
            output = self.absorb(df)
            writes = (
                partial(self.tables[name].write, output[name], epoch)
                for name in self.tables
            )
            run_concurrently(self.spark, *writes)
        self.epoch, self._top_rows = epoch, {}
        _log.info("wrote epoch %d of %s", epoch, self.folder)

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval (``every="1 second"``) or ``availableNow``."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.OUTPUT_MODE)
            .option("checkpointLocation", self.checkpoint_path())
            .trigger(**trigger)
            .foreachBatch(self.commit)
        )
        with query_defaults(
            stream.sparkSession,
            ROCKSDB_STATE_CONFIG if self.OUTPUT_MODE == "update" else {},
        ):
            return writer.start()

    def run(
        self,
        stream: DataFrame,
        every: str | None = None,
        until: Callable[[], bool] = lambda: False,
    ) -> None:
        """Start the query and wait until it ends, the job is finished, or ``until()`` is true."""
        query = self.start(stream, every)
        try:
            while not query.awaitTermination(_POLL_SECONDS):
                if (self.finished or until()) and _is_epoch_committed(
                    query, self.epoch
                ):
                    break
        finally:
            query.stop()


class ItemRangeJob(StreamJob):
    """Base class for jobs that filter a stream of ``item`` or text ``line`` to an item range."""

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        item_range: ItemRange,
        *settings: object,
    ) -> None:
        super().__init__(spark, job_dir, item_range, *settings)
        self.wanted = item_range

    def prepare(self, stream: DataFrame) -> DataFrame:
        return ensure_item_column(stream).filter(self.wanted.holds())


class OrderedJob(StreamJob):
    """Base class for jobs that use the last batch's rows in the ``CARRIED`` table as state.

    A micro-batch may contain multiple batches, and a batch may span micro-batches, but an
    out-of-order batch fails the job.
    """

    CARRIED: ClassVar[str]

    @abstractmethod
    def condense(self, df: DataFrame) -> DataFrame:
        """Aggregate a micro-batch, producing at least one row for each of its batches."""

    @abstractmethod
    def absorb_batches(self, aggregated: MaterializedTable, df: DataFrame) -> Output:
        """Like ``absorb``, with batch order validated. Only stateless jobs may re-read ``df``."""

    @property
    def last_row(self) -> Row | None:
        """One of the rows returned by ``carried``."""
        return self.top_row(self.CARRIED, "batch_id")

    def carried(self) -> DataFrame:
        """Return the ``CARRIED`` rows with the highest ``batch_id`` so far."""
        df = self.previous(self.CARRIED)
        last_row = self.last_row
        return df.filter(col("batch_id") == last_row.batch_id) if last_row else df

    def absorb(self, df: DataFrame) -> Output:
        aggregated = materialize(self.condense(df), "batches", first="min(batch_id)")
        require_in_order(
            aggregated.metrics["first"], self.last_row and self.last_row.batch_id
        )
        # Reload in the job's session, since a stateful query's session disables adaptive execution.
        reloaded_df = self.spark.read.schema(aggregated.frame.schema).parquet(
            aggregated.folder.path
        )
        return self.absorb_batches(replace(aggregated, frame=reloaded_df), df)


def get_batch_id_columns(stream: DataFrame) -> list[str]:
    """Return ``["batch_id"]`` if the stream has that column, otherwise an empty list."""
    return [name for name in stream.columns if name == "batch_id"]


def require_in_order(first_batch: int | None, last_seen: int | None) -> None:
    """Raise ``ValueError`` if a micro-batch's first batch ID is below the last one processed."""
    if None not in (first_batch, last_seen) and first_batch < last_seen:
        raise ValueError(f"batch {first_batch} arrived after batch {last_seen}")


def _save_or_validate_settings(
    spark: SparkSession, job_dir: str, settings: str
) -> None:
    path = f"{job_dir}/settings.txt"
    if not filesystem.exists(spark, path):
        filesystem.write_text(spark, path, settings)
    elif (saved_settings := filesystem.read_text(spark, path)) != settings:
        raise ValueError(f"{job_dir} was started with {saved_settings}, not {settings}")


def _is_epoch_committed(query: StreamingQuery, epoch: int) -> bool:
    """Return whether the query can be stopped without interrupting the commit of ``epoch``."""
    progress = query.lastProgress
    return not query.status["isTriggerActive"] or (
        bool(progress) and progress["batchId"] >= epoch
    )
