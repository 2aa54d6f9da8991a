"""Materialize intermediate tables in the cluster's shared directory.

Materializing a DataFrame truncates its lineage, lets it survive executor loss, and provides the
exact row count that a join needs to decide whether to broadcast it.
"""

import logging
import queue
import tempfile
import threading
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from trisketch.plans.joins import Sized
from trisketch.plans.settings import defaults
from trisketch.sources.filesystem import OwnFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_OBSERVATION_WAIT_SECONDS = 5

_log = logging.getLogger(__name__)
_roots: dict[str, OwnFolder] = {}
_roots_lock = threading.Lock()
_open_scope: ContextVar[list[OwnFolder] | None] = ContextVar("open_scope", default=None)


@dataclass(frozen=True)
class MaterializedTable(Sized):
    """A materialized intermediate table and the metrics collected during the write."""

    folder: OwnFolder
    metrics: dict[str, Any]

    def discard(self) -> None:
        """Delete the table's files. DataFrames that read them must not be used afterwards."""
        self.folder.remove()


def materialize(
    frame: DataFrame, label: str, partition_by: Sequence[str] = (), **metrics: str
) -> MaterializedTable:
    """Write a DataFrame to the shared directory, observing its row count and any SQL aggregates."""
    spark = frame.sparkSession
    folder = scratch_folder(spark, label)
    observation = Observation()
    aggs = [
        expr(f"{sql} AS {name}")
        for name, sql in {"rows": "count(*)", **metrics}.items()
    ]
    frame.observe(observation, *aggs).write.parquet(
        folder.path, partitionBy=list(partition_by)
    )
    written_df = spark.read.schema(frame.schema).parquet(folder.path)
    metric_values = (
        get_observed_metrics(observation) or written_df.agg(*aggs).first().asDict()
    )
    _log.info("wrote %s: %s", label, metric_values)
    return MaterializedTable(written_df, metric_values["rows"], folder, metric_values)


def checkpoint(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame and immediately clean up its upstream shuffle files.

    Spark otherwise keeps shuffle files until garbage collection, so they would accumulate on
    executor disks in a job with several large shuffles.
    """
    with defaults(frame.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        return materialize(frame, "checkpoint").frame


def scratch_folder(spark: SparkSession, label: str) -> OwnFolder:
    """Allocate a unique shared scratch folder, removed when its scope or the application ends."""
    folder = OwnFolder(spark, _get_scratch_root(spark).path, label)
    if (scope := _open_scope.get()) is not None:
        scope.append(folder)
    return folder


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return the path of a new ``scratch_folder``."""
    return scratch_folder(spark, label).path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Remove the scratch folders created in a ``with`` block or decorated function on exit.

    DataFrames that read them must be written or collected before the scope exits.
    """
    created_folders: list[OwnFolder] = []
    token = _open_scope.set(created_folders)
    try:
        yield
    finally:
        _open_scope.reset(token)
        for folder in created_folders:
            folder.remove()


def get_observed_metrics(observation: Observation) -> dict[str, Any] | None:
    """Return the metrics, or None on timeout, since a busy cluster may drop the listener event."""
    result_queue = queue.SimpleQueue()
    threading.Thread(
        target=lambda: result_queue.put(observation.get), daemon=True
    ).start()
    try:
        return result_queue.get(timeout=_OBSERVATION_WAIT_SECONDS)
    except queue.Empty:
        return None


def _get_scratch_root(spark: SparkSession) -> OwnFolder:
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or _default_shared_folder(
        spark
    )
    with _roots_lock:
        if shared_dir not in _roots:
            _roots[shared_dir] = OwnFolder(spark, shared_dir, "trisketch")
            _roots[shared_dir].remove_on_exit()
        return _roots[shared_dir]


def _default_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if checkpoint_dir := sc.getCheckpointDir():
        return checkpoint_dir
    if sc.master.startswith("local"):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
    )
