"""Helpers for managing job state across micro-batches.

State that grows with the data is kept in Spark's stateful operators, which update only the keys in
a micro-batch. Running totals need only the rows of the previous batch.
"""

import threading
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_first, expr

from trisketch.plans.combine import sum_by_key, stack
from trisketch.plans.settings import defaults

# RocksDB lets state exceed executor memory; changelog checkpointing uploads only per-batch changes.
ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

_query_start_lock = threading.Lock()


@contextmanager
def query_defaults(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply ``settings`` to a query started in this block, without overriding session config."""
    with _query_start_lock, defaults(spark, settings):
        yield


def union_with_totals(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Union a stream with one row per key holding the running ``total`` of ``n``.

    In update mode, each micro-batch contains both the new rows and their keys' updated totals.
    """
    return stack(stream_df, stream_df.groupBy(*keys).agg(F.sum("n").alias("total")))


def compute_totals_by_batch(batch_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``(*keys, batch_id, n, total)`` per batch in a ``union_with_totals`` micro-batch.

    The state holds the total after the last batch; earlier totals are derived by subtraction.
    """
    tagged_df = batch_df.withColumn(
        "batch_id", expr("if(total IS NULL, batch_id, NULL)")
    )
    desc_window = Window.partitionBy(*keys).orderBy(desc_nulls_first("batch_id"))
    total = expr("sum(total - n)").over(desc_window) + col("n")
    sums_df = sum_by_key([*keys, "batch_id"], tagged_df)
    return sums_df.withColumn("total", total).filter("batch_id IS NOT NULL")


def compute_running_totals(
    deltas_df: DataFrame,
    prev_df: DataFrame,
    totals: Mapping[str, str],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Sum ``deltas_df`` by batch and key, and compute running totals across batches.

    ``totals`` maps each delta column to its running total column. ``prev_df`` is this function's
    output for the previous batch, which is emitted again with any new deltas applied.
    """
    base = prev_df.withColumns(
        {name: col(name) - col(delta) for delta, name in totals.items()}
    )
    asc_window = Window.partitionBy(*keys).orderBy("batch_id")
    return sum_by_key(["batch_id", *keys], base, deltas_df).withColumns(
        {
            name: expr(f"sum({name} + {delta})").over(asc_window)
            for delta, name in totals.items()
        }
    )
