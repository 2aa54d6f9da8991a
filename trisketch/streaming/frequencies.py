"""Counts, histograms and sketches over streams of items or text lines, with optional batch IDs."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_distinct, explode, expr, lit

from trisketch.arguments import ItemRange
from trisketch.functions.sketching import SketchShape
from trisketch.operators.frequency.histogram import item_frequencies
from trisketch.operators.frequency.sketch import count_sketch
from trisketch.plans.combine import sum_by_key, stack
from trisketch.plans.scratch import MaterializedTable
from trisketch.sources.item_streams import ensure_item_column
from trisketch.streaming.job import (
    WHOLE_BATCH,
    OrderedJob,
    Output,
    ItemRangeJob,
    get_batch_id_columns,
)
from trisketch.streaming.sink import TableLayout
from trisketch.streaming.state import (
    union_with_totals,
    compute_running_totals,
    compute_totals_by_batch,
)


class RunningCount(OrderedJob):
    """Writes the cumulative row count of any stream after each batch. Its state is a single row."""

    TABLES = {
        "lengths": TableLayout(
            "batch_id BIGINT, batch_items BIGINT, total_items BIGINT"
        )
    }
    CARRIED = "lengths"

    def condense(self, df: DataFrame) -> DataFrame:
        return df.groupBy("batch_id").agg(expr("count(*) AS batch_items"))

    def absorb_batches(self, aggregated: MaterializedTable, df: DataFrame) -> Output:
        total_columns = {"batch_items": "total_items"}
        return {
            "lengths": compute_running_totals(
                aggregated.frame, self.carried(), total_columns
            )
        }

    def result(self) -> DataFrame:
        """Return ``(batch_id, batch_items, total_items)`` for each batch."""
        return self.current("lengths", ["batch_id"])


class BatchFrequencies(ItemRangeJob):
    """Writes each batch's histogram to a ``batch_id=N`` partition as the stream runs."""

    TABLES = {
        "histograms": TableLayout(
            "batch_id BIGINT, item BIGINT, freq BIGINT", ("batch_id",)
        )
    }

    def absorb(self, df: DataFrame) -> Output:
        return {
            "histograms": item_frequencies(df, ["batch_id"]).hint(
                "rebalance", "batch_id"
            )
        }

    def result(self) -> DataFrame:
        """``(batch_id, item, freq)``, summed where a batch came in several micro-batches."""
        return sum_by_key(["batch_id", "item"], self.read("histograms"))


class RunningFrequencies(ItemRangeJob):
    """Maintains the histogram in Spark's state store and writes only the updated items.

    The cost of a micro-batch is therefore independent of the number of items already processed.
    """

    TABLES = {"histogram": TableLayout("item BIGINT, freq BIGINT, last_batch BIGINT")}
    OUTPUT_MODE = "update"

    def prepare(self, stream: DataFrame) -> DataFrame:
        batch_aggs = (F.max(name).alias(name) for name in get_batch_id_columns(stream))
        return (
            super()
            .prepare(stream)
            .groupBy("item")
            .agg(expr("count(*) AS freq"), *batch_aggs)
        )

    def absorb(self, df: DataFrame) -> Output:
        return {"histogram": df.withColumnRenamed("batch_id", "last_batch")}

    def result(self) -> DataFrame:
        """Return the latest ``(item, freq, last_batch)`` for each item."""
        return self.current("histogram", ["item"])

    def snapshot(self) -> DataFrame:
        """Return ``(item, freq)``, reading only the state store and the last epoch."""
        state_df = self.state_before(item="key.item", freq="value.count")
        return _get_latest_frequencies(
            stack(state_df, self.previous("histogram")), "freq"
        )


class FeedHistograms(ItemRangeJob):
    """Computes per-batch histograms, the running count and the cumulative histogram in one job.

    All three are views of one table, so they always cover the same batches. For each batch, the
    table has one row per item and a null-item row that counts all rows. Batches come from a
    ``Spool`` or default to the micro-batches; any other ``batch_id`` in the stream is ignored.
    """

    TABLES = {
        "counts": TableLayout("batch_id BIGINT, item BIGINT, n BIGINT, total BIGINT")
    }
    OUTPUT_MODE = "update"

    def prepare(self, stream: DataFrame) -> DataFrame:
        keys = array_distinct(array(self.wanted.or_null(), lit(None)))
        batch_columns = (
            ["batch_id", WHOLE_BATCH] if WHOLE_BATCH in stream.columns else []
        )
        items_df = ensure_item_column(stream).select(
            *batch_columns, explode(keys).alias("item")
        )
        return union_with_totals(items_df.selectExpr("*", "1L AS n"), ["item"])

    def absorb(self, df: DataFrame) -> Output:
        if WHOLE_BATCH in df.columns:
            return {"counts": compute_totals_by_batch(df.drop(WHOLE_BATCH), ["item"])}
        return {"counts": sum_by_key(["batch_id", "item"], df)}

    def batch_histograms(self) -> DataFrame:
        """``(batch_id, item, freq)``."""
        return self._items().selectExpr("batch_id", "item", "n AS freq")

    def running_count(self) -> DataFrame:
        """Return ``(batch_id, batch_items, total_items)`` for each batch."""
        row_counts_df = self.read("counts").filter("item IS NULL")
        return row_counts_df.selectExpr(
            "batch_id", "n AS batch_items", "total AS total_items"
        )

    def histogram(self) -> DataFrame:
        """Return the cumulative histogram as ``(item, freq)``."""
        return _get_latest_frequencies(self.read("counts"), "total")

    def snapshot(self) -> DataFrame:
        """Return the ``histogram``, reading only the state store and the last epoch."""
        state_df = self.state_before(item="key.item", total="value.sum")
        return _get_latest_frequencies(
            stack(state_df, self.previous("counts")), "total"
        )

    def result(self) -> DataFrame:
        """Combine the three views into ``(item, freq, batch_sum, batches, total_items)``."""
        total_items_df = self.running_count().selectExpr("max(total_items)")
        return (
            self._items()
            .groupBy("item")
            .agg(
                expr("max(total) AS freq"),
                expr("sum(n) AS batch_sum"),
                expr("count(*) AS batches"),
            )
            .withColumn("total_items", total_items_df.scalar())
        )

    def _items(self) -> DataFrame:
        return self.read("counts").filter("item IS NOT NULL")


class RunningSketch(ItemRangeJob):
    """Maintains a count sketch in Spark's state store, bounded at ``depth * width`` counters."""

    TABLES = {"sketch": TableLayout("row_id INT, bucket INT, counter BIGINT")}
    OUTPUT_MODE = "complete"

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        item_range: ItemRange,
        shape: SketchShape,
    ) -> None:
        super().__init__(spark, job_dir, item_range, shape)
        self.shape = shape

    def prepare(self, stream: DataFrame) -> DataFrame:
        return count_sketch(super().prepare(stream), self.shape)

    def absorb(self, df: DataFrame) -> Output:
        return {"sketch": df}

    def result(self) -> DataFrame:
        """Return the latest sketch as ``(row_id, bucket, counter)``."""
        return self.previous("sketch")


class DeduplicatedFrequencies(ItemRangeJob):
    """Counts items after deduplicating on ``(msg_id, item)``.

    Duplicates can arrive arbitrarily late, so messages are never evicted from the state store.
    """

    TABLES = {"gains": TableLayout("item BIGINT, freq BIGINT, redelivered BIGINT")}
    OUTPUT_MODE = "update"

    def prepare(self, stream: DataFrame) -> DataFrame:
        messages_df = super().prepare(stream).select("msg_id", "item")
        return stack(
            messages_df.dropDuplicates().selectExpr(
                "item", "1L AS freq", "-1L AS redelivered"
            ),
            messages_df.selectExpr("item", "1L AS redelivered"),
        )

    def absorb(self, df: DataFrame) -> Output:
        return {"gains": sum_by_key(["item"], df)}

    def result(self) -> DataFrame:
        """Return ``(item, freq, redelivered)`` for each item."""
        return sum_by_key(["item"], self.read("gains"))


class HeavyHitters(ItemRangeJob):
    """Finds frequent items using a Misra-Gries summary of ``2 / error`` counters.

    Each micro-batch's counts are merged in, then the largest counter beyond the summary's capacity
    is subtracted from all counters (Agarwal et al., 2012). After N rows, each frequency is
    underestimated by at most ``error * N / 2``.
    """

    TABLES = {
        "counters": TableLayout("item BIGINT, freq BIGINT"),
        "length": TableLayout("f1 BIGINT"),
    }

    def __init__(
        self, spark: SparkSession, job_dir: str, item_range: ItemRange, error: float
    ) -> None:
        if not 0 < error < 1:
            raise ValueError(f"error must lie between 0 and 1, not {error}")
        super().__init__(spark, job_dir, item_range, error)
        self.error = error

    @property
    def rows_at_once(self) -> int:
        """A fixed size: micro-batches are counted exactly, so they must not grow with the stream."""
        return 100_000_000

    def absorb(self, df: DataFrame) -> Output:
        capacity = math.ceil(2 / self.error)
        increments_df = df.selectExpr("item", "1L AS freq")
        decrement_expr = f"if(count(*) OVER () > {capacity}, min(freq) OVER (), 0)"
        counters_df = (
            sum_by_key(["item"], self.previous("counters"), increments_df)
            .orderBy("freq", "item", ascending=False)
            .limit(capacity + 1)
            .selectExpr("item", f"freq - {decrement_expr} AS freq")
            .filter("freq > 0")
        )
        length_df = sum_by_key(
            (), self.previous("length"), increments_df.selectExpr("freq AS f1")
        )
        return {"counters": counters_df, "length": length_df}

    def result(self) -> DataFrame:
        """Return the heavy hitters as ``(item, est_freq, f1)``.

        Includes all items with relative frequency at least ``2 * error`` and none below ``error``.
        """
        return (
            self.previous("counters")
            .withColumnRenamed("freq", "est_freq")
            .withColumn("f1", self.previous("length").selectExpr("max(f1)").scalar())
            .filter(f"est_freq >= {1.25 * self.error}D * f1")
        )


def _get_latest_frequencies(df: DataFrame, total_column: str) -> DataFrame:
    """Return ``(item, freq)``. Running totals never decrease, so the maximum is the latest."""
    return (
        df.filter("item IS NOT NULL")
        .groupBy("item")
        .agg(F.max(total_column).alias("freq"))
    )
