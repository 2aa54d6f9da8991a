"""Cumulative statistics of an item stream, reported after every batch.

Item counts are kept in Spark's state store, and totals are emitted only for updated items.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, when

from trisketch.arguments import ItemRange, require_positive
from trisketch.functions.numeric import sum_of_products
from trisketch.functions.sketching import SketchShape
from trisketch.operators.frequency.histogram import top_k
from trisketch.plans.combine import stack
from trisketch.plans.joins import Sized
from trisketch.plans.scratch import MaterializedTable, materialize
from trisketch.sources.item_streams import ensure_item_column
from trisketch.streaming.job import (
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


class _TrendJob(OrderedJob, ItemRangeJob):
    OUTPUT_MODE = "update"

    def _items(self, df: DataFrame) -> DataFrame:
        # Keep out-of-range items as nulls so that batches with no in-range items are reported too.
        return ensure_item_column(df).select(
            *get_batch_id_columns(df), self.wanted.or_null()
        )


class RunningTopK(_TrendJob):
    """Writes the cumulative top ``k`` items for every batch, preceded by a rank 0 header row.

    Frequencies never decrease, so a batch's ranking is derived from the previous ranking and the
    top ``k`` of the items seen in that batch. The full histogram is never ranked.
    """

    TABLES = {
        "lists": TableLayout("batch_id BIGINT, rank INT, item BIGINT, freq BIGINT")
    }
    CARRIED = "lists"

    def __init__(
        self, spark: SparkSession, folder: str, item_range: ItemRange, k: int
    ) -> None:
        require_positive(k=k)
        super().__init__(spark, folder, item_range, k)
        self.k = k

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return union_with_totals(
            self._items(stream_df).selectExpr("*", "1L AS n"), ["item"]
        )

    def condense(self, batch_df: DataFrame) -> DataFrame:
        counts_df = compute_totals_by_batch(batch_df, ["item"])
        cumulative_df = counts_df.selectExpr(
            "batch_id", "item", "nvl2(item, total, 0) AS freq"
        )
        return top_k(cumulative_df, self.k, ["batch_id"])

    def absorb_batches(
        self, aggregates: MaterializedTable, batch_df: DataFrame
    ) -> Output:
        top_df = stack(aggregates.frame, self.carried())
        step = "row_number() OVER (ORDER BY batch_id) - 1 AS step"
        batches = materialize(
            top_df.select("batch_id").distinct().selectExpr("*", step), "steps"
        )
        candidates_df = top_df.filter("item IS NOT NULL").join(
            batches.join_side(), "batch_id"
        )
        headers_df = batches.frame.selectExpr("batch_id", "0 AS rank")
        return {"lists": stack(self._best_so_far(candidates_df, batches), headers_df)}

    def result(self) -> DataFrame:
        """Return the ranking after each batch as ``(batch_id, rank, item, freq)``."""
        return self.current("lists", ["batch_id", "rank"]).filter("rank > 0")

    def _best_so_far(self, df: DataFrame, batches: Sized) -> DataFrame:
        """Return each batch's top ``k`` among the candidates in ``df`` at or before its ``step``.

        The top ``k`` is computed once per aligned power-of-two block of steps. Each batch merges
        one block per set bit of ``step + 1``, which avoids work quadratic in the number of batches.
        """
        levels = f"explode(sequence(0, {batches.rows.bit_length()})) AS level"
        blocks_df = df.selectExpr("*", levels).selectExpr(
            "*", "shiftright(step, level) AS block"
        )
        prefix_blocks_df = (
            batches.frame.selectExpr("*", levels)
            .filter("getbit(step + 1, level) = 1")
            .selectExpr("batch_id", "level", "shiftright(step + 1, level) - 1 AS block")
        )
        keys = ["block", "level"]
        return self._best(
            prefix_blocks_df.join(self._best(blocks_df, keys), keys), ["batch_id"]
        )

    def _best(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        return top_k(
            df.groupBy(*keys, "item").agg(expr("max(freq) AS freq")), self.k, keys
        )


class RunningMoments(_TrendJob):
    """Tracks stream length, distinct count and the exact and estimated second moment per batch.

    The exact histogram is stored as an extra sketch row, row -1, with one cell per item. Totals are
    updated incrementally: increasing a cell by n to t adds ``n * (2t - n)`` to its row's sum of
    squares.
    """

    TABLES = {
        "moments": TableLayout(
            "batch_id BIGINT, row_id INT, n BIGINT, f1 BIGINT, new_cells BIGINT, cells BIGINT, "
            "new_squares DECIMAL(38,0), squares DECIMAL(38,0)"
        )
    }
    CARRIED = "moments"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        item_range: ItemRange,
        shape: SketchShape,
    ) -> None:
        super().__init__(spark, folder, item_range, shape)
        self.shape = shape

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        row_ids = (
            f"explode(sequence(-1, nvl2(item, {self.shape.depth - 1}, -1))) AS row_id"
        )
        exact = col("row_id") < 0
        cells_df = (
            self._items(stream_df)
            .selectExpr("*", row_ids)
            .withColumn("cell", when(exact, col("item")).otherwise(self.shape.bucket()))
            .withColumn(
                "n", when(exact, expr("nvl2(item, 1, 0)")).otherwise(self.shape.sign())
            )
        )
        return union_with_totals(cells_df.drop("item"), ["cell", "row_id"])

    def condense(self, batch_df: DataFrame) -> DataFrame:
        return (
            compute_totals_by_batch(batch_df, ["cell", "row_id"])
            .groupBy("batch_id", "row_id")
            .agg(
                expr("sum(n) AS n"),
                expr("count_if(n = total AND n > 0) AS new_cells"),
                sum_of_products("n", "2 * total - n").alias("new_squares"),
            )
        )

    def absorb_batches(
        self, aggregates: MaterializedTable, batch_df: DataFrame
    ) -> Output:
        row_ids = explode(self.shape.row_ids()).alias("row_id")
        placeholders_df = aggregates.frame.filter("row_id < 0").select(
            "batch_id", row_ids
        )
        totals = {"n": "f1", "new_cells": "cells", "new_squares": "squares"}
        deltas_df = stack(aggregates.frame, placeholders_df)
        return {
            "moments": compute_running_totals(
                deltas_df, self.carried(), totals, ["row_id"]
            )
        }

    def result(self) -> DataFrame:
        """Return the moments after each batch as ``(batch_id, f1, distinct_items, f2, f2_est)``."""
        return (
            self.current("moments", ["batch_id", "row_id"])
            .groupBy("batch_id")
            .agg(
                expr("min_by(f1, row_id) AS f1"),
                expr("min_by(cells, row_id) AS distinct_items"),
                expr("min_by(squares, row_id) AS f2"),
                expr("median(squares) FILTER (WHERE row_id >= 0) AS f2_est"),
            )
        )
