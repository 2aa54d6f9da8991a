"""Item stream ingestion: parse lines, quarantine malformed ones, and stop at a row threshold."""

from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, expr, lit

from trisketch.arguments import ItemRange
from trisketch.functions.numeric import divide_by_square
from trisketch.operators.frequency.histogram import moments
from trisketch.plans.combine import sum_by_key
from trisketch.sources.item_streams import parse_item_lines, ensure_item_column
from trisketch.sources.tables import create_single_row_df
from trisketch.streaming.job import WHOLE_BATCH, Output, StreamJob, require_in_order
from trisketch.streaming.sink import TableLayout

_QUARANTINE_LINE_EXPR = "if(item IS NULL, line, NULL) AS line"
_QUARANTINE_BATCH_ID_EXPR = "nvl2(line, batch_id, NULL) AS batch_id"


class ItemLoader(StreamJob):
    """Parses lines once and writes them to the ``kind=item`` and ``kind=quarantine`` partitions."""

    TABLES = {
        "lines": TableLayout(
            "batch_id BIGINT, item BIGINT, line STRING, kind STRING", ("kind",)
        )
    }

    def absorb(self, df: DataFrame) -> Output:
        kind_expr = "if(item IS NULL, 'quarantine', 'item') AS kind"
        return {
            "lines": parse_item_lines(df).selectExpr(
                "batch_id", "item", _QUARANTINE_LINE_EXPR, kind_expr
            )
        }

    def quarantine(self) -> DataFrame:
        """Return ``(batch_id, line)`` with the raw text of each line that is not an integer."""
        return (
            self.read("lines").filter("kind = 'quarantine'").select("batch_id", "line")
        )

    def result(self) -> DataFrame:
        """``(batch_id, item)`` for every good line."""
        return self.read("lines").filter("kind = 'item'").select("batch_id", "item")


class IngestProgress(NamedTuple):
    """Cumulative metrics for the accepted batches, and whether ingestion has finished."""

    batches: int = 0
    last_batch: int | None = None
    total_items: int = 0
    finished: bool = False


class ItemIngest(StreamJob):
    """Ingests complete batches until ``threshold`` rows are reached, then drops later batches.

    Every row counts towards the threshold, and the batch that crosses it is accepted in full.
    Batches that can span micro-batches must arrive in ascending order. The stream must have an
    ``item`` column or a text ``line`` column.

    Each micro-batch writes a single histogram. Rows without an in-range item are counted under a
    null item, and malformed lines retain their text. ``IngestProgress`` is denormalized onto every
    row, at negligible cost in Parquet, so the total, histogram and quarantine stay consistent.
    """

    TABLES = {
        "counts": TableLayout(
            "item BIGINT, freq BIGINT, batch_id BIGINT, line STRING, "
            "batches BIGINT, last_batch BIGINT, total_items BIGINT, finished BOOLEAN"
        )
    }

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        item_range: ItemRange,
        threshold: int | None = None,
    ) -> None:
        super().__init__(spark, job_dir, item_range, threshold)
        self.wanted = item_range
        self.threshold = threshold

    @property
    def tally(self) -> IngestProgress:
        """The ingestion progress as of the last write."""
        row = self.top_row("counts")
        return (
            IngestProgress(*(row[name] for name in IngestProgress._fields))
            if row
            else IngestProgress()
        )

    @property
    def total_items(self) -> int:
        """The total row count of the accepted batches."""
        return self.tally.total_items

    @property
    def finished(self) -> bool:
        return self.tally.finished

    @property
    def rows_at_once(self) -> int:
        return min(self.threshold or super().rows_at_once, super().rows_at_once)

    def commit(self, df: DataFrame, epoch: int) -> None:
        is_complete = WHOLE_BATCH in df.columns or "batch_id" not in df.columns
        super().commit(df.withColumn("complete", lit(is_complete)), epoch)

    def absorb(self, df: DataFrame) -> Output:
        prev_progress = self.tally
        batch_stats = self._gate(df)
        if not batch_stats.complete:
            require_in_order(batch_stats.first, prev_progress.last_batch)
        total_items = prev_progress.total_items + batch_stats.rows
        threshold_reached = self.threshold is not None and total_items >= self.threshold
        progress = IngestProgress(
            prev_progress.batches + batch_stats.batches,
            batch_stats.last if batch_stats.rows else prev_progress.last_batch,
            total_items,
            # A batch with an explicit ID can span micro-batches until a later batch arrives.
            finished=bool(
                batch_stats.dropped or threshold_reached and batch_stats.complete
            ),
        )
        counts_df = self._count(df.filter(col("batch_id") <= batch_stats.last))
        progress_columns = {
            name: lit(value) for name, value in progress._asdict().items()
        }
        return {"counts": counts_df.withColumns(progress_columns)}

    def histogram(self) -> DataFrame:
        """Return ``(item, freq)`` for the accepted in-range items."""
        valid_df = self.read("counts").filter("item IS NOT NULL")
        return sum_by_key(["item"], valid_df.select("item", "freq"))

    def quarantine(self) -> DataFrame:
        """Return ``(batch_id, line, freq)`` with the raw text of accepted non-integer lines."""
        malformed_df = self.read("counts").filter("line IS NOT NULL")
        return sum_by_key(
            ["batch_id", "line"], malformed_df.select("batch_id", "line", "freq")
        )

    def totals(self) -> DataFrame:
        """Return a single row with ``total_items``."""
        return create_single_row_df(self.spark).selectExpr(
            f"{self.total_items}L AS total_items"
        )

    def result(self) -> DataFrame:
        """Return one row with the threshold, progress and frequency moments of in-range items."""
        metrics = {"threshold": self.threshold, **self.tally._asdict()}
        del metrics["finished"]
        return moments(self.histogram()).select(
            *(lit(value).cast("bigint").alias(name) for name, value in metrics.items()),
            "f1",
            "distinct_items",
            divide_by_square("f2", "f1").alias("f2_norm"),
        )

    def _gate(self, df: DataFrame) -> Row:
        """Apply the row threshold to a micro-batch and summarize which batches are accepted."""
        last_batch = self.tally.last_batch
        is_continuation = "false" if last_batch is None else f"batch_id = {last_batch}"
        rows_before = f"{self.total_items}L + sum(n) OVER (ORDER BY batch_id) - n"
        below_threshold = (
            "true" if self.threshold is None else f"{rows_before} < {self.threshold}"
        )
        batch_sizes_df = df.groupBy("batch_id", "complete").agg(expr("count(*) AS n"))
        return (
            batch_sizes_df.selectExpr(
                "*", f"{is_continuation} OR {below_threshold} AS accepted"
            )
            .selectExpr(
                "min(batch_id) AS first",
                "max(batch_id) FILTER (WHERE accepted) AS last",
                "coalesce(sum(n) FILTER (WHERE accepted), 0) AS rows",
                f"count_if(accepted AND NOT ({is_continuation})) AS batches",
                "any(NOT accepted) AS dropped",
                "any(complete) AS complete",
            )
            .first()
        )

    def _count(self, accepted_df: DataFrame) -> DataFrame:
        """Aggregate to ``(item, batch_id, line, freq)``, always including a null-item row."""
        line_expr = (
            _QUARANTINE_LINE_EXPR
            if "item" not in accepted_df.columns
            else "string(NULL) AS line"
        )
        df = ensure_item_column(accepted_df).select(
            "batch_id", self.wanted.or_null(), expr(line_expr)
        )
        increments_df = df.selectExpr(
            "item", "line", _QUARANTINE_BATCH_ID_EXPR, "1L AS freq"
        )
        placeholder_df = create_single_row_df(accepted_df.sparkSession).selectExpr(
            "0L AS freq"
        )
        return sum_by_key(["item", "batch_id", "line"], increments_df, placeholder_df)
