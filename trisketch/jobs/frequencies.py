"""Jobs that compare exact and sketch-based frequency statistics for integer streams and tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from trisketch.arguments import ItemRange
from trisketch.functions.sketching import SketchShape
from trisketch.operators.frequency.accuracy import (
    frequency_report,
    histogram_report,
    validate_top_k,
    top_k_estimates,
)
from trisketch.operators.frequency.sketch import sketch_from_frequencies, with_estimates
from trisketch.plans.scratch import materialize, scratch_scope
from trisketch.sources.tables import write_table
from trisketch.streaming.ingest import ItemIngest

# Default number of items to ingest from a stream before reporting.
STREAM_LENGTH = 10_000_000


class FrequencyJob(ItemIngest):
    """Ingests a text stream of integers up to a threshold, then compares a sketch to exact counts.

    Sketches are linear, so sketching the histogram is equivalent to sketching the stream. The
    total, histogram and sketch therefore always cover the same batches, and a finished job can
    produce a report for any sketch shape.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        shape: SketchShape,
        wanted: ItemRange,
        k: int,
        threshold: int | None = STREAM_LENGTH,
    ) -> None:
        validate_top_k(k, wanted)
        super().__init__(spark, state_dir, wanted, threshold)
        self.shape, self.k = shape, k

    def sketch(self) -> DataFrame:
        """Return the ``(row_id, bucket, counter)`` sketch of the accepted in-range items."""
        return sketch_from_frequencies(self.histogram(), self.shape)

    @scratch_scope()
    def write_report(self, path: str) -> DataFrame:
        """Write the single-row ``histogram_report`` for the accepted batches."""
        report_inputs = self.totals(), *self._summaries()
        return write_table(histogram_report(*report_inputs, self.shape, self.k), path)

    @scratch_scope()
    def write_top_items(self, path: str) -> DataFrame:
        """Write ``(rank, item, freq, est_freq)`` for the ``k`` most frequent items."""
        return write_table(
            top_k_estimates(*self._summaries(), self.shape, self.k), path
        )

    def item_estimates(self) -> DataFrame:
        """Return ``(item, freq, est_freq, total_items)`` for each observed in-range item."""
        freqs_df, sketch_df = self._summaries()
        estimates_df = with_estimates(sketch_df, freqs_df, self.shape)
        return estimates_df.selectExpr("*", f"{self.total_items}L AS total_items")

    def _summaries(self) -> tuple[DataFrame, DataFrame]:
        """Return the histogram, materialized to avoid recomputation, and its sketch."""
        freqs_df = materialize(self.histogram(), "histogram").frame
        return freqs_df, sketch_from_frequencies(freqs_df, self.shape)


@scratch_scope()
def port_report_job(
    arrivals: DataFrame,
    shape: SketchShape,
    wanted: ItemRange,
    k: int,
    port: int,
    report_path: str,
) -> DataFrame:
    """Process a single request: write the frequency report for one port of a stored log."""
    port_df = arrivals.filter(col("port") == port)
    return write_table(frequency_report(port_df, shape, wanted, k), report_path)
