"""Statistics of an item stream over event-time (``sent_at``) windows aligned to the Unix epoch.

Each micro-batch writes its counts per window and item. A Spark watermark would silently drop late
rows and make the results depend on micro-batch boundaries.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, unix_micros, when

from trisketch.arguments import ItemRange, require_positive
from trisketch.functions.numeric import divide_by_square, sum_of_squares
from trisketch.operators.frequency.histogram import item_frequencies, top_k
from trisketch.plans.combine import sum_by_key, outer_join_all
from trisketch.plans.joins import lookup_join
from trisketch.plans.scratch import MaterializedTable, materialize
from trisketch.streaming.job import (
    OrderedJob,
    Output,
    ItemRangeJob,
    get_batch_id_columns,
)
from trisketch.streaming.sink import TableLayout


class WindowedTopItems(ItemRangeJob):
    """Computes the ``k`` most frequent items per sliding window, including arbitrarily late rows.

    Windows overlap, so they are split into non-overlapping panes and each row is stored only once.
    """

    TABLES = {"panes": TableLayout("pane TIMESTAMP, item BIGINT, freq BIGINT")}

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        item_range: ItemRange,
        k: int,
        seconds: int,
        slide_seconds: int,
    ) -> None:
        require_positive(k=k, seconds=seconds, slide_seconds=slide_seconds)
        super().__init__(spark, folder, item_range, seconds, slide_seconds)
        self.k = k
        self.seconds = seconds
        self.slide_seconds = slide_seconds

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        pane = _window_start("sent_at", math.gcd(self.seconds, self.slide_seconds))
        timestamped_df = super().prepare(stream_df).filter("sent_at IS NOT NULL")
        return timestamped_df.select(pane.alias("pane"), "item")

    def absorb(self, batch_df: DataFrame) -> Output:
        return {"panes": item_frequencies(batch_df, ["pane"])}

    def result(self) -> DataFrame:
        """Return the ranking for each window as ``(window_start, rank, item, freq)``."""
        start = _window_start("pane", self.seconds, self.slide_seconds).alias(
            "window_start"
        )
        windowed_df = self.read("panes").select(start, "item", "freq")
        top_df = top_k(
            sum_by_key(["window_start", "item"], windowed_df), self.k, ["window_start"]
        )
        return top_df.select("window_start", "rank", "item", "freq")


class WindowedMoments(OrderedJob, ItemRangeJob):
    """Computes frequency moments and late-row counts for windows that close after a grace period.

    The stream time (``clock``) is the maximum ``sent_at`` of earlier batches. A row is late if its
    window ended at least ``grace_seconds`` before that time. Once a window closes, only its moments
    are retained.
    """

    TABLES = {
        "clock": TableLayout("batch_id BIGINT, clock TIMESTAMP, latest TIMESTAMP"),
        "open": TableLayout("window_start TIMESTAMP, item BIGINT, freq BIGINT"),
        "closed": TableLayout(
            "window_start TIMESTAMP, late_items BIGINT, f1 BIGINT, distinct_items BIGINT, "
            "f2 DECIMAL(38,0)"
        ),
    }
    CARRIED = "clock"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        item_range: ItemRange,
        seconds: int,
        grace_seconds: int,
    ) -> None:
        require_positive(seconds=seconds)
        super().__init__(spark, folder, item_range, seconds, grace_seconds)
        self.seconds = seconds
        self.grace_seconds = grace_seconds

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        timestamped_df = super().prepare(stream_df).filter("sent_at IS NOT NULL")
        return timestamped_df.select(
            *get_batch_id_columns(stream_df), "sent_at", "item"
        )

    def condense(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.groupBy("batch_id").agg(expr("max(sent_at) AS latest"))

    def absorb_batches(
        self, aggregates: MaterializedTable, batch_df: DataFrame
    ) -> Output:
        window = "ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        times_df = outer_join_all(["batch_id"], self.carried(), aggregates.frame)
        stream_times = materialize(
            times_df.withColumn(
                "clock", expr(f"greatest(clock, max(latest) OVER ({window}))")
            ),
            "clocks",
            now="max(unix_micros(clock))",
        )
        close_time = expr(
            f"window_start + INTERVAL {self.seconds + self.grace_seconds} SECONDS"
        )
        # Late rows are counted under a null item.
        incoming_df = (
            lookup_join(
                batch_df, stream_times.select("batch_id", "clock"), ["batch_id"]
            )
            .withColumn("window_start", _window_start("sent_at", self.seconds))
            .withColumn(
                "item", when(close_time <= col("clock"), None).otherwise(col("item"))
            )
            .selectExpr("window_start", "item", "1L AS freq")
        )
        counts_df = sum_by_key(
            ["window_start", "item"], self.previous("open"), incoming_df
        )
        counts_df = materialize(counts_df, "windows").frame
        is_closed = (unix_micros(close_time) <= stream_times.metrics["now"]).eqNullSafe(
            True
        )
        return {
            "clock": stream_times.frame.withColumn(
                "latest", greatest("latest", "clock")
            ),
            "open": counts_df.filter(~is_closed),
            "closed": _compute_window_moments(counts_df.filter(is_closed)),
        }

    def result(self) -> DataFrame:
        """Return ``(window_start, late_items, f1, distinct_items, f2_norm)`` for each window."""
        open_moments_df = _compute_window_moments(self.previous("open"))
        moments_df = sum_by_key(["window_start"], self.read("closed"), open_moments_df)
        return moments_df.withColumn("f2_norm", divide_by_square("f2", "f1")).drop("f2")


def _compute_window_moments(counts_df: DataFrame) -> DataFrame:
    on_time_freq = "if(item IS NULL, 0, freq)"
    return counts_df.groupBy("window_start").agg(
        expr(f"sum(freq - {on_time_freq}) AS late_items"),
        expr(f"sum({on_time_freq}) AS f1"),
        expr("count(item) AS distinct_items"),
        sum_of_squares(on_time_freq).alias("f2"),
    )


def _window_start(
    time_col: str, seconds: int, slide_seconds: int | None = None
) -> Column:
    return F.window(
        time_col, f"{seconds} seconds", f"{slide_seconds or seconds} seconds"
    ).start
