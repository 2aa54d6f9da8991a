"""Process a table of frequency requests against a stored log or live streams.

A request is ``(request_id, depth, width, range_left, range_right, top_k, port)``. Requests with
missing or invalid arguments trigger no computation, and requests with identical arguments are
deduplicated into one *task*.
"""

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, expr

from trisketch.functions.sketching import SketchShape
from trisketch.jobs.frequencies import STREAM_LENGTH
from trisketch.operators.frequency.accuracy import histogram_report, top_k_estimates
from trisketch.operators.frequency.histogram import item_frequencies
from trisketch.operators.frequency.sketch import sketch_from_frequencies
from trisketch.plans.combine import sum_by_key, stack
from trisketch.plans.joins import Sized, lookup_join, prefilter_by_keys
from trisketch.plans.scratch import MaterializedTable, materialize, scratch_scope
from trisketch.sources.tables import write_table
from trisketch.streaming.job import OrderedJob, Output
from trisketch.streaming.sink import TableLayout
from trisketch.streaming.state import compute_running_totals

# A report lists its top items only if ``top_k`` does not exceed this limit.
MAX_ITEM_LINES = 20

_ARGUMENT_COLUMNS = ["depth", "width", "range_left", "range_right", "top_k", "port"]
_VALID_REQUEST_SQL = (
    "coalesce(port IS NOT NULL AND depth >= 1 AND width >= 1 AND top_k >= 1 "
    "AND top_k <= cast(range_right AS DECIMAL(20,0)) - range_left + 1, false)"
)
_TASK_COLUMNS = ["task", "depth", "width", "top_k"]
_IN_RANGE_SQL = "item >= range_left AND item <= range_right"
_SKETCH_SHAPE = SketchShape("depth", "width")


@scratch_scope()
def sketch_requests_job(
    requests: DataFrame, arrivals: DataFrame, report_path: str
) -> DataFrame:
    """Write one report row per request from the ``(port, item)`` log, with a ``valid`` flag."""
    tasks = _tasks(requests)
    filtered_df = prefilter_by_keys(arrivals, tasks, ["port"])
    freqs_df = _build_histograms(item_frequencies(filtered_df, ["port"]), tasks)
    lengths_df = filtered_df.groupBy("port").agg(expr("count(*) AS total_items"))
    metrics_df = _compute_task_metrics(
        tasks,
        lengths_df,
        freqs_df,
        sketch_from_frequencies(freqs_df, _SKETCH_SHAPE, _TASK_COLUMNS),
    )
    results_df = requests.withColumn("valid", expr(_VALID_REQUEST_SQL)).join(
        metrics_df, _ARGUMENT_COLUMNS, "left"
    )
    report_df = results_df.select(
        "request_id", "valid", *metrics_df.drop("task", *_ARGUMENT_COLUMNS).columns
    )
    return write_table(report_df, report_path)


class StreamRequestsJob(OrderedJob):
    """Serves all requests from one stream ``(port, batch_id, item)``.

    A port accepts a batch whole while its lower batches hold fewer than ``threshold`` rows. The job
    is finished once a batch has come that no requested port has room for. Items are counted once
    per port; each request's histogram and sketch follow from that, and so cover the same batches.
    """

    TABLES = {
        "lengths": TableLayout(
            "batch_id BIGINT, port BIGINT, n BIGINT, total_items BIGINT"
        ),
        "histograms": TableLayout("port BIGINT, item BIGINT, freq BIGINT"),
    }
    CARRIED = "lengths"

    def __init__(
        self, requests: DataFrame, state_dir: str, threshold: int = STREAM_LENGTH
    ) -> None:
        self._requests = requests
        self._tasks = _tasks(requests)
        self.threshold = threshold
        self._has_room = f"total_items - n < {threshold}"
        super().__init__(
            requests.sparkSession, state_dir, threshold, self._tasks.metrics["mark"]
        )

    @property
    def finished(self) -> bool:
        if min_count_row := self.last_row:
            return min_count_row.total_items - min_count_row.n >= self.threshold
        return not self._tasks.rows

    @property
    def last_row(self) -> Row | None:
        """The latest state row for the port that had the fewest rows before the last batch."""
        return self.top_row(self.CARRIED, "batch_id", "n - total_items")

    @property
    def rows_at_once(self) -> int:
        return min(
            self.threshold * max(self._tasks.metrics["ports"], 1), super().rows_at_once
        )

    def condense(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.groupBy("batch_id", "port").agg(expr("count(*) AS n"))

    def absorb_batches(
        self, batch_counts: MaterializedTable, batch_df: DataFrame
    ) -> Output:
        # Add a row for every port to the last batch, so that all running totals carry forward.
        latest_batch_id = (
            batch_counts.frame.selectExpr("max(batch_id)").scalar().alias("batch_id")
        )
        ports_df = self._tasks.frame.select(latest_batch_id, "port").dropna()
        increments_df = stack(
            lookup_join(batch_counts.frame, self._tasks, ["port"], how="left_semi"),
            ports_df,
        )
        totals_df = compute_running_totals(
            increments_df, self.carried(), {"n": "total_items"}, ["port"]
        )
        lengths = materialize(totals_df, "lengths")
        accepted_batches = Sized(lengths.frame.filter(self._has_room), lengths.rows)
        accepted_df = lookup_join(
            batch_df, accepted_batches, ["port", "batch_id"], how="left_semi"
        )
        freqs_df = item_frequencies(accepted_df, ["port"])
        in_range = expr(_IN_RANGE_SQL)
        return {
            "lengths": lengths.frame,
            "histograms": lookup_join(
                freqs_df, self._tasks, ["port"], how="left_semi", where=in_range
            ),
        }

    def result(self) -> DataFrame:
        """Return each valid request with its ``histogram_report``, one row per listed top item.

        Each item adds ``(rank, item, freq, est_freq)``. A report with no listed items has a single
        row with rank 0.
        """
        freqs_df = _build_histograms(
            sum_by_key(["port", "item"], self.read("histograms")), self._tasks
        )
        sketches_df = materialize(
            sketch_from_frequencies(freqs_df, _SKETCH_SHAPE, _TASK_COLUMNS), "sketches"
        ).frame
        accepted_batches_df = self.read("lengths").filter(self._has_room)
        lengths_df = accepted_batches_df.groupBy("port").agg(
            expr("max(total_items) AS total_items")
        )
        eligible_freqs_df = freqs_df.filter(col("top_k") <= MAX_ITEM_LINES)
        top_items_df = top_k_estimates(
            eligible_freqs_df, sketches_df, _SKETCH_SHAPE, MAX_ITEM_LINES, _TASK_COLUMNS
        )
        reports_df = _compute_task_metrics(
            self._tasks, lengths_df, freqs_df, sketches_df
        )
        reports_df = reports_df.join(
            top_items_df.filter("rank <= top_k"), _TASK_COLUMNS, "left"
        ).fillna(0, "rank")
        results_df = self._requests.select("request_id", *_ARGUMENT_COLUMNS).join(
            reports_df, _ARGUMENT_COLUMNS
        )
        return results_df.select(
            "request_id", *results_df.drop("request_id", "task").columns
        )

    def write_reports(self, path: str) -> DataFrame:
        """Write the ``result`` as a new table."""
        return write_table(self.result(), path)


def _tasks(requests: DataFrame) -> MaterializedTable:
    tasks_df = (
        requests.filter(_VALID_REQUEST_SQL)
        .groupBy(_ARGUMENT_COLUMNS)
        .agg(expr("min(request_id) AS task"))
    )
    checksum_sql = f"bit_xor(xxhash64({', '.join(tasks_df.columns)}))"
    return materialize(
        tasks_df, "tasks", ports="size(collect_set(port))", mark=checksum_sql
    )


def _build_histograms(port_freqs_df: DataFrame, tasks: Sized) -> DataFrame:
    in_range_df = lookup_join(
        port_freqs_df, tasks, ["port"], how="inner", where=expr(_IN_RANGE_SQL)
    )
    return materialize(
        in_range_df.select(*_TASK_COLUMNS, "item", "freq"), "histograms"
    ).frame


def _compute_task_metrics(
    tasks: Sized, lengths_df: DataFrame, freqs_df: DataFrame, sketches_df: DataFrame
) -> DataFrame:
    totals_df = tasks.frame.join(lengths_df, "port", "left").select(
        *_TASK_COLUMNS, "total_items"
    )
    metrics_df = histogram_report(
        totals_df, freqs_df, sketches_df, _SKETCH_SHAPE, "top_k", _TASK_COLUMNS
    )
    return tasks.frame.join(metrics_df, _TASK_COLUMNS)
