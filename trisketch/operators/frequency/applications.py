"""Sketch applications: join size estimation, change detection and triangle counting cost."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from trisketch.arguments import ItemRange, require_positive
from trisketch.functions.numeric import sum_of_products
from trisketch.functions.sketching import SketchShape
from trisketch.operators.frequency.histogram import filter_range, moments, top_k
from trisketch.operators.frequency.sketch import (
    CELL_KEYS,
    count_sketch,
    estimate_frequencies,
    sketch_from_frequencies,
    sketch_second_moment,
    with_estimates,
)
from trisketch.operators.graph.edges import canonical_edges, degrees
from trisketch.plans.combine import outer_join_all
from trisketch.plans.joins import Sized
from trisketch.plans.ranking import top_rows
from trisketch.plans.scratch import materialize
from trisketch.sources.tables import write_table


def sketch_join_size(freqs: DataFrame, shape: SketchShape, key: str) -> DataFrame:
    """Compute the exact and estimated size of a join on ``item`` for each pair of streams.

    Returns ``(<key>_a, <key>_b, join_size, est_join_size)``. Streams are joined after aggregation,
    so an item or a cell contributes at most one row to each result row.
    """
    pair_keys = (f"{key}_a", f"{key}_b")

    def self_join(df: DataFrame, join_keys: list[str], value_col: str) -> DataFrame:
        a, b = (
            df.selectExpr(*join_keys, f"{key} AS {key}_{s}", f"{value_col} AS {s}")
            for s in "ab"
        )
        return a.join(b, join_keys).filter(f"{key}_a < {key}_b")

    freqs = materialize(freqs, "histogram").frame
    exact = (
        self_join(freqs, ["item"], "freq")
        .groupBy(*pair_keys)
        .agg(sum_of_products("a", "b").alias("n"))
    )
    sketches = materialize(
        sketch_from_frequencies(freqs, shape, [key]), "sketches"
    ).frame
    # Pad each sketch row with a zero cell so that streams with no common bucket still join.
    padding = sketches.selectExpr(
        key, "row_id", "-1 AS bucket", "0L AS counter"
    ).distinct()
    estimated = (
        self_join(sketches.union(padding), list(CELL_KEYS), "counter")
        .groupBy(*pair_keys, "row_id")
        .agg(expr("sum(double(a) * b) AS product"))
        .groupBy(*pair_keys)
        .agg(expr("median(product) AS est_join_size"))
    )
    return outer_join_all(pair_keys, exact, estimated).selectExpr(
        *pair_keys, "coalesce(n, 0) AS join_size", "est_join_size"
    )


def period_frequencies(items: DataFrame, item_range: ItemRange) -> DataFrame:
    """``(item, early_freq, late_freq)`` in range; the lower half of the batch ids is early."""
    batches = items.select("batch_id").distinct()
    batch_periods = batches.selectExpr(
        "batch_id",
        "row_number() OVER (ORDER BY batch_id) > count(*) OVER () DIV 2 AS late",
    )
    first_late_batch = batch_periods.filter("late").selectExpr("min(batch_id)").scalar()
    periods = (
        filter_range(items, item_range)
        .withColumn("late", col("batch_id") >= first_late_batch)
        .groupBy("item")
        .agg(
            expr("count_if(NOT late) AS early_freq"),
            expr("count_if(late) AS late_freq"),
        )
    )
    return materialize(periods, "periods").frame


def sketch_heavy_changers(periods: DataFrame, shape: SketchShape, k: int) -> DataFrame:
    """Return the top ``k`` items of ``period_frequencies`` by absolute change, with ``est_change``.

    Sketches are linear, so the sketch of the differences is the difference of the two sketches.
    """
    require_positive(k=k)
    sketch = count_sketch(periods, shape, weight="late_freq - early_freq")
    changes = periods.withColumn("change", expr("abs(late_freq - early_freq)"))
    top_items = top_rows(changes, k, ["change", "item"]).drop("change")
    return estimate_frequencies(sketch, top_items, shape).withColumnRenamed(
        "est_freq", "est_change"
    )


def learned_heavy_item_sketch(
    periods: DataFrame, shape: SketchShape, k: int, heavy_path: str
) -> DataFrame:
    """Compare plain and learned estimates for the late-period items of ``period_frequencies``.

    Returns ``(item, heavy, freq, plain_est, learned_est)``. The early-period top ``k`` are written
    to ``heavy_path``. These heavy hitters are counted exactly and excluded from the learned sketch,
    where they would dominate the estimate of every item that shares a bucket (Hsu et al., 2019).
    """
    early = periods.filter("early_freq > 0").selectExpr("item", "early_freq AS freq")
    heavy_hitters = Sized(write_table(top_k(early, k), heavy_path), k).select(
        "item", "rank"
    )
    late = (
        periods.filter("late_freq > 0")
        .join(heavy_hitters.join_side(), "item", "left")
        .selectExpr("item", "rank IS NOT NULL AS heavy", "late_freq AS freq")
    )
    baseline = with_estimates(
        sketch_from_frequencies(late, shape), late, shape, "plain_est"
    )
    estimates = with_estimates(
        sketch_from_frequencies(late.filter("NOT heavy"), shape), baseline, shape
    )
    return estimates.selectExpr(
        "item",
        "heavy",
        "freq",
        "plain_est",
        "if(heavy, double(freq), est_freq) AS learned_est",
    )


def degree_sketch_wedges(edges: DataFrame, shape: SketchShape) -> DataFrame:
    """Count and estimate wedges (two-edge paths) as one ``(edges, wedges, est_wedges)`` row.

    The edge endpoints form a stream in which a vertex's frequency is its degree, so the wedge
    count is ``(f2 - f1) / 2``.
    """
    freqs = degrees(canonical_edges(edges)).toDF("item", "freq")
    f2_est = sketch_second_moment(sketch_from_frequencies(freqs, shape))
    return outer_join_all((), moments(freqs), f2_est).selectExpr(
        "f1 DIV 2 AS edges",
        "(f2 - f1) DIV 2 AS wedges",
        "(coalesce(f2_est, 0) - f1) / 2 AS est_wedges",
    )
