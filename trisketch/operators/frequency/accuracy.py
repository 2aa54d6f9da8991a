"""Evaluate sketch estimates against exact values: reports, error metrics and sketch sizing."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, explode, expr, lit

from trisketch.arguments import ItemRange, require_positive
from trisketch.functions.numeric import divide_by_square, relative_error
from trisketch.functions.sketching import SketchShape
from trisketch.operators.frequency.histogram import (
    filter_range,
    item_frequencies,
    moments,
    top_k,
)
from trisketch.operators.frequency.sketch import (
    estimate_frequencies,
    sketch_cells,
    sketch_from_frequencies,
    sketch_second_moment,
    with_estimates,
)
from trisketch.plans.combine import outer_join_all, stack
from trisketch.plans.joins import Sized, lookup_join
from trisketch.plans.scratch import materialize
from trisketch.sources.tables import create_single_row_df


def validate_top_k(k: int, item_range: ItemRange) -> None:
    """Raise ``ValueError`` unless ``k`` is positive and does not exceed the range size."""
    require_positive(k=k)
    if k > item_range.size:
        raise ValueError(
            f"k is {k}, but the range holds only {item_range.size} different items"
        )


def top_k_estimates(
    freqs: DataFrame,
    sketch: DataFrame,
    shape: SketchShape,
    k: int | str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return the exact top ``k`` as ``(rank, item, freq)``, with ``est_freq`` from the sketch."""
    return estimate_frequencies(sketch, top_k(freqs, k, keys), shape, keys)


def histogram_report(
    totals: DataFrame,
    freqs: DataFrame,
    sketch: DataFrame,
    shape: SketchShape,
    k: int | str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Compare exact and estimated statistics for each ``(*keys, total_items)`` row of ``totals``.

    ``avg_rel_err`` is computed over the exact top ``k``. Both second moments are normalised by the
    exact ``f1^2``. All three ratios are null for an empty histogram.
    """
    f2_est = sketch_second_moment(sketch, keys)
    errors = _mean_relative_error(sketch, top_k(freqs, k, keys), shape, keys)
    return outer_join_all(keys, totals, moments(freqs, keys), f2_est, errors).select(
        *keys,
        *(
            expr(f"coalesce({c}, 0) AS {c}")
            for c in ("total_items", "f1", "distinct_items")
        ),
        "avg_rel_err",
        divide_by_square("f2", "f1").alias("f2_norm"),
        divide_by_square("f2_est", "f1").alias("f2_est_norm"),
    )


def frequency_report(
    items: DataFrame, shape: SketchShape, item_range: ItemRange, k: int
) -> DataFrame:
    """Return a one-row ``histogram_report`` of in-range items; ``total_items`` counts all rows."""
    validate_top_k(k, item_range)
    freqs = materialize(
        item_frequencies(filter_range(items, item_range)), "histogram"
    ).frame
    totals = items.selectExpr("count(*) AS total_items")
    return histogram_report(
        totals, freqs, sketch_from_frequencies(freqs, shape), shape, k
    )


def top_k_error(
    freqs: DataFrame, shape: SketchShape, k_values: Sequence[int]
) -> DataFrame:
    """Return ``(k, n_items, avg_rel_err, max_rel_err)`` over the exact top ``k``, per ``k``."""
    require_positive(k=min(k_values, default=0))
    k_col = explode(lit(sorted(set(k_values)))).alias("k")
    errors = (
        top_k_estimates(
            freqs, sketch_from_frequencies(freqs, shape), shape, max(k_values)
        )
        .select(k_col, "rank", relative_error("est_freq", "freq").alias("error"))
        .filter("rank <= k")
    )
    return (
        stack(create_single_row_df(freqs.sparkSession).select(k_col), errors)
        .groupBy("k")
        .agg(
            expr("count(error) AS n_items"),
            expr("avg(error) AS avg_rel_err"),
            expr("max(error) AS max_rel_err"),
        )
    )


def compare_sketches(
    freqs: DataFrame,
    shapes: Mapping[str, SketchShape],
    k: int,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return ``(*keys, sketch, avg_rel_err, f2_ratio)`` for each named shape and stream."""
    freqs = materialize(freqs, "histogram").frame
    top_items = top_k(freqs, k, keys)
    exact_moments = moments(freqs, keys)
    metrics = []
    for name, shape in shapes.items():
        sketch = sketch_from_frequencies(freqs, shape, keys)
        errors = _mean_relative_error(sketch, top_items, shape, keys)
        sketch_metrics = stack(
            exact_moments, sketch_second_moment(sketch, keys), errors
        )
        metrics.append(sketch_metrics.withColumn("sketch", lit(name)))
    return _combine_error_metrics([*keys, "sketch"], *metrics)


def sketch_error_by_frequency(freqs: DataFrame, shape: SketchShape) -> DataFrame:
    """Aggregate the estimation error of all items by power-of-two frequency band."""
    estimates = with_estimates(sketch_from_frequencies(freqs, shape), freqs, shape)
    return estimates.groupBy(
        expr("shiftleft(1L, length(bin(freq)) - 1) AS band_start")
    ).agg(
        expr("count(*) AS n_items"),
        expr("count_if(est_freq = freq) AS exact_items"),
        avg(relative_error("est_freq", "freq")).alias("avg_rel_err"),
        expr("max(abs(est_freq - freq)) AS max_abs_err"),
    )


def sketch_size_sweep(
    freqs: DataFrame,
    depths: Sequence[int],
    widths: Sequence[int],
    k: int,
    seed: int | None = None,
) -> DataFrame:
    """Return ``(depth, width, avg_rel_err, f2_ratio)`` for each combination of depth and width.

    A shallower sketch is the first rows of a deeper one, so only one sketch per width is built.
    """
    require_positive(depth=min(depths, default=0), width=min(widths, default=0))
    size_keys = ("depth", "width")
    depth_col = explode(lit(sorted(set(depths)))).alias("depth")
    width_col = explode(lit(sorted(set(widths)))).alias("width")

    def explode_sizes(df: DataFrame) -> DataFrame:
        return df.select("*", depth_col).select("*", width_col)

    freqs = materialize(freqs, "histogram").frame
    max_depth_shape = SketchShape(max(depths), "width", seed)
    sketches = (
        sketch_from_frequencies(
            freqs.select("*", width_col), max_depth_shape, ["width"]
        )
        .select("*", depth_col)
        .filter("row_id < depth")
    )
    top_items = explode_sizes(top_k(freqs, k))
    errors = _mean_relative_error(
        sketches, top_items, SketchShape(*size_keys, seed), size_keys
    )
    exact_moments = explode_sizes(moments(freqs))
    return _combine_error_metrics(
        size_keys, exact_moments, sketch_second_moment(sketches, size_keys), errors
    )


def smallest_sketch_width(
    freqs: DataFrame,
    min_shape: SketchShape,
    doublings: int,
    k: int,
    keys: Sequence[str],
    max_error_percent: int = 5,
) -> DataFrame:
    """Find, by doubling, the smallest width that keeps every top item within the error limit.

    Returns ``(*keys, width, avg_rel_err)``, with null values if even the widest modular sketch
    exceeds the limit. No sketch is built: items that collide at one width also collide at half of
    it, so one pass over the minimum-width collisions gives the number of doublings each persists.
    """
    if not min_shape.modular:
        raise ValueError("widths can be doubled in one pass only for modular sketches")
    freqs = materialize(freqs, "histogram").frame
    top_items = materialize(top_k(freqs, k, keys).drop("rank"), "top-items")
    max_shape = SketchShape(min_shape.depth, min_shape.width << doublings)
    slot = expr(f"bucket % {min_shape.width} AS slot")
    targets = Sized(
        sketch_cells(top_items.frame, max_shape).select("*", slot),
        top_items.rows * max_shape.depth,
    )
    collisions = lookup_join(
        sketch_cells(freqs, max_shape).select(*keys, "row_id", slot, "bucket", "freq"),
        targets.select(
            *keys, "row_id", "slot", "item", "freq AS own", "bucket AS target"
        ),
        [*keys, "row_id", "slot"],
        how="inner",
    )
    # Two buckets collide for as many doublings as their gap has trailing zero bits.
    gap_sql = f"((bucket - target) DIV {min_shape.width})"
    doublings_sql = (
        f"least(bit_count(~{gap_sql} & ({gap_sql} - 1)), {doublings}) AS survived"
    )
    item_keys = [*keys, "item", "own"]
    errors = (
        collisions.groupBy(*item_keys, "row_id", expr(doublings_sql))
        .agg(expr("sum(freq) AS freq"))
        .selectExpr("*", "explode(sequence(0, survived)) AS doubled")
        .groupBy(*item_keys, "doubled", "row_id")
        .agg(expr("sum(freq) AS counter"))
        .groupBy(*item_keys, "doubled")
        .agg(expr("median(counter) - own AS error"))
    )
    widths = errors.groupBy(
        *keys, expr(f"shiftleft({min_shape.width}, doubled) AS width")
    ).agg(
        expr(f"every(100 * error <= {max_error_percent} * own) AS suffices"),
        expr("avg(error / own) AS avg_rel_err"),
    )
    return widths.groupBy(*keys).agg(
        expr("min(width) FILTER (WHERE suffices) AS width"),
        expr("min_by(avg_rel_err, width) FILTER (WHERE suffices) AS avg_rel_err"),
    )


def _combine_error_metrics(keys: Sequence[str], *metrics: DataFrame) -> DataFrame:
    f2_ratio = "try_divide(f2_est, double(f2)) AS f2_ratio"
    return outer_join_all(keys, *metrics).selectExpr(*keys, "avg_rel_err", f2_ratio)


def _mean_relative_error(
    sketch: DataFrame, items: DataFrame, shape: SketchShape, keys: Sequence[str]
) -> DataFrame:
    # Pre-aggregate items the sketch cannot distinguish to avoid join skew on a narrow sketch.
    lookup_key = shape.residue().alias("item") if shape.modular else "item"
    probes = items.groupBy(*keys, lookup_key, "freq").count()
    total_error = F.sum(relative_error("est_freq", "freq") * col("count"))
    estimates = estimate_frequencies(sketch, probes, shape, keys)
    return estimates.groupBy(*keys).agg(
        (total_error / F.sum("count")).alias("avg_rel_err")
    )
