"""Count sketches as sparse tables ``(*keys, row_id, bucket, counter)``; a missing cell is 0."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr

from trisketch.functions.numeric import divide_by_square, sum_of_squares
from trisketch.functions.sketching import SketchShape
from trisketch.plans.joins import Sized, lookup_join
from trisketch.plans.scratch import materialize

CELL_KEYS = ("row_id", "bucket")


def sketch_cells(items: DataFrame, shape: SketchShape) -> DataFrame:
    """Replicate each input row per sketch row, adding ``row_id``, ``bucket`` and ``sign``."""
    exploded = items.select("*", explode(shape.row_ids()).alias("row_id"))
    return exploded.select(
        "*", shape.bucket().alias("bucket"), shape.sign().alias("sign")
    )


def count_sketch(
    items: DataFrame, shape: SketchShape, keys: Sequence[str] = (), weight: str = "1L"
) -> DataFrame:
    """Build a sketch of non-null items, weighted by ``weight``. Supports streaming DataFrames."""
    return _cell_sums(items, shape, keys, weight).drop("weight")


def sketch_from_frequencies(
    freqs: DataFrame, shape: SketchShape, keys: Sequence[str] = ()
) -> DataFrame:
    """Build a sketch from a histogram; equivalent to sketching the raw occurrences."""
    return count_sketch(freqs, shape, keys, weight="freq")


def estimate_frequencies(
    sketch: DataFrame, probes: DataFrame, shape: SketchShape, keys: Sequence[str] = ()
) -> DataFrame:
    """Add ``est_freq``, the median of the item's signed counters, to distinct ``probes`` rows.

    Use ``with_estimates`` if ``probes`` is large or contains duplicates.
    """
    cells = sketch.select(*keys, *CELL_KEYS, "counter")
    if not keys:
        cells = Sized(cells, shape.depth * shape.width).join_side()
    return (
        sketch_cells(probes, shape)
        .join(cells, [*keys, *CELL_KEYS], "left")
        .groupBy(*probes.columns)
        .agg(expr("median(coalesce(counter, 0) * sign) AS est_freq"))
    )


def with_estimates(
    sketch: DataFrame,
    probes: DataFrame,
    shape: SketchShape,
    output_col: str = "est_freq",
) -> DataFrame:
    """Add the estimate from a single sketch to every row of ``probes``; null for a null item.

    A modular sketch has at most ``width`` distinct estimates. They are precomputed and broadcast
    to avoid shuffling the probes.
    """
    keyed_probes = probes.withColumn(
        "_answer", shape.residue() if shape.modular else col("item")
    )
    lookup_keys = Sized(
        probes.sparkSession.range(shape.width).toDF("item"), shape.width
    )
    if not (shape.modular and lookup_keys.small):
        lookup_keys = materialize(
            keyed_probes.selectExpr("_answer AS item").dropna().distinct(), "probes"
        )
    estimates = Sized(
        estimate_frequencies(sketch, lookup_keys.frame, shape), lookup_keys.rows
    )
    joined = lookup_join(
        keyed_probes,
        estimates.select("item AS _answer", f"est_freq AS {output_col}"),
        ["_answer"],
    )
    return joined.drop("_answer")


def sketch_second_moment(sketch: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return ``(*keys, f2_est)``: the median across sketch rows of the sum of squared counters."""
    row_sums = sketch.groupBy(*keys, "row_id").agg(
        sum_of_squares("counter").alias("squares")
    )
    return row_sums.groupBy(*keys).agg(expr("median(squares) AS f2_est"))


def estimate_second_moment(
    items: DataFrame, shape: SketchShape, keys: Sequence[str] = ()
) -> DataFrame:
    """Return ``(*keys, f1, f2_est, f2_est_norm)`` in one pass, without building a histogram.

    ``f1`` is exact.
    """
    return (
        _cell_sums(items, shape, keys, "1L")
        .groupBy(*keys, "row_id")
        .agg(expr("sum(weight) AS f1"), sum_of_squares("counter").alias("squares"))
        .groupBy(*keys)
        .agg(expr("coalesce(max(f1), 0) AS f1"), expr("median(squares) AS f2_est"))
        .withColumn("f2_est_norm", divide_by_square("f2_est", "f1"))
    )


def _cell_sums(
    items: DataFrame, shape: SketchShape, keys: Sequence[str], weight: str
) -> DataFrame:
    weighted = items.filter("item IS NOT NULL").selectExpr(
        *keys, "item", f"{weight} AS weight"
    )
    if shape.modular and not items.isStreaming:
        # Items with the same residue hash identically, so pre-aggregate them before the explode.
        residues = weighted.groupBy(*keys, shape.residue().alias("item"))
        weighted = residues.agg(expr("sum(weight) AS weight"))
    return (
        sketch_cells(weighted, shape)
        .groupBy(*keys, *CELL_KEYS)
        .agg(expr("sum(sign * weight) AS counter"), expr("sum(weight) AS weight"))
    )
