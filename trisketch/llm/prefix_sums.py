"""Two-pass prefix sums over a whole table, with each task processing only its own partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    from_json,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from trisketch.plans.scratch import materialize


def partition_offsets(df: DataFrame, partition_col: str, weight: Column) -> Column:
    """Return the total weight of all preceding partitions. Collects one value per partition."""
    totals = dict(
        df.groupBy(partition_col).agg(coalesce(F.sum(weight), lit(0))).collect()
    )
    offsets = accumulate(
        (totals.get(part, 0) for part in range(max(totals, default=0))), initial=0
    )
    return from_json(lit(str(list(offsets))), "array<long>")[col(partition_col)]


def with_prefix_sum(
    df: DataFrame, order_by: Sequence[str], weight: Column, output_col: str
) -> DataFrame:
    """Add ``output_col``, the total weight of all preceding rows. The ordering must have no ties."""
    partitioned = df.repartitionByRange(*order_by).withColumn(
        "_range", spark_partition_id()
    )
    rows = materialize(partitioned, "ranges").frame
    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sum = (
        partition_offsets(rows, "_range", weight) + F.sum(weight).over(window) - weight
    )
    return rows.withColumn(output_col, prefix_sum).drop("_range")


def with_group_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    weight: Column,
    spread: bool,
) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``weight`` per group, and the group's ``total``.

    Rows that tie on ``order_by`` must be interchangeable, and null is treated as a regular key. With
    ``spread``, groups are range-partitioned to support groups too large for a single task.
    """
    if not spread:
        return df.withColumns(_group_sum_columns(keys, order_by, weight))
    partitioned = with_tie_breaker(df, [*keys, *order_by], "_range")
    partitioned = partitioned.repartitionByRange(*keys, *order_by, "_range")
    rows = materialize(
        partitioned.withColumn("_range", spark_partition_id()), "ranges"
    ).frame
    range_keys = [*keys, "_range"]
    # Only the first and last group in a range partition can span multiple partitions.
    spanning_groups = (
        rows.groupBy(*range_keys)
        .agg(F.sum(weight).alias("own"))
        .withColumns(_group_sum_columns(keys, ["_range"], col("own")))
        .filter("own < total")
        .select(
            struct(*range_keys).alias("_piece"),
            struct("before", "total").alias("_outer"),
        )
    )
    spanning_sums = materialize(spanning_groups, "crossing").join_side()
    local_sums = rows.withColumns(_group_sum_columns(range_keys, order_by, weight))
    sum_columns = {
        "before": expr("before + coalesce(_outer.before, 0)"),
        "total": coalesce("_outer.total", "total"),
    }
    joined = local_sums.join(
        spanning_sums, struct(*range_keys) == col("_piece"), "left"
    )
    return joined.withColumns(sum_columns).drop("_range", "_piece", "_outer")


def with_tie_breaker(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a unique id ``output_col`` that maps to the same ``order_by`` values on a task retry.

    Row order within a task is nondeterministic after a shuffle. If ids followed arrival order, rows
    could move to another range partition after an executor is lost and be dropped or counted twice.
    """
    return df.sortWithinPartitions(*order_by).withColumn(
        output_col, monotonically_increasing_id()
    )


def _group_sum_columns(
    keys: Sequence[str], order_by: Sequence[str], weight: Column
) -> dict[str, Column]:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    frame_start = Window.unboundedPreceding
    return {
        "before": F.sum(weight).over(window.rowsBetween(frame_start, 0)) - weight,
        "total": F.sum(weight).over(
            window.rowsBetween(frame_start, Window.unboundedFollowing)
        ),
    }
