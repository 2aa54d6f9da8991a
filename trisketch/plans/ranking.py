"""Top-k selection that never sorts a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc, col, desc, row_number, spark_partition_id

from trisketch.plans.scratch import materialize


def top_rows(
    frame: DataFrame,
    k: int | str,
    order_by: Sequence[str],
    keys: Sequence[str] = (),
    then_least: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``k`` rows per group by descending ``order_by``, with a ``rank`` column.

    Ties are broken by ``then_least`` ascending, which should make the order unique. ``k`` may be
    large, or the name of a column that is constant within each group.
    """
    sort_order = [*map(desc, order_by), *map(asc, then_least)]
    threshold = int(
        frame.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if not isinstance(k, int) or k > threshold:
        group_keys = [*keys, k] if isinstance(k, str) and k not in keys else keys
        return _top_by_ranges(frame, k, sort_order, group_keys)
    # For small k, Spark keeps only each partition's top rows before the shuffle.
    if not keys:
        frame = frame.orderBy(*sort_order).limit(k)
    return frame.select(_row_number(sort_order, keys).alias("rank"), "*").filter(
        f"rank <= {k}"
    )


def _top_by_ranges(
    frame: DataFrame, k: int | str, sort_order: Sequence[Column], keys: Sequence[str]
) -> DataFrame:
    """Range-partition the rows and rank only the ranges that overlap each group's top ``k``."""
    partitioned = frame.repartitionByRange(*keys, *sort_order)
    rows = materialize(
        partitioned.withColumn("_range", spark_partition_id()), "ranges"
    ).frame
    range_keys = [*keys, "_range"]
    offset_expr = f"sum(count) OVER ({_partition_by_clause(keys)} ORDER BY _range) - count AS _ahead"
    offsets = rows.groupBy(range_keys).count().selectExpr(*range_keys, offset_expr)
    top_ranges = materialize(offsets.filter(f"_ahead < {k}"), "leading")
    return (
        rows.join(top_ranges.join_side(), range_keys)
        .select(
            (col("_ahead") + _row_number(sort_order, range_keys)).alias("rank"),
            *frame.columns,
        )
        .filter(f"rank <= {k}")
        .withColumn(
            "rank", col("rank").cast(frame.selectExpr(str(k)).schema[0].dataType)
        )
    )


def _row_number(sort_order: Sequence[Column], partition_cols: Sequence[str]) -> Column:
    return row_number().over(Window.partitionBy(*partition_cols).orderBy(*sort_order))


def _partition_by_clause(partition_cols: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join(partition_cols)}" if partition_cols else ""
