"""Approximate distinct counts and quantiles from small mergeable summaries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import (
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    posexplode,
)

from trisketch.plans.joins import salt_count


def distinct_summaries(
    items: DataFrame, keys: Sequence[str], log2_registers: int = 15
) -> DataFrame:
    """Build a HyperLogLog per stream as ``(*keys, summary)``; 0.6% standard error by default."""
    partial = _partial_summaries(items, keys, hll_sketch_agg("item", log2_registers))
    return partial.agg(hll_union_agg("summary").alias("summary"))


def estimate_distinct_items(summaries: DataFrame) -> DataFrame:
    """Replace ``summary`` with per-row ``own_distinct`` and overall ``all_distinct`` estimates."""
    all_distinct = summaries.selectExpr(
        "hll_sketch_estimate(hll_union_agg(summary))"
    ).scalar()
    return summaries.withColumns(
        {"own_distinct": hll_sketch_estimate("summary"), "all_distinct": all_distinct}
    ).drop("summary")


def approx_item_quantiles(items: DataFrame, accuracy: int = 16_384) -> DataFrame:
    """Return ``(percent, item)`` for percentiles 1 to 99; the default rank error is about 0.02%.

    KLL sketches preserve 64-bit precision, whereas ``percentile_approx`` converts values to
    doubles. The sketches are randomised, so results may vary between runs within the error bound.
    """
    probabilities = lit([percent / 100 for percent in range(1, 100)])
    return (
        _partial_summaries(items, (), kll_sketch_agg_bigint("item", accuracy))
        .agg(
            kll_merge_agg_bigint("summary", accuracy).alias("summary"),
            expr("count(*) AS n"),
        )
        .filter("n > 0")
        .select(posexplode(kll_sketch_get_quantile_bigint("summary", probabilities)))
        .selectExpr("pos + 1 AS percent", "col AS item")
    )


def _partial_summaries(
    items: DataFrame, keys: Sequence[str], summary_agg: Column
) -> GroupedData:
    """Build a bounded number of summaries per stream, so no task merges one per input split."""
    salt = expr(f"spark_partition_id() % {salt_count(items.sparkSession)} AS lane")
    salted_items = items.filter("item IS NOT NULL").select(*keys, "item", salt)
    return (
        salted_items.groupBy(*keys, "lane")
        .agg(summary_agg.alias("summary"))
        .groupBy(*keys)
    )
