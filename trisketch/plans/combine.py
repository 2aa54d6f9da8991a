"""Combine metrics from several DataFrames into one row per key, with one aggregation and no join."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from trisketch.sources.tables import create_single_row_df


def stack(*frames: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda acc, frame: acc.unionByName(frame, allowMissingColumns=True), frames
    )


def sum_by_key(keys: Sequence[str], *frames: DataFrame) -> DataFrame:
    """Sum each non-key column by key across all DataFrames, defaulting to 0.

    Pass a DataFrame with only the key columns to ensure that those keys appear in the result.
    """
    return _union_and_aggregate(keys, frames, "coalesce(sum({0}), 0) AS {0}")


def outer_join_all(keys: Sequence[str], *frames: DataFrame) -> DataFrame:
    """Return the full outer join of DataFrames with unique keys and disjoint non-key columns."""
    return _union_and_aggregate(keys, frames, "max({0}) AS {0}")


def distinct_keys(frame: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct keys. With no key columns, return one row even if the input is empty."""
    return (
        frame.select(*keys).distinct()
        if keys
        else create_single_row_df(frame.sparkSession)
    )


def _union_and_aggregate(
    keys: Sequence[str], frames: Sequence[DataFrame], agg_template: str
) -> DataFrame:
    unioned = stack(*frames)
    agg_exprs = (
        expr(agg_template.format(name)) for name in unioned.columns if name not in keys
    )
    return unioned.groupBy(*keys).agg(*agg_exprs)
