"""Find each suffix's longest match with an earlier suffix using nested LCP intervals.

The match length (longest previous factor) is the depth of the deepest enclosing interval that
contains an earlier suffix. The best match is therefore the nearest earlier suffix to the left or
right in the suffix array (Crochemore and Ilie, 2008).

An outermost interval may contain a large fraction of all suffixes, so it is searched in blocks that
grow with each iteration. A suffix is resolved once no longer match can exist outside its block, and
its match represents it in later iterations. At most two suffixes per depth remain unresolved in a
block, so block size is bounded by the longest sequence rather than the number of duplicates.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    greatest,
    max_by,
    row_number,
    when,
)

from trisketch.llm.prefix_sums import with_prefix_sum
from trisketch.plans.combine import stack
from trisketch.plans.joins import HotKeys, lookup_join
from trisketch.plans.scratch import materialize

_BLOCK_KEY = ["interval", "size", "block"]


def longest_earlier_matches(
    suffixes_df: DataFrame, min_length: int, fan_in: int = 32
) -> DataFrame:
    """Return ``(origin, matched, source)`` for suffix array rows ``(place, lcp, origin)``.

    Origins must be unique, and smaller origins are earlier. ``matched`` is the longest common
    prefix length with any earlier suffix, and ``source`` is the origin of one such suffix. Matches
    shorter than ``min_length`` are omitted.
    """
    if fan_in < 2:
        raise ValueError(f"fan_in must be 2 or more, not {fan_in}")
    pending_df = _assign_outermost_intervals(suffixes_df, min_length)
    width = fan_in
    resolved_dfs = []
    while True:
        matches = materialize(
            _match_in_blocks(pending_df, width), "matches", open="count_if(open)"
        )
        resolved_dfs.append(matches.frame.filter("NOT open AND best IS NOT NULL"))
        if not matches.metrics["open"]:
            return stack(*resolved_dfs).select("origin", "best.*")
        pending_df = _filter_unresolved_suffixes(
            matches.frame.filter(f"size > {width}")
        )
        width = width * fan_in


def _assign_outermost_intervals(suffixes_df: DataFrame, min_length: int) -> DataFrame:
    """Return ``(interval, size, place, lcp, origin)``, with ``place`` relative to the interval start."""
    start_flag = (col("lcp") < min_length).cast("long")
    members_df = with_prefix_sum(suffixes_df, ["place"], start_flag, "opened")
    members_df = members_df.withColumn("interval", col("opened") + start_flag)
    bounds_df = members_df.groupBy("interval").agg(
        F.min("place").alias("start"), count("*").alias("size")
    )
    intervals = materialize(bounds_df.filter("size > 1"), "intervals")
    hot_keys = HotKeys(intervals.frame, ["interval"], "size")
    return lookup_join(
        members_df, intervals, ["interval"], hot_keys, "inner"
    ).selectExpr("interval", "size", "place - start AS place", "lcp", "origin")


def _match_in_blocks(suffixes_df: DataFrame, width: int) -> DataFrame:
    """Add each suffix's ``block``, its ``best`` match in that block, and an ``open`` (unresolved) flag."""

    def lcp_sql(low: str, high: str) -> str:
        return f"array_min(slice(lcps, {low} + 2, {high} - ({low})))"

    def match_sql(index: str, length: str) -> str:
        match_struct = f"struct({length} AS matched, members[{index}].origin AS source)"
        return f"if({index} IS NULL, NULL, {match_struct})"

    origin_rank = row_number().over(Window.partitionBy(*_BLOCK_KEY).orderBy("origin"))
    left_index = "array_max(transform(slice(ages, 1, i), (age, j) -> if(age < own.age, j, NULL)))"
    right_mask = "transform(slice(ages, i + 2, size(ages)), age -> age < own.age)"
    candidates = match_sql("below", lcp_sql("below", "i")), match_sql(
        "above", lcp_sql("i", "above")
    )
    boundary_lcp = f"greatest({lcp_sql('-1', 'i')}, {lcp_sql('i', 'size(ages) - 1')})"
    # Keep each block's last suffix unresolved because the next block's first LCP is relative to it.
    is_unresolved = f"size > {width} AND (i + 1 = size(ages) OR coalesce(best.matched, 0) < {boundary_lcp})"
    return (
        suffixes_df.withColumn("block", expr(f"place DIV {width}"))
        .withColumn("age", origin_rank)
        .groupBy(_BLOCK_KEY)
        .agg(
            expr("sort_array(collect_list(struct(place, lcp, age, origin))) AS members")
        )
        .selectExpr("*", "members.age AS ages", "members.lcp AS lcps")
        .selectExpr("*", "posexplode(members) AS (i, own)")
        .withColumn("below", expr(left_index))
        .withColumn(
            "above", expr(f"i + nullif(int(array_position({right_mask}, true)), 0)")
        )
        .withColumn("best", greatest(*map(expr, candidates)))
        .selectExpr(
            *_BLOCK_KEY,
            "own.place",
            "own.lcp",
            "own.origin",
            "best",
            f"{is_unresolved} AS open",
        )
    )


def _filter_unresolved_suffixes(matches_df: DataFrame) -> DataFrame:
    """Return the unresolved suffixes, each with its LCP to the previous unresolved suffix."""
    reverse_window = Window.partitionBy(*_BLOCK_KEY).orderBy(desc("place"))
    next_unresolved = F.min(when(col("open"), col("place"))).over(reverse_window)
    return (
        matches_df.withColumn("place", next_unresolved)
        .groupBy(*_BLOCK_KEY, "place")
        .agg(F.min("lcp").alias("lcp"), max_by("origin", "open").alias("origin"))
    )
