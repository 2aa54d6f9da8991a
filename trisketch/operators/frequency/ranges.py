"""Find heavy-hitter ranges and aggregate many overlapping ranges without a range join.

The 64-bit integers form a tree of aligned blocks with a fan-out of 256. A range is the disjoint
union of the blocks it fully covers whose parents it covers only partially, and each such parent
contains one of the range's endpoints. The histogram is therefore aggregated only for the children
of those parents, and each range combines at most a few thousand partial sums, regardless of how
many items or other ranges it covers.
"""

import math
from collections import Counter
from collections.abc import Iterator
from fractions import Fraction

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from trisketch.functions.numeric import sum_of_squares
from trisketch.plans.combine import stack
from trisketch.plans.joins import HotKeys, Sized, lookup_join, salted_join
from trisketch.plans.scratch import materialize

_RANGE_COLUMNS = ("range_left", "range_right")
_BITS_PER_LEVEL = 8
_BITS_PER_PASS = 16
_SHIFTS = tuple(range(0, 64, _BITS_PER_LEVEL))
_EXPLODE_LEVELS_SQL = f"explode(array{_SHIFTS}) AS shift"


def range_statistics(freqs: DataFrame, ranges: DataFrame) -> DataFrame:
    """``f1``, ``distinct_items``, ``f2`` and ``top_item`` for each ``(range_left, range_right)``.

    Ends are included. Incomplete and reversed ranges are left out, and repeated ones appear once.
    """
    valid_ranges = materialize(
        ranges.filter("range_left <= range_right").select(*_RANGE_COLUMNS).distinct(),
        "ranges",
    )
    parents = Sized(
        _partially_covered_parents(valid_ranges.frame),
        valid_ranges.rows * 2 * len(_SHIFTS),
    )
    item_blocks = freqs.selectExpr("item", "freq", _EXPLODE_LEVELS_SQL).selectExpr(
        "*",
        f"{_parent_block_sql('item')} AS parent",
        "shiftright(bigint(item), shift) AS block",
    )
    join_keys = ["shift", "parent"]
    in_range = expr(_block_in_range_sql("block", "shift"))
    if parents.small:
        blocks = _block_sums(
            lookup_join(
                item_blocks, parents.select(*join_keys), join_keys, how="left_semi"
            )
        )
        covered = lookup_join(blocks, parents, join_keys, how="inner", where=in_range)
    else:
        is_hot = HotKeys(parents.frame, join_keys).test(*join_keys)
        covered = salted_join(
            parents.frame,
            _block_sums(item_blocks),
            join_keys,
            hot_left=is_hot,
            where=in_range,
        )
    return (
        stack(valid_ranges.frame, covered)
        .groupBy(*_RANGE_COLUMNS)
        .agg(
            expr("coalesce(sum(f1), 0) AS f1"),
            expr("coalesce(sum(items), 0) AS distinct_items"),
            expr("coalesce(sum(f2), 0) AS f2"),
            expr("max(top).item AS top_item"),
        )
    )


def heavy_item_ranges(freqs: DataFrame, share: Fraction) -> DataFrame:
    """``(bits, range_left, range_right, own_rows, f1)``: the hierarchical heavy hitters.

    A block is ``2^bits`` aligned integers, with ``bits`` from 0 to 63. It is heavy if its
    ``own_rows``, those in no smaller heavy block, are at least ``share`` of all rows. Only blocks
    whose total ``f1`` reaches that share can be heavy, and each size has at most ``1 / share``.
    """
    histogram = materialize(freqs, "histogram", total="coalesce(sum(freq), 0)")
    min_rows = max(math.ceil(share * histogram.metrics["total"]), 1)
    descendant_rows, heavy_hitters = Counter(), []
    for bits, block, f1 in sorted(_find_heavy_blocks(histogram.frame, min_rows)):
        if (own_rows := f1 - descendant_rows[bits, block]) >= min_rows:
            heavy_hitters.append(
                (bits, block << bits, (block + 1 << bits) - 1, own_rows, f1)
            )
            descendant_rows.update(
                {(level, block >> level - bits): own_rows for level in range(bits, 64)}
            )
    schema = (
        "bits INT, range_left BIGINT, range_right BIGINT, own_rows BIGINT, f1 BIGINT"
    )
    return freqs.sparkSession.createDataFrame(heavy_hitters, schema)


def _find_heavy_blocks(freqs: DataFrame, min_rows: int) -> Iterator[Row]:
    """Yield ``(bits, block, f1)`` for blocks with at least ``min_rows`` rows.

    Each pass searches only within the blocks found by the previous pass.
    """
    is_candidate, high_bit = lit(True), 64
    for low_bit in range(64 - _BITS_PER_PASS, -1, -_BITS_PER_PASS):
        candidates = (
            freqs.filter(is_candidate)
            .groupBy(expr(f"shiftright(bigint(item), {low_bit}) AS part"))
            .agg(F.sum("freq").alias("freq"))
            .selectExpr("*", f"explode(sequence({low_bit}, {high_bit - 1})) AS bits")
            .groupBy("bits", expr(f"shiftright(part, bits - {low_bit}) AS block"))
            .agg(F.sum("freq").alias("f1"))
            .filter(col("f1") >= min_rows)
            .collect()
        )
        yield from candidates
        blocks = [row.block for row in candidates if row.bits == low_bit]
        is_candidate = expr(f"shiftright(bigint(item), {low_bit})").isin(blocks)
        high_bit = low_bit


def _partially_covered_parents(ranges: DataFrame) -> DataFrame:
    """Return the partially covered parents per range and level, always including the root."""
    endpoint_parents = f"array_distinct(array({_parent_block_sql('range_left')}, {_parent_block_sql('range_right')}))"
    return (
        ranges.selectExpr(*_RANGE_COLUMNS, _EXPLODE_LEVELS_SQL)
        .selectExpr("*", f"explode({endpoint_parents}) AS parent")
        .filter(
            f"shift = {_SHIFTS[-1]} OR NOT ({_block_in_range_sql('parent', f'shift + {_BITS_PER_LEVEL}')})"
        )
    )


def _block_sums(item_blocks: DataFrame) -> DataFrame:
    # Group by frequency first so the large aggregation has no structs and can use hash aggregation.
    block_keys = ("shift", "parent", "block")
    by_freq = item_blocks.groupBy(*block_keys, "freq").agg(
        expr("count(*) AS items"),
        sum_of_squares("freq").alias("f2"),
        expr("max(item) AS item"),
    )
    return by_freq.groupBy(*block_keys).agg(
        expr("sum(freq * items) AS f1"),
        expr("sum(items) AS items"),
        expr("sum(f2) AS f2"),
        expr("max(struct(freq, item)) AS top"),
    )


def _parent_block_sql(value: str) -> str:
    return f"if(shift = {_SHIFTS[-1]}, 0L, shiftright(bigint({value}), shift + {_BITS_PER_LEVEL}))"


def _block_in_range_sql(block: str, shift: str) -> str:
    start = f"shiftleft({block}, {shift})"
    return f"{start} >= range_left AND ({start} | (shiftleft(1L, {shift}) - 1)) <= range_right"
