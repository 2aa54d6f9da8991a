"""The suffix array and the LCP array of many integer sequences, in built-in functions only.

Prefix doubling ranks each suffix by its first 1, 2, 4, ... symbols: the pair of its own rank and
the rank one span further on is sorted across the cluster to give the next rank. A sequence leaves
once the span covers it, so one long sequence does not prolong the work on all the others. The ranks
that a suffix has collected are its sort key, and they place its LCP between two powers of two.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    element_at,
    expr,
    lag,
    last,
    lead,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from trisketch.llm.prefix_sums import with_prefix_sum
from trisketch.plans.combine import stack
from trisketch.plans.joins import HotKeys, lookup_join
from trisketch.plans.scratch import materialize


def suffix_array(symbols: DataFrame) -> DataFrame:
    """``(sequence, position, place, lcp)`` for the rows ``(sequence, position, length, symbol)``.

    Positions run from 0 to ``length - 1``. ``place`` numbers all suffixes from 0 in sorted order,
    and ``lcp`` is the number of leading symbols shared with the suffix one place earlier.
    ``symbols`` is read several times, so it should be a stored table.
    """
    suffixes = with_prefix_sum(
        _rank_suffixes(symbols), ["ranks", "sequence"], lit(1), "place"
    )
    earlier = suffixes.select(
        (col("place") + 1).alias("place"), struct("*").alias("other")
    )
    neighbors = suffixes.join(earlier, "place", "left").selectExpr(
        "sequence",
        "position",
        "place",
        "other.sequence AS other_sequence",
        "other.position AS other_position",
        # Equal symbols ahead of both suffixes make the LCP one less than at the position before.
        "coalesce(previous = other.previous AND ranks[0] = other.ranks[0], false) AS inherited",
        "least(length - position, other.length - other.position) AS room",
        "size(filter(ranks, (rank, level) -> rank = get(other.ranks, level))) AS equal",
    )
    bounded = neighbors.selectExpr(
        "* EXCEPT (room, equal)",
        "least(room, shiftleft(1L, equal) DIV 2) AS at_least",
        "least(room, shiftleft(1L, equal) - 1) AS at_most",
    )
    neighbors = materialize(bounded, "neighbors").frame
    own = when(~col("inherited"), col("position") + coalesce("mismatch", "at_most"))
    along = Window.partitionBy("sequence").orderBy("position")
    reach = last(own, ignorenulls=True).over(
        along.rowsBetween(Window.unboundedPreceding, 0)
    )
    return neighbors.join(
        _find_first_mismatches(neighbors, symbols), "place", "left"
    ).select("sequence", "position", "place", (reach - col("position")).alias("lcp"))


def _rank_suffixes(symbols: DataFrame) -> DataFrame:
    """Each suffix with the symbol before it, and its ranks for the spans 1, 2, 4, ..."""
    along = Window.partitionBy("sequence").orderBy("position")
    kept = ["sequence", "position", "length"]
    longest = symbols.agg(F.max("length")).first()[0] or 0
    suffixes = symbols.select(
        *kept,
        lag("symbol").over(along).alias("previous"),
        array("symbol").alias("ranks")
    )
    span, finished = 1, []
    while span < longest:
        finished.append(suffixes.filter(col("length") <= span))
        own = element_at("ranks", -1)
        pairs = suffixes.filter(col("length") > span).withColumns(
            {"head": own, "tail": coalesce(lead(own, span).over(along), lit(-(2**63)))}
        )
        distinct = pairs.groupBy("head", "tail").count().orderBy("head", "tail")
        names = materialize(
            distinct.withColumn("rank", monotonically_increasing_id()), "names"
        )
        crowded = HotKeys(names.frame, ["head", "tail"], "count")
        named = lookup_join(
            pairs, names.select("head", "tail", "rank"), ["head", "tail"], crowded
        )
        ranks = array_append("ranks", col("rank")).alias("ranks")
        suffixes = materialize(named.select(*kept, "previous", ranks), "suffixes").frame
        names.discard()
        span *= 2
    return stack(*finished, suffixes)


def _find_first_mismatches(neighbors: DataFrame, symbols: DataFrame) -> DataFrame:
    """Where neighbours first differ between their bounds, for the LCPs that are not inherited.

    Such LCPs sum to O(n log n) over n symbols, which bounds the comparisons.
    """
    offsets = neighbors.filter("NOT inherited AND at_least < at_most").selectExpr(
        "*", "explode(sequence(at_least, at_most - 1)) AS offset"
    )
    compared = offsets.selectExpr(
        "place",
        "offset",
        "inline(array(named_struct('sequence', sequence, 'position', position + offset),"
        " named_struct('sequence', other_sequence, 'position', other_position + offset)))",
    )
    return (
        compared.join(symbols, ["sequence", "position"])
        .groupBy("place", "offset")
        .agg(expr("min(symbol) < max(symbol) AS differs"))
        .filter("differs")
        .groupBy("place")
        .agg(F.min("offset").alias("mismatch"))
    )
