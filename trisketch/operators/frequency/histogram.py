"""Exact histograms and derived statistics.

All statistics start from a count per item, which Spark partially aggregates before the shuffle, so
even a hot key with a third of all rows causes no skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from trisketch.arguments import ItemRange, require_positive
from trisketch.functions.numeric import divide_by_square, sum_of_squares
from trisketch.plans.combine import stack
from trisketch.plans.ranking import top_rows


def filter_range(items: DataFrame, item_range: ItemRange) -> DataFrame:
    """Return the rows whose item is in the range. Supports streaming DataFrames."""
    return items.filter(item_range.holds())


def item_frequencies(items: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return ``(*keys, item, freq)`` for non-null items. Supports streaming DataFrames."""
    non_null_items = items.filter("item IS NOT NULL")
    return non_null_items.groupBy(*keys, "item").agg(expr("count(*) AS freq"))


def item_totals(items: DataFrame, item_range: ItemRange) -> DataFrame:
    """Return one ``(total_items, f1, distinct_items, largest_item)`` row.

    ``total_items`` counts all rows; the other columns cover only in-range items.
    """
    # Group out-of-range rows under a null item so that they are counted in the same pass.
    counts = items.groupBy(item_range.or_null()).count()
    return counts.selectExpr(
        "coalesce(sum(count), 0) AS total_items",
        "coalesce(sum(count) FILTER (WHERE item IS NOT NULL), 0) AS f1",
        "count(item) AS distinct_items",
        "max(item) AS largest_item",
    )


def distinct_items(freqs: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return the exact distinct count as ``(*keys, distinct_items)``."""
    return freqs.groupBy(*keys).agg(expr("count(item) AS distinct_items"))


def largest_item(items: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return ``(*keys, largest_item)`` for raw items or a histogram; null if there are no items."""
    return items.groupBy(*keys).agg(expr("max(item) AS largest_item"))


def moments(freqs: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return ``(*keys, f1, distinct_items, f2)``: frequency sum, count and sum of squares."""
    return freqs.groupBy(*keys).agg(
        expr("coalesce(sum(freq), 0) AS f1"),
        expr("count_if(freq > 0) AS distinct_items"),
        sum_of_squares("freq").alias("f2"),
    )


def second_moment(
    items: DataFrame, item_range: ItemRange, keys: Sequence[str] = ()
) -> DataFrame:
    """Return ``(*keys, f1, f2, f2_norm)`` for in-range items, including streams that have none.

    ``f2_norm = f2 / f1^2`` is the probability that two random occurrences are the same item.
    """
    masked_items = items.select(*keys, item_range.or_null())
    freqs = masked_items.groupBy(*keys, "item").agg(expr("count(item) AS freq"))
    return moments(freqs, keys).select(
        *keys, "f1", "f2", divide_by_square("f2", "f1").alias("f2_norm")
    )


def top_k(freqs: DataFrame, k: int | str, keys: Sequence[str] = ()) -> DataFrame:
    """Return the ``k`` most frequent items per stream with ``rank``; larger items win ties."""
    if not isinstance(k, str):
        require_positive(k=k)
    return top_rows(freqs, k, ["freq", "item"], keys)


def top_k_shares(freqs: DataFrame, k: int, keys: Sequence[str]) -> DataFrame:
    """Return ``(*keys, rank, item, freq, share)``: top items and their share of the stream."""
    totals = freqs.groupBy(*keys).agg(expr("sum(freq) AS total"))
    share_sql = f"freq / max(total) OVER (PARTITION BY {', '.join(keys)}) AS share"
    with_total = stack(top_k(freqs, k, keys), totals)
    return with_total.selectExpr(*keys, "rank", "item", "freq", share_sql).filter(
        "rank IS NOT NULL"
    )


def frequency_spectrum(freqs: DataFrame) -> DataFrame:
    """Return ``n_items`` per frequency, with the item count and row share at or above it."""
    # N rows have fewer than sqrt(2N) distinct frequencies, so an unpartitioned window is safe.
    desc_window = "OVER (ORDER BY freq DESC)"
    return _spectrum(freqs).selectExpr(
        "*",
        f"sum(n_items) {desc_window} AS items_at_least",
        f"sum(freq * n_items) {desc_window} / sum(freq * n_items) OVER () AS share_at_least",
    )


def zipf_fit(freqs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fit ``freq = scale * rank^-exponent`` by least squares per stream with at least two items.

    Items are never sorted: the spectrum gives the consecutive ranks for each frequency. A range of
    n ranks is split into about ``sqrt(n)`` chunks and repartitioned before it is exploded.
    """
    last_rank_sql = (
        f"sum(n_items) OVER (PARTITION BY {', '.join(keys)} ORDER BY freq DESC) AS last"
    )
    ranks = (
        _spectrum(freqs, keys)
        .selectExpr("*", last_rank_sql, "ceil(sqrt(n_items)) AS piece")
        .selectExpr("*", "explode(sequence(last - n_items + 1, last, piece)) AS first")
        .repartition(freqs.sparkSession.sparkContext.defaultParallelism, *keys, "first")
        .selectExpr(
            *keys,
            "freq",
            "explode(sequence(first, least(first + piece - 1, last))) AS rank",
        )
    )
    is_uniform = "min(freq) = max(freq)"
    regr_args = "ln(freq), ln(rank)"
    fits = ranks.groupBy(*keys).agg(
        expr("count(*) AS distinct_items"),
        expr(f"if({is_uniform}, 0D, -regr_slope({regr_args})) AS exponent"),
        expr(
            f"if({is_uniform}, double(max(freq)), exp(regr_intercept({regr_args}))) AS scale"
        ),
        expr(f"if({is_uniform}, NULL, regr_r2({regr_args})) AS r2"),
    )
    return fits.filter("distinct_items >= 2")


def _spectrum(freqs: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    return freqs.groupBy(*keys, "freq").agg(expr("count(*) AS n_items"))
