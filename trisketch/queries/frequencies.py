"""Queries for exact statistics and compact summaries of the stored item streams."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from trisketch.operators.frequency import histogram, ranges, summaries
from trisketch.plans.scratch import scratch_path
from trisketch.queries import inputs, sql
from trisketch.queries.inputs import ITEM_RANGE
from trisketch.sources.tables import read_table, write_table


def filter_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the arrivals whose item is within ``ITEM_RANGE``."""
    return inputs.in_range_items(spark, data_dir)


FILTER_RANGE_SQL = f"SELECT * FROM item_arrivals WHERE {sql.IN_RANGE}"


def item_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact frequency of every item."""
    return histogram.item_frequencies(inputs.read_arrivals(spark, data_dir))


ITEM_FREQUENCIES_SQL = """
SELECT item, count(*) AS freq FROM item_arrivals WHERE item IS NOT NULL GROUP BY item"""


def item_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total item count, plus the count, distinct count and maximum of in-range items."""
    return histogram.item_totals(inputs.read_arrivals(spark, data_dir), ITEM_RANGE)


ITEM_TOTALS_SQL = f"""
WITH {sql.IN_RANGE_ITEMS}
SELECT (SELECT count(*) FROM item_arrivals) AS total_items, count(*) AS f1,
    count(DISTINCT item) AS distinct_items, max(item) AS largest_item
FROM kept"""


def distinct_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact number of distinct in-range items per port."""
    return histogram.distinct_items(
        inputs.in_range_frequencies(spark, data_dir, "port"), ["port"]
    )


DISTINCT_ITEMS_SQL = f"""
WITH {sql.IN_RANGE_ITEMS} SELECT port, count(DISTINCT item) AS distinct_items FROM kept GROUP BY port"""


def largest_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the largest in-range item per port."""
    return histogram.largest_item(inputs.in_range_items(spark, data_dir), ["port"])


LARGEST_ITEM_SQL = f"WITH {sql.IN_RANGE_ITEMS} SELECT port, max(item) AS largest_item FROM kept GROUP BY port"


def second_moment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact second frequency moment (F2) per port as a measure of skew."""
    return histogram.second_moment(
        inputs.read_arrivals(spark, data_dir), ITEM_RANGE, ["port"]
    )


SECOND_MOMENT_SQL = f"""
WITH {sql.IN_RANGE_ITEMS}, {sql.build_frequency_ctes("port")}
SELECT port, coalesce(f1, 0) AS f1, coalesce(f2, 0)::DECIMAL(38, 0) AS f2,
    m.f2 / m.f1 ** 2 AS f2_norm
FROM (SELECT DISTINCT port FROM item_arrivals) LEFT JOIN moments m ON g = port"""


def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent in-range items."""
    return histogram.top_k(inputs.in_range_frequencies(spark, data_dir), 100)


TOP_K_SQL = f"""
WITH {sql.IN_RANGE_ITEMS}, {sql.build_frequency_ctes()} SELECT rank, item, freq FROM freqs WHERE rank <= 100"""


def top_k_by_port(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most frequent in-range items per port, with their relative frequencies."""
    return histogram.top_k_shares(
        inputs.in_range_frequencies(spark, data_dir, "port"), 10, ["port"]
    )


TOP_K_BY_PORT_SQL = f"""
WITH {sql.IN_RANGE_ITEMS}, {sql.build_frequency_ctes("port")}
SELECT g AS port, rank, item, freq, freq / sum(freq) OVER (PARTITION BY g) AS share
FROM freqs QUALIFY rank <= 10"""


def frequency_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the items at each frequency, with the cumulative stream share at or above it."""
    return histogram.frequency_spectrum(inputs.in_range_frequencies(spark, data_dir))


FREQUENCY_SPECTRUM_SQL = f"""
WITH {sql.IN_RANGE_ITEMS}, {sql.build_frequency_ctes()},
spectrum AS (SELECT freq, count(*) AS n_items FROM freqs GROUP BY freq)
SELECT x.freq, x.n_items, sum(y.n_items)::BIGINT AS items_at_least,
    sum(y.n_items * y.freq) / (SELECT count(*) FROM kept) AS share_at_least
FROM spectrum x JOIN spectrum y ON y.freq >= x.freq GROUP BY x.freq, x.n_items"""


def zipf_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a power law to each port's frequencies to help predict sketch accuracy."""
    return histogram.zipf_fit(
        inputs.in_range_frequencies(spark, data_dir, "port"), ["port"]
    )


ZIPF_FIT_SQL = f"""
WITH {sql.IN_RANGE_ITEMS}, {sql.build_frequency_ctes("port")}
SELECT g AS port, count(*) AS distinct_items,
    if(min(freq) = max(freq), 0, -regr_slope(ln(freq), ln(rank))) AS exponent,
    if(min(freq) = max(freq), min(freq), exp(regr_intercept(ln(freq), ln(rank)))) AS scale,
    if(min(freq) = max(freq), NULL, regr_r2(ln(freq), ln(rank))) AS r2
FROM freqs GROUP BY g HAVING count(*) >= 2"""


def range_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact statistics for each item range in the stored requests."""
    requests_df = read_table(spark, data_dir, "sketch_requests")
    return ranges.range_statistics(item_frequencies(spark, data_dir), requests_df)


RANGE_STATISTICS_SQL = f"""
SELECT range_left, range_right, coalesce(sum(freq), 0)::BIGINT AS f1, count(item) AS distinct_items,
    coalesce(sum(freq::HUGEINT * freq), 0)::DECIMAL(38, 0) AS f2,
    first(item ORDER BY freq DESC, item DESC) AS top_item
FROM (SELECT DISTINCT range_left, range_right FROM sketch_requests WHERE range_left <= range_right)
LEFT JOIN ({ITEM_FREQUENCIES_SQL}) ON item BETWEEN range_left AND range_right
GROUP BY range_left, range_right"""


def approx_distinct_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write per-port cardinality sketches and use them to estimate in-range distinct counts."""
    summaries_df = summaries.distinct_summaries(
        inputs.in_range_items(spark, data_dir), ["port"]
    )
    stored_df = write_table(summaries_df, scratch_path(spark, "distinct-summaries"))
    estimates_df = summaries.estimate_distinct_items(stored_df)
    return estimates_df.withColumnRenamed("own_distinct", "port_distinct")


def approx_item_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of the item values to help choose an item range."""
    return summaries.approx_item_quantiles(inputs.read_arrivals(spark, data_dir))


def heavy_item_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find aligned ranges that hold at least 0.5% of all items, excluding heavy subranges."""
    frequencies_df = histogram.item_frequencies(inputs.read_arrivals(spark, data_dir))
    return ranges.heavy_item_ranges(frequencies_df, share=Fraction(1, 200))
