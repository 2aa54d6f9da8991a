"""Queries that build, store, merge and use count sketches of in-range items."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from trisketch.operators.frequency import applications, sketch
from trisketch.plans.scratch import scratch_path
from trisketch.queries import inputs, sql
from trisketch.queries.inputs import INDEPENDENT_SHAPE, SHAPE, ITEM_RANGE
from trisketch.sources import sketch_store
from trisketch.sources.tables import read_table

_PERIODS = f"""batches AS (
    SELECT batch_id, row_number() OVER (ORDER BY batch_id) > count(*) OVER () // 2 AS late
    FROM (SELECT DISTINCT batch_id FROM item_arrivals)),
periods AS (
    SELECT item, count(*) FILTER (NOT late) AS early_freq, count(*) FILTER (late) AS late_freq
    FROM item_arrivals JOIN batches USING (batch_id) WHERE {sql.IN_RANGE} GROUP BY item)"""


def sketch_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bucket and sign of each distinct item in each sketch row."""
    items_df = (
        inputs.read_arrivals(spark, data_dir).select("item").filter("item IS NOT NULL")
    )
    return sketch.sketch_cells(items_df.distinct(), SHAPE)


SKETCH_CELLS_SQL = f"""
WITH items AS (SELECT DISTINCT item FROM item_arrivals WHERE item IS NOT NULL)
SELECT * FROM {sql.cells("items")}"""


def count_sketch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a count sketch of the items with 5 rows of 6000 buckets."""
    return sketch.count_sketch(inputs.in_range_items(spark, data_dir), SHAPE)


COUNT_SKETCH_SQL = f"""
WITH {sql.IN_RANGE_ITEMS}
SELECT row_id, bucket, sum(sign)::BIGINT AS counter FROM {sql.cells("kept")} GROUP BY ALL"""


def estimate_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the sketch, then estimate each probe item's frequency using only the saved copy."""
    path = scratch_path(spark, "sketch")
    sketch_store.write_sketches(count_sketch(spark, data_dir), SHAPE, path)
    sketch_df, shape = sketch_store.read_sketches(spark, path)
    return sketch.with_estimates(
        sketch_df, read_table(spark, data_dir, "item_probes"), shape
    )


ESTIMATE_FREQUENCIES_SQL = f"""
SELECT probe_id, item,
    median((coalesce(counter, 0) * sign)::DOUBLE) FILTER (item IS NOT NULL) AS est_freq
FROM {sql.cells("item_probes")} LEFT JOIN ({COUNT_SKETCH_SQL}) USING (row_id, bucket)
GROUP BY probe_id, item"""


def independent_sketch_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate probe item frequencies with independent hashing, so collisions tend to cancel out."""
    sketch_df = sketch.count_sketch(
        inputs.in_range_items(spark, data_dir), INDEPENDENT_SHAPE
    )
    probes_df = (
        read_table(spark, data_dir, "item_probes")
        .select("item")
        .filter("item IS NOT NULL")
    )
    return sketch.estimate_frequencies(
        sketch_df, probes_df.distinct(), INDEPENDENT_SHAPE
    )


def estimate_second_moment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each port's second moment from a sketch of depth 4."""
    items_df = inputs.in_range_items(spark, data_dir)
    return sketch.estimate_second_moment(items_df, replace(SHAPE, depth=4), ["port"])


ESTIMATE_SECOND_MOMENT_SQL = f"""
WITH {sql.IN_RANGE_ITEMS}, {sql.build_frequency_ctes("port", depth=4)}
SELECT g AS port, f1, f2_est, f2_est / f1 ** 2 AS f2_est_norm FROM moments"""


def independent_sketch_second_moment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each port's second moment to within a few percent, regardless of skew."""
    items_df = inputs.in_range_items(spark, data_dir)
    return sketch.estimate_second_moment(items_df, INDEPENDENT_SHAPE, ["port"])


def merge_stored_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a small sketch per port and batch, then merge by port without rereading the items."""
    shape = replace(SHAPE, width=600)
    path = scratch_path(spark, "sketches")
    sketches_df = sketch.count_sketch(
        inputs.in_range_items(spark, data_dir), shape, ["port", "batch_id"]
    )
    sketch_store.write_sketches(sketches_df, shape, path)
    merged_df = sketch_store.merge_stored_sketches(spark, [path], ["port"])
    return merged_df.withColumnRenamed("sketches", "batches")


MERGE_STORED_SKETCHES_SQL = f"""
WITH {sql.IN_RANGE_ITEMS}
SELECT port, row_id, bucket, sum(sign)::BIGINT AS counter, count(DISTINCT batch_id) AS batches
FROM {sql.cells("kept", width=600)} GROUP BY ALL"""


def sketch_join_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact and estimated size of the join on ``item`` for each pair of ports."""
    freqs_df = inputs.in_range_frequencies(spark, data_dir, "port")
    return applications.sketch_join_size(freqs_df, SHAPE, "port")


SKETCH_JOIN_SIZE_SQL = f"""
WITH {sql.IN_RANGE_ITEMS}, {sql.build_frequency_ctes("port")},
exact AS (
    SELECT x.g AS port_a, y.g AS port_b, sum(x.freq::HUGEINT * y.freq) AS matches
    FROM freqs x JOIN freqs y USING (item) GROUP BY ALL),
products AS (
    SELECT x.g AS port_a, y.g AS port_b, row_id, sum(x.counter::HUGEINT * y.counter) AS product
    FROM sketch x JOIN sketch y USING (row_id, bucket) GROUP BY ALL)
SELECT port_a, port_b, coalesce(max(matches), 0)::DECIMAL(38, 0) AS join_size,
    median(coalesce(product, 0)::DOUBLE) AS est_join_size
FROM (SELECT x.g AS port_a, y.g AS port_b, row_id
      FROM moments x, moments y, range(5) r(row_id) WHERE x.g < y.g)
LEFT JOIN exact USING (port_a, port_b) LEFT JOIN products USING (port_a, port_b, row_id)
GROUP BY port_a, port_b"""


def sketch_heavy_changers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 items by frequency change between early and late batches, with estimates."""
    period_freqs_df = applications.period_frequencies(
        inputs.read_arrivals(spark, data_dir), ITEM_RANGE
    )
    return applications.sketch_heavy_changers(period_freqs_df, SHAPE, k=50)


SKETCH_HEAVY_CHANGERS_SQL = f"""
WITH {_PERIODS},
readings AS (
    SELECT *, sign * (sum(sign * late_freq) OVER cell - sum(sign * early_freq) OVER cell) AS change
    FROM {sql.cells("periods")} WINDOW cell AS (PARTITION BY row_id, bucket))
SELECT (row_number() OVER (ORDER BY abs(late_freq - early_freq) DESC, item DESC))::INTEGER AS rank,
    item, early_freq, late_freq, median(change::DOUBLE) AS est_change
FROM readings GROUP BY item, early_freq, late_freq QUALIFY rank <= 50"""


def learned_heavy_item_sketch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare late-period estimates with and without exact counts for the top 100 early items."""
    period_freqs_df = applications.period_frequencies(
        inputs.read_arrivals(spark, data_dir), ITEM_RANGE
    )
    path = scratch_path(spark, "heavy-items")
    return applications.learned_heavy_item_sketch(
        period_freqs_df, SHAPE, k=100, heavy_path=path
    )


LEARNED_HEAVY_ITEM_SKETCH_SQL = f"""
WITH {_PERIODS},
marked AS (
    SELECT item, late_freq AS freq,
        early_freq > 0 AND row_number() OVER (ORDER BY early_freq DESC, item DESC) <= 100 AS heavy
    FROM periods),
readings AS (
    SELECT *, sum(freq) OVER cell AS plain, sum(if(heavy, 0, freq)) OVER cell AS light
    FROM {sql.cells("marked")} WINDOW cell AS (PARTITION BY row_id, bucket))
SELECT item, heavy, freq, median(plain::DOUBLE) AS plain_est,
    if(heavy, freq, median(light::DOUBLE)) AS learned_est
FROM readings WHERE freq > 0 GROUP BY item, heavy, freq"""


def degree_sketch_wedges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count wedges (two-edge paths) exactly and estimate them from a sketch of edge endpoints."""
    return applications.degree_sketch_wedges(inputs.edges(spark, data_dir), SHAPE)


DEGREE_SKETCH_WEDGES_SQL = f"""
WITH {sql.EDGES}, kept AS (SELECT unnest([src, dst]) AS item FROM edges), {sql.build_frequency_ctes()}
SELECT m AS edges, (coalesce(f2, 0) // 2 - m)::BIGINT AS wedges,
    coalesce(f2_est, 0) / 2 - m AS est_wedges
FROM (SELECT count(*) AS m FROM edges) LEFT JOIN moments ON true"""
