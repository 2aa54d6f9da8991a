"""Queries that compare count sketch estimates with the exact frequencies of in-range items."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from trisketch.jobs import requests as jobs
from trisketch.operators.frequency import accuracy
from trisketch.operators.frequency.sketch import sketch_from_frequencies
from trisketch.plans.scratch import scratch_path
from trisketch.queries import inputs, sql
from trisketch.queries.inputs import INDEPENDENT_SHAPE, SHAPE, ITEM_RANGE
from trisketch.sources.tables import read_table


def frequency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact and estimated frequency statistics for the full arrival log."""
    return accuracy.frequency_report(
        inputs.read_arrivals(spark, data_dir), SHAPE, ITEM_RANGE, k=20
    )


FREQUENCY_REPORT_SQL = f"""
WITH {sql.IN_RANGE_ITEMS}, {sql.build_frequency_ctes()}
SELECT total_items, {sql.build_report_columns(20)}
FROM (SELECT count(*) AS total_items FROM item_arrivals) LEFT JOIN moments m ON true"""


def sketch_requests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each stored request and, if it is valid, build the frequency report for its port."""
    requests_df = read_table(spark, data_dir, "sketch_requests")
    report_path = scratch_path(spark, "report")
    return jobs.sketch_requests_job(
        requests_df, inputs.read_arrivals(spark, data_dir), report_path
    )


SKETCH_REQUESTS_JOB_SQL = f"""
WITH sound AS (
    FROM sketch_requests
    WHERE port IS NOT NULL AND depth >= 1 AND width >= 1
        AND top_k BETWEEN 1 AND range_right::HUGEINT - range_left + 1),
kept AS (FROM sound JOIN item_arrivals USING (port) WHERE item BETWEEN range_left AND range_right),
{sql.build_frequency_ctes("request_id", "depth", "width")},
answers AS (
    SELECT request_id, (SELECT count(*) FROM item_arrivals a WHERE a.port = r.port) AS total_items,
        {sql.build_report_columns("top_k")}
    FROM sound r LEFT JOIN moments m ON g = request_id)
SELECT request_id, total_items IS NOT NULL AS valid, answers.* EXCLUDE (request_id)
FROM sketch_requests LEFT JOIN answers USING (request_id)"""


def top_k_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most frequent items with their estimates from a sketch of depth 6."""
    freqs_df = inputs.in_range_frequencies(spark, data_dir)
    shape = replace(SHAPE, depth=6)
    return accuracy.top_k_estimates(
        freqs_df, sketch_from_frequencies(freqs_df, shape), shape, k=50
    )


TOP_K_ESTIMATES_SQL = f"""
WITH {sql.IN_RANGE_ITEMS}, {sql.build_frequency_ctes(depth=6)}
SELECT rank, item, freq, est_freq FROM estimates WHERE rank <= 50"""


def top_k_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sketch's relative error on the top 1, 10, 20, 100 and 1000 items."""
    freqs_df = inputs.in_range_frequencies(spark, data_dir)
    return accuracy.top_k_error(freqs_df, SHAPE, [1, 10, 20, 100, 1000])


TOP_K_ERROR_SQL = f"""
WITH {sql.IN_RANGE_ITEMS}, {sql.build_frequency_ctes()}
SELECT k, count(item) AS n_items, avg(rel_err) AS avg_rel_err, max(rel_err) AS max_rel_err
FROM unnest([1, 10, 20, 100, 1000]) ks(k) LEFT JOIN estimates ON rank <= k GROUP BY k"""


def sketch_error_by_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error per frequency band, to show where estimates become unreliable."""
    return accuracy.sketch_error_by_frequency(
        inputs.in_range_frequencies(spark, data_dir), SHAPE
    )


SKETCH_ERROR_BY_FREQUENCY_SQL = f"""
WITH {sql.IN_RANGE_ITEMS}, {sql.build_frequency_ctes()}
SELECT 1::BIGINT << i AS band_start, count(*) AS n_items,
    count(*) FILTER (est_freq = freq) AS exact_items, avg(rel_err) AS avg_rel_err,
    max(abs(est_freq - freq)) AS max_abs_err
FROM estimates JOIN range(62) bands(i) ON freq >> i = 1 GROUP BY i"""


def compare_sketch_hashing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the accuracy of independent and modular hashing per port at the same sketch size."""
    freqs_df = inputs.in_range_frequencies(spark, data_dir, "port")
    shapes = {"modular": SHAPE, "independent": INDEPENDENT_SHAPE}
    return accuracy.compare_sketches(freqs_df, shapes, k=20, keys=["port"])


def sketch_size_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare 16 sketch sizes by their error on the top 20 items and on the second moment."""
    freqs_df = inputs.in_range_frequencies(spark, data_dir)
    return accuracy.sketch_size_sweep(
        freqs_df, [1, 2, 5, 8], [60, 600, 6000, 60000], k=20
    )


SKETCH_SIZE_SWEEP_SQL = f"""
WITH sizes AS (
    SELECT *, 10 * width + depth AS size
    FROM unnest([1, 2, 5, 8]) d(depth), unnest([60, 600, 6000, 60000]) w(width)),
kept AS (FROM item_arrivals, sizes WHERE {sql.IN_RANGE}),
{sql.build_frequency_ctes("size", "depth", "width")}
SELECT depth, width,
    (SELECT avg(rel_err) FROM estimates e WHERE e.g = size AND rank <= 20) AS avg_rel_err,
    f2_est / f2 AS f2_ratio
FROM sizes LEFT JOIN moments ON g = size"""


def smallest_sketch_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per port, double the width from 60 until the top 20 items are all estimated within 5%."""
    freqs_df = inputs.in_range_frequencies(spark, data_dir, "port")
    return accuracy.smallest_sketch_width(
        freqs_df,
        replace(SHAPE, width=60),
        doublings=16,
        k=20,
        keys=["port"],
        max_error_percent=5,
    )


SMALLEST_SKETCH_WIDTH_SQL = f"""
WITH trials AS (
    SELECT port, (60 << i)::INTEGER AS width, row_number() OVER (ORDER BY port, i) AS trial
    FROM (SELECT DISTINCT port FROM item_arrivals), range(17) r(i)),
kept AS (FROM item_arrivals JOIN trials USING (port) WHERE {sql.IN_RANGE}),
{sql.build_frequency_ctes("trial", width="width")},
judged AS (
    SELECT port, width, bool_and(20 * abs(est_freq - freq) <= freq) AS ok, avg(rel_err) AS error
    FROM estimates JOIN trials ON g = trial WHERE rank <= 20 GROUP BY ALL)
SELECT port, min(width) FILTER (ok) AS width, arg_min(error, width) FILTER (ok) AS avg_rel_err
FROM judged GROUP BY port"""
