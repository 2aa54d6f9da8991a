"""Queries that process the edge table incrementally.

The streaming jobs stop after each replay stage and resume from their persisted state.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from trisketch.plans.scratch import scratch_path
from trisketch.queries import inputs, sql
from trisketch.streaming.graphs import (
    RunningTriangleCount,
    RunningTriangleEstimate,
    SampledTriangles,
    StoredGraph,
)
from trisketch.streaming.replay import Replay

_ARRIVALS = """edges AS (
    SELECT least(src, dst) AS src, greatest(src, dst) AS dst, min(batch_id) AS arrival
    FROM graph_edges WHERE src <> dst GROUP BY 1, 2),
triangles AS (
    SELECT x.src AS u, x.dst AS v, y.dst AS w, greatest(x.arrival, y.arrival, z.arrival) AS arrival
    FROM edges x, edges y, edges z WHERE x.dst = y.src AND z.src = x.src AND z.dst = y.dst),
batches AS (SELECT DISTINCT batch_id FROM graph_edges)"""


def merge_edge_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize a stored simple graph from the first batch, then merge the remaining batches."""
    edges_df = inputs.edges(spark, data_dir)
    graph = StoredGraph(spark, scratch_path(spark, "graph"))
    graph.merge(
        edges_df.filter(
            col("batch_id") == edges_df.selectExpr("min(batch_id)").first()[0]
        )
    )
    # This includes the first batch again, but the merge is idempotent and skips it.
    graph.merge(edges_df)
    return graph.edges()


MERGE_EDGE_BATCHES_SQL = """
SELECT least(src, dst) AS src, greatest(src, dst) AS dst, count(*) AS copies,
    min(batch_id) AS first_batch, max(batch_id) AS last_batch
FROM graph_edges WHERE src <> dst GROUP BY 1, 2"""


def running_triangle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the exact triangle count incrementally as edges arrive."""
    replay = Replay(inputs.edges(spark, data_dir))
    job_dir = scratch_path(spark, "running-triangles")
    return replay.feed_in_stages(lambda: RunningTriangleCount(spark, job_dir)).result()


RUNNING_TRIANGLE_COUNT_SQL = f"""
WITH {_ARRIVALS}
SELECT batch_id, (SELECT count(*) FROM edges WHERE arrival = batch_id) AS new_edges,
    (SELECT count(*) FROM triangles WHERE arrival = batch_id) AS new_triangles,
    (SELECT count(*) FROM triangles WHERE arrival <= batch_id) AS triangles
FROM batches"""


def running_triangle_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a running 16-color triangle estimate, storing only the monochromatic edges."""
    replay = Replay(inputs.edges(spark, data_dir))
    job_dir = scratch_path(spark, "running-estimate")
    hashes = inputs.hashes(spark, data_dir)
    job = replay.feed_in_stages(
        lambda: RunningTriangleEstimate(spark, job_dir, 16, hashes)
    )
    return job.result()


RUNNING_TRIANGLE_ESTIMATE_SQL = f"""
WITH {_ARRIVALS},
found AS (SELECT run, arrival FROM triangles, color_hashes WHERE {sql.is_monochromatic("u v w", 16)}),
estimates AS (
    SELECT batch_id,
        (SELECT 256 * count(*) FROM found f WHERE f.run = h.run AND arrival <= batch_id) AS estimate
    FROM batches, color_hashes h)
SELECT batch_id, median(estimate::DOUBLE) AS median_estimate FROM estimates GROUP BY batch_id"""


def sampled_stream_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the triangle count from a sample capped at one fifth of the stream's length."""
    replay = Replay(inputs.edges(spark, data_dir))
    job_dir = scratch_path(spark, "edge-sample")
    max_sample_size = math.ceil(replay.rows / 5)
    return replay.feed_in_stages(
        lambda: SampledTriangles(spark, job_dir, max_sample_size)
    ).result()
