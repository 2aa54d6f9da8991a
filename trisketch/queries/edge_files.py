"""Queries over edge text files, with one graph per dataset."""

from pyspark.sql import DataFrame, SparkSession

from trisketch.jobs import triangles as jobs
from trisketch.plans.scratch import scratch_path
from trisketch.queries import inputs, sql
from trisketch.sources.edge_files import validate_edge_lines
from trisketch.sources.tables import read_table

_PARSED = f"""parsed AS (
    SELECT *, {sql.try_cast_bigint("split_part(line, ',', 1)")} AS src,
        {sql.try_cast_bigint("split_part(line, ',', 2)")} AS dst,
        src IS NOT NULL AND dst IS NOT NULL AS ok
    FROM edge_lines)"""

_DATASETS = f"""{_PARSED},
status AS (
    SELECT dataset, count(*) FILTER (ok) AS n_edges, count(*) FILTER (NOT ok) AS bad_lines
    FROM parsed GROUP BY ALL),
edges AS (
    SELECT DISTINCT dataset, least(src, dst) AS src, greatest(src, dst) AS dst
    FROM parsed WHERE src <> dst),
{sql.triangles("dataset")}"""


def read_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the edge files into a typed table, quarantining malformed lines."""
    edges_path = inputs.export_edge_files(spark, data_dir)
    return jobs.load_edge_files(spark, edges_path, scratch_path(spark, "loaded")).edges


READ_EDGES_SQL = f"WITH {_PARSED} SELECT dataset, src, dst FROM parsed WHERE ok"


def validate_edge_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each edge file ahead of a long run, counting malformed lines by error type."""
    return validate_edge_lines(read_table(spark, data_dir, "edge_lines"))


VALIDATE_EDGE_FILES_SQL = rf"""
WITH {_PARSED},
classified AS (
    SELECT *, CASE
        WHEN regexp_full_match(line, '[ \t]*') THEN 'blank'
        WHEN NOT contains(line, ',') THEN 'one_field'
        WHEN NOT regexp_full_match(split_part(line, ',', 1), '[ \t]*[+-]?[0-9]+[ \t]*')
          OR NOT regexp_full_match(split_part(line, ',', 2), '[ \t]*[+-]?[0-9]+[ \t]*')
            THEN 'not_integer'
        WHEN NOT ok THEN 'too_large' END AS fault
    FROM parsed)
SELECT dataset, count(*) AS n_lines,
    count(*) FILTER (fault = 'blank') AS blank,
    count(*) FILTER (fault = 'one_field') AS one_field,
    count(*) FILTER (fault = 'not_integer') AS not_integer,
    count(*) FILTER (fault = 'too_large') AS too_large,
    count(*) FILTER (ok) AS good,
    count(*) FILTER (ok AND len(string_split(line, ',')) > 2) AS extra_fields,
    bool_and(ok) AS loadable
FROM classified GROUP BY dataset"""


def dataset_graph_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each edge file's graph size, maximum degree, triangle count and transitivity."""
    return jobs.profile_edge_lines(read_table(spark, data_dir, "edge_lines"))


DATASET_GRAPH_PROFILE_SQL = f"""
WITH {_DATASETS},
degrees AS (
    SELECT dataset, vertex, count(*) AS degree
    FROM (SELECT dataset, unnest([src, dst]) AS vertex FROM edges) GROUP BY ALL),
profile AS (
    SELECT dataset, count(vertex) AS vertices, (coalesce(sum(degree), 0) // 2)::BIGINT AS edges,
        coalesce(max(degree), 0) AS max_degree,
        coalesce(sum(degree * (degree - 1) // 2), 0)::BIGINT AS wedges,
        (SELECT count(*) FROM triangles t WHERE t.dataset = s.dataset) AS triangles
    FROM status s LEFT JOIN degrees USING (dataset) GROUP BY dataset)
SELECT *, 3 * triangles / nullif(wedges, 0) AS transitivity FROM profile"""


def compare_estimators_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the median of five 4-color estimates with the 4-partition estimate per edge file."""
    edges_path = inputs.export_edge_files(spark, data_dir)
    hashes = inputs.hashes(spark, data_dir, runs=5)
    report_path = scratch_path(spark, "report")
    return jobs.compare_estimators_job(
        spark, edges_path, report_path, colors=4, hashes=hashes
    )


def approx_triangle_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median 8-color triangle estimate for each edge file."""
    edges_path = inputs.export_edge_files(spark, data_dir)
    hashes = inputs.hashes(spark, data_dir)
    report_path = scratch_path(spark, "report")
    return jobs.approx_triangle_job(
        spark, edges_path, report_path, colors=8, hashes=hashes
    )


APPROX_TRIANGLE_JOB_SQL = f"""
WITH {_DATASETS},
estimates AS (
    SELECT s.*, (
        SELECT 64 * count(*) FROM triangles t
        WHERE t.dataset = s.dataset AND {sql.is_monochromatic("u v w", 8)}) AS estimate
    FROM status s, color_hashes)
SELECT dataset, n_edges, bad_lines, 8 AS colors, count(*)::INTEGER AS runs,
    median(estimate::DOUBLE) FILTER (bad_lines = 0) AS median_estimate
FROM estimates GROUP BY dataset, n_edges, bad_lines"""


def exact_triangle_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact triangle count for each edge file."""
    edges_path = inputs.export_edge_files(spark, data_dir)
    return jobs.exact_triangle_job(spark, edges_path, scratch_path(spark, "report"))


EXACT_TRIANGLE_JOB_SQL = f"""
WITH {_DATASETS}
SELECT *, CASE WHEN bad_lines = 0
    THEN (SELECT count(*) FROM triangles t WHERE t.dataset = s.dataset) END AS triangles
FROM status s"""


def triangle_requests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the stored requests and compute an estimated or exact count for each valid one."""
    requests_df = read_table(spark, data_dir, "triangle_requests")
    edges_path = inputs.export_edge_files(spark, data_dir)
    hashes = inputs.hashes(spark, data_dir)
    return jobs.triangle_requests_job(
        requests_df, edges_path, scratch_path(spark, "report"), hashes
    )


_PER_RUN = f"""{_DATASETS},
hashes AS (SELECT *, row_number() OVER (ORDER BY run) AS place FROM color_hashes),
checked AS (
    SELECT *, CASE
        WHEN colors IS NULL OR runs IS NULL OR flag IS NULL OR dataset IS NULL
          OR colors < 1 OR runs < 1 OR flag NOT IN (0, 1)
          OR flag = 0 AND runs > (SELECT count(*) FROM hashes) THEN 'invalid'
        WHEN bad_lines IS NULL THEN 'not_found'
        WHEN bad_lines > 0 THEN 'bad_input' ELSE 'ok' END AS verdict
    FROM triangle_requests LEFT JOIN status USING (dataset)),
per_run AS (
    SELECT r.*, place, if(flag = 1, 1, colors::HUGEINT * colors) * (
        SELECT count(*) FROM triangles t
        WHERE t.dataset = r.dataset AND (flag = 1 OR {sql.is_monochromatic("u v w", "colors")})) AS found
    FROM (FROM checked WHERE verdict = 'ok') r JOIN hashes ON place <= runs)"""

TRIANGLE_REQUESTS_JOB_SQL = f"""
WITH {_PER_RUN},
answers AS (
    SELECT request_id, n_edges, median(found::DOUBLE) AS triangles FROM per_run GROUP BY ALL)
SELECT request_id, verdict AS status, answers.n_edges, answers.triangles
FROM checked LEFT JOIN answers USING (request_id)"""


def triangle_run_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log the dataset, parameters, per-run counts and reported count of each successful request."""
    requests_df = read_table(spark, data_dir, "triangle_requests")
    edges_path = inputs.export_edge_files(spark, data_dir)
    hashes = inputs.hashes(spark, data_dir)
    return jobs.triangle_run_log_job(
        requests_df, edges_path, scratch_path(spark, "log"), hashes
    )


TRIANGLE_RUN_LOG_JOB_SQL = f"""
WITH {_PER_RUN}
SELECT request_id, dataset, colors, runs, flag, n_edges,
    if(flag = 1, runs, place)::INTEGER AS repetition, found::DECIMAL(38, 0) AS triangles,
    median(found::DOUBLE) OVER (PARTITION BY request_id) AS reported
FROM per_run WHERE flag = 0 OR place = 1"""


def four_vertex_census_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the connected four-vertex motifs, from stars to cliques, in each edge file."""
    return jobs.census_of_edge_lines(read_table(spark, data_dir, "edge_lines"))


def edge_file_overlap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the overlap between each pair of edge files.

    Counts shared and exclusive edges and triangles, plus the new triangles a merge would create.
    """
    edges_path = inputs.export_edge_files(spark, data_dir)
    return jobs.edge_file_overlap_job(spark, edges_path, scratch_path(spark, "report"))


EDGE_FILE_OVERLAP_JOB_SQL = f"""
WITH {_PARSED},
names AS (SELECT DISTINCT dataset FROM edge_lines),
pairs AS (SELECT [a.dataset, b.dataset] AS pair FROM names a, names b WHERE a.dataset < b.dataset),
edges AS (
    SELECT pair, least(src, dst) AS src, greatest(src, dst) AS dst,
        bool_or(dataset = pair[1]) AS in_a, bool_or(dataset = pair[2]) AS in_b
    FROM pairs JOIN parsed ON list_contains(pair, dataset) WHERE src <> dst GROUP BY 1, 2, 3),
shapes AS (
    SELECT pair, 'edge' AS shape, in_a, in_b FROM edges
    UNION ALL
    SELECT x.pair, 'triangle', x.in_a AND y.in_a AND z.in_a, x.in_b AND y.in_b AND z.in_b
    FROM edges x, edges y, edges z
    WHERE x.dst = y.src AND z.src = x.src AND z.dst = y.dst AND x.pair = y.pair AND x.pair = z.pair)
SELECT pair[1] AS dataset_a, pair[2] AS dataset_b,
    count(*) FILTER (shape = 'edge' AND in_a AND in_b) AS shared_edges,
    count(*) FILTER (shape = 'edge' AND NOT in_b) AS a_only_edges,
    count(*) FILTER (shape = 'edge' AND NOT in_a) AS b_only_edges,
    count(*) FILTER (shape = 'triangle' AND in_a AND in_b) AS shared_triangles,
    count(*) FILTER (shape = 'triangle' AND in_a AND NOT in_b) AS a_only_triangles,
    count(*) FILTER (shape = 'triangle' AND in_b AND NOT in_a) AS b_only_triangles,
    count(*) FILTER (shape = 'triangle' AND NOT in_a AND NOT in_b) AS new_triangles
FROM pairs LEFT JOIN shapes USING (pair) GROUP BY pair"""
