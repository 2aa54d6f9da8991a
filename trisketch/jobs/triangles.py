"""Jobs that read edge files and write triangle count reports.

The input is a single graph or an archive of graphs (see ``trisketch.sources.edge_files``). All
graphs are processed in one query plan. A graph with a malformed line gets no metrics, because they
would describe a different graph, but the remaining graphs are still processed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from trisketch.arguments import require_positive
from trisketch.functions.coloring import (
    ColorHash,
    coloring_array,
    build_colorings,
    draw_hashes,
    is_monochromatic,
)
from trisketch.operators.graph.census import four_vertex_census
from trisketch.operators.graph.estimators import median_color_estimate
from trisketch.operators.graph.overlap import graph_overlap
from trisketch.operators.graph.reports import compare_estimators
from trisketch.operators.graph.triangles import (
    graph_profile,
    list_triangles,
    triangle_count_by,
)
from trisketch.plans.combine import sum_by_key, outer_join_all
from trisketch.plans.joins import Sized, lookup_join
from trisketch.plans.scratch import materialize, scratch_scope
from trisketch.sources.edge_files import (
    IS_VALID_LINE,
    LoadedEdges,
    is_archive,
    parse_edge_lines,
    read_edge_lines,
    read_edge_table,
    write_edge_table,
)
from trisketch.sources.filesystem import require_paths_absent
from trisketch.sources.tables import create_single_row_df, write_table

# Valid values for a request's flag.
ESTIMATE, EXACT = 0, 1

_DATASET_KEY = ["dataset"]


def load_edge_files(
    spark: SparkSession, input_path: str, output_path: str
) -> LoadedEdges:
    """Read the input once, writing valid lines as typed edges and malformed lines unchanged."""
    write_edge_table(_open(spark, input_path, output_path), output_path)
    return read_edge_table(spark, output_path)


def profile_edge_lines(lines_df: DataFrame) -> DataFrame:
    """Compute ``graph_profile`` per dataset from ``(dataset, line)`` rows, skipping bad lines."""
    return graph_profile(_parse_edge_lines(lines_df), _DATASET_KEY)


def census_of_edge_lines(lines_df: DataFrame) -> DataFrame:
    """Return each dataset's ``bad_lines`` and the ``four_vertex_census`` of its valid lines."""
    parsed_df = _parse_edge_lines(lines_df)
    bad_counts_df = parsed_df.groupBy("dataset").agg(
        expr(f"count_if(NOT ({IS_VALID_LINE})) AS bad_lines")
    )
    return outer_join_all(
        _DATASET_KEY, bad_counts_df, four_vertex_census(parsed_df, _DATASET_KEY)
    )


@scratch_scope()
def edge_file_overlap_job(
    spark: SparkSession, input_path: str, report_path: str
) -> DataFrame:
    """Report the ``graph_overlap`` of each pair of datasets in an archive, skipping bad lines."""
    parsed_df = _parse_edge_lines(_open(spark, input_path, report_path))
    return write_table(graph_overlap(parsed_df, "dataset"), report_path)


@scratch_scope()
def compare_estimators_job(
    spark: SparkSession,
    input_path: str,
    report_path: str,
    colors: int,
    hashes: Sequence[ColorHash],
    seed: int = 0,
) -> DataFrame:
    """Report each graph's median coloring estimate and its edge-partitioning estimate."""
    require_positive(colors=colors, runs=len(hashes))
    status_df, edges_df = _load_graphs(spark, input_path, report_path)
    comparison_df = compare_estimators(edges_df, colors, hashes, seed, _DATASET_KEY)
    estimates_df = comparison_df.select(
        "dataset", "color_estimate", "partition_estimate"
    )
    status_df = _with_arguments(status_df, colors=colors, runs=len(hashes))
    return write_table(
        outer_join_all(_DATASET_KEY, status_df, estimates_df), report_path
    )


@scratch_scope()
def approx_triangle_job(
    spark: SparkSession,
    input_path: str,
    report_path: str,
    colors: int,
    hashes: Sequence[ColorHash],
) -> DataFrame:
    """Report each graph's median coloring estimate."""
    require_positive(colors=colors, runs=len(hashes))
    status_df, edges_df = _load_graphs(spark, input_path, report_path)
    estimates_df = median_color_estimate(edges_df, colors, hashes, _DATASET_KEY)
    status_df = _with_arguments(status_df, colors=colors, runs=len(hashes))
    return write_table(
        outer_join_all(_DATASET_KEY, status_df, estimates_df), report_path
    )


@scratch_scope()
def exact_triangle_job(
    spark: SparkSession, input_path: str, report_path: str, **arguments: int
) -> DataFrame:
    """Report each graph's exact triangle count, recording ``arguments`` as literal columns."""
    status_df, edges_df = _load_graphs(spark, input_path, report_path)
    counts_df = triangle_count_by(edges_df, _DATASET_KEY).drop("edges")
    report_df = outer_join_all(
        _DATASET_KEY, _with_arguments(status_df, **arguments), counts_df
    )
    return write_table(report_df, report_path)


def triangle_job(
    spark: SparkSession,
    colors: int,
    runs: int,
    flag: int,
    input_path: str,
    report_path: str,
    seed: int | None = None,
) -> DataFrame:
    """Run a single request: an ``ESTIMATE`` using newly drawn hashes, or an ``EXACT`` count."""
    require_positive(colors=colors, runs=runs)
    if flag == ESTIMATE:
        return approx_triangle_job(
            spark, input_path, report_path, colors, draw_hashes(runs, seed)
        )
    if flag == EXACT:
        return exact_triangle_job(
            spark, input_path, report_path, colors=colors, runs=runs
        )
    raise ValueError(
        f"flag must be {ESTIMATE} (estimate) or {EXACT} (exact), not {flag!r}"
    )


@scratch_scope()
def triangle_requests_job(
    requests: DataFrame, input_path: str, report_path: str, hashes: Sequence[ColorHash]
) -> DataFrame:
    """Process a table of requests ``(request_id, colors, runs, flag, dataset)`` in one pass.

    An estimate uses the first ``runs`` entries of ``hashes``. The report has columns ``(request_id,
    status, n_edges, triangles)``. The status is ``invalid`` for bad arguments, ``not_found`` for an
    unknown dataset, ``bad_input`` for a dataset with a malformed line, and ``ok`` otherwise.
    """
    lines_df = _open(requests.sparkSession, input_path, report_path)
    validated_df = _validate_requests(requests, hashes)
    status_df, runs_df = _count_triangles_per_run(
        validated_df.filter("valid"), lines_df, hashes
    )
    medians_df = runs_df.groupBy("request_id").agg(
        expr("median(double(triangles)) AS triangles")
    )
    status_expr = (
        "CASE WHEN NOT valid THEN 'invalid' WHEN bad_lines IS NULL THEN 'not_found' "
        "WHEN bad_lines > 0 THEN 'bad_input' ELSE 'ok' END"
    )
    report_df = (
        validated_df.join(status_df, _DATASET_KEY, "left")
        .join(medians_df, "request_id", "left")
        .withColumn("status", expr(status_expr))
        .selectExpr(
            "request_id",
            "status",
            "if(status = 'ok', n_edges, NULL) AS n_edges",
            "if(status = 'ok', triangles, NULL) AS triangles",
        )
    )
    return write_table(report_df, report_path)


@scratch_scope()
def triangle_run_log_job(
    requests: DataFrame, input_path: str, log_path: str, hashes: Sequence[ColorHash]
) -> DataFrame:
    """Log each run of the requests that ``triangle_requests_job`` marks ``ok``, omitting the rest.

    Each row contains the request, ``n_edges``, the ``repetition``, its ``triangles`` and the final
    ``reported`` value. An exact count is computed once and logged as the last repetition.
    """
    lines_df = _open(requests.sparkSession, input_path, log_path)
    valid_df = _validate_requests(requests, hashes).filter("valid").drop("valid")
    status_df, runs_df = _count_triangles_per_run(valid_df, lines_df, hashes)
    log_df = (
        valid_df.join(status_df.filter("bad_lines = 0"), _DATASET_KEY)
        .join(runs_df, "request_id")
        .selectExpr(
            *("request_id", "dataset", "colors", "runs", "flag", "n_edges"),
            f"if(flag = {EXACT}, runs, place + 1) AS repetition",
            "triangles",
            "percentile(double(triangles), 0.5) OVER (PARTITION BY request_id) AS reported",
        )
    )
    return write_table(log_df, log_path)


def _validate_requests(requests: DataFrame, hashes: Sequence[ColorHash]) -> DataFrame:
    is_valid_expr = (
        "colors >= 1 AND runs >= 1 AND dataset IS NOT NULL "
        f"AND (flag = {EXACT} OR flag = {ESTIMATE} AND runs <= {len(hashes)})"
    )
    return requests.withColumn("valid", expr(f"coalesce({is_valid_expr}, false)"))


def _count_triangles_per_run(
    requests: DataFrame, lines_df: DataFrame, hashes: Sequence[ColorHash]
) -> tuple[DataFrame, DataFrame]:
    """Return the status of the requested datasets and ``(request_id, place, triangles)`` per run.

    An exact count is treated as one run with a single color.
    """
    runs_df = (
        requests.withColumn("hashes", coloring_array(build_colorings([1], hashes)))
        .selectExpr(
            "*",
            f"posexplode(slice(hashes, 1, if(flag = {EXACT}, 1, runs))) AS (place, h)",
        )
        .withColumn("colors", expr(f"if(flag = {EXACT}, 1, colors)"))
        .select("request_id", "place", "dataset", "colors", "h.a", "h.b")
    )
    samples = materialize(runs_df.drop("request_id", "place").distinct(), "samples")
    status_df, edges_df = _validate_graphs(
        lookup_join(lines_df, samples, _DATASET_KEY, how="left_semi")
    )
    counts_df = runs_df.join(
        _count_sampled_triangles(edges_df, samples), samples.frame.columns
    )
    scaled_count_expr = (
        "cast(triangles AS DECIMAL(38,0)) * colors * colors AS triangles"
    )
    return status_df, counts_df.selectExpr("request_id", "place", scaled_count_expr)


def _count_sampled_triangles(edges_df: DataFrame, samples: Sized) -> DataFrame:
    """Count monochromatic ``triangles`` for each ``(dataset, colors, a, b)`` row of ``samples``."""
    sampled_df = lookup_join(
        edges_df,
        samples,
        _DATASET_KEY,
        how="left_semi",
        where=is_monochromatic("src", "dst"),
    )
    triangles_df = list_triangles(sampled_df, _DATASET_KEY)
    matched_df = lookup_join(
        triangles_df,
        samples,
        _DATASET_KEY,
        how="inner",
        where=is_monochromatic("u", "v", "w"),
    )
    key_cols = samples.frame.columns
    return sum_by_key(
        key_cols, samples.frame, matched_df.selectExpr(*key_cols, "1L AS triangles")
    )


def _open(spark: SparkSession, input_path: str, *output_paths: str) -> DataFrame:
    """Read the input lines after checking that the input exists and the output paths do not."""
    require_paths_absent(spark, *output_paths)
    return read_edge_lines(spark, input_path)


def _parse_edge_lines(lines_df: DataFrame) -> DataFrame:
    """Parse lines into ``(dataset, src, dst)`` and materialize the result to avoid reparsing."""
    return materialize(parse_edge_lines(lines_df).drop("line"), "typed-lines").frame


def _load_graphs(
    spark: SparkSession, input_path: str, report_path: str
) -> tuple[DataFrame, DataFrame]:
    """Run ``_validate_graphs`` on a path. A single graph with only empty files gets zero counts."""
    lines_df = _open(spark, input_path, report_path)
    if is_archive(spark, input_path) or not (
        lines_df.isEmpty() and lines_df.inputFiles()
    ):
        return _validate_graphs(lines_df)
    dataset_df = create_single_row_df(spark).withColumn("dataset", lit(input_path))
    return (
        dataset_df.selectExpr("*", "0L AS n_edges", "0L AS bad_lines"),
        dataset_df.selectExpr("*", "bigint(NULL) AS src", "bigint(NULL) AS dst"),
    )


def _validate_graphs(lines_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return ``(dataset, n_edges, bad_lines)`` per dataset and the edges of fully valid graphs."""
    parsed_df = _parse_edge_lines(lines_df)
    status = materialize(
        parsed_df.groupBy("dataset").agg(
            expr(f"count_if({IS_VALID_LINE}) AS n_edges"),
            expr(f"count_if(NOT ({IS_VALID_LINE})) AS bad_lines"),
        ),
        "datasets",
    )
    valid_datasets = Sized(status.frame.filter("bad_lines = 0"), status.rows)
    return status.frame, lookup_join(
        parsed_df, valid_datasets, _DATASET_KEY, how="left_semi"
    )


def _with_arguments(status_df: DataFrame, **arguments: int) -> DataFrame:
    return status_df.withColumns(
        {name: lit(value) for name, value in arguments.items()}
    )
