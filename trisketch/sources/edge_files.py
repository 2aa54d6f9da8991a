"""Read and write edge lists as headerless text, one ``u,v`` per line.

A path refers to either a single graph (a file, directory or glob) or an archive: a directory with
one ``dataset=NAME`` partition per graph. Names too long for a partition directory are shortened to
a prefix and a hash, and the full name is stored alongside the data.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import array, explode, expr, inline, lit

from trisketch.functions import parsing
from trisketch.plans.joins import Sized, lookup_join
from trisketch.plans.scratch import get_observed_metrics
from trisketch.sources import filesystem

IS_VALID_LINE = "src IS NOT NULL AND dst IS NOT NULL"
# Escaping may triple a name's length, and most file systems allow 255 bytes.
MAX_FOLDER_NAME_BYTES = 64

_IS_LONG_NAME = f"octet_length(dataset) > {MAX_FOLDER_NAME_BYTES}"
_LONG_NAME_EXPR = f"if({_IS_LONG_NAME}, dataset, NULL) AS long_name"
_LONG_NAMES_PATH = "_names/long"
_EDGE_TABLE_SCHEMA = (
    "src BIGINT, dst BIGINT, line STRING, long_name STRING, kind STRING, dataset STRING"
)

# Spark treats some directory names as null or as in-progress files, and strips a file's leading
# byte order mark. Archives escape such names with an extra tilde and such lines with a backslash.
_RESERVED_NAME_PATTERN = r"(\A|\A__HIVE_DEFAULT_PARTITION__|\._COPYING_)"
_MAY_NEED_ESCAPING = "right(dataset, 1) IN ('', '_', '~')"
_DATASET_TO_FOLDER = rf"""CASE
    WHEN {_IS_LONG_NAME} THEN regexp_replace(left(dataset, 32), r'\W', '-') || '-' || sha2(dataset, 256)
    WHEN {_MAY_NEED_ESCAPING} THEN regexp_replace(dataset, r'{_RESERVED_NAME_PATTERN}(~*)\z', '$1$2~')
    ELSE dataset END AS dataset"""
_DATASET_FROM_FOLDER = rf"""coalesce(long_name, if({_MAY_NEED_ESCAPING},
    regexp_replace(dataset, r'{_RESERVED_NAME_PATTERN}(~*)~\z', '$1$2'), dataset), '') AS dataset"""
_BOM = "\N{BYTE ORDER MARK}"
_HAS_BOM_PREFIX = rf"contains(line, '{_BOM}') AND line RLIKE r'\A\\*{_BOM}'"
_ESCAPE_LINE_EXPR = rf"if({_HAS_BOM_PREFIX}, concat('\\', line), line) AS line"
_UNESCAPE_LINE_EXPR = (
    rf"if(startswith(line, '\\') AND {_HAS_BOM_PREFIX}, substr(line, 2), line) AS line"
)


class LoadedEdges(NamedTuple):
    """Valid edges as ``(dataset, src, dst)`` and quarantined lines as ``(dataset, line)``."""

    edges: DataFrame
    quarantine: DataFrame


def write_edge_archive(lines_df: DataFrame, path: str) -> None:
    """Write ``(dataset, line)`` rows to a new archive that round-trips losslessly."""
    observation = Observation()
    observed_df = lines_df.observe(
        observation, expr(f"count_if({_IS_LONG_NAME}) AS long")
    )
    observed_df.selectExpr(_DATASET_TO_FOLDER, _ESCAPE_LINE_EXPR).write.partitionBy(
        "dataset"
    ).text(path)
    if get_observed_metrics(observation) != {"long": 0}:
        names_df = lines_df.select("dataset").filter(_IS_LONG_NAME).distinct()
        names_df.selectExpr(_DATASET_TO_FOLDER, _LONG_NAME_EXPR).write.parquet(
            f"{path}/{_LONG_NAMES_PATH}"
        )


def write_edge_table(lines_df: DataFrame, path: str) -> None:
    """Parse ``(dataset, line)`` rows and write them as Parquet in a single pass without a shuffle.

    The new table is partitioned by ``kind`` (``edge`` or ``quarantine``), then by ``dataset``.
    """
    parse_edge_lines(lines_df).selectExpr(
        *(
            f"if({IS_VALID_LINE}, {endpoint}, NULL) AS {endpoint}"
            for endpoint in ("src", "dst")
        ),
        f"if({IS_VALID_LINE}, NULL, line) AS line",
        _LONG_NAME_EXPR,
        f"if({IS_VALID_LINE}, 'edge', 'quarantine') AS kind",
        _DATASET_TO_FOLDER,
    ).write.parquet(path, partitionBy=["kind", "dataset"])


def read_edge_table(spark: SparkSession, path: str) -> LoadedEdges:
    """Read a table written by ``write_edge_table``, restoring the full dataset names."""
    df = spark.read.schema(_EDGE_TABLE_SCHEMA).parquet(path)
    return LoadedEdges(
        df.filter("kind = 'edge'").selectExpr(_DATASET_FROM_FOLDER, "src", "dst"),
        df.filter("kind = 'quarantine'").selectExpr(_DATASET_FROM_FOLDER, "line"),
    )


def is_archive(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an archive partitioned by dataset rather than a single graph."""
    return filesystem.has_glob_match(spark, f"{path}/dataset=*")


def read_edge_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all lines as ``(dataset, line)``. A single graph uses its path as the dataset name."""
    if not filesystem.has_glob_match(spark, path):
        raise FileNotFoundError(f"no edge files at {path}")
    if is_archive(spark, path):
        return _read_archive(spark, path)
    return spark.read.text(path).select(
        lit(path).alias("dataset"), expr("value AS line")
    )


def parse_edge_lines(lines_df: DataFrame) -> DataFrame:
    """Add ``src`` and ``dst`` columns. Malformed lines are kept and fail ``IS_VALID_LINE``."""
    # A generator runs once per row, whereas a projection is re-evaluated in downstream filters.
    return lines_df.select("*", inline(array(parsing.parse_edge())))


def read_edges(spark: SparkSession, path: str) -> DataFrame:
    """Read edges as ``(dataset, src, dst)``. Any action fails on a malformed line."""
    assert_valid_expr = (
        f"if({IS_VALID_LINE}, true, raise_error(concat('malformed edge line: ', line)))"
    )
    return (
        parse_edge_lines(read_edge_lines(spark, path))
        .filter(assert_valid_expr)
        .drop("line")
    )


def validate_edge_lines(lines_df: DataFrame) -> DataFrame:
    """Count each dataset's lines by validation class and flag whether the dataset is loadable."""
    classified_df = lines_df.select(
        "*", explode(array(parsing.parse_edge())).alias("edge")
    ).select(
        "dataset",
        parsing.classify_edge_line().alias("class"),
        parsing.has_extra_fields().alias("extra"),
    )
    return classified_df.groupBy("dataset").agg(
        expr("count(*) AS n_lines"),
        *(
            expr(f"count_if(class = '{name}') AS {name}")
            for name in parsing.EDGE_LINE_CLASSES
        ),
        expr("count_if(class = 'good' AND extra) AS extra_fields"),
        expr("every(class = 'good') AS loadable"),
    )


def _read_archive(spark: SparkSession, path: str) -> DataFrame:
    lines_df = (
        spark.read.schema("value STRING, dataset STRING")
        .text(path)
        .toDF("line", "dataset")
    )
    if filesystem.has_glob_match(spark, f"{path}/{_LONG_NAMES_PATH}"):
        names_df = spark.read.parquet(f"{path}/{_LONG_NAMES_PATH}")
        enriched_df = lookup_join(
            lines_df, Sized(names_df, names_df.count()), ["dataset"]
        )
    else:
        enriched_df = lines_df.selectExpr("*", "NULL AS long_name")
    return enriched_df.selectExpr(_DATASET_FROM_FOLDER, _UNESCAPE_LINE_EXPR)
