"""Input tables and default arguments shared by the predefined queries."""

from pyspark.sql import DataFrame, SparkSession

from trisketch.arguments import ItemRange
from trisketch.functions.coloring import ColorHash, Coloring
from trisketch.functions.sketching import SketchShape
from trisketch.operators.frequency.histogram import filter_range, item_frequencies
from trisketch.plans.scratch import scratch_path
from trisketch.sources.edge_files import write_edge_archive
from trisketch.sources.tables import load_hashes, read_table

COLORING = Coloring(colors=4, hash=ColorHash(a=1234, b=567))
ITEM_RANGE = ItemRange(left=-1_000_000, right=4_000_000_000)
SHAPE = SketchShape(depth=5, width=6000)
INDEPENDENT_SHAPE = SketchShape(depth=5, width=6000, seed=0)


def edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw edge rows ``(src, dst, batch_id)``."""
    return read_table(spark, data_dir, "graph_edges")


def hashes(
    spark: SparkSession, data_dir: str, runs: int | None = None
) -> list[ColorHash]:
    """Load the color hashes for the ``runs`` lowest-numbered runs, or for all runs if None."""
    hashes_df = read_table(
        spark, data_dir, "color_hashes", "run BIGINT, a BIGINT, b BIGINT"
    )
    return load_hashes(hashes_df, runs)


def export_edge_files(spark: SparkSession, data_dir: str) -> str:
    """Export the ``edge_lines`` table verbatim as text files and return the output path."""
    path = scratch_path(spark, "edge-files")
    write_edge_archive(read_table(spark, data_dir, "edge_lines"), path)
    return path


def read_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the arrival log ``(msg_id, port, batch_id, sent_at, item)`` for all item streams."""
    return read_table(spark, data_dir, "item_arrivals")


def in_range_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the arrivals whose item is within ``ITEM_RANGE``."""
    return filter_range(read_arrivals(spark, data_dir), ITEM_RANGE)


def in_range_frequencies(
    spark: SparkSession, data_dir: str, *group_cols: str
) -> DataFrame:
    """Return the frequency of each item in ``ITEM_RANGE``, optionally grouped by ``group_cols``."""
    return item_frequencies(in_range_items(spark, data_dir), group_cols)
