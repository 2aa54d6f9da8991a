"""Text streams with one integer per line, read as streaming DataFrames with a ``line`` column."""

from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode, expr

from trisketch.arguments import require_positive
from trisketch.functions.parsing import parse_item


def open_feed(
    spark: SparkSession, feed: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream lines from ``tcp://host:port`` or from text files arriving in a directory.

    Sockets are not replayable, so a job that may restart should read them through a ``Spool``.

    All pending files form one micro-batch unless ``batch_bytes`` limits its size. With a limit,
    files are read whole, oldest first, and at least one per batch. A job that reaches its
    threshold leaves the remaining files unread.
    """
    source_format, options = get_source_options(feed)
    if batch_bytes is not None and source_format == "text":
        require_positive(batch_bytes=batch_bytes)
        options["maxBytesPerTrigger"] = str(batch_bytes)
    return (
        spark.readStream.format(source_format)
        .options(**options)
        .load()
        .selectExpr("value AS line")
    )


def get_source_options(feed: str) -> tuple[str, dict[str, str]]:
    """Return the Spark source format and reader options for a feed."""
    url = urlsplit(feed)
    if url.scheme != "tcp":
        return "text", {"path": feed, "recursiveFileLookup": "true"}
    if not url.hostname or not url.port:
        raise ValueError(f"a TCP feed is written tcp://host:port, not {feed}")
    return "socket", {"host": url.hostname, "port": str(url.port)}


def parse_item_lines(lines_df: DataFrame) -> DataFrame:
    """Add an ``item`` column to a batch or streaming DataFrame, with null for malformed lines."""
    # A generator runs once per row, whereas a projection is re-evaluated in downstream filters.
    return lines_df.select("*", explode(array(parse_item())).alias("item"))


def ensure_item_column(df: DataFrame) -> DataFrame:
    """Parse ``line`` into an ``item`` column unless the DataFrame already has one."""
    return df if "item" in df.columns else parse_item_lines(df)


def format_line_with_batch_id() -> Column:
    """Format a ``(batch_id, line)`` row as the batch ID, a tab and the original line.

    This preserves each line's batch ID without requiring one file per batch.
    """
    return expr(r"concat(batch_id, '\t', line) AS value")


def open_numbered_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Stream ``(batch_id, line)`` rows from a directory of ``format_line_with_batch_id`` output."""
    return open_feed(spark, folder).selectExpr(
        r"bigint(substring_index(line, '\t', 1)) AS batch_id",
        r"substr(line, instr(line, '\t') + 1) AS line",
    )
