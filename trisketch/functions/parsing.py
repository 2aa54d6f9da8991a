"""Strict parsing of the two text formats: ``u,v`` edge lines and single-integer item lines.

An integer is an optional sign followed by ASCII digits, optionally padded with spaces or tabs.
Malformed input parses to null instead of raising, so that a job can quarantine the line.
"""

from pyspark.sql import Column
from pyspark.sql.functions import contains, expr, isnotnull, lit, rlike, when

_INTEGER_PATTERN = r"[ \t]*+[+-]?[0-9]++[ \t]*+"
_ITEM_LINE_PATTERN = rf"\A{_INTEGER_PATTERN}\z"
_EDGE_LINE_PATTERN = rf"\A{_INTEGER_PATTERN},{_INTEGER_PATTERN}(?:,|\z)"
_BLANK_LINE_PATTERN = r"\A[ \t]*+\z"
_EXTRA_FIELDS_PATTERN = r"\A[^,]*+,[^,]*+,"

EDGE_LINE_CLASSES = ("blank", "one_field", "not_integer", "too_large", "good")


def parse_item(line_col: str = "line") -> Column:
    """Parse a line as a single 64-bit integer, returning null if it is invalid."""
    return when(
        rlike(line_col, lit(_ITEM_LINE_PATTERN)),
        expr(f"try_cast({line_col} AS BIGINT)"),
    )


def parse_edge(line_col: str = "line") -> Column:
    """Parse the first two comma-separated fields into a ``(src, dst)`` struct, ignoring the rest.

    The struct is null unless both are integers, and a field is null if it exceeds 64 bits.
    """
    src_sql = f"substring_index({line_col}, ',', 1)"
    dst_sql = f"substring_index(substring_index({line_col}, ',', 2), ',', -1)"
    edge_sql = f"struct(try_cast({src_sql} AS BIGINT) AS src, try_cast({dst_sql} AS BIGINT) AS dst)"
    return when(rlike(line_col, lit(_EDGE_LINE_PATTERN)), expr(edge_sql))


def classify_edge_line(line_col: str = "line", edge_col: str = "edge") -> Column:
    """Classify a line as one of ``EDGE_LINE_CLASSES``, given its ``parse_edge`` column."""
    return (
        when(expr(f"{edge_col}.src IS NOT NULL AND {edge_col}.dst IS NOT NULL"), "good")
        .when(isnotnull(edge_col), "too_large")
        .when(contains(line_col, lit(",")), "not_integer")
        .when(rlike(line_col, lit(_BLANK_LINE_PATTERN)), "blank")
        .otherwise("one_field")
    )


def has_extra_fields(line_col: str = "line") -> Column:
    """Return whether a line has more than two comma-separated fields."""
    return rlike(line_col, lit(_EXTRA_FIELDS_PATTERN))
