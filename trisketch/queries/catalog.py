"""Look up the predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from trisketch.queries import (
    edge_files,
    edge_streams,
    edges,
    estimates,
    frequencies,
    item_streams,
    neighborhoods,
    sketch_accuracy,
    sketches,
    structure,
    text_streams,
    triangles,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    edge_files,
    edges,
    triangles,
    estimates,
    neighborhoods,
    structure,
    edge_streams,
    frequencies,
    sketches,
    sketch_accuracy,
    text_streams,
    item_streams,
)


def all_queries() -> dict[str, Query]:
    """Return all queries, keyed by function name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the DuckDB reference SQL for a query, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
