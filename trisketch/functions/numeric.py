"""Numeric expression helpers. Arguments are column names or SQL expressions."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def sum_of_products(x: str, y: str) -> Column:
    """Aggregate ``sum(x * y)`` of 64-bit integers as an exact ``decimal(38,0)``, 0 for no rows."""
    product = f"cast({x} AS DECIMAL(19,0)) * cast({y} AS DECIMAL(19,0))"
    return F.expr(f"coalesce(sum({product}), 0)")


def sum_of_squares(x: str) -> Column:
    """Aggregate ``sum(x * x)`` as an exact ``decimal(38,0)``, 0 for no rows."""
    return sum_of_products(x, x)


def divide_by_square(x: str, n: str) -> Column:
    """Return ``x / n^2`` as a double, or null if ``n`` is 0."""
    return F.expr(f"try_divide(double({x}), double({n}) * {n})")


def relative_error(estimate: str, actual: str) -> Column:
    """Return ``|estimate - actual| / actual``, or null if ``actual`` is 0."""
    return F.expr(f"try_divide(abs({estimate} - {actual}), {actual})")


def sorted_triple(values: Sequence[str], aliases: Sequence[str]) -> list[Column]:
    """Sort three values in ascending order and return them as columns with the given aliases."""
    x, y, z = values
    sorted_exprs = (
        f"least({x}, {y}, {z})",
        f"greatest(least({x}, {y}), least(greatest({x}, {y}), {z}))",
        f"greatest({x}, {y}, {z})",
    )
    return [
        F.expr(f"{expr} AS {alias}")
        for expr, alias in zip(sorted_exprs, aliases, strict=True)
    ]


def interval_index(value: str, boundaries: Sequence[int]) -> Column:
    """Count the ``boundaries`` (sorted ascending) at or below ``value`` using binary search."""

    def build_search_sql(low: int, high: int) -> str:
        if low == high:
            return str(low)
        mid = (low + high) // 2
        return f"if({value} < {boundaries[mid]}, {build_search_sql(low, mid)}, {build_search_sql(mid + 1, high)})"

    return F.expr(build_search_sql(0, len(boundaries)))
