"""Job arguments that are validated before execution starts."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, when


def require_positive(**values: int) -> None:
    """Raise ``ValueError`` naming the first argument that is not a positive integer."""
    for name, value in values.items():
        if not isinstance(value, int) or value < 1:
            raise ValueError(f"{name} must be a positive integer, not {value!r}")


@dataclass(frozen=True)
class ItemRange:
    """An inclusive range of item values."""

    left: int
    right: int

    def __post_init__(self) -> None:
        if self.left > self.right:
            raise ValueError(f"the range [{self.left}, {self.right}] is empty")

    @property
    def size(self) -> int:
        """The number of integers in the range."""
        return self.right - self.left + 1

    def holds(self, col_name: str = "item") -> Column:
        """Return whether the column value is in range, or null for null input."""
        return expr(f"{col_name} >= {self.left} AND {col_name} <= {self.right}")

    def or_null(self, col_name: str = "item") -> Column:
        """Return the column with out-of-range values replaced by null."""
        return when(self.holds(col_name), col(col_name)).alias(col_name)
