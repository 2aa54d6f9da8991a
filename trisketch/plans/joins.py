"""Skew-aware joins.

A side is broadcast only if its row count is known to be within ``spark.trisketch.broadcastRows``.
Otherwise the join shuffles, and hot keys are salted to spread their rows across many tasks.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr

BROADCAST_SETTING = "spark.trisketch.broadcastRows"
DEFAULT_BROADCAST_ROWS = 1_000_000

# Bounds both the number of hot keys and the replication factor of their matching rows. Less frequent
# keys that still cause skew on a very large cluster are left to Spark's adaptive skew join.
MAX_SALTS = 1024


@dataclass(frozen=True)
class Sized:
    """A DataFrame with a known upper bound on its row count."""

    frame: DataFrame
    rows: int

    @property
    def small(self) -> bool:
        """Whether the DataFrame is small enough to broadcast."""
        return self.rows <= _broadcast_limit(self.frame.sparkSession)

    def select(self, *expressions: str) -> "Sized":
        """Project SQL expressions, preserving the row count bound."""
        return Sized(self.frame.selectExpr(*expressions), self.rows)

    def join_side(self) -> DataFrame:
        """Return the DataFrame, hinted with the cheapest join strategy that its size allows.

        Prefer a broadcast join, then a shuffle hash join, which avoids sorting the other side.
        Fall back to Spark's sort-merge join, which can spill to disk.
        """
        spark = self.frame.sparkSession
        if self.small:
            return broadcast(self.frame)
        if self.rows <= 2 * _broadcast_limit(spark) * shuffle_partitions(spark):
            return self.frame.hint("shuffle_hash")
        return self.frame


class HotKeys:
    """Lazily detects the keys that would each fill at least a quarter of a shuffle partition.

    Each row has weight 1, or the value of the ``load`` column if the input has one row per key.
    At most ``2 * MAX_SALTS`` keys can exceed the threshold.
    """

    def __init__(
        self, frame: DataFrame, keys: Sequence[str], load: str | None = None
    ) -> None:
        self._frame = frame
        self._keys = keys
        self._load = load

    def test(self, *columns: str) -> str:
        """Return a SQL predicate that is true where the leading columns contain a hot key."""
        if not self._fingerprints:
            return "false"
        literals = ", ".join(f"{fingerprint}L" for fingerprint in self._fingerprints)
        return f"xxhash64({', '.join(columns[: len(self._keys)])}) IN ({literals})"

    @cached_property
    def _fingerprints(self) -> list[int]:
        loads = self._frame.selectExpr(
            f"xxhash64({', '.join(self._keys)}) AS fingerprint",
            f"{self._load or '1L'} AS load",
        )
        if self._load is None:
            loads = loads.groupBy("fingerprint").agg(expr("sum(load) AS load"))
        max_hot_keys = 2 * salt_count(loads.sparkSession)
        hot_keys = loads.filter(
            col("load") > loads.selectExpr(f"sum(load) / {max_hot_keys}").scalar()
        )
        return sorted(row.fingerprint for row in hot_keys.collect())


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, before adaptive coalescing."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def salt_count(spark: SparkSession) -> int:
    """Return the number of salt buckets per hot key."""
    return min(2 * shuffle_partitions(spark), MAX_SALTS)


def lookup_join(
    frame: DataFrame,
    lookup_table: Sized,
    keys: Sequence[str],
    hot_keys: HotKeys | None = None,
    how: str = "left",
    where: Column | None = None,
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table that has few rows per key.

    ``hot_keys`` supplies known skewed values of the leading join keys. If omitted, they are detected
    when the lookup table is too large to broadcast. ``where`` is an additional join condition.
    """
    is_hot = (
        "false"
        if lookup_table.small
        else (hot_keys or HotKeys(frame, keys)).test(*keys)
    )
    return salted_join(
        frame, lookup_table.join_side(), keys, hot_left=is_hot, how=how, where=where
    )


def prefilter_by_keys(
    frame: DataFrame, key_table: Sized, keys: Sequence[str]
) -> DataFrame:
    """Filter with a broadcast semi join, or return all rows if ``key_table`` is too large.

    This avoids shuffling all of a large table in a later join or aggregation with a small one.
    """
    if not key_table.small:
        return frame
    return frame.join(broadcast(key_table.frame.select(*keys)), list(keys), "left_semi")


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    *,
    hot_left: str,
    hot_right: str = "false",
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Join two DataFrames, salting hot keys and replicating their matching rows on the other side.

    ``hot_left`` and ``hot_right`` are SQL predicates that identify the skewed keys on each side; the
    right takes precedence. ``hot_right`` replicates left rows, so it requires an inner join.
    """
    if hot_left == hot_right == "false":
        return _join(left, right, keys, how, where)
    if hot_right != "false" and how != "inner":
        raise ValueError("only an inner join can split keys that are hot on the right")
    if any(left.schema[key].dataType != right.schema[key].dataType for key in keys):
        raise TypeError(
            "both sides need the same key types to agree on which keys are hot"
        )
    hot_left = f"({hot_left}) AND NOT ({hot_right})"
    n_salts = salt_count(left.sparkSession)
    left = _add_salt(left, n_salts, split=hot_left, copy=hot_right)
    right = _add_salt(right, n_salts, split=hot_right, copy=hot_left)
    return _join(left, right, [*keys, "_salt"], how, where).drop("_salt")


def _broadcast_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_ROWS)))


def _add_salt(frame: DataFrame, n_salts: int, split: str, copy: str) -> DataFrame:
    # The salt depends only on the row's content, so a retried task sends it to the same partition.
    salt_expr = f"if({split}, int(pmod(xxhash64(*), {n_salts})), 0)"
    return frame.selectExpr(
        "*",
        f"explode(if({copy}, sequence(0, {n_salts - 1}), array({salt_expr}))) AS _salt",
    )


def _join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    where: Column | None,
) -> DataFrame:
    if where is None:
        return left.join(right, list(keys), how)
    key_aliases = {key: f"_right_{key}" for key in keys}
    keys_match = expr(
        " AND ".join(f"{key} = {alias}" for key, alias in key_aliases.items())
    )
    return left.join(
        right.withColumnsRenamed(key_aliases), keys_match & where, how
    ).drop(*key_aliases.values())
