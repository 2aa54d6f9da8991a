"""Shared membership model for vertices in edges and edges in triangles."""

import itertools
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from trisketch.plans.joins import HotKeys, Sized, lookup_join


@dataclass(frozen=True)
class MembershipSpec:
    """Mapping between a member's key columns and the group columns that reference them.

    ``member`` holds the key columns, and ``seats`` holds one foreign key per position in the group.
    A group stores attribute ``x`` of the member at position i in the column ``x_i``.
    """

    member: tuple[str, ...]
    seats: tuple[tuple[str, ...], ...]

    @property
    def group(self) -> list[str]:
        """The key columns of a group."""
        return list(dict.fromkeys(itertools.chain(*self.seats)))

    def each(self, template: str) -> list[str]:
        """Format the template once per member position, substituting the index for ``{i}``."""
        return [template.format(i=i) for i in range(len(self.seats))]

    def attach(
        self, groups: DataFrame, table: Sized, hot_keys: HotKeys, **values: str
    ) -> DataFrame:
        """Join member attributes from ``table`` onto every position of every group."""
        for i, join_keys in enumerate(self.seats):
            key_exprs = (
                f"{name} AS {column}"
                for name, column in zip(self.member, join_keys, strict=True)
            )
            value_exprs = (f"{value} AS {name}_{i}" for name, value in values.items())
            groups = lookup_join(
                groups, table.select(*key_exprs, *value_exprs), join_keys, hot_keys
            )
        return groups

    def rows(self, groups: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Explode groups into one row per member, with its key and the ``keep`` SQL expressions."""
        structs = []
        for foreign_key in self.seats:
            key_exprs = (
                f"{column} AS {name}"
                for name, column in zip(self.member, foreign_key, strict=True)
            )
            structs.append(f"struct({', '.join(key_exprs)})")
        return groups.selectExpr(f"inline(array({', '.join(structs)}))", *keep)

    def member_in(self, position_col: str) -> list[str]:
        """Return SQL expressions for the key of the member indexed by ``position_col``."""
        cases = []
        for columns in zip(*self.seats):
            branches = (f"WHEN {i} THEN {column}" for i, column in enumerate(columns))
            cases.append(f"CASE {position_col} {' '.join(branches)} END")
        return cases


EDGE_ENDPOINTS = MembershipSpec(member=("vertex",), seats=(("src",), ("dst",)))
TRIANGLE_EDGES = MembershipSpec(
    member=("src", "dst"), seats=(("u", "v"), ("u", "w"), ("v", "w"))
)
