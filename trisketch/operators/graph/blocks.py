"""Block-partitioned fixed-point iteration of ``levels`` for large inputs, shuffling only updates.

Members are partitioned into blocks once. Each block stores the IDs of its members' groups and the
blocks that hold those groups' other memberships. In each iteration (sweep), a block applies its
incoming ``(group, floor)`` messages, where a floor is the group's current level. It then lowers the
floors that exceed its members' levels and sends the updates to the other blocks.

A hot member is not assigned to a single block: each of its memberships is co-located with another
membership of the same group. Its level is evaluated once the other members have converged, from
counts that Spark aggregates across blocks.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from trisketch.operators.graph.seating import MembershipSpec
from trisketch.plans.combine import stack
from trisketch.plans.joins import HotKeys
from trisketch.plans.packets import (
    PACKET_SCHEMA,
    iter_column_chunks,
    decode,
    encode,
    pack,
    runs,
    spans,
    unpack,
)
from trisketch.plans.scratch import MaterializedTable, materialize

SEATS_PER_BLOCK = 2_000_000
# Task startup costs more than a late iteration on one block, so each task handles several.
BLOCKS_PER_TASK = 4
GROUPS_AT_ONCE = 250_000
# Hot members are detected from a sample of one in this many groups.
HOT_SAMPLE = 64

_PARTS = f"{PACKET_SCHEMA}, kind STRING"


class BlockStore:
    """Stores the floors of a materialized ``(*group, id)`` table as ``(block, data, kind)`` rows.

    A block's ``layout`` and ``names`` are immutable. Its floors are a ``base`` snapshot, refreshed
    at doubling intervals, plus a ``shift`` delta. Layouts and snapshots are materialized and cached
    with the same partitioning as their messages (``mail``), so an iteration shuffles only deltas
    and messages. Call ``close`` to release them.
    """

    def __init__(
        self, groups: MaterializedTable, spec: MembershipSpec, needed: int | None
    ) -> None:
        self._groups = groups
        self._seating = spec
        self._needed = needed
        self._member = ", ".join(f"{name} BIGINT" for name in spec.member)
        column_indices = tuple(
            tuple(map(spec.group.index, columns)) for columns in spec.seats
        )
        self._rules = config = _BlockConfig(
            column_indices, needed, needed or min(groups.rows, 2**31 - 1)
        )
        spark = groups.frame.sparkSession
        cores = max(spark.sparkContext.defaultParallelism, 4)
        min_blocks = groups.rows * len(column_indices) / SEATS_PER_BLOCK
        self._tasks = cores * math.ceil(min_blocks / BLOCKS_PER_TASK / cores)
        self._count = num_blocks = self._tasks * math.ceil(min_blocks / self._tasks)
        # Block IDs would collide under hash partitioning, so map them to keys that balance tasks.
        keys = (
            spark.range(32 * num_blocks)
            .groupBy(expr(f"pmod(hash(id), {num_blocks})"))
            .min("id")
        )
        self._slot = (
            f"get(array({', '.join(f'{key}L' for _, key in keys.collect())}), block)"
        )
        sample = spec.rows(groups.frame.filter(f"hash(id) % {HOT_SAMPLE} = 0"))
        self._hot = HotKeys(sample, spec.member)
        self._crowded = HotKeys(sample, spec.member[:1])
        memberships = self._addressed().mapInArrow(
            lambda batches: _partition_memberships(batches, config), PACKET_SCHEMA
        )
        layouts = memberships.groupBy("block").applyInArrow(
            lambda table: _build_block_layout(table, config), _PARTS
        )
        self._built = materialize(layouts, "blocks", filled="collect_set(block)")
        self._filled = list(self._built.metrics["filled"])
        self._cached: dict[str, tuple[MaterializedTable, DataFrame]] = {}
        self._cache(self._built, "layout")
        self._last: MaterializedTable | None = None

    def settle(self, max_iterations: int) -> bool:
        """Run up to ``max_iterations`` iterations and return whether the floors converged."""
        active_blocks, caps = self._filled, {}
        for iteration in range(1, max_iterations + 1):
            refresh_base = iteration >= 4 and iteration.bit_count() == 1
            active_blocks = self._sweep(
                self._filled if refresh_base else active_blocks, caps, refresh_base
            )
            caps = {}
            if not active_blocks:
                active_blocks = self._filled
                caps = self._overrated_hot_members()
                if not caps:
                    return True
        return False

    def members(self) -> DataFrame:
        """Return ``(*member, level, groups)``: the maximum floor and count of positive floors."""
        schema = f"{self._member}, level BIGINT, groups BIGINT, hot BOOLEAN"
        rows = self._read(
            _Block.members, schema, self._built.frame.filter("kind = 'names'")
        )
        levels = materialize(rows, "levels").frame
        aggregates = map(expr, ("max(level) AS level", "sum(groups) AS groups"))
        hot_levels = (
            levels.filter("hot").groupBy(*self._seating.member).agg(*aggregates)
        )
        return stack(levels.filter("NOT hot").drop("hot"), hot_levels)

    def floors(self) -> DataFrame:
        """Return ``(*group, floor)`` for the positive floors as of the latest iteration."""
        floors = self._read(_Block.own_floors, "id BIGINT, floor BIGINT").filter(
            "floor > 0"
        )
        return materialize(
            self._groups.frame.join(floors, "id").drop("id"), "floors"
        ).frame

    def close(self) -> None:
        """Release the blocks. DataFrames returned by ``members`` and ``floors`` remain valid."""
        self._forget_last()
        for kind in list(self._cached):
            self._release(kind)

    def _addressed(self) -> DataFrame:
        """Assign a block to membership i of each group, as ``(id, *hot_i, *block_i, *group)``.

        Members with the same first column are co-located unless that value is a hot key. This
        avoids messages between two of a triangle's edges.
        """

        def block_sql(columns: Iterable[str]) -> str:
            return f"int(pmod(xxhash64({', '.join(columns)}), {self._count}))"

        member_keys = self._seating.seats
        group = self._seating.group
        hot_predicates = [self._hot.test(*key) for key in member_keys]
        hashed_blocks = (
            f"if({self._crowded.test(*key)}, {block_sql(key)}, {block_sql(key[:1])})"
            for key in member_keys
        )
        primary_blocks = [
            f"if({is_hot}, NULL, {hashed})"
            for is_hot, hashed in zip(hot_predicates, hashed_blocks)
        ]
        fallbacks = ", ".join([*primary_blocks, block_sql(group)])
        return self._groups.frame.selectExpr(
            "id",
            *(
                f"tinyint({is_hot}) AS hot_{i}"
                for i, is_hot in enumerate(hot_predicates)
            ),
            *(
                f"coalesce({primary}, {fallbacks}) AS block_{i}"
                for i, primary in enumerate(primary_blocks)
            ),
            *group,
        )

    def _sweep(
        self, busy: Iterable[int], caps: Mapping[tuple, int], refresh_base: bool
    ) -> list[int]:
        """Run the ``busy`` blocks to local convergence and return the blocks with new messages."""
        is_active = f"block IN ({', '.join(map(str, busy))})"
        state = self._carried()
        updated = self._apply(
            lambda block: block.sweep(caps, refresh_base), _PARTS, state, is_active
        )
        materialized = materialize(
            stack(
                updated, state.filter(f"NOT {is_active}").coalesce(self._count // 8 + 1)
            ),
            "sweep",
            busy="collect_set(if(kind = 'mail', block, NULL))",
        )
        self._forget_last()
        self._last = materialized
        if refresh_base:
            self._cache(materialized, "base")
        return list(materialized.metrics["busy"])

    def _overrated_hot_members(self) -> dict[tuple, int]:
        """Collect the levels of the few hot members whose maximum floor exceeds their level."""
        member = self._seating.member
        if self._hot.test(*member) == "false":
            return {}
        cumulative_count = (
            f"sum(n) OVER (PARTITION BY {', '.join(member)} ORDER BY floor DESC)"
        )
        levels = (
            self._read(_Block.hot_tallies, f"{self._member}, floor BIGINT, n BIGINT")
            .selectExpr("*", f"least(floor, {cumulative_count}) AS held")
            .groupBy(*member)
            .agg(F.max("held").alias("level"), F.max("floor").alias("top"))
            .filter("level < top")
        )
        return {row[:-2]: 0 if self._needed else row.level for row in levels.collect()}

    def _carried(self) -> DataFrame:
        if self._last:
            return self._last.frame.filter("kind <> 'base'")
        blocks = self._built.frame.filter("kind = 'layout'")
        return blocks.selectExpr("block", "binary('') AS data", "'start' AS kind")

    def _read(
        self, get_columns: Callable, schema: str, *extra_parts: DataFrame
    ) -> DataFrame:
        column_names = [field.split()[0] for field in schema.split(",")]
        parts = stack(self._carried(), *extra_parts)
        return self._apply(
            lambda block: pa.table(get_columns(block), column_names), schema, parts
        )

    def _apply(
        self, func: Callable, schema: str, parts: DataFrame, predicate: str = "true"
    ) -> DataFrame:
        """Apply ``func`` to blocks matching ``predicate``, built from the cache and ``parts``."""
        config = self._rules
        cached = stack(*(df for _, df in self._cached.values())).filter(predicate)
        cogrouped = cached.groupBy("slot").cogroup(
            self._dealt(parts.filter(predicate)).groupBy("slot")
        )
        return cogrouped.applyInArrow(
            lambda left, right: func(_Block(config, left, right)), schema
        )

    def _dealt(self, parts: DataFrame) -> DataFrame:
        return parts.selectExpr("*", f"{self._slot} AS slot").repartition(
            self._tasks, "slot"
        )

    def _cache(self, table: MaterializedTable, kind: str) -> None:
        df = self._dealt(table.frame.filter(f"kind = '{kind}'")).persist()
        # Spark only uses a cached table's partitioning once the cache has been populated.
        df.count()
        if kind in self._cached:
            self._release(kind)
        self._cached[kind] = table, df

    def _release(self, kind: str) -> None:
        table, df = self._cached.pop(kind)
        df.unpersist()
        table.discard()

    def _forget_last(self) -> None:
        if self._last and all(
            self._last is not table for table, _ in self._cached.values()
        ):
            self._last.discard()


@dataclass(frozen=True)
class _BlockConfig:
    """Each member's column indices within a group, the required floor and the initial floor."""

    seats: tuple[tuple[int, ...], ...]
    needed: int | None
    top: int


def _partition_memberships(
    batches: Iterator[pa.RecordBatch], config: _BlockConfig
) -> Iterator[pa.RecordBatch]:
    """Yield per-block packets of ``(id, hot, *block_i, *member)``, with one row per membership."""

    def interleave(columns: list[np.ndarray]) -> np.ndarray:
        return np.column_stack(columns).ravel()

    n = len(config.seats)
    for ids, *rest in iter_column_chunks(batches, GROUPS_AT_ONCE):
        hot, blocks, group = rest[:n], rest[n : 2 * n], rest[2 * n :]
        member = (
            interleave([group[index] for index in indices])
            for indices in zip(*config.seats)
        )
        all_blocks = (np.repeat(column, n) for column in blocks)
        yield pack(
            interleave(blocks), np.repeat(ids, n), interleave(hot), *all_blocks, *member
        )


def _build_block_layout(packets: pa.Table, config: _BlockConfig) -> pa.Table:
    """Encode a block's memberships sorted by member, with hot members last."""
    ids, hot, *rest = unpack(packets["data"].to_pylist())
    blocks = rest[: len(config.seats)]
    member = rest[len(config.seats) :]
    ids, first_indices, group_indices = np.unique(
        ids, return_index=True, return_inverse=True
    )
    order = np.lexsort((*reversed(member), hot.astype(bool)))
    starts, sizes = runs(*(column[order] for column in member))
    member_keys = [column[order[starts]] for column in member]
    is_hot = hot[order[starts]] > 0
    layout = encode(
        ids,
        group_indices[order],
        sizes,
        *(column[first_indices] for column in blocks),
        *(column[is_hot] for column in member_keys),
    )
    return _parts(
        packets["block"][0].as_py(), layout=layout, names=encode(*member_keys)
    )


def _parts(block: int, **data: bytes) -> pa.Table:
    blocks = pa.array([block] * len(data), pa.int32())
    return pa.table({"block": blocks, "data": list(data.values()), "kind": list(data)})


class _Block:
    """The in-memory state of one block within a Spark task."""

    def __init__(self, config: _BlockConfig, *tables: pa.Table) -> None:
        self._rules = config
        self._number = tables[0]["block"][0].as_py()
        self._data = {}
        for table in tables:
            for kind, data in zip(table["kind"].to_pylist(), table["data"].to_pylist()):
                self._data.setdefault(kind, []).append(data)
        self._ids, self._group_of, sizes, *rest = decode(*self._data["layout"])
        self._blocks = rest[: len(config.seats)]
        self._hot_names = rest[len(config.seats) :]
        self._sizes = sizes.astype(np.int64)
        self._n_light = len(sizes) - len(rest[-1])
        self._starts = np.cumsum(self._sizes) - self._sizes
        self._base = np.zeros(len(self._ids), np.int32)
        for data in self._data.get("base", ()):
            self._base += decode(data)[0]
        self._floors = self._base + (config.top if "start" in self._data else 0)
        for data in self._data.get("shift", ()):
            self._floors += decode(data)[0]

    def sweep(self, caps: Mapping[tuple, int], refresh_base: bool) -> pa.Table:
        """Apply messages and hot-member ``caps``; return updated floors and outgoing messages."""
        floors = self._floors
        changed = np.full(len(self._ids), "start" in self._data)
        if "mail" in self._data:
            ids, received_floors = unpack(self._data["mail"])
            groups = np.searchsorted(self._ids, ids)
            changed[groups[received_floors < floors[groups]]] = True
            np.minimum.at(floors, groups, received_floors.astype(np.int32))
        previous_floors = floors.copy()
        for key, groups in self._hot_members():
            if key in caps:
                above_cap = groups[floors[groups] > caps[key]]
                floors[above_cap], changed[above_cap] = caps[key], True
        while changed.any():
            changed = self._step(changed)
        lowered = np.flatnonzero(floors < previous_floors)
        blocks = np.column_stack([column[lowered] for column in self._blocks])
        send_mask = blocks != self._number
        send_mask[:, 1:] &= blocks[:, 1:] != blocks[:, :-1]
        groups = np.repeat(lowered, len(self._blocks))[send_mask.ravel()]
        messages = pa.table(pack(blocks[send_mask], self._ids[groups], floors[groups]))
        messages = messages.append_column(
            "kind", pa.array(["mail"] * len(messages), pa.string())
        )
        state = (
            {"base": encode(floors)}
            if refresh_base
            else {"shift": encode(floors - self._base)}
        )
        return pa.concat_tables([_parts(self._number, **state), messages])

    def members(self) -> list[np.ndarray]:
        """Return ``(*member, level, groups, hot)`` for members with at least one group left."""
        floors = self._floors[self._group_of].astype(np.int64)
        levels = np.maximum.reduceat(floors, self._starts)
        group_counts = np.add.reduceat(np.sign(floors), self._starts)
        is_hot = np.arange(len(levels)) >= self._n_light
        return [
            c[group_counts > 0]
            for c in (*unpack(self._data["names"]), levels, group_counts, is_hot)
        ]

    def own_floors(self) -> list[np.ndarray]:
        """Return ``(id, floor)`` for the groups whose first membership is in this block."""
        is_owned = self._blocks[0] == self._number
        return [
            column[is_owned].astype(np.int64) for column in (self._ids, self._floors)
        ]

    def hot_tallies(self) -> list[np.ndarray]:
        """Return ``(*member, floor, n)``: this block's group count per hot member and floor."""
        rows = [
            (*key, *floor_count)
            for key, groups in self._hot_members()
            for floor_count in zip(*np.unique(self._floors[groups], return_counts=True))
        ]
        return list(
            np.array(rows, np.int64).reshape(-1, len(self._hot_names) + 2).T.copy()
        )

    def _hot_members(self) -> Iterator[tuple[tuple, np.ndarray]]:
        keys = zip(*(column.tolist() for column in self._hot_names))
        for index, key in enumerate(keys, self._n_light):
            yield key, self._group_of[self._starts[index] :][: self._sizes[index]]

    def _step(self, changed: np.ndarray) -> np.ndarray:
        """Update levels of non-hot members in changed groups; return a mask of lowered groups."""
        is_affected = np.zeros(len(self._starts), bool)
        changed_memberships = np.flatnonzero(changed.take(self._group_of))
        is_affected[np.searchsorted(self._starts, changed_memberships, "right") - 1] = (
            True
        )
        members = np.flatnonzero(is_affected[: self._n_light])
        sizes = self._sizes[members]
        memberships = spans(self._starts[members], sizes)
        groups = self._group_of[memberships]
        member_indices = np.repeat(np.arange(len(members)), sizes)
        floors = self._floors[groups]
        sorted_floors = np.sort(member_indices << 32 | floors) & 0xFFFFFFFF
        descending_ranks = np.repeat(self._starts[members] + sizes, sizes) - memberships
        levels = np.bincount(
            member_indices[sorted_floors >= descending_ranks], minlength=len(members)
        ).astype(np.int32)
        levels[levels < (self._rules.needed or 0)] = 0
        exceeds_level = floors > levels[member_indices]
        lowered = np.zeros_like(changed)
        np.minimum.at(
            self._floors, groups[exceeds_level], levels[member_indices[exceeds_level]]
        )
        lowered[groups[exceeds_level]] = True
        return lowered
