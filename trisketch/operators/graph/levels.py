"""Fixed-point h-index iteration for k-core and k-truss decomposition.

Both operate on *members* of small *groups*: vertices of edges, or edges of triangles. A group's
``floor`` is the largest k such that each of its members belongs to k groups with a floor of at
least k. Each floor is initialized to the minimum group count among the group's members. A sweep
computes the h-index of each member's floors and caps those floors at it, repeating until
convergence (following Sariyuce, Seshadhri and Pinar, 2018). A floor is always an upper bound on its
final value, so update order does not matter.

Large inputs are processed in ``blocks``, where an update costs a few bytes but propagates only one
step per sweep. The rest of this module is row-based. It handles small inputs and finishes large
ones that have not converged after ``BLOCK_SWEEPS``.

The initial steps update most floors, so they run as one plan over all groups. The groups are then
stored as one row per membership (``seat``), partitioned by member hash (``folder``). A sweep reads
only the partitions of its *frontier*, the members of the groups updated in the previous sweep. Once
the frontier is too small to keep all cores busy, its neighbourhood is extracted as a subgraph and
iterated several times in one sweep. Updates that would cascade slowly along a chain are applied all
at once using connected components.
"""

import itertools
from collections.abc import Iterable, Sequence
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, max_by, monotonically_increasing_id

from trisketch.operators.graph.blocks import BlockStore
from trisketch.operators.graph.components import connected_components
from trisketch.operators.graph.relaxation import SETTINGS, relax
from trisketch.operators.graph.seating import MembershipSpec
from trisketch.plans.combine import stack
from trisketch.plans.joins import HotKeys, Sized, lookup_join, prefilter_by_keys
from trisketch.plans.scratch import MaterializedTable, materialize
from trisketch.plans.settings import defaults

# Inputs with more memberships than this use the block-based implementation.
FEW_SEATS = 200_000
BLOCK_SWEEPS = 400

SEATS_PER_FOLDER = 1_000_000
MAX_FOLDERS = 2**14
CHANGES_PER_TASK = 50_000

OPENING_STEPS = 6
# Frontiers with at most this many members per core are expanded a few hops and run several steps.
NARROW_PER_CORE = 4000
CUT_OUT_HOPS, CUT_OUT_STEPS = 2, 8
CUT_OUT_SEATS_PER_TASK = 50_000

# Chain detection scans all groups, so it runs only at this interval.
SWEEPS_PER_CHAIN_SEARCH = 32


def compute_member_levels(
    groups: DataFrame, spec: MembershipSpec, needed: int | None = None
) -> DataFrame:
    """Return ``(*member, level, groups)``: each member's highest final floor and group count.

    If ``needed`` is set, only groups that reach that floor count, and levels are capped at it.
    """
    numbered = materialize(
        groups.withColumn("id", monotonically_increasing_id()), "numbered"
    )
    groups = numbered.frame.drop("id")
    try:
        if numbered.rows * len(spec.seats) > FEW_SEATS:
            with closing(BlockStore(numbered, spec, needed)) as blocks:
                if blocks.settle(BLOCK_SWEEPS):
                    return blocks.members()
                groups = blocks.floors()
        memberships = spec.rows(
            compute_group_levels(groups, spec, needed), keep=["floor"]
        )
    finally:
        numbered.discard()
    agg_exprs = map(expr, ("max(floor) AS level", "count(*) AS groups"))
    return memberships.groupBy(*spec.member).agg(*agg_exprs)


def compute_group_levels(
    groups: DataFrame, spec: MembershipSpec, needed: int | None = None
) -> DataFrame:
    """Return the distinct ``groups`` with their final ``floor``.

    If ``needed`` is set, only groups that reach that floor are kept, and floors are capped at it.
    An existing ``floor`` column is used as the starting point and must not be below the final value.
    """
    with defaults(groups.sparkSession, SETTINGS):
        state = _LevelState(groups, spec, needed)
        for iteration in itertools.count(1):
            if not state.sweep(iteration):
                return state.current()


class _LevelState:
    """Materialized memberships and the pending ``(*group, before, floor)`` updates to them."""

    def __init__(
        self, groups: DataFrame, spec: MembershipSpec, needed: int | None
    ) -> None:
        self._seating = spec
        self._member = list(spec.member)
        self._needed = needed
        group_table = materialize(groups, "groups")
        members = materialize(
            spec.rows(group_table.frame).groupBy(self._member).count(), "members"
        )
        self._hot = HotKeys(members.frame, self._member, "count")
        self._n_members = members.rows
        self._n_groups = group_table.rows
        self._folders = _folder_count(
            groups.sparkSession, group_table.rows * len(spec.seats)
        )
        has_floor = "floor" in groups.columns
        self._stored = self._store(
            group_table.frame if has_floor else self._opening(group_table.frame)
        )
        self._changes: MaterializedTable | None = None
        self._pending: list[DataFrame] = []
        self._changes_read = 0
        group_table.discard()

    def current(self) -> DataFrame:
        """Return the current ``(*group, floor)`` rows with pending updates applied."""
        combined = stack(self._stored.frame.filter("seat = 0"), *self._pending)
        floors = combined.groupBy(self._seating.group).agg(expr("min(floor) AS floor"))
        return floors.filter("floor > 0")

    def sweep(self, iteration: int) -> int:
        """Run one sweep over the frontier and return the number of groups whose floor decreased."""
        updates = (
            self._verdicts(iteration)
            .groupBy(self._seating.group)
            .agg(
                *map(
                    expr,
                    ("min(floor) AS before", "min(level) AS floor", "true AS fresh"),
                )
            )
            .filter("floor < before")
        )
        partition_metrics = {
            f"folders_{i}": f"collect_set(if(fresh, {self._folder(member_cols)}, NULL))"
            for i, member_cols in enumerate(self._seating.seats)
        }
        changes = materialize(
            stack(updates, *self._pending),
            "changes",
            fresh="count(fresh)",
            **partition_metrics,
        )
        if self._changes:
            self._changes.discard()
        # Without coalescing, each sweep would add a small file and a task to every later sweep.
        pending = changes.frame.drop("fresh").coalesce(
            changes.rows // CHANGES_PER_TASK + 1
        )
        self._changes, self._pending = changes, [pending]
        # Compact updates into the membership table once rereading them has cost as much as a rewrite.
        self._changes_read += changes.rows
        if changes.metrics["fresh"] and self._changes_read > 2 * self._n_groups:
            outdated, self._stored = self._stored, self._store(self.current())
            self._pending, self._changes_read = [], 0
            outdated.discard()
        return changes.metrics["fresh"]

    def _opening(self, groups: DataFrame) -> DataFrame:
        """Compute the initial floors from the members that are not hot keys."""
        slots = enumerate(self._seating.seats)
        active_mask = " + ".join(
            f"if({self._hot.test(*cols)}, 0, {1 << i})" for i, cols in slots
        )
        floor = self._told_apart(f"{self._n_groups}L")
        initial = groups.selectExpr(
            "*", f"{active_mask} AS active", f"{floor} AS floor"
        )
        relaxed = relax(initial, self._seating, OPENING_STEPS, self._told_apart)
        return stack(relaxed, initial.filter("active = 0"))

    def _verdicts(self, iteration: int) -> DataFrame:
        """Return ``(*group, floor, level)`` updates, where ``level`` is the floor's new bound."""
        with_chains = iteration % SWEEPS_PER_CHAIN_SEARCH == 0
        if with_chains or self._changes is None:
            return self._one_step(
                self._open(range(self._folders)), self._n_members, with_chains
            )
        metrics = self._changes.metrics
        partitions = {
            p for name in self._seating.each("folders_{i}") for p in metrics[name]
        }
        frontier = Sized(
            self._seating.rows(self._changes.frame.filter("fresh")),
            metrics["fresh"] * len(self._seating.seats),
        )
        memberships = prefilter_by_keys(self._open(partitions), frontier, self._member)
        if not frontier.small:
            return self._one_step(memberships, self._n_members)
        frontier_limit = (
            NARROW_PER_CORE * memberships.sparkSession.sparkContext.defaultParallelism
        )
        # A subgraph pass leaves its interior converged, so first run one step to find what still changes.
        if frontier.rows > frontier_limit or iteration % 2:
            return self._one_step(memberships, frontier.rows)
        hot_memberships = memberships.filter(self._hot.test(*self._member))
        return stack(
            self._one_step(hot_memberships, frontier.rows),
            self._several_steps(memberships),
        )

    def _one_step(
        self, seats: DataFrame, n_members: int, with_chains: bool = False
    ) -> DataFrame:
        """Compute one step of updates from counts, using map-side aggregation to handle hot keys."""
        new_levels = self._overrated(seats)
        if with_chains:
            new_levels = stack(new_levels, self._chained(seats))
        joined = lookup_join(
            seats, Sized(new_levels, n_members), self._member, self._hot, "inner"
        )
        updates = joined.filter("coalesce(before, floor) > level")
        return updates.select(*self._seating.group, "floor", "level")

    def _several_steps(self, seats: DataFrame) -> DataFrame:
        """Compute updates by iterating on the members' neighbourhood subgraph, excluding hot keys."""
        is_not_hot = f"NOT ({self._hot.test(*self._member)})"
        for _ in range(CUT_OUT_HOPS):
            adjacent = self._seating.rows(seats.filter(is_not_hot)).distinct()
            neighbors = materialize(
                adjacent, "near", folders=f"collect_set({self._folder(self._member)})"
            )
            if neighbors.rows and neighbors.small:
                seats = prefilter_by_keys(
                    self._open(neighbors.metrics["folders"]), neighbors, self._member
                )
        agg_exprs = ("bit_or(shiftleft(1, seat)) AS active", "min(floor) AS floor")
        groups = (
            seats.filter(is_not_hot)
            .groupBy(self._seating.group)
            .agg(*map(expr, agg_exprs))
        )
        subgraph = materialize(
            groups, "cut-out", seats="coalesce(sum(bit_count(active)), 0)"
        )
        num_tasks = subgraph.metrics["seats"] // CUT_OUT_SEATS_PER_TASK + 1
        initial = subgraph.frame.coalesce(num_tasks).withColumn("before", col("floor"))
        relaxed = relax(initial, self._seating, CUT_OUT_STEPS, self._told_apart)
        updates = relaxed.filter("floor < before")
        return updates.selectExpr(
            *self._seating.group, "before AS floor", "floor AS level"
        )

    def _store(self, groups: DataFrame) -> MaterializedTable:
        partition_sql = self._folder(self._seating.member_in("seat"))
        memberships = self._seats_of(
            groups.select(*self._seating.group, "floor").filter("floor > 0")
        )
        memberships = memberships.selectExpr("*", f"{partition_sql} AS folder")
        return materialize(
            memberships.hint("rebalance", "folder"), "seats", partition_by=["folder"]
        )

    def _seats_of(self, groups: DataFrame) -> DataFrame:
        slot_indices = ", ".join(self._seating.each("{i}"))
        return groups.selectExpr("*", f"explode(array({slot_indices})) AS seat")

    def _with_member(self, seats: DataFrame, before: str) -> DataFrame:
        member_exprs = map(
            "{} AS {}".format, self._seating.member_in("seat"), self._member
        )
        group_exprs = (*self._seating.group, "seat", "floor", f"{before} AS before")
        return seats.selectExpr(*member_exprs, *group_exprs)

    def _open(self, folders: Iterable[int]) -> DataFrame:
        """Read stored and pending ``(*member, *group, seat, floor, before)`` rows in ``folders``."""
        in_clause = f"IN ({', '.join(map(str, sorted(folders)))})"
        memberships = self._with_member(
            self._stored.frame.filter(f"folder {in_clause}"), "bigint(NULL)"
        )
        for changes in self._pending:
            changed = self._with_member(self._seats_of(changes), "before")
            memberships = memberships.union(
                changed.filter(f"{self._folder(self._member)} {in_clause}")
            )
        return memberships

    def _tallies(self, seats: DataFrame) -> DataFrame:
        """Return ``(*member, floor, n)``: each member's current group count per floor."""
        deltas_sql = (
            "inline(array(struct(floor, 1 AS n), struct(before AS floor, -1 AS n)))"
        )
        deltas = seats.selectExpr(*self._member, deltas_sql).filter("floor > 0")
        return (
            deltas.groupBy(*self._member, "floor")
            .agg(expr("sum(n) AS n"))
            .filter("n > 0")
        )

    def _overrated(self, seats: DataFrame) -> DataFrame:
        """Return ``(*member, level)`` for members whose h-index is below their highest floor."""
        cumulative_count = (
            f"sum(n) OVER (PARTITION BY {', '.join(self._member)} ORDER BY floor DESC)"
        )
        return (
            self._tallies(seats)
            .selectExpr("*", f"least(floor, {cumulative_count}) AS held")
            .groupBy(self._member)
            .agg(
                expr(f"{self._told_apart('max(held)')} AS level"),
                F.max("floor").alias("top"),
            )
            .filter("level < top")
            .drop("top")
        )

    def _chained(self, seats: DataFrame) -> DataFrame:
        """Return ``(*member, level)`` for members whose level will drop in a cascade.

        A member with exactly enough groups for its level drops as soon as another member at that
        level does, if they share a group that supports both. One member with too few groups
        therefore lowers its entire connected component of such members.
        """
        deficit_node = -1
        by_member = self._tallies(seats).groupBy(self._member)
        critical = materialize(
            by_member.agg(
                F.max("floor").alias("level"), max_by("n", "floor").alias("held")
            )
            .filter("held <= level")
            .selectExpr(
                "*",
                f"if(held < level, {deficit_node}, monotonically_increasing_id()) AS node",
            ),
            "tight",
        )
        nodes = self._seating.each("if(level_{i} = floor, node_{i}, NULL)")
        joined = self._seating.attach(
            self.current(), critical, self._hot, node="node", level="level"
        )
        links = joined.selectExpr(
            f"{_least_sql(nodes)} AS src", f"explode(array({', '.join(nodes)})) AS dst"
        )
        reachable = connected_components(links).filter(
            f"component = {deficit_node} AND vertex <> {deficit_node}"
        )
        affected = critical.frame.filter(f"node <> {deficit_node}").join(
            reachable.toDF("node", "cause"), "node"
        )
        return affected.selectExpr(
            *self._member, f"{self._told_apart('level - 1')} AS level"
        )

    def _folder(self, member: Sequence[str]) -> str:
        return f"int(pmod(xxhash64({', '.join(member)}), {self._folders}))"

    def _told_apart(self, level: str) -> str:
        return (
            f"if({level} >= {self._needed}, {self._needed}L, 0L)"
            if self._needed
            else level
        )


def _folder_count(spark: SparkSession, seats: int) -> int:
    """Choose enough partitions (one read task each) to use every core, unless the table is tiny."""
    min_partitions = min(2 * spark.sparkContext.defaultParallelism, seats // 10_000)
    return min(max(seats // SEATS_PER_FOLDER + 1, min_partitions), MAX_FOLDERS)


def _least_sql(values: Sequence[str]) -> str:
    return f"least({', '.join(values)})"
