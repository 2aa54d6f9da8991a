"""Run several h-index iterations in one query plan without materializing intermediate results."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from trisketch.operators.graph.seating import MembershipSpec

SETTINGS = {
    # Let identical steps share generated code, so it is compiled and JIT-warmed only once.
    "spark.sql.codegen.useIdInClassName": "false",
    # Membership rows compress so well that the default 1 MB minimum would leave most cores idle.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
}


def relax(
    groups: DataFrame, spec: MembershipSpec, steps: int, level_sql: Callable[[str], str]
) -> DataFrame:
    """Cap each group's ``floor`` at its members' minimum h-index, for ``steps`` iterations.

    The ``active`` bitmask selects the memberships to process and must cover all of a member's rows
    or none. Those rows are shuffled to one task, so hot keys should be excluded. Groups with no
    active membership are dropped, and other columns are preserved. ``level_sql`` builds the SQL
    that converts an h-index to a level.
    """
    group_cols = groups.drop("floor").columns
    member_cols = [f"member_{i}" for i in range(len(spec.member))]
    member_exprs = list(map("{} AS {}".format, spec.member_in("seat"), member_cols))
    slot_indices = ", ".join(spec.each("{i}"))
    by_member = f"PARTITION BY {', '.join(member_cols)}"
    min_floor = expr(f"min(least(floor, {level_sql('held')})) AS floor")
    for _ in range(steps):
        groups = (
            groups.selectExpr("*", f"explode(array({slot_indices})) AS seat")
            .filter("getbit(active, seat) = 1")
            .selectExpr("*", *member_exprs)
            .selectExpr(
                "*", f"row_number() OVER ({by_member} ORDER BY floor DESC) AS place"
            )
            .selectExpr("*", f"sum(int(floor >= place)) OVER ({by_member}) AS held")
            .groupBy(group_cols)
            .agg(min_floor)
        )
    return groups
