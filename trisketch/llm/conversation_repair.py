"""Detect faulty turns in conversations and repair role sequences with minimum-cost edits.

A valid conversation is empty, or consists of user/assistant exchanges after at most one system
turn; roles are identified by their first letter. The edits are Keep, Rerole, Delete and Insert, and
the *audit* string lists their initials. Cost ties go to the audit that sorts first in ASCII order.

Spark orders the turns, detects faults and applies the edits. The parser in ``role_grammar`` only
receives the *shape*: one letter per turn. A long conversation is parsed in sections, each from
every possible entry stack; the resulting transitions determine which stacks the best overall parse
passes through. Transitions are merged by tree aggregation, so no task receives them for more than
``FAN_IN`` sections.
"""

from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat_ws,
    create_map,
    expr,
    inline,
    left,
    lit,
    regexp_count,
    right,
    rtrim,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from trisketch.llm.conversations import (
    JOIN_KEY_SQL,
    TURN_ORDER,
    MAX_TASK_LOAD,
    process_by_length,
)
from trisketch.llm.prefix_sums import with_group_sums
from trisketch.llm.role_grammar import (
    ACCEPTED,
    MUST_DELETE,
    NEW_ROLES,
    STACKS,
    START,
    EditCosts,
    cheapest_edits,
)
from trisketch.plans.scratch import materialize

FAULTS = ("blank", "duplicate", "truncated")
FAN_IN = 1024

_WHITE_SPACE = " \t\n\x0b\x0c\r"
_SENTENCE_ENDS = (".", "!", "?")
_SHAPES_REMEMBERED = 4096

# A section's best transition between two stacks; ``rank`` orders audits with the same entry stack.
_PASSAGE = pa.struct(
    dict.fromkeys(("entry", "exit", "cost", "rank", "turns"), pa.int64())
)
_WAYS = from_arrow_type(
    pa.struct(
        {
            "conversation": pa.string(),
            "section": pa.int64(),
            "passages": pa.list_(_PASSAGE),
        }
    )
)
_ROUTES = "conversation string, section long, entry long, exit long, first_turn long"
_EDITS = pa.struct({"cost": pa.int64(), "audit": pa.string(), "roles": pa.string()})


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), task_load: int = MAX_TASK_LOAD
) -> DataFrame:
    """Repair conversations, returning ``(conv_id, section, given, cost, audit, repaired)``.

    There is one row per section, and most conversations have a single section.

    ``given`` lists the input turns ``(turn, role, text, fault)``. The fault is the first match of:
    ``blank`` if it is only whitespace, ``duplicate`` if an earlier turn has the same role and text,
    and ``truncated`` if it does not end in ``.``, ``!`` or ``?``. The first two are always deleted.

    ``repaired`` lists the output turns ``(turn, role, text, edit, given_turn)``, numbered from 0
    across the conversation; inserted turns have empty text. Empty input produces no rows; see
    ``trisketch.llm.conversations`` for the handling of nulls, ties and duplicate rows.
    """

    def process(rows: DataFrame, spread: bool) -> DataFrame:
        sections = _build_sections(_with_faults(rows, spread), task_load)
        routed = (
            _with_routes(sections, costs) if spread else _with_root_endpoints(sections)
        )
        return _apply(routed, costs)

    return process_by_length(turns, process, task_load)


def extract_repaired_turns(sections: DataFrame) -> DataFrame:
    """Flatten ``repair_conversations`` output to ``(conv_id, turn, role, text, edit, given_turn)``."""
    return sections.select("conv_id", inline("repaired"))


def build_repair_report(sections: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate sections into ``(conv_id, gaps, *FAULTS, illegal, cost, audit, *extra_aggs)``.

    ``gaps`` counts the turn numbers missing between the minimum and maximum, and is null on 64-bit
    overflow. ``illegal`` counts the invalid role transitions between adjacent turns.
    """
    # Only a section's minimum and maximum turn numbers can also appear in another section.
    bounds = "array_distinct(array_compact(array(array_min(given.turn), array_max(given.turn))))"
    interior_count = (
        f"sum(size(array_distinct(array_compact(given.turn))) - size({bounds}))"
    )
    distinct_count = (
        f"{interior_count} + size(array_distinct(flatten(collect_list({bounds}))))"
    )
    span = "cast(max(array_max(given.turn)) AS DECIMAL(20, 0)) - min(array_min(given.turn)) + 1"
    role_codes = array_join(
        transform("given", lambda turn: _role_code(turn["role"])), ""
    )
    return sections.groupBy("conv_id").agg(
        expr(f"try_cast(coalesce({span} - ({distinct_count}), 0) AS BIGINT) AS gaps"),
        *(
            expr(f"sum(size(filter(given, t -> t.fault = '{f}'))) AS {f}")
            for f in FAULTS
        ),
        regexp_count(concat_sections(role_codes), lit("(?!su|ua|au).(?=.)"))
        .cast("long")
        .alias("illegal"),
        F.sum("cost").alias("cost"),
        concat_sections(col("audit")).alias("audit"),
        *extra_aggs,
    )


def concat_sections(text: Column, separator: str = "") -> Column:
    """Aggregate per-section strings into one per conversation, in order and skipping nulls."""
    parts = sort_array(collect_list(struct("section", text.alias("part"))))
    return array_join(parts["part"], separator)


def _with_faults(rows: DataFrame, spread: bool) -> DataFrame:
    indexed = with_group_sums(rows, ["conv_id"], TURN_ORDER, col("load"), spread)
    indexed = indexed.selectExpr(
        "conv_id", "turn", "role", "text", "digest", "before AS place"
    )
    counted = with_group_sums(
        indexed, ["conv_id", "digest", "role"], ["place"], lit(1), spread
    )
    last_char = right(rtrim("text", lit(_WHITE_SPACE)), lit(1))
    fault = (
        when(last_char == "", "blank")
        .when(col("before") > 0, "duplicate")
        .when(~last_char.isin(*_SENTENCE_ENDS), "truncated")
    )
    return counted.withColumn("fault", fault)


def _role_code(role: Column) -> Column:
    initial = left(role, lit(1))
    return when(initial.isin("s", "u", "a"), initial).otherwise("o")


def _build_sections(rows: DataFrame, task_load: int) -> DataFrame:
    """Group turns by cumulative load into ``(conv_id, section, given, shape)``."""

    def encode_turn(turn: Column) -> Column:
        code = _role_code(turn["role"])
        when_valid = when(turn["fault"].isNull(), code)
        return when_valid.when(turn["fault"] == "truncated", upper(code)).otherwise(
            MUST_DELETE
        )

    indexed_turn = struct(
        "place", struct("turn", "role", "text", "fault").alias("turn")
    )
    return (
        rows.groupBy("conv_id", expr(f"place DIV {task_load} AS section"))
        .agg(sort_array(collect_list(indexed_turn))["turn"].alias("given"))
        .withColumn("shape", array_join(transform("given", encode_turn), ""))
    )


def _with_routes(sections: DataFrame, costs: EditCosts) -> DataFrame:
    """Add each section's ``entry`` stack, ``exit`` stack and ``first_turn`` in the best parse."""

    def compute_transitions(shape: str) -> list[tuple]:
        return [
            (entry, stack, edits.cost, rank, len(edits.audit) - edits.audit.count("D"))
            for entry in range(len(STACKS))
            for rank, (stack, edits) in enumerate(
                sorted(
                    cheapest_edits(shape, entry, costs).items(),
                    key=lambda item: item[1].audit,
                )
            )
        ]

    materialized = materialize(sections, "sections").frame
    keyed = materialized.selectExpr("*", JOIN_KEY_SQL)
    transitions = _make_shape_udf(compute_transitions, pa.list_(_PASSAGE))("shape")
    routes = _compute_routes(
        keyed.select("conversation", "section", transitions.alias("passages"))
    )
    return keyed.join(routes, ["conversation", "section"])


def _compute_routes(transitions: DataFrame) -> DataFrame:
    """Compute ``(conversation, section, entry, exit, first_turn)`` from section transitions.

    Each group of ``FAN_IN`` sections (a ``chapter``) is merged into one set of transitions. The
    route across groups is computed recursively, and fixes the entry and exit stacks of the route
    within each group.
    """
    grouped = transitions.selectExpr("*", f"section DIV {FAN_IN} AS chapter")
    materialized = materialize(grouped, "passages", last="max(chapter)")
    keys = ["conversation", "chapter"]
    if materialized.metrics["last"]:
        merged = materialized.frame.groupBy(keys).applyInArrow(
            _merge_section_transitions, _WAYS
        )
        endpoints = _compute_routes(merged).withColumnRenamed("section", "chapter")
        with_endpoints = materialized.frame.join(endpoints, keys)
    else:
        with_endpoints = _with_root_endpoints(materialized.frame)
    routes = with_endpoints.groupBy(keys).applyInArrow(_find_best_route, _ROUTES)
    return materialize(routes, "routes").join_side()


def _with_root_endpoints(rows: DataFrame) -> DataFrame:
    return rows.selectExpr(
        "*", f"{START}L AS entry", f"{ACCEPTED}L AS exit", "0L AS first_turn"
    )


class _Way(NamedTuple):
    """A parse path through consecutive sections, ending at ``stack``. The best path sorts first."""

    cost: int
    rank: int
    turns: int
    stack: int
    before: "_Way | None"


def _find_best_paths(sections: list[list[dict]], entry: int) -> dict[int, _Way]:
    """Find the best path from ``entry`` to each reachable stack across consecutive sections."""
    paths = {entry: _Way(0, 0, 0, entry, None)}
    for transitions in sections:
        best = {}
        for start, stack, cost, rank, turns in map(dict.values, transitions):
            if path := paths.get(start):
                combined_rank = path.rank * (ACCEPTED + 1) + rank
                candidate = _Way(
                    path.cost + cost, combined_rank, path.turns + turns, stack, path
                )
                best[stack] = min(candidate, best.get(stack, candidate))
        by_audit = sorted(best.values(), key=lambda path: path.rank)
        paths = {
            path.stack: path._replace(rank=rank) for rank, path in enumerate(by_audit)
        }
    return paths


def _merge_section_transitions(chapter: pa.Table) -> pa.Table:
    """Merge the transitions of consecutive sections into transitions for the whole group."""
    sections = chapter.sort_by("section")["passages"].to_pylist()
    transitions = [
        (entry, path.stack, path.cost, path.rank, path.turns)
        for entry in range(len(STACKS))
        for path in _find_best_paths(sections, entry).values()
    ]
    key_columns = {
        "conversation": chapter["conversation"][:1],
        "section": chapter["chapter"][:1],
    }
    return pa.table(
        key_columns | {"passages": pa.array([transitions], pa.list_(_PASSAGE))}
    )


def _find_best_route(chapter: pa.Table) -> pa.Table:
    """Backtrack the best path through a group to find each section's entry and exit stacks."""
    chapter = chapter.sort_by("section")
    entry, end, first_turn = (
        chapter[name][0].as_py() for name in ("entry", "exit", "first_turn")
    )
    backtrace = [_find_best_paths(chapter["passages"].to_pylist(), entry)[end]]
    while backtrace[-1].before:
        backtrace.append(backtrace[-1].before)
    stacks = [path.stack for path in reversed(backtrace)]
    first_turns = [first_turn + path.turns for path in reversed(backtrace)]
    route = {"entry": stacks[:-1], "exit": stacks[1:], "first_turn": first_turns[:-1]}
    return pa.table(
        {name: chapter[name] for name in ("conversation", "section")} | route
    )


def _apply(sections: DataFrame, costs: EditCosts) -> DataFrame:
    """Parse each section from its entry stack to its exit stack, and apply the edits."""

    def parse(parser_input: str) -> tuple:
        entry, stack, shape = parser_input.split()
        return cheapest_edits(shape, int(entry), costs)[int(stack)]

    role_map = create_map(*(lit(value) for pair in NEW_ROLES.items() for value in pair))

    def build_repaired_turn(step: Column, index: Column) -> Column:
        original, edit = step["given"], step["edit"]
        return struct(
            (col("first_turn") + index).alias("turn"),
            when(edit == "K", original["role"])
            .otherwise(role_map[step["role"]])
            .alias("role"),
            coalesce(original["text"], lit("")).alias("text"),
            edit.alias("edit"),
            original["turn"].alias("given_turn"),
        )

    # Align the input turns with the audit by padding each with one null per preceding insertion.
    aligned_turns = """flatten(zip_with(split(edits.audit, '[^I]'), given,
        (inserted, turn) -> concat(array_repeat(NULL, length(inserted)), array(turn))))"""
    steps = arrays_zip(
        split("edits.audit", "").alias("edit"),
        split("edits.roles", "").alias("role"),
        expr(aligned_turns).alias("given"),
    )
    output_steps = F.filter(steps, lambda step: step["edit"].isin("K", "R", "I"))
    edits = _make_shape_udf(parse, _EDITS)(concat_ws(" ", "entry", "exit", "shape"))
    return sections.withColumn("edits", edits).select(
        "conv_id",
        "section",
        "given",
        "edits.cost",
        "edits.audit",
        transform(output_steps, build_repaired_turn).alias("repaired"),
    )


def _make_shape_udf(
    func: Callable[[str], object], return_type: pa.DataType
) -> Callable[..., Column]:
    """Wrap a string function in an Arrow UDF, memoized as most conversations share a few shapes."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cached_func = lru_cache(_SHAPES_REMEMBERED)(func)
        for batch in batches:
            encoded = batch.dictionary_encode()
            results = [cached_func(shape) for shape in encoded.dictionary.to_pylist()]
            yield pa.array(results, return_type).take(encoded.indices)

    return arrow_udf(run, from_arrow_type(return_type))
