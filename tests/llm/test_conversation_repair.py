"""Test conversation repair against an exhaustive edit search. All malformed chats are synthetic."""

import math
import random
import re
import subprocess
import sys
from functools import cache
from itertools import product

import pytest
from pyspark import cloudpickle

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_conversations_df,
    group_sorted_turns,
)
from trisketch.llm import conversation_repair
from trisketch.llm.conversation_repair import (
    FAULTS,
    repair_conversations,
    build_repair_report,
    extract_repaired_turns,
)
from trisketch.llm.role_grammar import ACCEPTED, START, EditCosts, cheapest_edits

VALID_ROLE_PATTERN = re.compile("(s?(ua)+)?")
WHITE_SPACE = " \t\n\x0b\x0c\r"
COSTS = [EditCosts(), EditCosts(3, 4, 1, 1), EditCosts(1, 1, 1, 0)]


@cache
def least_repair(shape, costs, roles="", inserts=0):
    """Return the minimum ``(cost, audit)`` over valid repairs with up to two consecutive inserts."""
    candidates = [(math.inf, "")]
    if not any(
        VALID_ROLE_PATTERN.fullmatch(roles + suffix) for suffix in ("", "a", "ua")
    ):
        return candidates[0]
    transitions = [("I", costs.insert, role, shape) for role in "ua" if inserts < 2]
    if shape:
        turn, rest = shape[0], shape[1:]
        transitions.append(("D", costs.delete, "", rest))
        if turn != "-":
            penalty = costs.truncated * turn.isupper()
            transitions.append(("K", penalty, turn.lower(), rest))
            transitions += [("R", penalty + costs.rerole, role, rest) for role in "ua"]
    elif VALID_ROLE_PATTERN.fullmatch(roles):
        candidates.append((0, ""))
    for edit, edit_cost, role, rest in transitions:
        cost, audit = least_repair(
            rest, costs, roles + role, (inserts + 1) * (edit == "I")
        )
        candidates.append((edit_cost + cost, edit + audit))
    return min(candidates)


def expected_faults(turns):
    seen = set()
    for _, role, text in turns:
        last_char = text.strip(WHITE_SPACE)[-1:]
        checks = (not last_char, (role, text) in seen, last_char not in ".!?")
        yield next((fault for fault, detected in zip(FAULTS, checks) if detected), None)
        seen.add((role, text))


def expected_repair(turns, costs=EditCosts()):
    """Return the report metrics and repaired ``(role, text)`` turns, recursing on the last role."""
    faults = list(expected_faults(turns))

    @cache
    def find_best_repair(i, last_role, inserts):
        next_role = "assistant" if last_role == "u" else "user"
        candidates = [(0, "", ())] if i == len(turns) and last_role in ("", "a") else []

        def try_edit(edit, edit_cost, emitted, *state):
            if suffix := find_best_repair(*state):
                candidates.append(
                    (edit_cost + suffix[0], edit + suffix[1], (*emitted, *suffix[2]))
                )

        if inserts < 2:
            try_edit("I", costs.insert, [(next_role, "")], i, next_role[0], inserts + 1)
        if i < len(turns):
            _, role, text = turns[i]
            try_edit("D", costs.delete, [], i + 1, last_role, 0)
            if faults[i] in (None, "truncated"):
                penalty = costs.truncated * bool(faults[i])
                try_edit(
                    "R",
                    penalty + costs.rerole,
                    [(next_role, text)],
                    i + 1,
                    next_role[0],
                    0,
                )
                if role[:1] == next_role[0] or role[:1] == "s" and not last_role:
                    try_edit("K", penalty, [(role, text)], i + 1, role[0], 0)
        return min(candidates, default=None)

    for i, last_role in product(reversed(range(len(turns))), ("", "s", "u", "a")):
        find_best_repair(i, last_role, 0)
    turn_numbers = {turn for turn, _, _ in turns} - {None}
    n_gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    role_pairs = (
        first[1][:1] + second[1][:1] for first, second in zip(turns, turns[1:])
    )
    n_illegal = sum(pair not in ("su", "ua", "au") for pair in role_pairs)
    cost, audit, repaired = find_best_repair(0, "", 0)
    return (n_gaps, *map(faults.count, FAULTS), n_illegal, cost, audit), list(repaired)


def make_malformed_chats(seed, lengths):
    rng = random.Random(seed)
    roles = ["user", "assistant"] * 4 + ["system", "tool", "admin", "User", None]
    return [
        (
            conv_id or None,
            rng.choice([None, *range(length + 2)]),
            rng.choice(roles),
            rng.choice(
                [
                    rng.choice(EDGE_CASE_TEXTS),
                    "Again.",
                    *[f"Line {rng.random()}?\n"] * 5,
                ]
            ),
        )
        for conv_id, length in enumerate(lengths)
        for _ in range(length)
    ]


@pytest.mark.parametrize("costs", COSTS)
def test_parser_finds_minimum_cost_repair(costs):
    shapes = [
        "".join(shape) for n in range(4) for shape in product("suaoSUA-", repeat=n)
    ]
    rng = random.Random(0)
    for shape in shapes + ["".join(rng.choices("suuaaoUA-", k=8)) for _ in range(100)]:
        actual = cheapest_edits(shape, START, costs)[ACCEPTED]
        assert actual[:2] == least_repair(shape, costs), shape


@pytest.mark.parametrize(
    ("costs", "task_load", "fan_in"),
    [*product(COSTS[:2], [4096], [1024]), *product(COSTS, [3], [1024, 4])],
)
def test_report_and_turns_are_independent_of_partitioning(
    spark, monkeypatch, costs, task_load, fan_in
):
    monkeypatch.setattr(conversation_repair, "FAN_IN", fan_in)
    rows = make_malformed_chats(1, [7, 120, 40, *range(1, 10), *range(1, 10)])
    rows += [*rows[:12], (3, 1, "user", "long " * 9000 + "!")]
    sections = repair_conversations(
        create_conversations_df(spark, rows), costs, task_load
    )
    expected = {
        conv_id: expected_repair(turns, costs)
        for conv_id, turns in group_sorted_turns(rows).items()
    }
    report = {row.conv_id: row[1:] for row in build_repair_report(sections).collect()}
    assert report == {conv_id: metrics for conv_id, (metrics, _) in expected.items()}
    turns = extract_repaired_turns(sections).orderBy("turn").collect()
    for conv_id, (metrics, repaired) in expected.items():
        conv_turns = [turn for turn in turns if turn.conv_id == conv_id]
        assert [(turn.turn, (turn.role, turn.text)) for turn in conv_turns] == list(
            enumerate(repaired)
        )
        assert "".join(turn.edit for turn in conv_turns) == metrics[-1].replace("D", "")
        assert VALID_ROLE_PATTERN.fullmatch(
            "".join(turn.role[0] for turn in conv_turns)
        )


def test_repairs_example_conversation(spark):
    rows = [
        (1, 0, "system", "Be kind."),
        (1, 1, "user", "Hi!"),
        (1, 1, "user", "Hi!"),
        (1, 2, "user", "Hello."),
        (1, 5, "user", "And the"),
        (1, 6, "assistant", " \n"),
    ]
    sections = repair_conversations(create_conversations_df(spark, rows))
    assert tuple(build_repair_report(sections).first()) == (
        1,
        2,
        1,
        1,
        1,
        3,
        7,
        "KKDRDD",
    )
    assert [turn[1:] for turn in extract_repaired_turns(sections).collect()] == [
        (0, "system", "Be kind.", "K", 0),
        (1, "user", "Hi!", "K", 1),
        (2, "assistant", "Hello.", "R", 2),
    ]


def test_large_conversation_with_duplicates_is_split_into_sections(shuffling):
    turns = shuffling.range(30_000).selectExpr(
        "1L AS conv_id",
        "least(id, 20000) AS turn",
        "if(id % 2 = 0 OR id > 20000, 'user', 'assistant') AS role",
        "least(id, 20000) || '.' AS text",
    )
    sections = repair_conversations(turns, task_load=1000)
    assert sections.selectExpr("count(*)", "max(size(given))").first() == (30, 1000)
    report = build_repair_report(sections).first()
    assert (report.duplicate, report.illegal, report.cost) == (9999, 9999, 20_000)
    assert report.audit == "K" * 20_000 + "D" * 10_000


def test_handles_extreme_turn_numbers_and_empty_input(spark):
    rows = [(1, -(2**63), "user", "A."), (1, 2**63 - 1, "assistant", "B.")]
    assert build_repair_report(
        repair_conversations(create_conversations_df(spark, rows))
    ).first()[1:] == (None, *[0] * 5, "KK")
    assert (
        build_repair_report(
            repair_conversations(create_conversations_df(spark, []))
        ).collect()
        == []
    )


def test_pickled_parser_runs_without_library_installed():
    pickled_task = cloudpickle.dumps((cheapest_edits, ("uu", START, EditCosts())))
    worker_script = (
        "import pickle, sys; sys.modules['trisketch'] = None; "
        "parse, arguments = pickle.load(sys.stdin.buffer); "
        f"print(parse(*arguments)[{ACCEPTED}].audit)"
    )
    assert (
        subprocess.check_output(
            [sys.executable, "-c", worker_script], input=pickled_task
        ).strip()
        == b"KR"
    )


def test_rejects_zero_insert_cost():
    with pytest.raises(ValueError, match="insert"):
        EditCosts(insert=0)
