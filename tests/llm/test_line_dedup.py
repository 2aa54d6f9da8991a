"""Tests for suffix array construction and deduplication of repeated line runs."""

import os
import random
from collections import Counter

import pytest

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    collect_row_counts,
    create_documents_df,
    id_order,
    get_python_plan_nodes,
)
from trisketch.llm.lcp_intervals import longest_earlier_matches
from trisketch.llm.line_dedup import (
    drop_repeated_lines,
    build_line_dedup_report,
    find_repeated_line_runs,
)
from trisketch.llm.suffix_array import suffix_array


def expected_report(rows, min_lines):
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: id_order(row[0])):
        lines = [] if text is None else text.split("\n")
        nonblank_indices = [
            i for i, line in enumerate(lines) if line.strip(" \t\x0b\x0c\r")
        ]
        removed_indices = set()
        for start in range(len(nonblank_indices) - min_lines + 1):
            run = tuple(lines[i] for i in nonblank_indices[start : start + min_lines])
            if run in seen:
                removed_indices.update(
                    range(
                        nonblank_indices[start],
                        [*nonblank_indices, len(lines)][start + min_lines],
                    )
                )
            seen.add(run)
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        results[doc_id, text] = (
            doc_id,
            None if text is None else deduped_text,
            len(lines),
            len(removed_indices),
        )
    return Counter(results[row] for row in rows)


def test_suffix_and_lcp_arrays_match_naive_sort(spark):
    rng = random.Random(3)
    sequences = [rng.choices([-5, 0, 7], k=rng.randint(1, 20)) for _ in range(25)]
    sequences += [
        [0] * 29,
        [0] * 4,
        [0, 7] * 11,
        sequences[0],
        sequences[1] + sequences[1][:5],
    ]
    rows = [
        (i, pos, len(s), x) for i, s in enumerate(sequences) for pos, x in enumerate(s)
    ]
    symbols_df = spark.createDataFrame(
        rows, "sequence long, position long, length long, symbol long"
    )
    actual = suffix_array(symbols_df.coalesce(2)).orderBy("place").collect()
    suffixes = [sequences[row.sequence][row.position :] for row in actual]
    assert [row.place for row in actual] == list(range(len(rows)))
    assert suffixes == sorted(s[pos:] for s in sequences for pos in range(len(s)))
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([[], *suffixes], suffixes)
    ]
    assert [row.lcp for row in actual] == expected_lcp


@pytest.mark.parametrize(("min_length", "fan_in"), [(1, 3), (2, 32)])
def test_longest_earlier_matches_agree_with_brute_force(spark, min_length, fan_in):
    rng = random.Random(fan_in)
    suffixes = ["".join(rng.choices("ab", k=rng.randint(1, 9))) for _ in range(200)]
    suffixes += (
        ["c" * n for n in range(1, 50)]
        + ["d" * n for n in range(50, 0, -1)]
        + ["ee"] * 70
    )
    order = sorted(
        range(len(suffixes)), key=lambda origin: (suffixes[origin], rng.random())
    )

    def get_lcp_length(left, right):
        return len(os.path.commonprefix([suffixes[left], suffixes[right]]))

    rows = [
        (rank, rank and get_lcp_length(order[rank - 1], i), i)
        for rank, i in enumerate(order)
    ]
    lcp_df = spark.createDataFrame(rows, "place long, lcp long, origin long")
    actual = longest_earlier_matches(lcp_df, min_length, fan_in).collect()
    max_lengths = [
        max((get_lcp_length(i, j) for j in range(i)), default=0)
        for i in range(len(suffixes))
    ]
    expected = [
        (i, length) for i, length in enumerate(max_lengths) if length >= min_length
    ]
    assert sorted((row.origin, row.matched) for row in actual) == expected
    assert all(
        source < i and get_lcp_length(i, source) == length
        for i, length, source in actual
    )


@pytest.mark.parametrize(
    ("session", "min_lines"), [("spark", 1), ("shuffling", 2), ("spark", 3)]
)
def test_removes_only_later_occurrences_of_line_runs(request, session, min_lines):
    rng = random.Random(min_lines)
    lines = ["a", "b", "c", "é", "", " \t", "a "]
    rows = [
        (
            i,
            "\n".join(
                rng.choice([*lines, f"only {i} {n}"]) for n in range(rng.randint(1, 14))
            ),
        )
        for i in range(60)
    ]
    rows += [
        *enumerate(EDGE_CASE_TEXTS, 100),
        rows[0],
        rows[7],
        (None, rows[3][1]),
        (-1, "x\n" * 15),
    ]
    rows += [
        (200, "\n".join(f"line {n}" for n in range(5000))),
        (201, "line 7\nline 8\nline 9"),
    ]
    report_df = build_line_dedup_report(
        create_documents_df(request.getfixturevalue(session), rows), min_lines
    )
    assert collect_row_counts(report_df) == expected_report(rows, min_lines)
    assert not get_python_plan_nodes(report_df)


ROWS = [
    (1, "intro\na\nb\nc"),
    (2, "a\n\nb\nc\nown"),
    (3, "a\nb\nc\n"),
    (4, "c\nb"),
    (5, None),
]
RUN_COLUMNS = ("id", "line", "end_line", "run_lines", "source_id", "source_line")


def test_runs_are_maximal_and_reference_earlier_occurrence(spark):
    first, second = sorted(
        collect_row_counts(
            find_repeated_line_runs(create_documents_df(spark, ROWS), min_lines=2),
            *RUN_COLUMNS,
        )
    )
    assert first == (2, 0, 4, 3, 1, 1)
    assert second in [(3, 0, 4, 3, 1, 1), (3, 0, 4, 3, 2, 0)]


def test_run_is_not_split_when_its_lines_also_occur_elsewhere(spark):
    rows = [(1, "a\nx\nb\ny"), (2, "a\nb\nc"), (3, "c\nd"), (4, "own\na\nb\nc\nd")]
    runs_df = find_repeated_line_runs(create_documents_df(spark, rows)).filter("id = 4")
    assert sorted(collect_row_counts(runs_df, *RUN_COLUMNS)) == [
        (4, 1, 4, 3, 2, 0),
        (4, 3, 5, 2, 3, 0),
    ]


def test_preserves_schema_and_drops_emptied_documents(spark):
    docs_df = create_documents_df(spark, ROWS)
    deduped_df = drop_repeated_lines(docs_df, min_lines=2)
    assert deduped_df.dtypes == docs_df.dtypes
    expected = [
        (*ROWS[0], None, 11),
        (2, "own", None, 3),
        (*ROWS[3], None, 3),
        (5, *[None] * 3),
    ]
    assert collect_row_counts(deduped_df) == Counter(
        (*row, *CONFLICTING_COLUMNS) for row in expected
    )


def test_empty_input_returns_empty_report(spark):
    assert build_line_dedup_report(create_documents_df(spark, [])).count() == 0
