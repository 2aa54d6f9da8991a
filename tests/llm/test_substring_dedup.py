"""Tests for hash-based suffix sorting and exact substring deduplication."""

import os
import random
import re
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    collect_row_counts,
    create_documents_df,
    id_order,
    random_text,
)
from trisketch.llm.substring_dedup import drop_repeated_passages, find_repeated_spans
from trisketch.llm.suffix_sort import HASH_BASE, HashedText, sort_suffixes


def expected_spans(rows, window_size):
    seen, expected = set(), Counter()
    sorted_rows = sorted(rows, key=lambda row: id_order(row[0]))
    for doc_id, doc_rows in groupby(sorted_rows, lambda row: row[0]):
        texts = [(text or "").encode() for _, text in doc_rows]
        for text in texts:
            duplicate_mask = bytearray(len(text))
            for start in range(len(text) - window_size + 1):
                if text[start : start + window_size] in seen:
                    duplicate_mask[start : start + window_size] = b"x" * window_size
            spans = tuple(run.span() for run in re.finditer(b"x+", duplicate_mask))
            expected[
                doc_id,
                len(text),
                spans,
                bytes(b for b, masked in zip(text, duplicate_mask) if not masked),
            ] += 1
        seen.update(
            text[pos : pos + window_size]
            for text in texts
            for pos in range(len(text) - window_size + 1)
        )
    return expected


def collect_repeated_spans(docs_df, *args):
    return Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in find_repeated_spans(docs_df, *args).collect()
    )


# Base 1 makes all anagrams collide, and base 0 makes all hashes collide.
@pytest.mark.parametrize("base", [HASH_BASE, 1, 0])
@settings(max_examples=150, deadline=None)
@given(st.text("ab\0", min_size=1, max_size=70), st.integers(1, 40), st.integers(1, 70))
def test_suffix_sort_handles_hash_collisions(base, text, max_length, group_size):
    data, starts = text.encode(), np.arange(len(text))
    lengths = np.minimum(len(data) - starts, max_length)
    groups = starts // group_size
    hashed_text = HashedText(np.frombuffer(data, np.uint8), base)
    order, lcp_array = sort_suffixes(hashed_text, starts, lengths, groups)
    assert order.tolist() == sorted(
        starts, key=lambda pos: (groups[pos], data[pos : pos + max_length])
    )
    suffixes = [data[pos : pos + max_length] for pos in order]
    for rank, lcp in enumerate(lcp_array):
        pair = suffixes[rank - 1 : rank + 1]
        assert lcp == (len(os.path.commonprefix(pair)) if rank % group_size else -1)


def test_hashed_extension_matches_exact_extension():
    rng = np.random.default_rng(0)
    text = HashedText(rng.choice(np.array([0, 255], np.uint8), 5000, p=[0.97, 0.03]))
    (a, b), limit = rng.integers(0, 4900, (2, 3000)), rng.integers(0, 99, 3000)
    assert (
        text.hashed_extension(a, b, limit) == text.exact_extension(a, b, limit)
    ).all()


def make_overlapping_documents(seed):
    rng = random.Random(seed)
    base_texts = [random_text(n, 60, "abcé日") for n in range(4)] + [
        "ab" * 90,
        "z" * 170,
    ]
    rows = []
    for doc_id in rng.sample(range(-20, 200), 90):
        samples = [
            (rng.choice(base_texts), rng.randint(0, 150))
            for _ in range(rng.randint(1, 5))
        ]
        parts = [
            text[pos : pos + rng.randint(30, 140)] + random_text(rng.random(), 2)
            for text, pos in samples
        ]
        rows.append((doc_id, "".join(parts)))
    rows += [
        *enumerate(EDGE_CASE_TEXTS, 300),
        *[rows[0]] * 40,
        (None, base_texts[0]),
        (None, base_texts[0] + "!"),
    ]
    rows += [
        (400, random_text(50, 40)),
        (400, random_text(50, 41)),
        (401, random_text(51, 4000)),
    ]
    return (
        rows
        + [(402, random_text(51, 3000))]
        + [(500 + n, base_texts[1]) for n in range(60)]
    )


@pytest.mark.parametrize(
    ("session", "size", "shard_bytes"),
    [
        ("spark", 50, 1 << 22),
        ("shuffling", 50, 4096),
        ("spark", 9, 30_000),
        ("spark", 1, 30_000),
    ],
)
def test_removes_only_windows_seen_in_documents_with_smaller_ids(
    request, session, size, shard_bytes
):
    rows = make_overlapping_documents(size)
    docs_df = create_documents_df(request.getfixturevalue(session), rows)
    assert collect_repeated_spans(docs_df, size, shard_bytes) == expected_spans(
        rows, size
    )


def test_match_requires_fifty_bytes_within_one_document(spark):
    text = random_text(1, 30)
    rows = [
        (1, text[:60]),
        (2, text[60:]),
        (3, text[:49]),
        (4, f"<{text[:50]}>"),
        (5, text[30:90]),
    ]
    spans = {
        row[0]: row[2]
        for row in collect_repeated_spans(
            create_documents_df(spark, rows, partitions=1)
        )
    }
    assert spans == {1: (), 2: (), 3: (), 4: ((1, 51),), 5: ()}


def test_preserves_schema_and_drops_partial_utf8_characters(spark):
    passage = random_text(1, 20)
    # The two characters after the passage share a UTF-8 lead byte, which is removed with the passage.
    rows = [
        (1, f"{passage}é one"),
        (2, f"two:{passage}è!"),
        (3, passage),
        (4, None),
        (5, ""),
    ]
    docs_df = create_documents_df(spark, rows)
    deduped_df = drop_repeated_passages(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    expected = [
        (*rows[0], None, len(rows[0][1])),
        (2, "two:!", None, 5),
        (4, *[None] * 3),
    ]
    assert collect_row_counts(deduped_df) == Counter(
        (*row, *CONFLICTING_COLUMNS) for row in [*expected, (5, "", None, 0)]
    )


@pytest.mark.parametrize("rows", [[], [(1, "short"), (2, None)]])
def test_handles_empty_input_and_texts_shorter_than_window(spark, rows):
    assert collect_repeated_spans(create_documents_df(spark, rows)) == expected_spans(
        rows, 50
    )
