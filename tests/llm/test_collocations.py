"""Test phrase counts and collocations against a brute-force reference."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, collect_row_counts, create_documents_df
from trisketch.llm import phrase_counts
from trisketch.llm.collocations import rank_collocations
from trisketch.llm.phrase_counts import find_frequent_phrases

WORDS = [
    "the",
    "The",
    "of",
    "New York",
    "new york city",
    "É",
    "é",
    "～",
    "😀",
    "a a a",
    "x y",
]
COUNTS_SCHEMA = "lang string, phrase string, words int, count long"
SEPARATORS = [" "] * 12 + ["\t", "  ", ". ", ",", "\n", "\x0b", "?!", ": ", ";"]


def make_corpus(seed, n_docs):
    rng = random.Random(seed)

    def make_text(n_words):
        return "".join(
            rng.choice(WORDS) + rng.choice(SEPARATORS) for _ in range(n_words)
        )

    langs = ["en", "en", "fr", None, "und"]
    rows = [
        (i % 9 or None, make_text(rng.randrange(40)), rng.choice(langs))
        for i in range(n_docs)
    ]
    rows += [(1, text, "de") for text in EDGE_CASE_TEXTS * 3] + [
        (2, make_text(3000), "en"),
        (3, "?", "it"),
    ]
    return rows + rows[:2] * 20


def expected_counts(rows, min_count, max_words):
    counts = Counter()
    for _, text, lang in rows:
        for segment in re.split(
            r"[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^ \t]+", segment)
            for start in range(len(words)):
                for end in range(start, min(start + max_words, len(words)) + 1):
                    counts[lang or "und", tuple(words[start:end])] += 1
    return {key: count for key, count in counts.items() if count >= min_count}


def counts_to_rows(counts):
    return Counter(
        (lang, " ".join(words), len(words), n) for (lang, words), n in counts.items()
    )


def expected_collocations(counts, top_k):
    rows_by_lang = {}
    for (lang, words), freq in counts.items():
        phrase = " ".join(words)
        is_subsumed = any(
            other_lang == lang
            and other_words != words
            and f" {phrase} " in f" {' '.join(other_words)} "
            for (other_lang, other_words), count in counts.items()
            if 100 * count >= 50 * freq
        )
        if len(words) > 1 and not is_subsumed:
            split_points = range(1, len(words))
            split_counts = [
                (counts[lang, words[:k]], counts[lang, words[k:]]) for k in split_points
            ]
            left, right = min(
                split_counts,
                key=lambda pair: 10**6 * freq * freq // (pair[0] * pair[1]),
            )
            metrics = (
                freq,
                left,
                right,
                counts[lang, ()],
                10**6 * freq * freq // (left * right),
            )
            rows_by_lang.setdefault(lang, []).append((phrase, *metrics))
    for rows in rows_by_lang.values():
        rows.sort(key=lambda row: (-row[5], -row[1], row[0].encode()))
    return Counter(
        (lang, rank, *row)
        for lang, rows in rows_by_lang.items()
        for rank, row in enumerate(rows[:top_k], 1)
    )


@pytest.mark.parametrize(
    ("min_count", "max_words", "shards", "block_bytes"),
    [(10, 3, 3, 4 << 20), (3, 4, 2, 2000), (1, 2, 5, 4000), (700, 1, 1, 8000)],
)
def test_counts_are_exact_for_any_block_size(
    spark, min_count, max_words, shards, block_bytes
):
    rows = make_corpus(1, 120)
    actual_df = find_frequent_phrases(
        create_documents_df(spark, rows), min_count, max_words, shards, block_bytes
    )
    assert collect_row_counts(actual_df) == counts_to_rows(
        expected_counts(rows, min_count, max_words)
    )


def test_hash_collisions_do_not_affect_counts(shuffling, monkeypatch):
    monkeypatch.setattr(phrase_counts, "_SCATTER", np.uint64(0))
    rows = make_corpus(2, 60)
    actual_df = find_frequent_phrases(
        create_documents_df(shuffling, rows), block_bytes=4000
    )
    assert collect_row_counts(actual_df) == counts_to_rows(expected_counts(rows, 10, 3))


def test_finds_phrases_at_min_support_across_shards(spark):
    rows = [
        (0, f"w{n} v{n}. {i}x{n}", "en") for n in range(300) for i in range(9 + n % 2)
    ]
    actual_df = find_frequent_phrases(
        create_documents_df(spark, rows), shards=3
    ).filter("words = 2")
    assert collect_row_counts(actual_df, "phrase", "count") == Counter(
        (f"w{n} v{n}", 10) for n in range(1, 300, 2)
    )


@pytest.mark.parametrize("top", [7, 2000])
def test_scores_subsumption_and_ranks_match_reference(either, top):
    counts = expected_counts(make_corpus(3, 60), 5, 4)
    counts_df = either.createDataFrame(list(counts_to_rows(counts)), COUNTS_SCHEMA)
    assert (
        collect_row_counts(rank_collocations(counts_df, top))
        == expected_collocations(counts, top)
        != Counter()
    )


def test_scores_are_exact_beyond_64_bits(spark):
    n = 10**15
    counts = {
        ("en", ()): 9 * n,
        ("en", ("x",)): n + 1,
        ("en", ("y",)): n,
        ("en", ("x", "y")): n,
    }
    counts_df = spark.createDataFrame(list(counts_to_rows(counts)), COUNTS_SCHEMA)
    assert rank_collocations(counts_df).first() == (
        "en",
        1,
        "x y",
        n,
        n + 1,
        n,
        9 * n,
        999_999,
    )


@pytest.mark.parametrize("texts", [[], [None, "", " . "]], ids=["no rows", "no words"])
def test_empty_input_returns_no_collocations(spark, texts):
    docs = create_documents_df(spark, list(enumerate(texts)))
    assert rank_collocations(find_frequent_phrases(docs, min_count=1)).collect() == []
