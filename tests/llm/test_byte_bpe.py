"""Test the prefix table for parity with tiktoken, lossless decoding and incremental edits."""

import random
import sys
from functools import cache

import numpy as np
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, random_text
from trisketch.llm.byte_bpe import SPLIT_PATTERN, ByteBPE, PrefixTable, split_pattern
from trisketch.llm.vocabularies import read_ranks, vocabulary_path

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
PATTERN = split_pattern()


def make_tiktoken_encoding(ranks):
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@cache
def expected_ids(name=RANKS_FILE):
    return make_tiktoken_encoding(read_ranks(vocabulary_path(name))).encode_ordinary


@pytest.mark.parametrize("name", [RANKS_FILE, "byte_bpe_50k.tiktoken"])
def test_round_trips_edge_case_and_long_texts(spark, name):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        random_text(1, 50_000),
        "ab" * 20_000,
        " " * 5000,
        "é" * 3000,
    ]
    texts += [random_text(seed, 300, "ab ',.\n\tZé1s\u00a0") for seed in range(30)]
    bpe = ByteBPE(vocabulary_path(name))
    docs = create_documents_df(spark, [(None, text) for text in texts])
    encoded = docs.withColumn("ids", bpe.encode("text"))
    rows = encoded.select("text", "ids", bpe.decode("ids")).collect()
    assert len(rows) == len(texts)
    for text, ids, decoded in rows:
        assert np.frombuffer(ids, "<u4").tolist() == expected_ids(name)(text or "")
        assert decoded == (text or "").encode()


def test_pretokenization_matches_tiktoken_for_all_assigned_characters():
    # Skip unassigned code points: the two regex engines may support different Unicode versions.
    all_code_points = "".join(map(chr, range(sys.maxunicode + 1)))
    characters = regex.findall(r"[^\p{Cn}\p{Cs}]", all_code_points)
    # Tokens merge a letter, digit or symbol with the next byte, exposing pre-token boundaries.
    tokens = [
        prefix + bytes([byte])
        for prefix in (b"", b"a", b"1", b"!")
        for byte in range(256)
    ]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    text = "".join(f"a{char} 1{char} !{char} " for char in characters)
    assert PrefixTable(ranks, PATTERN).encode(text) == make_tiktoken_encoding(
        ranks
    ).encode_ordinary(text)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text("abc", min_size=2, max_size=5), unique=True, max_size=25),
    st.lists(st.text("abc", max_size=30), max_size=5),
)
def test_matches_tiktoken_for_any_vocabulary_including_unreachable_tokens(
    tokens, texts
):
    vocabulary = [bytes([byte]) for byte in range(256)] + [
        token.encode() for token in tokens
    ]
    ranks = {token: rank for rank, token in enumerate(vocabulary)}
    table = PrefixTable(ranks, PATTERN)
    encode = make_tiktoken_encoding(ranks).encode_ordinary
    assert [table.encode(text) for text in texts] == [encode(text) for text in texts]


def test_edits_and_appends_match_full_reencoding(spark):
    rng = random.Random(2)
    bpe = ByteBPE(vocabulary_path(RANKS_FILE))
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(seed, 12, "the ',.\né日") for seed in range(300)),
    ]
    inserts = [None, "", " ", "s", "\n ", "'", " new words ", "é"]
    lengths = [None, 0, 1, 7]
    rows = [
        (text, rng.randint(-2, 90), rng.choice(lengths), rng.choice(inserts))
        for text in texts
    ]
    edits = spark.createDataFrame(
        rows, "text string, start long, length int, new string"
    )
    edits = edits.coalesce(2).withColumn("ids", bpe.encode("text"))
    results = edits.select(
        "*", bpe.edit("ids", "start", "length", "new"), bpe.append("ids", "new")
    )
    for text, start, length, new_text, _, edited_ids, appended_ids in results.collect():
        text, new_text, start = text or "", new_text or "", max(start, 0)
        edited_text = text[:start] + new_text + text[start + (length or 0) :]
        assert np.frombuffer(edited_ids, "<u4").tolist() == expected_ids()(edited_text)
        assert np.frombuffer(appended_ids, "<u4").tolist() == expected_ids()(
            text + new_text
        )


def test_handles_unknown_ids_nulls_and_empty_input(spark):
    bpe = ByteBPE(vocabulary_path(RANKS_FILE))
    ids = spark.createDataFrame(
        [(np.array([10**9], "<u4").tobytes(),), (None,)], "ids binary"
    )
    assert [row[0] for row in ids.select(bpe.decode("ids")).collect()] == [
        "\ufffd".encode(),
        b"",
    ]
    assert (
        create_documents_df(spark, []).select(bpe.decode(bpe.encode("text"))).collect()
        == []
    )
