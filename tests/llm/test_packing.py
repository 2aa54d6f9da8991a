"""Tests that sequence packing preserves the tokenizer's ids and fills sequences without gaps."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, random_text
from trisketch.llm.packing import assemble_sequences, pack
from trisketch.llm.tokenization import token_ids
from trisketch.llm.vocabularies import vocabulary_path

TEXTS = [
    *EDGE_CASE_TEXTS,
    random_text(1, 30_000),
    *(random_text(seed, 300, "ab ',.\n\tZé1s") for seed in range(30)),
]


def unpack_token_ids(data):
    return np.frombuffer(data, "<u4").tolist()


@pytest.mark.parametrize(
    ("name", "by_word"),
    [
        ("word_bpe_49k.json", True),
        ("byte_bpe_50k.json", True),
        ("word_bpe_49k.json", False),
    ],
)
def test_token_ids_match_reference_tokenizer(spark, name, by_word):
    path = vocabulary_path(name)
    tokenizer = Tokenizer.from_file(path)
    docs_df = create_documents_df(spark, list(enumerate(TEXTS)))
    for text, ids in docs_df.select(
        "text", token_ids("text", path, 1, by_word)
    ).collect():
        assert unpack_token_ids(ids) == [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            1,
        ]


def create_tokenized_df(spark, rows):
    encoded_rows = [
        (i, None if ids is None else np.array(ids, "<u4").tobytes(), 0)
        for i, ids in rows
    ]
    return spark.createDataFrame(
        encoded_rows, "doc_id long, ids binary, offset int"
    ).repartition(12)


def test_packs_each_token_exactly_once_without_gaps(spark):
    sizes = [1, 16, 15, 17, 99, 32, 3]
    rows = [(i, range(100 * i, 100 * i + size)) for i, size in enumerate(sizes)]
    rows += [(None, [5, 6]), (2, range(200, 215)), (8, []), (9, None)]
    pieces_df = pack(create_tokenized_df(spark, rows), sequence_length=16).orderBy(
        "sequence_id", "offset"
    )
    sequence_lengths = defaultdict(int)
    reassembled_docs = []
    for piece in pieces_df.collect():
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
        if piece.start == 0:
            reassembled_docs.append((piece.doc_id, piece.doc_tokens, []))
        assert (piece.doc_id, piece.start) == (
            reassembled_docs[-1][0],
            len(reassembled_docs[-1][2]),
        )
        reassembled_docs[-1][2].extend(unpack_token_ids(piece.ids))
    expected = Counter((i, len(ids), tuple(ids)) for i, ids in rows if ids)
    assert (
        Counter((i, size, tuple(ids)) for i, size, ids in reassembled_docs) == expected
    )
    assert sequence_lengths == {**dict.fromkeys(range(12), 16), 12: 8}


@pytest.mark.parametrize(
    ("size", "last"), [(11, [8, 9, 10, 99, 99, 99, 99, 99]), (10, [8, 9])]
)
def test_sequences_are_padded_unless_their_length_is_a_power_of_two(spark, size, last):
    pieces_df = pack(create_tokenized_df(spark, [(1, range(size))]), sequence_length=8)
    sequences = (
        assemble_sequences(pieces_df, 8, pad_id=99).orderBy("sequence_id").collect()
    )
    assert [unpack_token_ids(sequence.ids) for sequence in sequences] == [
        list(range(8)),
        last,
    ]
    assert [tuple(piece) for piece in sequences[1].boundaries] == [(0, size - 8, 1, 8)]


def test_empty_input_returns_no_pieces(spark):
    assert pack(create_tokenized_df(spark, [])).count() == 0
