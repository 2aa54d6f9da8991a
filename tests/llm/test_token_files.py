"""Token counts from flat files match a naive split on the separator, regardless of block size."""

import random

import numpy as np
import pytest

from tests.llm.corpus import collect_row_counts
from trisketch.llm.token_files import TokenFormat, count_tokens, write_token_files

COLUMNS = ("document", "start", "n_tokens", "terminated")


def split_documents(tokens, separator):
    documents, start = [], 0
    for offset, token in enumerate(tokens):
        if token == separator:
            documents.append((len(documents), start, offset - start, True))
            start = offset + 1
    return documents + [(len(documents), start, len(tokens) - start, False)] * (
        start < len(tokens)
    )


@pytest.mark.parametrize(
    ("dtype", "block_tokens"), [("<u2", 1), ("<u2", 7), (">u4", 64)]
)
def test_token_counts_match_naive_split(spark, tmp_path, dtype, block_tokens):
    rng = random.Random(1)
    files = {
        "mixed 100%.bin": rng.choices([257, 256, 1, 9], [1, 3, 3, 3], k=500),
        "only-separators.bin": [257] * 14,
        "one-long-document.bin": [5] * 300 + [257],
        # The separator's bytes appear here only across the boundary between two token IDs.
        "unterminated.bin": [256, 1] * 21,
        "empty.bin": [],
    }
    for name, tokens in files.items():
        np.array(tokens, dtype).tofile(tmp_path / name)
    counts_df = count_tokens(
        spark, str(tmp_path), TokenFormat(257, dtype), block_tokens
    )
    counts_df = counts_df.selectExpr("substring_index(path, '/', -1)", *COLUMNS)
    expected = [
        (name, *row) for name in files for row in split_documents(files[name], 257)
    ]
    assert sorted(map(tuple, counts_df.collect())) == sorted(expected)


def test_round_trip_preserves_document_lengths(spark, tmp_path):
    lengths = [0, 1, 5, 5, 100_000, 0, 3]
    rows = [(np.full(length, 7, "<u4").tobytes(),) for length in lengths] + [(None,)]
    token_format = TokenFormat(0)
    output_dir = str(tmp_path / "token files")
    write_token_files(
        spark.createDataFrame(rows, "ids binary").repartition(20),
        output_dir,
        token_format,
    )
    counts_df = count_tokens(spark, output_dir, token_format, block_tokens=4096)
    assert sorted(collect_row_counts(counts_df, "n_tokens").elements()) == sorted(
        (n,) for n in [*lengths, 0]
    )
    with pytest.raises(FileExistsError):
        write_token_files(
            spark.createDataFrame(rows, "ids binary"), output_dir, token_format
        )


def test_empty_table_produces_no_documents(spark, tmp_path):
    output_dir = str(tmp_path / "files")
    write_token_files(
        spark.createDataFrame([], "ids binary"), output_dir, TokenFormat(0)
    )
    assert count_tokens(spark, output_dir, TokenFormat(0)).count() == 0


def test_rejects_truncated_files_and_out_of_range_ids(spark, tmp_path):
    with pytest.raises(ValueError, match="separator"):
        TokenFormat(70_000)
    (tmp_path / "torn.bin").write_bytes(b"abc")
    with pytest.raises(Exception, match="ends inside a token id"):
        count_tokens(spark, str(tmp_path), TokenFormat(0)).collect()
    overflow_df = spark.createDataFrame(
        [(np.array([70_000], "<u4").tobytes(),)], "ids binary"
    )
    with pytest.raises(Exception, match="does not fit"):
        write_token_files(
            overflow_df.coalesce(1), str(tmp_path / "wide"), TokenFormat(0)
        )
