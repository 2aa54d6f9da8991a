"""Flat token files: fixed-width ids, a separator id after each document, and no index.

To count tokens per document, files are split into blocks that tasks scan independently. The first
pass records each block's separator count and last separator offset. A prefix scan over these
summaries gives each block the number of preceding documents and the start offset of the current
one, so the second pass can emit complete rows. Only one summary row per block is shuffled.

Tasks open files through ``pyarrow.fs``, so the storage must be accessible from all executors.
"""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from trisketch.arguments import require_positive
from trisketch.llm.arrays import flatten_bytes
from trisketch.llm.vocabularies import ID_TYPE
from trisketch.sources.filesystem import make_folder, qualify_path, require_paths_absent

_BLOCK_SCHEMA = "path string, file_tokens long, first long"
_DOCUMENT_SCHEMA = (
    "path string, document long, start long, n_tokens long, terminated boolean"
)
_PRECEDING_BLOCKS_WINDOW = (
    "PARTITION BY path ORDER BY first ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
)


@dataclass(frozen=True)
class TokenFormat:
    """Token file format: the document separator id and the NumPy dtype of the ids."""

    separator: int
    dtype: str = "<u2"

    def __post_init__(self) -> None:
        if not 0 <= self.separator <= np.iinfo(self.dtype).max:
            raise ValueError(
                f"the separator {self.separator} is no id of type {self.dtype}"
            )

    @property
    def width(self) -> int:
        """Size of one token id in bytes."""
        return np.dtype(self.dtype).itemsize

    def pack(self, ids: np.ndarray) -> bytes:
        """Serialize token ids to their on-disk representation."""
        if ids.max(initial=0) > np.iinfo(self.dtype).max:
            raise ValueError(f"the id {ids.max()} does not fit the type {self.dtype}")
        return ids.astype(self.dtype).tobytes()


def count_tokens(
    spark: SparkSession,
    path: str,
    token_format: TokenFormat,
    block_tokens: int = 1 << 23,
) -> DataFrame:
    """Return ``(path, document, start, n_tokens, terminated)`` for each document under ``path``.

    Documents are numbered from 0 within each file, and ``start`` is the offset of the first token.
    ``n_tokens`` excludes the separator, so consecutive separators produce an empty document.
    Tokens after a file's last separator form a document with ``terminated`` set to false. Empty
    files produce no rows, and a file truncated in the middle of an id raises an error.
    """
    require_positive(block_tokens=block_tokens)

    def find_separators(block: dict) -> np.ndarray:
        fs, fs_path = FileSystem.from_uri(quote(block["path"], safe="/:@"))
        num_tokens = min(block_tokens, block["file_tokens"] - block["first"])
        with fs.open_input_file(fs_path) as file:
            data = file.read_at(
                num_tokens * token_format.width, block["first"] * token_format.width
            )
        ids = np.frombuffer(data, token_format.dtype)
        return block["first"] + np.flatnonzero(ids == token_format.separator)

    def summarize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            separator_offsets = map(find_separators, batch.to_pylist())
            summaries = np.array(
                [(len(ends), ends.max(initial=-1)) for ends in separator_offsets],
                np.int64,
            )
            yield batch.append_column("ends", pa.array(summaries[:, 0])).append_column(
                "last_end", pa.array(summaries[:, 1])
            )

    def list_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                is_last = block["first"] + block_tokens >= block["file_tokens"]
                yield _documents_ending_in(block, find_separators(block), is_last)

    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        _blocks(spark, path, token_format, block_tokens)
        .repartition(num_partitions, "path", "first")
        .mapInArrow(summarize_blocks, f"{_BLOCK_SCHEMA}, ends long, last_end long")
        .selectExpr(
            "path",
            "file_tokens",
            "first",
            f"coalesce(sum(ends) OVER ({_PRECEDING_BLOCKS_WINDOW}), 0) AS documents_before",
            f"coalesce(max(last_end) OVER ({_PRECEDING_BLOCKS_WINDOW}), -1) + 1 AS open_since",
        )
        .repartition(num_partitions, "path", "first")
        .mapInArrow(list_documents, _DOCUMENT_SCHEMA)
    )


def write_token_files(
    tokenized: DataFrame, output_dir: str, token_format: TokenFormat
) -> None:
    """Write the ``ids`` column to a new directory, with one flat file per non-empty partition.

    Each row is followed by the separator, and null ids are written as an empty document. Files are
    renamed into place only when complete, so task retries leave no partial or duplicate output.
    """
    spark = tokenized.sparkSession
    require_paths_absent(spark, output_dir)
    make_folder(spark, output_dir)
    uri = qualify_path(spark, output_dir)
    separator = np.array(token_format.separator, ID_TYPE).tobytes()

    def write_partition(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        fs, fs_path = FileSystem.from_uri(uri)
        temp_path = f"{fs_path}/_{uuid.uuid4().hex}"
        with fs.open_output_stream(temp_path) as file:
            for documents in batches:
                terminated_docs = pc.binary_join_element_wise(
                    documents.fill_null(b""), separator, b""
                )
                file.write(
                    token_format.pack(flatten_bytes(terminated_docs)[0].view(ID_TYPE))
                )
                yield pa.repeat(True, len(documents))
            is_empty = not file.tell()
        if is_empty:
            fs.delete_file(temp_path)
        else:
            fs.move(
                temp_path, f"{fs_path}/tokens-{TaskContext.get().partitionId():06}.bin"
            )

    # Run the writer as a UDF so that it shares a Python worker with the UDF producing the ids.
    written = arrow_udf(write_partition, "boolean").asNondeterministic()("ids")
    tokenized.select(written).write.format("noop").mode("append").save()


def _blocks(
    spark: SparkSession, path: str, token_format: TokenFormat, block_tokens: int
) -> DataFrame:
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    truncation_error = "raise_error(concat(path, ' ends inside a token id'))"
    token_count_sql = f"if(length % {token_format.width} = 0, length DIV {token_format.width}, {truncation_error})"
    return (
        files.filter("length > 0")
        .selectExpr("path", f"{token_count_sql} AS file_tokens")
        .selectExpr(
            "*", f"explode(sequence(0L, file_tokens - 1, {block_tokens}L)) AS first"
        )
    )


def _documents_ending_in(
    block: dict, ends: np.ndarray, is_last: bool
) -> pa.RecordBatch:
    starts = np.append(block["open_since"], ends + 1)
    if is_last and starts[-1] < block["file_tokens"]:
        ends = np.append(ends, block["file_tokens"])
    starts = starts[: len(ends)]
    return pa.record_batch(
        {
            "path": pa.repeat(block["path"], len(ends)),
            "document": block["documents_before"] + np.arange(len(ends)),
            "start": starts,
            "n_tokens": ends - starts,
            "terminated": ends < block["file_tokens"],
        }
    )
