"""Pack tokenized documents into training sequences by concatenating and splitting at a fixed length.

The first pass materializes each document with its token offset within its partition. A prefix sum
over the partition totals converts that to a global offset, and the second pass splits documents at
sequence boundaries. No tokens are shuffled, and only the last sequence needs padding.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    concat,
    expr,
    lit,
    sort_array,
    struct,
    substring,
    transform,
)

from trisketch.arguments import require_positive
from trisketch.llm.arrays import lengths_to_offsets
from trisketch.llm.prefix_sums import partition_offsets
from trisketch.llm.vocabularies import ID_BYTES, ID_TYPE
from trisketch.plans.scratch import materialize

_TOKEN_COUNTS_SCHEMA = "ids binary, doc_tokens long, earlier long, part int"


def pack(tokenized: DataFrame, sequence_length: int = 2048) -> DataFrame:
    """Split documents ``(doc_id, ids)`` into segments that fill sequences of the given length.

    Returns the boundary records ``(doc_id, start, length, doc_tokens, sequence_id, offset, ids)``:
    ``start`` is the segment's token offset in its document, and ``offset`` that in its sequence.
    Documents are packed in storage order, so shuffle them first to randomize the order. Every row
    is packed regardless of its ``doc_id``; rows with null or empty ``ids`` produce no segments.
    """
    require_positive(sequence_length=sequence_length)
    count_udf = arrow_udf(_count_within_partition, _TOKEN_COUNTS_SCHEMA)
    counted = tokenized.select(
        "doc_id", count_udf.asNondeterministic()("ids").alias("counted")
    )
    docs = materialize(counted.select("doc_id", "counted.*"), "tokens").frame
    global_offset = partition_offsets(docs, "part", col("doc_tokens")) + col("earlier")
    size = f"{sequence_length}L"
    return (
        docs.filter("doc_tokens > 0")
        .withColumn("begin", global_offset)
        .selectExpr(
            "*",
            f"explode(sequence(begin DIV {size}, (begin + doc_tokens - 1) DIV {size})) AS window",
        )
        .selectExpr(
            "doc_id",
            f"greatest(window * {size} - begin, 0) AS start",
            f"least((window + 1) * {size} - begin, doc_tokens) - start AS length",
            "doc_tokens",
            "window AS sequence_id",
            f"(begin + start) % {size} AS offset",
            f"substring(ids, start * {ID_BYTES} + 1, length * {ID_BYTES}) AS ids",
        )
    )


def assemble_sequences(
    segments: DataFrame, sequence_length: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return ``(sequence_id, ids, boundaries)``: padded sequences and their segment boundaries.

    A sequence whose length is a power of two is not padded.
    """
    padding = lit(np.full(sequence_length, pad_id, ID_TYPE).tobytes())
    segment = struct("offset", "length", "doc_id", "start", "ids")
    sequences = segments.groupBy("sequence_id").agg(
        sort_array(collect_list(segment)).alias("pieces"),
        F.sum("length").alias("filled"),
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    pad_bytes = expr(
        f"if(bit_count(filled) = 1, 0, {sequence_length} - filled) * {ID_BYTES}"
    )
    return sequences.select(
        "sequence_id",
        concat(ids, substring(padding, 1, pad_bytes)).alias("ids"),
        transform("pieces", lambda segment: segment.dropFields("ids")).alias(
            "boundaries"
        ),
    )


def _count_within_partition(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Add each document's token count, offset within its partition, and partition id.

    Spark runs this in the same worker as the UDF that produces the token ids.
    """
    total = 0
    partition_id = pa.scalar(TaskContext.get().partitionId(), pa.int32())
    for ids in batches:
        token_counts = (
            pc.binary_length(ids).fill_null(0).to_numpy().astype(np.int64) // ID_BYTES
        )
        offsets = total + lengths_to_offsets(token_counts)
        total = offsets[-1]
        columns = [ids, token_counts, offsets[:-1], pa.repeat(partition_id, len(ids))]
        yield pa.StructArray.from_arrays(
            columns, ["ids", "doc_tokens", "earlier", "part"]
        )
