"""Serialize integer columns into compressed packets, with one row per destination block.

Each shuffled row costs tens of bytes regardless of its payload. In a packet, an integer costs
roughly its significant bits, and Spark sorts a few packets instead of millions of rows.
"""

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PACKET_SCHEMA = "block INT, data BINARY"


def iter_column_chunks(
    batches: Iterable[pa.RecordBatch], chunk_size: int
) -> Iterator[list[np.ndarray]]:
    """Yield NumPy columns in chunks of about ``chunk_size`` rows. Batches must not contain nulls."""
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += batch.num_rows
        if n_rows >= chunk_size:
            yield [
                column.to_numpy() for column in pa.Table.from_batches(buffer).columns
            ]
            buffer, n_rows = [], 0
    if n_rows:
        yield [column.to_numpy() for column in pa.Table.from_batches(buffer).columns]


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal rows."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    bounds = np.flatnonzero(is_boundary)
    return bounds[:-1], bounds[1:] - bounds[:-1]


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)``."""
    return np.repeat(starts + lengths - np.cumsum(lengths), lengths) + np.arange(
        lengths.sum()
    )


def encode(*columns: np.ndarray) -> bytes:
    """Serialize integer columns, which may differ in length, into one compressed payload."""
    header, byte_planes = [], []
    for column in columns:
        parts = (column, column[:0])
        if 4 * np.count_nonzero(column[1:] != column[:-1]) + 16 < len(column):
            starts, lengths = runs(column)
            parts = (column[starts], lengths)
        for part in parts:
            max_magnitude = max(int(part.max()), ~int(part.min())) if len(part) else 0
            width = next(
                size for size in (1, 2, 4, 8) if max_magnitude.bit_length() < 8 * size
            )
            header += [len(part), width]
            # Bytes of equal significance tend to be similar, so group them for better compression.
            byte_planes.append(
                part.astype(f"<i{width}").view(np.uint8).reshape(-1, width).T.ravel()
            )
    body = np.concatenate(
        [np.array([len(header), *header], "<u4").view(np.uint8), *byte_planes]
    )
    return len(body).to_bytes(4) + pa.compress(body, "zstd", asbytes=True)


def decode(data: bytes) -> list[np.ndarray]:
    """Deserialize the output of ``encode``, using the narrowest signed type for each column."""
    body = np.frombuffer(
        pa.decompress(data[4:], int.from_bytes(data[:4]), "zstd"), np.uint8
    )
    offset = 4 + 4 * int(body[:4].view("<u4")[0])
    parts = []
    for length, width in body[4:offset].view("<u4").reshape(-1, 2).tolist():
        value_bytes = np.empty((length, width), np.uint8)
        for byte_index in range(width):
            value_bytes[:, byte_index] = body[offset : offset + length]
            offset += length
        parts.append(value_bytes.ravel().view(f"<i{width}"))
    pairs = zip(parts[::2], parts[1::2])
    return [
        np.repeat(values, lengths) if len(lengths) else values
        for values, lengths in pairs
    ]


def pack(blocks: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    """Encode the rows as one packet per destination block, preserving row order within each."""
    order = np.argsort(
        blocks.astype(np.min_scalar_type(blocks.max(initial=0))), kind="stable"
    )
    starts, lengths = runs(blocks[order])
    indices_by_block = (
        order[start : start + length] for start, length in zip(starts, lengths)
    )
    payloads = [
        encode(*(column[indices] for column in columns)) for indices in indices_by_block
    ]
    block_ids = blocks[order[starts]].astype(np.int32)
    return pa.record_batch(
        {"block": block_ids, "data": pa.array(payloads, pa.binary())}
    )


def unpack(packets: Iterable[bytes]) -> list[np.ndarray]:
    """Decode one or more packets and concatenate them into int64 columns."""
    return [
        np.concatenate(parts, dtype=np.int64) for parts in zip(*map(decode, packets))
    ]
