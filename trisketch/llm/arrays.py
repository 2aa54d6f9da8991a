"""Task-local helpers for ragged arrays, stored as a flat buffer and row start offsets."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_COPY_BATCH_SIZE = 1 << 18


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def mark_group_starts(*columns: np.ndarray) -> np.ndarray:
    """Mark the first row and each row that differs from the previous row in any column."""
    is_group_start = np.ones(len(columns[0]), bool)
    is_group_start[1:] = np.any(
        [column[1:] != column[:-1] for column in columns], axis=0
    )
    return is_group_start


def bounded_slices(offsets: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield row slices of at most ``limit`` elements. An oversized row gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and offsets of a string or binary array that contains no nulls."""
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array whose rows are the raw bytes of ``data`` between consecutive offsets."""
    byte_offsets = pa.py_buffer(np.asarray(offsets, np.int64) * data.itemsize)
    buffers = [None, byte_offsets, pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def substrings(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> pa.ChunkedArray:
    """Extract possibly overlapping slices of ``data`` into a binary array."""
    chunks = [
        to_binary_array(
            data[concat_ranges(starts[batch], sizes[batch])],
            lengths_to_offsets(sizes[batch]),
        )
        for batch in bounded_slices(lengths_to_offsets(sizes), _COPY_BATCH_SIZE)
    ]
    return pa.chunked_array(chunks, pa.binary())
