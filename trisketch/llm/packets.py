"""Reduce shuffle row counts by batching small records into packets: one row of arrays per destination."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from trisketch.llm.arrays import mark_group_starts


def packet_schema(record_schema: str) -> str:
    """Return the packet schema for a flat record schema such as ``"id long, text binary"``."""
    fields = (field.split() for field in record_schema.split(","))
    return ", ".join(
        ["destination long", *(f"{name} array<{dtype}>" for name, dtype in fields)]
    )


def hash_partition(keys: np.ndarray, n_partitions: int) -> np.ndarray:
    """Hash each key to a partition ID, so equal keys go to the same partition."""
    return (pd.util.hash_array(keys) % n_partitions).astype(np.int64)


def pack(records: pa.Table, partition_ids: np.ndarray) -> pa.Table:
    """Group records into one packet per destination partition."""
    min_dtype = np.min_scalar_type(partition_ids.max(initial=0))
    order = np.argsort(partition_ids.astype(min_dtype), stable=True)
    group_starts = np.flatnonzero(mark_group_starts(partition_ids[order]))
    offsets = pa.array(np.append(group_starts, len(order)), pa.int32())
    list_columns = {
        name: pa.ListArray.from_arrays(
            offsets, records[name].take(order).combine_chunks()
        )
        for name in records.column_names
    }
    return pa.table(
        {
            "destination": partition_ids[order[group_starts]].astype(np.int64),
            **list_columns,
        }
    )


def unpack_packets(packets: pa.Table) -> pa.Table:
    """Flatten packets into records, dropping ``destination`` and repeating other scalar columns."""
    list_columns = [
        field.name for field in packets.schema if pa.types.is_list(field.type)
    ]
    sizes = pc.list_value_length(packets[list_columns[0]]).to_numpy()
    return pa.table(
        {
            name: (
                pc.list_flatten(column)
                if name in list_columns
                else np.repeat(column.to_numpy(), sizes)
            )
            for name, column in zip(packets.column_names, packets.columns)
            if name != "destination"
        }
    )
