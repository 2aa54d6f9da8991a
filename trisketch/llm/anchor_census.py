"""Use tree aggregation to find which of each shard's anchors also occur in other shards.

Shards are grouped hierarchically. Within a group, each anchor is hash-partitioned to a reducer that
sums its counts and sends one report to the next level. Responses propagate back down the same tree.
A task therefore receives at most ``fan_in`` reports per anchor, even if every shard contains it.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from trisketch.llm.packets import hash_partition, pack, packet_schema, unpack_packets

_REPORT_SCHEMA = packet_schema("key long, runs int") + ", origin long"
_RESPONSE_SCHEMA = packet_schema("key long, crowded boolean")


@dataclass(frozen=True)
class AnchorCounter:
    """Count anchors across shards ``0`` to ``shards - 1``.

    An anchor with more than ``crowd`` runs is a hot key and is flagged as ``crowded``.
    """

    shards: int
    crowd: int
    fan_in: int = 512

    def shared(
        self, df: DataFrame, get_keys: Callable[[pa.Table], np.ndarray]
    ) -> DataFrame:
        """Return ``(key, crowded)`` packets for the shared anchors of each ``shard``.

        ``get_keys`` returns the anchor key of each run in a shard.
        """

        def count_keys(shard: pa.Table) -> pa.Table:
            keys, run_counts = np.unique(get_keys(shard), return_counts=True)
            return self._send(keys, run_counts, shard["shard"][0].as_py(), self.fan_in)

        return self._answers(
            df.groupBy("shard").applyInArrow(count_keys, _REPORT_SCHEMA), self.fan_in
        )

    def _answers(self, reports_df: DataFrame, group_size: int) -> DataFrame:
        grouped = reports_df.groupBy("destination")
        parent_size = group_size * self.fan_in
        if group_size >= self.shards:
            return grouped.applyInArrow(
                lambda packets: self._answer(packets, None), _RESPONSE_SCHEMA
            )
        combined_df = grouped.applyInArrow(
            lambda packets: self._combine(packets, parent_size), _REPORT_SCHEMA
        )
        cogrouped = grouped.cogroup(
            self._answers(combined_df, parent_size).groupBy("destination")
        )
        return cogrouped.applyInArrow(
            lambda packets, parent_packets: self._answer(packets, parent_packets),
            _RESPONSE_SCHEMA,
        )

    def _send(
        self, keys: np.ndarray, run_counts: np.ndarray, origin: int, group_size: int
    ) -> pa.Table:
        group_start = origin - origin % group_size
        records = pa.table(
            {
                "key": keys,
                "runs": np.minimum(run_counts, self.crowd + 1).astype(np.int32),
            }
        )
        packets = pack(
            records,
            group_start
            + hash_partition(keys, min(group_size, self.shards - group_start)),
        )
        return packets.append_column("origin", pa.repeat(origin, len(packets)))

    def _combine(self, packets: pa.Table, group_size: int) -> pa.Table:
        reports = unpack_packets(packets)
        key_codes, keys = pd.factorize(reports["key"].to_numpy())
        run_counts = np.bincount(key_codes, reports["runs"].to_numpy())
        return self._send(
            keys, run_counts, packets["destination"][0].as_py(), group_size
        )

    def _answer(self, packets: pa.Table, parent_packets: pa.Table | None) -> pa.Table:
        reports = unpack_packets(packets)
        key_codes, keys = pd.factorize(reports["key"].to_numpy())
        is_shared = np.bincount(key_codes) > 1
        is_hot = np.bincount(key_codes, reports["runs"].to_numpy()) > self.crowd
        if parent_packets:
            parent_responses = unpack_packets(parent_packets)
            shared_idx = pd.Index(keys).get_indexer(parent_responses["key"].to_numpy())
            is_shared[shared_idx], is_hot[shared_idx] = (
                True,
                parent_responses["crowded"].to_numpy(),
            )
        responses = pa.table({"key": reports["key"], "crowded": is_hot[key_codes]})
        return pack(
            responses.filter(is_shared[key_codes]),
            reports["origin"].to_numpy()[is_shared[key_codes]],
        )
