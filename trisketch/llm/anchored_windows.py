"""Find duplicate text windows by sorting one suffix per run of windows instead of one per byte.

Each window has an anchor (a minimizer): the position, among its first few, where the substring with
the smallest hash starts. Equal windows have the same anchor offset, and adjacent windows usually
share an anchor. Two windows are equal if and only if their texts match far enough on both sides of
the anchors, which is determined by sorting the anchors' suffixes and reversed prefixes.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from trisketch.llm.arrays import (
    bounded_slices,
    mark_group_starts,
    flatten_bytes,
    concat_ranges,
    substrings,
)
from trisketch.llm.suffix_sort import HASH_BASE, HashedText, sort_suffixes

_MAX_OFFSETS = 27
_HASH_BATCH_SIZE = 1 << 15
_SORT_BATCH_SIZE = 1 << 14


@dataclass(frozen=True)
class AnchoredWindows:
    """Sliding windows of ``length`` bytes, grouped into runs that share an anchor.

    A run is a row ``(id, tag, anchor, key, left, right, text)``: the document, the anchor's
    position and hash, and the ``left + right`` bytes of surrounding text. A subset of a run's
    windows is a bitmask in which bit n represents the window starting n bytes before the anchor.
    """

    length: int
    base: int = HASH_BASE

    @property
    def offsets(self) -> int:
        """The number of candidate anchor positions in a window."""
        return min(_MAX_OFFSETS, self.length, self.length // 2 + 2)

    def runs(self, segments: pa.Table) -> pa.Table:
        """Compute the runs of ``(id, tag, start, text)`` rows, with ``at`` instead of ``text``.

        ``at`` is the anchor's position in the concatenated texts, which ``with_text`` slices.
        """
        data, bounds = flatten_bytes(segments["text"].combine_chunks())
        is_start = np.ones(len(data), bool)
        tail_lengths = np.minimum(np.diff(bounds), self.length - 1)
        is_start[concat_ranges(bounds[1:] - tail_lengths, tail_lengths)] = False
        run_batches = [
            self._runs_from(data, is_start, batch_start)
            for batch_start in range(
                0, max(len(data) - self.length + 1, 1), _HASH_BATCH_SIZE
            )
        ]
        positions, keys, left, right = map(np.concatenate, zip(*run_batches))
        rows = np.searchsorted(bounds, positions, "right") - 1
        return pa.table(
            {
                "id": segments["id"].to_numpy()[rows],
                "tag": segments["tag"].to_numpy()[rows],
                "anchor": (
                    segments["start"].to_numpy()[rows] + positions - bounds[rows]
                ).astype(np.int32),
                "key": keys,
                "left": left.astype(np.int32),
                "right": right.astype(np.int32),
                "at": positions,
            }
        )

    def with_text(self, runs: pa.Table, data: np.ndarray) -> pa.Table:
        """Replace the ``at`` column with the text surrounding that position."""
        left = runs["left"].to_numpy()
        right = runs["right"].to_numpy()
        texts = substrings(data, runs["at"].to_numpy() - left, left + right)
        return runs.drop_columns("at").append_column("text", texts)

    def repeated(self, runs: pa.Table) -> np.ndarray:
        """Return a bitmask of each run's windows that also occur in a run with a smaller id."""
        order = np.lexsort((runs["id"].to_numpy(), runs["key"].to_numpy()))
        keys = runs["key"].to_numpy()[order]
        group_bounds = np.append(np.flatnonzero(mark_group_starts(keys)), len(keys))
        runs = runs.combine_chunks()
        duplicate_masks = np.zeros(len(runs), np.int64)
        for batch in bounded_slices(group_bounds, _SORT_BATCH_SIZE):
            rows = order[group_bounds[batch.start] : group_bounds[batch.stop]]
            duplicate_masks[rows] = self._repeated_in_order(runs.take(rows))
        return duplicate_masks

    def everything(self, runs: pa.Table) -> np.ndarray:
        """Return a bitmask of all windows in each run."""
        left, right = (
            runs[side].to_numpy().astype(np.int64) for side in ("left", "right")
        )
        return (2 << left) - (1 << self.length - right)

    def narrowed(self, runs: pa.Table, masks: np.ndarray) -> pa.Table:
        """Drop runs with empty masks and trim the rest to their first and last selected windows."""
        runs = runs.filter(masks > 0)
        masks = masks[masks > 0]
        min_offsets = np.frexp(masks & -masks)[1] - 1
        max_offsets = np.frexp(masks)[1] - 1
        extents = {"left": max_offsets, "right": self.length - min_offsets}
        return pa.table(
            dict(zip(runs.column_names, runs.columns)) | extents, runs.schema
        )

    def listed(self, runs: pa.Table, masks: np.ndarray) -> pa.Table:
        """Explode runs into one ``(id, tag, start, end, text)`` row per window in ``masks``."""
        rows, offsets = np.nonzero(masks[:, None] >> np.arange(self.offsets) & 1)
        data, bounds = flatten_bytes(runs["text"].combine_chunks())
        ids, tags, anchors, left = (
            runs[name].to_numpy()[rows] for name in ("id", "tag", "anchor", "left")
        )
        starts = anchors - offsets
        lengths = np.full(len(rows), self.length)
        texts = substrings(data, bounds[rows] + left - offsets, lengths)
        columns = [ids, tags, starts, starts + lengths, texts]
        return pa.table(columns, ["id", "tag", "start", "end", "text"])

    def _runs_from(
        self, data: np.ndarray, is_start: np.ndarray, batch_start: int
    ) -> tuple[np.ndarray, ...]:
        """Compute ``(at, key, left, right)`` for one cache-sized batch of windows."""
        data = data[batch_start : batch_start + _HASH_BATCH_SIZE + self.length - 1]
        # Store the offset in each hash's low bits so that the minimum also encodes its position.
        min_hashes = self._substring_hashes(
            data, self.length - self.offsets + 1
        ) & ~np.uint64(31)
        width = 1
        while step := min(width, self.offsets - width):
            min_hashes = np.minimum(
                min_hashes[:-step], min_hashes[step:] + np.uint64(step)
            )
            width += step
        min_hashes = min_hashes.view(np.int64)
        starts = np.flatnonzero(is_start[batch_start : batch_start + len(min_hashes)])
        anchors = starts + (min_hashes[starts] & 31)
        run_start_idx = np.flatnonzero(mark_group_starts(anchors))
        first_starts = starts[run_start_idx]
        last_starts = starts[np.roll(run_start_idx, -1) - 1]
        anchors = anchors[run_start_idx]
        left = anchors - first_starts
        right = last_starts + self.length - anchors
        return batch_start + anchors, min_hashes[first_starts] >> 5, left, right

    def _substring_hashes(self, data: np.ndarray, size: int) -> np.ndarray:
        """Hash every ``size``-byte substring by combining the hashes of overlapping halves."""
        width = min(8, 1 << size.bit_length() - 1)
        num_positions = max(len(data) - width + 1, 0)
        hashes = np.ndarray(
            num_positions, f"<u{width}", data, strides=(1,)
        ) * np.uint64(self.base)
        while step := min(width, size - width):
            mixed = hashes[:-step] >> 29 ^ hashes[:-step]
            hashes = (mixed + hashes[step:]) * np.uint64(self.base)
            width += step
        return hashes

    def _repeated_in_order(self, runs: pa.Table) -> np.ndarray:
        """Compute ``repeated`` for runs that are already sorted by key and id."""
        data, bounds = flatten_bytes(runs["text"].combine_chunks())
        ids = runs["id"].to_numpy()
        keys = runs["key"].to_numpy()
        left, right = (
            runs[side].to_numpy().astype(np.int64) for side in ("left", "right")
        )
        anchors = bounds[:-1] + left
        suffix_order, suffix_lcp = sort_suffixes(
            HashedText(data, self.base), anchors, right, keys
        )
        reversed_text = HashedText(data[::-1], self.base)
        prefix_order, prefix_lcp = sort_suffixes(
            reversed_text, len(data) - anchors, left, keys
        )
        suffix_ranks = np.argsort(suffix_order)
        prefix_ranks = np.argsort(prefix_order)
        duplicate_masks = np.zeros(len(runs), np.int64)
        for offset in range(self.offsets):
            rows = np.flatnonzero((left >= offset) & (right >= self.length - offset))
            suffix_groups = np.cumsum(suffix_lcp < self.length - offset)[
                suffix_ranks[rows]
            ]
            prefix_groups = np.cumsum(prefix_lcp < offset)[prefix_ranks[rows]]
            text_codes = pd.factorize(suffix_groups * (len(runs) + 1) + prefix_groups)[
                0
            ]
            first_rows = rows[mark_group_starts(np.maximum.accumulate(text_codes))]
            duplicate_masks[rows[ids[rows] > ids[first_rows][text_codes]]] |= (
                1 << offset
            )
        return duplicate_masks
