"""The lattice of all segmentations of words into vocabulary pieces, and probability sums over it.

A word has one state per byte boundary; an edge connects the two states that a piece spans. Words
are split into short *blocks*, so that the forward algorithm can be vectorized across them. A piece
belongs to the block in which it starts and may extend beyond it. Each block therefore yields a
small *transfer* matrix from its entry states to its exit states, and the product of these matrices
gives the exact sum for a word of any length.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa

from trisketch.llm.arrays import (
    bounded_slices,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
)

# A block segmented into single bytes at the minimum probability does not underflow a double.
BLOCK_BYTES = 32
LEAST_PROBABILITY = 1e-8

# Limits the number of sums held in memory per batch.
SUMS_AT_ONCE = 1 << 20

Edges = tuple[np.ndarray, np.ndarray, np.ndarray]


class PieceLattice:
    """Batched forward and backward algorithms over words. The pieces must include every byte."""

    def __init__(self, pieces: Sequence[bytes]) -> None:
        nodes = {b"": 0}
        for piece in pieces:
            for end in range(1, len(piece) + 1):
                nodes.setdefault(piece[:end], len(nodes))
        # Trie transitions keyed by (node, byte): the transition at index i leads to node i + 1.
        self._steps = pd.Index(
            [nodes[prefix[:-1]] << 8 | prefix[-1] for prefix in nodes if prefix]
        )
        self._piece_at = np.full(len(nodes), -1)
        self._piece_at[[nodes[piece] for piece in pieces]] = np.arange(len(pieces))

    def log_likelihoods(self, words: pa.Array, probabilities: np.ndarray) -> np.ndarray:
        """Return the log of the sum over all segmentations, per word and probability column."""
        totals = np.zeros((len(words), probabilities.shape[1]))
        carry = None
        for blocks in self._batches(words, probabilities.shape[1]):
            exit_sums = self._leaving(blocks, probabilities, carry)
            np.add.at(totals, blocks.word, np.log(exit_sums.sum(axis=1)))
            carry = exit_sums[-1]
        return totals

    def expected_uses(
        self, words: pa.Array, counts: np.ndarray, probabilities: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count over all segmentations, weighted by word counts."""
        batches = list(self._batches(words, 1))
        prob_column = probabilities[:, None]
        forward_carries = [None]
        backward_carry = None
        expected_counts = np.zeros(len(probabilities))
        for blocks in batches[:-1]:
            ends_word = blocks.closes[-1]
            forward_carries.append(
                None
                if ends_word
                else self._leaving(blocks, prob_column, forward_carries[-1])[-1]
            )
        for blocks in reversed(batches):
            edges = self._edges(blocks)
            sums = _forward(blocks, edges, prob_column)
            transfers = sums[blocks.exits]
            entry_alpha, exit_alpha = _propagate_block_sums(
                transfers, blocks.opens, forward_carries.pop()
            )
            exit_beta, entry_beta = _propagate_block_sums(
                transfers[::-1].swapaxes(1, 2), blocks.closes[::-1], backward_carry
            )
            exit_beta = exit_beta[::-1, :, 0]
            backward_carry = entry_beta[-1]
            alpha = (sums * entry_alpha.repeat(blocks.states, axis=0)).sum(axis=(1, 2))
            beta = np.zeros(len(alpha))
            weights = counts[blocks.word] / (exit_alpha[:, :, 0] * exit_beta).sum(
                axis=1
            )
            beta[blocks.exits] = exit_beta * weights[:, None]
            for start, end, piece in reversed(edges):
                edge_beta = probabilities[piece] * beta[end]
                beta[start] += edge_beta
                np.add.at(expected_counts, piece, alpha[start] * edge_beta)
        return expected_counts

    def _batches(self, words: pa.Array, num_columns: int) -> Iterator["_Blocks"]:
        """Yield block batches in order. Single-block words go first, as their transfers are scalars."""
        data, offsets = flatten_bytes(words)
        block_counts = np.maximum(-(-np.diff(offsets) // BLOCK_BYTES), 1)
        for word_ids in (
            np.flatnonzero(block_counts == 1),
            np.flatnonzero(block_counts > 1),
        ):
            word = word_ids.repeat(block_counts[word_ids])
            start = offsets[word] + BLOCK_BYTES * concat_ranges(
                np.zeros_like(word_ids), block_counts[word_ids]
            )
            left = offsets[word + 1] - start
            width = self._longest_piece(
                data, start[left > BLOCK_BYTES], left[left > BLOCK_BYTES]
            )
            sums_per_block = (
                (np.minimum(left, BLOCK_BYTES) + width) * width * num_columns
            )
            for rows in bounded_slices(
                lengths_to_offsets(sums_per_block), SUMS_AT_ONCE
            ):
                yield _Blocks(data, offsets, word[rows], start[rows], width)

    def _longest_piece(
        self, data: np.ndarray, start: np.ndarray, left: np.ndarray
    ) -> int:
        """Return the length of the longest piece that starts in any of the given full blocks.

        ``left`` is the number of bytes from each block's start to the end of its word.
        """
        max_length = 1
        sizes = np.full(len(start), BLOCK_BYTES)
        for rows in bounded_slices(lengths_to_offsets(sizes), SUMS_AT_ONCE):
            stop = (start[rows] + left[rows]).repeat(BLOCK_BYTES)
            for begin, end, _ in self._pieces_from(
                data, concat_ranges(start[rows], sizes[rows]), stop
            ):
                max_length = int((end - begin).max(initial=max_length))
        return max_length

    def _leaving(
        self, blocks: "_Blocks", probabilities: np.ndarray, carry: np.ndarray | None
    ) -> np.ndarray:
        transfers = _forward(blocks, self._edges(blocks), probabilities)[blocks.exits]
        return _propagate_block_sums(transfers, blocks.opens, carry)[1]

    def _edges(self, blocks: "_Blocks") -> list[Edges]:
        """Return the edges of all blocks, in groups ordered by start offset within a block."""
        start = blocks.first
        limit = start + blocks.size
        stop = start + np.minimum(blocks.left, blocks.states - 1)
        edges = []
        next_bytes = blocks.byte_after_each_state()
        while len(start := start[(active := start < limit)]):
            limit, stop = limit[active], stop[active]
            edges += self._pieces_from(next_bytes, start, stop)
            start = start + 1
        return edges

    def _pieces_from(
        self, next_bytes: np.ndarray, start: np.ndarray, stop: np.ndarray
    ) -> Iterator[Edges]:
        node = np.zeros(len(start), np.int64)
        end = start
        length = 0
        while len(node):
            node = self._steps.get_indexer(node << 8 | next_bytes[end]) + 1
            end, length = end + 1, length + 1
            piece = self._piece_at[node]
            matches = np.flatnonzero(piece >= 0)
            yield end[matches] - length, end[matches], piece[matches]
            active = np.flatnonzero((node > 0) & (end < stop))
            node = node[active]
            end = end[active]
            stop = stop[active]


class _Blocks:
    """A batch of consecutive blocks, each with a state before every byte plus ``width`` exit states."""

    def __init__(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        word: np.ndarray,
        start: np.ndarray,
        width: int,
    ) -> None:
        self._data = data
        self._start = start
        self.word = word
        self.width = width
        self.left = offsets[word + 1] - start
        self.opens, self.closes = start == offsets[word], self.left <= BLOCK_BYTES
        self.size = np.minimum(self.left, BLOCK_BYTES)
        self.states = self.size + width
        self.first = lengths_to_offsets(self.states)[:-1]

    @property
    def entries(self) -> np.ndarray:
        return self.first[:, None] + np.arange(self.width)

    @property
    def exits(self) -> np.ndarray:
        return self.entries + self.size[:, None]

    def byte_after_each_state(self) -> np.ndarray:
        positions = concat_ranges(self._start, self.states)
        return (
            self._data.take(positions, mode="clip") if len(self._data) else self._data
        )


def _forward(
    blocks: _Blocks, edges: list[Edges], probabilities: np.ndarray
) -> np.ndarray:
    """Sum over all paths to each state from its block's entries, as ``[state, entry, column]``."""
    sums = np.zeros((blocks.states.sum(), blocks.width, probabilities.shape[1]))
    sums[blocks.entries, np.arange(blocks.width)] = 1
    for start, end, piece in edges:
        sums[end] = (
            sums.take(end, 0)
            + sums.take(start, 0) * probabilities.take(piece, 0)[:, None]
        )
    return sums


def _propagate_block_sums(
    transfers: np.ndarray, starts_word: np.ndarray, carry: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return each block's entry sums, normalized to a total of 1, and the resulting exit sums.

    ``carry`` holds the exit sums of the block preceding this batch. It is only needed if the batch
    starts in the middle of a word.
    """
    entry_sums = np.zeros_like(transfers[:, 0])
    entry_sums[:, 0] = 1
    for block in np.flatnonzero(~starts_word):
        incoming = (
            (transfers[block - 1] * entry_sums[block - 1]).sum(axis=1)
            if block
            else carry
        )
        entry_sums[block] = incoming / incoming.sum(axis=0)
    return entry_sums, (transfers * entry_sums[:, None]).sum(axis=2)
