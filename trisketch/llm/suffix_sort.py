"""Sort suffixes with mergesort, using prefix hashes for comparisons.

Polynomial prefix hashes allow any two substrings to be tested for equality in constant time. A
binary search over these tests finds the longest common extension (LCE) of two suffixes, and the
next byte determines their order. The final order is verified against the raw bytes. If a hash
collision made it incorrect, the sort is rerun without hashes, so the result is always exact.
"""

from collections.abc import Callable

import numpy as np

from trisketch.llm.arrays import mark_group_starts, concat_ranges

# Polynomial hash base: odd, with well-mixed bits. Arithmetic is modulo 2^64.
HASH_BASE = 0x9E3779B97F4A7C15

Extension = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


class HashedText:
    """A byte array with precomputed prefix hashes."""

    def __init__(self, data: np.ndarray, base: int = HASH_BASE) -> None:
        self.data = np.concatenate([data, np.zeros(8, np.uint8)])
        self._words = np.ndarray(len(data) + 1, "<u8", self.data, strides=(1,))
        self._powers = np.full(len(data) + 1, base, np.uint64)
        np.cumprod(self._powers, out=self._powers)
        self._prefixes = np.zeros(len(data) + 1, np.uint64)
        np.multiply(data, self._powers[:-1], out=self._prefixes[1:])
        np.cumsum(self._prefixes, out=self._prefixes)

    def hashed_extension(
        self, a: np.ndarray, b: np.ndarray, limit: np.ndarray
    ) -> np.ndarray:
        """Compute the LCE at offsets ``a`` and ``b``, capped at ``limit``, by comparing hashes."""
        prefixes, scale_a, scale_b = self._prefixes, self._powers[b], self._powers[a]
        start_diff = prefixes[a] * scale_a - prefixes[b] * scale_b
        result = limit.copy()
        is_full_match = (
            prefixes[a + limit] * scale_a - prefixes[b + limit] * scale_b == start_diff
        )
        active = np.flatnonzero(~is_full_match)
        a, b, scale_a, scale_b, start_diff = (
            x[active] for x in (a, b, scale_a, scale_b, start_diff)
        )
        low = np.zeros(len(active), np.int64)
        high = limit[active]
        for _ in range(int(high.max(initial=0)).bit_length()):
            middle = (low + high) >> 1
            is_match = (
                prefixes[a + middle] * scale_a - prefixes[b + middle] * scale_b
                == start_diff
            )
            low = np.where(is_match, middle, low)
            high = np.where(is_match, high, middle)
        result[active] = low
        return result

    def exact_extension(
        self, a: np.ndarray, b: np.ndarray, limit: np.ndarray
    ) -> np.ndarray:
        """Compute the exact LCE, capped at ``limit``, by comparing eight bytes at a time."""
        match_lengths = np.zeros(len(a), np.int64)
        active = np.arange(len(a))
        while len(active):
            offsets = match_lengths[active]
            diff_bits = (
                self._words[a[active] + offsets] ^ self._words[b[active] + offsets]
            )
            match_lengths[active] += np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
            active = active[(diff_bits == 0) & (offsets + 8 < limit[active])]
        return np.minimum(match_lengths, limit)


def sort_suffixes(
    text: HashedText, starts: np.ndarray, lengths: np.ndarray, groups: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of the given lengths within each run of equal ``groups``.

    Returns the sort order and each sorted suffix's longest common prefix (LCP) length with its
    predecessor, or -1 at the start of a group. The sort is stable.
    """
    non_first_idx = np.flatnonzero(~mark_group_starts(groups))
    exact_comparator = _SuffixComparator(text, starts, lengths, text.exact_extension)
    for comparator in (
        _SuffixComparator(text, starts, lengths, text.hashed_extension),
        exact_comparator,
    ):
        order = _mergesort(comparator, groups)
        adjacent_lcp, is_ordered = exact_comparator.compare(
            order[non_first_idx - 1], order[non_first_idx]
        )
        if is_ordered.all():
            break
    lcp = np.full(len(order), -1)
    lcp[non_first_idx] = adjacent_lcp
    return order, lcp


class _SuffixComparator:
    def __init__(
        self,
        text: HashedText,
        starts: np.ndarray,
        lengths: np.ndarray,
        extension: Extension,
    ) -> None:
        self._data = text.data
        self._starts = starts
        self._lengths = lengths
        self._extension = extension

    def compare(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each pair's LCP length and whether the left suffix is <= the right suffix."""
        a = self._starts[left]
        b = self._starts[right]
        left_lengths = self._lengths[left]
        limit = np.minimum(left_lengths, self._lengths[right])
        lcp = self._extension(a, b, limit)
        is_byte_smaller = self._data[a + lcp] < self._data[b + lcp]
        return lcp, np.where(lcp == limit, left_lengths == limit, is_byte_smaller)


def _mergesort(comparator: _SuffixComparator, groups: np.ndarray) -> np.ndarray:
    """Run a bottom-up mergesort, vectorizing each level's merges across all groups."""
    order = np.arange(len(groups))
    starts = np.flatnonzero(mark_group_starts(groups))
    ends = np.append(starts[1:], len(groups))
    width = 1
    while (unsorted := ends - starts > width).any():
        starts, ends = starts[unsorted], ends[unsorted]
        num_merges = (ends - starts + width - 1) // (2 * width)
        merge_starts = np.repeat(starts, num_merges) + 2 * width * concat_ranges(
            np.zeros_like(num_merges), num_merges
        )
        merge_ends = np.minimum(merge_starts + 2 * width, np.repeat(ends, num_merges))
        needs_merge = ~comparator.compare(
            order[merge_starts + width - 1], order[merge_starts + width]
        )[1]
        _merge(
            comparator, order, merge_starts[needs_merge], width, merge_ends[needs_merge]
        )
        width *= 2
    return order


def _merge(
    comparator: _SuffixComparator,
    order: np.ndarray,
    starts: np.ndarray,
    width: int,
    ends: np.ndarray,
) -> None:
    """Merge each pair of runs ``[start, start + width)`` and ``[start + width, end)`` in place."""
    right_sizes = ends - starts - width
    left_idx = concat_ranges(starts, np.full(len(starts), width))
    right_idx = concat_ranges(starts + width, right_sizes)
    run_starts = np.repeat(starts, right_sizes)
    right_values = order[right_idx]
    low, high = run_starts.copy(), run_starts + width
    while len(active := np.flatnonzero(low < high)):
        middle = (low[active] + high[active]) >> 1
        sorts_after = comparator.compare(order[middle], right_values[active])[1]
        low[active[sorts_after]] = middle[sorts_after] + 1
        high[active[~sorts_after]] = middle[~sorts_after]
    # The running maximum keeps target indices unique after a hash collision; otherwise a no-op.
    target_idx = np.maximum.accumulate(low) + right_idx - run_starts - width
    is_free = np.zeros(len(order), bool)
    is_free[left_idx] = is_free[right_idx] = True
    is_free[target_idx] = False
    order[is_free] = order[left_idx]
    order[target_idx] = right_values
