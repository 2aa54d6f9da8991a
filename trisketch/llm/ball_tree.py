"""Exact maximum inner product search on a shard of integer vectors (ball-tree branch and bound)."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

NO_SCORE = np.iinfo(np.int64).min
# Scores are clamped to this magnitude, preserving their sign.
SCORE_LIMIT = np.iinfo(np.int64).max

_LEAF_SIZE = 256
# Relative margin added to floating-point bounds so that rounding errors never prune a valid result.
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Ball:
    """A tree node whose rows ``[first, end)`` lie within ``radius`` of ``center``."""

    first: int
    end: int
    center: np.ndarray
    radius: float
    children: tuple["Ball", ...]


class TreeLayout(NamedTuple):
    """The state needed to restore a tree: the row order, and node centers and radii in preorder."""

    rows: np.ndarray
    centers: np.ndarray
    radii: np.ndarray


class BallTree:
    """A ball tree over the rows of a matrix. Score ties are broken by the lower row index.

    Pass the ``shape`` of an existing tree over the same rows to avoid rebuilding it.
    """

    def __init__(
        self,
        vectors: np.ndarray,
        leaf_rows: int = _LEAF_SIZE,
        shape: TreeLayout | None = None,
    ) -> None:
        self._leaf_rows = leaf_rows
        if shape is None:
            rows = np.arange(len(vectors))
            centers, radii = zip(*self._build(vectors.astype(np.float64), rows))
            shape = TreeLayout(rows, np.array(centers), np.array(radii))
        self.shape = shape
        self.rows = shape.rows
        self.vectors = vectors[shape.rows]
        self.root = self._link(zip(shape.centers, shape.radii), 0, len(vectors))

    def search(
        self, queries: np.ndarray, k: int, min_scores: np.ndarray, excluded: np.ndarray
    ) -> "Search":
        """Find each query's top ``k`` rows meeting its minimum score, skipping its excluded row."""
        search = Search(self, queries, k, min_scores, excluded)
        query_ids = np.arange(len(queries))
        search.visit(self.root, query_ids, search.bounds(self.root, query_ids))
        return search

    def _build(
        self, vectors: np.ndarray, rows: np.ndarray
    ) -> Iterator[tuple[np.ndarray, float]]:
        """Yield the center and radius of each node in preorder, reordering ``rows`` in place."""
        points = vectors[rows]
        center = points.mean(axis=0)
        distances = np.linalg.norm(points - center, axis=1)
        yield center, distances.max() + _TOLERANCE * (
            distances.max() + np.linalg.norm(center)
        )
        if len(rows) > self._leaf_rows:
            pivot = points[distances.argmax()]
            split_axis = points[np.linalg.norm(points - pivot, axis=1).argmax()] - pivot
            rows[:] = rows[np.argsort(points @ split_axis, kind="stable")]
            yield from self._build(vectors, rows[: len(rows) // 2])
            yield from self._build(vectors, rows[len(rows) // 2 :])

    def _link(
        self, balls: Iterator[tuple[np.ndarray, float]], start: int, end: int
    ) -> Ball:
        (center, radius), middle = next(balls), (start + end) // 2
        halves = (
            ((start, middle), (middle, end)) if end - start > self._leaf_rows else ()
        )
        return Ball(
            start,
            end,
            center,
            radius,
            tuple(self._link(balls, *half) for half in halves),
        )


class Search:
    """Tree traversal state for a batch of queries.

    ``rows`` and ``scores`` hold each query's current top-k results, padded with ``NO_SCORE``.
    ``scored`` is the number of inner products computed.
    """

    def __init__(
        self,
        tree: BallTree,
        queries: np.ndarray,
        k: int,
        min_scores: np.ndarray,
        excluded: np.ndarray,
    ) -> None:
        self._tree = tree
        self._queries = queries
        self._excluded = excluded
        self._floats = queries.astype(np.float64)
        self._norms = np.linalg.norm(self._floats, axis=1)
        self._needed = min_scores.copy()
        self.rows = np.full((len(queries), k), -1)
        self.scores = np.full((len(queries), k), NO_SCORE)
        self.scored = 0

    def bounds(self, node: Ball, query_ids: np.ndarray) -> np.ndarray:
        """Return each query's upper bound on the score of any row in the node."""
        upper_bounds = (
            self._floats[query_ids] @ node.center + self._norms[query_ids] * node.radius
        )
        return np.where(
            np.isfinite(upper_bounds), np.maximum(upper_bounds, -SCORE_LIMIT), np.inf
        )

    def visit(
        self, node: Ball, query_ids: np.ndarray, upper_bounds: np.ndarray
    ) -> None:
        """Search a node for unpruned queries, visiting each query's higher-bound child first."""
        query_ids = query_ids[upper_bounds >= self._needed[query_ids]]
        if not len(query_ids):
            return
        if not node.children:
            self._scan(node, query_ids)
            return
        left, right = node.children
        left_bounds = self.bounds(left, query_ids)
        right_bounds = self.bounds(right, query_ids)
        left_first = left_bounds >= right_bounds
        self.visit(left, query_ids[left_first], left_bounds[left_first])
        self.visit(right, query_ids, right_bounds)
        self.visit(left, query_ids[~left_first], left_bounds[~left_first])

    def _scan(self, leaf: Ball, query_ids: np.ndarray) -> None:
        leaf_slice = slice(leaf.first, leaf.end)
        rows = self._tree.rows[leaf_slice]
        vectors = self._tree.vectors[leaf_slice]
        # Floating point is much faster, and exact while every partial sum stays below 2^53.
        float_vectors = vectors.astype(np.float64)
        scores = self._floats[query_ids] @ float_vectors.T
        if (
            self._norms[query_ids].max() * (np.linalg.norm(leaf.center) + leaf.radius)
            < 2**53
        ):
            scores = scores.astype(np.int64)
        else:
            is_exact = np.abs(self._floats[query_ids]) @ np.abs(float_vectors).T < 2**53
            scores = np.where(is_exact, scores, 0).astype(np.int64)
            for query_idx, row_idx in np.argwhere(~is_exact):
                scores[query_idx, row_idx] = _saturating_dot_product(
                    self._queries[query_ids[query_idx]], vectors[row_idx]
                )
        self.scored += scores.size
        is_candidate = (scores >= self._needed[query_ids, None]) & (
            rows != self._excluded[query_ids, None]
        )
        query_idx, row_idx = np.nonzero(is_candidate)
        if len(query_idx):
            self._admit(query_ids[query_idx], rows[row_idx], scores[query_idx, row_idx])

    def _admit(
        self, query_ids: np.ndarray, rows: np.ndarray, scores: np.ndarray
    ) -> None:
        unique_ids = np.unique(query_ids)
        k = self.rows.shape[1]
        query_ids = np.append(np.repeat(unique_ids, k), query_ids)
        rows = np.append(self.rows[unique_ids], rows)
        scores = np.append(self.scores[unique_ids], scores)
        order = np.lexsort((rows, ~scores, query_ids))
        top_k_idx = order[
            np.searchsorted(query_ids[order], unique_ids)[:, None] + np.arange(k)
        ]
        self.rows[unique_ids], self.scores[unique_ids] = (
            rows[top_k_idx],
            scores[top_k_idx],
        )
        self._needed[unique_ids] = np.maximum(
            self._needed[unique_ids], self.scores[unique_ids, -1]
        )


def _saturating_dot_product(left: np.ndarray, right: np.ndarray) -> int:
    score = sum(int(x) * int(y) for x, y in zip(left.tolist(), right.tolist()))
    return max(-SCORE_LIMIT, min(score, SCORE_LIMIT))
