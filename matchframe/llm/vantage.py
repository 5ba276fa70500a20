"""Vantage-point trees over 64-bit fingerprints under the Hamming distance (Yianilos, 1993)."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_VANTAGE_TRIALS = 4


def hamming_distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the number of differing bits between signed 64-bit fingerprints."""
    return np.bitwise_count((a ^ b).view(np.uint64))


class _SplitNode(NamedTuple):
    """Internal node: points within ``limit`` of ``vantage`` go to child ``inner``, the rest to ``inner + 1``."""

    vantage: np.int64
    limit: int
    inner: int


class VantageTree:
    """Partitions the fingerprint space into numbered regions of at most ``leaf_size`` distinct ``points`` each."""

    def __init__(self, points: np.ndarray, leaf_size: int):
        self._nodes: list[_SplitNode | None] = [None]
        stack = [(0, np.unique(points))]
        while stack:
            node_id, node_points = stack.pop()
            if len(node_points) <= max(leaf_size, 1):
                continue
            candidates = node_points[
                np.linspace(0, len(node_points) - 1, _VANTAGE_TRIALS).astype(int)
            ]
            distances = hamming_distance(candidates[:, None], node_points)
            # Pick the candidate with the highest distance variance, so fewer points lie near the boundary.
            best_index = distances.var(axis=1).argmax()
            cumulative_counts = np.cumsum(np.bincount(distances[best_index]))[:-1]
            split = _SplitNode(
                candidates[best_index],
                int(np.abs(2 * cumulative_counts - len(node_points)).argmin()),
                len(self._nodes),
            )
            self._nodes[node_id] = split
            self._nodes += [None, None]
            inner_mask = distances[best_index] <= split.limit
            stack += [
                (split.inner, node_points[inner_mask]),
                (split.inner + 1, node_points[~inner_mask]),
            ]

    def regions(
        self, queries: np.ndarray, radius: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each region ID with the indices of the queries that may have a neighbour within ``radius`` in it.

        By the triangle inequality, a query at distance ``d`` from a vantage point has its neighbours at distances from
        ``d - radius`` to ``d + radius``. With radius 0, every query is in exactly one region.
        """
        stack = [(0, np.arange(len(queries)))]
        while stack:
            node_id, query_indices = stack.pop()
            if not len(query_indices):
                continue
            if (split := self._nodes[node_id]) is None:
                yield node_id, query_indices
                continue
            distances = hamming_distance(queries[query_indices], split.vantage)
            stack.append(
                (split.inner, query_indices[distances <= split.limit + radius])
            )
            stack.append(
                (split.inner + 1, query_indices[distances + radius > split.limit])
            )
