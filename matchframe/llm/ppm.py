"""Byte-level prediction by partial matching (PPM) with static counts (Cleary and Witten, 1984; Moffat, 1990).

An n-gram is a byte and its ``order`` preceding bytes, packed into one integer. The byte itself is least significant
and its nearest predecessor most significant, so a shorter context is a right shift of a longer one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from matchframe.llm.batches import SPACE, to_padded_bytes, normalize_texts

MAX_ORDER = 6
# Pads the context at the start of each text. This byte never occurs in valid UTF-8.
_PADDING = 0xFF


def extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams of all texts and each text's start offset, after normalising case and ASCII non-letters."""
    data, _ = to_padded_bytes(
        normalize_texts(texts), bytes([_PADDING] * order) + b" ", b" "
    )
    data = data[(data != SPACE) | (np.roll(data, 1) != SPACE)]
    packed = np.zeros((len(data) - order, 8), np.uint8)
    packed[:, 0] = data[order:]
    for position in range(order):
        packed[:, position + 1] = data[position : position - order]
    offsets = np.flatnonzero(data == _PADDING)[::order] - order * np.arange(len(texts))
    return packed.view("<i8").ravel()[data[order:] != _PADDING], offsets


@dataclass(frozen=True)
class _ContextLevel:
    """The nodes at one depth of a context tree, with their next-byte counts."""

    contexts: np.ndarray
    totals: np.ndarray
    kinds: np.ndarray
    totals_in_parent: np.ndarray
    grams: np.ndarray
    counts: np.ndarray


class ContextTree:
    """Next-byte counts for every context of up to ``order`` bytes in the training n-grams."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int):
        self.order = order
        self._levels: list[_ContextLevel] = []
        for depth in range(order + 1):
            truncated, ngram_idx = np.unique(
                _truncate_context(ngrams, order - depth), return_inverse=True
            )
            level_counts = parent_counts = np.bincount(ngram_idx, counts)
            contexts, node, num_symbols = np.unique(
                truncated >> 8, return_inverse=True, return_counts=True
            )
            if depth:
                parent = self._levels[-1]
                parent_counts = parent.counts[
                    np.searchsorted(parent.grams, _truncate_context(truncated, 1))
                ]
            totals = np.bincount(node, level_counts)
            totals_in_parent = np.bincount(node, parent_counts)
            self._levels.append(
                _ContextLevel(
                    contexts,
                    totals,
                    num_symbols,
                    totals_in_parent,
                    truncated,
                    level_counts,
                )
            )

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the arithmetic code length, in bits, of the last byte of each n-gram.

        Coding starts at the longest known context. A node that has not seen the byte escapes to its parent, with an
        escape count equal to its number of distinct symbols (method C), and those symbols are excluded in the parent.
        An escape from the root falls back to a uniform distribution over the remaining bytes.
        """
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        excluded_total = excluded_symbols = np.zeros(len(ngrams))
        for num_dropped, level in enumerate(reversed(self._levels)):
            truncated = _truncate_context(ngrams[pending], num_dropped)
            node, has_context = _search_sorted(level.contexts, truncated >> 8)
            ngram_idx, has_ngram = _search_sorted(level.grams, truncated)
            num_symbols = (level.kinds[node] - excluded_symbols) * has_context
            count = np.where(has_ngram, level.counts[ngram_idx], num_symbols)
            total = level.totals[node] - excluded_total + num_symbols
            bits[pending] -= np.log2(
                np.divide(
                    count, total, out=np.ones(len(pending)), where=num_symbols > 0
                )
            )
            node = node[~has_ngram]
            has_context = has_context[~has_ngram]
            pending = pending[~has_ngram]
            excluded_total = level.totals_in_parent[node] * has_context
            excluded_symbols = level.kinds[node] * has_context
        bits[pending] += np.log2(256 - excluded_symbols)
        return bits


def _truncate_context(ngrams: np.ndarray, num_dropped: int) -> np.ndarray:
    return (ngrams >> (8 * num_dropped + 8) << 8) | (ngrams & 0xFF)


def _search_sorted(
    sorted_values: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    position = np.minimum(
        np.searchsorted(sorted_values, queries), len(sorted_values) - 1
    )
    return position, sorted_values[position] == queries
