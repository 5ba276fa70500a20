"""Per-tile filters that keep either the pairs within an edit distance or each row's top-k matches."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from matchframe.functions.batch_scores import score_pairs, lcs_to_score, score_matrix
from matchframe.functions.bit_parallel import (
    PAIRS_PER_BATCH,
    MAX_WORD_BITS,
    EncodedTexts,
    pairwise_lcs,
    lcs_matrix,
    lcs_of_pairs,
    pairwise_levenshtein,
    split_by_cost,
    ranges,
)
from matchframe.operators.tiles import IndexPairs

# Prevents floating-point error from rounding a whole-number edit budget down by one.
EPSILON = 1e-6

_CELLS_PER_BATCH = 1 << 20
# Up to this many bytes of candidate pairs, comparing them individually is cheaper than building a matrix.
_SMALL_INPUT_BYTES = 2048


@dataclass(frozen=True)
class EditDistanceFilter:
    """Keeps the pairs whose ``distance`` is at most ``share`` times their combined length.

    Without ``substitutions``, only insertions and deletions are allowed, and the ratio is output as ``score``.
    With ``one_way``, two different texts are paired in one order only, which halves the work of a self-join.
    """

    share: float
    substitutions: bool = True
    one_way: bool = False

    @property
    def outputs(self) -> tuple[str, ...]:
        return ("distance",) if self.substitutions else ("score",)

    def screen(
        self, texts: EncodedTexts, rows: np.ndarray, columns: np.ndarray
    ) -> Iterator[IndexPairs]:
        row_lengths = texts.lengths[rows]
        column_lengths = texts.lengths[columns]
        for length in np.unique(column_lengths):
            min_lcs = self._common_needed(row_lengths, length)
            candidates = columns[column_lengths == length]
            eligible_rows = np.flatnonzero(min_lcs <= np.minimum(row_lengths, length))
            for batch in split_by_cost(
                eligible_rows, len(candidates), _CELLS_PER_BATCH
            ):
                row_idx, column_idx = set_bit_indices(
                    _prefilter_by_lcs_bound(
                        texts, rows[batch], candidates, min_lcs[batch, None]
                    )
                )
                yield rows[batch][row_idx], candidates[column_idx]

    def measure(
        self, texts: EncodedTexts, a: np.ndarray, b: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        sketch_a = texts.letters[a]
        sketch_b = texts.letters[b]
        len_a = texts.lengths[a]
        len_b = texts.lengths[b]
        max_lcs = np.minimum(
            len_a - np.bitwise_count(sketch_a & ~sketch_b),
            len_b - np.bitwise_count(sketch_b & ~sketch_a),
        )
        # Long texts saturate their sketches and are expensive to compare, so bound their LCS using prefixes instead.
        excess_length = np.minimum(len_a, len_b) - MAX_WORD_BITS
        long_idx = np.flatnonzero(excess_length > 0)
        prefix_a, prefix_b = (
            _truncate_texts(texts, side[long_idx], excess_length[long_idx])
            for side in (a, b)
        )
        max_lcs[long_idx] = (
            pairwise_lcs(prefix_a, np.arange(len(long_idx)), prefix_b)
            + excess_length[long_idx]
        )

        is_candidate = max_lcs >= self._common_needed(len_a, len_b)
        if self.one_way:
            is_candidate &= (len_a > len_b) | (texts.ranks[a] <= texts.ranks[b])
        a, b, total_length = (
            a[is_candidate],
            b[is_candidate],
            (len_a + len_b)[is_candidate],
        )
        if self.substitutions:
            output = distance = pairwise_levenshtein(texts, a, b)
        else:
            lcs_lengths = lcs_of_pairs(texts, a, b)
            output = lcs_to_score(lcs_lengths, total_length)
            distance = total_length - 2 * lcs_lengths
        is_match = distance <= self._budget(total_length)
        return a[is_match], b[is_match], output[is_match]

    def _budget(self, total_length: np.ndarray) -> np.ndarray:
        return (total_length * self.share + EPSILON).astype(np.int64)

    def _common_needed(self, len_a: np.ndarray, len_b: np.ndarray) -> np.ndarray:
        """Return the minimum LCS length for a match, or an unreachable one if ``one_way`` excludes this order."""
        total_length = len_a + len_b
        max_edits = self._budget(total_length)
        min_lcs = (
            np.maximum(len_a, len_b) - max_edits
            if self.substitutions
            else (total_length - max_edits + 1) // 2
        )
        return (
            np.where(len_a < len_b, total_length, min_lcs) if self.one_way else min_lcs
        )


@dataclass(frozen=True)
class TopKFilter:
    """Keeps each row's top ``k`` pairs that score at least ``floor``; ties go to the earlier column."""

    scorer: str
    k: int | None
    floor: int
    outputs = ("score", "place")

    def screen(
        self, texts: EncodedTexts, rows: np.ndarray, columns: np.ndarray
    ) -> Iterator[IndexPairs]:
        for batch in split_by_cost(rows, len(columns), _CELLS_PER_BATCH):
            scores = score_matrix(texts, batch, columns, self.scorer).astype(np.int8)
            if self.k is None or self.k >= len(columns):
                is_selected = scores >= self.floor
            else:
                for _ in range(self.k):
                    scores[np.arange(len(batch)), scores.argmax(axis=1)] = -1
                is_selected = scores < 0
            row_idx, column_idx = np.divmod(np.flatnonzero(is_selected), len(columns))
            yield batch[row_idx], columns[column_idx]

    def measure(
        self, texts: EncodedTexts, a: np.ndarray, b: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        scores = score_pairs(texts, a, b, self.scorer, self.floor)
        order = np.flatnonzero(scores >= self.floor)
        order = order[np.lexsort((-scores[order], a[order]))]
        ranks = ranges(np.bincount(a[order]))[1] + 1
        if self.k is not None:
            order = order[ranks <= self.k]
            ranks = ranks[ranks <= self.k]
        return a[order], b[order], scores[order], ranks


def _prefilter_by_lcs_bound(
    texts: EncodedTexts, rows: np.ndarray, columns: np.ndarray, min_lcs: np.ndarray
) -> np.ndarray:
    """Return a row-packed bitmap of the pairs whose LCS may reach each row's ``min_lcs``.

    All column texts must have the same length. A character missing from the other text cannot be in the LCS, which
    the sketches check in two instructions per pair. If too many pairs pass, filter by computing the LCS instead.
    """
    row_sketches = texts.letters[rows, None]
    column_sketches = texts.letters[columns]
    min_shared_bits = np.clip(
        np.bitwise_count(row_sketches) - texts.lengths[rows, None] + min_lcs, 0, 65
    ).astype(np.uint8)
    batch_size = PAIRS_PER_BATCH // len(columns) + 1
    batches = (
        slice(start, start + batch_size) for start in range(0, len(rows), batch_size)
    )
    bitmap = np.vstack(
        [
            np.packbits(
                np.bitwise_count(row_sketches[batch] & column_sketches)
                >= min_shared_bits[batch],
                1,
            )
            for batch in batches
        ]
    )

    if np.count_nonzero(bitmap) <= max(bitmap.size / 2, _SMALL_INPUT_BYTES):
        return bitmap
    excess_length = max(texts.lengths[columns[0]] - MAX_WORD_BITS, 0)
    lcs_lengths = lcs_matrix(
        _truncate_texts(texts, rows, excess_length),
        _truncate_texts(texts, columns, excess_length),
    )
    return np.packbits(lcs_lengths >= min_lcs - excess_length, 1)


def _truncate_texts(
    texts: EncodedTexts, indices: np.ndarray, excess_length: np.ndarray | int
) -> EncodedTexts:
    """Drop the last ``excess_length`` characters. A pair's LCS shrinks by at most that much, giving an upper bound."""
    return texts.take(indices, 0, np.maximum(texts.lengths[indices] - excess_length, 0))


def set_bit_indices(bitmap: np.ndarray) -> IndexPairs:
    """Return the row and column indices of the set bits in a row-packed bitmap, skipping zero bytes."""
    byte_idx = np.flatnonzero(bitmap != 0)
    bit_idx = np.flatnonzero(np.unpackbits(bitmap.take(byte_idx)).view(bool))
    return np.divmod(byte_idx[bit_idx >> 3] << 3 | bit_idx & 7, 8 * bitmap.shape[1])
