"""Bitset prefilters that prune string pairs which cannot reach a given LCS length, 64 pairs per machine word.

Each feature, such as a bigram, has a bitmap with one bit per string on the indexed side. Summing the bitmaps of a
query string's features counts its overlap with all indexed strings at once. The counts are upper bounds, so the
prefilters produce no false negatives.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from matchframe.functions.bit_parallel import (
    PAIRS_PER_BATCH,
    EncodedTexts,
    split_by_cost,
    ranges,
)

# Number of feature hash buckets. The value itself is the sentinel for a feature that no string has.
_NUM_FEATURE_CLASSES = 2048
# Machine words summed per call; small enough for the whole counter to fit in the CPU cache.
_WORDS_PER_BATCH = 8192
# Another prefilter is only worthwhile for rows where more than one in this many pairs is still a candidate.
_MIN_PREFILTER_SIZE = 160
# A prefilter whose threshold is below this fraction of the row's length prunes too few pairs.
_MIN_REQUIRED_FRACTION = 0.25


@dataclass(frozen=True)
class Features:
    """Hash buckets of the features ending at each symbol position of the strings."""

    texts: EncodedTexts

    @cached_property
    def bigrams(self) -> np.ndarray:
        """Hashes of each symbol with the previous one. The separator spaces pad each string at both ends."""
        return self._paired(1)

    @cached_property
    def skips(self) -> np.ndarray:
        """Skip-gram hashes of each symbol with the one two positions earlier."""
        return self._paired(2)

    @cached_property
    def letters(self) -> np.ndarray:
        """Hashes of each string's (symbol, occurrence number) pairs, in sorted order."""
        texts = self.texts
        features = np.zeros(len(self.texts.symbols), np.uint16)
        for batch in split_by_cost(
            np.arange(len(texts)), texts.lengths, PAIRS_PER_BATCH
        ):
            text_idx, positions = ranges(texts.lengths[batch])
            offsets = texts.starts[batch][text_idx] + positions
            indices = np.arange(len(text_idx))
            sorted_keys = np.sort(text_idx << 6 | texts.symbols[offsets] & 63)
            occurrence = indices - np.maximum.accumulate(
                indices * (np.diff(sorted_keys, prepend=-1) != 0)
            )
            features[offsets] = np.minimum(occurrence, 31) << 6 | sorted_keys & 63
        return features

    def _paired(self, gap: int) -> np.ndarray:
        symbols = self.texts.symbols.astype(np.uint16)
        return (np.roll(symbols, gap) * 45 + symbols) % _NUM_FEATURE_CLASSES


@dataclass(frozen=True)
class BitsetPrefilter:
    """Bitmap index over the features of the equal-length strings in ``columns``."""

    features: Features
    columns: np.ndarray

    def sift(
        self, rows: np.ndarray, min_lcs: np.ndarray, min_bigrams: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate pairs that may meet each row's ``min_lcs`` and ``min_bigrams``, and the count per row.

        Candidates are returned as one packed bitmap per row. Rows of similar length should be adjacent.
        """
        lengths = self.features.texts.lengths
        num_columns = len(self.columns)
        max_edits = lengths[rows] + lengths[self.columns[0]] - 2 * min_lcs
        candidates = np.tile(
            np.packbits(np.arange(num_columns + -num_columns % 64) < num_columns).view(
                np.uint64
            ),
            (len(rows), 1),
        )
        candidate_counts = np.full(len(rows), num_columns)
        prefilters = (
            (self._bigrams_met, min_bigrams),
            (self._letters_met, min_lcs),
            (self._links_met, 2 * (min_lcs + 1) - max_edits),
        )
        for iter_matches, thresholds in prefilters:
            rows_to_filter = np.flatnonzero(
                (candidate_counts * _MIN_PREFILTER_SIZE > num_columns)
                & (thresholds > _MIN_REQUIRED_FRACTION * lengths[rows])
            )
            for batch in split_by_cost(
                rows_to_filter, candidates.shape[1], _WORDS_PER_BATCH
            ):
                candidates[batch] = bits = candidates[batch] & _bits_meeting_threshold(
                    iter_matches(rows[batch]), thresholds[batch]
                )
                candidate_counts[batch] = np.bitwise_count(bits).sum(axis=1)
        return candidates.view(np.uint8), candidate_counts

    def _bigrams_met(self, rows: np.ndarray) -> Iterator[np.ndarray]:
        return (
            self._bigrams.take(buckets, 0)
            for buckets in self._listed(self.features.bigrams, rows, 1).T
        )

    def _letters_met(self, rows: np.ndarray) -> Iterator[np.ndarray]:
        return (
            self._letters.take(buckets, 0)
            for buckets in self._listed(self.features.letters, rows, 0).T
        )

    def _links_met(self, rows: np.ndarray) -> Iterator[np.ndarray]:
        """Yield bitmaps weighting consecutive LCS characters by 2 minus the edits between: bigrams 2, skip-grams 1."""
        bigrams, skip_grams = (
            self._listed(buckets, rows, 1).T
            for buckets in (self.features.bigrams, self.features.skips)
        )
        for bigram, skip_gram in zip(bigrams, skip_grams):
            yield self._bigrams.take(bigram, 0)
            matches = self._links.take(bigram, 0)
            matches |= self._bigrams.take(skip_gram, 0)
            yield matches

    @cached_property
    def _bigrams(self) -> np.ndarray:
        return self._index(self._listed(self.features.bigrams, self.columns, 1))

    @cached_property
    def _letters(self) -> np.ndarray:
        return self._index(self._listed(self.features.letters, self.columns, 0))

    @cached_property
    def _links(self) -> np.ndarray:
        return (
            self._index(self._listed(self.features.skips, self.columns, 1))
            | self._bigrams
        )

    def _listed(
        self, buckets: np.ndarray, indices: np.ndarray, num_extra: int
    ) -> np.ndarray:
        """Return a padded matrix with one row of ``length + num_extra`` feature buckets per selected string."""
        texts = self.features.texts
        counts = texts.lengths[indices, None] + num_extra
        positions = np.arange(counts.max())
        return np.where(
            positions < counts,
            buckets.take(texts.starts[indices, None] + positions, mode="clip"),
            _NUM_FEATURE_CLASSES,
        )

    def _index(self, feature_matrix: np.ndarray) -> np.ndarray:
        bits = np.zeros(
            (_NUM_FEATURE_CLASSES + 1, -(-len(feature_matrix) // 64) * 8), np.uint8
        )
        for bit in range(8):
            bits[
                feature_matrix[bit::8], np.arange(len(feature_matrix[bit::8]))[:, None]
            ] |= (128 >> bit)
        return bits.view(np.uint64)


def _bits_meeting_threshold(
    bitmaps: Iterable[np.ndarray], thresholds: np.ndarray
) -> np.ndarray:
    """Return the bits of row ``i`` set in at least ``thresholds[i]`` bitmaps. Carry-save adders mutate the bitmaps."""
    bit_planes: dict[int, list[np.ndarray]] = defaultdict(list)

    def carry_save_add(bits: np.ndarray, plane: int) -> None:
        while len(bit_planes[plane]) == 2:
            total = bit_planes[plane][0]
            addend = bit_planes[plane].pop()
            addend ^= bits
            bits ^= total
            total ^= addend
            bits |= addend
            bits ^= total
            plane += 1
        bit_planes[plane].append(bits)

    for bits in bitmaps:
        carry_save_add(bits, 0)
    meets_threshold, plane = ~np.zeros((len(thresholds), 1), np.uint64), 0
    while bit_planes[plane]:
        if len(bit_planes[plane]) == 2:
            carry_save_add(np.zeros_like(bit_planes[plane][0]), plane)
        count_bit = bit_planes[plane][0]
        threshold_bit_unset = ((thresholds >> plane & 1) - 1).astype(np.uint64)[:, None]
        meets_threshold = (
            count_bit & meets_threshold
            | (count_bit | meets_threshold) & threshold_bit_unset
        )
        plane += 1
    meets_threshold[thresholds >> plane > 0] = 0
    return meets_threshold
