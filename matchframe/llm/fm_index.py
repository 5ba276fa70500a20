"""A compressed full-text index (FM-index) over short passages of integer symbols, with vectorized batch search.

The index does not store the passages, only their Burrows-Wheeler transform as the bit vectors of a wavelet tree
(Ferragina and Manzini, 2000; Claude and Navarro, 2012) and the longest common prefix (LCP) intervals needed to widen
a match's suffix range (Ohlebusch et al., "Computing matching statistics and maximal exact matches on compressed
full-text indexes", 2010).
"""

from __future__ import annotations

import numpy as np


class WaveletTree:
    """Wavelet tree over small non-negative integers. Each level's nodes are concatenated into one packed bit vector."""

    def __init__(self, symbols: np.ndarray):
        self.alphabet = int(symbols.max()) + 1
        self._levels: list[tuple[np.ndarray, int]] = []
        for level in range((self.alphabet - 1).bit_length()):
            bits = ((symbols >> level) & 1).astype(bool)
            packed = np.packbits(
                np.pad(bits, (0, 32 - len(bits) % 32)), bitorder="little"
            ).view("<u4")
            popcounts = np.bitwise_count(packed).astype(np.int64)
            # Each block stores 32 bits, with the popcount of earlier blocks in its high half, so rank is one lookup.
            self._levels.append(
                (
                    (np.cumsum(popcounts) - popcounts) << 32 | packed,
                    len(bits) - int(popcounts.sum()),
                )
            )
            symbols = symbols[
                np.concatenate([np.flatnonzero(~bits), np.flatnonzero(bits)])
            ]

    def sorted_rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the elements smaller than each symbol, plus equal elements before its position (LF mapping)."""
        for level, (blocks, num_zeros) in enumerate(self._levels):
            block = blocks.take(positions >> 5)
            rank1 = (block >> 32) + np.bitwise_count(
                block & ((1 << (positions & 31)) - 1)
            )
            rank0 = positions - rank1
            positions = rank0 + ((symbols >> level) & 1) * (num_zeros + rank1 - rank0)
        return positions


class FMIndex:
    """FM-index over concatenated passages with the given ``lengths``. All ``symbols`` must be positive.

    ``positions`` gives the symbols a global order: a match counts only if it starts before the query's position.
    """

    def __init__(self, symbols: np.ndarray, lengths: np.ndarray, positions: np.ndarray):
        ends = np.cumsum(lengths)
        text = np.insert(symbols, ends, 0)
        suffix_array, self._shared = _build_suffix_array(text)
        self._transform = WaveletTree(text[suffix_array - 1])
        self._enclosing = _lcp_intervals(self._shared)
        self._earliest = _SparseTable(
            np.insert(positions, ends, np.iinfo(positions.dtype).max)[suffix_array]
        )

    def matching_statistics(
        self, symbols: np.ndarray, lengths: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return, for each query symbol, the length of the longest substring starting there that also occurs earlier.

        Each passage is scanned from right to left, tracking its current match as a suffix array range. Each backward
        search step prepends the next symbol. If no earlier occurrence remains, the match is truncated on the right
        until more suffixes share it, and the step is retried.
        """
        statistics = np.zeros(len(symbols), np.int64)
        cursors = (np.cumsum(lengths) - 1)[lengths > 0]
        starts = cursors - lengths[lengths > 0] + 1
        match_lens = np.zeros(len(cursors), np.int64)
        ranges = self._enclosing[:, match_lens]
        while len(cursors):
            next_ranges = self._transform.sorted_rank(symbols[cursors], ranges)
            has_match = (next_ranges[0] < next_ranges[1]) & (
                symbols[cursors] < self._transform.alphabet
            )
            has_match[has_match] = (
                self._earliest.over(*next_ranges[:, has_match])
                < positions[cursors[has_match]]
            )
            should_advance = has_match | (match_lens == 0)
            boundary = np.where(
                self._shared[ranges[0]] >= self._shared[ranges[1]], ranges[0], ranges[1]
            )
            ranges = np.where(
                has_match, next_ranges, self._enclosing.take(boundary, axis=1)
            )
            statistics[cursors] = match_lens = np.where(
                has_match, match_lens + 1, self._shared[boundary]
            )
            cursors = cursors - should_advance
            active = np.flatnonzero(cursors >= starts)
            cursors = cursors[active]
            starts = starts[active]
            match_lens = match_lens[active]
            ranges = ranges.take(active, axis=1)
        return statistics


def _build_suffix_array(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array, built by prefix doubling, and its LCP array, zero-padded at both ends."""
    separator_ranks = np.cumsum(text == 0)
    # Give each separator a unique rank so that comparisons never run past the end of a passage.
    ranks = [np.where(text == 0, separator_ranks, separator_ranks[-1] + text)]
    while True:
        rank_pairs = ranks[-1] << 32 | np.roll(ranks[-1], -(1 << (len(ranks) - 1)))
        suffix_array = np.argsort(rank_pairs)
        is_new_rank = np.diff(rank_pairs[suffix_array], prepend=-1) != 0
        if is_new_rank.all():
            break
        ranks.append(np.empty(len(text), np.int64))
        ranks[-1][suffix_array] = np.cumsum(is_new_rank)

    lcp = np.zeros(len(text) - 1, np.int64)
    for level, rank in reversed(list(enumerate(ranks))):
        lcp += (rank[suffix_array[:-1] + lcp] == rank[suffix_array[1:] + lcp]) * (
            1 << level
        )
    return suffix_array, np.pad(lcp, 1).astype(np.min_scalar_type(1 << len(ranks)))


def _lcp_intervals(lcp: np.ndarray) -> np.ndarray:
    """Return, for each LCP entry, the range of all suffixes that start with that common prefix."""
    ranges = np.repeat([[0], [len(lcp) - 1]], len(lcp), axis=1)
    for depth in range(1, int(lcp.max()) + 1):
        indices = np.flatnonzero(lcp == depth)
        boundaries = np.flatnonzero(lcp < depth)
        next_boundary = np.searchsorted(boundaries, indices)
        ranges[:, indices] = boundaries[next_boundary - 1], boundaries[next_boundary]
    return ranges


class _SparseTable:
    """Sparse table that answers range minimum queries using two overlapping ranges of power-of-two width."""

    def __init__(self, values: np.ndarray):
        self._table = np.tile(values, (len(values).bit_length(), 1))
        for level in range(1, len(self._table)):
            prev_row = self._table[level - 1]
            half_width = 1 << (level - 1)
            np.minimum(
                prev_row[:-half_width],
                prev_row[half_width:],
                out=self._table[level, :-half_width],
            )

    def over(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        level = np.frexp(ends - starts)[1] - 1
        return np.minimum(
            self._table[level, starts], self._table[level, ends - (1 << level)]
        )
