"""Vectorised longest common subsequence (LCS) and edit distance over Arrow batches.

Implements the bit-parallel recurrences of Hyyrö (2004) and Myers (1999): one string of each pair is encoded
in the bits of a machine word, and NumPy advances thousands of pairs by one character per step.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Each string uses the narrowest word type that fits. Longer strings use Python's arbitrary-precision integers.
_WORD_BITS = (16, 32, 64)
_WORD_TYPES = (np.uint16, np.uint32, np.uint64, object)
MAX_WORD_BITS = _WORD_BITS[-1]
# Small enough for a batch to fit in the CPU cache.
PAIRS_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class EncodedTexts:
    """Strings stored as slices of one integer-encoded array. The functions below refer to strings by index."""

    symbols: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    alphabet: int
    strings: pa.Array | None = None

    @classmethod
    def of(cls, strings: pa.Array) -> EncodedTexts:
        """Encode the strings into one contiguous array, each followed by a space."""
        joined = pc.binary_join(
            pa.ListArray.from_arrays([0, len(strings)], strings),
            pa.scalar(" ", strings.type),
        )
        code_points = np.frombuffer(
            f"{joined[0].as_py()} ".encode("utf-32-le"), np.uint32
        )
        is_present = np.zeros(code_points.max() + 1, bool)
        is_present[code_points] = True
        symbol_lookup = np.cumsum(
            is_present, dtype=np.min_scalar_type(is_present.sum())
        )
        lengths = np.asarray(pc.utf8_length(strings), np.int64)
        return cls(
            symbol_lookup[code_points],
            start_offsets(lengths + 1),
            lengths,
            int(symbol_lookup[-1]) + 1,
            strings,
        )

    def __len__(self) -> int:
        return len(self.lengths)

    def take(
        self,
        indices: np.ndarray,
        offset: np.ndarray | int = 0,
        lengths: np.ndarray | None = None,
    ) -> EncodedTexts:
        """Select the strings at ``indices``, or their substrings of the given ``lengths`` starting at ``offset``."""
        lengths = self.lengths[indices] if lengths is None else lengths
        return EncodedTexts(
            self.symbols, self.starts[indices] + offset, lengths, self.alphabet
        )

    @cached_property
    def backwards(self) -> EncodedTexts:
        """A copy with every string reversed."""
        starts = len(self.symbols) - self.starts - self.lengths
        return EncodedTexts(
            self.symbols[::-1].copy(), starts, self.lengths, self.alphabet
        )

    @cached_property
    def ranks(self) -> np.ndarray:
        """The dense rank of each string in sort order."""
        return np.asarray(pc.rank(self.strings, tiebreaker="dense"))

    @cached_property
    def letters(self) -> np.ndarray:
        """A 64-bit sketch per string, flagging which of 32 character buckets occur at least once and at least twice."""
        text_idx, positions = ranges(self.lengths)
        buckets = text_idx << 5 | self.symbols[self.starts[text_idx] + positions] & 31
        counts = np.bincount(buckets, minlength=32 * len(self)).reshape(-1, 32)
        return np.packbits(np.hstack([counts > 0, counts > 1])).view(np.uint64)


def start_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments with these lengths (the exclusive prefix sum)."""
    return np.cumsum(counts) - counts


def ranges(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return every ``(i, j)`` with ``j < counts[i]``, as two arrays."""
    group_idx = np.repeat(np.arange(len(counts)), counts)
    return group_idx, np.arange(len(group_idx)) - start_offsets(counts)[group_idx]


def split_by_cost(
    items: np.ndarray, costs: np.ndarray | int, budget: int
) -> list[np.ndarray]:
    """Split ``items`` into consecutive batches that each cost about ``budget``."""
    batch_ids = start_offsets(np.broadcast_to(costs, items.shape)) // budget
    return np.split(items, np.flatnonzero(np.diff(batch_ids)) + 1) if len(items) else []


def order_pairs_by_length(
    texts: EncodedTexts, a: np.ndarray, b: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reorder each pair so that the shorter string comes first."""
    swap = texts.lengths[a] > texts.lengths[b]
    return np.where(swap, b, a), np.where(swap, a, b)


def lcs_of_pairs(texts: EncodedTexts, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the LCS length of strings ``a[i]`` and ``b[i]``."""
    shorter, longer = order_pairs_by_length(texts, a, b)
    return pairwise_lcs(texts, shorter, texts.take(longer))


def pairwise_lcs(
    texts: EncodedTexts, patterns: np.ndarray, targets: EncodedTexts
) -> np.ndarray:
    """Return the LCS length of string ``patterns[i]`` and the ``i``-th string of ``targets``."""
    lcs_lengths = np.zeros(len(patterns), np.int64)
    for pairs, state, match_masks in _batch_pairs(texts, patterns, targets):
        lcs_lengths[pairs] = _lcs(state, match_masks)
    return lcs_lengths


def pairwise_levenshtein(
    texts: EncodedTexts, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Return the edit distance of strings ``a[i]`` and ``b[i]``.

    Bit vectors mark the +1 and -1 deltas of the dynamic programming matrix: ``vp`` and ``vn`` vertically, ``hp`` and
    ``hn`` horizontally. ``d0`` marks zero diagonal deltas.
    """
    shorter, longer = order_pairs_by_length(texts, a, b)
    distance = texts.lengths[longer]
    for pairs, batch_vp, match_masks in _batch_pairs(
        texts, shorter, texts.take(longer)
    ):
        batch_vn = np.zeros_like(batch_vp)
        for matched in match_masks:
            vp = batch_vp[: len(matched)]
            vn = batch_vn[: len(matched)]
            d0 = (((matched & vp) + vp) ^ vp) | matched | vn
            hp = ((vn | ~(d0 | vp)) << 1) | 1
            hn = (vp & d0) << 1
            vp[:], vn[:] = hn | ~(d0 | hp), hp & d0
        length_mask = (1 << texts.lengths[shorter[pairs]].astype(batch_vp.dtype)) - 1
        distance[pairs] = (
            distance[pairs]
            + np.bitwise_count(batch_vp & length_mask)
            - np.bitwise_count(batch_vn & length_mask)
        )
    return distance


def lcs_matrix(rows: EncodedTexts, columns: EncodedTexts) -> np.ndarray:
    """Return the LCS length of every string in ``rows`` with every string in ``columns``."""
    blocks, column_order = [], []
    for word_type, indices in _group_by_word_type(columns.lengths):
        patterns = columns.take(indices)
        if word_type is object and rows.lengths.min() <= MAX_WORD_BITS:
            lcs_lengths = lcs_matrix(patterns, rows).T
        elif word_type is object:
            lcs_lengths = _multiword_lcs_matrix(rows, patterns)
        else:
            masks = _position_masks(patterns, word_type).T.copy()
            lcs_lengths = np.empty((len(rows), len(indices)), np.uint8)
            for batch in split_by_cost(
                _argsort_by_length_desc(rows.lengths), len(indices), PAIRS_PER_BATCH
            ):
                match_masks = (
                    masks.take(symbols, 0)
                    for symbols in _iter_symbols_by_position(rows.take(batch))
                )
                lcs_lengths[batch] = _lcs(
                    ~np.zeros((len(batch), len(indices)), word_type), match_masks
                )
        blocks.append(lcs_lengths)
        column_order.append(indices)
    return (
        blocks[0]
        if len(blocks) == 1
        else np.hstack(blocks).take(np.argsort(np.concatenate(column_order)), axis=1)
    )


def _multiword_lcs_matrix(rows: EncodedTexts, columns: EncodedTexts) -> np.ndarray:
    """Compute the LCS matrix for columns spanning several machine words, reserving each top bit for the carry."""
    width = MAX_WORD_BITS - 1
    all_columns = np.arange(len(columns))
    word_mask = np.uint64((1 << width) - 1)
    offsets = range(0, columns.lengths.max(), width)
    chunks = (
        columns.take(all_columns, offset, (columns.lengths - offset).clip(0, width))
        for offset in offsets
    )
    masks = [_position_masks(chunk, np.uint64).T.copy() for chunk in chunks]
    lcs_lengths = np.empty((len(rows), len(columns)), np.int32)
    for batch in split_by_cost(
        _argsort_by_length_desc(rows.lengths), 4 * len(columns), PAIRS_PER_BATCH
    ):
        state = np.full((len(masks), len(batch), len(columns)), word_mask)
        for symbols in _iter_symbols_by_position(rows.take(batch)):
            carry = 0
            for active_state, mask in zip(state[:, : len(symbols)], masks):
                matched = mask.take(symbols, 0) & active_state
                total = active_state + matched + carry
                active_state[:], carry = (
                    total | active_state - matched
                ) & word_mask, total >> width
        lcs_lengths[batch] = np.bitwise_count(state ^ word_mask).sum(axis=0)
    return lcs_lengths


def prefix_lcs_matrices(
    rows: EncodedTexts, columns: EncodedTexts
) -> Iterator[np.ndarray]:
    """Yield :func:`lcs_matrix` for row prefixes of length 1, 2, ... Strings within each side must have equal length."""
    ((word_type, _),) = _group_by_word_type(columns.lengths)
    masks = _position_masks(columns, word_type).T.copy()
    state = ~np.zeros((len(rows), len(columns)), word_type)
    for symbols in _iter_symbols_by_position(rows):
        yield _lcs(state, [masks.take(symbols, 0)])


def _batch_pairs(
    texts: EncodedTexts, patterns: np.ndarray, targets: EncodedTexts
) -> Iterator[tuple[np.ndarray, np.ndarray, Iterator]]:
    """Yield each batch's pair indices, all-ones initial state and iterator of per-position match masks."""
    for word_type, indices in _group_by_word_type(texts.lengths[patterns]):
        is_used = np.bincount(patterns[indices]) > 0
        masks = _position_masks(texts.take(np.flatnonzero(is_used)), word_type)
        mask_offsets = start_offsets(is_used) * texts.alphabet
        for pairs in split_by_cost(
            indices[_argsort_by_length_desc(targets.lengths[indices])],
            4,
            PAIRS_PER_BATCH,
        ):
            pair_offsets = mask_offsets[patterns[pairs]]
            match_masks = (
                masks.take(pair_offsets[: len(symbols)] + symbols)
                for symbols in _iter_symbols_by_position(targets.take(pairs))
            )
            yield pairs, ~np.zeros(len(pairs), word_type), match_masks


def _lcs(state: np.ndarray, match_masks: Iterable[np.ndarray]) -> np.ndarray:
    """Update ``state`` in place and return the LCS lengths, given by the number of cleared bits."""
    for matched in match_masks:
        active_state = state[: len(matched)]
        matched &= active_state
        unmatched = active_state - matched
        active_state += matched
        active_state |= unmatched
    return np.bitwise_count(~state)


def _group_by_word_type(lengths: np.ndarray) -> Iterator[tuple[type, np.ndarray]]:
    type_ids = sum((lengths > bits).astype(np.int8) for bits in _WORD_BITS)
    for type_id, word_type in enumerate(_WORD_TYPES):
        if len(indices := np.flatnonzero(type_ids == type_id)):
            yield word_type, indices


def _argsort_by_length_desc(lengths: np.ndarray) -> np.ndarray:
    return np.argsort(lengths.astype(np.min_scalar_type(lengths.max())), kind="stable")[
        ::-1
    ]


def _iter_symbols_by_position(texts: EncodedTexts) -> Iterator[np.ndarray]:
    """Yield the symbols at each position, skipping exhausted strings. ``texts`` must be sorted by descending length."""
    for position, num_active in enumerate(
        np.searchsorted(-texts.lengths, -np.arange(texts.lengths[0])).tolist()
    ):
        yield texts.symbols[position:].take(texts.starts[:num_active])


def _position_masks(texts: EncodedTexts, word_type: type) -> np.ndarray:
    """Build a bitmask for each string and symbol, marking the positions where the symbol occurs."""
    text_idx, positions = ranges(texts.lengths)
    masks = np.zeros(len(texts) * texts.alphabet, word_type)
    symbols = texts.symbols[texts.starts[text_idx] + positions]
    np.add.at(
        masks, text_idx * texts.alphabet + symbols, 1 << positions.astype(word_type)
    )
    return masks.reshape(len(texts), texts.alphabet)
