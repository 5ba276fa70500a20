"""Vectorised NumPy implementations of the similarity scorers, for use on executors.

Input strings are already normalised by Spark (see :func:`matchframe.functions.scorers.scoring_text`). Scores are
``200 * LCS / summed lengths``, rounded half to even.
"""

from __future__ import annotations

import numpy as np
import pyarrow.compute as pc

from matchframe.functions.bit_parallel import (
    EncodedTexts,
    pairwise_lcs,
    lcs_matrix,
    lcs_of_pairs,
    start_offsets,
    split_by_cost,
    prefix_lcs_matrices,
    ranges,
    order_pairs_by_length,
)

RATIO, PARTIAL, TOKEN_SORT, TOKEN_SET = SCORERS = (
    "ratio",
    "partial",
    "token-sort",
    "token-set",
)

# Approximate number of windows or characters materialised per batch, to limit memory use.
_BATCH_SIZE = 1 << 19


def score_pairs(
    texts: EncodedTexts, a: np.ndarray, b: np.ndarray, scorer: str, floor: int = 0
) -> np.ndarray:
    """Score string ``a[i]`` against ``b[i]``. Scores below ``floor`` may be underestimated."""
    scores = np.zeros(len(a), np.int32)
    for batch in split_by_cost(
        np.arange(len(a)), texts.lengths[a] + texts.lengths[b], _BATCH_SIZE
    ):
        left, right = a[batch], b[batch]
        if scorer == PARTIAL:
            scores[batch] = _partial_ratio_scores(texts, left, right, floor)
        elif scorer == TOKEN_SET:
            scores[batch] = _token_set_scores(texts, left, right)
        else:
            scores[batch] = lcs_to_score(
                lcs_of_pairs(texts, left, right),
                texts.lengths[left] + texts.lengths[right],
            )
    return scores


def score_matrix(
    texts: EncodedTexts, rows: np.ndarray, columns: np.ndarray, scorer: str
) -> np.ndarray:
    """Score every string in ``rows`` against every string in ``columns``; much faster than scoring pair by pair."""
    if scorer == PARTIAL:
        return np.maximum(
            _best_window_score_matrix(texts, rows, columns),
            _best_window_score_matrix(texts, columns, rows).T,
        )
    total_lengths = np.add.outer(
        texts.lengths[rows].astype(float), texts.lengths[columns].astype(float)
    )
    scores = lcs_to_score(
        lcs_matrix(texts.take(rows), texts.take(columns)), total_lengths
    )
    if scorer == TOKEN_SET:
        # Token-set equals the plain ratio unless a pair shares a word, so only those pairs need rescoring.
        row_idx, col_idx = _pairs_sharing_a_word(texts, rows, columns)
        scores[row_idx, col_idx] = score_pairs(
            texts, rows[row_idx], columns[col_idx], TOKEN_SET
        )
    return scores


def lcs_to_score(lcs_lengths: np.ndarray, total_lengths: np.ndarray) -> np.ndarray:
    """Convert LCS lengths and summed string lengths to rounded scores. Two empty strings score 100."""
    scores = 200.0 * lcs_lengths
    with np.errstate(invalid="ignore"):
        scores /= total_lengths
    return np.rint(np.fmin(scores, 100, out=scores), out=scores).astype(np.uint8)


def _partial_ratio_scores(
    texts: EncodedTexts, a: np.ndarray, b: np.ndarray, floor: int
) -> np.ndarray:
    """Compute partial ratios, trying equal-length pairs both ways. An empty string matches only an empty string."""
    shorter, longer = order_pairs_by_length(texts, a, b)
    scores = _best_window_scores(texts, shorter, longer, floor)
    same_length = texts.lengths[shorter] == texts.lengths[longer]
    scores[same_length] = np.maximum(
        scores[same_length],
        _best_window_scores(texts, longer[same_length], shorter[same_length], floor),
    )
    return scores * (same_length | (texts.lengths[shorter] > 0))


def _best_window_scores(
    texts: EncodedTexts, needles: np.ndarray, haystacks: np.ndarray, floor: int
) -> np.ndarray:
    """Return each needle's best sliding-window score in its haystack, pruning windows that cannot improve it.

    No window has a longer LCS than the whole haystack, so one of width ``w`` scores at most
    ``200 * min(w, max_lcs) / (needle_len + w)``.
    """
    needle_len = texts.lengths[needles]
    haystack_len = texts.lengths[haystacks]
    max_lcs = pairwise_lcs(texts, needles, texts.take(haystacks))
    best_scores = np.zeros(len(needles), np.uint8)

    def update_best_scores(
        pairs: np.ndarray, offsets: np.ndarray | int, widths: np.ndarray
    ) -> None:
        lcs_lengths = pairwise_lcs(
            texts, needles[pairs], texts.take(haystacks[pairs], offsets, widths)
        )
        np.maximum.at(
            best_scores, pairs, lcs_to_score(lcs_lengths, needle_len[pairs] + widths)
        )

    pairs, offsets = ranges(
        np.where(
            100 * max_lcs >= (floor - 0.5) * needle_len,
            haystack_len - needle_len + 1,
            0,
        )
    )
    update_best_scores(pairs, offsets, needle_len[pairs])

    min_score = np.maximum(floor - 0.51, best_scores + 0.49)
    min_width = np.ceil(min_score * needle_len / np.maximum(200 - min_score, 1)).astype(
        np.int64
    )
    max_width = np.floor(
        np.minimum(200 * max_lcs / min_score - needle_len, needle_len - 1)
    ).astype(np.int64)
    pairs, extra_width = ranges(np.maximum(max_width - min_width + 1, 0))
    widths = min_width[pairs] + extra_width
    update_best_scores(pairs, 0, widths)
    update_best_scores(pairs, haystack_len[pairs] - widths, widths)
    return best_scores


def _best_window_score_matrix(
    texts: EncodedTexts, haystacks: np.ndarray, needles: np.ndarray
) -> np.ndarray:
    """Return each haystack's best window score for every needle that fits in it. Equal-length needles share windows."""
    haystack_lengths = texts.lengths[haystacks]
    needle_lengths = texts.lengths[needles]
    scores = np.outer(haystack_lengths == 0, needle_lengths == 0) * np.uint8(100)
    for needle_len in np.unique(needle_lengths[needle_lengths > 0]).tolist():
        columns = np.flatnonzero(needle_lengths == needle_len)
        eligible_rows = np.flatnonzero(haystack_lengths >= needle_len)
        for rows in split_by_cost(
            eligible_rows,
            (haystack_lengths[eligible_rows] - needle_len + 1) * len(columns),
            _BATCH_SIZE,
        ):
            window_counts = haystack_lengths[rows] - needle_len + 1
            row_idx, offsets = ranges(window_counts)
            windows = texts.take(
                haystacks[rows][row_idx], offsets, np.full(len(row_idx), needle_len)
            )
            lcs_lengths = np.maximum.reduceat(
                lcs_matrix(windows, texts.take(needles[columns])),
                start_offsets(window_counts),
            )
            best_scores = lcs_lengths.astype(np.float32) * 100 / needle_len
            for view in (texts, texts.backwards):
                prefixes = view.take(
                    haystacks[rows], 0, np.full(len(rows), needle_len - 1)
                )
                for width, lcs_lengths in enumerate(
                    prefix_lcs_matrices(prefixes, view.take(needles[columns])), 1
                ):
                    np.maximum(
                        best_scores,
                        lcs_lengths.astype(np.float32) * 200 / (needle_len + width),
                        out=best_scores,
                    )
            scores[np.ix_(rows, columns)] = np.rint(best_scores)
    return scores


def _words(
    texts: EncodedTexts, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return word counts per selected string, plus flat arrays of word IDs and lengths (trailing space included)."""
    tokens = pc.split_pattern(texts.strings.take(indices), " ")
    arrays = (
        pc.list_value_length(tokens),
        pc.dictionary_encode(tokens.values).indices,
        pc.utf8_length(tokens.values),
    )
    counts, word_ids, lengths = (np.asarray(array, np.int64) for array in arrays)
    return counts, word_ids, lengths + 1


def _pairs_sharing_a_word(
    texts: EncodedTexts, rows: np.ndarray, columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find the (row, column) pairs that share a word by ORing the column bitmaps of each row's words."""
    counts, word_ids, _ = _words(texts, np.concatenate([rows, columns]))
    num_row_words = counts[: len(rows)].sum()
    inverted_index = np.zeros((word_ids.max() + 1, len(columns)), bool)
    inverted_index[word_ids[num_row_words:], ranges(counts[len(rows) :])[0]] = True
    overlap_bits = np.bitwise_or.reduceat(
        np.packbits(inverted_index, axis=1)[word_ids[:num_row_words]],
        start_offsets(counts[: len(rows)]),
    )
    return np.nonzero(np.unpackbits(overlap_bits, axis=1).view(bool))


def _token_set_scores(texts: EncodedTexts, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute token-set ratios. Shared words are treated as a common prefix, so only unshared words need an LCS."""
    unshared_words = _remove_shared_words(texts, a, b)
    sides = np.split(np.arange(2 * len(a)), 2)
    len_a = texts.lengths[a]
    len_b = texts.lengths[b]
    unshared_len_a = unshared_words.lengths[: len(a)]
    min_len = np.minimum(len_a, len_b)
    shared_len = np.maximum(len_a - unshared_len_a - (unshared_len_a > 0), 0)
    lcs_lengths = np.minimum(
        shared_len + (shared_len > 0) + lcs_of_pairs(unshared_words, *sides), min_len
    )
    return np.maximum(
        lcs_to_score(lcs_lengths, len_a + len_b),
        lcs_to_score(shared_len, shared_len + min_len),
    ) * (min_len > 0)


def _remove_shared_words(
    texts: EncodedTexts, a: np.ndarray, b: np.ndarray
) -> EncodedTexts:
    """Return the strings of ``a`` followed by those of ``b``, with each pair's shared words removed."""
    distinct, inverse = np.unique(np.concatenate([a, b]), return_inverse=True)
    counts, word_ids, word_lengths = _words(texts, distinct)
    word_starts = start_offsets(word_lengths) + np.repeat(
        texts.starts[distinct] - start_offsets(texts.lengths[distinct] + 1), counts
    )

    # Words are unique within each string, so a word is shared if and only if it occurs twice in the pair.
    text_idx, word_positions = ranges(counts[inverse])
    word_idx = start_offsets(counts)[inverse][text_idx] + word_positions
    pair_idx = text_idx % len(a)
    _, key_idx, key_counts = np.unique(
        pair_idx * len(word_ids) + word_ids[word_idx],
        return_inverse=True,
        return_counts=True,
    )
    is_unshared = key_counts[key_idx] == 1
    text_idx = text_idx[is_unshared]
    word_idx = word_idx[is_unshared]

    unshared_idx, char_offsets = ranges(word_lengths[word_idx])
    lengths = np.bincount(text_idx, word_lengths[word_idx], len(inverse)).astype(
        np.int64
    )
    return EncodedTexts(
        texts.symbols[word_starts[word_idx][unshared_idx] + char_offsets],
        start_offsets(lengths),
        (lengths - 1).clip(0),
        texts.alphabet,
    )
