"""Cheap, noisy labelling functions that flag a text as toxic or abstain, and term extraction shared with the classifier.

A *term* is a lower-cased word, or a three- to seven-letter prefix of a longer word plus an asterisk, as in ``idiot*``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from matchframe.llm.batches import Words, normalize_texts, group_indices

# Common abusive English words, by category.
LEXICONS = {
    "stupidity": "cretin dimwit dumb dumbass fool fools idiot idiot* ignorant imbecile moron moron* stupid".split(),
    "contempt": "clown clowns coward freak loser losers pathetic useless worthless".split(),
    "disgust": "disgusting filth filthy garbage parasite repulsive scum scumbag trash vermin vile".split(),
    "profanity": "asshole bastard bitch bitch* bullshit fuck fuck* shit shit* wanker".split(),
}

# RE2 patterns for common forms of abusive English.
PATTERNS = {
    "name_calling": r"(?i)\byou(?:'re| are)? (?:such |so |just )?(?:an? )?(?:idiot|moron|loser|stupid|ugly|joke)",
    "dismissal": r"(?i)\b(?:shut up|get lost|go to hell|drop dead|screw you|nobody (?:likes|wants) you)\b",
    "threat": r"(?i)\b(?:kill yourself|i(?:'ll| will) (?:kill|hurt|beat) you|you (?:should|deserve to) die)\b",
    "masked_swearing": r"(?i)\b(?:f[*#@]{1,2}c?k|sh[*#@!1]t|b[*#@!1]tch|a[*$]{2}hole)",
}

_STEM_LENGTHS = range(3, 8)
# Non-ASCII punctuation to trim from both ends of a word.
_PUNCTUATION = "¡«»¿–—‘’‚“”„…"


class Terms:
    """Terms extracted from a batch of texts."""

    def __init__(self, texts: pa.Array):
        words = Words(normalize_texts(texts))
        self.lengths = words.counts
        self._text = group_indices(words.counts)[0]
        self._word, unique_words = words.encoded()
        unique_words = pc.utf8_trim(unique_words, _PUNCTUATION)
        self._forms = [unique_words]
        word_lengths = pc.utf8_length(unique_words)
        for stem_length in _STEM_LENGTHS:
            stems = pc.binary_join_element_wise(
                pc.utf8_slice_codeunits(unique_words, 0, stem_length), "*", ""
            )
            self._forms.append(
                pc.if_else(pc.greater(word_lengths, stem_length), stems, None)
            )

    def distinct(self) -> pa.Array:
        return pa.concat_arrays(self._forms).drop_null().unique()

    def counts(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse term frequencies as parallel arrays of text indices, ``vocabulary`` indices and counts."""
        vocab_indices = pc.index_in(
            pa.concat_arrays(self._forms), vocabulary
        ).fill_null(-1)
        vocab_indices = np.asarray(vocab_indices).reshape(
            len(self._forms), len(self._forms[0])
        )
        match_positions = np.flatnonzero((vocab_indices >= 0).any(axis=0)[self._word])
        term_indices = vocab_indices[:, self._word[match_positions]]
        packed_pairs, counts = np.unique(
            (self._text[match_positions] << 32 | term_indices)[term_indices >= 0],
            return_counts=True,
        )
        return packed_pairs >> 32, packed_pairs & 0xFFFFFFFF, counts


@dataclass(frozen=True)
class Voters:
    """Named labelling functions: lexicons, which match texts containing any of their terms, then regex patterns."""

    lexicons: Mapping[str, Sequence[str]]
    patterns: Mapping[str, str]

    @property
    def names(self) -> list[str]:
        return [*self.lexicons, *self.patterns]

    def vote(self, texts: pa.Array) -> np.ndarray:
        """Return one bitmask per text, with bit ``i`` set if labelling function ``i`` matches."""
        term_masks: dict[str, int] = {}
        for bit, lexicon in enumerate(self.lexicons.values()):
            term_masks.update(
                {term: term_masks.get(term, 0) | 1 << bit for term in lexicon}
            )
        text_indices, term_indices, _ = Terms(texts).counts(
            pa.array(term_masks, pa.string())
        )
        vote_masks = np.zeros(len(texts), np.int64)
        np.bitwise_or.at(
            vote_masks,
            text_indices,
            np.fromiter(term_masks.values(), np.int64)[term_indices],
        )
        for bit, pattern in enumerate(self.patterns.values(), len(self.lexicons)):
            vote_masks[
                np.asarray(pc.match_substring_regex(texts, pattern).fill_null(False))
            ] |= (1 << bit)
        return vote_masks

    def unpack(self, vote_masks: np.ndarray) -> np.ndarray:
        """Unpack the bitmasks from :meth:`vote` into a boolean matrix with one column per labelling function."""
        return (vote_masks[:, None] >> np.arange(len(self.names)) & 1).astype(bool)
