"""The four similarity scorers as column expressions. All return integers from 0 to 100.

``ratio``
    Compares full normalised strings: ``200 * LCS / summed lengths``, where LCS is the longest common subsequence.
``partial``
    Scores the shorter string against the best-matching window of the longer, including windows clipped at either end.
``token-sort``
    ``ratio`` after sorting the words, so word order does not matter.
``token-set``
    Compares the shared words with each side's full word set, so extra and repeated words have little effect.

Cleaning and word sorting run in the JVM; only the LCS runs in Python, on Arrow batches.
"""

from __future__ import annotations

import logging

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from matchframe.functions.batch_scores import (
    PARTIAL,
    RATIO,
    SCORERS,
    TOKEN_SET,
    TOKEN_SORT,
    score_pairs,
)
from matchframe.functions.bit_parallel import EncodedTexts
from matchframe.functions.names import normalised, sorted_words, word_set

__all__ = [
    "PARTIAL",
    "RATIO",
    "SCORERS",
    "TOKEN_SET",
    "TOKEN_SORT",
    "resolve_scorer",
    "score_texts",
    "scoring_text",
    "similarity",
]

log = logging.getLogger(__name__)


def resolve_scorer(name: str | None) -> str:
    """Return ``name`` if it exactly matches one of :data:`SCORERS`, otherwise fall back to ``ratio``."""
    if name is not None and name not in SCORERS:
        log.warning(
            "Unknown scorer %r, using %r; the choices are %s",
            name,
            RATIO,
            ", ".join(SCORERS),
        )
    return name if name in SCORERS else RATIO


def scoring_text(
    name: str | Column, scorer: str | Column, keep_underscore: bool = False
) -> Column:
    """Normalise ``name`` for ``scorer``, which is a scorer name or a column of scorer names."""
    preprocessors = {
        RATIO: normalised,
        PARTIAL: normalised,
        TOKEN_SORT: sorted_words,
        TOKEN_SET: word_set,
    }
    if isinstance(scorer, str):
        return preprocessors[scorer](name, keep_underscore)
    return F.coalesce(
        *(
            F.when(scorer == scorer_name, preprocess(name, keep_underscore))
            for scorer_name, preprocess in preprocessors.items()
        )
    )


def score_texts(a: Column, b: Column, scorer: str, floor: int | None = None) -> Column:
    """Score two :func:`scoring_text` columns. Returns null if either is null or the score is below ``floor``."""

    def score(left: pa.Array, right: pa.Array) -> pa.Array:
        texts = EncodedTexts.of(pa.concat_arrays([left, right]).fill_null(""))
        rows = np.arange(len(left))
        scores = score_pairs(texts, rows, rows + len(left), scorer, floor or 0)
        null_mask = np.asarray(left.is_null()) | np.asarray(right.is_null())
        return pa.array(scores, mask=null_mask | (scores < (floor or 0)))

    score_udf = F.arrow_udf(score, IntegerType())
    # Callers that set a floor filter on the result. Mark the UDF nondeterministic so Spark does not evaluate it twice.
    return (score_udf if floor is None else score_udf.asNondeterministic())(a, b)


def similarity(
    a: str | Column,
    b: str | Column,
    scorer: str | None = RATIO,
    *,
    keep_underscore: bool = False,
    floor: int | None = None,
) -> Column:
    """Score two name columns. Returns null if either is null or the score is below ``floor``.

    ``keep_underscore`` treats underscores as letters instead of word separators.
    """
    scorer = resolve_scorer(scorer)
    texts = (scoring_text(name, scorer, keep_underscore) for name in (a, b))
    return score_texts(*texts, scorer, floor)
