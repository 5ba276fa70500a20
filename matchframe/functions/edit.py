"""Case-insensitive edit distance and the score derived from it. Both run in the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchframe.functions.names import as_text, column


def edit_distance(a: str | Column, b: str | Column) -> Column:
    """Return the Levenshtein distance of the upper-cased strings, including spaces and punctuation."""
    return F.levenshtein(F.upper(as_text(a)), F.upper(as_text(b)))


def edit_score(
    a: str | Column, b: str | Column, distance: str | Column | None = None
) -> Column:
    """Return 100 minus the edit distance as a percentage of the mean length, from -100 to 100 and unrounded.

    Returns null if either string is null or both are empty. Pass ``distance`` to reuse a precomputed value.
    Do not reorder the floating-point operations: their order affects pairs that score exactly at a threshold.
    """
    edits = edit_distance(a, b) if distance is None else column(distance)
    mean_length = (F.length(as_text(a)) + F.length(as_text(b))) / 2
    return 100 - F.try_divide(edits, mean_length) * 100
