"""Brute-force reference implementations of the similarity scores, written directly from their definitions."""

import unicodedata
from fractions import Fraction
from functools import cache


@cache
def levenshtein(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


@cache
def lcs(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        prev_row, row = row, [0]
        for j, y in enumerate(b, 1):
            row.append(prev_row[j - 1] + 1 if x == y else max(prev_row[j], row[-1]))
    return row[-1]


def edit_distance(a, b):
    return None if a is None or b is None else levenshtein(a.upper(), b.upper())


def edit_score(a, b):
    if a is None or b is None or not a + b:
        return None
    return 100 - edit_distance(a, b) / ((len(a) + len(b)) / 2) * 100


def meets_threshold(a, b, threshold):
    similarity = edit_score(a, b)
    return similarity is not None and similarity >= threshold


def fold(name):
    return None if name is None else name.strip(" ").lower()


def normalise(name, keep_underscore=False):
    chars = (
        (
            c
            if unicodedata.category(c)[0] in "LN" or (keep_underscore and c == "_")
            else " "
        )
        for c in name
    )
    return "".join(chars).lower().strip(" ")


def words(name, keep_underscore=False):
    return [word for word in normalise(name or "", keep_underscore).split(" ") if word]


def plain_ratio(a, b):
    return Fraction(200 * lcs(a, b), len(a) + len(b)) if a or b else 100


def _best_window_ratio(needle, haystack):
    starts = range(1 - len(needle), len(haystack))
    return max(
        plain_ratio(needle, haystack[max(start, 0) : start + len(needle)])
        for start in starts
    )


def _partial_ratio(a, b):
    if not a or not b:
        return plain_ratio(a, b)
    return max(
        _best_window_ratio(x, y) for x, y in ((a, b), (b, a)) if len(x) <= len(y)
    )


def _token_set_ratio(a, b):
    if not a or not b:
        return 0
    shared = sorted(a & b)
    shared_text = " ".join(shared)
    x = " ".join(shared + sorted(a - b))
    y = " ".join(shared + sorted(b - a))
    return max(
        plain_ratio(shared_text, x), plain_ratio(shared_text, y), plain_ratio(x, y)
    )


@cache
def score(a, b, scorer="ratio", keep_underscore=False):
    if a is None or b is None:
        return None
    if scorer == "token-set":
        return round(
            _token_set_ratio(
                set(words(a, keep_underscore)), set(words(b, keep_underscore))
            )
        )
    if scorer == "token-sort":
        return round(
            plain_ratio(
                *(" ".join(sorted(words(name, keep_underscore))) for name in (a, b))
            )
        )
    ratio_fn = _partial_ratio if scorer == "partial" else plain_ratio
    return round(ratio_fn(normalise(a, keep_underscore), normalise(b, keep_underscore)))


def rank_targets(name, targets, scorer="ratio"):
    """Return ``(target, score)`` pairs by descending score; ties keep the order of ``targets``."""
    scored = [
        (target, score(name, target, scorer))
        for target in targets
        if name is not None and target is not None
    ]
    return sorted(scored, key=lambda pair: -pair[1])


def best(name, targets, scorer="ratio"):
    return next(iter(rank_targets(name, targets, scorer)), (None, None))


def find_connected_components(edges):
    """Map each node to the set of nodes in its connected component."""
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    return components
