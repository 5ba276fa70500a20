"""Helpers for native column expressions whose cost is near-linear in text length."""

from __future__ import annotations

import json
import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default tokenization, unless an operator defines its own: words are delimited by ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often ``body`` or its lambdas reference it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Build a single literal for a nested value, where ``lit`` would create one expression per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def all_matches(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """Extract all matches of ``pattern`` from left to right. Null text returns an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), 0)


def ascii_lower(text: Column) -> Column:
    """Lowercase only the letters A to Z. Pure ASCII text uses the much faster ``lower``."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def indices(count: Column) -> Column:
    """Return the integers from 0 to ``count - 1``, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )


def map_ngrams(words: Column, length: int, combine: Callable[..., Column]) -> Column:
    """Apply ``combine`` to each n-gram of ``length`` consecutive elements."""
    return let(
        words,
        lambda items: F.transform(
            indices(F.size(items) - length + 1),
            lambda start: combine(*(items[start + offset] for offset in range(length))),
        ),
    )


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of non-negative integers in O(log n) passes."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), level)
        return F.transform(
            acc,
            lambda value, i: combine(
                value, F.coalesce(F.get(acc, i - stride), F.lit(0))
            ),
        )

    return let(
        values,
        lambda items: F.aggregate(
            indices(F.length(F.bin(F.size(items)))), items, scan_step
        ),
    )


def explode_once(items: Column, name: str) -> Column:
    """Explode an array into one row per element, or a single null row if it has no elements.

    With a plain ``explode``, Spark can infer an empty-array filter that evaluates an expensive array a second time.
    """
    return F.explode_outer(items).alias(name)


def to_hex64(bits: Column) -> Column:
    """Format a 64-bit value as 16 lowercase hexadecimal digits."""
    return F.lower(F.lpad(F.hex(bits), 16, "0"))
