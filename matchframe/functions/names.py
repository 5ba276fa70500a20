"""Name normalisation for matching, and helpers to quote and sanitise column names."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote ``name`` as a single SQL identifier, even if it contains dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str | Column) -> Column:
    """Return the top-level column literally named ``name``. Column expressions are returned unchanged."""
    return F.col(quoted(name)) if isinstance(name, str) else name


def as_text(name: str | Column) -> Column:
    """Cast the column to string so that numbers and dates can be used as keys."""
    return column(name).cast("string")


def normalize_identifier(name: str | Column) -> Column:
    """Trim and lower-case a manually entered identifier for comparison."""
    return F.lower(F.trim(column(name)))


def folded_or_null(name: str | Column) -> Column:
    """Apply :func:`normalize_identifier` and convert blank values to null."""
    return F.nullif(normalize_identifier(name), F.lit(""))


def normalised(name: str | Column, keep_underscore: bool = False) -> Column:
    """Replace each non-alphanumeric character with a space, then lower-case and trim."""
    separator = r"[^\p{L}\p{N}_]" if keep_underscore else r"[^\p{L}\p{N}]"
    return F.trim(F.lower(F.regexp_replace(as_text(name), separator, " ")))


def words(name: str | Column, keep_underscore: bool = False) -> Column:
    """Split into lower-case alphanumeric tokens, preserving order and duplicates."""
    return F.array_remove(F.split(normalised(name, keep_underscore), " "), "")


def has_words(name: str | Column) -> Column:
    """Check whether the name contains any alphanumeric character."""
    return as_text(name).rlike(r"[\p{L}\p{N}]")


def sorted_words(name: str | Column, keep_underscore: bool = False) -> Column:
    """Sort the words by code point, keeping duplicates, and join them with single spaces."""
    return F.array_join(F.sort_array(words(name, keep_underscore)), " ")


def word_set(name: str | Column, keep_underscore: bool = False) -> Column:
    """Sort the distinct words by code point and join them with single spaces."""
    return F.array_join(
        F.sort_array(F.array_distinct(words(name, keep_underscore))), " "
    )


def split_camel_case(name: str | Column) -> Column:
    """Put a space between the words of a camel-cased name."""
    return F.regexp_replace(as_text(name), r"(?<=\p{Ll})(?=\p{Lu})", " ")


def strip_inner_vowels(name: str | Column) -> Column:
    """Normalise the name and remove each word's non-initial vowels, approximating legacy system abbreviations."""
    return F.regexp_replace(normalised(name), "(?<=[^ ])[aeiou]", "")


def is_abbreviation_of(abbreviation: Column, full_word: Column) -> Column:
    """Check whether two :func:`words` start with the same character and the first is a subsequence of the second."""
    same_initial = abbreviation.substr(1, 1) == full_word.substr(1, 1)
    return same_initial & F.like(
        full_word, F.concat(F.array_join(F.split(abbreviation, ""), "%"), F.lit("%"))
    )


def sanitize_column_names(headers: Iterable[str], prefix: str) -> list[str]:
    """Prefix headers and replace each character other than an ASCII letter or digit with an underscore.

    Duplicate names (case-insensitive) get the first available suffix: _2, _3 and so on.
    """
    names: list[str] = []
    last_suffix: dict[str, int] = {}
    for header in headers:
        name = base_name = prefix + re.sub("[^a-zA-Z0-9]", "_", header)
        while name.lower() in last_suffix:
            last_suffix[base_name.lower()] += 1
            name = f"{base_name}_{last_suffix[base_name.lower()]}"
        last_suffix[name.lower()] = 1
        names.append(name)
    return names
