"""Native expressions that find e-mail addresses, IP addresses, card and phone numbers, and rewrite spans of a text.

A span is a struct of ``kind``, ``start`` and ``end``, in code points with the end exclusive.
"""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchframe.llm.expressions import all_matches, indices, let, prefix_scan

SPANS_SCHEMA = "array<struct<kind:string,start:int,end:int>>"
_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_ip(match: Column) -> Column:
    return F.forall(
        F.split(match, r"\."),
        lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False)),
    )


def _is_card(match: Column) -> Column:
    def luhn_value(digit: Column, from_right: Column) -> Column:
        product = digit.cast("int") * (1 + from_right % 2)
        return F.when(product > 9, product - 9).otherwise(product)

    values = F.transform(F.split(F.reverse(_extract_digits(match)), ""), luhn_value)
    checksum = F.aggregate(values, F.lit(0), lambda total, value: total + value)
    return F.when(
        F.length(_extract_digits(match)).between(16, 19), checksum % 10 == 0
    ).otherwise(False)


def _is_phone(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(8, 15)


# Each kind's pattern and the test that a match must pass. Possessive repeats and the guards at the front change no
# match; they keep the search linear and its stack shallow on long runs of letters or digits.
_PII_DETECTORS = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        F.isnotnull,
    ),
    "ip": (r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ip),
    "card": (r"[0-9](?:[\x20-]?[0-9])++", _is_card),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone),
}


def entity_spans(text: Column) -> Column:
    """The spans of personal data, by kind (``email``, ``ip``, ``card``, ``phone``) and then by start.

    Each kind takes its leftmost matches that do not overlap, and drops those that fail its test: parts up to 255 for
    an IP address, 16 to 19 digits and the Luhn sum for a card, 8 to 15 digits for a phone. Null has no spans.
    """

    def spans(kind: str, pattern: str, is_valid: Callable[[Column], Column]) -> Column:
        valid = F.filter(
            match_spans(text, pattern), lambda found: is_valid(found["match"])
        )
        return F.transform(
            valid, lambda found: F.struct(F.lit(kind), found["start"], found["end"])
        ).cast(SPANS_SCHEMA)

    found = F.concat(*(spans(kind, *rule) for kind, rule in _PII_DETECTORS.items()))
    return F.when(text.rlike("[0-9@]"), found).otherwise(F.array().cast(SPANS_SCHEMA))


def match_spans(text: Column, pattern: str) -> Column:
    """Each ``match`` of a pattern that cannot match nothing, with its ``start`` and ``end``."""

    def place(match: Column, end: Column) -> Column:
        return F.struct(
            match.alias("match"),
            (end - F.length(match)).alias("start"),
            end.alias("end"),
        )

    def located(matches: Column) -> Column:
        gaps = F.when(
            F.size(matches) > 0, F.slice(F.split(text, pattern), 1, F.size(matches))
        ).otherwise(matches)
        strides = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        return F.zip_with(matches, prefix_scan(strides, operator.add), place)

    return let(all_matches(text, pattern), located)


def with_text_slicer(
    text: Column, body: Callable[[Callable[[Column, Column], Column]], Column]
) -> Column:
    """Call ``body`` with a function from ``start`` and ``end`` to that piece of the text.

    ``substring`` walks a UTF-8 text from its beginning, which is quadratic over many spans. UTF-32 needs no walk.
    """

    def on_wide(wide: Column) -> Column:
        def cut(start: Column, end: Column) -> Column:
            piece = F.substring(wide, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), piece), "UTF-32")

        return body(cut)

    return let(F.encode(text, "UTF-32"), on_wide)


def apply_edits(text: Column, edits: Column) -> Column:
    """Apply structs of ``start``, ``end`` and ``replacement``. One that lies within an earlier one adds nothing."""

    def apply(
        cut: Callable[[Column, Column], Column], ordered: Column, covered: Column
    ) -> Column:
        def piece(at: Column) -> Column:
            edit = ordered[at]
            done = F.coalesce(F.get(covered, at - 1), F.lit(0))
            return F.when(
                edit["end"] > done,
                F.concat(cut(done, edit["start"]), edit["replacement"]),
            )

        rest = F.substr(text, F.element_at(covered, -1) + 1)
        return F.concat(
            F.array_join(F.transform(indices(F.size(ordered)), piece), ""), rest
        )

    def in_order(ordered: Column) -> Column:
        covered = prefix_scan(ordered["end"], F.greatest)
        return let(
            covered,
            lambda ends: with_text_slicer(text, lambda cut: apply(cut, ordered, ends)),
        )

    return F.when(F.size(edits) > 0, let(F.sort_array(edits), in_order)).otherwise(text)
