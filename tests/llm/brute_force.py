"""Brute-force reference implementations of the corpus operators, over lists of (doc_id, text, ...) rows."""

import hashlib
import math
import re
import string
from collections import Counter, defaultdict

import xxhash

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def ppm_bits(training_texts, text, order):
    """Compute the code length in bits under PPM with escape method C and exclusions, one byte at a time."""

    def to_context_pairs(source):
        data = (
            b"\xff" * order
            + re.sub(r"[^a-z\x80-\U0010ffff]+", " ", f" {source.lower()} ").encode()
        )
        return [(data[i - order : i], data[i]) for i in range(order, len(data))]

    context_counts = defaultdict(Counter)
    for context, byte in (
        pair for source in training_texts for pair in to_context_pairs(source)
    ):
        for backoff in range(order + 1):
            context_counts[context[backoff:]][byte] += 1

    def compute_symbol_bits(context, byte):
        bits, excluded = 0.0, set()
        for backoff in range(order + 1):
            counts = {
                symbol: n
                for symbol, n in context_counts[context[backoff:]].items()
                if symbol not in excluded
            }
            if counts:
                bits -= math.log2(
                    counts.get(byte, len(counts)) / (sum(counts.values()) + len(counts))
                )
            if byte in counts:
                return bits
            excluded |= set(counts)
        return bits + math.log2(256 - len(excluded))

    return sum(compute_symbol_bits(*pair) for pair in to_context_pairs(text))


def entity_spans(text):
    def parse_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def passes_luhn(match):
        return (
            sum(
                sum(divmod(digit * (1 + i % 2), 10))
                for i, digit in enumerate(parse_digits(match)[::-1])
            )
            % 10
            == 0
        )

    detectors = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        (
            "card",
            r"[0-9]([\x20-]?[0-9])+",
            lambda match: 16 <= len(parse_digits(match)) <= 19 and passes_luhn(match),
        ),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 8 <= len(parse_digits(match)) <= 15,
        ),
    ]
    return [
        (entity_type, *match.span())
        for entity_type, pattern, is_valid in detectors
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def compute_source_targets(sizes, weights, total, cap=3):
    capped = set()
    while True:
        remaining = total - sum(cap * sizes[source] for source in capped)
        uncapped_weight = (
            sum(weights[source] for source in sizes if source not in capped) or 1
        )
        targets = {
            source: remaining * weights[source] / uncapped_weight for source in sizes
        }
        targets |= {source: cap * sizes[source] for source in capped}
        if not (
            over_cap := {
                source for source in sizes if targets[source] > cap * sizes[source]
            }
        ):
            return targets
        capped |= over_cap


def remove_repeated_spans(rows, window):
    """Map each doc_id to its original word count and the words left after removing repeated spans."""
    seen, results = set(), {}
    for doc_id, text in sorted(
        {row[:2] for row in rows},
        key=lambda row: -math.inf if row[0] is None else row[0],
    ):
        tokens, removed = words(text), set()
        for start in range(len(tokens) - window + 1):
            if (ngram := " ".join(tokens[start : start + window])) in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        results[doc_id] = len(tokens), [
            token for i, token in enumerate(tokens) if i not in removed
        ]
    return results


def simhash(text, shingle_size=3):
    tokens = words((text or "").translate(ASCII_LOWER))
    starts = range(max(len(tokens) - shingle_size + 1, bool(tokens)))
    hashes = [
        f"{xxhash.xxh64_intdigest(' '.join(tokens[i : i + shingle_size]).encode(), 42):064b}"
        for i in starts
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def find_min_component_ids(fingerprints, radius):
    component_ids = {}
    for root_id in sorted(fingerprints):
        stack = [root_id]
        while stack:
            if (doc_id := stack.pop()) not in component_ids:
                component_ids[doc_id] = root_id
                fingerprint = fingerprints[doc_id]
                stack += [
                    other_id
                    for other_id, bits in fingerprints.items()
                    if distance(bits, fingerprint) <= radius
                ]
    return component_ids


def build_contamination_checker(items, window=10):
    """Build a function that returns a text's word count, matched word positions and matching benchmark item IDs."""

    def tokenize(text):
        return tuple(
            re.findall(
                r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER)
            )
        )

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        tokens = tokenize(text)
        for start in range(max(len(tokens) - window + 1, bool(tokens))):
            item_ids_by_ngram[tokens[start : start + window]].add(item_id)
    ngram_lengths = set(map(len, item_ids_by_ngram))

    def check_contamination(text):
        tokens = tokenize(text)
        hit_positions = set()
        item_ids = set()
        for length in ngram_lengths:
            for start in range(len(tokens) - length + 1):
                if tokens[start : start + length] in item_ids_by_ngram:
                    hit_positions.update(range(start, start + length))
                    item_ids |= item_ids_by_ngram[tokens[start : start + length]]
        return len(tokens), sorted(hit_positions), sorted(map(str, item_ids - {None}))

    return check_contamination
