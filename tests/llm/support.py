"""Helpers for building small test corpora. All text is synthetic."""

import random

from pyspark.sql import functions as F

from matchframe.runtime import literal_rows

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

SYLLABLES = {
    "en": "th er an ing ed wh ou st".split(),
    "de": "sch ein ung kei ü tz pf ber".split(),
    "ru": "ст но ра щи ко ль же ый".split(),
}

# Names that the operators use for their intermediate columns.
INTERNAL_COLUMN_NAMES = (
    "row key found result traits line draw count start shingle _0 _salt _tile".split()
    + ["a.b `c`"]
)


def prose(seed, n_words=60, lang="en"):
    rng = random.Random(f"{seed}{lang}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def documents(spark, rows):
    """Create a DataFrame from (doc_id, text, lang, source) rows, padding missing trailing columns with nulls."""
    return literal_rows(spark, rows, DOCUMENT_SCHEMA)


def make_edge_case_rows(first_id=9000):
    """Build rows covering nulls in each column; empty, blank, very long and duplicate texts; and a duplicate row."""
    texts = [
        None,
        "",
        " \t\n",
        "123 !!!",
        "x",
        "a\0b 𠮷 É",
        prose("long", 30_000),
        "z" * 100_000,
        "ha " * 500,
    ]
    rows = [(first_id + offset, text, "en", "odd") for offset, text in enumerate(texts)]
    rows += [(first_id + offset, prose("twin"), None, None) for offset in (20, 21, 21)]
    return [*rows, (None, prose("nameless"), "en", "odd")]


def with_conflicting_columns(docs, *output_cols):
    """Add columns that collide with internal names (must be preserved) and ``output_cols`` (must be overwritten)."""
    return docs.withColumns(
        {name: F.lit(name) for name in (*INTERNAL_COLUMN_NAMES, *output_cols)}
    )


def assert_columns_preserved(rows):
    assert rows and all(
        row[name] == name for row in rows for name in INTERNAL_COLUMN_NAMES
    )


def make_clustered_fingerprints(seed, n_outliers=300):
    """Generate distinct signed fingerprints: one dense cluster, several sparse clusters and random outliers."""
    rng = random.Random(seed)
    points = {0, 1, 2**63, 2**64 - 1, *(rng.getrandbits(64) for _ in range(n_outliers))}
    for size, n_variable_bits in [(500, 11), *[(15, 64)] * 10]:
        centre, bits = rng.getrandbits(64), rng.sample(range(64), n_variable_bits)
        points |= {
            centre ^ sum(1 << bit for bit in rng.sample(bits, rng.randrange(6)))
            for _ in range(size)
        }
    return sorted(point - 2**64 * (point >> 63) for point in points)
