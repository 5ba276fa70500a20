"""Tests for PII detection and masking. All addresses, numbers and names are synthetic."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from matchframe.llm import reports
from matchframe.llm.personal_data import entity_spans
from matchframe.llm.sanitising import sanitise
from tests.llm import brute_force
from tests.llm.support import (
    assert_columns_preserved,
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows, read_table_rows

CARD_NUMBER = "4111 1111-1111 1111"


def test_entity_spans_match_brute_force(spark):
    rng = random.Random(1)
    fragments = [
        "a@b.c",
        "_",
        "@",
        ".",
        "-",
        " ",
        "1.2.3",
        "255",
        "256",
        "007",
        "+1 (555) ",
        "+",
        CARD_NUMBER,
        "𠮷",
        "é",
        "\n",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(600)]
    texts += [
        None,
        "a@b.c_d@e.f",
        "9" * 40 + ".1.1.1 0000000000001.2.3.4",
        CARD_NUMBER[:-1] + "2",
        "1.2.3.4 " * 5000,
    ]
    texts += ["1 " * 50_000, "x@" + "a." * 50_000, "a" * 3000 + " @ " + "7" * 3000]
    actual_df = documents(spark, enumerate(texts)).select(
        "doc_id", entity_spans(F.col("text"))
    )
    assert_rows(actual_df, enumerate(map(brute_force.entity_spans, texts)))


def test_quasi_identifiers_are_generalised_or_removed(spark, only_native):
    rows = [(n, f"the okay {prose(n, 8)} met Smith") for n in range(100, 160)]
    rows += [(n, f"𠮷{n} Okafor met the Zyxwv Smith at a@b.org") for n in range(2)]
    rows += [
        (2, f"OKAFOR {'. ' * 90}okafor zyxwv A@B.ORG"),
        (3, "the a b org okay"),
        (4, "a b org"),
    ]
    rows += [(n, "Quux is at 10.0.0.1") for n in range(10, 20)]
    actual = {row.doc_id: row for row in sanitise(documents(spark, rows)).collect()}

    assert (
        actual[0].sanitised_text == "[REMOVED] Oka* met the [REMOVED] Smith at [EMAIL]"
    )
    assert list(map(tuple, actual[0].spans)) == [
        ("email", 33, 40),
        ("term", 0, 2),
        ("term", 3, 9),
        ("term", 18, 23),
    ]
    assert actual[2].sanitised_text == f"OKA* {'. ' * 90}oka* [REMOVED] [EMAIL]"
    assert actual[10].sanitised_text == "[REMOVED] [REMOVED] [REMOVED] [IP]"
    assert all(
        actual[n].sanitised_text == actual[n].text and not actual[n].spans
        for n in (3, 4, *range(100, 160))
    )


@pytest.mark.parametrize(
    "ids",
    [[0], range(30), [0, 0, 0, None, None]],
    ids=["one text", "copies", "repeated rows"],
)
def test_masks_name_unique_to_one_text_and_preserves_common_words(spark, ids):
    rows = [(n, f"{prose(n, 8)} is at home") for n in range(100, 160)] + [
        (n, "Quux is at 10.0.0.1") for n in ids
    ]
    masked_df = sanitise(documents(spark, rows)).filter(F.size("spans") > 0)
    assert [row.sanitised_text for row in masked_df.collect()] == [
        "[REMOVED] is at [IP]"
    ] * len(ids)


def test_masks_name_regardless_of_distance_from_entity(spark):
    rows = [(n, "dear regards") for n in range(100, 160)] + [
        (n, "dear Zyxwv regards 10.0.0.1") for n in range(4)
    ]
    rows += [(n, f"dear Zyxwv {'regards ' * 50}10.0.0.1") for n in range(4, 10)]
    rows += [(10, f"dear Quux {'regards ' * 50}10.0.0.2")]
    masked_df = sanitise(documents(spark, rows)).filter(
        F.col("sanitised_text").startswith("dear [REMOVED] regards")
    )
    assert_rows(masked_df.select("doc_id"), zip(range(11)))


def test_masked_terms_match_brute_force_pair_scoring(spark, any_limits):
    rng, texts = random.Random(2), []
    for _ in range(200):
        hosts = [int(rng.expovariate(0.15)) for _ in range(rng.randrange(3))]
        words = [f"w{int(rng.expovariate(0.03))}" for _ in range(6)] + [
            f"n{rng.randrange(150)}"
        ]
        words += [f"n{host}" for host in hosts if rng.random() < 0.8]
        texts.append(
            (
                words,
                [f"10.0.{net}.{host}" for host in hosts for net in range(1 + host % 2)],
            )
        )
    rows = [*enumerate(texts), *enumerate(texts[:20])]
    doc_freq = Counter(item for _, (words, ips) in rows for item in {*words, *ips})
    cooccurrences = Counter(
        (word, ip) for _, (words, ips) in rows for word in set(words) for ip in set(ips)
    )

    def get_expected_offsets(words, ips):
        return [
            sum(len(preceding_word) + 1 for preceding_word in words[:i])
            for i, word in enumerate(words)
            if any(
                1
                + math.log(
                    cooccurrences[word, ip] / doc_freq[word], len(rows) / doc_freq[ip]
                )
                > 0.9
                for ip in ips
            )
        ]

    actual = sanitise(
        documents(
            spark,
            [(n, " ".join([*words, "." * 200, *ips])) for n, (words, ips) in rows],
        )
    ).collect()
    masked_offsets = sorted(
        (row.doc_id, [span.start for span in row.spans if span.kind == "term"])
        for row in actual
    )
    assert any(offsets for _, offsets in masked_offsets) and masked_offsets == sorted(
        (n, get_expected_offsets(*text)) for n, text in rows
    )


def test_edge_case_rows_overlapping_spans_and_conflicting_columns(spark):
    expected = {
        f"﻿pay {CARD_NUMBER}﻿.": "﻿[REMOVED] [CARD]﻿.",
        "me@10.0.0.1, +49 30 1234567": "[EMAIL], [PHONE]",
        "1.2.3.4 " * 3000: "[IP] " * 3000,
    }
    rows = make_edge_case_rows() + [(None, text) for text in expected] * 2
    actual = sanitise(
        with_conflicting_columns(documents(spark, rows), "spans")
    ).collect()
    assert_columns_preserved(actual)
    assert len(actual) == len(rows) and all(
        row.sanitised_text == expected.get(row.text, row.text) for row in actual
    )


def test_empty_input(spark):
    assert (
        sanitise(documents(spark, [])).select("spans", "sanitised_text").collect() == []
    )


def test_report_lists_every_entity(spark, sample_dir):
    expected = []
    for row in read_table_rows(sample_dir, "documents"):
        spans = brute_force.entity_spans(row["text"])
        counts = (
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        )
        serialised_spans = ",".join(":".join(map(str, span)) for span in spans)
        expected.append((row["doc_id"], *counts, brute_force.sha256(serialised_spans)))
    actual_df = reports.personal_data_findings(spark, sample_dir)
    assert_rows(actual_df.select(actual_df.columns[:6]), expected)
