import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matchframe import SCORERS, edit_distance, edit_score, similarity
from matchframe.functions.batch_scores import score_pairs, score_matrix
from matchframe.functions.bit_parallel import (
    EncodedTexts,
    lcs_matrix,
    lcs_of_pairs,
    pairwise_levenshtein,
)
from matchframe.functions.names import normalised, sanitize_column_names, sorted_words
from matchframe.functions.scorers import resolve_scorer
from matchframe.operators.comparisons import TopKFilter, EditDistanceFilter
from matchframe.runtime import literal_rows
from tests import brute_force
from tests.support import EDGE_CASE_NAMES, assert_rows, misspell

# Two names, then their ratio, partial, token-sort and token-set scores.
KNOWN_SCORES = [
    ("CUST_SEG_DN", "cust_seg_dn", 100, 100, 100, 100),
    ("CUST_SEG_DN", "SEG_CUST_DN", 64, 78, 100, 100),
    ("CUST_SEG_DN", "cust_seg", 84, 100, 84, 100),
    ("OTHR_DEST_TX", "other_dest_text", 89, 92, 89, 89),
    ("OTHR_DEST_TX", "CUST_SEG_DN", 35, 38, 35, 35),
    ("order id", "order order id", 73, 100, 73, 100),
    ("a__b", "a_b", 86, 80, 100, 100),
    ("kitten", "sitting", 62, 67, 62, 62),
    ("abcdefgh", "abcdexyz", 62, 77, 62, 62),
    ("abcdefgh", "abcdefgx", 88, 93, 88, 88),
    ("abcd", "cdxxxx", 40, 67, 40, 40),
    ("abc", "###", 0, 0, 0, 0),
    ("", "###", 100, 100, 100, 0),
    (None, "abc", None, None, None, None),
]

short_text = st.text("abcé𠮷 ", max_size=14)
any_text = short_text | st.sampled_from([15, 16, 17, 32, 33, 64, 65, 130]).flatmap(
    lambda size: st.text("abc ", min_size=size, max_size=size)
)


def normalise_for_scorer(name, scorer):
    tokens = brute_force.words(name)
    text_by_scorer = {
        "token-sort": " ".join(sorted(tokens)),
        "token-set": " ".join(sorted(set(tokens))),
    }
    return text_by_scorer.get(scorer, brute_force.normalise(name))


def test_known_scores(spark):
    pairs_df = literal_rows(
        spark, [row[:2] for row in KNOWN_SCORES], "a string, b string"
    )
    assert_rows(
        pairs_df.select(
            "a", "b", *(similarity("a", "b", scorer) for scorer in SCORERS)
        ),
        KNOWN_SCORES,
    )


@pytest.mark.parametrize("keep_underscore", [False, True])
def test_edge_case_scores_match_brute_force(spark, keep_underscore):
    pairs = [(a, b) for a in EDGE_CASE_NAMES for b in EDGE_CASE_NAMES]
    score_cols = [
        similarity("a", "b", scorer, keep_underscore=keep_underscore)
        for scorer in SCORERS
    ]
    expected = [
        (a, b, *(brute_force.score(a, b, s, keep_underscore) for s in SCORERS))
        for a, b in pairs
    ]
    assert_rows(
        literal_rows(spark, pairs, "a string, b string").select("a", "b", *score_cols),
        expected,
    )


def test_partial_scorer_matches_phrase_at_end_of_long_text(spark):
    rows = [
        ("customer segment", "lorem ipsum " * 2000 + "custmer segment"),
        ("customer segment", "lorem ipsum"),
    ]
    scored_df = literal_rows(spark, rows, "a string, b string").select(
        similarity("a", "b", "partial", floor=85)
    )
    assert_rows(scored_df, [(97,), (None,)])


def test_edit_distance_and_score_match_brute_force(spark):
    pairs = [(a, b) for a in EDGE_CASE_NAMES for b in EDGE_CASE_NAMES]
    pairs_df = literal_rows(spark, pairs, "a string, b string")
    expected = [
        (a, b, brute_force.edit_distance(a, b), brute_force.edit_score(a, b))
        for a, b in pairs
    ]
    assert_rows(
        pairs_df.select("a", "b", edit_distance("a", "b"), edit_score("a", "b")),
        expected,
    )
    assert {("a", "", 1, -100), ("", "", 0, None), ("ßß", "SSSS", 0, 100)} <= set(
        expected
    )


def test_name_normalisation(spark):
    names_df = literal_rows(spark, [(" Seg__Cust-É ",), ("éx",)], "`a.b` string")
    normalised_df = names_df.select(
        normalised("a.b"), normalised("a.b", keep_underscore=True), sorted_words("a.b")
    )
    assert_rows(
        normalised_df,
        [("seg  cust é", "seg__cust é", "cust seg é"), ("e x", "e x", "e x")],
    )


def test_unknown_scorer_falls_back_to_ratio_and_is_logged(caplog):
    assert [resolve_scorer(name) for name in (None, "Partial", "partial")] == [
        "ratio",
        "ratio",
        "partial",
    ]
    assert len(caplog.records) == 1 and "'Partial'" in caplog.text


def test_sanitized_column_names_are_unique_ignoring_case():
    headers = ["a b", "a_b_2", "a-b", "A/B", "a_b_2", "𠮷"]
    assert sanitize_column_names(headers, "L_") == [
        "L_a_b",
        "L_a_b_2",
        "L_a_b_3",
        "L_A_B_4",
        "L_a_b_2_2",
        "L__",
    ]


def all_pair_indices(size):
    return np.arange(size).repeat(size), np.tile(np.arange(size), size)


@settings(deadline=None)
@given(st.lists(any_text, min_size=1, max_size=6))
def test_bit_parallel_lcs_and_levenshtein_match_brute_force(strings):
    texts = EncodedTexts.of(pa.array(strings))
    expected_lcs = [brute_force.lcs(a, b) for a in strings for b in strings]
    assert (
        lcs_matrix(texts, texts).ravel().tolist()
        == lcs_of_pairs(texts, *all_pair_indices(len(texts))).tolist()
        == expected_lcs
    )
    expected_distances = [
        brute_force.levenshtein(a, b) for a in strings for b in strings
    ]
    assert (
        pairwise_levenshtein(texts, *all_pair_indices(len(texts))).tolist()
        == expected_distances
    )


@settings(deadline=None, max_examples=300)
@given(short_text, any_text, st.sampled_from(SCORERS), st.integers(0, 100))
def test_scores_are_symmetric_and_exact_at_or_above_min_score(a, b, scorer, min_score):
    texts = EncodedTexts.of(
        pa.array([normalise_for_scorer(a, scorer), normalise_for_scorer(b, scorer)])
    )
    expected = brute_force.score(a, b, scorer)
    assert score_matrix(texts, np.array([0]), np.array([1]), scorer) == expected
    for actual in score_pairs(
        texts, np.array([0, 1]), np.array([1, 0]), scorer, min_score
    ):
        assert actual == expected if expected >= min_score else 0 <= actual <= expected


@settings(deadline=None, max_examples=300)
@given(
    st.lists(short_text, min_size=3, max_size=12),
    st.sampled_from(SCORERS),
    st.sampled_from([1, 3, None]),
    st.sampled_from([0, 50, 80]),
)
def test_top_k_filter_matches_brute_force(names, scorer, k, min_score):
    texts = EncodedTexts.of(
        pa.array([normalise_for_scorer(name, scorer) for name in names])
    )
    pair_filter = TopKFilter(scorer, k, min_score)
    (candidates,) = pair_filter.screen(texts, np.arange(2), np.arange(2, len(names)))
    actual = [
        (i, names[j], score)
        for i, j, score, _ in zip(*pair_filter.measure(texts, *candidates))
    ]
    ranked = [
        (i, *pair)
        for i in range(2)
        for pair in brute_force.rank_targets(names[i], names[2:], scorer)[:k]
    ]
    assert actual == [row for row in ranked if row[2] >= min_score]


@pytest.mark.parametrize("share", [0.05, 0.25])
def test_edit_distance_filter_handles_edits_anywhere_in_long_texts(share):
    rng = random.Random(1)
    stems = ["".join(rng.choices("abcde_", k=length)) for length in (50, 66, 70, 70)]
    strings = [
        misspell(stem, rng, rng.randrange(9)) for stem in stems for _ in range(10)
    ]
    texts = EncodedTexts.of(pa.array(strings))
    pair_filter = EditDistanceFilter(share)
    indices = np.arange(len(strings))
    matches = [
        pair
        for batch in pair_filter.screen(texts, indices, indices)
        for pair in zip(*pair_filter.measure(texts, *batch))
    ]
    pairs = [
        (i, j, brute_force.levenshtein(strings[i], strings[j]))
        for i in indices
        for j in indices
    ]
    assert sorted(matches) == [
        (i, j, edits)
        for i, j, edits in pairs
        if edits <= share * len(strings[i] + strings[j])
    ]


@settings(deadline=None, max_examples=200)
@given(
    st.lists(any_text | st.text(max_size=50), min_size=1, max_size=6),
    st.sampled_from([0, 0.125, 0.25, 1]),
    st.booleans(),
)
def test_edit_distance_filter_matches_brute_force(
    strings, max_edit_ratio, allow_substitutions
):
    def distance(a, b):
        return (
            brute_force.levenshtein(a, b)
            if allow_substitutions
            else len(a + b) - 2 * brute_force.lcs(a, b)
        )

    texts = EncodedTexts.of(pa.array(strings))
    pair_filter = EditDistanceFilter(max_edit_ratio, allow_substitutions)
    indices = np.arange(len(strings))
    matches = [
        pair
        for batch in pair_filter.screen(texts, indices, indices)
        for pair in zip(*pair_filter.measure(texts, *batch))
    ]
    actual = [(strings[i], strings[j], metric) for i, j, metric in sorted(matches)]
    metric = (
        distance
        if allow_substitutions
        else lambda a, b: round(brute_force.plain_ratio(a, b))
    )
    assert actual == [
        (a, b, metric(a, b))
        for a in strings
        for b in strings
        if distance(a, b) <= max_edit_ratio * len(a + b)
    ]
