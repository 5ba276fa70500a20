import random
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matchframe.llm import reports
from matchframe.llm.fm_index import FMIndex, WaveletTree
from matchframe.llm.repeats import remove_repeats
from matchframe.operators.balance import balanced_join
from matchframe.runtime import session_setting
from tests.llm import brute_force
from tests.llm.support import (
    assert_columns_preserved,
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows, with_read_counter, read_table_rows


def passages_strategy(alphabet_size):
    """Return a Hypothesis strategy for lists of (start position, symbols) passages."""
    passage = st.tuples(
        st.integers(0, 30),
        st.lists(st.integers(1, alphabet_size), min_size=1, max_size=40),
    )
    return st.lists(passage, min_size=1, max_size=5)


def flatten_passages(passages):
    positions = [np.arange(start, start + len(symbols)) for start, symbols in passages]
    return (
        np.concatenate([symbols for _, symbols in passages]),
        np.array(list(map(len, positions))),
        np.concatenate(positions),
    )


def list_suffixes(passages):
    return [
        (start + offset, symbols[offset:])
        for start, symbols in passages
        for offset in range(len(symbols))
    ]


@given(st.lists(st.integers(0, 9), min_size=1, max_size=100))
@settings(deadline=None)
def test_wavelet_ranks_match_sorted_positions(symbols):
    tree = WaveletTree(np.array(symbols))
    positions = np.arange(len(symbols) + 1)
    for symbol in range(max(symbols) + 1):
        expected = [
            sum(other < symbol for other in symbols) + symbols[:pos].count(symbol)
            for pos in positions
        ]
        assert (
            tree.sorted_rank(np.full(len(positions), symbol), positions).tolist()
            == expected
        )


@given(passages_strategy(3), passages_strategy(5))
@settings(deadline=None)
def test_matching_statistics_return_longest_earlier_match_lengths(indexed, unindexed):
    queries = indexed + unindexed
    expected = [
        max(
            [
                0,
                *(
                    len(commonprefix([query_suffix, suffix]))
                    for pos, suffix in list_suffixes(indexed)
                    if pos < query_pos
                ),
            ]
        )
        for query_pos, query_suffix in list_suffixes(queries)
    ]
    assert (
        FMIndex(*flatten_passages(indexed))
        .matching_statistics(*flatten_passages(queries))
        .tolist()
        == expected
    )


def assert_equals_brute_force(actual, input_rows, window):
    expected = brute_force.remove_repeated_spans(input_rows, window)
    assert len(actual) == len(input_rows)
    for row in actual:
        removed_positions = {
            pos for start, end in row.removed_spans for pos in range(start, end)
        }
        assert (row.n_words, brute_force.words(row.kept_text)) == expected[row.doc_id]
        assert [
            w
            for pos, w in enumerate(brute_force.words(row.text))
            if pos not in removed_positions
        ] == expected[row.doc_id][1]
        assert row.n_removed == len(removed_positions)


@pytest.mark.parametrize(
    ("window", "max_anchor_stretches"), [(1, 2000), (6, 2000), (6, 40), (20, 1)]
)
def test_repetitive_texts_match_brute_force(spark, window, max_anchor_stretches):
    rng = random.Random(window)
    fragments = [
        *"aab",
        "A",
        "a b",
        "\n",
        *(prose(n, 7 * n) for n in range(1, 6)),
        "x y " * 30,
    ]
    rows = [
        (n - 40, " ".join(rng.choices(fragments, k=rng.randrange(25))))
        for n in rng.sample(range(80), 80)
    ]
    with session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 7):
        limits = {"shard_words": 3000, "max_anchor_stretches": max_anchor_stretches}
        actual = remove_repeats(
            documents(spark, rows), window_words=window, **limits
        ).collect()
    assert_equals_brute_force(actual, rows, window)


def test_edge_case_rows_span_boundaries_and_conflicting_columns(spark):
    shared = prose("shared", 20)
    rows = [
        (1, shared),
        (2, f" before\n{shared}\n\tafter  all\n"),
        (3, shared.partition(" ")[2]),
        *make_edge_case_rows(),
    ]
    actual = remove_repeats(
        with_conflicting_columns(documents(spark, rows), "n_words")
    ).collect()
    assert_columns_preserved(actual)
    assert_equals_brute_force(actual, rows, 20)
    kept_text_by_id = {row.doc_id: row.kept_text for row in actual}
    assert [kept_text_by_id[n] for n in (1, 2, 3, 9000, 9021)] == [
        shared,
        " before\nafter  all\n",
        rows[2][1],
        "",
        "",
    ]


def test_deduplicates_passage_shared_by_texts_with_same_id(spark):
    actual = remove_repeats(
        documents(spark, [(1, "a b c x"), (1, "y y a b c")]), window_words=3
    ).collect()
    assert sorted(row.n_removed for row in actual) == [0, 3]


def test_semi_join_for_frequent_spans_is_evaluated_once(spark, monkeypatch):
    counters = {}

    def join_with_read_counter(left, right, on, how):
        joined_df, counters[how] = with_read_counter(
            balanced_join(left, right, on, how)
        )
        return joined_df

    monkeypatch.setattr("matchframe.llm.repeats.balanced_join", join_with_read_counter)
    rows = [(n, prose("copied", 20)) for n in range(60)]
    assert_equals_brute_force(
        remove_repeats(documents(spark, rows), max_anchor_stretches=5).collect(),
        rows,
        20,
    )
    assert counters["left_semi"].value == len(rows)


def test_empty_input(spark):
    assert remove_repeats(documents(spark, [])).select("kept_text").collect() == []


def test_report_matches_brute_force(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(sample_dir, "documents")
    ]
    expected = [
        (
            doc_id,
            n_words,
            n_words - len(kept_words),
            brute_force.sha256(" ".join(kept_words)),
        )
        for doc_id, (n_words, kept_words) in brute_force.remove_repeated_spans(
            rows, 20
        ).items()
    ]
    assert_rows(reports.repeated_passages(spark, sample_dir), expected)
