import random
import re
import string

import numpy as np
import pyarrow as pa
import pytest

from matchframe import best_match, settings
from matchframe.functions.bit_parallel import EncodedTexts, lcs_matrix
from matchframe.operators import nearest
from matchframe.runtime import literal_rows, session_setting
from tests import brute_force
from tests.support import EDGE_CASE_NAMES, assert_rows, make_column_names, misspell


def find_top_matches(keys, targets, top_k, cutoffs, by_edits=False):
    texts = [*keys, *targets]
    batch = pa.record_batch(
        {
            "_text": texts,
            "_size": list(map(len, texts)),
            "_keep": top_k + [0] * len(targets),
        }
    )
    tracker = nearest._BestMatchTracker.of(
        batch, np.array(cutoffs + [0] * len(targets), float), by_edits
    )
    tracker.scan(np.arange(len(keys)), np.arange(len(keys), len(texts)))
    return sorted(zip(*(array.tolist() for array in tracker.leaders)))


@pytest.mark.parametrize("by_edits", [False, True])
@pytest.mark.parametrize("worth_a_matrix", [1, nearest._WORTH_A_MATRIX])
def test_pruning_keeps_all_top_matches_including_those_at_cutoff(
    monkeypatch, by_edits, worth_a_matrix
):
    monkeypatch.setattr(nearest, "_WORTH_A_MATRIX", worth_a_matrix)
    keys, targets = (
        [name.upper() for name in make_column_names(seed, 80 * seed) if name]
        for seed in (1, 2)
    )
    scorer = (
        brute_force.edit_score
        if by_edits
        else lambda a, b: round(brute_force.plain_ratio(a, b))
    )
    top_k = [1 + row % 3 for row in range(len(keys))]
    cutoffs = []
    expected = []
    for row, key in enumerate(keys):
        pairs = [
            (row, column, scorer(key, target))
            for column, target in enumerate(targets, len(keys))
        ]
        expected += sorted(pairs, key=lambda pair: -pair[2])[: top_k[row]]
        cutoffs.append(expected[-1][2] if row % 5 else -100)
    assert find_top_matches(keys, targets, top_k, cutoffs, by_edits) == sorted(expected)


def test_prunes_most_pairs_even_without_close_targets(monkeypatch):
    rng = random.Random(1)
    pair_counts = []
    pairwise_lcs = nearest.lcs_of_pairs
    monkeypatch.setattr(
        nearest,
        "lcs_of_pairs",
        lambda texts, a, b: pair_counts.append(len(a)) or pairwise_lcs(texts, a, b),
    )
    monkeypatch.setattr(
        nearest,
        "lcs_matrix",
        lambda a, b: pair_counts.append(len(a) * len(b)) or lcs_matrix(a, b),
    )
    targets = ["".join(rng.choices(string.ascii_lowercase, k=20)) for _ in range(2000)]
    actual = find_top_matches(
        [f"12{name[2:17]}345" for name in targets], targets, [1] * 2000, [72] * 2000
    )
    assert (
        actual == [(row, 2000 + row, 75) for row in range(2000)]
        and sum(pair_counts) < 0.01 * 2000**2
    )


def test_lcs_matrix_handles_texts_spanning_multiple_machine_words():
    rng = random.Random(1)
    names = [
        "a" * 130,
        *("".join(rng.choices("abc", k=length)) for length in (65, 125, 126, 127, 200)),
    ]
    texts = EncodedTexts.of(pa.array(names))
    assert lcs_matrix(texts, texts).tolist() == [
        [brute_force.lcs(a, b) for b in names] for a in names
    ]


def test_keys_without_close_target_avoid_all_pairs_comparison(spark, monkeypatch):
    monkeypatch.setattr(
        "matchframe.operators.best_match.compare_in_tiles",
        lambda *_, **__: pytest.fail("all pairs"),
    )
    rng = random.Random(1)
    targets = make_column_names(2, 90)
    keys = [misspell(name, rng, 6) for name in targets[:40]] + make_column_names(1, 10)
    input_dfs = (
        literal_rows(spark, enumerate(names), "id int, name string")
        for names in (keys, targets)
    )
    with session_setting(spark, settings.TILE_KEYS.key, 4), session_setting(
        spark, settings.SCAN_KEYS.key, 50
    ):
        actual = best_match(*input_dfs, "name", "name", "token-sort", precedence="id")
    expected = [(name, *brute_force.best(name, targets, "token-sort")) for name in keys]
    assert_rows(actual.select("name", "matchedCols", "maxScore"), expected)


@pytest.mark.parametrize("scorer", ["ratio", "token-sort"])
def test_exact_match_skips_search_unless_rounded_score_can_tie(
    spark, monkeypatch, scorer
):
    searched_keys = []

    def spy_nearest_pairs(keys, *args):
        searched_keys.extend(row[0] for row in keys.frame.select("_text").collect())
        return nearest.nearest_pairs(keys, *args)

    monkeypatch.setattr(
        "matchframe.operators.best_match.nearest_pairs", spy_nearest_pairs
    )
    targets = [
        "a" * 100,
        "b" * 101,
        "Cust Id",
        *EDGE_CASE_NAMES,
        "a" * 99,
        "b" * 100,
        "cust_id",
        *EDGE_CASE_NAMES,
    ]
    keys = ["a" * 99, "b" * 100, "cust_id", "cust_id", "cust_no", *EDGE_CASE_NAMES]
    input_dfs = (
        literal_rows(spark, enumerate(names), "id int, name string")
        for names in (keys, targets)
    )
    with session_setting(spark, settings.TILE_KEYS.key, 2):
        actual = best_match(*input_dfs, "name", "name", scorer, precedence="id")
    expected = [(name, *brute_force.best(name, targets, scorer)) for name in keys]
    assert_rows(actual.select("name", "matchedCols", "maxScore"), expected)
    assert sorted(searched_keys) == ["b" * 100, "cust no"]


def test_range_partitioning_shuffles_text_without_sort_key(spark, capsys):
    keys_df = literal_rows(spark, [("cust id", 1)], "_text string, _keep int")
    cutoffs_df = nearest._with_score_cutoffs(
        keys_df, literal_rows(spark, [("cust no",)], "_text string"), 2, 0, False
    )
    cutoffs_df.explain("formatted")
    shuffled_cols = re.search(
        r"Input \[\d+\]: (.*)\nArguments: rangepartitioning", capsys.readouterr().out
    )[1]
    assert re.findall(r"(\w+)#", shuffled_cols) == ["_text", "_keep", "_ordering"]


@pytest.mark.parametrize(
    ("keys", "targets", "cores", "grid"),
    [
        (900, 900, 100, (10, 10)),
        (900, 10, 8, (8, 1)),
        (10, 900, 8, (1, 8)),
        (5500, 5500, 6, (6, 6)),
        (0, 0, 1, (1, 1)),
    ],
)
def test_grid_shape_scales_with_input_sizes(keys, targets, cores, grid):
    assert nearest._compute_grid_shape(keys, targets, 1000, cores) == grid
