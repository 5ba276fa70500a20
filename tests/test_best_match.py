import json
import random
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F

from matchframe import SCORERS, best_match, settings, top_terms
from matchframe.operators.best_match import best_targets
from matchframe.operators.tiles import compare_in_tiles
from matchframe.plans import crosswalk
from matchframe.runtime import literal_rows
from tests import brute_force
from tests.support import (
    assert_rows,
    make_column_names,
    read_csv_records,
    list_part_files,
    get_executed_plan,
    write_column_name_tables,
)


def make_names_df(spark, names):
    return literal_rows(spark, enumerate(names), "id int, name string")


@pytest.mark.parametrize("scorer", SCORERS)
def test_best_match_returns_first_highest_scoring_target_per_row(
    spark, any_limits, scorer
):
    sources = make_column_names(1, 50) + ["FILLER", None] * 250
    targets = make_column_names(2, 60)
    matched_df = best_match(
        make_names_df(spark, sources),
        make_names_df(spark, targets),
        "name",
        "name",
        scorer,
        precedence="id",
    )
    assert matched_df.columns == ["id", "name", "maxScore", "matchedCols"]
    assert_rows(
        matched_df,
        [
            (i, name, *brute_force.best(name, targets, scorer)[::-1])
            for i, name in enumerate(sources)
        ],
    )


def test_small_target_set_is_replicated_across_many_tiles(spark, tiny_limits):
    keys_df = spark.range(15_000).selectExpr(
        "concat(if(id % 2 = 0, 'even_', 'odd_'), id) AS key"
    )
    matched_df = best_targets(
        keys_df, literal_rows(spark, [("even",), ("odd",)], "target string")
    )
    assert_rows(
        matched_df.filter("startswith(key, target)").groupBy("target").count(),
        [("even", 7500), ("odd", 7500)],
    )


def test_precedence_overrides_exact_match_on_tied_scores(spark):
    source_df = make_names_df(spark, ["cust_id"])
    target_df = make_names_df(spark, ["old_cust_id", "cust_id"])
    assert (
        best_match(source_df, target_df, "name", "name", "partial", precedence="id")
        .first()
        .matchedCols
        == "old_cust_id"
    )
    assert (
        best_match(source_df, target_df, "name", "name", "partial").first().matchedCols
        == "cust_id"
    )


def test_preserves_rows_with_null_results_when_no_targets_or_terms(spark):
    source_df = make_names_df(spark, ["a", None])
    expected = [(0, "a", None, None), (1, None, None, None)]
    assert_rows(
        best_match(source_df, make_names_df(spark, [None]), "name", "name"), expected
    )
    assert_rows(top_terms(source_df, "name", []), expected)
    assert_rows(best_match(make_names_df(spark, []), source_df, "name", "name"), [])


def test_best_match_overwrites_existing_result_columns(spark, any_limits):
    source_df = spark.sql("SELECT 123 AS `a.b`, 1 AS maxScore, 'old' AS matchedCols")
    assert_rows(
        best_match(source_df, make_names_df(spark, ["123"]), "a.b", "name"),
        [(123, 100, "123")],
    )


@pytest.mark.parametrize(("k", "floor"), [(3, 0), (1, 70), (None, 70)])
def test_skewed_scopes_use_per_scope_scorer(spark, any_limits, k, floor):
    scope_specs = [
        (70, "token-set"),
        (3, "partial"),
        (5, "ratio"),
        (1, "ratio"),
        (60, "partial"),
        (4, "token-sort"),
    ]
    keys = [(9, "ratio", "no targets")]
    targets = [(None, "ratio", "no scope")]
    expected = []
    for group, (size, scorer) in enumerate(scope_specs):
        names, candidates = (
            sorted(set(make_column_names(seed, size)[:size]))
            for seed in (group, group + 10)
        )
        keys += [(group, scorer, name) for name in names]
        targets += [(group, scorer, name) for name in candidates]
        for name in names:
            ranked = [
                pair
                for pair in brute_force.rank_targets(name, candidates, scorer)
                if pair[1] >= floor
            ][:k]
            expected += [
                (group, scorer, name, *pair, rank)[: 6 if k else 5]
                for rank, pair in enumerate(ranked, 1)
            ]
    result_df = best_targets(
        literal_rows(spark, keys, "g int, scorer string, key string"),
        literal_rows(spark, targets, "g int, scorer string, target string"),
        F.col("scorer"),
        k=k,
        floor=floor,
        scope=["g", "scorer"],
    )
    assert_rows(result_df, expected)
    assert "NestedLoop" not in get_executed_plan(
        result_df
    ) and "Cartesian" not in get_executed_plan(result_df)


@pytest.mark.parametrize(
    ("scorer", "k", "floor"),
    [
        ("token-sort", 1, 0),
        ("token-sort", 2, 40),
        ("token-sort", None, 70),
        ("partial", 2, 0),
    ],
)
def test_best_targets_with_blocking_matches_brute_force(
    spark, tiny_limits, monkeypatch, scorer, k, floor
):
    monkeypatch.setattr("matchframe.operators.best_match._TILES_WORTH_BLOCKING", 0)
    names = set(make_column_names(7, 70)) - {None}
    candidates = make_column_names(8, 90)
    keys_df = literal_rows(spark, zip(names), "key string")
    result_df = best_targets(
        keys_df,
        make_names_df(spark, candidates).toDF("precedence", "target"),
        scorer,
        k=k,
        floor=floor,
    )
    ranked = [
        (name, *pair)
        for name in names
        for pair in brute_force.rank_targets(name, candidates, scorer)[:k]
    ]
    assert_rows(
        result_df.select("key", "target", "score"),
        [row for row in ranked if row[2] >= floor],
    )


def test_top_terms_returns_top_five_with_ties_in_input_order(spark):
    terms = ["zzz", "cust", "cust_seg_dn", "cust_seg_cd", "seg", "cust_seg", "cust_id"]
    expected_json = '[["cust_seg", 100], ["cust_seg_dn", 84], ["cust_seg_cd", 84], ["cust", 67], ["cust_id", 67]]'
    assert_rows(
        top_terms(make_names_df(spark, ["cust_seg"]), "name", terms),
        [(0, "cust_seg", 100, expected_json)],
    )


@pytest.mark.parametrize("repeats", [2, 6], ids=["short list", "long list"])
def test_top_terms_escapes_special_characters_and_preserves_duplicates(spark, repeats):
    names = [name for name in make_column_names(3, 40) if name is not None]
    terms = make_column_names(4, 30) * repeats
    ranked = [brute_force.rank_targets(name, terms, "token-sort")[:5] for name in names]
    expected = [
        (i, name, top_matches[0][1], json.dumps(top_matches))
        for i, (name, top_matches) in enumerate(zip(names, ranked))
    ]
    assert_rows(
        top_terms(make_names_df(spark, names), "name", terms, "token-sort"), expected
    )


def test_approx_best_match_handles_affixes_regardless_of_limits(
    spark, tmp_path, request
):
    names = sorted(set(make_column_names(9, 130)[:130]))
    legacy_names = [f"ENTERPRISEWH_{name}_V1" for name in names] + ["far away", "zz"]
    platform_names = [f"x_enterprisewh_{name}" for name in names]
    matches = crosswalk.approx_best_match(
        spark, write_column_name_tables(tmp_path, legacy_names, platform_names)
    ).collect()
    expected = [
        (name, *brute_force.best(name, platform_names)) for name in legacy_names
    ]
    assert len(matches) == len(legacy_names) and {
        row for row in expected if row[2] >= 80
    } <= set(map(tuple, matches))
    request.getfixturevalue("tiny_limits")
    assert_rows(crosswalk.approx_best_match(spark, str(tmp_path)), matches)


def test_best_match_both_large_is_exact_and_breaks_ties_by_input_order(
    spark, tiny_limits, tmp_path, monkeypatch
):
    monkeypatch.setattr("matchframe.operators.best_match._TILES_WORTH_BLOCKING", 0)
    legacy_names = make_column_names(1, 70) + ["id_cust", "a" * 120]
    platform_names = [
        "CUST ID",
        "a" * 121,
        *make_column_names(2, 70),
        "id_cust",
        "a" * 120,
    ]
    data_dir = write_column_name_tables(tmp_path, legacy_names, platform_names)
    result_df = crosswalk.best_match_both_large(
        spark, data_dir, output_dir=f"{data_dir}/out"
    )
    expected = [
        (n, name, *brute_force.best(name, platform_names, "token-sort"))
        for n, name in enumerate(legacy_names)
    ]
    assert_rows(
        result_df.select("line_id", "col_name", "matchedCols", "maxScore"), expected
    )
    scores = [int(row["maxScore"] or -1) for row in read_csv_records(f"{data_dir}/out")]
    assert len(list_part_files(f"{data_dir}/out")) == 1 and scores == sorted(
        scores, reverse=True
    )


def test_comparison_count_scales_subquadratically(spark, tiny_limits, monkeypatch):
    comparison_counts = Counter()
    spark.conf.set(settings.BLOCK_KEYS.key, 400)
    spark.conf.set(settings.TASK_ROWS.key, settings.TASK_ROWS.default)

    def compare_in_tiles_spy(members_df, group_cols, *args, **kwargs):
        pair_counts_df = members_df.groupBy(*group_cols).agg(
            F.expr("count(_left) * count(_right) AS pairs")
        )
        comparison_counts[size] += pair_counts_df.agg(F.sum("pairs")).first()[0] or 0
        return compare_in_tiles(members_df, group_cols, *args, **kwargs)

    for module in ("best_match", "close_pairs"):
        monkeypatch.setattr(
            f"matchframe.operators.{module}.compare_in_tiles", compare_in_tiles_spy
        )
    for size in (500, 2000):
        stems = [
            "".join(random.Random(n).choices(string.ascii_lowercase, k=20))
            for n in range(size)
        ]
        source_df = make_names_df(
            spark,
            [
                f"{stem[:-1]}1" if n % 2 else f"1{stem[:-2]}1"
                for n, stem in enumerate(stems)
            ],
        )
        matched_df = best_match(source_df, make_names_df(spark, stems), "name", "name")
        assert_rows(matched_df.select("id", "matchedCols"), enumerate(stems))
    assert (
        comparison_counts[2000] < 8 * comparison_counts[500]
        and comparison_counts[2000] < 0.02 * 2000**2
    )
