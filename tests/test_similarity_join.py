import random
import string
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from matchframe import all_pairs, fuzzy_join
from matchframe.operators import close_pairs
from matchframe.operators.similarity_join import (
    distinct_keys,
    fuzzy_self_join,
    similar_keys,
    similar_keys_within,
    similar_keys_by_ratio,
    top_fuzzy_pairs,
)
from matchframe.plans import crosswalk
from matchframe.runtime import literal_rows
from tests import brute_force
from tests.support import (
    assert_rows,
    make_column_names,
    misspell,
    get_executed_plan,
    write_column_name_tables,
)

LEFT = ["CUST_SEG_DN", "cust_seg_cd", "OTHR_DEST_TX", "order_id", "zzz", None]
RIGHT_NAMES = [
    "CUST_SEG_DN",
    "Cust Seg Dn",
    "OTHER_DEST_TXT",
    "ORDER_NO",
    "CUST_SEG_DN",
    None,
]


def make_names_df(spark, names, name_col="name"):
    return literal_rows(spark, enumerate(names, 1), "id int, name string").toDF(
        "id", name_col
    )


def keys(spark, names):
    return distinct_keys(make_names_df(spark, names), "name")


def make_skewed_names(seed, count=130):
    """Generate misspellings of a few base names, so that blocks remain oversized after several splits."""
    rng = random.Random(seed)
    stems = ["customer_segment_code", "net_order_amt", "ßtraße_𠮷_code"]
    return sorted(
        {misspell(rng.choice(stems), rng, rng.randint(0, 4)) for _ in range(count)}
    )


def test_fuzzy_join_returns_known_pairs(spark, any_limits):
    joined_df = fuzzy_join(
        make_names_df(spark, LEFT),
        make_names_df(spark, RIGHT_NAMES, "Column Name"),
        "name",
        "Column Name",
        50,
    )
    assert joined_df.columns == [
        "L_id",
        "L_name",
        "R_id",
        "R_Column_Name",
        "LevenshteinDistance",
        "score",
    ]
    assert_rows(
        joined_df.select("L_id", "R_id", "LevenshteinDistance", F.round("score", 4)),
        [
            (1, 1, 0, 100.0),
            (1, 5, 0, 100.0),
            (3, 3, 2, 84.6154),
            (1, 2, 2, 81.8182),
            (2, 1, 2, 81.8182),
            (2, 5, 2, 81.8182),
            (4, 4, 2, 75.0),
            (2, 2, 4, 63.6364),
        ],
    )


@pytest.mark.parametrize("threshold", [-100, 0, 44, 50, 70, 72.5, 80, 85, 94, 100, 101])
def test_similar_keys_matches_brute_force_at_any_threshold(
    spark, tiny_limits, threshold
):
    left = {*make_column_names(1, 40), *make_skewed_names(1), "aaaaabbbbbbb"}
    right = {*make_column_names(2, 40), *make_skewed_names(2), "aaaaabccccccc"}
    matches_df = similar_keys(keys(spark, left), keys(spark, right), threshold)
    pairs = [
        (a, b)
        for a in left
        for b in right
        if brute_force.meets_threshold(a, b, threshold)
    ]
    expected = [(a, b, brute_force.edit_score(a, b)) for a, b in pairs]
    assert_rows(matches_df.select("left_key", "right_key", "score"), expected)


def test_self_join_returns_each_pair_once_per_scope(spark, any_limits):
    rows = {
        (db, name)
        for db, seed in [("hot", 1), ("hot", 2), ("", 3)]
        for name in make_skewed_names(seed, 60) + ["Id", "ID"]
    }
    scoped_keys = distinct_keys(
        literal_rows(spark, [*rows, (None, "Id"), (None, "ID")], "db string, n string"),
        "n",
        ["db"],
    )
    matches_df = similar_keys_within(scoped_keys, 85, ["db"])
    pairs = combinations(sorted(rows), 2)
    expected = [
        (db, a, b)
        for (db, a), (other_db, b) in pairs
        if db == other_db and brute_force.meets_threshold(a, b, 85)
    ]
    assert_rows(
        matches_df.select(
            "db", F.least("left_key", "right_key"), F.greatest("left_key", "right_key")
        ),
        expected,
    )


def test_long_common_prefix_does_not_make_join_quadratic(spark, monkeypatch):
    comparison_counts = []
    compare_in_tiles = close_pairs.compare_in_tiles

    def spy_compare_in_tiles(members_df, *args):
        block_pairs_df = members_df.groupBy("_block").agg(
            (F.count("_left") * F.count("_right")).alias("pairs")
        )
        comparison_counts.append(block_pairs_df.agg(F.sum("pairs")).first()[0])
        return compare_in_tiles(members_df, *args)

    monkeypatch.setattr(close_pairs, "compare_in_tiles", spy_compare_in_tiles)
    customers_df = spark.range(50_000).withColumn(
        "name", F.format_string("Customer#%09d", "id")
    )
    assert (
        fuzzy_self_join(customers_df, "id", "name", 94).count()
        == 50_000 * (4 * 9 + 4) // 2
    )
    assert comparison_counts[0] < 50_000**2 / 20


def test_self_join_pairs_rows_with_duplicate_keys_once(spark, any_limits):
    names = ["Smith"] * 20 + ["smyth", "", "", None, None]
    expected = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(names, 1), 2)
        if brute_force.meets_threshold(a, b, 80)
    ]
    assert_rows(
        fuzzy_self_join(make_names_df(spark, names), "id", "name", 80).select(
            "left_id", "right_id"
        ),
        expected,
    )


@pytest.mark.parametrize("n", [3, 11, 100])
def test_top_fuzzy_pairs_returns_highest_scoring_matches(spark, n):
    left = LEFT + ["cust_seg_cd"] * 4 + ["CUST_SEG_DN"]
    right = RIGHT_NAMES
    pairs = [
        (brute_force.edit_score(a, b), i, j, a, b)
        for i, a in enumerate(left, 1)
        for j, b in enumerate(right, 1)
    ]
    expected = sorted(
        (pair for pair in pairs if (pair[0] or 0) >= 50), key=lambda pair: -pair[0]
    )[:n]
    assert_rows(
        top_fuzzy_pairs(
            make_names_df(spark, left, "key"), make_names_df(spark, right, "key"), 50, n
        ),
        expected,
    )


def test_approx_fuzzy_join_matches_prefixed_and_suffixed_names(
    spark, any_limits, tmp_path
):
    rng = random.Random(1)
    stems = ["".join(rng.choices(string.ascii_uppercase, k=14)) for _ in range(400)]
    legacy_names = [f"X{stem}" for stem in stems]
    platform_names = [f"{stem}1" for stem in stems]
    matches_df = crosswalk.approx_fuzzy_join(
        spark, write_column_name_tables(tmp_path, legacy_names, platform_names)
    )
    assert_rows(
        matches_df.select("col_name", "hive_field"), zip(legacy_names, platform_names)
    )


@pytest.mark.parametrize(
    ("scorer", "threshold"),
    [("token-sort", 90), ("ratio", 88), ("ratio", 75), ("ratio", 100)],
)
def test_similar_keys_by_ratio_matches_brute_force(
    spark, tiny_limits, scorer, threshold
):
    left = {*make_column_names(3, 60), *make_skewed_names(3), "abcdefgh"} - {None}
    right = {*make_column_names(4, 60), *make_skewed_names(4), "abcdefgx"} - {None}
    scored_pairs = [
        (a, b, brute_force.score(a, b, scorer)) for a in left for b in right
    ]
    matches_df = similar_keys_by_ratio(
        keys(spark, left), keys(spark, right), threshold, scorer
    )
    assert_rows(matches_df, [row for row in scored_pairs if row[2] >= threshold])


def test_fuzzy_join_fans_out_on_hot_keys_and_duplicate_rows(spark, any_limits):
    left_df = literal_rows(
        spark, [("FILLER",)] * 300 + [("other",), (None,)], "name string"
    ).repartition(3)
    right_df = make_names_df(spark, ["filler"] * 30 + ["FILLER1"])
    counts_df = (
        fuzzy_join(left_df, right_df, "name", "name", 80).groupBy("R_id").count()
    )
    assert_rows(counts_df, [(right_id, 300) for right_id in range(1, 32)])


def test_fuzzy_join_handles_special_column_names_numeric_keys_and_exclusions(
    spark, any_limits
):
    left_df = spark.sql(
        "SELECT 1 AS `a b`, map(1, 2) AS `a-b`, 1234 AS `key.1`, 4 AS Notes, 5 AS notes"
    )
    right_df = spark.sql("SELECT '1235' AS `k``ey`")
    joined_df = fuzzy_join(
        left_df,
        right_df,
        "key.1",
        "k`ey",
        70,
        left_exclude=["Notes", "key.1", "absent"],
    )
    assert joined_df.columns[:5] == ["L_a_b", "L_a_b_2", "L_key_1", "L_notes", "R_k_ey"]
    assert [tuple(row) for row in joined_df.collect()] == [
        (1, {1: 2}, 1234, 5, "1235", 1, 75.0)
    ]


def test_empty_join_side_returns_no_rows(spark):
    assert (
        fuzzy_join(
            make_names_df(spark, LEFT), make_names_df(spark, []), "name", "name", 0
        ).count()
        == 0
    )
    assert (
        all_pairs(make_names_df(spark, []), make_names_df(spark, RIGHT_NAMES)).count()
        == 0
    )


def test_missing_join_key_raises_with_column_name(spark):
    with pytest.raises(ValueError, match="right input has no column 'Name'"):
        fuzzy_join(
            make_names_df(spark, LEFT),
            make_names_df(spark, RIGHT_NAMES),
            "name",
            "Name",
            50,
        )


def test_all_pairs(spark, any_limits):
    left = make_column_names(5, 40)
    right = make_column_names(6, 50)
    pairs_df = all_pairs(
        make_names_df(spark, left),
        make_names_df(spark, right),
        left_exclude=["id"],
        right_exclude=["id"],
    )
    assert pairs_df.columns == ["L_name", "R_name"]
    assert_rows(pairs_df, [(a, b) for a in left for b in right])
    assert "NestedLoop" not in get_executed_plan(
        pairs_df
    ) and "Cartesian" not in get_executed_plan(pairs_df)


def test_oversized_blocks_are_split_without_broadcast_or_cross_join(spark, tiny_limits):
    plan = get_executed_plan(
        similar_keys(
            keys(spark, make_skewed_names(1)), keys(spark, make_skewed_names(2)), 85
        )
    )
    assert "_piece" in plan and not any(
        operator in plan for operator in ("Cartesian", "NestedLoop", "Broadcast")
    )
