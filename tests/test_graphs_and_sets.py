import random
from functools import cache
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from matchframe import settings
from matchframe.operators.assignment import greedy_matching, optimal_matching
from matchframe.operators.graph import connected_components, reachable
from matchframe.operators.set_overlap import best_overlap, similar_sets
from matchframe.runtime import literal_rows, session_setting
from tests import brute_force
from tests.support import assert_rows


def test_connected_components_handles_chains_stars_self_loops_and_nulls(
    spark, any_limits
):
    edges = [(f"chain{n}", f"chain{n + 1}") for n in range(40)] + [
        ("hub", f"spoke{n}") for n in range(20)
    ]
    edges += [("self", "self"), ("", "𠮷"), ("𠮷", "")]
    node_labels = connected_components(
        literal_rows(spark, [*edges, (None, "hub")], "a string, b string")
    ).collect()
    actual = [
        (node, {other for other, label in node_labels if label == component})
        for node, component in node_labels
    ]
    assert sorted(actual) == sorted(
        brute_force.find_connected_components(edges).items()
    )


def test_connected_components_contracts_long_chain_across_partitions(spark):
    with session_setting(spark, settings.TASK_EDGES.key, 300):
        components_df = connected_components(
            spark.range(3000).selectExpr("xxhash64(id)", "xxhash64(id + 1)")
        )
    assert_rows(
        components_df.selectExpr(
            "count(*)", "count(DISTINCT node)", "count(DISTINCT component)"
        ),
        [(3001, 3001, 1)],
    )


def test_keys_differing_only_after_nul_byte_remain_distinct(spark):
    pairs = [("a\0b", "x", 100), ("a\0c", "y", 100)]
    pairs_df = literal_rows(
        spark, pairs, "left_key string, right_key string, score int"
    )
    components_df = (
        connected_components(pairs_df.drop("score"))
        .groupBy("component")
        .agg(F.sort_array(F.collect_list("node")))
    )
    assert_rows(components_df.drop("component"), [(pair[:2],) for pair in pairs])
    candidates_df = pairs_df.union(
        literal_rows(
            spark, [("a\0b", "y", 83), ("a\0c", "x", 83)], pairs_df.schema.toDDL()
        )
    )
    assert_rows(optimal_matching(candidates_df, []), pairs)
    assert_rows(greedy_matching(candidates_df), pairs)


def test_distributed_and_single_task_matching_agree_on_large_component(spark):
    rng = random.Random(3)
    pairs = [
        (f"l{a}", f"r{b}", 40 + a + b + rng.randrange(9))
        for a in range(26)
        for b in range(20)
    ]
    pairs_df = literal_rows(
        spark, pairs, "left_key string, right_key string, score int"
    )
    agg_exprs = (
        "sum(score)",
        "count(*)",
        "count(DISTINCT left_key)",
        "count(DISTINCT right_key)",
    )
    optimal_totals = optimal_matching(pairs_df, []).selectExpr(*agg_exprs).collect()
    greedy_matches = greedy_matching(pairs_df).collect()
    with session_setting(spark, settings.TASK_EDGES.key, 200):
        assert_rows(
            optimal_matching(pairs_df, []).selectExpr(*agg_exprs), optimal_totals
        )
        assert_rows(greedy_matching(pairs_df), greedy_matches)


def test_empty_graphs(spark):
    pairs_df = literal_rows(spark, [], "left_key string, right_key string, score int")
    assert connected_components(pairs_df.drop("score")).count() == 0
    assert (
        greedy_matching(pairs_df).count() == optimal_matching(pairs_df, []).count() == 0
    )


@pytest.mark.parametrize(
    "links",
    [
        [(n, n + 1) for n in range(70)] + [(70, 3), (5, 9), (5, 9), (8, 8)],
        [(n, 100) for n in range(12)]
        + [(100, n) for n in range(10, 25)]
        + [(24, 30), (30, 31)],
        [],
    ],
    ids=["long cycle", "hub", "no links"],
)
def test_reachable_returns_minimum_hop_counts(spark, links):
    start_nodes = {"x": {0}, "y": {4, 20}, "z": {999}}
    expected = []
    for source, frontier in start_nodes.items():
        visited, hops = set(), 1
        while frontier:
            expected += [(source, node, hops) for node in frontier]
            visited, hops = visited | frontier, hops + 1
            frontier = {dst for src, dst in links if src in frontier} - visited
    first_hops = [
        (source, node) for source in start_nodes for node in start_nodes[source]
    ]
    result_df = reachable(
        literal_rows(spark, first_hops, "source string, node int"),
        literal_rows(spark, links, "node int, next_node int"),
    )
    assert_rows(result_df, expected)


def test_greedy_matching_agrees_with_sequential_algorithm(spark, any_limits):
    rng = random.Random(1)
    scores = {
        (f"n{rng.randrange(12)}", f"n{rng.randrange(12)}"): float(rng.randrange(3))
        for _ in range(30)
    }
    scores |= {
        (f"{chain}-{n // 2}", f"{chain}-{(n + 1) // 2}"): float(n)
        for chain in range(12)
        for n in range(12)
    }
    pairs = [(*pair, score) for pair, score in scores.items()]
    expected = []
    for left, right, score in sorted(pairs, key=lambda pair: (-pair[2], pair)):
        if all(left != a and right != b for a, b, _ in expected):
            expected.append((left, right, score))
    result_df = greedy_matching(
        literal_rows(spark, pairs, "left_key string, right_key string, score double")
    )
    assert_rows(result_df, expected)


def test_optimal_matching_maximises_total_score(spark, any_limits):
    rng = random.Random(2)
    scores = {
        (scope, str(rng.randrange(7)), str(rng.randrange(7))): rng.choice(
            [1, 70, 71, 85, 100]
        )
        for scope in range(60)
        for _ in range(rng.choice([1, 4, 12]) if scope else 45)
    }

    @cache
    def compute_max_score(scope, left=0, used_keys=frozenset()):
        if left == 7:
            return 0
        available_keys = [
            right
            for right in "0123456"
            if right not in used_keys and (scope, str(left), right) in scores
        ]
        candidate_totals = [
            scores[scope, str(left), right]
            + compute_max_score(scope, left + 1, used_keys | {right})
            for right in available_keys
        ]
        return max([compute_max_score(scope, left + 1, used_keys), *candidate_totals])

    pairs = [(*pair, score) for pair, score in scores.items()]
    pairs_df = literal_rows(
        spark, pairs, "g int, left_key string, right_key string, score int"
    )
    matches = optimal_matching(pairs_df, ["g"]).collect()
    assert all(
        len({(row.g, row[key]) for row in matches}) == len(matches)
        for key in ("left_key", "right_key")
    )
    assert [
        sum(scores[row[:3]] for row in matches if row.g == g) for g in range(60)
    ] == [compute_max_score(g) for g in range(60)]


def make_random_sets(seed):
    """Generate sets that mostly share one member, including duplicates, singletons and sets with unique members."""
    rng = random.Random(seed)
    sets = [
        {"load_ts", *map(str, rng.sample(range(12), rng.randrange(9)))}
        for _ in range(30)
    ]
    near_duplicates = [{"0", "load_ts", f"own{seed}{n}"} for n in range(5)]
    return dict(enumerate(sets + sets[:4] * 2 + near_duplicates + [{f"only{seed}"}]))


def members(spark, sets):
    return literal_rows(
        spark,
        [(set_id, member) for set_id in sets for member in sets[set_id]],
        "id int, member string",
    )


def overlap(a, b):
    return len(a & b) / len(a | b)


def test_similar_sets_returns_all_pairs_meeting_threshold(spark, tiny_limits):
    large_set = {f"wide{n}" for n in range(900)}
    sets = make_random_sets(1) | {
        100: large_set,
        101: large_set - {f"wide{n}" for n in range(200)},
    }
    pairs = [(a, b, overlap(sets[a], sets[b])) for a, b in combinations(sets, 2)]
    assert_rows(
        similar_sets(members(spark, sets), 0.5),
        [pair for pair in pairs if pair[2] >= 0.5],
    )


def test_best_overlap_counts_high_frequency_members(spark, any_limits):
    left_sets = make_random_sets(2)
    right_sets = make_random_sets(3)
    best_pairs = [
        (a, max(right_sets, key=lambda b: overlap(left_sets[a], right_sets[b])))
        for a in left_sets
    ]
    expected = [
        (a, b, len(left_sets[a] & right_sets[b]), overlap(left_sets[a], right_sets[b]))
        for a, b in best_pairs
    ]
    result_df = best_overlap(
        members(spark, left_sets), members(spark, right_sets), 0.25
    )
    assert_rows(result_df, [row for row in expected if row[3] >= 0.25])
