from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matchframe.llm import reports
from matchframe.llm.near_duplicates import (
    find_similar_fingerprints,
    drop_near_duplicates,
    near_duplicate_groups,
    simhash,
)
from matchframe.llm.vantage import VantageTree
from matchframe.runtime import literal_rows
from tests.llm import brute_force
from tests.llm.support import (
    assert_columns_preserved,
    make_clustered_fingerprints,
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows, read_table_rows


@given(
    st.lists(st.none() | st.text("aAÉ𠮷\0 \t\n\x0b\x1c ", max_size=30), min_size=1),
    st.integers(1, 4),
)
@settings(deadline=None)
def test_fingerprints_match_brute_force(texts, shingle_words):
    actual = simhash(pa.array(texts, pa.string()), shingle_words).view(np.uint64)
    assert actual.tolist() == [
        brute_force.simhash(text, shingle_words) for text in texts
    ]


def test_single_shingle_hash_matches_spark_xxhash64(spark):
    assert (
        simhash(pa.array([" A\n É "]), 3)[0]
        == spark.sql("SELECT xxhash64('a É')").first()[0]
    )


@pytest.mark.parametrize(("radius", "shard_size"), [(2, 40), (5, 250_000)])
def test_finds_each_pair_within_radius_exactly_once(spark, radius, shard_size):
    points = make_clustered_fingerprints(radius)
    pairs = ((a, b, brute_force.distance(a, b)) for a, b in combinations(points, 2))
    actual_df = find_similar_fingerprints(
        literal_rows(spark, zip(points), "bits long"), radius, shard_size
    )
    assert_rows(actual_df, [pair for pair in pairs if pair[2] <= radius])


def test_triangle_inequality_prunes_most_leaves():
    points = np.random.default_rng(1).integers(-(2**63), 2**63, 50_000)
    tree = VantageTree(points, 32)
    leaf_sizes = [len(members) for _, members in tree.regions(points, 0)]
    assert sum(leaf_sizes) == len(points) and max(leaf_sizes) <= 32
    assert sum(len(queries) for _, queries in tree.regions(points, 2)) < 0.03 * len(
        points
    ) * len(leaf_sizes)


def test_grouping_handles_transitive_matches_and_skewed_duplicates(spark, tiny_limits):
    words = prose("drift", 2300).split()
    rows = [(300 - n, " ".join(words[2 * n : 2 * n + 2000])) for n in range(40)]
    rows += [
        (1000 + n, "one and the same text") for n in range(900)
    ] + make_edge_case_rows()[:-1]
    fingerprints = {doc_id: brute_force.simhash(text) for doc_id, text, *_ in rows}
    component_ids = brute_force.find_min_component_ids(fingerprints, 2)
    assert any(
        brute_force.distance(fingerprints[doc_id], fingerprints[min_id]) > 2
        for doc_id, min_id in component_ids.items()
    )
    actual_df = near_duplicate_groups(documents(spark, rows)).drop("fingerprint")
    assert_rows(actual_df, [(row[0], component_ids[row[0]]) for row in rows])


def test_deduplication_keeps_one_row_per_group(spark):
    rows = (
        make_edge_case_rows()
        + [(7, "a repeated row")] * 2
        + [(None, prose("twin")), (8, prose("long", 30_000) + " more")]
    )
    deduplicated = drop_near_duplicates(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    assert_columns_preserved(deduplicated)
    assert sorted(row.doc_id or 0 for row in deduplicated) == [
        0,
        7,
        8,
        9000,
        9003,
        9004,
        9005,
        9007,
        9008,
        9020,
    ]


def test_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_report_matches_brute_force(spark, sample_dir):
    fingerprints = {
        row["doc_id"]: brute_force.simhash(row["text"])
        for row in read_table_rows(sample_dir, "documents")
    }
    component_ids = brute_force.find_min_component_ids(fingerprints, 2)
    expected = [
        (doc_id, f"{bits:016x}", component_ids[doc_id])
        for doc_id, bits in fingerprints.items()
    ]
    assert_rows(reports.near_duplicates(spark, sample_dir), expected)
