import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from matchframe.llm import reports
from matchframe.llm.mixing import (
    MomentConstraint,
    cyclic_weights,
    mix_sources,
    explode_copies,
)
from tests.llm import brute_force
from tests.llm.support import (
    assert_columns_preserved,
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows, read_table_rows


def make_corpus():
    rng = random.Random(1)
    sources = (
        ["hot"] * 1500
        + ["mid"] * 500
        + [None] * 400
        + ["small"] * 170
        + ["tiny"] * 5
        + ["unwanted"] * 20
    )
    return [
        (n, "w " * int(rng.lognormvariate(3, 1)), rng.choice("eeef"), name)
        for n, name in enumerate(sources)
    ]


def total(rows, value_fn, key=lambda row: row.source):
    sums = Counter()
    for row in rows:
        sums[key(row)] += value_fn(row)
    return sums


def taken(row):
    return row.size * row.copies


def test_mix_meets_capped_targets_and_is_deterministic(spark, tiny_limits):
    weights = {"hot": 1, "mid": 2, None: 1, "small": 3, "tiny": 9, "absent": 5}
    docs = documents(spark, make_corpus())
    mixed = mix_sources(docs, weights).collect()
    sizes = total(mixed, lambda row: len(brute_force.words(row.text)))
    targets = brute_force.compute_source_targets(
        sizes, Counter(weights), sum(sizes.values())
    )
    assert [targets[name] / sizes[name] for name in ("small", "tiny", "unwanted")] == [
        3,
        3,
        0,
    ]
    assert {row.source: row.target for row in mixed} == pytest.approx(targets)
    assert dict(total(mixed, taken)) == pytest.approx(targets, abs=5)
    assert all(
        math.floor(row.rate) <= row.copies <= min(math.ceil(row.rate), 3)
        for row in mixed
    )
    rerun_df = mix_sources(docs.repartition(3), weights).select("doc_id", "copies")
    assert_rows(rerun_df, [(row.doc_id, row.copies) for row in mixed])


def test_moment_constraint_scales_rates_by_same_factor_across_sources(spark):
    weights = {"hot": 3, "mid": 1, None: 1}
    lang_constraint = MomentConstraint(F.col("lang") == "f", 0.5)
    mixed = mix_sources(
        documents(spark, make_corpus()), weights, budget=0.8, moments=[lang_constraint]
    ).collect()
    words_by_lang = total(mixed, taken, key=lambda row: row.lang)
    assert words_by_lang["f"] == pytest.approx(words_by_lang["e"], rel=0.01)
    assert words_by_lang.total() == pytest.approx(
        0.8 * sum(row.size for row in mixed), abs=10
    )
    rates = {(row.source, row.lang): row.rate for row in mixed if row.size}
    factors = [rates[source, "f"] / rates[source, "e"] for source in weights]
    assert factors[0] > 2 and factors == pytest.approx([factors[0]] * 3)


def test_source_targets_take_precedence_over_infeasible_moment_constraint(spark):
    rows = [(n, "w " * (1 + n % 7), "ef"[n % 10 == 0], "ab"[n % 2]) for n in range(400)]
    mixed = mix_sources(
        documents(spark, rows),
        {"a": 1, "b": 1},
        moments=[MomentConstraint(F.col("lang") == "f", 0.9)],
    ).collect()
    assert dict(total(mixed, taken)) == pytest.approx(
        {row.source: row.target for row in mixed}, abs=4
    )
    assert {row.copies for row in mixed if row.lang == "f"} == {3}


def test_edge_case_rows_and_conflicting_columns(spark):
    docs = with_conflicting_columns(
        documents(spark, [*make_edge_case_rows(), (1, None, None, "wordless")]),
        "size",
        "copies",
    )
    mixed_df = mix_sources(docs, {"odd": 1, None: 1, "wordless": 1}, keep_lengths=True)
    actual = mixed_df.collect()
    assert_columns_preserved(actual)
    assert len(actual) == len(make_edge_case_rows()) + 1 and not any(
        row.copies for row in actual if not row.size
    )
    exploded_df = (
        explode_copies(mixed_df).filter("source IS NULL").select("doc_id", "copy")
    )
    assert_rows(
        exploded_df,
        [(doc_id, copy) for doc_id in (9020, 9021, 9021) for copy in (1, 2, 3)],
    )


def test_cyclic_weights_order_sources_by_code_point_with_nulls_last(spark):
    docs = documents(
        spark, [(1, "", "", source) for source in (None, "b", "𠮷", "￮", "B", "", "b")]
    )
    assert_rows(
        cyclic_weights(docs, (1, 2, 3)),
        zip(("", "B", "b", "￮", "𠮷", None), (1, 2, 3) * 2),
    )


def test_empty_input(spark):
    docs = documents(spark, [])
    assert (
        mix_sources(docs, cyclic_weights(docs, (1, 2)), keep_lengths=True).collect()
        == []
    )


def test_report_meets_targets_within_tolerance(spark, sample_dir):
    source_by_id = {
        row["doc_id"]: row["source"] for row in read_table_rows(sample_dir, "documents")
    }
    actual = reports.source_mix(spark, sample_dir).collect()
    sizes, sampled_sizes = (
        total(actual, lambda row: row[column], lambda row: source_by_id[row.doc_id])
        for column in ("size", "taken")
    )
    weights = {name: 1 + i % 3 for i, name in enumerate(sorted(sizes))}
    assert dict(sampled_sizes) == pytest.approx(
        brute_force.compute_source_targets(sizes, weights, sizes.total()), rel=0.01
    )
    assert len(actual) == len(source_by_id) and all(
        row.taken <= 3 * row.size for row in actual
    )
