import random

from matchframe.llm import reports
from matchframe.llm.decontamination import drop_contaminated, find_contamination
from matchframe.runtime import literal_rows
from tests.llm import brute_force
from tests.llm.support import (
    assert_columns_preserved,
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows, read_table_rows


def benchmark(spark, items):
    return literal_rows(spark, items, "item_id long, text string")


def test_find_contamination_matches_brute_force(spark, any_limits, only_native):
    rng = random.Random(1)
    tokens = prose("quiz", 30).split()
    items = [
        (10, " ".join(tokens)),
        (9, ", ".join(tokens[5:18]).upper()),
        (9, "Two Words"),
        (3, "É"),
        (4, "ha " * 12),
    ]
    items += [
        (5, None),
        (6, "?!"),
        (None, "has no id"),
        (7, "never seen in any text"),
        (8, "a b a b c"),
        (3, "É"),
    ]
    fragments = [
        *"abcéÉ",
        "TWO-words",
        "has_no_id",
        *(" ".join(tokens[i : i + n]) for i in (0, 6) for n in (9, 10, 24)),
    ]
    rows = make_edge_case_rows() + [
        (n, " ".join(rng.choices(fragments, k=rng.randrange(12)))) for n in range(150)
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, (None, "a b a b a b c"), (None, "a b a b a b c")]),
        "n_hit",
    )
    actual = find_contamination(docs, benchmark(spark, items)).collect()
    checker = brute_force.build_contamination_checker(items)
    assert_columns_preserved(actual)
    assert len(actual) == len(rows) + 2
    for row in actual:
        hit_positions = [i for start, end in row.hit_spans for i in range(start, end)]
        assert (row.n_words, hit_positions, row.item_ids) == checker(row.text)
        assert (row.n_hit, row.contaminated) == (
            len(hit_positions),
            bool(hit_positions),
        )


def test_partial_containment_detects_near_matches(spark):
    texts = ["x a b c d E f g h i j", "a b c d X f g h i j", "a b c X e f X h i j"]
    texts += ["X b c d e f g h i X", "b c d e f g h i j"]
    docs = documents(spark, enumerate(texts))
    items = benchmark(spark, [(1, "a b c d e f g h i j")])
    assert_rows(
        drop_contaminated(docs, items, min_containment=5 / 8).select("doc_id"),
        [(2,), (4,)],
    )


def test_handles_empty_inputs(spark):
    assert (
        find_contamination(
            documents(spark, []), benchmark(spark, [(1, "a b c")])
        ).collect()
        == []
    )
    assert (
        drop_contaminated(
            documents(spark, [(1, "a b c"), (2, None)]), benchmark(spark, [])
        ).count()
        == 2
    )


def test_report_matches_brute_force(spark, sample_dir):
    checker = brute_force.build_contamination_checker(
        item.values() for item in read_table_rows(sample_dir, "benchmark")
    )
    expected = []
    for row in read_table_rows(sample_dir, "documents"):
        n_words, hit_positions, item_ids = checker(row["text"])
        expected.append(
            (
                row["doc_id"],
                n_words,
                len(hit_positions),
                len(item_ids),
                brute_force.sha256(",".join(item_ids)),
                bool(hit_positions),
            )
        )
    assert_rows(reports.benchmark_contamination(spark, sample_dir), expected)
