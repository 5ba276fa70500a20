from matchframe.llm import reports, reports_sql
from matchframe.llm.boilerplate import (
    remove_boilerplate,
    strip_boilerplate,
    find_boilerplate_lines,
)
from tests.llm.support import (
    assert_columns_preserved,
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, assert_rows

PAGES = [
    (4, "Home\n\nown 4\n Home\r\nTwo sites", None, "a"),
    (2, "Home", None, "b"),
    (2, "Home", None, "b"),
    (3, "\tHome\n", None, None),
    (5, "home\nTwo sites\n\n", None, "b"),
    *((n, "Two sites", None, "b") for n in range(10, 20)),
]


def test_removes_lines_by_distinct_site_count(spark, only_native):
    expected = {
        4: ([0, 3], "\nown 4\nTwo sites"),
        2: ([0], ""),
        3: ([0], ""),
        6: (list(range(50_000)), "end"),
    }
    rows = [*PAGES, *make_edge_case_rows(), (6, "Home\n" * 50_000 + "end", None, "a")]
    actual = remove_boilerplate(
        with_conflicting_columns(documents(spark, rows), "clean_text"), min_sites=3
    ).collect()
    assert_columns_preserved(actual)
    assert len(actual) == len(rows)
    assert all(
        (row.removed_lines, row.clean_text) == expected.get(row.doc_id, ([], row.text))
        for row in actual
    )


def test_strip_boilerplate_can_keep_first_occurrence(spark, tiny_limits):
    stripped = strip_boilerplate(
        documents(spark, [*PAGES[:5], (7, None), (8, " ")]),
        min_sites=3,
        keep_first=True,
    )
    expected = [
        (4, "\nown 4\nTwo sites"),
        (2, "Home"),
        (2, "Home"),
        PAGES[4][:2],
        (7, None),
        (8, " "),
    ]
    assert_rows(stripped.select("doc_id", "text"), expected)


def test_site_threshold_is_exact_with_low_precision_sketches(spark):
    lines = spark.range(1, 400).selectExpr(
        "id AS line", "explode(sequence(1000 * id + 1, 1001 * id)) AS site"
    )
    assert_rows(
        find_boilerplate_lines(lines.union(lines), min_sites=100, sketch_bits=6),
        zip(range(100, 400)),
    )


def test_handles_empty_input(spark):
    assert (
        remove_boilerplate(documents(spark, []), keep_first=True)
        .select("clean_text")
        .collect()
        == []
    )


def test_report_matches_reference_sql(spark, sample_dir):
    actual = reports.texts_without_boilerplate(spark, sample_dir)
    assert_matches_sql(actual, reports_sql.TEXTS_WITHOUT_BOILERPLATE_SQL, sample_dir)
