"""Compare reports that are hard to express in SQL with Python reference implementations on the sample tables."""

import html
import io
import re
import zipfile
from collections import defaultdict
from datetime import date, timedelta
from functools import cache

from matchframe.plans import crosswalk, table_pairs, uploads, worklist
from matchframe.sources.mapping_layouts import MAPPING_LAYOUTS
from tests import brute_force
from tests.support import assert_rows, read_table_rows


def distinct_names(data_dir, table, column):
    return {row[column] for row in read_table_rows(data_dir, table)} - {None}


def test_best_match_partial_returns_best_match_per_catalog_entry(spark, sample_root):
    data_dir = str(sample_root / "sf0.001")
    unmatched_rows = sorted(
        read_table_rows(data_dir, "unmatched_columns"), key=lambda row: row["row_no"]
    )
    actual = worklist.best_match_partial(spark, data_dir).collect()
    assert len(actual) == len(read_table_rows(data_dir, "data_catalog"))
    for _, field, score, match in actual[::30]:
        assert (match, score) == brute_force.best(
            field, [row["column_name"] for row in unmatched_rows], "partial"
        )


def test_approx_fuzzy_join_and_one_to_one_assignment_match_reference(
    spark, sample_root
):
    data_dir = str(sample_root / "sf0.001")
    legacy = distinct_names(data_dir, "schema_extract", "col_name")
    platform = distinct_names(data_dir, "data_catalog", "hive_field")
    pairs = [
        (a, b, brute_force.edit_score(a, b))
        for a in legacy
        for b in platform
        if brute_force.meets_threshold(a, b, 80)
    ]
    assert_rows(crosswalk.approx_fuzzy_join(spark, data_dir).drop("distance"), pairs)

    assignments = []
    for a, b, score in sorted(pairs, key=lambda pair: (-pair[2], pair)):
        if all(a != x and b != y for x, y, _ in assignments):
            assignments.append((a, b, score))
    assert_rows(crosswalk.one_to_one_assignment(spark, data_dir), assignments)


def max_assignment_score(scores):
    """Return the maximum total score of a one-to-one assignment, searching each connected component exhaustively."""

    @cache
    def solve(pairs):
        if not pairs:
            return 0
        (a, b), rest = pairs[0], pairs[1:]
        return max(
            solve(rest),
            scores[a, b]
            + solve(tuple(pair for pair in rest if pair[0] != a and pair[1] != b)),
        )

    components = set(
        map(
            frozenset,
            brute_force.find_connected_components(
                ((0, a), (1, b)) for a, b in scores
            ).values(),
        )
    )
    return sum(
        solve(tuple(sorted(pair for pair in scores if (0, pair[0]) in component)))
        for component in components
    )


def test_optimal_column_assignment_maximizes_total_score(spark, sample_root):
    data_dir = str(sample_root / "sf0.001")
    normalize = brute_force.fold
    legacy = defaultdict(set)
    platform = defaultdict(set)
    for row in read_table_rows(data_dir, "schema_extract"):
        legacy[normalize(row["table_name"])].add(row["col_name"])
    for row in read_table_rows(data_dir, "data_catalog"):
        platform[normalize(row["hive_table"])].add(row["hive_field"])
    mapped_tables = {
        (normalize(row["edw_table_name"]), normalize(row["eap_table_name"]))
        for row in read_table_rows(data_dir, "mapping_history")
    }

    candidates = {}
    for source, target in filter(all, mapped_tables):
        scores = {
            (a, b): brute_force.score(a, b) or 0
            for a in legacy[source]
            for b in platform[target]
        }
        candidates[source, target] = {
            pair: score for pair, score in scores.items() if score >= 70
        }
    actual = table_pairs.optimal_column_assignment(spark, data_dir).collect()
    assert sorted(row[:3] for row in actual) == sorted(
        (*tables, max_assignment_score(c)) for tables, c in candidates.items() if c
    )
    for source, target, total, matches in actual:
        assert matches == sorted(matches) and total == sum(
            candidates[source, target][match[:2]] for match in matches
        )


def parse_cells_with_regex(content, layout):
    """Yield workbook cells without using the library's decoder. Relies on the sample workbooks' uniform XML."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        parts = {name: archive.read(name).decode() for name in archive.namelist()}
    if not (
        rel_match := re.search(
            f'name="{layout.sheet}"[^>]* r:id="(.*?)"', parts["xl/workbook.xml"]
        )
    ):
        return

    def extract_text(xml):
        return html.unescape(re.sub("<f>.*?</f>|<[^>]*>", "", xml))

    sheet_path = re.search(
        f'Id="{rel_match[1]}"[^>]* Target="(.*?)"', parts["xl/_rels/workbook.xml.rels"]
    )[1]
    shared_strings = [
        extract_text(entry)
        for entry in re.findall(
            "(?s)<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", "")
        )
    ]
    col_ranges = layout.ranges.replace(":", "-").replace(",", "")
    for col, row, attrs, body in re.findall(
        rf'(?s)<c r="([{col_ranges}])(\d+)"([^>/]*)>(.*?)</c>',
        parts[f"xl/{sheet_path}"],
    ):
        parsers = {
            ' t="s"': lambda value: shared_strings[int(value)],
            ' t="b"': lambda value: ["false", "true"][int(value)],
            ' t="e"': lambda value: "",
            ' s="1"': lambda value: str(date(1899, 12, 30) + timedelta(int(value))),
        }
        if value := parsers.get(attrs, str)(extract_text(body)):
            yield (int(row), col), value


def test_workbook_cell_scan_reads_all_sample_cells(spark, sample_root):
    data_dir = str(sample_root / "sf0.1")
    expected = []
    for upload in read_table_rows(data_dir, "mapping_workbooks"):
        cells = dict(
            parse_cells_with_regex(upload["content"], MAPPING_LAYOUTS[upload["layout"]])
        )
        data_cells = (
            (row, col, value) for (row, col), value in cells.items() if row > 1
        )
        expected += [
            (upload["workbook_id"], row, col, cells.get((1, col)), value)
            for row, col, value in data_cells
        ]
    assert_rows(uploads.workbook_cell_scan(spark, data_dir), expected)
