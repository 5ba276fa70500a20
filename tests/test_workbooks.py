from datetime import date, datetime

import pytest

from matchframe.jobs import consolidation
from matchframe.jobs.consolidation import WorkbookSource, run_consolidation
from matchframe.jobs.sheet_export import run_sheet_export
from matchframe.plans import uploads
from matchframe.sources import xlsx
from matchframe.sources.mapping_layouts import MAPPING_COLUMNS, MAPPING_LAYOUTS
from matchframe.sources.tables import read_table
from matchframe.sources.workbooks import read_sheet
from tests.support import (
    assert_rows,
    read_csv_records,
    list_part_files,
    read_skipped_report,
    write_tables,
)
from tests.workbook_builder import (
    build_mapping_workbook,
    build_raw_workbook,
    build_text_workbook,
)


def write_workbook_tables(data_dir, *workbooks, **tables):
    rows = [
        (n, f"team/{n}.xlsx", layout, datetime(2024, 1, 1), content)
        for n, (layout, content) in enumerate(workbooks)
    ]
    return write_tables(data_dir, mapping_workbooks=rows, **tables)


def test_all_cell_types_are_read_as_strings():
    cells = {
        '<c t="s"><v>0</v></c>': "Verified",
        '<c t="s"><v>1</v></c>': " a\r\nb",
        '<c t="inlineStr"><is><t>  </t></is></c>': "  ",
        '<c t="b"><v>0</v></c>': "false",
        "<c><f>1+1</f><v>2.50</v></c>": "2.50",
        '<c t="str"><f>T("x")</f><v>x</v></c>': "x",
        '<c s="1"><v>45362.75</v></c>': "2024-03-11",
        '<c s="2"><v>1</v></c>': "1900-01-01",
        '<c s="3"><v>12</v></c>': "12",
        '<c t="d"><v>2024-03-11T10:00:00</v></c>': "2024-03-11",
        '<c t="e"><v>#N/A</v></c>': None,
        '<c s="1"/>': None,
    }
    strings_xml = "<si><r><t>Ver</t></r><r><t>ified</t></r><rPh><t>hint</t></rPh></si><si><t> a_x000D_\nb</t></si>"
    styles_xml = """
        <numFmts>
            <numFmt numFmtId="164" formatCode="dd/mm/yy"/><numFmt numFmtId="165" formatCode='[Red]0" days"'/>
        </numFmts>
        <cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>"""
    rows_xml = f'<row>{"".join(cells)}</row><row r="5"/><row r="9"><c r="AB9"><v>1</v></c></row>'
    first_row = {number: text for number, text in enumerate(cells.values(), 1) if text}
    assert xlsx.read_rows(
        build_raw_workbook("S", rows_xml, strings_xml, styles_xml), "S", None
    ) == {1: first_row, 9: {28: "1"}}
    date1904_workbook = build_raw_workbook(
        "S", rows_xml, strings_xml, styles_xml, '<workbookPr date1904="1"/>'
    )
    assert xlsx.read_rows(date1904_workbook, "S", {8}) == {1: {8: "1904-01-02"}}


def test_column_ranges():
    assert xlsx.parse_column_ranges("a:B, D,Z:AA") == {1, 2, 4, 26, 27}
    assert all(
        xlsx.column_number(xlsx.column_letters(number)) == number
        for number in range(1, 800)
    )
    for invalid_range in ("", "B:A", "A1:B2"):
        with pytest.raises(ValueError, match="column ranges"):
            xlsx.parse_column_ranges(invalid_range)


def test_read_sheet_aligns_columns_by_header_across_files(spark, tmp_path):
    header_row = {"A": "Name ", "B": "skipped", "C": "No.", "D": "Name "}
    (tmp_path / "a.xlsx").write_bytes(
        build_text_workbook(
            "S", [header_row, {"A": "x", "C": "7", "D": "right"}, {"B": "outside"}]
        )
    )
    (tmp_path / "b.xlsx").write_bytes(
        build_text_workbook("S", [{"A": "No.", "D": "Name "}, {"D": "y"}])
    )
    sheet_df = read_sheet(spark, str(tmp_path), "S", "A,C:D")
    assert sheet_df.columns == ["Name ", "No."]
    assert_rows(sheet_df, [("x", "7"), ("y", None)])
    assert_rows(
        read_sheet(spark, str(tmp_path), "S", "A,C:D", "`No.` int"), [(7,), (None,)]
    )
    with pytest.raises(ValueError, match="a.xlsx has no readable sheet 's'"):
        read_sheet(spark, str(tmp_path), "s")


def test_validation_cell_scan_and_header_repair(spark, tmp_path):
    # The third to fifth uploads are synthetic and intentionally corrupt.
    data_dir = write_workbook_tables(
        tmp_path,
        (1, build_mapping_workbook(1, [{"Domain": "Sales"}, {}] * 9000)),
        (
            2,
            build_mapping_workbook(
                2, [{"Comments": "c"}], EAPTableName="EAP Table", Comments=""
            ),
        ),
        (3, build_mapping_workbook(3, [])[:200]),
        (3, b""),
        (1, build_raw_workbook("Mapping", "<row><c><v>1</v></c></row><row>")),
        (1, build_mapping_workbook(2, [])),
    )
    expected = [
        (0, "ok", [], 9000),
        (1, "missing_headers", ["Comments", "EAP Table "], 1),
    ]
    expected += [(n, "unreadable", None, None) for n in (2, 3, 4)] + [
        (5, "missing_sheet", None, None)
    ]
    validation_df = uploads.workbook_validation(
        spark, data_dir, output_dir=f"{data_dir}/report"
    )
    assert_rows(validation_df, expected)
    assert sorted(
        row["file_path"] for row in read_csv_records(f"{data_dir}/report")
    ) == [f"team/{n}.xlsx" for n in range(1, 6)]

    expected_cells = [
        (0, row, "H", "Domain", "Sales") for row in range(2, 18_002, 2)
    ] + [(1, 2, "A", None, "c")]
    assert_rows(uploads.workbook_cell_scan(spark, data_dir), expected_cells)
    expected_repairs = [
        (1, "EAP Table ", "EAP Table", "D", 100),
        (1, "Comments", None, None, None),
    ]
    assert_rows(uploads.workbook_header_repair(spark, data_dir), expected_repairs)


def test_consolidation_maps_columns_by_header(spark, tmp_path, caplog):
    sources, expected = [], []
    for layout_id, layout in MAPPING_LAYOUTS.items():
        source_dir = tmp_path / f"team {layout_id}"
        record = {name: f" {name}, {layout_id}" for name in layout.headers}
        source_dir.mkdir()
        (source_dir / "status é.xlsx").write_bytes(
            build_mapping_workbook(layout_id, [record, {}, record])
        )
        sources.append(
            WorkbookSource.from_json({"path": str(source_dir), "layout": layout_id})
        )
        expected += [(layout.tag, *map(record.get, MAPPING_COLUMNS))] * 2
    (tmp_path / "team 1" / "empty.xlsx").touch()
    (tmp_path / "team 2" / "edited.xlsx").write_bytes(
        build_mapping_workbook(2, [{"Comments": "lost"}], Domain="domain")
    )

    assert_rows(
        run_consolidation(spark, sources, str(tmp_path / "map.csv"), date(2024, 7, 1)),
        expected,
    )
    snapshot_dir = tmp_path / "map.csvJul-01-2024"
    assert len(list_part_files(snapshot_dir)) == 1
    assert (
        sorted(
            tuple(value or None for value in row.values())
            for row in read_csv_records(snapshot_dir)
        )
        == expected
    )
    skip_reasons = {
        row["file_path"].rpartition("/")[2]: row["reason"]
        for row in read_skipped_report(snapshot_dir)
    }
    assert skip_reasons == {
        "empty.xlsx": "not a valid xlsx file",
        "edited.xlsx": 'row 1 lacks ["Domain"]',
    }
    assert "Skipped 2 workbooks" in caplog.text


def test_reconciliation_resumes_after_failure(spark, tmp_path, monkeypatch):
    def make_row(source_column, target_column=""):
        return {
            "EDWTableName": " T",
            "EDWColumnName": source_column,
            "EAPColumnName": target_column,
        }

    rows = [
        make_row("CUST_ID "),
        make_row("cust_id", "  "),
        make_row("DONE"),
        make_row("done", "x"),
        make_row("ZZZ"),
        make_row(" "),
    ]
    catalog = [
        (3, "d", "later", "CUST_ID"),
        (2, "d", "", "cust_id"),
        (1, "d", "t", "cust_ids"),
    ] * 2
    data_dir = write_workbook_tables(
        tmp_path, (1, build_mapping_workbook(1, rows)), data_catalog=catalog
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(consolidation, "propose_targets", lambda *args: 1 / 0)
        uploads.reconcile_workbooks_job(spark, data_dir, output_dir=f"{data_dir}/out")

    monkeypatch.delattr(consolidation, "decode_sheets")
    proposals_df = uploads.reconcile_workbooks_job(
        spark, data_dir, output_dir=f"{data_dir}/out"
    )
    assert_rows(
        proposals_df,
        [
            ("t", "cust_id", 2, "", "cust_id", 100.0),
            ("t", "zzz", None, None, None, None),
        ],
    )
    assert [
        row["edw_column"] for row in read_csv_records(f"{data_dir}/out/proposals.csv")
    ] == ["cust_id", "zzz"]

    tables = (
        read_table(spark, data_dir, name)
        for name in ("mapping_workbooks", "data_catalog")
    )
    high_threshold_df = consolidation.run_reconciliation(
        *tables, f"{data_dir}/out", threshold=101
    )
    assert_rows(high_threshold_df.select("hive_field"), [(None,), (None,)])


def test_out_of_bounds_cells_skip_only_the_affected_workbook(spark, tmp_path):
    # These row references are synthetic and intentionally invalid.
    invalid_rows = [
        '<row r="3000000000"><c><v>1</v></c></row>',
        '<row r="-1"><c><v>1</v></c></row>',
    ]
    workbooks = [
        build_mapping_workbook(1, [{"EDWTableName": "t", "EDWColumnName": "c"}])
    ]
    workbooks += [build_raw_workbook("Mapping", rows_xml) for rows_xml in invalid_rows]
    data_dir = write_workbook_tables(
        tmp_path, *((1, content) for content in workbooks), data_catalog=[]
    )
    assert_rows(
        uploads.workbook_cell_scan(spark, data_dir).select("workbook_id", "cell_value"),
        [(0, "t"), (0, "c")],
    )
    assert (
        uploads.reconcile_workbooks_job(
            spark, data_dir, output_dir=f"{data_dir}/out"
        ).count()
        == 1
    )
    assert sorted(
        row["workbook_id"] for row in read_skipped_report(f"{data_dir}/out/mapping")
    ) == [1, 2]

    for index, content in enumerate(workbooks):
        (tmp_path / f"{index}.xlsx").write_bytes(content)
    sources = [WorkbookSource(f"{data_dir}/*.xlsx", MAPPING_LAYOUTS[1])]
    assert (
        run_consolidation(spark, sources, f"{data_dir}/map", date(2024, 7, 1)).count()
        == 1
    )
    assert len(read_skipped_report(f"{data_dir}/mapJul-01-2024")) == 2


def test_sheet_export_applies_explicit_or_inferred_schema(spark, tmp_path):
    def render_cell(value):
        if isinstance(value, str):
            return f'<c t="inlineStr"><is><t>{value}</t></is></c>'
        if isinstance(value, date):
            return f'<c s="1"><v>{(value - date(1899, 12, 30)).days}</v></c>'
        return (
            f'<c t="b"><v>{value:d}</v></c>'
            if isinstance(value, bool)
            else f"<c><v>{value}</v></c>"
        )

    def build_workbook(*rows, sheet="S"):
        styles_xml = '<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs>'
        return build_raw_workbook(
            sheet,
            "".join(f"<row>{''.join(map(render_cell, row))}</row>" for row in rows),
            styles_xml=styles_xml,
        )

    due_date = date(2024, 2, 29)
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    first_file_rows = [
        ("No.", "Due", "ok?", "No_", ""),
        (2**63 - 1, due_date, True, 5, "stray"),
        (3.0, "", False),
    ]
    (input_dir / "a.xlsx").write_bytes(build_workbook(*first_file_rows))
    (input_dir / "b.xlsx").write_bytes(
        build_workbook(
            ("ok?", "No.", "due", "Days"), ("true", 2.5, 7, 1), ("", "", due_date, 0.5)
        )
    )
    (input_dir / "c.xlsx").write_bytes(build_workbook(("No.",), (1,), sheet="s"))

    schema = "No_ bigint, Due date, ok_ boolean, absent string"
    params = {
        "path": str(input_dir),
        "sheet": "S",
        "outputFilePath": str(tmp_path / "out"),
    }
    assert_rows(
        run_sheet_export(spark, {**params, "ranges": "A:C,E", "schema": schema}).drop(
            "file_path"
        ),
        [
            (2, 2**63 - 1, due_date, True, None, [(None, "stray")]),
            (3, 3, None, False, None, []),
            (
                2,
                None,
                None,
                None,
                None,
                [("ok?", "true"), ("No.", "2.5"), ("due", "7")],
            ),
            (3, None, None, None, None, [("due", "2024-02-29")]),
        ],
    )
    assert [row["status"] for row in read_skipped_report(tmp_path / "out")] == [
        "missing_sheet"
    ]
    inferred_dtypes = run_sheet_export(spark, params).dtypes[2:-1]
    assert inferred_dtypes == [
        ("No_", "double"),
        ("ok_", "string"),
        ("Due", "date"),
        ("due_2", "string"),
        ("Days", "double"),
    ]
