"""Build small xlsx files for the tests."""

import io
import zipfile
from xml.sax.saxutils import escape, quoteattr

from matchframe.sources.mapping_layouts import MAPPING_LAYOUTS
from matchframe.sources.xlsx import column_letters, parse_column_ranges

SPREADSHEET_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
PACKAGE_RELS_XMLNS = (
    'xmlns="http://schemas.openxmlformats.org/package/2006/relationships"'
)
DOCUMENT_RELS_URI = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def _links(*relationships):
    entries = (
        f'<Relationship Id="r{n}" Type="{DOCUMENT_RELS_URI}/{rel_type}" Target="{target}"/>'
        for n, (rel_type, target) in enumerate(relationships)
    )
    return f"<Relationships {PACKAGE_RELS_XMLNS}>{''.join(entries)}</Relationships>"


def build_raw_workbook(
    sheet_name, rows_xml, strings_xml="", styles_xml="", settings_xml=""
):
    """Build a workbook whose second sheet has the given name and XML rows."""
    sheets_xml = f'<sheets><sheet name="Read me" r:id="r1"/><sheet name={quoteattr(sheet_name)} r:id="r0"/></sheets>'
    parts = {
        "_rels/.rels": _links(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook {SPREADSHEET_XMLNS} xmlns:r="{DOCUMENT_RELS_URI}">{settings_xml}{sheets_xml}</workbook>',
        "xl/_rels/workbook.xml.rels": _links(
            ("worksheet", "/xl/data.xml"),
            ("worksheet", "notes.xml"),
            ("sharedStrings", "sst.xml"),
            ("styles", "styles.xml"),
        ),
        "xl/data.xml": f"<worksheet {SPREADSHEET_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>",
        "xl/notes.xml": f"<worksheet {SPREADSHEET_XMLNS}><sheetData/></worksheet>",
        "xl/sst.xml": f"<sst {SPREADSHEET_XMLNS}>{strings_xml}</sst>",
        "xl/styles.xml": f"<styleSheet {SPREADSHEET_XMLNS}>{styles_xml}</styleSheet>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def build_text_workbook(sheet_name, rows):
    """Build a workbook from rows that map column letters to string values."""

    def render_cells(row_number, row):
        for letters, text in row.items():
            yield f'<c r="{letters}{row_number}" t="inlineStr"><is><t>{escape(text)}</t></is></c>'

    row_elements = (
        f'<row r="{row_number}">{"".join(render_cells(row_number, row))}</row>'
        for row_number, row in enumerate(rows, 1)
    )
    return build_raw_workbook(sheet_name, "".join(row_elements))


def build_mapping_workbook(layout_id, records, **header_overrides):
    """Build a workbook for a built-in layout with headers in reverse order. Records map output columns to strings."""
    layout = MAPPING_LAYOUTS[layout_id]
    letters_by_column = dict(
        zip(
            reversed(layout.headers),
            map(column_letters, sorted(parse_column_ranges(layout.ranges))),
        )
    )
    rows = [{**layout.headers, **header_overrides}, *records]
    return build_text_workbook(
        layout.sheet,
        [
            {
                letters: row[name]
                for name, letters in letters_by_column.items()
                if name in row
            }
            for row in rows
        ],
    )
