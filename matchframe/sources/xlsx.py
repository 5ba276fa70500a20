"""Decodes one sheet of one ``.xlsx`` file to text. It runs inside tasks and needs no spreadsheet library."""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, timedelta
from xml.etree import ElementTree

Rows = dict[int, dict[int, str]]

# The size of a sheet in Office Open XML.
MAX_ROWS, MAX_COLUMNS = 1_048_576, 16_384

# What a truncated, encrypted, foreign or inconsistent file can raise.
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)
_STREAMING_THRESHOLD_BYTES = 1 << 19
# Where nearly all writers put these parts, including those that forget to link them.
_DEFAULT_PART_PATHS = {
    "officeDocument": "xl/workbook.xml",
    "sharedStrings": "xl/sharedStrings.xml",
    "styles": "xl/styles.xml",
}
# The built-in number formats of Office Open XML that show a date.
_DATE_FORMAT_IDS = {*range(14, 18), 22, *range(27, 32), 36, *range(50, 55), 57, 58}


class UnreadableWorkbook(Exception):
    """The content is no valid xlsx file."""


class MissingSheet(Exception):
    """The workbook has no sheet of the wanted name."""


class NumberCell(str):
    """The text of a cell that holds a number."""

    kind = "n"


class DateCell(str):
    """The text of a cell that holds a date."""

    kind = "d"


class BooleanCell(str):
    """The text of a cell that holds a boolean."""

    kind = "b"


def column_number(letters: str) -> int:
    """A is 1, Z is 26, AA is 27."""
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def column_letters(number: int) -> str:
    """The inverse of :func:`column_number`."""
    leading, last = divmod(number - 1, 26)
    return (column_letters(leading) if leading > 0 else "") + chr(ord("A") + last)


def parse_column_ranges(ranges: str | None) -> set[int] | None:
    """The column numbers in inclusive ranges such as ``A:H,J,S:V``; ``None`` stands for all columns."""
    if ranges is None:
        return None
    chosen: set[int] = set()
    for part in ranges.upper().replace(" ", "").split(","):
        ends = [column_number(letters) for letters in part.split(":")]
        if not re.fullmatch("[A-Z]{1,3}(:[A-Z]{1,3})?", part) or ends[0] > ends[-1]:
            raise ValueError(
                f"{ranges!r} is not a list of column ranges such as 'A:H,J,S:V'"
            )
        chosen.update(range(ends[0], ends[-1] + 1))
    return chosen


def read_rows(content: bytes, sheet: str, columns: set[int] | None) -> Rows:
    """The texts of a sheet by row and column number, without empty cells, error cells and empty rows.

    Booleans read ``true`` or ``false``, dates ``yyyy-MM-dd``, other numbers as stored, and formulas as their
    saved result. The format limits a sheet to about a million rows, which bounds the memory needed.
    """
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            usual = {
                kind: path
                for kind, path in _DEFAULT_PART_PATHS.items()
                if path in archive.namelist()
            }
            book_part = (
                usual.get("officeDocument")
                or _read_relationships(archive, "")["officeDocument"]
            )
            book = ElementTree.fromstring(archive.read(book_part))
            parts = usual | _read_relationships(archive, book_part)
            sheets = {
                entry.get("name"): entry
                for entry in book.iterfind("{*}sheets/{*}sheet")
            }
            if sheet not in sheets:
                raise MissingSheet(sheet)
            link = {_local_name(name): value for name, value in sheets[sheet].items()}[
                "id"
            ]
            return _parse_sheet_rows(
                _row_elements(archive, parts[link]),
                _WorkbookLookups.of(archive, book, parts),
                columns,
            )
    except _CORRUPT_FILE_ERRORS as error:
        raise UnreadableWorkbook(repr(error)) from error


@dataclass(frozen=True)
class _WorkbookLookups:
    """What a workbook's cells point to."""

    strings: list[str]
    date_styles: set[str]
    from_1904: bool

    @classmethod
    def of(
        cls, archive: zipfile.ZipFile, book: ElementTree.Element, parts: dict[str, str]
    ) -> _WorkbookLookups:
        def entries(part: str, path: str) -> list[ElementTree.Element]:
            return (
                ElementTree.fromstring(archive.read(parts[part])).findall(path)
                if part in parts
                else []
            )

        is_date = dict.fromkeys(map(str, _DATE_FORMAT_IDS), True)
        for custom in entries("styles", "{*}numFmts/{*}numFmt"):
            code = re.sub(r'"[^"]*"|\[[^]]*]|\\.', "", custom.get("formatCode", ""))
            is_date[custom.get("numFmtId")] = bool(
                re.search("[dy]|mmm", code, re.IGNORECASE)
            )
        styles = enumerate(entries("styles", "{*}cellXfs/{*}xf"))
        return cls(
            strings=[
                _parse_rich_text(entry) for entry in entries("sharedStrings", "{*}si")
            ],
            date_styles={
                str(number)
                for number, style in styles
                if is_date.get(style.get("numFmtId"))
            },
            from_1904=any(
                entry.get("date1904") in ("1", "true")
                for entry in book.iterfind("{*}workbookPr")
            ),
        )

    def text(self, cell: ElementTree.Element, namespace: str) -> str | None:
        kind = cell.get("t", "n")
        stored = cell.findtext(namespace + "v")
        if kind == "inlineStr":
            return "".join(map(_parse_rich_text, cell.findall(namespace + "is")))
        if not stored or kind == "e":
            return None
        if kind == "s":
            return self.strings[int(stored)]
        if kind == "b":
            return BooleanCell("true" if stored in ("1", "true") else "false")
        if kind == "n":
            return (
                self._day(stored)
                if cell.get("s", "0") in self.date_styles
                else NumberCell(stored)
            )
        return DateCell(stored.partition("T")[0]) if kind == "d" else stored

    def _day(self, serial: str) -> str:
        # The 1900 calendar counts a February 29 that never was, as day 60.
        day_zero = (
            date(1904, 1, 1)
            if self.from_1904
            else date(1899, 12, 31 if float(serial) < 60 else 30)
        )
        try:
            return DateCell((day_zero + timedelta(days=float(serial))).isoformat())
        except OverflowError:
            return serial


def _row_elements(archive: zipfile.ZipFile, part: str) -> Iterable[ElementTree.Element]:
    """A short sheet is parsed in one go, which is quicker; a long one is streamed."""
    if archive.getinfo(part).file_size < _STREAMING_THRESHOLD_BYTES:
        return ElementTree.fromstring(archive.read(part)).iterfind("{*}sheetData/*")
    return (
        element
        for _, element in ElementTree.iterparse(archive.open(part))
        if element.tag.endswith("}row")
    )


def _parse_sheet_rows(
    elements: Iterable[ElementTree.Element],
    lookups: _WorkbookLookups,
    columns: set[int] | None,
) -> Rows:
    rows: Rows = {}
    row_number = 0
    for element in elements:
        namespace = element.tag.removesuffix("row")
        row_number = int(element.get("r", row_number + 1))
        number = 0
        for cell in element.findall(namespace + "c"):
            number = column_number(cell.get("r", "").rstrip("0123456789")) or number + 1
            if (columns is None or number in columns) and (
                text := lookups.text(cell, namespace)
            ):
                rows.setdefault(row_number, {})[number] = text
        element.clear()
    if any(
        not (0 < row <= MAX_ROWS and 0 < min(cells) and max(cells) <= MAX_COLUMNS)
        for row, cells in rows.items()
    ):
        raise UnreadableWorkbook("a cell lies outside the sheet")
    return rows


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """The archive paths that ``part`` links to, each under the link's id and under its kind."""
    folder, name = posixpath.split(part)
    found = {}
    for link in ElementTree.fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    ):
        path = posixpath.normpath(posixpath.join(folder, link.attrib["Target"])).lstrip(
            "/"
        )
        found[link.attrib["Id"]] = found[posixpath.basename(link.attrib["Type"])] = path
    return found


def _parse_rich_text(string: ElementTree.Element) -> str:
    """A plain or rich string without its phonetic hints; ``_x000D_`` stands for a control character."""
    tag = string.tag[:-2] + "t"
    text = "".join(
        [
            run.text or ""
            for child in string
            if not child.tag.endswith("}rPh")
            for run in child.iter(tag)
        ]
    )
    return (
        re.sub("_x(00[0-9A-Fa-f]{2})_", lambda code: chr(int(code[1], 16)), text)
        if "_x00" in text
        else text
    )


def _local_name(name: str) -> str:
    return name.rpartition("}")[2]
