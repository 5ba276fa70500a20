"""Read Excel sheets as DataFrames. Workbooks are decoded in parallel, and an invalid one does not affect the others.

The decoder only converts bytes to rows of strings. Header lookup, validation and reshaping use native
column expressions, so workbooks with different layouts are processed in a single pass.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType

from matchframe.operators.shape import conform_to_schema
from matchframe.runtime import checkpoint
from matchframe.sources import xlsx
from matchframe.sources.files import input_files

OK = "ok"
UNREADABLE = "unreadable"
MISSING_SHEET = "missing_sheet"
MISSING_HEADERS = "missing_headers"

_SHEET_SCHEMA = (
    "status string, data_rows bigint, letters array<string>, headers array<string>"
)
_ROW_SCHEMA = "sheet_row int, cells array<string>, kinds string"
_ROWS_PER_BATCH = 8192
_SCAN_PARTS_PER_TASK = 8


@dataclass(frozen=True)
class Layout:
    """A team's workbook layout: the sheet name, column ranges such as ``A:H,J:O``, and expected headers.

    ``headers`` maps output columns to the exact header text in row 1. ``tag`` labels the rows read with this layout.
    """

    sheet: str
    ranges: str | None = None
    headers: Mapping[str, str] = field(default_factory=dict)
    tag: str | None = None

    def __post_init__(self) -> None:
        xlsx.parse_column_ranges(self.ranges)


def read_workbook_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``file_path`` (a URI) and ``content`` of every file under a path or glob, including empty files."""
    files = spark.read.format("binaryFile").load(path)
    uri = F.regexp_replace("file_path", "^file:/+", "file:/").alias("file_path")
    non_empty_files = files.select("_metadata.file_path", "content").select(
        uri, "content"
    )
    # Spark lists empty files but returns no rows for them; they must be reported like any other invalid upload.
    listed_files = input_files(files).select(uri)
    empty_files = listed_files.join(
        non_empty_files.select("file_path").hint("merge"), "file_path", "left_anti"
    )
    # Spark packs the largest files into the same tasks, causing skew. Repartitioning costs far less than decoding.
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        files.rdd.getNumPartitions() // _SCAN_PARTS_PER_TASK,
    )
    return non_empty_files.union(
        empty_files.withColumn("content", F.lit(b""))
    ).repartition(num_partitions, "file_path")


def decode_sheets(
    workbooks: DataFrame,
    layouts: Mapping[int, Layout],
    *,
    headers_only: bool = False,
    with_kinds: bool = False,
) -> DataFrame:
    """Decode each workbook's ``content`` according to its ``layout``, returning one row per non-empty sheet row.

    Other input columns are passed through. ``letters``, ``headers`` and ``cells`` are parallel arrays
    over the sheet's used columns. Row 1 is always emitted, so it can be used to read each workbook's ``status``,
    ``data_rows`` count and ``missing`` headers exactly once. An unknown layout is treated as a missing sheet.
    ``with_kinds`` adds ``kinds``, a one-letter code per cell that distinguishes numbers, dates and booleans from text.
    """
    sheet_specs = {
        layout_id: (layout.sheet, xlsx.parse_column_ranges(layout.ranges))
        for layout_id, layout in layouts.items()
    }

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passthrough = batch.drop_columns("content")
            buffer = _SheetBuffer(with_kinds)
            for content, layout_id in zip(
                batch["content"], batch["layout"].to_pylist()
            ):
                buffer.add(
                    content.as_py() or b"",
                    *sheet_specs.get(layout_id, ("", None)),
                    headers_only,
                )
                if len(buffer.rows) >= _ROWS_PER_BATCH:
                    yield from buffer.batches(passthrough)
                    passthrough = passthrough.slice(len(buffer.sheets))
                    buffer = _SheetBuffer(with_kinds)
            yield from buffer.batches(passthrough)

    decoded_schema = DataType.fromDDL(f"{_SHEET_SCHEMA}, {_ROW_SCHEMA}")
    rows = workbooks.mapInArrow(
        decode, StructType([*workbooks.drop("content").schema, *decoded_schema])
    )
    rows = rows if with_kinds else rows.drop("kinds")
    checked_rows = rows.withColumn(
        "missing", F.array_except(expected_headers(layouts), "headers")
    )
    return checked_rows.withColumn(
        "status",
        F.when(F.size("missing") > 0, MISSING_HEADERS).otherwise(F.col("status")),
    )


class _SheetBuffer:
    """Buffers decoded workbooks until there are enough rows for an Arrow batch."""

    def __init__(self, with_kinds: bool) -> None:
        self.with_kinds = with_kinds
        self.sheets: list[tuple] = []
        self.rows: list[tuple] = []

    def add(
        self, content: bytes, sheet: str, columns: set[int] | None, headers_only: bool
    ) -> None:
        sheet_index = len(self.sheets)
        self.rows.append((sheet_index, 1, None))
        try:
            rows = xlsx.read_rows(content, sheet, columns)
        except (xlsx.UnreadableWorkbook, xlsx.MissingSheet) as error:
            status = (
                MISSING_SHEET if isinstance(error, xlsx.MissingSheet) else UNREADABLE
            )
            self.sheets.append((status, None, None, None))
            return
        used_columns = sorted(set().union(*rows.values()))
        headers = rows.pop(1, {})
        self.sheets.append(
            (
                OK,
                len(rows),
                list(map(xlsx.column_letters, used_columns)),
                list(map(headers.get, used_columns)),
            )
        )
        if not headers_only:
            self.rows += [
                (sheet_index, row_number, list(map(cells.get, used_columns)))
                for row_number, cells in rows.items()
            ]

    def batches(self, passthrough: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        string_list_type = pa.list_(pa.string())
        sheet_arrays = list(
            map(
                pa.array,
                zip(*self.sheets),
                (pa.string(), pa.int64(), string_list_type, string_list_type),
            )
        )
        names = [
            *passthrough.schema.names,
            "status",
            "data_rows",
            "letters",
            "headers",
            "sheet_row",
            "cells",
            "kinds",
        ]
        for start in range(0, len(self.rows), _ROWS_PER_BATCH):
            sheet_indices, row_numbers, cells = zip(
                *self.rows[start : start + _ROWS_PER_BATCH]
            )
            repeated_arrays = [
                values.take(np.array(sheet_indices))
                for values in (*passthrough.columns, *sheet_arrays)
            ]
            cell_types = (
                pa.array(map(_encode_cell_types, cells))
                if self.with_kinds
                else pa.nulls(len(cells), pa.string())
            )
            yield pa.record_batch(
                [
                    *repeated_arrays,
                    pa.array(row_numbers, pa.int32()),
                    pa.array(cells, string_list_type),
                    cell_types,
                ],
                names,
            )


def _encode_cell_types(cells: list[str | None] | None) -> str:
    return "".join(getattr(cell, "kind", " ") for cell in cells or ())


def _lookup_by_layout(
    layouts: Mapping[int, Layout], get_values: Callable[[Layout], list[str | None]]
) -> Column:
    """Look up the string array for each row's layout in a literal map."""
    lookup_json = json.dumps(
        {layout_id: get_values(layout) for layout_id, layout in layouts.items()}
    )
    return F.from_json(F.lit(lookup_json), "map<string, array<string>>")[
        F.col("layout").cast("string")
    ]


def expected_headers(layouts: Mapping[int, Layout]) -> Column:
    """Return the headers required by each row's layout, in code-point order."""
    return _lookup_by_layout(
        layouts, lambda layout: sorted(set(layout.headers.values()))
    )


def cell_by_header(header: str | Column) -> Column:
    """Return the cell under the leftmost exact match for ``header``, or null if there is none."""
    return F.get("cells", (F.array_position("headers", header) - 1).cast("int"))


def sheet_cells(sheets: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Explode decoded sheets to long format, with one row per non-empty cell below the header row."""
    cells = sheets.select(
        *keep, "sheet_row", F.inline(F.arrays_zip("letters", "headers", "cells"))
    )
    return cells.toDF(
        *keep, "sheet_row", "column_letter", "header", "cell_value"
    ).dropna(subset="cell_value")


def conformed_rows(
    sheets: DataFrame,
    layouts: Mapping[int, Layout],
    tag_column: str,
    columns: Sequence[str],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Conform the data rows of all valid sheets to ``columns``, using null for columns that a layout does not map."""
    rows = sheets.filter((F.col("status") == OK) & (F.col("sheet_row") > 1))
    tag_and_headers = _lookup_by_layout(
        layouts, lambda layout: [layout.tag, *map(layout.headers.get, columns)]
    )
    sources = {
        name: cell_by_header(tag_and_headers[position])
        for position, name in enumerate(columns, 1)
    }
    sources |= {tag_column: tag_and_headers[0], **{name: name for name in keep}}
    string_fields = [StructField(name, StringType()) for name in (tag_column, *columns)]
    return conform_to_schema(
        rows,
        StructType([*(rows.schema[name] for name in keep), *string_fields]),
        sources,
    )


def rejected_workbooks(sheets: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Return one row per invalid workbook, with its ``status`` and a human-readable ``reason``."""
    missing_headers_reason = F.concat(F.lit("row 1 lacks "), F.to_json("missing"))
    reason = F.when(F.col("status") == UNREADABLE, "not a valid xlsx file")
    reason = reason.when(
        F.col("status") == MISSING_SHEET, "the layout's sheet is absent"
    ).otherwise(missing_headers_reason)
    rejected = sheets.filter((F.col("sheet_row") == 1) & (F.col("status") != OK))
    return rejected.select(*keep, "status", reason.alias("reason"))


def read_sheet(
    spark: SparkSession,
    path: str,
    sheet: str,
    ranges: str | None = None,
    schema: StructType | str | None = None,
) -> DataFrame:
    """Read ``sheet`` from all workbooks under ``path``, limited to ``ranges``, using row 1 as the column names.

    ``schema`` selects headers by name and casts their cells. If omitted, the first file's headers are used
    and all cells are strings. Raises ``ValueError`` if a workbook is missing the sheet or any of the headers.
    """
    files = read_workbook_files(spark, path).withColumn("layout", F.lit(0))
    sheets = checkpoint(decode_sheets(files, {0: Layout(sheet, ranges)}))
    header_rows = sheets.filter(F.col("sheet_row") == 1).orderBy("file_path")
    if schema is None:
        header_names = [
            name for row in header_rows.take(1) for name in row.headers or () if name
        ]
        schema = StructType(
            [StructField(name, StringType()) for name in dict.fromkeys(header_names)]
        )
    elif isinstance(schema, str):
        schema = DataType.fromDDL(schema)
    has_all_headers = (
        F.size(F.array_except(F.lit(schema.names).cast("array<string>"), "headers"))
        == 0
    )
    if invalid_workbook := header_rows.filter(
        (F.col("status") != OK) | ~has_all_headers
    ).first():
        raise ValueError(
            f"{invalid_workbook.file_path} has no readable sheet {sheet!r} with the headers {schema.names}"
        )
    return conform_to_schema(
        sheets.filter(F.col("sheet_row") > 1),
        schema,
        {name: cell_by_header(name) for name in schema.names},
    )
