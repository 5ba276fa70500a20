"""Read a named sheet from many workbooks into one wide, typed table, with columns named after its headers."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from matchframe.functions.names import sanitize_column_names
from matchframe.runtime import checkpoint
from matchframe.sources import xlsx
from matchframe.sources.workbooks import (
    Layout,
    decode_sheets,
    read_workbook_files,
    rejected_workbooks,
)

_RESERVED_COLUMNS = ["file_path", "sheet_row", "other_cells"]
# Temporary column; the space prevents collisions with column names derived from headers.
_USED_POSITIONS_COLUMN = "taken places"
# Ordered from narrowest to widest; inference picks the first type compatible with all of a column's cells.
_TYPES = ("bigint", "double", "boolean", "date", "string")


class SheetTable(NamedTuple):
    """The table rows, and the ``file_path``, ``status`` and ``reason`` of each skipped workbook."""

    rows: DataFrame
    skipped: DataFrame


def read_sheet_table(
    spark: SparkSession,
    path: str,
    sheet: str,
    ranges: str | None = None,
    schema: StructType | str | None = None,
) -> SheetTable:
    """Read the non-empty rows of ``sheet`` from the workbooks under ``path``, with ``file_path`` and ``sheet_row`` first.

    Column names are the headers with every character other than ASCII letters and digits replaced by an underscore.
    Each column reads the leftmost matching header, whatever its position in the workbook. A ``string`` column accepts
    any cell; ``bigint``, ``double``, ``boolean`` and ``date`` columns accept only cells of that type, never text. To
    avoid data loss, the last column, ``other_cells``, holds the cells that were not read into any column.

    If ``schema`` is omitted, it is inferred from the headers and cells of all workbooks.
    """
    files = read_workbook_files(spark, path).withColumn("layout", F.lit(0))
    sheets = decode_sheets(files, {0: Layout(sheet, ranges)}, with_kinds=True)
    sanitized_headers = F.transform(
        "headers", lambda header: F.regexp_replace(header, "[^a-zA-Z0-9]", "_")
    )
    sheets = checkpoint(sheets.withColumn("names", sanitized_headers))
    if schema is None:
        column_types = _infer_types(sheets)
    else:
        fields = DataType.fromDDL(schema) if isinstance(schema, str) else schema
        column_types = {field.name: field.dataType.simpleString() for field in fields}
    if unsupported_types := set(column_types.values()) - set(_TYPES):
        raise ValueError(
            f"Cells cannot be read as {sorted(unsupported_types)}; the choices are {', '.join(_TYPES)}"
        )

    positions = [
        (F.array_position("names", name) - 1).cast("int") for name in column_types
    ]
    values = [
        _cast_cell(F.get("cells", pos), _cell_type(pos), data_type)
        for pos, data_type in zip(positions, column_types.values())
    ]
    used_positions = F.array_compact(
        F.array(
            F.lit(-1),
            *(F.when(value.isNotNull(), pos) for value, pos in zip(values, positions)),
        )
    )
    cells = F.arrays_zip(
        F.col("headers").alias("header"), F.col("cells").alias("cell_value")
    )
    other_cells = F.filter(
        cells,
        lambda cell, pos: cell["cell_value"].isNotNull()
        & ~F.array_contains(_USED_POSITIONS_COLUMN, pos),
    )
    unique_names = sanitize_column_names([*_RESERVED_COLUMNS, *column_types], "")[
        len(_RESERVED_COLUMNS) :
    ]
    columns = (value.alias(name) for value, name in zip(values, unique_names))
    rows = sheets.filter(F.col("sheet_row") > 1).withColumn(
        _USED_POSITIONS_COLUMN, used_positions
    )
    rows = rows.select(
        "file_path", "sheet_row", *columns, other_cells.alias("other_cells")
    )
    return SheetTable(rows, rejected_workbooks(sheets, ["file_path"]))


def _cell_type(position: Column) -> Column:
    return F.substr("kinds", position + 1, F.lit(1))


def _cast_cell(cell: Column, cell_type: Column, target_type: str) -> Column:
    """Cast the cell to ``target_type``, or return null if it is incompatible."""
    is_number = cell_type == xlsx.NumberCell.kind
    decimal_value = cell.try_cast("decimal(38, 18)")
    is_integer = (decimal_value % 1 == 0) & (cell.try_cast("double") % 1 == 0)
    return {
        "bigint": F.when(is_number & is_integer, decimal_value.try_cast("bigint")),
        "double": F.when(is_number, cell.try_cast("double")),
        "boolean": F.when(cell_type == xlsx.BooleanCell.kind, cell == "true"),
        "date": F.when(cell_type == xlsx.DateCell.kind, cell.try_cast("date")),
        "string": cell,
    }[target_type]


def _infer_types(sheets: DataFrame) -> dict[str, str]:
    """Infer the narrowest type for each column name, ordered by the name's leftmost position in any sheet."""
    cells = sheets.select("*", F.posexplode("names").alias("place", "name"))
    cells = cells.filter(F.array_position("names", F.col("name")) == F.col("place") + 1)
    cell, letters = (F.get(name, F.col("place")) for name in ("cells", "letters"))

    def fits_all_cells(data_type: str) -> Column:
        return F.count(
            _cast_cell(cell, _cell_type(F.col("place")), data_type)
        ) == F.greatest(F.count(cell), F.lit(1))

    narrowest_type = F.coalesce(
        *(F.when(fits_all_cells(data_type), data_type) for data_type in _TYPES),
        F.lit("string"),
    )
    columns = cells.groupBy("name").agg(
        narrowest_type, F.min(F.lpad(letters, 3, " ")).alias("leftmost")
    )
    inferred_columns = columns.orderBy("leftmost", "name").take(xlsx.MAX_COLUMNS + 1)
    if len(inferred_columns) > xlsx.MAX_COLUMNS:
        raise ValueError(
            f"The workbooks have more than {xlsx.MAX_COLUMNS} different headers; declare a schema"
        )
    return {name: data_type for name, data_type, _ in inferred_columns}
