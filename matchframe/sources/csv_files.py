"""Read and write CSV. Spaces, quotes, backslashes and line breaks round-trip; empty strings are read back as null."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from datetime import date
from itertools import starmap
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructType

from matchframe.functions.names import column
from matchframe.operators.numbering import with_row_numbers
from matchframe.operators.shape import order_by_score
from matchframe.runtime import store, task_count
from matchframe.sources.csv_blocks import split_records
from matchframe.sources.csv_text import narrowest_type

_DIALECT = {"header": True, "escape": '"'}
_READ_OPTIONS = {**_DIALECT, "multiLine": True, "mode": "FAILFAST"}
_WRITE_OPTIONS = {
    **_DIALECT,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "partitionOverwriteMode": "static",
}

# Snapshot directory names end in a date such as Jan-13-2022, in English regardless of the system locale.
_MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)
_SNAPSHOT_FORMAT = "MMM-dd-yyyy"


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    *,
    infer_types: bool = True,
    options: Mapping[str, Any] | None = None,
    position: str | None = None,
) -> DataFrame:
    """Read a CSV file, directory or glob with a header row. Large files are split across multiple tasks.

    Without ``schema``, each column is cast to the narrowest type that fits all its values. Set ``infer_types=False`` to
    keep strings, so that ``007`` does not become 7. The read fails if a header does not match the schema or the other
    files, or if a record has the wrong number of fields or a value that is invalid for its declared type.

    ``options`` are passed to Spark's reader; any option other than ``sep`` disables file splitting. ``position`` names
    an extra sort key column that orders records by file name, then by position within the file.
    """
    options, df = options or {}, read_whole_files(spark, path, schema, options)
    col_names = df.columns
    lines = spark.read.text(path, lineSep="\n")
    is_splittable = (
        options.keys() <= {"sep"}
        and len(options.get("sep", ",")) == 1
        and lines.columns == ["value"]
    )
    if (
        col_names
        and is_splittable
        and lines.rdd.getNumPartitions() > df.rdd.getNumPartitions()
    ):
        df = _parse_records(
            split_records(lines, *options.values()),
            df.schema,
            _build_read_options(options),
        )
    else:
        df = df.selectExpr(
            "*",
            "(_metadata.file_path, _metadata.file_block_start, monotonically_increasing_id())",
        )
    df = df.toDF(*map(str, range(len(col_names))), "position")
    df = (
        df.toDF(*col_names, position)
        if position
        else df.drop("position").toDF(*col_names)
    )

    if schema is None and infer_types and col_names:
        inferred_types = df.agg(
            *(narrowest_type(column(name)) for name in col_names)
        ).first()
        cast_types = (
            "timestamp_ntz" if dtype == "timestamp" else dtype
            for dtype in inferred_types
        )
        df = df.withColumns(
            {
                name: column(name).cast(dtype)
                for name, dtype in zip(col_names, cast_types)
            }
        )
    return df


def read_whole_files(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    options: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Like :func:`read_csv`, but without type inference or file splitting. Suitable for part files written by Spark."""
    df = spark.read.options(
        **{"enforceSchema": schema is None, **_build_read_options(options)}
    ).csv(path, schema=schema)
    # A single file needs no header consistency check, and Spark's check would reject blank or duplicate headers.
    if schema is None and len(df._jdf.inputFiles()) > 1:
        return read_whole_files(spark, path, df.schema, options)
    return df


def _build_read_options(options: Mapping[str, Any] | None) -> dict[str, Any]:
    merged_options = {**_READ_OPTIONS, **(options or {})}
    # By default, Spark uses NUL for charToEscapeQuoteEscaping and drops that character from quoted values.
    return {"charToEscapeQuoteEscaping": merged_options["escape"], **merged_options}


def _parse_records(
    records: DataFrame, schema: StructType, options: Mapping[str, Any]
) -> DataFrame:
    """Validate each file's header, then parse the data records into columns followed by a position struct."""

    def parse_fields(types: Iterable[DataType], **option_overrides: str) -> Column:
        schema_ddl = ", ".join(
            f"_{index} {dtype.simpleString()}" for index, dtype in enumerate(types)
        )
        return F.from_csv("record", schema_ddl, {**options, **option_overrides}).alias(
            "fields"
        )

    def header_matches(index: int, name: str) -> Column:
        # Spark appends the column index to blank and duplicate headers.
        header = F.lower(F.coalesce(F.col("fields")[f"_{index}"], F.lit("_c")))
        return F.lit(name.lower()).isin(header, F.concat(header, F.lit(str(index))))

    expected_names = [*schema.names, "_c"]
    headers = records.filter("row = 0").select(
        "*", parse_fields([StringType()] * len(expected_names), mode="PERMISSIVE")
    )
    if (
        mismatch := headers.filter(
            ~F.least(*starmap(header_matches, enumerate(expected_names)))
        )
        .select("file_path")
        .first()
    ):
        raise ValueError(
            f"The header of {mismatch.file_path} does not conform to the columns {schema.names}"
        )
    parsed = records.filter("row > 0").select(
        "*", parse_fields(field.dataType for field in schema)
    )
    return parsed.select("fields.*", F.struct("file_path", "row"))


def with_file_order(records: DataFrame, output_col: str = "file_order") -> DataFrame:
    """Add a global 1-based row number to the output of :func:`read_whole_files`, taking files in name order."""
    return with_row_numbers(
        records,
        output_col,
        F.struct("_metadata.file_path", "_metadata.file_block_start"),
    )


def write_csv(
    df: DataFrame, path: str, *, single_file: bool = True, folder_per: str | None = None
) -> None:
    """Overwrite ``path`` with CSV part files that include headers and preserve row order when read in name order.

    A single file is written by one task, so use ``single_file=False`` whenever the output grows with the input.
    """
    output_df = df.coalesce(1) if single_file else df
    output_df.write.options(**_WRITE_OPTIONS).save(
        path, format="csv", mode="overwrite", partitionBy=folder_per
    )


def write_ranked_csv(
    df: DataFrame,
    path: str,
    score_col: str,
    *,
    single_file: bool = True,
    folder_per: str | None = None,
) -> DataFrame:
    """Like :func:`write_csv`, but sort by ``score_col`` descending with nulls last. Return the unsorted rows.

    A sort reads its input twice, to sample range boundaries and then to shuffle, so the rows are checkpointed first.
    """
    checkpointed = store(df)
    num_partitions = max(task_count(df.sparkSession, checkpointed.rows), 2)
    ranked = order_by_score(
        checkpointed.frame,
        score_col,
        [folder_per] if folder_per else [],
        num_partitions,
    )
    write_csv(ranked, path, single_file=single_file, folder_per=folder_per)
    return checkpointed.frame


def snapshot_path(path: str, snapshot_date: date) -> str:
    """Append the date to ``path`` with no separator, as in ``map.csvJan-13-2022``."""
    return f"{path}{_MONTHS[snapshot_date.month - 1]}-{snapshot_date.day:02}-{snapshot_date.year:04}"


def write_snapshot(
    df: DataFrame,
    path: str,
    snapshot_date: date | None = None,
    *,
    single_file: bool = True,
) -> str:
    """Write a snapshot for ``snapshot_date`` (default: today), overwriting only that date. Return its directory."""
    snapshot_dir = snapshot_path(path, snapshot_date or date.today())
    write_csv(df, snapshot_dir, single_file=single_file)
    return snapshot_dir


def read_snapshots(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read all snapshots of ``path`` into one DataFrame, prepending ``folder`` and ``snapshot_date`` columns."""
    escaped_path = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
    df = read_whole_files(
        spark, escaped_path + re.sub(r"\w", "?", _SNAPSHOT_FORMAT), schema
    )
    date_suffix = F.right(
        F.split_part("_metadata.file_path", F.lit("/"), F.lit(-2)),
        F.lit(len(_SNAPSHOT_FORMAT)),
    )
    folder_name = F.concat(F.lit(path.rsplit("/", 1)[-1]), date_suffix)
    return df.select(
        folder_name.alias("folder"),
        F.to_date(date_suffix, _SNAPSHOT_FORMAT).alias("snapshot_date"),
        "*",
    )
