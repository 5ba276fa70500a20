"""Parse raw CSV files from a ``content`` column in the JVM, using each file's own header.

Spark's CSV reader applies one schema to all files. Here each file keeps its own header and values remain strings.
Quoted fields may contain commas, line breaks and doubled quotes. Lines end in LF or CRLF; empty lines and a
leading byte order mark are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchframe.runtime import spread

# Possessive quantifiers never backtrack, so matching takes linear time and long fields cannot overflow the stack.
_QUOTED_PATTERN = r'"((?:[^"]++|"")*+)"?+'
_FIELD_PATTERN = rf"(?:{_QUOTED_PATTERN})?+(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD_PATTERN = rf"(?!\r?\n|\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"

# Ordered from narrowest to widest; inference picks the first type compatible with all of a column's values.
INFERRED_TYPES = ("int", "bigint", "double", "boolean", "date", "timestamp", "string")


def _content_without_bom() -> Column:
    return F.when(
        F.col("content").startswith("﻿"), F.substr("content", F.lit(2))
    ).otherwise(F.col("content"))


def _split_fields(record: Column) -> Column:
    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.regexp_replace(field, rf"\A{_QUOTED_PATTERN}", "$1"),
            F.lit('""'),
            F.lit('"'),
        )
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD_PATTERN})"), 1
    )
    return F.when(record.contains('"'), F.transform(fields, unquote)).otherwise(
        F.split(record, ",")
    )


def header() -> Column:
    """Return the fields of the file's first record, or null for an empty file."""
    return _split_fields(
        F.regexp_substr(_content_without_bom(), F.lit(_RECORD_PATTERN))
    )


def records(files: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Return one row per CSV record, with the ``keep`` columns, ``header``, ``record_no`` and ``fields``.

    The header is record 0, so a header-only file still produces a row.
    """
    exploded_records = F.posexplode(
        F.regexp_extract_all(_content_without_bom(), F.lit(_RECORD_PATTERN), 0)
    ).alias("record_no", "record")
    raw_records = (
        spread(files)
        .withColumn("header", header())
        .select(*keep, "header", exploded_records)
    )
    return raw_records.withColumn("fields", _split_fields(F.col("record"))).drop(
        "record"
    )


def field_by_header(names: Sequence[str]) -> Column:
    """Return the :func:`records` field under the leftmost header matching ``names``, or null if empty or missing."""
    positions = F.array_remove(
        F.array(*(F.array_position("header", name) for name in names)), 0
    )
    return F.nullif(
        F.try_element_at("fields", F.array_min(positions).cast("int")), F.lit("")
    )


def infer_types(files: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Return the ``header``, ``n_values`` and narrowest ``inferred_type`` per file and ``header_position``.

    Only non-empty values from records whose field count matches the header are considered. Each value maps to a
    bitmask of compatible types, so a column of any length reduces to a single bitwise AND aggregate.
    """
    valid_records = records(files, keep).filter(F.size("fields") == F.size("header"))
    cells = valid_records.select(
        *keep, "record_no", F.posexplode("fields").alias("position", "value")
    )
    is_value = (F.col("record_no") > 0) & (F.col("value") != "")
    grouped_by_column = cells.groupBy(
        *keep, (F.col("position") + 1).alias("header_position")
    )
    return grouped_by_column.agg(
        F.max(F.when(F.col("record_no") == 0, F.col("value"))).alias("header"),
        F.count_if(is_value).alias("n_values"),
        narrowest_type(F.when(is_value, F.col("value"))).alias("inferred_type"),
    )


def narrowest_type(value: Column) -> Column:
    """Aggregate to the first of :data:`INFERRED_TYPES` that fits all non-null values, or ``string`` if all are null."""
    common_types_mask = F.bit_and(
        F.when(value.isNotNull(), _compatible_types_mask(value))
    )
    candidate_types = (
        F.when(common_types_mask.bitwiseAND(1 << bit) != 0, name)
        for bit, name in enumerate(INFERRED_TYPES)
    )
    return F.coalesce(*candidate_types, F.lit("string"))


def _compatible_types_mask(value: Column) -> Column:
    def to_mask(*names: str) -> int:
        return sum(1 << INFERRED_TYPES.index(name) for name in (*names, "string"))

    integer_mask = (
        F.when(
            value.try_cast("bigint").between(-(2**31), 2**31 - 1),
            to_mask("int", "bigint", "double"),
        )
        .when(value.try_cast("bigint").isNotNull(), to_mask("bigint", "double"))
        .otherwise(to_mask("double"))
    )
    is_datetime = value.rlike(r"\A\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\z")
    datetime_mask = F.when(
        F.length(value) == 10, to_mask("date", "timestamp")
    ).otherwise(to_mask("timestamp"))
    return (
        F.when(value.rlike(r"\A[+-]?\d++\z"), integer_mask)
        .when(
            value.rlike(r"\A[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\z"),
            to_mask("double"),
        )
        .when(F.lower(value).isin("true", "false"), to_mask("boolean"))
        .when(
            is_datetime & value.substr(1, 10).try_cast("date").isNotNull(),
            datetime_mask,
        )
        .otherwise(to_mask())
    )
