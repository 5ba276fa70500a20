"""Projection, filter, limit and sort helpers for the matching operators."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    MapType,
    StructType,
    UserDefinedType,
    VariantType,
)

from matchframe.functions.names import column, sanitize_column_names


def require_columns(frame: DataFrame, names: Iterable[str], frame_label: str) -> None:
    """Raise a descriptive ``ValueError`` if ``frame`` is missing any of ``names`` (case-sensitive)."""
    available = frame.columns
    missing = [name for name in names if name not in available]
    if missing:
        raise ValueError(
            f"The {frame_label} has no column {', '.join(map(repr, missing))}; its columns are {available}"
        )


def scalar_columns(frame: DataFrame) -> list[Column]:
    """Return the non-nested columns, which are always safe to sort and hash."""
    nested_types = (ArrayType, MapType, StructType, VariantType, UserDefinedType)
    return [
        column(field.name)
        for field in frame.schema
        if not isinstance(field.dataType, nested_types)
    ]


def with_expressions(frame: DataFrame, **columns: str) -> DataFrame:
    """Add or replace columns from SQL expressions, which keep long arithmetic readable and cheap to send to Spark."""
    return frame.withColumns({name: F.expr(sql) for name, sql in columns.items()})


def selected_column_indices(
    names: Sequence[str], exclude: Collection[str], keep: Collection[str] = ()
) -> list[int]:
    """Return the indices of the names not in ``exclude``. Names in ``keep`` are always included."""
    return [
        index for index, name in enumerate(names) if name in keep or name not in exclude
    ]


def exclude_columns(
    frame: DataFrame, exclude: Collection[str], keep: Collection[str] = ()
) -> DataFrame:
    """Drop the ``exclude`` columns, except those in ``keep``. Names are case-sensitive; unknown ones are ignored."""
    names = frame.columns
    selected_indices = selected_column_indices(names, exclude, keep)
    renamed = frame.toDF(*(f"_{index}" for index in range(len(names))))
    return renamed.select(
        *(F.col(f"_{index}").alias(names[index]) for index in selected_indices)
    )


def prefix_columns(frame: DataFrame, prefix: str) -> DataFrame:
    """Rename every column to a unique, prefixed name containing only ASCII letters, digits and underscores."""
    return frame.toDF(*sanitize_column_names(frame.columns, prefix))


def conform_to_schema(
    frame: DataFrame, schema: StructType, sources: Mapping[str, str | Column]
) -> DataFrame:
    """Project ``frame`` onto ``schema``. ``sources`` maps fields to columns or literals; unmapped fields are null."""
    return frame.select(
        *(
            column(sources.get(field.name, F.lit(None)))
            .cast(field.dataType)
            .alias(field.name)
            for field in schema
        )
    )


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name rather than position, keeping duplicates."""
    return reduce(lambda acc, frame: acc.unionByName(frame), frames)


def is_allowed(name: str | Column, allowlist: Column) -> Column:
    """Check whether ``name`` is in the ``allowlist`` array (exact match). A null or empty array allows all values."""
    unrestricted = allowlist.isNull() | (F.size(allowlist) == 0)
    return unrestricted | F.coalesce(
        F.array_contains(allowlist, column(name)), F.lit(False)
    )


def filter_by_allowlist(
    frame: DataFrame, name: str, allowlist: Collection[str] | None
) -> DataFrame:
    """Keep the rows whose column ``name`` is in ``allowlist``. ``None`` or an empty list keeps all rows."""
    return frame.filter(column(name).isin(list(allowlist))) if allowlist else frame


def filter_by_threshold(
    frame: DataFrame, threshold: float, score_col: str = "score"
) -> DataFrame:
    """Keep the rows whose score is at least ``threshold``. Rows with null scores are dropped."""
    return frame.filter(column(score_col) >= threshold)


def limit_rows(
    frame: DataFrame, cap: int | None, order_by: Sequence[str | Column] = ()
) -> DataFrame:
    """Return the first ``cap`` rows, or all if ``cap`` is ``None`` or <= 0. Use ``order_by`` for deterministic results."""
    if cap is None or cap <= 0:
        return frame
    return (frame.orderBy(*map(column, order_by)) if order_by else frame).limit(cap)


def order_by_score(
    frame: DataFrame,
    score_col: str = "score",
    group_cols: Sequence[str] = (),
    num_partitions: int | None = None,
) -> DataFrame:
    """Sort by ``group_cols``, then by descending score (nulls last), then by the other scalar columns left to right.

    Scores have low cardinality, so the extra sort keys let Spark split a frequent score across range partitions. The
    last key, the source partition ID, does the same for duplicate rows. ``num_partitions`` sets the partition count.
    """
    keys = [
        *map(column, group_cols),
        column(score_col).desc_nulls_last(),
        *scalar_columns(frame.drop(score_col, *group_cols)),
    ]
    rows = frame.withColumn("_origin", F.spark_partition_id())
    keys = [*keys, "_origin"]
    ordered = (
        rows.repartitionByRange(num_partitions, *keys).sortWithinPartitions(*keys)
        if num_partitions
        else rows.orderBy(*keys)
    )
    return ordered.drop("_origin")


def top_rows(frame: DataFrame, n: int, score_col: str = "score") -> DataFrame:
    """Return the top ``n`` rows in :func:`order_by_score` order, without a full sort."""
    return frame.orderBy(
        column(score_col).desc_nulls_last(), *scalar_columns(frame.drop(score_col))
    ).limit(n)


def first_per_group(
    frame: DataFrame, group: Sequence[str], order: Sequence[str | Column]
) -> DataFrame:
    """Return the first row of each group, sorted ascending by ``order``.

    Uses an aggregate instead of a window, so each task reduces a skewed group to one row before the shuffle.
    """
    value_cols = [name for name in frame.columns if name not in group]
    sort_key = F.struct(
        *(column(key).alias(f"_{index}") for index, key in enumerate(order))
    )
    first_rows = frame.groupBy(*map(column, group)).agg(
        F.min_by(F.struct(*map(column, value_cols)), sort_key).alias("_first")
    )
    return first_rows.select(*map(column, group), "_first.*").select(
        *map(column, frame.columns)
    )
