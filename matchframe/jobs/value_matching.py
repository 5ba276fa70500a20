"""Match columns by value overlap to validate name matches and find equivalent columns with different names."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    IntegralType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from matchframe.functions.names import column
from matchframe.functions.scorers import RATIO, similarity
from matchframe.operators.balance import balanced_join
from matchframe.operators.shape import union_all
from matchframe.operators.similarity_join import similar_keys_by_ratio
from matchframe.runtime import checkpoint, literal_rows, run_concurrently, spread, store
from matchframe.sources.csv_files import write_ranked_csv

_RESULT_COLUMNS = [
    "table_a",
    "column_a",
    "table_b",
    "column_b",
    "name_score",
    "distinct_a",
    "distinct_b",
    "shared",
    "overlap",
]


def run_value_matching(
    tables: Mapping[str, DataFrame],
    output_path: str,
    name_threshold: int = 70,
    *,
    single_file: bool = True,
) -> DataFrame:
    """Write the cross-table column pairs that share a value or have similar names, sorted by descending ``overlap``.

    ``name_score`` is the ``ratio`` of the two names, which are similar if it is at least ``name_threshold``. ``shared``
    is the exact count of distinct non-null values common to both columns, and ``overlap`` is the Jaccard similarity.
    Values only match within a type family: integers of any width, floats, timestamps, or any other single type.

    Each table is scanned once. To avoid joining on values, each value is aggregated to the set of columns that
    contain it, and pairs are generated only for the distinct sets.
    """
    if not tables:
        raise ValueError("There are no tables to compare")
    spark = next(iter(tables.values())).sparkSession
    column_refs = [
        (table, name) for table in sorted(tables) for name in tables[table].columns
    ]
    column_ids = {ref: position for position, ref in enumerate(column_refs)}
    columns = literal_rows(
        spark,
        ((column_ids[ref], *ref) for ref in column_refs),
        "id int, table string, column string",
    )
    cells = union_all(
        _unpivot_cells(df, [column_ids[table, name] for name in df.columns])
        for table, df in tables.items()
    )
    column_sets, similar_pairs = run_concurrently(
        spark,
        lambda: _count_values_by_column_set(cells),
        lambda: _find_similar_column_pairs(columns, name_threshold),
    )

    by_column = column_sets.withColumn("id_a", F.explode("holders"))
    distinct_counts = by_column.groupBy(F.col("id_a").alias("id")).agg(
        F.sum("count").alias("distinct")
    )
    column_stats = store(columns.join(distinct_counts, "id", "left").fillna(0))
    pair_counts = by_column.select(
        "id_a", F.explode("holders").alias("id_b"), "count"
    ).union(similar_pairs)
    pairs = (
        pair_counts.filter("id_a < id_b")
        .groupBy("id_a", "id_b")
        .agg(F.sum("count").alias("shared"))
    )
    for side in "ab":
        side_stats = column_stats.frame.toDF(
            *(f"{name}_{side}" for name in column_stats.frame.columns)
        )
        pairs = balanced_join(pairs, column_stats.bounding(side_stats), [f"id_{side}"])
    overlap = F.expr("try_divide(shared, distinct_a + distinct_b - shared)")
    scored = pairs.filter("table_a != table_b").withColumn(
        "name_score", similarity("column_a", "column_b")
    )
    result = scored.withColumn("overlap", overlap).select(*_RESULT_COLUMNS)
    return write_ranked_csv(result, output_path, "overlap", single_file=single_file)


def _unpivot_cells(df: DataFrame, column_ids: Sequence[int]) -> DataFrame:
    """Unpivot to one row per non-null cell, with its column ``id``, type family (``kind``) and a typed value field."""

    def build_cell_struct(field: StructField, column_id: int) -> Column:
        value = column(field.name)
        typed_values = dict.fromkeys(("long", "double", "string"), F.lit(None))
        if isinstance(field.dataType, IntegralType):
            type_family, typed_values["long"] = "integer", value
        elif isinstance(field.dataType, (FloatType, DoubleType)):
            type_family, typed_values["double"] = "float", value
        elif isinstance(field.dataType, (TimestampType, TimestampNTZType)):
            epoch_and_value = (
                F.lit("1970-01-01").cast("timestamp_ntz"),
                value.cast("timestamp_ntz"),
            )
            type_family, typed_values["long"] = "time", F.timestamp_diff(
                "MICROSECOND", *epoch_and_value
            )
        else:
            type_family, typed_values["string"] = field.dataType.typeName(), value
        value_fields = (
            expr.cast(type_name).alias(type_name)
            for type_name, expr in typed_values.items()
        )
        return F.struct(
            F.lit(column_id).alias("id"),
            F.lit(type_family).alias("kind"),
            *value_fields,
        )

    cells = spread(df).select(
        F.inline(F.array(*map(build_cell_struct, df.schema, column_ids)))
    )
    return cells.filter("long IS NOT NULL OR double IS NOT NULL OR string IS NOT NULL")


def _count_values_by_column_set(cells: DataFrame) -> DataFrame:
    """Count distinct values by the exact set of columns containing them. Grouping normalizes NaNs and signed zeros."""
    values = (
        cells.distinct()
        .groupBy(*cells.columns[1:])
        .agg(F.sort_array(F.collect_list("id")).alias("holders"))
    )
    return checkpoint(values.groupBy("holders").count())


def _find_similar_column_pairs(columns: DataFrame, name_threshold: int) -> DataFrame:
    """Return the ID pairs of similarly named columns, with a shared-value ``count`` of zero."""
    names = columns.select(F.col("column").alias("key")).distinct()
    pairs = similar_keys_by_ratio(names, names, name_threshold, RATIO)
    for join_key, id_column in (("left_key", "id_a"), ("right_key", "id_b")):
        pairs = balanced_join(
            pairs, columns.select("column", "id").toDF(join_key, id_column), [join_key]
        )
    return pairs.select("id_a", "id_b", F.lit(0).alias("count"))
