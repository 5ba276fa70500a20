"""Maintain tables incrementally from feeds with late, duplicate or partial deliveries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchframe.functions.names import sorted_words
from matchframe.operators.balance import balanced_join
from matchframe.operators.shape import first_per_group
from matchframe.runtime import checkpoint, run_concurrently, spread, store
from matchframe.sources.mapping_layouts import (
    AREA_COLUMN,
    MAPPING_COLUMNS,
    MAPPING_LAYOUTS,
)
from matchframe.sources.output_tables import MergeTable
from matchframe.sources.workbooks import (
    OK,
    conformed_rows,
    decode_sheets,
    rejected_workbooks,
)
from matchframe.streaming.feeds import StreamJob, batch_table, start


def _get_latest_version_rows(
    df: DataFrame, key: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return all rows of each key's latest version, without shuffling a key's rows into a single task."""
    latest_versions = (
        df.groupBy(*key)
        .agg(F.max(F.struct(*version_cols)).alias("version"))
        .select(*key, "version.*")
    )
    return balanced_join(
        df, latest_versions, [*key, *version_cols], "left_semi"
    ).select(*df.columns)


def start_current_schema(
    lines: DataFrame, output_dir: str, *, every: str | None = None
) -> StreamJob:
    """Maintain the column list from each legacy table's latest extract in the ``columns`` table.

    A newer extract replaces the whole list, additional rows from the same extract extend it, and older extracts
    are ignored. Lines with a null database, table, column name or extract timestamp go to ``quarantine``.
    """
    spark = lines.sparkSession
    table_key = ("db_name", "table_name")
    required_cols = [*table_key, "col_name", "extracted_at"]
    projected = lines.select(
        *table_key, "col_name", "col_position", "data_type", "extracted_at", "line_id"
    )
    columns_table = MergeTable(spark, f"{output_dir}/columns", projected.schema.toDDL())
    quarantine_table = batch_table(
        spark, f"{output_dir}/quarantine", lines.schema.toDDL()
    )

    def get_latest_columns(df: DataFrame) -> DataFrame:
        return first_per_group(
            _get_latest_version_rows(df, table_key, ["extracted_at"]),
            required_cols,
            ["line_id"],
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        invalid_rows = batch_df.filter(
            F.greatest(*(F.col(name).isNull() for name in required_cols))
        )
        run_concurrently(
            spark,
            lambda: quarantine_table.append(batch_id, lambda: invalid_rows),
            lambda: columns_table.add(
                batch_id,
                batch_df.dropna(subset=required_cols).select(*projected.columns),
                get_latest_columns,
            ),
        )

    writer = lines.writeStream.foreachBatch(process_batch)
    return start(
        writer,
        output_dir,
        every,
        lambda: get_latest_columns(columns_table.read()).drop("line_id"),
    )


def start_daily_match_rate(
    lines: DataFrame, catalog: DataFrame, output_dir: str, *, every: str | None = None
) -> StreamJob:
    """Maintain total, matched and late (over 24 hours) line counts per extract day in the ``days`` table.

    A line matches if a catalog field has the same words in any order. The catalog is snapshotted at job start.
    """
    count_cols = ("n_lines", "n_matched", "n_late")
    schema = ", ".join(
        [
            "extract_day date",
            *(f"{name} bigint" for name in count_cols),
            "match_rate double",
        ]
    )
    days_table = MergeTable(lines.sparkSession, f"{output_dir}/days", schema)
    catalog_keys = catalog.select(sorted_words("hive_field").alias("words")).distinct()
    match_lookup = store(catalog_keys.withColumn("has_twin", F.col("words") != ""))

    def merge_counts(existing: DataFrame, updates: DataFrame) -> DataFrame:
        totals = (
            existing.drop("match_rate")
            .unionByName(updates)
            .groupBy("extract_day")
            .sum(*count_cols)
        )
        return totals.toDF("extract_day", *count_cols).withColumn(
            "match_rate", F.col("n_matched") / F.col("n_lines")
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_late = F.col("landed_at") > F.col("extracted_at") + F.expr(
            "INTERVAL 24 HOURS"
        )
        joined = balanced_join(
            batch_df.withColumn("words", sorted_words("col_name")),
            match_lookup,
            ["words"],
            "left",
        )
        daily = joined.groupBy(F.col("extracted_at").cast("date"))
        counts = daily.agg(
            F.count("*"), F.count_if("has_twin"), F.count_if(is_late)
        ).toDF("extract_day", *count_cols)
        days_table.merge(batch_id, counts, merge_counts)

    valid_lines = lines.select("col_name", "extracted_at", "landed_at").dropna(
        subset="extracted_at"
    )
    return start(
        valid_lines.writeStream.foreachBatch(process_batch),
        output_dir,
        every,
        days_table.read,
    )


def start_workbook_intake(
    uploads: DataFrame, output_dir: str, *, every: str | None = None
) -> StreamJob:
    """Maintain the rows of each file's latest valid upload in ``mapping``; invalid uploads go to ``quarantine``.

    Every valid upload also writes a marker row (``sheet_row`` 1), so an empty workbook still supersedes older ones.
    """
    spark = uploads.sparkSession
    metadata_cols = ["file_path", "sheet_row", "workbook_id", "modified_at"]
    text_cols_ddl = ", ".join(
        f"{name} string" for name in (AREA_COLUMN, *MAPPING_COLUMNS)
    )
    schema = f"file_path string, sheet_row int, workbook_id bigint, modified_at timestamp_ntz, {text_cols_ddl}"
    mapping_table = MergeTable(spark, f"{output_dir}/mapping", schema)
    quarantine_schema = (
        "workbook_id bigint, file_path string, status string, reason string"
    )
    quarantine_table = batch_table(spark, f"{output_dir}/quarantine", quarantine_schema)

    def get_latest_upload_rows(df: DataFrame) -> DataFrame:
        return _get_latest_version_rows(
            df, ["file_path"], ["modified_at", "workbook_id"]
        ).distinct()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        sheets = checkpoint(decode_sheets(spread(batch_df), MAPPING_LAYOUTS))
        rows = conformed_rows(
            sheets, MAPPING_LAYOUTS, AREA_COLUMN, MAPPING_COLUMNS, keep=metadata_cols
        )
        marker_rows = sheets.filter(
            (F.col("status") == OK) & (F.col("sheet_row") == 1)
        ).select(*metadata_cols)
        run_concurrently(
            spark,
            lambda: quarantine_table.append(
                batch_id,
                lambda: rejected_workbooks(sheets, ["workbook_id", "file_path"]),
            ),
            lambda: mapping_table.add(
                batch_id,
                rows.unionByName(marker_rows, allowMissingColumns=True),
                get_latest_upload_rows,
            ),
        )

    def read_mapping() -> DataFrame:
        return (
            get_latest_upload_rows(mapping_table.read())
            .filter(F.col("sheet_row") > 1)
            .drop("modified_at")
        )

    return start(
        uploads.writeStream.foreachBatch(process_batch), output_dir, every, read_mapping
    )
