"""Reports on uploaded mapping workbooks: cell contents, validation errors and unmapped columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.functions.scorers import RATIO
from matchframe.jobs.consolidation import run_reconciliation
from matchframe.operators.balance import balanced_join
from matchframe.operators.best_match import best_targets
from matchframe.runtime import checkpoint, scratch_folder, spread
from matchframe.sources.csv_files import write_csv
from matchframe.sources.mapping_layouts import MAPPING_LAYOUTS
from matchframe.sources.tables import read_table
from matchframe.sources.workbooks import (
    MISSING_HEADERS,
    decode_sheets,
    expected_headers,
    rejected_workbooks,
    sheet_cells,
)


def _read_sheets(
    spark: SparkSession,
    data_dir: str,
    *passthrough_cols: str,
    headers_only: bool = False,
) -> DataFrame:
    uploads = read_table(spark, data_dir, "mapping_workbooks").select(
        "workbook_id", "layout", "content", *passthrough_cols
    )
    return decode_sheets(spread(uploads), MAPPING_LAYOUTS, headers_only=headers_only)


def workbook_cell_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-empty cells of each upload's mapping sheet, with their addresses and column headers."""
    return sheet_cells(_read_sheets(spark, data_dir), ["workbook_id"])


def workbook_validation(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Validate each upload against its layout, and write rejected uploads to CSV with their path and reason."""
    uploads = checkpoint(
        _read_sheets(spark, data_dir, "file_path", headers_only=True).drop(
            "letters", "headers", "cells"
        )
    )
    output_dir = output_dir or scratch_folder(spark, "rejected-uploads")
    write_csv(
        rejected_workbooks(uploads, ["workbook_id", "file_path"]),
        output_dir,
        single_file=False,
    )
    return uploads.select("workbook_id", "status", "missing", "data_rows")


def workbook_header_repair(
    spark: SparkSession, data_dir: str, *, threshold: int = 70
) -> DataFrame:
    """For each header missing from an upload, suggest the most similar unrecognised header in its first row."""
    invalid_uploads = checkpoint(
        _read_sheets(spark, data_dir, headers_only=True).filter(
            F.col("status") == MISSING_HEADERS
        )
    )
    missing_headers = invalid_uploads.select(
        "workbook_id", F.explode("missing").alias("key")
    )
    actual_headers = invalid_uploads.select(
        "*", F.posexplode("headers").alias("precedence", "target")
    )
    unrecognised_headers = actual_headers.filter(
        ~F.array_contains(expected_headers(MAPPING_LAYOUTS), F.col("target"))
    ).select(
        "workbook_id",
        "precedence",
        "target",
        F.get("letters", "precedence").alias("column_letter"),
    )
    matches = best_targets(
        missing_headers,
        unrecognised_headers,
        RATIO,
        floor=threshold,
        scope=["workbook_id"],
    )
    suggestions = balanced_join(
        missing_headers, matches, ["workbook_id", "key"], "left"
    ).drop("precedence", "place")
    return suggestions.withColumnsRenamed(
        {"key": "expected_header", "target": "found_header"}
    )


def reconcile_workbooks_job(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Consolidate all uploads and suggest a catalog field for each unmapped legacy column."""
    uploads, catalog = (
        read_table(spark, data_dir, name)
        for name in ("mapping_workbooks", "data_catalog")
    )
    return run_reconciliation(
        uploads, catalog, output_dir or scratch_folder(spark, "reconciliation")
    )
