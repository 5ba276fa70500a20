"""Ingest raw CSV column lists, whose headers vary from team to team."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.functions.names import sanitize_column_names
from matchframe.operators.shape import selected_column_indices
from matchframe.runtime import checkpoint, map_concurrently, scratch_folder
from matchframe.sources import csv_text
from matchframe.sources.tables import read_table

# Accepted header aliases for the column name and table name fields.
COLUMN_HEADERS = ["col_name", "Column Name", "Hive Field"]
TABLE_HEADERS = ["table_name", "Table Name", "Hive Table"]


def csv_intake(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Ingest all column lists, writing valid records to the ``columns`` table and invalid ones to ``quarantine``.

    A record's status is ``no_key_header`` if its file has no column name header, ``ragged`` if its field count
    differs from the header's, and ``ok`` otherwise. The result has one row per record.
    """
    output_dir = output_dir or scratch_folder(spark, "csv-intake")
    status = (
        F.when(~F.arrays_overlap("header", F.lit(COLUMN_HEADERS)), "no_key_header")
        .when(F.size("fields") != F.size("header"), "ragged")
        .otherwise("ok")
    )
    is_valid = F.col("status") == "ok"
    name_cols = {
        "table_name": csv_text.field_by_header(TABLE_HEADERS),
        "column_name": csv_text.field_by_header(COLUMN_HEADERS),
    }
    diagnostic_cols = {
        name: F.when(~is_valid, F.col(name)) for name in ("file_path", "fields")
    }
    records = csv_text.records(
        read_table(spark, data_dir, "csv_files"), ["file_id", "file_path"]
    )
    records = (
        records.filter(F.col("record_no") > 0)
        .withColumn("status", status)
        .withColumns(name_cols)
    )
    records = checkpoint(records.withColumns(diagnostic_cols).drop("header"))
    tables = {
        "columns": records.filter(is_valid).drop(*diagnostic_cols),
        "quarantine": records.filter(~is_valid).drop(*name_cols),
    }

    def write_and_reload(name: str) -> DataFrame:
        tables[name].write.parquet(f"{output_dir}/{name}", mode="overwrite")
        return spark.read.schema(tables[name].schema).parquet(f"{output_dir}/{name}")

    accepted, quarantined = map_concurrently(spark, write_and_reload, tables)
    return accepted.unionByName(
        quarantined.drop(*diagnostic_cols), allowMissingColumns=True
    )


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each column in each file, to show where schema inference would alter the raw text."""
    return csv_text.infer_types(read_table(spark, data_dir, "csv_files"), ["file_id"])


def sanitise_headers(
    spark: SparkSession,
    data_dir: str,
    *,
    match_column: str = "col_name",
    exclude: Collection[str] = ("Notes", "spare", "col_name", "No Such Column"),
) -> DataFrame:
    """Return the sanitized column names each file would get as the left side of a fuzzy join."""

    def build_header_mapping(headers: list[str] | None) -> list[tuple[int, str, str]]:
        selected_indices = selected_column_indices(
            headers or [], exclude, [match_column]
        )
        safe_names = sanitize_column_names(
            (headers[position] for position in selected_indices), "L_"
        )
        return [
            (position + 1, headers[position], name)
            for position, name in zip(selected_indices, safe_names)
        ]

    mapping_udf = F.udf(
        build_header_mapping,
        "array<struct<header_position: int, header: string, safe_name: string>>",
        useArrow=True,
    )
    return read_table(spark, data_dir, "csv_files").select(
        "file_id", F.inline(mapping_udf(csv_text.header()))
    )
