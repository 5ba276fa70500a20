"""Schemas and a reader for the tables of a migration project, stored in one folder as ``NAME.parquet``.

The project migrates a legacy warehouse (EDW) to a new platform (EAP); see the README for each table's contents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "schema_extract": """
        line_id bigint, db_name string, table_name string, col_name string, col_position int,
        data_type string, col_comment string, extracted_at timestamp_ntz, landed_at timestamp_ntz""",
    "unmatched_columns": """
        row_no bigint, table_name string, column_name string,
        duplicate_tables_found string, internal_verification string, confirmation_received string""",
    "data_catalog": """
        entry_id bigint, hive_db string, hive_table string, hive_field string, hive_type string,
        description string, domain_name string, updated_at timestamp_ntz""",
    "csv_files": "file_id bigint, file_path string, landed_at timestamp_ntz, content string",
    "catalog_databases": "db_name string, owner_team string",
    "catalog_tables": "table_id bigint, db_name string, table_name string, is_temporary boolean",
    "described_rows": """
        table_id bigint, line_no int, db_name string, table_name string,
        col_name string, data_type string, col_comment string""",
    "search_requests": """
        request_id bigint, db_names array<string>, table_names array<string>, terms array<string>, scorer string""",
    "mapping_workbooks": "workbook_id bigint, file_path string, layout int, modified_at timestamp_ntz, content binary",
    "mapping_history": """
        snapshot_date date, area string, mapping_status string, extract_name string, domain_name string,
        sub_domain string, edw_column_name string, edw_table_name string, eap_column_name string,
        eap_table_name string, eap_consumption_table_name string, eap_consumption_column_name string,
        eap_schema_name string, comments string""",
    "match_reviews": """
        review_id bigint, source_name string, target_name string, source_type string, target_type string,
        accepted boolean, reviewed_at timestamp_ntz""",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir``, skipping schema inference for tables defined in :data:`SCHEMAS`."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")
