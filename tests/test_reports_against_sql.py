"""Compare each report with its DuckDB reference query, if it has one, on sample tables with extra dirty data."""

import importlib
import pkgutil
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from matchframe import plans
from matchframe.sources.tables import SCHEMAS
from tests.support import EDGE_CASE_NAMES, assert_matches_sql

# Per table: key columns that identify duplicate rows, columns to null out, and columns to set to edge-case names.
DIRTY_DATA_COLUMNS = {
    "schema_extract": (
        ["line_id"],
        ["db_name", "table_name", "data_type", "extracted_at"],
        ["col_name", "table_name"],
    ),
    "data_catalog": (
        ["entry_id"],
        ["hive_db", "hive_type", "updated_at"],
        ["hive_field", "hive_table", "description"],
    ),
    "described_rows": (["table_id", "line_no"], ["col_comment"], ["col_name"]),
    "match_reviews": (
        ["review_id"],
        ["accepted", "source_name"],
        ["source_name", "target_name"],
    ),
    "customer": (["c_custkey"], ["c_name"], ["c_name"]),
    "mapping_history": (
        ["snapshot_date", "edw_table_name", "edw_column_name", "eap_column_name"],
        [
            "mapping_status",
            "domain_name",
            "edw_table_name",
            "eap_table_name",
            "eap_consumption_table_name",
        ],
        ["mapping_status", "edw_column_name", "eap_column_name", "comments"],
    ),
}


def discover_sql_reports():
    for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        if module.name.endswith("_sql"):
            report_module = importlib.import_module(module.name.removesuffix("_sql"))
            for name, sql in vars(importlib.import_module(module.name)).items():
                if name.isupper() and (
                    report := getattr(report_module, name.lower(), None)
                ):
                    yield pytest.param(report, sql, id=name.lower())


@pytest.fixture(scope="module")
def dirty_dir(sample_root, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("dirty")
    for name in [*SCHEMAS, "customer"]:
        table = pq.read_table(sample_root / "sf0.01" / f"{name}.parquet")
        rows, (key_cols, null_cols, edge_case_cols) = (
            table.to_pylist(),
            DIRTY_DATA_COLUMNS.get(name, ([], [], [])),
        )
        for row in rows:
            rng = random.Random(str([row[column] for column in key_cols]))
            row.update(
                {
                    column: rng.choice(EDGE_CASE_NAMES[1:])
                    for column in edge_case_cols
                    if rng.random() < 0.02
                }
            )
            row.update({column: None for column in null_cols if rng.random() < 0.02})
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


@pytest.mark.parametrize(("report", "sql"), list(discover_sql_reports()))
def test_report_matches_reference_sql(spark, dirty_dir, report, sql):
    assert_matches_sql(report(spark, dirty_dir), sql, dirty_dir)
