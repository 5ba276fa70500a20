"""Helpers for building edge-case inputs and comparing results."""

import csv
import json
import random
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from matchframe.sources.tables import SCHEMAS

# Synthetic column names covering the data quality issues that the operators must handle.
EDGE_CASE_NAMES = [
    None,
    "",
    "  ",
    "###",
    "007",
    "a",
    "ßß",
    "SSSS",
    "straße_nm",
    "STRASSE_NM",
    "CÓDIGO_REGIÓN",
    "CÓDIGO_REGION",
    "Код клиента",
    "顧客_区分_CD",
    "𠮷_store_nm",
    'the "name"',
    "a\\b, c",
    "line\nbreak",
    " CUST_ID ",
    "CUST_ID\t",
    "order order id",
    "VERY_LONG_" * 9 + "NAME",
    "very_long_" * 9 + "nm",
]

WORDS = "cust customer seg segment ordr order id cd code nm name dt amt dest othr tx net prod".split()


def misspell(name, rng, n_edits):
    chars = list(name)
    for _ in range(n_edits):
        pos = rng.randrange(len(chars) + 1)
        chars[pos : pos + rng.randint(0, 1)] = rng.choice(["", "a", "e", "t", "_"])
    return "".join(chars)


def make_column_names(seed, count):
    """Generate column names from a small vocabulary to produce many near-duplicates, then append EDGE_CASE_NAMES."""
    rng = random.Random(seed)
    names = [
        misspell(
            "_".join(rng.choices(WORDS, k=rng.randint(1, 4))), rng, rng.randint(0, 1)
        )
        for _ in range(count)
    ]
    return [
        rng.choice([str.upper, str.lower, str.title])(name) for name in names
    ] + EDGE_CASE_NAMES


def comparable(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, dict):
        return comparable(list(value.values()))
    return tuple(map(comparable, value)) if isinstance(value, (list, tuple)) else value


def assert_rows(df, expected):
    """Assert that the DataFrame contains exactly the expected rows, including duplicates, in any order."""
    actual_counts = Counter(map(comparable, df.collect()))
    expected_counts = Counter(map(comparable, expected))
    assert not (missing := list(expected_counts - actual_counts)[:5]) + (
        extra := list(actual_counts - expected_counts)[:5]
    ), f"{missing=} {extra=}"


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def list_part_files(folder):
    return sorted(Path(str(folder).removeprefix("file:")).glob("part-*.csv"))


def read_csv_records(folder):
    """Read the records from all CSV part files in filename order."""
    records = []
    for path in list_part_files(folder):
        with path.open(newline="", encoding="utf-8") as file:
            records += csv.DictReader(file)
    return records


def write_csv_file(path, header, rows):
    with open(path, "w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator="\n").writerows([header, *rows])
    return str(path)


def write_tables(folder, **tables):
    """Write the named migration tables as Parquet. Rows may be tuples or dicts with a subset of the columns."""
    for name, rows in tables.items():
        schema = to_arrow_schema(DataType.fromDDL(SCHEMAS[name]))
        records = [
            row if isinstance(row, dict) else dict(zip(schema.names, row))
            for row in rows
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), f"{folder}/{name}.parquet"
        )
    return str(folder)


def write_column_name_tables(folder, legacy_names, platform_names, **other_tables):
    """Write minimal schema extract and data catalog tables for the given column names, with IDs starting at 0."""
    extract_rows = [
        {"line_id": i, "col_name": name} for i, name in enumerate(legacy_names)
    ]
    catalog_rows = [
        {"entry_id": i, "hive_field": name} for i, name in enumerate(platform_names)
    ]
    return write_tables(
        folder, schema_extract=extract_rows, data_catalog=catalog_rows, **other_tables
    )


def with_read_counter(df):
    """Return an instrumented DataFrame and an accumulator that counts the rows read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def read_table_rows(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def assert_matches_sql(df, sql, folder):
    """Assert that the DataFrame's columns and rows match the DuckDB query result over the folder's Parquet tables."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        result = connection.execute(sql)
        assert df.columns == [column[0] for column in result.description]
        expected = result.fetchall()
    assert expected
    assert_rows(df, expected)


def read_skipped_report(folder):
    return [
        json.loads(line)
        for path in Path(folder).glob("_skipped/*.json")
        for line in path.read_text().splitlines()
    ]
