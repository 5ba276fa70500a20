"""Metastore metadata as DataFrames: databases, tables, and the ``DESCRIBE`` output for each table.

The three DataFrames can be loaded from an export of any size or from the session catalog.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from matchframe import settings
from matchframe.functions.names import quoted
from matchframe.operators.balance import balanced_join, measured_join
from matchframe.operators.shape import filter_by_allowlist, union_all
from matchframe.runtime import (
    CheckpointedFrame,
    checkpoint,
    map_concurrently,
    literal_rows,
    store,
)
from matchframe.sources.tables import SCHEMAS, read_table

log = logging.getLogger(__name__)

_TEMP_VIEW_NAMESPACE = "session"
_MAX_CONCURRENT_CALLS = 8
_TABLES_PER_CHECKPOINT = 5000
# Field metadata key holding the declared CHAR/VARCHAR type, which Spark reports as a plain string.
_DECLARED_TYPE_KEY = "__CHAR_VARCHAR_TYPE_STRING"
# Labels in DESCRIBE output: the partition and table property section headings, and the owner row.
_PARTITIONS, _PROPERTIES, _OWNER = (
    "# Partition Information",
    "# Detailed Table Information",
    "Owner",
)


@dataclass(frozen=True)
class Metastore:
    """DataFrames with the ``catalog_databases``, ``catalog_tables`` and ``described_rows`` schemas.

    If ``has_headings`` is false, every ``described`` row is a column, even if its name starts with ``#``.
    """

    databases: DataFrame
    tables: DataFrame
    described: DataFrame
    has_headings: bool = True

    @classmethod
    def from_export(cls, spark: SparkSession, data_dir: str) -> Metastore:
        table_names = ("catalog_databases", "catalog_tables", "described_rows")
        return cls(*(read_table(spark, data_dir, name) for name in table_names))

    @classmethod
    def from_session(
        cls,
        spark: SparkSession,
        databases: Collection[str] = (),
        tables: Collection[str] = (),
    ) -> Metastore:
        """Query the session catalog for the given databases and tables; an empty allowlist means all.

        No table data is read and the current database is unchanged. Temporary views are listed once,
        with an empty database name. Anything that cannot be listed or described is logged and skipped.
        """
        all_db_names = (
            _unquote_identifier(row[0]) for row in spark.sql("SHOW DATABASES").collect()
        )
        db_names = [name for name in all_db_names if not databases or name in databases]

        def show_tables(name: str) -> list:
            return _query_or_skip(
                f"listing {quoted(name)}",
                lambda: spark.sql(f"SHOW TABLES IN {quoted(name)}").collect(),
            )

        listings = zip(
            db_names,
            map_concurrently(spark, show_tables, db_names, _MAX_CONCURRENT_CALLS),
        )
        distinct_tables = {
            ("" if row.isTemporary else database, row.tableName, row.isTemporary)
            for database, listing in listings
            for row in listing
            if not tables or row.tableName in tables
        }
        table_rows = [
            (table_id, *table)
            for table_id, table in enumerate(sorted(distinct_tables), 1)
        ]

        def describe_table(table: tuple) -> list[tuple]:
            table_id, database, name, _ = table
            qualified_name = ".".join(quoted(part) for part in (database, name) if part)
            fields = _query_or_skip(
                f"describing {qualified_name}",
                lambda: spark.table(qualified_name).schema.fields,
            )
            return [
                (table_id, line_no, database, name, *_describe_field(field))
                for line_no, field in enumerate(fields, 1)
            ]

        # Spark returns metadata one table at a time; checkpoint in batches to limit driver memory use.
        described_batches = [literal_rows(spark, [], SCHEMAS["described_rows"])]
        for start in range(0, len(table_rows), _TABLES_PER_CHECKPOINT):
            batch = map_concurrently(
                spark,
                describe_table,
                table_rows[start : start + _TABLES_PER_CHECKPOINT],
                _MAX_CONCURRENT_CALLS,
            )
            column_rows = (row for description in batch for row in description)
            described_batches.append(
                checkpoint(literal_rows(spark, column_rows, SCHEMAS["described_rows"]))
            )
        return cls(
            literal_rows(spark, zip(db_names), SCHEMAS["catalog_databases"]),
            literal_rows(spark, table_rows, SCHEMAS["catalog_tables"]),
            union_all(described_batches),
            has_headings=False,
        )

    def list_databases(self, databases: Collection[str] = ()) -> DataFrame:
        """Return the databases on the allowlist, or all databases if it is empty."""
        return filter_by_allowlist(self.databases, "db_name", databases).select(
            "db_name"
        )

    def list_tables(
        self, databases: Collection[str] = (), tables: Collection[str] = ()
    ) -> DataFrame:
        """Return the tables that pass both allowlists. Temporary views are visible from every database."""
        namespaces = self.list_databases(databases).select(
            F.explode(visible_namespaces()).alias("home")
        )
        if not databases:
            namespaces = namespaces.union(
                literal_rows(
                    namespaces.sparkSession, [(_TEMP_VIEW_NAMESPACE,)], "home string"
                )
            )
        allowed_tables = filter_by_allowlist(
            self.tables, "table_name", tables
        ).withColumn("home", home())
        return balanced_join(
            allowed_tables, namespaces.distinct(), ["home"], "left_semi"
        ).drop("home")

    def describe(self, tables: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the deduplicated column rows for ``tables``, and the tables that have no ``DESCRIBE`` output.

        The output is scanned twice: to find where each table's column list ends, and to read the rows.
        """
        summaries = _summarise_tables(self.described, has_headings=self.has_headings)
        selected_summaries = store(tables.join(summaries, "table_id", "left"))
        column_rows = _with_table_summaries(
            self.described.drop("db_name", "table_name"), selected_summaries
        ).filter("is_column")
        return column_rows.distinct(), selected_summaries.frame.filter(
            F.col("_page").isNull()
        ).select(*tables.columns)


def _query_or_skip(operation: str, query: Callable[[], list]) -> list:
    try:
        return query()
    except (PySparkException, Py4JJavaError) as error:
        log.warning("Skipped, as %s failed: %s", operation, error)
        return []


def _unquote_identifier(name: str) -> str:
    """Remove the backtick quoting that ``SHOW DATABASES`` adds to names such as ``2024_sales``."""
    return name[1:-1].replace("``", "`") if name.startswith("`") else name


def _describe_field(field: StructField) -> tuple[str, str, str | None]:
    """Return a column's name, full type and comment. ``DESCRIBE`` would truncate the type of a wide struct."""
    return (
        field.name,
        field.metadata.get(_DECLARED_TYPE_KEY, field.dataType.simpleString()),
        field.metadata.get("comment"),
    )


def home() -> Column:
    """Return a table's join key for :func:`visible_namespaces`: its database, or the temporary view namespace."""
    return F.when(F.col("is_temporary"), _TEMP_VIEW_NAMESPACE).otherwise(
        F.concat(F.lit("database "), "db_name")
    )


def visible_namespaces() -> Column:
    """Return the namespaces whose tables are visible from a database."""
    return F.array(F.lit(_TEMP_VIEW_NAMESPACE), F.concat(F.lit("database "), "db_name"))


def _page(described: DataFrame) -> Column:
    """Bucket ``line_no`` into an extra join key, so a very long description is split across tasks to avoid skew."""
    return F.expr(f"line_no DIV {settings.TASK_ROWS.of(described.sparkSession)}")


def _summarise_tables(
    described: DataFrame, *aggregates: Column, has_headings: bool = True
) -> DataFrame:
    """Return a row per table and page, with the table's first empty or ``#`` line as ``_end`` and any ``aggregates``."""
    is_heading = F.lit(has_headings) & (
        (F.col("col_name") == "") | F.col("col_name").startswith("#")
    )
    first_heading_line = F.min(F.when(is_heading, F.col("line_no")))
    pages = F.sequence(F.min(_page(described)), F.max(_page(described)))
    summaries = described.groupBy("table_id").agg(
        first_heading_line.alias("_end"), pages.alias("_page"), *aggregates
    )
    return summaries.withColumn("_page", F.explode("_page"))


def _with_table_summaries(
    described: DataFrame, summaries: DataFrame | CheckpointedFrame
) -> DataFrame:
    """Join each row to its table summary, and flag rows before ``_end`` as ``is_column``."""
    joined = measured_join(
        described.withColumn("_page", _page(described)),
        summaries,
        ["table_id", "_page"],
    )
    return joined.withColumn(
        "is_column", F.expr("_end IS NULL OR line_no < _end")
    ).drop("_page", "_end")


def filter_column_rows(described: DataFrame) -> DataFrame:
    """Keep only column rows, dropping headings, table properties and the repeated list of partition columns.

    Rows are not deduplicated, which saves a shuffle when duplicates do not affect the result.
    """
    return (
        _with_table_summaries(described, _summarise_tables(described))
        .filter("is_column")
        .drop("is_column")
    )


def distinct_column_rows(described: DataFrame, *columns: str) -> DataFrame:
    """Select ``table_id``, ``line_no`` and ``columns`` from :func:`filter_column_rows` and deduplicate."""
    return (
        filter_column_rows(described).select("table_id", "line_no", *columns).distinct()
    )


def inventory(described: DataFrame) -> DataFrame:
    """Return all column rows, with ``is_partition`` and ``table_owner`` derived from the sections that follow them.

    The ``DESCRIBE`` output is scanned twice: to find each table's few section markers, and to read all rows.
    """
    is_marker = F.col("col_name").isin("", _PARTITIONS, _PROPERTIES, _OWNER)
    markers = F.sort_array(
        F.collect_set(F.when(is_marker, F.struct("line_no", "col_name", "data_type")))
    )
    summaries = _summarise_tables(described, markers.alias("_marks"))

    def filter_markers(*names: str) -> Column:
        return F.filter("_marks", lambda marker: marker["col_name"].isin(*names))

    properties_start = F.get(filter_markers(_PROPERTIES), 0)["line_no"]
    owner = F.get(
        F.filter(
            filter_markers(_OWNER), lambda marker: marker["line_no"] > properties_start
        ),
        0,
    )["data_type"]
    summaries = summaries.withColumn("table_owner", owner).withColumn(
        "_marks", filter_markers("", _PARTITIONS)
    )
    rows = _with_table_summaries(described, summaries)
    section = F.try_element_at(
        F.filter("_marks", lambda marker: marker["line_no"] < F.col("line_no")),
        F.lit(-1),
    )
    rows = rows.withColumn("is_partition", section["col_name"] == _PARTITIONS).drop(
        "_marks"
    )
    rows = checkpoint(rows.filter("is_column OR is_partition").distinct())

    partition_columns = (
        rows.filter("is_partition")
        .select("table_id", "col_name", "is_partition")
        .distinct()
    )
    column_rows = balanced_join(
        rows.filter("is_column").drop("is_partition"),
        partition_columns,
        ["table_id", "col_name"],
        "left",
    )
    return column_rows.fillna({"is_partition": False}).select(
        *described.columns, "is_partition", "table_owner"
    )
