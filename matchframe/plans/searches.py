"""Search the metastore export and the data catalog for terms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.functions.scorers import PARTIAL, RATIO, TOKEN_SORT
from matchframe.jobs.catalog_search import (
    resolve_allowed_databases,
    resolve_allowed_tables,
    run_catalog_search,
    run_saved_searches,
)
from matchframe.operators.balance import balanced_join
from matchframe.operators.best_match import best_targets
from matchframe.operators.term_match import term_hits
from matchframe.runtime import scratch_folder, spread
from matchframe.sources.metastore import Metastore, filter_column_rows
from matchframe.sources.tables import read_table

# Legacy column names and business phrases to search for by default.
DEFAULT_SEARCH_TERMS = ("OTHR_DEST_TX", "CUST_SEG_DN")
DEFAULT_SEARCH_PHRASES = ("customer segment", "other destination", "curency code")


def catalog_search_job(
    spark: SparkSession,
    data_dir: str,
    *,
    terms: Sequence[str] = DEFAULT_SEARCH_TERMS,
    output_dir: str | None = None,
) -> DataFrame:
    """Rank every column of the exported metastore against ``terms``, ignoring word order, and write the ranking."""
    params = {"databases": [], "tables": [], "columns": terms, "singleFile": False}
    output_dir = output_dir or scratch_folder(spark, "catalog-search")
    return run_catalog_search(
        spark, params, output_dir, TOKEN_SORT, Metastore.from_export(spark, data_dir)
    )


def saved_searches_job(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Run every saved search against the exported metastore, writing one CSV folder per request."""
    requests = read_table(spark, data_dir, "search_requests")
    metastore = Metastore.from_export(spark, data_dir)
    return run_saved_searches(
        requests, metastore, output_dir or scratch_folder(spark, "saved-searches")
    )


def list_databases_and_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the databases and tables in scope for each saved search.

    A database with no allowed tables gets one row with a null table.
    """
    metastore = Metastore.from_export(spark, data_dir)
    join_keys = ["request_id", "db_name"]
    databases = resolve_allowed_databases(
        read_table(spark, data_dir, "search_requests"), metastore
    )
    tables = resolve_allowed_tables(databases, metastore).select(
        *join_keys, "table_id", "table_name", "is_temporary"
    )
    non_empty_databases = (
        tables.filter(~F.col("is_temporary")).select(*join_keys).distinct()
    )
    empty_databases = balanced_join(
        databases.select(*join_keys), non_empty_databases, join_keys, "left_anti"
    )
    return tables.unionByName(empty_databases, allowMissingColumns=True)


def term_hits_by_database(
    spark: SparkSession, data_dir: str, *, threshold: int = 80
) -> DataFrame:
    """Count the columns that fuzzy-match each saved search term, and the tables containing them, per database."""
    terms = (
        read_table(spark, data_dir, "search_requests")
        .select(F.explode("terms").alias("target"))
        .distinct()
    )
    described_rows = read_table(spark, data_dir, "described_rows")
    columns = filter_column_rows(described_rows).select(
        "db_name", "table_id", "line_no", F.col("col_name").alias("key")
    )
    hits = best_targets(
        columns.select("key").distinct(), terms, RATIO, k=None, floor=threshold
    )
    return (
        balanced_join(columns, hits, ["key"])
        .distinct()
        .groupBy("db_name", F.col("target").alias("term"))
        .agg(
            F.count("*").alias("n_columns"),
            F.count_distinct("table_id").alias("n_tables"),
            F.max("score").alias("best_score"),
        )
    )


def description_search(
    spark: SparkSession,
    data_dir: str,
    *,
    phrases: Sequence[str] = DEFAULT_SEARCH_PHRASES,
    threshold: int = 85,
) -> DataFrame:
    """Find catalog entries with a fuzzy match for any of ``phrases`` anywhere in the full description."""
    entries = spread(read_table(spark, data_dir, "data_catalog"))
    hits = term_hits(entries, "description", phrases, PARTIAL, threshold)
    return hits.select("entry_id", "term", "hive_field", "score").distinct()
