"""Match legacy tables to platform tables, and match columns within known table pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.functions.names import folded_or_null
from matchframe.functions.scorers import RATIO, TOKEN_SORT
from matchframe.jobs.value_matching import run_value_matching
from matchframe.operators.assignment import optimal_matching
from matchframe.operators.balance import balanced_join
from matchframe.operators.best_match import best_targets
from matchframe.operators.joint_matching import match_jointly
from matchframe.operators.set_overlap import best_overlap
from matchframe.runtime import scratch_folder, store
from matchframe.sources.mapping_history import normalise_history
from matchframe.sources.metastore import filter_column_rows
from matchframe.sources.tables import read_table

_TABLE_PAIR_KEY = ["edw_table", "eap_table"]
TRADE_TABLES = (
    "customer",
    "supplier",
    "part",
    "orders",
    "lineitem",
    "nation",
    "region",
)


def _read_mapped_table_columns(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the legacy (``key``) and platform (``target``) column names for each table pair in the mapping history."""
    table_pairs = store(
        normalise_history(read_table(spark, data_dir, "mapping_history"))
        .select(*_TABLE_PAIR_KEY)
        .dropna()
        .distinct()
    )
    legacy = read_table(spark, data_dir, "schema_extract").select(
        folded_or_null("table_name"), "col_name"
    )
    platform = read_table(spark, data_dir, "data_catalog").select(
        folded_or_null("hive_table"), "hive_field"
    )
    return (
        balanced_join(
            legacy.toDF("edw_table", "key").distinct(), table_pairs, ["edw_table"]
        ),
        balanced_join(
            platform.toDF("eap_table", "target").distinct(), table_pairs, ["eap_table"]
        ),
    )


def table_scoped_best_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each legacy column's best match in the mapped table, with its score ``margin`` over the second best."""
    top_two_matches = best_targets(
        *_read_mapped_table_columns(spark, data_dir),
        TOKEN_SORT,
        k=2,
        scope=_TABLE_PAIR_KEY,
    )
    return top_two_matches.groupBy(
        *_TABLE_PAIR_KEY, F.col("key").alias("col_name")
    ).agg(
        F.min_by("target", "place").alias("hive_field"),
        F.max("score").alias("score"),
        F.when(F.count("*") == 2, F.max("score") - F.min("score")).alias("margin"),
    )


def optimal_column_assignment(
    spark: SparkSession, data_dir: str, *, threshold: int = 70
) -> DataFrame:
    """Return the one-to-one column mapping with the highest total score for each mapped table pair."""
    candidates = best_targets(
        *_read_mapped_table_columns(spark, data_dir),
        RATIO,
        k=None,
        floor=threshold,
        scope=_TABLE_PAIR_KEY,
    )
    matches = optimal_matching(
        candidates.withColumnsRenamed({"key": "left_key", "target": "right_key"}),
        _TABLE_PAIR_KEY,
    )
    match_struct = F.struct(
        F.col("left_key").alias("col_name"),
        F.col("right_key").alias("hive_field"),
        "score",
    )
    assignment = F.sort_array(F.collect_list(match_struct))
    return matches.groupBy(*_TABLE_PAIR_KEY).agg(
        F.sum("score").alias("total_score"), assignment.alias("assignment")
    )


def table_match_by_columns(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.25
) -> DataFrame:
    """Match each legacy table to a platform table by column name overlap, ignoring table names."""
    extract = read_table(spark, data_dir, "schema_extract").dropna(
        subset=["db_name", "table_name"]
    )
    legacy = extract.select(
        F.struct("db_name", "table_name"), folded_or_null("col_name")
    )
    metastore_columns = filter_column_rows(
        read_table(spark, data_dir, "described_rows")
    )
    platform = metastore_columns.select("table_id", folded_or_null("col_name"))
    matches = best_overlap(
        *(df.toDF("id", "member").dropna().distinct() for df in (legacy, platform)),
        threshold,
    )
    return matches.select(
        "left_id.*",
        F.col("right_id").alias("table_id"),
        F.col("shared").cast("int"),
        "overlap",
    )


def joint_table_column_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each legacy column to a catalog field using mutually reinforcing table and column scores.

    Table names are trimmed and lower-cased, and both scores range from 0 to 1. Columns of tables without
    a plausible match are excluded.
    """
    legacy = read_table(spark, data_dir, "schema_extract").select(
        folded_or_null("table_name"), "col_name"
    )
    platform = read_table(spark, data_dir, "data_catalog").select(
        folded_or_null("hive_table"), "hive_field"
    )
    matches = match_jointly(
        *(df.toDF("table", "name").dropna().distinct() for df in (legacy, platform))
    )
    return matches.toDF(
        "table_name",
        "col_name",
        "hive_table",
        "hive_field",
        "table_score",
        "column_score",
    )


def match_columns_by_values_job(
    spark: SparkSession,
    data_dir: str,
    *,
    tables: Sequence[str] = TRADE_TABLES,
    name_threshold: int = 70,
    output_dir: str | None = None,
) -> DataFrame:
    """Find columns in ``tables`` with shared values or similar names, and write them to CSV ranked by overlap."""
    dfs_by_table = {name: read_table(spark, data_dir, name) for name in tables}
    return run_value_matching(
        dfs_by_table,
        output_dir or scratch_folder(spark, "value-matches"),
        name_threshold,
    )
