"""Match the manually maintained worklist of unmatched columns against the legacy extract, catalog and metastore."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchframe.functions.scorers import PARTIAL, RATIO, SCORERS, TOKEN_SET, TOKEN_SORT
from matchframe.jobs.backfill import backfill_best_matches
from matchframe.operators.balance import SIDES, balanced_join
from matchframe.operators.best_match import best_match, best_targets, distinct_targets
from matchframe.operators.shape import limit_rows
from matchframe.operators.similarity_join import (
    all_pairs,
    distinct_keys,
    fuzzy_join,
    similar_keys,
    top_fuzzy_pairs,
)
from matchframe.runtime import checkpoint, literal_rows, scratch_folder
from matchframe.sources.metastore import filter_column_rows
from matchframe.sources.tables import read_table

_NOTE_COLUMNS = (
    "duplicate_tables_found",
    "internal_verification",
    "confirmation_received",
)


def _read_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "unmatched_columns").select(
        "row_no", "column_name"
    )


def _read_extract_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "schema_extract").select("line_id", "col_name")


def _read_catalog_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "data_catalog").select("entry_id", "hive_field")


def worklist_fuzzy_join(
    spark: SparkSession, data_dir: str, *, threshold: float = 70
) -> DataFrame:
    """Fuzzy join the extract to the worklist on column name."""
    extract, worklist = (
        read_table(spark, data_dir, name)
        for name in ("schema_extract", "unmatched_columns")
    )
    return fuzzy_join(
        extract,
        worklist,
        "col_name",
        "column_name",
        threshold,
        right_exclude=_NOTE_COLUMNS,
    )


def all_pairs_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross join the worklist with the platform databases to build a checklist for the owning teams."""
    worklist, databases = (
        read_table(spark, data_dir, name)
        for name in ("unmatched_columns", "catalog_databases")
    )
    return all_pairs(worklist, databases, left_exclude=_NOTE_COLUMNS)


def top_matches_preview(
    spark: SparkSession, data_dir: str, *, threshold: float = 50, n: int = 5
) -> DataFrame:
    """Return the top ``n`` matches between the extract and the worklist without computing the full fuzzy join."""
    input_dfs = (
        reader(spark, data_dir).toDF("id", "key")
        for reader in (_read_extract_lines, _read_worklist)
    )
    rank = F.row_number().over(Window.orderBy(F.desc("score"), "left_id", "right_id"))
    top_pairs = top_fuzzy_pairs(*input_dfs, threshold, n).select(
        rank, "left_id", "right_id", "left_key", "right_key", "score"
    )
    return top_pairs.toDF(
        "place", "line_id", "row_no", "col_name", "column_name", "score"
    )


def threshold_sweep(
    spark: SparkSession, data_dir: str, *, min_threshold: int = 50, step: int = 5
) -> DataFrame:
    """Count the pairs, extract lines and worklist rows that the fuzzy join would match at each threshold.

    All counts come from a single join of distinct names at ``min_threshold``, weighted by their row counts.
    """
    lines = _read_extract_lines(spark, data_dir)
    worklist = _read_worklist(spark, data_dir)
    pairs = similar_keys(
        distinct_keys(lines, "col_name"),
        distinct_keys(worklist, "column_name"),
        min_threshold,
    )
    pairs = checkpoint(pairs.withColumn("level", F.floor("score").cast("int")))
    counts = literal_rows(
        spark, [(100, "pairs", 0)], "level int, measure string, n bigint"
    )
    counts = counts.union(
        pairs.select("level", F.lit("pairs"), F.col("left_rows") * F.col("right_rows"))
    )
    for side in SIDES:
        max_levels = pairs.groupBy(f"{side}_key", f"{side}_rows").agg(
            F.max("level").alias("level")
        )
        counts = counts.union(
            max_levels.select("level", F.lit(f"{side}_rows"), f"{side}_rows")
        )
    threshold_counts = counts.withColumn(
        "threshold", F.explode(F.sequence(F.lit(min_threshold), "level", F.lit(step)))
    )
    return (
        threshold_counts.groupBy("threshold")
        .pivot("measure", ["pairs", "left_rows", "right_rows"])
        .sum("n")
        .fillna(0)
    )


def capped_trial_match(
    spark: SparkSession, data_dir: str, *, cap: int = 1000
) -> DataFrame:
    """Match the first ``cap`` extract lines against the first ``cap`` catalog entries as a deterministic trial run."""
    lines = limit_rows(_read_extract_lines(spark, data_dir), cap, ["line_id"])
    entries = limit_rows(_read_catalog_entries(spark, data_dir), cap, ["entry_id"])
    return best_match(
        lines, entries, "col_name", "hive_field", TOKEN_SORT, precedence="entry_id"
    )


def best_match_large_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each worklist row to the most similar field in a catalog of any size."""
    worklist = _read_worklist(spark, data_dir)
    entries = _read_catalog_entries(spark, data_dir)
    return best_match(
        worklist, entries, "column_name", "hive_field", RATIO, precedence="entry_id"
    )


def best_match_partial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each catalog entry to the worklist name with the highest partial (substring) similarity."""
    entries = _read_catalog_entries(spark, data_dir)
    worklist = _read_worklist(spark, data_dir)
    return best_match(
        entries, worklist, "hive_field", "column_name", PARTIAL, precedence="row_no"
    )


def best_match_token_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each extract line to the worklist name with the highest token set similarity."""
    lines = _read_extract_lines(spark, data_dir)
    worklist = _read_worklist(spark, data_dir)
    return best_match(
        lines, worklist, "col_name", "column_name", TOKEN_SET, precedence="row_no"
    )


def resumable_match_backfill(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Backfill each extract line's best worklist match by month. Reruns skip completed months."""
    extract = read_table(spark, data_dir, "schema_extract")
    worklist = _read_worklist(spark, data_dir)
    return backfill_best_matches(
        extract, worklist, output_dir or scratch_folder(spark, "backfill")
    )


def top_candidates(spark: SparkSession, data_dir: str, *, k: int = 5) -> DataFrame:
    """Return each worklist row's ``k`` most similar metastore column names, with the number of tables using each."""
    worklist = _read_worklist(spark, data_dir).toDF("row_no", "key")
    table_columns = (
        filter_column_rows(read_table(spark, data_dir, "described_rows"))
        .select("table_id", "col_name")
        .distinct()
    )
    targets = table_columns.groupBy(F.col("col_name").alias("target")).agg(
        F.count("*").alias("n_tables")
    )
    ranked = balanced_join(
        worklist,
        best_targets(worklist.select("key").distinct(), targets, TOKEN_SORT, k=k),
        ["key"],
    )
    return ranked.select(
        "row_no", "place", F.col("target").alias("col_name"), "score", "n_tables"
    )


def scorer_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scorer's best catalog field per worklist row, and the largest number of scorers that agree."""
    worklist = _read_worklist(spark, data_dir).toDF("row_no", "key")
    input_dfs = worklist.select("key").distinct(), distinct_targets(
        _read_catalog_entries(spark, data_dir), "hive_field", "entry_id"
    )
    per_scorer_dfs = (
        df.withColumn("scorer", F.explode(F.lit(list(SCORERS)))) for df in input_dfs
    )
    matches = best_targets(*per_scorer_dfs, F.col("scorer"), scope=["scorer"])

    match_cols = [f"by_{scorer.replace('-', '_')}" for scorer in SCORERS]
    pivoted = (
        matches.groupBy("key")
        .pivot("scorer", list(SCORERS))
        .agg(F.max("target"))
        .toDF("key", *match_cols)
    )
    votes = F.greatest(
        *(
            sum((F.col(name) == F.col(other)).cast("int") for other in match_cols)
            for name in match_cols
        )
    )
    return balanced_join(worklist, pivoted, ["key"], "left").select(
        "row_no", *match_cols, votes.alias("votes")
    )
