"""Match names between two large datasets: the legacy extract and the platform's data catalog."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.functions.edit import edit_score
from matchframe.functions.names import has_words, sorted_words
from matchframe.functions.scorers import TOKEN_SORT
from matchframe.jobs.rematch import run_rematch
from matchframe.jobs.stored_crosswalk import StoredCrosswalk
from matchframe.operators.assignment import greedy_matching, mutual_best
from matchframe.operators.balance import balanced_join
from matchframe.operators.best_match import best_match
from matchframe.operators.join_size import estimate_join_sizes
from matchframe.operators.near_best import approx_best_targets
from matchframe.operators.shape import first_per_group, union_all
from matchframe.operators.similarity_join import (
    distinct_keys,
    index_keys,
    similar_keys,
    similar_keys_by_ratio,
)
from matchframe.runtime import scratch_folder
from matchframe.sources.csv_files import write_ranked_csv
from matchframe.sources.tables import read_table

_CROSSWALK_NAMES = {
    "left_key": "col_name",
    "right_key": "hive_field",
    "left_rows": "legacy_rows",
    "right_rows": "catalog_rows",
}
_TIERS = ["same", "words", "similar", "none"]


def read_distinct_names(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct legacy and platform column names, with their row counts."""
    legacy = distinct_keys(read_table(spark, data_dir, "schema_extract"), "col_name")
    return legacy, distinct_keys(
        read_table(spark, data_dir, "data_catalog"), "hive_field"
    )


def similar_names_across_systems(
    spark: SparkSession, data_dir: str, *, threshold: float = 85
) -> DataFrame:
    """Return every pair of similarly spelled names, with the row count for each name."""
    pairs = similar_keys(
        *read_distinct_names(spark, data_dir), threshold
    ).withColumnsRenamed(_CROSSWALK_NAMES)
    return pairs.select(
        "col_name", "hive_field", "distance", "score", "legacy_rows", "catalog_rows"
    )


def approx_fuzzy_join(
    spark: SparkSession, data_dir: str, *, threshold: float = 80
) -> DataFrame:
    """Return the crosswalk at a lower similarity threshold.

    A few misses would be acceptable, but the join is exact: one naming convention could make a heuristic miss all pairs.
    """
    pairs = similar_keys(
        *read_distinct_names(spark, data_dir), threshold
    ).withColumnsRenamed(_CROSSWALK_NAMES)
    return pairs.select("col_name", "hive_field", "distance", "score")


def approx_best_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each legacy name's best platform match if a close one exists, or a cheap approximation otherwise."""
    legacy, platform = read_distinct_names(spark, data_dir)
    matches = approx_best_targets(legacy, platform.withColumnRenamed("key", "target"))
    return matches.toDF("col_name", "matchedCols", "maxScore")


def best_match_both_large(
    spark: SparkSession,
    data_dir: str,
    *,
    scorer: str = TOKEN_SORT,
    output_dir: str | None = None,
    single_file: bool | None = None,
) -> DataFrame:
    """Write every extract row with its exact best match in the whole catalog to CSV, sorted by descending score.

    Ties are broken by the lowest ``entry_id``. Unless ``single_file`` is set, an explicit ``output_dir`` gets one part
    file and the default scratch directory gets several.
    """
    extract, catalog = (
        read_table(spark, data_dir, name) for name in ("schema_extract", "data_catalog")
    )
    matched = best_match(
        extract, catalog, "col_name", "hive_field", scorer, precedence="entry_id"
    )
    single_file = output_dir is not None if single_file is None else single_file
    output_dir = output_dir or scratch_folder(spark, "best-matches")
    return write_ranked_csv(matched, output_dir, "maxScore", single_file=single_file)


def rematch_after_review_job(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = 70,
    output_dir: str | None = None,
) -> DataFrame:
    """Keep confirmed matches, and propose the best unreviewed platform match for each remaining legacy name."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("schema_extract", "data_catalog", "match_reviews")
    )
    return run_rematch(
        *tables, output_dir or scratch_folder(spark, "rematch"), threshold
    )


def approx_join_size(
    spark: SparkSession, data_dir: str, *, thresholds: Sequence[int] = (50, 70, 85)
) -> DataFrame:
    """Estimate the row count of the fuzzy join between the extract and the catalog, without running it."""
    return estimate_join_sizes(*read_distinct_names(spark, data_dir), thresholds)


def word_order_fuzzy_join(
    spark: SparkSession, data_dir: str, *, threshold: int = 90
) -> DataFrame:
    """Return every pair of names with similar tokens, ignoring token order and punctuation."""
    names_with_tokens = (
        names.filter(has_words("key")) for names in read_distinct_names(spark, data_dir)
    )
    return similar_keys_by_ratio(*names_with_tokens, threshold).withColumnsRenamed(
        _CROSSWALK_NAMES
    )


def names_without_match(
    spark: SparkSession, data_dir: str, *, threshold: float = 85
) -> DataFrame:
    """Return the names from either system that have no fuzzy match in the other."""
    keys_by_side = dict(
        zip(("legacy", "platform"), index_keys(*read_distinct_names(spark, data_dir)))
    )
    pairs = (
        similar_keys(*keys_by_side.values(), threshold)
        .select("left_key", "right_key")
        .toDF(*keys_by_side)
    )
    matched = pairs.unpivot([], list(keys_by_side), "side", "name").distinct()
    names = union_all(
        keys.frame.select(F.lit(side), "key", "rows").toDF("side", "name", "n_rows")
        for side, keys in keys_by_side.items()
    )
    return balanced_join(names, matched, ["side", "name"], "left_anti")


def mutual_best_matches(
    spark: SparkSession, data_dir: str, *, threshold: float = 85
) -> DataFrame:
    """Return pairs of names that are each other's best match, and so are safe to map automatically."""
    return mutual_best(
        similar_keys(*read_distinct_names(spark, data_dir), threshold)
    ).withColumnsRenamed(_CROSSWALK_NAMES)


def one_to_one_assignment(
    spark: SparkSession, data_dir: str, *, threshold: float = 80
) -> DataFrame:
    """Greedily match legacy and platform names one-to-one, in descending score order."""
    return greedy_matching(
        similar_keys(*read_distinct_names(spark, data_dir), threshold)
    ).withColumnsRenamed(_CROSSWALK_NAMES)


def match_cascade(
    spark: SparkSession, data_dir: str, *, threshold: float = 85
) -> DataFrame:
    """Match each legacy name using the strictest rule that finds a platform name.

    The tiers are ``same`` (equal ignoring case), ``words`` (same tokens), ``similar`` (fuzzy match) and ``none``.
    """
    legacy, platform = index_keys(*read_distinct_names(spark, data_dir))
    fuzzy_matches = similar_keys(legacy, platform, threshold)
    fuzzy_matches = fuzzy_matches.withColumn(
        "tier", F.when(F.col("distance") == 0, "same").otherwise("similar")
    )

    def tokenize_keys(keys: DataFrame, key_alias: str) -> DataFrame:
        return keys.select(
            F.col("key").alias(key_alias), sorted_words("key").alias("words")
        ).filter(F.col("words") != "")

    token_matches = balanced_join(
        tokenize_keys(legacy.frame, "left_key"),
        tokenize_keys(platform.frame, "right_key"),
        ["words"],
    )
    candidates = [
        fuzzy_matches.select("left_key", "tier", "right_key", "score"),
        token_matches.select(
            "left_key", F.lit("words"), "right_key", edit_score("left_key", "right_key")
        ),
        legacy.frame.select("key", F.lit("none"), F.lit(None), F.lit(None)),
    ]
    candidates = union_all(
        df.toDF("col_name", "tier", "hive_field", "score") for df in candidates
    )
    tier_rank = F.array_position(F.lit(_TIERS), F.col("tier"))
    return first_per_group(
        candidates, ["col_name"], [tier_rank, -F.col("score"), "hive_field"]
    )


def two_key_fuzzy_join(
    spark: SparkSession,
    data_dir: str,
    *,
    table_threshold: float = 80,
    column_threshold: float = 70,
) -> DataFrame:
    """Fuzzy join legacy columns to catalog entries on both table name and column name.

    Table names are matched first. Each legacy table's columns are then compared only with its matched tables' entries.
    """
    extract = read_table(spark, data_dir, "schema_extract")
    entries = read_table(spark, data_dir, "data_catalog").select(
        "entry_id", "hive_table", "hive_field"
    )
    table_pairs = similar_keys(
        distinct_keys(extract, "table_name"),
        distinct_keys(entries, "hive_table"),
        table_threshold,
    )
    table_pairs = table_pairs.select("left_key", "right_key", "score").toDF(
        "table_name", "hive_table", "table_score"
    )
    candidates = balanced_join(entries, table_pairs, ["hive_table"]).select(
        "table_name", *entries.columns, "table_score"
    )
    candidates = candidates.distinct().withColumnRenamed("hive_field", "key")

    legacy_columns = (
        extract.select("table_name", F.col("col_name").alias("key")).dropna().distinct()
    )
    matches = similar_keys(legacy_columns, candidates, column_threshold, ["table_name"])
    return matches.drop("distance").toDF(
        "table_name", "col_name", *entries.columns, "table_score", "column_score"
    )


def incremental_fuzzy_join(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = 90,
    second_load_from: str = "2024-06-01",
    output_dir: str | None = None,
) -> DataFrame:
    """Store the crosswalk for rows that arrived before ``second_load_from``, then load the rest incrementally."""
    extract, catalog = (
        read_table(spark, data_dir, name) for name in ("schema_extract", "data_catalog")
    )
    cutoff = F.lit(second_load_from).cast("timestamp_ntz")
    in_initial_extract = F.col("landed_at") < cutoff
    in_initial_catalog = F.col("updated_at").isNull() | (F.col("updated_at") < cutoff)
    crosswalk = StoredCrosswalk(
        spark, output_dir or scratch_folder(spark, "crosswalk"), threshold
    )
    crosswalk.apply_load(
        1, extract.filter(in_initial_extract), catalog.filter(in_initial_catalog)
    )
    crosswalk.apply_load(
        2, extract.filter(~in_initial_extract), catalog.filter(~in_initial_catalog)
    )
    return crosswalk.read()
