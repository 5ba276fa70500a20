"""Match tables and their columns jointly, in the spirit of similarity flooding (Melnik et al., ICDE 2002).

A table pair is boosted by well-matched columns and penalized by stronger competing matches for either table. A
column pair is boosted by its own table pair, and by the best table pair containing the same two column names. The
scores are updated alternately until they converge. Names are compared without inner vowels to match abbreviations.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchframe.functions.names import (
    strip_inner_vowels,
    sorted_words,
    split_camel_case,
)
from matchframe.functions.scorers import RATIO, similarity
from matchframe.operators.balance import balanced_join, measured_join
from matchframe.operators.best_match import best_targets
from matchframe.operators.set_overlap import best_overlap
from matchframe.operators.shape import first_per_group, union_all
from matchframe.operators.similarity_join import distinct_keys, similar_keys
from matchframe.runtime import (
    CheckpointedFrame,
    run_concurrently,
    store,
    checkpoint_all,
)

_TABLE_NAME_COLUMNS = ["left_table", "right_table"]
_TABLE_ID_COLUMNS = ["left_id", "right_id"]
_NAME_COLUMNS = ["key", "target"]
# Weight of name similarity in table pair and column pair scores; the rest comes from propagated scores.
_TABLE_NAME_WEIGHT = 0.4
_COLUMN_NAME_WEIGHT = 0.7
_MIN_TOLERANCE = 1e-5


def match_jointly(
    left: DataFrame,
    right: DataFrame,
    *,
    table_threshold: float = 80,
    overlap_threshold: float = 0.3,
    column_threshold: int = 60,
    tolerance: float = 0.005,
) -> DataFrame:
    """Return the best match for each left column, given each side's distinct rows of ``table`` and ``name``.

    Two tables are candidates if the edit similarity of their names meets ``table_threshold``, or if the right one
    has the highest column name overlap with the left one and meets ``overlap_threshold``. Columns of candidate
    tables need a token sort ratio of at least ``column_threshold``. The result has ``left_table``, ``left_name``,
    ``right_table``, ``right_name``, and ``table_score`` and ``column_score`` between 0 and 1.

    Iteration stops when no table score changes by more than ``tolerance``. The weights propagate at most 54% of a
    change to the next iteration, which guarantees convergence.
    """
    if tolerance < _MIN_TOLERANCE:
        raise ValueError(
            f"Scores are rounded, so tolerance must be at least {_MIN_TOLERANCE}"
        )
    normalized_sides = (
        side.withColumn(
            "wording", sorted_words(strip_inner_vowels(split_camel_case("name")))
        )
        for side in (left, right)
    )
    left, right = (
        side.frame.filter("wording != ''") for side in checkpoint_all(*normalized_sides)
    )
    candidates = _with_ids(
        _candidate_tables(left, right, table_threshold, overlap_threshold), "pair"
    )
    keys = balanced_join(
        left.select("table", "wording").toDF("left_table", "key"),
        candidates,
        ["left_table"],
    )
    targets = balanced_join(
        right.select("table", "wording").toDF("right_table", "target"),
        candidates,
        ["right_table"],
    )
    sides = (
        side.select("pair", name).distinct()
        for side, name in zip((keys, targets), _NAME_COLUMNS)
    )
    links = _with_ids(
        best_targets(*sides, RATIO, k=None, floor=column_threshold, scope=["pair"]),
        "link",
    )

    # These are reshuffled on every iteration, so encode names as integer IDs until the scores converge.
    tables, columns = run_concurrently(
        left.sparkSession,
        lambda: _encode_table_pairs(candidates),
        lambda: _encode_column_pairs(links),
    )
    while tables.metrics.get("change", math.inf) > tolerance:
        tables = store(
            _table_scores(tables, _column_scores(columns, tables)),
            change="coalesce(max(change), 0)",
        )

    table_scores = measured_join(
        candidates.frame.select("pair", *_TABLE_NAME_COLUMNS), tables, ["pair"]
    )
    table_scores = candidates.bounding(
        table_scores.select("pair", *_TABLE_NAME_COLUMNS, "table_score")
    )
    scored_pairs = balanced_join(
        _column_scores(columns, tables), table_scores, ["pair"], keys=columns.frame
    )
    order_by = [-F.col("column_score"), "right_table", "target"]
    best_matches = first_per_group(
        scored_pairs.drop("pair", "key_id"), ["left_table", "key"], order_by
    )
    right_names = (
        right.groupBy("table", "wording")
        .agg(F.min("name"))
        .toDF("right_table", "target", "right_name")
    )
    left_names = left.select("table", "wording", "name").toDF(
        "left_table", "key", "left_name"
    )
    result_df = balanced_join(
        left_names,
        best_matches.join(right_names, ["right_table", "target"]),
        ["left_table", "key"],
    )
    return result_df.select(
        "left_table",
        "left_name",
        "right_table",
        "right_name",
        "table_score",
        "column_score",
    )


def _candidate_tables(
    left: DataFrame, right: DataFrame, name_threshold: float, overlap_threshold: float
) -> DataFrame:
    """Return candidate table pairs with the larger column count as ``width`` and name similarity as initial score."""

    def summarize_tables(columns: DataFrame, side: str) -> DataFrame:
        column_counts = columns.groupBy("table").agg(
            F.count_distinct("wording").alias("width")
        )
        return column_counts.select("table", "width", strip_inner_vowels("table")).toDF(
            f"{side}_table", f"{side}_width", f"{side}_key"
        )

    left_tables, right_tables = checkpoint_all(
        summarize_tables(left, "left"), summarize_tables(right, "right")
    )

    def match_by_name() -> DataFrame:
        keys = distinct_keys(left_tables.frame, "left_key"), distinct_keys(
            right_tables.frame, "right_key"
        )
        pairs = similar_keys(*keys, name_threshold)
        return balanced_join(
            balanced_join(left_tables.frame, pairs, ["left_key"]),
            right_tables,
            ["right_key"],
        ).select(*_TABLE_NAME_COLUMNS)

    def match_by_column_overlap() -> DataFrame:
        column_sets = (
            side.select("table", "wording").toDF("id", "member").distinct()
            for side in (left, right)
        )
        return (
            best_overlap(*column_sets, overlap_threshold)
            .select("left_id", "right_id")
            .toDF(*_TABLE_NAME_COLUMNS)
        )

    pairs = union_all(
        run_concurrently(left.sparkSession, match_by_name, match_by_column_overlap)
    ).distinct()
    enriched_pairs = balanced_join(
        balanced_join(pairs, left_tables, ["left_table"]), right_tables, ["right_table"]
    )
    name_score = similarity("left_key", "right_key") / 100
    width = F.greatest("left_width", "right_width").alias("width")
    return enriched_pairs.select(
        *_TABLE_NAME_COLUMNS, width, name_score.alias("name_score")
    ).withColumn("table_score", F.col("name_score"))


def _with_ids(frame: DataFrame, name: str) -> CheckpointedFrame:
    return store(frame.withColumn(name, F.monotonically_increasing_id()))


def _encode_table_pairs(candidates: CheckpointedFrame) -> CheckpointedFrame:
    """Replace the table names in each candidate pair with integer IDs."""
    encoded_df = candidates.frame
    for name_column, id_column in zip(_TABLE_NAME_COLUMNS, _TABLE_ID_COLUMNS):
        table_ids = candidates.frame.groupBy(name_column).agg(
            F.min("pair").alias(id_column)
        )
        encoded_df = balanced_join(
            encoded_df,
            candidates.bounding(table_ids),
            [name_column],
            keys=candidates.frame,
        )
    return store(encoded_df.drop(*_TABLE_NAME_COLUMNS))


def _encode_column_pairs(links: CheckpointedFrame) -> CheckpointedFrame:
    """Assign a ``key_id`` to each left name, and a ``names_id`` to each name pair found in multiple table pairs."""
    name_pairs = links.frame.groupBy(*_NAME_COLUMNS).agg(
        F.min("link").alias("link"), F.count("*").alias("uses")
    )
    name_ids = name_pairs.selectExpr(
        *_NAME_COLUMNS,
        "min(link) OVER (PARTITION BY key) AS key_id",
        "if(uses > 1, link, null) AS names_id",
    )
    return store(
        balanced_join(links.frame.drop("link"), links.bounding(name_ids), _NAME_COLUMNS)
    )


def _with_confidence(tables: CheckpointedFrame) -> DataFrame:
    """Compute each table pair's confidence (``belief``): its score times its ratio to either table's best score."""
    joined_df = tables.frame
    for id_column in _TABLE_ID_COLUMNS:
        best_scores = tables.frame.groupBy(id_column).agg(
            F.max("table_score").alias(f"{id_column}_best")
        )
        joined_df = balanced_join(
            joined_df, tables.bounding(best_scores), [id_column], keys=tables.frame
        )
    confidence = F.try_divide(
        F.pow("table_score", 2),
        F.greatest(*(f"{id_column}_best" for id_column in _TABLE_ID_COLUMNS)),
    )
    return joined_df.select("pair", F.coalesce(confidence, F.lit(0.0)).alias("belief"))


def _column_scores(columns: CheckpointedFrame, tables: CheckpointedFrame) -> DataFrame:
    """Score column pairs from their name similarity, table pair confidence and ``precedent``.

    ``precedent`` is the highest confidence of any table pair containing the same pair of column names.
    """
    confidences = tables.bounding(_with_confidence(tables))
    repeated_pairs = columns.frame.filter("names_id IS NOT NULL")
    unique_pairs = columns.frame.filter("names_id IS NULL")
    max_confidences = (
        balanced_join(repeated_pairs, confidences, ["pair"])
        .groupBy("names_id")
        .agg(F.max("belief").alias("precedent"))
    )
    enriched_pairs = balanced_join(
        repeated_pairs, columns.bounding(max_confidences), ["names_id"]
    )
    combined_df = enriched_pairs.unionByName(unique_pairs, allowMissingColumns=True)
    joined_df = balanced_join(combined_df, confidences, ["pair"], keys=columns.frame)
    score = _weighted_average(
        F.col("score") / 100,
        (F.col("belief") + F.coalesce("precedent", "belief")) / 2,
        _COLUMN_NAME_WEIGHT,
    )
    return joined_df.select(
        "pair", "key_id", *_NAME_COLUMNS, score.alias("column_score")
    )


def _table_scores(tables: CheckpointedFrame, columns: DataFrame) -> DataFrame:
    """Return updated table scores and their ``change``. Sums use decimals so summation order cannot affect ties."""
    best_scores = columns.groupBy("pair", "key_id").agg(
        F.max("column_score").cast("decimal(7, 6)").alias("score")
    )
    table_aggs = (
        F.max(name).alias(name)
        for name in (*_TABLE_ID_COLUMNS, "width", "name_score", "table_score")
    )
    combined_df = best_scores.unionByName(tables.frame, allowMissingColumns=True)
    aggregated_df = combined_df.groupBy("pair").agg(
        *table_aggs, F.sum("score").cast("double").alias("matched")
    )
    score = _weighted_average(
        F.col("name_score"),
        F.coalesce("matched", F.lit(0)) / F.col("width"),
        _TABLE_NAME_WEIGHT,
    )
    updates = {"change": F.abs(score - F.col("table_score")), "table_score": score}
    return aggregated_df.withColumns(updates).drop("matched")


def _weighted_average(
    name_score: Column, propagated_score: Column, name_weight: float
) -> Column:
    return F.round(name_weight * name_score + (1 - name_weight) * propagated_score, 6)
