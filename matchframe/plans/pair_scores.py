"""Score name pairs and evaluate the scorers against manual review labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchframe.functions.edit import edit_distance, edit_score
from matchframe.functions.names import normalised, sorted_words
from matchframe.functions.scorers import (
    PARTIAL,
    RATIO,
    SCORERS,
    TOKEN_SET,
    TOKEN_SORT,
    similarity,
)
from matchframe.runtime import literal_rows, scratch_folder, spread
from matchframe.sources.csv_files import (
    read_whole_files,
    with_file_order,
    write_ranked_csv,
)
from matchframe.sources.tables import read_table

_NAME_COLUMNS = ("source_name", "target_name")


def _read_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "match_reviews"))


def normalise_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match keys and entry count for each distinct catalog field name."""
    entries = read_table(spark, data_dir, "data_catalog").dropna(subset="hive_field")
    entry_counts = entries.groupBy("hive_field").agg(
        F.count_distinct("entry_id").alias("entries")
    )
    return entry_counts.select(
        "hive_field",
        normalised("hive_field").alias("normalised"),
        normalised("hive_field", keep_underscore=True).alias("with_underscores"),
        sorted_words("hive_field").alias("sorted_words"),
        "entries",
    )


def score_pairs_edit(
    spark: SparkSession, data_dir: str, *, threshold: float = 70
) -> DataFrame:
    """Compute each pair's edit distance and score, and flag whether the score meets ``threshold``."""
    distances = _read_reviews(spark, data_dir).withColumn(
        "distance", edit_distance(*_NAME_COLUMNS)
    )
    scored = distances.select(
        "review_id", "distance", edit_score(*_NAME_COLUMNS, "distance").alias("score")
    )
    return scored.withColumn(
        "passes", F.coalesce(F.col("score") >= threshold, F.lit(False))
    )


def score_pairs_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pair's full-string similarity ratio."""
    return _read_reviews(spark, data_dir).select(
        "review_id", similarity(*_NAME_COLUMNS, RATIO).alias("score")
    )


def score_pairs_partial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pair's partial ratio: the best match of the shorter name against a substring of the longer."""
    return _read_reviews(spark, data_dir).select(
        "review_id", similarity(*_NAME_COLUMNS, PARTIAL).alias("score")
    )


def score_pairs_token_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pair's token sort ratio, which ignores word order, with and without splitting on underscores."""
    return _read_reviews(spark, data_dir).select(
        "review_id",
        similarity(*_NAME_COLUMNS, TOKEN_SORT).alias("score"),
        similarity(*_NAME_COLUMNS, TOKEN_SORT, keep_underscore=True).alias(
            "score_with_underscores"
        ),
    )


def score_pairs_token_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pair's token set ratio, which tolerates duplicate and extra tokens."""
    return _read_reviews(spark, data_dir).select(
        "review_id", similarity(*_NAME_COLUMNS, TOKEN_SET).alias("score")
    )


def scorer_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 for all five scorers at thresholds 0, 5, ..., 100.

    ``is_best`` flags each scorer's best threshold by F1. Pairs are scored once and counted by integer score,
    so only the resulting histogram is exploded by threshold.
    """
    score_exprs = {
        "edit": F.floor(edit_score(*_NAME_COLUMNS)),
        **{name: similarity(*_NAME_COLUMNS, name) for name in SCORERS},
    }
    labelled_pairs = (
        _read_reviews(spark, data_dir)
        .dropna(subset=["accepted", *_NAME_COLUMNS])
        .withColumns(score_exprs)
    )
    unpivoted = labelled_pairs.unpivot("accepted", list(score_exprs), "scorer", "score")
    histogram = unpivoted.groupBy("scorer", "score", "accepted").count()
    # Add a zero-count bin per scorer so it appears in the report even when there are no labelled pairs.
    histogram = histogram.union(
        literal_rows(
            spark,
            [(name, 0, True, 0) for name in score_exprs],
            histogram.schema.toDDL(),
        )
    )

    predicted = F.coalesce(F.col("score") >= F.col("threshold"), F.lit(False))
    accepted = F.col("accepted")
    outcomes = {
        "true_pos": predicted & accepted,
        "false_pos": predicted & ~accepted,
        "false_neg": ~predicted & accepted,
    }
    true_pos, false_pos, false_neg = map(F.col, outcomes)
    f1_window = Window.partitionBy("scorer").orderBy(
        F.desc_nulls_last("f1"), F.desc("threshold")
    )
    return (
        histogram.withColumn("threshold", F.explode(F.lit(list(range(0, 101, 5)))))
        .groupBy("scorer", "threshold")
        .agg(
            *(
                F.sum(F.col("count") * outcome.cast("int")).alias(name)
                for name, outcome in outcomes.items()
            )
        )
        .withColumn("match_precision", F.try_divide(true_pos, true_pos + false_pos))
        .withColumn("match_recall", F.try_divide(true_pos, true_pos + false_neg))
        .withColumn(
            "f1", F.try_divide(2 * true_pos, 2 * true_pos + false_pos + false_neg)
        )
        .withColumn("is_best", F.row_number().over(f1_window) == 1)
    )


def ranked_csv_export(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write all pairs to CSV files, globally sorted by edit score, and read them back with row numbers."""
    output_dir = output_dir or scratch_folder(spark, "ranked-pairs")
    scored = _read_reviews(spark, data_dir).select(
        "review_id", *_NAME_COLUMNS, edit_score(*_NAME_COLUMNS).alias("score")
    )
    write_ranked_csv(scored, output_dir, "score", single_file=False)
    return with_file_order(read_whole_files(spark, output_dir, scored.schema))
