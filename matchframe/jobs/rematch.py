"""Rerun matching after manual review, keeping confirmed matches and excluding rejected pairs."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchframe.functions.edit import edit_score
from matchframe.functions.names import folded_or_null
from matchframe.operators.balance import balanced_join, measured_join
from matchframe.operators.nearest import nearest_pairs
from matchframe.operators.shape import first_per_group, union_all
from matchframe.operators.similarity_join import distinct_keys, index_keys
from matchframe.runtime import CheckpointedFrame, checkpoint, run_concurrently, store
from matchframe.sources.csv_files import write_csv, write_ranked_csv

CONFIRMED = "confirmed"
PROPOSED = "proposed"
OPEN = "open"
_PAIR_COLUMNS = ["left_key", "right_key"]


def run_rematch(
    extract: DataFrame,
    catalog: DataFrame,
    reviews: DataFrame,
    output_dir: str,
    threshold: float = 70,
) -> DataFrame:
    """Assign each legacy name a ``status`` and its best platform match, and overwrite the outputs in ``output_dir``.

    Names are trimmed and lowercased. A name is ``confirmed`` if the latest review decision accepts one of its pairs,
    else ``proposed`` if an unreviewed pair has an edit score of at least ``threshold``, else ``open``. The outputs
    are the ``confirmed`` table, the ranked ``proposals.csv``, and ``worklist.csv`` with the unmatched names.
    """
    sides = (
        distinct_keys(extract, folded_or_null("col_name")),
        distinct_keys(catalog, folded_or_null("hive_field")),
    )
    (legacy, platform), decisions = index_keys(*sides), store(
        _get_latest_decisions(reviews)
    )
    fields = platform.bounding(platform.frame.select(F.col("key").alias("right_key")))
    accepted = balanced_join(
        decisions.frame.filter("accepted"), fields, ["right_key"], "left_semi"
    )
    unreviewed = measured_join(
        _top_candidates(legacy, platform, decisions, threshold),
        decisions,
        _PAIR_COLUMNS,
        "left_anti",
    )
    candidates = [
        accepted.select(
            "left_key", F.lit(CONFIRMED), "right_key", edit_score(*_PAIR_COLUMNS)
        ),
        unreviewed.select("left_key", F.lit(PROPOSED), "right_key", "score"),
    ]
    candidates = union_all(
        df.toDF("col_name", "status", "hive_field", "score") for df in candidates
    )
    best_matches = first_per_group(
        candidates,
        ["col_name"],
        [F.col("status") != CONFIRMED, -F.col("score"), "hive_field"],
    )
    names = legacy.frame.select(F.col("key").alias("col_name"))
    result = checkpoint(
        names.join(best_matches, "col_name", "left").fillna({"status": OPEN})
    )

    confirmed, proposed, unmatched = (
        result.filter(F.col("status") == status)
        for status in (CONFIRMED, PROPOSED, OPEN)
    )
    worklist = unmatched.select(F.col("col_name").alias("Column Name"))
    run_concurrently(
        extract.sparkSession,
        lambda: confirmed.drop("status").write.parquet(
            f"{output_dir}/confirmed", mode="overwrite"
        ),
        lambda: write_ranked_csv(
            proposed.drop("status"),
            f"{output_dir}/proposals.csv",
            "score",
            single_file=False,
        ),
        lambda: write_csv(worklist, f"{output_dir}/worklist.csv", single_file=False),
    )
    return result


def _top_candidates(
    legacy: CheckpointedFrame,
    platform: CheckpointedFrame,
    decisions: CheckpointedFrame,
    threshold: float,
) -> DataFrame:
    """Return the top k + 1 pairs per name, where k counts its reviewed pairs that meet ``threshold``.

    The extra candidate guarantees that the best unreviewed pair is included.
    """
    reviewed_counts = (
        decisions.frame.filter(edit_score(*_PAIR_COLUMNS) >= threshold)
        .groupBy(F.col("left_key").alias("key"))
        .count()
    )
    text_exprs = "text AS _text", "length(key) AS _size"
    names = measured_join(
        legacy.frame, decisions.bounding(reviewed_counts), ["key"], "left"
    )
    names = names.selectExpr(
        *text_exprs, "coalesce(count, 0) + 1 AS _keep", "struct(key) AS _left"
    )
    fields = platform.frame.selectExpr(*text_exprs, "struct(key) AS _right")
    pairs = nearest_pairs(
        store(names), replace(platform, frame=fields), threshold, by_edits=True
    )
    return pairs.select("_left.key", "_right.key", "score").toDF(
        *_PAIR_COLUMNS, "score"
    )


def _get_latest_decisions(reviews: DataFrame) -> DataFrame:
    pair_keys = (
        folded_or_null(name).alias(key)
        for name, key in zip(("source_name", "target_name"), _PAIR_COLUMNS)
    )
    latest_decision = F.max_by("accepted", F.struct("reviewed_at", "review_id")).alias(
        "accepted"
    )
    return (
        reviews.dropna(subset="accepted")
        .groupBy(*pair_keys)
        .agg(latest_decision)
        .dropna()
    )
