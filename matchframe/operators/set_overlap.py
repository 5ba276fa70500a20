"""Set similarity joins over distinct ``id`` and ``member`` rows, e.g. to compare tables by their column names.

``overlap`` is the Jaccard similarity: intersection size divided by union size. Sets are never collected into a single
row. Identical sets are deduplicated before comparison, and candidates are generated by joining on only the rarest
members (the prefix and positional filters of Xiao et al., WWW 2008), so a member common to most sets generates no
candidates by itself. The filters are lossless.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchframe import settings
from matchframe.operators.balance import balanced_join, expanding_join, slice_count
from matchframe.operators.shape import first_per_group
from matchframe.runtime import (
    CheckpointedFrame,
    checkpoint,
    map_concurrently,
    spread,
    store,
    checkpoint_all,
)

_SKETCH_WORDS = [f"sketch{word}" for word in range(4)]


def group_identical_sets(members: DataFrame) -> DataFrame:
    """Group identical sets, returning each set's ``id``, ``size``, ``group_id`` (the lowest id) and ``group_size``.

    Sets are compared by their size and an order-independent 128-bit fingerprint of their members.
    """
    return _assign_groups(
        members.groupBy("id").agg(
            F.count("*").alias("size"), _fingerprint(F.col("member"))
        )
    )


def similar_sets(members: DataFrame, threshold: float) -> DataFrame:
    """Return all pairs with ``left_id < right_id`` whose ``overlap`` meets ``threshold``, which must be positive."""
    members = checkpoint(members)
    index = _build_set_index(
        members,
        store(members.groupBy("member").agg(F.count("*").alias("commonness"))),
        threshold,
    )
    cross_group_pairs = _compute_overlaps(
        index, index, threshold, F.col("left_id") < F.col("right_id")
    ).drop("shared")
    duplicate_groups = index.groups.filter(
        (F.col("id") == F.col("group_id")) & (F.col("group_size") > 1)
    )
    same_group_pairs = duplicate_groups.select(
        "id", "id", "group_size", "group_size", F.lit(1.0)
    )
    return _expand_group_pairs(
        cross_group_pairs.union(same_group_pairs), index.groups.select("id", "group_id")
    )


def _expand_group_pairs(group_pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """Expand group pairs, including self-pairs, into pairs of their sets with the lower id first."""
    pairs = store(
        group_pairs,
        added="coalesce(sum(double(left_group_size) * right_group_size - 1), 0)",
    )
    right_expanded = balanced_join(groups.toDF("b", "right_id"), pairs, ["right_id"])
    expanded = expanding_join(
        groups.toDF("a", "left_id"), right_expanded, ["left_id"], pairs.metrics["added"]
    )
    unique_pairs = expanded.filter("left_id != right_id OR a < b")
    return unique_pairs.select(
        F.least("a", "b").alias("left_id"),
        F.greatest("a", "b").alias("right_id"),
        "overlap",
    )


def best_overlap(left: DataFrame, right: DataFrame, threshold: float) -> DataFrame:
    """Return the ``right_id`` with the highest ``overlap`` for each ``left_id``, if it meets a positive ``threshold``.

    Ties go to the lowest id, and ``shared`` is the intersection size. Sets of equal size that differ only in
    members absent from the other side always score the same, so they are also deduplicated before comparison.
    """
    sides = [side.frame for side in checkpoint_all(left, right)]
    left_counts, right_counts = (side.groupBy("member").count() for side in sides)
    frequency = (left_counts["count"].cast("double") * right_counts["count"]).alias(
        "commonness"
    )
    vocabulary = store(
        left_counts.join(right_counts.hint("merge"), "member").select(
            "member", frequency
        )
    )
    left_index, right_index = map_concurrently(
        left.sparkSession,
        lambda side: _build_set_index(side, vocabulary, threshold),
        sides,
    )
    pairs = _compute_overlaps(left_index, right_index, threshold, F.lit(True))
    best = first_per_group(
        pairs, ["left_id"], [-F.col("overlap"), "right_id"]
    ).withColumnRenamed("left_id", "group_id")
    matched = balanced_join(left_index.groups, best, ["group_id"])
    return matched.select(F.col("id").alias("left_id"), "right_id", "shared", "overlap")


@dataclass(frozen=True)
class _SetIndex:
    """Each set's group and members, plus the prefix (rarest members) of each group's representative set."""

    groups: DataFrame
    members: DataFrame
    prefixes: DataFrame


def _fingerprint(member: Column) -> Column:
    hashes = (
        F.bit_xor(F.when(member.isNotNull(), F.xxhash64(F.lit(seed), member)))
        for seed in (0, 1)
    )
    return F.struct(*hashes).alias("fingerprint")


def _assign_groups(summaries: DataFrame) -> DataFrame:
    summaries = checkpoint(summaries)
    group_cols = ["size", "fingerprint"]
    groups = summaries.groupBy(*group_cols).agg(
        F.min("id").alias("group_id"), F.count("*").alias("group_size")
    )
    grouped = balanced_join(
        summaries, groups.filter(F.col("group_size") > 1), group_cols, "left"
    ).drop("fingerprint")
    return grouped.withColumn("group_id", F.coalesce("group_id", "id")).fillna(
        1, ["group_size"]
    )


def _build_set_index(
    members: DataFrame, vocabulary: CheckpointedFrame, threshold: float
) -> _SetIndex:
    """Build a prefix index. ``vocabulary`` lists the members that can match, with their frequency as ``commonness``."""
    with_frequency = balanced_join(members, vocabulary, ["member"], "left")
    in_vocabulary = F.col("commonness").isNotNull()
    bit_index = F.pmod(F.hash("member"), F.lit(64 * len(_SKETCH_WORDS)))
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index % 64)
    sketch = [
        F.bit_or(
            F.when(
                in_vocabulary & (F.shiftright(bit_index, 6) == word), bit_mask
            ).otherwise(0)
        ).alias(name)
        for word, name in enumerate(_SKETCH_WORDS)
    ]
    counts = [F.count("*").alias("size"), F.count_if(in_vocabulary).alias("useful")]
    summaries = with_frequency.groupBy("id").agg(
        *counts, _fingerprint(F.when(in_vocabulary, F.col("member"))), *sketch
    )
    sets = checkpoint(_assign_groups(summaries))

    representatives = sets.filter(F.col("id") == F.col("group_id")).drop("group_id")
    representative_members = balanced_join(
        with_frequency.filter(in_vocabulary), representatives, ["id"]
    )
    # Very large sets are ranked in slices. This is safe: it can only underestimate ranks, which lengthens the prefix.
    num_slices = F.expr(
        slice_count("useful", settings.TASK_ROWS.of(members.sparkSession))
    )
    rarest_first = Window.partitionBy(
        "id", F.pmod(F.xxhash64("member"), num_slices)
    ).orderBy("commonness", "member")
    ranked = representative_members.withColumn(
        "remaining", F.col("useful") + 1 - F.row_number().over(rarest_first)
    )
    prefixes = ranked.filter(F.col("remaining") / F.col("size") >= threshold).drop(
        "commonness"
    )
    return _SetIndex(
        sets.select("id", "group_id", "group_size"), members, checkpoint(prefixes)
    )


def _compute_overlaps(
    left: _SetIndex, right: _SetIndex, threshold: float, pair_filter: Column
) -> DataFrame:
    """Join groups on their prefixes, prune with positional and sketch filters, then compute the exact overlaps."""

    def prefix_with_side(frame: DataFrame, side: str) -> DataFrame:
        return frame.toDF(
            *(name if name == "member" else f"{side}_{name}" for name in frame.columns)
        )

    def max_intersection(side: str, other_side: str) -> Column:
        missing_bits = (
            F.col(f"{side}_{word}").bitwiseAND(F.bitwise_not(f"{other_side}_{word}"))
            for word in _SKETCH_WORDS
        )
        return F.least(
            f"{side}_remaining",
            F.col(f"{side}_useful") - sum(map(F.bit_count, missing_bits)),
        )

    def jaccard(intersection_size: Column) -> Column:
        return intersection_size / (
            F.col("left_size") + F.col("right_size") - intersection_size
        )

    pair_cols = [
        "left_id",
        "right_id",
        "left_group_size",
        "right_group_size",
        "left_size",
        "right_size",
    ]
    joined = balanced_join(
        prefix_with_side(spread(left.prefixes), "left"),
        prefix_with_side(right.prefixes, "right"),
        ["member"],
    )
    can_match = (
        jaccard(
            F.least(
                max_intersection("left", "right"), max_intersection("right", "left")
            )
        )
        >= threshold
    )
    candidates = joined.filter(pair_filter & can_match).select(*pair_cols).distinct()
    left_members = balanced_join(
        prefix_with_side(left.members, "left"), candidates, ["left_id"]
    )
    shared_members = balanced_join(
        prefix_with_side(right.members, "right"), left_members, ["right_id", "member"]
    )
    scored = (
        shared_members.groupBy(*pair_cols)
        .agg(F.count("*").alias("shared"))
        .withColumn("overlap", jaccard(F.col("shared")))
    )
    return scored.filter(F.col("overlap") >= threshold).drop("left_size", "right_size")
