"""Estimate the row count of a fuzzy join at a fraction of the cost of running it."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchframe.operators.balance import SIDES
from matchframe.operators.shape import union_all
from matchframe.operators.similarity_join import similar_keys
from matchframe.runtime import map_concurrently, literal_rows, run_concurrently, store

# Keys with at least this fraction of their side's rows are counted exactly; sampling them adds too much variance.
_HEAVY_KEY_FRACTION = 1 / 100
_SAMPLE_GROWTH = 3
# A sample can miss rare matches entirely, so the error estimate allows for this many unobserved pairs.
_UNSEEN_PAIRS = 3


class _Side(NamedTuple):
    keys: DataFrame
    heavy: DataFrame
    light: DataFrame
    rows: int


class _Estimate(NamedTuple):
    pairs: float
    error: float


def estimate_join_sizes(
    left: DataFrame,
    right: DataFrame,
    thresholds: Sequence[int],
    *,
    standard_error: float = 0.05,
    first_sample: int = 4000,
) -> DataFrame:
    """Return a fuzzy join's ``estimated_pairs`` at each ``threshold``, given distinct keys and their ``rows`` counts.

    Pairs of equal keys, and pairs with a very frequent key, are counted exactly. The rest are estimated from
    samples of both sides, drawn in proportion to row counts. The samples grow until the estimate meets the
    relative ``standard_error``; small inputs end up counted in full.
    """
    spark, sample_size = left.sparkSession, first_sample
    sides = map_concurrently(spark, _split_heavy_keys, (left, right))
    exact_counts, sample_estimates = run_concurrently(
        spark,
        lambda: _count_pairs_exactly(*sides, thresholds),
        lambda: _estimate_pairs_from_sample(sides, sample_size, thresholds),
    )

    def estimate_total(threshold: int) -> float:
        return exact_counts.get(threshold, 0) + sample_estimates[threshold].pairs

    while pending_thresholds := [
        t
        for t in thresholds
        if sample_estimates[t].error > standard_error * estimate_total(t)
    ]:
        sample_size *= _SAMPLE_GROWTH
        sample_estimates.update(
            _estimate_pairs_from_sample(sides, sample_size, pending_thresholds)
        )
    estimates = [
        (threshold, round(estimate_total(threshold))) for threshold in thresholds
    ]
    return literal_rows(spark, estimates, "threshold int, estimated_pairs bigint")


def _split_heavy_keys(keys: DataFrame) -> _Side:
    checkpoint = store(keys, weight="coalesce(sum(rows), 0)")
    total_rows = checkpoint.metrics["weight"]
    is_heavy = F.col("rows") >= total_rows * _HEAVY_KEY_FRACTION
    return _Side(
        checkpoint.frame,
        checkpoint.frame.filter(is_heavy),
        checkpoint.frame.filter(~is_heavy),
        total_rows,
    )


def _weight_pairs_by_threshold(
    pairs: DataFrame, thresholds: Sequence[int]
) -> DataFrame:
    """Emit each key pair once per ``threshold`` it meets, with its row pair count as ``weight``."""
    weighted_pairs = pairs.withColumn(
        "weight", F.col("left_rows").cast("double") * F.col("right_rows")
    )
    return weighted_pairs.withColumn(
        "threshold", F.explode(F.lit(list(thresholds)))
    ).filter("score >= threshold")


def _count_pairs_exactly(
    left: _Side, right: _Side, thresholds: Sequence[int]
) -> dict[int, float]:
    """Count row pairs per threshold that involve a heavy key, or two light keys that are equal ignoring case."""
    join_inputs = [(left.heavy, right.keys), (left.light, right.heavy)]
    heavy_matches = map_concurrently(
        left.keys.sparkSession,
        lambda keys: similar_keys(*keys, min(thresholds)),
        join_inputs,
    )
    left_texts, right_texts = (
        side.light.groupBy(F.upper("key").alias("text")).agg(
            F.sum("rows").alias(f"{name}_rows")
        )
        for side, name in zip((left, right), SIDES)
    )
    exact_matches = (
        left_texts.join(right_texts.hint("merge"), "text")
        .filter("text != ''")
        .withColumn("score", F.lit(100.0))
    )
    pairs = union_all(
        df.select("left_rows", "right_rows", "score")
        for df in (*heavy_matches, exact_matches)
    )
    return dict(
        _weight_pairs_by_threshold(pairs, thresholds)
        .groupBy("threshold")
        .sum("weight")
        .collect()
    )


def _estimate_pairs_from_sample(
    sides: Sequence[_Side], sample_size: int, thresholds: Sequence[int]
) -> dict[int, _Estimate]:
    """Compute a Horvitz-Thompson estimate, per threshold, of the row pairs between unequal light keys."""
    sampling_intervals = [max(side.rows / sample_size, 1.0) for side in sides]
    samples = (
        _sample_keys(side.light, interval, seed)
        for side, interval, seed in zip(sides, sampling_intervals, SIDES)
    )
    pairs = _weight_pairs_by_threshold(
        similar_keys(*samples, min(thresholds)).filter("distance > 0"), thresholds
    )

    # Count every pair under both of its keys, since sampling each key contributes to the variance.
    stacked_keys = F.stack(
        F.lit(2),
        *(
            column
            for side in SIDES
            for column in (F.lit(side), f"{side}_key", f"{side}_chance")
        ),
    )
    key_weights = (
        pairs.select("threshold", "weight", stacked_keys.alias("side", "key", "chance"))
        .groupBy("threshold", "side", "key", "chance")
        .agg(F.sum("weight").alias("weight"))
    )
    totals = key_weights.groupBy("threshold").agg(
        F.sum("weight") / 2, F.sum((1 - F.col("chance")) * F.pow("weight", 2))
    )
    unseen_variance = _UNSEEN_PAIRS * (math.prod(sampling_intervals) - 1) ** 2
    estimates = dict.fromkeys(thresholds, _Estimate(0, math.sqrt(unseen_variance)))
    return estimates | {
        t: _Estimate(n, math.sqrt(variance + unseen_variance))
        for t, n, variance in totals.collect()
    }


def _sample_keys(keys: DataFrame, sampling_interval: float, seed: str) -> DataFrame:
    """Deterministically sample about one key per ``sampling_interval`` rows.

    ``rows`` is divided by the inclusion probability to account for the keys that were not sampled.
    """
    probability = F.least(F.col("rows") / sampling_interval, F.lit(1.0))
    uniform_hash = F.pmod(F.xxhash64(F.lit(seed), "key"), F.lit(2**52)) / 2**52
    return keys.filter(uniform_hash < probability).select(
        "key", (F.col("rows") / probability).alias("rows"), probability.alias("chance")
    )
