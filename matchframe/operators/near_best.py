"""Approximate best matching: exact when a close target exists, and a cheap heuristic otherwise.

A key with a target scoring 80 or more gets its exact best match through lossless prefilters. An exact search for the
remaining keys would score far more pairs, so they use the multi-pass sorted neighbourhood method (Hernández and
Stolfo, SIGMOD 1995): keys and targets are sorted together by several sort keys, each tolerating a different kind of
variation, and a key is scored only against nearby targets.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchframe.functions.names import normalised, strip_inner_vowels
from matchframe.functions.scorers import RATIO
from matchframe.operators.balance import measured_join
from matchframe.operators.best_match import CLOSE_SCORE, best_targets
from matchframe.operators.numbering import with_row_numbers
from matchframe.operators.shape import first_per_group
from matchframe.runtime import CheckpointedFrame, store, checkpoint_all, task_count


def approx_best_targets(
    keys: DataFrame, targets: DataFrame, *, neighbours: int = 48
) -> DataFrame:
    """Match each distinct ``key`` to a ``target``, with the pair's exact ``ratio`` as ``score``.

    The match is guaranteed to be the best if any target scores at least 80. Every other key is compared with about
    ``neighbours`` targets per sort order. Target and score are null for keys with no candidates.
    """
    keys, targets = (
        side.frame
        for side in checkpoint_all(
            keys.select("key").dropna(), targets.select("target").dropna()
        )
    )
    close_matches = store(
        best_targets(keys, targets, RATIO, floor=CLOSE_SCORE).drop("place")
    )
    unmatched = measured_join(keys, close_matches, ["key"], "left_anti")
    names = (
        unmatched.select(F.lit(True), "key")
        .union(targets.select(F.lit(False), "target"))
        .toDF("is_key", "name")
    )
    neighbour_matches = _best_neighbour_matches(
        store(names, targets="count_if(NOT is_key)"), neighbours
    )
    candidates = neighbour_matches.unionByName(unmatched, allowMissingColumns=True)
    return close_matches.frame.union(
        first_per_group(
            candidates, ["key"], [F.col("score").isNull(), -F.col("score"), "target"]
        )
    )


def _best_neighbour_matches(names: CheckpointedFrame, neighbours: int) -> DataFrame:
    """Split each sort order into fixed-size blocks and return each key's best target per block."""
    sort_keys = _sort_keys(normalised("name"))
    exploded = names.spread().select(
        "*", F.posexplode(F.array(*sort_keys)).alias("ordering", "sort_key")
    )
    sort_cols = ["ordering", "sort_key", "name", "is_key"]
    row_count = len(sort_keys) * names.rows
    partitioned = exploded.repartitionByRange(
        task_count(exploded.sparkSession, row_count), *sort_cols
    )
    numbered = with_row_numbers(
        partitioned.sortWithinPartitions(*sort_cols).drop("sort_key"), "position"
    )

    block_size = math.ceil(
        neighbours * max(names.rows, 1) / max(names.metrics["targets"], 1)
    )
    numbered = numbered.withColumn(
        "stretch", F.floor((F.col("position") - 1) % max(names.rows, 1) / block_size)
    )
    scope = ["ordering", "stretch"]
    keys = numbered.filter("is_key").select(*scope, F.col("name").alias("key"))
    targets = numbered.filter("NOT is_key").select(
        *scope, F.col("name").alias("target")
    )
    return best_targets(keys, targets, RATIO, scope=scope).select(
        "key", "target", "score"
    )


def _sort_keys(text: Column) -> list[Column]:
    """Build the sort keys: original, reversed without inner vowels, first word last, last word first, longest first."""
    words_with_length = F.transform(
        F.split(text, " "), lambda word: F.struct(-F.length(word), word.alias("word"))
    )
    return [
        text,
        F.reverse(strip_inner_vowels(text)),
        F.regexp_replace(text, "^([^ ]*) (.*)", "$2 $1"),
        F.regexp_replace(text, "^(.*) ([^ ]*)", "$2 $1"),
        F.array_join(F.sort_array(words_with_length)["word"], " "),
    ]
