"""Best-match joins: find the most similar targets for each key, even when their scores are low.

Rows are deduplicated by key, the keys are partitioned into tiles of bounded size, and each tile returns only its top
matches. Candidate pairs are never shuffled as rows, and neither side is broadcast or collected. When both sides are
large, values are deduplicated by normalized text, and :mod:`matchframe.operators.nearest` prunes the pairs that cannot
beat a key's current best. For scoped searches, or when even that module's large tiles would be too numerous, blocked
joins run first, in descending threshold order, to resolve the keys that have close targets. A key that needs only one
match skips the search if a target has exactly the same text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchframe import settings
from matchframe.functions.names import as_text, column
from matchframe.functions.scorers import (
    RATIO,
    SCORERS,
    TOKEN_SORT,
    resolve_scorer,
    scoring_text,
)
from matchframe.operators.balance import (
    LEFT_SLICES,
    RIGHT_SLICES,
    TILED_ROWS_SQL,
    balanced_join,
    find_skewed_keys,
    measured_join,
    slice_count,
    with_slice_counts,
)
from matchframe.operators.close_pairs import pairs_by_ratio, checkpoint_texts
from matchframe.operators.comparisons import TopKFilter
from matchframe.operators.nearest import nearest_pairs
from matchframe.operators.shape import filter_by_threshold, require_columns, union_all
from matchframe.operators.tiles import to_tile_input, with_single_grid, compare_in_tiles
from matchframe.runtime import CheckpointedFrame, checkpoint, map_concurrently, store

# Thresholds high enough that a blocked join can subdivide its blocks; these are tried first.
_STRICT_THRESHOLDS = (92, 85)
# The minimum score for a close match, and the lowest threshold at which blocking still saves work.
CLOSE_SCORE = 80
_MIN_THRESHOLD = 70
# Tile count above which running blocked joins first is worth the extra stages.
_TILES_WORTH_BLOCKING = 48
# At this length or longer, the ratio between two different texts can round up to 100.
_MIN_LENGTH_ROUNDED_TO_100 = 100


def best_match(
    source: DataFrame,
    target: DataFrame,
    source_on: str,
    target_on: str,
    scorer: str | None = RATIO,
    *,
    precedence: str | Column | None = None,
    keep_underscore: bool = False,
) -> DataFrame:
    """Add the most similar target value (``matchedCols``) and its score (``maxScore``) to every source row.

    There is no threshold and a target may match many rows. Ties are broken by the lowest target
    ``precedence``, then by the smallest value. Both columns are null if the key is null or there are no targets.
    """
    require_columns(source, [source_on], "source input")
    require_columns(target, [target_on], "target input")
    keys = source.select(as_text(source_on).alias("key")).distinct()
    targets = distinct_targets(target, target_on, precedence)
    matches = best_targets(keys, targets, scorer, keep_underscore=keep_underscore)
    return attach_results(
        source,
        source_on,
        matches,
        (),
        maxScore=F.col("score"),
        matchedCols=F.col("target"),
    )


def best_targets(
    keys: DataFrame,
    targets: DataFrame,
    scorer: str | Column | None = RATIO,
    *,
    k: int | None = 1,
    floor: int = 0,
    scope: Sequence[str] = (),
    keep_underscore: bool = False,
) -> DataFrame:
    """For each key, return the ``k`` most similar targets in its scope that score at least ``floor``.

    ``keys`` has one row per ``scope`` and ``key``, and ``targets`` has distinct rows with the scope and a
    ``target``. Rows with a null in any of these are skipped. Ties are broken by the lowest ``precedence``, if
    the targets have that column, and then by the smallest target. ``scorer`` is a scorer name or a scope column.

    The result has all columns of both inputs, ``score``, and the 1-based rank ``place``. With ``k=None``,
    every target that scores at least ``floor`` is returned and ``place`` is omitted.
    """
    scorer = scorer if isinstance(scorer, Column) else resolve_scorer(scorer)
    tie_breakers = [
        name for name in ("precedence", "target") if name in targets.columns
    ]

    def prepare_side(
        df: DataFrame, side: str, match_col: str, leading_cols: Sequence[str]
    ) -> DataFrame:
        normalized_text = scoring_text(match_col, scorer, keep_underscore).alias(
            "_text"
        )
        fields = [
            *leading_cols,
            *(field for field in df.columns if field not in (*scope, *leading_cols)),
        ]
        return to_tile_input(
            df.dropna(subset=[*scope, match_col]),
            side,
            [*scope, normalized_text],
            fields,
        )

    left = prepare_side(keys, "left", "key", [])
    right = prepare_side(targets, "right", "target", tie_breakers)
    search = _TopKSearch(scorer, k, floor, list(scope), tie_breakers)
    matches = search.run(left.unionByName(right, allowMissingColumns=True))
    return matches.drop("place") if k is None else matches


def distinct_targets(
    df: DataFrame, on: str | Column, precedence: str | Column | None = None
) -> DataFrame:
    """Return the distinct non-null ``target`` values, each with its lowest ``precedence`` if one is given."""
    target_col = as_text(on).alias("target")
    if precedence is None:
        return df.select(target_col).dropna().distinct()
    return (
        df.groupBy(target_col)
        .agg(F.min(column(precedence)).alias("precedence"))
        .dropna(subset="target")
    )


def attach_results(
    df: DataFrame, on: str, results: DataFrame, scope: Sequence[str], **outputs: Column
) -> DataFrame:
    """Left-join ``results`` to ``df`` by ``scope`` and ``key``, replacing existing columns named in ``outputs``."""
    output_cols = (value.alias(name) for name, value in outputs.items())
    lookup_df = results.select(*scope, F.col("key").alias("_match_key"), *output_cols)
    keyed_df = df.withColumn("_match_key", as_text(on)).drop(*outputs)
    joined_df = balanced_join(keyed_df, lookup_df, [*scope, "_match_key"], "left")
    return joined_df.select(*map(column, keyed_df.columns), *outputs).drop("_match_key")


def _resolve_exact_matches(
    tile_input: DataFrame,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the exact text matches, the texts of the unresolved keys, and the first target for each text.

    Long keys stay unresolved, because an earlier, nearly identical target could also score 100 and win the tie.
    """
    texts = tile_input.selectExpr(
        "_text", "_left IS NOT NULL AS is_key", "_right"
    ).groupBy("_text")
    texts = checkpoint(
        texts.agg(F.bool_or("is_key").alias("is_key"), F.min("_right").alias("_right"))
    )
    keys = texts.filter("is_key")
    is_resolved = F.col("_right").isNotNull() & (
        F.length("_text") < _MIN_LENGTH_ROUNDED_TO_100
    )
    exact_matches = keys.filter(is_resolved).selectExpr(
        "_text AS key", "_right.*", "100 AS score", "1 AS place"
    )
    return (
        exact_matches,
        keys.filter(~is_resolved).select("_text"),
        texts.dropna(subset="_right").drop("is_key"),
    )


class _Tiling(NamedTuple):
    """Tile layout for a search.

    ``members`` is the input with slice counts, ``rows`` is the row count across all tiles, ``grid_tiles`` estimates
    the tile count of scopes split on both sides, and ``splits_targets`` is whether any scope's targets are split.
    """

    members: DataFrame
    rows: int
    grid_tiles: int
    splits_targets: bool


@dataclass(frozen=True)
class _TopKSearch:
    scorer: str | Column
    k: int | None
    floor: int
    scope: list[str]
    tie_breakers: list[str]

    def run(self, combined_df: DataFrame, may_reduce: bool = True) -> DataFrame:
        tile_input = store(combined_df, keys="count(_left)", targets="count(_right)")
        tiling = self._tiling(tile_input)
        if may_reduce and tiling.grid_tiles > _TILES_WORTH_BLOCKING:
            return self._by_distinct_texts(tile_input.frame)
        return self._all_targets(tiling)

    @property
    def _bounds_edits(self) -> bool:
        return not isinstance(self.scorer, Column) and self.scorer in (
            RATIO,
            TOKEN_SORT,
        )

    @property
    def _can_sift(self) -> bool:
        return self._bounds_edits and bool(self.k) and not self.scope

    def _bars(self, keys: CheckpointedFrame, targets: CheckpointedFrame) -> list[int]:
        """Return the score thresholds at which blocked joins are worth trying, highest first."""
        min_threshold = self.floor if self.k is None else max(self.floor, CLOSE_SCORE)
        if not self._bounds_edits or min_threshold < _MIN_THRESHOLD:
            return []
        strict_thresholds = [
            threshold
            for threshold in _STRICT_THRESHOLDS
            if self.k and threshold > min_threshold
        ]
        if not self._can_sift:
            return [*strict_thresholds, min_threshold]
        tiles_per_key = min(keys.rows, targets.rows) / settings.SCAN_KEYS.of(
            keys.frame.sparkSession
        )
        return strict_thresholds if tiles_per_key > _TILES_WORTH_BLOCKING else []

    def _all_targets(self, tiling: _Tiling) -> DataFrame:
        if isinstance(self.scorer, Column):
            tile_input = tiling.members.withColumn("_comparison", self.scorer)
            comparison = {
                name: TopKFilter(name, self.k, self.floor) for name in SCORERS
            }
        else:
            tile_input = tiling.members
            comparison = TopKFilter(self.scorer, self.k, self.floor)
        matches = compare_in_tiles(
            tile_input, self.scope, tiling.rows, comparison, ordered=True
        )
        matches = matches.select(*self.scope, "_left.*", "_right.*", "score", "place")
        return self._ranked(matches) if tiling.splits_targets else matches

    def _by_distinct_texts(self, tile_input: DataFrame) -> DataFrame:
        """Search on deduplicated texts, then join the matches back to the original keys.

        Keys with the same text share their matches, and only the first ``k`` targets per text can rank in the top ``k``.
        """
        group_cols = [*self.scope, "_text"]
        original_keys, targets = (
            tile_input.dropna(subset=name).select(*group_cols, name)
            for name in ("_left", "_right")
        )
        keys = original_keys.select(*group_cols).distinct()
        resolved_matches = []
        if self._can_sift and self.k == 1:
            exact_matches, keys, targets = _resolve_exact_matches(tile_input)
            resolved_matches.append(filter_by_threshold(exact_matches, self.floor))
        elif self.k is not None:
            rank = F.row_number().over(
                Window.partitionBy(*group_cols).orderBy("_right")
            )
            targets = (
                targets.withColumn("place", rank)
                .filter(F.col("place") <= self.k)
                .drop("place")
            )
        keys = keys.withColumn("_left", F.struct(F.col("_text").alias("key")))
        sides = map_concurrently(
            tile_input.sparkSession,
            lambda df: checkpoint_texts(df, F.col("_text")),
            (keys, targets),
        )
        matches = union_all(
            [*self._close_targets_first(*sides), *resolved_matches]
        ).withColumnRenamed("key", "_text")
        return balanced_join(original_keys, matches, group_cols).select(
            *self.scope, "_left.*", *matches.drop(*group_cols).columns
        )

    def _close_targets_first(
        self, keys: CheckpointedFrame, targets: CheckpointedFrame
    ) -> Iterator[DataFrame]:
        """Yield matches at each descending threshold, then search for the keys that remain unresolved.

        A key with ``k`` targets at or above a threshold is resolved, since no target below it can outrank them.
        """
        key_cols = [*self.scope, "key"]
        for threshold in self._bars(keys, targets):
            pairs = pairs_by_ratio(keys, targets, threshold, self.scope)
            close_matches = self._ranked(
                pairs.select(*self.scope, "left__left.*", "right__right.*", "score")
            )
            if threshold == self.floor:
                yield close_matches
                return
            close_matches = checkpoint(close_matches)
            resolved_keys = store(
                close_matches.filter(F.col("place") == self.k).select(*key_cols)
            )
            yield measured_join(close_matches, resolved_keys, key_cols, "left_semi")
            unresolved_keys = measured_join(
                keys.frame.withColumn("key", F.col("_text")),
                resolved_keys,
                key_cols,
                "left_anti",
            )
            keys = checkpoint_texts(unresolved_keys.drop("key"), F.col("_text"))
        if self._can_sift and keys.rows:
            queries = replace(
                keys, frame=keys.frame.select("_text", F.lit(self.k).alias("_keep"))
            )
            pairs = nearest_pairs(queries, targets, self.floor)
            yield self._ranked(
                pairs.select(
                    F.col("_text").alias("key"), "_right.*", F.col("score").cast("int")
                )
            )
        else:
            combined_df = keys.frame.unionByName(
                targets.frame, allowMissingColumns=True
            )
            yield self.run(combined_df.drop("text"), may_reduce=False)

    def _ranked(self, pairs: DataFrame) -> DataFrame:
        """Rank the pairs and keep the top ``k`` per key. Spark applies the per-key limit before the shuffle."""
        if self.k is None:
            return pairs
        rank_window = Window.partitionBy(*self.scope, "key").orderBy(
            F.desc("score"), *self.tie_breakers
        )
        return pairs.withColumn("place", F.row_number().over(rank_window)).filter(
            F.col("place") <= self.k
        )

    def _tiling(self, tile_input: CheckpointedFrame) -> _Tiling:
        keys_per_tile = settings.TILE_KEYS.of(tile_input.frame.sparkSession)
        key_count = tile_input.metrics["keys"]
        target_count = tile_input.metrics["targets"]
        if not self.scope or max(key_count, target_count) <= keys_per_tile:
            sliced_df, row_count = with_single_grid(
                tile_input.frame, key_count, target_count, keys_per_tile
            )
            return _Tiling(
                sliced_df,
                row_count,
                (key_count // keys_per_tile) * (target_count // keys_per_tile),
                target_count > keys_per_tile,
            )

        sides = (tile_input.frame.dropna(subset=name) for name in ("_left", "_right"))
        skewed_scopes = store(
            find_skewed_keys(
                *sides,
                self.scope,
                slice_count("left_rows", keys_per_tile),
                slice_count("right_rows", keys_per_tile),
            ),
            rows=f"{tile_input.rows} + coalesce(sum({TILED_ROWS_SQL}), 0)",
            grid_tiles=f"coalesce(sum(({LEFT_SLICES} - 1) * ({RIGHT_SLICES} - 1)), 0)",
            splits_targets=f"count_if({RIGHT_SLICES} > 1) > 0",
        )
        return _Tiling(
            with_slice_counts(tile_input.frame, skewed_scopes, self.scope),
            **skewed_scopes.metrics,
        )
