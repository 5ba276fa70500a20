"""Find all pairs of texts within an edit budget, choosing the cheapest plan for the measured input sizes.

A small scope is compared directly in tiles. A scope where both sides are large is first split into
small blocks by :mod:`matchframe.operators.blocking`. Both plans return the same pairs.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe import settings
from matchframe.functions.names import quoted
from matchframe.operators.balance import (
    SIDES,
    TILED_ROWS_SQL,
    find_skewed_keys,
    key_hash,
    slice_count,
    with_slice_counts,
)
from matchframe.operators.blocking import (
    Blocker,
    Blocks,
    block_key,
    min_comparisons_saved,
)
from matchframe.operators.comparisons import EditDistanceFilter
from matchframe.operators.shape import with_expressions
from matchframe.operators.tiles import to_tile_input, with_single_grid, compare_in_tiles
from matchframe.runtime import CheckpointedFrame, store, task_count


def checkpoint_texts(frame: DataFrame, text: Column) -> CheckpointedFrame:
    """Checkpoint one input of :func:`close_pairs` with the ``text`` to compare, dropping rows where it is null."""
    texts = frame.withColumn("text", text).dropna(subset="text")
    return store(texts, longest="coalesce(max(length(text)), 0)")


def close_pairs(
    left: CheckpointedFrame,
    right: CheckpointedFrame | None,
    edit_filter: EditDistanceFilter,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Return each pair of rows that match on ``scope`` and whose texts pass ``edit_filter``.

    Both sides must come from :func:`checkpoint_texts` and contain no duplicate rows. The result has the scope
    columns, each side's other columns except ``text`` prefixed with ``left_`` and ``right_``, and the outputs of
    ``edit_filter``. If ``right`` is None, ``left`` is self-joined, and rows with different texts are paired in one
    order only.
    """
    edit_filter = replace(edit_filter, one_way=right is None)
    right = right or left
    probes, index = (left, right) if left.rows <= right.rows else (right, left)
    blocks = _plan_blocks(Blocker(probes, index, edit_filter, list(scope)))
    pairs = compare_in_tiles(
        blocks.members.drop(*scope), ["_block"], blocks.rows, edit_filter
    )

    # Block keys are hashes and can collide, so recheck the scope columns.
    for name in map(quoted, scope):
        pairs = pairs.filter(f"_left.{name} = _right.{name}")
    select_exprs = [f"_left.{quoted(name)}" for name in scope]
    structs = ("_left", "_right") if probes is left else ("_right", "_left")
    for side, checkpoint, struct in zip(SIDES, (left, right), structs):
        payload_columns = (
            name for name in checkpoint.frame.columns if name not in ("text", *scope)
        )
        select_exprs += [
            f"{struct}.{quoted(name)} AS {quoted(f'{side}_{name}')}"
            for name in payload_columns
        ]
    pairs = pairs.selectExpr(*select_exprs, *edit_filter.outputs)
    if not blocks.overlap:
        return pairs
    # Spark coalesces partitions by byte size, and pairs compress so well that one task would get millions of them.
    return pairs.repartition(
        task_count(pairs.sparkSession, blocks.rows), *map(quoted, pairs.columns)
    ).distinct()


def pairs_by_ratio(
    left: CheckpointedFrame,
    right: CheckpointedFrame,
    threshold: int,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Return the :func:`close_pairs` whose similarity ratio, output as ``score``, is at least ``threshold``.

    The ratio is 100 minus the percentage of characters to insert or delete, so it bounds the number of edits.
    A ratio half a point below the threshold can still round up to it.
    """
    edit_filter = EditDistanceFilter(
        max(100.5 - threshold, 0) / 100, substitutions=False
    )
    return close_pairs(left, right, edit_filter, scope).filter(
        F.col("score") >= threshold
    )


def _plan_blocks(blocker: Blocker) -> Blocks:
    """Split the scopes large enough to benefit from blocking, and keep each other scope as a single block."""
    probes = blocker.probes
    index = blocker.index
    scope = blocker.scope
    spark = index.frame.sparkSession
    if not scope and _needs_blocking(spark, probes.rows, index.rows):
        return blocker.split(*_build_members(probes.spread(), index.spread(), scope))

    sides = _build_members(probes.frame, index.frame, scope)
    if not scope or index.rows <= _keys_per_tile(spark):
        return Blocks(
            *with_single_grid(
                _block_by_scope(sides, scope),
                probes.rows,
                index.rows,
                _keys_per_tile(spark),
            )
        )

    skewed_scopes = _find_skewed_scopes(sides, scope)
    if not skewed_scopes.metrics["large"]:
        estimated_rows = probes.rows + index.rows + skewed_scopes.metrics["tiled_rows"]
        return Blocks(
            with_slice_counts(_block_by_scope(sides, scope), skewed_scopes, scope),
            estimated_rows,
        )

    large_scopes = skewed_scopes.for_join().filter("is_large")
    large_scope_sides, small_scope_sides = (
        [
            side.selectExpr("*", key_hash(scope)).join(large_scopes, "_key_hash", how)
            for side in sides
        ]
        for how in ("left_semi", "left_anti")
    )
    blocks = blocker.split(*large_scope_sides)
    small_scope_members = with_slice_counts(
        _block_by_scope(small_scope_sides, scope), skewed_scopes, scope
    ).drop(*scope)
    return Blocks(
        small_scope_members.unionByName(blocks.members),
        skewed_scopes.metrics["tiled_rows"] + blocks.rows,
        blocks.overlap,
    )


def _build_members(
    probe_df: DataFrame, index_df: DataFrame, scope: Sequence[str]
) -> list[DataFrame]:
    return [
        to_tile_input(
            df,
            side,
            [*scope, F.expr("text AS _text")],
            [name for name in df.columns if name != "text"],
        )
        for df, side in zip((probe_df, index_df), SIDES)
    ]


def _block_by_scope(sides: Sequence[DataFrame], scope: Sequence[str]) -> DataFrame:
    """Union both sides and assign one block per scope."""
    combined_df = sides[0].unionByName(sides[1], allowMissingColumns=True)
    return combined_df.select(
        *scope,
        F.expr(f"{block_key(scope, '-1')} AS _block"),
        "_text",
        "_left",
        "_right",
    )


def _keys_per_tile(spark: SparkSession) -> int:
    """Return the tile size for an unsplit scope: smaller than a block's, so that even a small scope uses all cores."""
    return math.ceil(settings.BLOCK_KEYS.of(spark) / 3)


def _needs_blocking(spark: SparkSession, fewer: int, more: int) -> bool:
    return fewer > settings.COMPARISONS_PER_ROW.of(
        spark
    ) and fewer * more > min_comparisons_saved(spark)


def _find_skewed_scopes(
    sides: Sequence[DataFrame], scope: Sequence[str]
) -> CheckpointedFrame:
    """Find scopes that need multiple tiles, setting ``is_large`` by the same rule as :func:`_needs_blocking`."""
    spark = sides[0].sparkSession
    slice_counts = (
        slice_count(f"{side}_rows", _keys_per_tile(spark)) for side in SIDES
    )
    is_large = (
        f"least(left_rows, right_rows) > {settings.COMPARISONS_PER_ROW.of(spark)} "
        f"AND double(left_rows) * right_rows > {min_comparisons_saved(spark)}"
    )
    return store(
        with_expressions(
            find_skewed_keys(*sides, scope, *slice_counts), is_large=is_large
        ),
        large="count_if(is_large)",
        tiled_rows=f"coalesce(sum(if(is_large, 0, {TILED_ROWS_SQL})), 0)",
    )
