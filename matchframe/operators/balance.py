"""Equi-joins that use salting to handle skewed join keys.

A skewed key's left rows are salted into ``a`` slices and its right rows into ``b``. Each of the ``a * b``
combinations is a *tile* with its own join key, so every pair of rows is joined exactly once and no task
receives all rows of the key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from matchframe import settings
from matchframe.functions.names import quoted
from matchframe.operators.shape import scalar_columns
from matchframe.runtime import CheckpointedFrame, repartition_by_key, store, task_count

SIDES = ("left", "right")
LEFT_SLICES = "_left_slices"
RIGHT_SLICES = "_right_slices"
TILE = "_tile"
# SQL expression for the total row count across all tiles of a skewed key.
TILED_ROWS_SQL = f"left_rows * {RIGHT_SLICES} + right_rows * {LEFT_SLICES}"


def balanced_join(
    left: DataFrame,
    right: DataFrame | CheckpointedFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    keys: DataFrame | None = None,
) -> DataFrame:
    """Join on columns with matching names and types; ``how`` is inner, left, left_semi or left_anti.

    ``right`` is checkpointed and measured. If it is small it is broadcast and ``left`` is not shuffled.
    Otherwise ``left`` is scanned an extra time to size the tasks and find skewed keys, which are salted into tiles.
    If ``left`` is expensive to compute, pass a cheaper DataFrame with the same join keys as ``keys`` for that scan.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"Unsupported join type {how!r}")
    right = store(right)
    if right.is_small:
        return left.join(right.for_join(), list(on), how)
    skewed_keys, row_count = _measure_join(
        left if keys is None else keys, right.frame, on, how
    )

    def sort_merge_join(
        left_df: DataFrame, right_df: DataFrame, join_cols: list[str]
    ) -> DataFrame:
        return repartition_by_key(left_df, row_count, join_cols).join(
            repartition_by_key(right_df, row_count, join_cols).hint("merge"),
            join_cols,
            how,
        )

    def explode_tiles(df: DataFrame, is_left_sql: str) -> DataFrame:
        salted_df = with_slice_counts(
            df.withColumn("_salt", row_salt(df)), skewed_keys, on
        )
        return salted_df.withColumn(
            TILE, F.explode(assign_tiles(is_left_sql, "_salt"))
        ).drop("_salt", LEFT_SLICES, RIGHT_SLICES)

    if not skewed_keys.rows:
        return sort_merge_join(left, right.frame, list(on))
    return sort_merge_join(
        explode_tiles(left, "true"), explode_tiles(right.frame, "false"), [*on, TILE]
    ).drop(TILE)


def measured_join(
    left: DataFrame,
    right: DataFrame | CheckpointedFrame,
    on: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join like :func:`balanced_join` on keys that cannot be skewed, scanning ``left`` only once regardless of size."""
    return left.join(store(right).for_join(), list(on), how)


def expanding_join(
    left: DataFrame,
    right: DataFrame | CheckpointedFrame,
    on: Sequence[str],
    added_rows: float,
) -> DataFrame:
    """Run an inner :func:`balanced_join` with high fan-out, sizing tasks by output rows rather than input rows."""
    right = store(right)
    if right.is_small and added_rows > settings.TASK_ROWS.of(left.sparkSession):
        matched_df = balanced_join(left, right, on, "left_semi")
        left = matched_df.repartition(task_count(left.sparkSession, added_rows))
    return balanced_join(left, right, on)


def unseen(incoming: DataFrame, history: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the incoming rows whose key is not in ``history``. For a small batch, history is scanned, not shuffled."""
    checkpointed = store(incoming)
    existing_keys = balanced_join(history.select(*on), checkpointed, on, "left_semi")
    return balanced_join(checkpointed.frame, existing_keys, on, "left_anti")


def row_salt(df: DataFrame) -> Column:
    """Return a salt that spreads rows, even duplicates in different partitions, and is stable across task retries."""
    return F.xxhash64(*scalar_columns(df), F.spark_partition_id())


def slice_count(row_count_sql: str, rows_per_slice: str | int) -> str:
    """Return SQL for the number of slices needed at ``rows_per_slice`` rows each, with a minimum of one."""
    return f"greatest(ceil({row_count_sql} / {rows_per_slice}), 1)"


def key_hash(on: Sequence[str]) -> str:
    """Return SQL for the join key hash used by :func:`find_skewed_keys`. A collision only splits a key needlessly."""
    return f"xxhash64({', '.join(map(quoted, on))}) AS _key_hash"


def find_skewed_keys(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_slices_sql: str,
    right_slices_sql: str,
) -> DataFrame:
    """Return the key hashes that need multiple tiles. Slice counts are SQL over ``left_rows`` and ``right_rows``."""
    return _filter_skewed_keys(
        _count_rows_by_key(left, right, on), left_slices_sql, right_slices_sql
    )


def _count_rows_by_key(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    key_hashes = left.selectExpr(key_hash(on), "true AS is_left").union(
        right.selectExpr(key_hash(on), "false")
    )
    return key_hashes.groupBy("_key_hash").agg(
        F.expr("count_if(is_left) AS left_rows"),
        F.expr("count_if(NOT is_left) AS right_rows"),
    )


def _filter_skewed_keys(
    key_counts: DataFrame, left_slices_sql: str, right_slices_sql: str
) -> DataFrame:
    slice_counts = key_counts.selectExpr(
        "*",
        f"{left_slices_sql} AS {LEFT_SLICES}",
        f"{right_slices_sql} AS {RIGHT_SLICES}",
    )
    return slice_counts.filter(f"{LEFT_SLICES} * {RIGHT_SLICES} > 1")


def with_slice_counts(
    df: DataFrame, skewed_keys: CheckpointedFrame | None, on: Sequence[str]
) -> DataFrame:
    """Add the slice counts for each row's key, defaulting to 1 for keys not returned by :func:`find_skewed_keys`."""
    if skewed_keys is None or not skewed_keys.rows:
        return df.selectExpr("*", f"1L AS {LEFT_SLICES}", f"1L AS {RIGHT_SLICES}")
    slice_counts = skewed_keys.for_join().select("_key_hash", LEFT_SLICES, RIGHT_SLICES)
    joined_df = df.selectExpr("*", key_hash(on)).join(slice_counts, "_key_hash", "left")
    return joined_df.drop("_key_hash").fillna(1, [LEFT_SLICES, RIGHT_SLICES])


def assign_tiles(is_left_sql: str, salt_sql: str) -> Column:
    """Return the tile IDs a row is replicated to: one grid row for the left side, one grid column for the right.

    Both arguments are SQL expressions. ``salt_sql`` must be stable across task retries, so it cannot be random.
    """
    grid_width = RIGHT_SLICES
    tile_count = f"{LEFT_SLICES} * {RIGHT_SLICES}"
    row_start = f"pmod({salt_sql}, {LEFT_SLICES}) * {grid_width}"
    grid_row = f"sequence({row_start}, {row_start} + {grid_width} - 1)"
    grid_column = (
        f"sequence(pmod({salt_sql}, {grid_width}), {tile_count} - 1, {grid_width})"
    )
    return F.expr(
        f"CASE WHEN {tile_count} = 1 THEN array(0L) WHEN {is_left_sql} THEN {grid_row} ELSE {grid_column} END"
    )


def _measure_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> tuple[CheckpointedFrame, int]:
    """Return the skewed keys, sliced to bound each tile's input rows and output pairs, and the total input row count."""
    max_rows = settings.TASK_ROWS.of(left.sparkSession)
    max_pairs = settings.TASK_PAIRS.of(left.sparkSession)

    def build_slices_sql(count_col: str, other_count_col: str) -> str:
        pair_limited_rows = (
            f"greatest({max_pairs} / greatest({other_count_col}, 1), sqrt({max_pairs}))"
        )
        return slice_count(count_col, f"least({pair_limited_rows}, {max_rows})")

    # Only an inner join can replicate a left row to multiple tiles without changing the result.
    right_slices_sql = (
        build_slices_sql("right_rows", "left_rows") if how == "inner" else "1L"
    )
    observation = Observation()
    key_counts = _count_rows_by_key(left, right, on).observe(
        observation, F.expr("coalesce(sum(left_rows + right_rows), 0) AS rows")
    )
    skewed_keys = store(
        _filter_skewed_keys(
            key_counts, build_slices_sql("left_rows", "right_rows"), right_slices_sql
        )
    )
    return skewed_keys, observation.get["rows"]
