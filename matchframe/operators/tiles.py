"""Compare the two sides of each group in bounded-size tiles, without materializing a row per pair.

Spark splits the members of a large group into a grid of tiles (see :mod:`matchframe.operators.balance`),
then repartitions and sorts by tile. Each task compares a tile's texts as arrays and returns only the
matching pairs. That is far cheaper than a join that yields a row for each pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from matchframe.functions.bit_parallel import (
    PAIRS_PER_BATCH,
    EncodedTexts,
    start_offsets,
    split_by_cost,
    ranges,
)
from matchframe.operators.balance import LEFT_SLICES, RIGHT_SLICES, TILE, assign_tiles
from matchframe.runtime import task_count

IndexPairs = tuple[np.ndarray, np.ndarray]

# Tiles with fewer pairs than this are batched together, since setting up a matrix would cost more.
_SMALL_TILE_THRESHOLD = 4096
_ROWS_PER_BATCH = 16_384
# Processing one tile row costs about as much as this many rows of an ordinary join.
_WORK_PER_ROW = 4
# Above this replication factor, repartition a side first so that replication itself runs in parallel.
_REPLICATION_THRESHOLD = 256


class Comparison(Protocol):
    """Interface for filtering and scoring the text pairs in a tile."""

    outputs: tuple[str, ...]

    def screen(
        self, texts: EncodedTexts, rows: np.ndarray, columns: np.ndarray
    ) -> Iterator[IndexPairs]:
        """Yield batches of candidate pairs for a large tile, keeping all pairs of a row in the same batch."""

    def measure(
        self, texts: EncodedTexts, left_idx: np.ndarray, right_idx: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the indices of the matching pairs, followed by one integer array for each of ``outputs``."""


def to_tile_input(
    df: DataFrame,
    side: str,
    passthrough_cols: Sequence[str | Column],
    fields: Sequence[str],
) -> DataFrame:
    """Prepare rows for :func:`compare_in_tiles` by packing ``fields`` into a struct named after ``side``."""
    return df.select(*passthrough_cols, F.struct(*fields).alias(f"_{side}"))


def with_single_grid(
    members: DataFrame, left_rows: int, right_rows: int, rows_per_slice: float
) -> tuple[DataFrame, int]:
    """Add slice counts for a single group of known size, and also return the total row count after tiling."""
    height, width = (
        max(math.ceil(row_count / rows_per_slice), 1)
        for row_count in (left_rows, right_rows)
    )
    tiled_rows = left_rows * width + right_rows * height
    if max(height, width) > _REPLICATION_THRESHOLD:
        left = _repartition_for_replication(
            members.filter("_left IS NOT NULL"), left_rows, width
        )
        members = left.union(
            _repartition_for_replication(
                members.filter("_right IS NOT NULL"), right_rows, height
            )
        )
    return (
        members.selectExpr(
            "*", f"{height}L AS {LEFT_SLICES}", f"{width}L AS {RIGHT_SLICES}"
        ),
        tiled_rows,
    )


def _repartition_for_replication(
    df: DataFrame, row_count: int, replicas: int
) -> DataFrame:
    return (
        df.repartition(task_count(df.sparkSession, row_count * replicas))
        if replicas > _REPLICATION_THRESHOLD
        else df
    )


def compare_in_tiles(
    members: DataFrame,
    group: Sequence[str],
    tiled_rows: float,
    comparison: Comparison | dict[str, Comparison],
    *,
    ordered: bool = False,
) -> DataFrame:
    """Return the ``group`` columns, ``_left``, ``_right`` and the comparison's outputs for each matching pair.

    ``members`` must have non-null ``group`` columns, the group's slice counts, ``_text``, and either a ``_left``
    or a ``_right`` struct. With multiple comparisons, the ``_comparison`` column selects one for each group.
    With ``ordered``, a tile's right-side rows are compared in ``_right`` sort order. ``tiled_rows`` is the
    estimated total row count across all tiles, used to choose the number of partitions.
    """
    tile_keys = [*group, TILE]
    tiled = members.withColumn(
        TILE, F.explode(assign_tiles("_left IS NOT NULL", "xxhash64(_left, _right)"))
    )
    tiled = tiled.drop(LEFT_SLICES, RIGHT_SLICES)
    num_partitions = task_count(members.sparkSession, tiled_rows * _WORK_PER_ROW)
    # Assigning a group's tiles round-robin balances better than hash partitioning when tiles are few and large.
    tiled = tiled.repartitionById(
        num_partitions,
        F.pmod(F.hash(F.lit(0), *group) + F.col(TILE), num_partitions).cast("int"),
    )
    comparisons = comparison if isinstance(comparison, dict) else {None: comparison}
    output_fields = [
        StructField(name, IntegerType())
        for name in next(iter(comparisons.values())).outputs
    ]
    schema = StructType(
        [
            *(members.schema[name] for name in (*group, "_left", "_right")),
            *output_fields,
        ]
    ).toNullable()
    sorted_tiles = tiled.sortWithinPartitions(
        F.xxhash64(*tile_keys), *tile_keys, *(["_right"] if ordered else [])
    )
    return sorted_tiles.mapInArrow(
        partial(_compare_partition, group=list(group), comparisons=comparisons), schema
    )


def _compare_partition(
    batches: Iterator[pa.RecordBatch],
    group: list[str],
    comparisons: dict[str | None, Comparison],
) -> Iterator[pa.RecordBatch]:
    for batch, tile_ids in rebatch_by_tile(batches, [*group, TILE]):
        texts = EncodedTexts.of(batch["_text"])
        is_left = np.asarray(batch["_left"].is_valid())
        for name, comparison in comparisons.items():
            mask = (
                True
                if name is None
                else np.asarray(pc.equal(batch["_comparison"], name))
            )
            left = np.flatnonzero(mask & is_left)
            right = np.flatnonzero(mask & ~is_left)
            for candidates in coalesce_pair_batches(
                _generate_candidate_pairs(texts, tile_ids, left, right, comparison)
            ):
                left_idx, right_idx, *values = comparison.measure(texts, *candidates)
                columns = {
                    column: batch[column].take(left_idx) for column in (*group, "_left")
                }
                columns["_right"] = batch["_right"].take(right_idx)
                yield pa.record_batch(
                    columns
                    | {
                        k: v.astype(np.int32)
                        for k, v in zip(comparison.outputs, values)
                    }
                )


def rebatch_by_tile(
    batches: Iterator[pa.RecordBatch], tile_keys: list[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch sorted rows on tile boundaries, yielding each batch with a batch-local tile ID for every row."""

    def concat_with_tile_ids(
        chunks: list[pa.RecordBatch],
    ) -> tuple[pa.RecordBatch, np.ndarray]:
        rows = pa.concat_batches(chunks)
        is_boundary = np.any(
            [
                np.asarray(pc.not_equal(rows[name][1:], rows[name][:-1]))
                for name in tile_keys
            ],
            axis=0,
        )
        return rows, np.concatenate([[0], np.cumsum(is_boundary)])

    buffer: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        buffer.append(batch)
        has_complete_tile = any(
            buffer[0][name][0] != batch[name][-1] for name in tile_keys
        )
        if has_complete_tile and sum(map(len, buffer)) >= _ROWS_PER_BATCH:
            rows, tile_ids = concat_with_tile_ids(buffer)
            last_tile_start = np.searchsorted(tile_ids, tile_ids[-1])
            buffer = [rows[last_tile_start:]]
            if last_tile_start:
                yield rows[:last_tile_start], tile_ids[:last_tile_start]
    if buffer:
        yield concat_with_tile_ids(buffer)


def _generate_candidate_pairs(
    texts: EncodedTexts,
    tile_ids: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    comparison: Comparison,
) -> Iterator[IndexPairs]:
    """Yield the prefiltered pairs of each large tile, then all pairs of the small tiles."""
    heights, widths = (
        np.bincount(tile_ids[side], minlength=tile_ids[-1] + 1)
        for side in (left, right)
    )
    left_offsets = start_offsets(heights)
    right_offsets = start_offsets(widths)
    is_large = heights * widths >= _SMALL_TILE_THRESHOLD
    for tile in np.flatnonzero(is_large):
        rows = left[left_offsets[tile] :][: heights[tile]]
        columns = right[right_offsets[tile] :][: widths[tile]]
        yield from comparison.screen(texts, rows, columns)
    small_tile_rows = left[~is_large[tile_ids[left]]]
    for rows in split_by_cost(
        small_tile_rows, widths[tile_ids[small_tile_rows]], PAIRS_PER_BATCH
    ):
        row_idx, col_idx = ranges(widths[tile_ids[rows]])
        yield rows[row_idx], right[right_offsets[tile_ids[rows]][row_idx] + col_idx]


def coalesce_pair_batches(pair_batches: Iterable[IndexPairs]) -> Iterator[IndexPairs]:
    """Concatenate small batches of pairs to amortize the overhead of each NumPy call."""
    buffer, pair_count = [], 0
    for batch in pair_batches:
        buffer.append(batch)
        pair_count += len(batch[0])
        if pair_count >= PAIRS_PER_BATCH:
            yield tuple(map(np.concatenate, zip(*buffer)))
            buffer, pair_count = [], 0
    if pair_count:
        yield tuple(map(np.concatenate, zip(*buffer)))
