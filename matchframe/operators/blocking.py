"""Lossless blocking: group all texts within a small edit distance while generating few other candidate pairs.

The larger side, the *index*, is partitioned into blocks by length. The smaller side *probes* the blocks that may
contain a match. An oversized block is split using the pigeonhole principle (Li et al., "Pass-Join", VLDB 2012): if
a text is split into ``k + 1`` segments, any text within ``k`` edits contains one of them unchanged, near the same
position. Removing that segment from both leaves remainders that are still within ``k`` edits, so a block that is
still too large is split again on the remainders. Frequent words and long common prefixes therefore end up in small
blocks, without capping candidates or losing a pair.

Rows carry these intermediate columns:

``_block``   the row's hashed block key
``_rest``    the text remaining after previous splits, with its length in ``_own``
``_size``    the length of ``_rest`` for the block's index texts
``_edits``   the maximum edit distance between the row and a match in this block
``_copies``  an upper bound on the replication factor of the block's probes from previous splits
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe import settings
from matchframe.functions.names import quoted
from matchframe.operators.balance import (
    LEFT_SLICES,
    RIGHT_SLICES,
    TILED_ROWS_SQL,
    key_hash,
    slice_count,
    with_slice_counts,
)
from matchframe.operators.comparisons import EPSILON, EditDistanceFilter
from matchframe.operators.shape import with_expressions
from matchframe.runtime import CheckpointedFrame, store, task_count

# Block sizes are estimated from a hash-based sample with about this many texts per full tile.
_SAMPLES_PER_TILE = 256
# A pass over the blocks must save this many tasks' worth of comparisons, regardless of cluster size.
_MIN_TASKS_SAVED = 64
# Writing this many copies of a text costs about as much as one row of a regular join.
_COPIES_PER_ROW = 2


class Blocks(NamedTuple):
    """Block members ready for tiling, the estimated rows across all tiles, and whether blocks can share a pair."""

    members: DataFrame
    rows: float
    overlap: bool = False


def min_comparisons_saved(spark: SparkSession) -> int:
    """Return the number of comparisons that blocking, or another split, must save to justify its planning cost."""
    return settings.TASK_PAIRS.of(spark) * _MIN_TASKS_SAVED


def block_key(scope: Sequence[str], length_sql: str) -> str:
    """Return SQL that hashes the scope columns and a text length into a block key."""
    return f"xxhash64({', '.join([*map(quoted, scope), length_sql])})"


@dataclass(frozen=True)
class Blocker:
    """Assigns the rows of two checkpointed join inputs to blocks."""

    probes: CheckpointedFrame
    index: CheckpointedFrame
    within: EditDistanceFilter
    scope: list[str]

    def split(self, probe_df: DataFrame, index_df: DataFrame) -> Blocks:
        """Block both sides by length, then split oversized blocks while the savings outweigh the cost."""
        spark, sides, splits = index_df.sparkSession, (probe_df, index_df), []
        large_blocks = _find_large_blocks(*self._in_blocks(*sides, splits))
        while large_blocks.metrics["saved"] > min_comparisons_saved(spark):
            splits.append(large_blocks)
            large_blocks = _find_large_blocks(*self._in_blocks(*sides, splits))
        replicated_rows = (
            sum(split.metrics["added"] for split in splits)
            + large_blocks.metrics["tiled_rows"]
        )

        # A task buffers every row it replicates for the shuffle, so size tasks by replicated rows, not input rows.
        num_tasks = task_count(spark, replicated_rows / _COPIES_PER_ROW)
        if num_tasks > spark.sparkContext.defaultParallelism:
            sides = (side.repartition(num_tasks) for side in sides)
        probe_df, index_df = self._in_blocks(*sides, splits)
        combined_df = probe_df.unionByName(index_df, allowMissingColumns=True)
        members = with_slice_counts(
            combined_df.select("_block", "_text", "_left", "_right"),
            large_blocks,
            ["_block"],
        )
        return Blocks(
            members, self.index.rows + self.probes.rows + replicated_rows, bool(splits)
        )

    def _in_blocks(
        self, probe_df: DataFrame, index_df: DataFrame, splits: list[CheckpointedFrame]
    ) -> tuple[DataFrame, ...]:
        initial_exprs = {"_rest": "_text", "_own": "length(_text)", "_copies": "1D"}
        probe_df = self._probe_by_length(with_expressions(probe_df, **initial_exprs))
        index_df = self._file_by_length(with_expressions(index_df, **initial_exprs))
        for large_blocks in splits:
            probe_df = self._cut_probes(probe_df, large_blocks)
            index_df = _segment_index(index_df, large_blocks)
        return probe_df, index_df

    def _probe_by_length(self, df: DataFrame) -> DataFrame:
        min_length, max_length = self._partner_lengths(self.index)
        max_length = "_own" if self.within.one_way else max_length
        df = with_expressions(
            df,
            _size=f"explode(if({min_length} <= {max_length}, sequence({min_length}, {max_length}), null))",
        )
        max_edits = self._budget("_own + _size")
        if not self.within.substitutions:
            # The number of insertions and deletions has the same parity as the combined length.
            max_edits = f"{max_edits} - ({max_edits} + _own + _size) % 2"
        df = with_expressions(
            df, _edits=max_edits, _block=block_key(self.scope, "_size")
        )
        return df.filter("abs(_own - _size) <= _edits")

    def _file_by_length(self, df: DataFrame) -> DataFrame:
        _, max_length = self._partner_lengths(self.probes)
        max_edits = self._budget(f"_own + {max_length}")
        return with_expressions(
            df, _size="_own", _edits=max_edits, _block=block_key(self.scope, "_own")
        )

    def _budget(self, total_length: str) -> str:
        return f"int(({total_length}) * {self.within.share}D + {EPSILON})"

    def _partner_lengths(self, other_side: CheckpointedFrame) -> tuple[str, str]:
        """Return SQL for the minimum and maximum length of a match on the other side."""
        max_length = other_side.metrics["longest"]
        edit_rate = self.within.share
        if edit_rate >= 1:
            return "0", str(max_length)
        length_ratio = f"{(1 + edit_rate) / (1 - edit_rate)}D"
        return (
            f"int(ceil(_own / {length_ratio} - {EPSILON}))",
            f"int(least(_own * {length_ratio} + {EPSILON}, {max_length}))",
        )

    def _cut_probes(self, df: DataFrame, large_blocks: CheckpointedFrame) -> DataFrame:
        """Probe for segment ``i`` at every offset reachable with ``i`` edits before it and the rest after it."""
        length_diff = "(_own - _size)"
        remaining_edits = "(_edits - _piece)"
        step = 1 if self.within.substitutions else 2
        shifts = f"sequence(greatest(-_piece, {length_diff} - {remaining_edits}), least(_piece, {length_diff} + {remaining_edits}), {step})"
        segments = _explode_segments(df, large_blocks, last_piece="_edits")
        shifted_df = with_expressions(
            segments, _shift=f"explode(if(_pieces IS NULL, array(0), {shifts}))"
        )
        return _move_segment_to_block_key(shifted_df, start="_start + _shift").drop(
            "_shift"
        )


def _segment_index(df: DataFrame, large_blocks: CheckpointedFrame) -> DataFrame:
    return _move_segment_to_block_key(
        _explode_segments(df, large_blocks, last_piece="_pieces - 1"), start="_start"
    )


def _explode_segments(
    df: DataFrame, large_blocks: CheckpointedFrame, last_piece: str
) -> DataFrame:
    """Emit one row per segment for texts in blocks being split; other texts keep one row, with null ``_pieces``."""
    split_plan = large_blocks.for_join().select(
        "_block", "_head", "_tail", "_pieces", "_fan_out"
    )
    df = with_expressions(
        df.join(split_plan, "_block", "left"),
        _core="substr(_rest, _head + 1, _own - _head - _tail)",
    )
    df = with_expressions(
        df, _piece=f"explode(sequence(0, if(_pieces IS NULL, 0, {last_piece})))"
    )
    start, end = (
        f"int(bigint(_size - _head - _tail) * ({segment}) DIV _pieces)"
        for segment in ("_piece", "_piece + 1")
    )
    return with_expressions(df, _start=start, _width=f"{end} - {start}")


def _move_segment_to_block_key(df: DataFrame, start: str) -> DataFrame:
    """Remove the segment at ``start`` from the text and hash it into the block key."""
    updates = {
        "_block": f"xxhash64(_block, _piece, substr(_core, {start} + 1, _width))",
        "_rest": f"overlay(_core, '', {start} + 1, _width)",
        "_own": "_own - _head - _tail - _width",
        "_size": "_size - _head - _tail - _width",
        "_copies": "_copies * _fan_out",
    }
    updated_df = with_expressions(
        df,
        **{
            name: f"if(_pieces IS NULL, {name}, {sql})" for name, sql in updates.items()
        },
    )
    return updated_df.drop(
        "_head", "_tail", "_pieces", "_fan_out", "_core", "_piece", "_start", "_width"
    )


def _find_large_blocks(probe_df: DataFrame, index_df: DataFrame) -> CheckpointedFrame:
    """Find blocks that may need multiple tiles. Those worth splitting have a non-null segment count in ``_pieces``.

    A split must produce segments long enough to be selective, and save more in comparisons than its extra rows
    cost. Comparisons are weighted higher when the texts are mostly identical, since sketches then prune few pairs.
    """
    spark = index_df.sparkSession
    keys_per_tile = settings.BLOCK_KEYS.of(spark)
    row_cost = settings.COMPARISONS_PER_ROW.of(spark)
    blocks = _estimate_blocks(
        probe_df, index_df, one_in=math.ceil(keys_per_tile / _SAMPLES_PER_TILE)
    )
    blocks = blocks.filter(f"greatest(left_rows, right_rows) > {keys_per_tile // 2}")
    derived_columns = {
        "_fan_out": "floor(pow(_edits, 2) / 2) + _edits + 1",
        "varying": "_size - _head - _tail",
        "added": "left_rows * _fan_out + right_rows * (_edits + 1)",
        "saved": f"left_rows * right_rows * pow(_size / greatest(varying, 1), 2) - added * _copies * {row_cost}",
        "_pieces": "if(saved > 0 AND varying >= (_edits + 1) * greatest(log(4, _fan_out), 1), _edits + 1, null)",
        LEFT_SLICES: slice_count("left_rows", keys_per_tile),
        RIGHT_SLICES: slice_count("right_rows", keys_per_tile),
    }
    for name, sql in derived_columns.items():
        blocks = blocks.selectExpr("*", f"{sql} AS {name}")
    return store(
        blocks.selectExpr("*", key_hash(["_block"])),
        saved="coalesce(sum(if(_pieces IS NULL, 0, saved)), 0)",
        added="coalesce(sum(if(_pieces IS NULL, 0, added)), 0)",
        tiled_rows=f"coalesce(sum({TILED_ROWS_SQL}), 0)",
    )


def _estimate_blocks(
    probe_df: DataFrame, index_df: DataFrame, one_in: int
) -> DataFrame:
    """Estimate each block's probe count (``left_rows``) and index count (``right_rows``) from a sample.

    Also estimates the common prefix and suffix lengths, ``_head`` and ``_tail``. Trimming the same number of
    characters from the ends of two texts never increases their edit distance, whether or not those characters
    match. A poor estimate can therefore slow the join down, but cannot change its result.
    """
    probe_sample = probe_df.filter(f"pmod(hash(_left), {one_in}) = 0").select("_block")
    index_sample = index_df.filter(f"pmod(hash(_right), {one_in}) = 0")
    agg_exprs = (
        f"count_if(_rest IS NULL) * {one_in}D AS left_rows",
        f"count(_rest) * {one_in}D AS right_rows",
        f"{_common_prefix_length('_rest')} AS _head",
        f"{_common_prefix_length('reverse(_rest)')} AS _tail",
        *(f"max({name}) AS {name}" for name in ("_size", "_edits", "_copies")),
    )
    combined_df = index_sample.unionByName(probe_sample, allowMissingColumns=True)
    return combined_df.groupBy("_block").agg(*map(F.expr, agg_exprs))


def _common_prefix_length(text_sql: str) -> str:
    """Return SQL for the common prefix length of the min and max text, which all texts between them also share."""
    char_matches = f"zip_with(split(min({text_sql}), ''), split(max({text_sql}), ''), (a, b) -> a = b)"
    return f"int(array_position(array_append({char_matches}, false), false)) - 1"
