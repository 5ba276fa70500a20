"""Exact top-k search over a large set of targets, pruning most pairs before scoring.

Keys and targets are first sorted together by several sort keys. Scoring a key against its neighbours gives its *score
cutoff* (``_bar``), a lower bound on its top-k scores. Both sides are then partitioned into a grid of large tiles, where
prefilters prune pairs that cannot reach the cutoff and better matches raise it. Cutoffs only save work; they never
change the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matchframe import settings
from matchframe.functions.batch_scores import lcs_to_score
from matchframe.functions.bit_parallel import (
    PAIRS_PER_BATCH,
    EncodedTexts,
    lcs_matrix,
    lcs_of_pairs,
    pairwise_levenshtein,
    split_by_cost,
    ranges,
)
from matchframe.functions.sieves import Features, BitsetPrefilter
from matchframe.operators.balance import LEFT_SLICES, RIGHT_SLICES, TILE, assign_tiles
from matchframe.operators.comparisons import EPSILON, set_bit_indices
from matchframe.operators.tiles import (
    IndexPairs,
    coalesce_pair_batches,
    rebatch_by_tile,
)
from matchframe.runtime import CheckpointedFrame, spread, store, task_count

# Number of targets on each side of a key, per sort order, used to compute its initial score cutoff.
_NEIGHBOURS = 6
_PREFILTER_COLUMNS = 16_384
_PAIRS_PER_BATCH = 1 << 23
# If more than 1 in this many of a row's pairs pass the prefilter, scoring all columns as a dense matrix is cheaper.
_WORTH_A_MATRIX = 12


def nearest_pairs(
    keys: CheckpointedFrame,
    targets: CheckpointedFrame,
    floor: float,
    *,
    by_edits: bool = False,
) -> DataFrame:
    """Return a few candidate pairs per key, including its best matches that score at least ``floor``.

    ``keys`` has distinct ``_left`` structs and ``_keep``, the number of matches each key needs. ``targets`` has distinct
    ``_right`` structs, whose order breaks ties. Both have ``_text``. The score is the ratio, or the edit score if
    ``by_edits`` is set, in which case both sides must provide their length before upper-casing as ``_size``.

    The result has ``_left``, ``_right`` and ``score``. Keys with distinct texts can omit ``_left`` to avoid shuffling
    it; the result then has their ``_text`` instead.
    """
    spark = keys.frame.sparkSession
    scoring_cols = ["_text", "_size"] if by_edits else ["_text"]
    key = "_left" if "_left" in keys.frame.columns else "_text"
    left = keys.spread().select(*dict.fromkeys([*scoring_cols, "_keep", key]))
    right = targets.spread().select(*scoring_cols)
    keys_with_cutoffs = store(
        _with_score_cutoffs(left, right, keys.rows + targets.rows, floor, by_edits)
    ).frame

    height, width = _compute_grid_shape(
        keys.rows,
        targets.rows,
        settings.SCAN_KEYS.of(spark),
        spark.sparkContext.defaultParallelism,
    )
    sides = spread(keys_with_cutoffs, keys.rows * width), spread(
        targets.frame, targets.rows * height
    )
    combined = sides[0].unionByName(
        sides[1].select(*scoring_cols, "_right"), allowMissingColumns=True
    )
    grid = combined.selectExpr(
        "*", f"{height}L AS {LEFT_SLICES}", f"{width}L AS {RIGHT_SLICES}"
    )
    tiled = grid.select(
        *combined.columns,
        F.explode(assign_tiles("_right IS NULL", f"xxhash64({key}, _right)")).alias(
            TILE
        ),
    )
    sorted_tiles = tiled.repartitionById(
        height * width, F.col(TILE).cast("int")
    ).sortWithinPartitions(TILE, "_right")
    schema = (
        StructType([combined.schema[key], combined.schema["_right"]])
        .add("score", "double")
        .toNullable()
    )
    return sorted_tiles.mapInArrow(
        partial(_scan_tiles, key=key, by_edits=by_edits), schema
    )


def _compute_grid_shape(
    keys: int, targets: int, rows_per_tile: int, cores: int
) -> tuple[int, int]:
    """Return the numbers of key and target slices that minimise the rows per tile.

    Each side is replicated once per slice of the other. Tiles are long-running tasks, so the tile count is rounded up
    to use the cores in the last wave of tasks.
    """
    min_height, min_width = (
        max(math.ceil(row_count / rows_per_tile), 1) for row_count in (keys, targets)
    )
    num_tiles = math.ceil(min_height * min_width / cores) * cores
    shapes = (
        (num_tiles // width, width)
        for width in range(min_width, num_tiles // min_height + 1)
    )
    return min(shapes, key=lambda shape: keys / shape[0] + targets / shape[1])


def _with_score_cutoffs(
    keys: DataFrame, targets: DataFrame, rows: int, floor: float, by_edits: bool
) -> DataFrame:
    """Add each key's score cutoff as ``_bar``, computed from its neighbouring targets in four sort orders.

    The sort keys are the original text, reversed, first word last, and last word first. A sort key is as long as the
    text, so it is recomputed after the shuffle to reduce shuffle size.
    """
    sort_keys = [
        F.col("_text"),
        F.reverse("_text"),
        F.regexp_replace("_text", "^([^ _]*)[ _](.*)", "$2 $1"),
        F.regexp_replace("_text", "^(.*)[ _]([^ _]*)", "$2 $1"),
    ]
    combined = keys.unionByName(targets, allowMissingColumns=True)
    exploded = combined.withColumn(
        "_ordering", F.explode(F.sequence(F.lit(1), F.lit(len(sort_keys))))
    )
    sort_key = F.concat(
        F.col("_ordering").cast("string"), F.elt(F.col("_ordering"), *sort_keys)
    )
    num_partitions = task_count(keys.sparkSession, len(sort_keys) * rows)
    partitioned = exploded.repartitionByRange(num_partitions, sort_key).withColumn(
        "_place", sort_key
    )
    score_batches = partial(
        _score_neighbours, names=keys.columns, floor=floor, by_edits=by_edits
    )
    schema = StructType(list(keys.schema)).add("_bar", "double").toNullable()
    cutoffs = (
        partitioned.sortWithinPartitions("_place")
        .drop("_place")
        .mapInArrow(score_batches, schema)
    )
    return cutoffs.groupBy(*keys.columns).agg(F.max("_bar").alias("_bar"))


def _score_neighbours(
    batches: Iterator[pa.RecordBatch], names: list[str], floor: float, by_edits: bool
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        tracker = _BestMatchTracker.of(
            batch, np.full(len(batch), float(floor)), by_edits
        )
        keys = np.flatnonzero(tracker.keep)
        targets = np.flatnonzero(tracker.keep == 0)
        next_target = np.searchsorted(targets, keys)
        ordering = np.asarray(batch["_ordering"])
        start = np.maximum(next_target - _NEIGHBOURS, 0)
        end = np.minimum(next_target + _NEIGHBOURS, len(targets))
        key_idx, offset = ranges(end - start)
        a = keys[key_idx]
        b = targets[start[key_idx] + offset]
        # Pair only within a sort order, or the same target could count as two of a key's top-k matches.
        tracker.enter(a[ordering[a] == ordering[b]], b[ordering[a] == ordering[b]])
        yield batch.select(names).take(keys).append_column(
            "_bar", pa.array(tracker.bars[keys])
        )


def _scan_tiles(
    batches: Iterator[pa.RecordBatch], key: str, by_edits: bool
) -> Iterator[pa.RecordBatch]:
    for batch, tile_ids in rebatch_by_tile(batches, [TILE]):
        tracker = _BestMatchTracker.of(
            batch, np.array(batch["_bar"].fill_null(0)), by_edits
        )
        for tile in np.split(
            np.arange(len(batch)), np.flatnonzero(np.diff(tile_ids)) + 1
        ):
            tracker.scan(tile[tracker.keep[tile] > 0], tile[tracker.keep[tile] == 0])
        a, b, score = tracker.leaders
        yield pa.record_batch(
            {key: batch[key].take(a), "_right": batch["_right"].take(b), "score": score}
        )


@dataclass
class _BestMatchTracker:
    """Track each key's top-k pairs (``leaders``) and score cutoff (``bars``). Rows with ``keep == 0`` are targets."""

    texts: EncodedTexts
    sizes: np.ndarray
    keep: np.ndarray
    bars: np.ndarray
    by_edits: bool
    leaders: tuple[np.ndarray, ...]

    @classmethod
    def of(
        cls, batch: pa.RecordBatch, cutoffs: np.ndarray, by_edits: bool
    ) -> _BestMatchTracker:
        texts = EncodedTexts.of(batch["_text"])
        keep = np.asarray(batch["_keep"].fill_null(0), np.int64)
        sizes = np.asarray(batch["_size"], np.int64) if by_edits else texts.lengths
        empty_indices = np.empty(0, np.int64)
        return cls(
            texts,
            sizes,
            keep,
            cutoffs,
            by_edits,
            (empty_indices, empty_indices, np.empty(0)),
        )

    def enter(self, a: np.ndarray, b: np.ndarray) -> None:
        """Score pairs and update the top-k and cutoffs. Pass each pair only once. Ties go to the earlier target."""
        total_length = self.sizes[a] + self.sizes[b]
        if self.by_edits:
            with np.errstate(invalid="ignore"):
                score = (
                    100
                    - pairwise_levenshtein(self.texts, a, b) / (total_length / 2) * 100
                )
        else:
            score = lcs_to_score(lcs_of_pairs(self.texts, a, b), total_length).astype(
                float
            )
        meets_cutoff = score >= self.bars[a]
        has_new_match = np.zeros(len(self.texts), bool)
        has_new_match[a[meets_cutoff]] = True
        to_rerank = has_new_match[self.leaders[0]]
        a, b, score = (
            np.concatenate([old[to_rerank], new[meets_cutoff]])
            for old, new in zip(self.leaders, (a, b, score))
        )
        order = np.lexsort((b, -score, a))
        remaining_slots = (
            self.keep[a[order]] - 1 - ranges(np.unique(a, return_counts=True)[1])[1]
        )
        top_k = order[remaining_slots >= 0]
        kth_best = order[remaining_slots == 0]
        self.bars[a[kth_best]] = score[kth_best]
        self.leaders = tuple(
            np.concatenate([old[~to_rerank], new[top_k]])
            for old, new in zip(self.leaders, (a, b, score))
        )

    def scan(self, rows: np.ndarray, columns: np.ndarray) -> None:
        """Score every pair of a key in ``rows`` and a target in ``columns`` that could reach the key's cutoff."""
        for pairs in coalesce_pair_batches(self._promising(rows, columns)):
            self.enter(*pairs)

    def _promising(self, rows: np.ndarray, columns: np.ndarray) -> Iterator[IndexPairs]:
        lengths = self.texts.lengths
        features = Features(self.texts)
        rows = rows[np.argsort(lengths[rows], kind="stable")]
        target_lengths, counts = np.unique(lengths[columns], return_counts=True)
        for length in target_lengths[np.argsort(-counts)]:
            for targets in split_by_cost(
                columns[lengths[columns] == length], 1, _PREFILTER_COLUMNS
            ):
                prefilter = BitsetPrefilter(features, targets)
                eligible_rows = rows[
                    self._needed(rows, length)[0] <= np.minimum(lengths[rows], length)
                ]
                dense_rows = [eligible_rows[:0]]
                for chunk in split_by_cost(
                    eligible_rows, len(targets), _PAIRS_PER_BATCH
                ):
                    candidate_bits, candidate_counts = prefilter.sift(
                        chunk, *self._needed(chunk, length)
                    )
                    is_dense = candidate_counts > len(targets) // _WORTH_A_MATRIX
                    sparse_idx = np.flatnonzero((candidate_counts > 0) & ~is_dense)
                    row, column = set_bit_indices(candidate_bits[sparse_idx])
                    yield chunk[sparse_idx][row], targets[column]
                    dense_rows.append(chunk[is_dense])
                yield from self._by_matrix(np.concatenate(dense_rows), targets)

    def _by_matrix(self, rows: np.ndarray, columns: np.ndarray) -> Iterator[IndexPairs]:
        texts = self.texts
        for chunk in split_by_cost(rows, len(columns), 16 * PAIRS_PER_BATCH):
            if self.by_edits:
                min_lcs, _ = self._needed(chunk, texts.lengths[columns[0]])
                row, column = np.nonzero(
                    lcs_matrix(texts.take(chunk), texts.take(columns))
                    >= min_lcs[:, None]
                )
                yield chunk[row], columns[column]
            else:
                total_lengths = texts.lengths[chunk, None] + texts.lengths[columns[0]]
                scores = lcs_to_score(
                    lcs_matrix(texts.take(chunk), texts.take(columns)), total_lengths
                ).view(np.int8)
                for _ in range(min(self.keep[chunk].max(), len(columns))):
                    best_idx = np.arange(len(chunk)), scores.argmax(axis=1)
                    meets_cutoff = scores[best_idx] >= np.maximum(self.bars[chunk], 0)
                    scores[best_idx] = -1
                    yield chunk[meets_cutoff], columns[best_idx[1][meets_cutoff]]

    def _needed(
        self, rows: np.ndarray, target_length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum LCS and unchanged bigram count each key needs to reach its cutoff at ``target_length``."""
        key_lengths = self.texts.lengths[rows]
        cutoffs = self.bars[rows]
        if self.by_edits:
            max_edits = (
                (100 - cutoffs) * (key_lengths + target_length) / 200 + EPSILON
            ).astype(np.int64)
            min_lcs = np.maximum(key_lengths, target_length) - max_edits
            return min_lcs, min_lcs + 1 - max_edits
        min_lcs = np.ceil(
            (cutoffs - 0.5) * (key_lengths + target_length) / 200 - EPSILON
        ).astype(np.int64)
        return min_lcs, 3 * min_lcs + 1 - key_lengths - target_length
