"""One-to-one matchings over scored pairs with the columns ``left_key``, ``right_key`` and ``score``."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchframe import settings
from matchframe.operators.balance import balanced_join, row_salt
from matchframe.operators.graph import connected_components
from matchframe.operators.shape import first_per_group, union_all
from matchframe.runtime import (
    CheckpointedFrame,
    checkpoint,
    repartition_by_key,
    exceeds_task_capacity,
    store,
    task_count,
)

PAIR_COLUMNS = ["left_key", "right_key", "score"]
# A node ID combines a key with its side and scope.
_NODE_COLUMNS = ["left_node", "right_node"]
_ENDPOINT_COLUMNS = ["side", "key"]
_BIDS_PER_KEY = 4
# Skewed keys are ranked in salted slices, kept small because several may hash to the same task.
_SLICES_PER_TASK = 16
# The top-pairs cutoff is estimated from a hash sample with about this many pairs per full task.
_SAMPLES_PER_TASK = 256


def mutual_best(pairs: DataFrame) -> DataFrame:
    """Return the pairs that score highest for both of their keys, breaking ties by the smallest opposite key."""
    return _mutual_best(store(pairs.select(*PAIR_COLUMNS)))


def _mutual_best(pairs: CheckpointedFrame) -> DataFrame:
    endpoints = pairs.frame.select(
        *PAIR_COLUMNS,
        F.posexplode(F.array("left_key", "right_key")).alias(*_ENDPOINT_COLUMNS),
    )
    spark = endpoints.sparkSession
    row_count = 2 * pairs.rows

    def select_best_per_group(df: DataFrame, group_cols: list[str]) -> DataFrame:
        return first_per_group(
            repartition_by_key(df, row_count, group_cols),
            group_cols,
            _best_first_order(),
        )

    if exceeds_task_capacity(spark, pairs.rows):
        max_degree = (
            endpoints.groupBy(F.xxhash64(*_ENDPOINT_COLUMNS))
            .count()
            .agg(F.max("count"))
            .first()[0]
        )
        if exceeds_task_capacity(spark, max_degree):
            num_slices = _SLICES_PER_TASK * task_count(spark, max_degree)
            endpoints = select_best_per_group(
                endpoints.withColumn("slice", F.pmod(row_salt(endpoints), num_slices)),
                [*_ENDPOINT_COLUMNS, "slice"],
            )
    best_per_key = repartition_by_key(
        select_best_per_group(endpoints, _ENDPOINT_COLUMNS), row_count, PAIR_COLUMNS
    )
    return (
        best_per_key.groupBy(*PAIR_COLUMNS)
        .count()
        .filter(F.col("count") == 2)
        .select(*PAIR_COLUMNS)
    )


def greedy_matching(pairs: DataFrame) -> DataFrame:
    """Return the greedy matching: in descending score order, keep each pair whose keys are both unmatched.

    Connected components are matched in parallel. A component that is too large for a task is pruned until it splits:
    mutual best pairs and greedy matches among the top-scoring pairs are final, so conflicting pairs can be dropped.
    Pruning is cheaper than computing components, so an input that does not fit in one task is pruned once up front.
    """
    spark = pairs.sparkSession
    matches = []
    remaining = store(pairs.select(*PAIR_COLUMNS))
    task_edges = settings.TASK_EDGES.of(spark)

    def match_and_prune(candidates: CheckpointedFrame) -> CheckpointedFrame:
        top_pairs = (
            _approx_top_pairs(candidates.frame, task_edges)
            .orderBy(*_best_first_order())
            .limit(task_edges)
        )
        confirmed = store(
            repartition_by_key(
                _mutual_best(candidates).union(_greedy_match_partitions(top_pairs)),
                candidates.rows,
                PAIR_COLUMNS,
            ).distinct()
        )
        matches.append(confirmed.frame)
        left_unmatched = balanced_join(
            candidates.frame.select(*PAIR_COLUMNS), confirmed, ["left_key"], "left_anti"
        )
        return store(
            balanced_join(
                left_unmatched,
                confirmed,
                ["right_key"],
                "left_anti",
                keys=candidates.frame,
            ).select(*PAIR_COLUMNS)
        )

    if remaining.rows > task_edges:
        remaining = match_and_prune(remaining)
    while True:
        small_components, large_components = _split_by_size(
            _with_components(_with_nodes(remaining.frame, ()), remaining.rows)
        )
        matches.append(
            _greedy_match_partitions(
                small_components.repartition(
                    task_count(spark, remaining.rows), "component"
                )
            )
        )
        if large_components is None:
            return union_all(matches)
        remaining = large_components
        while remaining.rows > large_components.rows / 2:
            remaining = match_and_prune(remaining)


def optimal_matching(pairs: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Return the maximum-weight one-to-one matching within each ``scope``. Scores must be integers.

    Scopes are solved in parallel, and large ones are first split into connected components. A component that is still
    too large stays distributed, and only the few candidate pairs selected by bidding are shuffled to a single task.
    """
    edges = store(_with_nodes(pairs.select(*scope, *PAIR_COLUMNS), scope))
    solvable_pairs = edges.frame.withColumn("component", F.to_json(F.struct(*scope)))
    large_components = None
    if edges.rows > settings.TASK_EDGES.of(pairs.sparkSession):
        solvable_pairs, large_scopes = _split_by_size(solvable_pairs)
        if large_scopes is not None:
            small_components, large_components = _split_by_size(
                _with_components(
                    large_scopes.frame.drop("component"), large_scopes.rows
                )
            )
            solvable_pairs = solvable_pairs.unionByName(small_components)
    solution = _solve_assignment(solvable_pairs, edges.rows)
    if large_components is not None:
        solution = solution.unionByName(_solve_by_bidding(large_components.frame))
    return solution.filter("chosen").select(*scope, *PAIR_COLUMNS)


def _best_first_order() -> list[Column]:
    return [-F.col("score"), F.col("left_key"), F.col("right_key")]


def _approx_top_pairs(pairs: DataFrame, approx_count: int) -> DataFrame:
    """Return roughly the top ``approx_count`` pairs. Sampling only sets the cutoff; no pair above it is dropped.

    Using ``orderBy().limit()`` alone would send that many pairs from every partition to one task.
    """
    sample_interval = math.ceil(approx_count / _SAMPLES_PER_TASK)
    sort_key = F.struct(
        *(
            sort_col.alias(f"_{position}")
            for position, sort_col in enumerate(_best_first_order())
        )
    )
    sample = (
        pairs.filter(F.pmod(F.xxhash64(*PAIR_COLUMNS), sample_interval) == 0)
        .orderBy(*_best_first_order())
        .limit(approx_count // sample_interval)
    )
    return pairs.filter(
        F.coalesce(sort_key <= sample.select(F.max(sort_key)).scalar(), F.lit(True))
    )


def _with_nodes(pairs: DataFrame, scope: Sequence[str]) -> DataFrame:
    return pairs.withColumns(
        {
            node_col: F.to_json(F.struct(*scope, key_col))
            for node_col, key_col in zip(_NODE_COLUMNS, PAIR_COLUMNS)
        }
    )


def _with_components(pairs: DataFrame, rows: int) -> DataFrame:
    """Label each pair with its connected ``component``, grouping pairs that share a key directly or transitively."""
    components = connected_components(pairs.select(*_NODE_COLUMNS), rows).toDF(
        "left_node", "component"
    )
    return checkpoint(balanced_join(pairs, components, ["left_node"]))


def _split_by_size(pairs: DataFrame) -> tuple[DataFrame, CheckpointedFrame | None]:
    """Split pairs into those whose ``component`` fits in a task and the rest (``None`` if there are none)."""
    component_sizes = pairs.groupBy("component").count()
    large_components = store(
        component_sizes.filter(
            F.col("count") > settings.TASK_EDGES.of(pairs.sparkSession)
        )
    )
    if not large_components.rows:
        return pairs, None
    small_component_pairs, large_component_pairs = (
        balanced_join(pairs, large_components, ["component"], how)
        for how in ("left_anti", "left_semi")
    )
    return small_component_pairs, store(large_component_pairs)


def _encode_keys(keys: pa.Array) -> np.ndarray:
    return np.asarray(keys.dictionary_encode().indices)


def _greedy_match_partitions(pairs: DataFrame) -> DataFrame:
    """Compute the greedy matching independently within each partition."""

    def match_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (batch_list := list(batches)):
            return
        batch = pa.concat_batches(batch_list)
        keep_mask, matched_left, matched_right = (
            bytearray(len(batch)) for _ in range(3)
        )
        for row_index, (left, right) in enumerate(
            zip(
                *(_encode_keys(batch[key_col]).tolist() for key_col in PAIR_COLUMNS[:2])
            )
        ):
            if not (matched_left[left] or matched_right[right]):
                keep_mask[row_index] = matched_left[left] = matched_right[right] = True
        yield batch.filter(np.frombuffer(keep_mask, bool))

    sorted_pairs = pairs.select(*PAIR_COLUMNS).sortWithinPartitions(
        *_best_first_order()
    )
    return sorted_pairs.mapInArrow(match_partition, sorted_pairs.schema)


def _solve_assignment(pairs: DataFrame, rows: int) -> DataFrame:
    """Flag the matched pairs as ``chosen`` and add the dual variables ``demand`` and ``price`` that prove optimality."""
    partitioned_pairs = pairs.repartition(
        task_count(pairs.sparkSession, rows), "component"
    )
    # Sorting by hash keeps ties from concentrating on one key and makes the result deterministic.
    sorted_pairs = partitioned_pairs.sortWithinPartitions(F.xxhash64(*_NODE_COLUMNS))
    return sorted_pairs.mapInArrow(
        _max_weight_matching,
        f"{pairs.schema.toDDL()}, chosen boolean, demand long, price long",
    )


def _solve_by_bidding(pairs: DataFrame) -> DataFrame:
    """Solve by column generation: each round, add every key's highest-gain pairs (its bids) and solve again.

    A pair's gain is its score minus the dual variables of its keys, ``demand`` on the left and ``price`` on the right.
    Once no pair has a positive gain, the matching is optimal over all pairs.
    """
    solution = None
    candidates = pairs.withColumn("gain", F.col("score"))
    gain_rank = F.row_number().over(
        Window.partitionBy("bidder").orderBy(F.desc("gain"), F.xxhash64(*_NODE_COLUMNS))
    )
    while True:
        ranked = candidates.withColumn(
            "bidder", F.explode(F.array(*_NODE_COLUMNS))
        ).withColumn("rank", gain_rank)
        bids = store(
            ranked.filter(F.col("rank") <= _BIDS_PER_KEY)
            .select(*pairs.columns)
            .distinct()
        )
        if solution is None:
            solution = store(_solve_assignment(bids.frame, bids.rows))
        elif bids.rows:
            solution = store(
                _solve_assignment(
                    solution.frame.select(*pairs.columns).union(bids.frame),
                    solution.rows + bids.rows,
                )
            )
        else:
            return solution.frame
        pairs_with_duals = pairs
        for node_col, dual_col in zip(_NODE_COLUMNS, ("demand", "price")):
            duals = solution.frame.select(node_col, dual_col).distinct()
            pairs_with_duals = balanced_join(
                pairs_with_duals, duals, [node_col], "left"
            ).fillna(0, dual_col)
        candidates = pairs_with_duals.withColumn(
            "gain", F.expr("score - demand - price")
        ).filter("gain > 0")


def _max_weight_matching(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run the Hungarian algorithm on a sparse graph, for all components of a partition at once.

    The dual variables of unmatched left keys decrease by one per iteration. Each iteration augments the matching
    along tight edges, whose score equals the sum of the left dual (``demand``) and the right dual (``price``).
    """
    if not (batch_list := list(batches)):
        return
    pairs = pa.concat_batches(batch_list)
    (left, right), scores = (
        _encode_keys(pairs[node_col]) for node_col in _NODE_COLUMNS
    ), np.asarray(pairs["score"], np.int64)
    left_dual = np.full(left.max() + 1, scores.max())
    right_dual = np.zeros(right.max() + 1, scores.dtype)
    left_to_right = np.full(len(left_dual), -1)
    right_to_left = np.full(len(right_dual), -1)
    for _ in range(scores.max()):
        is_tight = left_dual[left] + right_dual[right] == scores
        reachable_left, reachable_right = _augment_matching(
            left[is_tight], right[is_tight], left_to_right, right_to_left
        )
        left_dual[reachable_left] -= 1
        right_dual[reachable_right] += 1
    result_cols = [left_to_right[left] == right, left_dual[left], right_dual[right]]
    yield pa.record_batch(
        [*pairs.columns, *result_cols],
        [*pairs.schema.names, "chosen", "demand", "price"],
    )


def _augment_matching(
    left: np.ndarray,
    right: np.ndarray,
    left_to_right: np.ndarray,
    right_to_left: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Apply augmenting paths in place until none remain; return masks of the keys reachable from unmatched left keys."""
    while True:
        frontier = left_to_right < 0
        root = np.where(frontier, np.arange(len(left_to_right)), -1)
        predecessor = np.full(len(right_to_left), -1)
        while (frontier_edges := frontier[left] & (predecessor[right] < 0)).any():
            predecessor[right[frontier_edges]] = left[frontier_edges]
            matched_right = right[frontier_edges][
                right_to_left[right[frontier_edges]] >= 0
            ]
            root[right_to_left[matched_right]] = root[predecessor[matched_right]]
            frontier = np.zeros_like(frontier)
            frontier[right_to_left[matched_right]] = True
        path_ends = np.flatnonzero((predecessor >= 0) & (right_to_left < 0))
        if not len(path_ends):
            return root >= 0, predecessor >= 0
        path_ends = path_ends[
            np.unique(root[predecessor[path_ends]], return_index=True)[1]
        ]
        while len(path_ends):
            left_nodes = predecessor[path_ends]
            previous_matches = left_to_right[left_nodes]
            left_to_right[left_nodes], right_to_left[path_ends] = path_ends, left_nodes
            path_ends = previous_matches[previous_matches >= 0]
