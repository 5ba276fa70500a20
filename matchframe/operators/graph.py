"""Connected components and reachability over edge tables, with iteration counts that grow slowly with graph size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchframe import settings
from matchframe.operators.balance import balanced_join
from matchframe.runtime import (
    CheckpointedFrame,
    repartition_by_key,
    repartition_by_range,
    exceeds_task_capacity,
    run_concurrently,
    store,
)


def connected_components(
    edges_df: DataFrame, num_edges: int | None = None
) -> DataFrame:
    """Label each ``node`` of a two-column undirected edge table with its ``component``, a representative node.

    Each iteration partitions the edges by both endpoints. A task finds the components of a bounded subgraph and
    labels each with its lowest-hash node. When a node gets several labels, edges between those labels form the
    next, smaller graph. Because the hash seed changes on each iteration, even a long chain shrinks by a constant
    factor (Łącki et al., "Connected components at scale via local contractions", 2018). Iteration stops
    when no edges remain. Unless ``num_edges`` is given, the edges are first checkpointed and counted.
    """
    edges = edges_df.toDF("a", "b").dropna()
    contractions = []
    if num_edges is None:
        checkpoint = store(edges)
        edges = checkpoint.frame
        num_edges = checkpoint.rows
    while not contractions or num_edges:
        contractions.append(
            store(
                _contract_edges(edges, num_edges, seed=len(contractions)),
                links="coalesce(sum(size(rivals)), 0)",
            )
        )
        num_edges = contractions[-1].metrics["links"]
        edges = (
            contractions[-1]
            .frame.select(F.col("leader").alias("a"), F.explode("rivals").alias("b"))
            .distinct()
        )

    labels = contractions.pop().frame.select("node", F.col("leader").alias("component"))
    for contraction in reversed(contractions):
        labelled_df = balanced_join(
            contraction.frame.drop("rivals"),
            labels.toDF("leader", "component"),
            ["leader"],
            "left",
        )
        labels = labelled_df.select(
            "node", F.coalesce("component", "leader").alias("component")
        )
    return labels


def _contract_edges(edges: DataFrame, num_edges: int, seed: int) -> DataFrame:
    """Return each node's local roots: the one with the lowest hash as ``leader``, and the rest as ``rivals``."""
    edges_per_chunk = settings.TASK_EDGES.of(edges.sparkSession)
    symmetric_edges = edges.selectExpr(
        "inline(array(struct(a, b), struct(b AS a, a AS b)))"
    )
    # Both partitioning strategies spread high-degree nodes across tasks. Sorting keeps chunks stable on task retries.
    is_large = exceeds_task_capacity(edges.sparkSession, 2 * num_edges)
    partitioned_edges = (
        repartition_by_range(symmetric_edges, 2 * num_edges, ["a", "b"])
        if is_large
        else symmetric_edges.hint("rebalance", "a")
    )
    sorted_edges = partitioned_edges.sortWithinPartitions("a", "b")
    hashed_edges = sorted_edges.select(
        "a",
        "b",
        *(
            F.xxhash64(endpoint, F.lit(seed)).alias(f"{endpoint}_draw")
            for endpoint in "ab"
        ),
    )
    roots = hashed_edges.mapInArrow(
        lambda batches: map(_find_roots, _pieces(batches, edges_per_chunk)),
        symmetric_edges.toDF("node", "root").schema,
    )
    roots_by_node = (
        repartition_by_key(roots, 2 * num_edges, ["node"])
        .groupBy("node")
        .agg(
            F.min_by("root", F.xxhash64("root", F.lit(seed))).alias("leader"),
            F.collect_set("root").alias("roots"),
        )
    )
    return roots_by_node.select(
        "node", "leader", F.array_remove("roots", F.col("leader")).alias("rivals")
    )


def _pieces(batches: Iterable[pa.RecordBatch], chunk_size: int) -> Iterator[pa.Table]:
    buffer = None
    for batch in batches:
        buffer = pa.Table.from_batches(
            [*(buffer.to_batches() if buffer else ()), batch]
        )
        while len(buffer) >= chunk_size:
            yield buffer.slice(0, chunk_size)
            buffer = buffer.slice(chunk_size)
    if buffer:
        yield buffer


def _find_roots(edges: pa.Table) -> pa.RecordBatch:
    """Run union-find: attach each root to its lowest-hash adjacent root and compress paths until convergence."""
    endpoints = pa.concat_arrays([*edges["a"].chunks, *edges["b"].chunks])
    hash_order = np.argsort(np.concatenate([edges["a_draw"], edges["b_draw"]]))
    nodes = endpoints.take(hash_order).dictionary_encode()
    node_ids = np.empty(len(endpoints), np.int64)
    node_ids[hash_order] = nodes.indices
    a, b = np.split(node_ids, 2)
    root = np.arange(len(nodes.dictionary))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    return pa.record_batch(
        {"node": nodes.dictionary, "root": nodes.dictionary.take(root)}
    )


def reachable(first_hops: DataFrame, edges: DataFrame) -> DataFrame:
    """Return every ``node`` reachable from each ``source``, with the minimum ``hops``. Cycles are supported.

    ``first_hops`` has ``source`` and ``node`` columns; ``edges`` has ``node`` and ``next_node``.
    The stride doubles on each iteration unless that would inflate the edge table, so chains take a logarithmic
    number of iterations while high-degree nodes never cause quadratic growth.
    """
    max_hops_sql = "coalesce(max(hops), 0)"
    visited = store(
        first_hops.distinct().withColumn("hops", F.lit(1)), deepest=max_hops_sql
    )
    strides = store(edges.distinct())
    max_stride_rows = 2 * strides.rows
    depth = stride = 1
    while visited.metrics["deepest"] == depth and strides.rows:
        frontier = balanced_join(
            visited.frame.filter(F.col("hops") > depth - stride), strides, ["node"]
        )
        frontier = frontier.select(
            "source",
            F.col("next_node").alias("node"),
            (F.col("hops") + stride).alias("hops"),
        )
        shortest_paths = (
            visited.frame.unionByName(frontier)
            .groupBy("source", "node")
            .agg(F.min("hops").alias("hops"))
        )
        visited, doubled_strides = run_concurrently(
            first_hops.sparkSession,
            partial(store, shortest_paths, deepest=max_hops_sql),
            partial(_double_strides, strides, max_stride_rows),
        )
        depth += stride
        if doubled_strides is not None:
            strides, stride = doubled_strides, 2 * stride
    return visited.frame


def _double_strides(
    strides: CheckpointedFrame, most_rows: int
) -> CheckpointedFrame | None:
    """Self-join ``strides`` to double their length, or return None if the join would exceed ``most_rows`` rows."""
    endpoints = strides.frame.select(
        F.posexplode(F.array("node", "next_node")).alias("arrives", "node")
    )
    walk_counts = endpoints.groupBy("node").agg(
        (F.sum("arrives").cast("double") * F.sum(1 - F.col("arrives"))).alias("walks")
    )
    if walk_counts.agg(F.sum("walks")).first()[0] > most_rows:
        return None
    walks = balanced_join(
        strides.frame.select("node", "next_node").toDF("origin", "node"),
        strides,
        ["node"],
    )
    return store(walks.select(F.col("origin").alias("node"), "next_node").distinct())
