"""Near-duplicate detection using SimHash fingerprints and exact search in sharded vantage-point trees."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchframe.llm.batches import Words, group_indices, slice_by_bytes
from matchframe.llm.corpus import look_up, row_key
from matchframe.llm.vantage import VantageTree, hamming_distance
from matchframe.operators.balance import balanced_join, measured_join
from matchframe.operators.graph import connected_components
from matchframe.runtime import checkpoint, store

# Matches the seed of Spark's xxhash64, so a shingle has the same hash here and in SQL.
_SEED = 42
_LEAF_SIZE = 64
_QUERIES_PER_CHUNK = 16_384
_BATCHES_PER_CHUNK = 400
# Fingerprints sampled per shard to fit the partitioning tree, with caps on the overall sample fraction and size.
_SAMPLE_PER_SHARD = 32
_MAX_SAMPLE_FRACTION = 1 / 8
_MAX_SAMPLE_SIZE = 4_000_000


def near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    shard_size: int = 250_000,
) -> DataFrame:
    """Return each input row's ``doc_id``, 64-bit ``fingerprint`` and ``component_id`` (the lowest id in its group).

    A fingerprint bit is set if it is set in more than half of the XXH64 hashes of the text's shingles, including
    repeats, after ASCII lower-casing. A text of fewer than ``shingle_words`` words is one shingle. Null and blank texts
    have fingerprint 0, so they form one group. Groups are the connected components of the graph linking fingerprints
    within Hamming distance ``max_distance``. Null ids sort last when choosing the lowest id.
    """
    members = _assign_groups(docs, shingle_words, max_distance, shard_size)
    return members.select(
        "row.doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    shard_size: int = 250_000,
) -> DataFrame:
    """Keep the row with the lowest ``doc_id``, unchanged, from each of the :func:`near_duplicate_groups`.

    Ties are broken by a hash of the text, and exact duplicate rows are kept only once.
    """
    members = _assign_groups(docs, shingle_words, max_distance, shard_size)
    row_counts = members.groupBy(
        "row", (F.col("row") == F.col("first")).alias("stays")
    ).count()
    duplicates = store(
        row_counts.filter("NOT stays OR count > 1"), repeated="count_if(stays)"
    )
    joined, match_col = look_up(
        docs,
        row_key(),
        duplicates.frame.select("row", "stays", F.col("row").alias("of")),
    )
    deduplicated = joined.filter(F.col(match_col).isNull())
    if duplicates.metrics["repeated"]:
        deduplicated = deduplicated.union(
            joined.filter(F.col(match_col)["stays"]).dropDuplicates([match_col])
        )
    return deduplicated.drop(match_col)


def _assign_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, shard_size: int
) -> DataFrame:
    """Map each ``row`` to its ``fingerprint`` and canonical row (``first``), searching only distinct fingerprints."""

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [simhash(texts[rows], shingle_words) for rows in slice_by_bytes(texts)]
            )
        )

    fingerprint = F.arrow_udf(compute_fingerprints, "long")("text").alias("fingerprint")
    rows = checkpoint(docs.select(row_key().alias("row"), fingerprint))
    sort_key = F.struct(F.col("row.doc_id").isNull().alias("unnamed"), "row")
    distinct = checkpoint(
        rows.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("rows")
        )
    )

    edges = find_similar_fingerprints(
        distinct.select("fingerprint"), max_distance, shard_size
    ).select("a", "b")
    components = connected_components(edges).toDF("fingerprint", "component")
    duplicates = measured_join(distinct, components, ["fingerprint"], "left").filter(
        "rows > 1 OR component IS NOT NULL"
    )
    duplicates = duplicates.select(
        "fingerprint",
        "first",
        F.coalesce("component", "fingerprint").alias("component"),
    )
    canonical_rows = duplicates.groupBy("component").agg(
        F.min("first")["row"].alias("first")
    )
    groups = balanced_join(
        duplicates.drop("first"), canonical_rows, ["component"]
    ).drop("component")
    return balanced_join(rows, groups, ["fingerprint"], "left").withColumn(
        "first", F.coalesce("first", "row")
    )


def simhash(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute SimHash fingerprints for one batch, as described in :func:`near_duplicate_groups`."""
    words = Words(pc.ascii_lower(texts))
    shingle_counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    text_idx, position = group_indices(shingle_counts)
    shingles = words.phrases(
        words.firsts[text_idx] + position,
        np.minimum(words.counts, shingle_words)[text_idx],
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64, len(shingles)
    )

    fingerprints = np.zeros(len(texts), np.uint64)
    has_shingles = shingle_counts > 0
    offsets = (np.cumsum(shingle_counts) - shingle_counts)[has_shingles]
    for bit in range(64):
        bit_counts = np.add.reduceat((hashes >> bit) & 1, offsets)
        fingerprints[has_shingles] |= (
            2 * bit_counts > shingle_counts[has_shingles]
        ).astype(np.uint64) << bit
    return fingerprints.view(np.int64)


def find_similar_fingerprints(
    fingerprints: DataFrame, max_distance: int, shard_size: int = 250_000
) -> DataFrame:
    """Given a column of distinct fingerprints, return each pair ``a < b`` with ``distance <= max_distance`` once.

    A vantage-point tree, fitted on a small bounded sample, assigns each fingerprint a primary shard of about
    ``shard_size`` rows. The sample affects only load balance. A fingerprint is also replicated to each later shard
    whose region is within its search radius, and each shard queries its local tree with both primaries and replicas.
    """
    points = store(fingerprints.toDF("fingerprint").dropna())
    num_shards = max(
        fingerprints.sparkSession.sparkContext.defaultParallelism,
        math.ceil(points.rows / shard_size),
    )
    fraction = min(
        _MAX_SAMPLE_FRACTION,
        min(num_shards * _SAMPLE_PER_SHARD, _MAX_SAMPLE_SIZE) / max(points.rows, 1),
    )
    sampled = points.frame.filter(
        F.shiftrightunsigned(F.xxhash64("fingerprint"), 1) < int(fraction * 2**63)
    )
    sample = sampled.limit(_MAX_SAMPLE_SIZE).toArrow()["fingerprint"].to_numpy()

    assign_shards = partial(
        _assign_shards,
        tree=VantageTree(sample, math.ceil(len(sample) / num_shards)),
        radius=max_distance,
    )
    sharded = points.frame.coalesce(num_shards).mapInArrow(
        assign_shards, "shard int, fingerprint long, resident boolean"
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _search_shard(pa.Table.from_batches(batches), max_distance)

    return (
        sharded.repartition(num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(search, "a long, b long, distance int")
    )


def _assign_shards(
    batches: Iterator[pa.RecordBatch], tree: VantageTree, radius: int
) -> Iterator[pa.RecordBatch]:
    while chunk := [
        batch["fingerprint"] for batch in islice(batches, _BATCHES_PER_CHUNK)
    ]:
        points = np.concatenate(chunk)
        primary_shard = np.empty(len(points), np.int32)
        for shard, members in tree.regions(points, 0):
            primary_shard[members] = shard
        for shard, candidates in tree.regions(points, radius):
            assigned = candidates[primary_shard[candidates] <= shard]
            columns = [
                np.full(len(assigned), shard, np.int32),
                points[assigned],
                primary_shard[assigned] == shard,
            ]
            yield pa.record_batch(columns, ["shard", "fingerprint", "resident"])


def _search_shard(shard: pa.Table, radius: int) -> Iterator[pa.RecordBatch]:
    points = shard["fingerprint"].to_numpy()
    is_primary = shard["resident"].to_numpy()
    primary_points = points[is_primary]
    tree = VantageTree(primary_points, _LEAF_SIZE)
    leaves = {
        leaf: primary_points[members]
        for leaf, members in tree.regions(primary_points, 0)
    }
    for leaf, candidates in tree.regions(points, radius) if leaves else ():
        for query_chunk in np.split(
            candidates, range(_QUERIES_PER_CHUNK, len(candidates), _QUERIES_PER_CHUNK)
        ):
            distances = hamming_distance(points[query_chunk, None], leaves[leaf])
            query_idx, member_idx = np.divmod(
                np.flatnonzero(distances <= radius), len(leaves[leaf])
            )
            a = points[query_chunk[query_idx]]
            b = leaves[leaf][member_idx]
            # A pair of primary points matches in both directions, so emit it only when a < b.
            if (should_emit := (a < b) | ~is_primary[query_chunk[query_idx]]).any():
                columns = (
                    np.minimum(a, b),
                    np.maximum(a, b),
                    distances[query_idx, member_idx].astype(np.int32),
                )
                yield pa.record_batch(
                    [column[should_emit] for column in columns], ["a", "b", "distance"]
                )
