"""Weighted SimHash fingerprints and an exact search for their Hamming neighbours, in native Spark.

The search uses the permuted block tables of Manku et al., "Detecting near-duplicates for web crawling", 2007.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchframe.functions.names import column
from matchframe.llm.expressions import all_matches, nested_literal, let
from matchframe.operators.balance import balanced_join
from matchframe.operators.shape import union_all
from matchframe.runtime import checkpoint, store

BITS = 64
_MAX_WEIGHT = 32
# Pack the sums for hash bits i and i + 32 into one long to halve the number of aggregates.
_BOTH_HALVES = 1 << 32 | 1
# Number of blocks in a table's key. The total number of blocks is this plus the radius.
_KEY_BLOCKS = 3


def simhash_fingerprints(
    docs: DataFrame, keys: Sequence[str] = ("doc_id",), *, term_words: int = 2
) -> DataFrame:
    """Compute a 64-bit SimHash ``fingerprint`` of the text for each distinct value of ``keys``, including null.

    A term is a lowercased n-gram of ``term_words`` words. Each occurrence votes for the bits set in its hash and
    against the others. Votes are weighted by byte length, capped at 32, since longer terms are rarer. Fingerprints are
    therefore independent of the corpus and can be persisted. Tied bits are 0, and null or blank text has fingerprint
    0. Duplicate rows do not change the result, and different texts with the same key are aggregated together.
    """

    def build_terms(words: Column) -> Column:
        return F.arrays_zip(
            *(F.slice(words, 1 + offset, F.size(words)) for offset in range(term_words))
        )

    key_aliases = [f"_{i}" for i in range(len(keys))]
    word_cols = [f"word{offset}" for offset in range(term_words)]
    exploded = docs.select(
        *map(column, keys),
        F.inline_outer(let(all_matches(F.lower("text")), build_terms)),
    )
    term_bytes = reduce(
        operator.add,
        (F.coalesce(F.octet_length(word_col), F.lit(0)) for word_col in word_cols),
    )
    hashes = exploded.toDF(*key_aliases, *word_cols).select(
        *key_aliases,
        F.xxhash64(*word_cols).alias("hash"),
        F.least(term_bytes, F.lit(_MAX_WEIGHT)).alias("weight"),
    )
    bit_sums = (
        f"sum((shiftright(hash, {bit}) & {_BOTH_HALVES}) * weight)"
        for bit in range(BITS // 2)
    )
    totals = hashes.groupBy(*key_aliases).agg(
        F.expr(f"array({', '.join(bit_sums)}) AS ayes"), F.sum("weight").alias("all")
    )
    bit_pair_sql = f"bigint(2 * (pair & {2**32 - 1}) > all) | shiftleft(bigint(2 * shiftright(pair, 32) > all), 32)"
    simhash_sql = f"aggregate(transform(ayes, (pair, bit) -> shiftleft({bit_pair_sql}, bit)), 0L, (bits, more) -> bits | more)"
    return totals.select(*key_aliases, F.expr(simhash_sql)).toDF(*keys, "fingerprint")


def simhash_similarity(a: Column, b: Column) -> Column:
    """Return the fraction of matching bits in two fingerprints: 1 for identical texts, about 0.5 for unrelated ones."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / BITS


def hamming_neighbours(
    fingerprints: DataFrame, radius: int = 3, *, max_bucket: int = 1024
) -> DataFrame:
    """Return the ``neighbours`` within Hamming distance ``radius`` for each distinct ``fingerprint`` that has any.

    The bits are split into ``radius + 3`` blocks, of which neighbours share at least three. Each combination of three
    blocks keys a table, and only fingerprints in the same bucket of a table are compared. Buckets larger than
    ``max_bucket`` are not truncated, but split into child tables over the bits not yet used in the key.
    The input must have a single column. Nulls are ignored.
    """
    if radius < 0 or max_bucket < 2 ** (radius + _KEY_BLOCKS):
        raise ValueError(
            f"radius may not be negative, and max_bucket must be at least 2 ** (radius + {_KEY_BLOCKS})"
        )
    pending = checkpoint(
        fingerprints.toDF("fingerprint").dropna().distinct()
    ).withColumn("parent", F.lit(0))
    parents, results = {0: (0, [])}, []
    while parents:
        tables, children = [], {}
        for parent, layout in parents.items():
            for mask, skipped_blocks in _extend_key_masks(*layout, radius):
                children.setdefault(parent, []).append(
                    {"table": len(tables), "mask": mask}
                )
                tables.append((mask, skipped_blocks))
        child_tables = nested_literal(
            children, "map<string,array<struct<table:int,mask:long>>>"
        )[F.expr("string(parent)")]
        entries = pending.select("fingerprint", F.inline(child_tables))
        entries = entries.selectExpr(
            "table", "fingerprint & mask AS key", "fingerprint"
        )
        bucket_sizes = entries.groupBy("table", "key").count().filter("count > 1")
        candidate_buckets = store(
            bucket_sizes, crowded=f"collect_set(if(count > {max_bucket}, table, NULL))"
        )
        entries = balanced_join(entries, candidate_buckets, ["table", "key"])

        buckets = entries.filter(F.col("count") <= max_bucket).groupBy("table", "key")
        skipped_col = nested_literal(
            [blocks for _, blocks in tables], "array<array<long>>"
        )[F.col("table")]
        buckets = buckets.agg(F.collect_list("fingerprint").alias("bucket")).withColumn(
            "passed_over", skipped_col
        )
        # Deduplicate pairs that share several keys: only the table that skips none of their shared blocks emits them.
        is_first_match = "forall(passed_over, bits -> (own ^ other) & bits != 0)"
        is_neighbour = (
            f"bit_count(own ^ other) BETWEEN 1 AND {radius} AND {is_first_match}"
        )
        matches_sql = f"transform(bucket, own -> struct(own AS fingerprint, filter(bucket, other -> {is_neighbour}) AS near))"
        results.append(
            buckets.selectExpr(f"inline({matches_sql})").filter("size(near) > 0")
        )
        pending = entries.filter(F.col("count") > max_bucket).selectExpr(
            "fingerprint", "table AS parent"
        )
        parents = {
            table_id: tables[table_id]
            for table_id in candidate_buckets.metrics["crowded"]
        }
    neighbours = F.sort_array(F.flatten(F.collect_list("near"))).alias("neighbours")
    return union_all(results).groupBy("fingerprint").agg(neighbours)


def _extend_key_masks(
    mask: int, skipped_blocks: list[int], radius: int
) -> Iterator[tuple[int, list[int]]]:
    """Yield each key mask that extends ``mask`` by three blocks of unused bits, along with the blocks it skips."""
    free_bits = [
        bit
        for bit in (*(1 << shift for shift in range(BITS - 1)), -(1 << (BITS - 1)))
        if not mask & bit
    ]
    num_blocks = radius + _KEY_BLOCKS
    blocks = [sum(free_bits[start::num_blocks]) for start in range(num_blocks)]
    for key_indices in combinations(range(num_blocks), _KEY_BLOCKS):
        newly_skipped = [
            blocks[i] for i in range(key_indices[-1]) if i not in key_indices
        ]
        yield mask + sum(blocks[i] for i in key_indices), skipped_blocks + newly_skipped
