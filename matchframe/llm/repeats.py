"""Remove passages that occur earlier in the corpus, using one FM-index per shard.

Sharding by document would require querying every shard with every document, so the data is partitioned by content.
The *anchor* of a window of words is its minimizer: the minimum hash of its n-grams (Schleimer et al., 2003). Equal
windows therefore have equal anchors. A *segment* is a run of consecutive windows with the same anchor. Segments are
sharded by anchor, which co-locates each window with all its earlier occurrences. A segment whose anchor is unique
cannot contain a repeat and is filtered out. Hashes are only used for routing; the indexes compare the actual words.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchframe.llm.batches import (
    Words,
    WordStarts,
    bytes_to_texts,
    group_indices,
    slice_by_bytes,
)
from matchframe.llm.corpus import with_join_key, look_up, row_key, with_struct_fields
from matchframe.llm.expressions import map_ngrams
from matchframe.llm.fm_index import FMIndex
from matchframe.operators.balance import balanced_join
from matchframe.runtime import store, checkpoint_to_parquet

_ROW_KEY_SCHEMA = "row struct<doc_id:long,digest:int>"
_MARKS_SCHEMA = f"{_ROW_KEY_SCHEMA}, start int, windows int, sign int"
_RESULT_SCHEMA = "n_words long, n_removed long, removed_spans array<struct<start:int,end:int>>, kept_text string"
# Anchor n-gram length as a fraction of the window: long enough to be rare, short enough to give long segments.
_ANCHOR_FRACTION = 0.4
_MAX_SEGMENT_WINDOWS = 40
# Above this number of shards, a task builds several indexes sequentially.
_MAX_TASKS = 200_000
# Odd multiplier for hash mixing: 2 ** 64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def remove_repeats(
    docs: DataFrame,
    *,
    window_words: int = 20,
    shard_words: int = 400_000,
    max_anchor_stretches: int = 2000,
) -> DataFrame:
    """Remove every word covered by a window of ``window_words`` words that also occurs earlier in the input.

    Occurrences are ordered by ``doc_id`` (nulls first), then by start position. Words are compared exactly. Adds
    ``n_words``, ``n_removed``, ``removed_spans`` (word offsets, end exclusive) and ``kept_text``, which omits removed
    words and their trailing whitespace. A null text has no words and an empty ``kept_text``. Duplicate rows are treated
    as one document and get the same result; different texts with the same ID are ordered by hash.

    Each index receives about ``shard_words`` words. Anchors with more than ``max_anchor_stretches`` segments would
    overload a shard and are handled by aggregation instead. Neither limit affects the result.
    """
    if window_words < 1:
        raise ValueError("window_words must be positive")
    texts = docs.select("doc_id", "text")
    segments = checkpoint_to_parquet(
        _find_candidate_segments(texts, window_words), "stretches"
    )
    skewed_anchors = store(
        segments.filter(F.col("company") > max_anchor_stretches)
        .select("anchor")
        .distinct()
    )

    regular_segments = balanced_join(segments, skewed_anchors, ["anchor"], "left_anti")
    total_words = (
        regular_segments.agg(F.sum(F.col("windows") + window_words - 1)).first()[0] or 0
    )
    num_shards = max(
        docs.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total_words / shard_words),
    )
    shard_id = (
        F.pmod(F.xxhash64("anchor"), F.lit(num_shards)).cast("int").alias("shard")
    )
    passages = _with_passages(texts, regular_segments, window_words).select(
        "row", "start", "passage", shard_id
    )

    def find_repeats(shard: pa.Table) -> pa.Table:
        return _search_shard(shard, window_words)

    marks = (
        passages.repartitionById(min(num_shards, _MAX_TASKS), "shard")
        .groupBy("shard")
        .applyInArrow(find_repeats, _MARKS_SCHEMA)
    )
    if skewed_anchors.rows:
        skewed_segments = checkpoint_to_parquet(
            balanced_join(segments, skewed_anchors, ["anchor"], "left_semi"), "crowds"
        )
        marks = marks.unionByName(
            _mark_skewed_repeats(texts, skewed_segments, window_words)
        )
    marks = marks.groupBy("row").agg(
        F.collect_set(F.struct("start", "windows", "sign")).alias("marks")
    )

    def remove_marked(texts: pa.Array, marks: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _remove_marked_windows(texts[rows], marks[rows], window_words)
                for rows in slice_by_bytes(texts)
            ]
        )

    # A plain join lets Spark reuse the shuffle of the texts from the passage extraction step.
    marked_docs, lookup_col = look_up(docs, row_key(), marks, DataFrame.join)
    return with_struct_fields(
        marked_docs,
        F.arrow_udf(remove_marked, _RESULT_SCHEMA)("text", F.col(lookup_col)["marks"]),
    ).drop(lookup_col)


def _find_candidate_segments(texts: DataFrame, window: int) -> DataFrame:
    """Return the segments whose anchor occurs more than once, without their text.

    In each batch, only an anchor's first segment carries the batch count and contributes to the global sum. The rest
    are already known to share their anchor and are salted, so a hot anchor sends only one row per batch to its task.
    """
    schema = (
        "anchor long, doc_id long, digest int, start int, windows int, in_batch int"
    )
    segments = texts.select(row_key().alias("row"), "text").mapInArrow(
        partial(_segment_batches, window=window), schema
    )
    salt = F.when(F.col("in_batch") == 0, F.hash("doc_id", "start"))
    with_counts = segments.withColumn(
        "company", F.sum("in_batch").over(Window.partitionBy("anchor", salt))
    )
    row_col = F.struct("doc_id", "digest").alias("row")
    return with_counts.filter(F.col("company") != 1).select(
        row_col, "anchor", "start", "windows", "company"
    )


def _segment_batches(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        chunks = [
            _segment_words(Words(batch["text"][rows]), window, rows.start)
            for rows in slice_by_bytes(batch["text"])
        ]
        anchors, text_idx, starts, window_counts, occurrences = map(
            np.concatenate, zip(*chunks)
        )
        _, first_idx, anchor_idx = np.unique(
            anchors, return_index=True, return_inverse=True
        )
        batch_counts = np.zeros(len(anchors))
        batch_counts[first_idx] = np.bincount(anchor_idx, occurrences)
        int_columns = [
            column.astype(np.int32) for column in (starts, window_counts, batch_counts)
        ]
        names = ["anchor", "doc_id", "digest", "start", "windows", "in_batch"]
        yield pa.record_batch(
            [anchors, *batch["row"].take(text_idx).flatten(), *int_columns], names
        )


def _segment_words(
    words: Words, window: int, text_offset: int
) -> tuple[np.ndarray, ...]:
    """Return each segment's anchor, text index, start word, window count and anchor occurrences (capped at 2)."""
    text_idx, starts = group_indices(np.maximum(words.counts - window + 1, 0))
    if not len(text_idx):
        return (np.empty(0, np.int64),) * 5
    word_ids, vocabulary = words.encoded()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, np.asarray(vocabulary.cast(pa.binary()))),
        np.uint64,
    )[word_ids]
    ngram_size = math.ceil(window * _ANCHOR_FRACTION)
    ngram_hashes = np.zeros(len(word_hashes) - ngram_size + 1, np.uint64)
    for shifted_hashes in sliding_window_view(word_hashes, len(ngram_hashes)):
        ngram_hashes = (ngram_hashes ^ shifted_hashes) * _HASH_MULTIPLIER

    candidates = sliding_window_view(ngram_hashes, window - ngram_size + 1)
    positions = words.firsts[text_idx] + starts
    anchors = np.minimum.reduce(candidates.T)[positions]
    run_starts = np.flatnonzero((starts == 0) | (anchors != np.roll(anchors, 1)))
    run_idx, split_idx = group_indices(
        -(-np.diff(run_starts, append=len(anchors)) // _MAX_SEGMENT_WINDOWS)
    )
    segment_starts = run_starts[run_idx] + split_idx * _MAX_SEGMENT_WINDOWS
    window_counts = np.diff(segment_starts, append=len(anchors))
    # If a segment contains two equal windows, its first and last windows have the anchor at different positions.
    first_pos, last_pos = (
        pos + candidates[pos].argmin(axis=1)
        for pos in (
            positions[segment_starts],
            positions[segment_starts] + window_counts - 1,
        )
    )
    return (
        anchors[segment_starts].view(np.int64),
        text_offset + text_idx[segment_starts],
        starts[segment_starts],
        window_counts,
        1 + (first_pos != last_pos),
    )


def _with_passages(texts: DataFrame, segments: DataFrame, window: int) -> DataFrame:
    """Return the segments with a ``passage`` column containing their words joined by spaces."""
    segments_by_doc = segments.groupBy(F.col("row").alias("key")).agg(
        F.collect_list(F.struct("anchor", "start", "windows"))
    )
    joined = (
        with_join_key(texts, row_key())
        .join(segments_by_doc, "key")
        .toDF("row", *texts.columns, "stretches")
    )
    return joined.mapInArrow(
        partial(_extract_passages, window=window),
        f"{_ROW_KEY_SCHEMA}, anchor long, start int, passage string",
    )


def _extract_passages(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for chunk in (
        batch[rows] for batch in batches for rows in slice_by_bytes(batch["text"])
    ):
        words, (text_idx, _) = Words(chunk["text"]), group_indices(
            np.asarray(chunk["stretches"].value_lengths())
        )
        anchors, starts, window_counts = map(
            np.asarray, chunk["stretches"].flatten().flatten()
        )
        passages = pa.array(
            words.phrases(words.firsts[text_idx] + starts, window_counts + window - 1),
            pa.binary(),
        )
        columns = [
            chunk["row"].take(text_idx),
            anchors,
            starts,
            passages.view(pa.string()),
        ]
        yield pa.record_batch(columns, ["row", "anchor", "start", "passage"])


def _search_shard(shard: pa.Table, window: int) -> pa.Table:
    """Index the first occurrence of each distinct passage, query with all passages, and mark repeated windows."""
    sort_keys = [(name, "ascending") for name in ("row.doc_id", "row.digest", "start")]
    shard = shard.flatten().sort_by(sort_keys, null_placement="at_start")
    doc_ids, digests, passages = (
        shard[name].combine_chunks() for name in ("row.doc_id", "row.digest", "passage")
    )
    keys = np.stack([doc_ids.is_null(), doc_ids.fill_null(0), digests])
    doc_idx = np.cumsum(np.diff(keys, prepend=keys[:, :1]).any(axis=0))

    words = Words(passages)
    symbols, (passage_idx, offsets) = words.encoded()[0] + 1, group_indices(
        words.counts
    )
    positions = shard["start"].to_numpy()[passage_idx] + offsets
    position_keys = doc_idx[passage_idx] << 32 | positions
    is_first = np.zeros(len(passages), bool)
    is_first[np.unique(passages.dictionary_encode().indices, return_index=True)[1]] = (
        True
    )
    index = FMIndex(
        symbols[is_first[passage_idx]],
        words.counts[is_first],
        position_keys[is_first[passage_idx]],
    )
    repeat_idx = np.flatnonzero(
        index.matching_statistics(symbols, words.counts, position_keys) >= window
    )

    run_starts = np.flatnonzero(np.diff(position_keys[repeat_idx], prepend=-2) != 1)
    row_keys = pa.StructArray.from_arrays(
        [doc_ids, digests], ["doc_id", "digest"]
    ).take(passage_idx[repeat_idx[run_starts]])
    columns = (
        positions[repeat_idx[run_starts]],
        np.diff(run_starts, append=len(repeat_idx)),
        np.ones(len(run_starts)),
    )
    return pa.table(
        [row_keys, *(column.astype(np.int32) for column in columns)],
        ["row", "start", "windows", "sign"],
    )


def _mark_skewed_repeats(
    texts: DataFrame, segments: DataFrame, window: int
) -> DataFrame:
    """Mark every window in the segments with +1, then cancel each window's first occurrence with a -1 mark."""
    first_occurrence = F.min(F.struct("row", "start")).alias("first")
    distinct_passages = (
        _with_passages(texts, segments, window).groupBy("passage").agg(first_occurrence)
    )
    windows = F.posexplode(
        map_ngrams(F.split("passage", " "), window, partial(F.concat_ws, " "))
    ).alias("offset", "window")
    occurrences = distinct_passages.select("first.*", windows).withColumn(
        "start", F.col("start") + F.col("offset")
    )
    negative_marks = (
        occurrences.groupBy("window")
        .agg(first_occurrence)
        .selectExpr("first.*", "1 AS windows", "-1 AS sign")
    )
    return segments.selectExpr("row", "start", "windows", "1 AS sign").unionByName(
        negative_marks
    )


def _remove_marked_windows(
    texts: pa.Array, marks: pa.Array, window: int
) -> pa.StructArray:
    """Remove the words of every window whose marks have a positive sum."""
    words, (text_idx, _) = WordStarts(texts), group_indices(
        np.asarray(marks.value_lengths().fill_null(0))
    )
    starts, window_counts, signs = map(np.asarray, marks.flatten().flatten())
    mark_idx, offsets = group_indices(window_counts)
    repeat_idx = np.flatnonzero(
        np.bincount(
            (words.firsts[text_idx] + starts)[mark_idx] + offsets, signs[mark_idx]
        )
        > 0
    )

    text_idx = np.searchsorted(words.firsts, repeat_idx, "right") - 1
    is_span_start = (np.diff(repeat_idx, prepend=0) > window) | (
        np.diff(text_idx, prepend=-1) != 0
    )
    span_starts, span_ends, text_idx = (
        repeat_idx[is_span_start],
        repeat_idx[np.roll(is_span_start, -1)] + window,
        text_idx[is_span_start],
    )
    spans = [
        (bounds - words.firsts[text_idx]).astype(np.int32)
        for bounds in (span_starts, span_ends)
    ]
    spans = pa.ListArray.from_arrays(
        np.searchsorted(text_idx, np.arange(len(texts) + 1)),
        pa.StructArray.from_arrays(spans, ["start", "end"]),
    )

    byte_ranges = np.stack(
        [words.starts[span_starts], np.append(words.starts, len(words.data))[span_ends]]
    )
    byte_ranges[1] = np.minimum(byte_ranges[1], words.bounds[text_idx + 1] - 1)
    run_lengths = np.diff(byte_ranges.T.ravel(), prepend=0, append=len(words.data))
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    keep_mask[words.bounds[1:] - 1] = False
    output_sizes = (
        np.diff(words.bounds)
        - 1
        - np.bincount(text_idx, byte_ranges[1] - byte_ranges[0], len(texts))
    )
    removed_counts = np.bincount(text_idx, span_ends - span_starts, len(texts)).astype(
        np.int64
    )
    columns = [
        words.counts,
        removed_counts,
        spans,
        bytes_to_texts(words.data[keep_mask], np.append(0, np.cumsum(output_sizes))),
    ]
    return pa.StructArray.from_arrays(
        columns, ["n_words", "n_removed", "removed_spans", "kept_text"]
    )
