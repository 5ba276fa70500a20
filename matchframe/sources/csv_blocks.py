"""Read large CSV files in parallel by file block, with support for multiline quoted values.

A line starts either inside or outside a quoted value, and its text determines the final quote state in both cases. The
first pass summarises these transitions per block to derive each block's initial quote state and record offset. The
second pass assembles lines into numbered records. Only records that span block or batch boundaries are shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchframe.runtime import checkpoint, store

_BLOCK_KEY = ["file_path", "file_block_start"]
_SUMMARY_SCHEMA = """file_path string, file_block_start long, row long,
    opens boolean, stays_open boolean, records_from_outside long, records_from_inside long"""
_BLOCK_START_SCHEMA = "file_path string, file_block_start long, begins_inside boolean, records_before long"


def split_records(lines: DataFrame, separator: str = ",") -> DataFrame:
    """Assemble lines into CSV records, returning ``file_path``, ``record`` and ``row``, its 0-based index in the file.

    ``lines`` must come directly from an LF-delimited text scan. Quotes within a quoted value are escaped by doubling,
    a quote in the middle of an unquoted field is a literal character, and empty lines between records are ignored.
    """
    field_pattern = f'(?:"(?:[^"]++|"")*+"|(?!"))[^{re.escape(separator)}]*+'
    record_pattern = rf"\A{field_pattern}(?:{re.escape(separator)}{field_pattern})*+\z"
    line = F.col("value")
    lines = lines.select(
        *(f"_metadata.{name}" for name in _BLOCK_KEY),
        F.monotonically_increasing_id().alias("row"),
        (line.contains('"') & ~line.rlike(record_pattern)).alias("opens"),
        (~line.contains('"') | ~F.concat(F.lit('"'), line).rlike(record_pattern)).alias(
            "stays_open"
        ),
        line.isin("", "\r").alias("is_empty"),
        line,
    )

    def compute_start_states(summaries: pa.Table) -> pa.Table:
        return _compute_block_start_states(
            summaries.sort_by("row").sort_by("file_block_start")
        )

    summaries = lines.drop("value").mapInArrow(_summarise_runs, _SUMMARY_SCHEMA)
    block_states = store(
        summaries.groupBy("file_path").applyInArrow(
            compute_start_states, _BLOCK_START_SCHEMA
        )
    )
    lines_with_state = lines.join(block_states.for_join(), _BLOCK_KEY)
    if not block_states.is_small:
        lines_with_state = lines_with_state.repartition(
            block_states.rows, *_BLOCK_KEY
        ).sortWithinPartitions(*_BLOCK_KEY, "row")
    assembled = checkpoint(
        lines_with_state.mapInArrow(
            _assemble_records,
            "file_path string, row long, record string, piece array<long>",
        )
    )

    sorted_fragments = F.sort_array(F.collect_list(F.struct("piece", "record")))[
        "record"
    ]
    merged_records = (
        assembled.dropna(subset="piece")
        .groupBy("file_path", "row")
        .agg(F.array_join(sorted_fragments, "\n").alias("record"))
    )
    records = (
        assembled.filter(F.col("piece").isNull()).drop("piece").union(merged_records)
    )
    return records.withColumn(
        "record",
        F.expr(r"if(endswith(record, '\r'), left(record, length(record) - 1), record)"),
    )


def _compute_quote_state(
    transitions: pa.RecordBatch | pa.Table, starts_in_quotes: bool
) -> np.ndarray:
    """Return whether a quoted value is open before each consecutive line or run of lines, and after the last one."""
    opens, stays_open = (
        np.append(starts_in_quotes, transitions[name])
        for name in ("opens", "stays_open")
    )
    toggle_parity = np.logical_xor.accumulate(opens & ~stays_open)
    last_reset_index = np.maximum.accumulate(
        np.arange(len(opens)) * (opens == stays_open)
    )
    return (opens ^ toggle_parity)[last_reset_index] ^ toggle_parity


def _is_record_start(lines: pa.RecordBatch, in_quotes: np.ndarray) -> np.ndarray:
    return ~in_quotes[:-1] & ~np.asarray(lines["is_empty"])


def _split_batches_by_block(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split Arrow batches at file block boundaries."""
    for batch in filter(len, batches):
        block_changed = np.any(
            [
                np.asarray(pc.not_equal(batch[name][1:], batch[name][:-1]))
                for name in _BLOCK_KEY
            ],
            axis=0,
        )
        boundaries = (np.flatnonzero(block_changed) + 1).tolist()
        yield from (
            batch[start:end]
            for start, end in zip([0, *boundaries], [*boundaries, len(batch)])
        )


def _summarise_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for lines in _split_batches_by_block(batches):
        quote_states = [
            _compute_quote_state(lines, starts_in_quotes)
            for starts_in_quotes in (False, True)
        ]
        end_states = [state[-1:] for state in quote_states]
        record_counts = [
            [_is_record_start(lines, state).sum()] for state in quote_states
        ]
        col_names = [
            *_BLOCK_KEY,
            "row",
            "opens",
            "stays_open",
            "records_from_outside",
            "records_from_inside",
        ]
        yield pa.record_batch(
            [*lines.select(col_names[:3])[:1].columns, *end_states, *record_counts],
            col_names,
        )


def _compute_block_start_states(summaries: pa.Table) -> pa.Table:
    in_quotes = _compute_quote_state(summaries, False)[:-1]
    record_counts = np.where(
        in_quotes, summaries["records_from_inside"], summaries["records_from_outside"]
    )
    columns = [
        *summaries.select(_BLOCK_KEY).columns,
        in_quotes,
        np.cumsum(record_counts) - record_counts,
    ]
    block_start_indices = np.unique(summaries["file_block_start"], return_index=True)[1]
    return pa.table(columns, [*_BLOCK_KEY, "begins_inside", "records_before"]).take(
        block_start_indices
    )


def _assemble_records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Assemble each run of lines into records. For partial records, ``piece`` holds the fragment's file position."""
    block_key = None
    for lines in _split_batches_by_block(batches):
        first_line = lines[:1].to_pylist()[0]
        if block_key != (block_key := [first_line[name] for name in _BLOCK_KEY]):
            starts_in_quotes = first_line["begins_inside"]
            records_before = first_line["records_before"]
        in_quotes = _compute_quote_state(lines, starts_in_quotes)
        is_start = _is_record_start(lines, in_quotes)
        in_record = is_start | in_quotes[:-1]
        row_numbers, offsets = np.unique(
            (records_before - 1 + np.cumsum(is_start))[in_record], return_index=True
        )
        lines_by_record = pa.ListArray.from_arrays(
            np.append(offsets, in_record.sum()), lines["value"].filter(in_record)
        )
        is_fragment = (starts_in_quotes & (row_numbers == row_numbers[:1])) | (
            in_quotes[-1] & (row_numbers == row_numbers[-1:])
        )
        fragment_positions = pa.array(
            [[first_line["file_block_start"], first_line["row"]], None]
        ).take((~is_fragment).astype(np.int8))
        columns = [
            lines["file_path"][: len(row_numbers)],
            row_numbers,
            pc.binary_join(lines_by_record, "\n"),
            fragment_positions,
        ]
        yield pa.record_batch(columns, ["file_path", "row", "record", "piece"])
        starts_in_quotes = in_quotes[-1]
        records_before = records_before + is_start.sum()
