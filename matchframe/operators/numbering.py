"""Distributed row numbering that avoids moving all rows into a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchframe.operators.balance import balanced_join
from matchframe.runtime import checkpoint, store, task_count


def with_row_numbers(
    frame: DataFrame, output_col: str, run_id: Column | None = None
) -> DataFrame:
    """Add 1-based row numbers, ordered by ``run_id`` and then by the existing row order.

    ``run_id`` identifies a contiguous run of rows and defaults to the partition ID of a sorted DataFrame. Only the
    per-run counts go through a global window; the rows themselves do not.
    """
    run_id = F.spark_partition_id() if run_id is None else run_id
    indexed = checkpoint(
        frame.withColumns({"_run": run_id, "_row": F.monotonically_increasing_id()})
    )
    run_stats = indexed.groupBy("_run").agg(
        F.count("*").alias("rows"), F.max("_row").alias("last_row")
    )
    offset = F.sum("rows").over(Window.orderBy("_run")) - F.col("last_row")
    with_offsets = balanced_join(
        indexed, run_stats.select("_run", offset.alias("_shift")), ["_run"]
    )
    return with_offsets.withColumn(output_col, F.col("_row") + F.col("_shift")).drop(
        "_run", "_row", "_shift"
    )


def with_group_row_numbers(
    frame: DataFrame, group: Sequence[str], order: Sequence[str], output_col: str
) -> DataFrame:
    """Add 1-based row numbers within each group. Unlike a window function, this lets a large group span many tasks."""
    checkpointed = store(frame)
    partitioned = checkpointed.frame.repartitionByRange(
        task_count(frame.sparkSession, checkpointed.rows), *group, *order
    )
    numbered = with_row_numbers(
        partitioned.sortWithinPartitions(*group, *order), output_col
    )
    offsets = numbered.groupBy(*group).agg((F.min(output_col) - 1).alias("_before"))
    return (
        balanced_join(numbered, offsets, group)
        .withColumn(output_col, F.col(output_col) - F.col("_before"))
        .drop("_before")
    )
