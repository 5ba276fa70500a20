"""Helpers for reading feeds and for starting and awaiting streaming queries."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from matchframe.sources.output_tables import AppendTable
from matchframe.sources.tables import SCHEMAS


def read_feed(
    spark: SparkSession, input_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files arriving in ``input_dir``, using the declared schema of ``table``."""
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return spark.readStream.schema(SCHEMAS[table]).options(**options).parquet(input_dir)


def batch_table(
    spark: SparkSession, path: str, schema: str, folder_per: str | None = None
) -> AppendTable:
    """Return an append table partitioned by micro-batch, so that replaying a batch is idempotent."""
    return AppendTable(spark, path, f"{schema}, batch bigint", folder_per)


@dataclass(frozen=True)
class StreamJob:
    """A running streaming query and a callable that reads its current output."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the query to terminate and return its output, or raise its error if it failed."""
        self.query.awaitTermination()
        return self.read()


def start(
    writer: DataStreamWriter,
    output_dir: str,
    every: str | None,
    read: Callable[[], DataFrame],
) -> StreamJob:
    """Start a query with trigger interval ``every`` (e.g. ``"5 minutes"``), or with ``availableNow`` if unset."""
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return StreamJob(
        writer.option("checkpointLocation", f"{output_dir}/_checkpoint").start(), read
    )
