"""Runtime utilities shared by all operators: sessions, scratch storage, checkpoints, partitioning and concurrency."""

from __future__ import annotations

import math
import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any, TypeVar
from urllib.parse import urlparse

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from matchframe import settings
from matchframe.functions.names import quoted

CHECKPOINT_DIR = "spark.checkpoint.dir"
_MIN_ROWS_TO_REPARTITION = 50_000
_FOLDER_LOCK = threading.Lock()

Item = TypeVar("Item")
Result = TypeVar("Result")


def build_session(app_name: str, conf: Mapping[str, Any] | None = None) -> SparkSession:
    """Get or create a session tuned for jobs with many stages and checkpoints; ``conf`` adds or overrides settings."""
    defaults = {
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
    }
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**defaults, **(conf or {})})
        .getOrCreate()
    )


@contextmanager
def session_setting(spark: SparkSession, key: str, value: Any) -> Iterator[None]:
    """Temporarily override a session setting within a ``with`` block."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


def shared_folder(spark: SparkSession) -> str:
    """Return this session's directory under ``spark.checkpoint.dir``, which all executors can access.

    If the setting is missing, only a local session falls back to a temporary directory.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR, None)
    with _FOLDER_LOCK:
        current_dir = sc.getCheckpointDir()
        if configured_dir and (
            current_dir is None
            or urlparse(configured_dir).path.strip("./") not in current_dir
        ):
            sc.setCheckpointDir(configured_dir)
        elif current_dir is None:
            if not re.fullmatch(r"local(\[.*\])?", sc.master):
                raise RuntimeError(
                    f"Set {CHECKPOINT_DIR} to a folder that all executors share"
                )
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="matchframe-"))
        return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory without creating it."""
    return f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared directory so that it survives executor loss."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


def checkpoint_to_parquet(
    frame: DataFrame, label: str, folder_per: str | None = None
) -> DataFrame:
    """Like :func:`checkpoint`, but write Parquet, which is much smaller for large data and allows column pruning."""
    path = scratch_folder(frame.sparkSession, label)
    frame.write.parquet(path, partitionBy=folder_per)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


@dataclass(frozen=True)
class CheckpointedFrame:
    """A checkpointed DataFrame and the metrics collected while writing it."""

    frame: DataFrame
    rows: int
    size: int
    metrics: Mapping[str, Any]

    @property
    def is_small(self) -> bool:
        return self.size <= settings.BROADCAST_BYTES.of(self.frame.sparkSession)

    def for_join(self) -> DataFrame:
        """Return the DataFrame hinted for the right side of a join: broadcast if small, otherwise sort-merge."""
        return F.broadcast(self.frame) if self.is_small else self.frame.hint("merge")

    def bounding(self, summary: DataFrame) -> CheckpointedFrame:
        """:func:`store` a ``summary`` known to be no larger than this DataFrame.

        If this DataFrame is small, skip the Spark job and reuse its row count and size as upper bounds.
        """
        return (
            CheckpointedFrame(summary, self.rows, self.size, {})
            if self.is_small
            else store(summary)
        )

    def spread(self) -> DataFrame:
        """Return the DataFrame, repartitioned across all cores if it has enough rows to justify an extra stage."""
        return (
            spread(self.frame) if self.rows > _MIN_ROWS_TO_REPARTITION else self.frame
        )


def store(frame: DataFrame | CheckpointedFrame, **metrics: str) -> CheckpointedFrame:
    """Checkpoint ``frame``, collecting its row count, estimated bytes and any extra SQL aggregates in the same pass."""
    if isinstance(frame, CheckpointedFrame):
        return frame
    observation = Observation()
    metric_exprs = {
        "_rows": "count(*)",
        "_size": f"coalesce(sum({_row_size_expr(frame.schema)}), 0)",
        **metrics,
    }
    checkpointed_df = checkpoint(
        frame.observe(
            observation,
            *(F.expr(f"{sql} AS {name}") for name, sql in metric_exprs.items()),
        )
    )
    observed_metrics = dict(observation.get)
    return CheckpointedFrame(
        checkpointed_df,
        observed_metrics.pop("_rows"),
        observed_metrics.pop("_size"),
        observed_metrics,
    )


def checkpoint_all(*frames: DataFrame) -> list[CheckpointedFrame]:
    """Checkpoint independent DataFrames concurrently."""
    return map_concurrently(frames[0].sparkSession, store, frames)


def _row_size_expr(schema: StructType) -> str:
    variable_width_types = (StringType, BinaryType, ArrayType, MapType, StructType)
    col_names = (
        quoted(field.name)
        for field in schema
        if isinstance(field.dataType, variable_width_types)
    )
    return " + ".join(
        [
            f"{8 * (len(schema) + 1)}L",
            *(f"coalesce(octet_length(string({name})), 0)" for name in col_names),
        ]
    )


def task_count(spark: SparkSession, num_rows: float) -> int:
    """Return the number of tasks needed to keep within the per-task row limit, with at least one per core."""
    return max(
        spark.sparkContext.defaultParallelism,
        math.ceil(num_rows / settings.TASK_ROWS.of(spark)),
    )


def exceeds_task_capacity(spark: SparkSession, num_rows: float) -> bool:
    """Return whether ``num_rows`` exceeds the per-task row limit.

    Spark coalesces shuffle partitions by compressed size, down to one per core. Names compress so well that a
    task can end up sorting millions of rows unless the partition count is set explicitly.
    """
    return num_rows > settings.TASK_ROWS.of(spark)


def repartition_by_key(
    frame: DataFrame, num_rows: float, key_cols: Sequence[str]
) -> DataFrame:
    """Hash partition for a join or aggregation too large for one task, using at least the session's partition count."""
    spark = frame.sparkSession
    if not exceeds_task_capacity(spark, num_rows):
        return frame
    num_partitions = max(
        task_count(spark, num_rows), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return frame.repartition(num_partitions, *map(quoted, key_cols))


def repartition_by_range(
    frame: DataFrame, num_rows: float, order: Sequence[str]
) -> DataFrame:
    """Range partition by ``order`` into enough partitions for ``num_rows``. A skewed key can span several of them."""
    num_partitions = task_count(frame.sparkSession, num_rows)
    salted_df = frame.withColumn("_origin", F.spark_partition_id())
    return salted_df.repartitionByRange(
        num_partitions, *map(quoted, order), "_origin"
    ).drop("_origin")


def spread(frame: DataFrame, expected_output_rows: float = 0) -> DataFrame:
    """Ensure a scan or checkpoint has at least one partition per core before expensive per-row work.

    If that work increases the row count, pass ``expected_output_rows`` to size the partitions for its output.
    """
    num_partitions = task_count(frame.sparkSession, expected_output_rows)
    return (
        frame.repartition(num_partitions)
        if frame.rdd.getNumPartitions() < num_partitions
        else frame
    )


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 4,
) -> list[Result]:
    """Run independent Spark actions concurrently in the caller's job group, returning results in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent zero-argument callables with :func:`map_concurrently`."""
    return map_concurrently(spark, lambda action: action(), actions)


def literal_rows(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from local rows, such as job parameters or catalog metadata, without starting Python workers."""
    struct_type = DataType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
