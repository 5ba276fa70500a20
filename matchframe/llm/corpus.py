"""Join keys, lookups and bounded sampling for document DataFrames."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchframe.operators.balance import measured_join

_SAMPLES_PER_BUCKET = 4
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to 8 MiB for this session, unless a limit is already set.

    Spark's default suits short rows. With full documents, each task holds several 64 MiB copies off-heap.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, 8 * 1024 * 1024)


def row_key() -> Column:
    """Build a composite key from the nullable ``doc_id`` and a hash of the text. Duplicate rows share a key."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), F.hash("text").alias("digest")
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it no longer collides with a column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of ``struct_col`` as top-level columns, evaluating the struct once."""
    temp_col = unique_column_name(docs, "result")
    with_struct = docs.withColumn(temp_col, struct_col)
    fields = with_struct.schema[temp_col].dataType.names
    return with_struct.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def with_join_key(docs: DataFrame, key: Column) -> DataFrame:
    """Add a ``key`` column and rename the input columns to ``_0``, ``_1``, etc. to avoid name collisions."""
    return docs.select("*", key).toDF(
        *(f"_{position}" for position in range(len(docs.columns))), "key"
    )


def look_up(
    docs: DataFrame,
    key: Column,
    lookup_table: DataFrame,
    join: Callable[..., DataFrame] = measured_join,
) -> tuple[DataFrame, str]:
    """Left join the documents to ``lookup_table``, matching ``key`` against its first column.

    Returns the documents plus a struct column of the table's other columns (null if unmatched), and that column's name.
    """
    keyed_docs = with_join_key(docs, key)
    match_col = unique_column_name(docs, "found")
    key_col, *value_cols = lookup_table.columns
    entries = lookup_table.select(
        F.col(key_col).alias("key"), F.struct(*value_cols).alias("found")
    )
    joined = join(keyed_docs, entries, ["key"], "left")
    return (
        joined.select(*keyed_docs.columns[:-1], "found").toDF(*docs.columns, match_col),
        match_col,
    )


def enrich(
    docs: DataFrame,
    key: Column,
    lookup_table: DataFrame,
    derive_columns: Callable[[Column], Mapping[str, Column]],
    join: Callable[..., DataFrame] = measured_join,
) -> DataFrame:
    """Add the columns that ``derive_columns`` builds from the struct matched by :func:`look_up`."""
    joined, match_col = look_up(docs, key, lookup_table, join)
    return joined.withColumns(dict(derive_columns(F.col(match_col)))).drop(match_col)


def text_sample_key() -> Column:
    """Hash the text into a sampling key (``draw``) that gives distinct texts a deterministic pseudorandom order."""
    return F.xxhash64("text").alias("draw")


def sample_per_group(df: DataFrame, group: str, sample_size: int) -> DataFrame:
    """Sample at most ``sample_size`` distinct rows per group, using the ``draw`` sampling key.

    To avoid skew, each group is hashed into many buckets that each keep their few lowest keys.
    """
    num_buckets = math.ceil(sample_size / _SAMPLES_PER_BUCKET)
    rank = F.row_number().over(
        Window.partitionBy(group, F.pmod("draw", F.lit(num_buckets))).orderBy("draw")
    )
    return (
        df.distinct()
        .withColumn("rank", rank)
        .filter(F.col("rank") <= sample_size // num_buckets)
        .drop("rank")
    )


def fetch_sampled_texts(docs: DataFrame, sample: DataFrame) -> DataFrame:
    """Replace each ``draw`` key in ``sample`` with its ``text``, and repartition across all cores."""
    texts = (
        measured_join(docs.select(text_sample_key(), "text"), sample, ["draw"])
        .drop("draw")
        .distinct()
    )
    return texts.repartition(docs.sparkSession.sparkContext.defaultParallelism)
