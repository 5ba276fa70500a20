"""Detect schema drift in the legacy tables between consecutive extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchframe.functions.names import normalize_identifier
from matchframe.functions.scorers import RATIO
from matchframe.operators.balance import balanced_join
from matchframe.operators.best_match import best_targets
from matchframe.runtime import checkpoint
from matchframe.sources.tables import read_table

_TABLE_KEY = ["db_name", "table_name"]
_VERSION_KEY = [*_TABLE_KEY, "extracted_at"]


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns added, dropped or retyped in each table version, by extract time rather than arrival time.

    Each row is exploded into the new state of its own version and the old state of the next, so a single
    aggregation compares all versions.
    """
    extract = read_table(spark, data_dir, "schema_extract").dropna(
        subset=[*_VERSION_KEY, "col_name"]
    )
    current_version = F.when(F.col("has_earlier"), F.col("extracted_at"))
    exploded_versions = F.posexplode(F.array("following", current_version)).alias(
        "is_new", "at"
    )
    states = (
        balanced_join(extract, _sequence_versions(extract), _VERSION_KEY)
        .select("*", exploded_versions)
        .dropna(subset="at")
    )
    old_line_id, new_line_id = (
        F.when(F.col("is_new") == flag, F.col("line_id")) for flag in (0, 1)
    )
    old_type = F.min_by("data_type", old_line_id)
    new_type = F.min_by("data_type", new_line_id)
    change_kind = (
        F.when(F.count(old_line_id) == 0, "added")
        .when(F.count(new_line_id) == 0, "dropped")
        .when(old_type != new_type, "retyped")
    )
    return (
        states.groupBy(
            *_TABLE_KEY,
            F.col("at").alias("extracted_at"),
            normalize_identifier("col_name").alias("col_name"),
        )
        .agg(
            change_kind.alias("change_kind"),
            old_type.alias("old_type"),
            new_type.alias("new_type"),
        )
        .dropna(subset="change_kind")
    )


def _sequence_versions(extract: DataFrame) -> DataFrame:
    """Return each version with the next version's timestamp (``following``) and a ``has_earlier`` flag.

    Windows order versions within each day, then days within each table, to avoid sorting a table's history in one task.
    """
    versions = extract.select(
        *_VERSION_KEY, F.col("extracted_at").cast("date").alias("day")
    ).distinct()
    day_window = Window.partitionBy(*_TABLE_KEY, "day").orderBy("extracted_at")
    table_window = Window.partitionBy(*_TABLE_KEY).orderBy("day")
    days = versions.groupBy(*_TABLE_KEY, "day").agg(
        F.min("extracted_at").alias("opening")
    )
    days = days.withColumn("next_opening", F.lead("opening").over(table_window))
    days = days.withColumn("first", F.first("opening").over(table_window))
    ordered = versions.withColumn(
        "later_that_day", F.lead("extracted_at").over(day_window)
    )
    return ordered.join(days.hint("merge"), [*_TABLE_KEY, "day"]).select(
        *_VERSION_KEY,
        F.coalesce("later_that_day", "next_opening").alias("following"),
        (F.col("extracted_at") > F.col("first")).alias("has_earlier"),
    )


def rename_detection(
    spark: SparkSession, data_dir: str, *, threshold: int = 70
) -> DataFrame:
    """Detect likely renames by matching each dropped column to the most similar one added in the same version."""
    changes = checkpoint(schema_drift(spark, data_dir).drop("old_type", "new_type"))
    dropped, added = (
        changes.filter(F.col("change_kind") == kind).select(
            *_VERSION_KEY, F.col("col_name").alias(alias)
        )
        for kind, alias in (("dropped", "key"), ("added", "target"))
    )
    renames = best_targets(
        dropped, added, RATIO, floor=threshold, scope=_VERSION_KEY
    ).drop("place")
    return renames.withColumnsRenamed({"key": "old_name", "target": "new_name"})
