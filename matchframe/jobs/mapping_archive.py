"""Publish the mapping history as dated CSV snapshots and merge it into a master table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.runtime import map_concurrently, checkpoint_to_parquet
from matchframe.sources.csv_files import write_snapshot
from matchframe.sources.mapping_history import (
    MAPPING_KEY,
    normalise_history,
    snapshot_dates,
)
from matchframe.sources.output_tables import MergeTable

_MASTER_SCHEMA = """
    area string, edw_table string, edw_column string, eap_table string, eap_column string,
    target_date date, first_seen date, last_seen date, is_active boolean"""

# Above this many dates, writing the history partitioned by date is cheaper than scanning it once per date.
_MATERIALIZE_SCAN_THRESHOLD = 8


def split_by_date(history: DataFrame) -> dict[date, DataFrame]:
    """Return one DataFrame per snapshot date, oldest first."""
    dates = snapshot_dates(history)
    if len(dates) > _MATERIALIZE_SCAN_THRESHOLD:
        history = checkpoint_to_parquet(history, "history", folder_per="snapshot_date")
    return {
        snapshot_date: history.filter(F.col("snapshot_date") == snapshot_date)
        for snapshot_date in dates
    }


def publish_snapshots(history: DataFrame, path: str) -> list[str]:
    """Write each snapshot to a CSV directory named ``path`` plus the date, and return the output paths."""
    snapshots = split_by_date(history)

    def publish(snapshot_date: date) -> str:
        return write_snapshot(
            snapshots[snapshot_date].drop("snapshot_date"),
            path,
            snapshot_date,
            single_file=False,
        )

    return map_concurrently(history.sparkSession, publish, snapshots)


class MappingMaster:
    """A master table with one row per mapping, holding its latest target and whether it is in the latest snapshot.

    A later blank value never overwrites a target. The result is independent of the snapshot merge order.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = MergeTable(spark, path, _MASTER_SCHEMA)

    def read(self) -> DataFrame:
        return self._table.read().drop("target_date")

    def merge_history(self, history: DataFrame) -> None:
        """Merge all pending snapshots, oldest first."""
        for snapshot_date, snapshot in split_by_date(history).items():
            self.merge_snapshot(snapshot_date, snapshot)

    def merge_snapshot(self, snapshot_date: date, snapshot: DataFrame) -> None:
        """Upsert the snapshot's mappings and mark missing ones inactive. Merging the same date again is a no-op."""
        latest_date = max(
            [snapshot_date, *map(date.fromisoformat, self._table.steps())]
        )
        has_target = F.col("eap_table").isNotNull() & F.col("eap_column").isNotNull()
        date_columns = {
            "target_date": F.when(has_target, snapshot_date),
            "first_seen": F.lit(snapshot_date),
            "last_seen": F.lit(snapshot_date),
        }
        changes = (
            normalise_history(snapshot)
            .select(*MAPPING_KEY, "eap_table", "eap_column")
            .withColumns(date_columns)
        )

        def upsert(existing: DataFrame, incoming: DataFrame) -> DataFrame:
            target = F.struct(
                (-F.unix_date("target_date")).alias("age"),
                "eap_table",
                "eap_column",
                "target_date",
            )
            return (
                existing.drop("is_active")
                .unionByName(incoming)
                .groupBy(*MAPPING_KEY)
                .agg(
                    F.min(F.when(F.col("target_date").isNotNull(), target))
                    .dropFields("age")
                    .alias("target"),
                    F.min("first_seen").alias("first_seen"),
                    F.max("last_seen").alias("last_seen"),
                )
                .select(*MAPPING_KEY, "target.*", "first_seen", "last_seen")
                .withColumn("is_active", F.col("last_seen") == latest_date)
            )

        self._table.merge(snapshot_date, changes.dropna(subset=MAPPING_KEY), upsert)
