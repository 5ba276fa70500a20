"""Dated mapping snapshots, with manually entered names normalised for comparison."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchframe.functions.names import folded_or_null

# Natural key of a mapping across snapshots: the team and the legacy column.
MAPPING_KEY = ["area", "edw_table", "edw_column"]

_NAME_COLUMNS = (
    "edw_table",
    "edw_column",
    "eap_table",
    "eap_column",
    "eap_consumption_table",
    "eap_consumption_column",
)


def normalise_history(history: DataFrame) -> DataFrame:
    """Select ``snapshot_date`` and ``area``, plus ``status`` and the six names (trimmed, lowercased, null if blank)."""
    name_columns = (
        folded_or_null(f"{name}_name").alias(name) for name in _NAME_COLUMNS
    )
    return history.select(
        "snapshot_date",
        "area",
        folded_or_null("mapping_status").alias("status"),
        *name_columns,
    )


def snapshot_dates(history: DataFrame) -> list[date]:
    """Return all snapshot dates, oldest first. Collects at most one row per day, regardless of table size."""
    return sorted(
        day for (day,) in history.select("snapshot_date").dropna().distinct().collect()
    )


def latest_snapshot(history: DataFrame) -> DataFrame:
    """Apply :func:`normalise_history` to the latest snapshot. The date filter is pushed down to the scan."""
    (latest_date,) = history.agg(F.max("snapshot_date")).first()
    return normalise_history(history.filter(F.col("snapshot_date") == latest_date))
