"""Backfill best matches for archived extracts by month, so an interrupted run only repeats unfinished months."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchframe.functions.scorers import RATIO
from matchframe.operators.balance import balanced_join
from matchframe.operators.best_match import best_match
from matchframe.runtime import map_concurrently, store, checkpoint_to_parquet
from matchframe.sources.output_tables import AppendTable, compute_digest, rows_digest

_MATCHES_SCHEMA = "line_id bigint, col_name string, maxScore int, matchedCols string, landed_month string"


def backfill_best_matches(
    extract: DataFrame,
    worklist: DataFrame,
    output_path: str,
    scorer: str = RATIO,
    max_concurrent_months: int = 3,
) -> DataFrame:
    """Match each extract line to its most similar worklist name and write a table partitioned by ``landed_month``.

    Reruns skip a completed month unless its lines, the worklist or the scorer have changed, and overwrite partially
    written months. The extract is read twice and each name is scored once, regardless of the number of months.
    """
    spark = extract.sparkSession
    table = AppendTable(spark, output_path, _MATCHES_SCHEMA)
    lines = extract.select(
        "line_id",
        "col_name",
        F.date_format("landed_at", "yyyy-MM").alias("landed_month"),
    )
    config_fingerprint = (
        f"{scorer} {compute_digest(worklist.select('row_no', 'column_name'))}"
    )
    month_digests = (
        lines.groupBy("landed_month").agg(rows_digest("line_id", "col_name")).collect()
    )
    fingerprints = {
        month: f"{digest} {config_fingerprint}"
        for month, digest in sorted(month_digests)
    }

    if pending_months := [
        month
        for month, fingerprint in fingerprints.items()
        if not table.progress.is_finished(month, fingerprint)
    ]:
        lines = checkpoint_to_parquet(
            lines.filter(F.col("landed_month").isin(pending_months)),
            "backfill",
            folder_per="landed_month",
        )
        names = lines.select("col_name").distinct()
        matches = store(
            best_match(
                names, worklist, "col_name", "column_name", scorer, precedence="row_no"
            )
        )

        def write_partition(month: str) -> None:
            month_lines = lines.filter(F.col("landed_month") == month).drop(
                "landed_month"
            )
            table.append(
                month,
                lambda: balanced_join(month_lines, matches, ["col_name"], "left"),
                fingerprints[month],
            )

        map_concurrently(spark, write_partition, pending_months, max_concurrent_months)
    return table.read().select(
        "line_id", "landed_month", "col_name", "maxScore", "matchedCols"
    )
