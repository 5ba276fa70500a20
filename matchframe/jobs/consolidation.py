"""Consolidate mapping workbooks with different layouts and propose targets for unmapped columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.functions.names import folded_or_null
from matchframe.jobs.support import Parameters, report_skipped
from matchframe.operators.balance import balanced_join
from matchframe.operators.shape import first_per_group, union_all
from matchframe.operators.similarity_join import distinct_keys, similar_keys
from matchframe.runtime import checkpoint, spread
from matchframe.sources.csv_files import (
    read_csv,
    write_csv,
    write_ranked_csv,
    write_snapshot,
)
from matchframe.sources.mapping_layouts import (
    AREA_COLUMN,
    MAPPING_COLUMNS,
    MAPPING_LAYOUTS,
)
from matchframe.sources.output_tables import Progress, compute_digest
from matchframe.sources.workbooks import (
    Layout,
    conformed_rows,
    decode_sheets,
    read_workbook_files,
    rejected_workbooks,
)


@dataclass(frozen=True)
class WorkbookSource:
    """A file, directory or glob of workbooks that share a layout."""

    path: str
    layout: Layout

    @classmethod
    def from_json(cls, config: Mapping[str, Any]) -> WorkbookSource:
        """Parse ``path``, ``tag``, ``sheet``, ``ranges`` and ``headers``; a built-in ``layout`` number sets defaults."""
        params = Parameters(config)
        preset = (
            MAPPING_LAYOUTS[params["layout"]]
            if "layout" in params
            else Layout(params["sheet"])
        )
        overrides = {
            name: params[name]
            for name in ("tag", "sheet", "ranges", "headers")
            if name in params
        }
        return cls(params["path"], replace(preset, **overrides))


def run_consolidation(
    spark: SparkSession,
    sources: Sequence[WorkbookSource],
    output_path: str,
    day: date | None = None,
    *,
    columns: Sequence[str] = MAPPING_COLUMNS,
    single_file: bool = True,
) -> DataFrame:
    """Write the rows of all sources as one dated CSV snapshot, and return them.

    Columns are resolved by header, never by position. Workbooks that are unreadable or missing the expected
    sheet or a header are skipped and reported with the reason.
    """
    layouts = dict(enumerate(source.layout for source in sources))
    if not layouts:
        raise ValueError("There are no sources to consolidate")
    if unknown_columns := {
        name for layout in layouts.values() for name in layout.headers
    } - set(columns):
        raise ValueError(
            f"Headers are mapped to {sorted(unknown_columns)}, but the output columns are {list(columns)}"
        )
    files = (
        read_workbook_files(spark, source.path).withColumn("layout", F.lit(i))
        for i, source in enumerate(sources)
    )
    sheets = checkpoint(decode_sheets(union_all(files), layouts))
    mapping = conformed_rows(sheets, layouts, AREA_COLUMN, columns)
    snapshot_path = write_snapshot(mapping, output_path, day, single_file=single_file)
    report_skipped(
        rejected_workbooks(sheets, ["file_path"]), snapshot_path, "workbooks"
    )
    return mapping


def find_unmapped_columns(mapping: DataFrame) -> DataFrame:
    """Return the legacy columns (``edw_table``, ``edw_column``) that have no target in any mapping row."""
    normalized = mapping.select(
        *map(folded_or_null, ("EDWTableName", "EDWColumnName", "EAPColumnName"))
    )
    grouped = normalized.toDF("edw_table", "edw_column", "target").groupBy(
        "edw_table", "edw_column"
    )
    return (
        grouped.agg(F.count("target").alias("targets"))
        .filter(F.col("targets") == 0)
        .drop("targets")
        .dropna()
    )


def propose_targets(
    columns: DataFrame, catalog: DataFrame, threshold: float
) -> DataFrame:
    """Match each unmapped column to its most similar catalog entry, if the edit score is at least ``threshold``."""
    entries = catalog.select(
        F.col("hive_field").alias("key"), "entry_id", "hive_table"
    ).dropna(subset="key")
    deduplicated_entries = first_per_group(entries, ["key"], ["entry_id"])
    pairs = similar_keys(
        distinct_keys(columns, "edw_column"), deduplicated_entries, threshold
    )
    proposal_columns = ["edw_column", "entry_id", "hive_table", "hive_field", "score"]
    pairs = pairs.select(
        "left_key", "right_entry_id", "right_hive_table", "right_key", "score"
    ).toDF(*proposal_columns)
    best_matches = first_per_group(pairs, ["edw_column"], [-F.col("score"), "entry_id"])
    return balanced_join(columns, best_matches, ["edw_column"], "left").select(
        "edw_table", *proposal_columns
    )


def run_reconciliation(
    uploads: DataFrame, catalog: DataFrame, output_dir: str, threshold: float = 80
) -> DataFrame:
    """Consolidate uploaded workbooks, list the unmapped columns, and propose a catalog field for each.

    Writes the Parquet tables ``mapping`` and ``proposals``, plus ``worklist.csv`` and ``proposals.csv``, to
    ``output_dir``. Each step reads the previous step's output, so an interrupted run resumes after its last
    completed step. A step reruns if an input it depends on (uploads, catalog or threshold) has changed.
    """
    spark = uploads.sparkSession

    def consolidate() -> None:
        sheets = checkpoint(
            decode_sheets(spread(uploads.drop("modified_at")), MAPPING_LAYOUTS)
        )
        mapping = conformed_rows(sheets, MAPPING_LAYOUTS, AREA_COLUMN, MAPPING_COLUMNS)
        mapping.write.parquet(f"{output_dir}/mapping", mode="overwrite")
        report_skipped(
            rejected_workbooks(sheets, ["workbook_id", "file_path"]),
            f"{output_dir}/mapping",
            "workbooks",
        )

    def list_open_columns() -> None:
        mapping = spark.read.parquet(f"{output_dir}/mapping")
        write_csv(
            find_unmapped_columns(mapping),
            f"{output_dir}/worklist.csv",
            single_file=False,
        )

    def propose() -> None:
        worklist = read_csv(
            spark, f"{output_dir}/worklist.csv", "edw_table string, edw_column string"
        )
        propose_targets(worklist, catalog, threshold).write.parquet(
            f"{output_dir}/proposals", mode="overwrite"
        )

    def publish() -> None:
        proposals = spark.read.parquet(f"{output_dir}/proposals")
        write_ranked_csv(
            proposals, f"{output_dir}/proposals.csv", "score", single_file=False
        )

    uploads_digest = compute_digest(uploads.drop("modified_at"))
    match_digest = f"{uploads_digest} {compute_digest(catalog.select('entry_id', 'hive_table', 'hive_field'))} {threshold}"
    for step, digest in {
        consolidate: uploads_digest,
        list_open_columns: uploads_digest,
        propose: match_digest,
        publish: match_digest,
    }.items():
        Progress(spark, output_dir).once(step.__name__, step, digest)
    return spark.read.parquet(f"{output_dir}/proposals")
