"""Reports on the mapping snapshots: progress, conflicts, changes, gaps and lineage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchframe.functions.data_types import type_compatibility
from matchframe.functions.names import normalize_identifier, folded_or_null
from matchframe.functions.scorers import RATIO
from matchframe.jobs.mapping_archive import MappingMaster, publish_snapshots
from matchframe.operators.balance import balanced_join
from matchframe.operators.best_match import best_targets
from matchframe.operators.graph import reachable
from matchframe.runtime import checkpoint, scratch_folder, store, checkpoint_all
from matchframe.sources.csv_files import read_snapshots, write_csv
from matchframe.sources.mapping_history import (
    MAPPING_KEY,
    normalise_history,
    latest_snapshot,
)
from matchframe.sources.metastore import filter_column_rows
from matchframe.sources.tables import read_table


def _read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "mapping_history")


def _qualified_target() -> Column:
    """Return the platform target as ``table.column``, or null if either part is null."""
    return F.concat("eap_table", F.lit("."), "eap_column")


def _with_adjacent_dates(df: DataFrame, history: DataFrame) -> DataFrame:
    """Add the adjacent snapshot dates as ``previous_date`` and ``next_date``.

    The unpartitioned window only processes one row per date.
    """
    date_window = Window.orderBy("snapshot_date")
    dates = history.select("snapshot_date").distinct()
    dates = dates.withColumn("previous_date", F.lag("snapshot_date").over(date_window))
    return balanced_join(
        df,
        dates.withColumn("next_date", F.lead("snapshot_date").over(date_window)),
        ["snapshot_date"],
    )


def mapping_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count done and blocked rows per snapshot at three grains: team and domain, team, and overall."""
    domain = F.coalesce(folded_or_null("domain_name"), F.lit("unknown"))
    mappings = (
        _read_history(spark, data_dir)
        .distinct()
        .withColumns(
            {"domain_name": domain, "status": normalize_identifier("mapping_status")}
        )
    )
    group_cols = ["snapshot_date", "area", "domain_name"]
    grain = (
        F.when(F.grouping("area") == 1, "all")
        .when(F.grouping("domain_name") == 1, "area")
        .otherwise("domain")
    )
    counts = mappings.groupingSets(
        [group_cols, group_cols[:2], group_cols[:1]], *group_cols
    ).agg(
        grain.alias("grain"),
        F.count("*").alias("n_rows"),
        F.count_if(F.col("status").isin("mapped", "verified")).alias("n_done"),
        F.count_if(F.col("status") == "blocked").alias("n_blocked"),
    )
    done_share = (F.col("n_done") / F.col("n_rows")).alias("done_share")
    return counts.select(
        "snapshot_date",
        "grain",
        "area",
        "domain_name",
        "n_rows",
        "n_done",
        "n_blocked",
        done_share,
    )


def mapping_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find legacy columns mapped to multiple platform columns within a snapshot, and the teams involved."""
    group_cols = ["snapshot_date", "edw_table", "edw_column"]
    mappings = (
        normalise_history(_read_history(spark, data_dir))
        .select(*group_cols, _qualified_target().alias("target"), "area")
        .dropna()
    )
    agg_exprs = (
        F.sort_array(F.collect_set(name)).alias(f"{name}s")
        for name in ("target", "area")
    )
    return mappings.groupBy(*group_cols).agg(*agg_exprs).filter(F.size("targets") > 1)


def mapping_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mappings added, removed or retargeted between consecutive snapshots.

    Each row is emitted as the new state for its own date and the old state for the next date,
    so a single aggregation compares all snapshots.
    """
    history = _read_history(spark, data_dir)
    mappings = _with_adjacent_dates(
        normalise_history(history).dropna(subset=MAPPING_KEY), history
    )
    new_state_date = F.when(F.col("previous_date").isNotNull(), F.col("snapshot_date"))
    exploded_dates = F.posexplode(F.array("next_date", new_state_date)).alias(
        "is_new", "snapshot_date"
    )
    states = mappings.select(
        *MAPPING_KEY, _qualified_target().alias("target"), exploded_dates
    ).dropna(subset="snapshot_date")

    def collect_targets(condition: Column) -> Column:
        return F.when(
            F.bool_or(condition),
            F.sort_array(F.collect_set(F.when(condition, F.col("target")))),
        )

    old = collect_targets(F.col("is_new") == 0)
    new = collect_targets(F.col("is_new") == 1)
    change_kind = (
        F.when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(old != new, "retargeted")
    )
    agg_exprs = [
        change_kind.alias("change_kind"),
        old.alias("old_targets"),
        new.alias("new_targets"),
    ]
    return (
        states.groupBy("snapshot_date", *MAPPING_KEY)
        .agg(*agg_exprs)
        .dropna(subset="change_kind")
    )


def mapping_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 status history of each mapping. ``valid_to`` is exclusive, and null for current rows."""
    history = _read_history(spark, data_dir)
    grouped = (
        normalise_history(history)
        .dropna(subset=MAPPING_KEY)
        .groupBy(*MAPPING_KEY, "snapshot_date")
    )
    statuses = _with_adjacent_dates(
        grouped.agg(F.min("status").alias("status")), history
    )
    mapping_window = Window.partitionBy(*MAPPING_KEY).orderBy("snapshot_date")
    is_continuation = (
        F.lag(F.struct("next_date", "status"))
        .over(mapping_window)
        .eqNullSafe(F.struct("snapshot_date", "status"))
    )
    return (
        statuses.withColumn("opens", F.when(~is_continuation, F.col("snapshot_date")))
        .withColumn("valid_from", F.max("opens").over(mapping_window))
        .groupBy(*MAPPING_KEY, "valid_from", "status")
        .agg(F.max_by("next_date", "snapshot_date").alias("valid_to"))
        .select(*MAPPING_KEY, "valid_from", "valid_to", "status")
    )


def mapping_master_upsert(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert the snapshots sequentially into a persisted master table of all current and past mappings."""
    master = MappingMaster(spark, output_dir or scratch_folder(spark, "mapping-master"))
    master.merge_history(_read_history(spark, data_dir))
    return master.read()


def dated_snapshot_archive(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Publish each mapping snapshot as a dated CSV folder, and read all folders back as one DataFrame."""
    history = _read_history(spark, data_dir)
    path = f"{output_dir or scratch_folder(spark, 'snapshots')}/map.csv"
    if not publish_snapshots(history, path):
        return history.select(F.lit("").alias("folder"), "*")
    return read_snapshots(spark, path, history.drop("snapshot_date").schema)


def unmapped_columns_worklist(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write a worklist of the legacy columns that have no target in the latest snapshot.

    ``duplicate_tables`` counts the other legacy tables with a column of the same name. The CSV uses the header
    ``Column Name`` for ``column_name``, as the matching jobs expect.
    """
    column_key = ["table_name", "column_name"]
    extract = read_table(spark, data_dir, "schema_extract")
    names = extract.select(folded_or_null("table_name"), folded_or_null("col_name"))
    legacy_columns = checkpoint(names.toDF(*column_key).dropna().distinct())
    target_counts = (
        latest_snapshot(_read_history(spark, data_dir))
        .groupBy("edw_table", "edw_column")
        .agg(F.count(_qualified_target()))
    )
    duplicate_counts = legacy_columns.groupBy("column_name").agg(
        (F.count("*") - 1).alias("duplicate_tables")
    )

    joined = legacy_columns.join(
        target_counts.toDF(*column_key, "targets").hint("merge"), column_key, "left"
    )
    unmapped = joined.filter(F.coalesce("targets", F.lit(0)) == 0).withColumn(
        "is_listed", F.col("targets").isNotNull()
    )
    worklist = balanced_join(
        unmapped,
        duplicate_counts.filter(F.col("duplicate_tables") > 0),
        ["column_name"],
        "left",
    )
    worklist = checkpoint(
        worklist.select(*column_key, "is_listed", "duplicate_tables").fillna(0)
    )
    output_dir = output_dir or scratch_folder(spark, "worklist")
    write_csv(
        worklist.withColumnRenamed("column_name", "Column Name"),
        output_dir,
        single_file=False,
    )
    return worklist


def mapping_target_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each target in the latest snapshot exists in the metastore.

    If the table exists but the column does not, suggest the most similar column in that table.
    """
    targets = latest_snapshot(_read_history(spark, data_dir)).select(
        "eap_table", F.col("eap_column").alias("key")
    )
    targets = checkpoint(targets.dropna().distinct())
    columns = filter_column_rows(read_table(spark, data_dir, "described_rows"))
    columns = (
        columns.select(*map(folded_or_null, ("table_name", "col_name")))
        .toDF("eap_table", "key")
        .dropna()
    )
    columns = balanced_join(
        columns, targets.select("eap_table").distinct(), ["eap_table"], "left_semi"
    )
    columns = store(columns.distinct().withColumn("exists", F.lit(True)))

    joined = balanced_join(targets, columns, ["eap_table", "key"], "left")
    unmatched = joined.filter(F.col("exists").isNull()).drop("exists")
    suggestions = best_targets(
        unmatched,
        columns.frame.drop("exists").toDF("eap_table", "target"),
        RATIO,
        scope=["eap_table"],
    )
    verdict = (
        F.when(F.col("exists"), "ok")
        .when(F.col("target").isNotNull(), "no_column")
        .otherwise("no_table")
    )
    report = balanced_join(joined, suggestions, ["eap_table", "key"], "left")
    report = report.select("eap_table", "key", verdict, "target", "score")
    return report.toDF("eap_table", "eap_column", "verdict", "suggestion", "score")


def column_lineage_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the transitive closure of column lineage in the latest snapshot.

    Each legacy column is paired with all of its downstream platform and consumption columns.
    """

    def build_node(layer: str) -> Column:
        table = F.col(f"{layer}_table")
        column = F.col(f"{layer}_column")
        return F.when(
            table.isNotNull() & column.isNotNull(),
            F.struct(table.alias("table"), column.alias("column")),
        )

    lineage = latest_snapshot(_read_history(spark, data_dir)).select(
        *map(build_node, ("edw", "eap", "eap_consumption"))
    )
    lineage = lineage.toDF("source", "node", "next_node")
    closure = reachable(
        lineage.drop("next_node").dropna(), lineage.drop("source").dropna()
    )
    flattened = closure.select("source.*", "node.*", "hops")
    return flattened.toDF(
        "edw_table", "edw_column", "reached_table", "reached_column", "hops"
    )


def mapped_type_compatibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the source and target types of each mapping in the latest snapshot for possible data loss.

    The legacy type comes from the column's latest extract. If several platform tables share a name,
    the platform type comes from the one with the lowest ``table_id``.
    """
    legacy_key = ["edw_table", "edw_column"]
    platform_key = ["eap_table", "eap_column"]
    group_cols = [folded_or_null("table_name"), folded_or_null("col_name")]
    data_type = folded_or_null("data_type")
    legacy_grouped = read_table(spark, data_dir, "schema_extract").groupBy(*group_cols)
    platform_grouped = filter_column_rows(
        read_table(spark, data_dir, "described_rows")
    ).groupBy(*group_cols)
    legacy_types, platform_types = checkpoint_all(
        legacy_grouped.agg(
            F.max_by(data_type, F.struct("extracted_at", "line_id"))
        ).toDF(*legacy_key, "legacy_type"),
        platform_grouped.agg(F.min_by(data_type, F.struct("table_id", "line_no"))).toDF(
            *platform_key, "platform_type"
        ),
    )
    mappings = (
        latest_snapshot(_read_history(spark, data_dir))
        .select(*legacy_key, *platform_key)
        .dropna()
        .distinct()
    )
    typed_mappings = balanced_join(
        balanced_join(mappings, legacy_types, legacy_key, "left"),
        platform_types,
        platform_key,
        "left",
    )
    verdict = type_compatibility(F.col("legacy_type"), F.col("platform_type")).alias(
        "verdict"
    )
    return typed_mappings.select(
        *legacy_key, *platform_key, "legacy_type", "platform_type", verdict
    )
