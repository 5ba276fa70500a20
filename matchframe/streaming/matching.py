"""Match extract lines and catalog entries as they arrive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchframe.functions.names import folded_or_null
from matchframe.functions.scorers import TOKEN_SORT
from matchframe.operators.balance import balanced_join
from matchframe.operators.best_match import best_targets, distinct_targets
from matchframe.operators.shape import first_per_group
from matchframe.operators.similarity_join import similar_rows, incremental_join_inputs
from matchframe.operators.term_match import term_hits
from matchframe.runtime import (
    checkpoint,
    repartition_by_key,
    session_setting,
    run_concurrently,
    store,
)
from matchframe.sources.output_tables import MergeTable
from matchframe.streaming.feeds import StreamJob, batch_table, start

_MATCHES_SCHEMA = "line_id bigint, row_no bigint, col_name string, column_name string, distance int, score double"
_BEST_MATCH_SCHEMA = "row_no bigint, entry_id bigint, hive_field string, score int"
_SEEN_ROWS_SCHEMA = "is_line boolean, id bigint, table_name string, key string, at timestamp_ntz, period bigint, shard bigint"
_PAIRS_SCHEMA = (
    "line_id bigint, entry_id bigint, col_name string, hive_field string, score double"
)
_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def start_fuzzy_join(
    lines: DataFrame,
    worklist: DataFrame,
    output_dir: str,
    *,
    threshold: float = 70,
    every: str | None = None,
) -> StreamJob:
    """Fuzzy-join incoming extract lines to a startup snapshot of the worklist and append results to ``matches``."""
    matches_table = batch_table(
        lines.sparkSession, f"{output_dir}/matches", _MATCHES_SCHEMA
    )
    worklist_keys = checkpoint(
        worklist.select("row_no", F.col("column_name").alias("key"))
    )

    def join_worklist(batch_df: DataFrame) -> DataFrame:
        joined = similar_rows(batch_df.toDF("line_id", "key"), worklist_keys, threshold)
        joined = joined.select(
            "left_line_id", "left_key", "right_row_no", "right_key", "distance", "score"
        )
        return joined.toDF(
            "line_id", "col_name", "row_no", "column_name", "distance", "score"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        matches_table.append(batch_id, lambda: join_worklist(batch_df))

    writer = lines.select("line_id", "col_name").writeStream.foreachBatch(process_batch)
    return start(writer, output_dir, every, lambda: matches_table.read().drop("batch"))


def start_best_match(
    entries: DataFrame,
    worklist: DataFrame,
    output_dir: str,
    *,
    scorer: str = TOKEN_SORT,
    every: str | None = None,
) -> StreamJob:
    """Upsert each worklist row's best catalog match into the ``best`` table, breaking ties by lowest entry ID."""
    best_table = MergeTable(
        entries.sparkSession, f"{output_dir}/best", _BEST_MATCH_SCHEMA
    )
    worklist_keys = worklist.select("row_no", F.col("column_name").alias("key"))

    def merge_best_matches(existing: DataFrame, updates: DataFrame) -> DataFrame:
        return first_per_group(
            existing.unionByName(updates), ["row_no"], [-F.col("score"), "entry_id"]
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        matches = best_targets(
            worklist_keys.select("key").distinct(),
            distinct_targets(batch_df, "hive_field", "entry_id"),
            scorer,
        )
        candidates = balanced_join(worklist_keys, matches, ["key"]).drop("key", "place")
        best_table.merge(
            batch_id,
            candidates.withColumnsRenamed(
                {"precedence": "entry_id", "target": "hive_field"}
            ),
            merge_best_matches,
        )

    writer = entries.select("entry_id", "hive_field").writeStream.foreachBatch(
        process_batch
    )
    return start(writer, output_dir, every, best_table.read)


def start_term_alerts(
    entries: DataFrame,
    terms: Sequence[str],
    output_dir: str,
    *,
    scorer: str = TOKEN_SORT,
    threshold: int = 70,
    every: str | None = None,
) -> StreamJob:
    """Append one row to ``alerts`` for each (catalog entry, term) pair where the field fuzzy-matches the term.

    Entries are scored before deduplication, so the streaming state holds only the emitted alerts. An entry may be
    redelivered at any time, so that state never expires; it is stored in RocksDB rather than in executor memory.
    """
    hits = term_hits(entries, "hive_field", terms, scorer, threshold)
    alerts = hits.select(
        "entry_id", "term", "hive_db", "hive_table", "hive_field", "score"
    )
    alerts_dir = f"{output_dir}/alerts"
    writer = (
        alerts.dropDuplicates(["entry_id", "term"])
        .writeStream.format("parquet")
        .option("path", alerts_dir)
    )
    with session_setting(
        entries.sparkSession, _STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER
    ):
        return start(
            writer,
            output_dir,
            every,
            lambda: entries.sparkSession.read.schema(alerts.schema).parquet(alerts_dir),
        )


def start_two_feed_match(
    lines: DataFrame,
    entries: DataFrame,
    output_dir: str,
    *,
    threshold: float = 70,
    days_apart: int = 30,
    shards_per_period: int = 8,
    every: str | None = None,
) -> StreamJob:
    """Append to ``pairs`` each similarly named line and entry of the same table, at most ``days_apart`` days apart.

    Either side may arrive first, with unbounded delay. A stream-stream join would therefore keep both feeds in
    memory indefinitely and compare all lines and entries of a skewed table in one task. Instead, both feeds are
    persisted to the ``seen`` table, partitioned by period and by a hash of the table name into ``shards_per_period``
    shards. Each batch scans only the partitions it touches, once. Names are compared only within the tables and
    periods that contain new data and rows from both feeds.

    Do not change ``shards_per_period`` or ``days_apart`` when resuming from a checkpoint.
    """
    spark = lines.sparkSession
    scope = ["table_name", "period"]
    seen_table = batch_table(
        spark, f"{output_dir}/seen", _SEEN_ROWS_SCHEMA, folder_per="shard"
    )
    pairs_table = batch_table(spark, f"{output_dir}/pairs", _PAIRS_SCHEMA)
    combined = lines.select(
        F.lit(True), "line_id", folded_or_null("table_name"), "col_name", "extracted_at"
    ).union(
        entries.select(
            F.lit(False),
            "entry_id",
            folded_or_null("hive_table"),
            "hive_field",
            "updated_at",
        )
    )
    combined = _with_periods(
        combined.toDF("is_line", "id", "table_name", "key", "at").dropna(), days_apart
    )
    shard = F.col("period") * shards_per_period + F.pmod(
        F.xxhash64("table_name"), shards_per_period
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming = store(
            batch_df.withColumn("is_new", F.lit(True)), shards="collect_set(shard)"
        )
        history = seen_table.read().filter(
            (F.col("batch") < batch_id)
            & F.col("shard").isin(incoming.metrics["shards"])
        )
        history = balanced_join(
            history,
            incoming.bounding(incoming.frame.select(*scope).distinct()),
            scope,
            "left_semi",
        )
        existing = store(history.drop("batch"))
        all_rows = existing.frame.withColumn("is_new", F.lit(False)).unionByName(
            incoming.frame
        )
        deduped = _deduplicate_rows(all_rows, existing.rows + incoming.rows)
        run_concurrently(
            spark,
            lambda: seen_table.append(
                batch_id,
                lambda: deduped.filter("is_new")
                .drop("is_new")
                .hint("rebalance", "shard"),
            ),
            lambda: pairs_table.append(
                batch_id, lambda: _new_pairs(deduped, scope, threshold, days_apart)
            ),
        )

    writer = combined.withColumn("shard", shard).writeStream.foreachBatch(process_batch)
    return start(writer, output_dir, every, lambda: pairs_table.read().drop("batch"))


def _with_periods(rows: DataFrame, days_apart: int) -> DataFrame:
    """Add a ``period`` time bucket: one per line, and one or two per entry to cover its match window."""
    day = F.unix_date(F.col("at").cast("date"))
    tolerance_days = F.when(F.col("is_line"), 0).otherwise(days_apart)
    first, last = (
        F.floor(bound / (2 * days_apart + 1))
        for bound in (day - tolerance_days, day + tolerance_days)
    )
    return rows.withColumn("period", F.explode(F.sequence(first, last)))


def _deduplicate_rows(rows: DataFrame, row_count: int) -> DataFrame:
    """Deduplicate redelivered rows. ``is_new`` stays true only if every copy of the row is new.

    Only the key columns are shuffled to find duplicates. Unique rows avoid a shuffle unless duplicates are numerous.
    """

    def merge_duplicates(df: DataFrame) -> DataFrame:
        return checkpoint(
            df.groupBy(*rows.drop("is_new").columns).agg(
                F.bool_and("is_new").alias("is_new")
            )
        )

    key_cols = ["is_line", "id", "period"]
    keys = repartition_by_key(rows.select(*key_cols), row_count, key_cols)
    row_number = F.row_number().over(Window.partitionBy(*key_cols).orderBy("id"))
    duplicate_keys = store(
        keys.withColumn("arrival", row_number)
        .filter(F.col("arrival") == 2)
        .drop("arrival")
    )
    if not duplicate_keys.is_small:
        return merge_duplicates(rows)
    unique_rows, duplicates = (
        balanced_join(rows, duplicate_keys, key_cols, how)
        for how in ("left_anti", "left_semi")
    )
    return merge_duplicates(duplicates).unionByName(unique_rows)


def _filter_matchable_scopes(rows: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Filter to scopes with new data and rows from both feeds, replacing ``scope`` with a compact ``scope_no`` key."""
    is_matchable = (
        F.bool_or("is_line") & F.bool_or(~F.col("is_line")) & F.bool_or("is_new")
    )
    scopes = rows.groupBy(*scope).agg(is_matchable.alias("can_pair")).filter("can_pair")
    scope_ids = store(
        scopes.select(*scope, F.monotonically_increasing_id().alias("scope_no"))
    )
    return checkpoint(balanced_join(rows.drop("shard"), scope_ids, scope).drop(*scope))


def _new_pairs(
    rows: DataFrame, scope: Sequence[str], threshold: float, days_apart: int
) -> DataFrame:
    rows, scope = _filter_matchable_scopes(rows, scope), ["scope_no", "part"]
    sides = (
        side.select(*scope, "id", "key", "at")
        for side in incremental_join_inputs(rows, F.col("is_line"), F.col("is_new"))
    )
    matches = similar_rows(*sides, threshold, scope)
    within_window = matches.filter(
        F.abs(F.col("left_at") - F.col("right_at"))
        <= F.make_dt_interval(F.lit(days_apart))
    )
    pairs = within_window.select(
        "left_id", "right_id", "left_key", "right_key", "score"
    )
    return pairs.toDF("line_id", "entry_id", "col_name", "hive_field", "score")
