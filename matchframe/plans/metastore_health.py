"""Metastore inventory and consistency checks, both internal and against the data catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.functions.names import normalize_identifier, folded_or_null, normalised
from matchframe.operators.balance import balanced_join
from matchframe.operators.set_overlap import group_identical_sets, similar_sets
from matchframe.operators.similarity_join import similar_keys_within
from matchframe.runtime import scratch_folder
from matchframe.sources.metastore import (
    filter_column_rows,
    inventory,
    distinct_column_rows,
)
from matchframe.sources.tables import read_table


def _read_columns(spark: SparkSession, data_dir: str, *names: str) -> DataFrame:
    return distinct_column_rows(read_table(spark, data_dir, "described_rows"), *names)


def _read_column_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_column_rows(read_table(spark, data_dir, "described_rows"))


def _read_column_name_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        _read_column_rows(spark, data_dir)
        .select("table_id", F.lower("col_name"))
        .toDF("id", "member")
        .distinct()
    )


def column_inventory(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the stored inventory with one row per table column, including its partition flag and table owner."""
    output_dir = output_dir or scratch_folder(spark, "inventory")
    columns = inventory(read_table(spark, data_dir, "described_rows"))
    columns.write.parquet(output_dir, mode="overwrite")
    return spark.read.schema(columns.schema).parquet(output_dir)


def spelling_variants(
    spark: SparkSession, data_dir: str, *, threshold: float = 85
) -> DataFrame:
    """Find pairs of near-duplicate column names within each database to detect typos and inconsistent naming."""
    names = (
        _read_column_rows(spark, data_dir)
        .select("db_name", F.col("col_name").alias("key"))
        .distinct()
    )
    pair_cols = ("left_key", "right_key")
    return similar_keys_within(names, threshold, ["db_name"]).select(
        "db_name",
        F.least(*pair_cols).alias("name_a"),
        F.greatest(*pair_cols).alias("name_b"),
        "distance",
        "score",
    )


def duplicate_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tables with identical sets of column names, using the lowest table id as the group id."""
    duplicates = group_identical_sets(_read_column_name_sets(spark, data_dir)).filter(
        F.col("group_size") > 1
    )
    return duplicates.selectExpr(
        "id AS table_id", "group_id", "group_size", "int(size) AS n_columns"
    )


def approx_similar_tables(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.8
) -> DataFrame:
    """Find pairs of tables with similar sets of column names, such as copies affected by schema drift.

    At high thresholds, prefix filtering on a table's rarest column names is as selective as a sketch
    and misses no pairs.
    """
    return similar_sets(_read_column_name_sets(spark, data_dir), threshold).toDF(
        "table_a", "table_b", "overlap"
    )


def type_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find column names with multiple data types, reporting the most common type and how many columns differ from it."""
    raw_counts = (
        _read_columns(spark, data_dir, "col_name", "data_type")
        .groupBy("col_name", "data_type")
        .count()
    )
    type_counts = raw_counts.groupBy(
        normalised("col_name").alias("name"), "data_type"
    ).agg(F.sum("count").alias("uses"))
    name_stats = type_counts.groupBy("name").agg(
        F.sum("uses").alias("n_columns"),
        F.count("*").cast("int").alias("n_types"),
        F.min_by("data_type", F.struct(-F.col("uses"), "data_type")).alias(
            "usual_type"
        ),
        (F.sum("uses") - F.max("uses")).alias("n_deviating"),
    )
    return name_stats.filter((F.col("n_types") > 1) & (F.col("name") != ""))


def catalog_documentation_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile documented tables with the metastore, flagging undocumented columns, stale entries and type mismatches."""
    table_key = ["db_name", "table_name"]
    column_key = ["db_name", "table_name", "col_name"]

    def normalise_keys(df: DataFrame, names: list[str], *extra_cols: str) -> DataFrame:
        return (
            df.select(*map(folded_or_null, names), *extra_cols)
            .toDF(*column_key, *extra_cols)
            .dropna(subset=column_key)
        )

    catalog = read_table(spark, data_dir, "data_catalog")
    entries = normalise_keys(
        catalog, ["hive_db", "hive_table", "hive_field"], "entry_id", "hive_type"
    )
    columns = normalise_keys(
        _read_column_rows(spark, data_dir),
        column_key,
        "table_id",
        "line_no",
        "data_type",
    )
    columns = balanced_join(
        columns, entries.select(*table_key).distinct(), table_key, "left_semi"
    )
    sort_key = F.when(F.col("table_id").isNotNull(), F.struct("table_id", "line_no"))
    catalog_type = normalize_identifier(F.max_by("hive_type", "entry_id"))
    metastore_type = normalize_identifier(F.min_by("data_type", sort_key))
    verdict = (
        F.when(F.count("entry_id") == 0, "undocumented")
        .when(F.count("table_id") == 0, "stale")
        .when(catalog_type != metastore_type, "type_differs")
        .otherwise("ok")
    )
    agg_exprs = (
        catalog_type.alias("catalog_type"),
        metastore_type.alias("metastore_type"),
        verdict.alias("verdict"),
    )
    return (
        entries.unionByName(columns, allowMissingColumns=True)
        .groupBy(*column_key)
        .agg(*agg_exprs)
    )


def approx_name_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile column names per database: total count, approximate distinct count and length percentiles.

    The estimates use fixed-size sketches that merge across tasks, with an error of about one percent.
    """
    length_percentiles = F.percentile_approx(F.length("col_name"), [0.5, 0.95], 10_000)
    return (
        _read_columns(spark, data_dir, "db_name", "col_name")
        .groupBy("db_name")
        .agg(
            F.count("*").alias("n_columns"),
            F.hll_sketch_estimate(F.hll_sketch_agg(F.lower("col_name"), 14)).alias(
                "distinct_names"
            ),
            length_percentiles[0].alias("median_length"),
            length_percentiles[1].alias("p95_length"),
        )
    )
