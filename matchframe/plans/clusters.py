"""Group related values within one dataset: near-duplicate records, spelling clusters and synonym groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.functions.names import folded_or_null
from matchframe.operators.balance import balanced_join
from matchframe.operators.graph import connected_components
from matchframe.operators.similarity_join import (
    distinct_keys,
    fuzzy_self_join,
    index_keys,
    similar_keys_within,
)
from matchframe.runtime import store, checkpoint_all
from matchframe.sources.tables import read_table


def near_duplicate_records(
    spark: SparkSession, data_dir: str, *, threshold: float = 94
) -> DataFrame:
    """Return each pair of customers with near-duplicate names, with the lower key first."""
    pairs = fuzzy_self_join(
        read_table(spark, data_dir, "customer"), "c_custkey", "c_name", threshold
    )
    return pairs.withColumnsRenamed({"left_id": "key_a", "right_id": "key_b"})


def name_clusters(
    spark: SparkSession, data_dir: str, *, threshold: float = 85
) -> DataFrame:
    """Cluster similar names from both systems transitively, using each cluster's most frequent name as canonical."""
    extract, catalog = (
        read_table(spark, data_dir, name) for name in ("schema_extract", "data_catalog")
    )
    (keys,) = index_keys(
        distinct_keys(
            extract.select("col_name").union(catalog.select("hive_field")), "col_name"
        )
    )
    edges = similar_keys_within(keys, threshold).select("left_key", "right_key")
    names = balanced_join(
        keys.frame,
        connected_components(edges).toDF("key", "component"),
        ["key"],
        "left",
    )
    canonical_name = F.min_by("key", F.struct(-F.col("rows"), "key")).alias(
        "standard_name"
    )
    clusters = (
        names.dropna(subset="component")
        .groupBy("component")
        .agg(canonical_name, F.count("*").alias("cluster_size"))
    )
    return balanced_join(names, clusters, ["component"], "left").select(
        F.col("key").alias("name"),
        F.coalesce("standard_name", "key").alias("standard_name"),
        F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
    )


def confirmed_synonym_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group synonyms by the connected components of accepted matches, and count rejections within each group."""
    name_cols = (
        folded_or_null(f"{side}_name").alias(side) for side in ("source", "target")
    )
    reviews = (
        read_table(spark, data_dir, "match_reviews")
        .select("accepted", *name_cols)
        .dropna()
    )
    components = store(
        connected_components(reviews.filter("accepted").drop("accepted").distinct())
    )

    rejections = reviews.filter(~F.col("accepted"))
    for side in ("source", "target"):
        with_component = balanced_join(
            rejections.withColumnRenamed(side, "node"), components, ["node"]
        )
        rejections = with_component.drop("node").withColumnRenamed("component", side)
    intra_group_rejections = rejections.filter(F.col("source") == F.col("target"))
    summaries, contradictions = checkpoint_all(
        components.frame.groupBy("component").agg(
            F.min("node").alias("group_name"), F.count("*").alias("group_size")
        ),
        intra_group_rejections.groupBy(F.col("source").alias("component")).agg(
            F.count("*").alias("contradictions")
        ),
    )
    members = balanced_join(components.frame, summaries, ["component"])
    members = balanced_join(members, contradictions, ["component"], "left")
    return (
        members.drop("component")
        .withColumnRenamed("node", "name")
        .fillna({"contradictions": 0})
    )
