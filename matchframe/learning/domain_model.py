"""Predict business domains from catalog entries labelled by data stewards.

Each feature of an entry (a token from its table name, field name or description) has a weight for every domain
it occurs with; the more specific it is to a domain, the higher the weight. Features are counted once per table
and label, since entries from the same table are not independent samples. The model is a DataFrame of weights,
so its vocabulary can grow with the catalog without having to fit on one machine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchframe.functions.names import normalised, split_camel_case
from matchframe.operators.balance import balanced_join
from matchframe.runtime import checkpoint

# Pseudocount added to each feature's total so that a feature seen once does not get full confidence.
_SMOOTHING = 1.0
# A weight is the domain's share of the feature's occurrences raised to this power.
_WEIGHT_EXPONENT = 3


def _extract_features(entries: DataFrame, *keep_columns: str) -> DataFrame:
    """Return ``keep_columns`` with each feature (``clue``): a hash of a token or full table name and its source."""
    table, field = (
        normalised(split_camel_case(name)) for name in ("hive_table", "hive_field")
    )
    full_table_name = F.translate(table, " ", "_")
    table_prefix = F.substring_index(table, " ", 1)
    text_sources = F.array(
        full_table_name, table_prefix, table, field, normalised("description")
    )
    texts = entries.select(
        *keep_columns, F.posexplode(text_sources).alias("place", "text")
    )
    tokens = texts.select(
        "*", F.explode(F.array_distinct(F.split("text", " "))).alias("word")
    )
    return tokens.filter("word != ''").select(
        *keep_columns, F.xxhash64("place", "word").alias("clue")
    )


def learn_feature_weights(labelled: DataFrame) -> DataFrame:
    """Return the weight (``vote``) per feature and domain, scaled by 1e12 and rounded up so that none is zero."""
    feature_counts = (
        _extract_features(labelled, "hive_table", "domain_name")
        .distinct()
        .groupBy("clue", "domain_name")
        .count()
    )
    feature_counts = checkpoint(feature_counts)
    totals = feature_counts.groupBy("clue").agg(F.sum("count").alias("total"))
    domain_share = F.col("count") / (F.col("total") + _SMOOTHING)
    weight = F.ceil(F.pow(domain_share, _WEIGHT_EXPONENT) * 1e12).alias("vote")
    return balanced_join(feature_counts, totals, ["clue"]).select(
        "clue", "domain_name", weight
    )


def predict_domains(labelled: DataFrame, entries: DataFrame) -> DataFrame:
    """Return each distinct entry's ``predicted_domain``, using the most frequent label if no feature is known."""
    most_frequent = (
        labelled.groupBy("domain_name")
        .count()
        .orderBy(F.desc("count"), "domain_name")
        .first()
    )
    entry_weights = balanced_join(
        _extract_features(entries, "entry_id"),
        learn_feature_weights(labelled),
        ["clue"],
    ).drop("clue")
    fallback = entries.select(
        "entry_id",
        F.lit(most_frequent and most_frequent.domain_name).cast("string"),
        F.lit(0),
    )
    domain_scores = (
        entry_weights.union(fallback)
        .groupBy("entry_id", "domain_name")
        .agg(F.sum("vote").alias("votes"))
    )
    best_domain = F.min_by("domain_name", F.struct(-F.col("votes"), "domain_name"))
    return domain_scores.groupBy("entry_id").agg(best_domain.alias("predicted_domain"))
