"""Reports that learn from historical project data. Models are trained and evaluated on a time-based split."""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.functions.names import sorted_words
from matchframe.functions.scorers import similarity
from matchframe.learning import match_model
from matchframe.learning.domain_model import predict_domains
from matchframe.learning.glossary import learn_abbreviations, expand_abbreviations
from matchframe.learning.meanings import learn_meanings, search_by_meaning
from matchframe.operators.balance import balanced_join
from matchframe.operators.numbering import with_group_row_numbers
from matchframe.plans.crosswalk import read_distinct_names
from matchframe.runtime import (
    checkpoint,
    literal_rows,
    scratch_folder,
    spread,
    store,
    checkpoint_all,
)
from matchframe.sources.tables import read_table

log = logging.getLogger(__name__)

HELD_OUT_FROM = "2024-05-01"


def _write_quality_metrics(
    spark: SparkSession, output_dir: str, **metrics: float | None
) -> None:
    log.info("Quality on held-out rows: %s", metrics)
    report = literal_rows(spark, [(json.dumps(metrics),)], "line string")
    report.write.mode("overwrite").text(f"{output_dir}/quality")


def _score_newer_reviews(
    spark: SparkSession, data_dir: str, held_out_from: str, output_dir: str
) -> DataFrame:
    """Train on labeled reviews before the cutoff, save the model, and score held-out pairs with the reloaded model."""
    reviews = checkpoint(
        match_model.with_pair_features(
            spread(read_table(spark, data_dir, "match_reviews"))
        )
    )
    is_held_out = F.col("reviewed_at") >= F.lit(held_out_from).cast("timestamp_ntz")
    model = match_model.train(
        reviews.filter(~is_held_out).dropna(subset="accepted"), f"{output_dir}/model"
    )
    return checkpoint(match_model.predict(model, reviews.filter(is_held_out)))


def learned_match_classifier(
    spark: SparkSession,
    data_dir: str,
    *,
    held_out_from: str = HELD_OUT_FROM,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict the match probability of each held-out pair, and save the ``model`` and its ``quality`` metrics."""
    output_dir = output_dir or scratch_folder(spark, "match-classifier")
    scored = _score_newer_reviews(spark, data_dir, held_out_from, output_dir)
    _write_quality_metrics(
        spark, output_dir, area_under_roc=match_model.area_under_roc(scored)
    )
    return scored.select(
        "review_id", "probability", (F.col("probability") >= 0.5).alias("predicted")
    )


def learned_candidate_ranking(
    spark: SparkSession,
    data_dir: str,
    *,
    held_out_from: str = HELD_OUT_FROM,
    output_dir: str | None = None,
) -> DataFrame:
    """Rank each legacy name's held-out candidates by descending probability, and write top-1 accuracy to ``quality``."""
    output_dir = output_dir or scratch_folder(spark, "candidate-ranking")
    scored = _score_newer_reviews(spark, data_dir, held_out_from, output_dir)
    non_match_prob = 1 - F.avg(F.col("probability").cast("decimal(7, 6)"))
    pairs = scored.groupBy("source_name", "target_name")
    candidates = pairs.agg(
        non_match_prob.alias("doubt"), F.count_if("accepted").alias("acceptances")
    ).dropna()
    ranked = with_group_row_numbers(
        candidates, ["source_name"], ["doubt", "target_name"], "place"
    )

    first_hit_rank = F.min(F.when(F.col("acceptances") > 0, F.col("place"))).alias(
        "first_right"
    )
    ambiguous_names = (
        ranked.groupBy("source_name")
        .agg(first_hit_rank, F.max("place").alias("size"))
        .filter(F.col("size") > 1)
    )
    name_count, top1_accuracy = ambiguous_names.agg(
        F.count("first_right"), F.avg((F.col("first_right") == 1).cast("int"))
    ).first()
    _write_quality_metrics(
        spark, output_dir, contested_names=name_count, right_first=top1_accuracy
    )
    return ranked.select("source_name", "target_name", F.col("place").cast("int"))


def learned_abbreviations(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Learn the legacy system's abbreviations from accepted matches, and store them as a glossary table."""
    output_dir = output_dir or scratch_folder(spark, "glossary")
    glossary = learn_abbreviations(spread(read_table(spark, data_dir, "match_reviews")))
    glossary.write.parquet(output_dir, mode="overwrite")
    return spark.read.schema(glossary.schema).parquet(output_dir)


def abbreviation_aware_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match legacy and platform names that have the same tokens after expanding the learned abbreviations."""
    glossary, legacy, platform = checkpoint_all(
        learn_abbreviations(spread(read_table(spark, data_dir, "match_reviews"))),
        *(
            names.select(F.col("key").alias("name"))
            for names in read_distinct_names(spark, data_dir)
        ),
    )
    matches = balanced_join(
        expand_abbreviations(legacy.spread(), glossary).toDF("col_name", "expanded"),
        expand_abbreviations(platform.spread(), glossary).toDF(
            "hive_field", "expanded"
        ),
        ["expanded"],
    )
    needs_glossary = sorted_words("col_name") != sorted_words("hive_field")
    return matches.select(
        "col_name", "hive_field", "expanded", needs_glossary.alias("needs_glossary")
    )


def learned_domain_labels(
    spark: SparkSession,
    data_dir: str,
    *,
    held_out_from: str = HELD_OUT_FROM,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict a business domain for each unlabeled or held-out catalog entry, and write accuracy to ``quality``."""
    catalog = read_table(spark, data_dir, "data_catalog").drop("hive_db", "hive_type")
    entries = spread(checkpoint(catalog.distinct()))
    is_before_cutoff = F.coalesce(
        F.col("updated_at") < F.lit(held_out_from).cast("timestamp_ntz"), F.lit(False)
    )
    is_training = is_before_cutoff & F.col("domain_name").isNotNull()
    predictions = checkpoint(
        predict_domains(entries.filter(is_training), entries.filter(~is_training))
    )

    labels = entries.filter(~is_training).select("entry_id", "domain_name").dropna()
    is_correct = (F.col("predicted_domain") == F.col("domain_name")).cast("int")
    count, accuracy = (
        predictions.join(labels.hint("merge"), "entry_id")
        .agg(F.count("*"), F.avg(is_correct))
        .first()
    )
    _write_quality_metrics(
        spark,
        output_dir or scratch_folder(spark, "domains"),
        labelled_entries=count,
        accuracy=accuracy,
    )
    return predictions


def learned_meaning_search(
    spark: SparkSession, data_dir: str, *, k: int = 5
) -> DataFrame:
    """Return the ``k`` most semantically similar catalog fields for each worklist name, regardless of spelling.

    Word meanings are learned from legacy comments and catalog descriptions. ``score``, from 0 to 1, is a weighted
    measure of ``shared_meanings``; ``spelling_score`` is the default scorer's result for the same pair.
    """
    extract, catalog = (
        read_table(spark, data_dir, name) for name in ("schema_extract", "data_catalog")
    )
    worklist = read_table(spark, data_dir, "unmatched_columns").select(
        "row_no", F.col("column_name").alias("name")
    )
    corpus = extract.select("col_name", "col_comment").union(
        catalog.select("hive_field", "description")
    )
    glossary = store(learn_meanings(corpus.toDF("name", "prose")))
    fields = store(
        catalog.select(F.col("hive_field").alias("name")).distinct()
    ).spread()
    matches = balanced_join(
        worklist,
        search_by_meaning(worklist.select("name").distinct(), fields, glossary, k),
        ["name"],
    )
    matches = matches.withColumnsRenamed({"name": "column_name", "found": "hive_field"})
    spelling_score = similarity("column_name", "hive_field").alias("spelling_score")
    return matches.select(
        "row_no",
        "column_name",
        "place",
        "hive_field",
        "shared_meanings",
        "score",
        spelling_score,
    )
