"""Reports that run each operator with its production settings on the ``documents`` table in a data directory.

Reports contain digests instead of full texts, so runs are cheap to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.llm.boilerplate import remove_boilerplate
from matchframe.llm.corpus import use_small_batches
from matchframe.llm.decontamination import find_contamination
from matchframe.llm.expressions import to_hex64
from matchframe.llm.language import identify_language, train_language_model
from matchframe.llm.mixing import cyclic_weights, mix_sources
from matchframe.llm.near_duplicates import near_duplicate_groups
from matchframe.llm.repeats import remove_repeats
from matchframe.llm.sanitising import sanitise
from matchframe.llm.toxicity import score_toxicity, train_toxicity_model
from matchframe.sources.tables import read_table

# Weights assigned round-robin to the sources, in name order.
SOURCE_WEIGHTS = (1, 2, 3)


def _in_fold(fold: int, num_folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with one fifth ``held_out`` from training to measure accuracy."""
    use_small_batches(spark)
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, 5)
    predictions = identify_language(
        docs.select("doc_id", "text"), train_language_model(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, counted by kind and formatted as ``kind:start:end``."""

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return sanitise(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_spans, ("email", "ip", "card", "phone")),
        F.sha2(
            format_spans(F.filter("spans", lambda span: span["kind"] != "term")), 256
        ).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        count_spans("term"),
        F.sha2(F.coalesce("sanitised_text", F.lit("")), 256).alias("sanitised_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of words ``taken`` from each document for a corpus-sized mix, using at most three copies."""
    docs = read_table(spark, data_dir, "documents")
    mixed = mix_sources(docs, cyclic_weights(docs, SOURCE_WEIGHTS), keep_lengths=True)
    return mixed.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "rate",
        "copies",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words are removed from each document by deduplicating passages of 20 or more words."""
    deduplicated = remove_repeats(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    normalised_text = F.trim(
        F.regexp_replace("kept_text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's fingerprint and the lowest ID in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", to_hex64(F.col("fingerprint")))


def toxicity_scores(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.3
) -> DataFrame:
    """Score each document's toxicity, with one quarter of the labels ``held_out`` from training."""
    use_small_batches(spark)
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = _in_fold(2, 4)
    model = train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's ``clean_text`` after removing lines shared by five or more sources."""
    line_count = F.coalesce(F.size(F.split("text", "\n")), F.lit(0))
    return remove_boilerplate(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        line_count.cast("long").alias("n_lines"),
        F.size("removed_lines").cast("long").alias("n_removed"),
        "clean_text",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document overlap with the ``benchmark`` table, and which items they match."""
    contamination = find_contamination(
        *(read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )
