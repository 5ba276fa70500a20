"""Training corpus pipeline: language filtering, line and document deduplication, decontamination and source mixing.

Each stage consumes the full output of the previous one. The first stage drops documents without text, and the third
removes duplicate rows. A null source is treated as a separate source. Extra columns pass through unless their names
collide with a column produced by the mixing stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.llm.boilerplate import strip_boilerplate
from matchframe.llm.corpus import use_small_batches
from matchframe.llm.decontamination import drop_contaminated
from matchframe.llm.language import keep_languages, train_language_model
from matchframe.llm.mixing import cyclic_weights, mix_sources, explode_copies
from matchframe.llm.near_duplicates import drop_near_duplicates
from matchframe.llm.reports import SOURCE_WEIGHTS
from matchframe.runtime import checkpoint_to_parquet
from matchframe.sources.tables import read_table


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep only documents written in one of the corpus's labelled languages."""
    use_small_batches(spark)
    return keep_languages(docs, train_language_model(docs))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources, keeping the first occurrence so that widely mirrored pages are not lost."""
    stripped = strip_boilerplate(docs, keep_first=True)
    return stripped.withColumns(
        {
            name: F.length("text").cast(dtype)
            for name, dtype in docs.dtypes
            if name == "n_chars"
        }
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document from each group of near-duplicates."""
    use_small_batches(spark)
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with the ``benchmark`` table in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight; ``copy`` indexes the copies of a document."""
    use_small_batches(spark)
    mixed = explode_copies(
        mix_sources(docs, cyclic_weights(docs, SOURCE_WEIGHTS), keep_lengths=True)
    )
    return mixed.drop("source_size", "target", "rate", "copies")


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, checkpointing each under ``spark.checkpoint.dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = checkpoint_to_parquet(stage(spark, docs, sf_dir), name)
    return docs
