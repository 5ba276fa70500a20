"""Learn a glossary for column name tokens from their descriptions, and use it for semantic search."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchframe.functions.names import is_abbreviation_of, split_camel_case, words
from matchframe.functions.scorers import RATIO
from matchframe.operators.balance import balanced_join
from matchframe.operators.best_match import best_targets
from matchframe.operators.shape import first_per_group
from matchframe.runtime import (
    CheckpointedFrame,
    run_concurrently,
    spread,
    store,
    checkpoint_all,
    task_count,
)

# Minimum lift, P(description word | name word) / P(description word), for a description word to be a meaning.
_MIN_LIFT = 2
# Minimum similarity ratio for treating an unknown word as a misspelling of a known one.
_MIN_TYPO_SCORE = 80


def learn_meanings(documented_names: DataFrame, min_support: int = 2) -> DataFrame:
    """Learn a ``word`` to ``meaning`` glossary from rows with a ``name`` and its ``prose`` description.

    A name word's meaning is the description word that usually co-occurs with it and is rarest elsewhere.
    Abbreviations and synonyms therefore map to the same meaning even when their spellings are unrelated.
    """
    word_sets = spread(documented_names.dropna()).select(
        F.array_distinct(words(split_camel_case("name"))).alias("words"),
        F.array_distinct(words("prose")).alias("meanings"),
    )
    texts = store(word_sets.distinct())
    word_col = F.explode("words").alias("word")
    meaning_col = F.explode("meanings").alias("meaning")
    cooccurrences = (
        texts.spread().select(word_col, "meanings").select("word", meaning_col)
    )
    pair_counts, word_counts, meaning_counts = checkpoint_all(
        cooccurrences.groupBy("word", "meaning")
        .count()
        .filter(F.col("count") >= min_support),
        texts.frame.select(word_col)
        .groupBy("word")
        .agg(F.count("*").alias("word_uses")),
        texts.frame.select(meaning_col)
        .groupBy("meaning")
        .agg(F.count("*").alias("meaning_uses")),
    )

    confidence = F.col("count") / F.col("word_uses")
    inverse_freq = texts.rows / F.col("meaning_uses")
    confident_pairs = balanced_join(pair_counts.frame, word_counts, ["word"]).filter(
        confidence > 0.5
    )
    candidates = balanced_join(confident_pairs, meaning_counts, ["meaning"]).filter(
        confidence * inverse_freq >= _MIN_LIFT
    )
    order_by = [
        ~is_abbreviation_of(F.col("word"), F.col("meaning")),
        -confidence * F.log(inverse_freq),
        "meaning",
    ]
    return first_per_group(candidates, ["word"], order_by).select("word", "meaning")


def search_by_meaning(
    queries: DataFrame, targets: DataFrame, glossary: CheckpointedFrame, k: int
) -> DataFrame:
    """Return the ``k`` most semantically similar target names (``found``) for each distinct query ``name``.

    ``score`` is the IDF-weighted cosine similarity of the two sets of meanings, and ``shared_meanings`` lists
    their intersection. Candidate pairs come from an equi-join on meaning.
    """
    query_meanings, target_meanings = run_concurrently(
        queries.sparkSession,
        lambda: store(
            _look_up_meanings(queries, _build_fuzzy_glossary(glossary, queries))
        ),
        lambda: store(_look_up_meanings(targets, glossary)),
    )
    meaning_counts = store(
        target_meanings.frame.groupBy("meaning").agg(F.count("*").alias("uses"))
    )
    num_pairs = (
        balanced_join(query_meanings.frame, meaning_counts, ["meaning"])
        .agg(F.sum("uses"))
        .first()[0]
        or 0
    )

    def compute_unit_weights(
        meanings: CheckpointedFrame, downstream_rows: int = 0
    ) -> DataFrame:
        idf = F.log1p(target_meanings.rows / F.coalesce("uses", F.lit(1)))
        unit_weight = F.try_divide(
            idf, F.sqrt(F.sum(idf * idf).over(Window.partitionBy("name")))
        )
        with_counts = balanced_join(meanings.frame, meaning_counts, ["meaning"], "left")
        by_name = with_counts.repartition(
            task_count(queries.sparkSession, meanings.rows + downstream_rows), "name"
        )
        return by_name.select("name", "meaning", unit_weight.alias("weight"))

    # Size partitions by pair count, since the task that weights a target name also aggregates and ranks its pairs.
    target_weights = compute_unit_weights(target_meanings, num_pairs).toDF(
        "found", "meaning", "found_weight"
    )
    pairs = balanced_join(
        target_weights, compute_unit_weights(query_meanings), ["meaning"]
    )
    scored = pairs.groupBy("name", "found").agg(
        F.round(F.sum(F.col("weight") * F.col("found_weight")), 6).alias("score")
    )
    rank = F.row_number().over(
        Window.partitionBy("name").orderBy(F.desc("score"), "found")
    )
    top_k = scored.withColumn("place", rank).filter(F.col("place") <= k)

    top_k_meanings = balanced_join(
        target_meanings.frame.toDF("found", "meaning"), top_k, ["found"]
    )
    shared_meanings = balanced_join(
        top_k_meanings, query_meanings, ["name", "meaning"], "left_semi"
    )
    meanings_text = F.array_join(F.sort_array(F.collect_list("meaning")), " ")
    return shared_meanings.groupBy("name", "place", "found", "score").agg(
        meanings_text.alias("shared_meanings")
    )


def _explode_words(names: DataFrame) -> DataFrame:
    return names.select(
        "name", F.explode(words(split_camel_case("name"))).alias("word")
    )


def _look_up_meanings(
    names: DataFrame, glossary: DataFrame | CheckpointedFrame
) -> DataFrame:
    """Return distinct (``name``, ``meaning``) pairs. Words missing from the glossary map to themselves."""
    joined = balanced_join(_explode_words(names), glossary, ["word"], "left")
    return joined.select(
        "name", F.coalesce("meaning", "word").alias("meaning")
    ).distinct()


def _build_fuzzy_glossary(glossary: CheckpointedFrame, names: DataFrame) -> DataFrame:
    """Build a typo-tolerant glossary that maps each word in ``names`` to the meaning of the closest known word."""
    query_words = _explode_words(names).select(F.col("word").alias("key")).distinct()
    best_matches = best_targets(
        query_words,
        glossary.frame.toDF("target", "meaning"),
        RATIO,
        floor=_MIN_TYPO_SCORE,
    )
    return best_matches.select(F.col("key").alias("word"), "meaning")
