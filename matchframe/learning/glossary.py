"""Learn a legacy system's abbreviations from accepted matches and use them to expand names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchframe.functions.names import is_abbreviation_of, words
from matchframe.operators.balance import balanced_join
from matchframe.runtime import CheckpointedFrame


def learn_abbreviations(reviews: DataFrame, min_support: int = 2) -> DataFrame:
    """Return each ``short_word`` with its most frequent expansion (``long_word``) in accepted matches.

    Names with the same word count are aligned by position. ``support`` is the number of distinct name pairs
    supporting an entry, and ``confidence`` is its share of the support for all expansions of the abbreviation.
    """
    tokenized = reviews.filter("accepted").select(
        words("source_name").alias("short"), words("target_name").alias("long")
    )
    aligned = tokenized.filter(F.size("short") == F.size("long")).distinct()
    pairs = aligned.select(
        F.inline(F.array_distinct(F.arrays_zip("short", "long")))
    ).toDF("short_word", "long_word")
    short_word = F.col("short_word")
    long_word = F.col("long_word")
    support_counts = (
        pairs.filter(
            (F.length(short_word) < F.length(long_word))
            & is_abbreviation_of(short_word, long_word)
        )
        .groupBy(short_word, long_word)
        .count()
    )
    glossary = support_counts.groupBy(short_word).agg(
        F.min_by(long_word, F.struct(-F.col("count"), long_word)).alias("long_word"),
        F.max("count").alias("support"),
        (F.max("count") / F.sum("count")).alias("confidence"),
    )
    return glossary.filter(F.col("support") >= min_support)


def expand_abbreviations(
    names: DataFrame, glossary: DataFrame | CheckpointedFrame
) -> DataFrame:
    """Return each distinct ``name`` with its ``expanded`` form: abbreviations replaced once, then words sorted.

    Names with no words are dropped. The glossary is joined rather than broadcast as a map, so it can be any size.
    """
    tokens = names.select("name", F.explode(words("name")).alias("short_word"))
    expanded_words = F.sort_array(F.collect_list(F.coalesce("long_word", "short_word")))
    joined = balanced_join(tokens, glossary, ["short_word"], "left")
    return joined.groupBy("name").agg(
        F.array_join(expanded_words, " ").alias("expanded")
    )
