"""Compression-based language identification: predict the language whose model encodes a text in the fewest bits."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchframe.llm.batches import slice_by_bytes
from matchframe.llm.corpus import (
    fetch_sampled_texts,
    sample_per_group,
    text_sample_key,
    with_struct_fields,
)
from matchframe.llm.ppm import MAX_ORDER, ContextTree, extract_ngrams
from matchframe.runtime import store

UNDETERMINED = "und"
# Limit on a model's n-grams across all languages, since the model is sent to every executor.
MAX_MODEL_GRAMS = 10_000_000


@dataclass(frozen=True)
class LanguageModel:
    """One static context tree per language, sorted by language name."""

    order: int
    trees: Mapping[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's code length in bits under each language, and its number of encoded bytes."""
        ngrams, offsets = extract_ngrams(texts, self.order)
        encoded = pa.array(ngrams).dictionary_encode()
        distinct, inverse = np.unique(encoded.dictionary, return_inverse=True)
        ngram_idx = inverse[np.asarray(encoded.indices)]
        bits = [
            np.add.reduceat(tree.code_lengths(distinct)[ngram_idx], offsets)
            for tree in self.trees.values()
        ]
        return np.column_stack(bits), np.diff(offsets, append=len(ngrams))

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Compute the output columns of :func:`identify_language` for one batch."""
        lang_idx = np.full(len(texts), len(self.trees))
        score = np.zeros(len(texts))
        rate = np.full(len(texts), np.nan)
        has_letter = np.asarray(
            pc.match_substring_regex(texts, r"\pL").fill_null(False)
        )
        if self.trees and has_letter.any():
            bits, lengths = self.code_lengths(texts.filter(has_letter))
            min_bits = bits.min(axis=1)
            lang_idx[has_letter], rate[has_letter] = (
                bits.argmin(axis=1),
                min_bits / lengths,
            )
            score[has_letter] = 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1)
        columns = [
            pa.array([*self.trees, UNDETERMINED]).take(lang_idx),
            score,
            pa.array(rate, mask=np.isnan(rate)),
        ]
        return pa.StructArray.from_arrays(
            columns, ["lang_pred", "score", "bits_per_byte"]
        )


def train_language_model(
    docs: DataFrame,
    *,
    order: int = 4,
    sample_texts: int = 1000,
    max_grams: int = 200_000,
) -> LanguageModel:
    """Train one context tree per ``lang`` value on ``text`` alone, with contexts of up to ``order`` bytes.

    Each language is fitted on at most ``sample_texts`` distinct full texts, sampled by hash, and keeps its
    ``max_grams`` most frequent n-grams. Rows with a null ``lang`` or no letters are ignored, and duplicates count once.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"order must be between 1 and {MAX_ORDER}")
    labelled = docs.select("lang", "text").filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    sample = fetch_sampled_texts(
        labelled,
        sample_per_group(
            labelled.select("lang", text_sample_key()), "lang", sample_texts
        ),
    )
    partial_counts = sample.mapInArrow(
        partial(_count_ngrams, order=order), "lang string, gram long, count long"
    )
    counts = partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("count"), "gram")
    )
    top_ngrams = store(
        counts.withColumn("rank", rank).filter(F.col("rank") <= max_grams).drop("rank")
    )
    if top_ngrams.rows > MAX_MODEL_GRAMS:
        raise ValueError(
            f"A model of {top_ngrams.rows} grams is too large to send to executors; lower max_grams"
        )

    table, trees = top_ngrams.frame.toArrow(), {}
    for language in sorted(table["lang"].unique().to_pylist()):
        lang_counts = table.filter(pc.field("lang") == language)
        trees[language] = ContextTree(
            lang_counts["gram"].to_numpy(), lang_counts["count"].to_numpy(), order
        )
    return LanguageModel(order, trees)


def _count_ngrams(
    batches: Iterable[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for rows in slice_by_bytes(texts):
                ngrams, counts = np.unique(
                    extract_ngrams(texts[rows], order)[0], return_counts=True
                )
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(ngrams)),
                        "gram": ngrams,
                        "count": counts,
                    }
                )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its posterior ``score`` under equal priors, and the text's ``bits_per_byte`` in that language.

    Ties resolve to the first language by name. If the text is null or has no letters, or the model has no languages,
    the result is ``und`` with score 0 and null ``bits_per_byte``. Does not trigger a shuffle.
    """
    return with_struct_fields(docs, _predict_language(model))


def keep_languages(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    *,
    min_score: float = 0.5,
    max_bits_per_byte: float = 8.0,
) -> DataFrame:
    """Filter to documents in ``languages`` (by default, all of the model's languages), leaving rows unchanged.

    A text is rejected if it is ``und``, if its score is below ``min_score``, or if even the best model
    exceeds ``max_bits_per_byte``, as happens for scripts not seen in training.
    """

    def is_accepted(prediction: Column) -> Column:
        is_allowed = prediction["lang_pred"].isin(
            list(model.trees if languages is None else languages)
        )
        return (
            is_allowed
            & (prediction["score"] >= min_score)
            & (prediction["bits_per_byte"] <= max_bits_per_byte)
        )

    return docs.filter(is_accepted(_predict_language(model)))


def _predict_language(model: LanguageModel) -> Column:
    def predict(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [model.predict(texts[rows]) for rows in slice_by_bytes(texts)]
        )

    return F.arrow_udf(predict, "lang_pred string, score double, bits_per_byte double")(
        "text"
    )
