"""Estimate the probability that a proposed column pair is a true match, based on past review decisions.

Similar names with different meanings often differ by one word, so string similarity alone performs poorly.
The logistic regression therefore also uses the words left unmatched after removing exact and abbreviation
matches. It learns which of those are synonyms or noise words, and which data types are compatible.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchframe.functions.names import (
    normalize_identifier,
    is_abbreviation_of,
    strip_inner_vowels,
    split_camel_case,
    words,
)
from matchframe.functions.scorers import RATIO, TOKEN_SORT, similarity
from matchframe.runtime import store

# Feature hashing keeps the model size fixed regardless of vocabulary size.
_NUM_FEATURES = 1 << 15
# L2 penalty, divided by the number of examples so that regularization weakens as the training set grows.
_PENALTY = 4.0
# Training stops when the relative loss improvement is below the tolerance; hitting the iteration limit is an error.
_TOLERANCE = 1e-4
_MAX_ITERATIONS = 1000


def with_pair_features(pairs: DataFrame) -> DataFrame:
    """Add ``evidence``, an array of string features derived from each pair's names and data types."""
    source_words = F.col("_source_words")
    target_words = F.col("_target_words")
    source_unmatched = F.col("_source_rest")
    target_unmatched = F.col("_target_rest")
    word_columns = {
        f"_{side}_words": words(split_camel_case(F.coalesce(f"{side}_name", F.lit(""))))
        for side in ("source", "target")
    }
    score_columns = {
        "_name_score": similarity(
            strip_inner_vowels(F.array_join(source_words, " ")),
            strip_inner_vowels(F.array_join(target_words, " ")),
            TOKEN_SORT,
        ),
        "_rest_score": similarity(
            F.array_join(source_unmatched, ""),
            F.array_join(target_unmatched, ""),
            RATIO,
        ),
    }
    types = normalize_identifier("source_type"), normalize_identifier("target_type")
    base_features = [
        _format_feature(
            "left over",
            F.least(F.size(source_unmatched), F.lit(3)),
            F.least(F.size(target_unmatched), F.lit(3)),
        ),
        _format_feature("exchanged", source_unmatched, target_unmatched),
        _format_feature(
            "last word",
            _ends_with_any(source_words, source_unmatched),
            _ends_with_any(target_words, target_unmatched),
            F.size(target_unmatched) > 0,
        ),
        _format_feature("types", *types),
        _format_feature(
            "type families",
            *(F.regexp_extract(type_name, "^[a-z]*", 0) for type_name in types),
        ),
    ]
    features = F.concat(
        F.array(*base_features),
        F.transform(
            source_unmatched, lambda word: _format_feature("only in source", word)
        ),
        F.transform(
            target_unmatched, lambda word: _format_feature("only in target", word)
        ),
        *map(_score_threshold_features, score_columns),
    )
    return (
        pairs.withColumns(word_columns)
        .withColumns(
            {
                "_source_rest": _unmatched_words(source_words, target_words),
                "_target_rest": _unmatched_words(target_words, source_words),
            }
        )
        .withColumns(score_columns)
        .select(*pairs.columns, features.alias("evidence"))
    )


def train(labelled: DataFrame, path: str) -> LogisticRegressionModel:
    """Fit the model on pairs with ``evidence`` and a non-null ``accepted``, save it, and return the reloaded model.

    One featureless example per class is added so that predictions stay near 0.5 with little or no training data.
    """
    empty_examples = labelled.sparkSession.range(2, numPartitions=1).select(
        F.array().cast("array<string>"), "id"
    )
    examples = labelled.select(
        "evidence", F.col("accepted").cast("long").alias("label")
    ).union(empty_examples)
    weighted_examples = store(
        examples.groupBy("evidence", "label").agg(F.count("*").alias("weight")),
        total="sum(weight)",
    )
    reg_param = _PENALTY / weighted_examples.metrics["total"]
    estimator = LogisticRegression(
        weightCol="weight", regParam=reg_param, standardization=False
    )
    model = (
        estimator.setTol(_TOLERANCE)
        .setMaxIter(_MAX_ITERATIONS)
        .fit(_hash_features(weighted_examples.frame))
    )
    if model.summary.totalIterations >= _MAX_ITERATIONS:
        raise RuntimeError(
            f"The match model did not converge in {_MAX_ITERATIONS} iterations"
        )
    model.write().overwrite().save(path)
    return LogisticRegressionModel.load(path)


def predict(model: LogisticRegressionModel, pairs: DataFrame) -> DataFrame:
    """Replace ``evidence`` with ``probability``, rounded to remove floating-point noise from summation order."""
    probability = F.round(vector_to_array(F.col("probability"))[1], 6).alias(
        "probability"
    )
    return model.transform(_hash_features(pairs)).select(
        *pairs.drop("evidence").columns, probability
    )


def area_under_roc(predictions: DataFrame) -> float:
    """Return the ROC AUC of ``probability`` on accepted versus rejected pairs: 0.5 is chance, 1 is perfect."""
    labelled = predictions.dropna(subset="accepted").select(
        "probability", F.col("accepted").cast("double").alias("label")
    )
    return BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
        labelled
    )


def _unmatched_words(name_words: Column, other_words: Column) -> Column:
    """Return the words in ``name_words`` with no exact match, abbreviation or expansion in ``other_words``."""
    candidates = F.array_except(other_words, name_words)

    def has_abbreviation_match(word: Column) -> Column:
        return F.exists(
            candidates,
            lambda candidate: is_abbreviation_of(word, candidate)
            | is_abbreviation_of(candidate, word),
        )

    return F.filter(
        F.array_except(name_words, other_words),
        lambda word: ~has_abbreviation_match(word),
    )


def _ends_with_any(name_words: Column, candidates: Column) -> Column:
    return F.array_contains(candidates, F.try_element_at(name_words, F.lit(-1)))


def _format_feature(feature_name: str, *values: Column) -> Column:
    return F.concat_ws(
        "|",
        F.lit(feature_name),
        *(F.coalesce(value.cast("string"), F.lit("")) for value in values),
    )


def _score_threshold_features(score: str) -> Column:
    """Return one feature per 10-point threshold reached, so a linear model can fit a nonlinear effect of the score."""
    threshold_features = F.lit(
        [f"{score}>={threshold}" for threshold in range(0, 101, 10)]
    )
    return F.slice(threshold_features, 1, (F.col(score) / 10).cast("int") + 1)


def _hash_features(pairs: DataFrame) -> DataFrame:
    hashing_tf = HashingTF(
        inputCol="evidence",
        outputCol="features",
        numFeatures=_NUM_FEATURES,
        binary=True,
    )
    return hashing_tf.transform(pairs)
