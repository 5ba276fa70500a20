"""Score toxicity using weak supervision.

Lexicons and patterns act as labelling functions (voters) on every document. A generative label model estimates their
accuracies and correlations from the votes, and converts each document's votes into a probabilistic label. A linear
classifier over terms is trained on these labels, so it also learns abusive terms that no voter covers.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from matchframe.llm.batches import group_indices, slice_by_bytes
from matchframe.llm.corpus import fetch_sampled_texts, sample_per_group, text_sample_key
from matchframe.llm.label_model import (
    UNKNOWN,
    LabelModel,
    SparseMatrix,
    fit_label_model,
    fit_logistic,
    sigmoid,
)
from matchframe.llm.voters import LEXICONS, PATTERNS, Terms, Voters
from matchframe.operators.balance import balanced_join
from matchframe.runtime import checkpoint

# The label model is fitted on the driver over all distinct vote patterns; this bounds them for any corpus size.
MAX_VOTERS = 20
# Minimum toxic text count and log-likelihood ratio for a term to be considered discriminative.
_MIN_TOXIC_TEXTS, _MIN_EVIDENCE = 2.5, 9.0
# Minimum fraction of toxic mentions for a term to be used by a voter, and as a classifier feature.
_VOTER_PRECISION, _FEATURE_PRECISION = 0.8, 0.6
# Cap on a term's mentions per text, since further repetitions add no evidence.
_MENTIONS_PER_TEXT = 3
_COUNT_COLUMNS = [
    "mentions",
    "toxic_mentions",
    "sampled_toxic_mentions",
    "sampled_toxic_texts",
]
# Added to the text length so that a single word in a very short text does not get an inflated term frequency.
_LENGTH_SMOOTHING = 50
_TERM_PENALTY, _BIAS_PENALTY = 0.05, 0.001


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier with the voters and label model used to train it.

    ``weights`` holds one weight per ``vocabulary`` term, followed by the bias.
    """

    voters: Voters
    label_model: LabelModel
    vocabulary: Sequence[str]
    weights: np.ndarray


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame | None = None,
    *,
    lexicons: Mapping[str, Sequence[str]] = LEXICONS,
    patterns: Mapping[str, str] = PATTERNS,
    sample_texts: int = 10_000,
    max_terms: int = 2000,
) -> ToxicityModel:
    """Train a model on the ``text`` of all documents and optional gold ``labels`` (``doc_id``, ``toxic``).

    Gold labels supervise the label model. Their most discriminative terms fill the voter slots not used by ``lexicons``
    and ``patterns``, which provides voters for other languages. Votes are counted over all documents. Term selection
    (up to ``max_terms`` each for the voters and the classifier) and classifier fitting use at most ``sample_texts``
    distinct, untruncated texts per class. Duplicate texts count once, null labels are ignored, and conflicting labels
    resolve to toxic. A model trained on no documents scores every text 0.5.
    """
    if (free_slots := MAX_VOTERS - len(lexicons) - len(patterns)) < 0:
        raise ValueError(f"There may be at most {MAX_VOTERS} voters")
    docs = docs.select("doc_id", "text")
    gold_labels = _labels_by_sample_key(docs, labels)
    gold_sample = fetch_sampled_texts(
        docs, sample_per_group(gold_labels, "label", sample_texts)
    )
    gold_sample = gold_sample.selectExpr(
        "text", "double(label) AS target", "1D AS importance"
    )
    mined_terms = _select_discriminative_terms(gold_sample, _VOTER_PRECISION, max_terms)
    learned_lexicons = {
        f"learned_{slot}": mined_terms[slot::free_slots]
        for slot in range(min(free_slots, len(mined_terms)))
    }
    voters = Voters({**lexicons, **learned_lexicons}, patterns)

    label_model, weak_labels = _generate_weak_labels(
        docs, gold_labels, voters, sample_texts
    )
    sample = checkpoint(fetch_sampled_texts(docs, weak_labels))
    lexicon_terms = (term for lexicon in voters.lexicons.values() for term in lexicon)
    vocabulary = sorted(
        {
            *lexicon_terms,
            *_select_discriminative_terms(sample, _FEATURE_PRECISION, max_terms),
        }
    )
    return ToxicityModel(
        voters, label_model, vocabulary, _fit_classifier(sample, vocabulary)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the text is toxic. Null or empty texts score as having no known terms."""

    def score_batch(texts: pa.Array) -> pa.Array:
        logits = [
            _build_feature_matrix(texts[rows], model.vocabulary).times(model.weights)
            for rows in slice_by_bytes(texts)
        ]
        return pa.array(sigmoid(np.concatenate(logits)))

    return docs.withColumn("score", F.arrow_udf(score_batch, "double")("text"))


def _labels_by_sample_key(docs: DataFrame, labels: DataFrame | None) -> DataFrame:
    """Return the gold ``label`` of each distinct labelled text, keyed by its sample key (``draw``)."""
    if labels is None:
        return docs.limit(0).select(text_sample_key(), F.lit(0).alias("label"))
    valid_labels = (
        labels.select("doc_id", F.col("toxic").cast("int").alias("label"))
        .dropna()
        .distinct()
    )
    keyed_labels = docs.select("doc_id", text_sample_key()).join(valid_labels, "doc_id")
    return checkpoint(keyed_labels.groupBy("draw").agg(F.max("label").alias("label")))


def _generate_weak_labels(
    docs: DataFrame, gold_labels: DataFrame, voters: Voters, sample_texts: int
) -> tuple[LabelModel, DataFrame]:
    """Return the fitted label model and sampled keys with their ``target`` and sample weight (``importance``)."""

    def compute_votes(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate([voters.vote(texts[rows]) for rows in slice_by_bytes(texts)])
        )

    votes = docs.select(
        text_sample_key(), F.arrow_udf(compute_votes, "long")("text").alias("ballot")
    ).distinct()
    votes = checkpoint(
        votes.join(gold_labels, "draw", "left").fillna({"label": UNKNOWN})
    )
    vote_counts = (
        votes.groupBy("ballot", "label")
        .count()
        .toArrow()
        .sort_by("label")
        .sort_by("ballot")
    )
    vote_patterns, labels, counts = (
        column.to_numpy() for column in vote_counts.columns
    )
    model = fit_label_model(voters.unpack(vote_patterns), labels, counts)

    targets = np.where(
        labels == UNKNOWN, model.posterior(voters.unpack(vote_patterns)), labels
    )
    hard_labels = (targets >= 0.5).astype(np.int32)
    sample_weights = np.maximum(np.bincount(hard_labels, counts) / sample_texts, 1)[
        hard_labels
    ]
    names = ["ballot", "label", "target", "leaning", "importance"]
    label_lookup = pa.table(
        [vote_patterns, labels, targets, hard_labels, sample_weights], names
    )
    weak_labels = balanced_join(
        votes, docs.sparkSession.createDataFrame(label_lookup), ["ballot", "label"]
    )
    return model, sample_per_group(
        weak_labels.drop("ballot", "label"), "leaning", sample_texts
    ).drop("leaning")


def _select_discriminative_terms(
    sample: DataFrame, min_precision: float, max_terms: int
) -> list[str]:
    """Return the terms significantly overrepresented in toxic texts, by descending log-likelihood ratio."""
    term_counts = sample.mapInArrow(
        _count_terms,
        ", ".join(["term string", *(f"{name} double" for name in _COUNT_COLUMNS)]),
    )
    term_counts = term_counts.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )
    precision = F.col("toxic_mentions") / F.col("mentions")
    observation = Observation()
    term_counts = term_counts.observe(
        observation, F.expr("sum(toxic_mentions) / sum(mentions) AS base")
    )
    is_frequent = F.col("sampled_toxic_texts") >= _MIN_TOXIC_TEXTS
    terms = checkpoint(term_counts.filter(is_frequent & (precision >= min_precision)))

    base_rate = min(max(observation.get["base"] or 0, 1e-9), 1 - 1e-9)
    llr_per_mention = F.log(precision / base_rate) + (1 / precision - 1) * F.log(
        (1 + 1e-9 - precision) / (1 - base_rate)
    )
    terms = terms.filter(precision > base_rate).withColumn(
        "evidence", F.col("sampled_toxic_mentions") * llr_per_mention
    )
    ranked = terms.filter(F.col("evidence") >= _MIN_EVIDENCE).orderBy(
        F.round("evidence", 6).desc(), "term"
    )
    return [row.term for row in ranked.limit(max_terms).collect()]


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in (
        batch[rows] for batch in batches for rows in slice_by_bytes(batch["text"])
    ):
        terms = Terms(chunk["text"])
        vocabulary = terms.distinct()
        text_idx, term_idx, counts = terms.counts(vocabulary)
        targets, sample_weights = (
            np.asarray(chunk[name])[text_idx] for name in ("target", "importance")
        )
        mentions = np.minimum(counts, _MENTIONS_PER_TEXT)
        weighted_counts = (
            mentions * sample_weights,
            mentions * sample_weights * targets,
            mentions * targets,
            targets,
        )
        sums = (
            np.bincount(term_idx, weights, len(vocabulary)).astype(float)
            for weights in weighted_counts
        )
        yield pa.record_batch([vocabulary, *sums], ["term", *_COUNT_COLUMNS])


def _build_feature_matrix(texts: pa.Array, vocabulary: Sequence[str]) -> SparseMatrix:
    """Build one row per text, in input order: log-scaled term frequencies per 100 words, then a 1 for the bias."""
    terms = Terms(texts)
    row_idx = np.arange(len(texts))
    text_idx, term_idx, counts = terms.counts(pa.array(vocabulary, pa.string()))
    log_tf = np.log1p(100 * counts / (terms.lengths[text_idx] + _LENGTH_SMOOTHING))
    row_ends = np.searchsorted(text_idx, row_idx, "right")
    entries = (
        np.insert(text_idx, row_ends, row_idx),
        np.insert(term_idx, row_ends, len(vocabulary)),
        np.insert(log_tf, row_ends, 1),
    )
    return SparseMatrix((len(texts), len(vocabulary) + 1), *entries)


def _featurize_batches(
    batches: Iterable[pa.RecordBatch], vocabulary: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    for chunk in (
        batch[rows] for batch in batches for rows in slice_by_bytes(batch["text"])
    ):
        features = _build_feature_matrix(chunk["text"], vocabulary)
        offsets = np.searchsorted(features.row, np.arange(len(chunk) + 1))
        terms, values = (
            pa.ListArray.from_arrays(offsets, entries)
            for entries in (features.column, features.value)
        )
        yield chunk.drop_columns("text").append_column("terms", terms).append_column(
            "values", values
        )


def _fit_classifier(sample: DataFrame, vocabulary: Sequence[str]) -> np.ndarray:
    """Extract sparse features from the bounded sample on the executors, then fit the weights on the driver."""
    schema = "draw long, target double, importance double, terms array<long>, values array<double>"
    training_df = sample.select("text", text_sample_key(), "target", "importance")
    feature_table = (
        training_df.mapInArrow(
            partial(_featurize_batches, vocabulary=vocabulary), schema
        )
        .toArrow()
        .sort_by("draw")
    )
    terms, values = (
        feature_table[name].combine_chunks() for name in ("terms", "values")
    )
    row_idx = group_indices(np.asarray(terms.value_lengths()))[0]
    entries = (np.asarray(list_array.flatten()) for list_array in (terms, values))
    features = SparseMatrix(
        (len(feature_table), len(vocabulary) + 1), row_idx, *entries
    )
    penalty = np.append(np.full(len(vocabulary), _TERM_PENALTY), _BIAS_PENALTY)
    return fit_logistic(
        features,
        feature_table["target"].to_numpy(),
        feature_table["importance"].to_numpy(),
        penalty,
    )
