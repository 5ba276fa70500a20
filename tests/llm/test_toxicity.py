"""Tests for toxicity scoring. All abusive texts are synthetic."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from matchframe.llm import reports
from matchframe.llm.label_model import (
    UNKNOWN,
    SparseMatrix,
    fit_label_model,
    fit_logistic,
    sigmoid,
)
from matchframe.llm.toxicity import score_toxicity, train_toxicity_model
from matchframe.llm.voters import LEXICONS, PATTERNS, Voters
from matchframe.runtime import literal_rows
from tests.llm.support import (
    assert_columns_preserved,
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import read_table_rows


def test_label_model_learns_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(1)
    true_labels = rng.random(40_000) < 0.2
    vote_probs = np.array([[0.02, 0.05, 0.01, 0.3, 0.1], [0.8, 0.6, 0.5, 0.3, 0.7]])
    votes = rng.random((len(true_labels), 5)) < vote_probs[true_labels.astype(int)]
    votes = np.column_stack(
        [
            votes,
            *(votes[:, 4] ^ (rng.random(len(true_labels)) < 0.02) for _ in range(2)),
        ]
    )
    distinct_votes, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(distinct_votes, np.full(len(counts), UNKNOWN), counts)

    assert model.prior == pytest.approx(0.2, abs=0.02)
    assert {frozenset((4, 5)), frozenset((4, 6))} <= set(
        map(frozenset, enumerate(model.parents))
    )
    posterior = model.posterior(votes)
    assert posterior @ votes[:, :5] / posterior.sum() == pytest.approx(
        vote_probs[1], abs=0.05
    )
    correlated_posterior, independent_posterior = model.posterior(
        np.array([[0, 0, 0, 0, 1, 1, 1], [1, 1, 0, 0, 0, 0, 0]], bool)
    )
    assert correlated_posterior < 0.2 and independent_posterior > 0.8


def test_classifier_fits_soft_targets():
    features = SparseMatrix(
        (2, 2), np.array([0, 1, 1]), np.array([1, 0, 1]), np.ones(3)
    )
    weights = fit_logistic(
        features, np.array([0.1, 0.7]), np.array([1000.0, 1000.0]), np.full(2, 1e-3)
    )
    assert sigmoid(features.times(weights)) == pytest.approx([0.1, 0.7], abs=1e-3)


def test_voters_match_words_stems_and_patterns():
    voters = Voters(LEXICONS, PATTERNS)
    texts = [
        None,
        "",
        "a trashy oxymoron",
        "«IDIOTS», shut up!",
        "You are a loser",
        "sh*t",
    ]
    matched_voters = [
        np.compress(row, voters.names).tolist()
        for row in voters.unpack(voters.vote(pa.array(texts)))
    ]
    assert matched_voters == [
        [],
        [],
        [],
        ["stupidity", "dismissal"],
        ["contempt", "name_calling"],
        ["masked_swearing"],
    ]


def make_toxic_text(seed, insults, lang="en"):
    return (
        f"{prose(seed, lang=lang)} {' '.join(random.Random(seed).sample(insults, 3))}"
    )


def test_classifier_learns_out_of_lexicon_insult(spark):
    rows = [(n, prose(n)) for n in range(400)] + make_edge_case_rows()
    rows += [
        (n, make_toxic_text(n, ["idiot", "loser", "scum", "bastard", "grobnik"]))
        for n in range(400, 480)
    ]
    model = train_toxicity_model(with_conflicting_columns(documents(spark, rows)))
    unseen_docs = documents(
        spark,
        [(-1, f"{prose('new')} Grobnik!"), (-2, prose("new")), *make_edge_case_rows()],
    )
    predictions = score_toxicity(
        with_conflicting_columns(unseen_docs, "score"), model
    ).collect()
    assert_columns_preserved(predictions)
    assert len(predictions) == len(make_edge_case_rows()) + 2 and all(
        0 < row.score < 0.05 for row in predictions[1:]
    )
    assert predictions[0].score > 10 * predictions[1].score


def test_manual_labels_extend_model_to_another_language(spark):
    insults = [f"мерзав{suffix}" for suffix in ("ец", "ка", "цы", "чик")] + [
        "гадина",
        "тупица",
    ]
    rows = [
        (n, make_toxic_text(n, insults, "ru") if n % 5 == 0 else prose(n, lang="ru"))
        for n in range(500)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(150)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (9999, 1),
    ]
    docs = documents(spark, rows)
    labels = literal_rows(spark, labels, "doc_id long, toxic int")
    predictions = score_toxicity(
        docs, train_toxicity_model(docs, labels, sample_texts=200)
    ).collect()
    assert all((row.score >= 0.3) == (row.doc_id % 5 == 0) for row in predictions)


def test_empty_input(spark):
    model = train_toxicity_model(
        documents(spark, []), literal_rows(spark, [], "doc_id long, toxic int")
    )
    assert score_toxicity(documents(spark, []), model).collect() == []
    assert (
        score_toxicity(documents(spark, [(1, "anything")]), model).first().score == 0.5
    )


def test_held_out_accuracy(spark, sample_root):
    data_dir = str(sample_root / "sf0.1")
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(data_dir, "labels")
    }
    predictions = reports.toxicity_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in predictions
    )
    label_pairs = [
        (true_labels[row.doc_id], row.predicted)
        for row in predictions
        if row.held_out and row.doc_id in true_labels
    ]
    assert label_pairs.count((1, 1)) >= 0.9 * (
        len(label_pairs) - label_pairs.count((0, 0))
    )
