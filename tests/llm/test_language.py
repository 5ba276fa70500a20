import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matchframe.llm import reports
from matchframe.llm.language import (
    LanguageModel,
    identify_language,
    keep_languages,
    train_language_model,
)
from matchframe.llm.ppm import ContextTree, extract_ngrams
from tests.llm import brute_force
from tests.llm.support import (
    SYLLABLES,
    assert_columns_preserved,
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows, read_table_rows

TEXTS = st.lists(st.text("abAé .1\n", max_size=25), min_size=1, max_size=4)


def build_context_tree(texts, order):
    return ContextTree(
        *np.unique(extract_ngrams(pa.array(texts), order)[0], return_counts=True), order
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [(n, prose(n, lang=lang), lang) for n in range(30) for lang in SYLLABLES]
    return train_language_model(
        documents(spark, [*rows, (1, None, "xx"), (2, "42", "yy"), (3, "unlabelled")])
    )


@given(TEXTS, TEXTS, st.integers(1, 6))
@settings(deadline=None)
def test_code_lengths_match_brute_force_ppm(training_texts, texts, order):
    bits, _ = LanguageModel(
        order, {"x": build_context_tree(training_texts, order)}
    ).code_lengths(pa.array(texts))
    assert bits[:, 0] == pytest.approx(
        [brute_force.ppm_bits(training_texts, text, order) for text in texts]
    )


def test_byte_probabilities_sum_to_one_in_every_context():
    tree = build_context_tree([prose(1)], 3)
    for ngram in extract_ngrams(pa.array([prose(2, 10) + " unseen"]), 3)[0]:
        assert np.exp2(
            -tree.code_lengths(ngram >> 8 << 8 | np.arange(256))
        ).sum() == pytest.approx(1)


def test_tie_resolves_to_first_language():
    tree = build_context_tree(["abc"], 2)
    (prediction,) = (
        LanguageModel(2, {"aa": tree, "bb": tree})
        .predict(pa.array(["abc"]))
        .to_pylist()
    )
    assert (prediction["lang_pred"], prediction["score"]) == ("aa", 0.5)


def test_edge_case_rows_and_conflicting_columns(spark, model):
    assert list(model.trees) == ["de", "en", "ru"]
    rows = make_edge_case_rows() + [(1, prose("new", 8, "ru").upper(), "de")]
    predictions = identify_language(
        with_conflicting_columns(documents(spark, rows), "score"), model
    ).collect()
    assert_columns_preserved(predictions)
    assert [row.doc_id for row in predictions] == [row[0] for row in rows]
    assert {
        (row.lang_pred, row.score, row.bits_per_byte) for row in predictions[:4]
    } == {("und", 0, None)}
    assert all(
        row.lang_pred in model.trees and 0 < row.score <= 1 for row in predictions[4:]
    )
    assert [row.lang_pred for row in predictions[-5:]] == ["en"] * 4 + ["ru"]


def test_prediction_uses_full_text(spark, model):
    bilingual_docs = documents(spark, [(1, f"{prose(1, 2000)} {prose(1, 9000, 'de')}")])
    assert identify_language(bilingual_docs, model).first().lang_pred == "de"


def test_filter_drops_unselected_and_unknown_languages(spark, model):
    docs = documents(
        spark,
        [
            (1, prose("a")),
            (2, prose("b", lang="de")),
            (3, "顧客の区分と名前"),
            (4, None),
            (5, "?"),
        ],
    )
    assert_rows(keep_languages(docs, model).select("doc_id"), [(1,), (2,)])
    assert_rows(
        keep_languages(docs, model, ["de"]), [(2, prose("b", lang="de"), None, None)]
    )


def test_training_respects_sample_and_ngram_limits(spark):
    docs = documents(
        spark, [(n, f"{'abcdefghij'[n]} " * 3, "en") for n in range(10)] * 2
    )
    sampled_bits = train_language_model(docs, order=1, sample_texts=3).code_lengths(
        pa.array("abcdefghij")
    )[0]
    assert (sampled_bits < 8).sum() == 3
    pruned_bits = train_language_model(docs, order=1, max_grams=3).code_lengths(
        pa.array("abcdefghij")
    )[0]
    assert (pruned_bits < 8).sum() == 2


def test_model_trained_on_empty_input_predicts_undetermined(spark):
    empty_model = train_language_model(documents(spark, []))
    assert identify_language(documents(spark, []), empty_model).count() == 0
    assert (
        identify_language(documents(spark, [(1, "text")]), empty_model)
        .first()
        .lang_pred
        == "und"
    )
    assert keep_languages(documents(spark, [(1, "text")]), empty_model).count() == 0


def test_held_out_accuracy(spark, sample_dir):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(sample_dir, "documents")
    }
    predictions = reports.language_predictions(spark, sample_dir).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        n: zlib.crc32(b"%d" % n) % 5 == 0 for n in true_labels
    }
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        >= 0.99
    )
