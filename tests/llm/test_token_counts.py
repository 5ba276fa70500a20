import os
import random
from collections import Counter
from pathlib import Path

import pytest
import sentencepiece

from matchframe.llm import token_counts
from matchframe.llm.token_counts import TokenLedger, Tokenizer, count_tokens
from matchframe.runtime import literal_rows
from tests.llm.support import (
    assert_columns_preserved,
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows


def vocabulary(filename):
    return Tokenizer.from_file(Path(os.environ["TOKENIZER_DIR"], filename))


def counts(spark, rows):
    return literal_rows(
        spark,
        rows,
        "doc_id long, tokenizer string, source string, lang string, n_tokens long",
    )


def test_tiktoken_and_json_tokenizers_match_on_edge_case_rows(spark):
    rows, tokenizer = [
        (1, "hello world"),
        (2, "<|endoftext|>"),
        *make_edge_case_rows(),
    ], vocabulary("byte_bpe_50k.tiktoken")
    fragments = [" ", " ", "\n", "\xa0", "the", "é", "'s", "7", "!"]
    rows += [
        (n, "".join(random.Random(n).choices(fragments, k=30))) for n in range(300)
    ]
    actual = count_tokens(
        with_conflicting_columns(documents(spark, rows), "n_tokens"), tokenizer
    ).collect()
    assert_columns_preserved(actual)
    json_token_counter = vocabulary("byte_bpe_50k.json").counter()
    assert [row.n_tokens for row in actual] == [
        json_token_counter(row[1] or "") for row in rows
    ]
    assert [row.n_tokens for row in actual[:4]] == [2, 7, 0, 0] and {
        row.tokenizer for row in actual
    } == {tokenizer.version}
    assert count_tokens(documents(spark, []), tokenizer).collect() == []


def test_token_count_is_exact_for_long_whitespace_runs():
    text = "a" + " " * 1_100_000 + "b" + "\n" * 501 + "c" + "\n" * 500
    assert vocabulary("byte_bpe_50k.tiktoken").counter()(text) == vocabulary(
        "byte_bpe_50k.json"
    ).counter()(text)


def test_tokenizers_are_identified_by_format_and_content():
    tokenizer = vocabulary("piece_bpe_32k.model")
    expected = len(
        sentencepiece.SentencePieceProcessor(model_proto=tokenizer.content).encode(
            "Grüße, world"
        )
    )
    assert tokenizer.counter()("Grüße, world") == expected
    assert Tokenizer("a.json", b"1").version != Tokenizer("a.json", b"2").version
    with pytest.raises(ValueError, match="words.txt is not"):
        Tokenizer("words.txt", b"").counter()


def test_totals_reflect_upserts_and_deletes(spark, tmp_path):
    rng, ledger, state = random.Random(1), TokenLedger(spark, str(tmp_path)), {}
    ids = [None, *range(-2, 12)]
    for batch in range(3):
        deleted_ids = rng.sample(ids, 4)
        keys = rng.sample(
            [(doc_id, version) for doc_id in ids for version in ("v1", "v2")], 14
        )
        upserts = {
            key: (rng.choice(["a", None]), rng.choice(["en", None]), rng.randrange(3))
            for key in keys
        }
        state = {
            key: value for key, value in state.items() if key[0] not in deleted_ids
        } | upserts
        rows = [(*key, *value) for key, value in upserts.items()]
        assert ledger.commit(
            f"batch/{batch}",
            counts(spark, rows + rows[:3]),
            documents(spark, zip(deleted_ids * 2)),
        )

        doc_totals, token_totals = Counter(), Counter()
        for (_, version), (source, lang, n_tokens) in state.items():
            doc_totals[source, lang, version] += 1
            token_totals[source, lang, version] += n_tokens
        assert_rows(
            ledger.totals(),
            [(*group, doc_totals[group], token_totals[group]) for group in doc_totals],
        )
    assert_rows(
        ledger.entries().groupBy().sum("documents", "tokens"),
        [(doc_totals.total(), token_totals.total())],
    )


def test_commit_is_atomic_and_idempotent(spark, tmp_path, monkeypatch):
    ledger = TokenLedger(spark, str(tmp_path))
    assert ledger.commit("empty") and ledger.totals().collect() == []
    ledger.commit(
        "load",
        counts(
            spark,
            [(1, "v", "a", "en", 5), (1, "v", "b", "en", 2), (2, "v", "a", "en", None)],
        ),
    )
    update_df = counts(spark, [(1, "v", "a", "en", 9)])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(token_counts, "write_marker", lambda *args: 1 / 0)
        ledger.commit("revision", update_df)
    assert_rows(ledger.totals(), [("a", "en", "v", 2, 5)])

    reopened = TokenLedger(spark, str(tmp_path))
    assert reopened.commit("revision", update_df) and not reopened.commit(
        "load", deletes=update_df
    )
    assert reopened.batches() == ["empty", "load", "revision"]
    assert_rows(reopened.totals(), [("a", "en", "v", 2, 9)])
    assert_rows(
        reopened.entries().select("doc_id", "documents", "tokens"),
        [(1, 1, 5), (2, 1, 0), (1, 0, 4)],
    )
