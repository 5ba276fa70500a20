"""Maintain token totals by source, language and tokenizer version incrementally as the corpus changes."""

from __future__ import annotations

import base64
import hashlib
import json
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.llm.batches import (
    SPACE,
    bytes_to_texts,
    to_padded_bytes,
    slice_by_bytes,
)
from matchframe.operators.shape import first_per_group, union_all
from matchframe.runtime import literal_rows, store
from matchframe.sources.files import list_names, read_marker, write_marker

# Pre-tokenization pattern that byte-level BPE uses to split text before merging.
_PRETOKENIZE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s++$|\s+(?!\S)|\s+"""
# The pattern above overflows the regex engine's stack on a very long whitespace run, unless the run ends the text.
_LONG_WHITESPACE_PATTERN = re.compile(r"[^\S\x1c-\x1f]{100,}")
_SAFE_LENGTH = 100_000
_BYTES_PER_CHUNK = 12 * 1024 * 1024
_GROUP_COLUMNS = ("source", "lang", "tokenizer")
_TOTALS_SCHEMA = (
    "source string, lang string, tokenizer string, documents long, tokens long"
)
_ENTRIES_SCHEMA = f"doc_id long, {_TOTALS_SCHEMA}"


@dataclass(frozen=True)
class Tokenizer:
    """A pretrained tokenizer: ``.tiktoken`` ranks, a ``.json`` tokenizer or a SentencePiece ``.model``.

    The file content is serialized with the tasks, so executors do not need a local copy.
    """

    file_name: str
    content: bytes = field(repr=False)

    @classmethod
    def from_file(cls, path: str | Path) -> Tokenizer:
        return cls(Path(path).name, Path(path).read_bytes())

    @property
    def version(self) -> str:
        """The file name and content digest, which keep counts from different vocabulary revisions separate."""
        return f"{self.file_name}@{hashlib.sha256(self.content).hexdigest()[:12]}"

    def counter(self) -> Callable[[str], int]:
        """Load a token counter that adds no special tokens and treats any in the input as ordinary text."""
        if self.file_name.endswith(".tiktoken"):
            ranks = {
                base64.b64decode(line[0]): int(line[1])
                for line in map(bytes.split, self.content.splitlines())
            }
            encoding = tiktoken.Encoding(
                self.file_name,
                pat_str=_PRETOKENIZE_PATTERN,
                mergeable_ranks=ranks,
                special_tokens={},
            )
            return partial(_count_tokens_chunked, encoding.encode_ordinary)
        if self.file_name.endswith(".json"):
            tokenizer = tokenizers.Tokenizer.from_buffer(self.content)
            tokenizer.no_truncation()
            tokenizer.no_padding()
            tokenizer.encode_special_tokens = True
            return lambda text: len(tokenizer.encode(text, add_special_tokens=False))
        if self.file_name.endswith(".model"):
            processor = sentencepiece.SentencePieceProcessor(model_proto=self.content)
            return lambda text: len(processor.encode(text))
        raise ValueError(
            f"{self.file_name} is not a .tiktoken, .json or .model vocabulary"
        )


def _count_tokens_chunked(encode: Callable[[str], list[int]], text: str) -> int:
    """Count tokens, splitting long texts before the last character of each long whitespace run.

    These positions are already pre-tokenization boundaries, so the count is unchanged.
    """
    if len(text) <= _SAFE_LENGTH:
        return len(encode(text))
    splits = [
        match.end() - 1
        for match in _LONG_WHITESPACE_PATTERN.finditer(text)
        if match.end() < len(text)
    ]
    return sum(
        len(encode(text[start:end]))
        for start, end in zip([0, *splits], [*splits, len(text)])
    )


def count_tokens(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add ``n_tokens`` and the ``tokenizer`` version. A null text has zero tokens."""

    def count_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens_in = tokenizer.counter()
        count_chunk = (
            _count_tokens_by_word
            if tokenizer.file_name.endswith(".tiktoken")
            else _count_tokens_by_text
        )
        for texts in batches:
            yield from (
                pa.array(count_chunk(texts[rows], tokens_in))
                for rows in slice_by_bytes(texts, _BYTES_PER_CHUNK)
            )

    return docs.withColumns(
        {
            "tokenizer": F.lit(tokenizer.version),
            "n_tokens": F.arrow_udf(count_batches, "long")("text"),
        }
    )


def _count_tokens_by_text(
    texts: pa.Array, tokens_in: Callable[[str], int]
) -> np.ndarray:
    return np.fromiter(map(tokens_in, np.asarray(texts.fill_null(""))), np.int64)


def _count_tokens_by_word(
    texts: pa.Array, tokens_in: Callable[[str], int]
) -> np.ndarray:
    """Count tokens by splitting at guaranteed pre-tokenization boundaries and tokenizing each distinct part once.

    Splits occur at a space after a visible ASCII character, and at a byte below ``A`` (digits, whitespace and common
    punctuation) after a lowercase ASCII letter.
    """
    data, bounds = to_padded_bytes(texts)
    prev_bytes = data[:-1]
    next_bytes = data[1:]
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = (
        (prev_bytes > SPACE) & (prev_bytes <= ord("~")) & (next_bytes == SPACE)
    )
    is_split[1:-1] |= (
        (prev_bytes >= ord("a")) & (prev_bytes <= ord("z")) & (next_bytes < ord("A"))
    )
    is_split[bounds] = True
    splits = np.flatnonzero(is_split)
    words = bytes_to_texts(data, splits).dictionary_encode()
    cumulative_tokens = np.append(
        0,
        np.cumsum(
            _count_tokens_by_text(words.dictionary, tokens_in)[
                np.asarray(words.indices)
            ]
        ),
    )
    return np.diff(cumulative_tokens[np.searchsorted(splits, bounds)])


@dataclass(frozen=True)
class TokenLedger:
    """A single-writer ledger of signed deltas and running totals, updated one batch at a time.

    A commit writes its entries and the updated totals to a new directory, then writes a commit marker pointing to it.
    A run that fails before writing the marker has no effect, and a committed batch is never reapplied.
    """

    spark: SparkSession
    path: str

    def batches(self) -> list[str]:
        """Return the names of the committed batches, oldest first."""
        return [commit["batch"] for commit in self._commits()]

    def totals(self) -> DataFrame:
        """Return ``documents`` and ``tokens`` for each non-empty (``source``, ``lang``, ``tokenizer``) group."""
        return self._read(self._commits()[-1:], "totals", _TOTALS_SCHEMA)

    def entries(self) -> DataFrame:
        """Return every committed delta with its ``doc_id``. The entries sum to the totals."""
        return self._read(self._commits(), "entries", _ENTRIES_SCHEMA)

    def commit(
        self,
        batch: str,
        counts: DataFrame | None = None,
        deletes: DataFrame | None = None,
    ) -> bool:
        """Apply a batch idempotently. Return True if applied, or False if its name was already committed.

        ``counts`` has the columns from :func:`count_tokens` plus ``doc_id``, ``source`` and ``lang``. Its rows are
        upserted by document and tokenizer version. ``deletes`` lists the ``doc_id`` values to delete across all
        versions. Deletes are applied first, and unknown IDs are ignored.

        A null source or language forms its own group, and all null IDs are treated as one document. Rows are
        deduplicated by document and version, keeping the one with the most tokens.
        """
        commits = self._commits()
        if any(commit["batch"] == batch for commit in commits):
            return False
        changes = store(
            self._changes(counts, deletes), low="min(doc_id)", high="max(doc_id)"
        )
        upserts = changes.frame.filter("documents > 0")

        doc_id = F.col("doc_id")
        history = self._read(commits, "entries", _ENTRIES_SCHEMA)
        history = history.filter(
            doc_id.isNull()
            | doc_id.between(changes.metrics["low"], changes.metrics["high"])
        )
        changed_keys = changes.frame.selectExpr(
            "doc_id AS touched", "tokenizer AS version", "documents = 0 AS deleted"
        )
        join_condition = F.expr(
            "doc_id <=> touched AND (deleted OR tokenizer <=> version)"
        )
        stale_entries = history.join(changed_keys, join_condition, "left_semi")
        reversals = stale_entries.withColumns(
            {name: -F.col(name) for name in ("documents", "tokens")}
        )

        pending_commit = {"batch": batch, "folder": uuid.uuid4().hex}
        entries = _aggregate_net_totals(
            upserts.unionByName(reversals), ["doc_id", *_GROUP_COLUMNS]
        ).sortWithinPartitions("doc_id")
        entries.write.parquet(self._folder(pending_commit, "entries"))
        deltas = self._read([pending_commit], "entries", _ENTRIES_SCHEMA).drop("doc_id")
        totals = _aggregate_net_totals(
            self._read(commits[-1:], "totals", _TOTALS_SCHEMA).unionByName(deltas),
            _GROUP_COLUMNS,
        )
        totals.write.parquet(self._folder(pending_commit, "totals"))
        write_marker(
            self.spark,
            f"{self.path}/_commits",
            f"{len(commits):010}",
            json.dumps([*commits, pending_commit]),
        )
        return True

    def _changes(
        self, counts: DataFrame | None, deletes: DataFrame | None
    ) -> DataFrame:
        """Return a batch's upserts and deletes. A delete is a tombstone row with ``documents = 0``."""
        dfs = [literal_rows(self.spark, [], _ENTRIES_SCHEMA)]
        if counts is not None:
            upserts = counts.selectExpr(
                "doc_id",
                *_GROUP_COLUMNS,
                "1L AS documents",
                "coalesce(n_tokens, 0L) AS tokens",
            )
            dfs.append(
                first_per_group(
                    upserts,
                    ["doc_id", "tokenizer"],
                    [-F.col("tokens"), "source", "lang"],
                )
            )
        if deletes is not None:
            null_columns = (f"string(NULL) AS {name}" for name in _GROUP_COLUMNS)
            dfs.append(
                deletes.selectExpr(
                    "doc_id", *null_columns, "0L AS documents", "0L AS tokens"
                ).distinct()
            )
        return union_all(dfs)

    def _commits(self) -> list[dict]:
        """Read the commit history. The latest marker lists all commits, so one small read is enough."""
        markers = list_names(self.spark, f"{self.path}/_commits")
        return (
            json.loads(read_marker(self.spark, f"{self.path}/_commits", markers[-1]))
            if markers
            else []
        )

    def _folder(self, commit: dict, table_name: str) -> str:
        return f"{self.path}/{commit['folder']}/{table_name}"

    def _read(self, commits: Sequence[dict], table_name: str, schema: str) -> DataFrame:
        if not commits:
            return literal_rows(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(
            *(self._folder(commit, table_name) for commit in commits)
        )


def _aggregate_net_totals(deltas: DataFrame, group: Sequence[str]) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("documents", "tokens"))
    return deltas.groupBy(*group).agg(*sums).filter("documents != 0 OR tokens != 0")
