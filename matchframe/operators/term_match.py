"""Match rows against search terms.

A short term list is serialised in the UDF closure, so rows are scored without a shuffle. A list that exceeds the
size limit at runtime uses the tiled best-match join instead.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from matchframe.functions.batch_scores import score_matrix
from matchframe.functions.bit_parallel import EncodedTexts
from matchframe.functions.names import as_text, column
from matchframe.functions.scorers import (
    RATIO,
    resolve_scorer,
    score_texts,
    scoring_text,
)
from matchframe.operators.best_match import attach_results, best_targets
from matchframe.operators.shape import require_columns
from matchframe.runtime import literal_rows

# Maximum number of terms, across all lists, to serialise in the UDF closure.
_SHORT_LIST = 256


def top_terms(
    frame: DataFrame,
    on: str,
    terms: Sequence[str | None] | DataFrame,
    scorer: str | Column | None = RATIO,
    *,
    k: int = 5,
    scope: Sequence[str] = (),
    keep_underscore: bool = False,
) -> DataFrame:
    """Add each row's best score against the search terms (``maxScore``) and its top ``k`` terms (``matchCols``).

    ``matchCols`` is a JSON string such as ``[["CUST_ID", 90], ["ORDER_ID", 35]]``, with ties broken by term order.
    Null terms are skipped, and both columns are null if there are no terms. For a separate list per ``scope``, pass
    ``terms`` as a DataFrame of the scope columns, ``position`` and ``term``; ``scorer`` may then be a scope column.
    """
    require_columns(frame, [on], "searched table")
    if not isinstance(terms, DataFrame):
        terms = literal_rows(
            frame.sparkSession, enumerate(terms), "position int, term string"
        )
    terms = terms.dropna(subset=[*scope, "term"])
    scorer = scorer if isinstance(scorer, Column) else resolve_scorer(scorer)

    list_name = F.to_json(F.struct(*scope)) if scope else F.lit("")
    prepared = terms.select(
        list_name,
        "position",
        "term",
        scoring_text("term", scorer, keep_underscore),
        F.lit(scorer),
    )
    collected_terms = prepared.toDF(
        "list_name", "position", "term", "text", "scorer"
    ).take(_SHORT_LIST + 1)
    if len(collected_terms) <= _SHORT_LIST:
        ranked = _rank_terms(
            scoring_text(on, scorer, keep_underscore), list_name, collected_terms, k
        )
        rows = frame.withColumn("_ranked", ranked).drop("maxScore", "matchCols")
        return rows.select("*", "_ranked.*").drop("_ranked")

    to_json_udf = F.udf(lambda term: json.dumps(term), StringType(), useArrow=True)
    targets = terms.select(*scope, "position", "term", to_json_udf("term")).toDF(
        *scope, "precedence", "target", "quoted"
    )
    keys = frame.select(*scope, as_text(on).alias("key")).distinct()
    top_matches = best_targets(
        keys, targets, scorer, k=k, scope=scope, keep_underscore=keep_underscore
    )
    entry = F.format_string("[%s, %d]", "quoted", "score").alias("text")
    entries = F.sort_array(F.collect_list(F.struct("place", entry)))
    ranked = top_matches.groupBy(*scope, "key").agg(
        F.max("score").alias("score"), entries["text"].alias("entries")
    )
    matches_json = F.concat(F.lit("["), F.array_join("entries", ", "), F.lit("]"))
    return attach_results(
        frame, on, ranked, scope, maxScore=F.col("score"), matchCols=matches_json
    )


def _rank_terms(text: Column, list_name: Column, terms: list[Row], k: int) -> Column:
    """Return a struct of ``maxScore`` and ``matchCols``. Each distinct text is scored once per batch and term list."""
    terms_by_list = defaultdict(list)
    for term in sorted(terms):
        terms_by_list[term.list_name].append(
            (term.text, f"[{json.dumps(term.term)}, ", term.scorer)
        )

    def rank_batch(texts: pa.Array, list_names: pa.Array) -> pa.Array:
        max_scores = pa.nulls(len(texts), pa.int32())
        matches_json = pa.nulls(len(texts), pa.string())
        for name in terms_by_list.keys() & set(
            pc.unique(list_names.filter(texts.is_valid())).to_pylist()
        ):
            term_texts, json_prefixes, (scorer, *_) = zip(*terms_by_list[name])
            scoped_texts = pc.dictionary_encode(
                pc.if_else(pc.equal(list_names, name), texts, None)
            )
            encoded = EncodedTexts.of(
                pa.concat_arrays(
                    [scoped_texts.dictionary, pa.array(term_texts, texts.type)]
                )
            )
            scores = score_matrix(
                encoded,
                *np.split(np.arange(len(encoded)), [len(scoped_texts.dictionary)]),
                scorer,
            ).astype(np.int32)
            top_k = np.argsort(-scores, kind="stable")[:, :k]
            entries = [
                pc.binary_join_element_wise(
                    pa.array(json_prefixes).take(term_idx),
                    pa.array(score).cast(pa.string()),
                    "]",
                    "",
                )
                for term_idx, score in zip(
                    top_k.T, np.take_along_axis(scores, top_k, 1).T
                )
            ]
            json_arrays = pc.binary_join_element_wise(
                "[", pc.binary_join_element_wise(*entries, ", "), "]", ""
            )
            max_scores = pc.coalesce(
                max_scores, pa.array(scores.max(1)).take(scoped_texts.indices)
            )
            matches_json = pc.coalesce(
                matches_json, json_arrays.take(scoped_texts.indices)
            )
        return pa.StructArray.from_arrays(
            [max_scores, matches_json], ["maxScore", "matchCols"]
        )

    return F.arrow_udf(rank_batch, "maxScore int, matchCols string")(text, list_name)


def term_hits(
    frame: DataFrame, on: str, terms: Sequence[str], scorer: str | None, threshold: int
) -> DataFrame:
    """Return one row per input row and ``term`` whose ``score`` is at least ``threshold``.

    Intended for a few terms against high-cardinality text. It needs no shuffle, so it also works on streaming DataFrames.
    """
    scorer = resolve_scorer(scorer)
    distinct_terms = F.lit(
        [term for term in dict.fromkeys(terms) if term is not None]
    ).cast("array<string>")
    texts = frame.filter(column(on).isNotNull()).withColumn(
        "_text", scoring_text(on, scorer)
    )
    score = score_texts(F.col("_text"), scoring_text("term", scorer), scorer, threshold)
    scored = texts.withColumn("term", F.explode(distinct_terms)).withColumn(
        "score", score
    )
    return scored.dropna(subset="score").drop("_text")
