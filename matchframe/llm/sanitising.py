"""Mask PII and the terms that could re-identify it (Sánchez and Batet, "C-sanitized", 2016).

Masking an address is ineffective if a nearby surname occurs only with that address. The disclosure risk of a term
``t`` for an entity ``c`` is their pointwise mutual information (PMI) divided by the entity's information content::

    log(p(c, t) / (p(c) p(t))) / -log p(c)

The risk is 1 if the term never occurs without the entity. All probabilities are relative document frequencies in the
corpus. This module uses only native Spark operations.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchframe.llm.corpus import enrich, row_key
from matchframe.llm.expressions import all_matches, explode_once, let
from matchframe.llm.personal_data import (
    SPANS_SCHEMA,
    entity_spans,
    match_spans,
    apply_edits,
    with_text_slicer,
)
from matchframe.operators.balance import balanced_join, measured_join
from matchframe.runtime import store, checkpoint_to_parquet

_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# A term is generalised to a prefix of this length followed by this marker.
_STEM_LENGTH, _STEM_MARK = 3, "*"
_REDACTION_PLACEHOLDER = "[REMOVED]"


def sanitise(docs: DataFrame, *, max_disclosure: float = 0.9) -> DataFrame:
    """Add the sensitive ``spans`` and a ``sanitised_text`` column with those spans masked.

    Spans from :func:`~matchframe.llm.personal_data.entity_spans` are listed first and replaced with placeholders such
    as ``[EMAIL]``. Spans of kind ``term`` follow. A term co-occurs with an entity if it appears anywhere in the same
    document, ignoring case. If its disclosure risk exceeds ``max_disclosure``, even based on a single text, all its
    occurrences in those texts are generalised (``Oka*``), or replaced with ``[REMOVED]`` if the generalised form also
    exceeds the threshold. Frequencies cannot distinguish names from equally rare words, so both are masked.

    Documents without PII are unchanged. A null text has no spans and stays null. Every row counts as a document,
    including exact copies and duplicate rows.
    """
    detected = docs.select(
        row_key().alias("row"),
        "text",
        explode_once(F.array(entity_spans(F.col("text"))), "entities"),
    )
    dedup_aggs = [
        F.count("*").alias("copies"),
        *(F.first(name).alias(name) for name in ("text", "entities")),
    ]
    pii_docs = checkpoint_to_parquet(
        detected.filter(F.size("entities") > 0).groupBy("row").agg(*dedup_aggs),
        "exposed",
    )
    disclosing_forms = store(_find_disclosing_forms(docs, pii_docs, max_disclosure))
    findings = pii_docs.select("row", "entities").join(
        _term_edits(pii_docs, disclosing_forms.frame), "row", "left"
    )

    def build_output_columns(finding: Column) -> dict[str, Column]:
        entities = F.coalesce(finding["entities"], F.array().cast(SPANS_SCHEMA))
        terms = F.coalesce(finding["terms"], F.array())
        term_spans = F.transform(
            terms, lambda term: F.struct(F.lit("term"), term["start"], term["end"])
        ).cast(SPANS_SCHEMA)
        masks = _edits(
            entities,
            lambda span: F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]")),
        )
        sanitised = apply_edits(F.col("text"), F.concat(masks, terms))
        return {"spans": F.concat(entities, term_spans), "sanitised_text": sanitised}

    return enrich(docs, row_key(), findings, build_output_columns)


def _edits(spans: Column, replacement: Callable[[Column], Column]) -> Column:
    return F.transform(
        spans,
        lambda span: span.withField("replacement", replacement(span)).dropFields(
            "kind"
        ),
    )


def _generalize_term(term: Column) -> Column:
    """Generalise a term to its prefix. Short terms are unchanged, so they are redacted if they exceed the threshold."""
    stem = F.concat(F.substring(term, 1, _STEM_LENGTH), F.lit(_STEM_MARK))
    return F.when(F.length(term) > _STEM_LENGTH, stem).otherwise(term)


def _forms(text: Column) -> Column:
    """Return the distinct lowercase terms in a text and their generalisations."""
    terms = F.array_distinct(all_matches(F.lower(text), _TERM_PATTERN))
    return let(
        terms,
        lambda unique_terms: F.array_union(
            unique_terms, F.transform(unique_terms, _generalize_term)
        ),
    )


def _entity_hashes() -> Column:
    """Hash each distinct entity in a text, ignoring case and the separators in card and phone numbers."""

    def hash_entity(slicer: Callable[[Column, Column], Column], span: Column) -> Column:
        value = F.lower(slicer(span["start"], span["end"]))
        value = F.when(
            span["kind"].isin("card", "phone"), F.regexp_replace(value, "[^0-9]", "")
        ).otherwise(value)
        return F.xxhash64(span["kind"], value)

    hashes = with_text_slicer(
        F.col("text"),
        lambda slicer: F.transform("entities", lambda span: hash_entity(slicer, span)),
    )
    return F.array_distinct(hashes)


def _entity_mentions(pii_docs: DataFrame) -> DataFrame:
    """Return each (``row``, ``entity``) pair with the entity's document frequency, ``with_entity``.

    Entities that occur in exactly the same rows are disclosed by the same terms, so they are merged. This avoids a
    cross product of entities and words for documents such as address directories.
    """
    mentions = store(
        pii_docs.select("row", "copies", explode_once(_entity_hashes(), "value"))
    ).frame
    counts = mentions.groupBy("value").agg(
        F.bit_xor(F.xxhash64("row")).alias("entity"),
        F.sum("copies").alias("with_entity"),
    )
    return (
        balanced_join(mentions, counts, ["value"])
        .select("row", "copies", "entity", "with_entity")
        .distinct()
    )


def _count_rare_forms(
    docs: DataFrame, pii_docs: DataFrame, max_doc_freq: float
) -> DataFrame:
    """Return the (``row``, ``form``) pairs whose document frequency, ``with_form``, is at most ``max_doc_freq``."""
    pii_forms = checkpoint_to_parquet(
        pii_docs.select("row", explode_once(_forms(F.col("text")), "form")), "forms"
    )
    candidate_forms = store(pii_forms.select("form").distinct())
    corpus_forms = docs.select(explode_once(_forms(F.col("text")), "form"))
    if candidate_forms.is_small:
        corpus_forms = corpus_forms.join(
            candidate_forms.for_join(), "form", "left_semi"
        )
    counts = (
        corpus_forms.groupBy("form")
        .agg(F.count("*").alias("with_form"))
        .filter(F.col("with_form") <= max_doc_freq)
    )
    return balanced_join(
        pii_forms, counts.join(candidate_forms.frame, "form", "left_semi"), ["form"]
    )


def _find_disclosing_forms(
    docs: DataFrame, pii_docs: DataFrame, max_disclosure: float
) -> DataFrame:
    """Return the (``row``, ``form``) pairs where the form exceeds ``max_disclosure`` for an entity in the row.

    A form co-occurs with an entity in at most ``with_entity`` documents. This gives a document frequency ``limit``
    above which it cannot exceed the threshold, so more frequent forms are safely pruned before pairing.
    """
    inverse_freq = docs.count() / F.col("with_entity")
    max_doc_freq = F.col("with_entity") * F.pow(inverse_freq, 1 - max_disclosure)
    mentions = store(
        _entity_mentions(pii_docs).withColumn("limit", max_doc_freq),
        highest="coalesce(max(`limit`), 0)",
    )
    is_rare = F.col("with_form") <= F.col("limit")

    row_limits = mentions.frame.groupBy("row").agg(F.max("limit").alias("limit"))
    forms = measured_join(
        _count_rare_forms(docs, pii_docs, mentions.metrics["highest"]),
        row_limits,
        ["row"],
    )
    candidates = checkpoint_to_parquet(
        forms.filter(is_rare).drop("limit"), "candidates"
    )
    cooccurrences = checkpoint_to_parquet(
        balanced_join(candidates, mentions, ["row"]).filter(is_rare), "meetings"
    )

    pairs = cooccurrences.groupBy("entity", "form", "with_entity", "with_form").agg(
        F.sum("copies").alias("with_both")
    )
    information_content = F.log(inverse_freq)
    pmi = information_content + F.log(F.col("with_both") / F.col("with_form"))
    disclosing_pairs = pairs.filter(
        F.try_divide(pmi, information_content) > max_disclosure
    ).select("entity", "form")
    return (
        balanced_join(cooccurrences, disclosing_pairs, ["entity", "form"], "left_semi")
        .select("row", "form")
        .distinct()
    )


def _term_edits(pii_docs: DataFrame, disclosing_forms: DataFrame) -> DataFrame:
    """Build the ``terms`` edits for each affected ``row``, covering disclosing terms outside the entity spans."""
    masks = _edits(
        F.col("entities"),
        lambda span: F.repeat(F.lit(" "), span["end"] - span["start"]),
    )
    masked_text = apply_edits(F.col("text"), masks)
    affected_docs = measured_join(
        pii_docs, disclosing_forms.select("row").distinct(), ["row"], "left_semi"
    )
    terms = affected_docs.select(
        "row", F.inline(let(masked_text, lambda text: match_spans(text, _TERM_PATTERN)))
    )
    terms = measured_join(
        terms.withColumn("form", F.lower("match")),
        disclosing_forms,
        ["row", "form"],
        "left_semi",
    )

    redactions = disclosing_forms.withColumn("removal", F.lit(_REDACTION_PLACEHOLDER))
    terms = terms.withColumn("form", _generalize_term(F.col("form"))).join(
        redactions, ["row", "form"], "left"
    )
    edit = F.struct(
        "start",
        "end",
        F.coalesce("removal", _generalize_term(F.col("match"))).alias("replacement"),
    )
    return terms.groupBy("row").agg(F.sort_array(F.collect_list(edit)).alias("terms"))
