"""Mix sources to target weights by entropy balancing (Hainmueller, 2012).

Sampling rates minimise the relative entropy to the original corpus, subject to constraints on word counts. They have
the form ``min(max_repeats, exp(intercept[source] + tilt . traits))``, where the intercepts and the exponential tilt
minimise a convex dual. Each task solves for its sources' intercepts and returns the reduced gradient and Hessian for
the tilt, so a Newton step transfers only a few values per task, regardless of the number of sources.

The solver operates on a bounded-size histogram per source. Texts are scanned twice and never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchframe.llm.batches import WordStarts, slice_by_bytes
from matchframe.llm.corpus import enrich, unique_column_name
from matchframe.operators.balance import balanced_join
from matchframe.operators.numbering import with_row_numbers
from matchframe.runtime import literal_rows, store, task_count

# Number of hash slots per source and length band. Documents in the same slot are rounded up or down together.
_NUM_SLOTS = 1024
# L2 penalty on the tilt. Keeps the dual bounded when a moment constraint is infeasible given the source targets.
_RIDGE = 1e-4
_TOLERANCE = 1e-5
_MAX_EVALUATIONS = 200
_PLAN_SCHEMA = """source string, band int, traits array<double>,
    source_size long, target double, rate double, whole int, raised_slots int"""


@dataclass(frozen=True)
class MomentConstraint:
    """A low-cardinality numeric document feature (``trait``) and its target word-weighted ``mean`` in the mix.

    For example, ``MomentConstraint(F.col("lang") == "en", 0.5)``. Null counts as 0. The default is the corpus mean.
    """

    trait: Column
    mean: float | None = None


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to the sources, sorted by code point with nulls last."""
    sources = with_row_numbers(
        docs.select("source").distinct().orderBy(F.asc_nulls_last("source")), "place"
    )
    weight = F.lit([float(weight) for weight in cycle])[
        ((F.col("place") - 1) % len(cycle)).cast("int")
    ]
    return sources.select("source", weight.alias("weight"))


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | DataFrame,
    *,
    budget: float = 1.0,
    max_repeats: int = 3,
    moments: Sequence[MomentConstraint] = (),
    keep_lengths: bool = False,
    seed: int = 0,
) -> DataFrame:
    """Compute ``copies`` per document so that per-source word counts follow ``weights`` (``source``, ``weight``).

    The total target is ``budget`` times the corpus word count. Each source is capped at ``max_repeats`` times its own
    word count, and the excess is redistributed by weight. ``moments`` are additional constraints; source targets take
    precedence on conflict. ``keep_lengths`` adds a constraint that preserves the mean log-scale document length.

    Adds ``size`` in words, ``source_size``, the source's ``target``, ``rate`` and ``copies``, which is the rate rounded
    down or up deterministically by a hash of ``doc_id`` and ``seed``. A null source is treated as a separate source.
    Sources without a weight and null or blank texts get zero copies. Duplicate rows all count and get equal copies.
    """
    spark = docs.sparkSession
    if budget < 0 or max_repeats < 1:
        raise ValueError(
            "budget may not be negative, and max_repeats must be at least 1"
        )
    if isinstance(weights, Mapping):
        weights = literal_rows(spark, weights.items(), "source string, weight double")

    traits_col = unique_column_name(docs, "traits")
    values = F.array(
        *(F.coalesce(moment.trait.cast("double"), F.lit(0.0)) for moment in moments)
    )
    sized = docs.withColumns(
        {
            traits_col: values.cast("array<double>"),
            "size": F.arrow_udf(_count_words, "long")("text"),
        }
    )
    band = F.when(F.col("size") > 0, F.length(F.bin("size"))).otherwise(0)
    traits = (
        F.array_append(traits_col, band.cast("double"))
        if keep_lengths
        else F.col(traits_col)
    )
    cell = F.struct(
        F.col("source").cast("string").alias("source"),
        band.alias("band"),
        traits.alias("traits"),
    )
    slot = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(_NUM_SLOTS))

    sources = _with_targets(
        _build_source_histograms(sized.select(cell, slot, "size"), weights),
        budget,
        max_repeats,
    )
    means = _target_means(
        sources, [moment.mean for moment in moments] + [None] * keep_lengths
    )
    tilt = _solve_tilt(sources, means, max_repeats)
    plan = sources.mapInArrow(
        partial(_build_sampling_plan, tilt=tilt, means=means, cap=max_repeats),
        _PLAN_SCHEMA,
    )
    plan = plan.select(F.struct(*plan.columns[:3]).alias("cell"), *plan.columns[3:])

    def build_output_columns(cell_plan: Column) -> dict[str, Column]:
        copies = cell_plan["whole"] + (slot < cell_plan["raised_slots"]).cast("int")
        return {name: cell_plan[name] for name in ("source_size", "target", "rate")} | {
            "copies": copies
        }

    return enrich(sized, cell, plan, build_output_columns, balanced_join).drop(
        traits_col
    )


def explode_copies(mixed: DataFrame) -> DataFrame:
    """Repeat each :func:`mix_sources` output row ``copies`` times, adding a 1-based ``copy`` index."""
    return mixed.withColumn(
        "copy", F.explode(F.when(F.col("copies") > 0, F.sequence(F.lit(1), "copies")))
    )


def _count_words(texts: pa.Array) -> pa.Array:
    return pa.array(
        np.concatenate(
            [WordStarts(texts[rows]).counts for rows in slice_by_bytes(texts)]
        )
    )


def _build_source_histograms(bucketed_docs: DataFrame, weights: DataFrame) -> DataFrame:
    """Return each source's weight, size and ``cells`` (word counts per slot), sorted by traits, then longest first."""
    slots = (
        bucketed_docs.toDF("cell", "slot", "size")
        .groupBy("cell", "slot")
        .agg(F.sum("size").alias("words"))
    )
    cells = slots.groupBy("cell").agg(
        F.sum("words").alias("words"),
        F.sort_array(F.collect_list(F.struct("slot", "words"))).alias("slots"),
    )
    sources = cells.groupBy("cell.source").agg(
        F.sum("words").alias("source_size"),
        F.sort_array(
            F.collect_list(F.struct("cell.traits", "cell.band", "words", "slots")),
            asc=False,
        ).alias("cells"),
    )
    source_weights = weights.groupBy(F.col("source").cast("string").alias("name")).agg(
        F.max("weight").alias("weight")
    )
    joined = sources.join(
        source_weights, F.col("source").eqNullSafe(F.col("name")), "left"
    ).drop("name")
    stored = store(
        joined.withColumn(
            "weight", F.greatest(F.col("weight").cast("double"), F.lit(0.0))
        )
    )
    return stored.frame.coalesce(
        task_count(bucketed_docs.sparkSession, stored.size / 16)
    )


def _with_targets(sources: DataFrame, budget: float, max_repeats: int) -> DataFrame:
    """Add ``target`` word counts by water-filling: uncapped sources split the remaining budget by weight."""
    limit = F.col("source_size") * float(max_repeats)
    words_per_weight = 0.0
    prev_num_capped = -1
    while True:
        is_capped = F.col("weight") * words_per_weight >= limit
        total_words, num_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, limit).otherwise(0.0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return sources.withColumn(
                "target", F.least(F.col("weight") * words_per_weight, limit)
            )
        words_per_weight = (budget * total_words - capped_words) / uncapped_weight
        prev_num_capped = num_capped


def _target_means(sources: DataFrame, means: Sequence[float | None]) -> np.ndarray:
    if None in means:
        sums = (
            F.sum(F.col("words") * F.col("traits")[position])
            for position in range(len(means))
        )
        corpus_means = (
            sources.select(F.inline("cells"))
            .agg(*(F.try_divide(total, F.sum("words")) for total in sums))
            .first()
        )
        means = [
            (corpus_mean or 0.0) if target is None else target
            for target, corpus_mean in zip(means, corpus_means)
        ]
    return np.array(means, float)


def _solve_tilt(sources: DataFrame, means: np.ndarray, cap: int) -> np.ndarray:
    """Minimise the dual using Newton's method with backtracking. Each evaluation is one pass over the sources."""
    dim = len(means)
    cells = sources.select(
        "target",
        F.transform("cells", lambda cell: cell.dropFields("slots")).alias("cells"),
    )

    def evaluate(tilt: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        partial_sums = cells.mapInArrow(
            partial(_dual_terms, tilt=tilt, means=means, cap=cap), "terms array<double>"
        ).collect()
        sums = sum(
            (np.array(row.terms) for row in partial_sums), np.zeros(2 + dim + dim**2)
        )
        (_, value), gradient, hessian = np.split(sums / max(sums[0], 1), [2, 2 + dim])
        penalty = _RIDGE * tilt @ tilt / 2
        return (
            value + penalty,
            gradient + _RIDGE * tilt,
            hessian.reshape(dim, dim) + _RIDGE * np.eye(dim),
        )

    tilt, step, best_value = np.zeros(dim), np.zeros(dim), math.inf
    if not dim:
        return tilt
    for _ in range(_MAX_EVALUATIONS):
        value, gradient, hessian = evaluate(tilt + step)
        if np.abs(gradient).max() < _TOLERANCE:
            return tilt + step
        if value < best_value:
            tilt, step, best_value = (
                tilt + step,
                -np.linalg.solve(hessian, gradient),
                value,
            )
        else:
            step = step / 2
    raise RuntimeError(
        f"Entropy balancing did not converge in {_MAX_EVALUATIONS} evaluations"
    )


class _SourceHistogram:
    """The non-empty cells of one source, with the sampling rates that meet its target for a given tilt."""

    def __init__(self, source: dict, tilt: np.ndarray, means: np.ndarray, cap: int):
        cells = [
            cell for cell in source["cells"] if cell["words"] and source["target"] > 0
        ]
        self.words = np.array([cell["words"] for cell in cells], float)
        self.traits = (
            np.array([cell["traits"] for cell in cells]).reshape(len(cells), len(means))
            - means
        )
        self.leaning = self.traits @ tilt
        self.log_rates = np.full(len(cells), math.log(cap))
        self.free = np.ones(len(cells), bool)
        # Sampled words are concave and piecewise linear in exp(intercept), so Newton steps from below converge exactly.
        while self.free.any():
            remaining_words = max(
                source["target"] - cap * self.words[~self.free].sum(),
                np.finfo(float).tiny,
            )
            intercept = math.log(remaining_words) - np.logaddexp.reduce(
                (self.leaning + np.log(self.words))[self.free]
            )
            self.log_rates[self.free] = np.minimum(
                intercept + self.leaning[self.free], math.log(cap)
            )
            if (self.log_rates[self.free] < math.log(cap)).all():
                break
            self.free &= self.log_rates < math.log(cap)
        self.rates = np.where(self.free, np.exp(self.log_rates), cap)


def _dual_terms(
    batches: Iterable[pa.RecordBatch], tilt: np.ndarray, means: np.ndarray, cap: int
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's sampled word count and partial dual value, gradient and Hessian, intercepts eliminated."""
    terms = np.zeros(2 + len(tilt) + len(tilt) ** 2)
    for source in (
        _SourceHistogram(row, tilt, means, cap)
        for batch in batches
        for row in batch.to_pylist()
    ):
        sampled = source.words * source.rates
        uncapped = sampled * source.free
        centred = source.traits - uncapped @ source.traits / (uncapped.sum() or 1)
        value = sampled @ (source.leaning - source.log_rates)
        terms += np.concatenate(
            [
                [sampled.sum(), value],
                sampled @ source.traits,
                (uncapped * centred.T @ centred).ravel(),
            ]
        )
    yield pa.record_batch({"terms": [terms]})


def _build_sampling_plan(
    batches: Iterable[pa.RecordBatch], tilt: np.ndarray, means: np.ndarray, cap: int
) -> Iterator[pa.RecordBatch]:
    """Round each cell's rate per slot, carrying the rounding error from longer documents over to shorter ones."""
    types = [
        pa.string(),
        pa.int32(),
        pa.list_(pa.float64()),
        pa.int64(),
        *[pa.float64()] * 2,
        *[pa.int32()] * 2,
    ]
    for batch in batches:
        plan = []
        for source in batch.to_pylist():
            rates = iter(_SourceHistogram(source, tilt, means, cap).rates)
            carry = 0.0
            for cell in source["cells"]:
                base_copies = math.floor(rate := next(rates, 0.0))
                carry += (rate - base_copies) * cell["words"]
                slots = cell["slots"] if base_copies < rate else []
                cumulative_words = np.cumsum([0, *(slot["words"] for slot in slots)])
                num_rounded_up = np.abs(cumulative_words - carry).argmin()
                carry -= cumulative_words[num_rounded_up]
                key = (source["source"], cell["band"], cell["traits"])
                slot_threshold = (
                    slots[num_rounded_up - 1]["slot"] + 1 if num_rounded_up else 0
                )
                plan.append(
                    (
                        *key,
                        source["source_size"],
                        source["target"],
                        rate,
                        base_copies,
                        slot_threshold,
                    )
                )
        columns = [pa.array(values, dtype) for values, dtype in zip(zip(*plan), types)]
        yield pa.record_batch(
            columns, [field.split()[0] for field in _PLAN_SCHEMA.split(",")]
        )
