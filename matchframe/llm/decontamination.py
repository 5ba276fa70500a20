"""Find benchmark passages in a corpus with a prefix-filtered set join (Chaudhuri et al., 2006; Xiao et al., 2008).

Each benchmark item is split into sliding word windows, each represented as a set of shingles with their offsets. A
document span that contains ``k`` of a window's ``n`` shingles must contain one of the ``n - k + 1`` rarest, so only
that prefix is joined with the corpus. Implemented entirely in native Spark.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchframe.llm.corpus import enrich, look_up, row_key
from matchframe.llm.expressions import ascii_lower, indices, let, map_ngrams
from matchframe.operators.balance import balanced_join, measured_join
from matchframe.runtime import checkpoint, store

# Word delimiter: any non-alphanumeric ASCII character.
_SEPARATOR = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
_SHINGLE_WORDS = 3


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = 10,
    min_containment: float = 1.0,
) -> DataFrame:
    """Flag the word spans in each document that match a window from ``benchmark`` (``item_id``, ``text``).

    A window is ``window_words`` consecutive words of an item, or the whole item if shorter. A span of equal length
    matches if it has at least the fraction ``min_containment`` of the window's three-word shingles at the same
    offsets; 1 requires a word-for-word match.

    Adds ``n_words``, ``n_hit``, ``hit_spans`` (word indices, end exclusive), ``item_ids`` (distinct, as sorted
    strings) and ``contaminated``. Null and empty texts in either table have no words. An item with a null ID still
    produces hits but is omitted from ``item_ids``.
    """

    def build_result_columns(match: Column) -> dict[str, Column]:
        spans = F.coalesce(
            match["spans"], F.array().cast("array<struct<start:int,end:int>>")
        )
        return {
            "n_words": F.size(_split_words(F.col("text"))).cast("long"),
            "n_hit": F.aggregate(
                spans,
                F.lit(0).cast("long"),
                lambda acc, span: acc + span["end"] - span["start"],
            ),
            "hit_spans": spans,
            "item_ids": F.coalesce(match["item_ids"], F.array().cast("array<string>")),
            "contaminated": match.isNotNull(),
        }

    return enrich(
        docs,
        row_key(),
        _find_hits(docs, benchmark, window_words, min_containment),
        build_result_columns,
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = 10,
    min_containment: float = 1.0,
) -> DataFrame:
    """Drop the documents that :func:`find_contamination` would flag and return the rest unchanged."""
    joined, match_col = look_up(
        docs, row_key(), _find_hits(docs, benchmark, window_words, min_containment)
    )
    return joined.filter(F.col(match_col).isNull()).drop(match_col)


def _split_words(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), _SEPARATOR), "")


def _words() -> Column:
    return _split_words(ascii_lower(F.col("text")))


def _find_hits(
    docs: DataFrame, benchmark: DataFrame, window_words: int, min_containment: float
) -> DataFrame:
    """Return the matched ``spans`` and ``item_ids`` for each contaminated ``row``."""
    if window_words < 1 or not 0 < min_containment <= 1:
        raise ValueError(
            "window_words must be positive, and min_containment above 0 and at most 1"
        )
    item_windows = checkpoint(_build_benchmark_windows(benchmark, window_words))
    windows = store(
        _deduplicate_windows(item_windows, min_containment), widths="collect_set(width)"
    )
    texts = docs.select(row_key().alias("row"), "text")
    shingles = _corpus_shingles(texts, windows.metrics["widths"] or [_SHINGLE_WORDS])

    candidates = balanced_join(
        shingles, _select_prefix_shingles(windows.frame, shingles), ["shingle"]
    )
    candidates = candidates.withColumn("start", F.col("position") - F.col("offset"))
    # The shingle's offset determines the window's start. Discard windows that fall outside the document bounds.
    candidates = candidates.filter("start >= 0 AND start + length <= n_words").select(
        "row", "start", "window"
    )
    matches = _verify_candidates(
        texts, balanced_join(checkpoint(candidates), windows, ["window"])
    )

    hit_positions = F.sequence("start", F.col("end") - 1)
    spans = matches.groupBy("row").agg(
        _as_spans(F.flatten(F.collect_set(hit_positions))).alias("spans")
    )
    items = balanced_join(
        matches.select("row", "window").distinct(),
        item_windows.drop("words"),
        ["window"],
    )
    return spans.join(
        items.groupBy("row").agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids")
        ),
        "row",
    )


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    def build_windows(words: Column) -> Column:
        is_short = F.size(words).between(1, window_words)
        return F.when(is_short, F.array(words)).otherwise(
            map_ngrams(words, window_words, F.array)
        )

    windows = benchmark.select(
        F.col("item_id").cast("string"),
        F.explode(let(_words(), build_windows)).alias("words"),
    )
    return windows.withColumn("window", F.xxhash64("words"))


def _deduplicate_windows(item_windows: DataFrame, min_containment: float) -> DataFrame:
    """Deduplicate windows and add the shingle ``width``, count (``shingles``) and minimum overlap (``needed``)."""
    windows = item_windows.select("window", "words").distinct()
    width = F.least(F.size("words"), F.lit(_SHINGLE_WORDS))
    num_shingles = F.size("words") - width + 1
    min_overlap = F.ceil(F.round(num_shingles * float(min_containment), 9)).cast("int")
    return windows.withColumns(
        {"width": width, "shingles": num_shingles, "needed": min_overlap}
    )


def _corpus_shingles(texts: DataFrame, widths: Collection[int]) -> DataFrame:
    """Return hashed shingles of the given widths with their positions. They stream into joins and are never stored."""
    tokenized = texts.select("row", _words().alias("words"))
    ngrams = F.arrays_zip(
        *(
            F.slice("words", 1 + offset, F.size("words"))
            for offset in range(max(widths))
        )
    )
    exploded = tokenized.select(
        "row",
        F.size("words").alias("n_words"),
        F.posexplode(ngrams).alias("position", "run"),
    )
    hashes = [
        F.xxhash64(*(F.col("run")[str(offset)] for offset in range(width)))
        for width in sorted(widths)
    ]
    shingle = hashes[0] if len(hashes) == 1 else F.explode(F.array(*hashes))
    return exploded.select("row", "n_words", "position", shingle.alias("shingle"))


def _select_prefix_shingles(
    windows: DataFrame, corpus_shingles: DataFrame
) -> DataFrame:
    """Select each window's rarest shingles by corpus frequency, just enough that every match must contain one."""
    shingles_by_width = (
        F.when(F.col("width") == width, map_ngrams(F.col("words"), width, F.xxhash64))
        for width in range(1, _SHINGLE_WORDS + 1)
    )
    window_shingles = windows.select(
        "window",
        F.size("words").alias("length"),
        (F.col("shingles") - F.col("needed") + 1).alias("prefix_length"),
        F.posexplode(F.coalesce(*shingles_by_width)).alias("offset", "shingle"),
    )
    shingle_keys = store(window_shingles.select("shingle").distinct())
    occurrences = corpus_shingles.select("shingle")
    if shingle_keys.is_small:
        occurrences = occurrences.join(shingle_keys.for_join(), "shingle", "left_semi")
    with_counts = window_shingles.join(
        occurrences.groupBy("shingle").count(), "shingle", "left"
    )
    rank = F.row_number().over(
        Window.partitionBy("window").orderBy(F.asc_nulls_first("count"), "offset")
    )
    prefixes = with_counts.withColumn("rank", rank).filter(
        "rank <= prefix_length AND count > 0"
    )
    return prefixes.select("shingle", "window", "offset", "length")


def _verify_candidates(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Verify candidates by comparing words rather than hashes. Each text is tokenized once for all its candidates."""
    candidate = F.struct("start", "window", "words", "width", "shingles", "needed")
    candidates_by_row = candidates.groupBy("row").agg(
        F.collect_set(candidate).alias("candidates")
    )

    def window_matches(words: Column, window: Column) -> Column:
        def shingle_matches(offset: Column) -> Column:
            positions = F.sequence(offset, offset + window["width"] - 1)
            return F.forall(
                positions, lambda i: words[window["start"] + i] == window["words"][i]
            )

        return (
            F.size(F.filter(indices(window["shingles"]), shingle_matches))
            >= window["needed"]
        )

    verified = let(
        _words(),
        lambda words: F.filter(
            "candidates", lambda window: window_matches(words, window)
        ),
    )
    matches = measured_join(texts, candidates_by_row, ["row"]).select(
        "row", F.inline(verified)
    )
    return checkpoint(
        matches.select(
            "row", "window", "start", (F.col("start") + F.size("words")).alias("end")
        )
    )


def _as_spans(positions: Column) -> Column:
    """Merge consecutive integers into (``start``, ``end``) spans, end exclusive."""

    def build_spans(ordered: Column) -> Column:
        starts = F.filter(
            ordered, lambda value, i: ~F.get(ordered, i - 1).eqNullSafe(value - 1)
        )
        ends = F.filter(
            ordered, lambda value, i: ~F.get(ordered, i + 1).eqNullSafe(value + 1)
        )
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.struct(start.alias("start"), (end + 1).alias("end")),
        )

    return let(F.sort_array(F.array_distinct(positions)), build_spans)
