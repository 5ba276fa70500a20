"""String similarity joins that return every pair of keys, or of rows, meeting a score threshold.

Join keys are deduplicated first, so even a heavily skewed key is compared only once. The distinct keys are matched
by :mod:`matchframe.operators.close_pairs`, and only the matching pairs are joined back to the original rows.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchframe import settings
from matchframe.functions.edit import edit_score
from matchframe.functions.names import as_text, column
from matchframe.functions.scorers import RATIO, TOKEN_SORT, scoring_text
from matchframe.operators.balance import balanced_join, expanding_join, row_salt
from matchframe.operators.close_pairs import (
    close_pairs,
    pairs_by_ratio,
    checkpoint_texts,
)
from matchframe.operators.comparisons import EditDistanceFilter
from matchframe.operators.shape import (
    filter_by_threshold,
    exclude_columns,
    prefix_columns,
    require_columns,
    top_rows,
)
from matchframe.runtime import (
    CheckpointedFrame,
    map_concurrently,
    store,
    checkpoint_all,
)

DISTANCE_COLUMN = "LevenshteinDistance"


def distinct_keys(
    frame: DataFrame, on: str | Column, scope: Sequence[str] = ()
) -> DataFrame:
    """Return each distinct non-null ``key`` per ``scope`` as a string, with its row count as ``rows``."""
    keyed = frame.select(*scope, as_text(on).alias("key")).dropna()
    return keyed.groupBy(*scope, "key").agg(F.count("*").alias("rows"))


def index_keys(*sides: DataFrame | CheckpointedFrame) -> list[CheckpointedFrame]:
    """Checkpoint tables of distinct keys for edit-distance joins. Call this directly only to reuse a side."""

    def ensure_checkpointed(keys: DataFrame | CheckpointedFrame) -> CheckpointedFrame:
        return (
            keys
            if isinstance(keys, CheckpointedFrame)
            else checkpoint_texts(keys, F.upper("key"))
        )

    first_frame = (
        sides[0].frame if isinstance(sides[0], CheckpointedFrame) else sides[0]
    )
    return map_concurrently(first_frame.sparkSession, ensure_checkpointed, sides)


def similar_keys(
    left: DataFrame | CheckpointedFrame,
    right: DataFrame | CheckpointedFrame,
    threshold: float,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Return all pairs of left and right keys in the same scope whose edit score is at least ``threshold``.

    Each side has distinct rows with the ``scope`` columns and a ``key``, as returned by :func:`distinct_keys`. The
    result has the scope, each side's other columns prefixed ``left_`` and ``right_``, ``distance`` and ``score``.
    """
    return _score_and_filter(
        close_pairs(*index_keys(left, right), _edit_budget(threshold), scope), threshold
    )


def similar_rows(
    left: DataFrame, right: DataFrame, threshold: float, scope: Sequence[str] = ()
) -> DataFrame:
    """Like :func:`similar_keys`, but the inputs may contain duplicate keys. Each input is read more than once."""
    pairs = similar_keys(
        distinct_keys(left, "key", scope),
        distinct_keys(right, "key", scope),
        threshold,
        scope,
    )
    return _rejoin_rows(
        pairs,
        _prefix_with_side(left, "left", scope),
        _prefix_with_side(right, "right", scope),
        scope,
    )


def _prefix_with_side(
    frame: DataFrame, side: str, scope: Sequence[str] = ()
) -> DataFrame:
    return frame.toDF(
        *(name if name in scope else f"{side}_{name}" for name in frame.columns)
    )


def _rejoin_rows(
    pairs: DataFrame, left: DataFrame, right: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Join key pairs, which must include row counts, back to the source rows on ``left_key`` and ``right_key``."""
    pairs = store(
        pairs,
        left_hits="coalesce(sum(left_rows), 0)",
        right_hits="coalesce(sum(right_rows), 0)",
        result_rows="coalesce(sum(double(left_rows) * right_rows), 0)",
    )
    left_hits = pairs.metrics["left_hits"]
    right_hits = pairs.metrics["right_hits"]
    frames_by_key = {"left_key": left, "right_key": right}

    # Join the side with fewer matches first, so the intermediate result can often be broadcast.
    large_side_key, small_side_key = (
        ("left_key", "right_key")
        if left_hits >= right_hits
        else ("right_key", "left_key")
    )
    joined = balanced_join(
        frames_by_key[small_side_key], pairs, [*scope, small_side_key]
    ).drop("left_rows", "right_rows")
    added_rows = pairs.metrics["result_rows"] - max(left_hits, right_hits)
    return expanding_join(
        frames_by_key[large_side_key], joined, [*scope, large_side_key], added_rows
    )


def similar_keys_within(
    keys: DataFrame | CheckpointedFrame, threshold: float, scope: Sequence[str] = ()
) -> DataFrame:
    """Run :func:`similar_keys` as a self-join, returning each unordered pair of different keys once."""
    pairs = close_pairs(*index_keys(keys), None, _edit_budget(threshold), scope)
    dedup_condition = "left_key < right_key OR upper(left_key) != upper(right_key)"
    return _score_and_filter(pairs.filter(dedup_condition), threshold)


def incremental_join_inputs(
    rows: DataFrame, is_left: Column, is_new: Column
) -> tuple[DataFrame, DataFrame]:
    """Return both inputs of an incremental join, with a scope column ``part`` that skips already compared pairs.

    Part 0 holds the new left rows and all right rows, and part 1 the old left rows and the new right rows.
    """
    left = rows.filter(is_left).withColumn("part", (~is_new).cast("int"))
    return left, rows.filter(~is_left).withColumn(
        "part", F.explode(F.sequence(F.lit(0), is_new.cast("int")))
    )


def _edit_budget(threshold: float) -> EditDistanceFilter:
    """Build the edit-distance filter. Using upper-cased lengths is safe because upper-casing never shortens a key."""
    return EditDistanceFilter(max(100 - threshold, 0) / 200)


def _score_and_filter(pairs: DataFrame, threshold: float) -> DataFrame:
    return filter_by_threshold(
        pairs.withColumn("score", edit_score("left_key", "right_key", "distance")),
        threshold,
    )


def similar_keys_by_ratio(
    left: DataFrame, right: DataFrame, threshold: int, scorer: str = TOKEN_SORT
) -> DataFrame:
    """Return all ``left_key``, ``right_key`` pairs whose ``ratio`` or ``token-sort`` ``score`` meets ``threshold``.

    Each side must have one row per ``key``.
    """
    if scorer not in (RATIO, TOKEN_SORT):
        raise ValueError(
            f"Only {RATIO!r} and {TOKEN_SORT!r} bound the number of edits, not {scorer!r}"
        )
    text = scoring_text("key", scorer)
    texts = map_concurrently(
        left.sparkSession,
        lambda side: checkpoint_texts(side.select("key"), text),
        (left, right),
    )
    return pairs_by_ratio(*texts, threshold)


def fuzzy_join(
    left: DataFrame,
    right: DataFrame,
    left_on: str,
    right_on: str,
    threshold: float,
    *,
    left_exclude: Collection[str] = (),
    right_exclude: Collection[str] = (),
) -> DataFrame:
    """Join left and right rows whose keys have an edit score of at least ``threshold``. The result is unordered.

    Columns keep their order and are prefixed ``L_`` and ``R_``, followed by ``LevenshteinDistance`` and ``score``.
    Excluded columns are dropped, except the join keys. Duplicate keys produce one row per combination, and null
    keys never match.
    """
    left, left_key = _prepare_join_side(left, left_on, left_exclude, "left")
    right, right_key = _prepare_join_side(right, right_on, right_exclude, "right")
    pairs = similar_keys(
        distinct_keys(left, left_key), distinct_keys(right, right_key), threshold
    )
    joined = _rejoin_rows(
        pairs,
        left.withColumn("left_key", left_key),
        right.withColumn("right_key", right_key),
    )
    return joined.select(
        *left.columns, *right.columns, F.col("distance").alias(DISTANCE_COLUMN), "score"
    )


def _prepare_join_side(
    frame: DataFrame, on: str, exclude: Collection[str], side: str
) -> tuple[DataFrame, Column]:
    """Drop excluded columns and prefix the rest. Return the DataFrame and its join key as a string column."""
    require_columns(frame, [on], f"{side} input")
    selected = exclude_columns(frame, exclude, keep=[on])
    prefixed = prefix_columns(selected, f"{side[0].upper()}_")
    return prefixed, as_text(prefixed.columns[selected.columns.index(on)])


def fuzzy_self_join(
    frame: DataFrame, id_column: str, on: str, threshold: float
) -> DataFrame:
    """Return each pair of different rows whose keys score at least ``threshold``. Equal keys match unless empty.

    Each pair appears once, with ``left_id < right_id``, along with its ``distance`` and ``score``.
    """
    rows = frame.select(column(id_column).alias("id"), as_text(on).alias("key")).filter(
        "key != ''"
    )
    (keys,) = index_keys(distinct_keys(rows, "key"))
    duplicate_key_pairs = keys.frame.filter("rows > 1").selectExpr(
        "key", "rows", "key", "rows", "0", "100D"
    )
    pairs = similar_keys_within(keys, threshold).union(duplicate_key_pairs)
    pairs = _rejoin_rows(
        pairs, _prefix_with_side(rows, "left"), _prefix_with_side(rows, "right")
    )
    pairs = pairs.filter("left_id < right_id OR left_key != right_key")
    id_exprs = (
        "least(left_id, right_id) AS left_id",
        "greatest(left_id, right_id) AS right_id",
    )
    return pairs.selectExpr(*id_exprs, "distance", "score")


def top_fuzzy_pairs(
    left: DataFrame, right: DataFrame, threshold: float, n: int
) -> DataFrame:
    """Return the top ``n`` fuzzy join pairs by ``score``, ``left_id`` and ``right_id``, without computing the full join.

    Each side has a unique ``id`` and a string ``key``. Stricter, much cheaper thresholds are tried first.
    Only the top ``n`` key pairs, and the first ``n`` rows for each of those keys, are joined.
    """
    sort_cols = ["score", "left_id", "right_id", "left_key", "right_key"]
    keys = index_keys(
        *(side.groupBy("key").agg(F.min("id").alias("id")) for side in (left, right))
    )
    for cutoff in [
        *(stricter for stricter in (100, 85) if stricter > threshold),
        threshold,
    ]:
        top_pairs = store(
            top_rows(similar_keys(*keys, cutoff).select(*sort_cols), n).drop(
                "left_id", "right_id"
            )
        )
        if top_pairs.rows == n:
            break

    def limit_rows_per_key(frame: DataFrame, side: str) -> DataFrame:
        key_col, id_col = f"{side}_key", f"{side}_id"
        rows = balanced_join(
            frame.select("key", "id").toDF(key_col, id_col),
            top_pairs,
            [key_col],
            "left_semi",
        )
        row_number = F.row_number().over(Window.partitionBy(key_col).orderBy(id_col))
        return (
            rows.withColumn("place", row_number)
            .filter(F.col("place") <= n)
            .drop("place")
        )

    right_matches = balanced_join(
        limit_rows_per_key(right, "right"), top_pairs, ["right_key"]
    )
    return top_rows(
        balanced_join(
            limit_rows_per_key(left, "left"), right_matches, ["left_key"]
        ).select(*sort_cols),
        n,
    )


def all_pairs(
    left: DataFrame,
    right: DataFrame,
    *,
    left_exclude: Collection[str] = (),
    right_exclude: Collection[str] = (),
) -> DataFrame:
    """Cross join the inputs with prefixed columns, for when the full Cartesian product is needed.

    The smaller side is salted into slices and the larger side is replicated once per slice. The resulting equi-join
    partitions evenly and does not require either side to fit in memory. No matching operator uses this function.
    """
    left = prefix_columns(exclude_columns(left, left_exclude), "L_")
    right = prefix_columns(exclude_columns(right, right_exclude), "R_")
    smaller, larger = sorted(checkpoint_all(left, right), key=lambda side: side.rows)
    num_slices = smaller.rows // settings.TILE_KEYS.of(left.sparkSession) + 1
    salted = smaller.frame.withColumn(
        "_slice", F.pmod(row_salt(smaller.frame), num_slices)
    )
    replicated = larger.frame.withColumn(
        "_slice", F.explode(F.sequence(F.lit(0), F.lit(num_slices - 1).cast("long")))
    )
    return expanding_join(
        replicated, salted, ["_slice"], smaller.rows * larger.rows
    ).select(*left.columns, *right.columns)
