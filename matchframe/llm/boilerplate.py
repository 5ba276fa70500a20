"""Remove boilerplate lines shared by many sites, such as menus, cookie notices and licence lines.

Boilerplate is detected by distinct site count rather than total frequency, so lines repeated only within one
site are kept. Implemented entirely in native Spark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchframe.functions.names import column
from matchframe.llm.corpus import enrich, look_up, row_key
from matchframe.llm.expressions import WORD_PATTERN, indices, let
from matchframe.operators.balance import balanced_join
from matchframe.runtime import checkpoint, checkpoint_to_parquet

_TRIM_CHARS = " \t\r\x0b\x0c"
# HLL relative standard error is factor / sqrt(registers). Lines within the margin of the threshold are counted exactly.
_HLL_ERROR_FACTOR = 1.04
_MARGIN_STD_ERRORS = 6


def remove_boilerplate(
    docs: DataFrame,
    *,
    site: str = "source",
    min_sites: int = 5,
    keep_first: bool = False,
    sketch_bits: int = 10,
) -> DataFrame:
    """Add ``clean_text``, the text without lines that appear on at least ``min_sites`` sites, and ``removed_lines``.

    Lines are split on line feeds, numbered from 0, and compared by a 64-bit hash after trimming whitespace. Blank
    lines are always kept, null text stays null, and all rows with a null ``site`` count as one site. ``keep_first``
    keeps each line's first occurrence, ordered by ``doc_id`` (nulls first) and line number, which preserves one copy
    of a page mirrored across many sites. Duplicate rows do not affect site counts and get identical results.
    """

    def build_result_columns(match: Column) -> dict[str, Column]:
        removed_lines = F.coalesce(match["removed"], F.array().cast("array<int>"))
        return {
            "removed_lines": removed_lines,
            "clean_text": _remove_lines(match["removed"]),
        }

    return enrich(
        docs,
        row_key(),
        _find_lines_to_remove(docs, site, min_sites, keep_first, sketch_bits),
        build_result_columns,
    )


def strip_boilerplate(
    docs: DataFrame,
    *,
    site: str = "source",
    min_sites: int = 5,
    keep_first: bool = False,
    sketch_bits: int = 10,
) -> DataFrame:
    """Like :func:`remove_boilerplate`, but replace ``text`` and drop documents that were only boilerplate."""
    joined, match_col = look_up(
        docs,
        row_key(),
        _find_lines_to_remove(docs, site, min_sites, keep_first, sketch_bits),
    )
    cleaned = joined.withColumn("text", _remove_lines(F.col(match_col)["removed"]))
    return cleaned.filter(
        F.col(match_col).isNull() | F.col("text").rlike(WORD_PATTERN)
    ).drop(match_col)


def find_boilerplate_lines(
    lines: DataFrame, min_sites: int, sketch_bits: int
) -> DataFrame:
    """Return each ``line`` that occurs with at least ``min_sites`` distinct ``site`` values.

    HyperLogLog sketches with ``2 ** sketch_bits`` registers support partial aggregation, so even a line on every
    site needs only one sketch per task. Only lines with an estimate near the threshold are counted exactly, and
    those appear on few sites by definition.
    """
    margin = 1 + min_sites * _MARGIN_STD_ERRORS * _HLL_ERROR_FACTOR / 2 ** (
        sketch_bits / 2
    )
    estimates = lines.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", sketch_bits)).alias("sites")
    )
    candidates = checkpoint(estimates.filter(F.col("sites") >= min_sites - margin))
    above_margin = F.col("sites") > min_sites + margin
    borderline = balanced_join(
        lines.select("line", "site"),
        candidates.filter(~above_margin).select("line"),
        ["line"],
        "left_semi",
    )
    confirmed = (
        borderline.groupBy("line")
        .agg(F.count_distinct("site").alias("sites"))
        .filter(F.col("sites") >= min_sites)
    )
    return candidates.filter(above_margin).unionByName(confirmed).select("line")


def _find_lines_to_remove(
    docs: DataFrame, site: str, min_sites: int, keep_first: bool, sketch_bits: int
) -> DataFrame:
    """Return the line numbers to remove (``removed``) for each affected ``row``."""
    numbered_lines = F.posexplode(F.split("text", "\n")).alias("number", "line")
    lines = docs.select(
        row_key().alias("row"), F.xxhash64(column(site)).alias("site"), "text"
    )
    lines = lines.select("row", "site", numbered_lines).withColumn(
        "line", F.btrim("line", F.lit(_TRIM_CHARS))
    )
    lines = checkpoint_to_parquet(
        lines.filter(F.col("line") != "").withColumn("line", F.xxhash64("line")),
        "lines",
    )

    boilerplate = find_boilerplate_lines(lines, min_sites, sketch_bits)
    occurrences = lines.select("line", F.struct("row", "number").alias("place"))
    to_remove = balanced_join(occurrences, boilerplate, ["line"], "left_semi")
    if keep_first:
        first_occurrences = to_remove.groupBy("line").agg(F.min("place").alias("first"))
        to_remove = balanced_join(occurrences, first_occurrences, ["line"]).filter(
            F.col("place") != F.col("first")
        )
    return (
        to_remove.select("place.*")
        .groupBy("row")
        .agg(F.sort_array(F.collect_set("number")).alias("removed"))
    )


def _remove_lines(line_numbers: Column) -> Column:
    def join_remaining(lines: Column) -> Column:
        return F.array_join(
            F.transform(
                F.array_except(indices(F.size(lines)), line_numbers), lambda i: lines[i]
            ),
            "\n",
        )

    return F.when(line_numbers.isNull(), F.col("text")).otherwise(
        let(F.split("text", "\n"), join_remaining)
    )
