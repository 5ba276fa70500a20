"""Fuzzy join and best-match jobs that match two CSV inputs and write a ranked CSV result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchframe.jobs.support import Parameters, ParameterSource
from matchframe.operators.best_match import best_match
from matchframe.operators.shape import limit_rows, exclude_columns, require_columns
from matchframe.operators.similarity_join import fuzzy_join
from matchframe.runtime import map_concurrently, store
from matchframe.sources.csv_files import read_csv, write_ranked_csv
from matchframe.sources.files import require_input_outside_output

_POSITION_COLUMN = "_file_position"


def run_fuzzy_join(spark: SparkSession, parameters: ParameterSource) -> DataFrame:
    """Write and return all row pairs whose match columns score at least ``threshold``, sorted by descending score.

    For ``left`` and ``right`` the parameters are ``<side>FilePath`` and ``<side>FileMatchCol``, and
    optionally ``<side>FileRowReadLimit``, ``<side>FileExcludeCols`` and ``<side>FileTypes``. The output
    directory is ``joinedFilePath``. See :func:`read_input` for the options shared by both file jobs.
    """
    params = Parameters.load(parameters)
    output_path = params["joinedFilePath"]
    threshold = float(params["threshold"])

    def read_side(side: str) -> DataFrame:
        match_column = params[f"{side}FileMatchCol"]
        row_limit = params.get(f"{side}FileRowReadLimit")
        require_input_outside_output(spark, params[f"{side}FilePath"], output_path)
        df = read_input(
            spark,
            params,
            params[f"{side}FilePath"],
            match_column,
            row_limit,
            params.get(f"{side}FileTypes"),
        )
        excluded_columns = [
            _POSITION_COLUMN,
            *(params.get(f"{side}FileExcludeCols") or ()),
        ]
        return store(
            exclude_columns(df, excluded_columns, keep=[match_column])
        ).spread()

    left, right = map_concurrently(spark, read_side, ("left", "right"))
    joined = fuzzy_join(
        left, right, params["leftFileMatchCol"], params["rightFileMatchCol"], threshold
    )
    return write_ranked_csv(
        joined, output_path, "score", single_file=params.single_file
    )


def run_schema_match(spark: SparkSession, parameters: ParameterSource) -> DataFrame:
    """Write and return every source row with its most similar target value, sorted by descending score.

    For ``source`` and ``target`` the parameters are ``<side>SchemaFilePath`` and ``<side>SchemaMatchCol``,
    and optionally ``<side>SchemaRowLimit`` and ``<side>SchemaTypes``. The output directory is
    ``matchedFilePath`` and the scorer is ``fuzzyScorer``. Ties go to the earliest row in the target file.
    """
    params = Parameters.load(parameters)
    output_path = params["matchedFilePath"]

    def read_side(side: str) -> DataFrame:
        match_column = params[f"{side}SchemaMatchCol"]
        row_limit = params.get(f"{side}SchemaRowLimit")
        require_input_outside_output(
            spark, params[f"{side}SchemaFilePath"], output_path
        )
        return read_input(
            spark,
            params,
            params[f"{side}SchemaFilePath"],
            match_column,
            row_limit,
            params.get(f"{side}SchemaTypes"),
        )

    source, target = map_concurrently(spark, read_side, ("source", "target"))
    matched = best_match(
        store(source.drop(_POSITION_COLUMN)).spread(),
        target,
        params["sourceSchemaMatchCol"],
        params["targetSchemaMatchCol"],
        params.get("fuzzyScorer"),
        precedence=_POSITION_COLUMN,
        keep_underscore=params.get("keepUnderscore", False),
    )
    return write_ranked_csv(
        matched, output_path, "maxScore", single_file=params.single_file
    )


def read_input(
    spark: SparkSession,
    params: Parameters,
    path: str,
    match_column: str,
    cap: int | None,
    schema: str | None,
) -> DataFrame:
    """Read a CSV input, limited to its first ``cap`` records if ``cap`` is positive.

    Values are read as strings unless ``schema`` is given or the ``inferTypes`` parameter is true.
    ``csvOptions`` is passed to Spark's CSV reader. A malformed record fails the job.
    """
    infer_types = params.get("inferTypes", False)
    options = params.get("csvOptions")
    df = read_csv(
        spark,
        path,
        schema,
        infer_types=infer_types,
        options=options,
        position=_POSITION_COLUMN,
    )
    require_columns(df.drop(_POSITION_COLUMN), [match_column], f"file {path}")
    return limit_rows(df, cap, [_POSITION_COLUMN])
