"""Rank metastore columns by name similarity to search terms."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.functions.scorers import RATIO, SCORERS
from matchframe.jobs.support import (
    Parameters,
    ParameterSource,
    report_skipped,
    write_report,
)
from matchframe.operators.balance import balanced_join
from matchframe.operators.shape import is_allowed
from matchframe.operators.term_match import top_terms
from matchframe.sources.csv_files import write_ranked_csv
from matchframe.sources.metastore import (
    Metastore,
    home,
    visible_namespaces,
    distinct_column_rows,
)

log = logging.getLogger(__name__)

# Maps metastore column names to their names in the ranking output.
_RANKING_COLUMNS = {
    "col_name": "colName",
    "data_type": "dataType",
    "col_comment": "comment",
    "db_name": "database",
    "table_name": "tableName",
    "is_temporary": "isTemporary",
}
_MAX_LOGGED_EXAMPLES = 10


def run_catalog_search(
    spark: SparkSession,
    parameters: ParameterSource,
    output_path: str,
    scorer: str | None = None,
    metastore: Metastore | None = None,
) -> DataFrame:
    """Write and return every column with its top score and best-matching terms, sorted by descending score.

    The parameters are the search terms (``columns``) and the allow-lists ``databases`` and ``tables``,
    where an empty list allows everything. ``metastore`` defaults to the session catalog.
    Tables without a description are reported and skipped.
    """
    params = Parameters.load(parameters)
    terms = params["columns"] or []
    allow_lists = (params.get("databases"), params.get("tables"))
    metastore = metastore or Metastore.from_session(spark, *allow_lists)
    describe_rows, skipped_tables = metastore.describe(
        metastore.list_tables(*allow_lists)
    )
    columns = describe_rows.select(*_RANKING_COLUMNS).withColumnsRenamed(
        _RANKING_COLUMNS
    )

    ranking = top_terms(
        columns,
        "colName",
        terms,
        scorer,
        keep_underscore=params.get("keepUnderscore", False),
    )
    ranking = write_ranked_csv(
        ranking, output_path, "maxScore", single_file=params.single_file
    )
    report_skipped(skipped_tables, output_path, "tables without a description")
    return ranking


def resolve_allowed_databases(requests: DataFrame, metastore: Metastore) -> DataFrame:
    """Return each saved search's ``request_id`` and ``table_names``, with one row per allowed ``db_name``.

    The join key is the database name, or a wildcard matching every database if the request lists none.
    """
    has_db_filter = F.size("db_names") > 0
    wildcard = F.lit("*")
    request_keys = F.when(
        has_db_filter,
        F.transform(
            F.array_distinct("db_names"), lambda name: F.concat(F.lit("="), name)
        ),
    )
    keyed_requests = requests.select(
        "request_id",
        "table_names",
        F.explode(request_keys.otherwise(F.array(wildcard))).alias("wish"),
    )
    database_keys = F.explode(F.array(wildcard, F.concat(F.lit("="), "db_name"))).alias(
        "wish"
    )
    return balanced_join(
        metastore.databases.select("db_name", database_keys), keyed_requests, ["wish"]
    ).drop("wish")


def resolve_allowed_tables(databases: DataFrame, metastore: Metastore) -> DataFrame:
    """Return the allowed tables per request in :func:`resolve_allowed_databases`, listing temporary views once."""
    namespaces = databases.select(
        "request_id", "table_names", F.explode(visible_namespaces()).alias("home")
    ).distinct()
    visible_tables = balanced_join(
        metastore.tables.withColumn("home", home()), namespaces, ["home"]
    )
    return visible_tables.filter(is_allowed("table_name", F.col("table_names"))).drop(
        "home", "table_names"
    )


def run_saved_searches(
    requests: DataFrame, metastore: Metastore, output_path: str
) -> DataFrame:
    """Run all saved searches in one pass, each with its own allow-lists, terms and scorer.

    Rankings are written to ``output_path`` as CSV, partitioned by ``request_id``. Requests with an unknown
    scorer fall back to ``ratio`` and are all listed in the ``_unknown_scorers`` subdirectory.
    """
    is_known_scorer = F.col("scorer").isin(*SCORERS)
    unknown_scorers = requests.filter(~is_known_scorer).select("request_id", "scorer")
    requests = requests.withColumn(
        "scorer", F.when(is_known_scorer, F.col("scorer")).otherwise(RATIO)
    )

    scope = ["request_id", "scorer"]
    tables = resolve_allowed_tables(
        resolve_allowed_databases(requests, metastore), metastore
    ).select("request_id", "table_id")
    tables = tables.join(requests.select(*scope), "request_id")
    columns = balanced_join(
        distinct_column_rows(metastore.described, "col_name"), tables, ["table_id"]
    )
    terms = requests.select(*scope, F.posexplode("terms").alias("position", "term"))
    ranking = top_terms(
        columns, "col_name", terms, F.col("scorer"), scope=scope
    ).select(
        "request_id",
        "table_id",
        "line_no",
        F.col("col_name").alias("colName"),
        "maxScore",
        "matchCols",
    )
    ranking = write_ranked_csv(
        ranking, output_path, "maxScore", single_file=False, folder_per="request_id"
    )
    if write_report(
        unknown_scorers,
        f"{output_path}/_unknown_scorers",
        "%d requests name an unknown scorer",
    ):
        for example in unknown_scorers.take(_MAX_LOGGED_EXAMPLES):
            log.warning(
                "Request %d names the unknown scorer %r, using %r", *example, RATIO
            )
    return ranking
