"""DuckDB definitions of the reports in :mod:`matchframe.plans.worklist`."""

from collections.abc import Callable

from matchframe.plans import sql_parts as sql


def best_matches(
    source: str, on: str, targets: str, normalise: Callable[[str], str]
) -> str:
    """Build a SQL join that adds each row's best match to ``source`` as ``maxScore`` and ``matchedCols``.

    ``targets`` is a query that selects a tie-breaking precedence and a name.
    """
    return f"""
        {source} LEFT JOIN (
            SELECT {on}, {sql.ratio("a", "b")} AS maxScore, target AS matchedCols, precedence
            FROM (SELECT DISTINCT {on}, {normalise(on)} AS a FROM {source}),
                 (SELECT target, {normalise("target")} AS b, min(place) AS precedence
                  FROM ({targets}) AS t(place, target) WHERE target IS NOT NULL GROUP BY target)
            QUALIFY row_number() OVER (PARTITION BY {on} ORDER BY maxScore DESC, precedence) = 1) USING ({on})"""


LINE_PAIRS = f"""(
    SELECT line_id, row_no, col_name, column_name, {sql.edit_distance("col_name", "column_name")} AS distance,
           {sql.edit_score("col_name", "column_name")} AS score
    FROM schema_extract, unmatched_columns WHERE score >= 50)"""
WORKLIST_NAMES = "SELECT row_no, column_name FROM unmatched_columns"
CATALOG_FIELDS = "SELECT entry_id, hive_field FROM data_catalog"

_FIRST_LINES = "(SELECT * FROM schema_extract ORDER BY line_id LIMIT 1000)"
_TOKENISED_PAIRS = f"""
    FROM (SELECT DISTINCT col_name, {sql.words("col_name")} AS a FROM schema_extract),
         (SELECT row_no, column_name, {sql.words("column_name")} AS b FROM unmatched_columns WHERE b IS NOT NULL)"""

WORKLIST_FUZZY_JOIN = rf"""
    SELECT COLUMNS(line.*) AS "L_\0", row_no AS R_row_no, listed.table_name AS R_table_name,
           listed.column_name AS R_column_name, distance AS LevenshteinDistance, score
    FROM schema_extract AS line JOIN {LINE_PAIRS} USING (line_id) JOIN unmatched_columns AS listed USING (row_no)
    WHERE score >= 70"""

ALL_PAIRS_JOIN = """
    SELECT row_no AS L_row_no, table_name AS L_table_name, column_name AS L_column_name,
           db_name AS R_db_name, owner_team AS R_owner_team
    FROM unmatched_columns, catalog_databases"""

TOP_MATCHES_PREVIEW = f"""
    SELECT (row_number() OVER (ORDER BY score DESC, line_id, row_no))::INT AS place, * EXCLUDE (distance)
    FROM {LINE_PAIRS} QUALIFY place <= 5"""

THRESHOLD_SWEEP = f"""
    SELECT threshold::INT AS threshold, count(score) AS pairs,
           count(DISTINCT line_id) AS left_rows, count(DISTINCT row_no) AS right_rows
    FROM range(50, 101, 5) AS levels(threshold) LEFT JOIN {LINE_PAIRS} ON score >= threshold GROUP BY threshold"""

CAPPED_TRIAL_MATCH = f"""
    SELECT line_id, col_name, maxScore, matchedCols
    FROM {best_matches(_FIRST_LINES, "col_name", f"{CATALOG_FIELDS} ORDER BY entry_id LIMIT 1000", sql.sorted_words)}"""

BEST_MATCH_LARGE_TARGET = f"""
    SELECT row_no, column_name, maxScore, matchedCols
    FROM {best_matches("unmatched_columns", "column_name", CATALOG_FIELDS, sql.normalised)}"""

BEST_MATCH_TOKEN_SET = f"""
    SELECT line_id, col_name, score AS maxScore, column_name AS matchedCols
    FROM schema_extract LEFT JOIN (
        FROM ({sql.token_set_scores(_TOKENISED_PAIRS)})
        QUALIFY row_number() OVER (PARTITION BY col_name ORDER BY score DESC, row_no) = 1) USING (col_name)"""

RESUMABLE_MATCH_BACKFILL = f"""
    SELECT line_id, strftime(landed_at, '%Y-%m') AS landed_month, col_name, maxScore, matchedCols
    FROM {best_matches("schema_extract", "col_name", WORKLIST_NAMES, sql.normalised)}"""

TOP_CANDIDATES = f"""
    SELECT row_no, (row_number() OVER (PARTITION BY row_no ORDER BY score DESC, col_name))::INT AS place,
           col_name, score, n_tables
    FROM (
        SELECT *, {sql.ratio("a", "b")} AS score
        FROM (SELECT row_no, {sql.sorted_words("column_name")} AS a FROM unmatched_columns WHERE a IS NOT NULL),
             (SELECT col_name, {sql.sorted_words("col_name")} AS b, count(DISTINCT table_id) AS n_tables
              FROM {sql.METASTORE_COLUMNS} GROUP BY col_name))
    QUALIFY place <= 5"""
