"""DuckDB reference queries for the reports in :mod:`matchframe.plans.crosswalk`."""

from matchframe.plans import sql_parts as sql

_TOKEN_SORTED_NAMES = f"""
    (SELECT col_name, {sql.sorted_words("col_name")} AS a FROM {sql.LEGACY_NAMES}),
    (SELECT hive_field, {sql.sorted_words("hive_field")} AS b FROM {sql.PLATFORM_NAMES})"""

SIMILAR_NAMES_ACROSS_SYSTEMS = f"SELECT * FROM {sql.name_pairs(85)}"

# Levenshtein distance is a lower bound on indel distance, and much faster to compute in SQL.
WORD_ORDER_FUZZY_JOIN = f"""
    SELECT col_name, hive_field,
           CASE WHEN {sql.levenshtein("a", "b")} < length(a || b) / 5 THEN {sql.ratio("a", "b")} END AS score
    FROM {_TOKEN_SORTED_NAMES} WHERE a <> '' AND b <> '' AND score >= 90"""

NAMES_WITHOUT_MATCH = f"""
    WITH pairs AS {sql.name_pairs(85)}
    SELECT 'legacy' AS side, col_name AS name, legacy_rows AS n_rows
    FROM {sql.LEGACY_NAMES} ANTI JOIN pairs USING (col_name)
    UNION ALL SELECT 'platform', * FROM {sql.PLATFORM_NAMES} ANTI JOIN pairs USING (hive_field)"""

MUTUAL_BEST_MATCHES = f"""
    SELECT col_name, hive_field, score FROM {sql.name_pairs(85)}
    QUALIFY row_number() OVER (PARTITION BY col_name ORDER BY score DESC, hive_field) = 1
        AND row_number() OVER (PARTITION BY hive_field ORDER BY score DESC, col_name) = 1"""

MATCH_CASCADE = f"""
    WITH offers AS (
        SELECT col_name, hive_field, {sql.edit_score("col_name", "hive_field")} AS score,
               CASE WHEN {sql.upper("col_name")} = {sql.upper("hive_field")} THEN 1
                    WHEN a = b AND a <> '' THEN 2 WHEN score >= 85 THEN 3 END AS strictness
        FROM {_TOKEN_SORTED_NAMES} WHERE col_name <> '' AND strictness IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY col_name ORDER BY strictness, score DESC, hive_field) = 1)
    SELECT col_name, coalesce(['same', 'words', 'similar'][strictness], 'none') AS tier, hive_field, score
    FROM {sql.LEGACY_NAMES} LEFT JOIN offers USING (col_name)"""

TWO_KEY_FUZZY_JOIN = f"""
    WITH partners AS MATERIALIZED (
        SELECT *, {sql.edit_score("table_name", "hive_table")} AS table_score
        FROM (SELECT DISTINCT table_name FROM schema_extract), (SELECT DISTINCT hive_table FROM data_catalog)
        WHERE table_score >= 80)
    SELECT DISTINCT table_name, col_name, entry_id, hive_table, hive_field, table_score,
           {sql.edit_score("col_name", "hive_field")} AS column_score
    FROM schema_extract JOIN partners USING (table_name) JOIN data_catalog USING (hive_table)
    WHERE column_score >= 70"""

INCREMENTAL_FUZZY_JOIN = f"""
    SELECT col_name, hive_field, score,
           CASE WHEN col_name IN (SELECT col_name FROM schema_extract WHERE landed_at < '2024-06-01')
                 AND hive_field IN (SELECT hive_field FROM data_catalog WHERE coalesce(updated_at < '2024-06-01', true))
                THEN 1 ELSE 2 END AS first_load
    FROM {sql.name_pairs(90)}"""

REMATCH_AFTER_REVIEW_JOB = f"""
    WITH legacy AS (SELECT DISTINCT {sql.lower_trim_or_null("col_name")} AS col_name FROM schema_extract),
    verdicts AS (
        SELECT {sql.lower_trim("source_name")} AS col_name, {sql.lower_trim("target_name")} AS hive_field,
               last(accepted ORDER BY reviewed_at, review_id) AS accepted
        FROM match_reviews WHERE accepted IS NOT NULL GROUP BY ALL),
    offers AS (
        SELECT col_name, if(accepted, 'confirmed', 'proposed') AS status, hive_field,
               {sql.edit_score("col_name", "hive_field")} AS score
        FROM legacy CROSS JOIN (SELECT DISTINCT {sql.lower_trim_or_null("hive_field")} AS hive_field FROM data_catalog)
        LEFT JOIN verdicts USING (col_name, hive_field) WHERE coalesce(accepted, score >= 70)
        QUALIFY row_number() OVER (PARTITION BY col_name ORDER BY status, score DESC, hive_field) = 1)
    SELECT col_name, coalesce(status, 'open') AS status, hive_field, score
    FROM legacy LEFT JOIN offers USING (col_name) WHERE col_name IS NOT NULL"""
