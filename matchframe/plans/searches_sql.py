"""DuckDB definitions of the reports in :mod:`matchframe.plans.searches`."""

from matchframe.plans import sql_parts as sql

CATALOG_SEARCH_JOB = f"""
    WITH scores AS (
        SELECT col_name, term, place, {sql.ratio("a", "b")} AS score
        FROM (SELECT DISTINCT col_name, {sql.sorted_words("col_name")} AS a FROM described_rows),
             (SELECT *, {sql.sorted_words("term")} AS b
              FROM (VALUES (1, 'OTHR_DEST_TX'), (2, 'CUST_SEG_DN')) t(place, term))
    ), ranked AS (
        SELECT col_name, max(score) AS maxScore,
               '[' || string_agg('["' || term || '", ' || score || ']', ', ' ORDER BY score DESC, place)
                   || ']' AS matchCols
        FROM scores GROUP BY col_name)
    SELECT col_name AS colName, data_type AS dataType, col_comment AS comment, listed.db_name AS database,
           listed.table_name AS tableName, is_temporary AS isTemporary, maxScore, matchCols
    FROM {sql.METASTORE_COLUMNS} JOIN catalog_tables AS listed USING (table_id) JOIN ranked USING (col_name)
    WHERE is_temporary OR listed.db_name IN (SELECT db_name FROM catalog_databases)"""

LIST_DATABASES_AND_TABLES = """
    WITH allowed AS (
        SELECT request_id, db_name FROM search_requests, catalog_databases
        WHERE coalesce(len(db_names), 0) = 0 OR list_contains(db_names, db_name)
    ), named AS (
        SELECT request_id, db_name, table_id, table_name, is_temporary FROM search_requests, catalog_tables
        WHERE coalesce(len(table_names), 0) = 0 OR list_contains(table_names, table_name))
    SELECT * FROM allowed LEFT JOIN (SELECT * FROM named WHERE NOT is_temporary) USING (request_id, db_name)
    UNION ALL SELECT * FROM named WHERE is_temporary AND request_id IN (SELECT request_id FROM allowed)"""

TERM_HITS_BY_DATABASE = f"""
    WITH hits AS MATERIALIZED (
        SELECT col_name, term, {sql.ratio("a", "b")} AS score
        FROM (SELECT DISTINCT col_name, {sql.normalised("col_name")} AS a FROM described_rows),
             (SELECT DISTINCT term, {sql.normalised("term")} AS b FROM search_requests, unnest(terms) AS t(term))
        WHERE score >= 80)
    SELECT db_name, term, count(*) AS n_columns, count(DISTINCT table_id) AS n_tables, max(score) AS best_score
    FROM {sql.METASTORE_COLUMNS} JOIN hits USING (col_name) GROUP BY db_name, term"""

DESCRIPTION_SEARCH = f"""
    SELECT entry_id, term, hive_field, {sql.partial("term", "prose")} AS score
    FROM (SELECT DISTINCT entry_id, hive_field, {sql.normalised("description")} AS prose FROM data_catalog),
         (VALUES ('customer segment'), ('other destination'), ('curency code')) AS t(term)
    WHERE score >= 85"""
