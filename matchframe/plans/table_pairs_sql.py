"""DuckDB definitions of the reports in :mod:`matchframe.plans.table_pairs`."""

from matchframe.plans import sql_parts as sql

TABLE_SCOPED_BEST_MATCH = f"""
    WITH scored AS (
        SELECT edw_table, eap_table, col_name, hive_field, {sql.ratio("a", "b")} AS score
        FROM (SELECT DISTINCT edw_table, eap_table FROM {sql.MAPPINGS})
        JOIN (SELECT DISTINCT {sql.lower_trim("table_name")} AS edw_table, col_name, {sql.sorted_words("col_name")} AS a
              FROM schema_extract WHERE col_name IS NOT NULL) USING (edw_table)
        JOIN (SELECT DISTINCT {sql.lower_trim("hive_table")} AS eap_table, hive_field, {sql.sorted_words("hive_field")} AS b
              FROM data_catalog WHERE hive_field IS NOT NULL) USING (eap_table))
    SELECT *, score - lead(score) OVER ranking AS margin FROM scored
    WINDOW ranking AS (PARTITION BY edw_table, eap_table, col_name ORDER BY score DESC, hive_field)
    QUALIFY row_number() OVER ranking = 1"""

TABLE_MATCH_BY_COLUMNS = f"""
    SELECT db_name, table_name, table_id, len(list_intersect(x, y))::INT AS shared,
           shared / nullif(len(list_distinct(x || y)), 0) AS overlap
    FROM (SELECT db_name, table_name, list_distinct(list({sql.lower_trim_or_null("col_name")})) AS x
          FROM schema_extract WHERE db_name || table_name IS NOT NULL GROUP BY ALL),
         (SELECT table_id, list_distinct(list({sql.lower_trim_or_null("col_name")})) AS y
          FROM {sql.METASTORE_COLUMNS} GROUP BY ALL)
    WHERE overlap >= 0.25
    QUALIFY row_number() OVER (PARTITION BY db_name, table_name ORDER BY overlap DESC, table_id) = 1"""
