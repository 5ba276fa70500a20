"""DuckDB definitions of the reports in :mod:`matchframe.plans.metastore_health`."""

from matchframe.plans import sql_parts as sql

_SIGNATURES = f"""(
    SELECT table_id, list_sort(list(DISTINCT lower(col_name))) AS members FROM {sql.METASTORE_COLUMNS} GROUP BY table_id)"""

COLUMN_INVENTORY = f"""
    WITH followers AS (
        SELECT line.*, heading.col_name AS heading, heading.line_no AS heading_no
        FROM described_rows AS line JOIN described_rows AS heading USING (table_id)
        WHERE heading.line_no < line.line_no AND starts_with(heading.col_name, '#')
    ), partitioning AS (
        SELECT DISTINCT table_id, col_name, true AS is_listed FROM followers
        WHERE heading = '# Partition Information' AND NOT EXISTS (
            SELECT 1 FROM described_rows AS gap
            WHERE gap.table_id = followers.table_id AND gap.col_name = ''
              AND gap.line_no BETWEEN heading_no AND followers.line_no)
    ), owners AS (
        SELECT table_id, first(data_type ORDER BY line_no) AS table_owner FROM followers
        WHERE heading = '# Detailed Table Information' AND col_name = 'Owner' GROUP BY table_id)
    SELECT found.*, coalesce(is_listed, false) AS is_partition, table_owner
    FROM {sql.METASTORE_COLUMNS} AS found
    LEFT JOIN partitioning USING (table_id, col_name) LEFT JOIN owners USING (table_id)"""

SPELLING_VARIANTS = f"""
    WITH spellings AS (SELECT DISTINCT db_name, col_name FROM {sql.METASTORE_COLUMNS})
    SELECT *, {sql.edit_distance("name_a", "name_b")} AS distance, {sql.edit_score("name_a", "name_b")} AS score
    FROM spellings AS a(db_name, name_a) JOIN spellings AS b(db_name, name_b) USING (db_name)
    WHERE name_a < name_b AND score >= 85"""

DUPLICATE_TABLES = f"""
    SELECT table_id, min(table_id) OVER alike AS group_id, count(*) OVER alike AS group_size,
           len(members)::INT AS n_columns
    FROM {_SIGNATURES} WINDOW alike AS (PARTITION BY members) QUALIFY group_size > 1"""

APPROX_SIMILAR_TABLES = f"""
    SELECT table_a, table_b, len(list_intersect(x, y)) / len(list_distinct(x || y)) AS overlap
    FROM {_SIGNATURES} AS a(table_a, x), {_SIGNATURES} AS b(table_b, y) WHERE table_a < table_b AND overlap >= 0.8"""

TYPE_CONFLICTS = f"""
    SELECT name, sum(uses)::BIGINT AS n_columns, count(*)::INT AS n_types,
           first(data_type ORDER BY uses DESC, data_type) AS usual_type, n_columns - max(uses) AS n_deviating
    FROM (SELECT {sql.normalised("col_name")} AS name, data_type, count(*) AS uses FROM {sql.METASTORE_COLUMNS} GROUP BY ALL)
    WHERE name <> '' GROUP BY name HAVING n_types > 1"""

CATALOG_DOCUMENTATION_GAPS = f"""
    WITH documented AS (
        SELECT {sql.lower_trim("hive_db")} AS d, {sql.lower_trim("hive_table")} AS t, {sql.lower_trim("hive_field")} AS c,
               first({sql.lower_trim("hive_type")} ORDER BY entry_id DESC) AS catalog_type
        FROM data_catalog WHERE d <> '' AND t <> '' AND c <> '' GROUP BY ALL
    ), actual AS (
        SELECT {sql.lower_trim("db_name")} AS d, {sql.lower_trim("table_name")} AS t, {sql.lower_trim("col_name")} AS c,
               first({sql.lower_trim("data_type")} ORDER BY table_id, line_no) AS metastore_type
        FROM {sql.METASTORE_COLUMNS} WHERE c <> '' GROUP BY ALL)
    SELECT d AS db_name, t AS table_name, c AS col_name, catalog_type, metastore_type,
           CASE WHEN documented.c IS NULL THEN 'undocumented' WHEN known.c IS NULL THEN 'stale'
                WHEN catalog_type <> metastore_type THEN 'type_differs' ELSE 'ok' END AS verdict
    FROM documented FULL JOIN (FROM actual SEMI JOIN documented USING (d, t)) AS known USING (d, t, c)"""
