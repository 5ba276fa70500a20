"""DuckDB reference queries for the reports in :mod:`matchframe.plans.drift`."""

from matchframe.plans import sql_parts as sql

SCHEMA_DRIFT = f"""
    WITH listed(db_name, table_name, extracted_at, col_name, data_type) AS (
        SELECT db_name, table_name, extracted_at, {sql.lower_trim("col_name")}, first(data_type ORDER BY line_id)
        FROM schema_extract WHERE db_name || table_name || col_name || extracted_at IS NOT NULL GROUP BY ALL
    ), steps AS (
        SELECT *, lag(extracted_at) OVER (PARTITION BY db_name, table_name ORDER BY extracted_at) AS earlier_at
        FROM (SELECT DISTINCT db_name, table_name, extracted_at FROM listed) QUALIFY earlier_at IS NOT NULL
    ), earlier AS (
        SELECT steps.*, col_name, data_type AS old_type
        FROM steps JOIN listed USING (db_name, table_name) WHERE listed.extracted_at = earlier_at
    ), later AS (
        SELECT steps.*, col_name, data_type AS new_type
        FROM steps JOIN listed USING (db_name, table_name, extracted_at))
    SELECT db_name, table_name, extracted_at, col_name,
           CASE WHEN earlier.col_name IS NULL THEN 'added' WHEN later.col_name IS NULL THEN 'dropped'
                WHEN old_type <> new_type THEN 'retyped' END AS change_kind, old_type, new_type
    FROM earlier FULL JOIN later USING (db_name, table_name, extracted_at, col_name) WHERE change_kind IS NOT NULL"""

RENAME_DETECTION = f"""
    WITH changes AS (SELECT *, {sql.normalised("col_name")} AS form FROM ({SCHEMA_DRIFT}))
    SELECT db_name, table_name, extracted_at, gone.col_name AS old_name, come.col_name AS new_name,
           {sql.ratio("gone.form", "come.form")} AS score
    FROM changes AS gone JOIN changes AS come USING (db_name, table_name, extracted_at)
    WHERE gone.change_kind = 'dropped' AND come.change_kind = 'added' AND score >= 70
    QUALIFY row_number() OVER (
        PARTITION BY db_name, table_name, extracted_at, old_name ORDER BY score DESC, new_name) = 1"""
