"""DuckDB reference queries for the final output of the jobs in :mod:`matchframe.streaming.upkeep`."""

from matchframe.plans import sql_parts as sql

STREAM_CURRENT_SCHEMA = """
    SELECT db_name, table_name, col_name, col_position, data_type, extracted_at
    FROM schema_extract WHERE db_name || table_name || col_name IS NOT NULL
    QUALIFY extracted_at = max(extracted_at) OVER (PARTITION BY db_name, table_name)
        AND line_id = min(line_id) OVER (PARTITION BY db_name, table_name, extracted_at, col_name)"""

STREAM_DAILY_MATCH_RATE = f"""
    SELECT extracted_at::DATE AS extract_day, count(*) AS n_lines, count(twin) AS n_matched,
           count(*) FILTER (landed_at > extracted_at + INTERVAL 24 HOURS) AS n_late, n_matched / n_lines AS match_rate
    FROM schema_extract
    LEFT JOIN (SELECT DISTINCT {sql.sorted_words("hive_field")} AS twin FROM data_catalog WHERE twin <> '')
           ON twin = {sql.sorted_words("col_name")}
    WHERE extracted_at IS NOT NULL GROUP BY extract_day"""
