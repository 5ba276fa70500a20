"""DuckDB reference queries for the final output of the jobs in :mod:`matchframe.streaming.matching`."""

from matchframe.plans import sql_parts as sql
from matchframe.plans.worklist_sql import CATALOG_FIELDS, LINE_PAIRS, best_matches

STREAM_FUZZY_JOIN = f"SELECT * FROM {LINE_PAIRS} WHERE score >= 70"

STREAM_BEST_MATCH_SO_FAR = f"""
    SELECT row_no, precedence AS entry_id, matchedCols AS hive_field, maxScore AS score
    FROM {best_matches("unmatched_columns", "column_name", CATALOG_FIELDS, sql.sorted_words)} WHERE score IS NOT NULL"""

STREAM_TERM_ALERTS = f"""
    SELECT DISTINCT entry_id, term, hive_db, hive_table, hive_field, {sql.ratio("a", "b")} AS score
    FROM (SELECT *, {sql.sorted_words("hive_field")} AS a FROM data_catalog),
         (SELECT *, {sql.sorted_words("term")} AS b FROM (VALUES ('OTHR_DEST_TX'), ('CUST_SEG_DN')) AS t(term))
    WHERE score >= 70"""

STREAM_TWO_FEED_MATCH = f"""
    SELECT DISTINCT line_id, entry_id, col_name, hive_field, {sql.edit_score("col_name", "hive_field")} AS score
    FROM schema_extract JOIN data_catalog ON {sql.lower_trim_or_null("table_name")} = {sql.lower_trim("hive_table")}
    WHERE abs(epoch_us(updated_at) - epoch_us(extracted_at)) <= 30 * 24 * 3600e6 AND score >= 70"""
