"""DuckDB reference queries for the reports in :mod:`matchframe.plans.learned` that have an exact expected result."""

from matchframe.plans import sql_parts as sql

LEARNED_ABBREVIATIONS = rf"""
    WITH aligned AS (
        SELECT DISTINCT a, b, unnest(a) AS short_word, unnest(b) AS long_word
        FROM (SELECT {sql.words("source_name")} AS a, {sql.words("target_name")} AS b FROM match_reviews WHERE accepted)
        WHERE len(a) = len(b))
    SELECT short_word, long_word, count(*) AS support,
           support / sum(support) OVER (PARTITION BY short_word) AS confidence
    FROM aligned
    WHERE short_word <> long_word AND regexp_full_match(long_word, regexp_replace(short_word, '(.)', '\1.*', 'g'))
    GROUP BY short_word, long_word
    QUALIFY row_number() OVER (PARTITION BY short_word ORDER BY support DESC, long_word) = 1 AND support >= 2"""

ABBREVIATION_AWARE_MATCH = f"""
    WITH spelled_out AS (
        SELECT name, string_agg(word, ' ' ORDER BY word) AS plain,
               string_agg(coalesce(long_word, word), ' ' ORDER BY coalesce(long_word, word)) AS expanded
        FROM (SELECT name, unnest({sql.words("name")}) AS word
              FROM (SELECT col_name AS name FROM schema_extract UNION SELECT hive_field FROM data_catalog))
        LEFT JOIN ({LEARNED_ABBREVIATIONS}) ON word = short_word GROUP BY name)
    SELECT a.name AS col_name, b.name AS hive_field, expanded, a.plain <> b.plain AS needs_glossary
    FROM spelled_out AS a JOIN spelled_out AS b USING (expanded)
    WHERE a.name IN (SELECT col_name FROM schema_extract) AND b.name IN (SELECT hive_field FROM data_catalog)"""
