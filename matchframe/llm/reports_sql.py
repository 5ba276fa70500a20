"""DuckDB queries for the reports that can be expressed in SQL."""

TEXTS_WITHOUT_BOILERPLATE_SQL = r"""
WITH split AS (SELECT doc_id, source, string_split(text, chr(10)) AS lines FROM documents),
lines AS (
    SELECT doc_id, source, number, line, regexp_replace(line, '^[ \t\r\v\f]+|[ \t\r\v\f]+$', '', 'g') AS bare
    FROM (SELECT doc_id, source, unnest(lines) AS line, generate_subscripts(lines, 1) AS number FROM split)
),
spread AS (SELECT bare, bare <> '' AND count(DISTINCT [source]) >= 5 AS removed FROM lines GROUP BY bare)
SELECT doc_id, count(line) AS n_lines, count(*) FILTER (removed) AS n_removed,
    CASE WHEN count(line) > 0 THEN coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT removed), '') END
        AS clean_text
FROM documents LEFT JOIN (lines JOIN spread USING (bare)) USING (doc_id)
GROUP BY doc_id
"""
