"""DuckDB reference queries for the reports in :mod:`matchframe.plans.clusters`."""

from matchframe.plans import sql_parts as sql

NEAR_DUPLICATE_RECORDS = f"""
    SELECT a.c_custkey AS key_a, b.c_custkey AS key_b, {sql.edit_distance("a.c_name", "b.c_name")} AS distance,
           {sql.edit_score("a.c_name", "b.c_name")} AS score
    FROM customer AS a, customer AS b WHERE key_a < key_b AND score >= 94"""

NAME_CLUSTERS = f"""
    WITH RECURSIVE counted AS (
        SELECT name, count(*) AS uses
        FROM (SELECT col_name AS name FROM schema_extract UNION ALL SELECT hive_field FROM data_catalog)
        WHERE name IS NOT NULL GROUP BY name
    ), links AS MATERIALIZED (
        SELECT a.name AS fellow, b.name AS further FROM counted AS a, counted AS b
        WHERE a.name < b.name AND {sql.edit_score("a.name", "b.name")} >= 85
    ), both_ways AS (
        FROM links UNION SELECT further, fellow FROM links
    ), reached AS (
        SELECT name, name AS fellow FROM counted UNION SELECT name, further FROM reached JOIN both_ways USING (fellow))
    SELECT reached.name, first(fellow ORDER BY uses DESC, fellow) AS standard_name, count(*) AS cluster_size
    FROM reached JOIN counted ON counted.name = fellow GROUP BY reached.name"""

CONFIRMED_SYNONYM_GROUPS = f"""
    WITH RECURSIVE verdicts AS (
        SELECT {sql.lower_trim("source_name")} AS name, {sql.lower_trim("target_name")} AS fellow, accepted
        FROM match_reviews WHERE name <> '' AND fellow <> ''
    ), links(fellow, further) AS (
        SELECT name, fellow FROM verdicts WHERE accepted UNION SELECT fellow, name FROM verdicts WHERE accepted
    ), reached AS (
        SELECT fellow AS name, fellow FROM links UNION SELECT name, further FROM reached JOIN links USING (fellow)
    ), grouped AS (
        SELECT name, min(fellow) AS group_name, count(*) AS group_size FROM reached GROUP BY name
    ), rejected AS (
        SELECT group_name, count(*) AS rejections
        FROM verdicts JOIN reached USING (name, fellow) JOIN grouped USING (name) WHERE NOT accepted GROUP BY 1)
    SELECT grouped.*, coalesce(rejections, 0) AS contradictions FROM grouped LEFT JOIN rejected USING (group_name)"""
