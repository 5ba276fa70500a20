"""DuckDB definitions of the reports in :mod:`matchframe.plans.pair_scores`."""

from matchframe.plans import sql_parts as sql

_NORMALISED_PAIRS = f"""(
    SELECT review_id, {sql.normalised("source_name")} AS a, {sql.normalised("target_name")} AS b,
           {sql.sorted_words("source_name")} AS sorted_a, {sql.sorted_words("target_name")} AS sorted_b,
           {sql.sorted_words("source_name", "_")} AS snake_a, {sql.sorted_words("target_name", "_")} AS snake_b
    FROM match_reviews)"""
_TOKENISED_PAIRS = f"SELECT review_id, {sql.words('source_name')} AS a, {sql.words('target_name')} AS b FROM match_reviews"

NORMALISE_NAMES = f"""
    SELECT hive_field, {sql.normalised("hive_field")} AS normalised,
           {sql.normalised("hive_field", "_")} AS with_underscores,
           {sql.sorted_words("hive_field")} AS sorted_words, count(DISTINCT entry_id) AS entries
    FROM data_catalog WHERE hive_field IS NOT NULL GROUP BY hive_field"""

SCORE_PAIRS_EDIT = f"""
    SELECT review_id, {sql.edit_distance("source_name", "target_name")} AS distance,
           {sql.edit_score("source_name", "target_name")} AS score, coalesce(score >= 70, false) AS passes
    FROM match_reviews"""

SCORE_PAIRS_RATIO = (
    f"SELECT review_id, {sql.ratio('a', 'b')} AS score FROM {_NORMALISED_PAIRS}"
)

SCORE_PAIRS_PARTIAL = (
    f"SELECT review_id, {sql.partial('a', 'b')} AS score FROM {_NORMALISED_PAIRS}"
)

SCORE_PAIRS_TOKEN_SORT = f"""
    SELECT review_id, {sql.ratio("sorted_a", "sorted_b")} AS score,
           {sql.ratio("snake_a", "snake_b")} AS score_with_underscores
    FROM {_NORMALISED_PAIRS}"""

SCORE_PAIRS_TOKEN_SET = (
    f"SELECT review_id, score FROM ({sql.token_set_scores(_TOKENISED_PAIRS)})"
)

SCORER_PRECISION_RECALL = f"""
    WITH scores AS (
        SELECT 'edit' AS scorer, review_id, score FROM ({SCORE_PAIRS_EDIT})
        UNION ALL SELECT 'ratio', review_id, score FROM ({SCORE_PAIRS_RATIO})
        UNION ALL SELECT 'partial', review_id, score FROM ({SCORE_PAIRS_PARTIAL})
        UNION ALL SELECT 'token-sort', review_id, score FROM ({SCORE_PAIRS_TOKEN_SORT})
        UNION ALL SELECT 'token-set', review_id, score FROM ({SCORE_PAIRS_TOKEN_SET})
    ), measured AS (
        SELECT scorer, threshold::INT AS threshold,
               count(*) FILTER (score >= threshold AND accepted) AS true_pos,
               count(*) FILTER (score >= threshold AND NOT accepted) AS false_pos,
               count(*) FILTER (accepted) - true_pos AS false_neg,
               true_pos / nullif(true_pos + false_pos, 0) AS match_precision,
               true_pos / nullif(true_pos + false_neg, 0) AS match_recall,
               2 * true_pos / nullif(2 * true_pos + false_pos + false_neg, 0) AS f1
        FROM scores JOIN match_reviews USING (review_id), range(0, 101, 5) AS levels(threshold)
        WHERE source_name IS NOT NULL AND target_name IS NOT NULL GROUP BY scorer, threshold)
    SELECT *, row_number() OVER (PARTITION BY scorer ORDER BY f1 DESC NULLS LAST, threshold DESC) = 1 AS is_best
    FROM measured"""

RANKED_CSV_EXPORT = f"""
    SELECT review_id, nullif(source_name, '') AS source_name, nullif(target_name, '') AS target_name, score,
           row_number() OVER (ORDER BY score DESC NULLS LAST, review_id) AS file_order
    FROM match_reviews JOIN ({SCORE_PAIRS_EDIT}) USING (review_id)"""
