"""DuckDB definitions of the reports in :mod:`matchframe.plans.mappings`."""

from matchframe.plans import sql_parts as sql

_MAPPINGS_WITH_KEYS = f"(SELECT * FROM {sql.MAPPINGS} WHERE edw_table IS NOT NULL AND edw_column IS NOT NULL)"
_MAPPING_DATE_SPINE = f"""
    (SELECT DISTINCT area, edw_table, edw_column FROM {_MAPPINGS_WITH_KEYS})
    CROSS JOIN (SELECT DISTINCT snapshot_date FROM mapping_history)
    LEFT JOIN {_MAPPINGS_WITH_KEYS} USING (area, edw_table, edw_column, snapshot_date)"""
_SNAPSHOT_WINDOW = "(PARTITION BY area, edw_table, edw_column ORDER BY snapshot_date)"
_LATEST_TARGET_ORDER = "snapshot_date DESC, eap_table, eap_column"

MAPPING_PROGRESS = f"""
    SELECT snapshot_date, CASE grouping(area, subject) WHEN 0 THEN 'domain' WHEN 1 THEN 'area' ELSE 'all' END AS grain,
           area, subject AS domain_name, count(*) AS n_rows,
           count(*) FILTER (status IN ('mapped', 'verified')) AS n_done,
           count(*) FILTER (status = 'blocked') AS n_blocked, n_done / n_rows AS done_share
    FROM (SELECT DISTINCT *, {sql.lower_trim("mapping_status")} AS status,
                 coalesce({sql.lower_trim_or_null("domain_name")}, 'unknown') AS subject FROM mapping_history)
    GROUP BY snapshot_date, ROLLUP (area, subject)"""

MAPPING_CONFLICTS = f"""
    SELECT snapshot_date, edw_table, edw_column,
           list_sort(list(DISTINCT target)) AS targets, list_sort(list(DISTINCT area)) AS areas
    FROM {_MAPPINGS_WITH_KEYS} WHERE target IS NOT NULL GROUP BY ALL HAVING count(DISTINCT target) > 1"""

MAPPING_SNAPSHOT_DIFF = f"""
    WITH states AS (
        SELECT snapshot_date, area, edw_table, edw_column,
               CASE WHEN count(is_latest) > 0 THEN list_sort(list_distinct(list(target))) END AS new_targets
        FROM {_MAPPING_DATE_SPINE} GROUP BY ALL)
    SELECT snapshot_date, area, edw_table, edw_column,
           CASE WHEN old_targets IS NULL THEN 'added' WHEN new_targets IS NULL THEN 'removed'
                ELSE 'retargeted' END AS change_kind, old_targets, new_targets
    FROM (SELECT *, lag(new_targets) OVER {_SNAPSHOT_WINDOW} AS old_targets FROM states)
    WHERE old_targets IS DISTINCT FROM new_targets
      AND snapshot_date > (SELECT min(snapshot_date) FROM mapping_history)"""

MAPPING_STATUS_HISTORY = f"""
    WITH states AS (
        SELECT snapshot_date, area, edw_table, edw_column, count(is_latest) > 0 AS is_present, min(status) AS status
        FROM {_MAPPING_DATE_SPINE} GROUP BY ALL
    ), turns AS (
        FROM states QUALIFY lag((is_present, status)) OVER {_SNAPSHOT_WINDOW} IS DISTINCT FROM (is_present, status))
    SELECT area, edw_table, edw_column, snapshot_date AS valid_from,
           lead(snapshot_date) OVER {_SNAPSHOT_WINDOW} AS valid_to, status
    FROM turns QUALIFY is_present"""

MAPPING_MASTER_UPSERT = f"""
    SELECT area, edw_table, edw_column,
           first(eap_table ORDER BY {_LATEST_TARGET_ORDER}) FILTER (target IS NOT NULL) AS eap_table,
           first(eap_column ORDER BY {_LATEST_TARGET_ORDER}) FILTER (target IS NOT NULL) AS eap_column,
           min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen, bool_or(is_latest) AS is_active
    FROM {_MAPPINGS_WITH_KEYS} GROUP BY ALL"""

DATED_SNAPSHOT_ARCHIVE = r"""
    SELECT strftime(snapshot_date, 'map.csv%b-%d-%Y') AS folder, snapshot_date,
           nullif(COLUMNS(* EXCLUDE (snapshot_date)), '') AS "\0"
    FROM mapping_history"""

UNMAPPED_COLUMNS_WORKLIST = f"""
    WITH legacy AS (
        SELECT *, count(*) OVER (PARTITION BY edw_column) - 1 AS duplicate_tables
        FROM (SELECT DISTINCT {sql.lower_trim("table_name")} AS edw_table, {sql.lower_trim("col_name")} AS edw_column
              FROM schema_extract WHERE edw_table <> '' AND edw_column <> ''))
    SELECT edw_table AS table_name, edw_column AS column_name, count(area) > 0 AS is_listed, duplicate_tables
    FROM legacy LEFT JOIN (FROM {_MAPPINGS_WITH_KEYS} WHERE is_latest) USING (edw_table, edw_column)
    GROUP BY ALL HAVING count(target) = 0"""

MAPPING_TARGET_CHECK = f"""
    WITH compared AS (
        SELECT *, bool_or(name = eap_column) OVER (PARTITION BY eap_table, eap_column) AS is_found,
               {sql.ratio(sql.normalised("eap_column"), sql.normalised("name"))} AS likeness
        FROM (SELECT DISTINCT eap_table, eap_column FROM {sql.MAPPINGS} WHERE is_latest AND target IS NOT NULL)
        LEFT JOIN (SELECT DISTINCT {sql.lower_trim("table_name")} AS eap_table, {sql.lower_trim("col_name")} AS name
                   FROM {sql.METASTORE_COLUMNS} WHERE name <> '') USING (eap_table))
    SELECT eap_table, eap_column,
           CASE is_found WHEN true THEN 'ok' WHEN false THEN 'no_column' ELSE 'no_table' END AS verdict,
           CASE WHEN NOT is_found THEN name END AS suggestion, CASE WHEN NOT is_found THEN likeness END AS score
    FROM compared QUALIFY row_number() OVER (PARTITION BY eap_table, eap_column ORDER BY likeness DESC, name) = 1"""

COLUMN_LINEAGE_CLOSURE = f"""
    WITH RECURSIVE links AS (
        FROM {sql.MAPPINGS} WHERE is_latest AND target IS NOT NULL
    ), paths AS (
        SELECT edw_table, edw_column, eap_table, eap_column, [[eap_table, eap_column]] AS visited
        FROM links WHERE edw_table || edw_column IS NOT NULL
        UNION
        SELECT paths.edw_table, paths.edw_column, next_table, next_column, visited || [[next_table, next_column]]
        FROM paths JOIN links USING (eap_table, eap_column)
        WHERE next_table || next_column IS NOT NULL AND NOT list_contains(visited, [next_table, next_column]))
    SELECT edw_table, edw_column, eap_table AS reached_table, eap_column AS reached_column,
           min(len(visited))::INT AS hops
    FROM paths GROUP BY ALL"""
