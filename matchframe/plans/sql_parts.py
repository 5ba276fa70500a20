"""Shared SQL fragments for the DuckDB report definitions. They favour readability over performance."""


def lower_trim(name: str) -> str:
    return f"lower(trim({name}, ' '))"


def lower_trim_or_null(name: str) -> str:
    return f"nullif({lower_trim(name)}, '')"


def normalised(name: str, letters: str = "") -> str:
    return rf"trim(lower(regexp_replace({name}, '[^\p{{L}}\p{{N}}{letters}]', ' ', 'g')), ' ')"


def words(name: str, letters: str = "") -> str:
    return f"regexp_extract_all({normalised(name, letters)}, '[^ ]+')"


def joined(word_list: str) -> str:
    return f"list_reduce({word_list}, lambda text, word: ltrim(text || ' ' || word, ' '), '')"


def sorted_words(name: str, letters: str = "") -> str:
    return joined(f"list_sort({words(name, letters)})")


def upper(name: str) -> str:
    return f"upper(replace({name}, 'ß', 'SS'))"


def levenshtein(a: str, b: str) -> str:
    """Build a character-level Levenshtein distance expression.

    DuckDB counts bytes, so pairs containing non-ASCII characters are first remapped to single-byte characters.
    """
    alphabet = (
        f"array_to_string(list_sort(list_distinct(string_split({a} || {b}, ''))), '')"
    )
    ascii_chars = "array_to_string(list_transform(range(1, 128), lambda code: chr(code::INT)), '')"
    translated_args = ", ".join(
        f"translate({text}, {alphabet}, {ascii_chars})" for text in (a, b)
    )
    is_ascii = f"strlen({a}) = length({a}) AND strlen({b}) = length({b})"
    return f"(CASE WHEN {is_ascii} THEN levenshtein({a}, {b}) ELSE levenshtein({translated_args}) END)::INT"


def edit_distance(a: str, b: str) -> str:
    return levenshtein(upper(a), upper(b))


def edit_score(a: str, b: str) -> str:
    return f"(100 - {edit_distance(a, b)} / (nullif(length({a}) + length({b}), 0) / 2) * 100)"


def ratio(a: str, b: str) -> str:
    """Build a similarity ratio expression based on the longest common subsequence (LCS).

    With enough padding around each character of ``b``, a minimal edit script preserves exactly an LCS,
    so the LCS length can be derived from the Levenshtein distance.
    """
    padding = f"repeat('#', length({a}))"
    padded = f"({padding} || regexp_replace({b}, '(.)', '\\1' || {padding}, 'g'))"
    lcs_length = f"(length({padded}) - {levenshtein(a, padded)})"
    total_length = f"(length({a}) + length({b}))"
    return f"(CASE WHEN {total_length} = 0 THEN 100 ELSE round_even(200 * {lcs_length} / {total_length}, 0) END)::INT"


def partial(a: str, b: str) -> str:
    def best_window_score(needle: str, haystack: str) -> str:
        end_positions = f"range(1, length({haystack}) + length({needle}))"
        windows = f"list_transform({end_positions}, lambda stop: ({haystack})[greatest(stop - length({needle}) + 1, 1):stop])"
        max_score = f"list_max(list_transform({windows}, lambda piece: {ratio(needle, 'piece')}))"
        return f"CASE WHEN length({needle}) <= length({haystack}) THEN {max_score} END"

    symmetric_score = f"greatest({best_window_score(a, b)}, {best_window_score(b, a)})"
    return f"(CASE WHEN {a} = '' OR {b} = '' THEN {ratio(a, b)} ELSE {symmetric_score} END)"


def token_set_scores(pairs_query: str) -> str:
    """Add the token set ratio as ``score`` to ``pairs_query``, which must return the token lists ``a`` and ``b``."""
    intersection = "list_sort(list_intersect(a, b))"

    def concat_intersection_and_difference(left: str, right: str) -> str:
        difference = f"list_filter({left}, lambda w: NOT list_contains({right}, w))"
        return joined(f"{intersection} || list_sort(list_distinct({difference}))")

    return f"""
        SELECT *, CASE WHEN a IS NULL OR b IS NULL THEN NULL WHEN len(a) = 0 OR len(b) = 0 THEN 0
                       ELSE greatest({ratio("i", "x")}, {ratio("i", "y")}, {ratio("x", "y")}) END AS score
        FROM (SELECT *, {joined(intersection)} AS i, {concat_intersection_and_difference("a", "b")} AS x, {concat_intersection_and_difference("b", "a")} AS y FROM ({pairs_query}))"""


def name_pairs(threshold: int) -> str:
    """Build a subquery of all legacy and platform name pairs whose edit score meets ``threshold``."""
    return f"""(
        SELECT col_name, hive_field, {edit_distance("col_name", "hive_field")} AS distance,
               {edit_score("col_name", "hive_field")} AS score, legacy_rows, catalog_rows
        FROM {LEGACY_NAMES}, {PLATFORM_NAMES} WHERE score >= {threshold})"""


LEGACY_NAMES = """(
    SELECT col_name, count(*) AS legacy_rows FROM schema_extract WHERE col_name IS NOT NULL GROUP BY col_name)"""

PLATFORM_NAMES = """(
    SELECT hive_field, count(*) AS catalog_rows FROM data_catalog WHERE hive_field IS NOT NULL GROUP BY hive_field)"""

METASTORE_COLUMNS = """(
    SELECT DISTINCT * FROM described_rows AS line WHERE NOT EXISTS (
        SELECT 1 FROM described_rows AS heading
        WHERE heading.table_id = line.table_id AND heading.line_no <= line.line_no
          AND (heading.col_name = '' OR starts_with(heading.col_name, '#'))))"""

MAPPINGS = f"""(
    SELECT snapshot_date, area, {lower_trim_or_null("mapping_status")} AS status,
           {lower_trim_or_null("edw_table_name")} AS edw_table, {lower_trim_or_null("edw_column_name")} AS edw_column,
           {lower_trim_or_null("eap_table_name")} AS eap_table, {lower_trim_or_null("eap_column_name")} AS eap_column,
           {lower_trim_or_null("eap_consumption_table_name")} AS next_table,
           {lower_trim_or_null("eap_consumption_column_name")} AS next_column,
           eap_table || '.' || eap_column AS target, snapshot_date = max(snapshot_date) OVER () AS is_latest
    FROM mapping_history)"""
