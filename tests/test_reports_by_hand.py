"""Test reports on small inputs with hand-computed results, covering ties, nulls, duplicates and boundary values."""

from datetime import date, datetime

from pyspark.sql import functions as F

from matchframe.functions.data_types import type_compatibility
from matchframe.plans import (
    clusters,
    crosswalk,
    drift,
    mappings,
    metastore_health,
    pair_scores,
    table_pairs,
    worklist,
)
from matchframe.runtime import literal_rows
from tests.support import assert_rows, write_column_name_tables, write_tables

JAN, FEB, MAR, APR = (date(2024, month, 1) for month in range(1, 5))
TWENTY_CHAR_NAME = "abcdefghijklmnopqrst"


def make_extract_rows(*columns):
    """Build sequentially numbered ``schema_extract`` rows for one database from (day, table, column, type) tuples."""
    return [
        (
            line_id,
            "db",
            table,
            name,
            1,
            data_type,
            None,
            day and datetime(2024, 1, day),
            datetime(2024, 6, 1),
        )
        for line_id, (day, table, name, data_type) in enumerate(columns)
    ]


def described(table_id, table, *lines, database="db"):
    """Build a table's DESCRIBE output rows from ``name:type`` strings."""
    return [
        (table_id, line_no, database, table, *line.split(":"))
        for line_no, line in enumerate(lines, 1)
    ]


def make_mapping_row(
    day, source_col, target=None, status=None, area="team", **overrides
):
    """Build a row mapping a column of the legacy table ``t`` to ``target``, given as ``table.column``."""
    eap_table, _, eap_column = (target or "").partition(".")
    names = {
        "edw_table_name": "t",
        "edw_column_name": source_col,
        "eap_table_name": eap_table,
    }
    return (
        {
            "snapshot_date": day,
            "area": area,
            "mapping_status": status,
            "eap_column_name": eap_column,
        }
        | names
        | overrides
    )


def test_schema_drift(spark, tmp_path):
    current = [
        (2, "t", " A", "INT"),
        (2, "t", "a", "DATE"),
        (2, "t", "b", "int"),
        (2, "t", "c", None),
    ]
    current += [(2, "t", "e", "X")]
    previous = [(1, "t", name, "INT") for name in "abcd"]
    ignored = [
        (None, "t", "z", "INT"),
        (3, "t", None, "INT"),
        (5, "first version", "a", "INT"),
    ]
    actual = drift.schema_drift(
        spark,
        write_tables(
            tmp_path, schema_extract=make_extract_rows(*current, *previous, *ignored)
        ),
    )
    changes = [
        ("b", "retyped", "INT", "int"),
        ("d", "dropped", "INT", None),
        ("e", "added", None, "X"),
    ]
    assert_rows(
        actual, [("db", "t", datetime(2024, 1, 2), *change) for change in changes]
    )


def test_rename_detection(spark, tmp_path):
    versions = {
        1: ["abcdefghij", "abcdefghik", "qrstuv", "kept"],
        2: ["abcdefg123", "ABCDEFG124", "qrst12", "kept"],
    }
    extract_rows = make_extract_rows(
        *((day, "t", name, "INT") for day, names in versions.items() for name in names)
    )
    actual = drift.rename_detection(
        spark, write_tables(tmp_path, schema_extract=extract_rows)
    )
    expected = [("abcdefghij", "abcdefg123", 70), ("abcdefghik", "abcdefg123", 70)]
    assert_rows(actual.select("old_name", "new_name", "score"), expected)


def test_match_cascade(spark, tmp_path):
    legacy = ["straße", "a_b", "x_x_y", TWENTY_CHAR_NAME, "", "#", None]
    platform = [
        "STRASSE",
        "strasse",
        "b a",
        "y_x",
        TWENTY_CHAR_NAME[:17] + "123",
        "",
        "?",
    ]
    assert_rows(
        crosswalk.match_cascade(
            spark, write_column_name_tables(tmp_path, legacy, platform)
        ),
        [
            ("straße", "same", "STRASSE", 100),
            ("a_b", "words", "b a", 0),
            (TWENTY_CHAR_NAME, "similar", TWENTY_CHAR_NAME[:17] + "123", 85),
            *((name, "none", None, None) for name in ("x_x_y", "", "#")),
        ],
    )


def test_mutual_best_matches_and_unmatched_names(spark, tmp_path):
    similar = TWENTY_CHAR_NAME[:17] + "123"
    dissimilar = "1234" + TWENTY_CHAR_NAME[4:]
    data_dir = write_column_name_tables(
        tmp_path,
        [TWENTY_CHAR_NAME, "ID", "id", "", None],
        [similar, dissimilar, dissimilar, "Id", "iD", ""],
    )
    assert_rows(
        crosswalk.mutual_best_matches(spark, data_dir),
        [(TWENTY_CHAR_NAME, similar, 85), ("ID", "Id", 100)],
    )
    unmatched = [("legacy", "", 1), ("platform", "", 1), ("platform", dissimilar, 2)]
    assert_rows(crosswalk.names_without_match(spark, data_dir), unmatched)


def test_two_key_fuzzy_join(spark, tmp_path):
    extract_rows = make_extract_rows(
        *[(1, "abcde", "abcdefghij", "INT")] * 2,
        (1, "", "abcdefghij", "INT"),
        (1, None, "x", "INT"),
    )
    catalog = [(1, "d", "ABCDX", "abcdefg123")] * 2 + [
        (2, "d", "abcxx", "abcdefghij"),
        (3, "d", "abcde", "abcdef1234"),
    ]
    data_dir = write_tables(
        tmp_path,
        schema_extract=extract_rows,
        data_catalog=[*catalog, (4, "d", "", "abcdefghij")],
    )
    assert_rows(
        crosswalk.two_key_fuzzy_join(spark, data_dir),
        [("abcde", "abcdefghij", 1, "ABCDX", "abcdefg123", 80, 70)],
    )


def test_column_inventory(spark, tmp_path):
    lines = [
        "Owner:int",
        "day:date",
        "Type:int",
        "# Partition Information:",
        "# col_name:",
        "day:date",
        ":",
    ]
    lines += [
        "Owner:no",
        "# Detailed Table Information:",
        "Type:VIEW",
        "Owner:ann",
        "Owner:bob",
    ]
    rows = (
        described(1, "t", *lines) * 2
        + described(2, "u", "day:int")
        + described(3, "v", "#x:", "a:int")
    )
    actual = metastore_health.column_inventory(
        spark, write_tables(tmp_path, described_rows=rows)
    )
    expected = [
        (1, "Owner", False, "ann"),
        (1, "day", True, "ann"),
        (1, "Type", False, "ann"),
        (2, "day", False, None),
    ]
    assert_rows(
        actual.select("table_id", "col_name", "is_partition", "table_owner"), expected
    )


def test_documentation_gaps(spark, tmp_path):
    rows = described(2, "T", "a:date") + described(
        1, "t ", "A:INT", "b:int", "c:int", "d:int", ":", "e:int"
    )
    fields = [
        ("a", "date"),
        ("A ", " int"),
        ("b", "string"),
        ("c", None),
        ("e", "int"),
        (" ", "int"),
    ]
    catalog = [(entry_id, "DB", "t", *field) for entry_id, field in enumerate(fields)]
    data_dir = write_tables(
        tmp_path,
        described_rows=rows + described(3, "unlisted", "a:int"),
        data_catalog=catalog,
    )
    expected = [
        ("a", "int", "int", "ok"),
        ("b", "string", "int", "type_differs"),
        ("c", None, "int", "ok"),
    ]
    expected += [("d", None, "int", "undocumented"), ("e", "int", None, "stale")]
    assert_rows(
        metastore_health.catalog_documentation_gaps(spark, data_dir),
        [("db", "t", *row) for row in expected],
    )


def test_duplicate_tables_type_conflicts_and_spelling_variants(spark, tmp_path):
    rows = described(1, "t", "a_b:int", "c:int") * 2 + described(
        2, "u", "C:int", "A_B:INT", "c:int", "#:", "c:date"
    )
    rows += (
        described(3, "v", "a_b :date", "c:int", database="")
        + described(4, "w", ":")
        + described(5, "x", ":")
    )
    data_dir = write_tables(tmp_path, described_rows=rows)
    assert_rows(
        metastore_health.duplicate_tables(spark, data_dir), [(1, 1, 2, 2), (2, 1, 2, 2)]
    )
    assert_rows(
        metastore_health.type_conflicts(spark, data_dir), [("a b", 3, 3, "INT", 2)]
    )
    variants = [("db", "A_B", "a_b", 0, 100), ("db", "C", "c", 0, 100)]
    assert_rows(metastore_health.spelling_variants(spark, data_dir), variants)


def test_mapping_snapshot_diff_and_status_history(spark, tmp_path):
    rows = [
        make_mapping_row(JAN, "a", "p.x", "Mapped"),
        make_mapping_row(FEB, " A", "P.x", "verified"),
    ]
    rows += [make_mapping_row(FEB, "a", None, "mapped ")]
    rows += [
        make_mapping_row(APR, "a", "p.", "mapped"),
        make_mapping_row(FEB, "b", "p.y", " "),
        make_mapping_row(MAR, "b", "p.z"),
    ]
    data_dir = write_tables(
        tmp_path,
        mapping_history=[
            *rows,
            make_mapping_row(MAR, "b", "p.y"),
            make_mapping_row(MAR, None, "p.y"),
        ],
    )
    assert_rows(
        mappings.mapping_snapshot_diff(spark, data_dir).drop("area", "edw_table"),
        [
            (FEB, "b", "added", None, ["p.y"]),
            (MAR, "a", "removed", ["p.x"], None),
            (MAR, "b", "retargeted", ["p.y"], ["p.y", "p.z"]),
            (APR, "a", "added", None, []),
            (APR, "b", "removed", ["p.y", "p.z"], None),
        ],
    )
    periods = [
        ("a", JAN, MAR, "mapped"),
        ("a", APR, None, "mapped"),
        ("b", FEB, APR, None),
    ]
    assert_rows(
        mappings.mapping_status_history(spark, data_dir).drop("area", "edw_table"),
        periods,
    )


def test_mapping_conflicts_and_progress(spark, tmp_path):
    rows = [make_mapping_row(JAN, "a", "p.x", " Mapped", domain_name="Sales ")] * 2 + [
        make_mapping_row(JAN, "A", "P.X ", "blocked")
    ]
    rows += [
        make_mapping_row(JAN, "a", "p.y", "verified", "other"),
        make_mapping_row(JAN, "a", None, None, "idle", domain_name=""),
    ]
    data_dir = write_tables(tmp_path, mapping_history=rows)
    assert_rows(
        mappings.mapping_conflicts(spark, data_dir),
        [(JAN, "t", "a", ["p.x", "p.y"], ["other", "team"])],
    )
    progress_df = (
        mappings.mapping_progress(spark, data_dir)
        .filter("area IS NULL OR area = 'team'")
        .drop("snapshot_date")
    )
    expected = [
        ("domain", "team", "sales", 1, 1, 0, 1),
        ("domain", "team", "unknown", 1, 0, 1, 0),
    ]
    assert_rows(
        progress_df,
        [
            *expected,
            ("area", "team", None, 2, 1, 1, 0.5),
            ("all", None, None, 4, 2, 1, 0.5),
        ],
    )


def test_mapping_target_check(spark, tmp_path):
    history = [
        make_mapping_row(JAN, "a", "old.x"),
        *(
            make_mapping_row(FEB, "a", target)
            for target in ("P. AB", "p.ax", "p.owner", "q.a", "p.")
        ),
    ]
    rows = described(1, "p", "ac:int", ":", "Owner:ann") + described(
        2, " P", "AB:int", database="other"
    )
    data_dir = write_tables(
        tmp_path, mapping_history=history, described_rows=rows + described(3, "q", "#:")
    )
    expected = [
        ("p", "ab", "ok", None, None),
        ("p", "ax", "no_column", "ab", 50),
        ("p", "owner", "no_column", "ab", 0),
    ]
    assert_rows(
        mappings.mapping_target_check(spark, data_dir),
        [*expected, ("q", "a", "no_table", None, None)],
    )


def test_unmapped_columns_worklist_and_lineage_closure(spark, tmp_path):
    def make_edge(source, table, column):
        return make_mapping_row(
            FEB,
            None,
            source,
            eap_consumption_table_name=table,
            eap_consumption_column_name=column,
        )

    history = [
        make_mapping_row(JAN, "c", "p.x"),
        make_mapping_row(FEB, "A", "p.x"),
        make_mapping_row(FEB, "a"),
        make_mapping_row(FEB, "b", "p."),
    ]
    history += [
        make_edge("p.x", "t", "a"),
        make_edge("t.a", "p", "x"),
        make_edge("t.a", "r", "z"),
    ]
    extract_rows = make_extract_rows(
        *((1, "T ", name, "INT") for name in "abcc "), (1, "u", "B", "INT")
    )
    data_dir = write_tables(
        tmp_path, mapping_history=history, schema_extract=extract_rows
    )
    unmapped = [("t", "b", True, 1), ("t", "c", False, 0), ("u", "b", False, 1)]
    assert_rows(mappings.unmapped_columns_worklist(spark, data_dir), unmapped)
    downstream = [("p", "x", 1), ("t", "a", 2), ("r", "z", 3)]
    assert_rows(
        mappings.column_lineage_closure(spark, data_dir),
        [("t", "a", *column) for column in downstream],
    )


def test_best_match_within_mapped_tables(spark, tmp_path):
    catalog = [
        (1, "d", "P", "id_cust"),
        (2, "d", "p", "cust id"),
        (3, "d", "q", "cust_no"),
    ]
    history = [
        make_mapping_row(JAN, "x", f"{table}.y") for table in ("p", "q", "undocumented")
    ]
    extract_rows = make_extract_rows(
        (1, "T", "CUST_ID", "INT"), (1, "unmapped", "CUST_ID", "INT")
    )
    data_dir = write_tables(
        tmp_path,
        mapping_history=history,
        schema_extract=extract_rows,
        data_catalog=catalog,
    )
    expected = [
        ("t", "p", "CUST_ID", "cust id", 100, 0),
        ("t", "q", "CUST_ID", "cust_no", 71, None),
    ]
    assert_rows(table_pairs.table_scoped_best_match(spark, data_dir), expected)


def test_precision_and_recall(spark, tmp_path):
    decisions = [
        ("abcd", "abcd", True),
        ("abcd", "abcx", False),
        ("abcd", "abcx", False),
        ("", "", True),
    ]
    decisions += [("abcd", "abcd", None), (None, "abcd", True)]
    reviews = [
        (review_id, a, b, None, None, accepted)
        for review_id, (a, b, accepted) in enumerate(decisions)
    ]
    actual = pair_scores.scorer_precision_recall(
        spark, write_tables(tmp_path, match_reviews=reviews)
    )
    metrics = {row[:2]: row[2:] for row in actual.collect()}
    assert len(metrics) == 5 * 21 and sum(row[-1] for row in metrics.values()) == 5
    assert metrics["edit", 75] == (1, 2, 1, 1 / 3, 0.5, 0.4, False)
    assert (
        metrics["edit", 80] == (1, 0, 1, 1, 0.5, 2 / 3, False)
        and metrics["edit", 100][-1]
    )
    assert metrics["ratio", 100] == (2, 0, 0, 1, 1, 1, True) and metrics[
        "token-set", 5
    ][:3] == (1, 2, 1)


def test_threshold_sweep(spark, tmp_path):
    unmatched_rows = [
        (1, "t", "ABCD"),
        (2, "t", "abcd"),
        (3, "t", "abxy"),
        (4, "t", ""),
    ]
    data_dir = write_column_name_tables(
        tmp_path, ["abcx", "abcx", "", None], [], unmatched_columns=unmatched_rows
    )
    expected = [
        (50, 6, 2, 3),
        *((t, 4, 2, 2) for t in range(55, 80, 5)),
        *((t, 0, 0, 0) for t in range(80, 101, 5)),
    ]
    assert_rows(worklist.threshold_sweep(spark, data_dir), expected)


def test_near_duplicate_records(spark, tmp_path):
    names = [
        "a" * 50,
        "a" * 50,
        "A" * 50,
        "a" * 47 + "xyz",
        "wxyz" + "a" * 46,
        "",
        "",
        None,
    ]
    literal_rows(
        spark, enumerate(names), "c_custkey long, c_name string"
    ).write.parquet(f"{tmp_path}/customer.parquet")
    expected = [
        (0, 1, 0, 100),
        (0, 2, 0, 100),
        (1, 2, 0, 100),
        *((key, 3, 3, 94) for key in range(3)),
    ]
    assert_rows(clusters.near_duplicate_records(spark, str(tmp_path)), expected)


def test_type_compatibility(spark):
    casts = {
        "safe": """smallint>int integer>int int>decimal(12,2) bigint>decimal(19,0) int>float decimal(9,0)>int
            decimal(18,0)>bigint decimal(15,0)>double decimal(15,2)>decimal(18,4) float>double char(3)>varchar(3)
            clob>string date>timestamp(0) timestamp(6)>timestamp boolean>boolean""",
        "lossy": """bigint>int int>decimal(11,2) bigint>double decimal(10,0)>int decimal(5,0)>smallint decimal(2,1)>int
            decimal(15,2)>double decimal(16,0)>double decimal(9,6)>decimal(18,4) double>decimal(38,10) float>bigint
            varchar(11)>char(10) string>varchar(4000) timestamp(0)>date timestamp>timestamp(3)""",
        "convert": "int>string date>string char(1)>boolean array<int>>int",
    }
    expected = [
        (*pair.rsplit(">", 1), verdict)
        for verdict, pairs in casts.items()
        for pair in pairs.split()
    ]
    expected += [(None, "int", "unknown"), ("int", None, "unknown")]
    pairs = literal_rows(spark, expected, "a string, b string")
    assert_rows(
        pairs.withColumn("verdict", type_compatibility(F.col("a"), F.col("b"))),
        expected,
    )


def test_mapped_type_compatibility_uses_latest_extract_and_lowest_table_id(
    spark, tmp_path
):
    extract_rows = make_extract_rows(
        (2, "t", "a", "DATE"),
        (2, "T", "A ", " BIGINT"),
        (1, "t", "a", "CLOB"),
        (None, "t", "a", "CLOB"),
    )
    extract_rows += make_extract_rows((1, "t", "b", "INT"), (2, "t", "b", " "))
    history = [
        make_mapping_row(JAN, "c", "p.x"),
        make_mapping_row(FEB, "a", "p.x"),
        make_mapping_row(FEB, "A", "P.x"),
        make_mapping_row(FEB, "b", "p.y"),
    ]
    rows = described(2, "p", "x:bigint") + described(
        1, "p", "X:INT", "x:date", ":", "y:int", database="other"
    )
    data_dir = write_tables(
        tmp_path,
        schema_extract=extract_rows,
        mapping_history=history,
        described_rows=rows,
    )
    expected = [
        ("t", "a", "p", "x", "bigint", "int", "lossy"),
        ("t", "b", "p", "y", None, None, "unknown"),
    ]
    assert_rows(mappings.mapped_type_compatibility(spark, data_dir), expected)
