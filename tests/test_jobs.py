import json
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path
from unittest.mock import Mock

import pytest

from matchframe import SCORERS
from matchframe.__main__ import main
from matchframe.jobs import backfill, stored_crosswalk
from matchframe.jobs.catalog_search import run_catalog_search
from matchframe.jobs.file_matching import run_fuzzy_join, run_schema_match
from matchframe.jobs.mapping_archive import MappingMaster
from matchframe.jobs.value_matching import run_value_matching
from matchframe.plans import (
    crosswalk,
    crosswalk_sql,
    mappings,
    mappings_sql,
    searches,
    worklist,
)
from matchframe.runtime import literal_rows
from matchframe.sources import output_tables
from matchframe.sources.metastore import Metastore, inventory
from matchframe.sources.tables import read_table
from tests import brute_force
from tests.support import (
    assert_matches_sql,
    assert_rows,
    make_column_names,
    with_read_counter,
    read_csv_records,
    list_part_files,
    read_skipped_report,
    write_csv_file,
    write_column_name_tables,
    write_tables,
)

LEFT, RIGHT = (
    [name or None for name in make_column_names(seed, 30)] for seed in (1, 2)
)


@pytest.fixture
def files(tmp_path):
    rows = [(f"{n:03}", name) for n, name in enumerate(LEFT)]
    left_path = write_csv_file(tmp_path / "my extract.csv", ["no", "col_name"], rows)
    return left_path, write_csv_file(
        tmp_path / "list.csv", ["Column Name", "Notes"], [(name, "x") for name in RIGHT]
    )


@pytest.fixture
def join_params(files, tmp_path):
    return {
        "leftFilePath": files[0],
        "leftFileMatchCol": "col_name",
        "leftFileRowReadLimit": 0,
        "rightFilePath": files[1],
        "rightFileMatchCol": "Column Name",
        "rightFileExcludeCols": ["Notes", "Column Name"],
        "joinedFilePath": str(tmp_path / "joined"),
        "threshold": 50,
    }


def test_fuzzy_join_job_writes_single_sorted_file_and_overwrites_on_rerun(
    spark, join_params, tmp_path, capsys
):
    def expected_rows(left):
        pairs = [
            (f"{n:03}", a, b)
            for n, a in enumerate(left)
            for b in RIGHT
            if brute_force.meets_threshold(a, b, 50)
        ]
        return sorted(
            pairs, key=lambda pair: (-brute_force.edit_score(*pair[1:]), pair)
        )

    (tmp_path / "params.json").write_text(json.dumps(join_params))
    main(["fuzzy-join", "--paramFilePath", str(tmp_path / "params.json")])
    output_rows = read_csv_records(tmp_path / "joined")
    assert list(output_rows[0]) == [
        "L_no",
        "L_col_name",
        "R_Column_Name",
        "LevenshteinDistance",
        "score",
    ]
    assert [tuple(row.values())[:3] for row in output_rows] == expected_rows(LEFT)
    assert (
        len(list_part_files(tmp_path / "joined")) == 1
        and "|100.0|" in capsys.readouterr().out
    )

    run_fuzzy_join(
        spark, {**join_params, "leftFileRowReadLimit": 10, "singleFile": False}
    )
    assert [
        tuple(row.values())[:3] for row in read_csv_records(tmp_path / "joined")
    ] == expected_rows(LEFT[:10])
    assert len(list_part_files(tmp_path / "joined")) > 1


def test_invalid_params_raise_descriptive_errors(spark, join_params, tmp_path):
    with pytest.raises(ValueError, match="would replace the input"):
        run_fuzzy_join(spark, {**join_params, "joinedFilePath": f"file:{tmp_path}/"})
    with pytest.raises(ValueError, match="list.csv has no column 'column name'"):
        run_fuzzy_join(spark, {**join_params, "rightFileMatchCol": "column name"})
    with pytest.raises(ValueError, match="'matchedFilePath' is missing"):
        run_schema_match(spark, join_params)


def test_schema_match_job_breaks_ties_by_file_order(spark, files, tmp_path):
    params = {
        "sourceSchemaFilePath": files[0],
        "sourceSchemaMatchCol": "col_name",
        "targetSchemaFilePath": files[1],
        "targetSchemaMatchCol": "Column Name",
        "targetSchemaRowLimit": 40,
        "matchedFilePath": str(tmp_path / "matched"),
        "fuzzyScorer": "token-set",
        "inferTypes": True,
    }
    expected = [
        (n, name, *brute_force.best(name, RIGHT[:40], "token-set")[::-1])
        for n, name in enumerate(LEFT)
    ]
    assert_rows(run_schema_match(spark, params), expected)
    scores = [
        int(row["maxScore"] or -1) for row in read_csv_records(tmp_path / "matched")
    ]
    assert len(scores) == len(LEFT) and scores == sorted(scores, reverse=True)


def test_catalog_search_reads_session_catalog_without_modifying_it(
    spark, tmp_path, caplog, monkeypatch
):
    session = spark.newSession()
    for statement in [
        *(f"CREATE DATABASE {name}" for name in ("shop", "lab", "void")),
        "CREATE TABLE shop.orders (cust_id varchar(5) COMMENT 'who', day date) USING parquet PARTITIONED BY (day)",
        "CREATE TABLE lab.orders (tags array<struct<a: int>>) USING parquet",
        "CREATE TABLE lab.unlisted (cust_id int) USING parquet",
        "CREATE TABLE lab.gone (x int) USING parquet",
        "CREATE TEMPORARY VIEW recent AS SELECT 1 AS cust",
        "USE void",
    ]:
        session.sql(statement)

    def drop_table_after_listing(name, original_table=session.table):
        if name == "`lab`.`gone`":
            session.sql("DROP TABLE lab.gone")
        return original_table(name)

    monkeypatch.setattr(session, "table", drop_table_after_listing)
    params = {
        "databases": ["shop", "lab", "void"],
        "tables": ["orders", "recent", "gone"],
        "columns": ["CUST_ID"],
    }
    ranked_df = run_catalog_search(session, params, str(tmp_path / "out"))
    assert_rows(
        ranked_df.drop("matchCols"),
        [
            ("cust_id", "varchar(5)", "who", "shop", "orders", False, 100),
            ("day", "date", None, "shop", "orders", False, 20),
            ("tags", "array<struct<a:int>>", None, "lab", "orders", False, 18),
            ("cust", "int", None, "", "recent", True, 73),
        ],
    )
    assert read_csv_records(tmp_path / "out")[0]["matchCols"] == '[["CUST_ID", 100]]'
    assert [row["table_name"] for row in read_skipped_report(tmp_path / "out")] == [
        "gone"
    ]
    assert (
        "describing `lab`.`gone` failed" in caplog.text
        and session.catalog.currentDatabase() == "void"
    )


def test_catalog_search_preserves_special_names_and_wide_struct_types(spark, tmp_path):
    session = spark.newSession()
    wide_struct = f"struct<{','.join(f'f{n}:int' for n in range(30))}>"
    columns = [("id", "int"), ("# of items", "int"), ("cust_key", wide_struct)]
    session.sql("CREATE DATABASE `2024_sales`")
    session.sql(
        f"CREATE TABLE `2024_sales`.`1st` ({', '.join(f'`{n}` {t}' for n, t in columns)}) USING parquet"
    )
    ranked_df = run_catalog_search(
        session, {"databases": ["2024_sales"], "columns": ["CUST_KEY"]}, str(tmp_path)
    )
    expected = [("2024_sales", "1st", *column) for column in columns]
    assert_rows(
        ranked_df.select("database", "tableName", "colName", "dataType"), expected
    )


def test_describe_output_is_scanned_only_twice_without_broadcast(
    spark, sample_root, tmp_path, tiny_limits
):
    export = Metastore.from_export(spark, str(sample_root / "sf0.001"))
    (described, rows_read), row_count = (
        with_read_counter(export.described),
        export.described.count(),
    )
    run_catalog_search(
        spark,
        {"columns": ["cust_id"]},
        str(tmp_path),
        metastore=replace(export, described=described),
    )
    assert rows_read.value == 2 * row_count
    assert inventory(described).collect() and rows_read.value == 4 * row_count


@pytest.mark.parametrize(
    "short_list", [256, 0], ids=["scored in place", "scored in tiles"]
)
def test_saved_searches_apply_per_request_filters_and_scorer(
    spark, tmp_path, caplog, monkeypatch, short_list
):
    monkeypatch.setattr("matchframe.operators.term_match._SHORT_LIST", short_list)
    terms = ["Cust Id", None, "CUST_ID", "CUST_ID", "straße", "id", "x"]
    tables = [
        (1, "a", "t", False),
        (2, "b", "u", False),
        (3, "", "t", True),
        (4, "unknown", "t", False),
    ]
    columns = [(1, "cust_id"), (1, "cust_id"), (2, "STRASSE"), (3, ""), (4, "Owner")]
    table_ids_by_request = {
        (1, None, (), tuple(terms), "partial"): [1, 2, 3],
        (2, ("a", "a", None), ("t", "u"), tuple(terms), "Partial"): [1, 3],
        (3, ("A",), None, tuple(terms), None): [],
        (4, (), ("u",), None, "token-set"): [2],
    }
    data_dir = write_tables(
        tmp_path,
        search_requests=table_ids_by_request,
        catalog_databases=[("a",), ("b",)],
        catalog_tables=tables,
        described_rows=[
            (n, line_no, db, table, name, "int")
            for n, db, table, _ in tables
            for line_no, name in columns
        ],
    )
    expected = []
    for (
        request_id,
        _,
        _,
        search_terms,
        scorer,
    ), table_ids in table_ids_by_request.items():
        for line_no, name in columns[1:3]:
            top_matches = brute_force.rank_targets(name, search_terms or [], scorer)[:5]
            match_fields = (
                (top_matches[0][1], json.dumps(top_matches))
                if top_matches
                else (None, None)
            )
            expected += [
                (request_id, n, line_no, name, *match_fields) for n in table_ids
            ]
    assert_rows(
        searches.saved_searches_job(spark, data_dir, output_dir=f"{data_dir}/out"),
        expected,
    )
    scores = [
        int(row["maxScore"]) for row in read_csv_records(f"{data_dir}/out/request_id=1")
    ]
    assert len(scores) == 6 and scores == sorted(scores, reverse=True)
    assert "Request 2 names the unknown scorer 'Partial'" in caplog.text
    (report_path,) = Path(data_dir).glob("out/_unknown_scorers/*.json")
    assert json.loads(report_path.read_text()) == {"request_id": 2, "scorer": "Partial"}


def test_scorer_agreement_counts_votes_for_most_common_match(spark, tmp_path):
    names = make_column_names(5, 15)
    fields = make_column_names(6, 30)
    data_dir = write_tables(
        tmp_path,
        unmatched_columns=[(n, "t", name) for n, name in enumerate(names)],
        data_catalog=[(n, "d", "t", field) for n, field in enumerate(fields)] * 2,
    )
    matches = [
        [brute_force.best(name, fields, scorer)[0] for scorer in SCORERS]
        for name in names
    ]
    expected = [
        (n, *votes, None if votes[0] is None else max(map(votes.count, votes)))
        for n, votes in enumerate(matches)
    ]
    assert_rows(worklist.scorer_agreement(spark, data_dir), expected)


def test_backfill_reprocesses_only_incomplete_month(spark, tmp_path, monkeypatch):
    timestamps = [
        datetime(2024, 1, 31, 23, 59, 59, 999999),
        datetime(2024, 2, 1),
        datetime(2025, 1, 1),
    ]
    rows = [
        {"line_id": n, "col_name": name, "landed_at": timestamps[n % 3]}
        for n, name in enumerate(LEFT)
    ]
    unmatched_rows = [(n, "t", name) for n, name in enumerate(RIGHT)]
    data_dir = write_tables(
        tmp_path, schema_extract=rows, unmatched_columns=unmatched_rows
    )
    write_marker = output_tables.write_marker
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            output_tables,
            "write_marker",
            lambda *args: 1 / 0 if args[2] == "2024-02" else write_marker(*args),
        )
        worklist.resumable_match_backfill(spark, data_dir, output_dir=f"{data_dir}/out")

    monkeypatch.setattr(backfill, "best_match", Mock(wraps=backfill.best_match))
    months = ["2024-01", "2024-02", "2025-01"]
    expected = [
        (n, months[n % 3], name, *brute_force.best(name, RIGHT)[::-1])
        for n, name in enumerate(LEFT)
    ]
    assert_rows(
        worklist.resumable_match_backfill(
            spark, data_dir, output_dir=f"{data_dir}/out"
        ),
        expected,
    )
    backfill.best_match.assert_called_once()


def test_backfill_scans_extract_twice_and_rewrites_only_changed_partition(
    spark, tmp_path
):
    def run_backfill(rows):
        data_dir = write_tables(
            tmp_path, schema_extract=rows, unmatched_columns=[(1, "t", "cust_id")]
        )
        extract, rows_read = with_read_counter(
            read_table(spark, data_dir, "schema_extract")
        )
        matches = backfill.backfill_best_matches(
            extract, read_table(spark, data_dir, "unmatched_columns"), f"{data_dir}/out"
        )
        assert matches.count() == len(rows) and rows_read.value == 2 * len(rows)
        return set(Path(data_dir, "out").glob("*/*.parquet"))

    rows = [
        {"line_id": n, "col_name": "id", "landed_at": datetime(2024, min(n, 6), 1)}
        for n in range(1, 8)
    ]
    files_before = run_backfill(rows[:6])
    files_after = run_backfill(rows)
    assert {path.parent.name for path in files_before ^ files_after} == {
        "landed_month=2024-06"
    }


def test_rematch_keeps_confirmed_pairs_and_excludes_rejected_pairs(spark, tmp_path):
    decisions = [
        ("CUST_ID", "cust_id", True, 1),
        ("cust_id", "CUST_ID ", False, 1),
        ("cust_id", "cust_id", None, 2),
        ("amt", "total", True, 2),
        ("amt", "total", False, 1),
        ("amt", "amount", True, 1),
        ("zzz", "not in the catalog", True, 1),
    ]
    reviews = [
        (n, a, b, None, None, accepted, datetime(2024, 1, day))
        for n, (a, b, accepted, day) in enumerate(decisions)
    ]
    legacy = [" Cust_Id", "cust_id", "amt", "zzz", "abcdefghij", " ", None]
    platform = ["cust_id", "cust_ie", "cust_if", "amt", "total", "amount", "abcdefgxyz"]
    data_dir = write_column_name_tables(
        tmp_path, legacy, platform, match_reviews=reviews
    )
    assert_rows(
        crosswalk.rematch_after_review_job(
            spark, data_dir, output_dir=f"{data_dir}/out"
        ),
        [
            ("cust_id", "proposed", "cust_ie", 100 - 100 / 7),
            ("amt", "confirmed", "amount", 100 - 300 / 4.5),
            ("zzz", "open", None, None),
            ("abcdefghij", "proposed", "abcdefgxyz", 70.0),
        ],
    )
    assert_rows(
        spark.read.parquet(f"{data_dir}/out/confirmed").drop("score"),
        [("amt", "amount")],
    )
    assert [
        row["col_name"] for row in read_csv_records(f"{data_dir}/out/proposals.csv")
    ] == ["cust_id", "abcdefghij"]
    assert read_csv_records(f"{data_dir}/out/worklist.csv") == [{"Column Name": "zzz"}]


def test_value_matching_compares_columns_of_same_type_family(spark, tmp_path):
    timestamp = datetime(1970, 1, 1, microsecond=1)
    nan = float("nan")
    first_rows = [(1, 1.0, "1", timestamp), (2, nan, "", None), (2, -0.0, "A", None)]
    second_rows = [
        (1, nan, "", timestamp, None),
        (3, 0.0, "a", None, None),
        (None, 0.0, "A ", None, None),
    ]
    tables = {
        "b": literal_rows(
            spark, first_rows, "k int, `x.y` double, label string, since timestamp_ntz"
        ),
        "B": literal_rows(
            spark,
            second_rows,
            "id bigint, f float, s string, at timestamp_ntz, labels string",
        ),
    }
    assert_rows(
        run_value_matching(tables, str(tmp_path)),
        [
            ("B", "at", "b", "since", 0, 1, 1, 1, 1.0),
            ("B", "f", "b", "x.y", 0, 2, 3, 2, 2 / 3),
            ("B", "id", "b", "k", 0, 2, 2, 1, 1 / 3),
            ("B", "s", "b", "label", 0, 3, 3, 1, 0.2),
            ("B", "labels", "b", "label", 91, 0, 3, 0, 0.0),
        ],
    )
    assert [row["column_a"] for row in read_csv_records(tmp_path)] == [
        "at",
        "f",
        "id",
        "s",
        "labels",
    ]


def test_incremental_crosswalk_load_is_resumable_and_idempotent(
    spark, sample_root, tmp_path, monkeypatch
):
    data_dir = str(sample_root / "sf0.001")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(stored_crosswalk, "similar_keys", lambda *args: 1 / 0)
        crosswalk.incremental_fuzzy_join(spark, data_dir, output_dir=str(tmp_path))
    for _ in range(2):
        crosswalk_df = crosswalk.incremental_fuzzy_join(
            spark, data_dir, output_dir=str(tmp_path)
        )
        assert_matches_sql(crosswalk_df, crosswalk_sql.INCREMENTAL_FUZZY_JOIN, data_dir)


def make_snapshot_row(day, source_col, target_col):
    names = {
        "edw_table_name": "T",
        "edw_column_name": source_col,
        "eap_table_name": "p",
        "eap_column_name": target_col,
    }
    return {"snapshot_date": date(2024, 1, day), "area": "team", **names}


def test_failed_merge_leaves_previous_master_readable(spark, tmp_path, monkeypatch):
    rows = [make_snapshot_row(1, "a", "x"), make_snapshot_row(1, "b", "y")]
    rows += [make_snapshot_row(2, "A ", " "), make_snapshot_row(2, "c", None)]
    data_dir = write_tables(tmp_path, mapping_history=rows)
    history_df = read_table(spark, data_dir, "mapping_history")
    master = MappingMaster(spark, f"{data_dir}/master")
    master.merge_history(history_df.filter("snapshot_date = '2024-01-01'"))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(output_tables, "write_marker", lambda *args: 1 / 0)
        master.merge_history(history_df)
    assert_rows(
        master.read().select("edw_column", "is_active"), [("a", True), ("b", True)]
    )
    for _ in range(2):
        master.merge_history(history_df)
        assert_matches_sql(master.read(), mappings_sql.MAPPING_MASTER_UPSERT, data_dir)


def test_snapshot_archive_publishes_many_dates_from_one_sorted_copy(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        mapping_history=[make_snapshot_row(day, "a", str(day)) for day in range(1, 11)],
    )
    archive_df = mappings.dated_snapshot_archive(
        spark, data_dir, output_dir=f"{data_dir}/out"
    )
    assert_matches_sql(archive_df, mappings_sql.DATED_SNAPSHOT_ARCHIVE, data_dir)
    assert len(list(Path(data_dir, "out").iterdir())) == 10
