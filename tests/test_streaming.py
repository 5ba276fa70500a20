"""Test streaming jobs with out-of-order input, restarts and micro-batch replay after a missing commit."""

import random
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from matchframe.plans.searches import DEFAULT_SEARCH_TERMS
from matchframe.runtime import literal_rows
from matchframe.sources.output_tables import MergeTable
from matchframe.sources.tables import read_table
from matchframe.streaming import matching, matching_sql, upkeep, upkeep_sql
from matchframe.streaming.feeds import read_feed
from tests.support import assert_matches_sql, assert_rows, write_tables
from tests.workbook_builder import build_mapping_workbook, build_raw_workbook


def run_batches_with_restarts(spark, base_dir, input_batches, start_job):
    """Run the job after each input batch, simulating a crash just before the commit on all but the last run."""
    output_dir = base_dir / "out"
    for batch_id, tables in enumerate(input_batches):
        for name, table in tables.items():
            (base_dir / name).mkdir(exist_ok=True)
            pq.write_table(table, base_dir / name / f"{batch_id}.parquet")
        for commit_file in output_dir.glob(f"_checkpoint/commits/*{batch_id - 1}*"):
            commit_file.unlink()
        result_df = start_job(
            *(read_feed(spark, str(base_dir / name), name) for name in tables),
            str(output_dir),
        ).result()
    return result_df


def split_into_random_halves(data_dir, *names):
    halves = [{}, {}]
    for name in names:
        table = pq.read_table(f"{data_dir}/{name}.parquet")
        indices = random.Random(1).sample(range(len(table)), len(table))
        duplicate_indices = indices[:40:2] if name == "data_catalog" else []
        halves[0][name], halves[1][name] = table.take(indices[::2]), table.take(
            indices[1::2] + duplicate_indices
        )
    return halves


@pytest.fixture
def data(sample_root):
    return str(sample_root / "sf0.001")


@pytest.mark.parametrize(
    ("start", "feed", "standing", "sql"),
    [
        (
            matching.start_fuzzy_join,
            "schema_extract",
            "unmatched_columns",
            matching_sql.STREAM_FUZZY_JOIN,
        ),
        (
            matching.start_best_match,
            "data_catalog",
            "unmatched_columns",
            matching_sql.STREAM_BEST_MATCH_SO_FAR,
        ),
        (
            matching.start_term_alerts,
            "data_catalog",
            None,
            matching_sql.STREAM_TERM_ALERTS,
        ),
        (
            upkeep.start_daily_match_rate,
            "schema_extract",
            "data_catalog",
            upkeep_sql.STREAM_DAILY_MATCH_RATE,
        ),
    ],
    ids=["fuzzy join", "best match", "term alerts", "daily match rate"],
)
def test_streaming_result_matches_batch_query(
    spark, data, tmp_path, start, feed, standing, sql
):
    static_input = (
        read_table(spark, data, standing) if standing else DEFAULT_SEARCH_TERMS
    )
    result_df = run_batches_with_restarts(
        spark,
        tmp_path,
        split_into_random_halves(data, feed),
        lambda stream_df, output_dir: start(stream_df, static_input, output_dir),
    )
    assert_matches_sql(result_df, sql, data)


def test_two_feed_match_is_independent_of_arrival_order(spark, data, tmp_path):
    input_batches = split_into_random_halves(data, "schema_extract", "data_catalog")
    result_df = run_batches_with_restarts(
        spark, tmp_path, input_batches, matching.start_two_feed_match
    )
    assert_matches_sql(result_df, matching_sql.STREAM_TWO_FEED_MATCH, data)


def make_input_batches(base_dir, name, batches):
    return [
        {
            name: pq.read_table(
                f"{write_tables(base_dir, **{name: rows})}/{name}.parquet"
            )
        }
        for rows in batches
    ]


def test_current_schema_uses_extract_time_not_arrival_order(spark, tmp_path):
    def make_line(line_id, table, name, day):
        return (
            line_id,
            "db",
            table,
            name,
            line_id,
            "INT",
            None,
            day and datetime(2024, 1, day),
            datetime(2024, 6, 1),
        )

    batches = [
        [
            make_line(1, "t", "dropped", 2),
            make_line(2, "t", "a", 2),
            make_line(3, "quiet", "x", 1),
            make_line(4, "t", None, 9),
        ],
        [make_line(7, "t", "a", 3), make_line(8, "t", "b", None)],
        [
            make_line(5, "t", "a", 3),
            make_line(9, "t", "A", 3),
            make_line(10, "t", "stale", 1),
        ],
    ]
    input_batches = make_input_batches(tmp_path, "schema_extract", batches)
    result_df = run_batches_with_restarts(
        spark, tmp_path, input_batches, upkeep.start_current_schema
    )
    expected = [("t", "a", 5), ("t", "A", 9), ("quiet", "x", 3)]
    assert_rows(result_df.select("table_name", "col_name", "col_position"), expected)
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out/quarantine").select("line_id"), [(4,), (8,)]
    )


def test_only_newer_valid_upload_replaces_file_rows(spark, tmp_path):
    def make_upload(workbook_id, path, day, *domains):
        return (
            workbook_id,
            path,
            3,
            datetime(2024, 1, day),
            build_mapping_workbook(3, [{"Domain": name} for name in domains]),
        )

    # Uploads 5 and 7 are synthetic and intentionally corrupt.
    batches = [
        [
            make_upload(1, "a", 1, "old", "old", "old"),
            make_upload(2, "emptied", 5),
            make_upload(3, "b", 2, "kept"),
        ],
        [
            make_upload(4, "a", 1, "new", "new"),
            (5, "b", 3, datetime(2024, 2, 1), b"junk"),
            make_upload(6, "emptied", 4, "late"),
        ],
    ]
    out_of_bounds_workbook = build_raw_workbook(
        "SIQP mapping", '<row r="3000000000"><c><v>1</v></c></row>'
    )
    batches[0].append((7, "b", 3, datetime(2024, 2, 1), out_of_bounds_workbook))
    input_batches = make_input_batches(tmp_path, "mapping_workbooks", batches)
    result_df = run_batches_with_restarts(
        spark, tmp_path, input_batches, upkeep.start_workbook_intake
    )
    expected = [
        ("a", 2, 4, "SIQP", "new"),
        ("a", 3, 4, "SIQP", "new"),
        ("b", 2, 3, "SIQP", "kept"),
    ]
    assert_rows(
        result_df.select("file_path", "sheet_row", "workbook_id", "Area", "Domain"),
        expected,
    )
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/quarantine")
    assert_rows(
        quarantine_df.select("workbook_id", "status"),
        [(5, "unreadable"), (7, "unreadable")],
    )


def test_two_feed_match_thirty_day_window_and_threshold_are_inclusive(spark, tmp_path):
    noon = datetime(2024, 3, 1, 12)
    window = timedelta(days=30)
    epsilon = timedelta(microseconds=1)
    lines = [
        (n, "db", table, "abcdefghij", 1, "INT", None, noon, noon)
        for n, table in enumerate([" T", "t", " "])
    ]
    candidates = [
        ("t", "abcdefgxyz", noon + window),
        ("T ", "ABCDEFGHIJ", noon - window),
        ("t", "abcdefwxyz", noon),
    ]
    candidates += [
        ("t", "abcdefghij", ts)
        for ts in (noon + window + epsilon, noon - window - epsilon, None)
    ]
    candidates += [("u", "abcdefghij", noon), ("", "abcdefghij", noon)]
    entries = [
        (n, "db", table, name, "int", None, None, ts)
        for n, (table, name, ts) in enumerate(candidates)
    ]
    first_lines, second_lines = make_input_batches(
        tmp_path, "schema_extract", [lines[:1], lines[1:]]
    )
    first_entries, second_entries = make_input_batches(
        tmp_path, "data_catalog", [entries[:1], entries]
    )
    result_df = run_batches_with_restarts(
        spark,
        tmp_path,
        [first_lines | first_entries, second_lines | second_entries],
        matching.start_two_feed_match,
    )
    assert_rows(
        result_df.select("line_id", "entry_id", "score"),
        [(0, 0, 70), (1, 0, 70), (0, 1, 100), (1, 1, 100)],
    )


def make_two_feed_batches(base_dir, *batches):
    """Build input batches from (extract lines, catalog entries) pairs. Rows are (id, table, name) and share a timestamp."""
    ts = datetime(2024, 3, 1)
    lines = [
        [(n, "db", table, name, 1, "INT", None, ts, ts) for n, table, name in rows]
        for rows, _ in batches
    ]
    entries = [
        [(n, "db", table, name, "int", None, None, ts) for n, table, name in rows]
        for _, rows in batches
    ]
    feeds = make_input_batches(base_dir, "schema_extract", lines), make_input_batches(
        base_dir, "data_catalog", entries
    )
    return [
        extract_batch | catalog_batch for extract_batch, catalog_batch in zip(*feeds)
    ]


def test_tables_in_only_one_feed_are_retained_but_not_compared(
    spark, tmp_path, monkeypatch
):
    compared_ids = set()
    similar_rows = matching.similar_rows

    def spy_similar_rows(left_df, right_df, *args):
        compared_ids.update(row.id for row in left_df.union(right_df).collect())
        return similar_rows(left_df, right_df, *args)

    monkeypatch.setattr(matching, "similar_rows", spy_similar_rows)
    first_batch = [(n, f"old{n}", "name") for n in range(20)], [
        (100 + n, f"new{n}", "name") for n in range(20)
    ]
    second_batch = [(50, "new3", "name")], [(150, "old7", "name")]
    result_df = run_batches_with_restarts(
        spark,
        tmp_path,
        make_two_feed_batches(tmp_path, first_batch, second_batch),
        matching.start_two_feed_match,
    )
    assert_rows(result_df.select("line_id", "entry_id"), [(50, 103), (7, 150)])
    assert compared_ids == {7, 50, 103, 150}


def test_deduplicates_redelivered_rows_but_keeps_distinct_rows_with_same_id(
    spark, any_limits, tmp_path
):
    edge_case_rows = [(7, None, "name"), (8, "t", None), (9, "t", "")]
    first_batch = [
        (1, "t", "name"),
        (1, "t", "name"),
        (2, "alone", "name"),
        *edge_case_rows,
    ], [(1, "t", "name"), *edge_case_rows]
    second_batch = [(1, "t", "names"), (2, "alone", "name")], [
        (1, "t", "name"),
        (3, "t", "NAME"),
        (3, "t", "NAME"),
    ]
    result_df = run_batches_with_restarts(
        spark,
        tmp_path,
        make_two_feed_batches(tmp_path, first_batch, second_batch),
        matching.start_two_feed_match,
    )
    expected = [
        (1, col_name, *entry)
        for col_name in ("name", "names")
        for entry in ((1, "name"), (3, "NAME"))
    ]
    assert_rows(
        result_df.select("line_id", "col_name", "entry_id", "hive_field"), expected
    )
    seen_df = spark.read.parquet(f"{tmp_path}/out/seen").drop("batch")
    assert seen_df.count() == seen_df.distinct().count()
    assert_rows(
        seen_df.filter("is_line").select("id", "key"),
        [(1, "name"), (1, "names"), (2, "name"), (9, "")],
    )


def test_small_batch_prunes_history_partitions(spark, tmp_path):
    def run_batch(*days):
        lines = [
            (
                n,
                "db",
                f"t{n % 20}",
                "name",
                1,
                "INT",
                None,
                datetime(2024, 1, 1) + timedelta(n),
            )
            for n in days
        ]
        entries = [
            (n, "db", table, name, "int", None, None, ts)
            for n, _, table, name, *_, ts in lines
        ]
        feeds = []
        for name, rows in {"schema_extract": lines, "data_catalog": entries}.items():
            (tmp_path / name).mkdir(exist_ok=True)
            pq.write_table(
                make_input_batches(tmp_path, name, [rows])[0][name],
                tmp_path / name / f"{days[0]}.parquet",
            )
            feeds.append(read_feed(spark, str(tmp_path / name), name))
        return (
            matching.start_two_feed_match(*feeds, str(tmp_path / "out"))
            .result()
            .count()
        )

    initial_count = run_batch(*range(300))
    # Corrupt all but the last two periods, so that reading an older partition would fail.
    partition_dirs = sorted(tmp_path.glob("out/seen/batch=0/shard=*"))
    for path in (
        path
        for partition_dir in partition_dirs[:-16]
        for path in partition_dir.glob("*.parquet")
    ):
        path.write_bytes(b"corrupt")
    assert len(partition_dirs) > 32 and run_batch(300) == initial_count + 3


def test_record_is_late_only_when_delay_exceeds_one_day(spark, tmp_path):
    ts = datetime(2024, 1, 1, 23, 59)
    day = timedelta(days=1)
    events = [
        ("ID cust", ts, ts + day),
        ("cust_id_id", ts, ts + day + timedelta(microseconds=1)),
    ]
    events += [
        ("#", ts, ts),
        (None, ts, ts),
        ("cust_id", None, ts),
        ("cust_id", ts + timedelta(minutes=1), ts),
    ]
    lines = [
        (n, "db", "t", name, 1, "INT", None, *timestamps)
        for n, (name, *timestamps) in enumerate(events)
    ]
    catalog_df = literal_rows(
        spark, [("cust_id",), ("Cust-Id",), ("?",)], "hive_field string"
    )
    input_batches = make_input_batches(tmp_path, "schema_extract", [lines])
    result_df = run_batches_with_restarts(
        spark,
        tmp_path,
        input_batches,
        lambda stream_df, output_dir: upkeep.start_daily_match_rate(
            stream_df, catalog_df, output_dir
        ),
    )
    assert_rows(
        result_df, [(date(2024, 1, 1), 4, 1, 1, 0.25), (date(2024, 1, 2), 1, 1, 0, 1.0)]
    )


def test_small_batches_do_not_rewrite_large_history_and_old_versions_expire(
    spark, tmp_path
):
    table = MergeTable(spark, str(tmp_path), "id long, version int")
    merged_row_counts = []

    def get_latest_versions(df):
        merged_row_counts.append(df.count())
        return df.groupBy("id").agg(F.max("version").alias("version"))

    for version, size in enumerate([10_000, 3, 3, 3, 3]):
        table.add(
            version,
            spark.range(size).withColumn("version", F.lit(version)),
            get_latest_versions,
        )
    assert merged_row_counts == [10_000, 3, 6, 6, 6]
    assert_rows(
        get_latest_versions(table.read()).groupBy("version").count(),
        [(0, 9997), (4, 3)],
    )
    assert (
        len([folder for folder in tmp_path.iterdir() if folder.name != "_versions"])
        == 3
    )
