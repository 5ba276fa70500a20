import csv
import io
import random
from datetime import date, datetime

import pytest

from matchframe.plans import deliveries
from matchframe.runtime import literal_rows, session_setting
from matchframe.sources import csv_text
from matchframe.sources.csv_files import (
    read_csv,
    read_snapshots,
    write_csv,
    write_snapshot,
)
from tests.support import (
    EDGE_CASE_NAMES,
    assert_rows,
    list_part_files,
    read_table_rows,
    write_csv_file,
    write_tables,
)


def write_csv_files_table(data_dir, *contents):
    files = [
        (n, f"in/list {n}.csv", datetime(2024, 1, 1), content)
        for n, content in enumerate(contents)
    ]
    return write_tables(data_dir, csv_files=files)


def test_round_trip_preserves_edge_case_values(spark, tmp_path):
    texts = [
        *EDGE_CASE_NAMES,
        "a\r\nb",
        "a\rb",
        "#x",
        '"',
        "\\",
        '\\"',
        "null",
        "a,\0b",
    ]
    rows = [(text, datetime(2024, 1, 2, 3, 4, 5, 678901), 1 / 3) for text in texts]
    df = literal_rows(spark, rows, "`a, b` string, at timestamp_ntz, score double")
    write_csv(df, str(tmp_path / "with space"))
    assert len(list_part_files(tmp_path / "with space")) == 1
    assert_rows(
        read_csv(spark, str(tmp_path / "with space"), df.schema),
        [(t or None, *rest) for t, *rest in rows],
    )


@pytest.fixture(params=["whole files", "small blocks"])
def any_blocks(spark, request):
    max_partition_bytes = 200 if request.param == "small blocks" else "128m"
    with session_setting(
        spark, "spark.sql.files.maxPartitionBytes", max_partition_bytes
    ):
        yield


@pytest.mark.parametrize("line_end", ["\n", "\r\n"], ids=["LF", "CRLF"])
def test_partitioned_read_preserves_quoted_newlines(spark, tmp_path, line_end, request):
    rng = random.Random(2)
    fragments = ["a", " ", ",", '"', "\n", "\r\n", "\\", "𠮷", "\0"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(400)
    ] + ["many\n\n" * 400, "x" * 2000]
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_end).writerows(
        [("\ufeffno", "a.b"), *enumerate(texts), ()]
    )
    (tmp_path / "dump.csv").write_bytes(
        f'{buffer.getvalue()}402,5" disk{line_end}403,007'.encode()
    )
    if line_end == "\n":
        request.getfixturevalue("tiny_limits")
    with (
        session_setting(spark, "spark.sql.files.maxPartitionBytes", 700),
        session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 30),
    ):
        df = read_csv(spark, str(tmp_path / "dump.csv"), position="place")
    assert df.rdd.getNumPartitions() > 8
    actual = [tuple(row) for row in df.orderBy("place").drop("place").collect()]
    assert actual == [
        (n, text or None) for n, text in enumerate([*texts, '5" disk', "007"])
    ]


def test_raises_on_mismatched_headers_and_malformed_records(
    spark, tmp_path, any_blocks
):
    valid_rows = [(n, "name") for n in range(40)]
    (tmp_path / "parts").mkdir()
    write_csv_file(tmp_path / "parts" / "1.csv", ["no", "name"], valid_rows)
    write_csv_file(tmp_path / "parts" / "2.csv", ["name", "no"], [("x", 1)])
    with pytest.raises(Exception, match="header.* does not conform"):
        read_csv(spark, str(tmp_path / "parts")).collect()
    for malformed_row in [("x1", "name"), (1, "name", "surplus"), (1,)]:
        path = write_csv_file(
            tmp_path / "bad.csv", ["no", "name"], [*valid_rows, malformed_row]
        )
        with pytest.raises(Exception, match="MALFORMED_RECORD"):
            read_csv(spark, path, "no int, name string").collect()


def test_blank_and_duplicate_headers_get_index_suffixes(spark, tmp_path, any_blocks):
    df = read_csv(
        spark,
        write_csv_file(
            tmp_path / "in.csv", ["", "a", "a"], [(1, "true", "2024-02-29")] * 40
        ),
    )
    assert (
        df.dtypes == [("_c0", "int"), ("a1", "boolean"), ("a2", "date")]
        and df.count() == 40
    )


def test_infers_types_unless_disabled(spark, tmp_path):
    path = write_csv_file(tmp_path / "in.csv", ["code", "share"], [("007", "1.50")])
    assert_rows(read_csv(spark, path), [(7, 1.5)])
    assert_rows(read_csv(spark, path, infer_types=False), [("007", "1.50")])


def test_reads_spreadsheet_export_with_bom(spark, tmp_path):
    (tmp_path / "export.csv").write_bytes(
        '\ufeffColumn Name,Notes\r\n"a ""b""",c\r\n'.encode()
    )
    df = read_csv(spark, str(tmp_path / "export.csv"))
    assert df.columns == ["Column Name", "Notes"]
    assert_rows(df, [('a "b"', "c")])


def test_supports_custom_delimiter_and_escape_character(spark, tmp_path):
    (tmp_path / "in.csv").write_text('a;b\n"say \\"hi\\"";"x\\\\"\n')
    assert_rows(
        read_csv(spark, str(tmp_path / "in.csv"), options={"sep": ";", "escape": "\\"}),
        [('say "hi"', "x\\")],
    )


def test_write_snapshot_overwrites_only_matching_date(spark, tmp_path):
    path = str(tmp_path / "my map.csv")
    first_date = date(2022, 1, 13)
    second_date = date(2022, 12, 1)
    for snapshot_date, value in [
        (first_date, "old"),
        (second_date, "kept"),
        (first_date, "new"),
    ]:
        write_snapshot(literal_rows(spark, [(value,)], "v string"), path, snapshot_date)
    expected = [
        ("my map.csvJan-13-2022", first_date, "new"),
        ("my map.csvDec-01-2022", second_date, "kept"),
    ]
    assert_rows(read_snapshots(spark, path), expected)


def test_record_parsing_matches_python_csv_reader(spark, sample_root):
    rng, contents = random.Random(1), [
        row["content"] for row in read_table_rows(sample_root / "sf0.01", "csv_files")
    ]
    fragments = ["a", " ", ",", '"', "\n", "\r\n", "\\", "$", "𠮷"]
    for _ in range(60):
        buffer = io.StringIO()
        fields = (
            "".join(rng.choices(fragments, k=rng.randrange(4))) for _ in range(99)
        )
        writer = csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n"]))
        writer.writerows(
            [next(fields) for _ in range(rng.randrange(4))] for _ in range(6)
        )
        contents.append(buffer.getvalue())
    contents += [
        "",
        "﻿",
        "a,b",
        'size\n5" disk\nnext',
        'h\n"' + 'x""' * 50_000 + '"',
        "h\n" + "," * 20_000,
    ]
    expected = [
        (n, record_no, fields)
        for n, content in enumerate(contents)
        for record_no, fields in enumerate(
            filter(None, csv.reader(io.StringIO(content.removeprefix("﻿"), newline="")))
        )
    ]
    result_df = csv_text.records(
        literal_rows(spark, enumerate(contents), "id int, content string"), ["id"]
    )
    assert_rows(result_df.drop("header"), expected)


def test_csv_intake_quarantines_invalid_records(spark, tmp_path):
    data_dir = write_csv_files_table(
        tmp_path,
        '﻿Hive Field,x,col_name,Table Name\r\n007,1,other," t,1 "\r\n\r\n,2,b,\r\nshort\r\n',
        "col_name \na\n",
        "col_name\na",
        "col_name\n",
        "",
    )
    assert_rows(
        deliveries.csv_intake(spark, data_dir, output_dir=f"{data_dir}/out"),
        [
            (0, 1, "ok", " t,1 ", "007"),
            (0, 2, "ok", None, None),
            (0, 3, "ragged", None, None),
            (1, 1, "no_key_header", None, None),
            (2, 1, "ok", None, "a"),
        ],
    )
    quarantine_df = spark.read.parquet(f"{data_dir}/out/quarantine").select(
        "file_path", "fields", "status"
    )
    assert_rows(
        quarantine_df,
        [
            ("in/list 0.csv", ["short"], "ragged"),
            ("in/list 1.csv", ["a"], "no_key_header"),
        ],
    )


def test_infers_narrowest_compatible_column_type(spark, tmp_path):
    cases = [
        (["007", "-2147483648", "+1", ""], "int"),
        (["1", "2147483648"], "bigint"),
        (["9223372036854775808"], "double"),
        (["1", ".5", "2.", "-1e3"], "double"),
        (["TRUE", "false"], "boolean"),
        (["2024-02-29"], "date"),
        (["2024-02-29", "2024-01-01 23:59:59"], "timestamp"),
        (["2023-02-29"], "string"),
        (["2024-01-01 24:00:00"], "string"),
        (["1", "true"], "string"),
        ([" 1"], "string"),
        (["1\n"], "string"),
        (["NaN"], "string"),
        ([], "string"),
    ]
    contents = [
        "h\nragged,record\n" + "".join(f'"{value}"\n' for value in values)
        for values, _ in cases
    ]
    expected = [
        (n, 1, "h", len(list(filter(None, values))), dtype)
        for n, (values, dtype) in enumerate(cases)
    ]
    assert_rows(
        deliveries.csv_type_inference(
            spark, write_csv_files_table(tmp_path, *contents, "")
        ),
        expected,
    )


def test_sanitise_headers_returns_unique_valid_column_names(spark, tmp_path):
    data_dir = write_csv_files_table(
        tmp_path, '\n\ncol_name,Notes,Spare,"Row\nCount",row-count,\n1', ""
    )
    expected = [
        (1, "col_name", "L_col_name"),
        (3, "Spare", "L_Spare"),
        (4, "Row\nCount", "L_Row_Count"),
    ]
    expected += [(5, "row-count", "L_row_count_2"), (6, "", "L_")]
    assert_rows(
        deliveries.sanitise_headers(spark, data_dir), [(0, *row) for row in expected]
    )
