"""Tests for file and database readers. The malformed and unusually quoted inputs are synthetic."""

import json
import uuid
from collections import Counter
from datetime import date

import pytest
from pyspark.sql.functions import spark_partition_id
from larder.sinks.files import write_csv, write_dump
from larder.sources.deliveries import (
    parse_dated_records,
    parse_file_headers,
    parse_records,
)
from larder.sources.files import (
    read_csv,
    read_csv_with_header,
    read_documents,
    read_dump,
)
from larder.sources.lines import read_csv_records, read_numbered_lines
from larder.sources.queries import preview_source_table
from larder.sources.reports import parse_fetches
from larder.sources.snapshot import Snapshot
from tests.odd_snapshot import TEXTS
from tests.support import (
    HEADER,
    LINES_SCHEMA,
    count_row_occurrences,
    make_delivery,
    make_documents_df,
    make_df,
    product,
    make_record,
)


@pytest.mark.parametrize(
    ("write", "read"), [(write_dump, read_dump), (write_csv, read_csv)]
)
def test_zone_files_round_trip_all_strings(spark, tmp_path, write, read):
    rows = [(a, b) for a in [*TEXTS, "\0"] for b in TEXTS]
    write(make_df(spark, rows, "a string, b string"), str(tmp_path))
    assert count_row_occurrences(read(spark, str(tmp_path), ["a", "b"])) == Counter(
        rows
    )


@pytest.mark.parametrize(
    ("write", "read"), [(write_dump, read_dump), (write_csv, read_csv)]
)
def test_round_trip_preserves_bom_at_start_of_file(spark, tmp_path, write, read):
    suffixes = ["", "a", "\ufeff", ",", '"', "\n", "\r", " "]
    rows = [("\ufeff" + suffix, copy_id) for suffix in suffixes for copy_id in "12"]
    write(make_df(spark, rows, "a string, b string"), str(tmp_path))
    assert count_row_occurrences(read(spark, str(tmp_path), ["a", "b"])) == Counter(
        rows
    )


@pytest.mark.parametrize("note", ["one line", 'two\r\n\n"lines"'])
def test_large_csv_file_is_split_across_tasks(spark, tmp_path, note):
    escaped = note.replace('"', '""')
    (tmp_path / "one.csv").write_bytes(
        ("n,note\r\n" + "".join(f'{n},"{escaped}"\r\n' for n in range(500))).encode()
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1500")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")

    records_df = read_csv_records(session, str(tmp_path), line_breaks="\n" in note)
    rows = records_df.select("*", spark_partition_id().alias("task")).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (["n", "note"], [str(n), note]) for n in range(500)
    )
    assert len({row.task for row in rows}) > 4


@pytest.mark.parametrize("line_breaks", [True, False])
def test_reads_external_csv_with_crlf_line_endings(spark, tmp_path, line_breaks):
    (tmp_path / "one.csv").write_bytes(b'code,note\r\n007,"a, b"\r\n,""\r\n')
    df = read_csv_with_header(spark, str(tmp_path), line_breaks)
    assert df.columns == ["code", "note"]
    assert set(count_row_occurrences(df)) == {("007", "a, b"), (None, "")}


def test_lines_are_numbered_across_file_splits(spark, tmp_path):
    week = date(2021, 3, 3)
    files = {
        "long.csv": [
            "",
            HEADER,
            *(make_record(week, line_no, "001") for line_no in range(3, 400)),
        ],
        "short.csv": ["Title", HEADER, "", make_record(week, 4, "002")],
    }
    for name, lines in files.items():
        (tmp_path / name).write_bytes("\r\n".join(lines).encode())
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")

    records_df = parse_dated_records(read_numbered_lines(session, str(tmp_path)))
    expected = [(line_no, str(line_no), "001") for line_no in range(3, 400)] + [
        (4, "4", "002")
    ]
    assert count_row_occurrences(records_df, "line_no", "store_num", "upc") == Counter(
        expected
    )


def test_duplicate_header_name_resolves_to_first_column(spark):
    line = '"a, ""b""",' + make_record(date(2021, 3, 3), " 5", "") + ",second,surplus"
    lines_df = make_df(
        spark, make_delivery(1, [line, "short"], f"NOTE,{HEADER},UPC"), LINES_SCHEMA
    )
    records_df = parse_records(lines_df, parse_file_headers(lines_df))
    note_key = (None, "NOTE")
    duplicate_key = (13, "Unnamed: 13")
    extra_key = (14, "Unnamed: 14")
    assert records_df.orderBy("line_no").select(
        "week_end_date", "store_num", "upc", "other_cells"
    ).collect() == [
        (
            "03-Mar-21",
            " 5",
            None,
            {note_key: 'a, "b"', duplicate_key: "second", extra_key: "surplus"},
        ),
        (None, None, None, {note_key: "short", duplicate_key: None}),
    ]


def test_documents_are_read_one_per_file(spark, tmp_path):
    (tmp_path / "good.json").write_text(
        '{\n  "UpdateDate": "4/5/2021 9:05",\n  "NewCases": "3"\n}\n'
    )
    (tmp_path / "cut.json").write_text('{"UpdateDate": "4/5/2021 9:05", "New')
    fetches_df = parse_fetches(read_documents(spark, str(tmp_path)))
    assert set(count_row_occurrences(fetches_df, "update_date", "new_cases")) == {
        (date(2021, 5, 4), 3),
        (None, None),
    }
    assert len(count_row_occurrences(fetches_df, "fetch_id")) == 2


def test_rejects_body_that_spoofs_parser_envelope_suffix(spark):
    body = '{"UpdateDate":"4/5/2021 9:05","Area":"A"},{"~larder~":""}]} junk'
    assert count_row_occurrences(
        parse_fetches(make_documents_df(spark, [body])), "updated_at"
    ) == {None: 1}


def test_preview_returns_ten_source_rows(spark, odd_dir):
    preview_counts = count_row_occurrences(preview_source_table(spark, odd_dir))
    assert preview_counts.total() == 10
    assert preview_counts <= count_row_occurrences(Snapshot(spark, odd_dir).products)
