"""Tests for catalog tables, schema inference and shared storage."""

import csv
import json
import os
from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error
from pyspark.sql.types import DateType, IntegerType, StringType

from larder.schemas import TableLayout
from larder.sinks.compaction import compact, partition_sizes
from larder.sinks.detected import append_csv
from larder.sinks.tables import Table
from larder.sources.catalog import partition_dates
from larder.storage import Folder, scratch_folder, shared_folder
from larder.warehouse import Warehouse
from tests.support import (
    count_row_occurrences,
    list_data_files,
    make_df,
    run_duckdb_sql,
)

NOTES_LAYOUT = TableLayout(
    {"key": IntegerType(), "note": StringType(), "day": DateType()},
    partition_by=("day",),
)
A = date(2021, 1, 1)
B = date(2021, 1, 2)
C = date(2021, 1, 3)


@pytest.fixture
def table(spark, warehouse) -> Table:
    notes_table = Table.ensure(spark, warehouse.table("notes"), NOTES_LAYOUT)
    notes_table.append(
        make_df(
            spark, [(1, "old", A), (2, "old", A), (1, "old", B)], NOTES_LAYOUT.schema
        )
    )
    return notes_table


def test_ensure_preserves_existing_rows(spark, table):
    assert Table.ensure(spark, table.name, NOTES_LAYOUT).read().count() == 3


def test_ensure_rejects_mismatched_partition_columns(spark, warehouse):
    unpartitioned = Table.ensure(
        spark, warehouse.table("flat"), TableLayout(NOTES_LAYOUT.types)
    )
    with pytest.raises(ValueError, match="not partitioned by day"):
        Table.ensure(spark, unpartitioned.name, NOTES_LAYOUT)


def test_write_resolves_columns_by_name(spark, table):
    table.replace(make_df(spark, [(C, "new", 7)], "day date, note string, key int"))
    assert count_row_occurrences(table.read()) == Counter([(7, "new", C)])


@pytest.mark.parametrize("session_mode", ["static", "dynamic"])
def test_replace_partitions_preserves_other_partitions_in_any_overwrite_mode(
    spark, table, session_mode
):
    session = spark.newSession()
    session.conf.set("spark.sql.sources.partitionOverwriteMode", session_mode)
    Table(session, table.name, NOTES_LAYOUT).replace_partitions(
        make_df(session, [(3, "new", A)], NOTES_LAYOUT.schema), [A]
    )
    assert count_row_occurrences(table.read()) == Counter(
        [(3, "new", A), (1, "old", B)]
    )


def test_empty_input_truncates_and_registers_requested_partitions(spark, table):
    table.replace_partitions(make_df(spark, [], NOTES_LAYOUT.schema), [A, C])
    assert count_row_occurrences(table.read()) == Counter([(1, "old", B)])
    assert set(count_row_occurrences(partition_dates(spark, table.name, "day"))) == {
        A,
        B,
        C,
    }


def test_upsert_rewrites_only_affected_partitions(spark, warehouse, table):
    unaffected_files = list_data_files(f"{warehouse.root}/tables/notes/day={B}")
    for _ in range(2):
        table.upsert(
            make_df(spark, [(1, None, A), (5, "new", C)], NOTES_LAYOUT.schema),
            ["day", "key"],
        )
        assert count_row_occurrences(table.read()) == Counter(
            [(1, None, A), (2, "old", A), (1, "old", B), (5, "new", C)]
        )
    assert (
        unaffected_files
        and list_data_files(f"{warehouse.root}/tables/notes/day={B}")
        == unaffected_files
    )
    assert not list_data_files(f"{warehouse.root}/tables/_staging")


def test_interrupted_rewrite_is_recovered_exactly_once(spark, table, monkeypatch):
    replace_partitions = Table.replace_partitions

    def truncate_partition_and_fail(self, df, rebalance):
        replace_partitions(self, df.limit(0), [A])
        raise ConnectionError

    with monkeypatch.context() as patched, pytest.raises(ConnectionError):
        patched.setattr(Table, "replace_partitions", truncate_partition_and_fail)
        table.upsert(
            make_df(spark, [(1, "new", A)], NOTES_LAYOUT.schema), ["day", "key"]
        )
    assert table.read().count() == 1

    reopened = Table.ensure(spark, table.name, NOTES_LAYOUT)
    assert count_row_occurrences(reopened.read()) == Counter(
        [(1, "new", A), (2, "old", A), (1, "old", B)]
    )
    reopened.replace_partitions(make_df(spark, [(9, "later", A)], NOTES_LAYOUT.schema))
    assert count_row_occurrences(
        Table.ensure(spark, table.name, NOTES_LAYOUT).read()
    ) == Counter([(9, "later", A), (1, "old", B)])


def test_failed_replace_preserves_existing_rows(spark, table):
    expected = count_row_occurrences(table.read())
    error_column = raise_error("no more rows").cast("string")
    with pytest.raises(PySparkException, match="no more rows"):
        table.replace(
            spark.range(9)
            .select(lit(1), error_column, lit(C))
            .toDF(*NOTES_LAYOUT.names)
        )
    assert (
        count_row_occurrences(Table.ensure(spark, table.name, NOTES_LAYOUT).read())
        == expected
    )


def test_append_once_is_idempotent_after_partial_failure(
    spark, table, tmp_path, monkeypatch
):
    df = make_df(spark, [(7, "new", B), (7, "new", C)], NOTES_LAYOUT.schema)
    commit_folder = Folder(spark, str(tmp_path))
    move_files_to = Folder.move_files_to

    def move_and_fail(self, target):
        move_files_to(self, target)
        raise ConnectionError

    with monkeypatch.context() as patched, pytest.raises(ConnectionError):
        patched.setattr(Folder, "move_files_to", move_and_fail)
        table.append_once(df, commit_folder)
    assert count_row_occurrences(table.read().filter("key = 7"), "day") == {B: 1}
    Table.ensure(spark, table.name, NOTES_LAYOUT).append_once(df, commit_folder)
    assert count_row_occurrences(table.read().filter("key = 7"), "day") == {B: 1, C: 1}


def test_compaction_meets_target_file_size_and_skips_compact_partitions(
    spark, warehouse, table
):
    table.append(
        spark.range(900, numPartitions=9)
        .select(lit(1), lit("same"), lit(A))
        .toDF(*NOTES_LAYOUT.names),
        False,
    )
    expected = count_row_occurrences(table.read())
    partition_prefix = f"{warehouse.root}/tables/notes/day="
    unaffected_files = list_data_files(f"{partition_prefix}{B}")
    partition_bytes = partition_sizes(table).filter(col("day") == A).first()["bytes"]

    assert (
        compact(table, partition_bytes // 3 + 1) == [A]
        and len(list_data_files(f"{partition_prefix}{A}")) == 3
    )
    assert compact(table) == [A] and len(list_data_files(f"{partition_prefix}{A}")) == 1
    assert compact(table) == []
    assert (
        count_row_occurrences(table.read()) == expected
        and list_data_files(f"{partition_prefix}{B}") == unaffected_files
    )


def test_warehouse_can_be_reopened_with_new_catalog(spark, warehouse, table):
    table.add_columns(TableLayout({"added": StringType()}).schema)
    table.append(
        make_df(
            spark, [(4, "new", "x", C)], "key int, note string, added string, day date"
        )
    )
    reopened = Warehouse.open(spark, warehouse.root, f"{warehouse.database}_again")
    assert count_row_occurrences(
        Table.ensure(spark, reopened.table("notes"), NOTES_LAYOUT).read()
    ) == count_row_occurrences(table.read())


def test_warehouse_root_supports_special_characters(spark, tmp_path):
    root = tmp_path / "Ann's 100% warehouse"
    table = Table.ensure(
        spark,
        Warehouse.open(spark, str(root), "oddly_placed").table("notes"),
        NOTES_LAYOUT,
    )
    table.upsert(make_df(spark, [(1, "new", A)], NOTES_LAYOUT.schema), ["day", "key"])
    table.append_once(
        make_df(spark, [(2, "new", A)], NOTES_LAYOUT.schema),
        Folder(spark, str(root / "receipt")),
    )
    assert compact(table) == [A] and table.read().count() == 2
    assert list((root / "tables" / "notes").rglob("part-*"))


def test_relative_root_is_resolved_for_zones_and_tables(spark, tmp_path):
    warehouse = Warehouse.open(spark, os.path.relpath(tmp_path), "relatively_placed")
    assert warehouse.zones.landing == f"file:{tmp_path}/landing"
    assert (tmp_path / "tables").is_dir()


def create_csv_folder(parent: Path, name: str, csv_text: str) -> str:
    (parent / name).mkdir()
    (parent / name / "rows.csv").write_text(csv_text)
    return str(parent / name)


def test_schema_inference_is_lossless(spark, warehouse, tmp_path):
    csv_text = (
        "code,count,rate,ok,on,at,no.date,blank\n"
        "007,1,0,true,2021-05-04,2021-05-04,2021-02-30,\n"
        "12,-2,1.5e-3,False,,2021-05-04 09:05,2021-02-28,\n"
    )
    df = append_csv(
        spark, create_csv_folder(tmp_path, "day", csv_text), warehouse.table("detected")
    ).read()
    expected_types = [
        "string",
        "bigint",
        "double",
        "boolean",
        "date",
        "timestamp_ntz",
        "string",
        "string",
    ]
    assert [dtype for _, dtype in df.dtypes] == expected_types
    assert set(count_row_occurrences(df)) == {
        (
            "007",
            1,
            0.0,
            True,
            date(2021, 5, 4),
            datetime(2021, 5, 4),
            "2021-02-30",
            None,
        ),
        ("12", -2, 0.0015, False, None, datetime(2021, 5, 4, 9, 5), "2021-02-28", None),
    }


def test_large_numbers_are_not_inferred_as_double(spark, warehouse, tmp_path):
    csv_text = f"whole,mixed\n{2**60 + 1},{2**60 + 1}\n1,0.5\n"
    df = append_csv(
        spark, create_csv_folder(tmp_path, "day", csv_text), warehouse.table("detected")
    ).read()
    assert set(count_row_occurrences(df)) == {
        (2**60 + 1, Decimal(2**60 + 1)),
        (1, Decimal("0.5")),
    }


def test_decimals_preserve_precision_and_codes_remain_strings(
    spark, warehouse, tmp_path
):
    first_csv = f"amount,code,huge\n12345678901234567.89,12E3,{10**38}\n"
    append_csv(
        spark,
        create_csv_folder(tmp_path, "first", first_csv),
        warehouse.table("detected"),
    )
    reopened = Warehouse.open(spark, warehouse.root, f"{warehouse.database}_again")
    table = append_csv(
        spark,
        create_csv_folder(tmp_path, "second", 'amount\n0.125\n""\n7\n'),
        reopened.table("detected"),
    )
    assert count_row_occurrences(table.read()) == {
        (Decimal("12345678901234567.89"), "12E3", str(10**38), None): 1,
        (None, None, None, '{"amount":"0.125"}'): 1,
        (None, None, None, None): 1,
        (7, None, None, None): 1,
    }


def test_append_csv_merges_files_with_different_headers(spark, warehouse, tmp_path):
    for name, csv_text in {
        "one": "a,b\n1,x\n",
        "two": "B,a,c,,A\ny,2,true,p,q,r\n",
        "none": "z\n",
    }.items():
        (tmp_path / f"{name}.csv").write_text(csv_text)
    df = append_csv(spark, str(tmp_path), warehouse.table("detected")).read()
    assert set(
        count_row_occurrences(
            df, "a", "b", "c", "Unnamed: 3", "Unnamed: 4", "Unnamed: 5"
        )
    ) == {
        (1, "x", None, None, None, None),
        (2, "y", True, "p", "q", "r"),
    }


def test_daily_loads_of_dirty_csv_preserve_all_records_and_values(
    spark, warehouse, small_dir, tmp_path
):
    query = "SELECT load_date, list(line ORDER BY line_no) FROM cleaned_csv_lines GROUP BY load_date, file_id"
    files, records = run_duckdb_sql(small_dir, query), []
    for file_index, (load_date, lines) in enumerate(zip(*files.to_pydict().values())):
        (tmp_path / str(load_date)).mkdir(exist_ok=True)
        (tmp_path / str(load_date) / f"{file_index}.csv").write_text(
            "\n".join(lines), encoding="utf-8"
        )
        records += [next(csv.reader([line])) for line in lines[1:] if line]
    for folder in sorted(tmp_path.iterdir()):
        table = append_csv(spark, str(folder), warehouse.table("receipts"))

    def count_non_empty_values(row):
        values = row.asDict()
        rescued_values = json.loads(values.pop("unfit_values", None) or "{}")
        return len(rescued_values) + sum(
            value not in (None, "") for value in values.values()
        )

    assert Counter(map(count_non_empty_values, table.read().collect())) == Counter(
        sum(map(bool, fields)) for fields in records
    )


def test_schema_evolution_adds_columns_without_data_loss(spark, warehouse, tmp_path):
    table_name = warehouse.table("detected")
    append_csv(
        spark,
        create_csv_folder(tmp_path, "first", "area,count,gone\nA,1,x\n"),
        table_name,
    )
    table = append_csv(
        spark,
        create_csv_folder(tmp_path, "second", "Count,doses,area\n2,5,7\n2.5,6,8\n"),
        table_name,
    )
    assert set(
        count_row_occurrences(
            table.read(), "area", "count", "gone", "doses", "unfit_values"
        )
    ) == {
        ("A", 1, "x", None, None),
        ("7", 2, None, 5, None),
        ("8", None, None, 6, '{"Count":"2.5"}'),
    }


def test_scratch_folders_are_unique_paths_under_shared_folder(spark):
    assert scratch_folder(spark, "x").startswith(spark.conf.get("spark.checkpoint.dir"))
    assert scratch_folder(spark, "x") != scratch_folder(spark, "x")


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(session)
