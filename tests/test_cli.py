"""End-to-end CLI tests, from files on disk to loaded tables."""

from collections import Counter
from datetime import date

import pytest

from larder.cli import main
from larder.plans.facts import restore_facts
from larder.plans.mart import backfill_product_transactions
from larder.registry import discover_queries
from larder.sinks.tables import Table
from larder.streaming.dumps import STORE_SNAPSHOTS
from larder.warehouse import Warehouse
from tests.support import (
    HEADER,
    count_row_occurrences,
    fact,
    make_facts_df,
    product,
    make_products_df,
    make_record,
)


def job(warehouse, name: str, *options: object) -> int:
    return main(
        [
            name,
            "--warehouse",
            warehouse.root,
            "--database",
            warehouse.database,
            *map(str, options),
        ]
    )


def test_jobs_load_delivered_files_into_mart(spark, warehouse, tmp_path):
    make_products_df(spark, [product("001")]).write.parquet(
        str(tmp_path / "source_products.parquet")
    )
    (tmp_path / "sales").mkdir()
    (tmp_path / "sales" / "all.csv").write_text(
        f"Title\n{HEADER}\n{make_record('14-Jan-98', 1, '001', 6)}\n"
    )

    assert job(warehouse, "refresh-products", "--snapshot", tmp_path) == 0
    assert (
        job(
            warehouse,
            "load-week",
            "--deliveries",
            tmp_path / "sales",
            "--run-date",
            "1998-01-15",
        )
        == 0
    )
    assert job(warehouse, "append-mart", "--run-date", "1998-01-15") == 0
    loaded_rows = count_row_occurrences(
        spark.table(warehouse.mart), "product_description", "units", "execution_date"
    )
    assert loaded_rows == Counter([("TEA", 6, date(1998, 1, 14))])

    assert job(warehouse, "append-mart", "--run-date", "1998-01-22") == 1
    assert (
        job(
            warehouse,
            "load-week",
            "--deliveries",
            tmp_path / "sales",
            "--run-date",
            "1998-01-22",
        )
        == 0
    )
    # A scheduler starts each job in a new process, whose catalog must rediscover the empty weekly partition.
    reopened = Warehouse(warehouse.root, f"{warehouse.database}_again")
    assert job(reopened, "append-mart", "--run-date", "1998-01-22") == 0
    for maintenance_job in ("repair-codes", "rebuild-mart", "compact-mart"):
        assert job(reopened, maintenance_job) == 0
    assert (
        count_row_occurrences(
            spark.table(reopened.mart), "product_description", "units", "execution_date"
        )
        == loaded_rows
    )


def test_mart_jobs_fail_when_dimension_table_is_missing(spark, warehouse):
    facts_df = make_facts_df(spark, [fact(date(2021, 3, 3), 1, "a")])
    restore_facts(facts_df, warehouse.facts)
    mart = backfill_product_transactions(
        facts_df, make_products_df(spark, [product("a")]), warehouse.mart
    )
    assert (
        job(warehouse, "rebuild-mart")
        == job(warehouse, "append-mart", "--run-date", "2021-03-04")
        == 1
    )
    assert mart.read().count() == 1 and not spark.catalog.tableExists(
        warehouse.products
    )


def test_preview_does_not_require_warehouse(spark, tmp_path, capsys):
    make_products_df(spark, [product("001")] * 5).write.parquet(
        str(tmp_path / "source_products.parquet")
    )
    assert (
        main(
            [
                "preview",
                "--table",
                "product",
                "--rows",
                "2",
                "--snapshot",
                str(tmp_path),
            ]
        )
        == 0
    )
    assert capsys.readouterr().out.count("001") == 2


def test_blocked_load_returns_nonzero_exit_code(spark, warehouse, tmp_path):
    make_products_df(spark, [product("001", size="9 LT")]).write.parquet(
        str(tmp_path / "source_products.parquet")
    )
    assert job(warehouse, "refresh-products", "--snapshot", tmp_path) == 1


def test_each_new_file_is_ingested_exactly_once(spark, warehouse, tmp_path):
    for store_id, hour in enumerate(["09", "10"]):
        (tmp_path / f"stores-{hour}.tsv").write_text(f"{store_id}\tNORTH\n")
        assert job(warehouse, "follow-stores", "--dumps", tmp_path) == 0
    snapshots_df = Table(
        spark, warehouse.table("store_snapshots"), STORE_SNAPSHOTS
    ).read()
    assert count_row_occurrences(snapshots_df, "store_id", "store_name") == Counter(
        [(0, "NORTH"), (1, "NORTH")]
    )


def test_job_without_source_reports_error(warehouse, capsys):
    with pytest.raises(SystemExit):
        job(warehouse, "refresh-stores")
    assert "name a source for source_stores" in capsys.readouterr().err


def test_queries_can_be_listed_and_saved(spark, odd_dir, tmp_path, capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        discover_queries()
    )
    assert (
        main(
            [
                "query",
                "validate_product_dumps",
                "--snapshot",
                odd_dir,
                "--output",
                f"{tmp_path}/out",
            ]
        )
        == 0
    )
    assert count_row_occurrences(spark.read.parquet(f"{tmp_path}/out"), "success") == {
        True: 3,
        False: 3,
    }
