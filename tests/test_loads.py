"""Test batch job output in the storage zones and tables, especially for blocked runs and reruns.

The malformed sizes, files and document bodies are synthetic test data.
"""

import json
from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from larder.formats import date_partition_path
from larder.operators.columns import quoted
from larder.plans import facts, landing, mart, migration, repairs, reports, weekly
from larder.quality.deliveries import quarantine_records
from larder.quality.sizes import SizeCheckFailed
from larder.schemas import FACTS, WEEK
from larder.sinks.tables import Table
from larder.sources.catalog import partition_dates
from larder.sources.deliveries import parse_dated_records
from tests.support import (
    DOCUMENT_SCHEMA,
    HEADER,
    LINES_SCHEMA,
    assert_rows,
    count_row_occurrences,
    list_data_files,
    make_delivery,
    make_documents_df,
    fact,
    make_facts_df,
    make_df,
    product,
    make_products_df,
    make_record,
    list_scratch_files,
    read_text_lines,
)

FIRST, SECOND, THIRD, FOURTH = (date(2021, 3, 3) + timedelta(weeks=n) for n in range(4))


def get_run_date(week: date) -> date:
    return week + timedelta(days=1)


def test_weekly_load_writes_zone_copies_and_reports_skipped_files(
    spark, warehouse, caplog
):
    zones = warehouse.zones
    valid = make_delivery(
        1,
        [
            make_record(FIRST, 1, "001", "6.0") + ",hi",
            make_record("3-Mar-21", 2, "002"),
        ],
        f"{HEADER},NOTE",
    )
    invalid = make_delivery(
        2, [make_record(FIRST, 3, "003")], HEADER.replace("HHS", "hhs")
    )
    lines_df = make_df(
        spark, [*valid, *invalid, *make_delivery(3, [])[:1]], LINES_SCHEMA
    )
    table = facts.load_transaction_week(
        lines_df, get_run_date(FIRST), zones, warehouse.facts
    )

    assert count_row_occurrences(
        table.read(), "store_num", "upc", "units", WEEK
    ) == Counter([(1, "001", 6, FIRST)])
    assert read_text_lines(
        date_partition_path(f"{zones.landing}/transactions", FIRST)
    ) == [
        f"{HEADER},NOTE",
        make_record(FIRST, 1, "001", "6.0") + ",hi",
    ]
    assert read_text_lines(
        date_partition_path(f"{zones.cleaned}/transactions", FIRST)
    ) == [make_record(FIRST, 1, "001", "6.0")]
    assert set(
        count_row_occurrences(spark.read.parquet(f"{zones.quarantine}/skipped_files"))
    ) == {(2, "HHS"), (3, HEADER)}
    assert "Skipped 2 files" in caplog.text

    scratch_files_before = list_scratch_files(spark)
    next_lines_df = make_df(
        spark,
        [*invalid, *make_delivery(4, [], HEADER.replace("UPC", ""))],
        LINES_SCHEMA,
    )
    facts.load_transaction_week(
        next_lines_df, get_run_date(SECOND), zones, warehouse.facts
    )
    assert_rows(
        spark.read.parquet(f"{zones.quarantine}/skipped_files"),
        (2, "HHS"),
        (3, HEADER),
        (4, "UPC"),
    )
    assert list_scratch_files(spark) == scratch_files_before


def test_landed_files_in_partition_share_header_with_all_columns(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(landing, "FILE_BYTES", 1000)
    record = make_record(FIRST, 1, "a")
    lines = make_delivery(
        1, [f'x,y,{record},"1,5",,beyond'] * 60, f",Unnamed: 0,{HEADER},day,EMPTY"
    )
    lines += make_delivery(
        2, [f"{record},again,small", make_record(SECOND, 1, "a")], f"{HEADER},UPC,upc"
    )
    for _ in range(2):
        landing.land_records(
            parse_dated_records(make_df(spark, lines, LINES_SCHEMA)), warehouse.zones
        )

    files = list_data_files(
        date_partition_path(f"{warehouse.zones.landing}/transactions", FIRST)
    )
    header = f"{HEADER},EMPTY,Unnamed: 0,day,upc,Unnamed: 0,Unnamed: 12,Unnamed: 16"
    assert len(files) > 1 and {path.read_text().splitlines()[0] for path in files} == {
        header
    }
    value_counts_df = landing.count_landed_values(spark, warehouse.zones)
    assert_rows(
        value_counts_df.filter(
            ~value_counts_df.column_name.isin(HEADER.replace(",UPC", "").split(","))
        ),
        (FIRST, "UPC", "a", 61),
        (SECOND, "UPC", "a", 1),
        (FIRST, "Unnamed: 0", "x", 60),
        (FIRST, "Unnamed: 0", "y", 60),
        (FIRST, "day", "1,5", 60),
        (FIRST, "Unnamed: 16", "beyond", 60),
        (FIRST, "Unnamed: 12", "again", 1),
        (FIRST, "upc", "small", 1),
    )


def test_readiness_check_distinguishes_empty_from_missing_partition(spark, warehouse):
    runs = [
        ("fact", FIRST),
        ("fact", SECOND),
        *(("mart", week) for week in (FIRST, FIRST, SECOND, THIRD)),
    ]
    rows = [
        (request_id, job, get_run_date(week))
        for request_id, (job, week) in enumerate(runs)
    ]
    requests_df = make_df(spark, rows, "request_id bigint, job_name string, ds date")
    records = [make_record(week, 1, upc) for week in (FIRST, THIRD) for upc in "aab"]
    lines_df = make_df(spark, make_delivery(1, records), LINES_SCHEMA)
    assert_rows(
        weekly.run_requested_loads(
            requests_df,
            lines_df,
            make_products_df(spark, map(product, "aa")),
            warehouse,
        ),
        (2, FIRST, "appended", 3, 4),
        (3, FIRST, "appended", 3, 4),
        (4, SECOND, "loaded_empty", 0, 0),
        (5, THIRD, "not_loaded", 0, 0),
    )
    assert count_row_occurrences(spark.table(warehouse.mart), WEEK) == {FIRST: 8}


def test_replay_appends_reruns_and_logs_missing_weeks(spark, warehouse, caplog):
    runs = [("mart", FIRST), ("mart", FIRST), ("fact", SECOND), ("mart", THIRD)]
    requests_df = make_df(
        spark,
        [(job, get_run_date(week)) for job, week in runs],
        "job_name string, ds date",
    )
    facts_df = make_facts_df(spark, [fact(FIRST, 1, "a", None), fact(SECOND, 1, "a")])
    table = mart.replay_mart_requests(
        requests_df,
        facts_df,
        make_products_df(spark, map(product, "aa")),
        warehouse.mart,
    )
    assert_rows(
        mart.summarize_replay(table.read(), requests_df), (FIRST, 2, 4, None, 4)
    )
    assert caplog.messages == [
        f"Skipped the mart run of {get_run_date(THIRD)}: its week is not loaded"
    ]


def test_product_code_repair_is_idempotent_and_rewrites_only_affected_partitions(
    spark, warehouse
):
    cases = {
        " 7": ("007", "repaired"),
        "8": ("8", "ambiguous"),
        "0": ("0", "unknown"),
        None: (None, "no_code"),
    }
    rows = [fact(FIRST, 1, upc) for upc in cases] + [fact(SECOND, 1, "08")]
    table = facts.restore_facts(make_facts_df(spark, rows), warehouse.facts)
    products_df = make_products_df(
        spark, map(product, ["007", "007", "08", "008", "00"])
    )
    second_week_path = f"{warehouse.root}/tables/fact_transactions/{WEEK}={SECOND}"
    files_before = list_data_files(second_week_path)

    outcomes_df = repairs.repair_product_codes(
        table, products_df, warehouse.code_repairs
    )
    expected = [(upc, *result) for upc, result in cases.items()] + [
        ("08", "08", "exact")
    ]
    assert_rows(outcomes_df.select("original_upc", "upc", "outcome"), *expected)
    repairs.repair_product_codes(table, products_df, warehouse.code_repairs)
    assert count_row_occurrences(table.read()) == Counter(
        [fact(FIRST, 1, "007"), *rows[1:]]
    )
    assert_rows(spark.table(warehouse.code_repairs), (" 7", "007", FIRST))
    assert list_data_files(second_week_path) == files_before


def test_backfill_overwrites_weeks_in_range_and_clears_those_without_records(
    spark, warehouse
):
    def backfill(last_week, *records):
        lines_df = make_df(spark, make_delivery(1, records), LINES_SCHEMA)
        date_range = get_run_date(SECOND), get_run_date(last_week)
        return facts.backfill_transaction_weeks(
            lines_df, *date_range, warehouse.zones, warehouse.facts
        )

    facts.restore_facts(
        make_facts_df(spark, [fact(FIRST, 1, "old"), fact(SECOND, 1, "old")]),
        warehouse.facts,
    )
    backfill(
        FOURTH,
        *(make_record(week, 1, "first") for week in (FIRST, SECOND, THIRD, FOURTH)),
    )
    table = backfill(
        THIRD, make_record(SECOND, 1, "second"), make_record(SECOND, 1, "second")
    )

    assert count_row_occurrences(table.read(), WEEK, "upc") == {
        (FIRST, "old"): 1,
        (SECOND, "second"): 2,
        (FOURTH, "first"): 1,
    }
    cleaned_path = f"{warehouse.zones.cleaned}/transactions"
    assert [
        len(read_text_lines(date_partition_path(cleaned_path, week)))
        for week in (SECOND, THIRD, FOURTH)
    ] == [2, 0, 1]


def test_empty_load_clears_target_partition(spark, warehouse):
    facts.restore_facts(
        make_facts_df(spark, [fact(FIRST, 1, "a"), fact(SECOND, 1, "a")]),
        warehouse.facts,
    )
    lines_df = make_df(spark, [], LINES_SCHEMA)
    table = facts.load_transaction_week(
        lines_df, get_run_date(FIRST), warehouse.zones, warehouse.facts
    )
    assert count_row_occurrences(table.read(), WEEK) == Counter([SECOND])

    requests_df = make_df(
        spark,
        [("mart", get_run_date(FIRST)), ("mart", get_run_date(THIRD))],
        "job_name string, ds date",
    )
    readiness_df = mart.check_mart_readiness(
        requests_df, partition_dates(spark, table.name, WEEK)
    )
    assert set(count_row_occurrences(readiness_df, WEEK, "is_ready")) == {
        (FIRST, True),
        (THIRD, False),
    }


def test_deduplicates_fact_table_in_place(spark, warehouse):
    rows = [
        fact(FIRST, 1, "a"),
        fact(FIRST, 1, "a", units=2),
        fact(SECOND, None, "a", None),
    ]
    table = facts.restore_facts(make_facts_df(spark, rows + rows[1:]), warehouse.facts)
    findings_df = facts.deduplicate_facts(table.read(), table.name)
    assert set(
        count_row_occurrences(findings_df, "units", "copies", "conflicting")
    ) == {(1, 1, True), (2, 2, True), (None, 2, False)}
    assert count_row_occurrences(table.read()) == Counter(rows)


def test_mart_appends_accumulate_and_skip_missing_weeks(spark, warehouse, caplog):
    facts_df = make_facts_df(spark, [fact(FIRST, 1, "a")])
    products_df = make_products_df(spark, [product("a")])
    for week in (FIRST, SECOND, FIRST):
        table = mart.append_product_transactions(
            facts_df, products_df, get_run_date(week), warehouse.mart
        )
    assert count_row_occurrences(table.read(), WEEK) == {FIRST: 2}
    assert f"{SECOND} is not loaded" in caplog.text


def test_mart_backfill_clears_weeks_without_matching_products(spark, warehouse):
    facts_df = make_facts_df(spark, [fact(FIRST, 1, "a"), fact(SECOND, 1, "b")])
    for product_rows in ([product("a"), product("b")], [product("a", "RENAMED")]):
        table = mart.backfill_product_transactions(
            facts_df, make_products_df(spark, product_rows), warehouse.mart
        )
    assert count_row_occurrences(table.read(), WEEK, "product_description") == Counter(
        [(FIRST, "RENAMED")]
    )


def test_weekly_run_aborts_on_failed_size_check_and_is_idempotent(spark, warehouse):
    def run(size):
        lines_df = make_df(
            spark, make_delivery(1, [make_record(FIRST, 1, "a")]), LINES_SCHEMA
        )
        products_df = make_products_df(spark, [product("a", size=size)])
        return weekly.run_weekly_warehouse(
            products_df, lines_df, get_run_date(FIRST), warehouse
        )

    with pytest.raises(SizeCheckFailed):
        run("12OZ")
    assert not spark.catalog.tableExists(warehouse.mart)
    run("12 OZ")
    assert count_row_occurrences(run("12 OZ").read()) == Counter(
        [("TEA", Decimal("2.00"), 1, 1, FIRST)]
    )


def test_quarantine_preserves_existing_records_without_duplicates(spark, warehouse):
    files = [
        make_delivery(
            file_id, [make_record(FIRST, "n/a", "a"), make_record(FIRST, 1, "a")]
        )
        for file_id in (1, 2, 3)
    ]
    for lines in (files[0] + files[1], files[1] + files[2]):
        table = quarantine_records(
            make_df(spark, lines, LINES_SCHEMA), warehouse.table("quarantine")
        )
    assert count_row_occurrences(
        table.read(), "file_id", "line_no", "reason"
    ) == Counter((n, 3, "bad_number") for n in (1, 2, 3))


def test_daily_loads_append_with_schema_evolution(spark, warehouse):
    bodies = [
        {"UpdateDate": "3/5/2021 9:05", "Area": "007", "NewCases": "4", "Beds": 7},
        {
            "UpdateDate": "04/05/2021 23:59",
            "NewCases": "pending",
            "Beds": "full",
            "Tests": {"Lab": 1},
        },
        "<html>",
        None,
    ]
    documents_df = make_documents_df(spark, bodies)
    for day in (3, 4, 4, 5):
        table = reports.load_daily_report(
            documents_df, date(2021, 5, day), warehouse.zones, warehouse.reports
        )

    assert count_row_occurrences(
        table.read(), "UpdateDate", "Area", "NewCases", "Beds", "Tests", "unfit_values"
    ) == {
        (date(2021, 5, 3), "007", 4, 7, None, None): 1,
        (date(2021, 5, 4), None, None, None, '{"Lab":1}', '{"Beds":"full"}'): 2,
    }
    quarantined_df = spark.read.parquet(
        f"{warehouse.zones.quarantine}/report_documents"
    )
    assert set(count_row_occurrences(quarantined_df, "fetch_id", "body")) == {
        (2, "<html>"),
        (3, None),
    }
    landed_df = spark.read.csv(
        f"{warehouse.zones.landing}/reports", header=True, escape='"'
    )
    assert set(count_row_occurrences(landed_df, "UpdateDate", "NewCases")) == {
        ("3/5/2021 9:05", "4"),
        ("04/05/2021 23:59", "pending"),
    }


def test_report_loads_preserve_quarantined_records_and_clean_up_scratch_tables(
    spark, warehouse
):
    scratch_files_before = list_scratch_files(spark)
    reports.load_daily_report(
        make_documents_df(spark, ["early"]),
        date(2021, 5, 4),
        warehouse.zones,
        warehouse.reports,
    )
    reports.backfill_daily_reports(
        make_documents_df(spark, ["late"], first_id=1),
        warehouse.zones,
        warehouse.reports,
    )
    assert count_row_occurrences(
        spark.read.parquet(f"{warehouse.zones.quarantine}/report_documents"), "body"
    ) == {"early": 1, "late": 1}
    assert list_scratch_files(spark) == scratch_files_before


def test_report_loads_handle_very_wide_documents(spark, warehouse):
    extra_fields = {f"k{i}": i for i in range(10_001)}
    documents_df = make_documents_df(
        spark,
        [
            {"UpdateDate": "1/4/2021 9:05", **extra_fields},
            {"UpdateDate": "4/5/2021 9:05"},
        ],
    )
    table = reports.load_daily_report(
        documents_df, date(2021, 5, 4), warehouse.zones, warehouse.reports
    )
    assert count_row_occurrences(table.read(), "fetch_id") == {1: 1} and len(
        table.columns
    ) == len(reports.REPORTS.names)
    assert set(extra_fields) < set(
        read_text_lines(f"{warehouse.zones.landing}/reports")[0].split(",")
    )

    reports.backfill_daily_reports(documents_df, warehouse.zones, warehouse.reports)
    (data_file,) = list_data_files(
        f"{warehouse.root}/tables/daily_reports/UpdateDate=2021-04-01"
    )
    assert (
        extra_fields.items() < pq.ParquetFile(data_file).read().to_pylist()[0].items()
    )


def test_edge_case_json_keys_round_trip_through_column_names(spark, warehouse):
    keys = [
        "病床",
        "x" * 500,
        "",
        "DAY",
        "a,`b`\n",
        "${env:HOME}",
        "_corrupt_record",
        "k_0123456789ab",
    ]
    body = {
        "UpdateDate": "4/5/2021 9:05",
        "Area": 12,
        **{key: i for i, key in enumerate(keys)},
    }
    documents_df = make_documents_df(spark, [body])
    table = reports.load_daily_report(
        documents_df, date(2021, 5, 4), warehouse.zones, warehouse.reports
    )
    values_by_key = dict(
        zip(map(reports.key_of_column, table.columns), table.read().first())
    )
    assert "病床" in table.columns and values_by_key["Area"] == "12"
    assert [values_by_key[key] for key in keys] == list(range(len(keys)))


def test_suffixed_column_name_is_reused_when_colliding_key_is_absent():
    name = reports.column_names(["Note", "note"], [])["note"]
    assert name != "note" and reports.column_names(["note"], [name]) == {"note": name}


def test_report_backfill_is_idempotent_and_creates_column_per_key(spark, warehouse):
    bodies = [
        {"UpdateDate": "3/5/2021 9:05", "Area": "A", "area": "lower", "Never": None},
        {"UpdateDate": "4/5/2021 9:05", "fetch_id": "own", "a.b c": 1},
    ]
    for _ in range(2):
        table = reports.backfill_daily_reports(
            make_documents_df(spark, bodies), warehouse.zones, warehouse.reports
        )
    columns_by_key = reports.column_names(
        ["Area", "area", "Never", "fetch_id", "a.b c"], table.columns
    )
    assert count_row_occurrences(
        table.read(), "fetch_id", *map(quoted, columns_by_key.values())
    ) == Counter([(0, "A", "lower", None, None, None), (1, None, None, None, "own", 1)])
    partition_dirs = {
        path.parent.name
        for path in list_data_files(f"{warehouse.zones.cleaned}/reports")
    }
    assert partition_dirs == {"day=2021-05-03", "day=2021-05-04"}


def test_upsert_ignores_late_arriving_stale_report(spark, warehouse):
    def make_batch(fetch_id, time, cases):
        body = json.dumps(
            {"UpdateDate": f"4/5/2021 {time}", "Area": "A", "NewCases": cases}
        )
        return make_df(
            spark, [(fetch_id, datetime(2021, 5, 4 + fetch_id), body)], DOCUMENT_SCHEMA
        )

    for batch_df in (
        make_batch(1, "9:00", 5),
        make_batch(2, "12:00", None),
        make_batch(3, "10:00", 7),
        make_batch(2, "12:00", None),
    ):
        table = reports.upsert_latest_reports(batch_df, warehouse.table("latest"))
    assert count_row_occurrences(table.read(), "fetch_id", "new_cases") == Counter(
        [(2, None)]
    )


def test_migration_compacts_each_partition_and_is_idempotent(spark, warehouse):
    rows = [fact(FIRST, 1, "001"), fact(SECOND, None, "a,b", None)]
    legacy_table = Table.ensure(spark, warehouse.table("legacy"), FACTS, "csv")
    for _ in range(2):
        legacy_table.append(make_facts_df(spark, rows))
    for _ in range(2):
        migrated_table = migration.migrate_to_columnar(
            spark, legacy_table.name, warehouse.facts
        )
    assert count_row_occurrences(migrated_table.read()) == Counter(rows * 2)
    assert [
        path.suffix
        for path in list_data_files(f"{warehouse.root}/tables/fact_transactions")
    ] == [".parquet"] * 2


def test_migration_detects_rows_in_wrong_partition(spark):
    source_df, target_df = (
        make_facts_df(spark, [fact(week, 1, "a")]) for week in (FIRST, SECOND)
    )
    with pytest.raises(migration.MigrationMismatch):
        migration.require_equal_counts(source_df, target_df, [WEEK])
