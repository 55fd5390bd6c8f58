"""Tests for data quality checks on small inputs with hand-computed expected results. The defects are synthetic."""

from datetime import date, datetime, timedelta

from larder.plans.history import detect_product_changes
from larder.quality import deliveries, facts, gaps, keys, reconciliation
from larder.sources.reports import detect_fields
from tests.support import (
    DOCUMENT_SCHEMA,
    DUMP_SCHEMA,
    HEADER,
    LINES_SCHEMA,
    assert_rows,
    make_delivery,
    fact,
    make_facts_df,
    make_df,
    product,
    make_products_df,
    make_record,
    make_reports_df,
)

WEEKS = [date(2021, 3, 3) + timedelta(weeks=n) for n in range(8)]
HOURS = [datetime(2021, 1, 1, hour) for hour in range(4)]


def test_change_detection_distinguishes_null_from_empty_and_keeps_last_duplicate(spark):
    dumps = [
        ["a\tTEA\t\\N", "b\tOLD", "\\N\tNO CODE"],
        ["a\tWRONG", "a\tTEA\t\tDRINKS"],
        ["a\tTEA\t\tDRINKS\t\\N", "b\tBACK"],
    ]
    lines = [
        (10 * dump_idx + line_idx, HOURS[dump_idx], line)
        for dump_idx, dump in enumerate(dumps)
        for line_idx, line in enumerate(dump)
    ]
    assert_rows(
        detect_product_changes(make_df(spark, lines, DUMP_SCHEMA)),
        (
            HOURS[1],
            "a",
            "update",
            "manufacturer,category",
            "TEA",
            "",
            "DRINKS",
            None,
            None,
        ),
        (HOURS[1], "b", "delete", None, "OLD", None, None, None, None),
        (HOURS[2], "b", "insert", None, "BACK", None, None, None, None),
    )


def test_field_types_are_inferred_from_non_null_values(spark):
    bodies = [
        '{"n": 1, "N": 1, "q": 1, "z": null}',
        '{"n": null, "N": 1.0, "q": "1", "b": 1, "b": true}',
        "[1]",
    ]
    assert_rows(
        detect_fields(make_df(spark, zip(range(3), HOURS, bodies), DOCUMENT_SCHEMA)),
        ("n", "bigint", 2, 1, HOURS[0], HOURS[1]),
        ("N", "double", 2, 0, HOURS[0], HOURS[1]),
        ("q", "string", 2, 0, HOURS[0], HOURS[1]),
        ("z", "string", 1, 1, HOURS[0], HOURS[0]),
        ("b", "boolean", 1, 0, HOURS[1], HOURS[1]),
    )


def test_duplicate_file_detection_compares_records_and_their_counts(spark):
    plain = make_record(WEEKS[0], 1, "a")
    quoted = make_record(WEEKS[0], 1, '"a,b"')
    lines = make_delivery(1, [plain, quoted, "short", ""]) + make_delivery(
        2, ["short", quoted, plain], HEADER.replace("HHS", "x")
    )
    lines += (
        make_delivery(3, [plain, plain, quoted, "short"])
        + make_delivery(4, [])
        + make_delivery(5, [])[:1]
    )
    assert_rows(
        deliveries.audit_files(make_df(spark, lines, LINES_SCHEMA)),
        (1, 3, 1, "", True, None),
        (2, 3, 1, "HHS", False, 1),
        (3, 4, 1, "", True, None),
        (4, 0, 0, "", True, None),
        (5, 0, 0, HEADER, False, None),
    )


def test_arrival_lateness_increments_at_start_of_thursday(spark):
    arrivals = [
        datetime(2021, 3, 3, 23, 59),
        datetime(2021, 3, 4),
        datetime(2021, 3, 10, 23),
        datetime(2021, 3, 11),
    ]
    file_lines = [
        "",
        HEADER,
        make_record(WEEKS[0], 1, "a"),
        make_record(WEEKS[0], 1, "a"),
        make_record("3-Mar-21", 1, "a"),
    ]
    lines = [
        (file_id, line_no, arrived_at, line)
        for file_id, arrived_at in enumerate(arrivals)
        for line_no, line in enumerate(file_lines, 1)
    ]
    lateness_df = deliveries.measure_arrival_lateness(
        make_df(spark, lines, LINES_SCHEMA)
    )
    assert_rows(
        lateness_df,
        (WEEKS[0], 0, 2, 1, 0.25),
        (WEEKS[0], 1, 4, 2, 0.75),
        (WEEKS[0], 2, 2, 1, 1.0),
    )


def test_range_check_ignores_null_bounds(spark):
    rows = [
        fact(WEEKS[0], 1, "a", None, "0.01", visits=9),
        fact(WEEKS[0], 1, "a", 0, "0.00", hhs=2, feature=2),
    ]
    issue_counts = {
        "units": (1, 0),
        "spend": (1, 0),
        "display": (0, 0),
        "tpr_only": (0, 0),
    }
    issue_counts |= dict.fromkeys(
        ["visits", "hhs", "price", "base_price", "feature"], (0, 1)
    )
    expected = [
        (WEEKS[0], column, 2, nulls, violations, not violations)
        for column, (nulls, violations) in issue_counts.items()
    ]
    assert_rows(facts.check_ranges(make_facts_df(spark, rows)), *expected)


def test_profile_orders_values_by_native_column_type(spark):
    rows = [
        fact(WEEKS[0], store, upc, None, "0.50")
        for store, upc in ((10, "10"), (9, "9"), (None, None))
    ]
    assert_rows(
        facts.profile_columns(
            make_facts_df(spark, rows).select(
                "store_num", "upc", "units", "price", "execution_date"
            )
        ),
        ("store_num", 3, 1, 2, "9", "10", "9", 1),
        ("upc", 3, 1, 2, "10", "9", "10", 1),
        ("units", 3, 3, 0, None, None, None, 0),
        ("price", 3, 0, 1, "0.50", "0.50", "0.50", 3),
        ("execution_date", 3, 0, 1, *["2021-03-03"] * 3, 3),
    )


def test_null_dimension_keys_do_not_mask_orphans_or_count_as_duplicates(spark):
    rows = [
        fact(WEEKS[0], 1, "7"),
        fact(WEEKS[2], 1, "7", 2),
        fact(WEEKS[1], 5, "007", None),
        fact(WEEKS[0], None, None),
    ]
    product_rows = [
        product("007"),
        product("007"),
        product("007", None),
        product(None),
        product(None),
    ]
    input_dfs = (
        make_facts_df(spark, rows),
        make_products_df(spark, product_rows),
        make_df(spark, zip([1, 2, 2, None]), "store_id long"),
    )
    assert_rows(
        keys.find_orphan_keys(*input_dfs),
        ("product", "7", 2, 6, WEEKS[0], WEEKS[2]),
        ("store", "5", 1, None, WEEKS[1], WEEKS[1]),
    )
    assert_rows(
        keys.find_duplicate_keys(*input_dfs),
        ("product", "007", 3, 2, 1, 2),
        ("store", "2", 2, 1, 0, 0),
    )


def test_mart_reconciliation_reports_dropped_rows_join_fanout_and_nulled_values(spark):
    rows = [
        fact(WEEKS[0], 1, "twice", 1, "100000000.00"),
        fact(WEEKS[0], 2, "twice", 2),
        fact(WEEKS[0], 1, "once", None),
    ]
    rows += [
        fact(WEEKS[0], 1, None, 10),
        fact(WEEKS[0], 1, "unknown", 100),
        fact(WEEKS[1], 1, None, None),
    ]
    products_df = make_products_df(
        spark, map(product, ["twice", "twice", "once", None])
    )
    assert_rows(
        reconciliation.reconcile_facts_to_mart(make_facts_df(spark, rows), products_df),
        (WEEKS[0], 5, 1, 1, 2, 5, 2, 113, 6),
        (WEEKS[1], 1, 1, 0, 0, 0, 0, 0, 0),
    )


def test_file_reconciliation_requires_matching_row_counts_and_units(spark):
    source_rows = [
        ("same", "2.9"),
        ("split", 1),
        ("split", 1),
        ("other", 5),
        ("new", 1),
        ("", 1),
    ]
    lines = make_delivery(
        1,
        [
            *(make_record(WEEKS[0], 1, *row) for row in source_rows),
            make_record(WEEKS[2], 1, "new"),
        ],
    )
    fact_rows = [
        fact(WEEKS[0], 1, upc, 2) for upc in ("same", "split", "other", "gone")
    ] + [fact(WEEKS[1], 1, "between")]
    result_df = reconciliation.reconcile_files_to_facts(
        make_df(spark, lines, LINES_SCHEMA), make_facts_df(spark, fact_rows)
    )
    assert_rows(result_df, (WEEKS[0], 1, 1, 1, 2), (WEEKS[2], 1, 0, 0, 0))


def test_gap_detection_distinguishes_store_gaps_from_missing_loads(spark):
    rows = [fact(WEEKS[n], 1, None) for n in (0, 0, 1, 4, 6)] + [
        fact(WEEKS[2], None, "a"),
        fact(WEEKS[7], 2, "a"),
    ]
    assert_rows(
        gaps.find_missing_store_weeks(make_facts_df(spark, rows)),
        (1, WEEKS[1], WEEKS[4], 2, 1),
        (1, WEEKS[4], WEEKS[6], 1, 0),
    )


def test_gap_detection_scales_to_many_distinct_dates(spark):
    store_dates_df = spark.range(100_002).selectExpr(
        "if(id % 100001 = 0, 1, 2)", "date_from_unix_date(id)"
    )
    gaps_df = gaps.find_missing_store_weeks(
        store_dates_df.toDF("store_num", "execution_date")
    )
    epoch = date(1970, 1, 1)
    assert_rows(gaps_df, (1, epoch, epoch + timedelta(100_001), 14_285, 100_000))


def test_cumulative_totals_are_checked_only_against_previous_day(spark):
    reports = [
        ("1/5/2021 9:00", "A", 10, 1),
        ("2/5/2021 9:00", "A", 12, 2),
        ("2/5/2021 9:00", "A", 15, 2),
    ]
    reports += [
        ("3/5/2021 9:00", "A", 14, -1),
        ("5/5/2021 9:00", "A", 90, 1),
        ("6/5/2021 9:00", "A", 99, None),
    ]
    assert_rows(
        gaps.report_total_breaks(make_reports_df(spark, reports)),
        ("A", date(2021, 5, 2), 10, 2, 15, 3),
    )
