"""Tests for the sales reports on small datasets, with expected values calculated by hand from each report's definition."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from larder.analytics import (
    cases,
    outliers,
    prices,
    products,
    promotions,
    rivalry,
    stores,
    totals,
)
from larder.models.price_levels import store_price_levels
from tests.support import (
    assert_rows,
    fact,
    make_facts_df,
    make_df,
    product,
    make_products_df,
    make_reports_df,
)

WEEKS = [date(2021, 1, 6) + timedelta(weeks=n) for n in range(60)]
JANUARY = date(2021, 1, 1)
FEBRUARY = date(2021, 2, 1)


def test_price_ranges_group_by_description_and_count_duplicate_products(spark):
    rows = [
        fact(WEEKS[0], 1, "a", 2, "1.00"),
        fact(WEEKS[1], 1, "b", None, "4.00"),
        fact(WEEKS[1], 2, "b", 1, "9.00"),
    ]
    rows += [
        fact(WEEKS[1], 3, "b", 1, "0.00"),
        fact(WEEKS[0], 1, "c", 5, None),
        fact(WEEKS[0], 1, "unknown"),
        fact(WEEKS[0], 1, None),
    ]
    product_rows = [
        product("a"),
        product("a"),
        product("b"),
        product("c", None),
        product(None),
    ]
    assert_rows(
        prices.price_ranges(
            make_facts_df(spark, rows), make_products_df(spark, product_rows)
        ),
        ("TEA", 5, 2, 6, 5, 1, 9, 8, (1 + 4) / 2),
        (None, 1, 1, 5, 1, None, None, None, None),
    )


def test_price_per_litre_relative_to_median_with_even_product_count(spark):
    rows = [
        fact(WEEKS[0], 1, "a", 3, "2.00"),
        fact(WEEKS[1], 1, "a", -1, "2.00"),
        fact(WEEKS[0], 1, "b", 2, "3.00"),
    ]
    product_rows = [
        product("a"),
        product("a"),
        product("b", size="500 ML"),
        product("c", size="6 CT"),
        product("unsold"),
    ]
    assert_rows(
        prices.price_per_litre(
            make_facts_df(spark, [*rows, fact(WEEKS[0], 1, "c")]),
            make_products_df(spark, product_rows),
        ),
        ("a", "HOT", "1 LT", 1.0, 3, 6, 2.0, 2 / 4),
        ("b", "HOT", "500 ML", 0.5, 2, 6, 6.0, 6 / 4),
    )


def test_base_price_changes_are_detected_across_missing_weeks(spark):
    weekly_prices = [
        (0, "2"),
        (1, "2"),
        (1, "1"),
        (2, None),
        (3, "0"),
        (5, "3"),
        (6, "3"),
        (9, "2"),
    ]
    rows = [fact(WEEKS[n], 1, "a", price=price) for n, price in weekly_prices] + [
        fact(WEEKS[n], None, "a", price=n) for n in (1, 2)
    ]
    assert_rows(
        prices.base_price_changes(make_facts_df(spark, rows)),
        (1, "a", WEEKS[5], 2, 3, 3 / 2, WEEKS[0]),
        (1, "a", WEEKS[9], 3, 2, 2 / 3, WEEKS[5]),
    )


def test_promotion_lift_uses_per_store_baseline(spark):
    rows = [
        fact(WEEKS[0], 1, "a", 2),
        fact(WEEKS[1], 1, "a", 4),
        fact(WEEKS[0], 2, "a", 10),
        fact(WEEKS[1], 2, "a", 0),
    ]
    rows += [
        fact(WEEKS[2], store, "a", 13, display=1, tpr_only=1) for store in (1, 1, 2, 3)
    ]
    rows += [
        fact(WEEKS[3], 1, "a", 12, feature=1, display=1),
        fact(WEEKS[4], 1, "a", 99, feature=2),
    ]
    assert_rows(
        promotions.promotion_lift(make_facts_df(spark, rows)),
        ("a", "display", 3, 2, 39, 3 + 3 + 10.0, 39 / 16),
        ("a", "feature_display", 1, 1, 12, 3.0, 4.0),
    )


def test_outliers_strictly_exceed_six_median_absolute_deviations(spark):
    # The median is (10 + 12) / 2 = 11, and the median absolute deviation is (1 + 3) / 2 = 2.
    units = [-1, 8, 8, 10, 10, 10, 12, 12, 12, 14, 24, 24]
    units_by_product = {
        "judged": units,
        "too few": units[1:],
        "no spread": [5] * 11 + [500],
    }
    rows = [
        fact(WEEKS[0], 1, code, count)
        for code, counts in units_by_product.items()
        for count in counts
    ]
    outliers_df = outliers.find_unit_outliers(
        make_facts_df(spark, [*rows, fact(WEEKS[0], 1, "judged", 900, display=1)])
    )
    assert_rows(outliers_df, *[(1, "judged", WEEKS[0], 24, 11.0, 2.0, 6.5)] * 2)


def test_category_rollup_distinguishes_null_category_from_subtotal(spark):
    rows = [
        fact(WEEKS[0], 1, "a", 1),
        fact(WEEKS[0], 65, "b", 2),
        fact(WEEKS[0], 1, None, None),
        fact(WEEKS[1], None, "a", 4),
    ]
    product_rows = [
        product("a"),
        product("a", sub_category=None),
        product("b", sub_category="COLD"),
    ]
    assert_rows(
        totals.category_rollup(
            make_facts_df(spark, rows), make_products_df(spark, product_rows)
        ),
        (3, WEEKS[0], "DRINKS", "HOT", 1, 1, 1, 1, 1, 2),
        (3, WEEKS[0], "DRINKS", "COLD", 1, 1, 1, 2, 1, 4),
        (3, WEEKS[0], None, None, 1, 0, 1, 0, 1, 0),
        (3, WEEKS[1], "DRINKS", "HOT", 1, 1, 0, 4, 1, 8),
        (2, WEEKS[0], "DRINKS", None, 2, 2, 2, 3, 2, 6),
        (2, WEEKS[0], None, None, 1, 0, 1, 0, 1, 0),
        (2, WEEKS[1], "DRINKS", None, 1, 1, 0, 4, 1, 8),
        (1, WEEKS[0], None, None, 3, 2, 2, 3, 3, 6),
        (1, WEEKS[1], None, None, 1, 1, 0, 4, 1, 8),
        (0, None, None, None, 4, 2, 2, 7, 4, 14),
    )


def test_segment_cube_counts_distinct_stores_across_months(spark):
    rows = [
        fact(WEEKS[0], 1, "a", 1),
        fact(WEEKS[4], 1, "a", 2, display=1),
        fact(WEEKS[4], 9, "a", None),
    ]
    schema = "store_id bigint, address_state_prov_code string, seg_value_name string"
    cube_df = totals.segment_cube(
        make_facts_df(spark, rows),
        make_df(spark, [(1, "QA", "VALUE"), (1, "QA", None)], schema),
    )
    expected = [
        (6, None, None, JANUARY, 1, 1, 2, 0),
        (6, None, None, FEBRUARY, 2, 2, 4, 4),
    ]
    for grouping_id, *dimensions in (
        (0, "QA", "VALUE"),
        (2, "QA", None),
        (4, None, "VALUE"),
    ):
        expected += [
            (grouping_id, *dimensions, JANUARY, 1, 1, 2, 0),
            (grouping_id, *dimensions, FEBRUARY, 1, 2, 4, 4),
        ]
        expected += [(grouping_id + 1, *dimensions, None, 1, 3, 6, 4)]
        expected += [
            (grouping_id, None, None, FEBRUARY, 1, 0, 0, 0),
            (grouping_id + 1, None, None, None, 1, 0, 0, 0),
        ]
    assert_rows(cube_df, *expected, (7, None, None, None, 2, 3, 6, 4))


def test_top_products_break_ties_by_code_and_report_previous_rank_outside_top_n(spark):
    rows = [
        fact(WEEKS[0], 1, code, units)
        for code, units in (("b", 5), ("a", 5), ("c", 1), ("unknown", 9))
    ]
    rows += [
        fact(WEEKS[1], 1, "c", 2),
        fact(WEEKS[1], 2, "c", 2),
        fact(WEEKS[1], 1, "d", None),
        fact(WEEKS[3], 1, "c", 1),
    ]
    assert_rows(
        products.top_products(
            make_facts_df(spark, rows),
            make_products_df(spark, map(product, "aabcd")),
            places=2,
        ),
        (WEEKS[0], "DRINKS", 1, "a", 10, 5, None),
        (WEEKS[0], "DRINKS", 2, "b", 10, 5, None),
        (WEEKS[1], "DRINKS", 1, "c", 8, 4, 3),
        (WEEKS[1], "DRINKS", 2, "d", 0, 0, None),
        (WEEKS[3], "DRINKS", 1, "c", 2, 1, None),
    )


def test_manufacturer_distribution_weights_stores_by_category_spend(spark):
    rows = [
        fact(WEEKS[0], 1, "a", 1),
        fact(WEEKS[1], 1, "b", 3),
        fact(WEEKS[0], 2, "b", 6),
    ]
    rows += [fact(WEEKS[0], 2, "a", -4), fact(WEEKS[0], None, "a", 7)]
    product_rows = [
        product("a", manufacturer="ONE"),
        product("a", manufacturer="ZED"),
        product("b", manufacturer="TWO"),
    ]
    assert_rows(
        products.manufacturer_shares(
            make_facts_df(spark, rows), make_products_df(spark, product_rows)
        ),
        (JANUARY, "DRINKS", "ONE", 2, 0.1, 1, 0.4),
        (JANUARY, "DRINKS", "TWO", 18, 0.9, 2, 1.0),
    )


def test_sales_trends_use_calendar_based_windows(spark):
    rows = [
        fact(WEEKS[n], 1, "a", units, "1.00")
        for n, units in ((0, 1), (3, 2), (4, 4), (13, 8), (52, 16), (53, None))
    ]
    assert_rows(
        products.sales_trends(make_facts_df(spark, rows)),
        ("a", WEEKS[0], 1, 1, 1, 1, None),
        ("a", WEEKS[3], 2, 3, 3, 3, None),
        ("a", WEEKS[4], 4, 6, 7, 7, None),
        ("a", WEEKS[13], 8, 8, 14, 15, None),
        ("a", WEEKS[52], 16, 16, 16, 16, 1),
        ("a", WEEKS[53], 0, 16, 16, 16, None),
    )


def test_same_store_growth_excludes_new_and_closed_stores(spark):
    sales = [
        (0, 1, 4),
        (0, 2, 7),
        (52, 1, 6),
        (52, 3, 9),
        (52, None, 5),
        (1, 1, None),
        (53, 1, 2),
        (54, 1, 3),
    ]
    rows = [fact(WEEKS[n], store, "a", units, "1.00") for n, store, units in sales]
    assert_rows(
        stores.same_store_growth(make_facts_df(spark, rows)),
        (WEEKS[52], 1, 6, 4, 1.5, 9, 7),
        (WEEKS[53], 1, 2, 0, None, 0, 0),
    )


def test_store_productivity_computes_median_for_null_segment(spark):
    rows = [
        fact(WEEKS[0], 1, "a", 10),
        fact(WEEKS[0], 1, "b", 10),
        fact(WEEKS[5], 1, "a", 20),
        fact(WEEKS[0], 2, "a", 5),
    ]
    store_rows = [
        (1, None, 10, 8),
        (1, None, 4, None),
        (2, None, 5, 0),
        (3, None, 7, 7),
        (4, "UP", 0, 1),
    ]
    schema = "store_id bigint, seg_value_name string, sales_area_size_num bigint, avg_weekly_baskets int"
    assert_rows(
        stores.store_productivity(
            make_facts_df(spark, rows), make_df(spark, store_rows, schema)
        ),
        (1, None, 2, 80, 4.0, 5.0, 3.0),
        (2, None, 1, 10, 2.0, None, 3.0),
        (3, None, 0, 0, None, None, 3.0),
        (4, "UP", 0, 0, None, None, None),
    )


def test_rolling_cases_fill_date_gaps_and_use_seven_day_window(spark):
    reports = [
        ("1/5/2021 9:00", "A", 99, 99),
        ("1/5/2021 18:00", "A", 10, 4),
        ("3/5/2021 9:00", "A", None, -2),
    ]
    reports += [("8/5/2021 9:00", "A", 30, "many"), ("2/5/2021 9:00", None, 1, 1)]
    assert_rows(
        cases.rolling_cases(make_reports_df(spark, reports)),
        ("A", date(2021, 5, 1), True, 4, 10, 4.0),
        ("A", date(2021, 5, 2), False, None, 10, 4.0),
        ("A", date(2021, 5, 3), True, -2, 10, 1.0),
        *(("A", date(2021, 5, day), False, None, 10, 1.0) for day in (4, 5, 6, 7)),
        ("A", date(2021, 5, 8), True, None, 30, -2.0),
    )


def test_store_price_level_is_proportional_to_prices(spark):
    rows = [
        fact(WEEKS[0], 1, "a", 9, "1.00"),
        fact(WEEKS[0], 1, "b", 3, "5.00"),
        fact(WEEKS[0], 1, "c", -1),
    ]
    rows += [fact(WEEKS[0], 2, "a", 2, "2.00"), fact(WEEKS[0], 2, "b", 1, "10.00")]
    assert_rows(
        store_price_levels(make_facts_df(spark, rows)), (1, 2, 2 / 3), (2, 2, 4 / 3)
    )


@pytest.mark.parametrize("tile_size", [1, 128])
def test_cannibalization_counts_only_weeks_when_both_products_sell(spark, tile_size):
    max_int32 = 2**31 - 1
    rows = [
        fact(WEEKS[n], 1, "a", units)
        for n, units in ((0, max_int32), (0, max_int32), (1, 2), (2, 3), (3, 500))
    ]
    rows += [
        fact(WEEKS[4], 1, "a", 70, feature=1),
        *(fact(WEEKS[n], 1, "b", n + 1, display=int(n == 2)) for n in (0, 1, 2, 4)),
    ]
    rows += [
        fact(WEEKS[0], 2, "b", display=1),
        fact(WEEKS[0], 1, "c", spend=Decimal(0)),
    ]
    assert_rows(
        rivalry.cannibalization(
            make_facts_df(spark, rows),
            make_products_df(spark, map(product, "abc")),
            tile_size,
        ),
        ("a", "b", "HOT", 1, 2, 3.0, max_int32 + 1.0, 3 / (max_int32 + 1)),
        ("b", "a", "HOT", 1, 2, 5.0, 1.5, 5 / 1.5),
    )
