"""Test the ML models on held-out accuracy and recovery of known patterns in synthetic data."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from larder.models import queries
from larder.models.categories import classify_products
from larder.models.clusters import cluster_stores
from larder.models.demand import DemandModel, backtest
from larder.schemas import WEEK
from larder.sources.snapshot import Snapshot
from tests.support import (
    assert_same_rows,
    count_row_occurrences,
    fact,
    make_facts_df,
    product,
    make_products_df,
    run_duckdb_sql,
)

START_DATE = date(2020, 1, 1)
FIRST_FORECAST_DATE = date(2021, 1, 6)

NAIVE_FORECAST_SQL = """
SELECT store_num, upc, execution_date, units, naive_units
FROM fact_history
JOIN (
    SELECT store_num, upc, avg(units) AS naive_units
    FROM fact_history
    WHERE units > 0 AND execution_date < DATE '2021-01-06'
    GROUP BY ALL
) USING (store_num, upc)
WHERE units > 0 AND execution_date >= DATE '2021-01-06'
"""

CATEGORY_SPEND_SQL = """
SELECT store_num, category, sum(spend) AS spend
FROM fact_history JOIN (SELECT upc, min(category) AS category FROM source_products GROUP BY upc) USING (upc)
WHERE store_num IS NOT NULL AND category IS NOT NULL AND spend > 0
GROUP BY ALL
"""


def test_forecast_beats_naive_baseline_on_held_out_weeks(spark, medium_dir):
    forecast = queries.forecast_weekly_units(spark, medium_dir).toArrow()
    assert_same_rows(
        forecast.drop_columns("predicted_units"),
        run_duckdb_sql(medium_dir, NAIVE_FORECAST_SQL),
    )
    actual, naive, predicted = (
        np.array(forecast[name]) for name in ("units", "naive_units", "predicted_units")
    )
    assert abs(predicted - actual).sum() <= 0.7 * abs(naive - actual).sum()


def test_forecast_is_finite_on_edge_cases_and_has_no_target_leakage(
    spread_spark, odd_dir
):
    facts_df = Snapshot(spread_spark, odd_dir).facts
    forecast = backtest(facts_df, FIRST_FORECAST_DATE).toArrow()
    assert_same_rows(
        forecast.drop_columns("predicted_units"),
        run_duckdb_sql(odd_dir, NAIVE_FORECAST_SQL),
    )
    assert all(
        0 <= value < math.inf for value in forecast["predicted_units"].to_pylist()
    )

    is_held_out = (col(WEEK) >= FIRST_FORECAST_DATE) & (col("units") > 0)
    masked_cols = {
        name: when(is_held_out, 77).otherwise(col(name))
        for name in ("units", "visits", "hhs", "spend")
    }
    masked_forecast_df = backtest(
        facts_df.withColumns(masked_cols), FIRST_FORECAST_DATE
    )
    assert_same_rows(
        masked_forecast_df.drop("units").toArrow(), forecast.drop_columns("units")
    )


def test_demand_model_recovers_known_effects(spark):
    rows = [
        fact(
            START_DATE + timedelta(weeks=week),
            store,
            "a",
            1000 * store * 3 ** (week % 2),
            feature=week % 2,
        )
        for store in (1, 5)
        for week in range(store, 20)
    ]
    effects = DemandModel.fit(make_facts_df(spark, rows)).effects
    assert effects == pytest.approx(
        {**dict.fromkeys(effects, 0), "is_feature": math.log(3)}, abs=1e-3
    )


def test_forecast_without_history_is_empty(spark):
    assert backtest(
        make_facts_df(spark, [fact(FIRST_FORECAST_DATE, 1, "a")]), FIRST_FORECAST_DATE
    ).isEmpty()


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_stores_are_assigned_to_nearest_centroid(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    spend = defaultdict(dict)
    for row in run_duckdb_sql(data_dir, CATEGORY_SPEND_SQL).to_pylist():
        spend[row["store_num"]][row["category"]] = row["spend"]
    categories = sorted(
        {category for by_category in spend.values() for category in by_category}
    )
    profiles = {
        store: np.array(
            [
                float(by_category.get(category, 0) / sum(by_category.values()))
                for category in categories
            ]
        )
        for store, by_category in spend.items()
    }

    rows = queries.cluster_stores(spark, data_dir).collect()
    assert {row.store_num: row.spend for row in rows} == {
        s: sum(by_category.values()) for s, by_category in spend.items()
    }
    assert {row.cluster for row in rows} == {0, 1, 2, 3}
    centroids = [
        np.mean([profiles[row.store_num] for row in rows if row.cluster == n], axis=0)
        for n in range(4)
    ]
    for row in rows:
        distances = [
            np.linalg.norm(profiles[row.store_num] - centroid) for centroid in centroids
        ]
        assert row.distance == pytest.approx(distances[row.cluster]) == min(distances)


def test_clusters_do_not_depend_on_order_or_partitioning(
    spark, spread_spark, medium_dir
):
    snapshot = Snapshot(spread_spark, medium_dir)
    clusters_df = cluster_stores(
        snapshot.facts.repartition(3, "visits"),
        snapshot.products.orderBy("description"),
    )
    assert count_row_occurrences(
        clusters_df, "store_num", "cluster"
    ) == count_row_occurrences(
        queries.cluster_stores(spark, medium_dir), "store_num", "cluster"
    )


@pytest.mark.parametrize("profiles", [0, 1, 4])
def test_equal_profiles_share_a_cluster(spark, profiles):
    products_df = make_products_df(
        spark, [product("a", category="A"), product("b", category="B")]
    )
    rows = [
        fact(START_DATE, 10 * profile + scale, upc, units * scale, "0.10")
        for profile in range(profiles)
        for scale in (1, 3, 7)
        for upc, units in (("a", 1), ("b", 1000**profile // 1000 + 1))
    ]
    stores = cluster_stores(make_facts_df(spark, rows), products_df).collect()
    assert len({(row.store_num // 10, row.cluster) for row in stores}) == profiles
    assert {row.cluster for row in stores} == set(range(profiles))
    assert all(row.distance < 1e-12 for row in stores)


def test_clustering_handles_high_cardinality_categories(spark):
    products_df = make_products_df(
        spark, [product(str(n), category=f"C{n}") for n in range(20_002)]
    )
    rows = [fact(START_DATE, 1, str(n)) for n in range(10_001)] + [
        fact(START_DATE, 2, "0"),
        fact(START_DATE, 3, "0"),
    ]
    clusters_df = cluster_stores(
        make_facts_df(spark, [*rows, fact(START_DATE, 3, "1", price="0.50")]),
        products_df,
        clusters=2,
    )
    dense_store, *sparse_stores = clusters_df.orderBy("store_num").collect()
    assert dense_store.distance == 0 and {row.cluster for row in sparse_stores} == {
        1 - dense_store.cluster
    }
    assert [row.distance for row in sparse_stores] == pytest.approx([0.02**0.5] * 2)


@pytest.mark.parametrize(("scale", "accuracy"), [("sf0.01", 0.7), ("sf0.1", 0.85)])
def test_classifier_accuracy_on_held_out_products(spark, data_root, scale, accuracy):
    rows = queries.classify_product_category(spark, str(data_root / scale)).collect()
    is_correct = [
        row.predicted_category == row.category for row in rows if row.split == "test"
    ]
    assert sum(is_correct) / len(is_correct) >= accuracy
    assert {row.predicted_category for row in rows} <= {
        row.category for row in rows if row.split == "train"
    }


def test_categories_are_learned_from_training_products_only(spread_spark):
    rows = [
        product("1", "GREEN TEA", category="TEA"),
        product("2", "BLACK TEA", category="TEA"),
        product("3", "HAND SOAP", category="SOAP"),
        product("3", "HAND SOAP", category="WASH"),
        product("10", "rose soap", category="SECRET"),
        product("", None, None, manufacturer=None, category=None),
        product(None, "SOAP", category="NO CODE"),
    ]
    assert count_row_occurrences(
        classify_products(make_products_df(spread_spark, rows))
    ) == Counter(
        [
            ("1", "train", "TEA", "TEA"),
            ("2", "train", "TEA", "TEA"),
            ("3", "train", "SOAP", "SOAP"),
            ("10", "test", "SECRET", "SOAP"),
            ("", "unlabelled", None, "TEA"),
        ]
    )
    assert count_row_occurrences(
        classify_products(make_products_df(spread_spark, rows[4:])),
        "predicted_category",
    ) == {None: 2}
