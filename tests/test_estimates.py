"""Compare approximate aggregates and samples with exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, length, lit, pmod, when, xxhash64

from larder.analytics import queries, sketches
from larder.schemas import AMOUNT, WEEK
from larder.sources.snapshot import Snapshot
from tests.support import count_row_occurrences, fact, make_facts_df, run_duckdb_sql


@pytest.fixture(scope="module")
def varied_dir(spark, tmp_path_factory) -> str:
    """Write a snapshot whose facts have too many distinct values for any sketch to represent exactly."""
    snapshot_dir = tmp_path_factory.mktemp("varied")
    row_id, bucket = col("id"), col("id") % 1000
    upc = (
        when(bucket < 330, -1)
        .when(bucket < 340, -2)
        .when(bucket < 344, -3)
        .otherwise(row_id % 90_000)
    )
    spark.range(200_000, numPartitions=7).select(
        date_add(lit(date(2020, 3, 18)), (row_id % 3 * 7).cast("int")).alias(WEEK),
        (row_id % 9001).alias("store_num"),
        upc.cast("string").alias("upc"),
        (pmod(xxhash64(row_id), lit(10**10)) / 100).cast(AMOUNT).alias("price"),
    ).write.parquet(f"{snapshot_dir}/fact_history.parquet")
    return str(snapshot_dir)


@pytest.fixture(params=["odd_dir", "varied_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def rows(data_dir):
    facts = run_duckdb_sql(
        data_dir, "SELECT execution_date, store_num, upc, price FROM fact_history"
    )
    return [tuple(row.values()) for row in facts.to_pylist()]


def test_price_quantiles_are_observed_values_within_rank_error(spark, data_dir, rows):
    prices = defaultdict(list)
    for _, _, upc, price in rows:
        if upc is not None and price is not None and 0 < price < 10**8:
            prices[upc].append(price)
    estimates = queries.approx_price_quantiles(spark, data_dir).toArrow().to_pylist()
    assert {row["upc"]: row["priced_rows"] for row in estimates} == {
        upc: len(p) for upc, p in prices.items()
    }
    for row in estimates:
        sorted_prices = sorted(prices[row["upc"]])
        assert row["p05"] <= row["p50"] <= row["p95"]
        for name, quantile in sketches.PRICE_QUANTILES.items():
            lower_rank = bisect_left(sorted_prices, row[name])
            upper_rank = bisect_right(sorted_prices, row[name])
            assert lower_rank < upper_rank
            assert lower_rank <= (quantile + 0.01) * len(sorted_prices) + 1
            assert upper_rank >= (quantile - 0.01) * len(sorted_prices) - 1


def test_approx_distinct_reach_is_within_five_percent(spark, data_dir, rows):
    pairs_by_period = defaultdict(list)
    first_week = min(row[0] for row in rows)
    for week, store, upc, _ in rows:
        quarter = date(week.year, (week.month - 1) // 3 * 3 + 1, 1)
        for period in (("week", week), ("quarter", quarter), ("all", first_week)):
            pairs_by_period[period].append((store, upc))

    estimates = queries.approx_distinct_reach(spark, data_dir).collect()
    assert sorted((row.period, row.period_start) for row in estimates) == sorted(
        pairs_by_period
    )
    for row in estimates:
        pairs = pairs_by_period[row.period, row.period_start]
        stores, products = (set(values) - {None} for values in zip(*pairs))
        exact_counts = [
            len(stores),
            len(products),
            len({pair for pair in pairs if None not in pair}),
        ]
        assert row.fact_rows == len(pairs)
        assert [row.stores, row.products, row.listings] == pytest.approx(
            exact_counts, rel=0.05, abs=2
        )


def test_reach_sketches_are_compact_and_support_incremental_writes(
    spark, varied_dir, warehouse
):
    facts_df = Snapshot(spark, varied_dir).facts
    is_early = col(WEEK) < date(2020, 4, 1)
    for week_filter in (is_early, ~is_early, is_early):
        table = sketches.write_reach_summaries(
            facts_df.filter(week_filter), warehouse.table("reach")
        )
    week_count, row_count, max_sketch_bytes = (
        table.read()
        .agg(F.count("*"), F.sum("fact_rows"), F.max(length("listings")))
        .first()
    )
    assert (week_count, row_count) == (3, 200_000)
    assert max_sketch_bytes < 40_000


def test_frequent_products_include_all_heavy_hitters_and_exclude_rare_upcs(
    spark, data_dir, rows
):
    counts = Counter(upc for _, _, upc, _ in rows if upc is not None)
    estimates = queries.approx_frequent_products(spark, data_dir).collect()
    total = counts.total()
    assert {upc for upc, count in counts.items() if count >= 0.01 * total} <= {
        row.upc for row in estimates
    }
    for row in estimates:
        assert row.total_rows == total
        assert counts[row.upc] >= 0.005 * total
        assert abs(row.estimated_rows - counts[row.upc]) <= math.ceil(0.001 * total)


@pytest.mark.parametrize("data_dir", ["odd_dir", "medium_dir"], indirect=True)
def test_weekly_sample_has_exact_size_and_no_store_or_product_bias(spark, data_dir):
    population = count_row_occurrences(Snapshot(spark, data_dir).facts)
    sample = count_row_occurrences(queries.sample_facts_per_week(spark, data_dir))
    rows_per_week = Counter(row[-1] for row in population.elements())
    sample_sizes = {week: math.ceil(size / 50) for week, size in rows_per_week.items()}
    assert sample <= population
    assert Counter(row[-1] for row in sample.elements()) == sample_sizes
    for column_index in (1, 2):
        expected = Counter()
        for row in population.elements():
            expected[row[column_index]] += (
                sample_sizes[row[-1]] / rows_per_week[row[-1]]
            )
        observed = Counter(row[column_index] for row in sample.elements())
        assert all(
            abs(observed[key] - mean) <= 6 * math.sqrt(mean) + 6
            for key, mean in expected.items()
        )


def test_frequent_products_is_empty_when_all_upcs_are_null(spark):
    assert (
        sketches.frequent_products(
            make_facts_df(spark, [fact(date(2021, 3, 3), 1, None)])
        ).collect()
        == []
    )
