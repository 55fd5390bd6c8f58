"""Entry points that run the analytics reports on a snapshot directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.analytics import (
    cases,
    outliers,
    prices,
    products,
    promotions,
    rivalry,
    sketches,
    stores,
    totals,
)
from larder.operators.sampling import sample_per_group
from larder.schemas import WEEK
from larder.sources.snapshot import Snapshot
from larder.warehouse import Warehouse


def product_price_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's price range and median price across all weeks."""
    snapshot = Snapshot(spark, data_dir)
    return prices.price_ranges(snapshot.facts, snapshot.products)


def price_per_litre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's price paid per litre with its sub-category median."""
    snapshot = Snapshot(spark, data_dir)
    return prices.price_per_litre(snapshot.facts, snapshot.products)


def base_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each base price change per store and product."""
    return prices.base_price_changes(Snapshot(spark, data_dir).facts)


def category_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a weekly chained price index for each category."""
    snapshot = Snapshot(spark, data_dir)
    return prices.category_price_index(snapshot.facts, snapshot.products)


def promotion_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unit sales lift per product and promotion type."""
    return promotions.promotion_lift(Snapshot(spark, data_dir).facts)


def promotion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs of consecutive promoted weeks, with sales before, during and after each."""
    return promotions.promotion_episodes(Snapshot(spark, data_dir).facts)


def promotion_cannibalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how a product's sales change while a competing product is promoted."""
    snapshot = Snapshot(spark, data_dir)
    return rivalry.cannibalization(snapshot.facts, snapshot.products)


def unit_sales_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unpromoted fact rows whose unit sales are outliers."""
    return outliers.find_unit_outliers(Snapshot(spark, data_dir).facts)


def category_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales by week, category and sub-category, with subtotals."""
    snapshot = Snapshot(spark, data_dir)
    return totals.category_rollup(snapshot.facts, snapshot.products)


def store_segment_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales for every combination of state, store segment and month."""
    snapshot = Snapshot(spark, data_dir)
    return totals.segment_cube(snapshot.facts, snapshot.stores)


def top_products_per_category_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products per category and week, with their prior-week rank."""
    snapshot = Snapshot(spark, data_dir)
    return products.top_products(snapshot.facts, snapshot.products)


def manufacturer_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each manufacturer's monthly category share and store distribution."""
    snapshot = Snapshot(spark, data_dir)
    return products.manufacturer_shares(snapshot.facts, snapshot.products)


def product_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly spend per product with trailing totals and prior-year spend."""
    return products.sales_trends(Snapshot(spark, data_dir).facts)


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by spend and assign ABC classes."""
    snapshot = Snapshot(spark, data_dir)
    return products.abc_classes(snapshot.facts, snapshot.products)


def same_store_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year growth in weekly spend, excluding stores that opened or closed."""
    return stores.same_store_growth(Snapshot(spark, data_dir).facts)


def store_productivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's sales per unit of floor area and per basket, with a segment benchmark."""
    snapshot = Snapshot(spark, data_dir)
    return stores.store_productivity(snapshot.facts, snapshot.stores)


def report_rolling_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled daily case series for each area."""
    return cases.rolling_cases(Snapshot(spark, data_dir).documents)


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's 5th, 50th and 95th price percentiles."""
    return sketches.price_quantiles(Snapshot(spark, data_dir).facts)


def approx_distinct_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct stores, products and store-product pairs per week, per quarter and overall."""
    table_name = Warehouse.sandbox(spark).table("weekly_reach")
    sketch_table = sketches.write_reach_summaries(
        Snapshot(spark, data_dir).facts, table_name
    )
    return sketches.distinct_reach(sketch_table.read())


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the UPCs that account for about 1% or more of fact rows."""
    return sketches.frequent_products(Snapshot(spark, data_dir).facts)


def sample_facts_per_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 2% sample stratified by week, for spot checks against the source files."""
    return sample_per_group(Snapshot(spark, data_dir).facts, WEEK, one_in=50)
