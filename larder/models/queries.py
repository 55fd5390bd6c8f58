"""Entry points for running the models on a snapshot directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from larder.models import (
    aliases,
    baseline,
    categories,
    clusters,
    demand,
    elasticity,
    price_levels,
)
from larder.sources.snapshot import Snapshot


def link_product_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group UPCs that refer to the same product."""
    return aliases.link_aliases(Snapshot(spark, data_dir).products)


def store_price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's price level relative to the average store."""
    return price_levels.store_price_levels(Snapshot(spark, data_dir).facts)


def smooth_baseline_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly baseline (non-promoted) units per store and product."""
    return baseline.smooth_baseline(Snapshot(spark, data_dir).facts)


def fit_price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of each product with enough history."""
    return elasticity.fit_elasticities(Snapshot(spark, data_dir).facts)


def forecast_weekly_units(
    spark: SparkSession, data_dir: str, first_week: date = date(2021, 1, 6)
) -> DataFrame:
    """Return forecast and actual units from ``first_week`` onwards, using a model trained on earlier weeks."""
    return demand.backtest(Snapshot(spark, data_dir).facts, first_week)


def cluster_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stores into four clusters by their share of spend per category."""
    snapshot = Snapshot(spark, data_dir)
    return clusters.cluster_stores(snapshot.facts, snapshot.products)


def classify_product_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and known category of each product."""
    return categories.classify_products(Snapshot(spark, data_dir).products)
