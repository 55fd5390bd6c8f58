"""Data quality queries that run against a snapshot directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.quality import deliveries, facts, gaps, keys, reconciliation, sizes
from larder.schemas import PRODUCTS
from larder.sources.dumps import decode_lines, with_litres
from larder.sources.snapshot import Snapshot
from larder.warehouse import Warehouse


def validate_product_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size check result for each product dump."""
    products = decode_lines(Snapshot(spark, data_dir).product_dumps, PRODUCTS.names)
    return sizes.check_product_sizes(with_litres(products), by=["dumped_at"])


def audit_transaction_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the header and record structure of each delivered file and flag duplicate deliveries."""
    return deliveries.audit_files(Snapshot(spark, data_dir).deliveries)


def quarantine_transaction_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine all invalid delivered records and return the quarantine table."""
    table_name = Warehouse.sandbox(spark).table("quarantined_transactions")
    return deliveries.quarantine_records(
        Snapshot(spark, data_dir).deliveries, table_name
    ).read()


def late_transaction_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many weeks after the scheduled load each week's records arrive."""
    return deliveries.measure_arrival_lateness(Snapshot(spark, data_dir).deliveries)


def check_fact_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the range check result for each week and measure of the fact table."""
    return facts.check_ranges(Snapshot(spark, data_dir).facts)


def profile_fact_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count, distinct count, min, max and mode of each fact column."""
    return facts.profile_columns(Snapshot(spark, data_dir).facts)


def orphan_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fact keys with no matching dimension row."""
    snapshot = Snapshot(spark, data_dir)
    return keys.find_orphan_keys(snapshot.facts, snapshot.products, snapshot.stores)


def duplicate_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the dimensions."""
    snapshot = Snapshot(spark, data_dir)
    return keys.find_duplicate_keys(snapshot.facts, snapshot.products, snapshot.stores)


def reconcile_fact_to_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each week's row count difference between the fact table and the mart."""
    snapshot = Snapshot(spark, data_dir)
    return reconciliation.reconcile_facts_to_mart(snapshot.facts, snapshot.products)


def reconcile_files_to_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each delivered week with the fact table to find the weeks that need reloading."""
    snapshot = Snapshot(spark, data_dir)
    return reconciliation.reconcile_files_to_facts(snapshot.deliveries, snapshot.facts)


def missing_store_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each store's weekly sales."""
    return gaps.find_missing_store_weeks(Snapshot(spark, data_dir).facts)


def report_total_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find daily reports with an inconsistent cumulative total."""
    return gaps.report_total_breaks(Snapshot(spark, data_dir).documents)
