"""Sandbox runs of the incremental jobs. Each streams a snapshot into a new sandbox and returns the output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.schemas import WEEK
from larder.sources.snapshot import Snapshot
from larder.streaming import deliveries, dumps, facts, reports
from larder.streaming.runner import BATCH
from larder.warehouse import Warehouse


def stream_product_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all product dumps and return the dimension built from the latest one that passes the size check."""
    source = Snapshot(spark, data_dir, streaming=True)
    warehouse = Warehouse.sandbox(spark)
    table = warehouse.products
    checkpoint_dir = warehouse.progress("product_dumps")
    return dumps.ingest_product_dumps(
        source.product_dumps, warehouse.zones, table, checkpoint_dir
    ).read()


def stream_store_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all store dumps and return the typed snapshots."""
    source = Snapshot(spark, data_dir, streaming=True)
    warehouse = Warehouse.sandbox(spark)
    table = warehouse.table("store_snapshots")
    checkpoint_dir = warehouse.progress("store_dumps")
    return dumps.ingest_store_dumps(source.store_dumps, table, checkpoint_dir).read()


def stream_transaction_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all delivered files and return the loaded records with their week, file ID and line number."""
    source = Snapshot(spark, data_dir, streaming=True)
    warehouse = Warehouse.sandbox(spark)
    table = warehouse.table("streamed_transactions")
    checkpoint_dir = warehouse.progress("transaction_files")
    target_table = deliveries.ingest_transaction_files(
        source.deliveries, warehouse.zones, table, checkpoint_dir
    )
    return target_table.read().drop(BATCH)


def stream_product_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all fact rows and return the resulting mart."""
    source = Snapshot(spark, data_dir, streaming=True)
    warehouse = Warehouse.sandbox(spark)
    products_df = Snapshot(spark, data_dir).products
    checkpoint_dir = warehouse.progress("mart")
    return (
        facts.maintain_mart(source.facts, products_df, warehouse.mart, checkpoint_dir)
        .read()
        .drop(BATCH)
    )


def stream_weekly_price_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all fact rows and return each product's weekly shelf price statistics."""
    source = Snapshot(spark, data_dir, streaming=True)
    warehouse = Warehouse.sandbox(spark)
    table = warehouse.table("weekly_price_ranges")
    checkpoint_dir = warehouse.progress("price_ranges")
    target_table = facts.maintain_price_ranges(source.facts, table, checkpoint_dir)
    return (
        target_table.read()
        .select(WEEK, *target_table.layout.data_types)
        .drop("price_sum", BATCH)
    )


def stream_new_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all fetches and return the published reports, with duplicates from polling removed."""
    source = Snapshot(spark, data_dir, streaming=True)
    warehouse = Warehouse.sandbox(spark)
    table = warehouse.table("published_reports")
    checkpoint_dir = warehouse.progress("new_reports")
    return reports.append_new_reports(source.documents, table, checkpoint_dir).read()


def stream_report_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all fetches and return the counts of unusable and stale fetches per sliding window."""
    source = Snapshot(spark, data_dir, streaming=True)
    warehouse = Warehouse.sandbox(spark)
    table = warehouse.table("feed_health")
    checkpoint_dir = warehouse.progress("feed_health")
    return reports.maintain_feed_health(source.documents, table, checkpoint_dir).read()
