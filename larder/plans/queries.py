"""Sandbox runs of the batch jobs. Each loads a snapshot into a new sandbox warehouse and returns the result."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from larder.plans import facts, history, landing, mart, repairs, reports, weekly
from larder.quality.sizes import SizeCheckFailed
from larder.schemas import MART, PRODUCTS
from larder.sinks.tables import Table
from larder.sources.deliveries import parse_dated_records
from larder.sources.snapshot import Snapshot
from larder.warehouse import Warehouse

log = logging.getLogger(__name__)


def product_dump_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts, updates and deletes between consecutive product dumps."""
    return history.detect_product_changes(Snapshot(spark, data_dir).product_dumps)


def store_dimension_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the store history table from all store dumps and return it."""
    table_name = Warehouse.sandbox(spark).table("store_history")
    return history.rebuild_store_history(
        Snapshot(spark, data_dir).store_dumps, table_name
    ).read()


def load_transaction_week(
    spark: SparkSession, data_dir: str, run_date: date = date(2021, 3, 4)
) -> DataFrame:
    """Run one weekly load and return the fact partition it writes."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = Warehouse.sandbox(spark)
    return facts.load_transaction_week(
        snapshot.deliveries, run_date, warehouse.zones, warehouse.facts
    ).read()


def backfill_transaction_weeks(
    spark: SparkSession,
    data_dir: str,
    first_run: date = date(2021, 2, 11),
    last_run: date = date(2021, 5, 27),
) -> DataFrame:
    """Backfill a range of weeks from the delivered files and return the full fact table."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = Warehouse.sandbox(spark)
    fact_table = facts.restore_facts(snapshot.facts, warehouse.facts)
    facts.backfill_transaction_weeks(
        snapshot.deliveries, first_run, last_run, warehouse.zones, fact_table.name
    )
    return fact_table.read()


def land_delivered_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the delivered records and count values per week and column, including columns the fact load drops."""
    zones = Warehouse.sandbox(spark).zones
    landing.land_records(
        parse_dated_records(Snapshot(spark, data_dir).deliveries), zones
    )
    return landing.count_landed_values(spark, zones)


def upsert_transaction_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all delivered records and return the full fact table."""
    snapshot = Snapshot(spark, data_dir)
    fact_table = facts.restore_facts(snapshot.facts, Warehouse.sandbox(spark).facts)
    return facts.upsert_transaction_corrections(
        snapshot.deliveries, fact_table.name
    ).read()


def deduplicate_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated fact rows with their occurrence counts and a flag for remaining key conflicts."""
    return facts.deduplicate_facts(
        Snapshot(spark, data_dir).facts, Warehouse.sandbox(spark).facts
    )


def repair_fact_product_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair zero-stripped and padded product codes and return all fact rows with their repair outcome."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = Warehouse.sandbox(spark)
    fact_table = facts.restore_facts(snapshot.facts, warehouse.facts)
    return repairs.repair_product_codes(
        fact_table, snapshot.products, warehouse.code_repairs
    )


def join_fact_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mart rows for all weeks without writing them."""
    snapshot = Snapshot(spark, data_dir)
    return mart.product_transactions(snapshot.facts, snapshot.products)


def append_product_transactions(
    spark: SparkSession, data_dir: str, run_date: date = date(2021, 3, 4)
) -> DataFrame:
    """Run one weekly mart load and return the mart."""
    snapshot = Snapshot(spark, data_dir)
    table_name = Warehouse.sandbox(spark).mart
    return mart.append_product_transactions(
        snapshot.facts, snapshot.products, run_date, table_name
    ).read()


def backfill_product_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the mart for all loaded weeks and return it."""
    snapshot = Snapshot(spark, data_dir)
    table_name = Warehouse.sandbox(spark).mart
    return mart.backfill_product_transactions(
        snapshot.facts, snapshot.products, table_name
    ).read()


def ready_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which requested mart runs have their fact partition loaded and can start."""
    snapshot = Snapshot(spark, data_dir)
    return mart.check_mart_readiness(snapshot.requests, snapshot.facts)


def replay_mart_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all requested runs and summarize the mart by week to show what reruns append."""
    snapshot = Snapshot(spark, data_dir)
    table_name = Warehouse.sandbox(spark).mart
    mart_table = mart.replay_mart_requests(
        snapshot.requests, snapshot.facts, snapshot.products, table_name
    )
    return mart.summarize_replay(mart_table.read(), snapshot.requests)


def run_weekly_warehouse(
    spark: SparkSession, data_dir: str, run_date: date = date(2021, 5, 27)
) -> DataFrame:
    """Run the full Thursday pipeline and return the mart, which is empty if the size check fails."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = Warehouse.sandbox(spark)
    try:
        weekly.run_weekly_warehouse(
            snapshot.products, snapshot.deliveries, run_date, warehouse
        )
    except SizeCheckFailed as exc:
        log.error("The weekly run was blocked: %s", exc)
    return Table.ensure(spark, warehouse.mart, MART).read()


def run_gated_weekly_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all requested fact and mart loads and return the outcome of each mart run."""
    snapshot = Snapshot(spark, data_dir)
    return weekly.run_requested_loads(
        snapshot.requests,
        snapshot.deliveries,
        snapshot.products,
        Warehouse.sandbox(spark),
    )


def load_daily_report(
    spark: SparkSession, data_dir: str, run_date: date = date(2021, 5, 4)
) -> DataFrame:
    """Run one daily load and return the case metrics from the report table."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = Warehouse.sandbox(spark)
    report_table = reports.load_daily_report(
        snapshot.documents, run_date, warehouse.zones, warehouse.reports
    )
    return reports.select_report_metrics(report_table.read()).drop("doses")


def backfill_daily_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all days and return the metrics from the report table."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = Warehouse.sandbox(spark)
    report_table = reports.backfill_daily_reports(
        snapshot.documents, warehouse.zones, warehouse.reports
    )
    return reports.select_report_metrics(report_table.read())


def upsert_latest_reports(
    spark: SparkSession, data_dir: str, cutoff_date: date = date(2021, 5, 4)
) -> DataFrame:
    """Upsert the fetches in two batches split at ``cutoff_date`` and return the latest report per area and day."""
    documents = Snapshot(spark, data_dir).documents
    table_name = Warehouse.sandbox(spark).table("latest_reports")
    is_before_cutoff = col("fetched_at") < lit(cutoff_date).cast("timestamp_ntz")
    reports.upsert_latest_reports(documents.filter(is_before_cutoff), table_name)
    latest = reports.upsert_latest_reports(
        documents.filter(~is_before_cutoff), table_name
    ).read()
    return latest.select(
        "area",
        "update_date",
        "updated_at",
        "fetch_id",
        "total_cases",
        "new_cases",
        "in_care",
    )
