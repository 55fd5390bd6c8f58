"""CLI jobs, each wired to its inputs and to the standard warehouse tables.

A job's keyword-only parameters become its CLI options, which are required unless they have a default.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from datetime import date
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from larder.plans import dimensions, facts, mart, migration, repairs, reports, weekly
from larder.schemas import FACTS, MART, PRODUCTS, STORES, TableLayout
from larder.sinks import detected
from larder.sinks.compaction import compact
from larder.sinks.partitioning import FILE_BYTES
from larder.sinks.tables import Table
from larder.sources.database import Database
from larder.sources.files import read_documents, stream_dump_files
from larder.sources.lines import read_numbered_lines
from larder.sources.snapshot import Snapshot
from larder.streaming.dumps import ingest_product_dumps, ingest_store_dumps
from larder.streaming.facts import maintain_mart
from larder.streaming.reports import append_new_reports
from larder.warehouse import Warehouse

# Maps each source database table to its snapshot table name and layout.
SOURCE_TABLES = {
    "product": ("source_products", PRODUCTS),
    "store": ("source_stores", STORES),
}


class MissingInput(ValueError):
    """Raised when no source is configured for an input that a job requires."""


def _source_field(description: str) -> Any:
    return field(default=None, metadata={"help": description})


@dataclass(frozen=True)
class Inputs:
    """Job inputs. Each is read from its own source if one is configured, and otherwise from the snapshot."""

    spark: SparkSession
    jdbc: str | None = _source_field(
        "JSON file with the source database's url and connection properties"
    )
    deliveries: str | None = _source_field("folder of delivered CSV files")
    documents: str | None = _source_field(
        "folder of fetched report documents, one per file"
    )
    dumps: str | None = _source_field("folder in which dumps arrive, one new file each")
    snapshot: str | None = _source_field(
        "folder with Parquet copies of the inputs not named otherwise"
    )

    def source_table(self, table: str) -> DataFrame:
        """Read a source database table over parallel JDBC connections.

        The JDBC config may list partition predicates for a table under ``parts``. Otherwise the read is partitioned
        by the table's key, and skewed or null keys are split further by the subsequent columns.
        """
        snapshot_table, layout = SOURCE_TABLES[table]
        if not self.jdbc:
            return self._from_snapshot(snapshot_table)
        database, predicates = self._database()
        if table in predicates:
            return database.read_parts(self.spark, table, predicates[table])
        return database.read(self.spark, table, layout.names)

    def preview(self, table: str, rows: int) -> DataFrame:
        if self.jdbc:
            return self._database()[0].preview(self.spark, table, rows)
        return self._from_snapshot(
            SOURCE_TABLES[table][0] if table in SOURCE_TABLES else table
        ).limit(rows)

    def requests(self) -> DataFrame:
        return self._from_snapshot("run_requests")

    def arriving_facts(self) -> DataFrame:
        return self._from_snapshot("fact_history", streaming=True)

    def delivered_lines(self) -> DataFrame:
        if self.deliveries:
            return read_numbered_lines(self.spark, self.deliveries)
        return self._from_snapshot("transaction_lines")

    def fetches(self, streaming: bool = False) -> DataFrame:
        if self.documents:
            return read_documents(self.spark, self.documents, streaming)
        return self._from_snapshot("report_documents", streaming)

    def arriving_dumps(self, table: str) -> DataFrame:
        return (
            stream_dump_files(self.spark, self.dumps)
            if self.dumps
            else self._from_snapshot(table, streaming=True)
        )

    def _database(self) -> tuple[Database, dict[str, list[str]]]:
        properties = json.loads(Path(self.jdbc).read_text(encoding="utf-8"))
        url = properties.pop("url")
        predicates = properties.pop("parts", {})
        return Database(url, properties), predicates

    def _from_snapshot(self, table: str, streaming: bool = False) -> DataFrame:
        if not self.snapshot:
            raise MissingInput(f"name a source for {table}, or give --snapshot")
        return Snapshot(self.spark, self.snapshot, streaming).table(table)


def preview(inputs: Inputs, *, table: str, rows: int = 10) -> None:
    """Show a few rows of a source table, as a quick check before a load."""
    inputs.preview(table, rows).show(rows)


def refresh_products(inputs: Inputs, warehouse: Warehouse) -> None:
    """Validate product sizes and overwrite the product dimension."""
    dimensions.refresh_product_dimension(
        inputs.source_table("product"), warehouse.zones, warehouse.products
    )


def refresh_stores(inputs: Inputs, warehouse: Warehouse) -> None:
    """Overwrite the store dimension."""
    dimensions.refresh_store_dimension(
        inputs.source_table("store"), warehouse.zones, warehouse.stores
    )


def load_week(inputs: Inputs, warehouse: Warehouse, *, run_date: date) -> None:
    """Overwrite the fact partition for the week that ended the day before the run date."""
    facts.load_transaction_week(
        inputs.delivered_lines(), run_date, warehouse.zones, warehouse.facts
    )


def backfill_weeks(
    inputs: Inputs, warehouse: Warehouse, *, first_run: date, last_run: date
) -> None:
    """Overwrite the weekly fact partitions for all Thursday run dates in a range."""
    facts.backfill_transaction_weeks(
        inputs.delivered_lines(), first_run, last_run, warehouse.zones, warehouse.facts
    )


def merge_corrections(inputs: Inputs, warehouse: Warehouse) -> None:
    """Upsert late-arriving and restated records into the fact table."""
    facts.upsert_transaction_corrections(inputs.delivered_lines(), warehouse.facts)


def repair_codes(inputs: Inputs, warehouse: Warehouse) -> None:
    """Repair product codes in the fact table that have missing leading zeros or extra padding."""
    repairs.repair_product_codes(
        *_load_facts_and_products(inputs.spark, warehouse), warehouse.code_repairs
    )


def append_mart(inputs: Inputs, warehouse: Warehouse, *, run_date: date) -> None:
    """Append the week that ended the day before the run date to the mart; fail if it is not loaded yet."""
    mart.append_loaded_week(
        *_load_facts_and_products(inputs.spark, warehouse), run_date, warehouse.mart
    )


def rebuild_mart(inputs: Inputs, warehouse: Warehouse) -> None:
    """Rebuild the mart for all loaded weeks, including those with empty partitions."""
    fact_table, products_df = _load_facts_and_products(inputs.spark, warehouse)
    mart.rebuild_mart_weeks(
        fact_table.read(), products_df, fact_table.partitions(), warehouse.mart
    )


def compact_mart(
    inputs: Inputs, warehouse: Warehouse, *, file_bytes: int = FILE_BYTES
) -> None:
    """Compact the small files left by appends in the mart's weekly partitions."""
    compact(_require_loaded_table(inputs.spark, warehouse.mart, MART), file_bytes)


def run_week(inputs: Inputs, warehouse: Warehouse, *, run_date: date) -> None:
    """Refresh the product dimension, load the week's facts and populate the mart."""
    weekly.run_weekly_warehouse(
        inputs.source_table("product"), inputs.delivered_lines(), run_date, warehouse
    )


def run_requests(inputs: Inputs, warehouse: Warehouse) -> None:
    """Execute all requested fact loads and mart runs; fail at the end if any run's week is not loaded."""
    products_df = _load_products(inputs.spark, warehouse)
    runs_df = weekly.run_requested_loads(
        inputs.requests(), inputs.delivered_lines(), products_df, warehouse
    )
    if failed := runs_df.filter(col("outcome") == weekly.NOT_LOADED).count():
        raise mart.NotLoaded(
            f"{failed} mart runs have to be requested again once their weeks are loaded"
        )


def load_report(inputs: Inputs, warehouse: Warehouse, *, run_date: date) -> None:
    """Append the reports for the run date to the report table."""
    reports.load_daily_report(
        inputs.fetches(), run_date, warehouse.zones, warehouse.reports
    )


def backfill_reports(inputs: Inputs, warehouse: Warehouse) -> None:
    """Backfill the report table, overwriting every date that has reports."""
    reports.backfill_daily_reports(inputs.fetches(), warehouse.zones, warehouse.reports)


def follow_products(inputs: Inputs, warehouse: Warehouse) -> None:
    """Ingest new product dumps and publish the latest one that passes the size check."""
    lines_df = inputs.arriving_dumps("product_dump_lines")
    ingest_product_dumps(
        lines_df,
        warehouse.zones,
        warehouse.products,
        warehouse.progress("product_dumps"),
    )


def follow_stores(inputs: Inputs, warehouse: Warehouse) -> None:
    """Append new store dumps to the store snapshots table."""
    lines_df = inputs.arriving_dumps("store_dump_lines")
    ingest_store_dumps(
        lines_df, warehouse.table("store_snapshots"), warehouse.progress("store_dumps")
    )


def follow_facts(inputs: Inputs, warehouse: Warehouse) -> None:
    """Join new fact rows to the product dimension and append them to the mart."""
    products_df = _load_products(inputs.spark, warehouse)
    maintain_mart(
        inputs.arriving_facts(), products_df, warehouse.mart, warehouse.progress("mart")
    )


def follow_reports(inputs: Inputs, warehouse: Warehouse) -> None:
    """Deduplicate incoming reports and append the new ones to the published reports table."""
    fetches_df = inputs.fetches(streaming=True)
    append_new_reports(
        fetches_df,
        warehouse.table("published_reports"),
        warehouse.progress("new_reports"),
    )


def append_csv(
    inputs: Inputs,
    warehouse: Warehouse,
    *,
    folder: str,
    table: str,
    single_lines: bool = False,
) -> None:
    """Append a folder of CSV files with headers to a table, inferring the schema."""
    detected.append_csv(
        inputs.spark, folder, warehouse.table(table), line_breaks=not single_lines
    )


def migrate(inputs: Inputs, warehouse: Warehouse, *, source: str, table: str) -> None:
    """Copy a text-format catalog table to a Parquet table in the warehouse."""
    migration.migrate_to_columnar(inputs.spark, source, warehouse.table(table))


JOBS = (
    preview,
    refresh_products,
    refresh_stores,
    load_week,
    backfill_weeks,
    merge_corrections,
    repair_codes,
    append_mart,
    rebuild_mart,
    compact_mart,
    run_week,
    run_requests,
    load_report,
    backfill_reports,
    follow_products,
    follow_stores,
    follow_facts,
    follow_reports,
    append_csv,
    migrate,
)


def _load_facts_and_products(
    spark: SparkSession, warehouse: Warehouse
) -> tuple[Table, DataFrame]:
    return _require_loaded_table(spark, warehouse.facts, FACTS), _load_products(
        spark, warehouse
    )


def _load_products(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Read the product dimension. Raise if it is empty, as no facts would match and a rebuild would empty the mart."""
    products_df = _require_loaded_table(spark, warehouse.products, PRODUCTS).read()
    if products_df.isEmpty():
        raise mart.NotLoaded(f"{warehouse.products} holds no products")
    return products_df


def _require_loaded_table(spark: SparkSession, name: str, layout: TableLayout) -> Table:
    if table := Table.find(spark, name, layout):
        return table
    raise mart.NotLoaded(f"{name} was never loaded")
