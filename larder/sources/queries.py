"""Queries for inspecting the source data in a snapshot folder."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from larder.functions.dates import week_of_run
from larder.sources import deliveries, reports
from larder.sources.snapshot import Snapshot


def preview_source_table(
    spark: SparkSession, data_dir: str, table: str = "source_products"
) -> DataFrame:
    """Return up to ten arbitrary rows of a source table as a quick check before a load."""
    return Snapshot(spark, data_dir).table(table).limit(10)


def filter_week(
    spark: SparkSession, data_dir: str, run_date: date = date(2021, 3, 4)
) -> DataFrame:
    """Return the delivered records that a weekly load would ingest, with their raw cell values."""
    records_df = deliveries.parse_records_for_weeks(
        Snapshot(spark, data_dir).deliveries, [week_of_run(run_date)]
    )
    return records_df.select("file_id", "line_no", *deliveries.CELL_COLUMNS)


def json_to_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per fetch with the standard report fields, a parsed timestamp and a normalised date."""
    return reports.parse_fetches(Snapshot(spark, data_dir).documents)


def flatten_report_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per top-level key of each fetched JSON object."""
    return reports.flatten_documents(Snapshot(spark, data_dir).documents)


def detect_report_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report feed's fields, their inferred types, and when each was first and last seen."""
    return reports.detect_fields(Snapshot(spark, data_dir).documents)
