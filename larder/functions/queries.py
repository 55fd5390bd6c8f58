"""Queries that apply the column functions to snapshot tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from larder.functions.dates import run_calendar
from larder.operators.columns import alias_columns
from larder.schemas import PRODUCTS
from larder.sources.dumps import decode_lines, with_litres
from larder.sources.snapshot import Snapshot


def neighbour_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run date, previous day, next day and sales week for each fetch."""
    calendar_cols = run_calendar(col("fetched_at").cast("date"))
    return Snapshot(spark, data_dir).documents.select(
        "fetch_id", *alias_columns(calendar_cols)
    )


def normalize_product_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each size in the product dumps into amount and unit, convert it to litres and flag invalid values."""
    products_df = with_litres(
        decode_lines(Snapshot(spark, data_dir).product_dumps, PRODUCTS.names)
    )
    size_text = col("product_size").alias("size_text")
    return products_df.select(
        "line_id", "upc", size_text, "amount", "unit", "litres", "status"
    )
