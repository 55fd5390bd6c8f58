"""Round-trip exports of snapshot tables, showing that each file format is lossless."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.operators.columns import cast_to_types
from larder.sinks import files
from larder.sources.files import read_csv, read_csv_with_header, read_dump, read_json
from larder.sources.snapshot import Snapshot
from larder.storage import scratch_folder


def export_table_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stores table as a tab-separated dump and read it back."""
    stores_df = Snapshot(spark, data_dir).stores
    folder = scratch_folder(spark, "stores")
    files.write_dump(stores_df, folder)
    return _cast_to_original_schema(
        stores_df, read_dump(spark, folder, stores_df.columns)
    )


def write_csv_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stores table as CSV with a header and read it back, matching columns by name."""
    stores_df = Snapshot(spark, data_dir).stores
    folder = scratch_folder(spark, "stores")
    files.write_csv(stores_df, folder, header=True)
    return _cast_to_original_schema(stores_df, read_csv_with_header(spark, folder))


def write_csv_headerless(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the products table as CSV without a header and read it back, matching columns by position."""
    products_df = Snapshot(spark, data_dir).products
    folder = scratch_folder(spark, "products")
    files.write_csv(products_df, folder)
    return read_csv(spark, folder, products_df.columns)


def write_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fetched documents as JSON Lines and read them back."""
    documents_df = Snapshot(spark, data_dir).documents
    folder = scratch_folder(spark, "documents")
    files.write_json(documents_df, folder)
    return read_json(spark, folder, documents_df.schema)


def _cast_to_original_schema(original_df: DataFrame, raw_df: DataFrame) -> DataFrame:
    return cast_to_types(
        raw_df, {field.name: field.dataType for field in original_df.schema}
    )
