"""Incremental ingestion of product and store dumps."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, max_by, struct
from pyspark.sql.types import LongType, StringType, StructType, TimestampNTZType

from larder.functions.dates import format_folder_timestamp
from larder.operators.columns import cast_to_types
from larder.plans.dimensions import as_product_dimension
from larder.quality.sizes import check_product_sizes
from larder.schemas import PRODUCTS, STORES, TableLayout
from larder.sinks.tables import Table
from larder.sources.dumps import decode_lines, with_litres
from larder.storage import Folder
from larder.streaming.runner import (
    append_to_table,
    for_each_batch,
    read_batch_folders,
    write_batch,
)
from larder.warehouse import Zones

log = logging.getLogger(__name__)

PRODUCT_DUMP_FOLDER = "product_dumps"
STORE_SNAPSHOTS = TableLayout(
    {"line_id": LongType(), "dumped_at": TimestampNTZType(), **STORES.types}
)

_DUMP = "dump"
_NO_DUMP = "none"


def ingest_store_dumps(lines: DataFrame, table: str, progress: str) -> Table:
    """Append every incoming line to the typed snapshot table. No line is rejected; invalid numbers become null."""
    stores_df = cast_to_types(decode_lines(lines, STORES.names), STORES.types)
    return append_to_table(stores_df, table, STORE_SNAPSHOTS, progress)


def ingest_product_dumps(
    lines: DataFrame, zones: Zones, table: str, progress: str
) -> Table:
    """Land all incoming lines, then publish the latest dump that passes the size check as the product dimension.

    A dump may span several micro-batches, each of which records a validation result for its part of the dump.
    The dimension is overwritten only after the last batch, using all landed lines of a dump whose parts all passed.
    A dump is republished only if it has gained lines, so the dimension is untouched if the selected dump is unchanged.
    """
    spark = lines.sparkSession
    landing_path = f"{zones.landing}/{PRODUCT_DUMP_FOLDER}"
    validation_path = f"{progress}/verdicts"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_batch(
            batch_df.withColumn(_DUMP, format_folder_timestamp(col("dumped_at"))),
            landing_path,
            batch_id,
            _DUMP,
        )
        write_batch(
            check_product_sizes(_parse_products(batch_df), by=["dumped_at"]),
            validation_path,
            batch_id,
        )

    for_each_batch(lines, process_batch, progress)
    dimension_table = Table.ensure(spark, table, PRODUCTS)
    marker_folder = Folder(spark, f"{progress}/published")
    latest_dump = (
        _get_latest_valid_dump(spark.read.parquet(validation_path))
        if Folder(spark, validation_path).exists()
        else None
    )
    if latest_dump is None:
        log.error("No product dump has passed the size check")

    # Each publish writes a sequentially numbered marker file named with the dump and its line count.
    published_versions = [
        _NO_DUMP,
        *(marker.name.partition("_")[2] for marker in marker_folder.children()),
    ]
    version = f"{latest_dump.dump}_{latest_dump.lines}" if latest_dump else _NO_DUMP
    if version != published_versions[-1]:
        landed_df = read_batch_folders(
            spark, landing_path, StructType([*lines.schema]).add(_DUMP, StringType())
        )
        # If late lines invalidate the published dump and no other dump passes, the dimension is emptied.
        selected_df = (
            landed_df.filter(col(_DUMP) == latest_dump.dump)
            if latest_dump
            else landed_df.limit(0)
        )
        dimension_table.replace(as_product_dimension(_parse_products(selected_df)))
        marker_folder.set_marker(f"{len(published_versions):09d}_{version}")
    return dimension_table


def _parse_products(lines: DataFrame) -> DataFrame:
    return with_litres(decode_lines(lines, PRODUCTS.names))


def _get_latest_valid_dump(validation_df: DataFrame) -> Row | None:
    results_by_dump = validation_df.groupBy("dumped_at")
    dumps_df = results_by_dump.agg(
        bool_and("success").alias("passes"), F.sum("element_count").alias("lines")
    )
    latest_dump = max_by(
        struct(format_folder_timestamp(col("dumped_at")).alias(_DUMP), "lines"),
        "dumped_at",
    )
    return dumps_df.filter("passes").agg(latest_dump).first()[0]
