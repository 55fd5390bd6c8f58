"""Incremental ingestion of delivered sales files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, when
from pyspark.sql.types import LongType

from larder.operators.columns import cast_to_types
from larder.schemas import FACTS, WEEK, TableLayout
from larder.sinks.partitioning import rebalance_partitions
from larder.sinks.tables import Table
from larder.sources.deliveries import parse_file_headers, parse_records, with_week
from larder.storage import ScratchSpace
from larder.streaming.runner import (
    append_batch,
    batch_folder,
    for_each_batch,
    read_batch_folders,
    write_batch,
)
from larder.warehouse import Zones

REJECTED_FOLDER = "transaction_records"

STREAMED_FACTS = TableLayout(
    {"file_id": LongType(), "line_no": LongType(), **FACTS.types}, FACTS.partition_by
)


def ingest_transaction_files(
    lines: DataFrame, zones: Zones, table: str, progress: str
) -> Table:
    """Append records from incoming files to their week partitions, regardless of how late they arrive.

    A new table also stores each record's file ID and line number; the batch jobs' fact table keeps its schema.

    Records from invalid files and records without a valid week are quarantined. A file's lines may span
    micro-batches in any order: headers are persisted, and records that arrive before their header are
    buffered in ``<progress>/waiting`` until it arrives.
    """
    headers_path = f"{progress}/headers"
    pending_path = f"{progress}/waiting"
    quarantine_path = f"{zones.quarantine}/{REJECTED_FOLDER}"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        headers_df = parse_file_headers(batch_df)
        write_batch(headers_df, headers_path, batch_id)
        if batch_id > 0:
            batch_df = batch_df.union(
                spark.read.schema(batch_df.schema).parquet(
                    batch_folder(pending_path, batch_id - 1)
                )
            )
        records_df = with_week(
            parse_records(
                batch_df,
                read_batch_folders(spark, headers_path, headers_df.schema),
                keep_skipped=True,
            )
        )
        typed_df = cast_to_types(records_df.drop("other_cells"), FACTS.data_types)

        with ScratchSpace(spark) as scratch:
            parsed_df = scratch.keep(
                typed_df.withColumn("line", when(isnull(WEEK), col("line")))
            )
            reason = (
                when(col("accepted"), "bad_week")
                .otherwise("bad_header")
                .alias("reason")
            )
            rejected_df = parsed_df.filter(col("has_header") & isnull(WEEK)).select(
                *batch_df.columns, reason
            )
            write_batch(rebalance_partitions(rejected_df), quarantine_path, batch_id)
            write_batch(
                rebalance_partitions(
                    parsed_df.filter(~col("has_header")).select(*batch_df.columns)
                ),
                pending_path,
                batch_id,
            )
            append_batch(
                parsed_df.dropna(subset=[WEEK]), batch_id, target_table, progress
            )

    target_table = Table.ensure(lines.sparkSession, table, STREAMED_FACTS)
    for_each_batch(lines, process_batch, progress)
    return target_table
