"""Helpers for running streaming queries with the availableNow trigger and exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType, StructType

from larder.schemas import TableLayout
from larder.sinks.tables import Table
from larder.storage import Folder

BATCH = "batch_id"

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def open_exclusive_table(
    spark: SparkSession, table_name: str, layout: TableLayout, progress_dir: str
) -> Table:
    """Open a table that only this stream writes to.

    A stream identifies its earlier output by batch ID, and IDs restart from 0 with a new ``progress_dir``.
    That could hide or overwrite rows from other writers, so starting a new stream on a non-empty table
    raises ``ValueError``.
    """
    target = Table.ensure(spark, table_name, layout)
    if not Folder(spark, progress_dir).children() and not target.read().isEmpty():
        raise ValueError(
            f"{table_name} has rows that this stream did not write; give it a table of its own"
        )
    return target


def append_to_table(
    stream_df: DataFrame, table_name: str, layout: TableLayout, progress_dir: str
) -> Table:
    """Append to an unpartitioned table using Spark's file sink, whose metadata log excludes failed batches."""
    target = open_exclusive_table(
        stream_df.sparkSession, table_name, layout, progress_dir
    )
    writer = _with_available_now_trigger(
        stream_df.select(*layout.names).writeStream.format("parquet"), progress_dir
    )
    writer.toTable(table_name).awaitTermination()
    return target


def for_each_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    progress_dir: str,
    output_mode: str = "append",
) -> None:
    """Call ``process_batch`` on each micro-batch. It must be idempotent, as a restart can replay the last batch."""
    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    _with_available_now_trigger(writer, progress_dir).start().awaitTermination()


def append_batch(
    batch_df: DataFrame, batch_id: int, table: Table, progress_dir: str
) -> None:
    """Idempotently append a micro-batch to a partitioned table that batch jobs may also write to."""
    commit_dir = Folder(
        batch_df.sparkSession, batch_folder(f"{progress_dir}/appended", batch_id)
    )
    Table(batch_df.sparkSession, table.name, table.layout).append_once(
        batch_df, commit_dir
    )


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root}/{BATCH}={batch_id}"


def write_batch(
    batch_df: DataFrame, root: str, batch_id: int, *partition_by: str
) -> None:
    """Write a micro-batch to its own directory under ``root``, so a retry overwrites the previous attempt."""
    batch_df.write.mode("overwrite").partitionBy(*partition_by).parquet(
        batch_folder(root, batch_id)
    )


def read_batch_folders(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """Read all batches written under ``root``, including the ``batch_id`` partition column."""
    return spark.read.schema(StructType([*schema]).add(BATCH, LongType())).parquet(root)


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB instead of on-heap state for streams started in this context, unless a provider is already set."""
    if spark.conf.get(_STATE_STORE_SETTING, None) is not None:
        yield
        return
    spark.conf.set(_STATE_STORE_SETTING, _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE_SETTING)


def _with_available_now_trigger(
    writer: DataStreamWriter, progress_dir: str
) -> DataStreamWriter:
    return writer.option("checkpointLocation", f"{progress_dir}/checkpoint").trigger(
        availableNow=True
    )
