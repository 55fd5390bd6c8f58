"""Compaction of the small files that repeated appends leave in table partitions."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, desc, regexp_extract

from larder.functions.dates import is_in_dates
from larder.session import clone_session
from larder.sinks.partitioning import FILE_BYTES
from larder.sinks.tables import Table
from larder.storage import Folder

# Each partition is scanned separately, so this limits the query plan size.
_PARTITIONS_PER_WRITE = 128
_SPLITS_PER_FILE = 4

# A copy must be a single write, so it is allowed a larger plan. Tiny partitions are not worth a separate scan.
_SCANS_PER_COPY = 512
_LEAST_SCAN_BYTES = 256 * 1024


def partition_sizes(table: Table) -> DataFrame:
    """Return the data file count (``files``) and size (``bytes``) of each partition with files. No file is opened."""
    files_df = table.spark.read.load(
        table.location, "binaryFile", recursiveFileLookup=True
    )
    day = regexp_extract("path", f"/{table.date_column}=([^/]+)/[^/]+$", 1).try_cast(
        "date"
    )
    by_day = files_df.groupBy(day.alias(table.date_column))
    return by_day.agg(
        count("*").alias("files"), F.sum("length").alias("bytes")
    ).dropna()


def compact(table: Table, file_bytes: int = FILE_BYTES) -> list[date]:
    """Compact partitions that have more files than the target size ``file_bytes`` requires; return their dates.

    Row contents and other partitions are unchanged. The next job to open the table completes an interrupted write.
    There is no shuffle: each output file is written by one task, which reads the small files it replaces.
    """
    if file_bytes < 1:
        raise ValueError(f"A file has at least one byte, not {file_bytes}")
    column = table.date_column
    sizes_df = partition_sizes(table).withColumn(
        "needed", ceil(col("bytes") / file_bytes)
    )
    needs_compaction = (col("files") > col("needed")) & is_in_dates(
        column, table.partitions()
    )
    to_compact = sorted(
        sizes_df.filter(needs_compaction).select(column, "needed").collect()
    )
    source = Table(
        _create_compaction_session(table.spark, file_bytes), table.name, table.layout
    )
    for start in range(0, len(to_compact), _PARTITIONS_PER_WRITE):
        table.rewrite_files(
            _read_coalesced_partitions(
                source, to_compact[start : start + _PARTITIONS_PER_WRITE]
            )
        )
    return [day for day, _ in to_compact]


def copy_compacted(source: Table, target: Table, file_bytes: int = FILE_BYTES) -> None:
    """Overwrite ``target`` with a compacted copy of ``source``. Both are partitioned only by the same date column.

    The largest partitions are not shuffled: each task reads about ``file_bytes`` of input and writes one file.
    All other rows are rebalanced with a shuffle, so the listed sizes only affect how rows are copied, not which.
    """
    column, large_partitions = source.date_column, []
    if Folder(source.spark, source.location).exists():
        sizes_df = (
            partition_sizes(source)
            .filter(col("bytes") >= _LEAST_SCAN_BYTES)
            .orderBy(desc("bytes"))
        )
        large_partitions = sizes_df.select(
            column, ceil(col("bytes") / file_bytes)
        ).take(_SCANS_PER_COPY)
    if not large_partitions:
        target.replace(source.read())
        return
    session = _create_compaction_session(source.spark, file_bytes)
    reader, writer = (
        Table(session, table.name, table.layout) for table in (source, target)
    )
    needs_shuffle = col(column).isNull() | ~is_in_dates(
        column, [day for day, _ in large_partitions]
    )
    writer.replace(
        reader.read().filter(needs_shuffle),
        gathered=_read_coalesced_partitions(reader, large_partitions),
    )
    target.refresh()


def _read_coalesced_partitions(
    table: Table, file_counts: Sequence[tuple[date, int]]
) -> DataFrame:
    """Read the given partitions, coalescing each to its target file count."""
    df, column = table.read(), table.date_column
    return _union(
        [
            df.filter(is_in_dates(column, [day])).coalesce(num_files)
            for day, num_files in file_counts
        ]
    )


def _create_compaction_session(spark: SparkSession, file_bytes: int) -> SparkSession:
    """Create a session that reads several similarly sized input splits per output file, to keep file sizes even."""
    settings = {
        "spark.sql.files.maxPartitionBytes": math.ceil(file_bytes / _SPLITS_PER_FILE),
        "spark.sql.files.openCostInBytes": 1,
        "spark.sql.files.minPartitionNum": 1,
        # Otherwise a union of single-partition DataFrames would run as a single task.
        "spark.sql.unionOutputPartitioning": "false",
    }
    return clone_session(spark, settings)


def _union(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames as a balanced tree to avoid reanalysing a growing plan for each input."""
    mid = len(dfs) // 2
    return _union(dfs[:mid]).union(_union(dfs[mid:])) if mid else dfs[0]
