"""Zone file writers. Reruns overwrite the previous landed and cleaned output, and append to the quarantine."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    when,
)

from larder.formats import CSV_DIALECT, DAY, JSON_DIALECT, date_partition_path
from larder.functions.csv_text import needs_quotes
from larder.functions.dump_text import encode_line
from larder.operators.columns import with_pushdown_barrier, quoted
from larder.session import shuffle_partitions
from larder.sinks.partitioning import write_and_count, write_and_find_missing_dates
from larder.storage import Folder

_BYTE_ORDER_MARK = "\ufeff"
_ROWS_PER_TASK = 1 << 33


def write_lines(lines: DataFrame, folder: str) -> None:
    """Write the ``line`` column as text files."""
    _bom_preserving_writer(lines.select("line"), lit(True)).text(folder)


def write_dump(rows: DataFrame, folder: str) -> None:
    """Write all columns as a tab-separated dump that can be read back losslessly."""
    write_lines(
        rows.select(
            encode_line(col(quoted(name)) for name in rows.columns).alias("line")
        ),
        folder,
    )


def write_csv(rows: DataFrame, folder: str, header: bool = False) -> None:
    """Write CSV, preserving whitespace, quotes, line breaks and the distinction between empty strings and nulls."""
    first_column, dtype = rows.dtypes[0]
    if header or dtype != "string":
        writer = rows.write.mode("overwrite")
    else:
        writer = _bom_preserving_writer(rows, ~needs_quotes(col(quoted(first_column))))
    writer.options(**CSV_DIALECT).csv(folder, header=header)


def write_dated_csv(
    rows: DataFrame, root: str, days: Collection[date] = (), header: bool = False
) -> None:
    """Write CSV partitioned by the ``day`` column, leaving other days' partitions unchanged.

    Any date in ``days`` with no rows ends up as an empty folder. Each task writes a file for every day it
    contains, so the input should already be partitioned by day.
    """
    _write_dated(rows, root, days, format="csv", header=header, **CSV_DIALECT)


def write_dated_lines(
    lines: DataFrame, headers: DataFrame, root: str, days: Collection[date] = ()
) -> None:
    """Like ``write_dated_csv``, but for preformatted lines with a separate header for each day.

    ``headers`` contains the header ``line`` and number of ``files`` for each ``day``. ``lines`` contains ``day``,
    ``line`` and a zero-based ``file`` index.
    """
    num_partitions = shuffle_partitions(lines.sparkSession)
    partition_id = (
        pmod(F.hash(DAY).cast("bigint") + col("file"), num_partitions)
        .cast("int")
        .alias("task")
    )
    files_df = headers.withColumn("file", explode(sequence(lit(0), col("files") - 1)))
    file_headers_df = files_df.filter(col("file") < num_partitions).select(
        partition_id, DAY, lit(0).alias("place"), "line"
    )
    partitioned_df = file_headers_df.union(
        lines.select(partition_id, DAY, lit(1), "line")
    ).repartitionById(num_partitions, "task")
    sorted_df = partitioned_df.sortWithinPartitions(DAY, "place").select(DAY, "line")
    _write_dated(sorted_df, root, days, format="text", maxRecordsPerFile=0)


def write_json(rows: DataFrame, folder: str) -> None:
    """Write one JSON object per line, including null fields."""
    rows.write.mode("overwrite").options(**JSON_DIALECT).json(
        folder, ignoreNullFields=False
    )


def quarantine_rows(rows: DataFrame, folder: str, keys: Sequence[str]) -> int:
    """Append rejected rows to a Parquet folder, skipping those whose ``keys`` already exist. Return the count added."""
    spark = rows.sparkSession
    if Folder(spark, folder).exists():
        existing_df = spark.read.schema(rows.schema).parquet(folder)
        rows = rows.join(
            existing_df,
            [rows[name].eqNullSafe(existing_df[name]) for name in keys],
            "left_anti",
        )
    return write_and_count(
        rows, lambda observed_df: observed_df.write.mode("append").parquet(folder)
    )


def dynamic_overwrite_writer(rows: DataFrame, *partition_by: str) -> DataFrameWriter:
    """Return a writer that overwrites only the partitions present in ``rows``."""
    return (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "DYNAMIC")
        .partitionBy(*partition_by)
    )


def _write_dated(
    rows: DataFrame, root: str, days: Collection[date], **options: object
) -> None:
    def write(observed_df: DataFrame) -> None:
        dynamic_overwrite_writer(observed_df, DAY).save(root, **options)

    for day in write_and_find_missing_dates(rows, DAY, days, write):
        folder = Folder(rows.sparkSession, date_partition_path(root, day))
        if folder.children():
            rows.drop(DAY).limit(0).write.save(folder.uri, mode="overwrite", **options)
        folder.create()


def _bom_preserving_writer(rows: DataFrame, starts_line: Column) -> DataFrameWriter:
    """Return a writer that doubles a leading byte order mark (BOM) in a file's first value, as readers strip one."""
    name = rows.columns[0]
    value = col(quoted(rows.columns[0]))
    is_first_row = monotonically_increasing_id() % _ROWS_PER_TASK == 0
    bom = lit(_BYTE_ORDER_MARK)
    escaped = when(
        is_first_row & value.startswith(bom) & starts_line, concat(bom, value)
    )
    # Without the barrier, in-memory rows would be assigned IDs before being distributed across tasks.
    barrier_df = with_pushdown_barrier(rows, name, value)
    return (
        barrier_df.withColumn(name, escaped.otherwise(value))
        .write.mode("overwrite")
        .option("maxRecordsPerFile", 0)
    )
