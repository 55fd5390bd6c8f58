"""Readers for text dumps, CSV and JSON on any file system accessible to Spark."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, lit, xxhash64
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import DateType, StructType

from larder.formats import (
    CORRUPT_RECORD_OPTIONS,
    CSV_DIALECT,
    DAY,
    JSON_DIALECT,
    date_partition_path,
)
from larder.schemas import text_schema
from larder.sources.dumps import decode_lines

BATCH_LIMIT_SETTING = "spark.larder.batchLimitBytes"
DEFAULT_BATCH_LIMIT = 64 * 1024**3

# Spark reads both unquoted empty cells and cells equal to ``nullValue`` as null. A sentinel that never
# occurs in the data preserves quoted empty cells as empty strings.
_CSV_READ_OPTIONS = {
    **CSV_DIALECT,
    **CORRUPT_RECORD_OPTIONS,
    "multiLine": "true",
    "nullValue": uuid.uuid4().hex,
}
_MAX_EXTRA_COLUMNS = 20_480


def file_stream(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader with a micro-batch size limit, so an interruption loses at most one batch of work."""
    return spark.readStream.option(
        "maxBytesPerTrigger",
        spark.conf.get(BATCH_LIMIT_SETTING, str(DEFAULT_BATCH_LIMIT)),
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files at ``path`` into a ``line`` column, one row per line."""
    return spark.read.text(path).toDF("line")


def read_dump(spark: SparkSession, path: str, names: Sequence[str]) -> DataFrame:
    """Read a headerless tab-separated dump into string columns by position."""
    return decode_lines(read_lines(spark, path), names).select(*names)


def read_csv(
    spark: SparkSession, path: str, names: Sequence[str], header: bool = False
) -> DataFrame:
    """Read CSV in the storage zones' dialect into string columns by position, skipping the ``header`` line if set."""
    return _csv_reader(spark, names).csv(path, text_schema(names), header=header)


def read_dated_csv(
    spark: SparkSession,
    base_path: str,
    days: Iterable[date],
    names: Sequence[str],
    header: bool = False,
) -> DataFrame:
    """Read the date partitions for ``days`` like ``read_csv``, adding the partition date as ``day``."""
    partition_paths = [date_partition_path(base_path, day) for day in days]
    schema = text_schema(names).add(DAY, DateType())
    return (
        _csv_reader(spark, names)
        .option("basePath", base_path)
        .csv(partition_paths, schema, header=header)
    )


def read_csv_with_header(
    spark: SparkSession, path: str, multiline: bool = True
) -> DataFrame:
    """Read CSV files with a common header into string columns named after that header.

    With ``multiline``, cells may contain line breaks and each file is read by a single task. For very large files
    or files with different headers, use ``larder.sources.lines.read_csv_records``.
    """
    options_without_line_sep = {
        key: value for key, value in _CSV_READ_OPTIONS.items() if key != "lineSep"
    }
    return spark.read.options(**options_without_line_sep).csv(
        path, header=True, enforceSchema=False, multiLine=multiline
    )


def read_json(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read JSON Lines files, failing on any line that does not match the schema."""
    return spark.read.options(**JSON_DIALECT).json(path, schema, mode="FAILFAST")


def read_documents(
    spark: SparkSession, path: str, streaming: bool = False
) -> DataFrame:
    """Read saved report service responses, one per file, as ``fetch_id``, ``fetched_at`` and ``body``.

    Bodies are left unparsed so that malformed responses can be reported downstream.
    """
    files_df = (file_stream(spark) if streaming else spark.read).text(
        path, wholetext=True
    )
    return files_df.select(file_id(), file_modification_time(), "value").toDF(
        "fetch_id", "fetched_at", "body"
    )


def stream_dump_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the lines of new dump files, one file per dump, with the file modification time as ``dumped_at``.

    Lines cannot be numbered in a stream, so ``line_id`` is null.
    """
    lines_df = file_stream(spark).text(folder)
    return lines_df.select(
        lit(None).cast("bigint"), file_modification_time(), "value"
    ).toDF("line_id", "dumped_at", "line")


def file_id() -> Column:
    """Return a numeric ID for each row's source file by hashing its path."""
    return xxhash64("_metadata.file_path")


def file_modification_time() -> Column:
    """Return the modification time of each row's source file in the session time zone."""
    return col("_metadata.file_modification_time").cast("timestamp_ntz")


def _csv_reader(spark: SparkSession, names: Sequence[str]) -> DataFrameReader:
    # Spark's CSV parser preallocates a fixed number of columns, so the limit must scale with the table width.
    return spark.read.options(
        **_CSV_READ_OPTIONS, maxColumns=len(names) + _MAX_EXTRA_COLUMNS
    )
