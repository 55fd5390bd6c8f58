"""Audits of the delivered sales files."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    greatest,
    length,
    lit,
    size,
    when,
    xxhash64,
)
from pyspark.sql.types import LongType, NumericType, StringType

from larder.functions.casts import lenient_cast
from larder.functions.csv_text import split_record
from larder.functions.sales import total
from larder.operators.columns import with_pushdown_barrier
from larder.operators.groups import with_group_aggregate
from larder.schemas import FACTS, WEEK, TableLayout
from larder.sinks.partitioning import rebalance_partitions
from larder.sinks.tables import Table
from larder.sources.deliveries import (
    REQUIRED_HEADERS,
    parse_dated_records,
    parse_file_headers,
    is_header,
    is_record,
    missing_headers,
    parse_records,
    with_week,
)
from larder.storage import checkpoint

QUARANTINE = TableLayout(
    {
        "file_id": LongType(),
        "line_no": LongType(),
        "reason": StringType(),
        "line": StringType(),
    }
)


def audit_files(lines: DataFrame) -> DataFrame:
    """Count each file's records and those whose field count differs from the header, and list missing columns.

    ``copy_of`` is the first file with the same records, in any order. Files are fingerprinted by record count
    and two sums of independent 64-bit line hashes, which allows partial aggregation within each task.
    """
    hash_sums = [
        F.sum(
            when(is_record(), xxhash64(lit(seed), "line").cast("decimal(20,0)"))
        ).alias(name)
        for seed, name in enumerate(["first_hash", "second_hash"])
    ]
    stats_by_field_count = lines.groupBy(
        "file_id", size(split_record(col("line")))
    ).agg(
        count_if(is_record()).alias("records"),
        bool_or(is_header()).alias("fits_header"),
        *hash_sums,
    )
    file_stats = stats_by_field_count.groupBy("file_id").agg(
        F.sum("records").alias("records"),
        total(when(~col("fits_header"), col("records"))).alias("ragged_records"),
        total("first_hash").alias("first_hash"),
        total("second_hash").alias("second_hash"),
    )
    fingerprint_columns = ["records", "first_hash", "second_hash"]
    files = with_group_aggregate(
        checkpoint(file_stats), fingerprint_columns, F.min, "file_id", "original"
    )

    headers = lines.filter(is_header()).select(
        "file_id", missing_headers(split_record(col("line"))).alias("missing_columns")
    )
    missing_columns = coalesce("missing_columns", lit(",".join(REQUIRED_HEADERS)))
    is_duplicate = (col("records") > 0) & (col("original") < col("file_id"))
    return files.join(headers, "file_id", "left").select(
        "file_id",
        "records",
        "ragged_records",
        missing_columns.alias("missing_columns"),
        (missing_columns == "").alias("accepted"),
        when(is_duplicate, col("original")).alias("copy_of"),
    )


def find_invalid_records(lines: DataFrame) -> DataFrame:
    """Return the records a weekly load would silently drop or corrupt, each with its first failed check."""
    cast_failures = [
        col(name).isNotNull() & lenient_cast(col(name), data_type).isNull()
        for name, data_type in FACTS.types.items()
        if isinstance(data_type, NumericType)
    ]
    reason = (
        when(~col("accepted"), "bad_header")
        .when(col(WEEK).isNull(), "bad_week")
        .when(col("store_num").isNull() | col("upc").isNull(), "missing_key")
        .when(reduce(or_, cast_failures), "bad_number")
        .when(length("upc") > FACTS.types["upc"].length, "long_upc")
    )
    records = with_week(
        parse_records(lines, parse_file_headers(lines), keep_skipped=True)
    )
    return (
        with_pushdown_barrier(records, "reason", reason)
        .dropna(subset=["reason"])
        .select(*QUARANTINE.names)
    )


def quarantine_records(lines: DataFrame, table_name: str) -> Table:
    """Append invalid records to the quarantine table, skipping those already quarantined."""
    quarantine_table = Table.ensure(lines.sparkSession, table_name, QUARANTINE)
    new_records = find_invalid_records(lines).join(
        quarantine_table.read(), ["file_id", "line_no"], "left_anti"
    )
    quarantine_table.append(rebalance_partitions(new_records))
    return quarantine_table


def measure_arrival_lateness(lines: DataFrame) -> DataFrame:
    """Count each week's records by how many weeks after its Thursday load they arrived, with a cumulative share."""
    days_after_week = datediff(col("arrived_at").cast("date"), WEEK)
    weeks_late = greatest(ceil(days_after_week / 7), lit(0)).cast("int")
    week_window = Window.partitionBy(WEEK)
    cumulative_share = F.sum("records").over(week_window.orderBy("weeks_late")) / F.sum(
        "records"
    ).over(week_window)
    return (
        parse_dated_records(lines)
        .groupBy(WEEK, weeks_late.alias("weeks_late"))
        .agg(count("*").alias("records"), count_distinct("file_id").alias("files"))
        .withColumn("cumulative_share", cumulative_share)
    )
