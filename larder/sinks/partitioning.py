"""Helpers for partitioned writes, shared by date-partitioned folders and tables."""

from __future__ import annotations

from collections.abc import Callable, Collection
from datetime import date, timedelta

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import collect_set, count, unix_date

from larder.functions.dates import is_in_dates

FILE_BYTES = 128 * 1024 * 1024

_EPOCH = date(1970, 1, 1)


def rebalance_partitions(df: DataFrame, *partition_by: str) -> DataFrame:
    """Rebalance by partition columns to avoid small files, while still splitting large partitions across tasks."""
    return df.hint("rebalance", *partition_by)


def find_dates_with_rows(
    df: DataFrame, column: str, dates: Collection[date]
) -> list[date]:
    """Return the subset of ``dates``, such as a table's partition dates, that have rows in ``df``."""
    matched_df = df.select(column).filter(is_in_dates(column, dates)).distinct()
    return sorted(row[0] for row in matched_df.collect()) if dates else []


def write_and_find_missing_dates(
    df: DataFrame,
    column: str,
    expected_dates: Collection[date],
    write_fn: Callable[[DataFrame], None],
) -> list[date]:
    """Call ``write_fn`` on ``df`` and return the expected dates that had no rows.

    A dynamic overwrite leaves those partitions unchanged, so the caller must truncate them. Dates are
    collected by an observation during the write to avoid recomputing the DataFrame.
    """
    if not expected_dates:
        write_fn(df)
        return []
    # Use days since the epoch, because observed dates are returned through a Java type with a different calendar.
    observation = Observation()
    write_fn(df.observe(observation, collect_set(unix_date(column)).alias("days")))
    return sorted(
        set(expected_dates)
        - {_EPOCH + timedelta(days=day) for day in observation.get["days"]}
    )


def write_and_count(df: DataFrame, write_fn: Callable[[DataFrame], None]) -> int:
    """Call ``write_fn`` on ``df`` and return the row count."""
    observation = Observation()
    write_fn(df.observe(observation, count("*").alias("rows")))
    return observation.get["rows"]
