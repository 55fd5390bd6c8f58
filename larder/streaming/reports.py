"""Incremental ingestion and health monitoring of the report feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, isnull, window
from pyspark.sql.types import LongType, StringType, TimestampNTZType

from larder.schemas import TableLayout
from larder.sinks.tables import Table
from larder.sources.reports import parse_fetches, parse_reports
from larder.streaming.runner import append_to_table, for_each_batch, state_on_disk

PUBLISHED_REPORTS = TableLayout(
    {
        "area": StringType(),
        "updated_at": TimestampNTZType(),
        **dict.fromkeys(["total_cases", "new_cases", "in_care"], LongType()),
    }
)

FEED_HEALTH = TableLayout(
    {
        **dict.fromkeys(["window_start", "window_end"], TimestampNTZType()),
        **dict.fromkeys(["fetches", "unusable", "stale"], LongType()),
    }
)


def append_new_reports(documents: DataFrame, table: str, progress: str) -> Table:
    """Append new reports and drop duplicates caused by polling, regardless of how late they arrive.

    A revision with a different timestamp or count is treated as a new report.
    """
    deduplicated_df = (
        parse_reports(documents).select(*PUBLISHED_REPORTS.names).dropDuplicates()
    )
    with state_on_disk(documents.sparkSession):
        return append_to_table(deduplicated_df, table, PUBLISHED_REPORTS, progress)


def maintain_feed_health(documents: DataFrame, table: str, progress: str) -> Table:
    """Count fetches with no valid report or a report from an earlier day, in 24-hour windows sliding every 6 hours.

    There are only four windows per day regardless of volume, so the table is overwritten after each micro-batch.
    """
    counts_df = (
        parse_fetches(documents)
        .groupBy(window("fetched_at", "24 hours", "6 hours"))
        .agg(
            count("*").alias("fetches"),
            count_if(isnull("updated_at")).alias("unusable"),
            count_if(col("update_date") < col("fetched_at").cast("date")).alias(
                "stale"
            ),
        )
        .withColumns(
            {"window_start": col("window.start"), "window_end": col("window.end")}
        )
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        Table(batch_df.sparkSession, table, FEED_HEALTH).replace(batch_df)

    target_table = Table.ensure(documents.sparkSession, table, FEED_HEALTH)
    for_each_batch(counts_df, process_batch, progress, "complete")
    return target_table
