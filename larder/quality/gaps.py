"""Detect gaps and discontinuities in time series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import ceil, col, datediff, lag, when

from larder.operators.joins import join_lookup
from larder.operators.ordering import with_rank
from larder.schemas import WEEK
from larder.sources.reports import get_latest_reports
from larder.storage import checkpoint


def find_missing_store_weeks(facts: DataFrame) -> DataFrame:
    """Find the gaps between the weeks in which each store has fact rows.

    ``loaded_weeks`` counts the weeks in the gap that have any rows in the table. A value of 0 indicates
    a missing load rather than a problem with the store.
    """
    store_weeks = checkpoint(facts.select("store_num", WEEK).distinct())
    ranked_weeks = join_lookup(
        store_weeks.dropna(),
        with_rank(store_weeks.select(WEEK).distinct(), [], [WEEK], "step"),
        WEEK,
    )
    store_window = Window.partitionBy("store_num").orderBy(WEEK)
    intervals = ranked_weeks.select(
        "store_num",
        lag(WEEK).over(store_window).alias("last_seen"),
        col(WEEK).alias("next_seen"),
        (col("step") - lag("step").over(store_window) - 1)
        .cast("int")
        .alias("loaded_weeks"),
    )
    interval_days = datediff("next_seen", "last_seen")
    missing_weeks = (ceil(interval_days / 7) - 1).cast("int").alias("missing_weeks")
    return intervals.filter(interval_days > 7).select(
        "store_num", "last_seen", "next_seen", missing_weeks, "loaded_weeks"
    )


def report_total_breaks(documents: DataFrame) -> DataFrame:
    """Return the latest report revisions whose total differs from the previous day's total plus the new cases."""
    area_window = Window.partitionBy("area").orderBy("update_date")
    is_consecutive_day = (
        datediff("update_date", lag("update_date").over(area_window)) == 1
    )
    discrepancy = (
        col("total_cases").cast("decimal(21,0)")
        - col("previous_total")
        - col("new_cases")
    )
    return (
        get_latest_reports(documents)
        .withColumn(
            "previous_total",
            when(is_consecutive_day, lag("total_cases").over(area_window)),
        )
        .filter(discrepancy != 0)
        .select(
            "area",
            "update_date",
            "previous_total",
            "new_cases",
            "total_cases",
            discrepancy.try_cast("bigint").alias("unexplained"),
        )
    )
