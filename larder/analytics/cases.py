"""Daily time series built from case reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    date_sub,
    explode,
    last,
    lead,
    sequence,
    when,
)

from larder.sources.reports import get_latest_reports


def rolling_cases(documents: DataFrame) -> DataFrame:
    """Return a daily series per area with forward-filled totals and a seven-day rolling mean of new cases.

    Each series spans the area's first to last report. Unreported days have null new cases, which the mean ignores.
    """
    report_window = Window.partitionBy("area").orderBy("reported_on")
    valid_until = coalesce(
        date_sub(lead("reported_on").over(report_window), 1), "reported_on"
    )
    reports = (
        get_latest_reports(documents)
        .withColumnRenamed("update_date", "reported_on")
        .withColumns(
            {
                "until": valid_until,
                "total_cases": last("total_cases", ignorenulls=True).over(
                    report_window
                ),
            }
        )
    )
    is_reported = col("update_date") == col("reported_on")
    new_cases = when(is_reported, col("new_cases"))
    rolling_window = (
        Window.partitionBy("area").orderBy("update_date").rowsBetween(-6, 0)
    )
    return reports.withColumn(
        "update_date", explode(sequence("reported_on", "until"))
    ).select(
        "area",
        "update_date",
        is_reported.alias("reported"),
        new_cases.alias("new_cases"),
        "total_cases",
        avg(new_cases).over(rolling_window).alias("mean_new_cases_7d"),
    )
