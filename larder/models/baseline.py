"""Baseline (non-promoted) unit sales per store and product."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    coalesce,
    collect_list,
    concat,
    inline,
    lit,
    sort_array,
    struct,
    try_element_at,
    when,
)

from larder.analytics.promotions import weekly_units
from larder.schemas import STORE_PRODUCT_KEY, WEEK


def smooth_baseline(facts: DataFrame, alpha: float = 0.25) -> DataFrame:
    """Return weekly units per store and product, with a baseline exponentially smoothed over non-promoted weeks.

    The baseline starts at the first non-promoted week, is updated with smoothing factor ``alpha`` in each later
    one, and is carried forward during promotions. Facts are aggregated by week first, so each collected array is
    bounded by the number of weeks.
    """

    def append_baseline(baselines: Column, week: Column) -> Column:
        previous = try_element_at(baselines, lit(-1))
        units = week["units"]
        smoothed = coalesce(alpha * units + (1 - alpha) * previous, units)
        return concat(
            baselines, array(when(week["promoted"], previous).otherwise(smoothed))
        )

    series = (
        weekly_units(facts)
        .groupBy(*STORE_PRODUCT_KEY)
        .agg(sort_array(collect_list(struct(WEEK, "units", "promoted"))).alias("week"))
        .withColumn(
            "baseline",
            aggregate("week", array().cast("array<double>"), append_baseline),
        )
    )
    return series.select(
        *STORE_PRODUCT_KEY, inline(arrays_zip("week", "baseline"))
    ).select(*STORE_PRODUCT_KEY, "week.*", "baseline")
