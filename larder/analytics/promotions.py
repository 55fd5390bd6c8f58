"""Effects of promotions on the promoted product's own sales."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    lag,
    max_by,
    min_by,
    unix_date,
    when,
)

from larder.functions.sales import (
    PROMOTION_FLAGS,
    has_listing,
    is_promoted,
    safe_divide,
    total,
)
from larder.schemas import STORE_PRODUCT_KEY, WEEK


def weekly_units(facts: DataFrame) -> DataFrame:
    """Sum positive ``units`` per store, product and week, setting ``promoted`` if any were sold on promotion."""
    return (
        facts.filter(has_listing() & (col("units") > 0))
        .groupBy(*STORE_PRODUCT_KEY, WEEK)
        .agg(F.sum("units").alias("units"), bool_or(is_promoted()).alias("promoted"))
    )


def promotion_lift(facts: DataFrame) -> DataFrame:
    """Compute unit lift per product and promotion type against the same stores' unpromoted baseline.

    Stores that never sold the product unpromoted have no baseline and are excluded, as are rows with a flag
    other than 0 or 1.
    """
    feature, display, tpr_only = (col(flag) == 1 for flag in PROMOTION_FLAGS)
    promotion_type = (
        when(feature & display, "feature_display")
        .when(feature, "feature")
        .when(display, "display")
        .when(tpr_only, "tpr_only")
    )
    has_valid_flags = reduce(and_, (col(flag).isin(0, 1) for flag in PROMOTION_FLAGS))
    by_promotion_type = (
        facts.filter(has_listing() & (col("units") > 0) & has_valid_flags)
        .groupBy(*STORE_PRODUCT_KEY, promotion_type.alias("promotion"))
        .agg(count("*").alias("rows"), F.sum("units").alias("units"))
    )
    unpromoted_mean = F.max(
        when(col("promotion").isNull(), safe_divide("units", "rows"))
    )
    return (
        by_promotion_type.withColumn(
            "baseline", unpromoted_mean.over(Window.partitionBy(*STORE_PRODUCT_KEY))
        )
        .dropna(subset=["promotion", "baseline"])
        .groupBy("upc", "promotion")
        .agg(
            F.sum("rows").alias("promoted_rows"),
            count("*").alias("stores"),
            F.sum("units").alias("units"),
            F.sum(col("rows") * col("baseline")).alias("baseline_units"),
        )
        .withColumn("lift", safe_divide("units", "baseline_units"))
    )


def promotion_episodes(facts: DataFrame) -> DataFrame:
    """Return runs of consecutive promoted weeks per store and product, with sales before, during and after each."""
    weekly = (
        facts.filter(has_listing())
        .groupBy(*STORE_PRODUCT_KEY, WEEK)
        .agg(
            bool_or(is_promoted()).alias("promoted"),
            total("units").alias("units"),
            total("spend").alias("spend"),
        )
    )
    window = Window.partitionBy(*STORE_PRODUCT_KEY).orderBy("day")

    def units_at(offset_days: int) -> Column:
        return F.max("units").over(window.rangeBetween(offset_days, offset_days))

    continues_episode = lag("promoted").over(window) & (
        lag("day").over(window) == col("day") - 7
    )
    promoted_weeks = (
        weekly.withColumn("day", unix_date(WEEK))
        .withColumns(
            {
                "continues": continues_episode,
                "units_before": units_at(-7),
                "units_after": units_at(7),
            }
        )
        .filter("promoted")
    )
    episode_start = F.max(when(col("continues"), None).otherwise(col(WEEK))).over(
        window
    )
    return (
        promoted_weeks.withColumn("first_week", episode_start)
        .groupBy(*STORE_PRODUCT_KEY, "first_week")
        .agg(
            F.max(WEEK).alias("last_week"),
            count("*").cast("int").alias("weeks"),
            F.sum("units").alias("units"),
            F.sum("spend").alias("spend"),
            min_by("units_before", WEEK).alias("units_before"),
            max_by("units_after", WEEK).alias("units_after"),
        )
    )
