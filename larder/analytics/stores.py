"""Store growth and productivity metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    explode,
    lit,
    when,
)

from larder.functions.dates import DAYS_IN_SALES_YEAR
from larder.functions.sales import safe_divide, total
from larder.operators.ordering import with_group_median
from larder.schemas import WEEK


def same_store_growth(facts: DataFrame) -> DataFrame:
    """Compute year-over-year growth in weekly spend for stores active in both weeks.

    Spend from stores active in only one of the two weeks is reported as ``gained_spend`` or ``lost_spend``.
    """
    # Emit each store-week twice: once for its own week and once as the baseline for the same week a year later.
    shifted = _weekly_store_spend(facts).withColumn(
        "shift", explode(lit([0, DAYS_IN_SALES_YEAR]))
    )
    is_current = col("shift") == 0
    paired = shifted.groupBy(date_add(WEEK, "shift").alias(WEEK), "store_num").agg(
        F.max(when(is_current, col("spend"))).alias("now"),
        F.max(when(~is_current, col("spend"))).alias("before"),
    )
    current, prior = col("now"), col("before")
    in_both_years = current.isNotNull() & prior.isNotNull()
    spend = total(when(in_both_years, current))
    prior_spend = total(when(in_both_years, prior))
    return (
        paired.groupBy(WEEK)
        .agg(
            count_if(in_both_years).alias("same_stores"),
            spend.alias("spend"),
            prior_spend.alias("spend_year_ago"),
            when(prior_spend > 0, safe_divide(spend, prior_spend)).alias(
                "growth_ratio"
            ),
            total(when(~in_both_years, current)).alias("gained_spend"),
            total(when(~in_both_years, prior)).alias("lost_spend"),
            ((count(current) > 0) & (count(prior) > 0)).alias("comparable"),
        )
        .filter("comparable")
        .drop("comparable")
    )


def store_productivity(facts: DataFrame, stores: DataFrame) -> DataFrame:
    """Return each store's weekly spend per unit of floor area, its segment's median, and its spend per basket."""

    def max_positive(col_name: str) -> Column:
        return F.max(when(col(col_name) > 0, col(col_name)))

    store_dim = (
        stores.dropna(subset=["store_id"])
        .groupBy("store_id")
        .agg(
            F.min("seg_value_name").alias("segment"),
            max_positive("sales_area_size_num").alias("area"),
            max_positive("avg_weekly_baskets").alias("baskets"),
        )
    )
    store_sales = (
        _weekly_store_spend(facts)
        .groupBy(col("store_num").alias("store_id"))
        .agg(count("*").alias("weeks"), F.sum("spend").alias("spend"))
    )
    weekly_spend = safe_divide("spend", "weeks")
    metrics = store_dim.join(store_sales, "store_id", "left").select(
        "store_id",
        "segment",
        coalesce("weeks", lit(0)).alias("weeks"),
        coalesce("spend", lit(0)).alias("spend"),
        safe_divide(weekly_spend, "area").alias("weekly_spend_per_area"),
        safe_divide(weekly_spend, "baskets").alias("spend_per_basket"),
    )
    return with_group_median(
        metrics, "segment", "weekly_spend_per_area", "segment_median"
    )


def _weekly_store_spend(facts: DataFrame) -> DataFrame:
    return (
        facts.dropna(subset=["store_num"])
        .groupBy("store_num", WEEK)
        .agg(total("spend").alias("spend"))
    )
