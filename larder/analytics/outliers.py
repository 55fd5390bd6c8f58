"""Outlier detection for unit sales using the median absolute deviation (MAD)."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, when

from larder.functions.sales import PROMOTION_FLAGS, safe_divide
from larder.operators.joins import join_lookup
from larder.operators.ordering import covers_median_rank
from larder.schemas import STORE_PRODUCT_KEY, WEEK


def find_unit_outliers(
    facts: DataFrame, min_rows: int = 12, max_score: float = 6
) -> DataFrame:
    """Return unpromoted rows whose units are more than ``max_score`` MADs from the store-product median.

    Store-product pairs with fewer than ``min_rows`` unpromoted rows or a MAD of zero are skipped. Medians are
    computed from value counts, so duplicate rows do not increase the size of any window partition.
    """
    is_unpromoted = reduce(and_, (col(flag) == 0 for flag in PROMOTION_FLAGS))
    unpromoted = (
        facts.filter(is_unpromoted).select(*STORE_PRODUCT_KEY, WEEK, "units").dropna()
    )
    deviation = col("units") - col("median_units")

    unit_counts = _with_median(
        unpromoted.groupBy(*STORE_PRODUCT_KEY, "units").count(), "units", "median_units"
    )
    unit_counts = _with_median(
        unit_counts.withColumn("distance", F.abs(deviation)), "distance", "mad"
    )
    outlier_values = (
        unit_counts.filter(col("rows") >= min_rows)
        .select(
            *STORE_PRODUCT_KEY,
            "units",
            "median_units",
            "mad",
            safe_divide(deviation, "mad").alias("score"),
        )
        .filter(F.abs("score") > max_score)
    )
    outliers = join_lookup(unpromoted, outlier_values, [*STORE_PRODUCT_KEY, "units"])
    return outliers.select(*unpromoted.columns, "median_units", "mad", "score")


def _with_median(value_counts: DataFrame, value_col: str, output_col: str) -> DataFrame:
    """Add the row count (``rows``) and the ``count``-weighted median of ``value_col`` per store and product."""
    window = Window.partitionBy(*STORE_PRODUCT_KEY).orderBy(value_col)
    running = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    unbounded = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = value_counts.withColumns(
        {"rank": F.sum("count").over(running), "rows": F.sum("count").over(unbounded)}
    )
    middle_value = when(
        covers_median_rank(col("count"), col("rank"), col("rows")), col(value_col)
    )
    return ranked.withColumn(output_col, avg(middle_value).over(unbounded))
