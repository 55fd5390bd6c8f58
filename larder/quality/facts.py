"""Range checks and column profiling for the fact table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from larder.functions.sales import MAX_PRICE, MIN_PRICE, PROMOTION_FLAGS, total
from larder.operators.columns import quoted
from larder.operators.expectations import Between, expect_between
from larder.schemas import WEEK


def check_ranges(facts: DataFrame) -> DataFrame:
    """Return one range check result per week and measure.

    Each visit has at least one unit and each household at least one visit, so ``hhs <= visits <= units``.
    """
    ranges = {
        "units": Between(0),
        "visits": Between(0, col("units")),
        "hhs": Between(0, col("visits")),
        "spend": Between(0),
        "price": Between(MIN_PRICE, MAX_PRICE),
        "base_price": Between(MIN_PRICE, MAX_PRICE),
        **dict.fromkeys(PROMOTION_FLAGS, Between(0, 1)),
    }
    return expect_between(facts, ranges, by=[WEEK])


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's null count and exact distinct count, plus its min, max and mode as strings.

    Each column is aggregated separately. With columnar files no data is read twice, and values keep their
    native type, so min, max and tie-breaking follow that type's sort order.
    """
    return reduce(
        lambda acc, profile: acc.union(profile),
        (_profile_column(df, name) for name in df.columns),
    )


def _profile_column(df: DataFrame, name: str) -> DataFrame:
    value, count = col("value"), col("count")
    most_frequent = F.min(
        when(value.isNotNull(), struct((-count).alias("rarity"), value))
    )
    return (
        df.groupBy(col(quoted(name)).alias("value"))
        .count()
        .agg(
            lit(name).alias("column_name"),
            total(count).alias("row_count"),
            total(when(value.isNull(), count)).alias("null_count"),
            F.count(value).alias("distinct_count"),
            F.min(value).cast("string").alias("min_value"),
            F.max(value).cast("string").alias("max_value"),
            most_frequent["value"].cast("string").alias("top_value"),
            coalesce(-most_frequent["rarity"], lit(0)).alias("top_count"),
        )
    )
