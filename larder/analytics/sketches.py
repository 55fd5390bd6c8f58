"""Approximate aggregations using sketches whose size does not grow with the fact table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    trunc,
    when,
    xxhash64,
)
from pyspark.sql.types import BinaryType, DateType, LongType

from larder.functions.sales import has_listing, valid_price
from larder.operators.frequent import frequent_values
from larder.schemas import STORE_PRODUCT_KEY, WEEK, TableLayout
from larder.sinks.tables import Table

PRICE_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}

# Inverse of the relative rank error: a quantile's rank is off by at most 0.25% of the row count.
QUANTILE_ACCURACY = 400

# 2**15 HyperLogLog registers give a standard error of 0.6% and a sketch size of at most 32 kB.
REGISTER_BITS = 15

# With this many counters, the frequent-items sketch has a count error below 0.05% of all rows.
MAX_COUNTERS = 6000

REACH_MEASURES = ("stores", "products", "listings")
REACH_SUMMARIES = TableLayout(
    {
        "fact_rows": LongType(),
        **dict.fromkeys(REACH_MEASURES, BinaryType()),
        WEEK: DateType(),
    },
    partition_by=(WEEK,),
)


def price_quantiles(facts: DataFrame) -> DataFrame:
    """Estimate price quantiles per product. They are robust to outliers, and each is an observed price."""
    quantiles = percentile_approx(
        "price", list(PRICE_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        facts.select("upc", valid_price().alias("price"))
        .dropna()
        .groupBy("upc")
        .agg(
            count("*").alias("priced_rows"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(PRICE_QUANTILES)
            ),
        )
    )


def write_reach_summaries(facts: DataFrame, table_name: str) -> Table:
    """Write weekly HyperLogLog sketches of stores, products and listings, overwriting only the weeks in ``facts``."""
    # Hash UPCs first, because the sketch ignores empty strings.
    sketch_inputs = {
        "stores": col("store_num"),
        "products": when(col("upc").isNotNull(), xxhash64("upc")),
        "listings": when(has_listing(), xxhash64(*STORE_PRODUCT_KEY)),
    }
    sketches = facts.groupBy(WEEK).agg(
        count("*").alias("fact_rows"),
        *(
            hll_sketch_agg(column, REGISTER_BITS).alias(name)
            for name, column in sketch_inputs.items()
        ),
    )
    table = Table.ensure(facts.sparkSession, table_name, REACH_SUMMARIES)
    table.replace_partitions(sketches, rebalance=False)
    return table


def distinct_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct stores, products and listings per week, per quarter and overall from the sketches alone."""

    def make_period(name: str, start: Column) -> Column:
        return struct(lit(name).alias("period"), start.cast("date").alias("start"))

    periods = array(
        make_period("week", col(WEEK)),
        make_period("quarter", trunc(WEEK, "quarter")),
        make_period("all", lit(None)),
    )
    return (
        sketches.select("*", inline(periods))
        .groupBy("period", "start")
        .agg(
            coalesce("start", F.min(WEEK)).alias("period_start"),
            F.sum("fact_rows").alias("fact_rows"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in REACH_MEASURES
            ),
        )
        .drop("start")
    )


def frequent_products(facts: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return UPCs that account for at least ``min_share`` of fact rows with a non-null UPC, with estimated counts.

    The cutoff is lowered to 75% of ``min_share`` so that estimation error causes no false negatives.
    """
    if not 0.002 <= min_share <= 1:
        raise ValueError(
            f"The summary can tell shares from 0.002 to 1 apart, not {min_share}"
        )
    return frequent_values(
        facts, col("upc"), 0.75 * min_share, MAX_COUNTERS
    ).withColumnRenamed("value", "upc")
