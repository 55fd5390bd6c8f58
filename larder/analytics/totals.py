"""Sales rollups and cubes. Each fact row counts exactly once, even with missing or duplicate dimension rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    count_distinct,
    count_if,
    grouping,
    grouping_id,
    lit,
    row_number,
    trunc,
    when,
)

from larder.functions.bitmasks import block_and_bit
from larder.functions.sales import is_promoted, total
from larder.operators.groups import first_per_key
from larder.operators.joins import BroadcastJoin, choose_join
from larder.schemas import WEEK


def category_rollup(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Roll up sales from week, category and sub-category (``level`` 3) to the grand total (``level`` 0).

    Facts are pre-aggregated by product before the hierarchy join. Each product has one sub-category, so product counts
    are additive within a week; the grand total counts it only in its first week. Distinct store counts use bitmasks.
    """
    keys = [WEEK, "category", "sub_category"]
    join_hierarchy = choose_join(
        facts, first_per_key(products, "upc", keys[1:]), "upc", reduced=True
    )
    level = (len(keys) - sum(map(grouping, keys))).cast("int").alias("level")

    sums = [
        total(measure).alias(measure)
        for measure in ("fact_rows", "units", "visits", "spend")
    ]
    by_product = facts.withColumn("fact_rows", lit(1)).groupBy(WEEK, "upc").agg(*sums)
    is_first_week = col("upc").isNotNull() & (
        row_number().over(Window.partitionBy("upc").orderBy(WEEK)) == 1
    )
    product_count = when(grouping(WEEK) == 1, F.sum("debuts")).otherwise(
        F.sum("products")
    )
    sales = (
        join_hierarchy(by_product.withColumn("is_debut", is_first_week), "left")
        .groupBy(*keys)
        .agg(
            count("upc").alias("products"), count_if("is_debut").alias("debuts"), *sums
        )
        .rollup(*keys)
        .agg(level, product_count.alias("products"), *sums)
    )

    block, bit = block_and_bit(col("store_num"))
    store_masks = facts.select(WEEK, "upc", block.alias("block"), bit.alias("stores"))
    if not isinstance(join_hierarchy, BroadcastJoin):
        store_masks = store_masks.groupBy(WEEK, "upc", "block").agg(
            bit_or("stores").alias("stores")
        )
    store_counts = (
        join_hierarchy(store_masks, "left")
        .groupBy("block", *keys)
        .agg(bit_or("stores").alias("stores"))
        .groupingSets(
            [["block", *keys[:depth]] for depth in range(len(keys) + 1)], "block", *keys
        )
        .agg(level, bit_count(bit_or("stores")).alias("stores"))
        .groupBy("level", *keys)
        .agg(total("stores").alias("stores"))
    )
    measures = ["fact_rows", "products", "stores", "units", "visits", "spend"]
    combined = sales.unionByName(store_counts, allowMissingColumns=True)
    return _aggregate_totals(
        combined, ["level", *keys], measures, grand_total=lit(0).alias("level")
    )


def segment_cube(facts: DataFrame, stores: DataFrame) -> DataFrame:
    """Aggregate total and promoted sales for every combination of state, store segment and month.

    ``omitted`` is the grouping ID, a bitmask of the aggregated dimensions: state (4), segment (2) and month (1).
    """
    store_dim = stores.select(
        col("store_id").alias("store_num"),
        col("address_state_prov_code").alias("state"),
        col("seg_value_name").alias("segment"),
    )
    monthly = facts.groupBy("store_num", trunc(WEEK, "month").alias("month_start")).agg(
        F.sum("units").alias("units"),
        F.sum("spend").alias("spend"),
        F.sum(when(is_promoted(), col("spend"))).alias("promoted_spend"),
    )
    keys = ["state", "segment", "month_start"]
    cube = (
        monthly.join(
            first_per_key(store_dim, "store_num", keys[:2]), "store_num", "left"
        )
        .cube(*keys)
        .agg(
            grouping_id().cast("int").alias("omitted"),
            count_distinct("store_num").alias("stores"),
            total("units").alias("units"),
            total("spend").alias("spend"),
            total("promoted_spend").alias("promoted_spend"),
        )
    )
    measures = ["stores", "units", "spend", "promoted_spend"]
    return _aggregate_totals(
        cube, ["omitted", *keys], measures, grand_total=lit(4 + 2 + 1).alias("omitted")
    )


def _aggregate_totals(
    totals: DataFrame, keys: list[str], measures: list[str], grand_total: Column
) -> DataFrame:
    """Sum ``measures`` per key. The ``grand_total`` row is always included, with zeros if there are no facts."""
    placeholder_row = totals.sparkSession.range(1, numPartitions=1).select(grand_total)
    combined = totals.unionByName(placeholder_row, allowMissingColumns=True)
    return combined.groupBy(*keys).agg(
        *(total(measure).alias(measure) for measure in measures)
    )
