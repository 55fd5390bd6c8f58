"""Weekly reconciliation between consecutive warehouse stages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from larder.functions.sales import has_listing, mart_price, total
from larder.operators.columns import cast_to_types
from larder.operators.joins import join_lookup
from larder.schemas import FACT_KEY, FACTS, WEEK
from larder.sources.deliveries import parse_dated_records
from larder.storage import materialize


def reconcile_facts_to_mart(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Count the rows a mart load drops or duplicates and the prices it sets to null, without building the mart."""
    product_counts = (
        products.dropna(subset=["upc"]).groupBy("upc").agg(count("*").alias("matches"))
    )
    is_price_nulled = col("price").isNotNull() & mart_price().isNull()
    weekly_sales = facts.groupBy(WEEK, "upc").agg(
        count("*").alias("rows"),
        count_if(is_price_nulled).alias("blanked"),
        F.sum("units").alias("units"),
    )
    row_count = col("rows")
    match_count = col("matches")
    return (
        join_lookup(weekly_sales, product_counts, "upc", "left", reduced=True)
        .groupBy(WEEK)
        .agg(
            total(row_count).alias("fact_rows"),
            total(when(col("upc").isNull(), row_count)).alias("null_key_rows"),
            total(when(col("upc").isNotNull() & match_count.isNull(), row_count)).alias(
                "unmatched_rows"
            ),
            total(row_count * (match_count - 1)).alias("surplus_rows"),
            total(row_count * match_count).alias("mart_rows"),
            total(col("blanked") * match_count).alias("blanked_prices"),
            total("units").alias("fact_units"),
            total(col("units") * match_count).alias("mart_units"),
        )
    )


def reconcile_files_to_facts(lines: DataFrame, facts: DataFrame) -> DataFrame:
    """For each delivered week, count the store-product keys that match, differ, or exist on one side only.

    A key matches if both sides have the same row count and total units. The fact table scan is pruned to the
    range between the first and last delivered weeks.
    """
    numeric_types = {name: FACTS.types[name] for name in ("store_num", "units")}
    records = cast_to_types(parse_dated_records(lines), numeric_types).select(
        *FACT_KEY, "units"
    )
    delivered = materialize(records, "delivered-keys").filter(has_listing())
    first_week, last_week = delivered.agg(
        F.min(WEEK).cast("string"), F.max(WEEK).cast("string")
    ).first()
    facts_in_range = facts.filter(
        has_listing()
        & col(WEEK).between(lit(first_week).cast("date"), lit(last_week).cast("date"))
    )
    loaded = join_lookup(
        facts_in_range, delivered.select(WEEK).distinct(), WEEK, "left_semi"
    )

    combined = delivered.withColumn("side", lit(1)).union(
        loaded.select(*FACT_KEY, "units", lit(-1))
    )
    key_stats = combined.groupBy(*FACT_KEY).agg(
        count_if(col("side") > 0).alias("in_files"),
        count_if(col("side") < 0).alias("in_table"),
        total(col("units").cast("bigint") * col("side")).alias("units_difference"),
    )
    file_row_count = col("in_files")
    table_row_count = col("in_table")
    is_match = (file_row_count == table_row_count) & (col("units_difference") == 0)
    return key_stats.groupBy(WEEK).agg(
        count_if(table_row_count == 0).alias("files_only"),
        count_if(file_row_count == 0).alias("table_only"),
        count_if(is_match).alias("matching"),
        count_if((file_row_count > 0) & (table_row_count > 0) & ~is_match).alias(
            "differing"
        ),
    )
