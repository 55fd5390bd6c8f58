"""Incremental updates to the mart and the weekly price ranges from a stream of fact rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DateType, DoubleType, LongType, StringType

from larder.functions.sales import safe_divide, total, valid_price
from larder.operators.joins import join_lookup
from larder.plans.mart import product_transactions
from larder.schemas import AMOUNT, MART, SHELF_PRICE, WEEK, TableLayout
from larder.sinks.tables import Table
from larder.streaming.runner import (
    BATCH,
    append_batch,
    open_exclusive_table,
    for_each_batch,
)

PRICE_RANGES = TableLayout(
    {
        "upc": StringType(),
        "fact_rows": LongType(),
        "units": LongType(),
        "priced_rows": LongType(),
        "min_price": SHELF_PRICE,
        "max_price": SHELF_PRICE,
        "mean_price": DoubleType(),
        "price_sum": AMOUNT,
        BATCH: LongType(),
        WEEK: DateType(),
    },
    partition_by=(WEEK,),
)


def maintain_mart(
    facts: DataFrame, products: DataFrame, table: str, progress: str
) -> Table:
    """Join incoming fact rows to ``products`` and append them to the mart, ahead of the Thursday batch run.

    The mart is shared with the batch jobs, so it may already contain their rows and can be rebuilt by them.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_batch(
            product_transactions(batch_df, products), batch_id, target_table, progress
        )

    target_table = Table.ensure(facts.sparkSession, table, MART)
    for_each_batch(
        facts.select("upc", "price", "units", "visits", WEEK), process_batch, progress
    )
    return target_table


def maintain_price_ranges(facts: DataFrame, table: str, progress: str) -> Table:
    """Incrementally update each product's minimum, maximum and mean shelf price per week.

    Late rows can arrive for any week, so a state store could never evict state and would end up duplicating
    the table. Instead, each micro-batch is aggregated separately and merged into the affected week partitions.
    Rows store their last batch ID, so a replayed batch skips the weeks it has already been applied to.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        def merge_price_ranges(
            existing_df: DataFrame, updates_df: DataFrame
        ) -> DataFrame:
            processed_weeks_df = (
                existing_df.filter(col(BATCH) == batch_id).select(WEEK).distinct()
            )
            return _aggregate_price_ranges(
                existing_df.unionByName(
                    join_lookup(updates_df, processed_weeks_df, WEEK, "left_anti")
                )
            )

        Table(batch_df.sparkSession, table, PRICE_RANGES).merge(
            _aggregate_price_ranges(_to_price_ranges(batch_df, batch_id)),
            merge_price_ranges,
        )

    target_table = open_exclusive_table(
        facts.sparkSession, table, PRICE_RANGES, progress
    )
    for_each_batch(
        facts.dropna(subset=["upc"]).select(WEEK, "upc", "units", "price"),
        process_batch,
        progress,
    )
    return target_table


def _to_price_ranges(facts: DataFrame, batch_id: int) -> DataFrame:
    """Convert each fact row to a single-row partial aggregate."""
    price = valid_price()
    initial_columns = {
        "fact_rows": lit(1),
        "priced_rows": price.isNotNull().cast("int"),
        BATCH: lit(batch_id),
    }
    return facts.withColumns(
        {
            **initial_columns,
            **dict.fromkeys(["min_price", "max_price", "price_sum"], price),
        }
    )


def _aggregate_price_ranges(price_ranges_df: DataFrame) -> DataFrame:
    return (
        price_ranges_df.groupBy(WEEK, "upc")
        .agg(
            *(
                total(name).alias(name)
                for name in ("fact_rows", "units", "priced_rows", "price_sum")
            ),
            F.min("min_price").alias("min_price"),
            F.max("max_price").alias("max_price"),
            F.max(BATCH).alias(BATCH),
        )
        .withColumn("mean_price", safe_divide("price_sum", "priced_rows"))
    )
