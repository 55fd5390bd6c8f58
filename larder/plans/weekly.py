"""Orchestrate the weekly loads for a single Thursday run or for all requested runs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_sub, when

from larder.functions.dates import week_of_run
from larder.plans.dimensions import refresh_product_dimension
from larder.plans.facts import load_transaction_week, load_weeks
from larder.plans.mart import MART_JOB, rebuild_mart_weeks, replay_mart_requests
from larder.quality.reconciliation import reconcile_facts_to_mart
from larder.schemas import WEEK
from larder.sinks.tables import Table
from larder.sources.catalog import partition_dates
from larder.warehouse import Warehouse

FACT_JOB = "fact"
NOT_LOADED = "not_loaded"


def run_weekly_warehouse(
    products: DataFrame, lines: DataFrame, run_date: date, warehouse: Warehouse
) -> Table:
    """Refresh the product dimension, load the week's facts, and rebuild the week's mart partition from both.

    A failed step, such as the size check, aborts the run before the mart is modified. Every step overwrites
    its own output, so an interrupted run can be retried without duplicating the week.
    """
    product_table = refresh_product_dimension(
        products, warehouse.zones, warehouse.products
    )
    fact_table = load_transaction_week(
        lines, run_date, warehouse.zones, warehouse.facts
    )
    return rebuild_mart_weeks(
        fact_table.read(), product_table.read(), [week_of_run(run_date)], warehouse.mart
    )


def run_requested_loads(
    requests: DataFrame, lines: DataFrame, products: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Run all requested fact loads, then each requested mart load whose fact partition is in the catalog.

    Returns each mart run with its ``outcome`` and the number of rows read and appended. A ``not_loaded`` run
    has failed and should be retried, but does not block other runs. A ``loaded_empty`` run has succeeded.
    """
    runs = requests.withColumn(WEEK, date_sub("ds", 1))
    # These partitions are registered even if they have no records.
    weeks = [
        week
        for (week,) in runs.filter(col("job_name") == FACT_JOB)
        .select(WEEK)
        .distinct()
        .collect()
    ]
    fact_table = load_weeks(lines, weeks, warehouse.zones, warehouse.facts)
    loaded_weeks = partition_dates(fact_table.spark, fact_table.name, WEEK)
    replay_mart_requests(
        requests, fact_table.read(), products, warehouse.mart, loaded_weeks
    )

    weekly_counts = loaded_weeks.join(
        reconcile_facts_to_mart(fact_table.read(), products), WEEK, "left"
    ).fillna(0)
    fact_row_count = col("fact_rows")
    outcome = (
        when(fact_row_count.isNull(), NOT_LOADED)
        .when(fact_row_count == 0, "loaded_empty")
        .otherwise("appended")
    )
    mart_runs = runs.filter(col("job_name") == MART_JOB).join(
        weekly_counts, WEEK, "left"
    )
    return mart_runs.select(
        "request_id", WEEK, outcome.alias("outcome"), fact_row_count, "mart_rows"
    ).fillna(0)
