"""The product transactions mart: fact rows joined to their product descriptions."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_sub, explode, lit, sequence

from larder.functions.dates import is_in_dates, week_of_run
from larder.functions.sales import mart_price
from larder.operators.joins import join_lookup
from larder.schemas import MART, WEEK
from larder.sinks.tables import Table
from larder.storage import checkpoint

log = logging.getLogger(__name__)

MART_JOB = "mart"


class NotLoaded(RuntimeError):
    """Raised when a mart job's upstream table or weekly partition has not been loaded. The job should be retried."""


def product_transactions(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Inner join facts to products on an exact UPC match.

    Unmatched facts are dropped, and duplicate product UPCs fan out. Prices that overflow the mart's type become null.
    """
    descriptions = products.select(
        "upc", col("description").alias("product_description")
    )
    sales = facts.select("upc", mart_price().alias("price"), "units", "visits", WEEK)
    return join_lookup(sales, descriptions.dropna(subset=["upc"]), "upc").select(
        *MART.names
    )


def append_product_transactions(
    facts: DataFrame, products: DataFrame, run_date: date, table: str
) -> Table:
    """Append the week that ended the day before ``run_date``, if it is loaded.

    Rerunning appends duplicate rows; use ``rebuild_mart_weeks`` for an idempotent load.
    """
    week = week_of_run(run_date)
    mart = Table.ensure(facts.sparkSession, table, MART)
    week_facts = facts.filter(col(WEEK) == week)
    if week_facts.isEmpty():
        log.warning(
            "The week ending %s is not loaded; nothing was appended to %s", week, table
        )
    else:
        mart.append(product_transactions(week_facts, products), rebalance=False)
    return mart


def append_loaded_week(
    facts: Table, products: DataFrame, run_date: date, table: str
) -> Table:
    """Like ``append_product_transactions``, but raise ``NotLoaded`` if the week's partition is missing.

    A week loaded with no rows still has a partition in the catalog, and appends nothing.
    """
    week = week_of_run(run_date)
    if week not in facts.partitions():
        raise NotLoaded(f"{facts.name} has no partition for the week ending {week}")
    mart = Table.ensure(facts.spark, table, MART)
    mart.append(
        product_transactions(facts.read().filter(is_in_dates(WEEK, [week])), products),
        rebalance=False,
    )
    return mart


def rebuild_mart_weeks(
    facts: DataFrame, products: DataFrame, weeks: list[date], table: str
) -> Table:
    """Idempotently overwrite the mart partitions for ``weeks``, emptying those with no matching rows."""
    mart = Table.ensure(facts.sparkSession, table, MART)
    transactions = product_transactions(
        facts.filter(is_in_dates(WEEK, weeks)), products
    )
    mart.replace_partitions(transactions, weeks, rebalance=len(weeks) > 1)
    return mart


def backfill_product_transactions(
    facts: DataFrame, products: DataFrame, table: str
) -> Table:
    """Rebuild the mart for every week that has facts, e.g. after corrections to products or facts."""
    mart = Table.ensure(facts.sparkSession, table, MART)
    mart.replace_partitions(product_transactions(facts, products), dates=facts)
    return mart


def check_mart_readiness(requests: DataFrame, loaded_weeks: DataFrame) -> DataFrame:
    """Return each requested mart run date with its request count and whether its week is loaded.

    ``loaded_weeks`` holds the weeks in ``execution_date``, as either fact rows or a table's partition dates.
    """
    available_weeks = (
        loaded_weeks.select(WEEK).distinct().withColumn("is_loaded", lit(True))
    )
    return (
        _get_requested_runs(requests)
        .groupBy("ds", WEEK)
        .agg(count("*").alias("requests"))
        .join(available_weeks, WEEK, "left")
        .select("ds", WEEK, "requests", col("is_loaded").isNotNull().alias("is_ready"))
    )


def replay_mart_requests(
    requests: DataFrame,
    facts: DataFrame,
    products: DataFrame,
    table: str,
    loaded_weeks: DataFrame | None = None,
) -> Table:
    """Process all requested mart runs in one pass. A week requested twice is appended twice.

    Runs whose week is not in ``loaded_weeks`` (by default, the weeks in ``facts``) are logged and skipped.
    """
    runs = checkpoint(
        check_mart_readiness(requests, facts if loaded_weeks is None else loaded_weeks)
    )
    for run in (
        runs.filter(~col("is_ready")).select(col("ds").cast("string")).toLocalIterator()
    ):
        log.warning("Skipped the mart run of %s: its week is not loaded", run.ds)

    ready_runs = runs.filter("is_ready").select(
        WEEK, explode(sequence(lit(1), "requests"))
    )
    facts_per_run = join_lookup(facts, ready_runs.select(WEEK), WEEK)
    mart = Table.ensure(facts.sparkSession, table, MART)
    mart.append(product_transactions(facts_per_run, products))
    return mart


def summarize_replay(mart: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the mart's weekly row, unit and visit totals with the number of runs requested for each week."""
    weekly_totals = mart.groupBy(WEEK).agg(
        count("*").alias("mart_rows"),
        F.sum("units").alias("units"),
        F.sum("visits").alias("visits"),
    )
    return (
        _get_requested_runs(requests)
        .groupBy(WEEK)
        .agg(count("*").alias("runs"))
        .join(weekly_totals, WEEK)
    )


def _get_requested_runs(requests: DataFrame) -> DataFrame:
    return requests.filter(col("job_name") == MART_JOB).select(
        "ds", date_sub("ds", 1).alias(WEEK)
    )
