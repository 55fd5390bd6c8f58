"""Load and repair jobs for the weekly fact table."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when, xxhash64

from larder.formats import DAY
from larder.functions.dates import week_of_run, weekly_run_dates
from larder.functions.sales import has_listing
from larder.operators.columns import cast_to_types
from larder.operators.groups import latest_per_key, reduce_groups
from larder.plans.landing import TRANSACTION_FOLDER, land_records
from larder.schemas import FACT_KEY, FACTS, WEEK
from larder.sinks.files import quarantine_rows, write_dated_csv
from larder.sinks.partitioning import rebalance_partitions
from larder.sinks.tables import Table
from larder.sources.deliveries import (
    CELL_COLUMNS,
    parse_dated_records,
    filter_lines_for_weeks,
    parse_records_for_weeks,
    skipped_files,
)
from larder.sources.files import read_dated_csv
from larder.storage import HIGH_COMPRESSION_CODEC, ScratchSpace, materialize
from larder.warehouse import Zones

log = logging.getLogger(__name__)

SKIPPED_FILES_FOLDER = "skipped_files"

DELIVERY_ORDER = ("arrived_at", "file_id", "line_no")


def load_transaction_week(
    lines: DataFrame, run_date: date, zones: Zones, table: str
) -> Table:
    """Overwrite the week that ended the day before ``run_date`` with its records from the delivered files.

    Records are loaded regardless of file arrival time, including duplicates. A week with no records is emptied.
    """
    return load_weeks(lines, [week_of_run(run_date)], zones, table)


def backfill_transaction_weeks(
    lines: DataFrame, first_run: date, last_run: date, zones: Zones, table: str
) -> Table:
    """Backfill the weekly load for every Thursday from ``first_run`` through ``last_run`` in one pass."""
    weeks = [
        week_of_run(run_date) for run_date in weekly_run_dates(first_run, last_run)
    ]
    if not weeks:
        raise ValueError(f"There is no Thursday from {first_run} through {last_run}")
    return load_weeks(lines, weeks, zones, table)


def load_weeks(
    lines: DataFrame, weeks: Sequence[date], zones: Zones, table: str
) -> Table:
    """Land, clean and load ``weeks``. Every step overwrites its output, so an interrupted run is safe to retry.

    The delivered files are scanned once. All steps operate on the small subset of lines relevant to these weeks.
    """
    spark = lines.sparkSession
    facts = Table.ensure(spark, table, FACTS)
    if not weeks:
        return facts
    cleaned_path = f"{zones.cleaned}/{TRANSACTION_FOLDER}"
    report_path = f"{zones.quarantine}/{SKIPPED_FILES_FOLDER}"
    with ScratchSpace(spark) as scratch:
        lines = scratch.keep(filter_lines_for_weeks(lines, weeks))
        if num_skipped := quarantine_rows(
            skipped_files(lines), report_path, ["file_id", "missing_columns"]
        ):
            log.warning(
                "Skipped %d files that lack a required column; see %s",
                num_skipped,
                report_path,
            )
        records = parse_records_for_weeks(lines, weeks)
        land_records(records, zones, weeks)
        cells = records.select(*CELL_COLUMNS, col(WEEK).alias(DAY))
        write_dated_csv(
            rebalance_partitions(cells, DAY) if len(weeks) > 1 else cells,
            cleaned_path,
            weeks,
        )

    cleaned = read_dated_csv(
        spark, cleaned_path, weeks, CELL_COLUMNS
    ).withColumnRenamed(DAY, WEEK)
    facts.replace_partitions(
        cast_to_types(cleaned, FACTS.data_types), weeks, rebalance=False
    )
    return facts


def upsert_transaction_corrections(lines: DataFrame, table: str) -> Table:
    """Upsert the latest delivered record for each week, store and product into the fact table.

    A record replaces all existing rows with its key, even where its values are null. Weeks with no records are
    left unchanged.
    """
    records = cast_to_types(parse_dated_records(lines), FACTS.data_types).filter(
        has_listing()
    )
    latest = latest_per_key(
        records.select(*FACTS.names, *DELIVERY_ORDER), FACT_KEY, DELIVERY_ORDER
    )
    facts = Table.ensure(lines.sparkSession, table, FACTS)
    facts.upsert(latest.select(*FACTS.names), FACT_KEY)
    return facts


def restore_facts(snapshot: DataFrame, table: str) -> Table:
    """Overwrite the weekly partitions present in a fact snapshot, e.g. to bootstrap or recover a warehouse."""
    facts = Table.ensure(snapshot.sparkSession, table, FACTS)
    facts.replace_partitions(snapshot)
    return facts


def deduplicate_facts(facts: DataFrame, table: str) -> DataFrame:
    """Remove exact duplicates from ``facts`` and write the result to ``table``, which may be the source table.

    Returns the distinct rows with their original count in ``copies``. Rows that share a key but differ in other
    columns are all kept and flagged as ``conflicting``, because only a new delivery can resolve the conflict.
    """
    # Rows without a listing cannot conflict, so salt them to spread them across partitions.
    salted_key = [*FACT_KEY, "spread"]
    salt = when(~has_listing(), xxhash64(*FACTS.names))
    is_conflicting = has_listing() & (
        count("*").over(Window.partitionBy(*salted_key)) > 1
    )
    with ScratchSpace(facts.sparkSession) as scratch:
        # Stage the input: range partitioning needs extra passes, and ``facts`` may be expensive to recompute.
        staged = scratch.keep(facts.select(*FACTS.names), HIGH_COMPRESSION_CODEC)
        salted = staged.withColumns({"spread": salt, "copies": lit(1)})
        counts = reduce_groups(
            salted,
            [*FACTS.names, "spread"],
            {"copies": F.sum},
            together=salted_key,
            ordered=True,
        )
        flagged = counts.withColumn("conflicting", is_conflicting).drop("spread")
        deduplicated = materialize(flagged, "distinct-facts", HIGH_COMPRESSION_CODEC)
    # Range partitioning has already clustered the rows by week, so no rebalance is needed.
    Table.ensure(facts.sparkSession, table, FACTS).rewrite(
        deduplicated, rebalance=False
    )
    return deduplicated
