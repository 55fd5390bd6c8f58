"""Repair fact table product codes that lost their leading zeros or were padded upstream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, nullif, nvl, when
from pyspark.sql.types import DateType, StringType

from larder.functions.dates import is_in_dates
from larder.functions.sales import normalized_upc
from larder.operators.joins import BroadcastJoin, choose_join
from larder.schemas import FACTS, WEEK, TableLayout
from larder.sinks.partitioning import rebalance_partitions, find_dates_with_rows
from larder.sinks.tables import Table
from larder.storage import HIGH_COMPRESSION_CODEC, ScratchSpace, materialize

REPAIRED = "repaired"
REPAIRS = TableLayout(
    {"original_upc": StringType(), "upc": StringType(), WEEK: DateType()}
)


def repair_product_codes(
    fact_table: Table, products: DataFrame, audit_table_name: str
) -> DataFrame:
    """Replace each unknown code whose normalized form matches exactly one product code.

    Returns all rows after the repair, with their ``original_upc`` and ``outcome``. Only affected week partitions are
    rewritten. Replacements are appended to ``audit_table_name`` first, so an interruption cannot lose the audit trail.
    """
    facts = fact_table.read()
    with ScratchSpace(fact_table.spark) as scratch:
        weekly_codes = scratch.keep(facts.select(WEEK, "upc").distinct())
        join_resolved_codes = choose_join(
            facts, _resolve_unknown_codes(weekly_codes, products), "upc"
        )

        def apply_repairs(df: DataFrame) -> DataFrame:
            outcome = when(isnull("upc"), "no_code").otherwise(
                nvl("outcome", lit("exact"))
            )
            updates = {
                "original_upc": col("upc"),
                "upc": nvl("replacement", "upc"),
                "outcome": outcome,
            }
            return (
                join_resolved_codes(df, "left")
                .withColumns(updates)
                .select(*df.columns, "original_upc", "outcome")
            )

        repairs = scratch.keep(
            apply_repairs(weekly_codes).filter(col("outcome") == REPAIRED)
        )
        audit_table = Table.ensure(fact_table.spark, audit_table_name, REPAIRS)
        audit_table.append(
            rebalance_partitions(
                repairs.join(audit_table.read(), REPAIRS.names, "left_anti")
            )
        )
        is_affected_week = is_in_dates(
            WEEK, find_dates_with_rows(repairs, WEEK, fact_table.partitions())
        )

    affected_rows = materialize(
        apply_repairs(facts.filter(is_affected_week)),
        "repaired-weeks",
        HIGH_COMPRESSION_CODEC,
    )
    # A broadcast join leaves the rows clustered by week as stored, so rebalance only after a shuffle join.
    fact_table.rewrite(
        affected_rows.select(*FACTS.names),
        rebalance=not isinstance(join_resolved_codes, BroadcastJoin),
    )
    return affected_rows.union(
        apply_repairs(fact_table.read().filter(~is_affected_week))
    )


def _resolve_unknown_codes(fact_codes: DataFrame, products: DataFrame) -> DataFrame:
    """Return the ``outcome`` for each code missing from ``products``, with a ``replacement`` if the match is unique."""
    known_codes = products.select("upc").dropna().distinct()
    candidates = known_codes.groupBy(normalized_upc().alias("bare")).agg(
        count("*").alias("codes"), F.min("upc").alias("code")
    )
    unknown_codes = (
        fact_codes.select("upc")
        .dropna()
        .distinct()
        .join(known_codes, "upc", "left_anti")
    )
    match_count = col("codes")
    return (
        unknown_codes.withColumn("bare", nullif(normalized_upc(), lit("")))
        .join(candidates, "bare", "left")
        .select(
            "upc",
            when(match_count == 1, col("code")).alias("replacement"),
            when(match_count == 1, REPAIRED)
            .when(match_count > 1, "ambiguous")
            .otherwise("unknown")
            .alias("outcome"),
        )
    )
