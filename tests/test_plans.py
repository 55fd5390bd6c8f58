"""Test the physical plan properties that determine whether jobs scale to large datasets."""

import re
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, lit, when

from larder import crosscheck
from larder.analytics.rivalry import cannibalization
from larder.plans.facts import restore_facts
from larder.plans.mart import product_transactions
from larder.registry import discover_queries
from larder.schemas import MART, WEEK
from larder.sinks.tables import Table
from larder.sources.snapshot import Snapshot
from tests.support import (
    assert_same_rows,
    list_data_files,
    fact,
    make_facts_df,
    product,
    make_products_df,
    run_duckdb_sql,
)

FIRST_WEEK = date(2021, 3, 3)


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_weekly_mart_prunes_partitions_and_avoids_fact_shuffle(
    spark, warehouse, plan_of
):
    facts_df = restore_facts(
        make_facts_df(spark, [fact(FIRST_WEEK, 1, "a")]), warehouse.facts
    ).read()
    plan = plan_of(
        product_transactions(
            facts_df.filter(col(WEEK) == FIRST_WEEK),
            make_products_df(spark, [product("a")]),
        )
    )
    assert re.search(rf"PartitionFilters: .*{WEEK}#\d+ = {FIRST_WEEK}", plan)
    assert (
        "ReadSchema: struct<upc:string,units:int,visits:int,price:decimal(38,2)>"
        in plan
    )
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan


@pytest.mark.parametrize(
    ("name", "parser"),
    [
        ("report_total_breaks", "from_json"),
        ("detect_report_schema", "from_json"),
        ("late_transaction_records", "regexp_extract_all"),
        ("validate_product_dumps", "transform"),
    ],
)
def test_feeds_are_parsed_once_without_python_udfs(
    spark, odd_dir, plan_of, name, parser
):
    plan = plan_of(discover_queries()[name](spark, odd_dir))
    assert plan.count(f"{parser}(") == 1
    assert "EvalPython" not in plan


@pytest.mark.parametrize(
    "name", ["product_abc_classes", "store_productivity", "reconcile_fact_to_mart"]
)
def test_plan_has_no_single_partition_exchange_or_cross_join(
    spread_spark, odd_dir, plan_of, name
):
    plan = plan_of(discover_queries()[name](spread_spark, odd_dir))
    assert not re.search("SinglePartition|CartesianProduct|NestedLoopJoin", plan)


@pytest.mark.parametrize(
    ("name", "scans"),
    [
        ("join_fact_dimension", 1),
        ("product_price_range", 1),
        ("reconcile_fact_to_mart", 1),
        ("backfill_product_transactions", 1),
        ("deduplicate_fact_table", 1),
        ("category_sales_rollup", 2),
        ("sample_facts_per_week", 2),
    ],
)
def test_fact_scan_count_is_bounded_without_broadcasts(
    spread_spark, odd_dir, monkeypatch, name, scans
):
    rows_scanned = spread_spark.sparkContext.accumulator(0)

    def count_scanned_rows(batches):
        for batch in batches:
            rows_scanned.add(batch.num_rows)
            yield batch

    facts_df = Snapshot(spread_spark, odd_dir).facts
    monkeypatch.setattr(
        Snapshot, "facts", facts_df.mapInArrow(count_scanned_rows, facts_df.schema)
    )
    discover_queries()[name](spread_spark, odd_dir).write.save(
        format="noop", mode="overwrite"
    )
    assert rows_scanned.value <= scans * facts_df.count()


def test_write_splits_large_partition_and_keeps_small_partition_in_one_file(
    spark, warehouse
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k")
    session.conf.set("spark.sql.shuffle.partitions", "50")
    second_week = FIRST_WEEK + timedelta(weeks=1)
    df = session.range(100_000, numPartitions=8).select(
        col("id").cast("string"),
        *[lit(1)] * 3,
        when(col("id") % 100 == 0, FIRST_WEEK).otherwise(second_week),
    )
    Table.ensure(session, warehouse.mart, MART).replace_partitions(
        df.toDF(*MART.names), [FIRST_WEEK, second_week]
    )
    partition_prefix = f"{warehouse.root}/tables/product_transactions/{WEEK}"
    assert len(list_data_files(f"{partition_prefix}={FIRST_WEEK}")) == 1
    assert len(list_data_files(f"{partition_prefix}={second_week}")) > 3


def test_cannibalization_tiling_preserves_all_product_pairs(spark, odd_dir):
    snapshot = Snapshot(spark, odd_dir)
    tiled_df = cannibalization(snapshot.facts, snapshot.products, tile_size=3)
    assert_same_rows(
        tiled_df.toArrow(),
        run_duckdb_sql(odd_dir, crosscheck.load_statement("promotion_cannibalization")),
    )
