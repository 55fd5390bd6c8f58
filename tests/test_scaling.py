"""Scalability tests for task sizes, shuffles and write behavior as tables grow."""

from collections import Counter
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, spark_partition_id, when

from larder.analytics.prices import base_price_changes
from larder.operators.groups import ROWS_PER_TASK_SETTING, reduce_groups
from larder.operators.sampling import sample_per_group
from larder.plans import facts, migration, repairs
from larder.quality.keys import find_orphan_keys
from larder.schemas import FACTS, WEEK
from larder.sinks import compaction
from larder.sinks.tables import Table
from tests.support import (
    count_row_occurrences,
    list_data_files,
    fact,
    make_facts_df,
    make_df,
    local_path,
    product,
    make_products_df,
)

FIRST = date(2021, 3, 3)
SECOND = date(2021, 3, 10)


@pytest.fixture
def plan_of(capsys):
    """Return a function that captures a DataFrame's physical plan as text, with downstream operators first."""

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def small_tasks(spark):
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK_SETTING, 500)
    return session


@pytest.fixture
def rows_given_to(spark, monkeypatch):
    """Return a function that spies on a DataFrame method, recording the input columns and row count of each call."""

    def spy_on(method_name: str) -> list[tuple[list[str], int]]:
        df_class, calls = type(spark.range(0)), []
        original_method = getattr(df_class, method_name)

        def record_call(df, *args):
            calls.append((df.columns, df.count()))
            return original_method(df, *args)

        monkeypatch.setattr(df_class, method_name, record_call)
        return calls

    return spy_on


@pytest.fixture
def write_plans(spark, monkeypatch, plan_of) -> list[str]:
    """Capture the physical plans of Parquet writes and table overwrites as they run."""
    plans = []
    original_sql = SparkSession.sql
    original_parquet = DataFrameWriter.parquet

    def capture_sql_plan(session, statement, **kwargs):
        if statement.startswith("INSERT"):
            plans.append(
                original_sql(session, f"EXPLAIN {statement}", **kwargs).first()[0]
            )
        return original_sql(session, statement, **kwargs)

    def capture_parquet_plan(writer, *args, **kwargs):
        plans.append(plan_of(writer._df))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(SparkSession, "sql", capture_sql_plan)
    monkeypatch.setattr(DataFrameWriter, "parquet", capture_parquet_plan)
    return plans


def test_facts_are_aggregated_before_dimension_join(spark, plan_of):
    facts_df = make_facts_df(spark, [fact(FIRST, 1, "a"), fact(SECOND, 2, "b")] * 2)
    orphans_df = find_orphan_keys(
        facts_df,
        make_products_df(spark, [product("a")]),
        make_df(spark, [(2,)], "store_id bigint"),
    )
    plan = plan_of(orphans_df)
    assert (
        plan.index("Join")
        < plan.index("partial_count")
        < plan.rindex("Join")
        < plan.rindex("partial_count")
    )
    assert count_row_occurrences(
        orphans_df, "dimension", "key_value", "fact_rows"
    ) == Counter([("product", "b", 2), ("store", "1", 2)])


def test_deduplication_parallelism_scales_with_row_count(small_tasks, warehouse):
    rows = [fact(FIRST, store, "a") for store in range(12_000)]
    deduplicated_df = facts.deduplicate_facts(
        make_facts_df(small_tasks, rows + rows[:1] * 999), warehouse.facts
    )
    assert count_row_occurrences(deduplicated_df, "copies", "conflicting") == {
        (1, False): 11_999,
        (1000, False): 1,
    }
    rows_per_file = [
        pq.read_metadata(local_path(uri)).num_rows
        for uri in deduplicated_df.inputFiles()
    ]
    assert sum(rows_per_file) == 12_000 and max(rows_per_file) < 1000


def test_skewed_group_is_pre_aggregated_before_shuffle(small_tasks, rows_given_to):
    skewed_df = small_tasks.range(20_000).select(
        when(col("id") < 2000, col("id")).alias("key"), lit(1).alias("n")
    )
    repartition_calls = rows_given_to("repartition")
    actual = count_row_occurrences(reduce_groups(skewed_df, ["key"], {"n": F.sum}))
    assert actual == Counter([(None, 18_000), *((key, 1) for key in range(2000))])
    assert repartition_calls == [(["key", "n"], 2001)]


def test_pre_partitioned_rows_are_written_without_sort(spark, warehouse, write_plans):
    rows = [fact(SECOND, 1, "a"), fact(FIRST, 1, "a")]
    table = Table.ensure(spark, warehouse.facts, FACTS)
    table.replace_partitions(make_facts_df(spark, rows), rebalance=False)
    assert ["Sort" in plan for plan in write_plans] == [False]
    assert count_row_occurrences(table.read()) == Counter(rows)
    # This config must stay set because writes planned concurrently by other threads still depend on it.
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "128"


def test_sampling_compares_full_rows_only_for_candidates(spark, rows_given_to):
    df = spark.range(40_000).select(
        lit(1).alias("week"), col("id").cast("string").alias("text")
    )
    group_by_calls = rows_given_to("groupBy")
    assert len(count_row_occurrences(sample_per_group(df, "week", one_in=50))) == 800
    assert max(count for columns, count in group_by_calls if "text" in columns) < 1600


def test_repaired_partitions_are_written_with_zstd_without_reshuffle(
    spark, warehouse, write_plans
):
    table = facts.restore_facts(
        make_facts_df(spark, [fact(FIRST, 1, "7"), fact(SECOND, 1, " 7")]),
        warehouse.facts,
    )
    write_plans.clear()
    repairs.repair_product_codes(
        table, make_products_df(spark, [product("007")]), warehouse.code_repairs
    )
    fact_plans = [plan for plan in write_plans if "store_num" in plan]
    assert fact_plans and not any("hashpartitioning" in plan for plan in fact_plans)
    assert count_row_occurrences(table.read()) == Counter(
        [fact(FIRST, 1, "007"), fact(SECOND, 1, "007")]
    )
    file_metadata = map(
        pq.read_metadata, list_data_files(f"{warehouse.root}/tables/fact_transactions")
    )
    assert [
        metadata.row_group(0).column(0).compression for metadata in file_metadata
    ] == ["ZSTD"] * 2


def test_compaction_writes_partitions_in_parallel_without_shuffle(
    spark, warehouse, write_plans, monkeypatch
):
    weeks = [FIRST + timedelta(weeks=offset) for offset in range(3)]
    rows = [fact(week, 1, "a") for week in weeks]
    table = Table.ensure(spark, warehouse.facts, FACTS)
    for _ in range(2):
        table.append(make_facts_df(spark, rows))
    original_conf = spark.conf.getAll
    monkeypatch.setattr(compaction, "_PARTITIONS_PER_WRITE", 2)

    assert compaction.compact(table) == weeks
    assert write_plans and not any("Exchange" in plan for plan in write_plans)
    assert (
        count_row_occurrences(spark.table(table.name)) == Counter(rows * 2)
        and spark.conf.getAll == original_conf
    )
    # Files written by the same task share a file name, so distinct names imply separate tasks.
    file_names = [
        path.name
        for path in list_data_files(f"{warehouse.root}/tables/fact_transactions")
    ]
    assert len(file_names) == len(set(file_names)) == 3


def test_large_partitions_are_migrated_in_parallel_without_shuffle(
    spark, warehouse, rows_given_to
):
    weeks_df = make_facts_df(
        spark, [fact(FIRST, 1, "007"), fact(SECOND, 1, "007")]
    ).drop("store_num")
    legacy = Table.ensure(spark, warehouse.table("legacy"), FACTS, "csv")
    legacy.append(
        spark.range(10_000, numPartitions=4)
        .toDF("store_num")
        .crossJoin(broadcast(weeks_df)),
        rebalance=False,
    )
    expected = count_row_occurrences(legacy.read())
    hint_calls = rows_given_to("hint")
    for table_name in (legacy.name, f"`{warehouse.database}`.`legacy`"):
        migrated = migration.migrate_to_columnar(spark, table_name, warehouse.facts)
        assert sum(count for _, count in hint_calls) == 0
        assert (
            count_row_occurrences(migrated.read()) == expected
            and expected.total() == 20_000
        )
        file_names = [
            path.name
            for path in list_data_files(f"{warehouse.root}/tables/fact_transactions")
        ]
        assert len(file_names) == len(set(file_names)) == 2


def test_copy_compacted_shuffles_only_partitions_without_dedicated_scan(
    spark, warehouse, rows_given_to, monkeypatch
):
    stores_per_week = {FIRST: 400, SECOND: 200, date(2021, 3, 17): 4, None: 3}
    rows = [
        fact(FIRST, store, "a")[:-1] + (week,)
        for week, count in stores_per_week.items()
        for store in range(count)
    ]
    source = Table.ensure(spark, warehouse.table("legacy"), FACTS, "csv")
    source.append(make_facts_df(spark, rows).repartition(4), rebalance=False)
    target = facts.restore_facts(
        make_facts_df(spark, [fact(date(2020, 1, 1), 1, "a")]), warehouse.facts
    )
    assert spark.table(target.name).count() == 1
    max_partition_bytes = (
        compaction.partition_sizes(source).agg(F.max("bytes")).first()[0]
    )
    monkeypatch.setattr(compaction, "_LEAST_SCAN_BYTES", 1000)
    monkeypatch.setattr(compaction, "_SCANS_PER_COPY", 1)
    hint_calls = rows_given_to("hint")

    compaction.copy_compacted(source, target, file_bytes=max_partition_bytes - 1)
    assert [count for _, count in hint_calls] == [207]
    assert count_row_occurrences(spark.table(target.name)) == Counter(rows)
    file_counts = count_row_occurrences(
        compaction.partition_sizes(target), WEEK, "files"
    )
    assert file_counts == Counter([(FIRST, 2), (SECOND, 1), (date(2021, 3, 17), 1)])


def test_price_changes_use_single_shuffle_with_bounded_task_size(small_tasks, plan_of):
    prices = {FIRST: "2.00", SECOND: "3.00"}
    rows = [
        fact(week, store, "a", price=price)
        for store in range(6000)
        for week, price in prices.items()
    ]
    changes_df = base_price_changes(make_facts_df(small_tasks, rows))
    assert plan_of(changes_df).count("Exchange") == 1
    rows_per_task = count_row_occurrences(changes_df.select(spark_partition_id()))
    assert rows_per_task.total() == 6000 and max(rows_per_task.values()) < 500
