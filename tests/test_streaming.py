"""Tests that streaming jobs produce the same table regardless of micro-batch boundaries and restarts."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from larder.plans import mart
from larder.schemas import DUMP_LINES, PRODUCTS, WEEK
from larder.sinks.tables import Table
from larder.sources.catalog import partition_columns
from larder.sources.files import BATCH_LIMIT_SETTING
from larder.sources.snapshot import STREAM_LAYOUTS, Snapshot
from larder.streaming import deliveries, dumps, facts, reports
from larder.warehouse import Warehouse
from tests.support import (
    DUMP_SCHEMA,
    count_row_occurrences,
    fact,
    make_facts_df,
    make_df,
    local_path,
    product,
    make_products_df,
)

# Maps each SQL statement name to (job function, streaming source table, additional argument names).
STREAMING_JOBS = {
    "stream_product_dumps": (
        dumps.ingest_product_dumps,
        "product_dump_lines",
        ["zones"],
    ),
    "stream_store_dumps": (dumps.ingest_store_dumps, "store_dump_lines", []),
    "stream_transaction_files": (
        deliveries.ingest_transaction_files,
        "transaction_lines",
        ["zones"],
    ),
    "stream_product_transactions": (facts.maintain_mart, "fact_history", ["products"]),
    "stream_weekly_price_range": (facts.maintain_price_ranges, "fact_history", []),
    "stream_new_reports": (reports.append_new_reports, "report_documents", []),
    "stream_report_feed_health": (reports.maintain_feed_health, "report_documents", []),
}


def delete_last_checkpoint_commit(progress_dir: str) -> None:
    """Simulate a crash after the last micro-batch was written but before it was committed to the checkpoint."""
    commits_dir = local_path(progress_dir) / "checkpoint" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def run_with_a_stop(
    spark, warehouse: Warehouse, data_dir: str, inbox: Path, name: str
) -> Table:
    """Run a job over its source table in three micro-batches, replaying the second after a simulated crash."""
    job, source, arg_names = STREAMING_JOBS[name]
    available_args = {
        "zones": warehouse.zones,
        "products": Snapshot(spark, data_dir).products,
    }
    rows = pq.read_table(f"{data_dir}/{source}.parquet")

    def ingest_batches(*batch_ids):
        for batch_id in batch_ids:
            pq.write_table(
                rows.take(pa.array(range(batch_id, len(rows), 3))),
                inbox / f"{batch_id}.parquet",
            )
        reader = spark.readStream.schema(STREAM_LAYOUTS[source].schema).option(
            "maxFilesPerTrigger", 1
        )
        extra_args = [available_args[arg_name] for arg_name in arg_names]
        return job(
            reader.parquet(str(inbox)),
            *extra_args,
            warehouse.table(name),
            warehouse.progress(name),
        )

    ingest_batches(0, 1)
    delete_last_checkpoint_commit(warehouse.progress(name))
    return ingest_batches(2)


@pytest.fixture(scope="module")
def shared_warehouse(spark) -> Warehouse:
    return Warehouse.sandbox(spark)


@pytest.fixture(scope="module")
def restarted(spark, shared_warehouse, odd_dir, tmp_path_factory):
    """Run all jobs concurrently, each with a simulated crash and restart, and return their futures by job name."""
    with ThreadPoolExecutor(len(STREAMING_JOBS)) as pool:
        return {
            name: pool.submit(
                run_with_a_stop,
                spark,
                shared_warehouse,
                odd_dir,
                tmp_path_factory.mktemp(name),
                name,
            )
            for name in STREAMING_JOBS
        }


def test_dump_lines_are_landed_exactly_once(
    spark, restarted, shared_warehouse, odd_dir
):
    landed_df = spark.read.parquet(f"{shared_warehouse.zones.landing}/product_dumps")
    assert count_row_occurrences(landed_df, *DUMP_LINES.names) == count_row_occurrences(
        Snapshot(spark, odd_dir).product_dumps
    )


def test_every_record_is_either_loaded_or_quarantined(
    spark, restarted, shared_warehouse, odd_dir
):
    key_columns = ("file_id", "line_no")
    loaded_df = restarted["stream_transaction_files"].result().read()
    quarantined_df = spark.read.parquet(
        f"{shared_warehouse.zones.quarantine}/transaction_records"
    )
    source_df = Snapshot(spark, odd_dir).deliveries.filter("line_no > 2 AND line <> ''")
    assert count_row_occurrences(loaded_df, *key_columns) + count_row_occurrences(
        quarantined_df, *key_columns
    ) == count_row_occurrences(source_df, *key_columns)


def test_dump_is_rolled_back_when_late_lines_fail_validation(
    spark, warehouse, tmp_path
):
    def ingest_lines(*lines):
        rows = [
            (upc, datetime(2021, 1, 1, hour), f"{upc}\ta\tb\tc\td\t{size}")
            for upc, hour, size in lines
        ]
        make_df(spark, rows, DUMP_SCHEMA).write.mode("append").parquet(str(tmp_path))
        stream_df = spark.readStream.schema(DUMP_SCHEMA).parquet(str(tmp_path))
        table = dumps.ingest_product_dumps(
            stream_df, warehouse.zones, warehouse.products, warehouse.progress("d")
        )
        return sorted(count_row_occurrences(table.read(), "upc").elements())

    assert ingest_lines((1, 9, "1 LT"), (2, 10, "1 LT"), (3, 10, "2 LT")) == ["2", "3"]
    assert ingest_lines((4, 10, "9 LT")) == ["1"]
    assert ingest_lines((5, 9, "1LT")) == []


def test_invalid_first_dump_leaves_dimension_unchanged(spark, warehouse, tmp_path):
    dimension = Table.ensure(spark, warehouse.products, PRODUCTS)
    dimension.append(make_df(spark, [product("1", size=None)], PRODUCTS.schema))
    make_df(spark, [(1, datetime(2021, 1, 1), "short")], DUMP_SCHEMA).write.mode(
        "append"
    ).parquet(str(tmp_path))
    stream_df = spark.readStream.schema(DUMP_SCHEMA).parquet(str(tmp_path))
    dumps.ingest_product_dumps(
        stream_df, warehouse.zones, dimension.name, warehouse.progress("dumps")
    )
    assert count_row_occurrences(dimension.read(), "upc") == {"1": 1}


def test_dump_is_not_republished_over_newer_refresh(spark, warehouse, tmp_path):
    def append_dump(hour, size):
        line = (hour, datetime(2021, 1, 1, hour), f"dumped\ta\tb\tc\td\t{size}")
        make_df(spark, [line], DUMP_SCHEMA).write.mode("append").parquet(str(tmp_path))

    def run_stream():
        stream_df = spark.readStream.schema(DUMP_SCHEMA).parquet(str(tmp_path))
        return dumps.ingest_product_dumps(
            stream_df, warehouse.zones, warehouse.products, warehouse.progress("dumps")
        )

    append_dump(9, "1 LT")
    run_stream().replace(
        make_df(spark, [product("refreshed", size=None)], PRODUCTS.schema)
    )
    assert count_row_occurrences(run_stream().read(), "upc") == {"refreshed": 1}
    append_dump(10, "9 LT")
    assert count_row_occurrences(run_stream().read(), "upc") == {"refreshed": 1}


def test_streaming_and_batch_jobs_share_mart_table(spark, warehouse, tmp_path):
    session = spark.newSession()
    progress_dir = warehouse.progress("mart")
    session.conf.set(BATCH_LIMIT_SETTING, "1")
    week1, week2 = date(2021, 3, 3), date(2021, 3, 10)
    rows = [fact(week1, 1, "a", 1), fact(week1, 2, "a", 2), fact(week2, 1, "a", 3)]
    products_df = make_products_df(session, [product("a")])
    table = mart.append_product_transactions(
        make_facts_df(session, rows[:1]), products_df, date(2021, 3, 4), warehouse.mart
    )
    for row in rows[1:]:
        make_facts_df(session, [row]).write.mode("append").parquet(
            f"{tmp_path}/fact_history.parquet"
        )

    for _ in range(2):
        facts.maintain_mart(
            Snapshot(session, str(tmp_path), streaming=True).facts,
            products_df,
            table.name,
            progress_dir,
        )
        assert count_row_occurrences(table.read(), WEEK, "units") == {
            (week1, 1): 1,
            (week1, 2): 1,
            (week2, 3): 1,
        }
        assert (local_path(progress_dir) / "checkpoint" / "commits" / "1").exists()
        delete_last_checkpoint_commit(progress_dir)

    mart.backfill_product_transactions(
        make_facts_df(session, rows[1:]), products_df, table.name
    )
    assert count_row_occurrences(table.read(), WEEK, "units") == {
        (week1, 2): 1,
        (week2, 3): 1,
    }
    assert partition_columns(spark, table.name) == (WEEK,)


def test_new_stream_rejects_table_with_rows_from_another_writer(
    spark, warehouse, odd_dir
):
    table = Table.ensure(spark, warehouse.table("published"), reports.PUBLISHED_REPORTS)
    table.append(make_df(spark, [("A", None, 1, 1, 1)], table.layout.schema))
    with pytest.raises(ValueError, match="table of its own"):
        reports.append_new_reports(
            Snapshot(spark, odd_dir, True).documents,
            table.name,
            warehouse.progress("reports"),
        )
