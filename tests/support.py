"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Iterable, Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from larder.functions.dates import label_of_week
from larder.schemas import (
    DELIVERED_LINES,
    DOCUMENTS,
    DUMP_LINES,
    FACTS,
    PRODUCTS,
    text_schema,
)
from larder.sources.deliveries import REQUIRED_HEADERS

HEADER = ",".join(REQUIRED_HEADERS)
LINES_SCHEMA = DELIVERED_LINES.schema
DUMP_SCHEMA = DUMP_LINES.schema
DOCUMENT_SCHEMA = DOCUMENTS.schema


def make_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Build a DataFrame from rows via Arrow, so that reading it needs no Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def fact(
    week: date,
    store: int | None,
    upc: str | None,
    units: int | None = 1,
    price="2.00",
    **others,
) -> tuple:
    price = None if price is None else Decimal(price)
    spend = None if None in (price, units) else price * units
    values = (
        label_of_week(week),
        store,
        upc,
        units,
        1,
        1,
        spend,
        price,
        price,
        0,
        0,
        0,
        week,
    )
    return tuple({**dict(zip(FACTS.names, values)), **others}.values())


def make_facts_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, rows, FACTS.schema)


def product(
    upc: str | None,
    description: str | None = "TEA",
    size: str | None = "1 LT",
    **others,
) -> tuple:
    values = (upc, description, "MAKER", "DRINKS", "HOT", size)
    return tuple({**dict(zip(PRODUCTS.names, values)), **others}.values())


def make_products_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, rows, text_schema(PRODUCTS.names))


def make_record(week: date | str, store: object, upc: str, units: object = 1) -> str:
    label = week if isinstance(week, str) else label_of_week(week)
    return f"{label},{store},{upc},{units},1,1,2.00,2.00,2.00,0,0,0"


def make_delivery(
    file_id: int, records: Iterable[str], header: str = HEADER
) -> list[tuple]:
    """Build one row per line of a delivered file. Arrival time increases with ``file_id``."""
    arrived_at = datetime(2021, 6, 1, file_id)
    return [
        (file_id, line_no, arrived_at, line)
        for line_no, line in enumerate(["Title", header, *records], 1)
    ]


def make_documents_df(
    spark: SparkSession, bodies: Iterable[dict | str | None], first_id: int = 0
) -> DataFrame:
    texts = [
        body if isinstance(body, str | None) else json.dumps(body) for body in bodies
    ]
    return make_df(
        spark,
        [(n, datetime(2021, 6, 1), text) for n, text in enumerate(texts, first_id)],
        DOCUMENT_SCHEMA,
    )


def make_reports_df(spark: SparkSession, reports: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame of fetched reports from (update time, area, total cases, new cases) tuples."""
    return make_documents_df(
        spark,
        (
            dict(zip(("UpdateDate", "Area", "TotalCases", "NewCases"), report))
            for report in reports
        ),
    )


def assert_rows(df: DataFrame, *expected: tuple) -> None:
    """Assert that ``df`` has exactly the ``expected`` rows, in any order. Floats are compared with a tolerance."""
    unmatched_rows = [tuple(row) for row in df.collect()]
    for row in expected:
        expected_row = tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        assert expected_row in unmatched_rows, f"{row} is not among {unmatched_rows}"
        unmatched_rows.remove(expected_row)
    assert not unmatched_rows, f"unexpected rows: {unmatched_rows}"


def count_row_occurrences(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each distinct row. Single-column rows are keyed by their scalar value."""
    rows = (df.select(*columns) if columns else df).collect()
    return Counter(row[0] if len(row) == 1 else tuple(row) for row in rows)


def local_path(uri: str) -> Path:
    return Path(urlparse(uri).path)


def list_scratch_files(spark: SparkSession) -> set[Path]:
    """Return the Parquet files in the shared checkpoint directory, excluding sandbox warehouses."""
    subdirs = local_path(spark.conf.get("spark.checkpoint.dir")).iterdir()
    return {
        path
        for subdir in subdirs
        if not subdir.name.startswith("sandbox")
        for path in subdir.rglob("*.parquet")
    }


def list_data_files(directory: str) -> list[Path]:
    return sorted(local_path(directory).rglob("part-*"))


def read_text_lines(directory: str) -> list[str]:
    return [
        line
        for path in list_data_files(directory)
        for line in path.read_text(encoding="utf-8").splitlines()
    ]


def run_duckdb_sql(data_dir: str, sql: str) -> pa.Table:
    """Run ``sql`` in DuckDB, with each snapshot table registered as a view."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order. Floats are compared with a tolerance."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_columns.__contains__)
    ]
    for actual_row, expected_row in zip(
        actual.sort_by(sort_keys).to_pylist(), expected.sort_by(sort_keys).to_pylist()
    ):
        within_tolerance = {
            name: expected_row[name]
            for name in float_columns
            if _is_close(actual_row[name], expected_row[name])
        }
        assert {
            **actual_row,
            **within_tolerance,
        } == expected_row, f"got {actual_row}, expected {expected_row}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"got {actual.num_rows} rows, expected {expected.num_rows}"


def _is_close(actual: float | None, expected: float | None) -> bool:
    return None not in (actual, expected) and math.isclose(
        actual, expected, rel_tol=1e-9, abs_tol=1e-12
    )
