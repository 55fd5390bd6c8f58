"""Queries that apply the generic operators to the tables in a snapshot directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.functions.sizes import MAX_LITRES, MIN_LITRES, split_size, to_litres
from larder.operators import expectations
from larder.operators.columns import cast_to_types, map_column
from larder.schemas import STORES
from larder.sources.dumps import decode_lines, with_litres
from larder.sources.snapshot import Snapshot


def map_column_with_user_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a user-supplied function to the sixth product column, leniently converting sizes to litres."""
    products = Snapshot(spark, data_dir).products
    return map_column(
        products, 5, lambda size: to_litres(*split_size(size)), "double", takes="column"
    )


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every store dump line by position and cast it to the store dimension schema."""
    stores = decode_lines(Snapshot(spark, data_dir).store_dumps, STORES.names)
    return cast_to_types(stores, STORES.types).select("line_id", *STORES.names)


def expect_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every source product's volume in litres is within the plausible range of pack sizes."""
    products = with_litres(Snapshot(spark, data_dir).products)
    return expectations.expect_between(
        products, {"litres": expectations.Between(MIN_LITRES, MAX_LITRES)}
    )
