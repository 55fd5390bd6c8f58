"""Catalog metadata lookups that do not scan table data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, str_to_map


def partition_columns(spark: SparkSession, table_name: str) -> tuple[str, ...]:
    """Return the table's partition column names."""
    return tuple(
        column.name
        for column in spark.catalog.listColumns(table_name)
        if column.isPartition
    )


def partition_dates(spark: SparkSession, table_name: str, column: str) -> DataFrame:
    """Return the table's partition dates, including those of empty partitions."""
    partitions_df = spark.sql(
        "SHOW PARTITIONS IDENTIFIER(:table)", args={"table": table_name}
    )
    partition_values = str_to_map("partition", lit("/"), lit("="))
    return partitions_df.select(
        partition_values[column].try_cast("date").alias(column)
    ).dropna()
