"""Migrate a table from delimited text to Parquet."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DateType

from larder.schemas import TableLayout
from larder.sinks.compaction import copy_compacted
from larder.sinks.tables import Table
from larder.sources.catalog import partition_columns

_MAX_ERROR_EXAMPLES = 10


class MigrationMismatch(RuntimeError):
    """Raised when the source and target row counts differ in any partition."""


def migrate_to_columnar(spark: SparkSession, source: str, target: str) -> Table:
    """Copy the catalog table ``source`` to the Parquet table ``target``, preserving its schema and partitioning."""
    if source.lower() == target.lower():
        raise ValueError(f"Cannot migrate {source} onto itself")
    source_df = spark.table(source)
    partition_by = partition_columns(spark, source)
    layout = TableLayout(
        {field.name: field.dataType for field in source_df.schema}, partition_by
    )
    target_table = Table.ensure(spark, target, layout)
    if partitioned_source := _get_date_partitioned_table(spark, source, layout):
        copy_compacted(partitioned_source, target_table)
    else:
        target_table.replace(source_df)
    require_equal_counts(source_df, target_table.read(), partition_by)
    return target_table


def require_equal_counts(
    source_df: DataFrame, target_df: DataFrame, partition_by: Sequence[str]
) -> None:
    """Raise ``MigrationMismatch`` unless the source and target row counts match in every partition."""
    target_rows = target_df.select(*partition_by, lit(1).alias("sign"))
    source_rows = source_df.select(*partition_by, lit(-1).alias("sign"))
    count_diffs = (
        target_rows.union(source_rows)
        .groupBy(*partition_by)
        .agg(F.sum("sign").alias("surplus_rows"))
    )
    if examples := count_diffs.filter(col("surplus_rows") != 0).take(
        _MAX_ERROR_EXAMPLES
    ):
        raise MigrationMismatch(
            f"Row counts differ, for example: {[row.asDict() for row in examples]}"
        )


def _get_date_partitioned_table(
    spark: SparkSession, name: str, layout: TableLayout
) -> Table | None:
    """Return the table if it is date-partitioned and in Spark's session catalog, otherwise ``None``.

    The partition sizes of such a table can be measured by listing its files.
    """
    if [layout.types[column] for column in layout.partition_by] != [DateType()]:
        return None
    metadata = spark.catalog.getTable(name)
    return (
        Table(spark, f"{metadata.database}.{metadata.name}", layout)
        if metadata.catalog == "spark_catalog"
        else None
    )
