"""Approximate frequent values (heavy hitters), computed with fixed-size sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, inline, lit, spark_partition_id

MERGE_PARTITIONS = 256


def frequent_values(
    df: DataFrame, column: Column, min_share: float, max_items_tracked: int
) -> DataFrame:
    """Return each non-null ``value`` whose ``estimated_rows`` is at least ``min_share`` of the non-null ``total_rows``.

    The estimation error is at most about ``3 / max_items_tracked`` of all rows. Sketches are merged in two stages,
    so no single task receives a sketch from every input partition.
    """
    sketch = expr(f"approx_top_k_accumulate(value, {max_items_tracked})")
    partial_sketches = (
        df.filter(column.isNotNull())
        .select(
            column.alias("value"),
            (spark_partition_id() % MERGE_PARTITIONS).alias("merger"),
        )
        .groupBy("merger")
        .agg(sketch.alias("summary"), count("*").alias("rows"))
    )
    top_k = expr(
        f"approx_top_k_estimate(approx_top_k_combine(summary, {max_items_tracked}), {int(2 / min_share)})"
    )
    # Group by a constant so empty input returns no rows; a global aggregate would fail with no sketches to merge.
    return (
        partial_sketches.groupBy(lit("all"))
        .agg(top_k.alias("top"), F.sum("rows").alias("total_rows"))
        .select(inline("top").alias("value", "estimated_rows"), "total_rows")
        .filter(col("estimated_rows") >= min_share * col("total_rows"))
    )
