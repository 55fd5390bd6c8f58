"""Product hierarchy lookups with one row per UPC, so duplicate product rows cannot fan out sales in a join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_product_groups(products: DataFrame, level_col: str) -> DataFrame:
    """Return the minimum non-null ``level_col`` (e.g. ``category``) per UPC, excluding UPCs that have none."""
    return (
        products.dropna(subset=["upc", level_col])
        .groupBy("upc")
        .agg(F.min(level_col).alias(level_col))
    )
