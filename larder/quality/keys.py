"""Referential integrity and uniqueness checks for the join keys between facts and dimensions.

Facts are aggregated by key before they are joined to a dimension, so hot keys cannot skew the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit

from larder.schemas import WEEK


def find_orphan_keys(
    facts: DataFrame, products: DataFrame, stores: DataFrame
) -> DataFrame:
    """Find product codes and store numbers in the facts that the dimensions lack, with the affected sales."""
    return _find_orphans(facts, "upc", "product", products.select("upc")).union(
        _find_orphans(facts, "store_num", "store", stores.select("store_id"))
    )


def find_duplicate_keys(
    facts: DataFrame, products: DataFrame, stores: DataFrame
) -> DataFrame:
    """Find duplicate dimension keys and count the extra fact rows they produce through join fan-out.

    ``versions`` is the number of distinct rows for a key; 1 means they are exact duplicates.
    """
    return _find_duplicates(facts, "upc", "product", products, "upc").union(
        _find_duplicates(facts, "store_num", "store", stores, "store_id")
    )


def _find_orphans(
    facts: DataFrame, fact_key: str, dimension_name: str, dimension_keys: DataFrame
) -> DataFrame:
    key_stats = (
        facts.dropna(subset=[fact_key])
        .groupBy(fact_key)
        .agg(
            count("*").alias("fact_rows"),
            F.sum("spend").alias("spend"),
            F.min(WEEK).alias("first_week"),
            F.max(WEEK).alias("last_week"),
        )
    )
    # Use a left join: Spark would push an anti join below the aggregation, sending all rows of a hot key to one task.
    joined = key_stats.join(
        dimension_keys.toDF(fact_key).distinct().withColumn("is_known", lit(True)),
        fact_key,
        "left",
    )
    return _label_findings(
        joined.filter(isnull("is_known")).drop("is_known"), fact_key, dimension_name
    )


def _find_duplicates(
    facts: DataFrame,
    fact_key: str,
    dimension_name: str,
    dimension: DataFrame,
    dimension_key: str,
) -> DataFrame:
    duplicate_keys = (
        dimension.dropna(subset=[dimension_key])
        .groupBy(*dimension.columns)
        .count()
        .groupBy(col(dimension_key).alias(fact_key))
        .agg(F.sum("count").alias("dimension_rows"), count("*").alias("versions"))
        .filter(col("dimension_rows") > 1)
    )
    fact_counts = facts.groupBy(fact_key).agg(count("*").alias("fact_rows"))
    joined = duplicate_keys.join(fact_counts, fact_key, "left").fillna(0, "fact_rows")
    surplus_rows = col("fact_rows") * (col("dimension_rows") - 1)
    return _label_findings(
        joined.withColumn("surplus_rows", surplus_rows), fact_key, dimension_name
    )


def _label_findings(
    findings: DataFrame, fact_key: str, dimension_name: str
) -> DataFrame:
    label_columns = [
        lit(dimension_name).alias("dimension"),
        col(fact_key).cast("string").alias("key_value"),
    ]
    return findings.select(*label_columns, "*").drop(fact_key)
