"""Entity resolution for UPCs that refer to the same product."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    explode,
    forall,
    translate,
    trim,
)

from larder.functions.sales import normalized_upc
from larder.operators.components import connected_components
from larder.operators.groups import with_group_aggregate
from larder.operators.joins import join_lookup

IDENTIFYING_COLUMNS = ("description", "manufacturer", "product_size")


def link_aliases(products: DataFrame) -> DataFrame:
    """Return each UPC with the canonical (smallest) UPC and size of its alias group.

    UPCs are linked if they differ only in space padding and leading zeros, or if they were listed with
    the same description, manufacturer and size, ignoring surrounding spaces and ASCII case. Each group is
    a connected component of these links.
    """
    canonical_upcs = connected_components(_build_alias_edges(products)).toDF(
        "upc", "canonical_upc"
    )
    group_sizes = canonical_upcs.groupBy("canonical_upc").agg(
        (count("*") + 1).alias("group_size")
    )
    upc_mapping = (
        products.select("upc")
        .dropna()
        .distinct()
        .join(canonical_upcs, "upc", "left")
        .withColumn("canonical_upc", coalesce("canonical_upc", "upc"))
    )
    aliases = join_lookup(upc_mapping, group_sizes, "canonical_upc", "left").fillna(
        1, "group_size"
    )
    return aliases.select("upc", "canonical_upc", "group_size")


def _build_alias_edges(products: DataFrame) -> DataFrame:
    """Build an edge from each UPC to the smallest UPC with the same signature, avoiding all-pairs edges."""
    lower = string.ascii_lowercase
    upper = string.ascii_uppercase
    normalized_columns = [
        translate(trim(name), lower, upper) for name in IDENTIFYING_COLUMNS
    ]
    signatures = (
        products.dropna(subset=["upc"])
        .select(
            "upc",
            explode(array(array(normalized_upc()), array(*normalized_columns))).alias(
                "signature"
            ),
        )
        .filter(forall("signature", lambda part: part != ""))
        .distinct()
    )
    return with_group_aggregate(
        signatures, ["signature"], F.min, "upc", "first_upc"
    ).select("upc", "first_upc")
