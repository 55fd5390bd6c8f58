"""A price index for comparing stores with different product assortments."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

from larder.functions.sales import has_listing, is_sale
from larder.operators.joins import choose_join
from larder.schemas import STORE_PRODUCT_KEY
from larder.storage import checkpoint, materialize


def store_price_levels(facts: DataFrame, iterations: int = 10) -> DataFrame:
    """Compute each store's price level with the Geary-Khamis method, normalized to a mean of 1.

    Starting from equal levels, two updates alternate. A product's chain price is its spend per unit after
    deflating by store price level. A store's level is its spend divided by the value of its units at chain prices.
    """
    if iterations < 1:
        raise ValueError("At least one iteration is needed")
    listings = materialize(
        facts.filter(has_listing() & is_sale())
        .groupBy(*STORE_PRODUCT_KEY)
        .agg(
            F.sum("units").alias("units"),
            F.sum(col("spend").cast("double")).alias("spend"),
        ),
        "listing-sales",
    )

    # Choose both join strategies in the first iteration, since the lookup tables do not change size afterwards.
    price_join = choose_join(
        listings, _compute_chain_prices(listings.withColumn("level", lit(1.0))), "upc"
    )
    level_join = choose_join(
        listings, _compute_price_levels(price_join(listings)), "store_num"
    )
    for _ in range(iterations - 1):
        price_join = replace(
            price_join, lookup=_compute_chain_prices(level_join(listings))
        )
        level_join = replace(
            level_join, lookup=checkpoint(_compute_price_levels(price_join(listings)))
        )

    levels = level_join.lookup
    mean_level = levels.agg(avg("level")).first()[0]
    return levels.select(
        "store_num", "products", (col("level") / lit(mean_level)).alias("price_level")
    )


def _compute_chain_prices(listings: DataFrame) -> DataFrame:
    price = F.sum(col("spend") / col("level")) / F.sum("units")
    return listings.groupBy("upc").agg(price.alias("chain_price"))


def _compute_price_levels(listings: DataFrame) -> DataFrame:
    level = F.sum("spend") / F.sum(col("units") * col("chain_price"))
    return listings.groupBy("store_num").agg(
        count("*").alias("products"), level.alias("level")
    )
