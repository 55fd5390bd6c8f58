"""Price elasticity of demand per product."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, log, regr_sxx, regr_sxy

from larder.functions.sales import has_listing, safe_divide, valid_price
from larder.schemas import STORE_PRODUCT_KEY


def fit_elasticities(facts: DataFrame, min_observations: int = 30) -> DataFrame:
    """Fit the least-squares slope of ln(units) on ln(price) per product, with store fixed effects.

    Feature and display weeks are excluded because their uplift is not due to price. With store fixed
    effects, the slope is the within-store covariance divided by the within-store variance, so two aggregations
    fit all products at once. A product is dropped unless both price and units vary in at least one store.
    """
    is_eligible = (
        has_listing()
        & (col("units") > 0)
        & (col("feature") == 0)
        & (col("display") == 0)
    )
    observations = (
        facts.filter(is_eligible)
        .select(*STORE_PRODUCT_KEY, "units", valid_price().alias("price"))
        .dropna()
    )
    log_units = log("units")
    log_price = log("price")
    store_stats = observations.groupBy(*STORE_PRODUCT_KEY).agg(
        count("*").alias("rows"),
        regr_sxy(log_units, log_price).alias("co_movement"),
        regr_sxx(log_units, log_price).alias("price_movement"),
        ((F.min("price") < F.max("price")) & (F.min("units") < F.max("units"))).alias(
            "varies"
        ),
    )
    return (
        store_stats.groupBy("upc")
        .agg(
            F.sum("rows").alias("observations"),
            count("*").alias("stores"),
            safe_divide(F.sum("co_movement"), F.sum("price_movement")).alias(
                "elasticity"
            ),
            bool_or("varies").alias("varies"),
        )
        .filter(col("varies") & (col("observations") >= min_observations))
        .drop("varies")
    )
