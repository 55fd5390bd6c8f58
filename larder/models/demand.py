"""A demand model that forecasts weekly units from planned prices and promotions.

ln(units) is modelled as a store-product fixed effect plus chain-wide effects of the discount and promotion
flags. The fixed effects stay in a DataFrame; only the small system of normal equations is solved on the driver.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, exp, least, lit, log, when

from larder.functions.sales import PROMOTION_FLAGS, has_listing, safe_divide
from larder.operators.columns import alias_columns
from larder.operators.joins import join_lookup
from larder.schemas import STORE_PRODUCT_KEY, WEEK
from larder.storage import checkpoint

# A shelf price that differs from the base price by more than this factor is treated as a data entry error.
MAX_PRICE_FACTOR = 5

# A small L2 penalty keeps the system solvable when a feature has zero variance.
RIDGE_PENALTY = 1e-3

_MAX_LOG_UNITS = math.log(2**31)


@dataclass(frozen=True)
class DemandModel:
    """Coefficients for ln(units) (``effects``), plus the intercept (``level``) and mean units (``naive_units``) per listing."""

    effects: Mapping[str, float]
    listings: DataFrame

    @classmethod
    def fit(cls, history: DataFrame) -> DemandModel:
        """Fit least squares on within-listing variation, so product popularity does not confound the coefficients."""
        features = _feature_columns()
        variables = [*features, "log_units"]
        train_df = _filter_sales(history).select(
            *STORE_PRODUCT_KEY,
            "units",
            *alias_columns(features),
            log("units").alias("log_units"),
        )
        means = checkpoint(
            train_df.groupBy(*STORE_PRODUCT_KEY).agg(
                count("*").alias("rows"),
                *(avg(name).alias(name) for name in ("units", *variables)),
            )
        )
        within_scatter = _cross_products(train_df, variables, lit(1)) - _cross_products(
            means, variables, col("rows")
        )
        slopes = np.linalg.solve(
            within_scatter[:-1, :-1] + RIDGE_PENALTY * np.eye(len(features)),
            within_scatter[:-1, -1],
        )
        coefficients = dict(zip(features, slopes.tolist()))
        intercept = col("log_units") - sum(
            col(name) * coef for name, coef in coefficients.items()
        )
        return cls(
            coefficients,
            means.select(
                *STORE_PRODUCT_KEY,
                col("units").alias("naive_units"),
                intercept.alias("level"),
            ),
        )

    def predict(self, plan: DataFrame) -> DataFrame:
        """Add ``naive_units`` and ``predicted_units`` to ``plan``, dropping listings not seen in training.

        The forecast is the median of the fitted distribution, which minimises the absolute error.
        """
        log_units = col("level") + sum(
            value * self.effects[name] for name, value in _feature_columns().items()
        )
        prediction = exp(least(log_units, lit(_MAX_LOG_UNITS))).alias("predicted_units")
        return join_lookup(plan, self.listings, STORE_PRODUCT_KEY).select(
            *plan.columns, "naive_units", prediction
        )


def backtest(facts: DataFrame, first_week: date) -> DataFrame:
    """Train on the weeks before ``first_week`` and return forecast and actual units for the remaining weeks."""
    model = DemandModel.fit(facts.filter(col(WEEK) < first_week))
    forecast = model.predict(_filter_sales(facts).filter(col(WEEK) >= first_week))
    return forecast.select(
        *STORE_PRODUCT_KEY, WEEK, "units", "naive_units", "predicted_units"
    )


def _filter_sales(facts: DataFrame) -> DataFrame:
    return facts.filter(has_listing() & (col("units") > 0))


def _feature_columns() -> dict[str, Column]:
    """Return the feature expressions. Null or implausible values count as no discount or no promotion."""
    relative_price = safe_divide("price", "base_price")
    is_plausible = relative_price.between(1 / MAX_PRICE_FACTOR, MAX_PRICE_FACTOR)
    flags = {
        f"is_{flag}": col(flag).eqNullSafe(1).cast("double") for flag in PROMOTION_FLAGS
    }
    return {
        "log_relative_price": when(is_plausible, log(relative_price)).otherwise(0.0),
        **flags,
        "is_feature_display": flags["is_feature"] * flags["is_display"],
    }


def _cross_products(
    df: DataFrame, variables: Sequence[str], weight: Column
) -> np.ndarray:
    """Compute the weighted Gram matrix (X'WX) of ``variables``."""
    upper_idx = np.triu_indices(len(variables))
    sums = [
        F.sum(weight * col(variables[i]) * col(variables[j]))
        for i, j in zip(*upper_idx)
    ]
    matrix = np.zeros((len(variables), len(variables)))
    matrix[upper_idx] = [value or 0.0 for value in df.agg(*sums).first()]
    return matrix + np.triu(matrix, 1).T
