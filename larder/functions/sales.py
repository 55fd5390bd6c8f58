"""Fact table column expressions shared by the checks, reports and models."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_replace,
    trim,
    try_divide,
    when,
)

from larder.schemas import SHELF_PRICE

# Bounds for prices that are plausible and fit the mart's price type.
MIN_PRICE = Decimal("0.01")
MAX_PRICE = Decimal("99999999.99")

PROMOTION_FLAGS = ("feature", "display", "tpr_only")


def valid_price() -> Column:
    """Return the shelf price if it is in the valid range, otherwise null."""
    return _price_between(MIN_PRICE, MAX_PRICE)


def mart_price() -> Column:
    """Return the shelf price if it fits the mart's narrower type, otherwise null."""
    return _price_between(-MAX_PRICE, MAX_PRICE)


def has_listing() -> Column:
    """Return whether the store and product keys are both non-null."""
    return col("store_num").isNotNull() & col("upc").isNotNull()


def normalized_upc() -> Column:
    """Trim the product code, then strip its leading zeros."""
    return regexp_replace(trim("upc"), r"\A0+", "")


def is_sale() -> Column:
    """Return whether units and spend are both positive, which excludes returns and weeks with no sales."""
    return (col("units") > 0) & (col("spend") > 0)


def is_promoted() -> Column:
    """Return whether any promotion flag is 1. The result is never null."""
    return coalesce(lit(1).isin(*map(col, PROMOTION_FLAGS)), lit(False))


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return coalesce(F.sum(column), lit(0))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null for a zero denominator. Wide decimals would keep only six decimal places."""
    dividend, divisor = (
        col(arg) if isinstance(arg, str) else arg for arg in (numerator, denominator)
    )
    return try_divide(dividend.cast("double"), divisor.cast("double"))


def _price_between(min_price: Decimal, max_price: Decimal) -> Column:
    return when(col("price").between(min_price, max_price), col("price")).cast(
        SHELF_PRICE
    )
