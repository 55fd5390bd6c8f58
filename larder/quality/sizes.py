"""Product size validation that every product dump must pass before it is published."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from larder.functions.sizes import (
    MALFORMED,
    MAX_LITRES,
    MIN_LITRES,
    UNKNOWN_UNIT,
    is_implausible,
)


class SizeCheckFailed(ValueError):
    """Raised when product sizes are malformed or out of range. ``verdict`` holds the counts."""

    def __init__(self, result: Row):
        self.verdict = result
        super().__init__(
            f"of {result.element_count} sizes, {result.malformed_count} are malformed and "
            f"{result.unexpected_count} lie outside {MIN_LITRES} to {MAX_LITRES} litres"
        )


def check_product_sizes(products: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Validate sizes using the ``litres`` and ``status`` columns, returning counts and a ``success`` flag.

    Litres are checked before rounding. Unknown units count as missing and pass. An empty table also passes.
    """
    counts = products.groupBy(*by).agg(
        count("*").alias("element_count"),
        count_if(col("status") == MALFORMED).alias("malformed_count"),
        count_if(col("status") == UNKNOWN_UNIT).alias("missing_count"),
        count_if(is_implausible(col("litres"))).alias("unexpected_count"),
        F.min("litres").alias("min_litres"),
        F.max("litres").alias("max_litres"),
    )
    return counts.withColumn(
        "success", col("malformed_count") + col("unexpected_count") == 0
    )


def require_valid_sizes(products: DataFrame) -> None:
    """Raise ``SizeCheckFailed`` if any product fails the size check."""
    result = check_product_sizes(products).first()
    if not result.success:
        raise SizeCheckFailed(result)
