"""Data quality range checks that validate a DataFrame in a single pass."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct

Bound = Column | Decimal | float | None


@dataclass(frozen=True)
class Between:
    """Inclusive bounds, given as literals or columns. A missing or null bound leaves that side unbounded."""

    low: Bound = None
    high: Bound = None

    def is_broken_by(self, value: Column) -> Column:
        return (value < lit(self.low)) | (value > lit(self.high))


def expect_between(
    df: DataFrame, ranges: Mapping[str, Between], by: Sequence[str] = ()
) -> DataFrame:
    """Return one validation result per group and checked column. Nulls count as missing and do not fail the check."""
    check_results = [
        struct(
            lit(name).alias("column_name"),
            count("*").alias("element_count"),
            (count("*") - count(name)).alias("missing_count"),
            count_if(bounds.is_broken_by(col(name))).alias("unexpected_count"),
        )
        for name, bounds in ranges.items()
    ]
    return (
        df.groupBy(*by)
        .agg(array(*check_results).alias("verdicts"))
        .select(*by, inline("verdicts"))
        .withColumn("success", col("unexpected_count") == 0)
    )
