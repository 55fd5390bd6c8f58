"""Parse the hourly product and store table dumps from rows with raw text in a ``line`` column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, size

from larder.functions.dump_text import decode_line
from larder.functions.sizes import size_status, split_size, to_litres
from larder.operators.columns import with_pushdown_barrier


def decode_lines(lines_df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Add the leading fields of each line as string columns, and the total number of fields as ``field_count``.

    Missing fields are null and extra fields are ignored.
    """
    decoded_df = with_pushdown_barrier(lines_df, "fields", decode_line(col("line")))
    field_columns = [
        get("fields", position).alias(name)
        for position, name in enumerate(column_names)
    ]
    return decoded_df.select(
        *lines_df.columns, *field_columns, size("fields").alias("field_count")
    )


def with_litres(products_df: DataFrame) -> DataFrame:
    """Parse ``product_size`` and add the ``amount``, ``unit``, unrounded ``litres`` and ``status`` columns."""
    amount, unit = split_size(col("product_size"))
    split_df = products_df.withColumns({"amount": amount, "unit": unit})
    converted_df = with_pushdown_barrier(
        split_df, "litres", to_litres(col("amount"), col("unit"))
    )
    return converted_df.withColumn("status", size_status(col("unit"), col("litres")))
