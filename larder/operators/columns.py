"""Column-level DataFrame transformations."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping
from typing import Any, Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    from_json,
    inline,
    lit,
    pandas_udf,
    to_json,
    udf,
)
from pyspark.sql.types import DataType, StructField, StructType

from larder.formats import CORRUPT_RECORD_OPTIONS
from larder.functions.casts import lenient_cast
from larder.schemas import text_schema


def quoted(name: str) -> str:
    """Quote a column name with backticks so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression in the mapping with its key."""
    return [column.alias(name) for name, column in columns.items()]


def collection_literal(value: list | dict, data_type: str) -> Column:
    """Build an array or map from a single literal, which is much faster than one literal per element."""
    return from_json(lit(json.dumps(value)), data_type)


def spread(string_map: Column, fields: Mapping[str, StructField]) -> Column:
    """Expand a string map into one typed column per key in ``fields``, using a single expression for all of them."""
    string_struct = from_json(
        to_json(string_map), text_schema(fields), CORRUPT_RECORD_OPTIONS
    )
    return inline(array(string_struct.try_cast(StructType(list(fields.values())))))


def struct_to_map(string_struct: Column) -> Column:
    """Convert a struct of strings to a map keyed by field name; the inverse of ``spread``."""
    return from_json(
        to_json(string_struct, {"ignoreNullFields": "false"}), "map<string, string>"
    )


def cast_to_types(df: DataFrame, types: Mapping[str, DataType]) -> DataFrame:
    """Cast string columns to the given types. Invalid numbers become null and overlong strings are truncated."""
    return df.withColumns(
        {name: lenient_cast(col(name), data_type) for name, data_type in types.items()}
    )


def with_pushdown_barrier(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column that downstream filters can reference without recomputing it.

    Predicate pushdown inlines a projected expression into the filter once per reference. Emitting the
    column from a generator prevents this, because Spark cannot push the filter below it.
    """
    return df.withColumn(name, expr).withColumn(name, explode(array(quoted(name))))


def map_column(
    df: DataFrame,
    position: int,
    func: Callable[[Any], Any],
    result_type: DataType | str,
    takes: Literal["column", "series", "value"] = "value",
) -> DataFrame:
    """Apply ``func`` to the column at zero-based ``position``, preserving its name and position.

    ``takes`` selects the input type, fastest first: a Spark ``column`` (no Python on the executors), a pandas
    ``series`` per batch, or a single ``value`` with ``None`` for null. The last two run as UDFs: only this column
    is serialized to Python, and the function's dependencies must be importable on the executors.
    """
    transforms = {
        "column": lambda column: func(column).cast(result_type),
        "series": lambda column: pandas_udf(lambda series: func(series), result_type)(
            column
        ),
        "value": lambda column: udf(
            lambda value: func(value), result_type, useArrow=True
        )(column),
    }
    if takes not in transforms:
        raise ValueError(f"A function takes one of {list(transforms)}, not {takes!r}")
    renamed_df = df.toDF(*(f"column_{index}" for index in range(len(df.columns))))
    target = renamed_df.columns[position]
    return renamed_df.withColumn(target, transforms[takes](col(target))).toDF(
        *df.columns
    )
