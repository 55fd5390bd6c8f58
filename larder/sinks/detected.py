"""CSV ingestion into tables, with schema inference and schema evolution.

Inference scans every value and picks a type only if the conversion is lossless: a code such as ``007`` or ``12E3``
stays a string, and a number that exceeds double precision becomes a decimal. New columns are added as they appear
in the data, but existing columns never change type, since that would require rewriting the table. Later values
that do not match the column type are stored as JSON in ``unfit_values``.

Records are represented as maps from column name to value, so the expression count does not grow with the schema.
"""

from __future__ import annotations

import enum
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_position,
    bit_or,
    coalesce,
    col,
    create_map,
    get,
    lit,
    lower,
    map_concat,
    map_filter,
    map_from_entries,
    nullif,
    octet_length,
    posexplode,
    struct,
    substring_index,
    to_json,
    transform,
    transform_keys,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    TimestampNTZType,
)

from larder.functions.casts import matches
from larder.functions.csv_text import UNNAMED_PREFIX, default_column_name
from larder.operators.columns import collection_literal, spread
from larder.schemas import TableLayout
from larder.sinks.tables import Table
from larder.sources.lines import read_csv_records
from larder.storage import ScratchSpace

TYPE_MISMATCH_COLUMN = "unfit_values"

_DOUBLE_DIGITS = 15
_DECIMAL_DIGITS = 38
_INTEGER = r"0|-?[1-9][0-9]*"
_FRACTION = r"-?(0|[1-9][0-9]*)\.[0-9]+"
# Without a decimal point or a sign, an E between digits is more likely part of a code than an exponent.
_SCIENTIFIC = (
    rf"-?[0-9](\.[0-9]{{1,{_DOUBLE_DIGITS - 1}}}[eE][+-]?|[eE][+-])[0-9]{{1,2}}"
)
_DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP = rf"{_DATE}[ T][0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}}(\.[0-9]{{1,6}})?)?"


class InferredType(enum.IntFlag):
    """The inferred type of a cell. Flags are combined to describe all types observed in a column."""

    INTEGER = enum.auto()
    LONG_INTEGER = enum.auto()
    FRACTION = enum.auto()
    LONG_NUMBER = enum.auto()
    SCIENTIFIC = enum.auto()
    BOOLEAN = enum.auto()
    DATE = enum.auto()
    TIMESTAMP = enum.auto()
    TEXT = enum.auto()


# The inferred types that each Spark type can represent, narrowest type first.
_COMPATIBLE_TYPES = {
    LongType: InferredType.INTEGER | InferredType.LONG_INTEGER,
    DoubleType: InferredType.INTEGER | InferredType.FRACTION | InferredType.SCIENTIFIC,
    DecimalType: InferredType.INTEGER
    | InferredType.LONG_INTEGER
    | InferredType.FRACTION
    | InferredType.LONG_NUMBER,
    BooleanType: InferredType.BOOLEAN,
    DateType: InferredType.DATE,
    TimestampNTZType: InferredType.DATE | InferredType.TIMESTAMP,
    StringType: ~InferredType(0),
}


@dataclass
class _ColumnProfile:
    """A column's observed value types and maximum digit counts before and after the decimal point."""

    spellings: list[str]
    kinds: InferredType = InferredType(0)
    digits: int = 0
    places: int = 0

    @property
    def name(self) -> str:
        return self.spellings[0]

    def new_type(self, declared_type: DataType | None) -> DataType:
        if not self.kinds or declared_type == StringType():
            return declared_type or StringType()
        candidates = (
            (
                DecimalType(_DECIMAL_DIGITS, self.places)
                if type_cls is DecimalType
                else type_cls()
            )
            for type_cls in _COMPATIBLE_TYPES
        )
        return next(dtype for dtype in candidates if self.all_fit(dtype))

    def all_fit(self, dtype: DataType) -> bool:
        if isinstance(dtype, DecimalType) and (
            self.places > dtype.scale or self.digits > dtype.precision - dtype.scale
        ):
            return False
        return self.kinds in _COMPATIBLE_TYPES.get(type(dtype), InferredType(0))


def append_csv(
    spark: SparkSession, folder: str, table_name: str, line_breaks: bool = True
) -> Table:
    """Append a folder of CSV files to ``table_name``, creating the table or adding columns as needed.

    Each file has its own header, and column names are case-insensitive. Columns with missing or duplicate names
    get positional names. For files with unbalanced quotes, disable ``line_breaks`` to disallow multiline values.
    """
    records_df = read_csv_records(spark, folder, line_breaks, _sanitize_header)

    def to_map_entry(cell: Column, position: Column) -> Column:
        name = get("header", position)
        return when(
            name.isNotNull() | (cell != ""),
            struct(coalesce(name, default_column_name(position)), cell),
        )

    cells = map_from_entries(array_compact(transform("cells", to_map_entry)))
    with ScratchSpace(spark) as scratch:
        target, aligned_df = evolve_schema_and_align(
            scratch.keep(records_df.select(cells.alias("cells"))), table_name
        )
        target.append(aligned_df)
    return target


def evolve_schema_and_align(
    df: DataFrame,
    table_name: str,
    declared_types: Mapping[str, DataType] | None = None,
    partition_by: tuple[str, ...] = (),
) -> tuple[Table, DataFrame]:
    """Ensure the table has a column for each key in ``cells``; return it and the records aligned to its schema.

    Columns in ``declared_types`` are created even if absent from the data. A declared type applies only if it is
    a string, or if there are no values to infer a type from.
    """
    declared_types, profiles = declared_types or {}, _infer_column_profiles(df)
    inferred_types = {
        profile.name: profile.new_type(declared_types.get(profile.name))
        for profile in profiles.values()
    }
    types = inferred_types | {
        name: dtype
        for name, dtype in declared_types.items()
        if name not in inferred_types
    }
    target = Table.ensure(
        df.sparkSession,
        table_name,
        TableLayout(types or {TYPE_MISMATCH_COLUMN: StringType()}, partition_by),
    )

    existing_types = {
        field.name.lower(): field.dataType for field in target.read().schema
    }
    non_string_columns = []
    mismatched_columns = defaultdict(list)
    for key, profile in profiles.items():
        dtype = existing_types.get(key, types[profile.name])
        if dtype != StringType():
            non_string_columns += profile.spellings
        if not profile.all_fit(dtype):
            mismatched_columns[dtype] += profile.spellings
    types |= {TYPE_MISMATCH_COLUMN: StringType()} if mismatched_columns else {}
    if new_columns := {
        name: dtype
        for name, dtype in types.items()
        if name.lower() not in existing_types
    }:
        target.add_columns(TableLayout(new_columns).schema)

    columns = {
        field.name: StructField(field.name, field.dataType)
        for field in target.read().schema
    }
    canonical_names = {
        alias: name
        for name in columns
        if name.lower() in profiles
        for alias in profiles[name.lower()].spellings
    }
    aliases = collection_literal(
        {alias: name for alias, name in canonical_names.items() if alias != name},
        "map<string, string>",
    )
    cells = transform_keys("cells", lambda name, _: coalesce(aliases[name], name))
    return target, _separate_type_mismatches(
        df, non_string_columns, mismatched_columns
    ).select(spread(cells, columns))


def _sanitize_header(header: Column) -> Column:
    """Replace header names with null if they are blank, reserved, or case-insensitive duplicates of earlier ones."""
    lowercase_names = transform(header, lambda name: lower(name))

    def sanitize_name(name: Column, position: Column) -> Column:
        is_first = array_position(lowercase_names, lower(name)) == position + 1
        return when(
            is_first
            & ~matches(
                lower(name), f" *|{UNNAMED_PREFIX.lower()}[0-9]+|{TYPE_MISMATCH_COLUMN}"
            ),
            name,
        )

    return transform(header, sanitize_name)


def _infer_cell_type(cell: Column) -> Column:
    def choose_type(
        is_valid: Column,
        candidate: InferredType,
        fallback: InferredType = InferredType.TEXT,
    ) -> Column:
        return when(is_valid, candidate.value).otherwise(fallback.value)

    fits_double = (
        _count_integer_digits(cell) + _count_decimal_places(cell) <= _DOUBLE_DIGITS
    )
    long_integer_type = choose_type(
        cell.try_cast("bigint").isNotNull(),
        InferredType.LONG_INTEGER,
        InferredType.LONG_NUMBER,
    )
    return (
        when(cell.isNull() | (cell == ""), 0)
        .when(
            matches(cell, _INTEGER),
            when(fits_double, InferredType.INTEGER.value).otherwise(long_integer_type),
        )
        .when(
            matches(cell, _FRACTION),
            choose_type(fits_double, InferredType.FRACTION, InferredType.LONG_NUMBER),
        )
        .when(matches(cell, _SCIENTIFIC), InferredType.SCIENTIFIC.value)
        .when(
            matches(cell, _DATE),
            choose_type(cell.try_cast("date").isNotNull(), InferredType.DATE),
        )
        .when(
            matches(cell, _TIMESTAMP),
            choose_type(
                cell.try_cast("timestamp_ntz").isNotNull(), InferredType.TIMESTAMP
            ),
        )
        .otherwise(choose_type(matches(cell, "(?i)true|false"), InferredType.BOOLEAN))
    )


def _count_integer_digits(number: Column) -> Column:
    return octet_length(substring_index(number, ".", 1)) - number.startswith("-").cast(
        "int"
    )


def _count_decimal_places(number: Column) -> Column:
    return when(
        number.contains("."), octet_length(substring_index(number, ".", -1))
    ).otherwise(0)


def _infer_column_profiles(df: DataFrame) -> dict[str, _ColumnProfile]:
    """Return the column profiles used to build the table schema, in source order and keyed by lowercase name."""
    cell = col("cell")
    stats_df = (
        df.select(posexplode("cells").alias("position", "name", "cell"))
        .groupBy("name")
        .agg(
            F.min("position"),
            bit_or(_infer_cell_type(cell)),
            F.max(_count_integer_digits(cell)),
            F.max(_count_decimal_places(cell)),
        )
    )
    profiles: dict[str, _ColumnProfile] = {}
    for name, _, type_flags, digits, places in sorted(
        stats_df.collect(), key=lambda row: (row[1], row[0])
    ):
        profile = profiles.setdefault(name.lower(), _ColumnProfile([]))
        profile.spellings.append(name)
        profile.kinds |= InferredType(type_flags)
        profile.digits, profile.places = max(profile.digits, digits or 0), max(
            profile.places, places
        )
    return profiles


def _separate_type_mismatches(
    df: DataFrame,
    non_string_columns: list[str],
    mismatched_columns: Mapping[DataType, list[str]],
) -> DataFrame:
    """Drop empty cells of ``non_string_columns`` and move values with type mismatches into a single JSON cell."""

    def is_in(name: Column, names: list[str]) -> Column:
        return array_contains(collection_literal(names, "array<string>"), name)

    def is_mismatch(name: Column, cell: Column) -> Column:
        checks = (
            when(is_in(name, names), ~_fits_type(cell, dtype))
            for dtype, names in mismatched_columns.items()
        )
        return coalesce(*checks, lit(False))

    non_empty = map_filter(
        "cells", lambda name, cell: (cell != "") | ~is_in(name, non_string_columns)
    )
    cleaned_df = df.select(non_empty.alias("cells"))
    if not mismatched_columns:
        return cleaned_df
    mismatches = create_map(
        lit(TYPE_MISMATCH_COLUMN),
        nullif(to_json(map_filter("cells", is_mismatch)), lit("{}")),
    )
    valid_cells = map_filter("cells", lambda name, cell: ~is_mismatch(name, cell))
    return cleaned_df.select(map_concat(valid_cells, mismatches).alias("cells"))


def _fits_type(cell: Column, dtype: DataType) -> Column:
    value = cell.try_cast(dtype)
    if type(dtype) not in _COMPATIBLE_TYPES:
        return value.cast("string").eqNullSafe(cell)
    is_valid = (
        _infer_cell_type(cell).bitwiseAND(_COMPATIBLE_TYPES[type(dtype)].value) != 0
    ) & value.isNotNull()
    return (
        is_valid & (_count_decimal_places(cell) <= dtype.scale)
        if isinstance(dtype, DecimalType)
        else is_valid
    )
