"""Strict parsing of strings that must contain exactly one JSON object.

Keys are case-sensitive, and duplicate keys keep their last value. Values are returned as strings: JSON strings
are decoded, JSON null becomes null, and everything else is serialized as JSON.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    btrim,
    col,
    concat,
    from_json,
    get,
    inline,
    lit,
    map_entries,
    regexp_replace,
    size,
    struct,
    substr,
    substring,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

from larder.schemas import text_schema

# Randomly generated per process, so that input data cannot spoof the sentinel.
_SENTINEL = secrets.token_hex(8)
_ERROR_FIELD = "parse_error"
_STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _ERROR_FIELD,
}

_STRING_TAIL = r'((?:[^"\\]++|\\.)*+"?)'
_STRING_MARKER = "s"


def parse_object_values(body: Column, keys: Iterable[str]) -> Column:
    """Parse ``body`` into a struct with a string field per key, or null if it is not exactly one valid object."""
    return _parse_single_object(body, text_schema([*keys, _SENTINEL]))


def with_object_columns(
    df: DataFrame, json_col: str, aliases: Mapping[str, str]
) -> DataFrame:
    """Replace ``json_col`` with a string column per key of ``aliases``, using a single expression for all keys."""
    values = inline(array(parse_object_values(col(json_col), aliases))).alias(
        *aliases.values(), _SENTINEL
    )
    return df.select(*df.drop(json_col).columns, values).drop(_SENTINEL)


def parse_object_fields(body: Column) -> Column:
    """Return an array of top-level ``key``/``value`` pairs, or null if ``body`` is not exactly one valid object."""
    parsed = _parse_single_object(body, MapType(StringType(), StringType()))
    return _let(map_entries(parsed), _deduplicate_keys)


def parse_typed_object_fields(body: Column) -> Column:
    """Parse ``body`` like ``parse_object_fields``, adding each value's ``json_type``.

    ``"12"`` and ``12`` are indistinguishable once parsed as strings, so every JSON string is prefixed with a
    marker before parsing. The marker is stripped afterwards.
    """
    marked = regexp_replace(body, f'"{_STRING_TAIL}', f'"{_STRING_MARKER}$1')
    return transform(parse_object_fields(marked), _typed_field)


def _parse_single_object(body: Column, schema: DataType) -> Column:
    """Parse ``body`` as the first element of an array that must end with a sentinel object.

    ``from_json`` stops reading after the first value, so on its own it would accept trailing content.
    """
    wrapped = concat(lit(f'{{"{_SENTINEL}":['), body, lit(f',{{"{_SENTINEL}":""}}]}}'))
    wrapper_schema = (
        StructType().add(_SENTINEL, ArrayType(schema)).add(_ERROR_FIELD, StringType())
    )

    def extract_object(parsed: Column) -> Column:
        elements = parsed[_SENTINEL]
        has_sentinel = (size(elements) == 2) & get(elements, 1)[_SENTINEL].isNotNull()
        return when(parsed[_ERROR_FIELD].isNull() & has_sentinel, get(elements, 0))

    return _let(from_json(wrapped, wrapper_schema, _STRICT_OPTIONS), extract_object)


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often ``func`` references it."""
    return transform(array(value), func)[0]


def _deduplicate_keys(fields: Column) -> Column:
    keys = fields["key"]

    def is_last_occurrence(field: Column, index: Column) -> Column:
        return ~array_contains(F.slice(keys, index + 2, size(keys)), field["key"])

    has_duplicates = size(array_distinct(keys)) < size(fields)
    return when(has_duplicates, F.filter(fields, is_last_occurrence)).otherwise(fields)


def _typed_field(field: Column) -> Column:
    value = field["value"]
    first_char = substring(value, 1, 1)
    json_type = (
        when(value.isNull(), "null")
        .when(first_char == _STRING_MARKER, "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(value.isin("true", "false"), "boolean")
        .otherwise("number")
    )
    unmarked = (
        when(first_char == _STRING_MARKER, _strip_marker(value))
        .when(
            first_char.isin("{", "["),
            regexp_replace(value, f'"{_STRING_MARKER}?{_STRING_TAIL}', '"$1'),
        )
        .otherwise(btrim(value, lit('"')))
    )
    return struct(
        _strip_marker(field["key"]).alias("key"),
        unmarked.alias("value"),
        json_type.alias("json_type"),
    )


def _strip_marker(text: Column) -> Column:
    return substr(text, lit(2))
