"""Lenient casts from strings to declared types.

Strings are validated against a regex before casting. Spark's casts accept more formats than the feeds allow, and
a failing ``try_cast`` throws an exception inside the JVM, which is far slower than the regex check.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import substring, substring_index, when
from pyspark.sql.types import DataType, DecimalType, IntegralType, VarcharType

INTEGER_PATTERN = r"-?[0-9]+"
NUMBER_PATTERN = r"-?[0-9]+(\.[0-9]+)?"


def matches(text: Column, pattern: str) -> Column:
    """Return whether ``text`` fully matches ``pattern``. Avoids ``$``, which also accepts a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def null_unless_matches(text: Column, pattern: str) -> Column:
    """Return ``text`` if it fully matches ``pattern``, otherwise null."""
    return when(matches(text, pattern), text)


def whole_number(text: Column) -> Column:
    """Parse ``text`` as a bigint, returning null for fractions, non-numeric input and overflow."""
    return null_unless_matches(text, INTEGER_PATTERN).try_cast("bigint")


def lenient_cast(text: Column, data_type: DataType) -> Column:
    """Cast ``text`` to ``data_type`` without failing the load on invalid values.

    Numbers must be in plain decimal notation and fit the type, otherwise they become null. Integer casts truncate
    the fractional part, since spreadsheets write ``6`` as ``6.0``, and decimals round half away from zero. Strings
    are truncated to their declared length.
    """
    if isinstance(data_type, VarcharType):
        return substring(text, 1, data_type.length)
    if isinstance(data_type, IntegralType):
        return substring_index(
            null_unless_matches(text, NUMBER_PATTERN), ".", 1
        ).try_cast(data_type)
    if isinstance(data_type, DecimalType):
        return null_unless_matches(text, NUMBER_PATTERN).try_cast(data_type)
    return text.try_cast(data_type)
