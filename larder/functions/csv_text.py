"""Parse and format individual CSV records with any number of cells, for files with an unknown schema."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

UNNAMED_PREFIX = "Unnamed: "

# Possessive quantifiers prevent regex stack overflows on long cells.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_CELL_AFTER_COMMA = rf',((?:"{_QUOTED_TEXT}"?)?[^,]*+)'
_QUOTED_CELL = rf'(?s)\A"({_QUOTED_TEXT})"?(.*)'


def split_record(line: Column, empty_as_null: bool = False) -> Column:
    """Split a line into cells, unquoting but not trimming. With ``empty_as_null``, unquoted empty cells become null.

    Cells may be enclosed in double quotes, with embedded quotes doubled. An unclosed quote extends to the end of
    the line. Most lines contain no quotes and use a plain split as a fast path.
    """
    raw_cells = regexp_extract_all(concat(lit(","), line), lit(_CELL_AFTER_COMMA), 1)
    plain = split(line, ",")
    if empty_as_null:
        cells = when(line.contains('"'), raw_cells).otherwise(plain)
        return transform(cells, lambda cell: when(cell != "", _unquote(cell)))
    return when(line.contains('"'), transform(raw_cells, _unquote)).otherwise(plain)


def format_record(cells: Column) -> Column:
    """Format a string array as a CSV record. Nulls are written as empty cells and empty strings are quoted."""
    return array_join(transform(cells, _quote), ",", null_replacement="")


def default_column_name(position: Column) -> Column:
    """Return the default name for an unnamed column, based on its zero-based position."""
    return concat(lit(UNNAMED_PREFIX), position.cast("string"))


def needs_quotes(cell: Column) -> Column:
    return (cell == "") | cell.rlike(r'[,"\n\r]')


def _unquote(cell: Column) -> Column:
    unescaped = replace(regexp_extract(cell, _QUOTED_CELL, 1), lit('""'), lit('"'))
    suffix = regexp_extract(cell, _QUOTED_CELL, 2)
    return when(cell.startswith('"'), concat(unescaped, suffix)).otherwise(cell)


def _quote(cell: Column) -> Column:
    quoted = concat(lit('"'), replace(cell, lit('"'), lit('""')), lit('"'))
    return when(needs_quotes(cell), quoted).otherwise(cell)
