"""Parse the weekly sales files delivered by districts.

The input is the output of ``read_numbered_lines``: rows of ``file_id``, ``line_no``, ``arrived_at`` and ``line``.
Line 1 of a file is a title, line 2 is the CSV header, and subsequent non-empty lines are records. Column order can
vary between files. Headers are joined to records, so a file's lines do not need to be in the same partition.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_position,
    col,
    collect_set,
    explode,
    get,
    greatest,
    lit,
    map_from_entries,
    nullif,
    nvl,
    replace,
    sequence,
    size,
    struct,
    transform,
    when,
)

from larder.functions.csv_text import split_record, default_column_name
from larder.functions.dates import label_of_week, week_of_label
from larder.operators.columns import with_pushdown_barrier, collection_literal
from larder.operators.joins import join_lookup
from larder.schemas import FACTS, WEEK

HEADER_LINE = 2

# A header must contain every fact column name in upper case. For duplicate names, the first occurrence is used.
CELL_COLUMNS = tuple(FACTS.data_types)
REQUIRED_HEADERS = tuple(name.upper() for name in CELL_COLUMNS)


def is_header() -> Column:
    return col("line_no") == HEADER_LINE


def is_record() -> Column:
    return (col("line_no") > HEADER_LINE) & (col("line") != "")


def missing_headers(header_cells: Column) -> Column:
    """Return the required column names missing from a header as a comma-separated string."""
    return array_join(array_except(lit(list(REQUIRED_HEADERS)), header_cells), ",")


def parse_file_headers(lines_df: DataFrame) -> DataFrame:
    """Return one row per file that has a header, including its ``missing_columns``.

    ``names`` holds the header cells, with nulls for empty or duplicate names. If no column is missing, ``positions``
    holds the zero-based index of each required column.
    """

    def get_column_name(cell: Column, position: Column) -> Column:
        return when(
            (cell != "") & (array_position("cells", cell) == position + 1), cell
        )

    headers_df = lines_df.filter(is_header()).select(
        "file_id", split_record(col("line")).alias("cells")
    )
    missing_columns = missing_headers(col("cells"))
    positions = transform(
        lit(list(REQUIRED_HEADERS)),
        lambda name: array_position("cells", name).cast("int") - 1,
    )
    return headers_df.hint("rebalance").select(
        "file_id",
        missing_columns.alias("missing_columns"),
        transform("cells", get_column_name).alias("names"),
        when(missing_columns == "", positions).alias("positions"),
    )


def skipped_files(lines_df: DataFrame) -> DataFrame:
    """Return the files that cannot be loaded and their ``missing_columns`` (all columns if there is no header)."""
    header = array_join(collect_set(when(is_header(), col("line"))), "")
    files_df = lines_df.groupBy("file_id").agg(header.alias("header"))
    checked_df = files_df.select(
        "file_id", missing_headers(split_record(col("header"))).alias("missing_columns")
    )
    return checked_df.filter(col("missing_columns") != "")


def parse_records(
    lines_df: DataFrame, headers_df: DataFrame, keep_skipped: bool = False
) -> DataFrame:
    """Parse each record's required cells into untrimmed string columns. Empty and missing cells are null.

    ``other_cells`` maps the extra columns to their values. Each key holds the column's ``name`` and, for generated
    names, its ``position``. With ``keep_skipped``, records from invalid files are retained with null cells and
    ``accepted`` set to false; ``has_header`` indicates whether their file appears in ``headers_df``.
    """

    def build_extra_cell_entry(position: Column) -> Column:
        name = get("names", position)
        key = struct(
            when(name.isNull(), position).alias("position"),
            nvl(name, default_column_name(position)).alias("name"),
        )
        return struct(key, nullif(get("cells", position), lit("")))

    header_lookup_df = (
        headers_df if keep_skipped else headers_df.dropna(subset=["positions"])
    )
    records_df = join_lookup(
        lines_df.filter(is_record()),
        header_lookup_df,
        "file_id",
        "left" if keep_skipped else "inner",
    )
    split_df = with_pushdown_barrier(records_df, "cells", split_record(col("line")))
    required_cells = [
        nullif(get("cells", get("positions", index)), lit("")).alias(name)
        for index, name in enumerate(CELL_COLUMNS)
    ]
    extra_positions = array_except(
        sequence(lit(0), greatest(size("cells"), size("names")) - 1), "positions"
    )
    return split_df.select(
        *lines_df.columns,
        col("names").isNotNull().alias("has_header"),
        col("positions").isNotNull().alias("accepted"),
        *required_cells,
        map_from_entries(transform(extra_positions, build_extra_cell_entry)).alias(
            "other_cells"
        ),
    )


def with_week(records_df: DataFrame) -> DataFrame:
    """Add the week parsed from each record's week label, or null if the label is invalid."""
    return with_pushdown_barrier(records_df, WEEK, week_of_label(col("week_end_date")))


def parse_dated_records(lines_df: DataFrame) -> DataFrame:
    """Parse the records of all valid files, add the week column and drop records without a valid week."""
    return with_week(parse_records(lines_df, parse_file_headers(lines_df))).filter(
        col(WEEK).isNotNull()
    )


def filter_lines_for_weeks(lines_df: DataFrame, weeks: Collection[date]) -> DataFrame:
    """Prefilter unparsed lines to those a load needs: titles, headers and lines containing a label of ``weeks``."""
    label_pattern = "|".join(sorted(set(map(label_of_week, weeks))))
    return lines_df.filter(
        (col("line_no") <= HEADER_LINE) | replace("line", lit('"')).rlike(label_pattern)
    )


def parse_records_for_weeks(lines_df: DataFrame, weeks: Collection[date]) -> DataFrame:
    """Parse the records whose label exactly matches one of ``weeks`` and add the matching week."""
    # Labels omit the century, so several weeks can have the same label.
    weeks_by_label = defaultdict(list)
    for week in sorted(set(weeks)):
        weeks_by_label[label_of_week(week)].append(week.isoformat())
    records_df = parse_records(
        filter_lines_for_weeks(lines_df, weeks), parse_file_headers(lines_df)
    )
    matching_weeks = collection_literal(weeks_by_label, "map<string, array<string>>")[
        col("week_end_date")
    ]
    return records_df.withColumn(WEEK, explode(matching_weeks.cast("array<date>")))
