"""Landing zone for weekly sales: one CSV directory per week, preserving every source column."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    ceil,
    col,
    collect_set,
    concat,
    count,
    get,
    inline,
    lit,
    map_keys,
    nvl,
    octet_length,
    pmod,
    posexplode_outer,
    sort_array,
    transform,
    when,
    xxhash64,
)

from larder.formats import DAY
from larder.functions.csv_text import format_record
from larder.functions.dates import week_of_label
from larder.operators.joins import choose_join
from larder.schemas import WEEK
from larder.sinks.files import write_dated_lines
from larder.sinks.partitioning import FILE_BYTES
from larder.sources.deliveries import CELL_COLUMNS, REQUIRED_HEADERS
from larder.sources.lines import read_csv_records
from larder.warehouse import Zones

TRANSACTION_FOLDER = "transactions"


def land_records(
    records: DataFrame, zones: Zones, weeks: Collection[date] = ()
) -> None:
    """Overwrite the landing directory of each week in the parsed ``records``, and clear those of any other ``weeks``.

    All files of a week share one header: the twelve required columns, then any extra columns in its records. Column
    names are handled as data rather than as a Spark schema, so their number and spelling are unrestricted.
    """
    exploded = records.select(
        WEEK, "line", posexplode_outer(map_keys("other_cells")).alias("place", "other")
    )
    size_bytes = F.sum(when(nvl("place", lit(0)) == 0, octet_length("line")))
    layouts = exploded.groupBy(WEEK).agg(
        sort_array(collect_set("other")).alias("others"),
        ceil(size_bytes / FILE_BYTES).alias("files"),
    )
    layout_join = choose_join(records, layouts, WEEK)

    day = col(WEEK).alias(DAY)
    header = concat(lit(list(REQUIRED_HEADERS)), "others.name")
    cells = concat(
        array(*CELL_COLUMNS), transform("others", lambda key: col("other_cells")[key])
    )
    file_index = pmod(xxhash64("file_id", "line_no"), "files")
    write_dated_lines(
        layout_join(records).select(
            day, format_record(cells).alias("line"), file_index.alias("file")
        ),
        layout_join.lookup.select(day, format_record(header).alias("line"), "files"),
        f"{zones.landing}/{TRANSACTION_FOLDER}",
        weeks,
    )


def count_landed_values(spark: SparkSession, zones: Zones) -> DataFrame:
    """Count the occurrences of each raw value per week and column in the landing zone."""
    records = read_csv_records(spark, f"{zones.landing}/{TRANSACTION_FOLDER}")
    dated_records = records.withColumn(WEEK, week_of_label(get("cells", 0)))
    cells = dated_records.select(
        WEEK, inline(arrays_zip("header", "cells")).alias("column_name", "cell_text")
    )
    return cells.dropna().groupBy(*cells.columns).agg(count("*").alias("cells"))
