"""Parallel readers for text files of any size that start with title or header lines."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    ceil,
    col,
    collect_list,
    count,
    explode,
    isnull,
    left,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    raise_error,
    replace,
    sequence,
    sort_array,
    struct,
    when,
)

from larder.functions.csv_text import split_record
from larder.operators.joins import choose_join, join_lookup
from larder.operators.ordering import with_rank
from larder.sources.files import file_id, file_modification_time

_MIN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"
_BLOCK_KEY = ["file_id", "block"]
_LINE_KEY = ["file_id", "line_no"]


def read_numbered_lines(
    spark: SparkSession, path: str, multiline: bool = False
) -> DataFrame:
    """Read each ``line`` of the files at ``path`` with its ``file_id``, one-based ``line_no`` and ``arrived_at``.

    A single pass counts the lines in each file block without copying the data. With ``multiline``, a line that ends
    inside double quotes is merged with the next line.
    """
    if spark.conf.get(_MIN_PARTITIONS_SETTING, None) is None:
        # Later scans must produce the same file splits, even if executors are added or removed in between.
        spark.conf.set(_MIN_PARTITIONS_SETTING, spark.sparkContext.defaultParallelism)
    raw_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
        file_id().alias("file_id"),
        col("_metadata.file_block_start").alias("block"),
        file_modification_time().alias("arrived_at"),
        monotonically_increasing_id().alias("serial"),
        col("value").alias("line"),
    )
    block_stats_df = raw_df.groupBy(*_BLOCK_KEY).agg(
        count("*").alias("lines"),
        F.max("serial").alias("last"),
        bool_or(lit(multiline) & _has_odd_quotes()).alias("has_breaks"),
    )
    cumulative_line_count = F.sum("lines").over(
        Window.partitionBy("file_id").orderBy("block")
    )
    join_block_stats = choose_join(
        raw_df,
        block_stats_df.withColumn("through", cumulative_line_count),
        _BLOCK_KEY,
        reduced=True,
    )
    offset_from_end = col("last") - col("serial")
    line_no = when(
        offset_from_end.between(0, col("lines") - 1), col("through") - offset_from_end
    ).otherwise(
        raise_error(
            lit(
                f"The files at {path}, or the settings that split them, changed while they were read"
            )
        )
    )
    lines_df = join_block_stats(raw_df, "left").select(
        "file_id", line_no.alias("line_no"), "arrived_at", "line"
    )
    if multiline and not join_block_stats.lookup.filter("has_breaks").isEmpty():
        lines_df = _merge_multiline_records(lines_df)
    line = col("line")
    return lines_df.withColumn(
        "line", when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)
    )


def read_csv_records(
    spark: SparkSession,
    path: str,
    line_breaks: bool = True,
    transform_header: Callable[[Column], Column] = lambda header: header,
) -> DataFrame:
    """Read each record's ``cells`` along with its file's ``header``, after applying ``transform_header``.

    Empty lines are skipped, and unquoted empty cells are null. With ``line_breaks``, quoted cells may span lines and
    quotes must be balanced. Otherwise, an unclosed quote is terminated at the end of its line.
    """
    lines_df = read_numbered_lines(spark, path, line_breaks)
    cells = split_record(col("line"), empty_as_null=True)
    is_header = col("line_no") == 1
    headers_df = (
        lines_df.filter(is_header)
        .select("file_id", transform_header(cells).alias("header"))
        .hint("rebalance")
    )
    records_df = join_lookup(
        lines_df.filter(~is_header & (col("line") != "")), headers_df, "file_id"
    )
    return records_df.select("header", cells.alias("cells"))


def _has_odd_quotes() -> Column:
    return (octet_length("line") - octet_length(replace("line", lit('"')))) % 2 == 1


def _merge_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Merge multiline records. Within a file, lines with an odd quote count alternately start and end a record."""
    boundaries_df = (
        lines_df.filter(_has_odd_quotes()).select(*_LINE_KEY).hint("rebalance")
    )
    boundary_pairs = with_rank(boundaries_df, ["file_id"], ["line_no"], "turn").groupBy(
        "file_id", ceil(col("turn") / 2)
    )
    spans_df = boundary_pairs.agg(
        F.min("line_no").alias("first"), F.max("line_no").alias("last")
    )
    span_lines_df = spans_df.select(
        "file_id", "first", explode(sequence("first", "last")).alias("line_no")
    )
    tagged_df = join_lookup(lines_df, span_lines_df, _LINE_KEY, "left", reduced=True)
    lines_by_record = tagged_df.dropna(subset=["first"]).groupBy(
        "file_id", "first", "arrived_at"
    )
    merged_df = lines_by_record.agg(
        array_join(sort_array(collect_list(struct("line_no", "line")))["line"], "\n")
    )
    return tagged_df.filter(isnull("first")).select(*lines_df.columns).union(merged_df)
