"""Parse the daily case-report feed from rows of ``fetch_id``, ``fetched_at`` and ``body``.

A body is a valid report if it is a single well-formed JSON object whose ``UpdateDate`` is a valid day-first timestamp.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    inline,
    lit,
    map_from_entries,
    nullif,
    when,
)

from larder.functions.casts import whole_number
from larder.functions.dates import report_time
from larder.functions.json_text import (
    parse_object_fields,
    parse_object_values,
    parse_typed_object_fields,
)
from larder.operators.columns import with_pushdown_barrier
from larder.operators.groups import latest_per_key

TIME_KEY = "UpdateDate"
AREA_KEY = "Area"
COUNT_KEYS = {
    "total_cases": "TotalCases",
    "new_cases": "NewCases",
    "in_care": "InCare",
    "doses": "Doses",
}

REPORT_KEY = ("area", "update_date")
REVISION_ORDER = ("updated_at", "fetched_at", "fetch_id")


def parse_fetches(documents_df: DataFrame) -> DataFrame:
    """Return one row per fetch with the standard report fields. ``updated_at`` is null for invalid reports.

    Counts accept quoted or unquoted integers; any other value becomes null.
    """
    report_values = parse_object_values(
        col("body"), [TIME_KEY, AREA_KEY, *COUNT_KEYS.values()]
    )
    report = col("report")
    parsed_df = with_pushdown_barrier(
        with_pushdown_barrier(documents_df, "report", report_values),
        "updated_at",
        report_time(report[TIME_KEY]),
    )
    return parsed_df.select(
        "fetch_id",
        "fetched_at",
        "updated_at",
        col("updated_at").cast("date").alias("update_date"),
        report[AREA_KEY].alias("area"),
        *(whole_number(report[key]).alias(name) for name, key in COUNT_KEYS.items()),
    )


def parse_reports(documents_df: DataFrame) -> DataFrame:
    """Return the fetches that contain a valid report, including duplicates and revisions."""
    return parse_fetches(documents_df).filter(col("updated_at").isNotNull())


def get_latest_reports(documents_df: DataFrame) -> DataFrame:
    """Return the latest report for each area and day, breaking ties by the latest fetch."""
    return latest_per_key(
        parse_reports(documents_df).dropna(subset=["area"]), REPORT_KEY, REVISION_ORDER
    )


def with_all_fields(documents_df: DataFrame) -> DataFrame:
    """Add ``fields``, a map of each top-level key to its value as a string, and the report's ``update_date``."""
    fields_df = with_pushdown_barrier(
        documents_df, "fields", map_from_entries(parse_object_fields(col("body")))
    )
    return fields_df.withColumn(
        "update_date", report_time(col("fields")[TIME_KEY]).cast("date")
    )


def explode_document_fields(documents_df: DataFrame) -> DataFrame:
    """Explode each JSON object into one row per top-level key, with its ``json_type`` and string ``value``."""
    fields_df = documents_df.select(
        "fetch_id", "fetched_at", inline(parse_typed_object_fields(col("body")))
    )
    return fields_df.withColumnRenamed("key", "field_name")


def flatten_documents(documents_df: DataFrame) -> DataFrame:
    """Return one row per top-level key, with the value in a type-specific column so that no field is lost."""
    json_type = col("json_type")
    value = col("value")
    return explode_document_fields(documents_df).select(
        "fetch_id",
        "field_name",
        "json_type",
        when(json_type.isin("string", "boolean"), value).alias("text_value"),
        when(json_type == "number", value.try_cast("double")).alias("number_value"),
        when(json_type.isin("object", "array"), value).alias("nested_json"),
    )


def detect_fields(documents_df: DataFrame) -> DataFrame:
    """Infer each top-level key's type from its non-null values and report when it was first and last fetched."""
    json_type = nullif("json_type", lit("null"))
    is_fractional = (json_type == "number") & whole_number(col("value")).isNull()
    type_stats_df = (
        explode_document_fields(documents_df)
        .groupBy("field_name", json_type.alias("kind"))
        .agg(
            count("*").alias("documents"),
            bool_or(is_fractional).alias("has_fraction"),
            F.min("fetched_at").alias("first_fetched_at"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
    )
    detected_type = (
        when(count("kind") != 1, "string")
        .when(F.max("kind") != "number", F.max("kind"))
        .when(bool_or("has_fraction"), "double")
        .otherwise("bigint")
    )
    return type_stats_df.groupBy("field_name").agg(
        detected_type.alias("detected_type"),
        F.sum("documents").alias("documents"),
        F.sum(when(col("kind").isNull(), col("documents")).otherwise(0)).alias(
            "null_values"
        ),
        F.min("first_fetched_at").alias("first_fetched_at"),
        F.max("last_fetched_at").alias("last_fetched_at"),
    )
