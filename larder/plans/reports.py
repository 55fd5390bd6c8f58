"""Load the daily report table, evolving its schema to include a column for every JSON key seen in the feed."""

from __future__ import annotations

import hashlib
import logging
import re
from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    create_map,
    explode,
    isnull,
    lit,
    map_concat,
    map_keys,
    monotonically_increasing_id,
    sort_array,
    struct,
    transform_keys,
    transform_values,
    when,
)
from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    TimestampNTZType,
)

from larder.formats import DAY, date_partition_path
from larder.functions.casts import whole_number
from larder.functions.dates import report_time
from larder.functions.json_text import with_object_columns
from larder.operators.columns import collection_literal, struct_to_map, spread
from larder.operators.groups import latest_per_key
from larder.schemas import DOCUMENTS, TableLayout, text_schema
from larder.sinks.detected import TYPE_MISMATCH_COLUMN, evolve_schema_and_align
from larder.sinks.files import quarantine_rows, write_csv, write_dated_csv, write_json
from larder.sinks.partitioning import rebalance_partitions
from larder.sinks.tables import Table
from larder.sources.files import read_csv, read_json
from larder.sources.reports import (
    AREA_KEY,
    COUNT_KEYS,
    REPORT_KEY,
    REVISION_ORDER,
    TIME_KEY,
    get_latest_reports,
    with_all_fields,
)
from larder.storage import ScratchSpace
from larder.warehouse import Zones

log = logging.getLogger(__name__)

DOCUMENT_FOLDER = "report_documents"
REPORT_FOLDER = "reports"

# Types are inferred from the cleaned values. These apply to columns without values and keep an area like 12 a string.
FETCH_COLUMNS = {"fetch_id": LongType(), "fetched_at": TimestampNTZType()}
STANDARD_FIELDS = {
    AREA_KEY: StringType(),
    **dict.fromkeys(COUNT_KEYS.values(), LongType()),
    "PositiveRate": DoubleType(),
    TIME_KEY: DateType(),
}
REPORTS = TableLayout({**FETCH_COLUMNS, **STANDARD_FIELDS}, (TIME_KEY,))

LATEST_REPORTS = TableLayout(
    {
        "area": StringType(),
        "updated_at": TimestampNTZType(),
        "fetched_at": TimestampNTZType(),
        "fetch_id": LongType(),
        **dict.fromkeys(COUNT_KEYS, LongType()),
        "update_date": DateType(),
    },
    partition_by=("update_date",),
)

_SUFFIX = re.compile(r"_[0-9a-f]{12}\Z", re.IGNORECASE)


def load_daily_report(
    documents: DataFrame, run_date: date, zones: Zones, table_name: str
) -> Table:
    """Append the reports dated ``run_date`` with all their fields, regardless of fetch time.

    Repeated fetches and revisions are not deduplicated. Not idempotent: a rerun appends the same rows again.
    """
    spark = documents.sparkSession
    landing_path = f"{zones.landing}/{DOCUMENT_FOLDER}"
    cleaned_path = f"{zones.cleaned}/{REPORT_FOLDER}"
    write_json(documents, landing_path)
    fetches = read_json(spark, landing_path, documents.schema).select(*DOCUMENTS.names)

    with ScratchSpace(spark) as scratch:
        keys_and_fetches = scratch.keep(_get_keys_and_due_fetches(fetches, run_date))
        should_load_key = _collect_report_keys(
            keys_and_fetches, col("keys"), col("fetch").isNotNull()
        )
        key_to_column = column_names(
            should_load_key, _get_existing_columns(spark, table_name)
        )
        raw_reports = with_object_columns(fetches, "body", key_to_column).filter(
            report_time(col(TIME_KEY)).isNotNull()
        )
        write_csv(raw_reports, f"{zones.landing}/{REPORT_FOLDER}", header=True)

        batch = keys_and_fetches.dropna(subset=["fetch"]).select("fetch.*")
        batch_columns = [
            key_to_column[key] for key in key_to_column if should_load_key[key]
        ]
        reports = with_all_fields(_quarantine_invalid_fetches(batch, zones))
        daily_reports = reports.select(
            _cells_to_columns(_normalize_cells(key_to_column), batch_columns),
            col("update_date").alias(DAY),
        )
        write_dated_csv(daily_reports, cleaned_path, [run_date], header=True)

    cleaned = read_csv(
        spark,
        date_partition_path(cleaned_path, run_date),
        [*FETCH_COLUMNS, *batch_columns],
        header=True,
    )
    cells = cleaned.select(struct_to_map(struct("*")).alias("cells"))
    target, aligned_rows = evolve_schema_and_align(
        cells, table_name, REPORTS.types, REPORTS.partition_by
    )
    target.append(aligned_rows, rebalance=False)
    return target


def backfill_daily_reports(
    documents: DataFrame, zones: Zones, table_name: str
) -> Table:
    """Load all report dates in one pass. Date partitions are overwritten, so reruns do not add duplicates."""
    spark = documents.sparkSession
    with ScratchSpace(spark) as scratch:
        parsed = with_all_fields(documents).withColumn(
            "body", when(isnull("update_date"), col("body"))
        )
        reports = _quarantine_invalid_fetches(
            scratch.keep(rebalance_partitions(parsed, "update_date")), zones
        )
        key_to_column = column_names(
            _collect_report_keys(reports, map_keys("fields"), lit(True)),
            _get_existing_columns(spark, table_name),
        )
        cleaned = reports.select(
            _normalize_cells(key_to_column).alias("cells"),
            col("update_date").alias(DAY),
        )
        daily_reports = cleaned.select(
            _cells_to_columns(col("cells"), key_to_column.values()), DAY
        )
        write_dated_csv(daily_reports, f"{zones.cleaned}/{REPORT_FOLDER}", header=True)
        target, aligned_rows = evolve_schema_and_align(
            cleaned, table_name, REPORTS.types, REPORTS.partition_by
        )
        target.replace_partitions(aligned_rows, rebalance=False)
    return target


def upsert_latest_reports(documents: DataFrame, table_name: str) -> Table:
    """Upsert a batch of fetches into a table that holds the latest report per area and day.

    Existing and incoming reports are ranked together, so a late-arriving old version never overwrites a newer one.
    The merge is idempotent, and the result does not depend on how fetches are batched.
    """
    target = Table.ensure(documents.sparkSession, table_name, LATEST_REPORTS)
    target.merge(
        get_latest_reports(documents),
        lambda existing, incoming: latest_per_key(
            existing.unionByName(incoming), REPORT_KEY, REVISION_ORDER
        ),
    )
    return target


def select_report_metrics(reports: DataFrame) -> DataFrame:
    """Select the standard report columns, aliased to their warehouse names."""
    return reports.select(
        "fetch_id",
        col(TIME_KEY).alias("update_date"),
        col(AREA_KEY).alias("area"),
        *(col(key).alias(name) for name, key in COUNT_KEYS.items()),
    )


def column_names(
    keys: Iterable[str], existing_columns: Sequence[str]
) -> dict[str, str]:
    """Map each JSON key to a column name that is stable across loads. ``key_of_column`` is the inverse.

    Keys are used as is, regardless of length or character set. Column names are case-insensitive, so a key that
    would collide with another column gets a suffix hashed from its exact text.
    """
    reserved = {"", *FETCH_COLUMNS, DAY, TYPE_MISMATCH_COLUMN}
    used_names = {name.casefold(): name for name in existing_columns}

    def assign_name(key: str) -> str:
        suffixed = f"{key}_{hashlib.sha256(key.encode()).hexdigest()[:12]}"
        is_available = (
            key.casefold() not in reserved
            and suffixed.casefold() not in used_names
            and not _SUFFIX.search(key)
        )
        return (
            key
            if is_available and used_names.setdefault(key.casefold(), key) == key
            else suffixed
        )

    return {key: assign_name(key) for key in keys}


def key_of_column(name: str) -> str:
    """Return the source JSON key for a report table column."""
    return _SUFFIX.sub("", name)


def _get_existing_columns(spark: SparkSession, table_name: str) -> list[str]:
    table = Table.find(spark, table_name, REPORTS)
    return table.columns if table else []


def _get_keys_and_due_fetches(fetches: DataFrame, run_date: date) -> DataFrame:
    """Reduce the history to the ``keys`` of all reports and each ``fetch`` that is dated ``run_date`` or invalid."""
    update_date = col("update_date")
    # The unique ID stops distinct() from dropping duplicate fetches.
    fetch = when(
        update_date.isNull() | (update_date == run_date),
        struct(*fetches.columns, update_date, monotonically_increasing_id()),
    )
    keys = when(update_date.isNotNull(), sort_array(map_keys("fields")))
    return (
        with_all_fields(fetches)
        .select(fetch.alias("fetch"), keys.alias("keys"))
        .distinct()
    )


def _collect_report_keys(
    reports: DataFrame, keys: Column, is_selected: Column
) -> dict[str, bool]:
    """Collect all report keys for the CSV header, flagging those that are standard or occur in a selected report."""
    exploded_keys = reports.select(
        explode(keys).alias("key"), is_selected.alias("is_wanted")
    )
    standard_keys = dict.fromkeys(STANDARD_FIELDS, True)
    return (
        standard_keys
        | dict(sorted(exploded_keys.groupBy("key").agg(bool_or("is_wanted")).collect()))
        | standard_keys
    )


def _quarantine_invalid_fetches(fetches: DataFrame, zones: Zones) -> DataFrame:
    """Quarantine fetches whose body is not a valid report and return the rest."""
    is_report = col("update_date").isNotNull()
    quarantine_path = f"{zones.quarantine}/{DOCUMENT_FOLDER}"
    if count := quarantine_rows(
        fetches.filter(~is_report).select(*DOCUMENTS.names),
        quarantine_path,
        list(FETCH_COLUMNS),
    ):
        log.warning(
            "%d newly fetched bodies are not reports; see %s", count, quarantine_path
        )
    return fetches.filter(is_report)


def _normalize_cells(key_to_column: Mapping[str, str]) -> Column:
    """Build a map of fetch metadata and report values keyed by column name, with an ISO date and integer counts."""

    def normalize_value(key: Column, value: Column) -> Column:
        count = when(key.isin(*COUNT_KEYS.values()), whole_number(value).cast("string"))
        return count.when(key == TIME_KEY, col("update_date").cast("string")).otherwise(
            value
        )

    rename_map = collection_literal(
        {key: name for key, name in key_to_column.items() if key != name},
        "map<string, string>",
    )
    values = transform_keys(
        transform_values("fields", normalize_value),
        lambda key, _: coalesce(rename_map[key], key),
    )
    fetch_metadata = create_map(
        *(
            part
            for name in FETCH_COLUMNS
            for part in (lit(name), col(name).cast("string"))
        )
    )
    return map_concat(fetch_metadata, values)


def _cells_to_columns(cells: Column, names: Iterable[str]) -> Column:
    return spread(
        cells, {field.name: field for field in text_schema([*FETCH_COLUMNS, *names])}
    )
