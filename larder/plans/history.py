"""Reconstruct the change history lost to hourly overwrites from successive full dumps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat_ws,
    inline,
    lead,
    lit,
    struct,
    when,
)
from pyspark.sql.types import BooleanType, LongType, StringType, TimestampNTZType

from larder.functions.casts import null_unless_matches
from larder.operators.groups import latest_per_key
from larder.operators.joins import join_lookup
from larder.operators.ordering import build_timeline
from larder.schemas import PRODUCTS, STORES, TableLayout
from larder.sinks.tables import Table
from larder.sources.dumps import decode_lines

PRODUCT_ATTRIBUTES = PRODUCTS.names[1:]

# Changes to name, location or segment create a new store version; changes to its metrics do not.
STORE_ATTRIBUTES = STORES.names[1:6]

STORE_HISTORY = TableLayout(
    {
        "store_id": LongType(),
        "valid_from": TimestampNTZType(),
        "valid_to": TimestampNTZType(),
        "is_current": BooleanType(),
        **dict.fromkeys(STORE_ATTRIBUTES, StringType()),
    }
)


def detect_product_changes(dump_lines: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes between consecutive product dumps.

    Inserts and updates contain the new values; deletes contain the old ones. Lines without a UPC are ignored.
    """
    products = _with_adjacent_dump_values(
        dump_lines, decode_lines(dump_lines, PRODUCTS.names), "upc", PRODUCT_ATTRIBUTES
    )
    changed_names = [
        when(~col("values")[name].eqNullSafe(col("previous_values")[name]), name)
        for name in PRODUCT_ATTRIBUTES
    ]

    def build_change_event(
        change_type: str, time_col: str, columns: Column | None = None
    ) -> Column:
        changed_columns = lit(columns).cast("string").alias("changed_columns")
        return struct(
            col(time_col).alias("dumped_at"),
            lit(change_type).alias("change_type"),
            changed_columns,
        )

    is_insert = col("previous_values").isNull() & (col("step") > 1)
    is_update = col("previous_values") != col("values")
    is_delete = col("following").isNotNull() & col("next_values").isNull()
    changes = array(
        when(is_insert, build_change_event("insert", "dumped_at")),
        when(
            is_update,
            build_change_event("update", "dumped_at", concat_ws(",", *changed_names)),
        ),
        when(is_delete, build_change_event("delete", "following")),
    )
    return (
        products.filter(is_insert | is_update | is_delete)
        .select("upc", "values", inline(array_compact(changes)))
        .select("dumped_at", "upc", "change_type", "changed_columns", "values.*")
    )


def build_store_versions(dump_lines: DataFrame) -> DataFrame:
    """Build SCD Type 2 rows, one per sequence of consecutive dumps in which a store appears with the same attributes.

    A version is valid from its first dump until the first dump after that sequence. Lines whose store ID is not
    all digits are ignored.
    """
    store_id = null_unless_matches(col("store_id"), "[0-9]+").try_cast("bigint")
    stores = decode_lines(dump_lines, ["store_id", *STORE_ATTRIBUTES]).withColumn(
        "store_id", store_id
    )
    is_version_start = ~col("values").eqNullSafe(col("previous_values"))
    is_version_end = ~col("values").eqNullSafe(col("next_values"))
    latest_start = F.max(when(is_version_start, col("dumped_at")))
    return (
        _with_adjacent_dump_values(dump_lines, stores, "store_id", STORE_ATTRIBUTES)
        .withColumn(
            "valid_from",
            latest_start.over(Window.partitionBy("store_id").orderBy("step")),
        )
        .filter(is_version_end)
        .select(
            "store_id",
            "valid_from",
            col("following").alias("valid_to"),
            col("following").isNull().alias("is_current"),
            "values.*",
        )
    )


def rebuild_store_history(dump_lines: DataFrame, table: str) -> Table:
    """Overwrite the history table with the store versions built from all dumps."""
    history = Table.ensure(dump_lines.sparkSession, table, STORE_HISTORY)
    history.replace(build_store_versions(dump_lines))
    return history


def _with_adjacent_dump_values(
    dump_lines: DataFrame, df: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Return each key's ``values`` per dump, with its values in the previous and next dumps (null if absent).

    Each dump is deduplicated to the last line per key, so a window holds at most one row per dump.
    """
    packed = df.select(key, "dumped_at", "line_id", struct(*attributes).alias("values"))
    latest = latest_per_key(
        packed.dropna(subset=[key]), [key, "dumped_at"], ["line_id"]
    )
    key_window = Window.partitionBy(key).orderBy("step")

    def get_values_at(offset: int) -> Column:
        is_adjacent = lead("step", offset).over(key_window) == col("step") + offset
        return when(is_adjacent, lead("values", offset).over(key_window))

    return join_lookup(
        latest, build_timeline(dump_lines, "dumped_at"), "dumped_at"
    ).withColumns(
        {"previous_values": get_values_at(-1), "next_values": get_values_at(1)}
    )
