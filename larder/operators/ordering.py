"""Running totals, ranks and exact medians over groups of any size.

A window function processes each group in a single task, or the whole table if the window is unpartitioned.
These operators instead range-partition the rows into sorted slices of similar size. Each slice is summed
independently, and only groups that cross a slice boundary, at most two per slice, need offsets from other slices.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    lit,
    spark_partition_id,
)

from larder.operators.joins import join_null_safe, join_lookup
from larder.storage import checkpoint

_SLICE = "_slice"
_GROUP = "_group"


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    weights: Mapping[str, Column],
) -> DataFrame:
    """For each entry in ``weights``, add its running total as ``<name>`` and its group total as ``<name>_total``.

    ``order_by`` must be unique within each group, and the weights must not be null.
    """
    if not keys:
        return with_running_totals(
            df.withColumn(_GROUP, lit(0)), [_GROUP], order_by, weights
        ).drop(_GROUP)

    # Range boundaries are sampled, so checkpoint to ensure that both downstream plans see the same slices.
    sliced = checkpoint(
        df.repartitionByRange(*keys, *order_by).withColumn(_SLICE, spark_partition_id())
    )
    slice_window = Window.partitionBy(_SLICE, *keys).orderBy(*order_by)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    total_cols = []
    for name, weight in weights.items():
        running_total = coalesce(f"_{name}_before", lit(0)) + F.sum(weight).over(
            running_window
        )
        group_total = coalesce(f"_{name}_overall", F.sum(weight).over(full_window))
        total_cols += [running_total.alias(name), group_total.alias(f"{name}_total")]
    offsets = broadcast(_compute_slice_offsets(sliced, keys, weights))
    return join_null_safe(sliced, offsets, [_SLICE, *keys], "left").select(
        *df.columns, *total_cols
    )


def with_rank(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number within each group. ``order_by`` must be unique within each group."""
    return with_running_totals(df, keys, order_by, {output_col: lit(1)}).drop(
        f"{output_col}_total"
    )


def build_timeline(df: DataFrame, time_col: str) -> DataFrame:
    """Return each distinct date or timestamp with its 1-based index (``step``) and the next value (``following``)."""
    steps = with_rank(df.select(time_col).dropna().distinct(), [], [time_col], "step")
    next_steps = steps.select(
        (col("step") - 1).alias("step"), col(time_col).alias("following")
    )
    return steps.join(next_steps, "step", "left")


def covers_median_rank(
    count: Column, cumulative_count: Column, total_count: Column
) -> Column:
    """Return whether a value with ``count`` occurrences, ending at rank ``cumulative_count``, covers a median rank."""
    return (2 * cumulative_count >= total_count) & (
        2 * (cumulative_count - count) <= total_count
    )


def exact_medians(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    frequency: Column | None = None,
) -> DataFrame:
    """Return the exact median, as the double ``output_col``, for each group that has a non-null ``value_col``.

    For an even count, the median is the mean of the two middle values. ``frequency`` is the number of values
    each row represents, which lets callers pre-aggregate.
    """
    count = F.count("*") if frequency is None else F.sum(frequency)
    value_counts = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(count.alias("_count"))
    )
    ranked = with_running_totals(
        value_counts, keys, [value_col], {"_rank": col("_count")}
    )
    median_rows = ranked.filter(
        covers_median_rank(col("_count"), col("_rank"), col("_rank_total"))
    )
    return median_rows.groupBy(*keys).agg(
        ((F.min(value_col) + F.max(value_col)).cast("double") / 2).alias(output_col)
    )


def with_group_median(
    df: DataFrame, group_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Add the exact group median of ``value_col`` to each row. Null keys form their own group."""
    df = checkpoint(df)
    medians = exact_medians(df, [group_col], value_col, output_col)
    # Wrap the key in an array for a null-safe join: arrays compare equal even when they contain nulls.
    join_key = array(group_col).alias(_GROUP)
    return join_lookup(
        df.select("*", join_key), medians.select(join_key, output_col), _GROUP, "left"
    ).drop(_GROUP)


def _compute_slice_offsets(
    sliced: DataFrame, keys: Sequence[str], weights: Mapping[str, Column]
) -> DataFrame:
    """For each slice of a multi-slice group, sum the group's weights over the preceding slices and over all slices."""
    subtotals = [
        F.sum(weight).alias(f"_{name}_piece") for name, weight in weights.items()
    ]
    group_window = Window.partitionBy(*keys).orderBy(_SLICE)
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        sliced.groupBy(_SLICE, *keys)
        .agg(*subtotals)
        .select(
            _SLICE,
            *keys,
            *(
                F.sum(f"_{name}_piece").over(preceding_window).alias(f"_{name}_before")
                for name in weights
            ),
            *(
                F.sum(f"_{name}_piece").over(full_window).alias(f"_{name}_overall")
                for name in weights
            ),
            F.count("*").over(full_window).alias("_pieces"),
        )
        .filter(col("_pieces") > 1)
    )
