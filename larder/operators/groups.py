"""Per-key operators that never require all rows of a key in a single task."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    explode,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from larder.session import shuffle_partitions

ROWS_PER_TASK_SETTING = "spark.larder.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 500_000

_SAMPLES_PER_TASK = 100
_LARGE_GROUP_MIN_SAMPLES = 10
_SHARDS = 1024
_SHARD = "_shard"
_COPIES_PER_BATCH = 65_536


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` per key. Each task shuffles only its own latest rows."""
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    latest = df.groupBy(*keys).agg(
        F.max(struct(*order_by, *other_cols)).alias("_winner")
    )
    return latest.select(*keys, "_winner.*").select(*df.columns)


def first_per_key(df: DataFrame, key: str, attributes: Sequence[str]) -> DataFrame:
    """Return the ``attributes`` of the first row per non-null key, ordered by those attributes with nulls last."""
    sort_cols = [
        col
        for name in attributes
        for col in (isnull(name).alias(f"_no_{name}"), F.col(name))
    ]
    first_rows = (
        df.dropna(subset=[key])
        .groupBy(key)
        .agg(F.min(struct(*sort_cols)).alias("_first"))
    )
    return first_rows.select(
        key, *(F.col("_first")[name].alias(name) for name in attributes)
    )


def reduce_groups(
    df: DataFrame,
    keys: Sequence[str],
    agg_funcs: Mapping[str, Callable[[str], Column]],
    together: Sequence[str] = (),
    ordered: bool = False,
) -> DataFrame:
    """Aggregate by ``keys``, optimized for high-cardinality data where most groups have a single row.

    ``agg_funcs`` maps each non-key column to a function that can re-aggregate its own partial results, such as
    ``min``, ``max`` or ``sum``. The output is partitioned by the keys in ``together``, by range if ``ordered`` is set.

    A plain ``groupBy`` would hold a whole input split in memory and gain little from partial aggregation. Instead,
    the input is first repartitioned according to its row count. A sampling pass estimates that count and detects
    skewed groups, which are pre-aggregated before the shuffle. The estimates affect performance, never the result.
    """
    spark = df.sparkSession
    key_hash = xxhash64(*keys)
    df = df.select(*keys, *agg_funcs)
    agg_exprs = [func(name).alias(name) for name, func in agg_funcs.items()]
    rows_per_task = int(
        spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK))
    )
    key_counts = (
        df.sample(min(1.0, _SAMPLES_PER_TASK / rows_per_task), seed=0)
        .groupBy(key_hash.alias("hash"))
        .count()
    )
    sample_size, hot_hashes = key_counts.agg(
        F.sum("count"),
        collect_list(when(F.col("count") >= _LARGE_GROUP_MIN_SAMPLES, F.col("hash"))),
    ).first()
    if hot_hashes:
        is_hot_key = key_hash.isin(hot_hashes)
        df = df.filter(~is_hot_key).union(
            df.filter(is_hot_key).groupBy(*keys).agg(*agg_exprs)
        )
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        math.ceil((sample_size or 0) / _SAMPLES_PER_TASK),
    )
    repartition = df.repartitionByRange if ordered else df.repartition
    return (
        repartition(num_partitions, *(together or keys)).groupBy(*keys).agg(*agg_exprs)
    )


def with_group_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    agg_func: Callable[[str], Column],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``agg_func(value_col)`` over each row's group, like a window function but for groups of any size.

    ``agg_func`` must be able to re-aggregate its own partial results, like ``min``, ``max`` or ``sum``. Groups are
    sharded by ``value_col``, which should therefore vary within each group. Rows with a null key are dropped.
    ``df`` is scanned twice.
    """
    sharded = df.withColumn(_SHARD, pmod(xxhash64(value_col), lit(_SHARDS)))
    shard_aggs = sharded.groupBy(*keys, _SHARD).agg(
        agg_func(value_col).alias(output_col)
    )
    group_aggs = shard_aggs.withColumn(
        output_col, agg_func(output_col).over(Window.partitionBy(*keys))
    )
    return sharded.join(group_aggs, [*keys, _SHARD]).drop(_SHARD)


def repeat_rows(df: DataFrame, count_col: str, index_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times, numbered from 0 in ``index_col``. Large counts are split across tasks."""
    last_index = F.col(count_col).cast("bigint") - 1
    batch_starts = sequence(lit(0).cast("bigint"), last_index, lit(_COPIES_PER_BATCH))
    batches = df.filter(last_index >= 0).withColumn(index_col, explode(batch_starts))
    repartitioned = batches.repartition(
        shuffle_partitions(df.sparkSession), *batches.columns
    )
    batch_indices = sequence(
        index_col, least(F.col(index_col) + _COPIES_PER_BATCH - 1, last_index)
    )
    return repartitioned.withColumn(index_col, explode(batch_indices))
