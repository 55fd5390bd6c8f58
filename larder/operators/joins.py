"""Skew-resistant joins between a large table and a smaller lookup table.

The lookup is computed once, and its size is measured in the same pass. If it fits the limit, it is broadcast.
Otherwise both sides are shuffled and hot keys are split across tasks, either by adaptive query execution (AQE), which
detects skew from shuffle statistics at no extra cost, or, without AQE, by salting, which needs an extra key scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import DateType, IntegralType, NumericType

from larder.operators.columns import quoted
from larder.operators.frequent import frequent_values
from larder.session import shuffle_partitions
from larder.storage import checkpoint

BROADCAST_LIMIT_SETTING = "spark.larder.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

_ADAPTIVE_SETTINGS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.skewJoin.enabled",
)
_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")
_BYTES_PER_VALUE = 24
_SALTS_PER_TASK = 4
_MAX_SALTS = 2000
_COUNTERS_PER_SALT = 12
_SALT = "_salt"


@dataclass(frozen=True)
class BroadcastJoin:
    """Broadcast the lookup to every executor to avoid shuffling the large side."""

    lookup: DataFrame
    keys: list[str]

    def __call__(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        return rows.join(broadcast(self.lookup), self.keys, how)


@dataclass(frozen=True)
class AdaptiveJoin:
    """Shuffle both sides and let AQE split skewed partitions."""

    lookup: DataFrame
    keys: list[str]

    def __call__(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        return join_with_adaptive_skew(rows, self.lookup.hint("merge"), self.keys, how)


@dataclass(frozen=True)
class SaltedJoin:
    """Shuffle both sides, distributing the rows of each hot key across ``salts`` salt buckets.

    The salt is derived from the input partition ID, which also spreads exact duplicates, and from two columns that
    are cheap to read. It is deterministic, so a retried task assigns the same salts.
    """

    lookup: DataFrame
    keys: list[str]
    salts: int
    hot_hashes: list[int]

    def __call__(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        num_salts = when(
            _key_hash(rows, self.keys).isin(self.hot_hashes), self.salts
        ).otherwise(1)
        salt = pmod(F.hash(spark_partition_id(), *self._salt_columns(rows)), num_salts)
        salted_lookup = self.lookup.withColumn(
            _SALT, explode(sequence(lit(0), num_salts - 1))
        )
        return (
            rows.withColumn(_SALT, salt)
            .join(salted_lookup.hint("merge"), [*self.keys, _SALT], how)
            .drop(_SALT)
        )

    def _salt_columns(self, rows: DataFrame) -> list[str]:
        narrow_cols = (
            field.name
            for field in rows.schema
            if isinstance(field.dataType, IntegralType | DateType)
        )
        return [name for name in narrow_cols if name not in self.keys][:2]


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: str | Sequence[str],
    how: str = "inner",
    reduced: bool = False,
) -> DataFrame:
    """Run ``rows.join(lookup, keys, how)`` with skew handling.

    Filter both sides first, since later filters may not be pushed down. Set ``reduced`` if ``rows`` is already
    aggregated enough to have no hot keys.
    """
    if how not in _JOIN_TYPES:
        raise ValueError(f"A lookup join is one of {_JOIN_TYPES}, not {how!r}")
    return choose_join(rows, lookup, keys, reduced)(rows, how)


def choose_join(
    rows: DataFrame, lookup: DataFrame, keys: str | Sequence[str], reduced: bool = False
) -> BroadcastJoin | AdaptiveJoin | SaltedJoin:
    """Checkpoint the lookup and choose a join strategy, which can be reused for DataFrames derived from ``rows``."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    conf = rows.sparkSession.conf
    lookup, size_bytes = _checkpoint_with_size(lookup)
    broadcast_enabled = not conf.get("spark.sql.autoBroadcastJoinThreshold").startswith(
        "-"
    )
    if broadcast_enabled and size_bytes <= int(
        conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    ):
        return BroadcastJoin(lookup, keys)
    if reduced or all(conf.get(name).lower() == "true" for name in _ADAPTIVE_SETTINGS):
        return AdaptiveJoin(lookup, keys)
    # Use several salts per task to even out hash partitioning. The salt count also roughly caps the number of hot keys.
    num_salts = min(_SALTS_PER_TASK * shuffle_partitions(rows.sparkSession), _MAX_SALTS)
    hot_hashes = frequent_values(
        rows, _key_hash(rows, keys), 1 / num_salts, _COUNTERS_PER_SALT * num_salts
    )
    return SaltedJoin(
        lookup, keys, num_salts, [row.value for row in hot_hashes.collect()]
    )


def join_with_adaptive_skew(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join so that AQE can split skewed partitions, even if ``other`` is grouped by the join keys.

    AQE does this only if both sides come directly from a shuffle and no downstream step relies on their
    partitioning. A temporary extra join key ensures both conditions.
    """
    left, right = (
        side.withColumn(_SALT, _key_hash(rows, keys) > 0) for side in (rows, other)
    )
    return left.join(right, [*keys, _SALT], how).drop(_SALT)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner or left join with null-safe equality, so that null keys match each other."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def _checkpoint_with_size(lookup: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint the lookup and return it with its estimated uncompressed size in bytes."""
    var_width_cols = (
        field.name
        for field in lookup.schema
        if not isinstance(field.dataType, NumericType | DateType)
    )
    lengths = (
        coalesce(octet_length(col(quoted(name)).cast("string")), lit(0))
        for name in var_width_cols
    )
    row_bytes = sum(lengths, lit(_BYTES_PER_VALUE * len(lookup.columns)).cast("bigint"))
    observation = Observation()
    checkpointed = checkpoint(
        lookup.observe(observation, F.sum(row_bytes).alias("bytes"))
    )
    return checkpointed, observation.get["bytes"] or 0


def _key_hash(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the keys cast to their types in ``rows``, since equal numbers of different widths hash differently."""
    return xxhash64(*(col(key).try_cast(rows.schema[key].dataType) for key in keys))
