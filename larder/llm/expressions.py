"""Column expression helpers shared by several operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    crc32,
    lit,
    split,
    transform,
)

from larder.llm.text import WHITESPACE_CHARS


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), lambda computed: body(computed))[0]


def split_words(text: Column) -> Column:
    """Split text into words on whitespace. Null text gives an empty array."""
    return array_remove(split(coalesce(text, lit("")), f"[{WHITESPACE_CHARS}]"), "")


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, equals ``fold``. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def is_sample_candidate(
    row_hash: Column, sample_size: int, population_size: Column
) -> Column:
    """Check whether a 64-bit hash could be among the ``sample_size`` smallest of ``population_size`` distinct hashes.

    About twice the sample size passes this filter, so the final selection task gets few rows regardless of table size.
    """
    return (row_hash / 2.0**64 + 0.5) * population_size <= 2 * sample_size + 64


def sample_by_hash(df: DataFrame, row_hash: Column, sample_size: int) -> DataFrame:
    """Deterministically sample the ``sample_size`` rows with the smallest ``row_hash``, which must be unique."""
    return (
        df.filter(is_sample_candidate(row_hash, sample_size, lit(df.count())))
        .orderBy(row_hash)
        .limit(sample_size)
    )
