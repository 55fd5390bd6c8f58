"""Deterministic random sampling with exact sample sizes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, lit, sqrt, xxhash64

from larder.operators.groups import reduce_groups, repeat_rows
from larder.operators.joins import join_lookup
from larder.operators.ordering import with_rank
from larder.storage import ScratchSpace, checkpoint


def sample_per_group(
    df: DataFrame, group_col: str, one_in: int, seed: int = 0, margin: float = 8
) -> DataFrame:
    """Sample ``ceil(n / one_in)`` rows without replacement from each non-null group of ``n`` rows.

    Every row, including each duplicate, gets a pseudo-random score (``_ticket``) from a hash of its values, and
    the lowest scores are selected. The sample is therefore independent of row order and partitioning.

    Only scores below a cutoff are sorted. The cutoff is ``margin`` standard deviations above the expected
    highest selected score. If a group still has too few candidates, sampling is retried with a wider margin.
    The margin affects performance, never the result.
    """
    sample_size = expr(f"(count + {one_in - 1}) div {one_in}")
    cutoff = (sample_size + margin * (sqrt(sample_size) + margin)) / col("count")
    # xxhash64 skips nulls, so hash each column's null flag as well.
    row_hash = xxhash64(lit(seed), *df.columns, *map(isnull, df.columns))
    hashed_df = df.dropna(subset=[group_col]).withColumn("_values", row_hash)
    with ScratchSpace(df.sparkSession) as scratch:
        hashes = scratch.keep(hashed_df.select(group_col, "_values"))
        group_sizes = hashes.groupBy(group_col).count()
        quotas = scratch.keep(
            group_sizes.select(
                group_col, sample_size.alias("_wanted"), cutoff.alias("_cutoff")
            )
        )
        candidates = checkpoint(
            _select_candidates(hashed_df, hashes, quotas, group_col)
        )
        filled_quotas = (
            candidates.groupBy(group_col, "_wanted")
            .count()
            .filter(col("count") >= col("_wanted"))
        )
        if not quotas.join(filled_quotas, group_col, "left_anti").isEmpty():
            return sample_per_group(df, group_col, one_in, seed, 2 * margin + 1)
    tie_breakers = [name for name in df.columns if name != group_col]
    ranked = with_rank(
        candidates, [group_col], ["_ticket", *tie_breakers, "_copy"], "_place"
    )
    return ranked.filter(col("_place") <= col("_wanted")).select(*df.columns)


def _select_candidates(
    hashed_df: DataFrame, hashes: DataFrame, quotas: DataFrame, key: str
) -> DataFrame:
    """Return the rows, including duplicates, whose score is at or below their group's cutoff.

    Nearly all rows are filtered out using ``hashes`` alone. Only the rest are shuffled and compared in full.
    """
    # Pre-filter on the global maximum cutoff, which requires no join.
    max_cutoff = lit(quotas.agg(F.max("_cutoff")).first()[0])
    flagged = join_lookup(
        hashed_df,
        _find_candidate_duplicate_hashes(hashes, max_cutoff),
        "_values",
        "left",
    )
    candidates = flagged.filter((_ticket(lit(0)) <= max_cutoff) | col("_by_a_copy"))
    row_counts = candidates.groupBy(*hashed_df.columns).agg(count("*").alias("_copies"))
    scored = repeat_rows(row_counts, "_copies", "_copy").withColumn(
        "_ticket", _ticket(col("_copy"))
    )
    return (
        scored.filter(col("_ticket") <= max_cutoff)
        .join(quotas, key)
        .filter(col("_ticket") <= col("_cutoff"))
    )


def _find_candidate_duplicate_hashes(hashes: DataFrame, cutoff: Column) -> DataFrame:
    """Return the hashes whose first occurrence scores above ``cutoff`` while at least one duplicate does not.

    Hash collisions are treated as duplicates here, which can only add candidates.
    """
    hash_counts = reduce_groups(
        hashes.withColumn("_copies", lit(1)), ["_values"], {"_copies": F.sum}
    )
    duplicates = hash_counts.filter((col("_copies") > 1) & (_ticket(lit(0)) > cutoff))
    within_cutoff = repeat_rows(duplicates, "_copies", "_copy").filter(
        _ticket(col("_copy")) <= cutoff
    )
    return (
        within_cutoff.select("_values").distinct().withColumn("_by_a_copy", lit(True))
    )


def _ticket(copy_index: Column) -> Column:
    """Return a uniform score between 0 and 1, derived from the row hash and ``copy_index``."""
    return xxhash64("_values", copy_index.cast("bigint")).cast("double") / 2.0**64 + 0.5
