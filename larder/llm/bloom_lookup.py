"""Distributed lookups in a log-frequency Bloom filter that is too large to broadcast.

Consecutive shards are grouped into routes, each small enough to fit in one task's memory. Each bundle (a batch of
texts) sends one row of packed keys per route and receives one byte per key. A hot key therefore appears only once
per bundle, and keys are not shuffled back with the results.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    flatten,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
)

from larder.llm.arrays import (
    from_list_array,
    counts_to_offsets,
    run_offsets,
    to_list_array,
)
from larder.llm.bloom import LogFrequencyFilter, assign_shards
from larder.llm.tasks import map_batches, iter_sorted_groups
from larder.session import shuffle_partitions

MAX_SHARDS_PER_ROUTE = 256


def look_up_levels(
    bundles_df: DataFrame,
    extract_keys: Callable[[pa.Array], np.ndarray],
    shards_df: DataFrame,
    shard_count: int,
) -> DataFrame:
    """Return, for each ``bundle``, the ``levels`` of the sorted keys that ``extract_keys`` finds in its ``texts``."""
    num_partitions = shuffle_partitions(bundles_df.sparkSession)
    span = min(math.ceil(shard_count / num_partitions), MAX_SHARDS_PER_ROUTE)
    # Replicate routes when there are fewer routes than partitions, e.g. when a small model scores a large corpus.
    replicas = max(num_partitions // math.ceil(shard_count / span), 1)

    def build_requests(batch: pa.RecordBatch) -> Iterator[Sequence]:
        for bundle, texts in zip(batch["bundle"], batch["texts"]):
            keys = extract_keys(texts.values)
            routes = assign_shards(keys, shard_count) // span
            offsets = run_offsets(routes)
            yield routes[offsets[:-1]], pa.repeat(
                bundle, len(offsets) - 1
            ), to_list_array(keys, offsets)

    requests_df = map_batches(
        bundles_df, build_requests, "route bigint, bundle bigint, keys array<bigint>"
    )
    probe_df = requests_df.withColumns(
        {"copy": pmod(F.hash("bundle"), replicas), "is_probe": lit(True)}
    )
    build_df = shards_df.withColumns(
        {"route": expr(f"shard div {span}"), "is_probe": lit(False)}
    )
    union_df = probe_df.unionByName(
        build_df.withColumn("copy", explode(sequence(lit(0), lit(replicas - 1)))), True
    )
    partition_id = pmod(col("route") * replicas + col("copy"), num_partitions).cast(
        "int"
    )
    partitioned_df = union_df.repartitionById(
        num_partitions, partition_id
    ).sortWithinPartitions("route", "is_probe")
    output_schema = "bundle bigint, route bigint, levels array<tinyint>"
    results_df = partitioned_df.mapInArrow(
        partial(_probe_shards, shard_count, span), output_schema
    )
    sorted_results = sort_array(collect_list(struct("route", "levels")))
    return results_df.groupBy("bundle").agg(
        flatten(sorted_results["levels"]).alias("levels")
    )


def _probe_shards(
    shard_count: int, span: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Buffer each route's shard rows, which sort first, then stream its probe rows against them."""
    shard_bytes: dict[int, bytes] = {}
    for (route, is_probe), group_batches in iter_sorted_groups(
        batches, "route", "is_probe"
    ):
        if not is_probe:
            shard_bytes = {
                row["shard"]: row["words"]
                for batch in group_batches
                for row in batch.to_pylist()
            }
            continue
        # Empty shards have no row, so default to a single zero word.
        words = [
            np.frombuffer(shard_bytes.get(route * span + i, bytes(8)), np.uint64)
            for i in range(span)
        ]
        offsets = counts_to_offsets(np.array([len(shard) for shard in words]))
        bloom_filter = LogFrequencyFilter(
            np.concatenate(words), offsets, shard_count, route * span
        )
        for batch in group_batches:
            keys, offsets = from_list_array(batch["keys"])
            levels = to_list_array(bloom_filter.levels(keys.view(np.uint64)), offsets)
            yield pa.record_batch(
                {"bundle": batch["bundle"], "route": batch["route"], "levels": levels}
            )
