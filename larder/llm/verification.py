"""Candidate pair verification: prune batches of tiles by MinHash signature, then compare full shingle sets."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_union,
    coalesce,
    collect_list,
    count,
    explode,
    flatten,
    floor,
    lit,
    pmod,
    sequence,
    sqrt,
    struct,
    xxhash64,
)

from larder.llm.arrays import (
    list_offsets,
    slice_by_weight,
    concat_ranges,
    run_offsets,
    to_list_array,
)
from larder.llm.buckets import TILE_BYTES, TILE_MEMBERS
from larder.llm.minhash import NUM_HASHES, SimilarityConfig
from larder.llm.tasks import map_batches
from larder.llm.text import Texts
from larder.operators.joins import join_with_adaptive_skew
from larder.storage import ScratchSpace

_TEXT_TILE_KEY = ["one_block", "other_block"]
_PAIR_FIELDS = ("one", "other", "one_component", "other_component")
_CANDIDATE_PAIRS_SCHEMA = f"one_block bigint, other_block bigint, pairs array<struct<{', '.join(f'{n}: bigint' for n in _PAIR_FIELDS)}>>"


def confirmed_links(
    texts: DataFrame,
    similarity: SimilarityConfig,
    scratch: ScratchSpace,
    tiles: DataFrame,
) -> DataFrame:
    """Return enough edges between components to connect all similar pairs in ``tiles``."""
    candidates = map_batches(
        tiles, partial(_prune_pairs, similarity), _CANDIDATE_PAIRS_SCHEMA
    )
    pairs = scratch.keep(
        candidates.groupBy(*_TEXT_TILE_KEY).agg(
            flatten(collect_list("pairs")).alias("pairs")
        )
    )
    requests = pairs.select(
        *_TEXT_TILE_KEY, explode(array_union("pairs.one", "pairs.other")).alias("place")
    )
    texts_agg = collect_list(struct("place", "text")).alias("texts")
    pairs_with_texts = (
        _with_texts(requests, texts)
        .groupBy(*_TEXT_TILE_KEY)
        .agg(texts_agg)
        .join(pairs, _TEXT_TILE_KEY)
    )
    return map_batches(
        pairs_with_texts, partial(_verify_pairs, similarity), "one bigint, other bigint"
    )


def _with_texts(requests: DataFrame, texts: DataFrame) -> DataFrame:
    """Attach texts with a salted join on ``place``. A text requested by n tiles gets sqrt(n) salts.

    AQE would not split hot keys, such as a large group's pivot, because the requests are tiny and only the output is large.
    """
    salt_counts = requests.groupBy("place").agg(floor(sqrt(count("*"))).alias("salts"))
    hot_keys = salt_counts.filter("salts > 1")
    n_salts = coalesce("salts", lit(1))
    salt = pmod(xxhash64(*_TEXT_TILE_KEY), n_salts).alias("salt")
    salted_requests = join_with_adaptive_skew(
        requests, hot_keys, ["place"], "left"
    ).select(*requests.columns, salt)
    salted_texts = texts.join(hot_keys, "place", "left").withColumn(
        "salt", explode(sequence(lit(0), n_salts - 1))
    )
    return salted_requests.join(salted_texts, ["place", "salt"])


class _TileSide:
    """Flattened members from one side of every tile in a batch."""

    def __init__(self, column: pa.ListArray, similarity: SimilarityConfig):
        positions, components, packed_signatures = column.flatten().flatten()
        self.offsets = list_offsets(column)
        self.counts = np.diff(self.offsets)
        self.places = positions.to_numpy()
        self.components = components.to_numpy()
        self.signatures = Texts.of(packed_signatures).data.reshape(-1, NUM_HASHES)
        self.bands = similarity.band_values(self.signatures)


def _prune_pairs(
    similarity: SimilarityConfig, tiles: pa.RecordBatch
) -> Iterator[Sequence]:
    left = _TileSide(tiles["ones"], similarity)
    right = _TileSide(tiles["others"], similarity)
    bands = tiles["band"].to_numpy()
    is_self_join = tiles["square"].to_numpy(zero_copy_only=False)
    pair_counts = left.counts * right.counts
    for chunk in slice_by_weight(pair_counts, 2 * TILE_MEMBERS**2):
        tile_idx = np.repeat(np.arange(chunk.start, chunk.stop), pair_counts[chunk])
        row, column = np.divmod(
            concat_ranges(0, pair_counts[chunk]), right.counts[tile_idx]
        )
        left_idx = left.offsets[tile_idx] + row
        right_idx = right.offsets[tile_idx] + column
        is_candidate = (left.components[left_idx] != right.components[right_idx]) & (
            ~is_self_join[tile_idx] | (row < column)
        )
        left_idx = left_idx[is_candidate]
        right_idx = right_idx[is_candidate]
        band = bands[tile_idx[is_candidate]]
        # Deduplicate pairs that share several LSH buckets by keeping only the first matching band.
        is_first_band = (band < 0) | (
            band == np.argmax(left.bands[left_idx] == right.bands[right_idx], axis=1)
        )
        left_idx, right_idx = similarity.survivors(
            left.signatures,
            right.signatures,
            np.column_stack([left_idx, right_idx])[is_first_band],
        ).T

        columns = [
            left.places[left_idx],
            right.places[right_idx],
            left.components[left_idx],
            right.components[right_idx],
        ]
        blocks = np.sort(np.array(columns[:2]) // TILE_BYTES, axis=0)
        order = np.lexsort(blocks)
        offsets = run_offsets(*blocks[:, order])
        pairs = pa.StructArray.from_arrays(
            [values[order] for values in columns], _PAIR_FIELDS
        )
        yield *blocks[:, order[offsets[:-1]]], to_list_array(pairs, offsets)


def _verify_pairs(
    similarity: SimilarityConfig, tiles: pa.RecordBatch
) -> Iterator[Sequence]:
    positions, texts = tiles["texts"].flatten().flatten()
    shingles, offsets = similarity.shingle_sets(Texts.of(texts))
    shingle_sets = dict(zip(positions.to_pylist(), np.split(shingles, offsets[1:-1])))
    parents: dict[int, int] = {}

    def find_root(component: int) -> int:
        while component in parents:
            parent = parents[component]
            parents[component] = component = parents.get(parent, parent)
        return component

    for left, right, *components in zip(
        *(column.to_numpy().tolist() for column in tiles["pairs"].flatten().flatten())
    ):
        min_root, max_root = sorted(map(find_root, components))
        if min_root != max_root and similarity.holds(
            shingle_sets[left], shingle_sets[right]
        ):
            parents[max_root] = min_root
    yield list(parents), [find_root(component) for component in parents]
