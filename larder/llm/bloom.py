"""A log-frequency Bloom filter that approximates counts using only membership tests.

A key with count c is inserted once for each level from 1 to 1 + floor(log2(c)). Lookups probe successive levels
until one is absent. Errors are one-sided: a level can be overestimated but never underestimated. See Talbot and
Osborne, "Smoothed Bloom filter language models" (2007).

Keys are 64-bit hashes. Each maps to one shard, so shards can be built and probed independently or concatenated.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from larder.llm.arrays import mix64, concat_ranges

MAX_LEVEL = 63

# All bits of an entry are in one 64-bit word, so a probe needs a single memory read.
_NUM_HASHES = 5


@dataclass(frozen=True)
class LogFrequencyFilter:
    """A contiguous range of the ``shard_count`` shards, starting at ``first``, stored as ``words`` and ``offsets``."""

    words: np.ndarray
    offsets: np.ndarray
    shard_count: int = 1
    first: int = 0

    @classmethod
    def of(
        cls, keys: np.ndarray, counts: np.ndarray, bits_per_entry: int
    ) -> LogFrequencyFilter:
        """Build a single-shard filter from distinct ``keys`` and their ``counts``."""
        levels = np.frexp(counts)[1]
        size = int(levels.sum()) * bits_per_entry // 64 + 1
        shard = cls(np.zeros(size, np.uint64), np.array([0, size]))
        indices, masks = _word_indices_and_masks(
            np.repeat(keys, levels),
            concat_ranges(1, levels).astype(np.uint64),
            np.uint64(size),
        )
        np.bitwise_or.at(shard.words, indices, masks)
        return shard

    def levels(
        self, keys: np.ndarray, max_levels: np.ndarray | int = MAX_LEVEL
    ) -> np.ndarray:
        """Return the level of each key, or 0 if it is absent. Probing stops at the key's bound in ``max_levels``."""
        shard_indices = assign_shards(keys, self.shard_count) - self.first
        starts = self.offsets[shard_indices]
        sizes = np.diff(self.offsets).astype(np.uint64)[shard_indices]
        levels = np.zeros(len(keys), np.int8)
        max_levels = np.broadcast_to(max_levels, len(keys))
        level, pending = 1, np.flatnonzero(max_levels)
        while len(pending):
            indices, masks = _word_indices_and_masks(
                keys[pending], np.uint64(level), sizes[pending]
            )
            hits = pending[self.words[starts[pending] + indices] & masks == masks]
            levels[hits] = level
            level, pending = level + 1, hits[max_levels[hits] > level]
        return levels


def assign_shards(keys: np.ndarray, shard_count: int) -> np.ndarray:
    """Range-partition keys into shards, so that shard IDs are monotonic in the key."""
    return ((keys >> np.uint64(32)) * np.uint64(shard_count) >> np.uint64(32)).astype(
        np.int64
    )


def expected_counts(levels: np.ndarray) -> np.ndarray:
    """Return the midpoint of the count range that each level represents."""
    return np.append(0, 1.5 * 2.0 ** np.arange(MAX_LEVEL) - 0.5)[levels]


def _word_indices_and_masks(
    keys: np.ndarray, levels: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shard-relative word index and the bitmask for each key at its level."""
    hashes = mix64(keys + levels)
    masks = np.zeros(len(keys), np.uint64)
    for i in range(_NUM_HASHES):
        masks |= np.uint64(1) << (hashes >> np.uint64(6 * i) & np.uint64(63))
    return ((hashes >> np.uint64(32)) * sizes >> np.uint64(32)).astype(np.int64), masks
