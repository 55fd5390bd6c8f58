"""Minimal perfect hashing with hash-and-displace: map n keys to slots 0 to n - 1 without collisions."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from larder.llm.arrays import mix64


@dataclass(frozen=True)
class PerfectHash:
    """One displacement seed per bucket. Single-key buckets store the bitwise complement of their slot instead."""

    seeds: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        """Build from distinct 64-bit hashes, placing the largest buckets first while most slots are still free."""
        size = len(keys)
        if not size or len(np.unique(keys)) < size:
            raise ValueError("A perfect hash needs at least one key, and no key twice")
        buckets = _slots(keys, 0, size)
        bucket_sizes = np.bincount(buckets)[buckets]
        seeds = np.zeros(size, np.int32)
        occupied = np.zeros(size, bool)
        for bucket_size in range(bucket_sizes.max(), 1, -1):
            pending = np.flatnonzero(bucket_sizes == bucket_size)
            seed = 1
            while len(pending):
                slots = _slots(keys[pending], seed, size)
                collisions = occupied[slots] | (np.bincount(slots)[slots] > 1)
                placed = ~np.isin(buckets[pending], buckets[pending[collisions]])
                seeds[buckets[pending[placed]]], occupied[slots[placed]] = seed, True
                pending, seed = pending[~placed], seed + 1
        seeds[buckets[bucket_sizes == 1]] = ~np.flatnonzero(~occupied)
        return cls(seeds)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key. Unknown keys also map to a slot, so callers must verify the match."""
        seeds = self.seeds[_slots(keys, 0, len(self.seeds))]
        return np.where(seeds < 0, ~seeds, _slots(keys, seeds, len(self.seeds)))


def _slots(keys: np.ndarray, seeds: np.ndarray | int, size: int) -> np.ndarray:
    return (mix64(keys + np.asarray(seeds).astype(np.uint64)) % np.uint64(size)).astype(
        np.int64
    )
