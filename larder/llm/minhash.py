"""Shingle sets, MinHash signatures and a sequential Bayesian test for pruning candidate pairs.

The test follows Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast Similarity Search" (2012).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from larder.llm.arrays import distinct_per_list, mix64, counts_to_offsets, concat_ranges
from larder.llm.text import Texts, hash_windows

NUM_HASHES = 256
HASHES_PER_BATCH = 32

_MULTIPLIERS = mix64(np.arange(1, NUM_HASHES + 1)).astype(np.uint32) | np.uint32(1)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity settings. Texts are near-duplicates if their shingle sets' Jaccard similarity is at least ``percent``.

    Both banding and pruning can produce false negatives. ``miss_probability`` bounds the chance that a pair exactly at
    the threshold shares no band, and the posterior probability, over all batches, that a pruned pair met the threshold.
    """

    percent: int = 80
    shingle_words: int = 5
    miss_probability: float = 1e-5

    def __post_init__(self) -> None:
        if not (
            0 < self.percent <= 100
            and self.shingle_words > 0
            and 0 < self.miss_probability < 1
        ):
            raise ValueError(f"Not a usable similarity: {self}")
        if self._band_miss(1) > self.miss_probability:
            raise ValueError(f"{NUM_HASHES} hashes are too few for {self}")

    @cached_property
    def band_rows(self) -> int:
        """The largest number of hashes per band that satisfies ``miss_probability``, minimising false positives."""
        return max(
            rows
            for rows in range(1, NUM_HASHES + 1)
            if self._band_miss(rows) <= self.miss_probability
        )

    @property
    def bands(self) -> int:
        return NUM_HASHES // self.band_rows

    @cached_property
    def least_matches(self) -> list[int]:
        """The minimum cumulative number of matching hashes a pair needs after each batch to avoid being pruned."""
        hash_counts = range(HASHES_PER_BATCH, NUM_HASHES + 1, HASHES_PER_BATCH)
        return [
            int(
                np.argmax(self.posterior(n) >= self.miss_probability / len(hash_counts))
            )
            for n in hash_counts
        ]

    def posterior(self, num_compared: int) -> np.ndarray:
        """Return the probability that a pair meets the threshold, for each match count out of ``num_compared`` hashes.

        Under a uniform prior the match rate has a beta posterior, whose tail is a binomial sum. Signatures
        keep only one byte of each hash, so one mismatch in 256 collides and counts as a match.
        """
        rate = self.percent / 100 + (1 - self.percent / 100) / 256
        trials = num_compared + 1
        return np.cumsum(
            [
                math.comb(trials, m) * rate**m * (1 - rate) ** (trials - m)
                for m in range(trials)
            ]
        )

    def survivors(
        self, left: np.ndarray, right: np.ndarray, pairs: np.ndarray
    ) -> np.ndarray:
        """Return the ``pairs`` (row indices into two signature matrices) that pass the pruning test in every batch."""
        matches = np.zeros(len(pairs), np.int64)
        for batch_idx, min_matches in enumerate(self.least_matches):
            batch = slice(
                batch_idx * HASHES_PER_BATCH, (batch_idx + 1) * HASHES_PER_BATCH
            )
            matches += np.count_nonzero(
                left[pairs[:, 0], batch] == right[pairs[:, 1], batch], axis=1
            )
            pairs = pairs[matches >= min_matches]
            matches = matches[matches >= min_matches]
        return pairs

    def band_values(self, signatures: np.ndarray) -> np.ndarray:
        """Hash each band of each signature to a single value."""
        band_bytes = np.ascontiguousarray(
            signatures[:, : self.bands * self.band_rows]
        ).ravel()
        return (
            Texts(band_bytes, np.arange(0, len(band_bytes) + 1, self.band_rows))
            .hashes()
            .reshape(-1, self.bands)
        )

    def shingle_sets(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted 64-bit hashes of each text's distinct shingles, and their offsets."""
        words = texts.lower().words()
        widths = np.minimum(words.counts, self.shingle_words)
        counts = np.where(widths > 0, words.counts - widths + 1, 0)
        shingles = hash_windows(
            words.hashes,
            concat_ranges(words.offsets[:-1], counts),
            np.repeat(widths, counts),
        )
        values, _, offsets = distinct_per_list(shingles, counts_to_offsets(counts))
        return values, offsets

    def holds(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether the exact Jaccard similarity of two shingle sets meets the threshold."""
        intersection_size = len(np.intersect1d(left, right, assume_unique=True))
        return 100 * intersection_size >= self.percent * (
            len(left) + len(right) - intersection_size
        )

    def _band_miss(self, rows_per_band: int) -> float:
        return (1 - (self.percent / 100) ** rows_per_band) ** (
            NUM_HASHES // rows_per_band
        )


def signatures(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute a MinHash signature per set: one byte for each of ``NUM_HASHES`` permutations, or zeros if empty."""
    non_empty = np.flatnonzero(np.diff(offsets))
    hashes = shingles.astype(np.uint32) | np.uint32(1)
    starts = offsets[non_empty]
    min_hashes = np.zeros((len(offsets) - 1, NUM_HASHES), np.uint32)
    for hash_idx, multiplier in enumerate(_MULTIPLIERS):
        min_hashes[non_empty, hash_idx] = np.minimum.reduceat(
            hashes * multiplier, starts
        )
    return mix64(min_hashes).astype(np.uint8)
