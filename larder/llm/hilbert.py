"""Hilbert curve sort keys for randomly projected and shifted vectors."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

AXES = 16
BITS = 12

# Maximum shift, as a fraction of an axis. Random shifts keep the curves from all splitting the densest region.
_MAX_SHIFT = 0.25


@dataclass(frozen=True)
class HilbertCurves:
    """A set of Hilbert curves, each over its own random projection of the normalized vectors."""

    centre: np.ndarray
    projections: np.ndarray
    shifts: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_curves: int, seed: int) -> HilbertCurves:
        """Generate ``n_curves`` random curves, scaled so vectors distributed like ``sample`` fill each cube evenly."""
        rng = np.random.default_rng(seed)
        unit_vectors = _normalize_vectors(sample)
        n_dims = max(sample.shape[1], AXES)
        projections = np.linalg.qr(rng.standard_normal((n_curves, n_dims, AXES))).Q[
            :, : sample.shape[1]
        ]
        std = (unit_vectors @ projections).std(axis=1, keepdims=True)
        shifts = rng.uniform(0, _MAX_SHIFT, (n_curves, 1, AXES))
        return cls(
            unit_vectors.mean(axis=0), projections / np.maximum(std, 1e-9), shifts
        )

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return the key bytes for every vector on every curve, ordered by curve and then by vector."""
        # Approximate the normal CDF to make the coordinates nearly uniform.
        uniform = (
            1
            + np.tanh(
                0.85 * (_normalize_vectors(vectors) - self.centre) @ self.projections
            )
        ) / 2
        cells = ((uniform + self.shifts) / (1 + _MAX_SHIFT) * 2**BITS).astype(np.uint16)
        return hilbert_keys(cells.reshape(-1, AXES), BITS)


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return each cell's distance along the Hilbert curve, as bytes that sort in curve order.

    See Skilling, "Programming the Hilbert curve" (2004).
    """
    axes = cells.T.astype(np.uint16, order="C")
    for level in range(bits - 1, 0, -1):
        low_mask = np.uint16((1 << level) - 1)
        for axis in axes:
            invert_mask = (axis >> level & 1) * low_mask
            swap_mask = (axes[0] ^ axis) & (low_mask ^ invert_mask)
            axis ^= swap_mask
            axes[0] ^= swap_mask | invert_mask
    gray_code = np.concatenate(
        [(axes >> level & 1).astype(np.uint8) for level in reversed(range(bits))]
    )
    return np.ascontiguousarray(
        np.packbits(np.bitwise_xor.accumulate(gray_code), axis=0).T
    )


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
