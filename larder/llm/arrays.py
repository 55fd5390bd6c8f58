"""NumPy helpers for ragged arrays, stored as a flat array of values and the start offset of each list."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def sum_per_list(
    values: np.ndarray, offsets: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Sum each list, returning 0 for empty lists."""
    totals = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype or values.dtype)
    non_empty = offsets[1:] > offsets[:-1]
    totals[non_empty] = np.add.reduceat(
        values, offsets[:-1][non_empty], dtype=totals.dtype
    )
    return totals


def range_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` that marks the indices in any ``[start, end)`` range."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs in which all ``keys`` are constant."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def distinct_per_list(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each list's distinct values in ascending order, their counts and the new list offsets."""
    values = values.copy()
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[start:end].sort()
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return (
        values[boundaries[:-1]],
        np.diff(boundaries),
        np.searchsorted(boundaries, offsets),
    )


def find(sorted_keys: np.ndarray, lookup_keys: np.ndarray) -> np.ndarray:
    """Return the first index of each lookup key in ``sorted_keys``, or -1 if it is not found."""
    if not len(sorted_keys):
        return np.full(len(lookup_keys), -1)
    indices = np.minimum(
        np.searchsorted(sorted_keys, lookup_keys), len(sorted_keys) - 1
    )
    return np.where(sorted_keys[indices] == lookup_keys, indices, -1)


def slice_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices with a total weight of at most ``max_weight``. Oversized elements get their own slice."""
    offsets = counts_to_offsets(weights)
    start = 0
    while start < len(weights):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_weight, side="right"))
            - 1,
        )
        yield slice(start, end)
        start = end


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    values = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    values ^= values >> np.uint64(31)
    return values


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array. uint64 hashes are reinterpreted as int64, since Spark has no unsigned integers."""
    if isinstance(values, np.ndarray) and values.dtype == np.uint64:
        values = values.view(np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of an Arrow list array, treating nulls as empty lists."""
    return column.flatten().to_numpy(zero_copy_only=False), list_offsets(column)


def list_offsets(column: pa.ListArray) -> np.ndarray:
    """Return the list offsets into ``column.flatten()``."""
    return counts_to_offsets(column.value_lengths().fill_null(0).to_numpy())
