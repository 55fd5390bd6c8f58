"""Plan sequence packing from a histogram of piece lengths.

A pattern is a list of sizes that fill a sequence. All patterns of up to three sizes are enumerated, and their
repeat counts are fitted to the histogram by non-negative least squares and rounded. Remaining pieces are packed
with best-fit decreasing. See Krell et al., "Efficient sequence packing without cross-contamination" (2021).

The cost depends only on the sequence capacity, not on the number of pieces.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import product

import numpy as np

Pattern = tuple[int, ...]

# Above this capacity, lengths are quantised to this many sizes for the fit. Packing still uses the exact lengths.
MAX_SIZES = 1024

# Try each combination and keep the plan with the fewest sequences. Rounding to nearest suits most histograms,
# but wastes sequences when there are few pieces per size. So do underfilled patterns when most pieces are short.
_ROUNDING_LIFTS = (0.5, 1e-6, -0.5)
_MIN_FILL_RATIOS = (0, 0.995)


def plan_sequences(histogram: np.ndarray) -> Counter[Pattern]:
    """Return a repeat count for each pattern of lengths such that every piece is packed exactly once.

    ``histogram[length]`` is the number of pieces of that length. Its last index is the sequence capacity.
    """
    capacity = len(histogram) - 1
    length_to_size = np.rint(
        np.arange(capacity + 1) * min(capacity, MAX_SIZES) / capacity
    ).astype(np.int64)
    size_histogram = np.bincount(length_to_size, histogram * (length_to_size > 0))
    patterns = full_patterns(size_histogram)
    repeats = fit_repeats(patterns, size_histogram)
    plans = (
        _complete_plan(
            patterns,
            np.floor(repeats + rounding_offset).astype(np.int64),
            histogram,
            length_to_size,
            min_fill_ratio,
        )
        for min_fill_ratio, rounding_offset in product(
            _MIN_FILL_RATIOS, _ROUNDING_LIFTS
        )
    )
    return min(plans, key=Counter.total)


def full_patterns(histogram: np.ndarray) -> np.ndarray:
    """Enumerate the non-increasing size triples that sum to the capacity and start with an observed size.

    A size of 0 marks an unused slot.
    """
    capacity = len(histogram) - 1
    first, second = np.meshgrid(
        np.flatnonzero(histogram), np.arange(capacity // 2 + 1), indexing="ij"
    )
    third = capacity - first - second
    return np.stack([first, second, third], axis=-1)[
        (first >= second) & (second >= third) & (third >= 0)
    ]


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit repeat counts by non-negative least squares, using the Lawson-Hanson active-set method.

    Residuals are weighted by size, since a small unfilled slot wastes little space. The solution has at most one
    positive count per size, which keeps the rounding error small.
    """
    weights = np.arange(len(histogram)) / len(histogram)
    target = histogram / max(histogram.max(), 1)
    columns = np.ascontiguousarray(patterns.T)
    active = _ActiveSet(patterns, weights)
    solution = np.zeros(0)
    for _ in range(10 * len(histogram)):
        fitted = np.bincount(
            patterns[active.members].ravel(), np.repeat(solution, 3), len(histogram)
        )
        residuals = weights * (target - fitted)
        gains = residuals[columns[0]] + residuals[columns[1]] + residuals[columns[2]]
        if (
            not len(gains)
            or gains[best := gains.argmax()] < 1e-9
            or not active.add(best)
        ):
            break
        solution = np.append(solution, 0)
        optimum = solution + active.inverse[-1] * gains[best]
        while len(negative_idx := np.flatnonzero(optimum < 0)):
            step_sizes = solution[negative_idx] / (
                solution[negative_idx] - optimum[negative_idx]
            )
            solution += step_sizes.min() * (optimum - solution)
            leaving_idx = negative_idx[step_sizes.argmin()]
            optimum -= (
                active.inverse[leaving_idx]
                * optimum[leaving_idx]
                / active.inverse[leaving_idx, leaving_idx]
            )
            remaining_idx = active.remove(leaving_idx)
            solution = solution[remaining_idx]
            optimum = optimum[remaining_idx]
        solution = optimum
    repeats = np.zeros(len(patterns))
    repeats[active.members] = solution * histogram.max()
    return repeats


class _ActiveSet:
    """The active patterns and the incrementally updated inverse of their weighted Gram matrix."""

    def __init__(self, patterns: np.ndarray, weights: np.ndarray):
        self._patterns, self._weights = patterns, weights
        self._room = np.zeros((len(weights), len(weights)))
        self.members = np.zeros(0, np.int64)

    @property
    def inverse(self) -> np.ndarray:
        return self._room[: len(self.members), : len(self.members)]

    def add(self, pattern_idx: int) -> bool:
        """Append a pattern unless it is linearly dependent on the current members. Return whether it was added."""
        column = self._weights * np.bincount(
            self._patterns[pattern_idx], minlength=len(self._weights)
        )
        inner_products = column[self._patterns[self.members]].sum(axis=1)
        nonzero_idx = np.flatnonzero(inner_products)
        coefficients = inner_products[nonzero_idx] @ self.inverse[nonzero_idx]
        schur_complement = (
            column[self._patterns[pattern_idx]].sum() - inner_products @ coefficients
        )
        if schur_complement < 1e-10:
            return False
        self.members, update_vector = np.append(self.members, pattern_idx), np.append(
            coefficients, -1
        )
        self.inverse[-1] = self.inverse[:, -1] = 0
        self._update(update_vector, schur_complement)
        return True

    def remove(self, member_idx: int) -> np.ndarray:
        """Remove a member by swapping in the last one. Return the previous indices of the remaining members."""
        self._update(
            self.inverse[member_idx].copy(), -self.inverse[member_idx, member_idx]
        )
        self.inverse[member_idx] = self.inverse[-1]
        self.inverse[:, member_idx] = self.inverse[:, -1]
        remaining_idx = np.arange(len(self.members))
        remaining_idx[member_idx] = remaining_idx[-1]
        self.members = self.members[remaining_idx[:-1]]
        return remaining_idx[:-1]

    def _update(self, vector: np.ndarray, divisor: float) -> None:
        rows = np.flatnonzero(np.abs(vector) > 1e-13)
        self.inverse[rows] += np.outer(vector[rows] / divisor, vector)


def _complete_plan(
    patterns: np.ndarray,
    repeats: np.ndarray,
    histogram: np.ndarray,
    length_to_size: np.ndarray,
    min_fill_ratio: float,
) -> Counter[Pattern]:
    """Assign the available pieces to the fitted patterns, then pack the rest with best-fit decreasing.

    Patterns filled to less than ``min_fill_ratio`` of the capacity are discarded and their pieces repacked.
    """
    capacity = len(histogram) - 1
    remaining = histogram.tolist()
    groups_by_free_space: dict[int, list[tuple[Pattern, int]]] = {}
    free_spaces: list[int] = []

    def fill_slot(
        lengths: list[int], pattern: Pattern, count: int
    ) -> Iterator[tuple[Pattern, int]]:
        for length in lengths:
            if sum(pattern) + length <= capacity and (
                filled := min(count, remaining[length])
            ):
                remaining[length], count = remaining[length] - filled, count - filled
                yield (*pattern, length), filled
        if count:
            yield pattern, count

    def add_groups(groups: Iterable[tuple[Pattern, int]]) -> None:
        for pattern, count in groups:
            if pattern:
                insort(free_spaces, free_space := capacity - sum(pattern))
                groups_by_free_space.setdefault(free_space, []).append((pattern, count))

    for pattern_idx in np.flatnonzero(repeats > 0)[::-1]:
        groups = [((), int(repeats[pattern_idx]))]
        for size in patterns[pattern_idx].tolist():
            lengths = np.flatnonzero(length_to_size == size)[::-1].tolist()
            groups = [
                subgroup for group in groups for subgroup in fill_slot(lengths, *group)
            ]
        for pattern, count in groups:
            if sum(pattern) >= min_fill_ratio * capacity:
                add_groups([(pattern, count)])
            else:
                for length in pattern:
                    remaining[length] += count
    for length in range(capacity, 0, -1):
        while remaining[length]:
            best_fit = bisect_left(free_spaces, length)
            new_group = ((), max(remaining[length] // (capacity // length), 1))
            add_groups(
                fill_slot(
                    [length],
                    *(
                        groups_by_free_space[free_spaces.pop(best_fit)].pop()
                        if best_fit < len(free_spaces)
                        else new_group
                    ),
                )
            )

    plan: Counter[Pattern] = Counter()
    for pattern, count in (
        group for groups in groups_by_free_space.values() for group in groups
    ):
        plan[tuple(sorted(pattern, reverse=True))] += count
    return plan
