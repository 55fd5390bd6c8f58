"""Vectorised word splitting and n-gram hashing for batches of text, without a Python object per word."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from larder.llm.arrays import mix64, counts_to_offsets, concat_ranges, sum_per_list

# Word separators, for use inside a regex character class: space, and tab through carriage return.
WHITESPACE_CHARS = r"\x20\x09-\x0D"

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


@dataclass(frozen=True)
class Texts:
    """Byte strings stored contiguously in ``data`` and delimited by ``offsets``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Texts:
        """Build from an Arrow string or binary column, treating nulls as empty strings."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def to_arrow(self) -> pa.BinaryArray:
        buffers = [
            None,
            pa.array(self.offsets, pa.int32()).buffers()[1],
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self.offsets) - 1, buffers)

    def strings(self) -> list[str]:
        return [
            text.decode(errors="replace")
            for text in self.to_arrow().to_numpy(zero_copy_only=False)
        ]

    def take(self, indices: np.ndarray) -> Texts:
        return Texts.of(self.to_arrow().take(indices))

    def lower(self) -> Texts:
        """Lowercase ASCII letters, leaving all other bytes unchanged."""
        is_upper = (self.data - np.uint8(ord("A"))) < 26
        return Texts(self.data | (is_upper.view(np.uint8) * np.uint8(32)), self.offsets)

    def hashes(self) -> np.ndarray:
        return hash_bytes(self.data, self.offsets[:-1], self.offsets[1:])

    def words(self) -> Words:
        """Split each text into words on runs of ``WHITESPACE_CHARS``."""
        is_word_byte = (self.data != ord(" ")) & ((self.data - np.uint8(ord("\t"))) > 4)
        is_boundary = np.ones(len(is_word_byte) + 1, bool)
        is_boundary[1:-1] = is_word_byte[1:] != is_word_byte[:-1]
        is_boundary[self.offsets] = True
        starts = np.flatnonzero(is_word_byte & is_boundary[:-1])
        return Words(
            self,
            starts,
            np.flatnonzero(is_word_byte & is_boundary[1:]) + 1,
            np.searchsorted(starts, self.offsets),
        )


@dataclass(frozen=True)
class Words:
    """The byte range of every word in a batch of texts. ``offsets`` delimits the words of each text."""

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        return hash_bytes(self.texts.data, self.starts, self.ends)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index of every ``width``-word window within a text, and the per-text window offsets."""
        window_counts = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.offsets[:-1], window_counts), counts_to_offsets(
            window_counts
        )

    def passages(
        self, start_word: np.ndarray, word_counts: np.ndarray | int
    ) -> Iterator[bytes]:
        """Yield the bytes of each word span, including the whitespace between its words."""
        data = self.texts.data.tobytes()
        return map(
            data.__getitem__,
            map(
                slice,
                self.starts[start_word].tolist(),
                self.ends[start_word + word_counts - 1].tolist(),
            ),
        )


def hash_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each full byte range, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def hash_chunks(chunk_starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            (uint64_view[chunk_starts] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
            + remaining.astype(np.uint64) * np.uint64(_HASH_MULTIPLIER)
        )

    lengths = ends - starts
    hashes = hash_chunks(starts, lengths)
    long_idx = np.flatnonzero(lengths > 8)
    extra_chunks = (lengths[long_idx] - 1) // 8
    chunk_starts = np.repeat(starts[long_idx], extra_chunks) + 8 * concat_ranges(
        1, extra_chunks
    )
    hashes[long_idx] += sum_per_list(
        hash_chunks(
            chunk_starts, np.repeat(ends[long_idx], extra_chunks) - chunk_starts
        ),
        counts_to_offsets(extra_chunks),
    )
    return hashes


def hash_windows(
    hashes: np.ndarray, starts: np.ndarray, widths: np.ndarray | int
) -> np.ndarray:
    """Compute a 64-bit rolling hash of each window ``hashes[start : start + width]``, in time independent of width."""
    powers, inverse_powers = (
        np.full(
            len(hashes), pow(_HASH_MULTIPLIER, exponent, 1 << 64), np.uint64
        ).cumprod()
        for exponent in (1, -1)
    )
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers, out=prefix_sums[1:])
    return mix64(
        (prefix_sums[starts + widths] - prefix_sums[starts]) * inverse_powers[starts]
    )
