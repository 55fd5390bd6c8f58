"""A cache of token ids per word for byte-level BPE, where tokens never span word boundaries."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from larder.llm.text import Texts

# A flat array of token ids and each text's offsets into it.
Encoded = tuple[np.ndarray, np.ndarray]

SLOT_BITS = 22
MAX_CACHE_BYTES = 32 << 20


class WordCache:
    """A size-bounded cache that encodes texts, calling ``encode_words`` only for cache misses.

    Each slot stores a word's 64-bit hash and its entry index. The whole cache is cleared once the entries
    exceed ``most_bytes``.
    """

    def __init__(
        self,
        encode_words: Callable[[Texts], Encoded],
        most_bytes: int = MAX_CACHE_BYTES,
    ):
        self._encode_words = encode_words
        self._most_bytes = most_bytes
        self._forget()

    def encode(self, texts: Texts) -> Encoded:
        if len(self._ids) + len(self._offsets) > self._most_bytes:
            self._forget()
        words = Texts(texts.data, _word_boundaries(texts))
        keys = words.hashes().view(np.int64)
        slots = keys & (len(self._slots) - 1)
        cached_keys, entries = self._slots.take(slots, axis=0).T
        misses = np.flatnonzero(cached_keys != keys)

        new_keys, first_idx, inverse = np.unique(
            keys[misses], return_index=True, return_inverse=True
        )
        new_entries = self._add(*self._encode_words(words.take(misses[first_idx])))
        self._slots[slots[misses[first_idx]]] = np.column_stack([new_keys, new_entries])
        entries[misses] = new_entries[inverse]

        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._ids)]
        ids = Texts.of(
            pa.Array.from_buffers(
                pa.binary(), len(self._offsets) // 4 - 1, buffers
            ).take(entries)
        )
        return (
            ids.data.view(np.int32),
            ids.offsets[np.searchsorted(words.offsets, texts.offsets)] // 4,
        )

    def _add(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        first_entry = len(self._offsets) // 4 - 1
        self._offsets += (len(self._ids) + 4 * offsets[1:]).astype(np.int32).tobytes()
        self._ids += ids.astype(np.int32).tobytes()
        return first_entry + np.arange(len(offsets) - 1)

    def _forget(self) -> None:
        self._slots = np.zeros((1 << SLOT_BITS, 2), np.int64)
        self._ids, self._offsets = bytearray(), bytearray(4)


def _word_boundaries(texts: Texts) -> np.ndarray:
    """Return offsets where the standard byte-level pre-tokenizer always splits.

    Splits fall before the last character of a whitespace run and after a run of letters.
    """
    data = texts.data
    is_space = (data == ord(" ")) | (data == ord("\n"))
    # In UTF-8, non-ASCII whitespace always starts with byte C2 or E1 to E3.
    is_non_space = (data > ord(" ")) & (data != 0xC2) & (data - np.uint8(0xE1) > 2)
    is_letter = (data | np.uint8(32)) - np.uint8(ord("a")) < 26
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 128)
    is_boundary[:-2] |= is_space[:-1] & is_non_space[1:]
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)
