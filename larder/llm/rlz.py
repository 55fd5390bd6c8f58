"""Relative Lempel-Ziv (RLZ) parsing of word sequences, and anchor hashes for indexing reference blocks."""

from __future__ import annotations

import numpy as np

from larder.llm.arrays import find, parent_indices
from larder.llm.text import Texts, Words, hash_windows


def window_anchors(words: Words, starts: np.ndarray, width: int) -> np.ndarray:
    """Return the anchor (minimizer) of each ``width``-word window: the minimum hash of the shorter n-grams in it.

    Identical windows have the same anchor, and consecutive windows usually do too.
    """
    ngram_size = max(1, 2 * width // 5)
    min_hashes = hash_windows(
        words.hashes, np.arange(len(words.hashes) - ngram_size + 1), ngram_size
    )
    covered = 1
    while step := min(covered, width - ngram_size + 1 - covered):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step
    return min_hashes[starts]


def find_long_factors(
    words: Words, text_to_target: np.ndarray, width: int
) -> np.ndarray:
    """Parse each target greedily against its references and return the factors of at least ``width`` words.

    Text ``i`` is a target if ``text_to_target[i] == i``, and otherwise a reference for that target. The result has
    one row per factor: (target, first word index, word count, reference). Word indices are relative to the batch.

    Each factor is seeded from a sorted index of reference windows and extended by exact word comparison up to the
    first mismatch. Parsing resumes at the first window not fully contained in the factor, rather than after its
    last word, to avoid splitting a match that starts inside the factor and ends beyond it.
    """
    starts, offsets = words.windows(width)
    text_idx = parent_indices(offsets)
    keys = hash_windows(words.hashes, starts, width) + text_to_target[text_idx].astype(
        np.uint64
    )
    target_windows = np.flatnonzero(text_to_target[text_idx] == text_idx)
    ref_windows = np.flatnonzero(text_to_target[text_idx] != text_idx)
    ref_windows = ref_windows[np.argsort(keys[ref_windows], kind="stable")]
    match_idx = find(keys[ref_windows], keys[target_windows])
    seeds = target_windows[match_idx >= 0]
    sources = ref_windows[match_idx[match_idx >= 0]]

    word_ids = _assign_word_ids(words)
    remaining_words = words.offsets[text_idx + 1] - starts
    factors, seed_idx = [], 0
    while seed_idx < len(seeds):
        seed, source = seeds[seed_idx], sources[seed_idx]
        max_length = min(remaining_words[seed], remaining_words[source])
        mismatches = (
            word_ids[starts[seed] :][:max_length]
            != word_ids[starts[source] :][:max_length]
        )
        length = mismatches.argmax() if mismatches.any() else max_length
        if length >= width:
            factors.append((text_idx[seed], starts[seed], length, text_idx[source]))
        seed_idx = np.searchsorted(seeds, seed + max(length - width, 0), side="right")
    return np.array(factors, np.int64).reshape(-1, 4)


def _assign_word_ids(words: Words) -> np.ndarray:
    """Dictionary-encode the words, so two words share an id if and only if they are equal."""
    boundaries = np.append(
        np.column_stack([words.starts, words.ends]), len(words.texts.data)
    )
    words_and_gaps = Texts(words.texts.data, boundaries).to_arrow()
    return (
        words_and_gaps.take(2 * np.arange(len(words.starts)))
        .dictionary_encode()
        .indices.to_numpy()
    )
