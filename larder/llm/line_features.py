"""Feature extraction for each line and its adjacent lines. No feature depends on a language's vocabulary."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np

from larder.llm.arrays import mix64, parent_indices, sum_per_list
from larder.llm.text import Texts, Words, hash_windows

# Character classes, numbered from 1. Class 0 covers all other bytes: lowercase letters, whitespace and non-ASCII.
_CHAR_CLASSES = {
    "capital": string.ascii_uppercase,
    "digit": string.digits,
    "stop": ".",
    "pause": ",;:'\"()-",
    "emphasis": "!?",
    "symbol": "#$%&*+/<=>@[\\]^_`{|}~",
}
_CHAR_CLASS_IDS = {name: class_id for class_id, name in enumerate(_CHAR_CLASSES, 1)}
_BYTE_TO_CHAR_CLASS = np.array(
    [
        sum(
            _CHAR_CLASS_IDS[name]
            for name in _CHAR_CLASSES
            if chr(byte) in _CHAR_CLASSES[name]
        )
        for byte in range(256)
    ]
)

_MAX_SHORT_WORD_LENGTH = 3
_PHRASE_WORDS = 4
_NUM_BASE_FEATURES = len(_CHAR_CLASSES) + 9
NUM_FEATURES = 4 * _NUM_BASE_FEATURES


@dataclass(frozen=True)
class Lines:
    """The non-blank lines of a batch of texts and their features. ``offsets`` delimits the lines of each text."""

    numbers: np.ndarray
    lengths: np.ndarray
    features: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Texts) -> Lines:
        lines = Texts(
            texts.data,
            np.union1d(texts.offsets, np.flatnonzero(texts.data == ord("\n")) + 1),
        )
        line_offsets = np.searchsorted(lines.offsets, texts.offsets)
        words = lines.words()
        doc_idx = parent_indices(line_offsets)
        non_blank = np.flatnonzero(words.counts)
        base_features = _extract_base_features(words, doc_idx)[non_blank]
        doc_idx = doc_idx[non_blank]

        prev_features = np.zeros_like(base_features)
        next_features = np.zeros_like(base_features)
        is_same_doc = (doc_idx[1:] == doc_idx[:-1])[:, None]
        prev_features[1:], next_features[:-1] = (
            base_features[:-1] * is_same_doc,
            base_features[1:] * is_same_doc,
        )
        # Weight by word count, since ratios are more informative for long lines than for short ones.
        weighted_features = (
            base_features * np.log1p(np.minimum(words.counts[non_blank], 100))[:, None]
        )
        return cls(
            non_blank - line_offsets[doc_idx],
            words.ends[words.offsets[non_blank + 1] - 1]
            - words.starts[words.offsets[non_blank]],
            np.hstack([base_features, weighted_features, prev_features, next_features]),
            np.searchsorted(non_blank, line_offsets),
        )


def _extract_base_features(words: Words, doc_idx: np.ndarray) -> np.ndarray:
    lines = words.texts
    line_idx = parent_indices(words.offsets)
    sizes = np.diff(lines.offsets)
    word_counts = np.maximum(words.counts, 1)
    class_ids = _BYTE_TO_CHAR_CLASS[lines.data]
    num_classes = len(_CHAR_CLASSES) + 1
    class_counts = np.bincount(
        num_classes * parent_indices(lines.offsets) + class_ids,
        minlength=num_classes * len(sizes),
    ).reshape(-1, num_classes)

    word_idx = np.arange(len(line_idx))
    phrase_hashes = hash_windows(
        words.hashes,
        word_idx,
        np.minimum(_PHRASE_WORDS, words.offsets[line_idx + 1] - word_idx),
    )

    def word_fraction(mask: np.ndarray) -> np.ndarray:
        return sum_per_list(mask, words.offsets, np.float64) / word_counts

    return np.column_stack(
        [
            np.ones(len(sizes)),
            class_counts[:, 1:] / sizes[:, None],
            np.log(sizes / word_counts),
            word_fraction(words.ends - words.starts <= _MAX_SHORT_WORD_LENGTH),
            word_fraction(class_ids[words.starts] == _CHAR_CLASS_IDS["capital"]),
            word_fraction(class_ids[words.ends - 1] >= _CHAR_CLASS_IDS["emphasis"]),
            word_fraction(_is_repeated_in_group(words.hashes, line_idx)),
            word_fraction(_is_repeated_in_group(phrase_hashes, doc_idx[line_idx])),
            _is_repeated_in_group(sum_per_list(phrase_hashes, words.offsets), doc_idx),
            1 / word_counts,
        ]
    )


def _is_repeated_in_group(hashes: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the hashes that occur more than once in their group."""
    keys = hashes + mix64(group_ids)
    order = np.argsort(keys)
    duplicate_idx = np.flatnonzero(np.diff(keys[order]) == 0)
    is_repeated = np.zeros(len(keys), bool)
    is_repeated[order[duplicate_idx]] = is_repeated[order[duplicate_idx + 1]] = True
    return is_repeated
