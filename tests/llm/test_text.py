import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from larder.llm.arrays import distinct_per_list, slice_by_weight
from larder.llm.tasks import BATCH_BYTES, split_batch
from larder.llm.text import Texts, hash_windows
from tests.llm.corpus import words

TEXTS = st.lists(
    st.none() | st.text("abAZé病\x00\x1c \n\t\r\v\f", max_size=40), max_size=6
)


@given(TEXTS)
@settings(deadline=None, database=None, derandomize=True)
def test_words_and_hashes_match_regex_tokenization(texts):
    actual = Texts.of(pa.array(["cut off", *texts], pa.string())[1:]).lower().words()
    expected = [word.encode() for text in texts for word in words(text, lower=True)]
    assert actual.counts.tolist() == [len(words(text)) for text in texts]
    assert list(actual.passages(np.arange(len(expected)), 1)) == expected
    assert (
        len(set(zip(expected, actual.hashes)))
        == len(set(expected))
        == len(set(actual.hashes))
    )


def test_long_word_hash_depends_on_every_byte():
    variants = [b"x" * i + b"y" + b"x" * (99 - i) for i in range(100)] + [
        b"\0" * size for size in range(30)
    ]
    assert len(set(Texts.of(pa.array(variants)).hashes())) == len(variants)


def test_window_hash_is_position_independent_and_order_sensitive():
    hashes = Texts.of(pa.array(["a b c x a b c b a c"])).words().hashes
    original, repeated, reordered = hash_windows(hashes, np.array([0, 4, 7]), 3)
    assert original == repeated != reordered


def test_distinct_per_list_does_not_deduplicate_across_lists():
    values, counts, offsets = distinct_per_list(
        np.array([2, 1, 2, 2, 3]), np.array([0, 3, 3, 5])
    )
    assert (values.tolist(), counts.tolist(), offsets.tolist()) == (
        [1, 2, 2, 3],
        [1, 2, 1, 1],
        [0, 2, 2, 4],
    )


def test_splits_batches_by_weight_without_dropping_oversized_rows():
    assert list(slice_by_weight(np.array([2, 2, 9, 1]), 4)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 4),
    ]
    batch = pa.record_batch(
        {"text": ["a", "b" * 2 * BATCH_BYTES, *["c" * (BATCH_BYTES // 3)] * 7]}
    )
    chunks = list(split_batch(batch))
    assert pa.concat_batches(chunks) == batch
    assert all(chunk.num_rows == 1 or chunk.nbytes <= BATCH_BYTES for chunk in chunks)
