import base64
import sys
import unicodedata
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from larder.llm.arrays import mix64
from larder.llm.bpe import SPLIT_PATTERN, BytePairCodec, Vocabulary
from larder.llm.perfect_hash import PerfectHash
from larder.llm.queries import tokenizer_file
from larder.llm.text import Texts
from larder.llm.word_cache import WordCache
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns
from tests.support import make_df

EDGE_CASE_TEXT_LISTS = st.lists(
    st.text("aastlrevm'’.,<|>1٣é病🙂   \n\n\t\r\x1c\x85  　", max_size=30), max_size=4
)


def read_ranks(filename="byte_bpe_50k.tiktoken"):
    lines = Path(tokenizer_file(filename)).read_bytes().splitlines()
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


def library_encoder(ranks, pattern=SPLIT_PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary(read_ranks())


@pytest.fixture(scope="module")
def expected():
    return library_encoder(read_ranks())


@given(texts=EDGE_CASE_TEXT_LISTS)
@settings(deadline=None, database=None, derandomize=True, max_examples=300)
def test_encoding_matches_tiktoken_and_round_trips(vocabulary, expected, texts):
    token_ids = vocabulary.encode(pa.array(texts, pa.string()))
    assert token_ids.to_pylist() == list(map(expected, texts))
    assert vocabulary.decode(token_ids).to_pylist() == [text.encode() for text in texts]


def test_encoding_matches_tiktoken_across_unicode_scripts(vocabulary, expected):
    characters = map(chr, (*range(0x3100), *range(0x3100, sys.maxunicode, 29)))
    text = "".join(
        f"a{char}'s  {char}1"
        for char in characters
        if unicodedata.category(char) not in ("Cn", "Cs", "Co")
    )
    assert vocabulary.encode(pa.array([text]))[0].as_py() == expected(text)


def test_supports_custom_vocabulary_and_split_pattern():
    ranks = read_ranks("byte_bpe_multi_50k.tiktoken")
    pattern = r"\S+\s?|\s+"
    text = prose(1, 200, "east") + " of the"
    assert Vocabulary(ranks, pattern).encode(pa.array([text]))[
        0
    ].as_py() == library_encoder(ranks, pattern)(text)


def test_codec_handles_edge_case_rows(spark, expected):
    codec = BytePairCodec(spark, tokenizer_file("byte_bpe_50k.tiktoken"))
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        prose(1, 200_000),
        "ab" * 10_000 + "a" * 999,
    ]
    df = with_conflicting_columns(documents(spark, [(None, text) for text in texts]))
    result = df.select(
        "text", codec.round_trip("text"), codec.decode(codec.encode("text"))
    ).collect()
    assert len(result) == len(texts)
    for text, (token_ids, round_tripped), decoded in result:
        assert (
            token_ids == expected(text or "")
            and round_tripped == decoded == (text or "").encode()
        )

    token_ids_df = make_df(
        spark, [(None,), ([64, None, -1, 50256, 10**9, 65],)], "ids array<int>"
    )
    assert token_ids_df.select(codec.decode("ids")).collect() == [(b"",), (b"ab",)]
    assert documents(spark, []).select(codec.encode("text")).collect() == []


@pytest.mark.parametrize("size", [1, 2, 3, 7, 5000])
def test_hash_is_perfect_and_minimal(size):
    keys = mix64(np.arange(size))
    assert sorted(PerfectHash.of(keys).slots(keys)) == list(range(size))


def test_cache_encodes_each_word_once_until_full():
    encoder_calls = []

    def encode_as_bytes(words):
        encoder_calls.append(sorted(words.strings()))
        return words.data, words.offsets

    cache = WordCache(encode_as_bytes, most_bytes=60)
    for text in ("a b b", "a b", "a different", "a b"):
        assert cache.encode(Texts.of(pa.array([text])))[0].tolist() == list(
            text.encode()
        )
    assert encoder_calls == [[" b", "a"], [], [" different"], [" b", "a"]]
