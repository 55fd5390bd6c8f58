"""Byte-level BPE encoding and decoding using the ranks from a ``.tiktoken`` file.

Text is split into pre-tokens by a regex, then encoded in two stages. A minimal perfect hash looks up the
pre-tokens that are already in the vocabulary. The rest are merged from their bytes, lowest rank first, using a heap
over a linked list, which takes O(n log n) time for a pre-token of n bytes. Each worker caches the encodings of
recent words.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Mapping
from functools import cached_property
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import make_valid_utf8

from larder.llm.arrays import from_list_array, list_offsets, to_list_array
from larder.llm.perfect_hash import PerfectHash
from larder.llm.tasks import make_arrow_udf
from larder.llm.text import Texts
from larder.llm.word_cache import Encoded, WordCache

# Standard byte-level pre-tokenization pattern: contractions, then letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


class BytePairCodec:
    """Column functions for one BPE vocabulary, loaded on the driver and broadcast so executors do not need the file.

    Each function reads one column and processes every value independently, without truncation. Duplicate rows and
    the names of other columns do not affect the result, and empty input gives empty output.
    """

    def __init__(
        self, spark: SparkSession, ranks_file: str, pattern: str = SPLIT_PATTERN
    ):
        pairs = map(bytes.split, Path(ranks_file).read_bytes().strip().splitlines())
        vocabulary = Vocabulary(
            {base64.b64decode(token): int(rank) for token, rank in pairs}, pattern
        )
        self._spark = spark
        self._shared = spark.sparkContext.broadcast(vocabulary)

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids, without special tokens.

        Null or empty text gives an empty array. Invalid UTF-8 is replaced with U+FFFD.
        """
        broadcast_vocab = self._shared
        encode_udf = make_arrow_udf(
            self._spark, lambda texts: broadcast_vocab.value.encode(texts), "array<int>"
        )
        return encode_udf(make_valid_utf8(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes. Null ids, out-of-vocabulary ids and null arrays produce no bytes."""
        broadcast_vocab = self._shared
        return make_arrow_udf(
            self._spark,
            lambda id_lists: broadcast_vocab.value.decode(id_lists),
            "binary",
        )(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of the token ``ids`` and their ``decoded`` bytes, using a single Python UDF call."""
        broadcast_vocab = self._shared

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = broadcast_vocab.value.encode(texts)
            return pa.StructArray.from_arrays(
                [ids, broadcast_vocab.value.decode(ids)], ["ids", "decoded"]
            )

        return make_arrow_udf(
            self._spark, encode_and_decode, "struct<ids: array<int>, decoded: binary>"
        )(make_valid_utf8(text))


class Vocabulary:
    """Encodes and decodes batches inside a task."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary has a token for each of the 256 bytes"
            )
        self._ranks = dict(ranks)
        self._pattern = regex.compile(pattern)
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        # The last entry is an empty sentinel for out-of-vocabulary ids.
        self._tokens = pa.array(
            [tokens_by_rank.get(rank, b"") for rank in range(max(tokens_by_rank) + 2)]
        )
        keys = Texts.of(pa.array(list(ranks))).hashes()
        self._hash = PerfectHash.of(keys)
        self._rank_in_slot = np.empty(len(keys), np.int32)
        self._rank_in_slot[self._hash.slots(keys)] = list(ranks.values())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return to_list_array(*self._encoder(Texts.of(texts)))

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._tokens) - 1
        tokens = Texts.of(
            self._tokens.take(np.where((ids < 0) | (ids > unknown_id), unknown_id, ids))
        )
        return Texts(tokens.data, tokens.offsets[list_offsets(id_lists)]).to_arrow()

    @cached_property
    def _encoder(self) -> Callable[[Texts], Encoded]:
        # WordCache assumes the default pattern's split boundaries, so custom patterns bypass it.
        return (
            WordCache(self._look_up).encode
            if self._pattern.pattern == SPLIT_PATTERN
            else self._look_up
        )

    def _look_up(self, texts: Texts) -> Encoded:
        piece_lists = pa.array(
            list(map(self._pattern.findall, texts.strings())), pa.list_(pa.string())
        )
        pieces = piece_lists.flatten().cast(pa.binary()).dictionary_encode()
        unique_pieces = pieces.dictionary

        ranks = self._rank_in_slot[self._hash.slots(Texts.of(unique_pieces).hashes())]
        misses = np.flatnonzero(pc.not_equal(self._tokens.take(ranks), unique_pieces))
        merged_ids = [
            merge_bytes(self._ranks.get, piece)
            for piece in unique_pieces.take(misses).to_pylist()
        ]

        single_token_ids = to_list_array(ranks, np.arange(len(ranks) + 1))
        encoding_indices = np.arange(len(ranks))
        encoding_indices[misses] = len(ranks) + np.arange(len(misses))
        encodings = pa.concat_arrays(
            [single_token_ids, pa.array(merged_ids, single_token_ids.type)]
        )
        ids, offsets = from_list_array(
            encodings.take(encoding_indices[pieces.indices.to_numpy()])
        )
        return ids, offsets[list_offsets(piece_lists)]


def merge_bytes(get_rank: Callable[[bytes], int | None], piece: bytes) -> list[int]:
    """Apply BPE merges to a pre-token and return its token ids. On equal ranks, the leftmost pair merges first."""
    size = len(piece)
    # Segments are indexed by start offset. An end of 0 marks a segment that was merged into its predecessor.
    ends = list(range(1, size + 2))
    prev_starts = list(range(-1, size))
    heap = [
        (rank, i, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(piece[i : i + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, end = heappop(heap)
        middle = ends[start]
        if middle and ends[middle] == end:
            ends[start], ends[middle], prev_starts[end] = end, 0, start
            if (
                start
                and (rank := get_rank(piece[prev_starts[start] : end])) is not None
            ):
                heappush(heap, (rank, prev_starts[start], end))
            if end < size and (rank := get_rank(piece[start : ends[end]])) is not None:
                heappush(heap, (rank, start, ends[end]))
    return [
        get_rank(piece[start : ends[start]]) for start in range(size) if ends[start]
    ]
