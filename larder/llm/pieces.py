"""Tokenise documents with a ``tokenizers`` file and split them into pieces that fit a training sequence."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from larder.llm.arrays import (
    from_list_array,
    counts_to_offsets,
    parent_indices,
    concat_ranges,
)
from larder.llm.tasks import map_batches
from larder.llm.text import Texts
from larder.llm.word_cache import Encoded, WordCache

PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


def split_into_pieces(
    documents: DataFrame, tokenizer_file: str, eos_token_id: int, capacity: int
) -> DataFrame:
    """Return one row per document piece: ``doc_id``, zero-based ``piece``, ``start``, ``length`` and ``ids``.

    Each document is encoded as its token ids followed by ``eos_token_id``. Special-token strings in the text are
    encoded as ordinary text. Only documents longer than ``capacity`` are split, and only their first piece may be
    shorter than ``capacity``. ``ids`` holds little-endian unsigned 32-bit integers.

    Null or empty text yields one piece containing only ``eos_token_id``. Every row is treated as a document, even
    if its id is null or duplicated. Other columns are dropped, and empty input produces empty output.
    """
    definition = documents.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def encode_and_split(batch: pa.RecordBatch) -> Iterator[Sequence]:
        ids, offsets = _encoder(definition.value)(Texts.of(batch["text"]))
        ids = np.insert(ids, offsets[1:], eos_token_id).astype("<u4")
        offsets = offsets + np.arange(len(offsets))
        piece_counts = -(-np.diff(offsets) // capacity)
        doc_idx = parent_indices(counts_to_offsets(piece_counts))
        piece_idx = concat_ranges(0, piece_counts)
        starts = np.maximum(
            np.diff(offsets)[doc_idx] - capacity * (piece_counts[doc_idx] - piece_idx),
            0,
        )
        piece_offsets = np.append(offsets[doc_idx] + starts, len(ids))
        packed_ids = Texts(ids.view(np.uint8), 4 * piece_offsets).to_arrow()
        yield batch["doc_id"].take(doc_idx), piece_idx.astype(
            np.int32
        ), starts, np.diff(piece_offsets), packed_ids

    texts = documents.select(
        col("doc_id").cast("bigint"), make_valid_utf8("text").alias("text")
    )
    return map_batches(texts, encode_and_split, PIECE_SCHEMA)


@lru_cache(maxsize=1)
def _encoder(definition: str) -> Callable[[Texts], Encoded]:
    """Return this worker's encoder, with a per-word cache if tokens never cross word boundaries."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    pre_tokenizer = tokenizer.pre_tokenizer
    splits_on_words = (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if (
        not splits_on_words
        or tokenizer.normalizer is not None
        or not all(token.special for token in added_tokens)
    ):
        return partial(_encode_texts, tokenizer)
    # Byte-level tokens use one character per byte, so string length equals byte length.
    sizes = np.array(
        [
            len(tokenizer.id_to_token(token_id))
            for token_id in range(tokenizer.get_vocab_size())
        ]
    )
    return WordCache(partial(_encode_words, tokenizer, sizes)).encode


def _encode_texts(tokenizer: Tokenizer, texts: Texts) -> Encoded:
    ids = [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts.strings()
    ]
    return from_list_array(pa.array(ids, pa.list_(pa.int32())))


def _encode_words(tokenizer: Tokenizer, sizes: np.ndarray, words: Texts) -> Encoded:
    (encoding,) = tokenizer.encode_batch_fast(
        [words.strings()], is_pretokenized=True, add_special_tokens=False
    )
    ids = np.array(encoding.ids, np.int32)
    return ids, np.searchsorted(counts_to_offsets(sizes[ids]), words.offsets)
