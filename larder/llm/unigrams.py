"""Exact corpus token counts and the unigram score used as a baseline for other language models.

Each text is tokenized into ASCII-lowercased words followed by an end token. Tokens are identified by a 64-bit hash.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, log10, size

from larder.llm.arrays import find, run_offsets, sum_per_list, to_list_array
from larder.llm.documents import DOCUMENT_KEY, keyed_texts, join_document_results
from larder.llm.tasks import map_batches, prepare_session, split_batch
from larder.llm.text import Texts
from larder.operators.joins import join_null_safe
from larder.storage import ScratchSpace, materialize

END_TOKEN = np.uint64(0x5851F42D4C957F2D)

# Tokens with a relative frequency above 1 / MAX_COMMON_TOKENS are broadcast, so this also caps the broadcast row count.
MAX_COMMON_TOKENS = 1 << 22

_MAX_BUFFERED_KEYS = 1 << 22


@dataclass(frozen=True)
class Unigrams:
    """Per-token ``counts``, the total number of ``tokens``, and the vocabulary size (``distinct``)."""

    counts: DataFrame
    tokens: int
    distinct: int

    @property
    def mass(self) -> float:
        """The total count after add-half smoothing, including one out-of-vocabulary token."""
        return self.tokens + 0.5 * (self.distinct + 1)


def count_unigrams(documents: DataFrame) -> Unigrams:
    """Count tokens across all documents. A null or empty text contributes only its end token."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens, counts in count_keys_in_chunks(
            tokens for tokens, _ in tokenize_batches(batches)
        ):
            yield pa.record_batch({"token": tokens.view(np.int64), "count": counts})

    prepare_session(documents.sparkSession)
    partial_counts = documents.select("text").mapInArrow(
        count_partition, "token bigint, count bigint"
    )
    counts = materialize(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count")), "unigrams"
    )
    total_tokens, vocab_size = counts.agg(F.sum("count"), count("*")).first()
    return Unigrams(counts, total_tokens or 0, vocab_size)


def with_unigram_scores(
    documents: DataFrame, unigrams: Unigrams, max_common_tokens: int = MAX_COMMON_TOKENS
) -> DataFrame:
    """Add ``n_tokens``, ``n_known`` and ``base_score``, the text's log10 probability under add-half smoothing.

    Common tokens are looked up in a broadcast table and the rest are joined, so no known token can skew the join.
    Edge cases in the input rows and columns are handled as in ``with_ngram_scores``.
    """
    is_common = col("count") > unigrams.tokens // max_common_tokens
    table = unigrams.counts.filter(is_common).toArrow().sort_by("token")
    common_bc = documents.sparkSession.sparkContext.broadcast(
        (table["token"].to_numpy(), table["count"].to_numpy())
    )

    def score_common_tokens(batch: pa.RecordBatch) -> Iterator[list]:
        (common_tokens, counts), (tokens, offsets) = common_bc.value, tokenize_texts(
            batch["text"]
        )
        unique_tokens, inverse = np.unique(tokens.view(np.int64), return_inverse=True)
        positions = find(common_tokens, unique_tokens)[inverse]
        hits = np.flatnonzero(positions >= 0)
        misses = np.flatnonzero(positions < 0)
        log_sums = sum_per_list(
            np.log10(counts[positions[hits]] + 0.5), np.searchsorted(hits, offsets)
        )
        rare_tokens = to_list_array(tokens[misses], np.searchsorted(misses, offsets))
        yield [
            *batch.select(DOCUMENT_KEY).columns,
            np.diff(offsets),
            log_sums,
            rare_tokens,
        ]

    schema = "doc_id bigint, text_hash bigint, n_tokens bigint, common_logs double, rare array<bigint>"
    with ScratchSpace(documents.sparkSession) as scratch:
        partial_scores = scratch.keep(
            map_batches(
                keyed_texts(documents), score_common_tokens, schema
            ).dropDuplicates(DOCUMENT_KEY)
        )
        rare_df = partial_scores.select(*DOCUMENT_KEY, explode("rare").alias("token"))
        # Sum as decimals so the result does not depend on row order.
        log_sum = F.sum(log10(col("count") + 0.5).cast("decimal(18, 15)")).cast(
            "double"
        )
        matched_df = rare_df.join(unigrams.counts.filter(~is_common), "token")
        rare_totals = matched_df.groupBy(*DOCUMENT_KEY).agg(
            count("*").alias("known"), log_sum.alias("logs")
        )
        joined_df = join_null_safe(
            partial_scores, rare_totals, DOCUMENT_KEY, "left"
        ).fillna(0, ["known", "logs"])
        n_unknown = size("rare") - col("known")
        n_tokens = col("n_tokens")
        score = (
            col("common_logs")
            + col("logs")
            + n_unknown * math.log10(0.5)
            - n_tokens * math.log10(unigrams.mass)
        )
        scores = joined_df.select(
            *DOCUMENT_KEY,
            n_tokens,
            (n_tokens - n_unknown).alias("n_known"),
            score.alias("base_score"),
        )
        results = materialize(scores, "unigram-scores")
    result_columns = [name for name in results.columns if name not in DOCUMENT_KEY]
    return join_document_results(
        documents,
        results,
        lambda result: {name: result[name] for name in result_columns},
    )


def tokenize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of token hashes and each text's offsets into it."""
    words = Texts.of(texts).lower().words()
    return np.insert(
        words.hashes, words.offsets[1:], END_TOKEN
    ), words.offsets + np.arange(len(words.offsets))


def tokenize_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Apply ``tokenize_texts`` to a partition, one small batch at a time."""
    return (
        tokenize_texts(chunk["text"])
        for batch in batches
        for chunk in split_batch(batch)
    )


def count_keys_in_chunks(
    key_batches: Iterable[np.ndarray],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield sorted distinct keys and their counts for each chunk of a few million keys."""

    def flush(buffer: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        keys = np.concatenate(buffer)
        buffer.clear()
        keys.sort()
        offsets = run_offsets(keys)
        return keys[offsets[:-1]], np.diff(offsets)

    buffer, n_buffered = [], 0
    for batch in key_batches:
        buffer.append(batch)
        n_buffered += len(batch)
        if n_buffered >= _MAX_BUFFERED_KEYS:
            n_buffered = 0
            yield flush(buffer)
    if buffer:
        yield flush(buffer)
