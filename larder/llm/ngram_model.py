"""An n-gram language model that stores quantised counts in a log-frequency Bloom filter.

Every n-gram in the training texts is counted and stored, without pruning. Tasks pre-aggregate their counts and
emit one packed row per filter shard, so frequent n-grams do not cause skew. Shards are built in parallel.

A token's probability is smoothed recursively towards the next lower order, ending with add-half unigrams:

    P(w | h) = (count(h w) + prior * P(w | shorter h)) / (count(h) + prior)

This requires only counts. Because they are quantised to levels, probabilities sum only approximately to 1.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length, monotonically_increasing_id

from larder.llm.arrays import (
    from_list_array,
    counts_to_offsets,
    parent_indices,
    run_offsets,
    sum_per_list,
    to_list_array,
)
from larder.llm.bloom import (
    MAX_LEVEL,
    LogFrequencyFilter,
    expected_counts,
    assign_shards,
)
from larder.llm.bloom_lookup import look_up_levels
from larder.llm.documents import DOCUMENT_KEY, keyed_texts, join_document_results
from larder.llm.tasks import make_arrow_udf, map_batches, split_batch
from larder.llm.text import hash_windows
from larder.llm.unigrams import (
    END_TOKEN,
    Unigrams,
    count_unigrams,
    count_keys_in_chunks,
    tokenize_batches,
    tokenize_texts,
)
from larder.storage import ScratchSpace, materialize

BROADCAST_BYTES = 256 * 1024 * 1024
NGRAMS_PER_SHARD = 1 << 18

# Takes keys and an upper bound on each key's level, and returns their levels.
Probe = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class NgramModel:
    """A trained model. Of ``shard_count`` filter shards, each non-empty one has a ``shard, words`` row in ``shards``."""

    order: int
    unigrams: Unigrams
    shards: DataFrame
    shard_count: int

    @cached_property
    def size(self) -> int:
        """The total filter size in bytes. Even an empty shard takes one word and one offset."""
        return (
            self.shards.agg(F.sum(length("words"))).first()[0] or 0
        ) + 16 * self.shard_count


def train_ngram_model(
    documents: DataFrame,
    order: int = 2,
    bits_per_entry: int = 10,
    ngrams_per_shard: int = NGRAMS_PER_SHARD,
) -> NgramModel:
    """Train on all n-grams of up to ``order`` tokens. At 10 bits per entry, the false positive rate is under 2%.

    An end token is the context for each text's first token. Null texts count as empty, and rows are not deduplicated.
    """
    if order < 1:
        raise ValueError(f"An n-gram has at least one token, not {order}")
    unigrams = count_unigrams(documents)
    shard_count = order * unigrams.tokens // ngrams_per_shard + 1

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ngrams = (_Ngrams(*tokens) for tokens in tokenize_batches(batches))
        for keys, counts in count_keys_in_chunks(
            chunk.counted(n) for chunk in ngrams for n in range(1, order + 1)
        ):
            shards = assign_shards(keys, shard_count)
            offsets = run_offsets(shards)
            # Most keys occur once, so only shuffle counts for the repeated ones.
            repeated = np.flatnonzero(counts > 1)
            repeated_offsets = np.searchsorted(repeated, offsets)
            columns = [
                to_list_array(keys, offsets),
                to_list_array(keys[repeated], repeated_offsets),
                to_list_array(counts[repeated], repeated_offsets),
            ]
            rows = pa.record_batch(
                [shards[offsets[:-1]], *columns],
                ["shard", "keys", "repeated", "counts"],
            )
            yield from split_batch(rows)

    def build_shard(group: pa.Table) -> pa.Table:
        all_keys, repeated_keys, counts = (
            from_list_array(group[name].combine_chunks())[0]
            for name in ("keys", "repeated", "counts")
        )
        keys, totals = np.unique(all_keys, return_counts=True)
        np.add.at(totals, np.searchsorted(keys, repeated_keys), counts - 1)
        shard = LogFrequencyFilter.of(keys.view(np.uint64), totals, bits_per_entry)
        return pa.table({"shard": group["shard"][:1], "words": [shard.words.tobytes()]})

    schema = (
        "shard bigint, keys array<bigint>, repeated array<bigint>, counts array<bigint>"
    )
    partial_counts = documents.select("text").mapInArrow(count_ngrams, schema)
    shards = partial_counts.groupBy("shard").applyInArrow(
        build_shard, "shard bigint, words binary"
    )
    return NgramModel(order, unigrams, materialize(shards, "ngram-filter"), shard_count)


def with_ngram_scores(
    documents: DataFrame,
    model: NgramModel,
    prior: float = 2000,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Add ``score``, the log10 probability of the words and end token. Null or empty texts have only the end token.

    A filter of at most ``broadcast_bytes`` is broadcast to avoid a shuffle. For a larger filter, the lookups are
    shuffled to its shards instead. Both paths give the same scores. An untrained model scores every text 0.

    Scores depend only on the full, untruncated text, so duplicate rows score the same, with or without an id.
    Empty input gives empty output, and existing columns are preserved unless they share a name with an output column.
    """
    spark = documents.sparkSession
    score_fn = partial(
        _compute_log_probabilities, model.order, prior, model.unigrams.mass
    )
    if model.size <= broadcast_bytes:
        broadcast_filter = spark.sparkContext.broadcast(_collect_filter(model))
        score_udf = make_arrow_udf(
            spark,
            lambda texts: score_fn(texts, broadcast_filter.value.levels),
            "double",
        )
        return documents.withColumn("score", score_udf("text"))
    return join_document_results(
        documents,
        _scores_by_shuffle(documents, model, score_fn),
        lambda result: {"score": result.score},
    )


class _Ngrams:
    """The tokens of a batch of texts. Each text is prefixed with an end token that serves only as context."""

    def __init__(self, tokens: np.ndarray, offsets: np.ndarray):
        self.tokens = np.insert(tokens, offsets[:-1], END_TOKEN)
        self.offsets = offsets + np.arange(len(offsets))
        self.context = (
            np.arange(len(self.tokens)) - self.offsets[parent_indices(self.offsets)]
        )

    def ending(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the end positions and hash keys of all n-grams of length ``n`` that lie within a single text."""
        ends = np.flatnonzero(self.context >= n - 1)
        return ends, hash_windows(self.tokens, ends - n + 1, n)

    def counted(self, n: int) -> np.ndarray:
        ends, keys = self.ending(n)
        return keys[self.context[ends] > 0]


def _compute_log_probabilities(
    order: int, prior: float, mass: float, texts: pa.Array, probe: Probe
) -> pa.Array:
    ngrams = _Ngrams(*tokenize_texts(texts))
    levels = np.full(len(ngrams.tokens), MAX_LEVEL, np.int8)
    for n in range(1, order + 1):
        ends, keys = ngrams.ending(n)
        distinct_keys, inverse = np.unique(keys, return_inverse=True)
        # An n-gram is no more frequent than its prefix or suffix. This bound reduces probes and false positives.
        max_levels = np.empty(len(distinct_keys), np.int8)
        context_levels = levels[ends - 1]
        max_levels[inverse] = np.minimum(context_levels, levels[ends])
        levels[ends] = probe(distinct_keys, max_levels)[inverse]
        counts = expected_counts(levels[ends])
        if n == 1:
            probabilities = np.minimum((counts + 0.5) / mass, 1)
        else:
            probabilities[ends] = (counts + prior * probabilities[ends]) / (
                expected_counts(context_levels) + prior
            )
    return pa.array(
        sum_per_list(np.log10(probabilities) * (ngrams.context > 0), ngrams.offsets)
    )


def _collect_filter(model: NgramModel) -> LogFrequencyFilter:
    """Concatenate all shards on the driver, fetching one partition at a time to avoid a second copy in memory."""
    sizes = np.ones(model.shard_count, np.int64)
    for shard, num_bytes in model.shards.select("shard", length("words")).collect():
        sizes[shard] = num_bytes // 8
    merged = LogFrequencyFilter(
        np.zeros(sizes.sum(), np.uint64), counts_to_offsets(sizes), model.shard_count
    )
    for shard, words in model.shards.toLocalIterator():
        merged.words[merged.offsets[shard] : merged.offsets[shard + 1]] = np.frombuffer(
            words, np.uint64
        )
    return merged


def _scores_by_shuffle(
    documents: DataFrame, model: NgramModel, score_fn: Callable[..., pa.Array]
) -> DataFrame:
    """Compute ``score`` per ``DOCUMENT_KEY``. Texts are bundled so that shared n-grams need one lookup per bundle."""
    order = model.order

    def get_distinct_keys(texts: pa.Array) -> np.ndarray:
        ngrams = _Ngrams(*tokenize_texts(texts))
        return next(
            count_keys_in_chunks(
                [np.concatenate([ngrams.ending(n)[1] for n in range(1, order + 1)])]
            )
        )[0]

    def bundle_rows(batch: pa.RecordBatch) -> Iterator[Sequence]:
        yield [
            to_list_array(column, np.array([0, batch.num_rows]))
            for column in batch.columns
        ]

    def score_bundles(batch: pa.RecordBatch) -> Iterator[Sequence]:
        for _, ids, hashes, texts, bundle_levels in zip(*batch.columns):
            probe = partial(
                _probe_prefetched_levels,
                get_distinct_keys(texts.values),
                bundle_levels.values.to_numpy(),
            )
            yield ids.values, hashes.values, score_fn(texts.values, probe)

    with ScratchSpace(documents.sparkSession) as scratch:
        schema = "ids array<bigint>, hashes array<bigint>, texts array<string>"
        bundled = map_batches(keyed_texts(documents), bundle_rows, schema)
        bundles = scratch.keep(
            bundled.withColumn("bundle", monotonically_increasing_id())
        )
        levels = look_up_levels(
            bundles.select("bundle", "texts"),
            get_distinct_keys,
            model.shards,
            model.shard_count,
        )
        scores = map_batches(
            bundles.join(levels, "bundle"),
            score_bundles,
            "doc_id bigint, text_hash bigint, score double",
        )
        return materialize(scores.dropDuplicates(DOCUMENT_KEY), "ngram-scores")


def _probe_prefetched_levels(
    asked: np.ndarray, levels: np.ndarray, keys: np.ndarray, most: np.ndarray
) -> np.ndarray:
    return np.minimum(levels[np.searchsorted(asked, keys)], most)
