import math
from collections import Counter

import numpy as np
import pytest

from larder.llm.arrays import mix64
from larder.llm.bloom import LogFrequencyFilter
from larder.llm.ngram_model import train_ngram_model, with_ngram_scores
from larder.llm.unigrams import count_keys_in_chunks, with_unigram_scores
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    prose,
    with_conflicting_columns,
    words,
)
from tests.support import count_row_occurrences

TRAINING_TEXTS = [
    *(prose(seed, 80) for seed in range(30)),
    *["the cat sat on the mat"] * 20,
    *EDGE_CASE_TEXTS,
]
SCORING_ROWS = [
    *enumerate(
        [
            *TRAINING_TEXTS[25:],
            prose("unseen", 90),
            "mat the on sat cat THE",
            prose("long", 50_000),
        ]
    )
]
SCORING_ROWS += [(None, "the cat"), SCORING_ROWS[0], (0, "another text with that id")]


def tokens(text):
    return [*words(text, lower=True), None]


TOKEN_COUNTS = Counter(token for text in TRAINING_TEXTS for token in tokens(text))
SMOOTHED_TOTAL = TOKEN_COUNTS.total() + 0.5 * (len(TOKEN_COUNTS) + 1)


def ngrams_ending(text):
    padded = (None, *tokens(text))
    return [
        [padded[end - n : end] for n in (1, 2, 3) if n <= end]
        for end in range(2, len(padded) + 1)
    ]


@pytest.fixture(scope="module")
def model(spread_spark):
    # With this many bits the Bloom filter has no false positives, so it can be compared with exact counts.
    train_df = with_conflicting_columns(
        documents(spread_spark, enumerate(TRAINING_TEXTS))
    )
    return train_ngram_model(
        train_df, order=3, bits_per_entry=20_000, ngrams_per_shard=500
    )


@pytest.mark.parametrize("broadcast_bytes", [1 << 30, 0])
def test_scores_match_reference_from_quantised_exact_counts(
    spread_spark, model, broadcast_bytes
):
    exact_counts = Counter(
        ngram
        for text in TRAINING_TEXTS
        for ngrams in ngrams_ending(text)
        for ngram in ngrams
    )
    quantised_counts = Counter(
        {
            ngram: 1.5 * 2 ** (count.bit_length() - 1) - 0.5
            for ngram, count in exact_counts.items()
        }
    )

    def probability(ngrams):
        *lower_order, ngram = ngrams
        if not lower_order:
            return (quantised_counts[ngram] + 0.5) / SMOOTHED_TOTAL
        return (quantised_counts[ngram] + 10 * probability(lower_order)) / (
            quantised_counts[ngram[:-1]] + 10
        )

    df = with_conflicting_columns(documents(spread_spark, SCORING_ROWS))
    result = with_ngram_scores(
        df, model, prior=10, broadcast_bytes=broadcast_bytes
    ).collect()
    expected = [
        sum(math.log10(probability(ngrams)) for ngrams in ngrams_ending(row.text))
        for row in result
    ]
    scores = {row.text: row.score for row in result}
    assert len(result) == len(SCORING_ROWS) and [
        row.score for row in result
    ] == pytest.approx(expected)
    assert scores["the cat sat on the mat"] > scores["mat the on sat cat THE"] + 5
    assert_conflicting_columns_preserved(result, "score")


@pytest.mark.parametrize("common_tokens", [1, 500, 1 << 22])
def test_unigram_scores_are_exact_for_every_lookup_strategy(
    spread_spark, model, common_tokens
):
    result = with_unigram_scores(
        with_conflicting_columns(documents(spread_spark, SCORING_ROWS)),
        model.unigrams,
        common_tokens,
    ).collect()
    assert (len(result), model.unigrams.tokens, model.unigrams.distinct) == (
        len(SCORING_ROWS),
        TOKEN_COUNTS.total(),
        len(TOKEN_COUNTS),
    )
    for row in result:
        counts = [TOKEN_COUNTS[token] for token in tokens(row.text)]
        assert (row.n_tokens, row.n_known) == (len(counts), np.count_nonzero(counts))
        assert row.base_score == pytest.approx(
            sum(math.log10((count + 0.5) / SMOOTHED_TOTAL) for count in counts),
            rel=1e-11,
        )
    assert_conflicting_columns_preserved(result, "n_tokens")


@pytest.mark.parametrize("ngrams_per_shard", [1, 1000])
def test_sharded_lookup_matches_broadcast_with_empty_or_replicated_shards(
    spread_spark, ngrams_per_shard
):
    small_model = train_ngram_model(
        documents(spread_spark, [(1, "the cat " * 20)]),
        ngrams_per_shard=ngrams_per_shard,
    )
    df = documents(spread_spark, SCORING_ROWS)
    assert count_row_occurrences(
        with_ngram_scores(df, small_model, broadcast_bytes=0)
    ) == count_row_occurrences(with_ngram_scores(df, small_model))


def test_untrained_model_scores_zero(spark):
    empty_df = documents(spark, [])
    untrained_model = train_ngram_model(empty_df)

    def with_scores(df):
        return with_unigram_scores(
            with_ngram_scores(df, untrained_model), untrained_model.unigrams
        )

    assert count_row_occurrences(
        with_scores(documents(spark, [(1, "a b")])), "n_known", "base_score", "score"
    ) == {(0, 0, 0): 1}
    assert with_scores(empty_df).collect() == []


def test_bloom_filter_rarely_overestimates_and_never_underestimates():
    keys = mix64(np.arange(40_000))
    counts = np.append(10**12, 5000 // np.arange(1, 20_000) + 1)
    levels = LogFrequencyFilter.of(keys[:20_000], counts, bits_per_entry=10).levels(
        keys
    )
    errors = levels - np.append(
        [int(count).bit_length() for count in counts], np.zeros(20_000)
    )
    assert errors.min() == 0 and np.mean(errors > 0) < 0.02


def test_partial_counts_sum_to_total_across_flushes():
    chunks = list(count_keys_in_chunks(np.arange(1 << 21) % 3 for _ in range(3)))
    assert len(chunks) == 2 and sum(counts.sum() for _, counts in chunks) == 3 << 21
