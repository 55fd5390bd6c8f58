import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from larder.llm.packing import assemble_sequences, pack_pieces
from larder.llm.patterns import fit_repeats, full_patterns, plan_sequences
from larder.llm.pieces import split_into_pieces
from larder.llm.queries import tokenizer_file
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import make_df

LENGTH_SCHEMA = "doc_id bigint, piece int, length bigint"


def collect_validated_sequences(pieces, capacity):
    """Group pieces by sequence in offset order, asserting that they are contiguous and within ``capacity``."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sum(prev.length for prev in sequences[piece.sequence_id])
        assert piece.offset + piece.length <= capacity
        sequences[piece.sequence_id].append(piece)
    return sequences


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_piece_token_ids_match_tokenizer(spark, name):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    rng = random.Random(1)
    tokenizer.encode_special_tokens = True
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a<|endoftext|>",
        prose(1, 40_000),
        *(" a" * n for n in (62, 63, 64, 127)),
    ]
    texts += [
        "".join(rng.choices("aastlre'.1é病   \n\n\t\r\x85 　", k=60))
        for _ in range(200)
    ]
    rows = [(i % 250 or None, text) for i, text in enumerate(texts)] + [(3, "one")]

    expected = Counter()
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        boundaries = [0, *range(len(token_ids), 0, -64)[::-1]]
        for piece_index, (start, end) in enumerate(zip(boundaries, boundaries[1:])):
            expected[
                doc_id,
                piece_index,
                start,
                end - start,
                np.array(token_ids[start:end], "<u4").tobytes(),
            ] += 1
    pieces_df = split_into_pieces(
        with_conflicting_columns(documents(spark, rows)), tokenizer_file(name), 2, 64
    )
    assert Counter(map(tuple, pieces_df.collect())) == expected


@pytest.mark.parametrize("capacity", [100, 3000])
def test_packs_each_piece_once_with_little_padding(spread_spark, capacity):
    rng = random.Random(capacity)
    lengths = [
        capacity,
        1,
        *[capacity // 4] * 500,
        *(capacity * rng.randint(1, 70) // 100 for _ in range(1000)),
    ]
    rows = [(doc_id, 0, length) for doc_id, length in enumerate(lengths)] + [
        (None, None, 7),
        (None, None, 7),
    ]
    result = pack_pieces(
        with_conflicting_columns(make_df(spread_spark, rows, LENGTH_SCHEMA)), capacity
    ).collect()
    assert Counter((row.doc_id, row.piece, row.length) for row in result) == Counter(
        rows
    )
    assert (
        len(collect_validated_sequences(result, capacity))
        <= 1.02 * sum(lengths) / capacity
    )
    assert_conflicting_columns_preserved(result, "sequence_id", "offset")


def test_assemble_sequences_concatenates_pieces_in_order(spark):
    df = documents(spark, [(i, prose(i, i)) for i in range(30)])
    packed_df = pack_pieces(
        split_into_pieces(df, tokenizer_file("byte_bpe_50k.json"), 2, 32), 32
    )
    assert {
        row[0]: tuple(row[1:]) for row in assemble_sequences(packed_df).collect()
    } == {
        sequence_id: (
            b"".join(p.ids for p in pieces),
            [p.doc_id for p in pieces],
            [p.offset for p in pieces],
        )
        for sequence_id, pieces in collect_validated_sequences(
            packed_df.collect(), 32
        ).items()
    }


def test_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert (
        pack_pieces(
            split_into_pieces(
                documents(spark, []), tokenizer_file("byte_bpe_50k.json"), 2, 8
            )
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(
            make_df(
                spark, [(1, 0, 9), (2, 0, 0), (3, 0, None), (4, 0, 8)], LENGTH_SCHEMA
            ),
            8,
        )


def test_plan_is_optimal_where_best_fit_is_not():
    # Best-fit packs the length-4 pieces in pairs and needs 700 sequences.
    assert plan_sequences(np.bincount([4] * 600 + [3] * 1200, minlength=11)) == {
        (4, 3, 3): 600
    }


@pytest.mark.parametrize("usual_length", [8, 40, 60])
def test_efficiently_packs_pieces_too_short_for_three_piece_patterns(usual_length):
    lengths = (usual_length * np.random.default_rng(0).lognormal(size=100_000)).astype(
        int
    ) % 256 + 1
    assert (
        plan_sequences(np.bincount(lengths, minlength=257)).total()
        <= 1.002 * lengths.sum() / 256
    )


@pytest.mark.parametrize("seed", range(12))
def test_fit_is_optimal_and_plan_matches_histogram(seed):
    rng = np.random.default_rng(seed)
    histogram = np.append(0, rng.integers(0, 10**seed + 2, 48) * (rng.random(48) < 0.7))
    patterns = full_patterns(histogram)
    repeats = fit_repeats(patterns, histogram)
    residuals = (
        np.arange(49)
        * (histogram - np.bincount(patterns.ravel(), np.repeat(repeats, 3), 49))
        / histogram.max()
    )
    gradients = residuals[patterns].sum(axis=1)
    assert (
        repeats.min() >= 0
        and gradients.max() < 1e-6
        and np.abs(gradients[repeats > 0]).max() < 1e-6
    )

    packed_counts = np.zeros_like(histogram)
    for pattern, count in plan_sequences(histogram).items():
        assert 0 < sum(pattern) <= 48
        np.add.at(packed_counts, list(pattern), count)
    assert packed_counts.tolist() == histogram.tolist()
