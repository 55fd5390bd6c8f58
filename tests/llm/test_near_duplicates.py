from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from larder.llm import buckets
from larder.llm.minhash import SimilarityConfig, signatures
from larder.llm.near_duplicates import drop_near_duplicates, with_duplicate_groups
from larder.llm.text import Texts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    apply_random_edits,
    prose,
    with_conflicting_columns,
    words,
)
from tests.support import count_row_occurrences


def shingles(text):
    tokens = words(text, lower=True)
    return {
        " ".join(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1)) if tokens
    }


def brute_force_groups(rows, threshold_pct):
    shingle_sets = [
        (doc_id, shingles(text)) for doc_id, text in rows if doc_id is not None
    ]
    groups = {doc_id: {doc_id} for doc_id, _ in shingle_sets}
    for (a_id, a), (b_id, b) in combinations(shingle_sets, 2):
        if (
            a
            and groups[a_id] is not groups[b_id]
            and (100 + threshold_pct) * len(a & b) >= threshold_pct * (len(a) + len(b))
        ):
            groups.update(dict.fromkeys(merged := groups[a_id] | groups[b_id], merged))
    return {doc_id: min(group) for doc_id, group in groups.items()}


def make_numbered_words(prefix, start, end):
    return " ".join(f"{prefix}{i}" for i in range(start, end))


def test_duplicate_groups_match_brute_force(spread_spark):
    # A large group with similarities on both sides of the threshold, so its buckets need multiple tiles.
    texts = [
        apply_random_edits(prose("base", 130), seed, 1 + seed % 3)
        for seed in range(450)
    ]
    texts += [prose("copied", 40)] * 200 + [
        prose("copied", 40).upper().replace(" ", "\t ")
    ]
    texts += [
        make_numbered_words("chain", 6 * step, 104 + 6 * step)
        for step in (3, 7, 0, 5, 1, 6, 2, 4)
    ]
    texts += [
        make_numbered_words("at", 0, 104),
        make_numbered_words("at", 0, 89),
        make_numbered_words("under", 0, 104),
        make_numbered_words("under", 0, 88),
    ]
    texts += [
        prose("long", 90_000),
        apply_random_edits(prose("long", 90_000), 0, 50),
        prose("long", 60_000),
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "été été 病床 🙂 x",
        "a b c",
        "a b c d",
    ]
    rows = [((7919 * i) % 1009 - 300, text) for i, text in enumerate(texts)]
    rows += [
        (None, texts[0]),
        rows[5],
        (5000, "x y"),
        (5000, "y z"),
        (5001, "Y Z"),
        (4999, "x  y"),
        (5001, None),
    ]

    result = with_duplicate_groups(
        with_conflicting_columns(documents(spread_spark, rows)), SimilarityConfig(85)
    ).collect()
    expected = {**brute_force_groups(rows, 85), None: None}
    assert len(result) == len(rows)
    assert {(row.doc_id, row.component_id) for row in result} == set(expected.items())
    assert all(row.n_shingles == len(shingles(row.text)) for row in result)
    assert all(row.kept == (row.doc_id == row.component_id) for row in result)
    assert_conflicting_columns_preserved(result, "n_shingles", "component_id", "kept")


def test_avoids_all_pairs_comparison_for_templated_pages(spark, monkeypatch):
    # No two pages are near-duplicates. The bare template matches the pages that add 16 words,
    # and each copy with the "twin" suffix matches its source page.
    template = make_numbered_words("template", 0, 104)
    pages = [
        f"{template} {make_numbered_words(f'page{i}-', 0, 16 if i % 50 == 7 else 20)}"
        for i in range(900)
    ]
    rows = list(
        enumerate([*pages, template, *(f"{page} twin" for page in pages[100:400:3])])
    )
    original_open_tiles = buckets.open_tiles
    comparison_counts = []

    def open_tiles_spy(*args):
        tiles_df = original_open_tiles(*args)
        comparison_counts.append(
            tiles_df.selectExpr("sum(size(ones) * size(others))").first()[0]
        )
        return tiles_df

    monkeypatch.setattr(buckets, "open_tiles", open_tiles_spy)
    result_df = with_duplicate_groups(documents(spark, rows), SimilarityConfig(85))
    assert dict(
        result_df.select("doc_id", "component_id").collect()
    ) == brute_force_groups(rows, 85)
    assert comparison_counts[0] < 50 * len(rows)


def test_keeps_one_row_per_duplicate_group(spark):
    text = prose(1, 200)
    expected_rows = [
        (2, text),
        (4, prose(2, 200)),
        (5, None),
        (6, ""),
        (7, ""),
        (None, text),
    ]
    df = with_conflicting_columns(
        documents(
            spark,
            [(3, apply_random_edits(text, 1, 2)), (9, text), (2, text), *expected_rows],
        )
    )
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert count_row_occurrences(
        deduplicated_df, "doc_id", "text", "kept", "text_hash"
    ) == {(*row, "mine", "mine"): 1 for row in expected_rows}


def test_empty_input_has_no_groups(spark):
    assert with_duplicate_groups(documents(spark, [])).collect() == []


def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs():
    config = SimilarityConfig(80)
    pairs = np.repeat(np.arange(300), 2).reshape(-1, 2)

    def make_signatures(length):
        texts = pa.array(
            [make_numbered_words(f"set{i}-", 0, length) for i in range(300)]
        )
        return signatures(*config.shingle_sets(Texts.of(texts)))

    match_rates = (make_signatures(104) == make_signatures(84)).mean(axis=1)
    assert match_rates.mean() == pytest.approx(
        0.8, abs=0.01
    ) and match_rates.std() == pytest.approx(0.025, abs=0.005)
    assert (
        len(config.survivors(make_signatures(104), make_signatures(84), pairs)) == 300
    )
    assert len(config.survivors(make_signatures(104), make_signatures(54), pairs)) == 0


def test_posterior_matches_beta_distribution_tail():
    rates = np.linspace(0, 1, 200_001)
    density = rates**22 * (1 - rates) ** 10
    expected = density[rates >= 0.8 + 0.2 / 256].sum() / density.sum()
    assert SimilarityConfig(80).posterior(32)[22] == pytest.approx(expected, rel=1e-3)


def test_lower_miss_probability_prunes_less():
    conservative = SimilarityConfig(miss_probability=1e-9)
    aggressive = SimilarityConfig(miss_probability=1e-2)
    assert conservative.band_rows < aggressive.band_rows
    assert all(
        a < b for a, b in zip(conservative.least_matches, aggressive.least_matches)
    )
    with pytest.raises(ValueError):
        SimilarityConfig(percent=1)
