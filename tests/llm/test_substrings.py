import random

import pytest

from larder.llm.substrings import duplicate_spans, remove_duplicate_spans
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    apply_random_edits,
    prose,
    with_conflicting_columns,
    words,
)


def assert_equals_brute_force(spark, rows, width):
    def iter_windows(text):
        tokens = words(text)
        return enumerate(
            " ".join(tokens[i : i + width]) for i in range(len(tokens) - width + 1)
        )

    first_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for _, window in iter_windows(text):
            first_doc_ids.setdefault(window, doc_id)

    docs_df = with_conflicting_columns(
        documents(spark, [(*row, row[1]) for row in rows], "before")
    )
    actual = remove_duplicate_spans(docs_df, width).collect()
    assert len(actual) == len(rows)
    for row in actual:
        duplicate_starts = [
            i
            for i, window in iter_windows(row.before)
            if row.doc_id is not None and first_doc_ids[window] < row.doc_id
        ]
        removed_indices = {
            start + offset for start in duplicate_starts for offset in range(width)
        }
        assert words(row.text) == [
            word for i, word in enumerate(words(row.before)) if i not in removed_indices
        ]
        assert (row.n_words, row.n_removed) == (
            len(words(row.before)),
            len(removed_indices),
        )
        assert removed_indices or row.text == row.before
    assert_conflicting_columns_preserved(actual, "n_words", "n_removed")


def test_removal_of_injected_duplicates_matches_brute_force(spread_spark):
    passage = prose("passage", 70)
    long_text = prose("long", 60_000)
    texts = [f"{prose(i, 9 * i)} {'ab'[i % 2]} {passage} {i % 5}" for i in range(60)]
    texts += [
        f"{delimiter} {prose(size, size)} {delimiter}"
        for size in (49, 50, 51)
        for delimiter in "xy"
    ]
    texts += [apply_random_edits(prose("near", 400), i, i % 6) for i in range(30)]
    texts += [
        long_text,
        long_text[-2000:].replace(" ", "\r\n "),
        apply_random_edits(long_text, 0, 40),
        passage.upper(),
        prose("own", 64) * 3,
    ]
    texts += [
        "same " * 700,
        "same " * 50,
        "same " * 49,
        "tick tock " * 400,
        "tock tick " * 30,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    rows = [((7919 * i) % 1009 - 300, text) for i, text in enumerate(texts)]
    rows += [
        (None, passage),
        rows[3],
        (5001, prose("twice", 90)),
        *((5000, prose("twice", n)) for n in (80, 96)),
    ]
    assert_equals_brute_force(spread_spark, rows, 50)


@pytest.mark.parametrize("width", [1, 13])
def test_two_word_vocabulary_matches_brute_force(spark, width):
    # With such a small vocabulary, nearly every anchor is shared and most duplicate spans cross factor boundaries.
    rng = random.Random(width)
    rows = [
        (doc_id, " ".join(rng.choices("ab", k=rng.choice([5, 30, 90, 600]))))
        for doc_id in range(25)
    ]
    assert_equals_brute_force(spark, rows, width)


def test_duplicate_span_includes_source_doc_id(spark):
    passage = prose("passage", 60)
    rows = [
        (1, f"first {passage}"),
        (2, f"one  two\n{passage}\nthree"),
        (3, prose("clean", 200)),
    ]
    assert duplicate_spans(documents(spark, rows)).drop("text_hash").collect() == [
        (2, 2, 62, 1)
    ]


def test_preserves_whitespace_around_remaining_words(spark):
    rows = [(1, "a b c"), (2, " one\t two\na  b\nc three\n\nfour "), (3, "a b c\n")]
    deduped_df = remove_duplicate_spans(documents(spark, rows), 3, with_counts=False)
    assert sorted(deduped_df.collect()) == [
        (1, "a b c"),
        (2, " one\t two\nthree\n\nfour "),
        (3, ""),
    ]


def test_empty_input_produces_empty_output(spark):
    assert remove_duplicate_spans(documents(spark, [])).collect() == []
