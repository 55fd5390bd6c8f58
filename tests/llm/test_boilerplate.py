import pytest

from larder.llm.boilerplate import remove_boilerplate
from larder.llm.minhash import SimilarityConfig
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    apply_random_edits,
    prose,
    with_conflicting_columns,
)
from tests.support import count_row_occurrences


def test_removes_lines_by_distinct_site_count(spark):
    long_doc_lines = [f"line {i}" for i in range(30_000)]
    cases = [
        (1, "menu\nfirst\n\nshared", "a", "first\n\nshared", 4, 1),
        (2, "own\r\n  menu\t\r\n \nshared", "b", "own\r\n \nshared", 4, 1),
        (3, "menu\n\nMenu\n", "", "\nMenu\n", 4, 1),
        (4, "menu\nshared", None, "shared", 2, 1),
        (5, "menu\nmenu", "a", "", 2, 2),
        (5, "same id\nmenu", "a", "same id", 2, 1),
        (None, "menu\nno id", "a", "no id", 2, 1),
        (6, None, "c", None, 0, 0),
        (7, "", "c", "", 1, 0),
        (
            8,
            "\nmenu\n".join(long_doc_lines),
            "a",
            "\n".join(long_doc_lines),
            59_999,
            29_999,
        ),
        *[
            (
                9,
                "often on one site\nshared\nmenu",
                "a",
                "often on one site\nshared",
                3,
                1,
            )
        ]
        * 20,
    ]
    df = with_conflicting_columns(
        documents(spark, [case[:3] for case in cases], "source")
    )
    result = remove_boilerplate(df, min_sites=3).collect()
    expected = [(case[0], *case[3:]) for case in cases]
    assert sorted(
        ((r.doc_id, r.text, r.n_lines, r.n_removed) for r in result), key=str
    ) == sorted(expected, key=str)
    assert_conflicting_columns_preserved(result, "n_lines", "n_removed")


def test_site_counts_are_exact_near_threshold(spread_spark):
    # With 128 registers, cardinality estimates around 300 are off by dozens.
    site_counts = [5, *range(270, 330), 900]
    rows = [
        (n, "\n".join(f"on {count}" for count in site_counts if n < count), f"site {n}")
        for n in range(900)
    ]
    cleaned_df = remove_boilerplate(
        documents(spread_spark, rows, "host"), "host", min_sites=300, register_bits=7
    )
    assert count_row_occurrences(cleaned_df.filter("doc_id = 0"), "text") == {
        "\n".join(f"on {n}" for n in site_counts if n < 300): 1
    }


@pytest.mark.parametrize("copies", [None, SimilarityConfig()])
def test_preserves_document_whose_lines_are_all_widely_quoted(spark, copies):
    original = prose("original", 72)
    unique_texts = {doc_id: prose(doc_id, 48) for doc_id in range(2, 38)}
    texts = {
        doc_id: f"{text}\n{original.splitlines()[doc_id % 3]}"
        for doc_id, text in unique_texts.items()
    }
    texts |= {1: original, None: original}
    df = documents(
        spark,
        [(doc_id, text, f"site {doc_id}") for doc_id, text in texts.items()],
        "source",
    )
    result = remove_boilerplate(df, copies=copies).select("doc_id", "text").collect()
    assert dict(result) == {**unique_texts, 1: original, None: original}


def test_preserves_original_lines_shared_with_near_duplicates(spread_spark):
    title = prose("title", 8)
    body = prose("body", 200)
    unique_texts = [prose(seed, 48) for seed in range(12)]
    texts = (
        [f"{title}\n{body}"] * 12
        + [f"{title}\n{apply_random_edits(body, seed, 20)}" for seed in range(12)]
        + unique_texts
    )
    rows = [
        (doc_id, f"{text}\nmenu", f"site {doc_id}") for doc_id, text in enumerate(texts)
    ]
    cleaned_df = remove_boilerplate(
        documents(spread_spark, rows, "source"), copies=SimilarityConfig()
    )
    cleaned_texts = [row.text for row in sorted(cleaned_df.collect())]
    assert cleaned_texts[:12] == texts[:12] and cleaned_texts[24:] == unique_texts


def test_handles_empty_input_and_rejects_invalid_min_sites(spark):
    assert remove_boilerplate(documents(spark, [], "source")).collect() == []
    with pytest.raises(ValueError):
        remove_boilerplate(documents(spark, [], "source"), min_sites=1)
