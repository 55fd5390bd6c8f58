import numpy as np
import pytest

from larder.llm.language import train_language_centroids, with_language
from tests.llm.corpus import (
    SYLLABLES,
    assert_conflicting_columns_preserved,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import count_row_occurrences

# One language is written in two scripts, which a single centroid would represent poorly.
LANGUAGE_LABELS = {"north": "aa", "south": "bb", "east": "aa"}


def sample(doc_ids):
    return [
        (doc_id, prose(doc_id, 60, language), LANGUAGE_LABELS[language])
        for doc_id in doc_ids
        for language in SYLLABLES
    ]


@pytest.fixture(scope="module")
def model(spark):
    edge_case_rows = [
        (None, None, "aa"),
        (1, "123", "cc"),
        (2, "no language", None),
        *sample([0]) * 50,
    ]
    train_df = with_conflicting_columns(
        documents(spark, [*sample(range(80)), *edge_case_rows], "lang")
    )
    return train_language_centroids(train_df, sample_size=100)


def test_trains_multiple_unit_norm_centroids(model):
    assert set(model.languages) == {"aa", "bb"} and model.languages.count("aa") > 1
    assert np.linalg.norm(model.centroids, axis=1) == pytest.approx(1, abs=1e-4)


def test_predicts_language_of_unseen_texts(spark, model):
    result = with_language(
        documents(spark, sample(range(500, 540)), "lang"), model
    ).collect()
    assert all(row.lang_pred == row.lang and 0.8 < row.score <= 1 for row in result)
    assert np.mean([row.rejected for row in result]) < 0.1


def test_handles_edge_case_texts_and_unknown_languages(spark, model):
    rows = [
        (0, None),
        (1, ""),
        (2, "12 ½ 🙂 _ \n"),
        (3, "λόγος ψυχή θάλασσα " * 20),
        (4, "病"),
    ]
    rows += [(None, prose(1, 60, "south").upper()), *[(6, prose(1, 60, "south"))] * 2]
    rows.append((7, prose(1, 200) + " " + prose(2, 200_000, "south")))
    result = with_language(
        with_conflicting_columns(documents(spark, rows)), model
    ).collect()
    predictions = {
        row.doc_id: (row.lang_pred, row.score, row.rejected) for row in result
    }
    assert len(result) == len(rows)
    assert predictions[0] == predictions[1] == predictions[2] == ("und", 0, True)
    assert all(
        predictions[doc_id][0] in ("aa", "bb") and predictions[doc_id][2]
        for doc_id in (3, 4)
    )
    assert (
        predictions[None] == predictions[6]
        and predictions[6][0] == predictions[7][0] == "bb"
    )
    assert_conflicting_columns_preserved(result, "lang_pred", "score")


def test_breaks_ties_alphabetically(spark):
    df = documents(spark, [(1, "same", "zz"), (2, "same", "yy")], "lang")
    assert count_row_occurrences(
        with_language(df, train_language_centroids(df)), "lang_pred"
    ) == {"yy": 2}


def test_untrained_model_predicts_undetermined(spark):
    empty_df = documents(spark, [], "lang")
    untrained_model = train_language_centroids(empty_df)
    assert count_row_occurrences(
        with_language(documents(spark, [(1, "text")]), untrained_model),
        "lang_pred",
        "score",
    ) == {("und", 0): 1}
    assert with_language(empty_df, untrained_model).collect() == []
