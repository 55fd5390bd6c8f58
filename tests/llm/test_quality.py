from itertools import pairwise, product

import numpy as np
import pytest

from larder.llm.crf import ChainCrf
from larder.llm.quality import (
    filter_by_quality,
    train_quality_model,
    with_line_quality,
    with_quality,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    junk,
    prose,
    with_conflicting_columns,
)
from tests.support import count_row_occurrences, make_df

LABEL_SCHEMA = "doc_id bigint, quality int"


def sample(doc_ids):
    return [
        (doc_id, (prose if doc_id % 4 else junk)(doc_id, 30 + doc_id % 90))
        for doc_id in doc_ids
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *sample(range(200)),
        (200, None),
        (None, "no id"),
        *sample([1]),
        (201, prose("long", 3000)),
    ]
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(202)] + [
        (None, 1),
        (3, None),
        (0, 1),
        (999, 0),
    ]
    return train_quality_model(
        with_conflicting_columns(documents(spark, rows)),
        make_df(spark, labels, LABEL_SCHEMA),
    )


def test_crf_marginals_loss_and_gradient_match_brute_force():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(8, 3))
    offsets = np.array([0, 4, 4, 5, 8])
    labels = rng.integers(0, 2, 8)
    params = rng.normal(size=7)

    def compute_brute_force(params):
        loss, marginals = 0, []
        for start, end in pairwise(np.unique(offsets)):
            paths = np.array(list(product((0, 1), repeat=end - start)))
            transition_scores = (
                params[3:].reshape(2, 2)[paths[:, :-1], paths[:, 1:]].sum(axis=1)
            )
            potentials = np.exp(
                paths @ features[start:end] @ params[:3] + transition_scores
            )
            marginals.extend(potentials @ paths / potentials.sum())
            loss -= np.log(
                potentials[(paths == labels[start:end]).all(axis=1)].sum()
                / potentials.sum()
            )
        return loss, marginals

    crf = ChainCrf(params[:3], params[3:].reshape(2, 2))
    loss, gradient = crf.loss(features, offsets, labels)
    assert crf.marginals(features, offsets) == pytest.approx(
        compute_brute_force(params)[1]
    )
    assert loss == pytest.approx(compute_brute_force(params)[0])
    numerical_gradient = [
        (compute_brute_force(params + step)[0] - loss) / 1e-7
        for step in 1e-7 * np.eye(7)
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-4)


def test_filter_drops_unseen_junk_and_keeps_unseen_prose(spark, model):
    rows = sample(range(1000, 1100))
    assert count_row_occurrences(filter_by_quality(documents(spark, rows), model)) == {
        row: 1 for row in rows if row[0] % 4
    }


def test_flags_low_quality_line_and_weights_score_by_line_length(spark, model):
    lines = [prose(1, 24), prose(2, 24), "", junk(3, 24), prose(4, 24), prose(5, 24)]
    row = with_line_quality(
        with_quality(documents(spark, [(1, "\n".join(lines))]), model), model
    ).first()
    assert [(line.number, line.good > 0.5) for line in row.lines] == [
        (n, n != 3) for n in (0, 1, 3, 4, 5)
    ]
    assert row.score == pytest.approx(
        sum(len(lines[n]) * score for n, score in row.lines) / sum(map(len, lines))
    )


def test_edge_case_rows_are_scored_on_full_text(spark, model):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, prose(1, 80)), *[(8, prose(1, 80))] * 2]
    rows.append((9, prose(2, 20_000) + "\n" + junk(3, 180_000)))
    scored_rows = with_quality(
        with_conflicting_columns(documents(spark, rows)), model
    ).collect()
    scores = {row.doc_id: row.score for row in scored_rows}
    assert len(scored_rows) == len(rows)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in scored_rows
    )
    assert scores[0] == scores[1] == scores[2] == 0
    assert (
        scores[None] == pytest.approx(scores[8]) and scores[8] > 0.9 and scores[9] < 0.3
    )
    assert_conflicting_columns_preserved(scored_rows, "score", "predicted")


def test_model_trained_without_labels_returns_neutral_score(spark):
    empty_df = documents(spark, [])
    untrained_model = train_quality_model(empty_df, make_df(spark, [], LABEL_SCHEMA))
    assert (
        with_quality(documents(spark, [(1, "a\nb")]), untrained_model).first().score
        == 0.5
    )
    assert with_quality(empty_df, untrained_model).collect() == []
