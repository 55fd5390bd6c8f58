from collections import defaultdict
from itertools import product

import numpy as np
import pytest

from larder.llm.hilbert import hilbert_keys
from larder.llm.neighbours import SearchConfig, nearest_neighbours
from tests.llm.corpus import with_conflicting_columns
from tests.support import make_df

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def run_search(spark, rows, config):
    df = with_conflicting_columns(make_df(spark, rows, VECTOR_SCHEMA))
    neighbours = defaultdict(list)
    for row in sorted(
        nearest_neighbours(df, df.filter("vec_id % 20 = 0"), config).collect()
    ):
        neighbours[row.query_id].append((row.vec_id, row.score))
        assert row.rank == len(neighbours[row.query_id])
    return neighbours


@pytest.mark.parametrize(("axes", "bits"), [(2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(1 << bits), repeat=axes)))
    keys = [bytes(key) for key in hilbert_keys(cells, bits)]
    path = cells[sorted(range(len(cells)), key=keys.__getitem__)]
    assert len(set(keys)) == len(cells)
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("clustered", [True, False])
def test_recall_against_brute_force(spread_spark, caplog, clustered):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(3000, 24))
    if clustered:
        vectors += 5 * rng.normal(size=(50, 24))[rng.integers(0, 50, len(vectors))]
    vectors[::3] = vectors[0]
    with caplog.at_level("INFO", "larder.llm.neighbours"):
        neighbours = run_search(
            spread_spark, enumerate(vectors.tolist()), SearchConfig()
        )

    recalls = []
    for query_id in range(0, len(vectors), 20):
        scores = (vectors * vectors[query_id]).cumsum(axis=1)[:, -1]
        expected_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")[:21]
            if vec_id != query_id
        ][:20]
        actual_ids = {vec_id for vec_id, _ in neighbours[query_id]}
        assert len(actual_ids) == 20 and query_id not in actual_ids
        assert neighbours[query_id] == sorted(
            ((vec_id, scores[vec_id]) for vec_id in actual_ids),
            key=lambda pair: (-pair[1], pair[0]),
        )
        recalls.append(len(actual_ids.intersection(expected_ids)) / 20)
    assert np.mean(recalls) >= 0.9
    assert not clustered or caplog.records[0].args[0] < 20


def test_handles_edge_case_vectors_and_ties(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    rows = [(20 * i, vector) for i, vector in enumerate(invalid_vectors, 2)]
    rows += [
        (0, [1.0, 2.0]),
        (0, [1.0, 2.0]),
        (5, [1.0, 1.0]),
        (4, [3.0]),
        (20, [-1.0, 0.0, 7.0]),
        (None, [9.0, 9.0]),
    ]
    rows += [(6, [9.0, 9.0]), (6, [0.0, 0.5])]
    assert run_search(spark, rows, SearchConfig(curves=2)) == {
        0: [(4, 3.0), (5, 3.0), (6, 1.0), (20, -1.0)],
        20: [(6, 0.0), (0, -1.0), (5, -1.0), (4, -3.0)],
    }


@pytest.mark.parametrize("rows", [[], [(1, [1.0])], [(0, [1.0])]])
def test_returns_no_neighbours_without_queries_or_candidates(spark, rows):
    assert run_search(spark, rows, SearchConfig(curves=1)) == {}
