"""Compare every query that has an exact result with its reference SQL.

The regular snapshot runs with the default settings. The edge-case ("odd") snapshot simulates large data, with
broadcasts disabled and many partitions, so that both branches of every size check are covered.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from larder import crosscheck
from larder.registry import discover_queries
from tests.support import assert_same_rows, run_duckdb_sql

CROSSCHECK_QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if crosscheck.has_statement(name)
}


@pytest.fixture(scope="module")
def settings(spark, spread_spark, small_dir, odd_dir):
    return {"regular": (spark, small_dir), "odd": (spread_spark, odd_dir)}


@pytest.fixture(scope="module")
def results(request, settings):
    """Yield futures for the selected queries. They run concurrently, since one alone would leave most cores idle."""

    def run_query(snapshot, name):
        return CROSSCHECK_QUERIES[name](*settings[snapshot]).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (case["snapshot"], case["name"]): pool.submit(run_query, **case)
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CROSSCHECK_QUERIES)
@pytest.mark.parametrize("snapshot", ["regular", "odd"])
def test_query_matches_reference_sql(results, settings, snapshot, name):
    expected = run_duckdb_sql(settings[snapshot][1], crosscheck.load_statement(name))
    assert expected.num_rows > 0
    assert_same_rows(results[snapshot, name].result(), expected)
