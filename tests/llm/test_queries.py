"""Test the queries on a snapshot, against reference SQL where possible and on held-out rows otherwise."""

import hashlib
import zlib
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest
from tokenizers import Tokenizer

from larder import crosscheck
from larder.llm import queries
from tests.support import assert_same_rows, run_duckdb_sql

EXACT_QUERIES = (
    "group_near_duplicates",
    "remove_repeated_passages",
    "remove_boilerplate_lines",
)
MODEL_QUERIES = (
    "score_quality",
    "search_neighbours",
    "identify_languages",
    "score_likelihood",
)


@pytest.fixture(scope="module")
def result(spark, small_dir):
    """Yield a result lookup by query name. Queries run concurrently, since one alone would leave most cores idle."""
    with ThreadPoolExecutor(max_workers=5) as pool:
        names = (*EXACT_QUERIES, *MODEL_QUERIES, "encode_and_decode", "pack_documents")
        futures = {
            name: pool.submit(
                lambda n: getattr(queries, n)(spark, small_dir).toArrow(), name
            )
            for name in names
        }
        yield lambda name: futures[name].result()


@pytest.fixture(scope="module")
def known(small_dir):
    return run_duckdb_sql(
        small_dir,
        "SELECT * FROM documents LEFT JOIN labels USING (doc_id) ORDER BY doc_id",
    ).to_pandas()


@pytest.fixture(scope="module")
def token_ids(known):
    tokenizer = Tokenizer.from_file(queries.tokenizer_file("byte_bpe_50k.json"))
    return {
        row.doc_id: tokenizer.encode(row.text, add_special_tokens=False).ids
        for row in known.itertuples()
    }


def held_out(rows, known, num_folds, test_fold):
    rows = rows.to_pandas().merge(known)
    assert len(rows) == len(known)
    assert rows.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % num_folds == test_fold
        for doc_id in rows.doc_id
    ]
    return rows[rows.held_out]


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_query_matches_reference_sql(result, small_dir, name):
    assert_same_rows(
        result(name), run_duckdb_sql(small_dir, crosscheck.load_statement(name))
    )


@pytest.mark.xfail(
    reason="17 of 19: none of the eight bad training texts repeats a short line, as two others do"
)
def test_held_out_quality_accuracy(result, known):
    rows = held_out(result("score_quality"), known, 5, 0).dropna()
    assert (rows.predicted == rows.quality).mean() >= 0.9


def test_held_out_quality_accuracy_with_a_few_hundred_labels(spark, medium_dir):
    labels = run_duckdb_sql(
        medium_dir,
        "SELECT doc_id, quality FROM documents LEFT JOIN labels USING (doc_id)",
    ).to_pandas()
    rows = held_out(
        queries.score_quality(spark, medium_dir).toArrow(), labels, 5, 0
    ).dropna()
    assert (rows.predicted == rows.quality).mean() >= 0.97


def test_held_out_language_accuracy(result, known):
    rows = held_out(result("identify_languages"), known, 4, 2)
    assert (rows.lang_pred == rows.lang).mean() >= 0.95


def test_bigrams_predict_held_out_texts_better_than_unigrams(result, known):
    rows = held_out(result("score_likelihood"), known, 5, 1)
    assert rows.base_score.sum() < rows.score.sum() < 0
    assert set(rows.train_tokens + rows.n_tokens.sum()) == {
        sum(result("score_likelihood")["n_tokens"].to_pylist())
    }


def test_nearest_neighbour_recall(result, small_dir):
    exact_knn_sql = """
        SELECT q.vec_id AS query_id, e.vec_id FROM embeddings q, embeddings e
        WHERE q.vec_id % 20 = 0 AND q.vec_id <> e.vec_id
        QUALIFY row_number() OVER (PARTITION BY q.vec_id ORDER BY -list_dot_product(q.embedding, e.embedding)) <= 20
    """
    expected = run_duckdb_sql(small_dir, exact_knn_sql).to_pandas()
    actual = result("search_neighbours").to_pandas()
    assert len(actual) == len(expected) and len(actual.merge(expected)) >= 0.9 * len(
        expected
    )


def test_token_digests_match_reference_tokenizer(result, known, token_ids):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert [
        tuple(row.values())
        for row in result("encode_and_decode").sort_by("doc_id").to_pylist()
    ] == [
        (doc_id, len(ids), digest(" ".join(map(str, ids))), digest(text))
        for (doc_id, ids), text in zip(token_ids.items(), known.text)
    ]


def test_packed_chunk_checksums_and_packing_efficiency(result, token_ids):
    chunks = result("pack_documents").to_pandas()
    for chunk in chunks.itertuples():
        ids = [*token_ids[chunk.doc_id], 2][chunk.start : chunk.start + chunk.length]
        assert chunk.ids_crc32 == zlib.crc32(np.array(ids, "<u4"))
    assert chunks.length.sum() == sum(len(ids) + 1 for ids in token_ids.values())
    assert chunks.sequence_id.nunique() <= 1.05 * chunks.length.sum() / 1024
