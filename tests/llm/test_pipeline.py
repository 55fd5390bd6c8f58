from concurrent.futures import ThreadPoolExecutor

from pyspark.sql.functions import length

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    apply_random_edits,
    junk,
    prose,
    with_conflicting_columns,
    words,
)
from tests.support import count_row_occurrences, make_df

BANNER = prose("banner", 16)
PASSAGE = " ".join(words(prose("passage", 64)))


def write_snapshot(spark, data_dir, rows, labels):
    docs_df = with_conflicting_columns(documents(spark, rows, "source")).withColumn(
        "n_chars", length("text").cast("bigint")
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    make_df(spark, labels, "doc_id bigint, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )


def test_each_stage_applies_and_preserves_clean_documents(spark, tmp_path):
    clean_texts = {doc_id: prose(doc_id, 96) for doc_id in range(40)} | {
        40: prose("long", 30_000),
        None: prose("no id", 50),
    }
    texts = {
        **clean_texts,
        **{doc_id: junk(doc_id, 60) for doc_id in range(100, 115)},
        **{doc_id: f"{prose(doc_id, 48)}\n{BANNER}" for doc_id in range(200, 212)},
        **{
            300: clean_texts[0],
            301: apply_random_edits(clean_texts[1], 0, 1),
            302: f"{BANNER}\n{clean_texts[2]}",
        },
        **{doc_id: f"{prose(doc_id, 96)}\n{PASSAGE}" for doc_id in (400, 401)},
        **{402: PASSAGE, 500: None, 501: "", 502: BANNER},
    }
    rows = [
        (doc_id, text, f"site {doc_id}" if doc_id else None)
        for doc_id, text in texts.items()
    ]
    labels = [(doc_id, int(doc_id < 100)) for doc_id in (*range(30), *range(100, 112))]
    write_snapshot(spark, tmp_path, [*rows, rows[5]], labels)

    docs_df = spark.read.parquet(f"{tmp_path}/documents.parquet")
    stage_outputs = []
    input_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        stage(spark, docs_df, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs_df = spark.read.parquet(f"{tmp_path}/{name}")
        stage_outputs.append(docs_df.collect())

    filtered, line_deduped, doc_deduped, passage_deduped = (
        {row.doc_id: row.text for row in output} for output in stage_outputs[:4]
    )
    assert filtered == {
        n: text for n, text in texts.items() if text and n not in range(100, 115)
    }
    assert line_deduped == {
        n: text.replace(BANNER, "").strip("\n")
        for n, text in filtered.items()
        if n != 502
    }
    assert doc_deduped == {
        n: text for n, text in line_deduped.items() if n not in (300, 301, 302)
    }
    assert doc_deduped.pop(402) and passage_deduped == {
        **doc_deduped,
        401: prose(401, 96) + "\n",
    }
    assert len(stage_outputs[3]) == len(doc_deduped) and all(
        row.n_chars == len(row.text) for row in stage_outputs[3]
    )
    assert_conflicting_columns_preserved(stage_outputs[3])
    assert {row.doc_id for row in stage_outputs[4]} == doc_deduped.keys()


def test_text_duplicated_across_sources_keeps_first_copy(spark, tmp_path):
    exact_dup_text = prose("exact", 200)
    near_dup_text = prose("near", 400)
    lines = near_dup_text.split("\n")
    unique_texts = {doc_id: prose(doc_id, 48) for doc_id in range(200, 212)}
    clean_texts = {
        **dict.fromkeys(range(12), exact_dup_text),
        100: near_dup_text,
        **unique_texts,
    }
    for i in range(14):
        clean_texts[101 + i] = "\n".join(
            [*lines[:i], apply_random_edits(lines[i], i, 1), *lines[i + 1 :]]
        )
    docs_df = documents(
        spark,
        [
            (n, f"{text}\n{BANNER}", f"site {n % 100}")
            for n, text in clean_texts.items()
        ],
        "source",
    )

    line_deduped_df = corpus_pipeline.deduplicate_lines(spark, docs_df, str(tmp_path))
    assert {row.doc_id: row.text for row in line_deduped_df.collect()} == clean_texts
    doc_deduped_df = corpus_pipeline.deduplicate_documents(
        spark, line_deduped_df, str(tmp_path)
    )
    assert {row.doc_id: row.text for row in doc_deduped_df.collect()} == {
        0: exact_dup_text,
        100: near_dup_text,
        **unique_texts,
    }


def test_each_stage_handles_edge_case_rows_in_isolation(spark, tmp_path):
    rows = [
        *((doc_id, text, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)),
        (3, "one", None),
        (None, None, "site"),
    ]
    write_snapshot(spark, tmp_path, rows, [(None, None)])
    docs_df = spark.read.parquet(f"{tmp_path}/documents.parquet")
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(stage, spark, docs_df, str(tmp_path))
            for _, stage in corpus_pipeline.STAGES
        ]
    actual = [count_row_occurrences(future.result(), "doc_id") for future in futures]
    nonblank_counts = {3: 2, 4: 1, 5: 1}
    assert actual == [
        nonblank_counts,
        nonblank_counts,
        dict.fromkeys([*range(6), None], 1),
        nonblank_counts,
        count_row_occurrences(docs_df, "doc_id"),
    ]


def test_empty_input_produces_empty_output(spark, tmp_path):
    write_snapshot(spark, tmp_path, [], [])
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids",
        "sequence_id",
        "offset",
    ]
    assert packed_df.collect() == []
