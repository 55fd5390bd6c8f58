from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from larder.llm.fingerprints import (
    Syncmers,
    format_fingerprint,
    jaccard_similarity,
    matching_positions,
    with_fingerprints,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    prose,
    with_conflicting_columns,
    words,
)
from tests.support import make_df


def collect_anchors(spark, texts, syncmers=Syncmers()):
    df = with_conflicting_columns(documents(spark, enumerate(texts))).select(
        "doc_id", syncmers.anchors(col("text"))
    )
    return [
        [tuple(anchor) for anchor in anchors] for _, anchors in sorted(df.collect())
    ]


@pytest.mark.parametrize(
    "syncmers", [Syncmers(), Syncmers(5, 1), Syncmers(9, 3, by_character=True)]
)
def test_anchors_match_closed_syncmers(spark, syncmers):
    texts = [
        *EDGE_CASE_TEXTS,
        "same " * 20,
        *(prose(size, size) for size in (7, 8, 9, 300)),
    ]
    tokenized = [
        list(text or "") if syncmers.by_character else words(text) for text in texts
    ]
    s_mers = [
        [tuple(tokens[i : i + syncmers.s]) for i in range(len(tokens) - syncmers.s + 1)]
        for tokens in tokenized
    ]
    s_mers_df = make_df(
        spark, [(s_mer,) for s_mer in set().union(*s_mers)], "s array<string>"
    )
    hashed_df = s_mers_df.select("s", F.hash(*(col("s")[n] for n in range(syncmers.s))))
    hash_by_s_mer = {tuple(s_mer): value for s_mer, value in hashed_df.collect()}

    for tokens, text_s_mers, anchors in zip(
        tokenized, s_mers, collect_anchors(spark, texts, syncmers)
    ):
        hashes, window_size = [
            hash_by_s_mer[s_mer] for s_mer in text_s_mers
        ], syncmers.k - syncmers.s + 1
        k_mers = [
            hashes[i : i + window_size] for i in range(len(hashes) - window_size + 1)
        ]
        closed_positions = [
            i for i, k_mer in enumerate(k_mers) if min(k_mer) in (k_mer[0], k_mer[-1])
        ]
        assert [position for position, _ in anchors] == (
            closed_positions or [0] * bool(tokens)
        )


def test_passage_has_same_anchors_at_end_of_long_text(spark):
    passage_anchors, doc_anchors = collect_anchors(
        spark, [prose(1, 60), prose(2, 100_000) + "\t" + prose(1, 60)]
    )
    assert [
        (position - 100_000, value)
        for position, value in doc_anchors
        if position >= 100_000
    ] == passage_anchors
    assert (
        max(curr[0] - prev[0] for prev, curr in zip(doc_anchors, doc_anchors[1:])) <= 6
    )


def test_jaccard_similarity_and_matching_positions(spark):
    shared = prose("shared", 80)
    pairs = [
        (shared, shared),
        (None, ""),
        (shared, None),
        (shared, prose("other", 80)),
        (f"{prose(1, 16)} {shared}", f"{prose(2, 40)} {shared}"),
        (f"{shared} {shared} {shared}", f"x {shared} {shared}"),
    ]
    left, right = (Syncmers().anchors(col(name)) for name in ("one", "other"))
    anchors_df = make_df(spark, pairs, "one string, other string").select(
        left.alias("a"), right.alias("b")
    )
    a, b = col("a"), col("b")
    result = anchors_df.select(
        a, b, jaccard_similarity(a, b), matching_positions(a, b), format_fingerprint(a)
    ).collect()

    def key_by_occurrence(anchors):
        seen = Counter()
        for position, value in anchors:
            seen[value] += 1
            yield (value, seen[value]), position

    for a, b, _, matches, fingerprint in result:
        b_positions = dict(key_by_occurrence(b))
        assert list(map(tuple, matches)) == [
            (a_pos, b_positions[key])
            for key, a_pos in key_by_occurrence(a)
            if key in b_positions
        ]
        assert fingerprint == " ".join(
            f"{position}:{value & 0xFFFFFFFF:X}" for position, value in a
        )
    assert [row[2] for row in result[:4]] == [1, 1, 0, 0] and 0.4 < result[4][2] < 0.7
    assert {b_pos - a_pos for a_pos, b_pos in result[4][3]} == {24}


def collect_fingerprints(spark, pairs):
    df = documents(
        spark, [(doc_id, *pair) for doc_id, pair in enumerate(pairs)], "draft"
    )
    return sorted(with_fingerprints(df, ["draft"]).collect())


def test_overlapping_short_texts_are_more_similar_than_unrelated_texts(spark):
    segments = [
        (prose(size, size), prose(-size, size), prose(size, size + 2, "south"))
        for size in range(3, 50)
    ]
    related = collect_fingerprints(
        spark, [(f"{prefix} {old}", f"{prefix} {new}") for prefix, old, new in segments]
    )
    unrelated = collect_fingerprints(
        spark, [(f"{prefix} {old}", new) for prefix, old, new in segments]
    )
    assert all(0 < row.near_draft < 1 for row in related) and all(
        row.near_draft == 0 for row in unrelated
    )


def test_aligns_short_texts_by_character_regardless_of_whitespace(spark):
    text = prose(1, 7)
    respaced, shifted = collect_fingerprints(
        spark, [(text, "\n" + text.replace(" ", " \t")), (text, f"new {text}")]
    )
    assert (
        respaced.near_draft == 1 and respaced.fingerprint == respaced.draft_fingerprint
    )
    assert respaced.fingerprint.split(" ")[1:] == [
        f"c{position}:{value & 0xFFFFFFFF:X}"
        for position, value in respaced.fine_anchors
    ]
    assert {
        draft_pos - text_pos for text_pos, draft_pos in shifted.draft_fine_matches
    } == {4}


def test_anchors_cover_text_without_whitespace(spark):
    # Synthetic text: consecutive CJK ideographs with no meaning.
    texts = [
        "".join(chr(0x20000 + i) for i in range(size))
        for size in (30, 60, 100, 300, 5_000)
    ]
    result = collect_fingerprints(
        spark,
        [
            (text, f"{text[: len(text) // 2]} {prose(1, len(text) // 12)}")
            for text in texts
        ],
    )
    assert all(0.05 < row.near_draft < 0.6 for row in result)
    positions = [-1, *(position for position, _ in result[-1].anchors), 5_000 - 7]
    assert max(curr - prev for prev, curr in zip(positions, positions[1:])) <= 6


def test_computes_fingerprints_without_python_udf_or_shuffle(spark, capsys):
    rows = [(None, text, text) for text in [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]] + [
        (1, prose(1, 60), f"new {prose(1, 30)}")
    ]
    df = with_fingerprints(
        with_conflicting_columns(documents(spark, rows, "draft")).coalesce(1), ["draft"]
    )
    *identical, truncated = result = df.collect()
    assert [bool(row.fingerprint) for row in identical] == [
        bool(words(text)) for text in 2 * EDGE_CASE_TEXTS
    ]
    assert all(
        row.near_draft == 1 and row.fingerprint == row.draft_fingerprint
        for row in identical
    )
    assert 0.2 < truncated.near_draft < 0.6 and {
        draft_pos - text_pos for text_pos, draft_pos in truncated.draft_matches
    } == {1}
    assert_conflicting_columns_preserved(result)
    assert with_fingerprints(documents(spark, [])).collect() == []

    df.select("fingerprint", "near_draft").explain()
    plan = capsys.readouterr().out
    assert plan.count("split(") == 2 and "Exchange" not in plan and "Python" not in plan
