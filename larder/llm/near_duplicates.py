"""Near-duplicate detection using MinHash banding, sequential Bayesian pruning and exact verification.

Documents are first deduplicated by shingle set. Sets whose signatures match on a band share an LSH bucket and become
candidates. To avoid materialising all pairs in a bucket, each bucket is resolved in two steps:

1. Every member is compared with the bucket's first member, the pivot. This links most of a duplicate group.
2. If a bucket still spans several connected components, the members outside the largest one are compared with all
   others, in tiles of bounded size. No candidate is dropped because of bucket size, but pairs that an exact
   bound rules out can be skipped.

Both steps compare signatures first, and fetch texts only for the pairs that pass pruning.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, when, xxhash64

from larder.llm import buckets
from larder.llm.arrays import mix64, sum_per_list
from larder.llm.documents import (
    DOCUMENT_KEY,
    keyed_texts,
    unique_column_name,
    join_document_results,
)
from larder.llm.minhash import NUM_HASHES, SimilarityConfig, signatures
from larder.llm.tasks import map_batches
from larder.llm.text import Texts
from larder.llm.verification import confirmed_links
from larder.operators.components import connected_components
from larder.storage import ScratchSpace, materialize

_DIGEST_COLUMNS = ["shingle_sum", "scrambled_sum"]
_SKETCH_SCHEMA = (
    "doc_id bigint, text_hash bigint, bytes bigint, n_shingles bigint, "
    "shingle_sum bigint, scrambled_sum bigint, signature binary"
)


def with_duplicate_groups(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the duplicate group's smallest id) and ``kept`` (true for that id).

    Words are compared after ASCII lowercasing. A text shorter than one shingle becomes a single shingle. A text that
    is null, has no words or has no id is never linked and is kept. Rows that share an id count as one document with
    the links of all their texts, so duplicate rows get the same result. Texts are never truncated. Empty input gives
    empty output, and existing columns are preserved unless they share a name with an output column.
    """

    def build_output_columns(result: Column) -> dict[str, Column]:
        is_canonical = result["component"].eqNullSafe(result["doc_id"])
        return {
            "n_shingles": result["n_shingles"],
            "component_id": result["component"],
            "kept": is_canonical,
        }

    return join_document_results(
        documents, _find_components(documents, similarity), build_output_columns
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the input rows that ``with_duplicate_groups`` marks as ``kept``, deduplicated by id and text."""
    key_columns = ["doc_id", unique_column_name(documents, "text_hash")]
    duplicates = (
        _find_components(documents, similarity)
        .filter(col("component") != col("doc_id"))
        .select(*DOCUMENT_KEY)
    )
    distinct_docs = documents.withColumn(
        key_columns[1], xxhash64("text")
    ).dropDuplicates(key_columns)
    join_condition = [
        distinct_docs[left] == duplicates[right]
        for left, right in zip(key_columns, DOCUMENT_KEY)
    ]
    return distinct_docs.join(duplicates, join_condition, "left_anti").drop(
        key_columns[1]
    )


def _find_components(documents: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute ``n_shingles`` and the connected ``component`` for each ``DOCUMENT_KEY``."""
    texts = keyed_texts(documents)
    with ScratchSpace(documents.sparkSession) as scratch:
        sketches = scratch.keep(
            map_batches(texts, partial(_compute_sketches, similarity), _SKETCH_SCHEMA)
        )
        linkable = sketches.filter((col("n_shingles") > 0) & col("doc_id").isNotNull())
        canonical = F.min(struct(*DOCUMENT_KEY, "bytes", "signature")).alias("first")
        unique_sets = scratch.keep(
            linkable.groupBy(*_DIGEST_COLUMNS)
            .agg(canonical)
            .select(*_DIGEST_COLUMNS, "first.*")
        )

        members = buckets.bucket_members(unique_sets, similarity, scratch)
        candidates = scratch.keep(
            buckets.position_candidates(unique_sets.drop(*_DIGEST_COLUMNS), members)
        )
        candidate_texts = scratch.keep(
            texts.dropDuplicates(DOCUMENT_KEY)
            .join(candidates, DOCUMENT_KEY)
            .select("place", "text")
        )
        verify_pairs = partial(confirmed_links, candidate_texts, similarity, scratch)

        components = connected_components(
            verify_pairs(buckets.build_pivot_tiles(candidates))
        )
        unresolved = buckets.find_unresolved_members(
            members, _with_component(candidates, components), scratch
        )
        unresolved = buckets.settle_singletons(
            unresolved, candidate_texts, similarity, scratch
        )
        extra_edges = verify_pairs(buckets.open_tiles(unresolved, candidates, scratch))

        # Exact duplicates are excluded from the graph. Only an id with multiple texts can connect their shingle sets.
        canonical_ids = unique_sets.select(
            *_DIGEST_COLUMNS, col("doc_id").alias("first")
        )
        ids = sketches.groupBy("doc_id").agg(
            (F.min("text_hash") != F.max("text_hash")).alias("is_shared")
        )
        shared_id_edges = (
            linkable.join(ids.filter("is_shared"), "doc_id")
            .join(canonical_ids, _DIGEST_COLUMNS)
            .select("doc_id", "first")
        )
        components = connected_components(
            components.union(extra_edges).union(shared_id_edges)
        )

        canonical = when(col("doc_id").isNotNull(), coalesce("first", "doc_id"))
        distinct_docs = sketches.select(
            *DOCUMENT_KEY, "n_shingles", *_DIGEST_COLUMNS
        ).distinct()
        result = _with_component(
            distinct_docs.join(canonical_ids, _DIGEST_COLUMNS, "left").withColumn(
                "first", canonical
            ),
            components,
            "first",
        )
        return materialize(
            result.select(*DOCUMENT_KEY, "n_shingles", "component"), "duplicate-groups"
        )


def _with_component(
    df: DataFrame, components: DataFrame, node_column: str = "doc_id"
) -> DataFrame:
    joined = df.join(components.toDF(node_column, "component"), node_column, "left")
    return joined.withColumn("component", coalesce("component", node_column))


def _compute_sketches(
    similarity: SimilarityConfig, batch: pa.RecordBatch
) -> Iterator[Sequence]:
    texts = Texts.of(batch["text"])
    shingles, offsets = similarity.shingle_sets(texts)
    digest = (
        sum_per_list(values, offsets).view(np.int64)
        for values in (shingles, mix64(shingles))
    )
    packed = Texts(
        signatures(shingles, offsets).ravel(), NUM_HASHES * np.arange(len(offsets))
    )
    yield batch["doc_id"], batch["text_hash"], np.diff(texts.offsets), np.diff(
        offsets
    ), *digest, packed.to_arrow()
