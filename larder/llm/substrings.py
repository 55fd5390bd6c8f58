"""Deduplicate long substrings across documents with relative Lempel-Ziv parsing, keeping the earliest copy.

A window is ``width`` consecutive words of one document. Documents are split into overlapping blocks so that each
window is contained in one block, and every block is indexed by the anchors of its windows. Blocks can share a
window only if they share an anchor, so the index avoids comparing against every earlier block:

1. Each block is factored against its references: the earliest block containing each of its anchors. Factors of at
   least ``width`` words are duplicate spans. The cost is linear, not quadratic, in the number of copies of a passage.
2. A window that has a shared anchor but crosses a factor boundary may still occur in another block with that
   anchor. These few windows are compared by 128-bit digest, which makes the result exact: the first document
   containing a window either is its reference or emits it in this step.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    inline,
    struct,
    when,
)

from larder.llm.arrays import (
    range_mask,
    distinct_per_list,
    from_list_array,
    list_offsets,
    counts_to_offsets,
    parent_indices,
    sum_per_list,
    to_list_array,
)
from larder.llm.documents import DOCUMENT_KEY, keyed_texts, join_document_results
from larder.llm.rlz import find_long_factors, window_anchors
from larder.llm.tasks import make_arrow_udf, map_batches
from larder.llm.text import Texts
from larder.storage import ScratchSpace, materialize

WINDOW_WORDS = 50
BLOCK_WINDOWS = 256

# A block is keyed by its document and the index of its first word.
_BLOCK_KEY = [*DOCUMENT_KEY, "base"]
_BLOCK_KEY_SCHEMA = "doc_id bigint, text_hash bigint, base bigint"
_PARSED_SCHEMA = (
    "doc_id bigint, text_hash bigint, factors array<struct<start: bigint, end: bigint, source_id: bigint>>, "
    "boundary array<struct<start: bigint, digest: binary>>"
)


def remove_duplicate_spans(
    documents: DataFrame, width: int = WINDOW_WORDS, with_counts: bool = True
) -> DataFrame:
    """Remove from ``text`` every word in a window that also occurs in a document with a smaller id.

    ``with_counts`` adds ``n_words`` (the original word count) and ``n_removed``.

    Words are compared without normalisation and windows are matched against the original input, so the first copy
    of a passage is kept. Words are removed with their trailing whitespace; all other bytes are preserved. Rows that
    share an id are not deduplicated against each other, rows with a null id are excluded from matching, and null or
    empty text is unchanged. Long texts are searched in full, block by block. Empty input produces empty output.
    Existing columns are kept unless an output column replaces them.
    """
    spans = (
        duplicate_spans(documents, width)
        .groupBy(*DOCUMENT_KEY)
        .agg(collect_list(struct("start", "end")).alias("spans"))
    )
    remove_spans_udf = make_arrow_udf(
        documents.sparkSession,
        _remove_spans,
        "struct<text: binary, n_words: bigint, n_removed: bigint>",
    )

    def build_output_columns(matched: Column) -> dict[str, Column]:
        cleaned = remove_spans_udf("text", matched["spans"])
        text = when(col("text").isNotNull(), cleaned["text"].cast("string"))
        return {
            "text": text,
            **{name: cleaned[name] for name in ("n_words", "n_removed") if with_counts},
        }

    return join_document_results(documents, spans, build_output_columns)


def duplicate_spans(documents: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """Return each document's word ranges ``[start, end)`` that also occur in an earlier document, ``source_id``.

    Spans are at least ``width`` words long and may overlap. Together they cover exactly the duplicate windows.
    """
    if width < 1:
        raise ValueError(f"A window has at least one word, not {width}")
    texts = keyed_texts(documents).dropna()
    with ScratchSpace(documents.sparkSession) as scratch:
        links = _reference_links(texts, width, scratch)
        parsed = scratch.keep(
            map_batches(
                _with_texts(links, texts, width, scratch),
                partial(_parse_factors, width),
                _PARSED_SCHEMA,
            )
        )
        factors = parsed.select(*DOCUMENT_KEY, inline("factors"))

        boundary_windows = parsed.select(*DOCUMENT_KEY, inline("boundary"))
        digest_stats = boundary_windows.groupBy("digest").agg(
            F.min("doc_id").alias("source_id"), F.max("doc_id").alias("last")
        )
        shared_windows = boundary_windows.join(
            scratch.keep(digest_stats.filter(col("source_id") < col("last"))), "digest"
        )
        duplicate_windows = shared_windows.filter(
            col("source_id") < col("doc_id")
        ).withColumn("end", col("start") + width)
        return materialize(
            factors.union(duplicate_windows.select(*factors.columns)), "duplicate-spans"
        )


def _reference_links(texts: DataFrame, width: int, scratch: ScratchSpace) -> DataFrame:
    """Return each (``block``, ``reference``) pair with the shared ``anchors`` that first occur in the reference."""
    index = scratch.keep(
        map_batches(
            texts,
            partial(_index_anchors, width),
            f"{_BLOCK_KEY_SCHEMA}, anchors array<bigint>",
        )
    )
    entries = index.select(
        struct(*_BLOCK_KEY).alias("block"), explode("anchors").alias("anchor")
    )
    anchor_stats = entries.groupBy("anchor").agg(
        F.min("block").alias("reference"), F.max("block.doc_id").alias("last")
    )
    shared_anchors = scratch.keep(
        anchor_stats.filter(col("reference.doc_id") < col("last")).drop("last")
    )
    links = entries.join(shared_anchors, "anchor").filter(
        col("block") != col("reference")
    )
    return scratch.keep(
        links.groupBy("block", "reference").agg(collect_set("anchor").alias("anchors"))
    )


def _with_texts(
    links: DataFrame, texts: DataFrame, width: int, scratch: ScratchSpace
) -> DataFrame:
    """Return one row per linked block, with its text, shared anchors and references from earlier documents."""
    block_keys = links.select(inline(array("block", "reference")))
    linked_texts = texts.dropDuplicates(DOCUMENT_KEY).join(
        block_keys.groupBy(*DOCUMENT_KEY).agg(collect_set("base").alias("bases")),
        DOCUMENT_KEY,
    )
    blocks = scratch.keep(
        map_batches(
            linked_texts,
            partial(_block_texts, width),
            f"{_BLOCK_KEY_SCHEMA}, text binary",
        )
    )

    sources = blocks.select(
        struct(*_BLOCK_KEY).alias("reference"), struct("doc_id", "text").alias("source")
    )
    earlier_source = when(col("reference.doc_id") < col("block.doc_id"), col("source"))
    block_references = (
        links.join(sources, "reference")
        .groupBy("block")
        .agg(
            flatten(collect_list("anchors")).alias("anchors"),
            collect_list(earlier_source).alias("references"),
        )
    )
    return block_references.join(
        blocks.withColumn("block", struct(*_BLOCK_KEY)), "block"
    ).drop("block")


def _index_anchors(width: int, batch: pa.RecordBatch) -> Iterator[Sequence]:
    words = Texts.of(batch["text"]).words()
    starts, offsets = words.windows(width)
    doc_idx = parent_indices(offsets)
    positions = starts - words.offsets[doc_idx]
    block_starts = np.flatnonzero(positions % BLOCK_WINDOWS == 0)
    anchors, _, offsets = distinct_per_list(
        window_anchors(words, starts, width), np.append(block_starts, len(starts))
    )
    yield *batch.select(DOCUMENT_KEY).take(doc_idx[block_starts]).columns, positions[
        block_starts
    ], to_list_array(anchors, offsets)


def _block_texts(width: int, batch: pa.RecordBatch) -> Iterator[Sequence]:
    words = Texts.of(batch["text"]).words()
    bases, offsets = from_list_array(batch["bases"])
    doc_idx = parent_indices(offsets)
    start_word = words.offsets[doc_idx] + bases
    word_counts = np.minimum(
        BLOCK_WINDOWS + width - 1, words.offsets[doc_idx + 1] - start_word
    )
    yield *batch.select(DOCUMENT_KEY).take(doc_idx).columns, bases, list(
        words.passages(start_word, word_counts)
    )


def _parse_factors(width: int, batch: pa.RecordBatch) -> Iterator[Sequence]:
    row_bounds, (source_ids, references) = (
        np.arange(batch.num_rows + 1),
        batch["references"].flatten().flatten(),
    )
    words = Texts.of(pa.concat_arrays([batch["text"], references])).words()
    batch_to_doc_offset = batch["base"].to_numpy() - words.offsets[: batch.num_rows]

    text_to_target = np.concatenate(
        [row_bounds[:-1], parent_indices(list_offsets(batch["references"]))]
    )
    row_idx, start_word, length, reference_idx = find_long_factors(
        words, text_to_target, width
    ).T
    start_in_doc = start_word + batch_to_doc_offset[row_idx]
    columns = [
        start_in_doc,
        start_in_doc + length,
        source_ids.take(reference_idx - batch.num_rows),
    ]
    factors = to_list_array(
        pa.StructArray.from_arrays(columns, ["start", "end", "source_id"]),
        np.searchsorted(row_idx, row_bounds),
    )

    starts, offsets = words.windows(width)
    row_idx = parent_indices(offsets)
    is_uncovered = (row_idx < batch.num_rows) & ~range_mask(
        start_word, start_word + length - width + 1, len(words.starts)
    )[starts]
    starts, row_idx = starts[is_uncovered], row_idx[is_uncovered]
    anchors, offsets = from_list_array(batch["anchors"])
    is_shared = np.isin(
        window_anchors(words, starts, width).view(np.int64) + row_idx,
        anchors + parent_indices(offsets),
    )
    starts, row_idx = starts[is_shared], row_idx[is_shared]
    digests = [
        xxhash.xxh3_128_digest(b" ".join(passage.split()))
        for passage in words.passages(starts, width)
    ]
    columns = [starts + batch_to_doc_offset[row_idx], pa.array(digests, pa.binary())]
    boundary_windows = to_list_array(
        pa.StructArray.from_arrays(columns, ["start", "digest"]),
        np.searchsorted(row_idx, row_bounds),
    )
    yield batch["doc_id"], batch["text_hash"], factors, boundary_windows


def _remove_spans(column: pa.Array, spans: pa.ListArray) -> pa.Array:
    texts = Texts.of(column)
    words, (starts, ends) = texts.words(), spans.flatten().flatten()
    doc_idx = parent_indices(list_offsets(spans))
    start_word = words.offsets[doc_idx] + starts.to_numpy()
    end_word = words.offsets[doc_idx] + ends.to_numpy()
    next_word_start = np.append(words.starts, len(texts.data))[end_word]
    keep_mask = ~range_mask(
        words.starts[start_word],
        np.minimum(next_word_start, texts.offsets[doc_idx + 1]),
        len(texts.data),
    )
    cleaned = Texts(
        texts.data[keep_mask],
        counts_to_offsets(sum_per_list(keep_mask, texts.offsets, np.int64)),
    )
    removed_counts = sum_per_list(
        range_mask(start_word, end_word, len(words.starts)), words.offsets, np.int64
    )
    return pa.StructArray.from_arrays(
        [cleaned.to_arrow(), words.counts, removed_counts],
        ["text", "n_words", "n_removed"],
    )
