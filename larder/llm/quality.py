"""Score document quality with a conditional random field (CRF) that labels each line good or bad.

Each line is classified from its own features and those of adjacent lines, which tend to share its label. A
document's score is the length-weighted mean of its lines' forward-backward probabilities of being good.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from larder.llm.arrays import (
    from_list_array,
    mix64,
    parent_indices,
    concat_ranges,
    sum_per_list,
    to_list_array,
)
from larder.llm.crf import ChainCrf, fit_crf
from larder.llm.expressions import sample_by_hash
from larder.llm.line_features import NUM_FEATURES, Lines
from larder.llm.tasks import make_arrow_udf, map_batches
from larder.llm.text import Texts
from larder.storage import checkpoint

QUALITY_THRESHOLD = 0.3
CHAIN_LINES = 32

_WEIGHT_PENALTY = 0.1
# Training labels are constant within a document. This prior must scale with the number of lines, or the CRF
# would learn that labels never change and could no longer detect an individual bad line.
_TRANSITION_PENALTY_PER_LINE = 0.005


def train_quality_model(
    documents: DataFrame, labels: DataFrame, sample_size: int = 8000
) -> ChainCrf:
    """Train the CRF on documents that have a ``quality`` of 0 or 1 in ``labels``, joined on ``doc_id``.

    Lines inherit their document's label. Up to ``sample_size`` documents are sampled by hash and split into
    chains of ``CHAIN_LINES`` lines. Up to ``sample_size`` of those chains are used for training.

    Null ids and labels are ignored, and conflicting labels for an id resolve to the minimum. With no labelled
    lines, the model assigns every line a probability of 0.5.
    """
    valid_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    matched_labels = checkpoint(
        valid_labels.join(documents.select("doc_id"), "doc_id", "left_semi")
    )
    sampled_labels = sample_by_hash(matched_labels, xxhash64("doc_id"), sample_size)
    texts = documents.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    texts = texts.select(
        "text", col("quality").cast("int"), xxhash64("doc_id", "text").alias("draw")
    )
    chains = map_batches(
        texts, _build_chains, "draw bigint, quality int, features array<float>"
    )
    sample = chains.orderBy("draw").limit(sample_size).toArrow()

    values, offsets = from_list_array(sample["features"].combine_chunks())
    features = values.reshape(-1, NUM_FEATURES).astype(np.float64)
    offsets = offsets // NUM_FEATURES
    line_labels = np.repeat(sample["quality"].to_numpy(), np.diff(offsets))
    return fit_crf(
        features,
        offsets,
        line_labels,
        _WEIGHT_PENALTY,
        1 + _TRANSITION_PENALTY_PER_LINE * len(features),
    )


def with_quality(
    documents: DataFrame, model: ChainCrf, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Add ``score``, from 0 to 1, and ``predicted``, which is 1 if the score is at least ``threshold``.

    The score depends only on the full, untruncated text, so duplicate rows get the same score. Null, empty or blank
    text scores 0. Empty input produces empty output. Existing columns are kept unless an output column replaces them.
    """
    score = _score_column(documents.sparkSession, model)
    return documents.withColumns(
        {"score": score, "predicted": (score >= threshold).cast("int")}
    )


def filter_by_quality(
    documents: DataFrame, model: ChainCrf, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score at least ``threshold``, unchanged. Rows without text are dropped."""
    return documents.filter(_score_column(documents.sparkSession, model) >= threshold)


def with_line_quality(documents: DataFrame, model: ChainCrf) -> DataFrame:
    """Add ``lines``, holding each non-blank line's zero-based ``number`` and its probability of being ``good``."""

    def score_lines(texts: pa.Array) -> pa.Array:
        lines = Lines.of(Texts.of(texts))
        columns = [lines.numbers, model.marginals(lines.features, lines.offsets)]
        return to_list_array(
            pa.StructArray.from_arrays(columns, ["number", "good"]), lines.offsets
        )

    score_lines_udf = make_arrow_udf(
        documents.sparkSession,
        score_lines,
        "array<struct<number: bigint, good: double>>",
    )
    return documents.withColumn("lines", score_lines_udf("text"))


def _score_column(spark: SparkSession, model: ChainCrf) -> Column:
    def score_documents(texts: pa.Array) -> pa.Array:
        lines = Lines.of(Texts.of(texts))
        weighted_sums = sum_per_list(
            model.marginals(lines.features, lines.offsets) * lines.lengths,
            lines.offsets,
        )
        return pa.array(
            weighted_sums / np.maximum(sum_per_list(lines.lengths, lines.offsets), 1)
        )

    return make_arrow_udf(spark, score_documents, "double")("text")


def _build_chains(batch: pa.RecordBatch) -> Iterator[Sequence]:
    lines = Lines.of(Texts.of(batch["text"]))
    positions = concat_ranges(0, np.diff(lines.offsets))
    starts = np.flatnonzero(positions % CHAIN_LINES == 0)
    doc_idx = parent_indices(lines.offsets)[starts]
    sample_keys = mix64(batch["draw"].to_numpy()[doc_idx] + positions[starts]).view(
        np.int64
    )
    features = to_list_array(
        lines.features.astype(np.float32).ravel(),
        NUM_FEATURES * np.append(starts, len(positions)),
    )
    yield sample_keys, batch["quality"].take(doc_idx), features
