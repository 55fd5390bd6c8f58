"""Language identification using a nearest-centroid classifier with several centroids per language.

Each text is encoded as an L2-normalised TF-IDF vector of hashed letter n-grams. The training vectors of each language
are clustered by spherical k-means, so that its scripts or styles each get a centroid. A text is assigned the language
of the centroid with the highest cosine similarity, and is flagged as rejected if its cosine distance exceeds that
language's rejection radius, a high quantile of the distances seen in training.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, col, xxhash64

from larder.llm.arrays import (
    distinct_per_list,
    from_list_array,
    counts_to_offsets,
    parent_indices,
    sum_per_list,
    to_list_array,
)
from larder.llm.expressions import is_sample_candidate
from larder.llm.tasks import make_arrow_udf, map_batches, prepare_session, split_batch
from larder.llm.text import Texts
from larder.operators.joins import join_lookup

UNDETERMINED = "und"

FEATURE_BITS = 16
NUM_FEATURES = 1 << FEATURE_BITS
MAX_NGRAM_LENGTH = 3

_KMEANS_ITERATIONS = 10
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CENTROID_SCHEMA = "lang string, number bigint, radius double, centroid array<float>"


@dataclass(frozen=True)
class LanguageCentroids:
    """A trained model: per-feature IDF weights, and centroids with their languages and rejection radii.

    Each centroid takes 256 kB, so model size depends on the number of languages and not on corpus size.
    """

    idf: np.ndarray
    centroids: np.ndarray
    languages: Sequence[str]
    radii: np.ndarray


@dataclass(frozen=True)
class _SparseVectors:
    """A batch of sparse vectors in compressed sparse row (CSR) layout."""

    features: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, idf: np.ndarray) -> _SparseVectors:
        features, counts, offsets = _ngram_counts(texts)
        weights = (1 + np.log(counts.astype(np.float32))) * idf[features]
        return cls(
            features,
            weights
            / np.sqrt(sum_per_list(weights**2, offsets)).repeat(np.diff(offsets)),
            offsets,
        )

    def cosines(self, centroids: np.ndarray) -> np.ndarray:
        """Return the cosine similarity matrix, with one row per centroid and one column per vector."""
        rows = [
            sum_per_list(centroid[self.features] * self.weights, self.offsets)
            for centroid in centroids
        ]
        return np.array(rows, np.float64).reshape(len(centroids), len(self.offsets) - 1)


def train_language_centroids(
    documents: DataFrame,
    max_centroids: int = 4,
    sample_size: int = 1000,
    rejection_rate: float = 0.01,
) -> LanguageCentroids:
    """Fit up to ``max_centroids`` centroids per ``lang``, ignoring rows with no label or no letters.

    Document frequencies are counted over all training rows. Each language is fitted in a single task, on a hash-based
    sample of at most ``sample_size`` distinct texts. ``rejection_rate`` is the fraction of them outside its radius.
    """
    labelled = (
        documents.select(col("lang").cast("string"), "text")
        .dropna()
        .filter(col("text").rlike(r"\p{L}"))
    )
    prepare_session(documents.sparkSession)
    partial_counts = labelled.select("text").mapInArrow(
        _document_frequencies, "feature bigint, documents bigint"
    )
    totals = (
        partial_counts.groupBy("feature")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
    )
    frequencies = np.zeros(NUM_FEATURES + 1)
    frequencies[totals["feature"].to_numpy()] = totals["documents"].to_numpy()
    idf = (1 + np.log((1 + frequencies[-1]) / (1 + frequencies[:-1]))).astype(
        np.float32
    )

    def vectorize(batch: pa.RecordBatch) -> Iterator[Sequence]:
        vectors = _SparseVectors.of(batch["text"], idf)
        features = to_list_array(vectors.features.astype(np.int32), vectors.offsets)
        yield batch["lang"], batch["draw"], features, to_list_array(
            vectors.weights, vectors.offsets
        )

    def fit_language(group: pa.Table) -> pa.Table:
        return _fit_spherical_kmeans(
            group.sort_by("draw")[:sample_size], max_centroids, rejection_rate
        )

    hashed = labelled.withColumn("draw", xxhash64("text"))
    with_counts = join_lookup(
        hashed,
        hashed.groupBy("lang").agg(approx_count_distinct("draw").alias("texts")),
        "lang",
    )
    sample = with_counts.filter(
        is_sample_candidate(col("draw"), sample_size, col("texts"))
    ).dropDuplicates(["lang", "draw"])
    vectorized = map_batches(
        sample,
        vectorize,
        "lang string, draw bigint, features array<int>, weights array<float>",
    )
    fitted = (
        vectorized.groupBy("lang")
        .applyInArrow(fit_language, _CENTROID_SCHEMA)
        .toArrow()
    )
    fitted = fitted.sort_by([("lang", "ascending"), ("number", "ascending")])
    centroids = from_list_array(fitted["centroid"].combine_chunks())[0].reshape(
        -1, NUM_FEATURES
    )
    return LanguageCentroids(
        idf, centroids, fitted["lang"].to_pylist(), fitted["radius"].to_numpy()
    )


def with_language(documents: DataFrame, model: LanguageCentroids) -> DataFrame:
    """Add ``lang_pred`` (the nearest centroid's language), ``score`` (its cosine similarity) and ``rejected``.

    Predictions depend only on the full, untruncated text, so duplicate rows get the same result. Ties go to the
    language that sorts first. If a text is null or has no letters, or the model has no languages, the row is rejected
    as ``UNDETERMINED`` with score 0. Empty input gives empty output, and existing columns are preserved unless they
    share a name with an output column.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> pa.Array:
        local_model = broadcast_model.value
        vectors = _SparseVectors.of(texts, local_model.idf)
        # Append a sentinel row for UNDETERMINED, selected only if the vector is empty or there are no centroids.
        cosines = np.vstack(
            [
                vectors.cosines(local_model.centroids),
                np.where(np.diff(vectors.offsets), -1, 2),
            ]
        )
        nearest = cosines.argmax(axis=0)
        scores = np.where(
            nearest < len(local_model.languages), cosines.max(axis=0).clip(0, 1), 0
        )
        rejected = 1 - scores > np.append(local_model.radii, 0)[nearest]
        columns = [
            pa.array([*local_model.languages, UNDETERMINED]).take(nearest),
            scores,
            rejected,
        ]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "rejected"])

    schema = "struct<lang_pred: string, score: double, rejected: boolean>"
    prediction = make_arrow_udf(documents.sparkSession, predict, schema)("text")
    return documents.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score", "rejected")}
    )


@cache
def _lowercase_table() -> np.ndarray:
    """Build a lookup table from each code point to its lowercase code point, or 0 for non-letters."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (ord(char.lower()[0]) if char.isalpha() else 0 for char in characters),
        np.uint32,
    )


def _ngram_counts(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct features, their counts and offsets. A run of non-letters is one word boundary."""
    texts = [f" {text} " for text in Texts.of(column).strings()]
    letters = _lowercase_table()[
        np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    ]
    # Each letter yields a unigram, the bigram ending at it and the trigram centred on it.
    positions = np.flatnonzero(letters)
    hashes = np.uint32(1)
    features = np.empty((len(positions), MAX_NGRAM_LENGTH), np.uint16)
    for i, shift in enumerate((0, -1, 1)):
        hashes = (
            hashes ^ (hashes >> np.uint32(15)) ^ letters[positions + shift]
        ) * _HASH_MULTIPLIER
        features[:, i] = hashes >> np.uint32(32 - FEATURE_BITS)
    offsets = MAX_NGRAM_LENGTH * np.searchsorted(
        positions, counts_to_offsets(np.array([len(text) for text in texts]))
    )
    distinct_features, counts, offsets = distinct_per_list(features.ravel(), offsets)
    return distinct_features.astype(np.intp), counts, offsets


def _document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count each feature's document frequency in one partition. Index ``NUM_FEATURES`` holds the document count."""
    totals = np.zeros(NUM_FEATURES + 1, np.int64)
    for chunk in (chunk for batch in batches for chunk in split_batch(batch)):
        totals += np.bincount(
            _ngram_counts(chunk["text"])[0], minlength=NUM_FEATURES + 1
        )
        totals[-1] += chunk.num_rows
    yield pa.record_batch(
        {"feature": np.flatnonzero(totals), "documents": totals[totals > 0]}
    )


def _fit_spherical_kmeans(
    group: pa.Table, num_clusters: int, rejection_rate: float
) -> pa.Table:
    """Run spherical k-means on one language's sample, starting from round-robin cluster assignments."""
    features, offsets = from_list_array(group["features"].combine_chunks())
    vectors = _SparseVectors(
        features, from_list_array(group["weights"].combine_chunks())[0], offsets
    )
    assignments = np.arange(group.num_rows) % num_clusters
    vector_idx = parent_indices(offsets)
    for _ in range(_KMEANS_ITERATIONS):
        totals = np.bincount(
            assignments[vector_idx] * NUM_FEATURES + features,
            vectors.weights,
            num_clusters * NUM_FEATURES,
        )
        totals = totals.reshape(num_clusters, NUM_FEATURES)[np.unique(assignments)]
        centroids = (
            totals / np.maximum(np.linalg.norm(totals, axis=1, keepdims=True), 1e-9)
        ).astype(np.float32)
        cosines = vectors.cosines(centroids)
        assignments = cosines.argmax(axis=0)
    radius = np.quantile(
        1 - cosines.max(axis=0).clip(0, 1), 1 - rejection_rate, method="higher"
    )
    centroid_ids = np.arange(len(centroids))
    columns = [
        group["lang"].take(0 * centroid_ids),
        centroid_ids,
        np.full(len(centroid_ids), radius),
    ]
    columns.append(
        to_list_array(
            centroids.ravel(), NUM_FEATURES * np.arange(len(centroid_ids) + 1)
        )
    )
    return pa.table(columns, ["lang", "number", "radius", "centroid"])
