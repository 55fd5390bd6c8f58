"""Apply the training-data operators to a snapshot's ``documents``, ``labels`` and ``embeddings`` tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, crc32, lit, sha2, size

from larder.llm.boilerplate import remove_boilerplate
from larder.llm.bpe import BytePairCodec
from larder.llm.expressions import in_fold, split_words
from larder.llm.language import train_language_centroids, with_language
from larder.llm.minhash import SimilarityConfig
from larder.llm.near_duplicates import with_duplicate_groups
from larder.llm.neighbours import nearest_neighbours
from larder.llm.ngram_model import train_ngram_model, with_ngram_scores
from larder.llm.packing import SEQUENCE_TOKENS, pack_pieces
from larder.llm.pieces import split_into_pieces
from larder.llm.quality import train_quality_model, with_quality
from larder.llm.substrings import remove_duplicate_spans
from larder.llm.unigrams import with_unigram_scores
from larder.sources.snapshot import Snapshot

END_OF_DOCUMENT = 2


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a model trained without the ``held_out`` fold (20%)."""
    snapshot = Snapshot(spark, data_dir)
    held_out = in_fold(5, 0)
    documents = snapshot.table("documents")
    model = train_quality_model(documents, snapshot.table("labels").filter(~held_out))
    return with_quality(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def search_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of each embedding whose id is divisible by 20, excluding self-matches."""
    embeddings = Snapshot(spark, data_dir).table("embeddings")
    return nearest_neighbours(embeddings, embeddings.filter(col("vec_id") % 20 == 0))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document to a near-duplicate group, linking pairs with at least 85% five-word shingle similarity."""
    grouped = with_duplicate_groups(
        _documents(spark, data_dir), SimilarityConfig(percent=85)
    )
    return grouped.select("doc_id", "n_shingles", "component_id", "kept")


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language by nearest centroid, training without the ``held_out`` fold (25%)."""
    documents = _documents(spark, data_dir)
    held_out = in_fold(4, 2)
    predictions = with_language(
        documents, train_language_centroids(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def score_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every document's bigram and unigram log10 probability, training without the ``held_out`` fold (20%)."""
    documents = _documents(spark, data_dir)
    held_out = in_fold(5, 1)
    model = train_ngram_model(documents.filter(~held_out))
    scored = with_unigram_scores(with_ngram_scores(documents, model), model.unigrams)
    train_tokens = lit(model.unigrams.tokens).cast("bigint").alias("train_tokens")
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages found in earlier documents. Return word counts and a digest of the remaining words."""
    cleaned = remove_duplicate_spans(_documents(spark, data_dir))
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        _sha256_digest(split_words(col("text"))).alias("kept_sha256"),
    )


def encode_and_decode(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return every document's BPE token count, with digests of the token ids and of the decoded bytes."""
    round_trip = BytePairCodec(
        spark, tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir)
    ).round_trip("text")
    return _documents(spark, data_dir).select(
        "doc_id",
        size(round_trip["ids"]).cast("bigint").alias("n_tokens"),
        _sha256_digest(round_trip["ids"].cast("array<string>")).alias("ids_sha256"),
        sha2(round_trip["decoded"], 256).alias("decoded_sha256"),
    )


def remove_boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove and count each document's lines that occur in ten or more sources. Near duplicates count as one source."""
    cleaned = remove_boilerplate(_documents(spark, data_dir), copies=SimilarityConfig())
    return cleaned.select("doc_id", "n_lines", "n_removed", "text")


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token sequences. Return each piece's position and a checksum of its token ids."""
    tokenizer_path = tokenizer_file("byte_bpe_50k.json", tokenizer_dir)
    pieces = split_into_pieces(
        _documents(spark, data_dir), tokenizer_path, END_OF_DOCUMENT, SEQUENCE_TOKENS
    )
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return Snapshot(spark, data_dir).table("documents")


def _sha256_digest(parts: Column) -> Column:
    return sha2(concat_ws(" ", parts), 256)
