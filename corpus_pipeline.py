"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output, processes texts without truncation, and returns no rows for empty
input. All but the last preserve the input columns, whatever their names. Duplicate rows are processed like the
original until near-duplicate removal drops them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from larder.llm.boilerplate import remove_boilerplate
from larder.llm.minhash import SimilarityConfig
from larder.llm.near_duplicates import drop_near_duplicates
from larder.llm.packing import SEQUENCE_TOKENS, pack_pieces
from larder.llm.pieces import split_into_pieces
from larder.llm.quality import filter_by_quality, train_quality_model
from larder.llm.queries import END_OF_DOCUMENT, tokenizer_file
from larder.llm.substrings import remove_duplicate_spans
from larder.llm.text import WHITESPACE_CHARS
from larder.operators.columns import with_pushdown_barrier
from larder.sources.snapshot import Snapshot
from larder.storage import ScratchSpace, materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no text or are rejected by a classifier trained on the snapshot's ``labels``."""
    return filter_by_quality(
        docs, train_quality_model(docs, Snapshot(spark, sf_dir).table("labels"))
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines shared by many sources, then drop rows whose text is null or has no words.

    Copies of a text count as one source, so they pass intact to the next stage, which keeps the first copy.
    """
    return _non_empty_documents(
        remove_boilerplate(docs, with_counts=False, copies=SimilarityConfig())
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one copy of the first document in each near-duplicate cluster. Texts without words are not clustered."""
    return drop_near_duplicates(docs)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long passages found in an earlier document, then drop rows whose text is null or has no words."""
    return _non_empty_documents(remove_duplicate_spans(docs, with_counts=False))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token IDs and position. Empty text yields only the end token."""
    return pack_pieces(
        split_into_pieces(
            docs, tokenizer_file("byte_bpe_50k.json"), END_OF_DOCUMENT, SEQUENCE_TOKENS
        )
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("minhash_near_dedup", deduplicate_documents),
    ("substring_dedup", deduplicate_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the snapshot's ``documents``. The result is empty if there are no documents.

    Each stage's output is materialized as Parquet, so losing an executor never recomputes an earlier stage.
    """
    docs = Snapshot(spark, sf_dir).table("documents")
    *cleaning_stages, (final_name, final_stage) = STAGES
    with ScratchSpace(spark) as scratch:
        for _, stage in cleaning_stages:
            docs = scratch.keep(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir), final_name)


def _non_empty_documents(docs: DataFrame) -> DataFrame:
    """Keep documents with at least one word and recompute ``n_chars`` if the column exists."""
    df = with_pushdown_barrier(docs, "text", col("text")).filter(
        col("text").rlike(f"[^{WHITESPACE_CHARS}]")
    )
    return (
        df.withColumn("n_chars", length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else df
    )
