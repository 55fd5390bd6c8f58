"""Helpers for joining per-document results back to the input rows."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, xxhash64

# The join key includes the text hash so results match the right text when ids are null or duplicated.
DOCUMENT_KEY = ["doc_id", "text_hash"]


def keyed_texts(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select the ``DOCUMENT_KEY`` columns, ``text`` and any ``extra_cols``."""
    return documents.select(
        col("doc_id").cast("bigint"),
        xxhash64("text").alias("text_hash"),
        "text",
        *extra_cols,
    )


def join_document_results(
    documents: DataFrame,
    results: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join ``results`` to ``documents`` and add the columns returned by ``build_columns``.

    ``build_columns`` receives the matching result row as a struct, which is null if there is no match.
    ``results`` must have at most one row per ``DOCUMENT_KEY``.
    """
    result_col = unique_column_name(documents, "found")
    hash_col = unique_column_name(documents, "text_hash")
    result = col(result_col)
    join_condition = result["doc_id"].eqNullSafe(col("doc_id")) & (
        result["text_hash"] == col(hash_col)
    )
    # Hash before the join to keep the text out of the shuffle, unless the caller reads it downstream.
    hashed = documents.withColumn(hash_col, xxhash64("text"))
    # Force a sort-merge join: results grow with the corpus, and Spark might broadcast them based on compressed size.
    joined = hashed.join(
        results.select(struct("*").alias(result_col)).hint("merge"),
        join_condition,
        "left",
    )
    return joined.withColumns(dict(build_columns(result))).drop(result_col, hash_col)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
