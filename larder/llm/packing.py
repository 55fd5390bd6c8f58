"""Bin packing of document pieces into as few training sequences as possible.

Only the histogram of piece sizes is collected to the driver. The packing plan built from it assigns the pieces of
each size to sequences by rank. Spark computes the ranks in sorted slices, so any number of pieces can share a size.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from larder.llm.documents import unique_column_name
from larder.llm.patterns import Pattern, plan_sequences
from larder.operators.ordering import with_rank
from larder.storage import materialize

SEQUENCE_TOKENS = 1024


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence. Offsets start at 0 and leave no gaps.

    ``pieces`` needs ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; other lengths raise ``ValueError``.
    Pieces of equal size are assigned in id order, nulls first, and each duplicate row gets its own slot.
    Empty input gives empty output, and existing columns are preserved unless they share a name with an output column.
    """
    row_id_column = unique_column_name(pieces, "row")
    # The generated row ids are non-deterministic, so materialise them before anything depends on them.
    materialized = materialize(
        pieces.withColumn(row_id_column, monotonically_increasing_id()), "pieces"
    )
    size = when(col("length").between(1, capacity), col("length")).otherwise(0)
    piece_sizes = materialized.select(
        col(row_id_column).alias("row"), "doc_id", "piece", "length", size.alias("size")
    )

    histogram = np.zeros(capacity + 1, np.int64)
    for piece_size, count in piece_sizes.groupBy("size").count().collect():
        histogram[piece_size] = count
    if histogram[0]:
        raise ValueError(
            f"{histogram[0]} pieces do not have a length from 1 to {capacity}"
        )

    slots = broadcast(
        pieces.sparkSession.createDataFrame(
            _build_slot_table(plan_sequences(histogram))
        )
    )
    ranked = with_rank(piece_sizes, ["size"], ["doc_id", "piece", "row"], "rank").join(
        slots, "size"
    )
    sequence_id = col("first_sequence") + expr("(rank - first_rank) div per_sequence")
    assigned = ranked.filter("rank BETWEEN first_rank AND last_rank").withColumn(
        "sequence", sequence_id
    )
    end_offset = F.sum("length").over(
        Window.partitionBy("sequence").orderBy(desc("size"), "rank")
    )
    placements = assigned.select("row", "sequence", end_offset - col("length")).toDF(
        row_id_column, "sequence_id", "offset"
    )
    return (
        materialized.drop("sequence_id", "offset")
        .join(placements, row_id_column)
        .drop(row_id_column)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its concatenated ``ids`` and the ``doc_ids`` and ``offsets`` of its pieces."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(
        aggregate(
            sorted_pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)
        ).alias("ids"),
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["offset"].alias("offsets"),
    )


def _build_slot_table(plan: Counter[Pattern]) -> pa.Table:
    """Build a lookup table of the piece rank range for each size in each pattern. It depends only on the plan."""
    rows = []
    last_ranks = Counter()
    next_sequence_id = 0
    for pattern, num_sequences in sorted(plan.items(), reverse=True):
        for size, per_sequence in Counter(pattern).items():
            rows.append(
                (
                    size,
                    last_ranks[size] + 1,
                    last_ranks[size] + per_sequence * num_sequences,
                    per_sequence,
                    next_sequence_id,
                )
            )
            last_ranks[size] += per_sequence * num_sequences
        next_sequence_id += num_sequences
    column_names = ["size", "first_rank", "last_rank", "per_sequence", "first_sequence"]
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(column_names)).T), column_names
    )
