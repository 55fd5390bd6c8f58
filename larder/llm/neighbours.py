"""Approximate nearest neighbour search by inner product, using several shifted Hilbert curves.

Corpus and query vectors are sorted along each curve by range partitioning. Each query is scored against the corpus
vectors in a window around its position on every curve, and the top matches from all windows are merged and ranked.

The required window size depends on the data, so it is estimated: a sample of the queries is searched by brute
force, and the smallest window that reaches the target recall on that sample is used. The window is small for
clustered vectors. For unstructured vectors it covers much of the table, which no index can avoid.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    dense_rank,
    desc,
    exists,
    explode,
    floor,
    forall,
    inline,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from larder.llm.arrays import from_list_array, parent_indices, concat_ranges
from larder.llm.expressions import sample_by_hash
from larder.llm.hilbert import HilbertCurves
from larder.llm.tasks import map_batches, iter_sorted_groups
from larder.llm.text import Texts
from larder.operators.ordering import with_rank
from larder.storage import ScratchSpace, materialize

log = logging.getLogger(__name__)

RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"

_MIN_BLOCK, _MAX_BLOCK = 64, 4096
_QUERY_BATCH_SIZE = 256
_MATCH_SCHEMA = pa.schema(
    {"query": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class SearchConfig:
    """Search settings. ``recall`` is the target recall on a hash-based sample of ``probe_queries`` queries.

    The scale of the ``curves`` is fitted on at most ``sample_size`` vectors. Every vector is indexed.
    """

    neighbours: int = 20
    curves: int = 16
    recall: float = 0.93
    probe_queries: int = 256
    sample_size: int = 2048
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.neighbours, self.curves, self.probe_queries, self.sample_size) < 1
            or not 0 < self.recall <= 1
        ):
            raise ValueError(f"Not a usable search: {self}")


def nearest_neighbours(
    corpus: DataFrame, queries: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return each query's approximate top-k neighbours by inner product, as ``query_id, rank, vec_id, score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. A query never matches its own id, ties
    go to the smaller id, and scores are exact sums in double precision. Rows with a null id, and vectors that are
    null, all zero or contain a null or non-finite value, are excluded. Shorter vectors are zero-padded.
    Duplicate ids keep the lexicographically smallest vector. If either input is empty, so is the result.
    """
    spark = corpus.sparkSession
    top_k = config.neighbours + 1
    with ScratchSpace(spark) as scratch:
        valid_queries = scratch.keep(_get_valid_embeddings(queries))
        # Search identical queries only once. Among identical corpus vectors, only the top_k smallest ids can match.
        distinct_queries = valid_queries.groupBy("embedding").agg(
            F.min("vec_id").alias("vec_id"), lit(True).alias("is_query")
        )
        candidates = _first(
            _get_valid_embeddings(corpus), "embedding", [col("vec_id")], top_k
        ).withColumn("is_query", lit(False))
        points = scratch.keep(distinct_queries.unionByName(candidates.drop("rank")))
        max_dims = dict(
            points.groupBy("is_query").agg(F.max(size("embedding"))).collect()
        )
        if len(max_dims) < 2:
            return spark.createDataFrame([], RESULT_SCHEMA)

        width = max(max_dims.values())
        index = scratch.keep(_with_positions(points, width, config))
        matches = _matches(
            index, _estimate_search_window(index, width, config), width, top_k
        )
        top_matches = _first(matches, "query", _nearest_first(), top_k).groupBy(
            col("query").alias("vec_id")
        )
        matches_by_query = top_matches.agg(
            collect_set(struct("vec_id", "score")).alias("found")
        )
        matches_by_embedding = scratch.keep(
            matches_by_query.join(points.filter("is_query"), "vec_id").select(
                "embedding", "found"
            )
        )

        pairs = valid_queries.join(matches_by_embedding, "embedding").select(
            col("vec_id").alias("query_id"), inline("found")
        )
        ranked = _first(
            pairs.filter("query_id != vec_id"),
            "query_id",
            _nearest_first(),
            config.neighbours,
        )
        return materialize(
            ranked.select("query_id", "rank", "vec_id", "score"), "neighbours"
        )


def _get_valid_embeddings(df: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    valid_df = df.filter(
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    return valid_df.groupBy(col("vec_id").cast("bigint").alias("vec_id")).agg(
        F.min("embedding").alias("embedding")
    )


def _nearest_first() -> list[Column]:
    return [desc("score"), col("vec_id")]


def _first(
    df: DataFrame, partition_by: str, order_by: Sequence[Column], max_rank: int
) -> DataFrame:
    """Keep the rows with a dense rank of at most ``max_rank`` per group. Spark applies the limit before the shuffle."""
    ranked = df.withColumn(
        "rank", dense_rank().over(Window.partitionBy(partition_by).orderBy(*order_by))
    )
    return ranked.filter(col("rank") <= max_rank)


def _with_positions(points: DataFrame, width: int, config: SearchConfig) -> DataFrame:
    """Add ``positions``, each point's rank along every Hilbert curve."""
    sample = sample_by_hash(
        points, xxhash64("vec_id", "is_query"), config.sample_size
    ).toArrow()
    curves = HilbertCurves.fit(
        _to_matrix(sample["embedding"].combine_chunks(), width),
        config.curves,
        config.seed,
    )

    def compute_keys(batch: pa.RecordBatch) -> Iterator[Sequence]:
        keys = curves.keys(_to_matrix(batch["embedding"], width))
        curve_idx, row_idx = np.divmod(np.arange(len(keys)), batch.num_rows)
        packed = Texts(
            keys.ravel(), keys.shape[1] * np.arange(len(keys) + 1)
        ).to_arrow()
        yield curve_idx, packed, batch["vec_id"].take(row_idx), batch["is_query"].take(
            row_idx
        )

    keys = map_batches(
        points,
        compute_keys,
        "curve bigint, key binary, vec_id bigint, is_query boolean",
    )
    ranked = with_rank(keys, ["curve"], ["key", "vec_id", "is_query"], "position")
    positions = sort_array(collect_list(struct("curve", "position")))["position"].alias(
        "positions"
    )
    return points.join(
        ranked.groupBy("vec_id", "is_query").agg(positions), ["vec_id", "is_query"]
    )


def _estimate_search_window(index: DataFrame, width: int, config: SearchConfig) -> int:
    """Estimate the window radius that reaches the target recall on probe queries, using each neighbour's best curve."""
    probes = sample_by_hash(
        index.filter("is_query"), xxhash64("vec_id"), config.probe_queries
    ).toArrow()
    probe_ids = probes["vec_id"].to_numpy()
    vectors = _to_matrix(probes["embedding"].combine_chunks(), width)
    probe_positions = from_list_array(probes["positions"].combine_chunks())[0].reshape(
        -1, config.curves
    )

    def search_brute_force(batch: pa.RecordBatch) -> Iterator[Sequence]:
        ids = batch["vec_id"].to_numpy()
        positions = from_list_array(batch["positions"])[0].reshape(-1, config.curves)
        probe_idx, row_idx, scores = _find_top_k(
            vectors, _to_matrix(batch["embedding"], width), ids, config.neighbours + 1
        )
        yield probe_ids[probe_idx], ids[row_idx], scores, np.abs(
            probe_positions[probe_idx] - positions[row_idx]
        ).min(axis=1)

    schema = "query bigint, vec_id bigint, score double, distance bigint"
    scored = map_batches(
        index.filter("NOT is_query"), search_brute_force, schema
    ).filter("query != vec_id")
    distances = (
        _first(scored, "query", _nearest_first(), config.neighbours)
        .toArrow()["distance"]
        .to_numpy()
    )
    window = int(np.quantile(np.append(distances, 0), config.recall, method="higher"))
    log.info(
        "%d positions to each side hold %.0f%% of the probed neighbours",
        window,
        100 * config.recall,
    )
    return window


def _matches(index: DataFrame, window: int, width: int, wanted: int) -> DataFrame:
    """Return each query's top ``wanted`` matches from every block that overlaps its search windows."""
    window = max(window, _MIN_BLOCK, 2 * wanted)
    block_size = min(window // 2, _MAX_BLOCK)
    radius = when(col("is_query"), window).otherwise(0)
    first_block, last_block = (
        floor((col("position") + sign * radius) / block_size) for sign in (-1, 1)
    )
    exploded = index.select("*", posexplode("positions").alias("curve", "position"))
    assignments = exploded.select(
        "curve",
        explode(sequence(first_block, last_block)).alias("block"),
        "is_query",
        "vec_id",
        "embedding",
    )
    blocks = (
        assignments.filter("block >= 0")
        .repartition("curve", "block")
        .sortWithinPartitions("curve", "block", "is_query")
    )
    return blocks.mapInArrow(
        partial(_search_blocks, width, wanted),
        "query bigint, vec_id bigint, score double",
    )


def _search_blocks(
    width: int, wanted: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Buffer each block's corpus rows, which sort first, then score its queries against them in batches."""
    buffered_block = None
    for (*block, is_query), chunks in iter_sorted_groups(
        batches, "curve", "block", "is_query"
    ):
        if not is_query:
            rows = pa.concat_batches(list(chunks))
            buffered_block = block
            ids = rows["vec_id"].to_numpy()
            vectors = _to_matrix(rows["embedding"], width)
        elif block == buffered_block:
            for batch in (
                batch
                for chunk in chunks
                for batch in pa.table(chunk).to_batches(_QUERY_BATCH_SIZE)
            ):
                query_idx, row_idx, scores = _find_top_k(
                    _to_matrix(batch["embedding"], width), vectors, ids, wanted
                )
                yield pa.record_batch(
                    [batch["vec_id"].take(query_idx), ids[row_idx], scores],
                    schema=_MATCH_SCHEMA,
                )


def _find_top_k(
    queries: np.ndarray, corpus: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return the query indices, corpus row indices and scores of each query's top ``k`` matches.

    Rounding in a matrix product depends on row position, so the product only preselects candidates. Scores are then
    recomputed from left to right, so that a pair scores the same in every block and identical vectors tie exactly.
    """
    approx_scores = queries @ corpus.T
    k = min(k, len(corpus))
    tolerance = 1e-11 * np.abs(queries).sum(axis=1) * np.abs(corpus).max()
    query_idx, row_idx = np.nonzero(
        approx_scores
        >= (np.partition(approx_scores, -k, axis=1)[:, -k] - tolerance)[:, None]
    )
    scores = np.zeros(len(query_idx))
    for query_values, corpus_values in zip(queries.T, corpus.T):
        scores += query_values[query_idx] * corpus_values[row_idx]
    order = np.lexsort((ids[row_idx], -scores, query_idx))
    top_idx = order[concat_ranges(0, np.bincount(query_idx)) < k]
    return query_idx[top_idx], row_idx[top_idx], scores[top_idx]


def _to_matrix(column: pa.ListArray, width: int) -> np.ndarray:
    values, offsets = from_list_array(column)
    matrix = np.zeros((len(column), width))
    matrix[parent_indices(offsets), concat_ranges(0, np.diff(offsets))] = values
    return matrix
