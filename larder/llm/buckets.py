"""Group shingle sets into LSH buckets by signature band, and split the buckets into tiles for pairwise comparison.

A tile holds two short lists of members, ``ones`` and ``others``. This bounds how much of a bucket a task holds,
regardless of bucket size, and candidate pairs are never materialized.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    size,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from larder.llm.arrays import to_list_array
from larder.llm.documents import DOCUMENT_KEY
from larder.llm.minhash import SimilarityConfig
from larder.llm.tasks import map_batches
from larder.llm.text import Texts
from larder.operators.joins import join_with_adaptive_skew
from larder.operators.ordering import with_running_totals
from larder.storage import ScratchSpace

# Each side of a tile holds about TILE_MEMBERS signatures, or at most TILE_MEMBERS texts totalling about TILE_BYTES.
TILE_MEMBERS = 128
TILE_BYTES = 512 * 1024

_MEMBER_FIELDS = ("place", "component", "signature")


def bucket_members(
    shingle_sets: DataFrame, similarity: SimilarityConfig, scratch: ScratchSpace
) -> DataFrame:
    """Return ``doc_id``, ``bucket`` and the bucket's ``pivot`` and ``size`` for buckets with multiple members."""
    band_rows = similarity.band_rows
    # The lowest byte of a bucket id stores the band index.
    buckets = transform(
        sequence(lit(0), lit(similarity.bands - 1)),
        lambda band: shiftleft(
            xxhash64(substring("signature", band * band_rows + 1, band_rows)), 8
        )
        + band,
    )
    banded = shingle_sets.select("doc_id", explode(buckets).alias("bucket"))
    bucket_stats = banded.groupBy("bucket").agg(
        F.min("doc_id").alias("pivot"), F.count("*").alias("size")
    )
    return scratch.keep(
        join_with_adaptive_skew(
            banded, bucket_stats.filter(col("size") > 1), ["bucket"]
        )
    )


def position_candidates(shingle_sets: DataFrame, members: DataFrame) -> DataFrame:
    """Return the shingle sets that share a bucket, each with its ``pivots`` and a unique offset, ``place``.

    ``place`` is a running byte total, ordered so that sets with the same smallest pivot are adjacent. Splitting every
    ``TILE_BYTES`` gives blocks of bounded size. Most pairs fall within one block, so most texts are fetched only once.
    """
    pivots = members.groupBy("doc_id").agg(
        collect_set("pivot").alias("pivots"), F.min("pivot").alias("hub")
    )
    weight = greatest("bytes", lit(TILE_BYTES // TILE_MEMBERS))
    return with_running_totals(
        shingle_sets.join(pivots, "doc_id"),
        [],
        ["hub", *DOCUMENT_KEY],
        {"place": weight},
    )


def build_pivot_tiles(candidates: DataFrame) -> DataFrame:
    """Build tiles that compare each pivot with the members of its buckets, one block per tile."""
    labelled = candidates.withColumn("component", col("doc_id"))
    pivot_members = labelled.withColumn(
        "pivot", explode(array_remove("pivots", col("doc_id")))
    )
    block_id = expr(f"place div {TILE_BYTES}")
    blocks = pivot_members.groupBy("pivot", block_id).agg(
        collect_list(struct(*_MEMBER_FIELDS)).alias("others")
    )
    pivots = labelled.select(
        col("doc_id").alias("pivot"), array(struct(*_MEMBER_FIELDS)).alias("ones")
    )
    return blocks.join(pivots, "pivot").select(
        "ones", "others", lit(-1).alias("band"), lit(False).alias("square")
    )


def find_unresolved_members(
    members: DataFrame, candidates: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return the non-pivot members of each bucket where they still span multiple connected components.

    ``size`` counts these members per bucket. ``settled`` counts those that need no comparison with each other,
    which are flagged ``is_settled``. At this stage they are the members of the bucket's largest component.
    """
    non_pivots = members.filter(
        (col("size") > 2) & (col("doc_id") != col("pivot"))
    ).select("bucket", "doc_id")
    labelled = non_pivots.join(candidates, "doc_id").select(
        "bucket", "place", "component"
    )
    component_sizes = labelled.groupBy("bucket", "component").count()
    largest = F.max(struct("count", "component"))
    bucket_stats = component_sizes.groupBy("bucket").agg(
        F.sum("count").alias("size"),
        largest["count"].alias("settled"),
        largest["component"].alias("largest"),
    )
    unresolved = join_with_adaptive_skew(
        labelled, bucket_stats.filter("settled < size"), ["bucket"]
    )
    return scratch.keep(
        unresolved.withColumn("is_settled", col("component") == col("largest"))
    )


def settle_singletons(
    members: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    scratch: ScratchSpace,
) -> DataFrame:
    """Mark an oversized bucket's singletons as settled instead of its largest component, if they outnumber it.

    Pages generated from one template land in the same buckets without being near duplicates. A singleton has so many
    shingles absent from all other components in the oversized buckets that it cannot match another singleton.
    """
    oversized_members = members.filter(
        col("size") - col("settled") > TILE_MEMBERS
    ).select("place", "component")
    if oversized_members.isEmpty():
        return members

    def compute_shingles(batch: pa.RecordBatch) -> Iterator[Sequence]:
        yield batch["place"], batch["component"], to_list_array(
            *similarity.shingle_sets(Texts.of(batch["text"]))
        )

    schema = "place bigint, component bigint, shingles array<bigint>"
    shingle_sets = map_batches(
        texts.join(oversized_members.distinct(), "place"), compute_shingles, schema
    )
    shingles = shingle_sets.select(
        "place",
        "component",
        size("shingles").alias("all"),
        explode("shingles").alias("shingle"),
    )
    shingle_flags = shingles.groupBy("shingle").agg(
        (F.min("component") == F.max("component")).alias("is_private")
    )
    private_counts = (
        join_with_adaptive_skew(
            shingles, shingle_flags.filter("is_private"), ["shingle"]
        )
        .groupBy("place", "all")
        .count()
    )
    # If two sets meet the similarity threshold, at most this fraction of the smaller set is missing from the other.
    is_singleton = (100 + similarity.percent) * col("count") > (
        100 - similarity.percent
    ) * col("all")
    flagged = scratch.keep(
        members.join(
            private_counts.select("place", is_singleton.alias("is_loner")),
            "place",
            "left",
        )
    )

    singleton_counts = flagged.groupBy("bucket", "settled").agg(
        count_if("is_loner").alias("loners")
    )
    joined = join_with_adaptive_skew(
        flagged,
        singleton_counts.filter("loners > settled").drop("settled"),
        ["bucket"],
        "left",
    )
    is_settled = when(isnull("loners"), col("is_settled")).otherwise(
        col("is_loner").eqNullSafe(True)
    )
    return joined.withColumns(
        {"is_settled": is_settled, "settled": coalesce("loners", "settled")}
    )


def open_tiles(
    members: DataFrame, candidates: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Build tiles that compare each bucket's unsettled members with all of its members."""
    n_outer, n_inner = (
        ceil(count / TILE_MEMBERS)
        for count in (col("size") - col("settled"), col("settled"))
    )
    member_hash = xxhash64("place")
    chunk_id = when(col("is_settled"), n_outer + pmod(member_hash, n_inner)).otherwise(
        pmod(member_hash, n_outer)
    )
    chunks = scratch.keep(
        members.filter("settled < size")
        .join(candidates.select("place", "signature"), "place")
        .groupBy("bucket", n_outer.alias("outer"), chunk_id.alias("chunk"))
        .agg(collect_list(struct(*_MEMBER_FIELDS)).alias("members"))
    )
    # Replicate the outer (unsettled) chunks via the join. Exploding one across a huge bucket would run in one task.
    left = (
        chunks.filter("chunk < outer")
        .select("bucket", "chunk", "members")
        .toDF("bucket", "row", "ones")
    )
    right = chunks.withColumn(
        "row", explode(sequence(lit(0), least("chunk", col("outer") - 1)))
    )
    band = pmod("bucket", 256).alias("band")
    is_diagonal = (col("row") == col("chunk")).alias("square")
    return right.join(left, ["bucket", "row"]).select(
        "ones", col("members").alias("others"), band, is_diagonal
    )
