"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of edges never
grows, and the number of iterations is logarithmic rather than linear in the length of the longest path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    inline,
    least,
    struct,
    when,
)

from larder.operators.groups import with_group_aggregate
from larder.storage import ScratchSpace


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its connected component.

    ``edges`` must have two columns of the same type. Roots and isolated nodes have no row in the output.
    """
    src, dst = edges.columns
    oriented_edges = edges.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("neighbour")
    )
    scratch = ScratchSpace(edges.sparkSession)
    current_edges = scratch.keep(
        oriented_edges.filter(col("node") != col("neighbour")).distinct()
    )
    while not _has_converged(current_edges):
        previous_scratch = scratch
        scratch = ScratchSpace(edges.sparkSession)
        with previous_scratch:
            current_edges = scratch.keep(_small_star(_large_star(current_edges)))
    return current_edges.select("node", col("neighbour").alias("root"))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reversed_edge = struct(
        col("neighbour").alias("node"), col("node").alias("neighbour")
    )
    return edges.select(inline(array(struct("node", "neighbour"), reversed_edge)))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood, including the node itself."""
    edges_with_min = with_group_aggregate(
        _symmetrize_edges(edges), ["node"], F.min, "neighbour", "smallest"
    )
    larger_neighbours = edges_with_min.filter(col("neighbour") > col("node"))
    new_edges = larger_neighbours.select(
        col("neighbour").alias("node"), least("node", "smallest").alias("neighbour")
    )
    return new_edges.distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    edges_with_min = with_group_aggregate(
        edges, ["node"], F.min, "neighbour", "smallest"
    )
    src = when(col("neighbour") == col("smallest"), col("node")).otherwise(
        col("neighbour")
    )
    return edges_with_min.select(
        src.alias("node"), col("smallest").alias("neighbour")
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("neighbour").alias("smallest"), count("*").alias("degree"))
    )
    return nodes.filter((col("smallest") < col("node")) & (col("degree") > 1)).isEmpty()
