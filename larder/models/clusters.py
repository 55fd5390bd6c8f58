"""K-means clustering of stores by their share of spend per category.

Profiles are sparse vectors over the categories with sales, which are indexed in Spark. Only the few
centroids held by k-means are dense.
"""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    count,
    from_json,
    greatest,
    inline,
    lit,
    sort_array,
    sqrt,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import StructType

from larder.analytics.hierarchy import get_product_groups
from larder.functions.sales import has_listing, safe_divide
from larder.operators.joins import join_lookup
from larder.operators.ordering import with_rank
from larder.storage import checkpoint

_SHARES_PER_TASK = 2_000_000
_MAX_FIT_ATTEMPTS = 20


def cluster_stores(
    facts: DataFrame, products: DataFrame, clusters: int = 4
) -> DataFrame:
    """Return each store's spend, k-means ``cluster`` and ``distance`` from the cluster centroid.

    Stores are clustered on their profile, a vector of spend shares per category. Cluster assignments are
    deterministic regardless of input order or partitioning.
    """
    stores = checkpoint(
        _assign_clusters(
            checkpoint(_build_store_profiles(facts, products)), clusters
        ).drop("features")
    )
    shares = stores.select("store_num", "spend", "cluster", inline("profile"))
    sums = shares.groupBy("cluster", "category").agg(F.sum("share").alias("sum"))
    centroids = sums.join(stores.groupBy("cluster").count(), "cluster").withColumn(
        "mean", col("sum") / col("count")
    )

    # A category that a store does not sell has a zero share, so it adds the squared centroid value to the squared distance.
    store_stats = (
        join_lookup(shares, centroids, ["cluster", "category"])
        .groupBy("store_num", "spend", "cluster")
        .agg(
            F.sum((col("share") - col("mean")) ** 2).alias("squares"),
            _centroid_stats().alias("sold"),
        )
    )
    total, sold = col("whole"), col("sold")
    unsold_squares = when(
        sold["categories"] < total["categories"], total["squares"] - sold["squares"]
    )
    distance = sqrt(col("squares") + greatest(unsold_squares, lit(0.0)))
    joined_df = join_lookup(
        store_stats,
        centroids.groupBy("cluster").agg(_centroid_stats().alias("whole")),
        "cluster",
    )
    return joined_df.select("store_num", "spend", "cluster", distance.alias("distance"))


def _centroid_stats() -> Column:
    return struct(
        count("*").alias("categories"), F.sum(col("mean") ** 2).alias("squares")
    )


def _build_store_profiles(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Return each store's ``spend`` and ``profile``, an array of ``category`` index and ``share`` per category sold."""
    sales = facts.filter(has_listing() & (col("spend") > 0))
    sales_with_category = join_lookup(
        sales, get_product_groups(products, "category"), "upc"
    )
    category_spend = checkpoint(
        sales_with_category.groupBy("store_num", "category").agg(
            F.sum("spend").alias("spend")
        )
    )
    category_index = with_rank(
        category_spend.select("category").distinct(), [], ["category"], "number"
    )

    # Whole cents are exact as doubles, so stores with equal shares get bit-for-bit equal profiles.
    def to_share(entry: Column) -> Column:
        share = safe_divide(entry.spend * 100, col("spend") * 100)
        return struct((entry.number - 1).alias("category"), share.alias("share"))

    return (
        join_lookup(category_spend, category_index, "category")
        .groupBy("store_num")
        .agg(
            F.sum("spend").alias("spend"),
            sort_array(collect_list(struct("number", "spend"))).alias("parts"),
        )
        .select("store_num", "spend", transform("parts", to_share).alias("profile"))
    )


def _assign_clusters(stores: DataFrame, clusters: int) -> DataFrame:
    points = stores.groupBy("profile").agg(count("*").alias("weight"))
    max_category = F.max(array_max("profile.category"))
    n_profiles, n_shares, max_index = points.agg(
        count("*"), F.sum(F.size("profile")), max_category
    ).first()
    if min(n_profiles, clusters) < 2:
        return stores.withColumn("cluster", lit(0))
    # K-means initialization depends on partitioning and row order, so repartition and sort by value for determinism.
    sorted_points = points.repartition(
        math.ceil(n_shares / _SHARES_PER_TASK), "profile"
    ).sortWithinPartitions("profile")
    features = _sparse_vector(
        max_index + 1, col("profile.category"), col("profile.share")
    )
    model = _fit_kmeans(
        checkpoint(sorted_points.withColumn("features", features)),
        min(n_profiles, clusters),
    )
    return model.transform(stores.withColumn("features", features))


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector via JSON. Spark has no built-in function for this, and JSON avoids a Python UDF."""
    fields = {"type": lit(0), "size": lit(size), "indices": indices, "values": values}
    vector = struct(*(value.alias(name) for name, value in fields.items()))
    return from_json(
        to_json(struct(vector.alias("vector"))), StructType().add("vector", VectorUDT())
    )["vector"]


def _fit_kmeans(points: DataFrame, clusters: int) -> KMeansModel:
    """Fit k-means, retrying with a new seed in the rare case that a cluster is empty."""
    kmeans = KMeans(
        k=clusters, weightCol="weight", predictionCol="cluster", maxIter=100, tol=1e-5
    )
    for seed in range(_MAX_FIT_ATTEMPTS):
        model = kmeans.setSeed(seed).setInitSteps(2 + seed).fit(points)
        if sum(size > 0 for size in model.summary.clusterSizes) == clusters:
            return model
    raise RuntimeError(
        f"k-means left a cluster empty in all of {_MAX_FIT_ATTEMPTS} attempts"
    )
