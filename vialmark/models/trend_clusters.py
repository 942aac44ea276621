"""K-means clustering of drugs by their ASP trend over the last two years."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    desc,
    element_at,
    lit,
    sqrt,
    when,
)

from vialmark.models.features import log_ratio, quarterly_prices
from vialmark.parallel import run_in_parallel
from vialmark.plans.history import quarterly_asp
from vialmark.scratch import materialize

NUM_CLUSTERS = 4
PATH_QUARTERS = 8

# A single k-means initialization can waste its clusters on a few price outliers.
_NUM_INITIALIZATIONS = 4

# Distances to the centroid below this value are floating-point error.
_DISTANCE_TOLERANCE = 1e-12


def price_trend_clusters(feed: DataFrame, n_clusters: int = NUM_CLUSTERS) -> DataFrame:
    """Cluster the codes priced in each of the last nine quarters, and add their total log change.

    A code's path is the log ratio of each later ASP to the first. ``distance`` is the Euclidean
    distance from that path to its cluster centroid.
    """
    clustered = _k_means(materialize(price_paths(feed)), n_clusters)
    total_change = element_at("path", -1).alias("total_log_change")
    return _with_centroid_distance(clustered).select(
        "hcpcs_code", total_change, "cluster_id", "distance"
    )


def price_paths(feed: DataFrame) -> DataFrame:
    """Return the ``path`` of every code with a positive ASP in each of the last nine quarters."""
    prices = quarterly_prices(quarterly_asp(feed))
    first_quarter = (prices.agg(F.max("quarter")).first()[0] or 0) - PATH_QUARTERS
    quarter = col("quarter")
    base_asp, *later_asps = [
        F.max(when(quarter == first_quarter + offset, col("asp")))
        for offset in range(PATH_QUARTERS + 1)
    ]
    return (
        prices.filter(
            (quarter >= first_quarter) & (col("asp") > 0) & (col("hcpcs_code") != "")
        )
        .groupBy("hcpcs_code")
        .agg(
            count("*").alias("quarters"),
            array(*[log_ratio(asp, base_asp) for asp in later_asps]).alias("path"),
        )
        .filter(col("quarters") == PATH_QUARTERS + 1)
        .drop("quarters")
    )


def _k_means(paths: DataFrame, n_clusters: int) -> DataFrame:
    """Assign each path a ``cluster_id`` using the lowest-cost of several k-means runs."""
    if paths.isEmpty():
        return paths.limit(0).withColumn("cluster_id", lit(0))
    points = paths.withColumn("features", array_to_vector("path"))
    fit_tasks = [
        partial(
            KMeans(
                predictionCol="cluster_id", k=n_clusters, maxIter=100, seed=seed
            ).fit,
            points,
        )
        for seed in range(_NUM_INITIALIZATIONS)
    ]
    best_model = min(
        run_in_parallel(paths.sparkSession, *fit_tasks),
        key=lambda model: model.summary.trainingCost,
    )
    sizes = dict(enumerate(best_model.summary.clusterSizes))
    empty_clusters = [
        cluster_id for cluster_id in range(n_clusters) if not sizes.get(cluster_id)
    ]
    return _fill_empty_clusters(best_model.transform(points), empty_clusters)


def _fill_empty_clusters(clustered: DataFrame, empty_clusters: list[int]) -> DataFrame:
    """Fill each empty cluster by reassigning the path farthest from its current centroid."""
    for cluster_id in empty_clusters:
        farthest = (
            _with_centroid_distance(clustered)
            .orderBy(desc("distance"), "hcpcs_code")
            .first()
        )
        if farthest.distance < _DISTANCE_TOLERANCE:
            break
        reassigned_id = when(col("path") == lit(farthest.path), cluster_id)
        clustered = clustered.withColumn(
            "cluster_id", reassigned_id.otherwise(col("cluster_id"))
        )
    return clustered


def _with_centroid_distance(clustered: DataFrame) -> DataFrame:
    dims = range(PATH_QUARTERS)
    path, centroid = col("path"), col("mean_path")
    # Safe to broadcast: at most one row per requested cluster.
    centroids = clustered.groupBy("cluster_id").agg(
        array(*[avg(path[dim]) for dim in dims]).alias("mean_path")
    )
    squared_distance = sum((path[dim] - centroid[dim]) ** 2 for dim in dims)
    return clustered.join(broadcast(centroids), "cluster_id").withColumn(
        "distance", sqrt(squared_distance)
    )
