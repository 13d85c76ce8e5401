"""Cluster pages by visitor behaviour."""

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitedelta.functions.measures import to_double
from sitedelta.sources.scratch import materialize

BEHAVIOUR_FEATURES = (
    "time_on_page_avg",
    "bounce_rate",
    "exit_rate",
    "scroll_100",
    "pages_per_session",
    "search_usage_pct",
)
_POINTS_PER_TASK = 50_000


def _fit_best_kmeans(
    points: DataFrame, num_points: int, k: int, num_runs: int
) -> KMeansModel:
    """Return the lowest-cost model of several seeded runs, as one may hit a poor local optimum."""
    # Initialization samples rows by position, so reproducibility needs fixed partitions and order.
    num_partitions = math.ceil(num_points / _POINTS_PER_TASK)
    partitioned = (
        points.repartition(num_partitions, "page")
        .sortWithinPartitions("page", "version")
        .persist()
    )
    try:
        kmeans = KMeans(k=k, predictionCol="cluster_no", maxIter=300, tol=1e-3)
        models = [kmeans.setSeed(seed).fit(partitioned) for seed in range(num_runs)]
    finally:
        partitioned.unpersist()
    return min(
        models, key=lambda model: round(model.summary.trainingCost / num_points, 9)
    )


def behaviour_clusters(
    snapshots: DataFrame,
    k: int = 5,
    features: Sequence[str] = BEHAVIOUR_FEATURES,
    num_runs: int = 3,
) -> DataFrame:
    """Cluster the pages of all versions with k-means and add each one's distance to its centroid.

    Features are first standardized to zero mean and unit variance. Pages with a missing feature
    stay in the result with a null cluster.
    """
    feature_cols = [to_double(F.col(name)).alias(name) for name in features]
    pages = materialize(snapshots.select("version", "page", *feature_cols).distinct())
    is_complete = F.array_size(F.array_compact(F.array(*features))) == len(features)
    default_clusters = pages.select(
        "version",
        "page",
        F.when(is_complete, 0).alias("cluster_no"),
        F.when(is_complete, 0.0).alias("distance"),
    )
    moments = [
        F.struct(F.avg(name), F.when(F.min(name) < F.max(name), F.stddev_pop(name)))
        for name in features
    ]
    num_points, *feature_stats = (
        pages.filter(is_complete).agg(F.count("*"), *moments).first()
    )
    z_scores = {
        name: (F.col(name) - mean) / stddev
        for name, (mean, stddev) in zip(features, feature_stats)
        if stddev
    }
    if not z_scores:
        return default_clusters

    scaled = pages.filter(is_complete).withColumns(z_scores)
    points = scaled.withColumn("features", array_to_vector(F.array(*z_scores)))
    clustered = _fit_best_kmeans(points, num_points, k, num_runs).transform(points)
    centroid = F.struct(*[F.avg(name).alias(name) for name in z_scores]).alias("centre")
    centroids = F.broadcast(clustered.groupBy("cluster_no").agg(centroid))
    distance = F.sqrt(
        sum((F.col(name) - F.col("centre")[name]) ** 2 for name in z_scores)
    )
    return (
        clustered.join(centroids, "cluster_no")
        .select("version", "page", "cluster_no", distance.alias("distance"))
        .unionByName(default_clusters.filter(F.isnull("cluster_no")))
    )
