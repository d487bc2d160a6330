"""Unsupervised clustering of long-lived streaks, such as stones, flickering leaves and resting bees."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from boxsift.reports.streak_tables import streak_spread
from boxsift.schema import STREAK_KEY
from boxsift.workspace import materialize

FEATURES = ("duration", "x_std", "y_std", "w_std", "h_std")

# K-means has converged when no center moves by more than this many standard deviations.
CONVERGENCE_TOLERANCE = 0.01


def cluster_streaks(
    boxes: DataFrame,
    model_folder: str,
    n_clusters: int = 4,
    duration_limit: int = 16,
    n_starts: int = 2,
) -> DataFrame:
    """Assign a `cluster_id` to streaks longer than `duration_limit`, using k-means on duration and stddevs.

    Features are log1p-transformed and standardized. Writes two tables to `model_folder`: "scaling"
    (mean and standard deviation per feature) and "clusters" (size and mean per cluster).
    """
    long_streaks = streak_spread(boxes).filter(col("duration") > duration_limit)
    log_features = materialize(
        long_streaks.select(
            *STREAK_KEY, *(log1p(name).alias(name) for name in FEATURES)
        )
    )
    moments = (
        struct(avg(name).alias("mean"), stddev_pop(name).alias("std")).alias(name)
        for name in FEATURES
    )
    log_features.agg(*moments).write.parquet(f"{model_folder}/scaling")
    scaling = boxes.sparkSession.read.parquet(f"{model_folder}/scaling").first()
    scaled = log_features.withColumns(
        {
            name: (col(name) - mean) / std if std else lit(0.0)
            for name, (mean, std) in scaling.asDict().items()
        }
    )

    clustered = _assign_clusters(
        scaled.withColumn("features", array_to_vector(array(*FEATURES))),
        n_clusters,
        n_starts,
    )
    centers = (avg(name).alias(name) for name in FEATURES)
    summary = clustered.groupBy("cluster_id").agg(
        count("*").alias("n_streaks"), *centers
    )
    summary.write.parquet(f"{model_folder}/clusters")
    return clustered.select(*STREAK_KEY, "cluster_id")


def _assign_clusters(points: DataFrame, n_clusters: int, n_starts: int) -> DataFrame:
    """Assign clusters from the best k-means run, or one per distinct point if there are at most `n_clusters`."""
    distinct_points = sorted(points.select(*FEATURES).distinct().take(n_clusters + 1))
    if len(distinct_points) <= n_clusters:
        point_array = lit(list(map(list, distinct_points))).cast("array<array<double>>")
        return points.withColumn(
            "cluster_id",
            (array_position(point_array, array(*FEATURES)) - 1).cast("int"),
        )
    kmeans = KMeans(
        k=n_clusters, maxIter=100, tol=CONVERGENCE_TOLERANCE, predictionCol="cluster_id"
    )
    models = [kmeans.setSeed(seed).fit(points) for seed in range(n_starts)]
    best = min(models, key=lambda model: model.summary.trainingCost)
    centers = [
        center.tolist()
        for center, size in zip(best.clusterCenters(), best.summary.clusterSizes)
        if size
    ]
    while True:
        assigned = points.withColumn("nearest", _nearest_center(centers)).withColumn(
            "cluster_id", col("nearest.number")
        )
        farthest_points = (
            assigned.groupBy("cluster_id")
            .agg(F.max(struct("nearest.distance", *FEATURES)))
            .collect()
        )
        if len(farthest_points) == n_clusters:
            return assigned
        # K-means can return fewer than k clusters. Seed a new one with the point farthest from its center.
        _, *new_center = max(point for _, point in farthest_points)
        centers = [
            *(centers[cluster_id] for cluster_id, _ in sorted(farthest_points)),
            new_center,
        ]


def _nearest_center(centers: Sequence[Sequence[float]]) -> Column:
    """Return a struct with the squared `distance` to the nearest center and that center's index (`number`)."""
    distances = (
        sum((col(name) - value) ** 2 for name, value in zip(FEATURES, center))
        for center in centers
    )
    candidates = (
        struct(dist.alias("distance"), lit(i).alias("number"))
        for i, dist in enumerate(distances)
    )
    return array_min(array(*candidates))
