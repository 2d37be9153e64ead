"""Store segmentation by hourly footfall profile."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    col,
    collect_list,
    element_at,
    expr,
    lit,
    map_from_entries,
    sqrt,
    struct,
    transform,
    zip_with,
)

from tillhouse.operators.footfall import deduplicate_hourly_readings
from tillhouse.session import run_concurrently
from tillhouse.storage.scratch import materialize

KMEANS_RESTARTS = 6
_CONVERGENCE_PARAMS = {"tol": 1e-12, "maxIter": 1000}


def build_hourly_profiles(traffic: DataFrame, stores: DataFrame) -> DataFrame:
    """Return the visitor total and a ``profile`` of 24 hourly shares for each store with visitors."""
    hourly_visitors = (
        deduplicate_hourly_readings(traffic, stores)
        .groupBy("plant", "hour_of_day")
        .agg(F.sum("quantity").alias("visitors"))
    )
    by_hour = map_from_entries(collect_list(struct("hour_of_day", "visitors"))).alias(
        "by_hour"
    )
    store_visitors = (
        hourly_visitors.groupBy("plant")
        .agg(F.sum("visitors").alias("visitors"), by_hour)
        .filter("visitors > 0")
    )
    shares_sql = "transform(sequence(0, 23), hour -> coalesce(try_element_at(by_hour, hour), 0) / visitors)"
    return store_visitors.selectExpr("plant", "visitors", f"{shares_sql} AS profile")


def _fit_kmeans(
    points: DataFrame, groups: int, seed: int
) -> tuple[float, list[list[float]]]:
    """Fit k-means to convergence and return the training cost and the centroids of non-empty clusters."""
    model = KMeans(weightCol="count", k=groups, seed=seed, **_CONVERGENCE_PARAMS).fit(
        points
    )
    clusters = zip(model.clusterCenters(), model.summary.clusterSizes)
    return model.summary.trainingCost, [
        centroid.tolist() for centroid, size in clusters if size
    ]


def _find_best_centroids(profiles: DataFrame, groups: int) -> list[list[float]]:
    points = materialize(
        profiles.groupBy("profile").count().sortWithinPartitions("profile")
    )
    first_points = points.select("profile").take(groups + 1)
    if len(first_points) <= groups:
        return [point.profile for point in first_points]
    vectors = points.select(array_to_vector(col("profile")).alias("features"), "count")
    fit_jobs = {
        str(seed): partial(_fit_kmeans, vectors, groups, seed)
        for seed in range(KMEANS_RESTARTS)
    }
    fits = run_concurrently(points.sparkSession, fit_jobs).values()
    return min(fits, key=lambda fit: (-len(fit[1]), fit[0]))[1]


def _euclidean_distance(centre: Column) -> Column:
    squared_diffs = zip_with("profile", centre, lambda share, mean: (share - mean) ** 2)
    return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))


def segment_stores(traffic: DataFrame, stores: DataFrame, groups: int = 4) -> DataFrame:
    """Return each store's ``segment`` and its ``distance`` from that segment's centroid.

    Uses the best of several k-means restarts. Segments are numbered by mean visit hour, so
    segment 1 contains the stores with the earliest traffic.
    """
    profiles = materialize(build_hourly_profiles(traffic, stores))
    centroids = _find_best_centroids(profiles, groups)
    by_mean_hour = sorted(
        centroids,
        key=lambda centre: sum(hour * share for hour, share in enumerate(centre)),
    )
    segment_ids = lit(
        [by_mean_hour.index(centroid) + 1 for centroid in centroids]
    ).cast("array<int>")
    distances = transform(
        lit(centroids).cast("array<array<double>>"), _euclidean_distance
    )
    nearest_index = expr("int(array_position(distances, array_min(distances)))")
    return profiles.withColumn("distances", distances).select(
        "plant",
        "visitors",
        element_at(segment_ids, nearest_index).alias("segment"),
        array_min("distances").alias("distance"),
    )
