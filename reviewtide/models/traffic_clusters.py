"""K-means clustering of URLs by their hourly review distribution."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewtide.functions.times import utc_hour
from reviewtide.operators.scaling import materialize

HOURS = 24
_SAME_PROFILE_DISTANCE = 1e-12


def build_hourly_profiles(usable_stats: DataFrame, min_reviews: int = 20) -> DataFrame:
    """Compute ``profile`` (review share per UTC hour) and ``peak_hour`` for URLs with at least ``min_reviews``."""
    hourly_counts = (
        F.sum(F.when(F.col("hour") == hour, F.col("num_reviews")).otherwise(0))
        for hour in range(HOURS)
    )
    return (
        usable_stats.withColumn("hour", utc_hour("first_date"))
        .groupBy("url")
        .agg(
            F.sum("num_reviews").alias("num_reviews"),
            F.array(*hourly_counts).alias("by_hour"),
        )
        .filter(F.col("num_reviews") >= min_reviews)
        .select(
            "url",
            "num_reviews",
            (F.array_position("by_hour", F.array_max("by_hour")) - 1)
            .cast("int")
            .alias("peak_hour"),
            F.transform("by_hour", lambda count: count / F.col("num_reviews")).alias(
                "profile"
            ),
        )
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 4, seed: int = 1
) -> DataFrame:
    """Replace ``profile`` with a k-means ``cluster_id`` and the ``distance`` to that cluster's centroid."""
    profiles = materialize(profiles)
    if profiles.isEmpty():
        return profiles.withColumns(
            {"cluster_id": F.lit(0), "distance": F.lit(0.0)}
        ).drop("profile")
    features = profiles.withColumn("features", array_to_vector("profile"))
    # The block solver fails when initialization finds fewer than k centroids.
    k_means = KMeans(
        k=num_clusters,
        seed=seed,
        maxIter=200,
        tol=3e-4,
        solver="row",
        predictionCol="cluster_id",
    )
    assignments = k_means.fit(features).transform(features).drop("features")

    # K-means can leave a cluster empty when most profiles are identical. Reassign the farthest profile to it.
    used_ids = assignments.agg(F.collect_set("cluster_id")).first()[0]
    for empty_id in sorted(set(range(num_clusters)) - set(used_ids)):
        farthest = (
            _with_centroid_distance(assignments)
            .orderBy(F.desc("distance"), "url")
            .first()
        )
        if farthest.distance > _SAME_PROFILE_DISTANCE:
            updated_id = F.when(
                F.col("profile") == F.lit(farthest.profile), empty_id
            ).otherwise(F.col("cluster_id"))
            assignments = assignments.withColumn("cluster_id", updated_id)
    return _with_centroid_distance(assignments).drop("profile")


def _with_centroid_distance(assignments: DataFrame) -> DataFrame:
    centroid = F.array(*(F.avg(F.col("profile")[hour]) for hour in range(HOURS)))
    centroids = assignments.groupBy("cluster_id").agg(centroid.alias("mean"))
    squared_diffs = F.zip_with(
        "profile", "mean", lambda share, mean: (share - mean) * (share - mean)
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    return assignments.join(F.broadcast(centroids), "cluster_id").select(
        *assignments.columns, distance.alias("distance")
    )
