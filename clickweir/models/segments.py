"""Behavioural user segmentation."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweir.functions.measures import count_bounces, count_conversions
from clickweir.models.convergence import MAX_ITERATIONS, warn_if_not_converged
from clickweir.models.scaling import standardize
from clickweir.storage import checkpoint_eagerly


def visitor_profiles(clicks: DataFrame) -> DataFrame:
    """Return each user's click and session counts, and their per-click bounce and conversion rates."""
    return (
        clicks.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count("*").alias("clicks"),
            F.count_distinct("session_id").alias("sessions"),
            (count_bounces() / F.count("*")).alias("bounce_share"),
            (count_conversions() / F.count("*")).alias("conversion_share"),
        )
    )


def segment_visitors(
    clicks: DataFrame,
    n_segments: int = 5,
    seed: int = 1,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Return each user's profile with a k-means `segment`, numbered from 0 for the least active."""
    profiles = checkpoint_eagerly(visitor_profiles(clicks))
    if profiles.isEmpty():
        return profiles.withColumn("segment", F.lit(0))
    features = [
        F.log1p("clicks"),
        F.log1p("sessions"),
        F.col("bounce_share"),
        F.col("conversion_share"),
    ]
    points = profiles.withColumn(
        "features", array_to_vector(F.array(*standardize(profiles, features)))
    )
    # The block solver fails when there are fewer distinct points than segments.
    model = KMeans(
        k=n_segments, seed=seed, maxIter=max_iterations, tol=1e-2, solver="row"
    ).fit(points)
    warn_if_not_converged("segmentation", model.summary.numIter, max_iterations)

    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment_ids = F.lit([sorted(centroids).index(centroid) for centroid in centroids])
    return model.transform(points).select(
        *profiles.columns, F.get(segment_ids, "prediction").alias("segment")
    )
